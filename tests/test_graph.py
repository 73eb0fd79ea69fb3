"""Tests comparing graph jobs with in-memory reference implementations."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starwright.bank.analytics.networks import (
    account_transfer_rank,
    transfer_hops_from_frozen,
)
from starwright.operators.graph import connected_components, page_rank, shortest_hops
from tests.building import make_df
from tests.comparing import collect_tuples, run_bank_sql

EDGE_SCHEMA = "source int, target int"

INTERNAL_TRANSFERS_SQL = """
    SELECT debit_account_id, dest_account_id FROM transfers
    WHERE status_code = 'SETTLED' AND dest_bank_code = '0700' AND dest_account_id != ''
"""


def breadth_first_search(edges, origins) -> list[tuple]:
    reached, frontier, hops = [], {origin: origin for origin in origins}, 0
    while frontier:
        reached += [(node, hops, origin) for node, origin in frontier.items()]
        visited = {node for node, _, _ in reached}
        candidates = [
            (dst, frontier[src])
            for src, dst in edges
            if src in frontier and dst not in visited
        ]
        frontier, hops = dict(sorted(candidates, reverse=True)), hops + 1
    return sorted(reached)


def compute_reference_pagerank(edges, iterations: int) -> list[tuple]:
    edges = {(src, dst) for src, dst in edges if src != dst}
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    nodes = sorted(out_degree | in_degree)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degree[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [
        (n, in_degree[n], out_degree[n], pytest.approx(scores[n], rel=1e-10))
        for n in nodes
    ]


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        (200, 201),
        (201, 202),
        (202, 200),
        (201, 200),
        (500, 500),
    ]
    edges += [(399, leaf) for leaf in range(300, 320)]
    actual = dict(
        collect_tuples(connected_components(make_df(spark, EDGE_SCHEMA, edges)))
    )
    assert actual == {
        node: node // 100 * 100 for edge in edges for node in edge if node != 500
    }


def test_shortest_hops_follows_edge_direction_and_breaks_ties_by_smallest_origin(spark):
    edges = [
        (2, 3),
        (1, 3),
        (1, 3),
        (3, 4),
        (4, 2),
        (4, 4),
        (8, 1),
        (2, 5),
        (4, 5),
        (1, 2),
    ]
    edges += [(n, n + 1) for n in range(10, 22)] + [(4, 10)]
    origins_df = make_df(spark, "node int", [[1], [2], [2], [9]])
    hops_df = shortest_hops(make_df(spark, EDGE_SCHEMA, edges), origins_df)
    assert sorted(collect_tuples(hops_df)) == breadth_first_search(edges, [1, 2, 9])


def test_page_rank_matches_reference_when_high_degree_node_is_split(strained):
    edges = [(0, n) for n in range(12)] + [(1, 0), (1, 0), (2, 3), (3, 2)]
    scores_df = page_rank(
        make_df(strained, EDGE_SCHEMA, edges),
        iterations=3,
        damping=0.85,
        links_per_lane=3,
    )
    assert sorted(collect_tuples(scores_df)) == compute_reference_pagerank(edges, 3)


def test_transfer_rank_and_hops_jobs_match_reference(spark, tables):
    source = tables("sf0.01")
    edges = collect_tuples(run_bank_sql(INTERNAL_TRANSFERS_SQL, source))
    frozen_accounts = run_bank_sql(
        "SELECT account_id FROM status_rows WHERE status_code = 'FROZEN'", source
    )
    assert sorted(
        collect_tuples(account_transfer_rank(spark, source))
    ) == compute_reference_pagerank(edges, 20)
    expected_hops = breadth_first_search(
        edges, frozen_accounts["account_id"].to_pylist()
    )
    assert (
        sorted(collect_tuples(transfer_hops_from_frozen(spark, source)))
        == expected_hops
    )
