"""Connected components of linked documents, using union-find in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starwright.llm.text_arrays import coalesce_batches
from starwright.operators.graph import connected_components
from starwright.session import materialize


def label_components(links: DataFrame, links_per_task: int = 1_000_000) -> DataFrame:
    """Label each `node` with the smallest node id in its connected `component`.

    `links` is a materialized edge list (`source`, `target`). Union-find contracts each partition
    into star graphs. With multiple partitions, stars that share a node are then merged by joins.
    """
    num_partitions = max(-(-links.count() // links_per_task), 1)
    contract_edges = partial(_contract_edge_batches, limit=links_per_task)
    star_edges = links.coalesce(num_partitions).mapInArrow(
        contract_edges, "source long, target long"
    )
    components = (
        connected_components(star_edges)
        if num_partitions > 1
        else star_edges.toDF("node", "component")
    )
    return materialize(components, "components")


def _contract_edge_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    return map(_link_nodes_to_roots, coalesce_batches(batches, limit))


def _link_nodes_to_roots(links: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from every node to its root, the smallest node in its set."""
    endpoints = np.stack([links["source"].to_numpy(), links["target"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        # Union: attach the larger root of each edge to the smaller one.
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        # Find: apply path halving until every node points to its root.
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"source": nodes, "target": nodes[parents]})
