"""Tests that sliced window functions match a sequential reference and split skewed keys."""

from __future__ import annotations

import random
from itertools import groupby

from pyspark.sql.functions import col

from starwright.operators.ordered import OrderedGroups
from tests.building import make_df
from tests.comparing import collect_tuples


def test_window_functions_match_sequential_reference(any_session):
    rng = random.Random(5)
    keys = ["hot"] * 90 + [None] * 30 + list("aabbbc")
    rows = [(key, n, rng.choice([*[None] * 20, 1, 2, 3])) for n, key in enumerate(keys)]
    shuffled_df = make_df(
        any_session, "key string, n int, sparse int", rng.sample(rows, len(rows))
    )
    n, sparse = col("n"), col("sparse")
    actual = (
        OrderedGroups.of(shuffled_df, ["key"], ["n"])
        .previous("previous", n)
        .fill("filled", sparse)
        .running_sum("so_far", n)
        .running_min("least_ahead", sparse, backwards=True)
    )

    expected = set()
    for _, group in groupby(rows, key=lambda row: row[0]):
        group = list(group)
        for i, row in enumerate(group):
            preceding = [other[2] for other in group[: i + 1] if other[2]]
            following = [other[2] for other in group[i:] if other[2]]
            previous = group[i - 1][1] if i else None
            running_sum = sum(other[1] for other in group[: i + 1])
            filled = preceding[-1] if preceding else None
            expected.add(
                (*row, previous, filled, running_sum, min(following, default=None))
            )
    assert sorted(collect_tuples(actual.rows()), key=repr) == sorted(expected, key=repr)


def test_lead_and_row_number_span_slices_emptied_by_filter(strained):
    df = make_df(strained, "key string, n int", [("hot", n) for n in range(90)])
    endpoints = OrderedGroups.of(df, ["key"], ["n"]).where(col("n").isin(0, 89))
    numbered = endpoints.following("next", col("n")).number("from_end", backwards=True)
    assert set(collect_tuples(numbered.rows())) == {
        ("hot", 0, 89, 2),
        ("hot", 89, None, 1),
    }


def test_duplicate_rows_are_numbered_across_multiple_tasks(strained):
    duplicates_df = strained.range(3000, numPartitions=12).selectExpr(
        "sign(id + 1) AS key", "key AS n"
    )
    groups = OrderedGroups.of(duplicates_df, ["key"], ["n"])
    assert len(groups.rows().inputFiles()) > 1
    assert sorted(row["place"] for row in groups.number("place").rows().collect()) == [
        *range(1, 3001)
    ]
