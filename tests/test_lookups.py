"""Tests comparing temporal joins with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta

import pytest

from starwright.operators.as_of import VersionLookup
from starwright.operators.intervals import flatten_intervals
from starwright.operators.matching import (
    join_nearest,
    join_within_tolerance,
    pair_by_rank,
)
from tests.building import at, make_df
from tests.comparing import row_multiset

TICK = timedelta(microseconds=1)
EVENT_SCHEMA = "id int, key string, t timestamp"


def ticks_to_timestamp(count: int | None):
    return None if count is None else at("1970-01-01") + count * TICK


def make_random_events(seed: int, count: int = 200) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot", "hot", "hot", "a", "b", None]
    ticks = [None, *range(-40, 40)]
    return [
        (n, rng.choice(keys), ticks_to_timestamp(rng.choice(ticks)))
        for n in range(count)
    ]


def test_as_of_lookup_finds_versions_clustered_at_different_time_scales(any_session):
    starts = sorted(
        {-(10**15), *(n * 10**scale for scale in (0, 5, 12) for n in range(6))}
    )
    versions = [("hot", ticks_to_timestamp(start), start) for start in starts] + [
        ("a", ticks_to_timestamp(0), -1)
    ]
    probes = [
        None,
        10**17,
        *(start + offset for start in starts for offset in (-1, 0, 1)),
    ]
    events = [
        (0, key, ticks_to_timestamp(probe))
        for key in ("hot", "a", "b", None)
        for probe in probes
    ]

    versions_df = make_df(
        any_session, "key string, valid_from timestamp, v long", versions
    )
    joined_df = VersionLookup(versions_df, "key").attach(
        make_df(any_session, EVENT_SCHEMA, events), "key", "t"
    )

    def get_value_as_of(key, event_ts):
        candidates = [
            v for k, start, v in versions if k == key and event_ts and start <= event_ts
        ]
        return candidates[-1] if candidates else None

    assert row_multiset(joined_df) == Counter(
        (*event, get_value_as_of(*event[1:])) for event in events
    )


def test_as_of_lookup_returns_null_in_gaps_between_versions(any_session):
    versions = [
        ("hot", ticks_to_timestamp(start), ticks_to_timestamp(start + 3), start)
        for start in range(-30, 30, 5)
    ]
    ddl = "key string, valid_from timestamp, valid_to timestamp, v int"
    lookup = VersionLookup(make_df(any_session, ddl, versions), "key", end="valid_to")
    events = make_random_events(1)

    def get_value_as_of(key, event_ts):
        return next(
            (
                v
                for k, start, end, v in versions
                if k == key and event_ts and start <= event_ts < end
            ),
            None,
        )

    joined_df = lookup.attach(make_df(any_session, EVENT_SCHEMA, events), "key", "t")
    assert row_multiset(joined_df) == Counter(
        (*event, get_value_as_of(*event[1:])) for event in events
    )


def test_overlapping_intervals_resolve_to_latest_start(any_session):
    rng = random.Random(2)
    intervals = [
        (
            key,
            ticks_to_timestamp(start),
            ticks_to_timestamp(rng.choice([None, *range(start - 3, start + 25)])),
        )
        for key, count in (("hot", 45), ("a", 3))
        for start in rng.sample(range(-35, 35), count)
    ]
    history_df = make_df(
        any_session, "key string, valid_from timestamp, valid_to timestamp", intervals
    )
    events = make_random_events(3)
    joined_df = VersionLookup(flatten_intervals(history_df, "key"), "key").attach(
        make_df(any_session, EVENT_SCHEMA, events), "key", "t"
    )

    def summarize_active_intervals(key, event_ts):
        starts = [
            start
            for k, start, end in intervals
            if k == key
            and event_ts
            and start <= event_ts < (end or ticks_to_timestamp(99))
        ]
        return len(starts), max(starts, default=None)

    assert row_multiset(joined_df.fillna(0)) == Counter(
        (*event, *summarize_active_intervals(*event[1:])) for event in events
    )


@pytest.mark.parametrize("after", [0, 2])
def test_join_nearest_picks_closest_match_and_breaks_ties_by_smallest_id(
    any_session, after
):
    events = make_random_events(4)
    candidates = make_random_events(5, count=70)
    joined_df = join_nearest(
        make_df(any_session, EVENT_SCHEMA, events),
        make_df(any_session, "other int, key string, t timestamp", candidates),
        ["key"],
        "t",
        before=3 * TICK,
        after=after * TICK,
    )

    def find_nearest(key, event_ts):
        eligible = candidates if key and event_ts else []
        gaps = [
            (other_id, (event_ts - ts) // TICK)
            for other_id, k, ts in eligible
            if k == key and ts
        ]
        matches = [(other_id, gap) for other_id, gap in gaps if -after <= gap <= 3]
        return min(
            matches, key=lambda match: (abs(match[1]), match[0]), default=(None, None)
        )

    assert row_multiset(joined_df) == Counter(
        (*event, *find_nearest(*event[1:])) for event in events
    )


def test_join_within_tolerance_returns_each_matching_pair_once(spark):
    left = make_random_events(6)
    right = make_random_events(7)
    right_df = make_df(spark, "other int, key string, t timestamp", right)
    pairs_df = join_within_tolerance(
        make_df(spark, EVENT_SCHEMA, left), right_df, ["key"], "t", 3 * TICK
    )
    assert row_multiset(pairs_df.select("id", "other", "gap_micros")) == Counter(
        (left_id, right_id, (left_ts - right_ts) // TICK)
        for left_id, left_key, left_ts in left
        for right_id, right_key, right_ts in right
        if left_key
        and left_key == right_key
        and left_ts
        and right_ts
        and abs(left_ts - right_ts) <= 3 * TICK
    )


def test_pair_by_rank_uses_each_row_exactly_once(any_session):
    left = [(n, "hot", ticks_to_timestamp(0)) for n in range(20)] + [
        (20, None, ticks_to_timestamp(0))
    ]
    right = [(n, "hot", ticks_to_timestamp(-n)) for n in range(18)] + [
        (20, None, ticks_to_timestamp(0))
    ]
    right_df = make_df(any_session, "other int, key string, t timestamp", right)
    pairs_df = pair_by_rank(
        make_df(any_session, EVENT_SCHEMA, left),
        right_df,
        ["key"],
        "t",
        ("id", "other"),
    )
    unmatched = [(18, None), (19, None), (20, None), (None, 20)]
    assert row_multiset(pairs_df.select("id", "other")) == Counter(
        [*((n, 17 - n) for n in range(18)), *unmatched]
    )
