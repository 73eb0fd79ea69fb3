"""Tests for slowly changing dimension (SCD) Type 1, 2 and 3 loads."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length

from starwright.bank.feeds import (
    ACCOUNT_DICTIONARIES,
    ACCOUNT_STATUSES,
    ACCOUNT_TYPES,
    ACCOUNTS,
)
from starwright.bank.history.inspection import assign_surrogate_keys
from starwright.bank.star import ACCOUNT_FROM_DICTIONARIES
from starwright.functions import keys as hashing
from starwright.functions.times import MIN_TIMESTAMP
from starwright.operators import dimensions
from starwright.operators.dimensions import VALIDITY_DDL, DimensionKeys
from starwright.plans.model import StarSchema
from starwright.plans.warehouse import Warehouse
from starwright.session import materialize
from starwright.sources.feeds import Feeds
from tests.building import at, make_df, write_feeds
from tests.comparing import row_multiset, collect_tuples

KEYS = DimensionKeys("id", "sk")
SNAPSHOT_SCHEMA = "id string, city string, label string"
FIRST = at("2024-01-01")
SECOND = at("2024-02-01")
THIRD = at("2024-02-01T00:00:00.000001")


@pytest.fixture
def merged(spark):
    """Return a helper that applies an SCD2 merge for each (load time, snapshot rows) pair."""

    def run_loads(*loads, start=None, **options):
        dim_df = start or make_df(
            spark, f"sk long, {SNAPSHOT_SCHEMA}, {VALIDITY_DDL}", []
        )
        for load_ts, rows in loads:
            snapshot_df = make_df(spark, SNAPSHOT_SCHEMA, rows)
            dim_df = dimensions.scd2_merge(
                dim_df, snapshot_df, KEYS, ["city"], load_ts, **options
            )
            dim_df = materialize(dim_df, "test")
        return dim_df

    return run_loads


def versions(dim_df) -> list[tuple]:
    assert dim_df.where("is_current != (valid_to IS NULL)").isEmpty()
    return collect_tuples(
        dim_df.orderBy("id", "valid_from").select("city", "valid_from", "valid_to")
    )


def test_scd2_reverted_change_creates_three_versions_with_distinct_keys(merged):
    cities = {FIRST: "A", SECOND: "B", THIRD: "A"}
    dim_df = merged(*((load_ts, [("m", city, "")]) for load_ts, city in cities.items()))
    expected = [("A", MIN_TIMESTAMP, SECOND), ("B", SECOND, THIRD), ("A", THIRD, None)]
    assert versions(dim_df) == expected
    assert dim_df.select("sk").distinct().count() == 3


def test_scd2_repeated_load_or_missing_member_is_noop(merged):
    dim_df = merged((FIRST, [("m", "A", "")]), (SECOND, [("m", "B", "")]))
    assert row_multiset(
        merged((SECOND, [("m", "B", "")]), (THIRD, []), start=dim_df)
    ) == row_multiset(dim_df)


@pytest.mark.parametrize(("null_safe", "count"), [(True, 2), (False, 1)])
def test_scd2_detects_change_from_null_only_when_null_safe(merged, null_safe, count):
    loads = (FIRST, [("m", None, "")]), (SECOND, [("m", "A", "")])
    assert merged(*loads, null_safe=null_safe).count() == count


def test_scd2_updates_untracked_columns_on_current_version_only(merged):
    states = {FIRST: ("A", "old"), SECOND: ("B", "new"), THIRD: ("B", None)}
    dim_df = merged(*((load_ts, [("m", *state)]) for load_ts, state in states.items()))
    assert set(collect_tuples(dim_df.select("city", "label"))) == {
        ("A", "old"),
        ("B", None),
    }


def test_scd2_first_version_can_start_at_load_time(merged):
    assert versions(merged((FIRST, [("m", "A", "")]), first_from=FIRST)) == [
        ("A", FIRST, None)
    ]


def test_scd2_reactivated_member_starts_new_version_at_load_time(spark, merged):
    deleted_df = make_df(spark, "id string", [["m"]])
    closed_df = dimensions.scd2_close(
        merged((FIRST, [("m", "A", "")])), deleted_df, KEYS, SECOND
    )
    reactivated_df = merged((THIRD, [("m", "A", "")]), start=closed_df)
    assert versions(reactivated_df) == [
        ("A", MIN_TIMESTAMP, SECOND),
        ("A", THIRD, None),
    ]


def test_scd2_close_then_insert_matches_merge(spark, merged):
    before_df = merged((FIRST, [("same", "A", ""), ("moves", "A", "")]))
    rows = [("same", "A", ""), ("moves", None, ""), ("new", "C", "")]
    snapshot_df = make_df(spark, SNAPSHOT_SCHEMA, rows)
    changes_df = dimensions.classify_changes(before_df, snapshot_df, "id", ["city"])
    closed_df = dimensions.scd2_close(
        before_df, changes_df.where("change_type = 'changed'"), KEYS, SECOND
    )
    two_step_df = dimensions.scd2_insert(closed_df, snapshot_df, KEYS, SECOND)
    assert row_multiset(two_step_df) == row_multiset(
        merged((SECOND, rows), start=before_df, first_from=SECOND)
    )


@pytest.mark.parametrize("ids", [["m", "m"], [None]])
def test_scd2_rejects_duplicate_or_null_natural_keys(merged, ids):
    with pytest.raises(Exception, match="id must be unique and not null"):
        merged((FIRST, [(member_id, "A", "") for member_id in ids]))


def test_scd2_rejects_change_before_current_version_start(merged):
    with pytest.raises(Exception, match="is not after its start"):
        merged((SECOND, [("m", "A", "")]), (FIRST, [("m", "B", "")]), first_from=SECOND)


def test_scd1_overwrites_with_null_and_preserves_unknown_member(spark):
    stored_rows = [
        (0, "?", None, "unknown"),
        (7, "m", "A", "x"),
        (8, "absent", "B", "y"),
    ]
    snapshot_df = make_df(
        spark, SNAPSHOT_SCHEMA, [("m", None, "z"), ("?", "C", "a real member")]
    )
    upserted_df = dimensions.scd1_upsert(
        make_df(spark, f"sk long, {SNAPSHOT_SCHEMA}", stored_rows), snapshot_df, KEYS
    )
    *existing_rows, inserted_row = sorted(collect_tuples(upserted_df))
    assert existing_rows == [stored_rows[0], (7, "m", None, "z"), stored_rows[2]]
    assert inserted_row[1:] == ("?", "C", "a real member")


def test_scd3_tracks_previous_distinct_value_per_column(spark):
    ddl = "id string, city string, previous_city string, label string, previous_label string"
    dim_df = make_df(spark, f"{ddl}, changed_at timestamp, change_count long", [])
    for load_ts, city, label in [
        (FIRST, "A", "x"),
        (SECOND, None, "x"),
        *[(THIRD, None, "y")] * 2,
    ]:
        snapshot_df = make_df(spark, SNAPSHOT_SCHEMA, [("m", city, label)])
        dim_df = dimensions.scd3_upsert(
            dim_df, snapshot_df, "id", ["city", "label"], load_ts
        )
    assert collect_tuples(dim_df) == [("m", None, "A", "y", "x", THIRD, 2)]


def test_surrogate_key_collision_fails_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hashing, "fingerprint", lambda text: length(text).cast("long"))
    rows = [
        {"account_id": account_id, "valid_from": FIRST, "_ingested_at": FIRST}
        for account_id in "AB"
    ]
    with pytest.raises(Exception, match="_sk must be unique"):
        assign_surrogate_keys(
            spark, write_feeds(tmp_path, {ACCOUNT_STATUSES: rows})
        ).collect()


def test_scd2_close_rejects_zero_length_version(spark, merged):
    dim_df = merged((FIRST, [("m", "A", "")]), first_from=FIRST)
    with pytest.raises(Exception, match="is not after its start"):
        dimensions.scd2_close(
            dim_df, make_df(spark, "id string", [["m"]]), KEYS, FIRST
        ).collect()


def test_scd2_delete_closes_version_without_applying_updates_or_inserts(spark, merged):
    deleted_df = make_df(spark, "id string", [["m"], ["new"], ["never listed"]])
    before_df = merged((FIRST, [("m", "A", "")]))
    after_df = merged(
        (SECOND, [("m", "B", ""), ("new", "C", "")]),
        start=before_df,
        deleted=deleted_df,
    )
    assert versions(after_df) == [("A", MIN_TIMESTAMP, SECOND)]


def test_renamed_code_propagates_to_current_versions_of_unchanged_accounts(
    spark, store, tmp_path
):
    account = {
        "account_id": "A",
        "account_type_code": "ORD",
        "_ingested_at": at("2023-12-01"),
    }
    warehouse = Warehouse(store, StarSchema(dimensions=(ACCOUNT_FROM_DICTIONARIES,)))
    for name, load_ts in (("Ordinary", FIRST), ("Everyday", SECOND)):
        lookup_rows = dict.fromkeys(ACCOUNT_DICTIONARIES, ()) | {
            ACCOUNT_TYPES: [("ORD", name)] * 2
        }
        source = write_feeds(tmp_path / name, {ACCOUNTS: [account], **lookup_rows})
        warehouse.refresh(Feeds(spark, source), load_ts)
    versions_df = warehouse.read(ACCOUNT_FROM_DICTIONARIES).where("account_id = 'A'")
    assert collect_tuples(versions_df.select("account_type_name", "is_current")) == [
        ("Everyday", True)
    ]
