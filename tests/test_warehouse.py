"""End-to-end refresh tests for a small star schema defined entirely by configuration."""

from __future__ import annotations

import copy
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from starwright.bank.warehouse.recovery import (
    SimulatedRefreshError,
    FaultInjectingStore,
)
from starwright.plans import dimensions as loading
from starwright.plans.audit import audit_star
from starwright.plans.config import star_from_config
from starwright.plans.views import snapshot_sql
from starwright.plans.warehouse import Warehouse
from starwright.sources.catalog import define_view
from starwright.sources.feeds import Feeds, successive_loads
from starwright.sources.store import Store
from starwright.sources.tables import SchemaError
from starwright.streaming.facts import build_fact_streams
from tests.building import at, make_df, write_feeds
from tests.comparing import row_multiset, collect_tuples

CONFIG = {
    "feeds": {
        "shops": {
            "columns": "shop string, town string, _ingested_at timestamp",
            "key": ["shop"],
        },
        "sales": {
            "columns": "sale int, shop string, sold_at timestamp, units int, "
            "_ingested_at timestamp",
            "key": ["sale"],
        },
    },
    "dimensions": {
        "dim_shop": {
            "columns": "shop_sk bigint, shop_id string, town string, valid_from timestamp, "
            "valid_to timestamp, is_current boolean",
            "natural_key": "shop_id",
            "surrogate_key": "shop_sk",
            "feed": "shops",
            "tracked": ["town"],
            "unknown": {"town": "nowhere"},
        }
    },
    "facts": {
        "fact_sale": {
            "columns": "shop_sk bigint, units int",
            "feed": "sales",
            "time": "sold_at",
            "lookups": [{"dimension": "dim_shop", "column": "shop"}],
        }
    },
    "calendar": {"times": {"sales": "sold_at"}, "horizon_days": 2},
}

LOADS = successive_loads(at("2024-01-10"), at("2024-01-20"))

SHOPS = [("S", "Old", at("2024-01-01")), ("S", "New", at("2024-01-15"))]

# Each sale is identified by its units: 1 is in the first load, 2 is newer, 4 falls exactly on the
# second load's timestamp, 8 arrives late, a day behind the high-water mark, and 16 references a
# shop that never appears in the shops feed.
SALES = [
    (1, "S", at("2024-01-05T15:30"), 1, at("2024-01-06")),
    (2, "S", at("2024-01-12"), 2, at("2024-01-12")),
    (3, "S", at("2024-01-20"), 4, at("2024-01-19")),
    (4, "S", at("2024-01-04T16:00"), 8, at("2024-01-11")),
    (5, "X", at("2024-01-12"), 16, at("2024-01-12")),
]


def make_star_schema(dimension: dict | None = None, fact: dict | None = None):
    config = copy.deepcopy(CONFIG)
    config["dimensions"]["dim_shop"] |= dimension or {}
    config["facts"]["fact_sale"] |= fact or {}
    return star_from_config(config)


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> Feeds:
    star = make_star_schema()
    rows = {star.dimensions[0].feed: SHOPS, star.facts[0].feed: SALES}
    return Feeds(spark, write_feeds(tmp_path_factory.mktemp("shops"), rows))


@pytest.fixture(scope="module")
def undisturbed(spark, feeds) -> Warehouse:
    return Warehouse(Store(spark), make_star_schema()).refresh_through(feeds, LOADS)


def sum_units_by(warehouse: Warehouse, attribute: str) -> dict:
    (fact,) = warehouse.star.facts
    return dict(
        collect_tuples(warehouse.query(fact, [attribute], {"sold": col("units")}))
    )


def read_all_tables(warehouse: Warehouse) -> list:
    return [row_multiset(warehouse.read(spec)) for spec in warehouse.star.parts]


def test_refresh_uses_point_in_time_versions_and_skips_late_events(undisturbed):
    assert sum_units_by(undisturbed, "town") == {"Old": 1 + 2, "New": 4, "nowhere": 16}


def test_calendar_spans_first_event_to_horizon(undisturbed):
    dates_df = undisturbed.read(undisturbed.star.calendar).select("date_sk")
    assert sorted(collect_tuples(dates_df)) == [
        (date(2024, 1, day),) for day in range(4, 23)
    ]


def test_lookback_includes_late_events_and_time_zone_shifts_date(store, feeds):
    star = make_star_schema(fact={"lookback_hours": 24, "time_zone": "Asia/Tokyo"})
    warehouse = Warehouse(store, star).refresh_through(feeds, LOADS)
    assert sum_units_by(warehouse, "day") == {5: 8, 6: 1, 12: 2 + 16, 20: 4}


def test_fact_rebuild_includes_late_events_and_preserves_dimension_history(
    store, feeds
):
    warehouse = Warehouse(store, make_star_schema()).refresh_through(feeds, LOADS[:1])
    warehouse.refresh(feeds, LOADS[1].at, rebuild_facts=True)
    assert sum_units_by(warehouse, "town") == {
        "Old": 1 + 2 + 8,
        "New": 4,
        "nowhere": 16,
    }


def test_current_only_lookup_without_backdating_maps_earlier_events_to_unknown(
    store, feeds
):
    lookups = [{"dimension": "dim_shop", "column": "shop", "current_only": True}]
    star = make_star_schema(
        {"backdate_first_version": False}, {"lookups": lookups, "stored_by": "month"}
    )
    warehouse = Warehouse(store, star).refresh_through(feeds, LOADS)
    assert sum_units_by(warehouse, "dim_shop.town") == {"New": 4, "nowhere": 1 + 2 + 16}


def test_refresh_recovers_from_failures_and_is_idempotent(store, feeds, undisturbed):
    warehouse = Warehouse(store, make_star_schema()).refresh_through(feeds, LOADS[:1])
    for spec in (*warehouse.star.dimensions, *warehouse.star.facts):
        rows_before = row_multiset(warehouse.read(spec))
        with pytest.raises(SimulatedRefreshError):
            failing_warehouse = Warehouse(
                FaultInjectingStore(store, {spec.name}), make_star_schema()
            )
            failing_warehouse.refresh_through(feeds, LOADS[1:])
        assert warehouse.table(spec).unused_folders()
        assert row_multiset(warehouse.read(spec)) == rows_before
    warehouse.refresh_through(feeds, [LOADS[1], LOADS[1]])
    assert read_all_tables(warehouse) == read_all_tables(undisturbed)


def test_grouping_mask_identifies_subtotals(undisturbed):
    (fact,) = undisturbed.star.facts
    totals_df = undisturbed.query(
        fact, ["year", "town"], {"sales": lit(1)}, subtotals=True
    )
    subtotals_df = totals_df.where("grouping_mask > 0")
    assert set(collect_tuples(subtotals_df)) == {(1, 2024, None, 4), (3, None, None, 4)}


def test_audit_detects_injected_violations(store, undisturbed):
    corrupted = Warehouse(store, undisturbed.star)
    calendar, shops, sales = corrupted.star.parts
    old_versions_df = undisturbed.read(shops).where("town = 'Old'")
    with pytest.raises(ValueError, match="shop_sk must be unique"):
        corrupted.table(shops).replace(old_versions_df.union(old_versions_df))
    store.table(replace(shops.stored, unique=False)).replace(
        old_versions_df.union(old_versions_df)
    )
    sales_df = undisturbed.table(sales).read()
    corrupted.table(sales).replace(sales_df.withColumn("event_id", lit("same")))
    corrupted.table(calendar).replace(undisturbed.read(calendar).where("day != 12"))
    assert set(collect_tuples(audit_star(corrupted))) == {
        ("dim_shop", "unique_key", 1),
        ("dim_shop", "unbroken_versions", 1),
        ("fact_sale", "unique_key", 1),
        ("fact_sale", "keys_have_members", 2),
        ("fact_sale", "days_in_calendar", 2),
    }


@pytest.mark.parametrize(
    ("dimension", "fact", "complaint"),
    [
        ({"tracked": ["size"]}, {}, "dim_shop has no column size"),
        ({"rename": {"town": "city"}}, {}, "shops has no column city"),
        ({"feed": "stores"}, {}, "does not declare 'stores'"),
        ({"traked": ["town"]}, {}, "traked"),
        ({}, {"time": "paid_at"}, "sales has no column paid_at"),
        ({}, {"columns": "shop_sk bigint, price int"}, "sales has no column price"),
        ({}, {"columns": "units int"}, "fact_sale has no column shop_sk"),
        (
            {},
            {"lookups": [{"dimension": "dim_shop", "member": "S"}]},
            "can fix a member",
        ),
        (
            {},
            {"lookups": [{"dimension": "dim_shop", "column": "shop"}] * 2},
            "key column twice",
        ),
    ],
)
def test_rejects_invalid_config(store, dimension, fact, complaint):
    with pytest.raises(SchemaError, match=complaint):
        Warehouse(store, make_star_schema(dimension, fact))


def test_rejects_fact_with_missing_dimension(store):
    with pytest.raises(SchemaError, match="which the star does not load"):
        Warehouse(store, replace(make_star_schema(), dimensions=()))


def make_feeds(spark, folder, shops: list[tuple], sales: list[tuple] = ()) -> Feeds:
    star = make_star_schema()
    rows = {star.dimensions[0].feed: shops, star.facts[0].feed: sales}
    return Feeds(spark, write_feeds(folder, rows))


def test_incremental_load_merges_only_updated_members_and_preserves_closed_versions(
    spark, store, tmp_path, monkeypatch
):
    merged_ids = []
    original_merge = loading.merge_open_versions

    def merge_spy(open_df, closed_df, snapshot_df, *args):
        ids_df = open_df.select("shop_id").union(snapshot_df.select("shop_id"))
        merged_ids.append({shop for (shop,) in collect_tuples(ids_df)})
        return original_merge(open_df, closed_df, snapshot_df, *args)

    monkeypatch.setattr(loading, "merge_open_versions", merge_spy)
    warehouse = Warehouse(store, replace(make_star_schema(), facts=(), calendar=None))
    table = warehouse.table(warehouse.star.dimensions[0])
    shops = [*SHOPS, ("T", "Old", at("2024-01-01")), ("T", "New", at("2024-01-25"))]
    feeds = make_feeds(spark, tmp_path / "feeds", shops)
    loads = successive_loads(at("2024-01-10"), at("2024-01-20"), at("2024-01-30"))
    warehouse.refresh_through(feeds, loads[:2])
    closed_folders = set(table.folders([date(2024, 1, 1)]))
    warehouse.refresh_through(feeds, [loads[2], loads[0]])
    assert closed_folders and closed_folders < set(table.folders())
    assert merged_ids == [{"S", "T"}, {"S"}, {"T"}]

    # A row backdated to before the last load's timestamp forces the next load to merge all members.
    backdated_feeds = make_feeds(
        spark, tmp_path / "grown", [*shops, ("U", "Old", at("2024-01-02"))]
    )
    warehouse.refresh(backdated_feeds, at("2024-01-31"))
    assert merged_ids[-1] == {"S", "T", "U"} and table.read().count() == 6


# Sales are identified by their units. Shop X is a late-arriving dimension member: it appears after
# sales 1 and 2 are loaded, and changes town before sale 2's event time. Sale 4 has a null event
# time, 8 references a shop that never appears in the feed, and 16 is later corrected to shop X.
LATE_SHOPS = [("X", "First", at("2024-01-15")), ("X", "Second", at("2024-01-25"))]
EARLY_SALES = [
    (1, "X", at("2024-01-05"), 1, at("2024-01-05")),
    (2, "X", at("2024-02-05"), 2, at("2024-01-05")),
    (3, "X", None, 4, at("2024-01-05")),
    (4, "Y", at("2024-01-06"), 8, at("2024-01-06")),
    (5, "Y", at("2024-01-06"), 16, at("2024-01-06")),
    (5, "X", at("2024-01-06"), 16, at("2024-01-16")),
]
THREE_LOADS = successive_loads(at("2024-01-10"), at("2024-01-20"), at("2024-01-30"))


def test_key_repair_assigns_point_in_time_versions_to_early_arriving_facts(
    spark, store, tmp_path
):
    feeds = make_feeds(spark, tmp_path / "feeds", LATE_SHOPS, EARLY_SALES)
    warehouse = Warehouse(store, make_star_schema()).refresh_through(feeds, THREE_LOADS)
    table = warehouse.table(warehouse.star.facts[0])
    unrepairable_folders = set(table.folders([None, date(2024, 1, 6)]))
    assert sum_units_by(warehouse, "town") == {"nowhere": 31}
    warehouse.repair_unknown_keys()
    assert sum_units_by(warehouse, "town") == {
        "First": 1,
        "Second": 2,
        "nowhere": 4 + 8 + 16,
    }
    repaired = table.revision()
    warehouse.repair_unknown_keys()
    assert table.revision() == repaired and unrepairable_folders < set(repaired.folders)


def test_inferred_member_is_backfilled_without_rewriting_facts(spark, store, tmp_path):
    feeds = make_feeds(spark, tmp_path / "feeds", LATE_SHOPS, EARLY_SALES)
    warehouse = Warehouse(store, make_star_schema({"infers_members": True}))
    _, shops, sales = warehouse.refresh_through(feeds, THREE_LOADS[:1]).star.parts
    folders = warehouse.table(sales).folders()
    warehouse.refresh_through(feeds, THREE_LOADS[1:])
    assert sum_units_by(warehouse, "town") == {
        "First": 1 + 2,
        None: 8 + 16,
        "nowhere": 4,
    }
    assert warehouse.table(sales).folders() == folders
    first_load_ts, second_load_ts, third_load_ts = (load.at for load in THREE_LOADS)
    versions_df = warehouse.read(shops).select(
        "town", "inferred_at", "filled_at", "valid_to"
    )
    assert set(collect_tuples(versions_df)) == {
        ("nowhere", None, None, None),
        ("First", first_load_ts, second_load_ts, third_load_ts),
        ("Second", None, None, None),
        (None, first_load_ts, None, None),
    }


def test_fact_stream_resolves_keys_against_latest_dimensions_per_batch(
    spark, store, tmp_path
):
    feeds = make_feeds(spark, tmp_path / "feeds", LATE_SHOPS, EARLY_SALES)
    warehouse = Warehouse(store, make_star_schema(fact={"stored_by": "month"}))
    warehouse.initialize()
    (job,) = build_fact_streams(warehouse)
    folder = tmp_path / "sales.parquet"
    folder.mkdir()
    query = job.start(str(tmp_path), processingTime="1 second")
    try:
        for load in THREE_LOADS[:2]:
            warehouse.load_dimensions(feeds.seen_by(load), load.at)
            feeds.new_in(load).rows(job.feeds[0]).write.mode("append").parquet(
                str(folder)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert sum_units_by(warehouse, "town") == {"nowhere": 1 + 2 + 4 + 8, "First": 16}


def test_catalog_tables_and_views_reflect_subsequent_writes(spark, tmp_path):
    raw_store = Store(spark, str(tmp_path / "raw layer's"))
    warehouse = Warehouse(Store(spark, str(tmp_path / "star")), make_star_schema())
    _, shops, sales = warehouse.star.parts
    raw_store.name_tables("shop_raw", [shops.feed, sales.feed])
    warehouse.publish_views("shop_star")
    define_view(spark, "shop_star", "shops_now", snapshot_sql(shops, "shop_raw"))
    loading.take_snapshot(
        shops, Feeds(spark, raw_store.root, live=True)
    ).createTempView("live_shops")
    assert spark.table("shop_star.shops_now").isEmpty()

    raw_store.table(sales.feed).append(make_df(spark, sales.feed.ddl, EARLY_SALES))
    for load_number, (shop, load) in enumerate(zip(SHOPS, LOADS, strict=True), 1):
        Store(spark, raw_store.root).table(shops.feed).append(
            make_df(spark, shops.feed.ddl, [shop])
        )
        warehouse.refresh(Feeds(spark, raw_store.root), load.at, rebuild_facts=True)
        for view in ("shop_star.shops_now", "live_shops"):
            assert collect_tuples(spark.sql(f"SELECT shop_id, town FROM {view}")) == [
                shop[:2]
            ]
        assert spark.table("shop_star.dim_shop").count() == 1 + load_number
        assert row_multiset(
            spark.newSession().table("shop_star.fact_sale")
        ) == row_multiset(warehouse.read(sales))


def test_calendar_shrinks_after_corrected_reload(spark, store, tmp_path):
    warehouse = Warehouse(store, replace(make_star_schema(), dimensions=(), facts=()))
    for day in ("1999-01-05", "2024-01-05"):
        feeds = make_feeds(
            spark, tmp_path / day, [], [(1, "S", at(day), 1, at("2024-01-06"))]
        )
        warehouse.refresh(feeds, at("2024-01-10"))
    assert warehouse.read(warehouse.star.calendar).count() == 8
