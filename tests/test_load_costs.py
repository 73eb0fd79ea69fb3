"""Tests that loads avoid redundant passes over the data and never broadcast unbounded tables."""

from __future__ import annotations

import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starwright.bank.feeds import LEDGER
from starwright.bank.streams.ledger import stream_fact_deposit
from starwright.bank.warehouse.facts import with_natural_keys
from starwright.functions.search import literal_array, with_count_below
from starwright.operators.incremental import stored_anywhere
from starwright.plans.audit import flag_orphans
from starwright.plans.facts import FactBuilder
from starwright.plans.warehouse import Warehouse
from starwright.sources.feeds import Feeds
from starwright.sources.store import Store, Table
from starwright.sources.tables import TableSpec
from starwright.streaming.facts import build_fact_streams
from starwright.streaming.job import StreamJob
from starwright.streaming.replay import replay
from tests.building import at, write_feeds
from tests.comparing import collect_tuples
from tests.test_warehouse import LOADS, SALES, SHOPS, make_star_schema


def make_shop_feeds(spark, base_dir, star, shops=SHOPS) -> Feeds:
    rows_by_feed = {star.dimensions[0].feed: shops, star.facts[0].feed: SALES}
    return Feeds(spark, write_feeds(base_dir / "feeds", rows_by_feed))


def test_refresh_persists_events_once(spark, store, tmp_path, monkeypatch):
    star = make_star_schema({"infers_members": True})
    feeds = make_shop_feeds(spark, tmp_path, star)
    warehouse = Warehouse(store, star).refresh_through(feeds, LOADS[:1])
    df_class = type(spark.range(0))
    original_persist = df_class.persist
    persisted_columns = []
    monkeypatch.setattr(
        df_class,
        "persist",
        lambda df: persisted_columns.append(df.columns) or original_persist(df),
    )
    warehouse.refresh_through(feeds, LOADS[1:])
    assert sum("units" in columns for columns in persisted_columns) == 1
    matched_df = warehouse.read(star.facts[0]).where("shop_sk != 0")
    assert sorted(collect_tuples(matched_df.select("units"))) == [
        (1,),
        (2,),
        (4,),
        (16,),
    ]


def test_with_count_below_counts_bounds_less_than_each_value(spark):
    for bounds in ([], [3], [1, 3, 4, 8], list(range(0, 20, 3))):
        bounds_array = literal_array(bounds, "long")
        result_df = with_count_below(
            spark.range(21), "n", col("id"), bounds_array, len(bounds)
        )
        assert dict(collect_tuples(result_df)) == {
            n: sum(bound < n for bound in bounds) for n in range(21)
        }


@pytest.fixture(scope="module")
def many_shops(spark, tmp_path_factory) -> tuple[Warehouse, Feeds]:
    base_dir = tmp_path_factory.mktemp("many_shops")
    star = make_star_schema()
    extra_shops = [(f"shop {n}", "Town", at("2024-01-01")) for n in range(150_000)]
    feeds = make_shop_feeds(spark, base_dir, star, [*SHOPS, *extra_shops])
    warehouse = Warehouse(Store(spark, str(base_dir / "store")), star)
    return warehouse.refresh_through(feeds, LOADS[1:]), feeds


def uses_broadcast(df, capsys) -> bool:
    df.explain()
    return "Broadcast" in capsys.readouterr().out


def test_fact_key_lookup_and_audit_do_not_broadcast_large_dimension(many_shops, capsys):
    warehouse, feeds = many_shops
    (fact,) = warehouse.star.facts
    fact_df = FactBuilder(feeds.spark, [fact], warehouse.table).build(
        fact, feeds.rows(fact.feed)
    )
    audited_df = flag_orphans(warehouse, warehouse.read(fact))
    assert not uses_broadcast(fact_df, capsys) and not uses_broadcast(
        audited_df, capsys
    )
    assert collect_tuples(fact_df.where("shop_sk = 0").select("units")) == [(16,)]
    assert collect_tuples(audited_df.select("is_orphan")) == [(False,)] * len(SALES)


@pytest.mark.parametrize(("size", "is_broadcast"), [(10, True), (150_000, False)])
def test_broadcasts_ids_only_for_small_batches(
    spark, many_shops, capsys, size, is_broadcast
):
    warehouse, _ = many_shops
    batch_df = spark.range(4, size).selectExpr("string(id) AS event_id")
    with stored_anywhere(
        warehouse.table(warehouse.star.facts[0]), batch_df
    ) as existing:
        assert sorted(collect_tuples(existing.ids)) == [("4",), ("5",)]
        assert uses_broadcast(existing.ids, capsys) == is_broadcast


@pytest.fixture
def gathered(monkeypatch) -> set[str]:
    """Record the names of tables whose rows are shuffled before writing."""
    shuffled_tables = set()
    original_gathered = Table._gathered

    def shuffle_spy(table, df):
        shuffled_tables.add(table.spec.name)
        return original_gathered(table, df)

    monkeypatch.setattr(Table, "_gathered", shuffle_spy)
    return shuffled_tables


def test_fact_stream_writes_state_without_extra_shuffle(
    spark, store, tmp_path, gathered
):
    warehouse = Warehouse(store, make_star_schema())
    warehouse.initialize()
    (stream,) = build_fact_streams(warehouse)
    replay(stream, make_shop_feeds(spark, tmp_path, warehouse.star), LOADS)
    assert gathered == {"fact_sale"}
    units_df = warehouse.read(warehouse.star.facts[0]).select("units")
    assert sorted(collect_tuples(units_df)) == [(1,), (2,), (4,), (8,), (16,)]


@pytest.mark.parametrize(("size", "is_cut"), [(900, False), (120_000, True)])
def test_clustered_partition_is_split_by_range_only_when_large(
    strained, tmp_path, size, is_cut
):
    spec = TableSpec("visits", "shop bigint, day date", day="day", cluster_by=("shop",))
    table = Store(strained, str(tmp_path)).table(spec)
    table.append(
        strained.range(size).selectExpr("id % 30 AS shop", "DATE '2024-01-01' AS day")
    )
    shops_per_file = [
        pq.read_table(file)["shop"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert (len(shops_per_file) > 1) == is_cut
    assert (
        all(shops == sorted(shops) for shops in shops_per_file)
        and sum(map(len, shops_per_file)) == size
    )


def test_deposit_stream_shuffles_only_fact_table_on_write(
    spark, store, tmp_path, gathered
):
    row = {"txn_id": "T", "account_id": "A", "txn_type_code": "DEPOSIT"}
    timestamps = {"event_ts": at("2024-01-05"), "_ingested_at": at("2024-01-06")}
    source = write_feeds(tmp_path / "feeds", {LEDGER: [row | timestamps]})
    deposits_df = stream_fact_deposit(spark, source, store.root, LOADS[:1])
    assert gathered == {"fact_deposit_live"}
    assert collect_tuples(deposits_df.select("event_id", "date_sk")) == [
        ("T", at("2024-01-05").date())
    ]


def test_replay_stages_next_batch_while_stream_runs(spark, store, tmp_path):
    star, observed_counts = make_star_schema(), []

    def count_staged_batches() -> int:
        return len(list(Path(store.root).glob("_inbox/_staging/*/_SUCCESS")))

    class BlockingStreamJob(StreamJob):
        feeds = (star.facts[0].feed,)

        def apply(self, batch, step):
            deadline = time.monotonic() + 60
            while count_staged_batches() < 2 and time.monotonic() < deadline:
                time.sleep(0.1)
            observed_counts.append((count_staged_batches(), batch.count()))

    replay(BlockingStreamJob(store), make_shop_feeds(spark, tmp_path, star), LOADS)
    assert observed_counts == [(2, 1), (2, 4)]


def test_natural_key_lookup_does_not_broadcast_large_dimension(many_shops, capsys):
    warehouse, _ = many_shops
    star = warehouse.star
    result_df = with_natural_keys(
        warehouse.read(star.facts[0]), warehouse, star.dimensions
    )
    assert not uses_broadcast(result_df, capsys)
    shop_by_units = dict(collect_tuples(result_df.select("units", "shop_id")))
    assert shop_by_units == {1: "S", 2: "S", 4: "S", 8: "S", 16: None}
