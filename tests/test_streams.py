"""Tests that streams match batch results despite out-of-order files and mid-batch failures."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starwright.bank.feeds import ADDRESSES, APP_EVENTS, EVENT_FEEDS, LEDGER
from starwright.bank.schedule import MARCH, MONTHLY_LOADS
from starwright.bank.streams import accounts, app, cash, ledger, monitor, transfers
from starwright.bank.warehouse.recovery import FaultInjectingStore
from starwright.plain_sql import plain_sql
from starwright.sources.feeds import Feeds, successive_loads
from starwright.sources.store import Store
from starwright.streaming.replay import replay
from tests.awkward_feeds import write_edge_case_feeds
from tests.building import at, make_df, write_feeds
from tests.comparing import assert_rows_equal, row_multiset, collect_tuples, run_sql

NUM_BATCHES = 4

# Each stream's job class and the last table it writes in a micro-batch. A failure on that write
# leaves the most partially committed state.
STREAMS = {
    app.stream_raw_landing: (app.RawLanding, "src_app_event"),
    app.stream_hourly_balance_views: (app.HourlyBalanceViews, "counted_balance_view"),
    app.stream_app_sessions: (app.AppSessions, "session_event"),
    accounts.stream_dim_account: (accounts.AccountVersions, "dim_account_live"),
    cash.stream_atm_ledger_pairs: (cash.CashMatching, "cash_movement"),
    ledger.stream_fact_deposit: (ledger.DepositFact, "deposit_ledger_event"),
    ledger.stream_account_balance: (ledger.AccountBalances, "balance_ledger_event"),
    monitor.stream_arrival_monitor: (monitor.ArrivalMonitor, "summary_arrival_hourly"),
    transfers.stream_transfer_status: (
        transfers.TransferStatusTotals,
        "transfer_last_report",
    ),
}


def write_input_batch(source: str, input_dir: Path, job_class, batch_id: int) -> None:
    """Write a random subset of each feed's rows to `input_dir`, regardless of ingestion time."""
    for feed in job_class.feeds:
        table = pq.read_table(f"{source}/{feed.name}.parquet")
        indices = random.Random(0).sample(range(table.num_rows), table.num_rows)
        folder = input_dir / f"{feed.name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(indices[batch_id::NUM_BATCHES]), folder / f"{batch_id}.parquet"
        )


def run_roughly(spark, source: str, folder: Path, report):
    job_class, last_table = STREAMS[report]
    store = Store(spark, str(folder / "store"))
    input_dir = folder / "store" / "_inbox"
    job_args = [Feeds(spark, source)] if job_class is ledger.DepositFact else []

    write_input_batch(source, input_dir, job_class, 0)
    job_class(store, *job_args).start(str(input_dir)).awaitTermination()

    write_input_batch(source, input_dir, job_class, 1)
    failing_job = job_class(FaultInjectingStore(store, {last_table}), *job_args)
    with pytest.raises(StreamingQueryException, match="never published"):
        failing_job.start(str(input_dir)).awaitTermination()

    # The restarted job retries the failed batch, then applies the last batch twice.
    write_input_batch(source, input_dir, job_class, 2)
    restarted_job = job_class(store, *job_args)
    original_apply = restarted_job.apply
    restarted_job.apply = lambda batch, step: [
        original_apply(batch, step) for _ in range(step.number)
    ]
    restarted_job.start(str(input_dir)).awaitTermination()

    # The input directory still lacks a quarter of each load's rows, simulating an interrupted load.
    return report(spark, source, store.root, successive_loads(MARCH)).toArrow()


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"), seed=4)


@pytest.fixture(scope="module")
def results(spark, source, tmp_path_factory):
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            report: pool.submit(
                run_roughly, spark, source, tmp_path_factory.mktemp("run"), report
            )
            for report in STREAMS
        }


@pytest.mark.parametrize("report", STREAMS)
def test_stream_matches_batch_despite_reordering_failures_and_replays(
    report, source, results
):
    assert_rows_equal(results[report].result(), run_sql(plain_sql(report), source))


def test_landing_stream_rejects_null_id(spark, tmp_path):
    source = write_feeds(tmp_path, {APP_EVENTS: [{"_ingested_at": at("2024-01-01")}]})
    with pytest.raises(StreamingQueryException, match="event_id must not be null"):
        app.stream_raw_landing(spark, source)


def test_balance_views_over_24_hours_late_are_routed_to_side_table(
    spark, store, source
):
    app.stream_hourly_balance_views(spark, source, store.root)
    expected_sql = """
        FROM src_app_event
        WHERE event_name = 'BALANCE_VIEW' AND _ingested_at > event_ts + INTERVAL 24 HOUR
    """
    late_views_df = store.table(app.LATE_VIEWS).read().drop(app.LATE_VIEWS.day)
    assert not late_views_df.isEmpty()
    assert_rows_equal(late_views_df, run_sql(expected_sql, source))


def test_reruns_ingest_only_new_rows_when_loads_change_or_source_grows(
    spark, store, tmp_path
):
    def make_event(event_id: str, ingested_at: str) -> dict:
        return {"event_id": event_id, "_ingested_at": at(ingested_at)}

    rows = [
        make_event("a", "2023-12-05"),
        make_event("a", "2023-12-05"),
        make_event("b", "2024-01-05"),
    ]
    extended_rows = [
        *rows,
        make_event("a", "2023-12-05"),
        make_event("c", "2023-11-01"),
        make_event("d", "2024-05-01"),
    ]
    runs = [
        (rows, MONTHLY_LOADS[:1], "aa"),
        (rows, successive_loads(MARCH), "aab"),
        (extended_rows, MONTHLY_LOADS, "aaabcd"),
    ]
    for i, (source_rows, loads, expected) in enumerate(runs):
        source = write_feeds(tmp_path / f"source{i}", {APP_EVENTS: source_rows})
        app.stream_raw_landing(spark, source, store.root, loads)
        landed_df = store.table(APP_EVENTS).read().select("event_id")
        assert (
            "".join(sorted(event_id for (event_id,) in collect_tuples(landed_df)))
            == expected
        )


def test_monitor_counts_lagging_feed_with_one_file_per_batch(spark, store, tmp_path):
    ingestion_times = {
        APP_EVENTS: ["2024-03-01"],
        LEDGER: ["1969-12-31", "2024-01-01", "2024-01-02", "2024-01-02"],
    }
    for feed in EVENT_FEEDS:
        folder = tmp_path / f"{feed.name}.parquet"
        folder.mkdir()
        for ingested_at in ingestion_times.get(feed, []):
            df = make_df(spark, feed.ddl, [{"_ingested_at": at(ingested_at)}])
            df.write.mode("append").parquet(str(folder))
    query = monitor.ArrivalMonitor(store).start(str(tmp_path), batch_bytes=1)
    query.awaitTermination()
    assert query.lastProgress["batchId"] >= 3
    counts_df = (
        store.table(monitor.HOURLY_ARRIVALS)
        .read()
        .orderBy("window_start")
        .select("row_count")
    )
    assert collect_tuples(counts_df) == [(1,), (1,), (2,), (1,)]


def test_deposit_stream_picks_up_address_change_between_batches(spark, store, tmp_path):
    def make_deposit(day: str) -> dict:
        fields = {
            "txn_id": day,
            "account_id": "A",
            "customer_id": "C",
            "txn_type_code": "DEPOSIT",
        }
        return fields | {"event_ts": at(day), "_ingested_at": at(day)}

    rows = {LEDGER: [make_deposit("2023-12-05"), make_deposit("2024-01-05")]}
    feeds = Feeds(spark, write_feeds(tmp_path / "feeds", rows))
    address_table = Store(spark, feeds.root).table(ADDRESSES)
    job = ledger.DepositFact(store, feeds)
    for load, changed_at in zip(MONTHLY_LOADS, (at("2023-12-01"), at("2024-01-01"))):
        address = {
            "customer_id": "C",
            "valid_from": changed_at,
            "_ingested_at": changed_at,
        }
        address_table.append(make_df(spark, ADDRESSES.ddl, [address]))
        replay(job, feeds, [load])
    address_from_df = store.table(ledger.LIVE_DEPOSITS).read().select("address_from")
    assert row_multiset(address_from_df) == {
        (at("2023-12-01"),): 1,
        (at("2024-01-01"),): 1,
    }
