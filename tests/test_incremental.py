"""Tests for upserts into date-partitioned tables and high-water mark filtering."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from starwright.bank.feeds import LEDGER
from starwright.bank.maintenance import late_events
from starwright.bank.schedule import MONTHLY_LOADS
from starwright.bank.streams.ledger import stream_account_balance
from starwright.functions.times import MIN_TIMESTAMP
from starwright.operators.id_ranges import prune_folders_by_id_range
from starwright.operators.incremental import (
    high_water_mark,
    get_incremental_cutoff,
    upsert,
)
from starwright.plans.model import fact_table
from starwright.sources.feeds import Feeds, successive_loads
from starwright.sources.store import Table
from starwright.sources.tables import TableSpec
from tests.building import at, make_df, write_feeds
from tests.comparing import row_multiset, collect_tuples

FACT = fact_table("fact", "amount int")
DAY_1, DAY_2, DAY_3 = (at(f"2024-01-0{day}T12:00") for day in (1, 2, 3))


@pytest.fixture
def events(spark):
    return lambda *rows: make_df(
        spark,
        FACT.ddl,
        [(event_id, ts, ts and ts.date(), amount) for event_id, ts, amount in rows],
    )


def make_posting(txn_id: str, event_ts: str, ingested_at: str, amount: int = 1) -> dict:
    row = {"txn_id": txn_id, "account_id": "A", "amount": Decimal(amount)}
    return row | {"event_ts": at(event_ts), "_ingested_at": at(ingested_at)}


def test_upsert_moves_event_between_partitions_and_drops_empty_partition(store, events):
    table = store.table(FACT)
    upsert(
        table, events(("moves", DAY_1, 1), ("stays", DAY_2, 2), ("untimed", None, 3))
    )
    unaffected_files = set(table.read([DAY_2.date()]).inputFiles())
    corrections = [("moves", DAY_3, 4), ("untimed", DAY_3, None), ("new", DAY_2, 5)]
    upsert(table, events(*corrections))
    assert row_multiset(table.read()) == row_multiset(
        events(("stays", DAY_2, 2), *corrections)
    )
    assert table.days() == {DAY_2.date(), DAY_3.date()}
    assert unaffected_files < set(table.read().inputFiles())


def test_incremental_cutoff_is_none_only_for_initial_load(store, events):
    table = store.table(FACT)
    assert get_incremental_cutoff(table) is None
    upsert(table, events())
    assert get_incremental_cutoff(table) == MIN_TIMESTAMP
    upsert(table, events(("a", DAY_1, 1), ("b", DAY_2, 1), ("c", None, 1)))
    assert high_water_mark(table) == DAY_2
    assert get_incremental_cutoff(table, timedelta(days=1)) == DAY_1


def test_high_water_mark_filter_excludes_rows_superseded_by_backdated_correction(
    spark, tmp_path
):
    rows = [
        make_posting("moved back", "2024-01-09", "2024-01-09"),
        make_posting("moved back", "2024-01-01", "2024-01-10"),
        make_posting("moved on", "2024-01-01", "2024-01-01"),
        make_posting("moved on", "2024-01-09", "2024-01-11"),
        make_posting("tied", "2024-01-05", "2024-01-12"),
    ]
    feeds = Feeds(spark, write_feeds(tmp_path, {LEDGER: rows}))
    incremental_df = feeds.latest_after(LEDGER, "event_ts", at("2024-01-05"), [])
    assert collect_tuples(incremental_df) == [("moved on", at("2024-01-09"))]
    assert feeds.latest_after(LEDGER, "event_ts", at("2025-01-01"), []).isEmpty()


@pytest.fixture
def corrected_ledger(tmp_path) -> str:
    rows = [
        make_posting("quiet", "2023-12-01", "2023-12-01"),
        make_posting("corrected", "2023-12-02", "2023-12-02"),
        make_posting("corrected", "2024-01-03", "2024-02-02", amount=9),
        make_posting("late", "2024-01-04", "2024-02-03"),
    ]
    return write_feeds(tmp_path / "feeds", {LEDGER: rows})


@pytest.mark.parametrize(
    "job", [late_events.fact_upsert_corrections, late_events.daily_summary_refresh]
)
def test_load_preserves_unaffected_partitions_and_is_idempotent(
    spark, store, corrected_ledger, job
):
    initial_df = job(spark, corrected_ledger, store.root, MONTHLY_LOADS[:1])
    final_df = job(spark, corrected_ledger, store.root, MONTHLY_LOADS[2:])
    rerun_df = job(spark, corrected_ledger, store.root, MONTHLY_LOADS[2:])
    (unchanged_file,) = set(initial_df.inputFiles()) & set(rerun_df.inputFiles())
    assert "date_sk=2023-12-01" in unchanged_file
    assert row_multiset(rerun_df) == row_multiset(final_df) and final_df.count() == 3


def test_summary_includes_new_rows_when_load_numbers_restart_between_runs(
    spark, store, corrected_ledger
):
    late_events.daily_summary_refresh(
        spark, corrected_ledger, store.root, MONTHLY_LOADS[:1]
    )
    next_loads = successive_loads(at("2024-03-01"))
    summary_df = late_events.daily_summary_refresh(
        spark, corrected_ledger, store.root, next_loads
    )
    assert sorted(
        amount for (amount,) in collect_tuples(summary_df.select("amount"))
    ) == [1, 1, 9]


def test_backfill_is_idempotent(spark, store, corrected_ledger):
    for _ in range(2):
        backfilled_df = late_events.fact_backfill_month(
            spark, corrected_ledger, store.root
        )
        effects = dict(collect_tuples(backfilled_df.select("event_id", "effect")))
        assert effects == {"quiet": "kept", "corrected": "changed", "late": "added"}


def test_upsert_with_inserts_and_one_correction_prunes_scan_and_rewrites_one_bucket(
    store, events
):
    table = store.table(fact_table("bucketed", "amount int", buckets=4))
    rows = [(f"{n:03d}", (DAY_1, DAY_2, DAY_3)[n // 40], n) for n in range(120)]
    upsert(table, events(*rows))
    initial_folders = set(table.folders())
    batch = [("007", DAY_1, -7), ("200", DAY_3, 200), ("201", DAY_3, 201)]
    assert len(initial_folders) == 12
    assert set(prune_folders_by_id_range(table, events(*batch))) <= set(
        table.folders([DAY_1.date()])
    )
    assert not prune_folders_by_id_range(table, events(*batch[1:]))
    upsert(table, events(*batch))
    assert len(initial_folders - set(table.folders())) == 1
    assert row_multiset(table.read()) == row_multiset(
        events(*rows[:7], *rows[8:], *batch)
    )


def test_backfill_ranks_only_ids_in_date_range(
    spark, store, corrected_ledger, monkeypatch
):
    ranked_ids = []
    original_ledger_facts = late_events.ledger_facts

    def ledger_facts_spy(feeds, *columns):
        ranked_ids.append(row_multiset(feeds.rows(LEDGER).select("txn_id")))
        return original_ledger_facts(feeds, *columns)

    monkeypatch.setattr(late_events, "ledger_facts", ledger_facts_spy)
    date_range = at("2023-12-02"), at("2023-12-03")
    late_events.fact_backfill_month(spark, corrected_ledger, store.root, *date_range)
    assert ranked_ids[-1] == {("corrected",): 2}


def test_posting_batch_rewrites_only_affected_account_buckets(spark, store, tmp_path):
    def make_deposit(account: int, day: str) -> dict:
        overrides = {"account_id": str(account), "txn_type_code": "DEPOSIT"}
        return make_posting(f"{day} {account}", day, day) | overrides

    rows = [
        *(make_deposit(account, "2023-12-01") for account in range(20)),
        make_deposit(3, "2024-01-05"),
    ]
    source = write_feeds(tmp_path / "feeds", {LEDGER: rows})
    initial_files = set(
        stream_account_balance(
            spark, source, store.root, MONTHLY_LOADS[:1]
        ).inputFiles()
    )
    balances_df = stream_account_balance(spark, source, store.root, MONTHLY_LOADS[1:2])
    assert (
        len(initial_files) > 10
        and len(initial_files - set(balances_df.inputFiles())) == 1
    )
    assert row_multiset(balances_df.select("balance")) == {(1,): 19, (2,): 1}


def run_summary_until_publish(
    monkeypatch, job_args: tuple, table_suffix: str, revision: int
) -> None:
    """Run the summary job and interrupt it just before it publishes the given table revision."""
    original_publish = Table.publish

    def publish_or_interrupt(self, state):
        if (self.spec.name, state.number) == (
            f"summary_ledger_{table_suffix}",
            revision,
        ):
            raise InterruptedError
        original_publish(self, state)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", publish_or_interrupt)
        late_events.daily_summary_refresh(*job_args)


@pytest.fixture
def busy_day(tmp_path) -> str:
    rows = [
        make_posting("first", "2023-12-01", "2023-12-01"),
        make_posting("other day", "2023-12-02", "2024-01-02", amount=2),
        make_posting("second", "2023-12-01", "2024-01-02", amount=4),
        make_posting("first", "2023-12-01", "2024-02-02", amount=8),
    ]
    return write_feeds(tmp_path / "feeds", {LEDGER: rows})


def test_summary_recovers_from_interruption_before_each_publish(
    spark, store, busy_day, monkeypatch
):
    job_args = spark, busy_day, store.root
    batch_table = store.table(TableSpec("summary_ledger_batch", "load_no int"))
    for load_no in (1, 2, 3):
        run_summary_until_publish(
            monkeypatch, job_args, "batch", batch_table.revision().number + load_no
        )
        run_summary_until_publish(monkeypatch, job_args, "daily", load_no)
        run_summary_until_publish(monkeypatch, job_args, "event", load_no)
    summary_df = late_events.daily_summary_refresh(*job_args).orderBy("date_sk")
    metrics_df = summary_df.select("txn_count", "amount", "changed_batch")
    assert collect_tuples(metrics_df) == [(2, 12, 3), (1, 2, 2)]


def test_interrupted_summary_resumes_with_different_load_schedule(
    spark, store, busy_day, monkeypatch
):
    job_args = spark, busy_day, store.root
    run_summary_until_publish(monkeypatch, job_args, "event", 2)
    summary_df = late_events.daily_summary_refresh(
        *job_args, successive_loads(at("2024-03-01"))
    )
    assert collect_tuples(
        summary_df.orderBy("date_sk").select("txn_count", "amount")
    ) == [(2, 12), (1, 2)]
