"""Measure the events a strict high-water mark misses, and load late and corrected events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    when,
)

from starwright.bank.events import with_fact_columns, ledger_facts, process_label
from starwright.bank.feeds import LEDGER, TRANSFERS
from starwright.bank.schedule import FEBRUARY, JANUARY, MONTHLY_LOADS
from starwright.bank.star import BANK
from starwright.functions.times import MIN_TIMESTAMP, instant, utc_day
from starwright.operators.aggregates import union_all
from starwright.operators.changes import (
    apply_changes_to_totals,
    latest_row_state_spec,
    superseding,
)
from starwright.operators.dimensions import any_column_differs, join_old_and_new
from starwright.operators.incremental import get_incremental_cutoff, upsert
from starwright.operators.latest import get_latest_with_aggregates
from starwright.plans.model import Fact, fact_table, group_facts_by_feed
from starwright.session import materialize
from starwright.sources.feeds import Feeds, Load
from starwright.sources.store import Store, Table
from starwright.sources.tables import INGESTED_AT, TableSpec, literal_table, with_values

_POSTING = "account_id string, txn_type_code string, amount decimal(38,9)"

CORRECTED_LEDGER = fact_table(
    "fact_ledger",
    f"{_POSTING}, fee_amount decimal(38,9), first_batch int, last_batch int",
)
BACKFILLED_LEDGER = fact_table("fact_ledger_backfilled", f"{_POSTING}, effect string")
REREAD_TRANSFERS = fact_table(
    "fact_transfer_status",
    "debit_account_id string, amount decimal(38,9), status_code string, load_no int",
)
DAILY_SUMMARY = TableSpec(
    "summary_ledger_daily",
    "date_sk date, txn_type_code string, channel_code string, txn_count bigint, "
    "amount decimal(38,9), fee_amount decimal(38,9), changed_batch int",
    key=("date_sk", "txn_type_code", "channel_code"),
    day="date_sk",
)


def high_water_mark_losses(
    spark: SparkSession, source: str, cuts: Sequence[datetime] = (JANUARY, FEBRUARY)
) -> DataFrame:
    """Count each fact's post-cutoff arrivals by event time relative to the high-water mark.

    A strict high-water mark loads newer events and skips tied, late and null-timestamp events.
    """
    feeds = Feeds(spark, source)
    group_keys = ["fact_name", "cut_ts"]
    events = union_all(
        _read_first_arrivals(feeds, facts) for facts in group_facts_by_feed(BANK.facts)
    )
    # A placeholder row with a null arrival time keeps facts without events in the report.
    placeholders = literal_table(
        spark, [[fact.name] for fact in BANK.facts], "fact_name string"
    )
    cutoff_ts = explode(array(*map(instant, cuts)))
    events = union_all([events, placeholders]).withColumn("cut_ts", cutoff_ts)

    event_ts = col("event_ts")
    high_water_mark = col("high_water_mark")
    is_after_cutoff = col("arrived_at") >= col("cut_ts")
    max_loaded_ts = coalesce(
        F.max(when(~is_after_cutoff, event_ts)), instant(MIN_TIMESTAMP)
    )
    high_water_marks = events.groupBy(*group_keys).agg(
        max_loaded_ts.alias("high_water_mark")
    )
    return (
        events.join(broadcast(high_water_marks), group_keys, "left")
        .groupBy(*group_keys, high_water_mark)
        .agg(
            count_if(is_after_cutoff & (event_ts > high_water_mark)).alias(
                "newer_events"
            ),
            count_if(is_after_cutoff & (event_ts == high_water_mark)).alias(
                "tied_events"
            ),
            count_if(is_after_cutoff & (event_ts < high_water_mark)).alias(
                "late_events"
            ),
            count_if(is_after_cutoff & event_ts.isNull()).alias("untimed_events"),
        )
    )


def _read_first_arrivals(feeds: Feeds, facts: Sequence[Fact]) -> DataFrame:
    feed = facts[0].feed
    time_column = facts[0].time
    latest = get_latest_with_aggregates(
        feeds.rows(feed),
        feed,
        [time_column, *facts[0].where],
        arrived_at=F.min(INGESTED_AT),
    )
    fact_name = concat(lit("fact_"), process_label(facts)).alias("fact_name")
    events = latest.select(fact_name, col(time_column).alias("event_ts"), "arrived_at")
    return events.dropna(subset="fact_name")


def fact_upsert_corrections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Upsert the ledger by ingestion time, so late rows load and corrections move to their new day.

    `first_batch` and `last_batch` are the first and the last load that delivered an event.
    """

    def preserve_first_batch(existing: DataFrame, delta: DataFrame) -> DataFrame:
        return delta.drop("first_batch").join(
            existing.select("event_id", "first_batch"), "event_id"
        )

    feeds = Feeds(spark, source)
    table = Store(spark, target).table(CORRECTED_LEDGER)
    posting_columns = ("account_id", "txn_type_code")
    measures = ("amount", "fee_amount")
    for load in loads:
        delta = ledger_facts(feeds.new_in(load), *posting_columns, *measures)
        updates = with_values(delta, first_batch=load.number, last_batch=load.number)
        upsert(table, updates, preserve_first_batch)
    return table.read().select(
        "event_id",
        *posting_columns,
        "event_ts",
        "date_sk",
        *measures,
        "first_batch",
        "last_batch",
    )


def fact_load_lookback(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
    lookback: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Load transfers from the high-water mark minus `lookback` to capture late status updates.

    `load_no` is the last load that wrote a row. Events older than the lookback window are skipped.
    """
    feeds = Feeds(spark, source)
    table = Store(spark, target).table(REREAD_TRANSFERS)
    for load in loads:
        orders = feeds.seen_by(load).latest_after(
            TRANSFERS,
            "initiated_ts",
            get_incremental_cutoff(table, lookback),
            ["debit_account_id", "amount", "status_code"],
        )
        upsert(
            table,
            with_fact_columns(orders, TRANSFERS).withColumn(
                "load_no", lit(load.number)
            ),
        )
    return table.read()


def fact_backfill_month(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    start: datetime = JANUARY,
    end: datetime = FEBRUARY,
) -> DataFrame:
    """Backfill the ledger fact's events in `[start, end)` from all rows ingested so far.

    If the target has no fact table yet, it is first initialized as of `end`. `effect` records
    whether a backfill `added`, `changed` or `kept` each row.
    """
    table = Store(spark, target).table(BACKFILLED_LEDGER)
    columns = ("account_id", "txn_type_code", "amount")
    if not table.revision().number:
        initial_facts = ledger_facts(Feeds(spark, source, until=end), *columns)
        table.replace(initial_facts.withColumn("effect", lit("kept")))
    _backfill_range(table, Feeds(spark, source), columns, start, end)
    return table.read().select(
        "event_id",
        "account_id",
        "txn_type_code",
        "event_ts",
        "date_sk",
        "amount",
        "effect",
    )


def _backfill_range(
    table: Table, feeds: Feeds, columns: Sequence[str], start: datetime, end: datetime
) -> None:
    """Upsert the latest version of each event whose stored or latest timestamp is in the range."""

    def flag_changes(existing: DataFrame, reloaded: DataFrame) -> DataFrame:
        effect = when(any_column_differs(["event_ts", *columns]), "changed").otherwise(
            col("old.effect")
        )
        joined = join_old_and_new(existing, reloaded.drop("effect"), "event_id")
        return joined.select("new.*", effect.alias("effect"))

    in_time_range = (col("event_ts") >= instant(start)) & (
        col("event_ts") < instant(end)
    )
    in_date_range = col("date_sk").between(
        utc_day(instant(start)), utc_day(instant(end))
    )
    existing_in_range = table.read().where(in_date_range & in_time_range)
    # Every event stored in the range came from a source row in the range, so rank only those ids.
    source_feeds = feeds.since_first(LEDGER, "event_ts", start)
    txn_ids = materialize(
        source_feeds.rows(LEDGER).where(in_time_range).select("txn_id").distinct(),
        "ids",
    )
    affected_events = (
        ledger_facts(source_feeds.among(txn_ids), *columns)
        .join(
            existing_in_range.selectExpr("event_id", "true AS was_inside"),
            "event_id",
            "left",
        )
        .where(col("was_inside") | in_time_range)
        .drop("was_inside")
    )
    upsert(table, affected_events.withColumn("effect", lit("added")), flag_changes)


def daily_summary_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loads: Sequence[Load] = MONTHLY_LOADS,
) -> DataFrame:
    """Incrementally maintain ledger totals by day, type and channel, without a full recompute.

    A correction subtracts its event from the old group and adds it to the new one. `changed_batch`
    is the last load that changed a group's totals. Each batch is staged before it is applied, so a
    run first replays the staged batch in case the previous run stopped, regardless of `loads`.
    """
    feeds = Feeds(spark, source)
    store = Store(spark, target)
    measures = {name: col(name) for name in ("amount", "fee_amount")}
    columns = ["txn_type_code", "channel_code", *measures]
    summary_table = store.table(DAILY_SUMMARY)
    state_table = store.table(
        latest_row_state_spec(LEDGER, "summary_ledger_event", columns)
    )
    staging_table = store.table(
        TableSpec("summary_ledger_batch", f"{state_table.spec.ddl}, load_no int")
    )

    def apply_batch(load_number: int) -> None:
        with superseding(state_table, staging_table.read()) as change:
            apply_changes_to_totals(
                summary_table,
                change,
                "txn_count",
                measures,
                {"changed_batch": load_number},
            )

    if staging_table.folders():
        apply_batch(staging_table.read().agg(F.max("load_no")).first()[0])
    for load in loads:
        staging_table.replace(
            with_values(feeds.new_in(load).rows(LEDGER), load_no=load.number)
        )
        apply_batch(load.number)
    return summary_table.read()
