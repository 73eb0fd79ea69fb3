"""Read the bank's business events directly from the feeds into a common reporting schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, when

from starwright.bank.feeds import ADDRESSES, CHANNELS, LEDGER
from starwright.bank.star import UNKNOWN_CHANNEL
from starwright.functions.money import subtract_exact, coalesce_zero, total
from starwright.functions.times import utc_day
from starwright.operators.aggregates import union_all
from starwright.operators.as_of import VersionLookup
from starwright.operators.skew import skew_safe_join
from starwright.plans.facts import is_event
from starwright.plans.model import Fact, group_facts_by_feed
from starwright.sources.feeds import Feeds
from starwright.sources.tables import TableSpec

# Transaction types that credit or debit a balance. Other types are not postings.
CREDIT_TYPES = ("DEPOSIT", "TRANSFER_IN", "INTEREST")
DEBIT_TYPES = ("WITHDRAWAL", "TRANSFER_OUT", "FEE")

POSTING_COLUMNS = ("account_id", "txn_type_code", "amount", "fee_amount")


def get_process_name(fact: Fact) -> str:
    """Return the name of the business process that a fact records, such as `deposit`."""
    return fact.name.removeprefix("fact_")


def process_label(facts: Sequence[Fact]) -> Column:
    """Return a latest feed row's process name among facts sharing the feed, or null if unmatched."""
    return coalesce(*(when(is_event(fact), get_process_name(fact)) for fact in facts))


def business_events(feeds: Feeds, facts: Sequence[Fact], *columns: str) -> DataFrame:
    """Return the latest record of each event for the given facts, labelled with `process_name`.

    `columns` use star schema names: `event_id`, `event_ts`, a dimension's natural key or a feed
    column. Columns missing from a process are null.
    """
    return union_all(
        _read_labelled_events(feeds, feed_facts, columns)
        for feed_facts in group_facts_by_feed(facts)
    )


def _read_labelled_events(
    feeds: Feeds, facts: Sequence[Fact], columns: Sequence[str]
) -> DataFrame:
    first_fact = facts[0]
    column_mapping = {name: name for name in first_fact.feed.columns}
    column_mapping |= {"event_id": first_fact.feed.key[0], "event_ts": first_fact.time}
    column_mapping |= {
        lookup.dimension.keys.natural: lookup.column
        for lookup in first_fact.lookups
        if lookup.column
    }
    constant_keys = {
        lookup.dimension.keys.natural: lookup.member for lookup in first_fact.lookups
    }
    source_cols = [column_mapping[name] for name in columns if name in column_mapping]
    latest_events = feeds.latest(
        first_fact.feed, *source_cols, *(name for fact in facts for name in fact.where)
    )
    select_exprs = [
        column_mapping.get(name) or lit(constant_keys.get(name)) for name in columns
    ]
    labelled_events = latest_events.select(process_label(facts), *select_exprs).toDF(
        "process_name", *columns
    )
    return labelled_events.dropna(subset="process_name")


def is_process(fact: Fact) -> Column:
    """Return a predicate matching the `business_events` rows that belong to `fact`."""
    return col("process_name") == get_process_name(fact)


def counts_by_process(facts: Sequence[Fact]) -> list[Column]:
    """Build count aggregates over `business_events`, such as `deposit_count` and `view_count`."""
    return [
        count_if(is_process(fact)).alias(f"{_get_metric_prefix(fact)}_count")
        for fact in facts
    ]


def amounts_by_process(facts: Sequence[Fact]) -> list[Column]:
    """Build sum aggregates such as `deposit_amount` for facts with an `amount` column."""
    return [
        total(when(is_process(fact), col("amount"))).alias(
            f"{_get_metric_prefix(fact)}_amount"
        )
        for fact in facts
        if "amount" in fact.table.columns
    ]


def _get_metric_prefix(fact: Fact) -> str:
    return fact.name.rpartition("_")[2]


def with_fact_columns(events: DataFrame, feed: TableSpec) -> DataFrame:
    """Rename a feed's key and event time columns to `event_id` and `event_ts`, and add `date_sk`."""
    renamed_events = events.withColumnsRenamed(
        {feed.key[0]: "event_id", feed.day_of: "event_ts"}
    )
    return renamed_events.withColumn("date_sk", utc_day("event_ts"))


def ledger_facts(feeds: Feeds, *columns: str) -> DataFrame:
    """Return the latest record of every ledger event, of any type, as fact rows with `columns`."""
    return with_fact_columns(feeds.latest(LEDGER, "event_ts", *columns), LEDGER)


def route_code() -> Column:
    """Build the branch lookup key for an order's destination; null if either part is null."""
    return concat("dest_bank_code", lit("-"), "dest_branch_code")


def normalize_channel_code(df: DataFrame, feeds: Feeds) -> DataFrame:
    """Default `channel_code` to the unknown channel if null or missing from the reference table."""
    known_channels = feeds.ids(CHANNELS).withColumn("_listed", col("channel_code"))
    normalized_code = coalesce("_listed", lit(UNKNOWN_CHANNEL))
    return (
        skew_safe_join(df, known_channels, "channel_code")
        .withColumn("channel_code", normalized_code)
        .drop("_listed")
    )


def with_prefecture_as_of_event(events: DataFrame, feeds: Feeds) -> DataFrame:
    """Add `prefecture_code` from the customer's latest address change at or before the event."""
    address_lookup = VersionLookup(
        feeds.latest(ADDRESSES, "prefecture_code"), "customer_id"
    )
    return address_lookup.attach(events, "customer_id", "event_ts")


def postings(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to credits and debits and add `net_flow`, the signed amount minus the fee."""
    txn_type = col("txn_type_code")
    amount = coalesce_zero("amount")
    signed_amount = when(txn_type.isin(*CREDIT_TYPES), amount).otherwise(-amount)
    return ledger.where(txn_type.isin(*CREDIT_TYPES, *DEBIT_TYPES)).withColumn(
        "net_flow", subtract_exact(signed_amount, coalesce_zero("fee_amount"))
    )
