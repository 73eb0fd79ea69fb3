"""Derive staging columns without dropping any input rows or triggering a shuffle."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    datediff,
    floor,
    get,
    lit,
    posexplode,
    substr,
    when,
)

from starwright.bank.events import CREDIT_TYPES, DEBIT_TYPES, route_code
from starwright.bank.feeds import LEDGER, TRANSFERS
from starwright.bank.schedule import LOAD_TIME
from starwright.bank.star import CALENDAR
from starwright.functions import scalars, times
from starwright.functions.keys import fingerprint
from starwright.functions.money import subtract_exact, coalesce_zero, safe_divide
from starwright.sources.feeds import Feeds
from starwright.sources.tables import INGESTED_AT

OPENING_HOUR = timedelta(hours=9)
POSTING_DEADLINE = timedelta(minutes=30)
ACCOUNT_NUMBER_WIDTH = 12


def scalar_conditional(spark: SparkSession, source: str) -> DataFrame:
    """Stage ledger rows with defaults, transaction direction, safe casts and ordered timestamps."""
    txn_type = col("txn_type_code")
    event_ts = col("event_ts")
    posted_ts = col("posted_ts")
    direction = when(txn_type.isin(*CREDIT_TYPES), "in").when(
        txn_type.isin(*DEBIT_TYPES), "out"
    )
    ledger = Feeds(spark, source).rows(LEDGER)
    return ledger.select(
        "txn_id",
        INGESTED_AT,
        coalesce_zero("fee_amount").alias("fee_or_zero"),
        direction.otherwise("other").alias("direction"),
        ((col("channel_code") == "ATM") & (col("fee_amount") > 0)).alias(
            "charged_at_atm"
        ),
        scalars.parse_digits(col("counterparty_account")).alias("counterparty_number"),
        scalars.round_to_long(col("amount")).alias("whole_amount"),
        scalars.strict_least(event_ts, posted_ts).alias("earlier_ts"),
        scalars.strict_greatest(event_ts, posted_ts).alias("later_ts"),
    )


def scalar_string(spark: SparkSession, source: str) -> DataFrame:
    """Stage transfers with masked and padded account numbers, a route code and a fingerprint."""
    dest_account = col("dest_account_id")
    key_text = concat(
        "transfer_id", lit("|"), times.format_utc_timestamp("initiated_ts")
    )
    transfers = Feeds(spark, source).rows(TRANSFERS)
    return transfers.select(
        "transfer_id",
        INGESTED_AT,
        substr("debit_account_id", lit(3)).alias("account_digits"),
        scalars.mask_except_last_four(dest_account).alias("masked_dest"),
        scalars.zero_pad(dest_account, ACCOUNT_NUMBER_WIDTH).alias("padded_dest"),
        route_code().alias("route_code"),
        key_text.alias("key_text"),
        fingerprint(key_text).alias("fingerprint"),
    )


def scalar_datetime(
    spark: SparkSession, source: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Stage ledger rows with UTC date parts, deadlines and age in days as of the load date."""
    event_date = times.utc_day("event_ts")
    due_ts = times.shift_timestamp("event_ts", POSTING_DEADLINE)
    ledger = Feeds(spark, source).rows(LEDGER)
    return ledger.select(
        "txn_id",
        INGESTED_AT,
        event_date.alias("date_sk"),
        *times.calendar_parts(event_date),
        date_add(event_date, CALENDAR.horizon.days).alias("horizon_date"),
        times.shift_timestamp(times.utc_midnight(event_date), OPENING_HOUR).alias(
            "nine_oclock_ts"
        ),
        due_ts.alias("posting_due_ts"),
        (col("posted_ts") > due_ts).alias("posted_late"),
        datediff(times.utc_day(times.instant(load_time)), event_date)
        .cast("long")
        .alias("age_days"),
    )


def scalar_math_array(spark: SparkSession, source: str) -> DataFrame:
    """Explode each ledger row into amount, fee and net rows with rounded and binned values."""
    amount = col("amount")
    fee = col("fee_amount")
    value = col("measure_value")
    measures = {"amount": amount, "fee": fee, "net": subtract_exact(amount, fee)}
    exploded_measures = posexplode(array(*measures.values())).alias(
        "line_no", "measure_value"
    )
    ledger = Feeds(spark, source).rows(LEDGER)
    return ledger.select("txn_id", INGESTED_AT, amount, exploded_measures).select(
        "txn_id",
        INGESTED_AT,
        "line_no",
        get(lit(list(measures)), "line_no").alias("measure_name"),
        value,
        F.abs(value).alias("magnitude"),
        F.round(value, 2).cast("decimal(38,2)").alias("rounded_value"),
        floor(value, -3).cast("decimal(38,0)").alias("band_start"),
        safe_divide(value, amount).alias("share"),
    )
