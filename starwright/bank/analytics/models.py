"""ML models trained on fact data, without leakage from the scoring period."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    dayofmonth,
    dayofyear,
    expm1,
    expr,
    greatest,
    lit,
    log,
    log1p,
)

from starwright.bank.events import business_events, counts_by_process, route_code
from starwright.bank.feeds import ATM_TRANSACTIONS, CODES, TRANSFERS
from starwright.bank.schedule import FEBRUARY, LOCAL_ZONE
from starwright.bank.star import ACTIVITY_FACTS, DEPOSIT, WITHDRAWAL
from starwright.functions import times
from starwright.functions.money import coalesce_zero
from starwright.operators.aggregates import sum_by, union_all
from starwright.operators.calendar import expand_days
from starwright.operators.learning import (
    assign_kmeans_clusters,
    add_linear_prediction,
    add_probability,
)
from starwright.plans.dimensions import enrich
from starwright.plans.model import AttributeJoin
from starwright.session import materialize
from starwright.sources.feeds import Feeds
from starwright.sources.tables import with_values

# Salaries are paid on the 25th, and the first three days of the year are business holidays.
PAYDAYS = (25, 26, 27)
NEW_YEAR_DAYS = 3

# Pseudo-count used to shrink each site's mean withdrawal amount towards the global mean.
PRIOR_WITHDRAWAL_COUNT = 20


def customer_behaviour_segments(
    spark: SparkSession, source: str, segments: int = 5
) -> DataFrame:
    """Cluster active customers by how often they deposit, withdraw, transfer and view a balance.

    Counts are log-scaled so that a single high-activity outlier does not get its own cluster.
    """
    events = business_events(
        Feeds(spark, source), ACTIVITY_FACTS, "customer_id"
    ).dropna()
    usage = events.groupBy("customer_id").agg(*counts_by_process(ACTIVITY_FACTS))
    usage = materialize(usage, "usage")
    features = {
        f"log_{name}": log1p(name) for name in usage.drop("customer_id").columns
    }
    clustered = assign_kmeans_clusters(
        usage.withColumns(features), list(features), segments, "segment_no"
    )
    return clustered.drop(*features)


def transfer_failure_model(
    spark: SparkSession, source: str, cut: datetime = FEBRUARY
) -> DataFrame:
    """Train a failure model on completed orders placed before `cut` and score orders from then on.

    Features use only data available at order time. `failed` is null for orders still in progress.
    """
    feeds = Feeds(spark, source)
    input_cols = (
        "amount",
        "dest_bank_code",
        "dest_branch_code",
        "dest_account_name",
        "initiated_ts",
    )
    orders = enrich(
        feeds.latest(TRANSFERS, *input_cols, "status_code").withColumn(
            "route", route_code()
        ),
        feeds,
        AttributeJoin(
            CODES, "route", {"listed_route": "code_value"}, {"code_set": "BRANCH"}
        ),
    )
    features = {
        "log_amount": log1p(F.abs(coalesce_zero("amount"))),
        "lacks_amount": col("amount").isNull().cast("double"),
        "lacks_payee_name": col("dest_account_name").isNull().cast("double"),
        "unlisted_branch": col("listed_route").isNull().cast("double"),
        "at_night": (times.local_hour("initiated_ts", LOCAL_ZONE) < 6).cast("double"),
        "bank": col("dest_bank_code"),
    }
    failed = expr(
        "CASE status_code WHEN 'FAILED' THEN true WHEN 'SETTLED' THEN false END"
    )
    orders = with_values(orders, failed=failed, **features)
    is_before_cutoff = col("initiated_ts") < times.instant(cut)
    train_df = orders.where(is_before_cutoff).dropna(subset="failed")
    scored = add_probability(
        orders.where(~is_before_cutoff),
        train_df,
        list(features),
        "failed",
        "failure_score",
    )
    return scored.select("transfer_id", "failed", "failure_score")


def account_inactivity_model(spark: SparkSession, source: str) -> DataFrame:
    """Predict February inactivity for accounts active in January, training on the prior month."""
    scored = score_inactivity(Feeds(spark, source), FEBRUARY.date())
    return scored.withColumnRenamed("event_count", "january_events")


def score_inactivity(feeds: Feeds, month: date) -> DataFrame:
    """Predict the probability that an account has no deposit or withdrawal in `month`.

    Only accounts active in the previous month are scored. Frequency, recency and activity span
    features are computed from each month's own events.
    """
    monthly_activity = (
        business_events(feeds, [DEPOSIT, WITHDRAWAL], "account_id", "event_ts")
        .withColumn(
            "months_before",
            times.calendar_months_between(times.utc_day("event_ts"), lit(month)),
        )
        .where("months_before BETWEEN 0 AND 2")
        .groupBy("account_id", "months_before")
        .agg(
            count("*").alias("event_count"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )
    monthly_activity = materialize(monthly_activity, "monthly-activity")
    active_next_month = monthly_activity.selectExpr(
        "account_id", "months_before + 1 AS months_before", "1 AS back"
    )
    first_day = times.utc_day("first_event_ts")
    last_day = times.utc_day("last_event_ts")
    weeks_inactive = datediff(F.last_day(last_day), last_day) / 7
    features = {
        "log_events": log("event_count"),
        "weeks_silent": weeks_inactive,
        "unusual_silence": weeks_inactive * log("event_count"),
        "weeks_active": datediff(last_day, first_day) / 7,
    }
    labelled_df = with_values(
        monthly_activity.join(
            active_next_month, ["account_id", "months_before"], "left"
        ),
        went_quiet=col("back").isNull(),
        **features,
    )
    scoring_df = labelled_df.where("months_before = 1")
    train_df = labelled_df.where("months_before = 2")
    scored = add_probability(
        scoring_df, train_df, list(features), "went_quiet", "quiet_score"
    )
    return scored.select(
        "account_id", "event_count", "last_event_ts", "went_quiet", "quiet_score"
    )


def atm_cash_forecast(
    spark: SparkSession, source: str, cut: datetime = FEBRUARY, training_days: int = 62
) -> DataFrame:
    """Forecast each ATM site's daily withdrawal amount from `cut` to the end of that month.

    Per-site data is too sparse to fit seasonality, so the daily withdrawal count is modelled across
    all sites, then allocated by each site's traffic share and smoothed mean amount.
    """
    forecast_start = lit(cut.date())
    train_start = lit(cut.date() - timedelta(days=training_days))
    forecast_end = F.last_day(forecast_start)
    is_before_cutoff = col("date_sk") < forecast_start
    daily_totals = _aggregate_daily_withdrawals(Feeds(spark, source))
    daily_totals = materialize(
        daily_totals.where(col("date_sk").between(train_start, forecast_end)),
        "withdrawals",
    )

    calendar = expand_days(spark.range(1), train_start, forecast_end).drop("id")
    historical_counts = daily_totals.where(is_before_cutoff).select("date_sk", "count")
    volumes = sum_by(union_all([calendar, historical_counts]), ["date_sk"])
    features = {
        **{f"weekday_{n}": times.weekday("date_sk") == n for n in range(1, 7)},
        **{f"day_{n}": dayofmonth("date_sk") == n for n in PAYDAYS},
        "new_year": dayofyear("date_sk") <= NEW_YEAR_DAYS,
        "days_passed": datediff("date_sk", train_start),
    }
    volumes = with_values(volumes, log_count=log1p("count"), **features)
    daily_forecast = add_linear_prediction(
        volumes.where(~is_before_cutoff),
        volumes.where(is_before_cutoff),
        list(features),
        "log_count",
        "estimate",
    ).select("date_sk", greatest(expm1("estimate"), lit(0)).alias("expected_count"))

    site_days = expand_days(
        _estimate_site_yen_per_withdrawal(daily_totals.where(is_before_cutoff)),
        forecast_start,
        forecast_end,
    )
    return (
        site_days.join(broadcast(daily_forecast), "date_sk")
        .join(daily_totals, ["atm_location_id", "date_sk"], "left")
        .select(
            "atm_location_id",
            "date_sk",
            coalesce_zero("amount").alias("actual_amount"),
            (col("expected_count") * col("yen_per_withdrawal")).alias(
                "forecast_amount"
            ),
        )
    )


def _aggregate_daily_withdrawals(feeds: Feeds) -> DataFrame:
    columns = ("atm_location_id", "atm_txn_type_code", "amount", "atm_txn_ts")
    return (
        feeds.latest(ATM_TRANSACTIONS, *columns)
        .where("atm_txn_type_code = 'CASH_WITHDRAWAL'")
        .dropna()
        .groupBy("atm_location_id", times.utc_day("atm_txn_ts").alias("date_sk"))
        .agg(count("*").alias("count"), F.sum("amount").alias("amount"))
    )


def _estimate_site_yen_per_withdrawal(daily_totals: DataFrame) -> DataFrame:
    """Estimate each site's expected payout per withdrawal made across all sites."""
    site_totals = sum_by(daily_totals.drop("date_sk"), ["atm_location_id"])
    total_count, total_amount = map(
        lit, site_totals.agg(F.sum("count"), F.sum("amount").cast("double")).first()
    )
    prior_amount = PRIOR_WITHDRAWAL_COUNT * total_amount / total_count
    smoothed_mean = (col("amount") + prior_amount) / (
        col("count") + PRIOR_WITHDRAWAL_COUNT
    )
    expected_amount = greatest(smoothed_mean * col("count") / total_count, lit(0))
    return site_totals.select(
        "atm_location_id", expected_amount.alias("yen_per_withdrawal")
    )
