"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from starwright.bank.feeds import APP_EVENTS, LEDGER
from starwright.jobs import discover_jobs
from starwright.operators.as_of import DEFAULT_MAX_JOINED_VERSIONS, VersionLookup
from starwright.operators.latest import greatest_per_key
from starwright.operators.skew import skew_safe_join
from starwright.sources.feeds import Feeds
from tests.building import at


@pytest.fixture
def plan(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_skew_join_splits_hot_key_against_deduplicated_dimension(spark, plan):
    session = spark.newSession()
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "50",
    }
    for option, value in options.items():
        session.conf.set(option, value)
    events_df = session.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    versions_df = session.range(3000).selectExpr("id % 1000 AS key", "id AS version")
    joined_df = skew_safe_join(
        events_df, greatest_per_key(versions_df, ["key"], ["version"]), "key"
    )
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan(joined_df)


def test_latest_applies_window_limit_before_shuffle_and_prunes_columns(
    spark, tables, plan
):
    plan_text = plan(Feeds(spark, tables("sf0.001")).latest(APP_EVENTS, "event_name"))
    assert re.search(r"row_number\(\), 1, Partial", plan_text)
    assert "screen_name" not in plan_text


def test_incremental_read_pushes_down_ingestion_time_filter(spark, tables, plan):
    feeds = Feeds(spark, tables("sf0.001"))
    plan_text = plan(
        feeds.latest_after(LEDGER, "event_ts", at("2024-02-20"), ["amount"])
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(_ingested_at,2024-02", plan_text
    )


def test_as_of_join_uses_time_buckets_only_above_version_threshold(spark, plan):
    def get_lookup_plan(num_versions: int) -> str:
        versions_df = spark.range(num_versions).selectExpr(
            "sign(id + 1) key", "timestamp_seconds(id) valid_from"
        )
        events_df = versions_df.withColumnRenamed("valid_from", "time")
        return plan(VersionLookup(versions_df, "key").attach(events_df, "key", "time"))

    assert re.search(
        r"Left keys.*_cell", get_lookup_plan(DEFAULT_MAX_JOINED_VERSIONS + 1)
    )
    assert "_cell" not in get_lookup_plan(DEFAULT_MAX_JOINED_VERSIONS)


@pytest.mark.parametrize(
    "name",
    [
        "account_snapshot",
        "check_grain",
        "deposits_by_day_channel_prefecture",
        "fee_revenue_cube",
        "high_water_mark_losses",
        "key_coverage",
        "lookup_version_as_of",
        "match_atm_location",
        "scalar_math_array",
    ],
)
def test_jobs_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, tables, plan, name
):
    plan_text = plan(discover_jobs()[name](spark, tables("sf0.001")))
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition|EvalPython", plan_text
    )
