"""End-to-end CLI tests, from generating source data to querying the star schema."""

from __future__ import annotations

import re

import pytest

from starwright.bank.feeds import APP_EVENTS
from starwright.bank.star import BANK
from starwright.cli import main
from starwright.orders.sales import ORDER_STAR_CONFIG_PATH
from starwright.sources.feeds import Feeds
from tests.building import at
from tests.comparing import row_multiset


def test_generated_bank_data_loads_with_all_keys_resolved(spark, tmp_path, capsys):
    raw_dir = str(tmp_path / "raw")
    star_dir = str(tmp_path / "star")
    main(["generate", "--target", raw_dir, "--customers", "20"])
    assert re.search(r"src_core_transaction\s*\|800\s*\|800", capsys.readouterr().out)

    main(
        [
            "refresh",
            "--source",
            raw_dir,
            "--target",
            star_dir,
            "--load-time",
            "2025-09-01",
        ]
    )
    main(["audit", "--target", star_dir])
    resolved_count_sql = """
        SELECT count(*) FROM fact_transfer
        JOIN dim_customer USING (customer_sk) JOIN dim_account USING (account_sk)
        WHERE city_name IS NOT NULL AND currency_name = 'Yen' AND channel_sk != 0
    """
    main(["sql", "--target", star_dir, resolved_count_sql])
    assert re.search(
        r"No rule is broken.*\|200\s*\|", capsys.readouterr().out, re.DOTALL
    )


def test_refresh_with_model_file_loads_extracts_without_timestamps(
    spark, tables, store, capsys
):
    star_args = ["--model", str(ORDER_STAR_CONFIG_PATH), "--target", store.root]
    for _ in range(2):
        main(["refresh", "--source", tables("sf0.001"), *star_args])
    main(["sql", *star_args, "SELECT count(*) FROM fact_order"])
    order_count = spark.read.parquet(f"{tables('sf0.001')}/orders.parquet").count()
    assert re.search(rf"\|{order_count}\s*\|", capsys.readouterr().out)


def test_run_writes_job_output(spark, tables, tmp_path):
    output_dir = str(tmp_path / "days")
    args = [
        "--source",
        tables("sf0.001"),
        "--load-time",
        "2024-01-01",
        "--output",
        output_dir,
    ]
    main(["run", "dim_date", *args])
    assert (
        str(spark.read.parquet(output_dir).agg({"date_sk": "max"}).first()[0])
        == "2024-01-31"
    )


def test_stream_ingests_exactly_once_across_restarts(spark, store, tables, tmp_path):
    events_df = Feeds(spark, tables("sf0.001")).rows(APP_EVENTS)
    events_df.write.parquet(str(tmp_path / "inbox" / f"{APP_EVENTS.name}.parquet"))
    for _ in range(2):
        main(
            [
                "stream",
                "raw-landing",
                "--inbox",
                str(tmp_path / "inbox"),
                "--target",
                store.root,
            ]
        )
    assert row_multiset(Feeds(spark, store.root).rows(APP_EVENTS)) == row_multiset(
        events_df
    )


def test_lists_jobs_and_reports_usage_errors(capsys):
    main(["jobs"])
    assert "warehouse_full_build" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="There is no job"):
        main(["run", "nothing", "--source", "."])
    with pytest.raises(SystemExit, match="takes no target"):
        main(["run", "check_grain", "--source", ".", "--target", "."])


def test_repair_resolves_streamed_fact_keys_for_late_arriving_dimensions(
    spark, tables, store, tmp_path, capsys
):
    feeds = Feeds(spark, tables("sf0.001"), since=at("2024-02-27"))
    for feed in {fact.feed for fact in BANK.facts}:
        feeds.rows(feed).write.parquet(str(tmp_path / "inbox" / f"{feed.name}.parquet"))
    star_args = ["--target", store.root, "--customer-deletions"]
    any_resolved_sql = "SELECT any(account_sk != 0) FROM fact_deposit"
    main(["follow", *star_args, "--inbox", str(tmp_path / "inbox")])
    main(["refresh", *star_args, "--source", feeds.root, "--no-facts"])
    main(["sql", *star_args, any_resolved_sql])
    main(["repair", *star_args])
    main(["sql", *star_args, any_resolved_sql])
    assert re.search(r"\|false.*\|true", capsys.readouterr().out, re.DOTALL)
