"""Tests for the ML models: input correctness, holdout accuracy, and absence of target leakage."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from starwright.bank.analytics import models
from starwright.bank.analytics.models import (
    account_inactivity_model,
    atm_cash_forecast,
    customer_behaviour_segments,
    transfer_failure_model,
)
from starwright.bank.feeds import ATM_TRANSACTIONS, LEDGER, TRANSFERS
from tests.building import at, write_feeds
from tests.comparing import assert_rows_equal, collect_tuples, run_bank_sql


def compute_pairwise_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return ROC AUC: the fraction of positive/negative pairs ranked correctly; ties count half."""
    positives = labels.sum()
    negatives = (~labels).sum()
    assert min(positives, negatives) >= 30
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_customer_segments_are_compact_and_non_empty(spark, tables, scale):
    segments = customer_behaviour_segments(spark, tables(scale)).toArrow()
    expected_sql = """
        SELECT customer_id, count(*) FILTER (process_name = 'deposit') AS deposit_count,
            count(*) FILTER (process_name = 'withdrawal') AS withdrawal_count,
            count(*) FILTER (process_name = 'transfer') AS transfer_count,
            count(*) FILTER (process_name = 'balance_view') AS view_count
        FROM business_events WHERE process_name != 'account_open' AND customer_id IS NOT NULL
        GROUP BY ALL
    """
    assert_rows_equal(
        segments.drop_columns("segment_no"), run_bank_sql(expected_sql, tables(scale))
    )

    pdf = segments.to_pandas()
    points = np.log1p(pdf.filter(like="_count").to_numpy())
    labels = pdf["segment_no"].to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * points.var(
        axis=0
    ).sum() * len(points)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_failed_transfers_score_higher(spark, tables, scale):
    scored = transfer_failure_model(spark, tables(scale)).toArrow()
    expected_sql = """
        SELECT transfer_id, CASE status_code WHEN 'FAILED' THEN true WHEN 'SETTLED' THEN false END
            AS failed
        FROM transfers WHERE initiated_ts >= '2024-02-01'
    """
    assert_rows_equal(
        scored.drop_columns("failure_score"), run_bank_sql(expected_sql, tables(scale))
    )
    pdf = scored.to_pandas()
    assert pdf["failure_score"].between(0, 1).all()
    labeled = pdf.dropna()
    assert (
        compute_pairwise_auc(labeled["failed"].astype(bool), labeled["failure_score"])
        >= 0.7
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_inactive_accounts_score_higher(spark, tables, scale):
    scored = account_inactivity_model(spark, tables(scale)).toArrow()
    expected_sql = """
        SELECT account_id, count(*) FILTER (month = '2024-01-01') AS january_events,
            max(event_ts) FILTER (month = '2024-01-01') AS last_event_ts,
            count(*) FILTER (month = '2024-02-01') = 0 AS went_quiet
        FROM (SELECT *, date_trunc('month', event_ts) AS month FROM ledger)
        WHERE txn_type_code IN ('DEPOSIT', 'WITHDRAWAL')
        GROUP BY ALL HAVING january_events > 0
    """
    assert_rows_equal(
        scored.drop_columns("quiet_score"), run_bank_sql(expected_sql, tables(scale))
    )
    pdf = scored.to_pandas()
    assert pdf["quiet_score"].between(0, 1).all()
    assert compute_pairwise_auc(pdf["went_quiet"], pdf["quiet_score"]) >= 0.7


def test_cash_forecast_beats_site_average_baseline(spark, tables):
    forecast = atm_cash_forecast(spark, tables("sf0.1")).toArrow()
    baseline_sql = """
        WITH taken AS (
            SELECT atm_location_id, atm_txn_ts::DATE AS date_sk, amount FROM atm
            WHERE atm_txn_type_code = 'CASH_WITHDRAWAL' AND amount IS NOT NULL
        ),
        site_days AS (
            SELECT atm_location_id, sum(amount)::DOUBLE / 62 AS average,
                DATE '2024-02-01' + unnest(range(29))::INTEGER AS date_sk
            FROM taken
            WHERE date_sk BETWEEN '2023-12-01' AND '2024-01-31' AND atm_location_id IS NOT NULL
            GROUP BY atm_location_id
        )
        SELECT atm_location_id, date_sk, coalesce(sum(amount), 0) AS actual_amount, average
        FROM site_days LEFT JOIN taken USING (atm_location_id, date_sk)
        GROUP BY ALL
    """
    baseline = run_bank_sql(baseline_sql, tables("sf0.1"))
    assert_rows_equal(
        forecast.drop_columns("forecast_amount"), baseline.drop_columns("average")
    )

    pdf = (
        forecast.to_pandas()
        .merge(baseline.to_pandas())
        .astype({"actual_amount": float})
    )
    assert (
        np.isfinite(pdf["forecast_amount"]).all()
        and (pdf["forecast_amount"] >= 0).all()
    )
    for totals, max_ratio in (
        (pdf, 1.02),
        (pdf.groupby("date_sk").sum(numeric_only=True), 0.8),
    ):
        errors = (
            totals[["forecast_amount", "average"]].sub(totals["actual_amount"], axis=0)
            ** 2
        )
        assert errors["forecast_amount"].sum() <= max_ratio * errors["average"].sum()


def _make_three_month_feeds(flip_february_outcomes: bool) -> dict:
    """Build feeds with optionally flipped February outcomes, keeping model inputs unchanged."""
    ledger, transfers, atm_txns = [], [], []
    for n in range(270):
        ts = at("2023-12-01") + timedelta(hours=8 * n)
        is_flipped = flip_february_outcomes and ts >= at("2024-02-01")
        account = f"A{n // 7 if n % 2 else n % 5}{'x' if is_flipped else ''}"
        common = {
            "_ingested_at": ts,
            "account_id": account,
            "amount": Decimal(1000 + n),
        }
        ledger.append(
            common | {"txn_id": str(n), "txn_type_code": "DEPOSIT", "event_ts": ts}
        )
        status = "FAILED" if (n % 4 == 0) != is_flipped else "SETTLED"
        transfer = {"transfer_id": str(n), "initiated_ts": ts, "status_code": status}
        transfers.append(common | transfer | {"debit_account_id": "A"})
        atm_txn = {
            "atm_txn_id": str(n),
            "atm_location_id": f"S{n % 2}",
            "atm_txn_ts": ts,
        }
        txn_type = "CASH_DEPOSIT" if is_flipped else "CASH_WITHDRAWAL"
        atm_txns.append(common | atm_txn | {"atm_txn_type_code": txn_type})
    return {LEDGER: ledger, TRANSFERS: transfers, ATM_TRANSACTIONS: atm_txns}


@pytest.mark.parametrize(
    "model", [transfer_failure_model, account_inactivity_model, atm_cash_forecast]
)
def test_scores_have_no_target_leakage(spark, tmp_path, model):
    folders = [
        write_feeds(tmp_path / str(flag), _make_three_month_feeds(flag))
        for flag in (False, True)
    ]
    results = [model(spark, folder).toPandas() for folder in folders]
    *key_cols, label_col, score_col = results[0].columns
    original, flipped = (
        result.sort_values(key_cols, ignore_index=True) for result in results
    )
    assert not original[label_col].equals(flipped[label_col])
    assert np.allclose(original[score_col], flipped[score_col])


def test_single_class_training_data_falls_back_to_base_rate(spark, tmp_path):
    transfers = [
        row | {"status_code": "SETTLED"}
        for row in _make_three_month_feeds(False)[TRANSFERS]
    ]
    scores = transfer_failure_model(
        spark, write_feeds(tmp_path, {TRANSFERS: transfers})
    ).toPandas()
    assert (
        scores["failure_score"].nunique() == 1 and 0 < scores["failure_score"][0] < 0.01
    )


def test_forecast_paydays_and_holidays_are_derivable_from_training_data(tables):
    weekday_outliers_sql = """
        SELECT month(day), day(day)
        FROM (
            SELECT atm_txn_ts::DATE AS day, count(*) AS n FROM atm
            WHERE atm_txn_type_code = 'CASH_WITHDRAWAL' AND atm_txn_ts < '2024-02-01'
            GROUP BY day
        )
        QUALIFY n / median(n) OVER (PARTITION BY weekday(day)) NOT BETWEEN 0.7 AND 1.3
    """
    paydays = {(month, day) for month in (12, 1) for day in models.PAYDAYS}
    new_year_days = {(1, day + 1) for day in range(models.NEW_YEAR_DAYS)}
    outlier_days = run_bank_sql(weekday_outliers_sql, tables("sf0.1"))
    assert set(collect_tuples(outlier_days)) == paydays | new_year_days


def test_transfer_without_route_is_flagged_as_unlisted_branch(
    spark, tmp_path, monkeypatch
):
    def score_by_route(df, examples, features, label, score):
        return df.withColumn(score, df["unlisted_branch"])

    monkeypatch.setattr(models, "add_probability", score_by_route)
    transfer = {
        "transfer_id": "T",
        "initiated_ts": at("2024-02-02"),
        "_ingested_at": at("2024-02-02"),
    }
    scored = transfer_failure_model(
        spark, write_feeds(tmp_path, {TRANSFERS: [transfer]})
    )
    assert collect_tuples(scored) == [("T", None, 1)]
