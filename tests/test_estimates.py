"""Tests that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from math import ceil, floor

import pytest

from starwright.bank.analytics import estimates
from starwright.bank.feeds import EVENT_FEEDS, TRANSFERS
from starwright.operators.sketches import frequent_values
from tests.awkward_feeds import write_edge_case_feeds
from tests.comparing import collect_tuples, run_bank_sql


@pytest.fixture(scope="module", params=["provided", "awkward"])
def source(request, spark, tables, tmp_path_factory) -> str:
    if request.param == "provided":
        return tables("sf0.1")
    return write_edge_case_feeds(tmp_path_factory.mktemp("awkward"), seed=5)


def test_approx_active_customers_within_five_percent(spark, source):
    exact_sql = """
        SELECT period_kind, period_start, count(*), count(DISTINCT customer_id)
        FROM (
            SELECT customer_id, unnest(['day', 'month', 'all']) AS period_kind,
                unnest([event_ts::DATE, date_trunc('month', event_ts)::DATE, NULL]) AS period_start
            FROM event_rows
            WHERE feed != 'accounts' AND customer_id IS NOT NULL AND event_ts IS NOT NULL
        )
        GROUP BY ALL
    """
    expected = sorted(collect_tuples(run_bank_sql(exact_sql, source)))
    actual = sorted(collect_tuples(estimates.approx_active_customers(spark, source)))
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in expected
    ]


def test_approx_quantiles_within_rank_error(spark, source):
    exact_sql = """
        SELECT txn_type_code, channel_code, list(amount ORDER BY amount) FROM ledger
        WHERE txn_type_code IN ('DEPOSIT', 'WITHDRAWAL') AND amount IS NOT NULL GROUP BY ALL
    """
    amounts_by_group = {
        row[:2]: row[2] for row in collect_tuples(run_bank_sql(exact_sql, source))
    }
    actual = collect_tuples(estimates.approx_amount_quantiles(spark, source))
    assert len(actual) == len(amounts_by_group)
    for txn_type, channel, count, min_amount, max_amount, *quantiles in actual:
        amounts = amounts_by_group[txn_type, channel]
        assert (count, min_amount, max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(floor((probability - 0.002) * count), 1)
            max_rank = min(ceil((probability + 0.002) * count + 1), count)
            assert (
                float(amounts[min_rank - 1]) <= estimate <= float(amounts[max_rank - 1])
            )


def test_approx_hot_keys_reports_all_frequent_keys_and_no_rare_keys(spark, source):
    reported = {
        row[:3]: row[3:]
        for row in collect_tuples(estimates.approx_hot_keys(spark, source))
    }
    for feed in EVENT_FEEDS:
        account_col = "debit_account_id" if feed is TRANSFERS else "account_id"
        for key_type, column in (("account", account_col), ("customer", "customer_id")):
            exact_sql = f"SELECT {column}, count(*) FROM {feed.name} WHERE {column} NOTNULL GROUP BY 1"
            counts = dict(collect_tuples(run_bank_sql(exact_sql, source)))
            total = sum(counts.values())
            for key, count in counts.items():
                stats = reported.pop((feed.name, key_type, key), None)
                if stats is None:
                    assert count < 0.005 * total
                else:
                    assert count >= 0.0025 * total
                    assert stats == (total, pytest.approx(count, abs=0.0025 * total))
    assert not reported


def test_frequent_values_stays_accurate_beyond_sketch_capacity(spark):
    value_expr = "CASE WHEN id % 200 = 0 THEN 'hot' WHEN id % 500 = 1 THEN 'warm' ELSE string(id) END"
    df = spark.range(400_000, numPartitions=16).selectExpr(
        "'feed' AS name", f"{value_expr} AS value"
    )
    actual = collect_tuples(frequent_values(df, ["name"], "value", share=0.005))
    assert actual == [("feed", 400_000, "hot", pytest.approx(2000, abs=500))]
