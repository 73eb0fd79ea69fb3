"""Tests that reports with a SQL equivalent match DuckDB and native reports avoid Python UDFs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from starwright.llm import queries
from starwright.plain_sql import plain_sql
from tests.comparing import assert_rows_equal, run_sql


@pytest.mark.parametrize(
    "report",
    [
        queries.exact_copies,
        queries.near_copies,
        queries.texts_without_boilerplate,
        queries.url_verdicts,
    ],
)
def test_report_matches_reference_sql(spark, tables, report):
    assert_rows_equal(
        report(spark, tables("sf0.01")), run_sql(plain_sql(report), tables("sf0.01"))
    )


@pytest.mark.parametrize(
    "report", [queries.exact_copies, queries.url_verdicts, queries.quality_verdicts]
)
def test_native_report_plans_have_no_python_operators(
    spark, tables, monkeypatch, capsys, report
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    report(spark, tables("sf0.001")).explain()
    assert not re.search(
        "Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
