"""Convert between the unified code feed and separate reference tables (dictionaries).

Some core banking systems deliver each code set as its own reference table. `combine_dictionaries`
converts those into code feed rows, and `split_dictionaries` does the reverse.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substring_index

from starwright.bank.feeds import CODES
from starwright.operators.aggregates import union_all
from starwright.sources.feeds import Feeds

BANKS = "src_ref_bank"

# Reference table name -> (code set, {code feed column: reference table column}).
_DICTIONARIES = {
    "src_ref_currency": (
        "CURRENCY",
        {
            "code_value": "currency_code",
            "code_name": "currency_name",
            "minor_unit": "minor_unit",
        },
    ),
    "src_ref_account_type": (
        "ACCOUNT_TYPE",
        {"code_value": "account_type_code", "code_name": "account_type_name"},
    ),
    "src_ref_account_status": (
        "ACCOUNT_STATUS",
        {"code_value": "status_code", "code_name": "status_name"},
    ),
    "src_ref_prefecture": (
        "PREFECTURE",
        {"code_value": "prefecture_code", "code_name": "prefecture_name"},
    ),
    "src_ref_city": (
        "CITY",
        {
            "code_value": "city_code",
            "code_name": "city_name",
            "parent_code": "prefecture_code",
        },
    ),
    BANKS: ("BANK", {"code_value": "bank_code", "code_name": "bank_name"}),
}


def combine_dictionaries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union named reference tables into code feed rows. The bank table has one row per branch."""
    code_dfs = []
    for name, table in tables.items():
        code_set, column_mapping = _DICTIONARIES[name]
        renamed_columns = (
            col(ref_column).alias(feed_column)
            for feed_column, ref_column in column_mapping.items()
        )
        code_dfs.append(table.select(lit(code_set).alias("code_set"), *renamed_columns))
    if BANKS in tables:
        branches = tables[BANKS].dropna(subset="branch_code")
        code_dfs.append(
            branches.select(
                lit("BRANCH").alias("code_set"),
                concat("bank_code", lit("-"), "branch_code").alias("code_value"),
                col("branch_name").alias("code_name"),
                col("bank_code").alias("parent_code"),
            )
        )
    return union_all(code_dfs).distinct()


def split_dictionaries(feeds: Feeds) -> dict[str, DataFrame]:
    """Split the latest code feed rows into reference tables, keyed by table name."""
    codes = feeds.latest(CODES, "code_name", "parent_code", "minor_unit")
    tables = {
        name: codes.where(col("code_set") == code_set).select(
            *(
                col(feed_column).alias(ref_column)
                for feed_column, ref_column in column_mapping.items()
            )
        )
        for name, (code_set, column_mapping) in _DICTIONARIES.items()
    }
    branches = codes.where("code_set = 'BRANCH'").select(
        substring_index("code_value", "-", 1).alias("bank_code"),
        substring_index("code_value", "-", -1).alias("branch_code"),
        col("code_name").alias("branch_name"),
    )
    return tables | {BANKS: tables[BANKS].join(branches, "bank_code", "full")}


def bank_branch_directory(spark: SparkSession, source: str) -> DataFrame:
    """List all banks and their branches, including banks with no branches and orphan branches."""
    return split_dictionaries(Feeds(spark, source))[BANKS]
