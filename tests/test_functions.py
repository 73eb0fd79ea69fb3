"""Tests for column expressions in UTC and in a session time zone with daylight saving time."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from starwright.functions import money, scalars, times
from starwright.functions.keys import member_key, version_key
from tests.building import at, make_df
from tests.comparing import collect_tuples


def test_time_functions_ignore_session_time_zone(any_session):
    timestamps = [
        "2024-01-31T15:30:00",
        "2023-11-05T04:15:00.999999",
        "1969-12-31T23:59:59.5",
    ]
    result_df = make_df(
        any_session, "t timestamp", [*([at(text)] for text in timestamps), [None]]
    ).select(
        times.utc_day("t"),
        times.local_day("t", "Asia/Tokyo"),
        times.local_hour("t", "Asia/Tokyo"),
        times.format_utc_timestamp("t"),
        times.floor_time("t", timedelta(hours=1)),
    )
    assert collect_tuples(result_df) == [
        (
            date(2024, 1, 31),
            date(2024, 2, 1),
            0,
            "2024-01-31 15:30:00",
            at("2024-01-31T15:00"),
        ),
        (
            date(2023, 11, 5),
            date(2023, 11, 5),
            13,
            "2023-11-05 04:15:00",
            at("2023-11-05T04:00"),
        ),
        (
            date(1969, 12, 31),
            date(1970, 1, 1),
            8,
            "1969-12-31 23:59:59",
            at("1969-12-31T23:00"),
        ),
        (None,) * 5,
    ]


def test_timestamp_ntz_in_dst_gap_is_interpreted_as_utc(any_session):
    df = make_df(any_session, "t timestamp_ntz", [[datetime(2024, 3, 10, 2, 30, 0, 1)]])
    result_df = df.select(
        times.ntz_to_utc("t"), times.format_utc_timestamp(times.ntz_to_utc("t"))
    )
    assert collect_tuples(result_df) == [
        (at("2024-03-10T02:30:00.000001"), "2024-03-10 02:30:00")
    ]


def test_instant_rejects_naive_datetime():
    with pytest.raises(ValueError, match="no time zone"):
        times.instant(datetime(2024, 1, 1))


def test_subtract_exact_preserves_nine_decimal_places(spark):
    amounts = [[Decimal("123456789012345678.000000003"), Decimal("0.000000001")]]
    df = make_df(spark, "a decimal(38,9), b decimal(38,9)", amounts)
    difference_df = df.select(money.subtract_exact(col("a"), col("b")))
    assert collect_tuples(difference_df) == [(Decimal("123456789012345678.000000002"),)]


def test_subtract_exact_and_weighted_sum_handle_max_decimal_values(spark):
    max_amount = "9" * 29 + ".999999999"
    amounts = [
        [Decimal(max_amount), Decimal("0.000000001")],
        [Decimal("-0.5"), Decimal("2E28")],
    ]
    df = make_df(spark, "a decimal(38,9), b decimal(38,9)", amounts)
    expected = [(Decimal(max_amount[:-1] + "8"),), (Decimal(f"-2{'0' * 28}.5"),)]
    assert (
        collect_tuples(df.select(money.subtract_exact(col("a"), col("b")))) == expected
    )
    assert df.agg(money.weighted_sum(col("a"), lit(31))).first()[0] == 31e29


def test_surrogate_keys_match_documented_hash_of_natural_key(any_session):
    def compute_hash(text: str) -> int:
        return int(hashlib.md5(text.encode()).hexdigest()[:16], 16) % 2**63

    ids = ["a", "A", "a ", "", "\U00020bb7"]
    valid_from = times.from_unix_micros(1)
    df = make_df(any_session, "id string, t timestamp", [(i, valid_from) for i in ids])
    keys_df = df.select(member_key("id"), version_key("id", "t"))
    assert collect_tuples(keys_df) == [
        (compute_hash(i), compute_hash(f"{i}|1")) for i in ids
    ]


def test_conversions_return_null_for_invalid_input(spark):
    cases = [
        ("007", Decimal("-2.5")),
        ("1\n", Decimal(2**63)),
        ("９", None),
        ("9" * 19, Decimal(0)),
    ]
    result_df = make_df(spark, "text string, number decimal(38,9)", cases).select(
        scalars.parse_digits(col("text")),
        scalars.round_to_long(col("number")),
        scalars.zero_pad(col("text"), 4),
    )
    assert collect_tuples(result_df) == [
        (7, -3, "0007"),
        (None, None, "001\n"),
        (None, None, "000９"),
        (None, 0, "9" * 19),
    ]
