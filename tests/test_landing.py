"""Tests for raw-layer ingestion of rows, CSV files and feeds. Invalid records are synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest

from starwright.bank.feeds import ALL_FEEDS, CHANNELS, CODES, CUSTOMERS, LEDGER
from starwright.bank.raw.dictionaries import combine_dictionaries, split_dictionaries
from starwright.bank.raw.landing import land_customer_files, raw_layer_load
from starwright.sources.feeds import Feeds
from starwright.sources.landing import (
    AuditMetadata,
    land_rows,
    quarantine_table_spec,
    write_csv_files,
)
from starwright.sources.tables import SchemaError
from tests.awkward_feeds import write_edge_case_feeds
from tests.building import at, make_df, write_feeds
from tests.comparing import row_multiset, collect_tuples

NOW = at("2024-03-01")
HEADER = "customer_id,legal_name,birth_date,gender_code,segment_code,status_code,created_at,updated_at"

TEXTS = [
    *(None, "", " ", "  both  ", "\t", "\N{IDEOGRAPHIC SPACE}", "null", "\\N", "#note"),
    *(
        ",",
        '"',
        '""',
        'a "b", c',
        "\\",
        '\\"',
        "ends\\",
        "\n",
        "\r",
        "a\r\nb",
        "\n\n",
        "\0",
    ),
    *(
        "ﾔﾏﾀﾞ",
        "か\N{COMBINING KATAKANA-HIRAGANA VOICED SOUND MARK}",
        "\U00020bb7",
        "\ufeffx",
    ),
    "long " * 5000,
]


def test_csv_round_trip_preserves_edge_case_strings(any_session, tmp_path):
    created_at = at("2023-11-05T04:15:00.000001")
    rows = [
        (text or "id", text, date(1, 1, 1), None, "", text, created_at, None)
        for text in TEXTS
    ]
    write_csv_files(make_df(any_session, CUSTOMERS.ddl, rows), str(tmp_path / "files"))
    landed_df = land_customer_files(any_session, str(tmp_path / "files"))
    result_df = landed_df.select(*HEADER.split(","), "outcome")
    assert row_multiset(result_df) == {(*row, "landed"): 1 for row in rows}


def test_quarantines_invalid_records_with_reason(spark, store, tmp_path):
    lines = [
        "C1,Good,2000-01-31,,,,2024-01-01T09:00:00+09:00,",
        ",No key,never,,,,,",
        "C3,Bad date,2000-02-30,F,,,,",
        "C4,Bad time,,,,,soon,2024-01-01 00:00:00",
        "C5,Too short",
    ]
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *lines]))
    landed_df = land_customer_files(spark, str(tmp_path / "a.csv"), store.root, NOW)

    result_df = landed_df.select(
        "legal_name", "gender_code", "created_at", "updated_at", "outcome"
    )
    assert set(collect_tuples(result_df)) == {
        ("Good", None, at("2024-01-01"), None, "landed"),
        ("No key", None, None, None, "missing_key"),
        ("Bad date", "F", None, None, "bad_value"),
        ("Bad time", None, None, at("2024-01-01"), "bad_value"),
        ("Too short", None, None, None, "bad_value"),
    }
    audit_df = landed_df.select("_ingested_at", "_source_system", "_file_name")
    assert set(collect_tuples(audit_df)) == {(NOW, "core", "a.csv")}
    assert store.table(CUSTOMERS).read().count() == 1
    quarantined_df = (
        store.table(quarantine_table_spec(CUSTOMERS)).read().select("_raw_record")
    )
    assert {text.strip() for (text,) in collect_tuples(quarantined_df)} == set(
        lines[1:]
    )


def test_ingests_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        f"{HEADER}\r\nC1,,,,,,,2024-01-01T00:00:00Z\r\n".encode()
    )
    landed_df = land_customer_files(spark, str(tmp_path / "a.csv"), lineSep="\r\n")
    assert collect_tuples(landed_df.select("updated_at", "outcome")) == [
        (at("2024-01-01"), "landed")
    ]


def test_rejects_csv_with_mismatched_header(spark, tmp_path):
    swapped_header = HEADER.replace(
        "gender_code,segment_code", "segment_code,gender_code"
    )
    (tmp_path / "a.csv").write_text(f"{swapped_header}\nC1,,,VIP,F,,,\n")
    with pytest.raises(Exception, match="header does not conform"):
        land_customer_files(spark, str(tmp_path / "a.csv"))


def test_land_rows_matches_columns_by_name_and_fills_missing_with_null(spark, store):
    table = store.table(CHANNELS)
    audit = AuditMetadata("test", NOW)
    land_rows(
        table,
        make_df(spark, "active_flag boolean, channel_code string", [(True, "A")]),
        audit,
    )
    assert collect_tuples(table.read()) == [("A", None, None, None, True, NOW)]
    with pytest.raises(SchemaError, match="no column colour"):
        land_rows(
            table, make_df(spark, "channel_code string, colour string", []), audit
        )


def test_reloaded_raw_layer_matches_source_feeds(spark, store, tmp_path):
    raw_layer_load(spark, write_edge_case_feeds(tmp_path / "old", seed=2), store.root)
    source = write_edge_case_feeds(tmp_path / "new", seed=3)
    raw_layer_load(spark, source, store.root)
    source_feeds = Feeds(spark, source)
    raw_feeds = Feeds(spark, store.root)
    for spec in ALL_FEEDS:
        assert row_multiset(raw_feeds.rows(spec)) == row_multiset(
            source_feeds.rows(spec)
        )
        raw_feeds.check(spec)
    query_args = (LEDGER, "event_ts", at("2024-01-31T00:05"), ["amount"])
    assert row_multiset(raw_feeds.latest_after(*query_args)) == row_multiset(
        source_feeds.latest_after(*query_args)
    )


def test_raw_load_fails_on_schema_mismatch(spark, tmp_path):
    mismatched_spec = replace(
        CHANNELS, ddl=CHANNELS.ddl.replace("active_flag boolean", "active_flag int")
    )
    with pytest.raises(SchemaError, match="active_flag int"):
        raw_layer_load(spark, write_feeds(tmp_path, {mismatched_spec: []}))


def test_raw_load_fails_on_null_key_and_preserves_existing_rows(spark, store, tmp_path):
    valid_row, null_key_row = (
        {"channel_code": code, "_ingested_at": NOW} for code in ("APP", None)
    )
    raw_layer_load(
        spark, write_feeds(tmp_path / "good", {CHANNELS: [valid_row]}), store.root
    )
    with pytest.raises(Exception, match="channel_code must not be null"):
        raw_layer_load(
            spark, write_feeds(tmp_path / "bad", {CHANNELS: [null_key_row]}), store.root
        )
    assert store.table(CHANNELS).read().count() == 1


def test_split_and_combine_dictionaries_round_trip(spark, tables):
    feeds = Feeds(spark, tables("sf0.001"))
    columns = ["code_set", "code_value", "code_name"]
    combined_df = combine_dictionaries(split_dictionaries(feeds))
    assert row_multiset(combined_df.select(columns)) == row_multiset(
        feeds.latest(CODES, "code_name").select(columns)
    )
