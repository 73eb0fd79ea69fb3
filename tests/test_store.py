"""Tests that table writes are atomic and do not rewrite unchanged partitions."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import upper

from starwright.session import materialize, new_scratch_path
from starwright.sources import store as storing
from starwright.sources.folders import Folder
from starwright.sources.store import WriterStep, Store
from starwright.sources.tables import TableSpec
from tests.building import at, make_df
from tests.comparing import collect_tuples

EVENTS_SPEC = TableSpec(
    "events", "id string not null, t timestamp", ("id",), day="day", day_of="t"
)
MONDAY = at("2024-01-01T23:59:59")
TUESDAY = at("2024-01-02")


def ids(table) -> list[str]:
    return sorted(row["id"] for row in table.read().collect())


def test_new_table_is_empty_with_declared_schema(store):
    df = store.table(EVENTS_SPEC).read()
    assert df.isEmpty()
    assert df.dtypes == [("id", "string"), ("t", "timestamp"), ("day", "date")]


def test_rows_are_partitioned_by_utc_day_and_persist_after_reopening(
    strained, tmp_path
):
    rows = [("a", MONDAY), ("b", TUESDAY), ("c", None), ("d", at("1900-01-01"))]
    Store(strained, str(tmp_path)).table(EVENTS_SPEC).append(
        make_df(strained, EVENTS_SPEC.ddl, rows)
    )
    reopened = Store(strained, str(tmp_path)).table(EVENTS_SPEC)
    assert sorted(collect_tuples(reopened.read())) == [
        (i, t, t and t.date()) for i, t in rows
    ]
    assert collect_tuples(reopened.read([None])) == [("c", None, None)]


def test_writes_are_visible_across_table_instances(spark, store):
    reader = store.table(EVENTS_SPEC)
    writer = store.table(EVENTS_SPEC)
    assert ids(reader) == []
    for event_id in "ab":
        writer.append(make_df(spark, EVENTS_SPEC.ddl, [(event_id, MONDAY)]))
    assert ids(reader) == ["a", "b"]
    assert reader.revision() == writer.revision()


def test_table_can_be_partitioned_by_month(spark, store):
    table = store.table(replace(EVENTS_SPEC, period="month"))
    table.append(make_df(spark, EVENTS_SPEC.ddl, [("a", MONDAY), ("b", TUESDAY)]))
    assert table.days() == {date(2024, 1, 1)}


def test_empty_overwrite_drops_partition_and_preserves_other_files(spark, store):
    table = store.table(EVENTS_SPEC)
    table.append(make_df(spark, EVENTS_SPEC.ddl, [("a", MONDAY), ("b", TUESDAY)]))
    snapshot_df = table.read()
    tuesday_files = table.read([TUESDAY.date()]).inputFiles()
    table.replace_days([MONDAY.date()], snapshot_df.limit(0))
    assert table.read().inputFiles() == tuesday_files
    assert snapshot_df.count() == 2
    empty_write_dir, superseded_dir = sorted(table.unused_folders(), key=len)
    assert superseded_dir.endswith("/day=2024-01-01")
    assert not list(Path(empty_write_dir).rglob("*.parquet"))


def test_table_can_be_overwritten_from_its_own_data(spark, store):
    table = store.table(EVENTS_SPEC)
    table.append(make_df(spark, EVENTS_SPEC.ddl, [("a", MONDAY)]))
    table.replace(table.read().withColumn("id", upper("id")))
    assert ids(table) == ["A"]


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table(EVENTS_SPEC)
    table.append(make_df(spark, EVENTS_SPEC.ddl, [("a", MONDAY)]))
    with pytest.raises(Exception, match="events.id must not be null"):
        table.replace(make_df(spark, EVENTS_SPEC.ddl, [("b", MONDAY), (None, TUESDAY)]))
    assert ids(table) == ["a"]


def test_append_is_idempotent_per_writer_step(spark, store):
    table = store.table(EVENTS_SPEC)
    for event_id, step in [
        ("a", WriterStep("one", 0)),
        ("b", WriterStep("two", 0)),
        ("c", WriterStep("one", 0)),
    ]:
        table.append(make_df(spark, EVENTS_SPEC.ddl, [(event_id, MONDAY)]), step)
    assert ids(table) == ["a", "b"]


@pytest.mark.parametrize(
    "spec", [EVENTS_SPEC, TableSpec("flat", EVENTS_SPEC.ddl)], ids=["by day", "flat"]
)
def test_many_small_appends_are_compacted(spark, store, monkeypatch, spec):
    monkeypatch.setattr(storing, "MAX_FOLDERS_PER_DAY", 2)
    table = store.table(spec)
    for i, event_id in enumerate("abcc"):
        table.append(
            make_df(spark, EVENTS_SPEC.ddl, [(event_id, MONDAY)]),
            WriterStep("stream", min(i, 2)),
        )
    assert ids(table) == ["a", "b", "c"]
    assert len(table.revision().folders) == 1


def test_revision_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.add_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "test") != new_scratch_path(spark, "test")
    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "test").inputFiles()
    )
