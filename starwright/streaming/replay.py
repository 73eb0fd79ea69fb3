"""Replay of stored feeds through a streaming job, for backfills and testing."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import replace
from functools import partial
from operator import call

from starwright.session import run_concurrently
from starwright.sources.feeds import Feeds, Load
from starwright.sources.folders import Folder
from starwright.sources.landing import find_undelivered_rows
from starwright.sources.tables import TableSpec
from starwright.streaming.job import StreamJob


def replay(job: StreamJob, feeds: Feeds, loads: Iterable[Load]) -> None:
    """Replay the feeds unchanged in ingestion order, one load at a time.

    The stream stops after each load and resumes from its checkpoint for the next. Rows already in
    its inbox are skipped, so each row is delivered exactly once, even after an interrupted load
    or when rerunning with different loads or with feeds that have grown.

    The next load's files are staged while the stream processes the current one.
    """
    inbox = replace(feeds, root=f"{job.store.root}/_inbox")

    def stage_load(load: Load) -> list[Folder]:
        return [
            _stage_feed(feed, feeds.new_in(load), inbox.new_in(load))
            for feed in job.feeds
        ]

    def process_inbox() -> None:
        job.start(inbox.root).awaitTermination()

    has_pending_load = False
    for load in loads:
        if has_pending_load:
            _, staging_dirs = run_concurrently(
                feeds.spark, call, [process_inbox, partial(stage_load, load)]
            )
        else:
            staging_dirs = stage_load(load)
        for feed, staging_dir in zip(job.feeds, staging_dirs, strict=True):
            _move_staged_files(staging_dir, _feed_folder(feed, inbox))
        has_pending_load = True
    if has_pending_load:
        process_inbox()


def _feed_folder(feed: TableSpec, inbox: Feeds) -> Folder:
    return Folder(inbox.spark, f"{inbox.root}/{feed.name}.parquet")


def _stage_feed(feed: TableSpec, source: Feeds, inbox: Feeds) -> Folder:
    """Stage undelivered rows. A direct append would also commit files left by an aborted one."""
    _feed_folder(feed, inbox).create()
    staging_path = f"{inbox.root}/_staging/{uuid.uuid4().hex}"
    find_undelivered_rows(source.rows(feed), inbox.rows(feed)).write.parquet(
        staging_path
    )
    return Folder(source.spark, staging_path)


def _move_staged_files(staging_dir: Folder, target_dir: Folder) -> None:
    for name in staging_dir.names():
        if name.endswith(".parquet"):
            target_dir.take_from(staging_dir, name)
