"""Data skipping: prune a table's folders using min/max id statistics.

Folders are immutable, so each folder's id range is computed once, on first lookup, and saved in a
small sidecar file. With monotonically increasing ids, new rows match no existing folder, and a
correction matches only the few whose range contains its id.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, get

from starwright.functions.search import literal_array, with_count_below
from starwright.sources.folders import Folder
from starwright.sources.store import FOLDER, Table

_ID_RANGES_FILE = "_id_ranges.json"


def prune_folders_by_id_range(table: Table, batch: DataFrame) -> list[str]:
    """Return the live folders whose range contains an id (the first key column) from `batch`."""
    ranges = id_ranges(table)
    bounds = sorted({bound for id_range in ranges.values() for bound in id_range})

    # Bucket ids by the bounds: bucket 2n + 1 is bound n itself, and 2n is the gap before it.
    bounds_array = literal_array(bounds, "string")
    ids = batch.select(_id(table).alias("id"))
    indexed_ids = with_count_below(ids, "n", col("id"), bounds_array, len(bounds))
    bucket = 2 * col("n") + get(bounds_array, "n").eqNullSafe(col("id")).cast("int")
    batch_buckets = sorted(indexed_ids.agg(collect_set(bucket)).first()[0])
    bucket_by_bound = {bound: 2 * index + 1 for index, bound in enumerate(bounds)}
    return [
        folder
        for folder, (min_id, max_id) in ranges.items()
        if bisect_left(batch_buckets, bucket_by_bound[min_id])
        < bisect_right(batch_buckets, bucket_by_bound[max_id])
    ]


def _id(table: Table) -> Column:
    return col(table.spec.key[0]).cast("string")


def id_ranges(table: Table) -> dict[str, list[str]]:
    """Return the min and max id of each live folder that has ids. Only new folders are scanned."""
    folders_by_write = defaultdict(list)
    for folder in table.folders():
        folders_by_write[folder.partition("/")[0]].append(folder)
    write_dirs = {
        write: Folder(table.spark, f"{table.path}/{write}")
        for write in folders_by_write
    }

    if unindexed_writes := [
        write
        for write, write_dir in write_dirs.items()
        if not write_dir.holds(_ID_RANGES_FILE)
    ]:
        df = table.read_located(
            [folder for write in unindexed_writes for folder in folders_by_write[write]]
        )
        id_range = array(F.min(_id(table)), F.max(_id(table)))
        new_ranges = dict(
            df.where(_id(table).isNotNull()).groupBy(FOLDER).agg(id_range).collect()
        )
        for write in unindexed_writes:
            stats = {
                folder: new_ranges.get(folder) for folder in folders_by_write[write]
            }
            write_dirs[write].add_text(_ID_RANGES_FILE, json.dumps(stats))

    ranges = {}
    for write, write_dir in write_dirs.items():
        stats = json.loads(write_dir.read_text(_ID_RANGES_FILE))
        ranges |= {
            folder: stats[folder] for folder in folders_by_write[write] if stats[folder]
        }
    return ranges
