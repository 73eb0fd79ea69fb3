"""Compute counts and digests of formatted conversations for auditing against the source data."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from starwright.llm.corpus import prepare_workers
from starwright.session import materialize

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_COLUMNS = ("turns_sha256", "loss_sha256")


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Aggregate the output of `read_conversations` to one row of counts and digests per `conv_id`.

    `turns_sha256` hashes each turn's role and text, each followed by a newline, and `loss_sha256`
    hashes the text under the loss mask. Partial SHA-256 digests cannot be merged, so the parts of a
    split conversation are streamed in order through one task, one batch at a time.
    """
    prepare_workers(parts.sparkSession)
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    transcript = concat_ws("", lines)
    is_split = col("part").isNotNull()
    part_stats = parts.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(transcript, 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "part",
        when(is_split, array(transcript, "loss_text")).alias("texts"),
    )
    part_stats = materialize(part_stats, "chat-digests")
    unsplit_stats = part_stats.where(~is_split).drop("part", "texts")
    split_stats = (
        part_stats.where(is_split)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    digest_parts = partial(_digest_parts, schema=to_arrow_schema(unsplit_stats.schema))
    return unsplit_stats.union(
        split_stats.mapInArrow(digest_parts, unsplit_stats.schema)
    )


def _digest_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        counts, hashers = Counter(), {name: sha256() for name in _DIGEST_COLUMNS}
        for part in parts:
            counts.update({name: part[name] for name in _COUNT_COLUMNS})
            for hasher, text in zip(hashers.values(), part["texts"], strict=True):
                hasher.update(text.encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **counts, **digests}], schema
        )
