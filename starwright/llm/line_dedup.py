"""Boilerplate removal: drop lines that appear on many distinct sites.

Only the distinct site count matters, so repetition within a site has no effect. The count is
estimated with a HyperLogLog sketch, which supports map-side aggregation and stays small even for a
line on millions of sites. Only lines whose estimate is near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
)

from starwright.llm.corpus import coalesce_empty_string
from starwright.session import materialize

# A sketch with 2**10 registers has a 3.3% standard error; the margin is seven standard errors.
_SKETCH_BITS = 10
_MARGIN = 0.23


def remove_boilerplate(
    docs: DataFrame, site_col: str = "source", min_sites: int = 10
) -> DataFrame:
    """Return each row's `doc_id`, `n_lines`, `n_removed` and `text` with boilerplate removed.

    A line is removed from every document if it occurs with at least `min_sites` distinct values of
    `site_col`. Lines are split on line feeds and trimmed for comparison; blank lines are kept.
    Deduplicate documents first, or a document copied to many sites will lose all its lines.

    Null text is treated as empty (one blank line), and all null sites count as one site. Rows with
    null or duplicate IDs are cleaned normally. Empty input returns no rows.
    """
    text = coalesce_empty_string("text")
    docs = docs.select(
        "doc_id",
        struct("doc_id", xxhash64(text).alias("text_hash")).alias("document"),
        xxhash64(site_col).alias("site"),
        text.alias("text"),
    )
    trimmed_line = btrim("line", lit(" \t\r"))
    lines = (
        docs.select(
            "document", "site", posexplode(split("text", "\n")).alias("number", "line")
        )
        .where(trimmed_line != "")
        .select(
            "document", "site", "number", unhex(md5(trimmed_line)).alias("line_hash")
        )
    )
    lines = materialize(lines, "lines")
    removals = (
        lines.join(find_boilerplate_lines(lines, min_sites), "line_hash", "left_semi")
        .groupBy("document")
        .agg(collect_set("number").alias("removed"))
    )

    # A large fraction of documents contain boilerplate, so `removals` must never be broadcast.
    split_docs = docs.join(removals.hint("merge"), "document", "left").select(
        "doc_id",
        split("text", "\n").alias("lines"),
        coalesce("removed", array()).alias("removed"),
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    return split_docs.select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        size("removed").cast("long").alias("n_removed"),
        array_join(transform(kept_indices, lambda i: col("lines")[i]), "\n").alias(
            "text"
        ),
    )


def find_boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return each `line_hash` with at least `min_sites` distinct values of the integer `site`."""
    margin = 1 + _MARGIN * min_sites
    approx_site_count = hll_sketch_estimate(hll_sketch_agg("site", _SKETCH_BITS))
    estimates = lines.groupBy("line_hash").agg(approx_site_count.alias("sites"))
    estimates = materialize(
        estimates.where(col("sites") >= min_sites - margin), "line-spread"
    )

    is_above_margin = col("sites") > min_sites + margin
    exact_counts = (
        lines.join(estimates.where(~is_above_margin), "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"))
    )
    boilerplate = estimates.where(is_above_margin).union(
        exact_counts.where(col("sites") >= min_sites)
    )
    return materialize(boilerplate.select("line_hash"), "boilerplate")
