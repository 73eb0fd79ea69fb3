"""License text detection using n-gram matching and diagonal voting.

Each word n-gram in a document is hashed and joined to the template n-grams. A match votes for the
*diagonal* `position in the document - position in the template`, so all votes from an exact copy of
a template fall on one diagonal. An inserted or deleted word shifts later matches to an adjacent
diagonal, so nearby diagonals are merged. The span of each merged group is then verified by its
word-level edit distance to the template.

Each vote includes a few context words starting at its position. Spans are reconstructed from this
context, so the full texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    decode,
    explode,
    flatten,
    get,
    lag,
    levenshtein,
    lit,
    lpad,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from starwright.llm.corpus import ascii_lower, coalesce_empty_string
from starwright.llm.license_templates import TEMPLATES, Template
from starwright.session import materialize
from starwright.sources.tables import literal_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Template n-grams are broadcast. This limit is several times the size of all published licenses.
MAX_TEMPLATE_CHARS = 20_000_000

# Maximum length of an insertion or deletion within a span, in words.
_MAX_GAP = 8


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and license `matches` in its full text, sorted by start.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    has `start` and `end` (zero-based word positions, end exclusive), `template` (its index), `label`
    and `similarity`. Matches may overlap; those with the same span are ordered by template. A
    template shorter than `ngram_size` words is treated as a single n-gram.

    Null text has no words. Rows with null or duplicate IDs are scanned normally. Empty input
    returns no rows.
    """
    templates_df = _build_template_table(docs.sparkSession, templates, ngram_size)
    widths = sorted(
        row.width for row in templates_df.select("width").distinct().collect()
    )
    votes = materialize(
        _match_ngrams(docs, templates_df, widths or [ngram_size]), "votes"
    )
    spans = _verified(
        _merge_diagonals(votes.where("position >= 0"), templates_df), templates_df
    )
    match = struct("start", "end", "template", "label", "similarity")
    doc_matches = spans.groupBy("document").agg(
        sort_array(collect_set(match)).alias("matches")
    )
    return (
        votes.where("position < 0")
        .join(doc_matches, "document", "left")
        .select(
            "document.doc_id", "n_words", coalesce("matches", array()).alias("matches")
        )
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD), 0)


def _hash_ngram(start_col: str, width: int) -> Column:
    return xxhash64(
        lit(width), *(get("words", col(start_col) + i) for i in range(width))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return one row per `template` with its `words`, n-gram `width` and maximum allowed `edits`."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(f"Templates may have {MAX_TEMPLATE_CHARS} characters in all")
    rows = [
        (i, template.label, template.text, template.percent)
        for i, template in enumerate(templates)
    ]
    return (
        literal_table(
            spark, rows, "template int, label string, text string, percent int"
        )
        .withColumn("words", _extract_words(col("text")))
        .where(size("words") > 0)
        .selectExpr(
            "template",
            "label",
            "words",
            f"least(size(words), {ngram_size}) AS width",
            "size(words) * (100 - percent) DIV 100 AS edits",
        )
    )


def _match_ngrams(
    docs: DataFrame, templates_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return one row per template n-gram match, plus a sentinel row (position -1) per document."""
    offsets = explode(sequence(lit(0), size("words") - col("width")))
    template_hash = coalesce(
        *(when(col("width") == n, _hash_ngram("offset", n)) for n in widths)
    )
    template_ngrams = templates_df.withColumn("offset", offsets).select(
        "template", "offset", template_hash.alias("gram")
    )

    text = coalesce_empty_string("text")
    is_sentinel = (col("position") < 0) & (col("nth_width") == 0)
    ngram_hashes = array(
        *(when(col("position") >= 0, _hash_ngram("position", n)) for n in widths)
    )
    return (
        docs.select(
            struct("doc_id", xxhash64(text).alias("text_hash")).alias("document"),
            _extract_words(text).alias("words"),
        )
        .withColumn("position", explode(sequence(lit(-1), size("words") - 1)))
        .select(
            "document",
            "position",
            size("words").cast("long").alias("n_words"),
            posexplode(ngram_hashes).alias("nth_width", "gram"),
            F.slice("words", F.abs("position") + 1, widths[-1] + _MAX_GAP).alias(
                "context"
            ),
        )
        .join(broadcast(template_ngrams), "gram", "left")
        .where(col("template").isNotNull() | is_sentinel)
        .drop("gram", "nth_width")
    )


def _merge_diagonals(votes: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Merge nearby diagonals; return `start`, `end` and `found` words for groups with enough votes."""
    diagonal = (col("position") - col("offset")).alias("diagonal")
    diagonals = votes.groupBy("document", "template", diagonal).agg(
        collect_set(struct("position", "context")).alias("votes")
    )
    # An edit changes at most `width` n-grams, so a valid match has at least `quorum` votes.
    thresholds = templates_df.selectExpr(
        "template",
        "width",
        f"least(edits, {_MAX_GAP}) AS drift",
        "size(words) + 1 - width * (1 + edits) AS quorum",
    )
    diagonal_window = Window.partitionBy("document", "template").orderBy("diagonal")
    is_new_group = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "drift"
    )
    groups = (
        diagonals.join(broadcast(thresholds), "template")
        .withColumn("is_apart", is_new_group)
        .withColumn("group", count_if("is_apart").over(diagonal_window))
        .groupBy("document", "template", "width", "quorum", "group")
        .agg(flatten(collect_list("votes")).alias("votes"))
        .where(size("votes") >= col("quorum"))
    )

    def index_context_words(vote: Column) -> Column:
        return transform(
            vote.context,
            lambda word, i: struct(
                (vote.position + i).alias("position"), word.alias("word")
            ),
        )

    return groups.select(
        "document",
        "template",
        array_min("votes.position").cast("long").alias("start"),
        (array_max("votes.position") + col("width")).cast("long").alias("end"),
        sort_array(flatten(transform("votes", index_context_words))).alias("found"),
    )


def _verified(spans: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Keep spans within their template's maximum edit distance, adding `label` and `similarity`."""

    def is_in_span(item: Column, i: Column) -> Column:
        return (item.position < col("end")) & ~item.eqNullSafe(get("found", i - 1))

    span_words = F.filter("found", is_in_span)["word"]
    distance = levenshtein(
        _encode_words_as_chars(span_words), _encode_words_as_chars(col("words"))
    )
    return (
        spans.join(broadcast(templates_df), "template")
        .withColumn("distance", distance)
        .where("distance <= edits")
        .withColumn("similarity", 1 - col("distance") / size("words"))
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each word as one character based on its first position in the template.

    All words absent from the template map to the same character.
    """

    def encode_word(word: Column) -> Column:
        code_point = 0x10000 + array_position("words", word)
        return decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")

    return concat_ws("", transform(words, encode_word))
