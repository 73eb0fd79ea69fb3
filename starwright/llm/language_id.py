"""Language identification using unigram models marginalized over all segmentations.

Each language has its own probabilities for the pieces of a shared public vocabulary. They are
learned by expectation maximization (EM), and texts are scored with the forward algorithm, which
sums over all segmentations. A text is tokenized into words, defined as lowercased runs of letters.
No piece spans two words, so a text's likelihood is the product of its word likelihoods, and each
distinct word is scored only once per batch.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, pmod, xxhash64

from starwright.llm.corpus import prepare_workers, sanitize_utf8
from starwright.llm.lattice import PieceTrie, expected_counts, log_likelihoods
from starwright.llm.text_arrays import (
    LETTER,
    batch_slices,
    classify_characters,
    coalesce_batches,
    list_offsets,
    extract_runs,
    flatten_text_bytes,
    text_slices,
)
from starwright.session import materialize

UNDETERMINED = "und"

_SLICE_BYTES = 6 << 20
_WORDS_PER_BATCH = 500_000
_SMOOTHING = 0.05

# Longer runs of letters are split into multiple words to bound the lattice depth.
_MAX_WORD_BYTES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Unigram `probabilities` of the trie's pieces (rows) in each of the `languages` (columns)."""

    languages: tuple[str, ...]
    trie: PieceTrie
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its posterior under a uniform prior."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        words = _extract_words(texts)
        offsets = list_offsets(words)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        if self.languages and len(nonempty_rows):
            encoded_words = words.flatten().dictionary_encode()
            word_ids = encoded_words.indices.to_numpy()
            word_log_probs = log_likelihoods(
                self.trie, self.probabilities, encoded_words.dictionary
            )
            log_probs = np.array(
                [
                    np.add.reduceat(col[word_ids], offsets[nonempty_rows])
                    for col in word_log_probs.T
                ]
            )
            labels[nonempty_rows] = np.array(self.languages, object)[
                log_probs.argmax(axis=0)
            ]
            scores[nonempty_rows] = 1 / np.exp(log_probs - log_probs.max(axis=0)).sum(
                axis=0
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels), scores], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    trie: PieceTrie,
    documents_per_language: int = 5000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a unigram model for each non-null `lang` on the full text of its documents.

    Languages with more than `documents_per_language` rows are downsampled to about that many by
    hashing `doc_id`. Rows are not deduplicated. Without labelled words the model has no languages.
    """
    prepare_workers(docs.sparkSession)
    labelled_docs = docs.select(
        F.col("lang").cast("string").alias("lang"),
        sanitize_utf8("text").alias("text"),
        xxhash64("doc_id").alias("draw"),
    ).dropna(subset="lang")
    doc_counts = materialize(
        labelled_docs.groupBy("lang").count().coalesce(1), "languages"
    )
    sample = labelled_docs.join(doc_counts, "lang").where(
        pmod("draw", "count") < documents_per_language
    )
    partial_word_counts = sample.select("lang", "text").mapInArrow(
        _count_words, "lang string, word binary, occurrences long"
    )
    word_counts = partial_word_counts.groupBy("lang", "word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    word_counts = materialize(word_counts, "words")

    languages = tuple(
        sorted(row.lang for row in word_counts.select("lang").distinct().collect())
    )
    piece_counts = np.zeros((len(trie.is_piece), len(languages)))
    model = LanguageModel(languages, trie, _normalize_counts(trie, piece_counts))
    for _ in range(iterations if languages else 0):
        partial_counts = word_counts.mapInArrow(
            partial(_expectation_step, model=model), "cell long, uses double"
        )
        totals = (
            partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
        )
        piece_counts = np.zeros_like(piece_counts)
        piece_counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
        model = replace(model, probabilities=_normalize_counts(trie, piece_counts))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for each row, based only on its full text.

    Text that is null or has no letters is labelled `und` with score 0, as is all text if the model
    has no languages. Ties go to the language that sorts first. Rows with null or duplicate ids are
    scored like any other. Empty input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    return docs.select("doc_id", _predict_language(model).alias("best")).select(
        "doc_id", "best.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. If it is omitted and the model has none,
    only texts without letters are dropped, so that an unlabelled corpus is not emptied.
    """
    if languages is None and not model.languages:
        return docs.where(sanitize_utf8("text").rlike(r"\p{L}"))
    prepare_workers(docs.sparkSession)
    prediction = _predict_language(model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(chunk) for chunk in text_slices(texts, _SLICE_BYTES)]
        )

    return predict(sanitize_utf8("text"))


def _extract_words(texts: pa.Array) -> pa.ListArray:
    data, offsets = flatten_text_bytes(pc.utf8_lower(texts))
    return extract_runs(
        data, offsets, classify_characters(data) == LETTER, _MAX_WORD_BYTES
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for docs in batch_slices(batches, _SLICE_BYTES):
        for language in docs["lang"].unique():
            texts = docs["text"].filter(pc.equal(docs["lang"], language))
            words, occurrences = (
                _extract_words(texts).flatten().value_counts().flatten()
            )
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(words)),
                    "word": words,
                    "occurrences": occurrences,
                }
            )


def _expectation_step(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's expected piece counts, keyed by flat index into the probability matrix."""
    counts = np.zeros_like(model.probabilities)
    for batch in coalesce_batches(batches, _WORDS_PER_BATCH):
        for column, language in enumerate(model.languages):
            language_batch = batch.filter(pc.equal(batch["lang"], language))
            probabilities = np.ascontiguousarray(model.probabilities[:, column])
            occurrences = language_batch["occurrences"].to_numpy()
            counts[:, column] += expected_counts(
                model.trie, probabilities, language_batch["word"], occurrences
            )
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "uses": counts.flat[nonzero_indices]}
    )


def _normalize_counts(trie: PieceTrie, counts: np.ndarray) -> np.ndarray:
    smoothed = (counts + _SMOOTHING) * trie.is_piece[:, None]
    return smoothed / smoothed.sum(axis=0)
