"""Train a document quality classifier on graded ratings and apply it to a corpus.

Texts are converted to hashed features: the relative frequency of each word, stem and word shape (first
and last character class, plus length), lexical diversity, and the fraction of repeated n-grams. The
weights are fitted by ordinal regression on a bounded sample of rated documents.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from grantlens.llm.arrays import mix64, run_start_mask, to_lists
from grantlens.llm.corpus import configure_session, unique_column_name, text_or_empty
from grantlens.llm.ordinal_regression import OrdinalModel, SparseRows, fit_ordinal
from grantlens.llm.words import Words, shingle_sets

FEATURE_BITS = 22
STEM_BYTES = 5
MAX_SHAPE_LENGTH = 15
DIVERSITY_BINS = 10
NGRAM_SIZE = 3
SATURATION_FREQUENCY = 0.04
MAX_FEATURE_VALUE = 3.0

_PREDICTION_FIELDS = {
    "expected_grade": "double",
    "likely_grade": "long",
    "tail_probability": "double",
}

# Character class of each byte: uppercase letters, digits, and all other letters each collapse to one class.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")

logger = logging.getLogger(__name__)


def text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed features from each full text. A text with no words activates only the lowest diversity bin."""
    words = Words.of(texts)
    n_words = np.maximum(np.diff(words.bounds), 1)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))

    def hash_features(namespace: int, values: np.ndarray) -> np.ndarray:
        return (
            mix64(values.view(np.uint64) << 2 | np.uint64(namespace))
            >> (64 - FEATURE_BITS)
        ).view(np.int64)

    def compute_tf(
        namespace: int, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute term frequencies, square-root scaled to boost rare words and capped so no word dominates."""
        keys = np.sort(text_indices << FEATURE_BITS | hash_features(namespace, values))
        run_starts = np.flatnonzero(run_start_mask(keys))
        rows = keys[run_starts] >> FEATURE_BITS
        features = keys[run_starts] & ((1 << FEATURE_BITS) - 1)
        frequencies = np.diff(run_starts, append=len(keys)) / n_words[rows]
        return (
            rows,
            features,
            MAX_FEATURE_VALUE
            * np.sqrt(np.minimum(frequencies / SATURATION_FREQUENCY, 1)),
        )

    shapes = (
        _BYTE_CLASSES[words.data[words.starts]] << 16
        | _BYTE_CLASSES[words.data[words.ends - 1]] << 8
    )
    shapes |= np.minimum(words.ends - words.starts, MAX_SHAPE_LENGTH)
    entries = [
        compute_tf(*args)
        for args in enumerate(
            (words.hashes(), words.beginnings(STEM_BYTES).hashes(), shapes)
        )
    ]
    diversity = (
        DIVERSITY_BINS * np.bincount(entries[0][0], minlength=len(texts)) // n_words
    )
    entries.append(
        (
            np.arange(len(texts)),
            hash_features(len(entries), diversity),
            np.full(len(texts), MAX_FEATURE_VALUE),
        )
    )

    n_distinct_ngrams = np.maximum(np.diff(shingle_sets(texts, NGRAM_SIZE)[1]), 1)
    repeat_ratio = 1 - n_distinct_ngrams / np.maximum(n_words - NGRAM_SIZE + 1, 1)
    entries.append(
        (
            np.arange(len(texts)),
            hash_features(0, np.zeros(len(texts), np.int64)),
            2 * MAX_FEATURE_VALUE * repeat_ratio,
        )
    )
    return SparseRows(len(texts), *map(np.concatenate, zip(*entries, strict=True)))


def fit_grader(
    docs: DataFrame, ratings: DataFrame, max_examples: int = 4_000, seed: int = 0
) -> OrdinalModel:
    """Fit a model on at most `max_examples` rated documents, randomly sampled using `seed`.

    `ratings` has `doc_id` and an integer `grade`; higher is better. Ratings with nulls or an unknown `doc_id`
    are ignored. Duplicate ids resolve to the lowest grade and the lexicographically smallest text. With only
    one distinct grade, the model always predicts it. With no usable ratings, the model has no grades.
    """
    configure_session(docs.sparkSession)

    @arrow_udf("struct<features: array<int>, values: array<float>>")
    def featurize(texts: pa.Array) -> pa.Array:
        matrix = text_features(texts)
        order = np.argsort(matrix.rows, kind="stable")
        offsets = np.searchsorted(matrix.rows[order], np.arange(matrix.size + 1))
        arrays = matrix.features[order].astype(np.int32), matrix.values[order].astype(
            np.float32
        )
        return pa.StructArray.from_arrays(
            [to_lists(values, offsets) for values in arrays], ["features", "values"]
        )

    grades = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    matched_grades = grades.join(docs.select("doc_id"), "doc_id", "semi")
    sample = matched_grades.orderBy(xxhash64(lit(seed), "doc_id")).limit(max_examples)
    examples = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "grade")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "grade", featurize("text").alias("row"))
        .select("doc_id", "grade", "row.*")
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(examples):
        return OrdinalModel(*np.zeros((4, 0), np.int64))
    matrix = SparseRows(
        len(examples),
        pc.list_parent_indices(examples["features"]).to_numpy(),
        *(
            pc.list_flatten(examples[name]).to_numpy()
            for name in ("features", "values")
        ),
    )
    # Spurious correlations shrink with the square root of the sample size, so scale the L1 penalty to match.
    return fit_ordinal(
        matrix, examples["grade"].to_numpy(), penalty=0.02 / math.sqrt(len(examples))
    )


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add `expected_grade`, `likely_grade`, `tail_probability` (of `min_grade` or higher), and `kept`.

    A document is kept if `tail_probability` is at least `min_probability`. Each row is scored only on its
    full `text` (null is treated as empty), so ids may be null or duplicated. Existing output columns are
    overwritten. Empty input yields empty output. A model fitted without ratings cannot reject documents,
    so in that case a warning is logged, the predictions are null and every row is kept.
    """
    configure_session(docs.sparkSession)
    if not len(model.grades):
        logger.warning(
            "No document has a rating to learn from, so all are kept ungraded"
        )
        null_predictions = {
            name: lit(None).cast(data_type)
            for name, data_type in _PREDICTION_FIELDS.items()
        }
        return docs.withColumns({**null_predictions, "kept": lit(True)})
    fields = list(_PREDICTION_FIELDS)

    @arrow_udf(", ".join(map(" ".join, _PREDICTION_FIELDS.items())))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[model.features] = model.weights
        for texts in batches:
            grade_probs = -np.diff(
                model.at_least(text_features(texts).times(weights)), append=0
            )
            likely_grades = model.grades[grade_probs.argmax(axis=1)].astype(np.int64)
            tail_probs = grade_probs[:, model.grades >= min_grade].sum(axis=1)
            yield pa.StructArray.from_arrays(
                [grade_probs @ model.grades, likely_grades, tail_probs], fields
            )

    temp_col = unique_column_name(docs, "grading")
    graded = docs.withColumn(temp_col, predict("text")).withColumns(
        {name: col(temp_col)[name] for name in fields}
    )
    return graded.drop(temp_col).withColumn(
        "kept", col("tail_probability") >= min_probability
    )
