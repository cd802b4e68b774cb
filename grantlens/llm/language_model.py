"""Score documents with a class-based bigram model (Brown et al. 1992) trained on the corpus itself.

P(word | previous word) = P(class | previous class) * P(word | class). Transitions are smoothed towards
the class frequencies (Witten-Bell). Emissions use add-one smoothing, with one unknown word per class.
A text is tokenized into 64-bit word hashes (with A-Z lowercased) followed by one end token.

Every word in the corpus is counted and assigned a class. Words seen at least `MIN_FREQUENT_WORD_COUNT`
times are clustered individually, as singleton units. Other words are pooled by suffix, because one rare
word provides too little context. The word count, bigram count and class tables can be arbitrarily large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    when,
)

from grantlens.llm.arrays import sizes_to_offsets, to_lists
from grantlens.llm.corpus import configure_session, store
from grantlens.llm.parallel_exchange import (
    TILE_SCHEMA,
    count_blocks,
    run_parallel_exchange,
    to_tiles,
)
from grantlens.llm.word_classes import exchange_classes
from grantlens.llm.words import Words
from grantlens.scale.joins import lookup
from grantlens.scale.numbering import number_rows

END_TOKEN = 0
SUFFIX_BYTES = 3

# Below this count, a word's class assignment would overfit its few observed contexts.
MIN_FREQUENT_WORD_COUNT = 30

# A bigram with each word's fallback unit or class, used unless a join finds the word among the overflow singletons.
UNRESOLVED_BIGRAM_SCHEMA = (
    "struct<first_word: long, first: long, second_word: long, second: long>"
)


@dataclass(frozen=True)
class ClusteringUnits:
    """The units to cluster, in order: the end token, the suffix pools, then the other `singles` by descending count."""

    singles: np.ndarray
    n_pools: int

    def __len__(self) -> int:
        return len(self.singles) + self.n_pools

    def of(self, words: np.ndarray, pools: np.ndarray) -> np.ndarray:
        indices = pd.Index(self.singles).get_indexer(words)
        return np.where(
            indices > 0,
            self.n_pools + indices,
            np.where(indices < 0, 1 + pools, END_TOKEN),
        )

    def touch_pools(self, unit_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where the current or previous unit is a suffix pool."""
        is_pool = (unit_ids != END_TOKEN) & (unit_ids <= self.n_pools)
        return is_pool | np.roll(is_pool, 1)


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. `counts` holds every training `word` and its `count`; frequent words are also kept in memory.

    `classes` holds the class of each of the `units`. If there are singletons beyond those (overflow),
    `further_classes` maps each such `word` to its `class`. `steps[a, b]` is the log10 of P(b | a) divided by
    the emission denominator of class b. Adding log10(count + 1) for a word in b gives that word's log10
    probability after a word in a.
    """

    counts: DataFrame
    frequent_words: np.ndarray
    frequent_counts: np.ndarray
    n_tokens: int
    n_types: int
    units: ClusteringUnits
    classes: np.ndarray
    further_classes: DataFrame | None
    steps: np.ndarray


def tokenize(
    texts: pa.Array, n_pools: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened tokens of all texts, each token's suffix pool, and the per-text offsets."""
    words = Words.of(texts)
    pools = (
        (words.endings(SUFFIX_BYTES).hashes() >> 32) * np.uint64(n_pools) >> 32
    ).view(np.int64)
    tokens, pools = (
        np.insert(values, words.bounds[1:], END_TOKEN)
        for values in (words.hashes().view(np.int64), pools)
    )
    return tokens, pools, words.bounds + np.arange(len(words.bounds))


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    n_seeds: int = 1536,
    n_pools: int = 512,
    max_sent_words: int = 1 << 21,
) -> ClassModel:
    """Fit a model on every `text` in `docs`. A null text is one end token, and duplicate rows count each time.

    Classes are initialized from a coarse clustering in which all but the `n_seeds` most frequent tokens are
    pooled. At most `max_sent_words` counts and as many singletons are shipped to the tasks; the overflow is
    resolved by joins. This limit does not affect scores. With empty input, every word is unknown.
    """
    if n_classes < 2 or min(n_seeds, n_pools, max_sent_words) < 1:
        raise ValueError(
            "There must be two classes or more, and the other sizes must be positive"
        )
    configure_session(docs.sparkSession)
    texts = docs.select("text")
    counts = store(_count_words(texts, n_pools))
    is_word = col("word") != END_TOKEN
    is_rare = col("count") < MIN_FREQUENT_WORD_COUNT
    agg_exprs = (
        F.sum("count"),
        count("*"),
        count_if(is_word & ~is_rare),
        count_if(is_word & is_rare),
    )
    pools, *totals, pooled_types = (
        column.to_numpy() for column in counts.groupBy("pool").agg(*agg_exprs).toArrow()
    )
    n_tokens, n_types, n_singletons = (int(values.sum()) for values in totals)

    ranked = number_rows(
        counts.where(is_word & ~is_rare), [desc("count"), "word"], "unit"
    )
    singletons = store(
        ranked.select(
            "word", "pool", (col("unit").cast("long") + n_pools).alias("unit")
        )
    )
    is_in_memory = col("unit") < n_pools + max_sent_words
    all_in_memory = n_singletons < max_sent_words
    seeds, units = (
        _most_frequent_units(singletons, limit, n_pools)
        for limit in (n_seeds, max_sent_words)
    )

    n_blocks = count_blocks(1 + n_pools + n_singletons)
    tiles = _count_bigram_tiles(
        texts,
        units,
        None if all_in_memory else singletons.where(~is_in_memory),
        n_blocks,
    )
    initial_classes = _initial_classes(texts, singletons, seeds, n_classes)
    unit_classes, transition_counts = run_parallel_exchange(
        tiles, initial_classes, n_blocks, n_classes
    )

    classes = (
        unit_classes.where(is_in_memory).toArrow().sort_by("unit")["class"].to_numpy()
    )
    types_per_unit = np.ones(len(units))
    types_per_unit[: 1 + n_pools] = np.append(
        min(n_tokens, 1), np.bincount(pools, pooled_types, n_pools)
    )
    types_per_class = np.bincount(classes, types_per_unit, n_classes)
    overflow = None
    if not all_in_memory:
        overflow = store(
            singletons.where(~is_in_memory)
            .join(unit_classes, "unit")
            .select("word", "class")
        )
        for class_id, n_words in overflow.groupBy("class").count().collect():
            types_per_class[class_id] += n_words
    log_probs = _transition_log_probs(transition_counts, types_per_class)

    frequent = (
        counts.where(col("count") >= math.ceil(n_tokens / max_sent_words))
        .select("word", "count")
        .toArrow()
    )
    frequent_words, frequent_counts = (column.to_numpy() for column in frequent)
    return ClassModel(
        counts,
        frequent_words,
        frequent_counts,
        n_tokens,
        n_types,
        units,
        classes,
        overflow,
        log_probs,
    )


def score_documents(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `score` and `perplexity` for every row.

    `score` is the log10 probability of the full `text`, and `base_score` is the same under an add-one
    unigram model. A null or empty text is one end token. Rows with null or duplicate ids are preserved,
    other columns are ignored, and empty input yields an empty result.
    """
    configure_session(docs.sparkSession)
    partial_scores = docs.select("doc_id", _score_frequent_words(model).alias("scores"))
    scored = store(
        partial_scores.select(
            monotonically_increasing_id().alias("row"), "doc_id", "scores.*"
        )
    )
    rare_scores = (
        lookup(
            scored.select("row", explode("rare_words").alias("word")),
            model.counts,
            "word",
        )
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_log_counts"),
        )
    )
    if model.further_classes is not None:
        scored = _add_unresolved_transitions(scored, model)
    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    n_tokens = col("n_tokens")
    score = log_counts + col("log_steps")
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (log_counts - n_tokens * math.log10(model.n_tokens + model.n_types + 1)).alias(
            "base_score"
        ),
        score.alias("score"),
        F.pow(10.0, -score / n_tokens).alias("perplexity"),
    )


def _count_words(texts: DataFrame, n_pools: int) -> DataFrame:
    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, pools, _ = tokenize(batch["text"], n_pools)
            word_ids, words = pd.factorize(tokens)
            word_pools = np.zeros(len(words), np.int32)
            word_pools[word_ids] = pools
            yield pa.record_batch(
                {"word": words, "pool": word_pools, "count": np.bincount(word_ids)}
            )

    batch_counts = texts.mapInArrow(count_batches, "word long, pool int, count long")
    return batch_counts.groupBy("word").agg(
        F.min("pool").alias("pool"), F.sum("count").alias("count")
    )


def _most_frequent_units(
    singletons: DataFrame, limit: int, n_pools: int
) -> ClusteringUnits:
    top_words = (
        singletons.where(col("unit") < n_pools + limit)
        .select("word", "unit")
        .toArrow()
        .sort_by("unit")
    )
    return ClusteringUnits(np.append(END_TOKEN, top_words["word"].to_numpy()), n_pools)


def _initial_classes(
    texts: DataFrame, singletons: DataFrame, seeds: ClusteringUnits, n_classes: int
) -> DataFrame:
    """Assign an initial `class` to every `unit`. Non-seed singletons inherit the class of their suffix pool."""
    seed_classes = exchange_classes(_count_unit_bigrams(texts, seeds), n_classes)
    unit = col("unit")
    end_and_pools = texts.sparkSession.range(
        0, 1 + seeds.n_pools, numPartitions=1
    ).select(col("id").alias("unit"))
    return singletons.unionByName(end_and_pools, allowMissingColumns=True).select(
        unit,
        lit(seed_classes)[
            when(unit < len(seeds), unit).otherwise(1 + col("pool"))
        ].alias("class"),
    )


def _count_bigram_tiles(
    texts: DataFrame, units: ClusteringUnits, overflow: DataFrame | None, n_blocks: int
) -> DataFrame:
    """Count all unit bigrams into tiles. `overflow` maps `word` to `unit` for any singletons not in `units`."""
    all_in_memory = overflow is None

    def iter_resolved_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            unit_ids = units.of(*tokenize(batch["text"], units.n_pools)[:2])
            is_resolved = all_in_memory | ~units.touch_pools(unit_ids)
            yield np.roll(unit_ids, 1)[is_resolved], unit_ids[is_resolved]

    def iter_unresolved_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, pools, _ = tokenize(batch["text"], units.n_pools)
            unit_ids = units.of(tokens, pools)
            yield _unresolved_bigrams(tokens, unit_ids, units.touch_pools(unit_ids))

    def tile_joined_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return to_tiles(
            (
                (batch["first"].to_numpy(), batch["second"].to_numpy())
                for batch in batches
            ),
            n_blocks,
        )

    tiles = texts.mapInArrow(
        lambda batches: to_tiles(iter_resolved_bigrams(batches), n_blocks), TILE_SCHEMA
    )
    if all_in_memory:
        return tiles
    joined = _resolve_bigrams(
        texts.mapInArrow(iter_unresolved_bigrams, UNRESOLVED_BIGRAM_SCHEMA),
        overflow.select("word", "unit"),
    )
    return tiles.unionByName(joined.mapInArrow(tile_joined_bigrams, TILE_SCHEMA))


def _unresolved_bigrams(
    tokens: np.ndarray, fallbacks: np.ndarray, is_unresolved: np.ndarray
) -> pa.RecordBatch:
    idx = np.flatnonzero(is_unresolved)
    return pa.record_batch(
        {
            "first_word": tokens[idx - 1],
            "first": fallbacks[idx - 1],
            "second_word": tokens[idx],
            "second": fallbacks[idx],
        }
    )


def _resolve_bigrams(bigrams: DataFrame, overflow: DataFrame) -> DataFrame:
    """Overwrite `first` and `second` where their word has a match in `overflow`, a word-to-value lookup table."""
    for side in ("first", "second"):
        joined = lookup(
            bigrams, overflow.toDF(f"{side}_word", "found"), f"{side}_word", "left"
        )
        bigrams = joined.withColumn(side, coalesce("found", side)).drop(
            f"{side}_word", "found"
        )
    return bigrams


def _add_unresolved_transitions(scored: DataFrame, model: ClassModel) -> DataFrame:
    bigrams = _resolve_bigrams(
        scored.select("row", inline("open_steps")), model.further_classes
    )
    log_prob = lit(model.steps.ravel())[col("first") * len(model.steps) + col("second")]
    joined = scored.drop("open_steps").join(
        bigrams.groupBy("row").agg(F.sum(log_prob).alias("settled")), "row", "left"
    )
    return joined.withColumn(
        "log_steps", col("log_steps") + coalesce("settled", lit(0.0))
    )


def _count_unit_bigrams(texts: DataFrame, units: ClusteringUnits) -> np.ndarray:
    """Return the matrix of unit bigram counts. A text's first token is treated as following an end token."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(units) ** 2, np.int64)
        for batch in batches:
            unit_ids = units.of(*tokenize(batch["text"], units.n_pools)[:2])
            np.add.at(counts, np.roll(unit_ids, 1) * len(units) + unit_ids, 1)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"pair": nonzero_idx, "count": counts[nonzero_idx]})

    totals = (
        texts.mapInArrow(count_partition, "pair long, count long")
        .groupBy("pair")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros((len(units), len(units)))
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _transition_log_probs(
    transition_counts: np.ndarray, types_per_class: np.ndarray
) -> np.ndarray:
    tokens_per_class = transition_counts.sum(axis=0)
    priors = (tokens_per_class + 1) / (tokens_per_class + 1).sum()
    n_successors = np.maximum(
        np.count_nonzero(transition_counts, axis=1, keepdims=True), 1
    )
    probs = (transition_counts + n_successors * priors) / (
        transition_counts.sum(axis=1, keepdims=True) + n_successors
    )
    return np.log10(probs / (tokens_per_class + types_per_class + 1))


def _score_frequent_words(model: ClassModel) -> Column:
    """Score a text's class transitions and frequent words, and list the words and transitions that need a join."""
    units = model.units
    classes = model.classes
    log_probs = model.steps
    has_overflow = model.further_classes is not None
    frequent_words = model.frequent_words
    log_counts = np.append(np.log10(model.frequent_counts + 1), 0)

    @arrow_udf(
        "struct<n_tokens: long, n_known: long, log_counts: double, log_steps: double, rare_words: array<long>, "
        f"open_steps: array<{UNRESOLVED_BIGRAM_SCHEMA}>>"
    )
    def score_frequent_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frequent_vocab = pd.Index(frequent_words)
        for texts in batches:
            tokens, pools, offsets = tokenize(texts, units.n_pools)
            unit_ids = units.of(tokens, pools)
            vocab_idx = frequent_vocab.get_indexer(tokens)
            class_ids = classes[unit_ids]
            is_unresolved = has_overflow & units.touch_pools(unit_ids)
            unresolved_bigrams = _unresolved_bigrams(
                tokens, class_ids, is_unresolved
            ).to_struct_array()
            rare_offsets = sizes_to_offsets(vocab_idx < 0)[offsets]
            scores = {
                "n_tokens": np.diff(offsets),
                "n_known": np.diff(offsets - rare_offsets),
                "log_counts": np.add.reduceat(log_counts[vocab_idx], offsets[:-1]),
                "log_steps": np.add.reduceat(
                    np.where(
                        is_unresolved, 0, log_probs[np.roll(class_ids, 1), class_ids]
                    ),
                    offsets[:-1],
                ),
                "rare_words": to_lists(tokens[vocab_idx < 0], rare_offsets),
                "open_steps": to_lists(
                    unresolved_bigrams, sizes_to_offsets(is_unresolved)[offsets]
                ),
            }
            yield pa.record_batch(scores).to_struct_array()

    return score_frequent_words("text")
