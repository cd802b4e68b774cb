from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from grantlens.llm.language_model import (
    MIN_FREQUENT_WORD_COUNT,
    fit_class_model,
    score_documents,
    tokenize,
)
from grantlens.llm.parallel_exchange import TILE_SCHEMA, run_parallel_exchange, to_tiles
from grantlens.llm.word_classes import (
    best_classes,
    count_class_bigrams,
    exchange_classes,
    log_likelihood,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    split_words,
)

PARTS_OF_SPEECH = (
    ("the", "a", "some"),
    ("cat", "dog", "bird", "fish"),
    ("sees", "likes"),
)


def generate_sentences(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(words) for _ in range(rng.randint(1, 6)) for words in PARTS_OF_SPEECH
    )


def get_word_classes(model, words: list[str]) -> list[int]:
    """Return the class of each word, followed by the class of the end-of-document token."""
    return model.classes[
        model.units.of(*tokenize(pa.array([" ".join(words)]), model.units.n_pools)[:2])
    ].tolist()


def test_exchange_clustering_reaches_local_optimum():
    sequence = np.random.default_rng(0).zipf(1.3, 4_000) % 25
    bigram_counts = np.zeros((25, 25))
    np.add.at(bigram_counts, (np.roll(sequence, 1), sequence), 1)

    def score_assignment(classes: np.ndarray) -> float:
        class_bigrams = count_class_bigrams(bigram_counts, classes, 5)
        return sum(n * math.log(n) for n in class_bigrams.flat if n) - 2 * sum(
            n * math.log(n) for n in class_bigrams.sum(0) if n
        )

    assignment = exchange_classes(bigram_counts, 5)
    neighbors = (
        np.where(np.arange(25) == unit, target, assignment)
        for unit in range(1, 25)
        for target in range(1, 5)
    )
    assert max(map(score_assignment, neighbors)) == pytest.approx(
        score_assignment(assignment), abs=1e-5
    )


def test_parallel_exchange_counts_all_bigrams_and_reaches_local_optimum(spark):
    sequence = np.random.default_rng(0).zipf(1.3, 4_000) % 12
    bigram_counts = np.zeros((12, 12))
    initial_classes = np.append(0, 1 + np.arange(11) % 4)
    np.add.at(bigram_counts, (np.roll(sequence, 1), sequence), 1)

    def brute_force_best_classes(classes: np.ndarray) -> list[int]:
        def score_move(unit: int, target: int) -> float:
            return log_likelihood(
                count_class_bigrams(
                    bigram_counts, np.where(np.arange(12) == unit, target, classes), 5
                )
            )

        return [
            0,
            *(
                1 + np.argmax([score_move(unit, target) for target in range(1, 5)])
                for unit in range(1, 12)
            ),
        ]

    context_counts = (
        counts @ np.eye(5)[initial_classes]
        for counts in (bigram_counts, bigram_counts.T)
    )
    assert best_classes(
        initial_classes,
        *context_counts,
        bigram_counts.diagonal(),
        count_class_bigrams(bigram_counts, initial_classes, 5),
    ).tolist() == brute_force_best_classes(initial_classes)

    halves = zip(np.split(np.roll(sequence, 1), 2), np.split(sequence, 2), strict=True)
    tiles = pa.Table.from_batches(
        [batch for half in halves for batch in to_tiles([half], 3)]
    )
    units_df = spark.createDataFrame(
        list(enumerate(initial_classes.tolist())), "unit long, class long"
    )
    classes_df, class_bigrams = run_parallel_exchange(
        spark.createDataFrame(tiles, TILE_SCHEMA), units_df, 3, 5
    )
    assignment = classes_df.toArrow().sort_by("unit")["class"].to_numpy()
    assert np.array_equal(
        class_bigrams, count_class_bigrams(bigram_counts, assignment, 5)
    )
    assert assignment.tolist() == brute_force_best_classes(assignment)


def test_frequent_words_are_clustered_regardless_of_suffix(spark):
    nouns, verbs = (
        [f"{stem}{i}ing" for i in range(1_000)] for stem in ("noun", "verb")
    )
    texts = [
        f"the {noun} is {verb}" for noun, verb in zip(nouns, verbs, strict=True)
    ] * MIN_FREQUENT_WORD_COUNT
    model = fit_class_model(documents(spark, list(enumerate(texts))), n_classes=5)
    class_sets = [
        set(get_word_classes(model, words)[:-1])
        for words in (["the"], nouns, ["is"], verbs)
    ]
    assert sorted(map(sorted, class_sets)) == [[1], [2], [3], [4]]


def test_scores_match_for_broadcast_and_joined_classes(spark):
    rows = [
        (seed, f"{generate_sentences(seed)} rare{seed} {generate_sentences(-seed)}")
        for seed in range(60)
    ] + make_edge_case_rows()
    docs_df = documents(spark, rows)
    broadcast_model, join_model = (
        fit_class_model(docs_df, 4, 5, 4, max_sent_words=limit) for limit in (1_000, 3)
    )
    assert (
        broadcast_model.further_classes is None
        and join_model.further_classes.count() >= 7
    )
    assert_same_rows(
        score_documents(docs_df, join_model),
        score_documents(docs_df, broadcast_model).toArrow(),
    )


def test_classes_match_parts_of_speech_and_word_order_affects_perplexity(spark):
    model = fit_class_model(
        documents(spark, [(seed, generate_sentences(seed)) for seed in range(200)]),
        n_classes=4,
    )
    class_sets = [set(get_word_classes(model, words)[:-1]) for words in PARTS_OF_SPEECH]
    assert sorted(map(sorted, class_sets)) == [[1], [2], [3]]

    docs_df = documents(
        spark, [(1, "The cat sees a dog likes"), (2, "cat The a sees likes dog")]
    )
    in_order, shuffled = score_documents(docs_df, model).orderBy("doc_id").collect()
    assert in_order.base_score == pytest.approx(shuffled.base_score)
    assert in_order.perplexity < 4 and shuffled.perplexity > 100


def test_edge_case_scores_match_brute_force(spark):
    training_rows = [
        (seed, generate_sentences(seed)) for seed in range(100)
    ] + make_edge_case_rows()
    rows = [*training_rows, (100, "the unheard-of cat"), (101, "never seen")]
    model = fit_class_model(
        with_clashing_columns(documents(spark, training_rows)),
        6,
        5,
        16,
        max_sent_words=300,
    )

    def tokenize_with_classes(text: str | None) -> list[tuple[str, int]]:
        words = split_words(text, lower=True)
        return [
            ("", 0),
            *zip([*words, ""], get_word_classes(model, words), strict=True),
        ]

    bigrams = [
        bigram
        for _, text in training_rows
        for bigram in pairwise(tokenize_with_classes(text))
    ]
    token_counts = Counter(token for _, token in bigrams)
    class_counts = Counter(class_id for _, (_, class_id) in bigrams)
    class_bigrams = Counter((prev[1], token[1]) for prev, token in bigrams)
    vocab_sizes = Counter(class_id for _, class_id in token_counts)
    successor_counts = Counter(prev_class for prev_class, _ in class_bigrams)

    def log_probability(prev: tuple[str, int], token: tuple[str, int]) -> float:
        smoothing_weight = max(successor_counts[prev[1]], 1)
        class_id = token[1]
        class_prior = (class_counts[class_id] + 1) / (len(bigrams) + 6)
        transition_prob = (
            class_bigrams[prev[1], class_id] + smoothing_weight * class_prior
        ) / (class_counts[prev[1]] + smoothing_weight)
        return math.log10(
            transition_prob
            * (token_counts[token] + 1)
            / (class_counts[class_id] + vocab_sizes[class_id] + 1)
        )

    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens) - 1,
            "n_known": sum(token in token_counts for token in tokens[1:]),
            "score": sum(log_probability(*bigram) for bigram in pairwise(tokens)),
        }
        for doc_id, tokens in (
            (doc_id, tokenize_with_classes(text)) for doc_id, text in rows
        )
    ]
    scored_df = score_documents(with_clashing_columns(documents(spark, rows)), model)
    assert_same_rows(scored_df.select(*expected[0]), pa.Table.from_pylist(expected))
    assert 0 < len(model.frequent_words) < 20 < model.n_types == len(token_counts)


def test_model_fit_on_empty_input_treats_all_words_as_unknown(spark):
    model = fit_class_model(documents(spark, []), n_classes=10)
    assert score_documents(documents(spark, []), model).collect() == []
    assert score_documents(
        documents(spark, [(1, "two words")]), model
    ).first() == pytest.approx((1, 3, 0, 0, -3, 10))
