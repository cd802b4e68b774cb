"""Exchange clustering (Kneser and Ney 1993): find word classes that maximize a class bigram model's likelihood.

Up to a constant, the log-likelihood is the sum of n log n over the class bigram counts, minus twice the
same sum over the class unigram counts. Each word in turn moves to the class with the largest likelihood gain.
"""

from __future__ import annotations

import numpy as np

SWEEPS_BEFORE_MERGING = 2
MAX_SWEEPS = 12


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    word_class_counts = np.array(
        [np.bincount(classes, row, n_classes) for row in bigrams]
    )
    return np.array(
        [
            word_class_counts[classes == class_id].sum(axis=0)
            for class_id in range(n_classes)
        ]
    )


def exchange_classes(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign a class to each word, where `bigrams[u, v]` counts how often v follows u.

    Word 0 is the text boundary marker and the only member of class 0. Each word's row and column sums must be
    equal. Initially, the most frequent words get one class each and the rest share one. Single-word moves would
    never free up a redundant class, so clustering starts with twice as many classes and merges the most similar.
    """
    word_counts = bigrams.sum(axis=1)
    by_frequency = 1 + np.argsort(-word_counts[1:], kind="stable")
    observed_words = by_frequency[word_counts[by_frequency] > 0]
    classes = np.zeros(len(bigrams), np.int64)
    classes[by_frequency] = np.minimum(np.arange(1, len(bigrams)), 2 * n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, 2 * n_classes)

    def run_sweeps(max_sweeps: int) -> None:
        for _ in range(max_sweeps):
            prev_classes = classes.copy()
            for word in observed_words:
                classes[word] = _exchange(word, bigrams, classes, class_bigrams)
            if np.array_equal(prev_classes, classes):
                return

    run_sweeps(SWEEPS_BEFORE_MERGING)
    while len(class_bigrams) > n_classes:
        class_map = _merge_best_pair(class_bigrams)
        classes, class_bigrams = class_map[classes], count_class_bigrams(
            class_bigrams, class_map, len(class_bigrams) - 1
        )
    run_sweeps(MAX_SWEEPS)
    return classes


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Compute the model's log-likelihood from its class bigram counts, up to a constant."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=1)).sum()


def best_classes(
    classes: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
    class_bigrams: np.ndarray,
) -> np.ndarray:
    """Return each word's best class with all other words held fixed. Ties and the boundary marker keep their class.

    Word u is in class `classes[u]`, is followed by class c `successors[u, c]` times and is preceded by it
    `predecessors[u, c]` times. Both counts include the `self_loops[u]` times that the word follows itself.
    """
    current_idx = (np.arange(len(classes)), classes)
    word_counts = successors.sum(axis=1)
    class_counts = class_bigrams.sum(axis=1)
    intra_class = successors + predecessors + self_loops[:, None]
    gains = _n_log_n_delta(class_bigrams.diagonal(), intra_class) - 2 * _n_log_n_delta(
        class_counts, word_counts[:, None]
    )
    intra_current = intra_class[current_idx] - 2 * self_loops
    baseline = _n_log_n_delta(
        class_bigrams[classes, classes] - intra_current, intra_current
    ) - 2 * _n_log_n_delta(class_counts[classes] - word_counts, word_counts)
    for counts, reverse_counts, bigrams in (
        (successors, predecessors, class_bigrams),
        (predecessors, successors, class_bigrams.T),
    ):
        inter_class = counts.copy()
        inter_class[current_idx] = 0
        gains += _n_log_n_delta(
            bigrams.T[classes] - reverse_counts,
            (counts[current_idx] - self_loops)[:, None],
        )
        baseline += _n_log_n_delta(bigrams[classes] - inter_class, inter_class).sum(
            axis=1
        )
        for context_class in range(len(class_bigrams)):
            unique_counts, inverse = np.unique(
                inter_class[:, context_class], return_inverse=True
            )
            context_gains = _n_log_n_delta(
                bigrams[:, context_class], unique_counts[:, None]
            )
            context_gains[:, context_class] = 0
            gains += context_gains[inverse]
    gains[current_idx] = baseline
    return np.where(
        (classes > 0) & (gains[:, 1:].max(axis=1) > baseline + 1e-6),
        1 + gains[:, 1:].argmax(axis=1),
        classes,
    )


def _merge_best_pair(class_bigrams: np.ndarray) -> np.ndarray:
    """Return the old-to-new class id mapping that merges the two classes with the smallest likelihood loss."""

    def merge_gain(*counts: np.ndarray) -> np.ndarray:
        return _n_log_n(sum(counts)) - sum(map(_n_log_n, counts))

    class_ids = np.arange(len(class_bigrams))
    diagonal = class_bigrams.diagonal()
    class_counts = class_bigrams.sum(axis=1)
    context_gains = merge_gain(class_bigrams[:, None], class_bigrams) + merge_gain(
        class_bigrams.T[:, None], class_bigrams.T
    )
    self_context_gains = context_gains[class_ids, :, class_ids]
    gains = context_gains.sum(axis=2) - self_context_gains - self_context_gains.T
    gains += merge_gain(
        diagonal[:, None], diagonal, class_bigrams, class_bigrams.T
    ) - 2 * merge_gain(class_counts[:, None], class_counts)
    gains[0] = gains[np.tril_indices(len(class_bigrams))] = -np.inf
    target, source = np.unravel_index(gains.argmax(), gains.shape)
    return np.where(class_ids == source, target, class_ids - (class_ids > source))


def _exchange(
    word: int, bigrams: np.ndarray, classes: np.ndarray, class_bigrams: np.ndarray
) -> int:
    """Return the word's best class and update `class_bigrams` in place for the move. Ties keep the current class."""
    current_class = classes[word]
    self_loops = bigrams[word, word]
    successors, predecessors = (
        np.bincount(classes, counts, len(class_bigrams))
        for counts in (bigrams[word], bigrams[:, word])
    )
    successors[current_class] -= self_loops
    predecessors[current_class] -= self_loops

    def update_counts(target: int, sign: int) -> None:
        class_bigrams[target] += sign * successors
        class_bigrams[:, target] += sign * predecessors
        class_bigrams[target, target] += sign * self_loops

    update_counts(current_class, -1)
    baseline = _n_log_n(class_bigrams)
    diagonal = class_bigrams.diagonal()
    class_counts = class_bigrams.sum(axis=1) + predecessors
    off_diagonal = (
        _n_log_n(class_bigrams + successors)
        - baseline
        + _n_log_n(class_bigrams.T + predecessors)
        - baseline.T
    )
    gains = off_diagonal.sum(axis=1) - off_diagonal.diagonal()
    gains += (
        _n_log_n(diagonal + successors + predecessors + self_loops)
        - baseline.diagonal()
    )
    gains -= 2 * (
        _n_log_n(class_counts + successors.sum() + self_loops) - _n_log_n(class_counts)
    )
    best_class = 1 + int(gains[1:].argmax())
    target = (
        best_class if gains[best_class] > gains[current_class] + 1e-6 else current_class
    )
    update_counts(target, 1)
    return target


def _n_log_n_delta(counts: np.ndarray, delta: np.ndarray) -> np.ndarray:
    """Return the increase in n log n from adding `delta`. Numerically stable when `delta` is much less than `counts`."""
    return delta * np.log(np.maximum(counts + delta, 1)) + counts * np.log1p(
        delta / np.maximum(counts, 1)
    )


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
