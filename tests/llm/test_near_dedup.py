from __future__ import annotations

import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from grantlens.llm import near_dedup
from grantlens.llm.corpus import store
from grantlens.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    shingles_of,
    sort_rows,
    with_clashing_columns,
)


def brute_force(rows) -> list[tuple]:
    shingle_sets = [shingles_of(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            merged = groups[i] | groups[j]
            for index in merged:
                groups[index] = merged
    min_ids = [
        min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        for group in groups
    ]
    return [
        (row[0], len(shingles), min_id, min_id == row[0])
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids, strict=True)
    ]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2_048)
    window_words = generate_text(400, "river").split()
    threshold_words = generate_text(44, "exact").split()
    sliding_windows = [
        " ".join(window_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    edited_variants = [
        apply_random_edits(generate_text(150, "family"), seed % 7, seed)
        for seed in range(60)
    ]
    templated = [
        f"{generate_text(70, 'template')} {generate_text(4 + seed % 25, seed)}"
        for seed in range(50)
    ]
    threshold_cases = [
        " ".join(threshold_words),
        " ".join(threshold_words[:34]),
        " ".join(threshold_words[11:]),
    ]
    texts = [
        *sliding_windows,
        *edited_variants,
        *templated,
        *threshold_cases,
        "a b c",
        "A  b\nC",
        "a b",
        generate_text(25, "no id"),
    ]
    random.Random(5).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    groups_df = near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    assert sort_rows(groups_df.collect()) == sort_rows(brute_force(rows))


def test_large_groups_and_shared_boilerplate_require_few_comparisons(
    spark, monkeypatch
):
    stored_dfs = []

    def store_spy(df):
        stored_dfs.append(store(df))
        return stored_dfs[-1]

    monkeypatch.setattr(near_dedup, "store", store_spy)
    near_duplicates = [
        apply_random_edits(generate_text(120, "copied"), 1, seed)
        for seed in range(1_000)
    ]
    distinct_texts = [
        f"{generate_text(60, 'licence')} {generate_text(30, seed)}"
        for seed in range(1_000)
    ]
    rows = [
        *enumerate([*near_duplicates, *distinct_texts]),
        (0, near_duplicates[0]),
        (2_000, None),
        (2_001, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(1_000, 2_002),
    ]
    assert max(df.count() for df in stored_dfs) < 10 * len(rows)
    assert (
        sum(df.filter("seeks").count() for df in stored_dfs if "seeks" in df.columns)
        < 100
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_lsh_banding_has_low_false_negative_rate_at_threshold():
    assert SimilarityConfig().chance_to_miss(0.75) < 1 / 25_000
    assert SimilarityConfig(halves=2, minhashes_per_half=1).chance_to_miss(0.5) == 0.75
    with pytest.raises(ValueError):
        SimilarityConfig(halves=1)
