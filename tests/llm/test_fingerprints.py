from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantlens.llm.fingerprints import (
    containment,
    estimate_containment,
    merge_sketches,
    estimate_jaccard,
    downsample_sketch,
    sketch,
    with_sketches,
)
from grantlens.llm.words import shingle_sets
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    shingles_of,
    with_clashing_columns,
)

WORDS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "é",
        "\0",
        "a\0",
        "abcdefgh",
        "abcdefghi",
        "abcdefgh" * 2,
        " ",
        "\n",
        "\x0b",
    ]
)


@settings(deadline=None)
@given(st.lists(st.none() | st.lists(WORDS, max_size=12).map(" ".join), max_size=6))
def test_shingle_hashes_preserve_intersection_sizes(texts):
    hashes, offsets = shingle_sets(pa.array(texts, pa.string()))
    hash_sets = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    expected_sets = list(map(shingles_of, texts))
    assert [end - start for start, end in pairwise(offsets)] == list(
        map(len, expected_sets)
    )
    assert [len(a & b) for a in hash_sets for b in hash_sets] == [
        len(a & b) for a in expected_sets for b in expected_sets
    ]


def test_sketch_keeps_all_hashes_below_sampling_threshold(spark):
    docs_df = with_sketches(
        with_clashing_columns(documents(spark, make_edge_case_rows())), fraction=0.25
    )
    rows = docs_df.withColumns(
        {
            "all": sketch("text", 1.0),
            "scaled": downsample_sketch(sketch("text", 1.0), 0.25),
        }
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert len(row.all) == len(shingles_of(row.text))
        assert row.scaled == [value for value in row.all if value < 2**61]
        assert row.sketch == (row.scaled or row.all[:1])


def test_estimates_are_accurate_for_texts_of_very_different_lengths(spark):
    short_text = generate_text(600, "page")
    long_text = generate_text(50_000, "book")
    pairs = [
        (short_text, f"{long_text} {short_text}"),
        (f"{short_text} {generate_text(600, 'more')}", f"{short_text} {long_text}"),
        (short_text, long_text),
        (short_text, short_text.encode().upper().decode()),
        (None, " "),
    ]
    sketches_df = spark.createDataFrame(pairs, "part string, whole string").select(
        sketch("part"), sketch("whole")
    )
    estimates_df = sketches_df.toDF("part", "whole").select(
        containment("part", "whole"), estimate_jaccard("part", "whole")
    )
    contained, half_contained, disjoint, equal, empty = map(
        tuple, estimates_df.collect()
    )
    assert contained == (1.0, pytest.approx(0.012, abs=0.005))
    assert half_contained[0] == pytest.approx(0.5, abs=0.12)
    assert (disjoint, equal, empty) == ((0.0, 0.0), (1.0, 1.0), (None, 1.0))


def test_merged_sketches_estimate_containment_in_corpus(spark):
    passages = [generate_text(500, seed) for seed in range(4)]
    corpus_df = with_sketches(documents(spark, enumerate([*passages[:3], passages[0]])))
    merged_df = merge_sketches(corpus_df)
    expected_hashes = set().union(*(row.sketch for row in corpus_df.collect()))
    assert sorted(row.hash for row in merged_df.collect()) == sorted(expected_hashes)

    texts = [
        f"{passages[0]} {passages[2]}",
        f"{passages[1]} {passages[3]}",
        passages[3],
        None,
    ]
    estimates = (
        estimate_containment(
            with_sketches(documents(spark, enumerate(texts))), merged_df
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.containment for row in estimates] == [
        pytest.approx(1, abs=0.03),
        pytest.approx(0.5, abs=0.12),
        0.0,
        None,
    ]


def test_empty_input_returns_no_sketches(spark):
    empty_df = with_sketches(documents(spark, []))
    assert (
        empty_df.collect()
        == estimate_containment(empty_df, merge_sketches(empty_df)).collect()
        == []
    )
