from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from grantlens.llm.passage_dedup import remove_repeated_passages
from grantlens.llm.suffix_sorting import Workspace, sort_suffixes
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_clashing_columns,
)


def brute_force(rows, min_bytes: int) -> list[tuple]:
    """Return the expected document ID, removed spans and kept bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, data in sorted(text for text in texts if text[0] is not None):
        for start in range(len(data) - min_bytes + 1):
            first_doc_by_window.setdefault(data[start : start + min_bytes], doc_id)
    results = []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + min_bytes]] < doc_id
            ):
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"\1+", removal_mask)],
                kept_bytes,
            )
        )
    return results


def make_overlapping_documents() -> list[tuple]:
    """Build documents from slices of a few shared passages, plus edge cases around the 50-byte threshold."""
    rng = random.Random(3)
    passages = [generate_text(40, seed) for seed in range(6)] + ["ab" * 90, "\0" * 120]
    overlapping = [
        "".join(
            rng.choice(passages)[rng.randint(0, 80) :][: rng.randint(5, 150)]
            for _ in range(4)
        )
        for _ in range(120)
    ]
    base = generate_text(30, "exact").replace("é", "e")
    edge_cases = [
        base[:50],
        f"<{base[:49]}>",
        f"<{base[:50]}>",
        base[60:85],
        base[85:110],
        base[60:110],
    ]
    return list(
        enumerate(
            [
                *overlapping,
                *edge_cases,
                generate_text(20, "own") * 3,
                "x" * 9_000,
                generate_text(20_000, "long")[500:9_000],
            ]
        )
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.integers(0, 3) | st.just(255), max_size=50).map(bytes),
    st.integers(1, 3),
    st.sampled_from([1, 6, 50]),
    st.sampled_from([2, 9, 1000]),
)
def test_induced_sorting_matches_naive_suffix_sort(chunk, repeats, depth, batch_size):
    text = chunk * repeats
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(text, np.uint8), 256, depth, Workspace(None, batch=batch_size)
    )
    suffixes = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == suffixes
    assert lcp[1:].tolist() == [
        min(depth, len(commonprefix(pair))) for pair in pairwise(suffixes)
    ]


def test_suffix_sort_peak_memory_is_a_fraction_of_output_size(tmp_path):
    data = (generate_text(40_000, "shard") * 2).encode()
    workspace = Workspace(str(tmp_path), memory_bytes=10_000, batch=2_048)
    tracemalloc.start()
    suffix_array, lcp = sort_suffixes(np.frombuffer(data, np.uint8), 256, 50, workspace)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    assert peak_bytes < (suffix_array.nbytes + lcp.nbytes) / 4
    assert np.array_equal(np.sort(suffix_array), np.arange(len(data)))
    windows = [data[start : start + 50] for start in suffix_array.tolist()]
    assert windows == sorted(windows)
    assert (lcp[1:] == 50).tolist() == [
        left == right for left, right in pairwise(windows)
    ]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 11, "block_bytes": 8_000},
        {"min_bytes": 50, "max_label_bytes": 1_500},
    ],
    ids=["defaults", "many blocks", "hot labels"],
)
def test_passage_deduplication_matches_brute_force(spark, tmp_path, options):
    rows = make_overlapping_documents() + make_edge_case_rows()
    docs = with_clashing_columns(documents(spark, rows))
    result = remove_repeated_passages(
        docs, workspace=Workspace(str(tmp_path), 1_000, 4_096), **options
    )
    assert result.columns == [*docs.columns, "removed_spans", "kept_bytes"]
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in result.collect()
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, options["min_bytes"]))


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(30, 1)), (2, generate_text(30, 2))]],
    ids=["empty", "no repeats"],
)
def test_documents_without_duplicate_passages_are_unchanged(spark, rows):
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert sort_rows((row.doc_id, row.kept_bytes.decode()) for row in result) == rows
