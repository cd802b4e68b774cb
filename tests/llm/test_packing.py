from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from grantlens.llm.packing import best_fit_lengths, explode_pieces, pack_documents
from grantlens.llm.tokens import DEFAULT_TOKENIZER, load_encoder
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns
from tests.sessions import physical_plan

FRAGMENTS = [
    *" \n\t\r'sdtlLa1.,é😀 \u0085   　 \x1c",
    "'ll",
    "  ",
    "<|endoftext|>",
    "the",
]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file(DEFAULT_TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def sequence_sizes(pieces) -> list[int]:
    """Return the sorted sequence lengths, asserting that each sequence's pieces are contiguous from offset 0."""
    sizes = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sizes[piece.sequence_id]
        sizes[piece.sequence_id] += piece.length
    return sorted(sizes.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    texts = [
        None,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(5_000)),
    ]
    ids, offsets = load_encoder(tokenizer_file(name))(pa.array(texts))
    expected = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
        [text or "" for text in texts], False, False
    )
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        encoding.ids for encoding in expected
    ]


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 60))
def test_best_fit_lengths_finds_optimal_subset_sum(lengths, capacity):
    selected = best_fit_lengths(Counter(lengths).items(), capacity)
    subset_sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    assert sum(selected) == max(total for total in subset_sums if total <= capacity)
    assert Counter(selected) <= Counter(lengths)


def test_finds_exact_fit_where_greedy_packing_leaves_slack(spark):
    rows = [
        (doc_id, " a" * (length - 1))
        for doc_id, length in enumerate([10, 9, 7, 4, 4, 3, 3])
    ]
    sequences = pack_documents(
        documents(spark, rows, partitions=1), capacity=20, max_slack=20
    ).collect()
    assert [sum(piece.length for piece in row.pieces) for row in sequences] == [20, 20]
    assert sum(len(row.pieces) for row in sequences) == len(rows)


def test_splits_documents_instead_of_padding_when_none_fit_together(spark):
    docs = documents(spark, [(doc_id, " a" * 54) for doc_id in range(60)], partitions=1)
    pieces = explode_pieces(
        pack_documents(docs, capacity=100, max_slack=2, pool_sequences=3)
    ).collect()
    assert min(sequence_sizes(pieces)[1:]) >= 98


def test_packing_preserves_token_ids_of_edge_case_rows(spark, ids_of):
    pieces = explode_pieces(
        pack_documents(
            with_clashing_columns(documents(spark, make_edge_case_rows())), capacity=64
        )
    ).collect()
    packed = Counter(
        (piece.doc_id, piece.doc_tokens, piece.start + i, token)
        for piece in pieces
        for i, token in enumerate(np.frombuffer(piece.ids, "<u4").tolist())
    )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in make_edge_case_rows()]
    assert packed == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    assert max(sequence_sizes(pieces)) == 64


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_packing_does_not_shuffle(spark, sample):
    assert "Exchange" not in physical_plan(
        pack_documents(spark.read.parquet(f"{sample.data_dir}/documents.parquet"))
    )
