from __future__ import annotations

import pytest

import corpus_pipeline
from grantlens.llm.corpus import store
from grantlens.llm.secret_scan import REDACTED
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
    with_clashing_columns,
)

STAGES = dict(corpus_pipeline.STAGES)

# Fake credential, used only for testing.
SECRET = "0123456789abcdef" * 2
CLEAN_DOCS = [
    (doc_id, generate_text(80, doc_id), ("en", "de")[doc_id % 2], f"src{doc_id % 3}")
    for doc_id in range(120)
]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(80, doc_id).upper().replace(" ", "### "), "en", "src0")
    for doc_id in range(120, 160)
]
DUPLICATE_AND_SECRET_DOCS = [
    (200, f"{CLEAN_DOCS[0][1]} more", "en", "src0"),
    (201, f"{generate_text(80, 201)} token={SECRET}", "de", "src1"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_AND_SECRET_DOCS
    ).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (row[0], int(row in CLEAN_DOCS), 0)
        for row in (CLEAN_DOCS + LOW_QUALITY_DOCS)[::2]
    ]
    labels += [(1, None, 0), (3, 1, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, data_dir, monkeypatch):
    outputs = []

    def store_spy(df):
        outputs.append(store(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "store", store_spy)
    pieces = corpus_pipeline.run(spark, data_dir).collect()
    filtered, deduplicated, redacted, mixed = (
        {row.doc_id: row for row in df.collect()} for df in outputs[:-1]
    )

    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in outputs[:-1]
    )
    assert sorted(filtered) == [*range(120), 200, 201]
    assert sorted(deduplicated) == sorted(redacted) == [*range(120), 201]
    assert [
        doc_id for doc_id in redacted if redacted[doc_id] != deduplicated[doc_id]
    ] == [201]
    assert redacted[201].text.endswith(f"token={REDACTED}") and redacted[
        201
    ].n_chars == len(redacted[201].text)
    assert 0.75 * len(redacted) < len(mixed) == outputs[3].count() < 0.9 * len(redacted)
    assert all(row == redacted[doc_id] for doc_id, row in mixed.items())
    assert {piece.doc_id for piece in pieces} == set(mixed)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, data_dir, name):
    docs = with_clashing_columns(
        documents(spark, CLEAN_DOCS + LOW_QUALITY_DOCS + make_edge_case_rows())
    )
    input_rows = docs.collect()
    result = STAGES[name](spark, docs, data_dir)
    rows = result.collect()
    if name == "packing":
        assert {row.doc_id for row in rows} == {row.doc_id for row in input_rows}
    else:
        assert result.columns == docs.columns
        assert len(rows) > 20
        assert set(sort_rows(row[:4] + row[5:] for row in rows)) <= set(
            sort_rows(row[:4] + row[5:] for row in input_rows)
        )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, data_dir, name):
    assert STAGES[name](spark, documents(spark, []), data_dir).collect() == []
