from __future__ import annotations

import time

from pyspark.sql.functions import col

from grantlens.llm.spans import merge_spans, replace_spans

SPANS_TYPE = "array<struct<start: long, end: long>>"


def test_merges_adjacent_overlapping_and_nested_spans(spark):
    rows = [
        ("a", 0, 10),
        ("a", 2, 3),
        ("a", 2, 3),
        ("a", 10, 12),
        ("a", 13, 14),
        ("b", 11, 13),
    ]
    merged = merge_spans(
        spark.createDataFrame(rows, "key string, start long, end long"), "key"
    )
    assert dict(merged.collect()) == {"a": [(0, 12), (13, 14)], "b": [(11, 13)]}


def test_replace_spans_handles_text_boundaries_and_empty_or_null_spans(spark):
    rows = [
        ("abcdé", [(0, 1), (2, 3), (4, 6)]),
        ("abc", [(0, 3)]),
        ("abc", []),
        ("abc", None),
        (None, None),
    ]
    replaced_col = replace_spans(col("text").cast("binary"), col("spans"), "_").cast(
        "string"
    )
    result = spark.createDataFrame(rows, f"text string, spans {SPANS_TYPE}").select(
        replaced_col
    )
    assert [text for (text,) in result.collect()] == ["_b_d_", "_", "abc", "abc", None]


def test_replace_spans_does_not_copy_text_per_span(spark):
    n_spans = 100_000
    row = (
        ("k" * 90 + "x" * 10) * n_spans,
        [(100 * i + 90, 100 * i + 100) for i in range(n_spans)],
    )
    df = spark.createDataFrame([row], f"text string, spans {SPANS_TYPE}")
    start_time = time.monotonic()
    [(result,)] = df.select(
        replace_spans(col("text").cast("binary"), col("spans"))
    ).collect()
    assert result == b"k" * 90 * n_spans
    assert time.monotonic() - start_time < 30
