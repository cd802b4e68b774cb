"""Merge overlapping or adjacent byte spans of a text, and remove or replace them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    get,
    lit,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from grantlens.functions.evaluation_order import bind


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) rows into a sorted `spans` array per text, identified by `key`."""
    window = Window.partitionBy(key).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.repartition(key)
        .withColumn("opens", coalesce(col("start") > prev_max_end, lit(True)))
        .withColumn("run", count_if("opens").over(window))
        .groupBy(key, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(key)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def replace_spans(data: Column, spans: Column, replacement: str = "") -> Column:
    """Replace each span of the binary column `data` with `replacement`. `spans` must be merged and may be null.

    Spark copies a binary column whenever it is read, so it is bound once rather than read for every span.
    """

    def apply_replacement(content: Column, ranges: Column) -> Column:
        def get_preceding_text(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(ranges, index - 1)["end"], lit(0))
            return content.substr(prev_end + 1, span["start"] - prev_end).cast("string")

        trailing_text = substr(content, element_at(ranges, -1)["end"] + 1).cast(
            "string"
        )
        return array_join(
            array_append(transform(ranges, get_preceding_text), trailing_text),
            replacement,
        )

    replaced = bind(
        data,
        lambda content: bind(spans, lambda ranges: apply_replacement(content, ranges)),
    )
    return when(size(spans) > 0, replaced.cast("binary")).otherwise(data)
