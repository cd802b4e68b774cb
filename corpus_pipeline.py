"""From raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, including extra ones. Null text is treated as empty
throughout, nulls in other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, struct

from grantlens.llm.corpus import read_corpus, store
from grantlens.llm.jobs import TRAINING_MIX, domain, grade_by_labels
from grantlens.llm.mixing import mix_sources
from grantlens.llm.near_dedup import drop_near_duplicates
from grantlens.llm.packing import explode_pieces, pack_documents
from grantlens.llm.secret_scan import redact_secrets
from grantlens.llm.tokens import token_count
from grantlens.storage.store import open_output

# Without oversampling, source proportions can only be changed by downsampling the corpus.
MIXED_SHARE = 0.8


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as junk or toxic by a quality classifier trained on the `labels` table."""
    graded_df = grade_by_labels(
        _select_with_row_struct(docs, "doc_id", "text"),
        read_corpus(spark, sf_dir, "labels"),
    )
    return graded_df.filter("kept").select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id. Documents without words are all kept."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker and recompute `n_chars`. No rows are dropped."""
    redacted_df = redact_secrets(docs, open_output(spark, None, "secret_ledger"))
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample `MIXED_SHARE` of the tokens without replacement, matching the training mix as closely as possible."""
    input_df = _select_with_row_struct(
        docs, "doc_id", "text", "lang", "source"
    ).withColumn("domain", domain())
    single_epoch_mix = replace(TRAINING_MIX, max_epochs=1)
    return mix_sources(
        input_df, single_epoch_mix, token_count("text"), share=MIXED_SHARE
    ).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. Return one row per document chunk, with its token `ids`."""
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus a `row` struct of all input columns, so an operator's output cannot overwrite them."""
    return docs.select(*columns, struct("*").alias("row"))
