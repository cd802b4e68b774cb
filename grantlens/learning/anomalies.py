"""Score how anomalous each grant is, given the owner's other grants.

The model generates a grant in two steps: first the relation (public, owner, member or external),
then the grantee account. Both probabilities are estimated from the owner's other grants and
smoothed towards an organization-wide prior, which dominates for small accounts. All counts are
leave-one-out, so that a grant cannot inflate its own probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log2, when

from grantlens.model import Relation
from grantlens.scale.execution import materialize
from grantlens.scale.joins import lookup

SCORE_DECIMALS = 6


def score_grant_anomalies(inventory: DataFrame, prior_weight: float) -> DataFrame:
    """Add each grant's surprisal in bits: `relation_bits`, `grantee_bits` and their sum, `score`.

    `prior_weight` is a pseudo-count: the organization-wide prior counts as that many of the owner's grants.
    """
    grants = materialize(inventory)
    pairs = materialize(
        grants.groupBy("owner_account", "relation", "account_id").agg(
            count("*").alias("to_grantee")
        )
    )

    def with_total(
        df: DataFrame, source_df: DataFrame, agg_expr: Column, name: str, *keys: str
    ) -> DataFrame:
        return lookup(df, source_df.groupBy(*keys).agg(agg_expr.alias(name)), keys)

    row_count = count("*")
    grant_count = F.sum("to_grantee")
    pair_stats = (
        pairs.transform(with_total, pairs, grant_count, "of_owner", "owner_account")
        .transform(
            with_total,
            pairs,
            grant_count,
            "of_owner_and_relation",
            "owner_account",
            "relation",
        )
        .transform(with_total, pairs, row_count, "pairs_of_relation", "relation")
        .transform(
            with_total, pairs, row_count, "pairs_of_grantee", "relation", "account_id"
        )
    )
    grants_with_counts = (
        lookup(grants, pair_stats, ["owner_account", "relation", "account_id"])
        .transform(with_total, grants, row_count, "of_service", "service")
        .transform(
            with_total,
            grants,
            row_count,
            "of_service_and_relation",
            "service",
            "relation",
        )
    )

    num_relations = len(Relation.ALL)
    relation_prior = _smoothed_leave_one_out_rate(
        "of_service_and_relation", "of_service", lit(1 / num_relations), num_relations
    )
    grantee_prior = _smoothed_leave_one_out_rate(
        "pairs_of_grantee", "pairs_of_relation", 1 / (col("pairs_of_relation") + 1), 1
    )
    relation_bits = _surprisal_bits(
        _smoothed_leave_one_out_rate(
            "of_owner_and_relation", "of_owner", relation_prior, prior_weight
        )
    )
    grantee_bits = when(
        col("relation").isin(*Relation.CROSS_ACCOUNT),
        _surprisal_bits(
            _smoothed_leave_one_out_rate(
                "to_grantee", "of_owner_and_relation", grantee_prior, prior_weight
            )
        ),
    ).otherwise(0.0)
    scores = {
        "relation_bits": relation_bits,
        "grantee_bits": grantee_bits,
        "score": relation_bits + grantee_bits,
    }
    rounded_scores = (
        F.round(bits, SCORE_DECIMALS).alias(name) for name, bits in scores.items()
    )
    return grants_with_counts.select(*inventory.columns, *rounded_scores)


def _smoothed_leave_one_out_rate(
    count_col: str, total_col: str, prior: Column, prior_weight: float
) -> Column:
    """Return `count_col` / `total_col`, excluding the current row and smoothed towards `prior`."""
    return (col(count_col) - 1 + prior * prior_weight) / (
        col(total_col) - 1 + prior_weight
    )


def _surprisal_bits(probability: Column) -> Column:
    return log2(1 / probability)
