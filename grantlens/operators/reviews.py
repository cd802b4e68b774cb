"""Manual review of findings: apply decisions, track open findings and sample findings for review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    least,
    lit,
    row_number,
    sha2,
    struct,
    when,
)

from grantlens.functions.access import is_exposed
from grantlens.functions.labels import format_set
from grantlens.functions.resources import fill_unknown
from grantlens.model import Relation
from grantlens.operators.crawl import latest_struct, readings, valid_grants
from grantlens.operators.ownership import with_relation
from grantlens.scale.execution import materialize, sort_prefix
from grantlens.scale.joins import lookup

INTENDED = "intended"
UNINTENDED = "unintended"


def _get_latest_decisions(reviews: DataFrame) -> DataFrame:
    """Return the latest conclusive review for each `arn`."""
    return (
        reviews.filter(col("verdict").isin(INTENDED, UNINTENDED))
        .groupBy(sort_prefix("uri"), col("uri").alias("arn"))
        .agg(F.max(struct("reviewed_at", "review_id", "verdict")).alias("latest"))
        .select("arn", "latest.*")
    )


def unintended(reviews: DataFrame) -> DataFrame:
    """Return the latest conclusive review for each `arn` where that review marked the exposure as unintended."""
    return (
        _get_latest_decisions(reviews)
        .filter(col("verdict") == UNINTENDED)
        .drop("verdict")
    )


def with_decision(df: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the `verdict`, `review_id` and `reviewed_at` of each `arn`'s latest conclusive review, if any."""
    return lookup(df, _get_latest_decisions(reviews), "arn", "left")


def filter_accepted_findings(findings: DataFrame) -> DataFrame:
    """Filter the output of `with_decision` to findings that were marked as intended."""
    return findings.filter(col("verdict") == INTENDED).drop("verdict")


def open_findings(findings: DataFrame) -> DataFrame:
    """Return findings not marked as intended, with a `review_state` of 'confirmed' or 'undecided'."""
    state = when(col("verdict").isNull(), "undecided").otherwise("confirmed")
    return (
        findings.filter(~col("verdict").eqNullSafe(INTENDED))
        .withColumn("review_state", state)
        .drop("verdict")
    )


def find_stale_acceptances(
    feed: DataFrame, reviews: DataFrame, snapshot_grants: DataFrame, members: DataFrame
) -> DataFrame:
    """Find accepted ARNs whose latest record has public or external grantees that were added since the review.

    The baseline is the latest record as of the review, falling back to `snapshot_grants` if there is none.
    """
    accepted = materialize(
        _get_latest_decisions(reviews).filter(col("verdict") == INTENDED)
    )
    records = valid_grants(
        feed.join(accepted, col("uri") == col("arn"), "semi")
    ).withColumnRenamed("uri", "arn")
    snapshot_grantees = (
        snapshot_grants.join(accepted, "arn", "semi")
        .groupBy("arn")
        .agg(collect_set("account_id").alias("known"))
    )
    return (
        lookup(
            records.withColumnRenamed("account_id", "owner_account"), accepted, "arn"
        )
        .groupBy("arn", "review_id", "reviewed_at")
        .agg(
            latest_struct("record_id", "observed_at", "owner_account", "grants").alias(
                "latest"
            ),
            latest_struct("grants", among=col("observed_at") <= col("reviewed_at"))[
                "grants"
            ].alias("reviewed"),
        )
        .join(snapshot_grantees, "arn", "left")
        .select("*", "latest.*")
        .withColumn(
            "account_id",
            explode(array_except("grants", coalesce("reviewed", "known", array()))),
        )
        .transform(with_relation, members)
        .filter(col("relation").isin(*Relation.OUTSIDE))
        .groupBy("arn", "review_id", "reviewed_at", "record_id", "observed_at")
        .agg(format_set(collect_list("account_id")).alias("added_accounts"))
    )


def track_fix_status(
    feed: DataFrame, reviews: DataFrame, members: DataFrame
) -> DataFrame:
    """Derive each ARN's `first_closed` time and `fix_state` from the records after its 'unintended' verdict.

    The state is 'fixed' or 'reopened' if the exposure was closed, 'still_open' if not, and 'unverified'
    if there is no later record. Only records for those ARNs are parsed.
    """
    confirmed = materialize(unintended(reviews))
    join_condition = (col("uri") == col("arn")) & (
        col("observed_at") > col("reviewed_at")
    )
    fix_progress = (
        readings(feed.join(confirmed, join_condition, "semi"), members)
        .groupBy(col("uri").alias("arn"))
        .agg(
            F.min(when(~is_exposed(col("access")), col("observed_at"))).alias(
                "first_closed"
            ),
            latest_struct("access")["access"].alias("access"),
        )
    )
    state = (
        when(col("access").isNull(), "unverified")
        .when(col("first_closed").isNull(), "still_open")
        .when(is_exposed(col("access")), "reopened")
        .otherwise("fixed")
    )
    return confirmed.join(fix_progress, "arn", "left").withColumn("fix_state", state)


def stratified_sample(findings: DataFrame, k: int, salt: str) -> DataFrame:
    """Sample the `k` ARNs with the smallest salted SHA-256 hash per service and access class.

    `weight` is the number of ARNs that each sampled ARN represents.
    """
    stratum_cols = ("service", "access")
    population = materialize(
        findings.select(fill_unknown("service"), "access", "arn").distinct()
    )
    stratum_sizes = population.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    sample_window = Window.partitionBy(*stratum_cols).orderBy(
        sha2(concat(lit(salt), "arn"), 256)
    )
    sampled = population.withColumn("draw_no", row_number().over(sample_window)).filter(
        col("draw_no") <= k
    )
    weight = col("stratum_size") / least("stratum_size", lit(k))
    return lookup(sampled, stratum_sizes, stratum_cols).select(
        *stratum_cols,
        col("draw_no").cast("long"),
        "arn",
        "stratum_size",
        weight.alias("weight"),
    )
