"""Cluster accounts by the mix of access classes among their findings."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, sqrt

from grantlens.functions.access import CLASS_COUNTS
from grantlens.operators.summaries import count_by_owner
from grantlens.scale.execution import materialize
from grantlens.scale.joins import lookup

# Each share of a profile, with the class count that it comes from.
PROFILE_FEATURES = {count.replace("_count", "_share"): count for count in CLASS_COUNTS}
PROFILES_PER_PARTITION = 1_000_000


def account_profiles(findings: DataFrame) -> DataFrame:
    """Per owning `account_id`: the share of its findings in each class."""
    shares = (
        (col(count) / col("findings")).alias(share)
        for share, count in PROFILE_FEATURES.items()
    )
    return count_by_owner(findings).select("account_id", *shares)


def assign_clusters(profiles: DataFrame, k: int, seed: int) -> DataFrame:
    """Add a `cluster_id` below `k`, by k-means.

    Most accounts have one of a few profiles, so the fit runs on the distinct profiles, weighted by
    their accounts. Their layout depends on the data alone, so a seed gives the same clusters on
    a cluster of any size.
    """
    profiles = materialize(profiles)
    accounts = profiles.count()
    if accounts == 0:
        return profiles.withColumn("cluster_id", lit(0))

    features = array_to_vector(array(*PROFILE_FEATURES))
    points = materialize(
        profiles.groupBy(*PROFILE_FEATURES)
        .agg(F.count("*").alias("accounts"))
        .repartition(accounts // PROFILES_PER_PARTITION + 1, *PROFILE_FEATURES)
        .sortWithinPartitions(*PROFILE_FEATURES)
        .withColumn("features", features)
    )
    # The default solver fails if there are fewer profiles than clusters.
    model = KMeans(
        k=k, seed=seed, solver="row", weightCol="accounts", predictionCol="cluster_id"
    ).fit(points)
    return model.transform(profiles.withColumn("features", features)).drop("features")


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Per cluster: its number of `accounts` and their mean profile."""
    means = (avg(share).alias(f"mean_{share}") for share in PROFILE_FEATURES)
    return clustered.groupBy("cluster_id").agg(F.count("*").alias("accounts"), *means)


def with_distance(clustered: DataFrame, means: DataFrame) -> DataFrame:
    """Add the Euclidean `distance` from each account's profile to its cluster's mean."""
    squares = (
        F.pow(col(share) - col(f"mean_{share}"), 2) for share in PROFILE_FEATURES
    )
    return lookup(clustered, means, "cluster_id").select(
        *clustered.columns, sqrt(sum(squares)).alias("distance")
    )
