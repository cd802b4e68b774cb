"""Machine learning jobs that use the snapshot and past reviews to prioritize what to investigate."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from grantlens.learning import anomalies, peers, triage
from grantlens.plans.common import get_grant_inventory, get_org_wide_findings
from grantlens.scale.execution import materialize
from grantlens.sources.files import read_reviews
from grantlens.sources.snapshot import read_snapshot
from grantlens.storage.store import open_output

TRIAGE_MODEL = "triage_model"
TRIAGE_QUALITY = "triage_quality"
CLUSTERS = "clusters"


def finding_triage_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each resource's exposure is unintended, to prioritize the review queue.

    The model is saved with its evaluation metrics on the holdout reviews, and scoring uses the saved model.
    """
    features = triage.exposure_features(read_snapshot(spark, data_dir))
    examples = materialize(triage.with_labels(features, read_reviews(spark, data_dir)))
    with open_output(spark, output_dir, "finding_triage_model") as output:
        triage.train(examples).save(output.new_path(TRIAGE_MODEL))
        predictions = triage.score(
            LogisticRegressionModel.load(output.path(TRIAGE_MODEL)), examples
        )
        output.replace(TRIAGE_QUALITY, triage.evaluate_holdout(predictions))
    return predictions


def account_profile_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Group accounts into `k` clusters by finding profile and compute each account's distance to its centroid."""
    profiles = peers.account_profiles(
        get_org_wide_findings(read_snapshot(spark, data_dir))
    )
    clustered = peers.assign_clusters(profiles, k, seed)
    with open_output(spark, output_dir, "account_profile_clusters") as output:
        output.replace(CLUSTERS, peers.cluster_means(clustered))
    return peers.with_distance(clustered, output.read(CLUSTERS))


def grant_anomaly_scores(
    spark: SparkSession, data_dir: str, prior_weight: float = 5.0
) -> DataFrame:
    """Compute each grant's anomaly score, in bits, relative to the owner's and the organization's other grants."""
    return anomalies.score_grant_anomalies(
        get_grant_inventory(read_snapshot(spark, data_dir)), prior_weight
    )
