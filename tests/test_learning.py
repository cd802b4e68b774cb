"""Tests for model accuracy on held-out data, reproducibility, and handling of empty or minimal input."""

from __future__ import annotations

import numpy as np
import pytest

from grantlens.learning.triage import exposure_features
from grantlens.plans.learning import (
    CLUSTERS,
    TRIAGE_QUALITY,
    account_profile_clusters,
    finding_triage_model,
    grant_anomaly_scores,
)
from grantlens.sources.schemas import REVIEWS
from grantlens.sources.snapshot import read_snapshot
from grantlens.storage.store import Store
from tests.awkward import build_edge_case_estate
from tests.comparison import assert_same_rows
from tests.estate import Estate, allow, policy
from tests.sessions import NO_COALESCE_CONF, physical_plan, create_session


def test_triage_labels_and_held_out_auc(spark, tmp_path, sample):
    scored = finding_triage_model(spark, sample.data_dir, str(tmp_path)).collect()

    exposed_arns = {
        row["arn"]
        for row in sample.rows("judged_findings")
        if row["org_wide"] and row["rank"] <= 1
    }
    labels = {
        row["arn"]: (
            "train" if row["review_id"] % 4 else "test",
            int(row["verdict"] == "unintended"),
        )
        for row in sample.rows("review_decisions")
    }
    expected = [
        (arn, *labels.get(arn, ("unlabelled", None))) for arn in sorted(exposed_arns)
    ]
    assert sorted(row[:3] for row in scored) == expected
    assert all(0 <= row.score <= 1 for row in scored)

    intended, unintended = (
        [row.score for row in scored if row[1:3] == ("test", label)] for label in (0, 1)
    )
    auc = (np.sign(np.subtract.outer(unintended, intended)).mean() + 1) / 2
    assert auc >= 0.8
    (metrics,) = Store(spark, str(tmp_path)).read(TRIAGE_QUALITY).collect()
    assert metrics == (len(intended), len(unintended), pytest.approx(auc))


def test_triage_scores_do_not_depend_on_held_out_labels(spark, tmp_path, awkward):
    scored = finding_triage_model(spark, awkward.data_dir).collect()
    held_out = {row.arn for row in scored if row.data_split == "test"}
    estate = build_edge_case_estate(seed=1)
    flipped_verdicts = {"intended": "unintended", "unintended": "intended"}
    estate.rows[REVIEWS] = [
        (
            review_id,
            uri,
            reviewed_at,
            flipped_verdicts.get(verdict) if uri in held_out else verdict,
        )
        for review_id, uri, reviewed_at, verdict in estate.rows[REVIEWS]
    ]

    rescored = finding_triage_model(spark, estate.write(tmp_path)).collect()
    assert held_out
    assert {row.arn: row.score for row in rescored} == {
        row.arn: row.score for row in scored
    }


def test_triage_without_reviews_returns_neutral_score(spark, tmp_path):
    estate = Estate()
    estate.resource("a", policy(allow("*")))
    assert finding_triage_model(spark, estate.write(tmp_path)).collect() == [
        ("a", "unlabelled", None, 0.5)
    ]


def test_triage_features_do_not_broadcast_account_id_variants(spark, tmp_path):
    estate = Estate()
    estate.resource("a", policy(allow("101")))
    plan_lines = physical_plan(
        exposure_features(read_snapshot(spark, estate.write(tmp_path)))
    ).splitlines()
    (join,) = (line for line in plan_lines if "Join" in line and "form#" in line)
    assert "SortMergeJoin" in join


def test_clusters_are_compact_and_independent_of_partitioning(spark, tmp_path, sample):
    clustered_df = account_profile_clusters(spark, sample.data_dir, str(tmp_path))
    rows = clustered_df.orderBy("account_id").collect()
    scorecards = sorted(
        tuple(card.values())
        for card in sample.rows("account_scorecard")
        if card["findings"]
    )
    profiles = np.array([row[1:5] for row in rows])
    cluster_ids = np.array([row.cluster_id for row in rows])
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(6)]
    )

    assert [row[:5] for row in rows] == [
        (card[0], *(count / card[2] for count in card[3:7])) for card in scorecards
    ]
    assert [row.distance for row in rows] == pytest.approx(
        np.linalg.norm(profiles - centroids[cluster_ids], axis=1)
    )
    assert (
        sum(row.distance**2 for row in rows)
        <= ((profiles - profiles.mean(axis=0)) ** 2).sum() / 2
    )
    assert len({row[1:6] for row in rows}) == len({row[1:5] for row in rows})
    stored_clusters = np.array(
        sorted(Store(spark, str(tmp_path)).read(CLUSTERS).collect())
    )
    assert stored_clusters[:, 1:] == pytest.approx(
        np.column_stack([np.bincount(cluster_ids), centroids])
    )
    assert_same_rows(
        account_profile_clusters(
            create_session(spark, NO_COALESCE_CONF), sample.data_dir
        ),
        clustered_df,
    )


def test_clustering_handles_empty_input_and_single_account(spark, tmp_path):
    estate = Estate()
    assert (
        account_profile_clusters(spark, estate.write(tmp_path / "none")).collect() == []
    )
    estate.resource("a", policy(allow("*")))
    assert account_profile_clusters(
        spark, estate.write(tmp_path / "one")
    ).collect() == [("100", 1, 0, 0, 0, 0, 0)]


def test_anomaly_scores_are_relative_to_owner_account(spark, tmp_path):
    estate = Estate()
    for i in range(30):
        estate.resource(f"backup{i}", policy(allow("900")), account="100")
        estate.resource(f"website{i}", policy(allow("*")), account="200")
    estate.resource("leak", policy(allow("*")), account="100")
    estate.resource("stranger", policy(allow("666")), account="100")

    scores = {
        row.arn: row.score
        for row in grant_anomaly_scores(spark, estate.write(tmp_path)).collect()
    }
    assert {arn for arn, score in scores.items() if score > 3} == {"leak", "stranger"}
    assert max(scores["backup0"], scores["website0"]) < 1


def test_every_grant_gets_a_finite_score(spark, awkward):
    scored = grant_anomaly_scores(spark, awkward.data_dir).toArrow()
    assert_same_rows(scored.select(range(6)), awkward["grant_inventory"])
    assert all(0 <= score < 64 for score in scored["score"].to_pylist())
