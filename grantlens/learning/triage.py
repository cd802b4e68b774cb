"""Train a classifier on past review verdicts to predict which exposures are unintended."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from grantlens.functions.access import access_from_severity, grant_severity, is_exposed
from grantlens.functions.json_values import Json
from grantlens.functions.resources import is_role
from grantlens.functions.statements import (
    GRANT_MEMBERS,
    Statement,
    map_statements,
    read_policy,
)
from grantlens.model import Relation
from grantlens.operators.documents import (
    parse_policies_into,
    parse_shares,
    get_share_documents,
)
from grantlens.operators.ownership import (
    owned_resources,
    with_share_owner,
    with_relation,
)
from grantlens.operators.reviews import UNINTENDED, with_decision
from grantlens.operators.sharing import find_lookalike_accounts
from grantlens.operators.tags import pivot_resource_tags
from grantlens.scale.execution import materialize
from grantlens.scale.joins import flag_matches, lookup
from grantlens.sources.snapshot import Snapshot

HOLDOUT_MODULUS = 4
REGULARIZATION = 0.01
SCORE_DECIMALS = 6
# An external account trusted by at most this many owners is unlikely to be an established vendor.
FEW_OWNERS = 3
# Smoothing term added to an owner's resource count, so that access to one of two resources does not count as 50%.
ESTATE_PRIOR = 5


def _grant_features() -> dict[str, Column]:
    """Return the grant-level feature expressions. A resource's feature vector holds their maxima, in this order."""
    is_public = col("relation") == Relation.PUBLIC
    is_external = col("relation") == Relation.EXTERNAL
    is_unconditional = ~col("conditional").eqNullSafe(True)
    is_rare_grantee = col("trusting_owners") <= FEW_OWNERS
    return {
        "public": is_public,
        "public without a condition": is_public & is_unconditional,
        "external": is_external,
        "external without a condition": is_external & is_unconditional,
        "grantee without an account": col("account_id") == "",
        "every action allowed": col("every_action"),
        "share": col("is_share"),
        "role": is_role(),
        "open data": col("data_class") == "open",
        "restricted data": col("data_class") == "restricted",
        "public open data": is_public & (col("data_class") == "open"),
        "grantee looks like a member": col("lookalike"),
        "grantee is little known": is_rare_grantee,
        "rarity of the grantee": F.pow("trusting_owners", -0.5),
        "share of the estate held": col("estate_share"),
        "share of the estate held by a little known grantee": when(
            is_rare_grantee, col("estate_share")
        ),
    }


def exposure_features(snapshot: Snapshot) -> DataFrame:
    """Return one row per exposed `arn` with its `features`, derived only from the snapshot and not from reviews."""
    grants = materialize(_enrich_grants(snapshot))
    exposures = grants.filter(
        is_exposed(
            access_from_severity(grant_severity(col("relation"), col("is_share")))
        )
    )
    max_features = (
        coalesce(F.max(feature.cast("double")), lit(0.0))
        for feature in _grant_features().values()
    )
    return (
        lookup(
            exposures,
            _external_account_features(grants, snapshot.members),
            ["owner_account", "account_id"],
            "left",
        )
        .groupBy("arn")
        .agg(array_to_vector(array(*max_features)).alias("features"))
    )


def _enrich_grants(snapshot: Snapshot) -> DataFrame:
    """Return all grants enriched with their relation, statement flags and resource tags."""

    def parse_statement(statement: Statement) -> Column:
        flags = (
            statement.has_condition.alias("conditional"),
            statement.covers_every_action.alias("every_action"),
        )
        return struct(statement.grantees.alias("grantees"), *flags)

    def parse_policy(policy: Json) -> Column:
        return map_statements(policy, parse_statement, [*GRANT_MEMBERS, "Action"])

    tags = pivot_resource_tags(snapshot.attributes, data_class="data-class")
    policies = (
        parse_policies_into(
            snapshot.attributes,
            "statements",
            read_policy(col("document"), parse_policy),
        )
        .select("resource_id", inline("statements"))
        .transform(
            lookup,
            owned_resources(snapshot.resources).join(tags, "resource_id", "left"),
            "resource_id",
        )
        .withColumn("is_share", lit(False))
    )
    shares = with_share_owner(parse_shares(get_share_documents(snapshot))).withColumn(
        "is_share", lit(True)
    )
    grants = policies.unionByName(shares, allowMissingColumns=True).withColumn(
        "account_id", explode("grantees")
    )
    return with_relation(
        grants.drop("grantees", "rejection", "table_name", "resource_id"),
        snapshot.members,
    )


def _external_account_features(grants: DataFrame, members: DataFrame) -> DataFrame:
    """Compute trust statistics and a member-lookalike flag for each (owner, external account) pair."""
    external_grants = grants.filter(col("relation") == Relation.EXTERNAL)
    pair_counts = external_grants.groupBy("owner_account", "account_id").agg(
        count_distinct("arn").alias("held")
    )
    resource_counts = grants.groupBy("owner_account").agg(
        count_distinct("arn").alias("estate")
    )
    owner_counts = external_grants.groupBy("account_id").agg(
        count_distinct("owner_account").alias("trusting_owners")
    )
    return (
        flag_matches(
            pair_counts,
            find_lookalike_accounts(grants, members).select("account_id"),
            "lookalike",
        )
        .transform(lookup, resource_counts, "owner_account")
        .transform(lookup, owner_counts, "account_id")
        .withColumn("estate_share", col("held") / (col("estate") + ESTATE_PRIOR))
    )


def with_labels(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add each ARN's `label` from its latest review decision, and assign its `data_split`."""
    data_split = (
        when(col("review_id") % HOLDOUT_MODULUS == 0, "test")
        .when(col("review_id").isNotNull(), "train")
        .otherwise("unlabelled")
    )
    label = (col("verdict") == UNINTENDED).cast("int")
    joined_df = with_decision(features, reviews)
    return joined_df.select(
        "arn", data_split.alias("data_split"), label.alias("label"), "features"
    )


def train(examples: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression model on the 'train' split.

    One all-zero example per class is added as a prior, so that the model is usable even when
    there are no reviews yet or all reviews have the same verdict.
    """
    zero_vector = array_to_vector(array_repeat(lit(0.0), len(_grant_features())))
    prior_df = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("int"), zero_vector
    )
    train_df = examples.filter(col("data_split") == "train").select("label", "features")
    return LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(
        train_df.union(prior_df)
    )


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace `features` with the predicted `score`, rounded to mask noise from gradient summation order."""
    probability = F.round(vector_to_array(col("probability"))[1], SCORE_DECIMALS)
    return model.transform(examples).select(
        "arn", "data_split", "label", probability.alias("score")
    )


def evaluate_holdout(predictions: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC of the 'test' split. AUC is null unless both classes occur."""
    test_df = predictions.filter(col("data_split") == "test")
    is_unintended = col("label") == 1
    counts = test_df.agg(
        count_if(~is_unintended).alias("intended"),
        count_if(is_unintended).alias("unintended"),
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = evaluator.evaluate(test_df) if all(counts.first()) else None
    return counts.withColumn("area_under_roc", lit(auc).cast("double"))
