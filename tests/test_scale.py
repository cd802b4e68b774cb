"""Verify that scaling and skew optimizations give exact results and the expected physical plans."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, spark_partition_id, when

from grantlens.operators import history
from grantlens.operators.crawl import readings
from grantlens.plans.common import get_audited_findings
from grantlens.plans.history import crawl_exposure
from grantlens.plans.policy_review import finding_evidence
from grantlens.plans.sharing import top_shared_resources
from grantlens.plans.summaries import exposure_summary
from grantlens.scale import similarity
from grantlens.scale.execution import materialize_as_parquet
from grantlens.scale.frequency import hot_keys
from grantlens.scale.joins import flag_matches
from grantlens.scale.numbering import number_rows, number_rows_per_key
from grantlens.scale.timelines import SlicedTimeline, Timeline, with_even_slices
from grantlens.sources.files import read_crawl
from grantlens.sources.snapshot import read_snapshot
from tests.comparison import assert_same_rows
from tests.sessions import (
    NO_COALESCE_CONF,
    LARGE_DATA_CONF,
    physical_plan,
    create_session,
    shuffled_bytes,
)


def make_skewed_df(session, num_rows):
    """Return a DataFrame of `id` and `key` in which a third of the rows have the key 'hot'."""
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 997).cast("string"))
    return session.range(num_rows, numPartitions=8).withColumn("key", key)


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = number_rows(
        make_skewed_df(create_session(spark, NO_COALESCE_CONF), 3000), [desc("id")], "n"
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert [(row.n, row.id) for row in numbered_df.collect()] == list(
        enumerate(range(2999, -1, -1), start=1)
    )


def test_row_numbers_restart_for_each_key(spark):
    df = make_skewed_df(create_session(spark, NO_COALESCE_CONF), 3000)
    expected_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY id) AS n"
    )
    assert_same_rows(number_rows_per_key(df, "key", ["id"], "n"), expected_df)


@pytest.mark.parametrize("slice_length", [1, 100, 10_000])
def test_sliced_timeline_matches_unsliced_timeline(spark, slice_length):
    def analyze(timeline):
        df = timeline.with_running_total(
            timeline.with_neighbours(make_skewed_df(spark, 3000), "id"),
            "total",
            col("id"),
        )
        return df.withColumns({"previous": col("previous.id"), "next": col("next.id")})

    sliced_timeline = SlicedTimeline(["key"], ["id"], floor(col("id") / slice_length))
    assert_same_rows(analyze(sliced_timeline), analyze(Timeline(["key"], ["id"])))


def test_slices_are_balanced_and_ordered_when_all_rows_share_key_and_time(spark):
    df = (
        create_session(spark, NO_COALESCE_CONF)
        .range(8000)
        .withColumns({"key": lit("hot"), "time": lit(0)})
    )
    sliced_df = with_even_slices(df, ["key", "time", "id"], "slice")
    slice_ids = [row.slice for row in sorted(sliced_df.collect())]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < 1500


def test_materialized_result_is_broadcast_only_when_small(spark):
    df = make_skewed_df(
        create_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}), 30_000
    )
    joined_df = df.join(df.select("id"), "id")
    assert "Broadcast" in physical_plan(
        df.join(materialize_as_parquet(joined_df.filter("id < 9")), "id")
    )
    assert "Broadcast" not in physical_plan(
        df.join(materialize_as_parquet(joined_df), "id")
    )


def test_detects_hot_keys(spark):
    assert hot_keys(make_skewed_df(spark, 30_000), "key") == ["hot"]
    assert hot_keys(make_skewed_df(spark, 30_000).filter("id < 0"), "key") == []


@pytest.mark.parametrize(
    "analysis", [history.versions, history.public_episodes, history.grant_changes]
)
def test_hot_key_handling_does_not_change_history(spark, awkward, analysis):
    session = create_session(spark, NO_COALESCE_CONF)
    crawl_df = read_crawl(session, awkward.data_dir)
    hot_uris = hot_keys(crawl_df, "uri", min_share=0.2, min_rows=1)
    readings_df = readings(crawl_df, read_snapshot(session, awkward.data_dir).members)
    assert len(hot_uris) == 1
    assert_same_rows(
        history.analyze_timelines(readings_df, hot_uris, analysis),
        history.analyze_timelines(readings_df, [], analysis),
    )


def test_uses_skew_join_when_broadcast_is_unavailable(spark):
    session = create_session(spark, LARGE_DATA_CONF)
    flagged_df = flag_matches(
        make_skewed_df(session, 30_000),
        make_skewed_df(session, 9).select("key"),
        "known",
    )
    assert {row.key for row in flagged_df.collect() if row.known} == {
        "hot",
        "1",
        "2",
        "4",
        "5",
        "7",
        "8",
    }
    assert "skew=true" in physical_plan(flagged_df)


@pytest.mark.parametrize(
    ("min_shared", "min_similarity"), [(3, 0.5), (1, 0.3), (2, 1.0)]
)
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, monkeypatch, min_shared, min_similarity
):
    monkeypatch.setattr(similarity, "BLOCK_SIZE", 10)
    rng = Random(3)
    rows = [
        (set_id, int(rng.paretovariate(0.8)))
        for set_id in range(150)
        for _ in range(rng.randint(1, 14))
    ]
    sets = defaultdict(set)
    for set_id, element in rows:
        sets[set_id].add(element)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    pairs = (
        (a, b, overlap, overlap / len(sets[a] | sets[b])) for a, b, overlap in overlaps
    )
    expected = [
        pair for pair in pairs if pair[2] >= min_shared and pair[3] >= min_similarity
    ]

    result_df = similarity.find_similar_sets(
        spark.createDataFrame(rows, "set long, element long"),
        min_shared,
        min_similarity,
    )
    assert expected and sorted(result_df.collect()) == expected


def test_identical_sets_are_deduplicated_before_verification(spark, monkeypatch):
    candidate_dfs = []
    original_candidates = similarity._candidates
    monkeypatch.setattr(
        similarity,
        "_candidates",
        lambda *args: candidate_dfs.append(original_candidates(*args))
        or candidate_dfs[-1],
    )
    rows = [
        (set_id, element) for set_id in range(120) for element in range(40 + set_id % 2)
    ]

    pairs = similarity.find_similar_sets(
        spark.createDataFrame(rows, "set long, element long"), 3, 0.9
    ).collect()
    assert sorted((row.first, row.second) for row in pairs) == list(
        combinations(range(120), 2)
    )
    assert [df.count() for df in candidate_dfs] == [1]


def test_single_edit_join_matches_brute_force(spark):
    alphabet = "1 \U0001f600"
    strings = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    expected = set()
    for original, position, char in product(strings, range(5), alphabet):
        prefix = original[:position]
        suffix = original[position:]
        edits = {
            "changed": prefix + char + suffix[1:] if suffix else original,
            "swapped": prefix + suffix[:2][::-1] + suffix[2:],
            "missing": prefix + suffix[1:],
            "extra": prefix + char + suffix,
        }
        expected |= {
            (edited, original, edit_type)
            for edit_type, edited in edits.items()
            if edited != original and edited in strings
        }

    df = spark.createDataFrame([(text,) for text in strings], "typed string")
    result_df = similarity.join_on_single_edit(df, "typed", df.toDF("meant"), "meant")
    assert sorted(result_df.select("typed", "meant", "slip").collect()) == sorted(
        expected
    )


def test_single_edit_join_avoids_broadcast_even_for_small_inputs(spark):
    input_df, reference_df = (
        spark.range(*bounds).select(col("id").cast("string"))
        for bounds in ((1243, 1244), (1230, 1240))
    )
    result_df = similarity.join_on_single_edit(
        input_df.toDF("typed"), "typed", reference_df.toDF("meant"), "meant"
    )
    assert sorted((row.meant, row.slip) for row in result_df.collect()) == [
        ("1233", "changed"),
        ("1234", "swapped"),
    ]
    assert "Broadcast" not in physical_plan(result_df)


def test_single_edit_join_shuffles_under_1kb_per_account_id(spark):
    session = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    # Any two of these synthetic IDs differ in at least four positions.
    account_ids = [f"{i:03}" * 4 for i in range(1000)]
    input_df = session.createDataFrame(
        [(text,) for text in [*account_ids[500:], "123123123132"]], "typed string"
    )
    reference_df = session.createDataFrame(
        [(text,) for text in account_ids[:500]], "meant string"
    )
    result_df = similarity.join_on_single_edit(input_df, "typed", reference_df, "meant")
    assert result_df.collect() == [("swapped", "123123123132", "123123123123")]
    assert 0 < shuffled_bytes(result_df) < 1000 * len(account_ids)


def test_single_edit_join_ignores_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    expected_edits = {
        "1204": "changed",
        "1324": "swapped",
        "124": "missing",
        "12344": "extra",
    }
    non_matches = ["1234", "2341", "4231", "999", "12999", "", None]
    input_df = spark.createDataFrame(
        [(text,) for text in [*expected_edits, *non_matches]], "typed string"
    )
    result_df = similarity.join_on_single_edit(
        input_df, "typed", spark.createDataFrame([("1234",)], "meant string"), "meant"
    )
    assert sorted(result_df.select("typed", "slip").collect()) == sorted(
        expected_edits.items()
    )


@pytest.mark.parametrize(
    ("job", "tables_with_documents"),
    [
        (
            lambda spark, data_dir: get_audited_findings(
                read_snapshot(spark, data_dir)
            ),
            5,
        ),
        (finding_evidence, 1),
        (crawl_exposure, 1),
    ],
)
def test_documents_are_scanned_and_parsed_once_in_the_jvm(
    spark, sample, job, tables_with_documents
):
    session = create_session(spark, {"spark.sql.maxMetadataStringLength": "10000"})
    plan_nodes = physical_plan(job(session, sample.data_dir)).splitlines()
    document_columns = ("attr_value:", "payload:", "permissions:", "restore:")
    scans = [
        node
        for node in plan_nodes
        if "FileScan" in node and any(name in node for name in document_columns)
    ]
    assert len(scans) == tables_with_documents
    assert all("Generate" in node for node in plan_nodes if "parseJson" in node)
    assert not any(
        operator in node
        for node in plan_nodes
        for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_exposure_summary_does_not_collect_account_lists(spark, sample):
    session = create_session(spark, {"spark.sql.maxMetadataStringLength": "10000"})
    assert "collect_" not in physical_plan(exposure_summary(session, sample.data_dir))


def test_top_n_applies_partial_limit_before_shuffle(spark, sample):
    assert "20, Partial" in physical_plan(top_shared_resources(spark, sample.data_dir))
