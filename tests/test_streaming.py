"""Verify that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from grantlens.errors import AuditError
from grantlens.jobs import all_jobs
from grantlens.sources.schemas import CRAWL_RECORDS
from grantlens.storage.store import Store
from grantlens.streaming import outsiders
from grantlens.streaming.alerts import stream_exposure_alerts
from grantlens.streaming.exposure import stream_current_exposure
from grantlens.streaming.feed import TriggerConfig
from grantlens.streaming.ingest import stream_crawl_sessions
from grantlens.streaming.outsiders import stream_backdoor_bursts
from grantlens.streaming.tables import FAN_IN, AggregatingTable, in_buckets_of
from tests.awkward import build_edge_case_estate
from tests.comparison import assert_same_rows
from tests.estate import Estate, allow, at, policy, write_table
from tests.sessions import NO_COALESCE_CONF, scanned_rows, create_session

STREAMING_JOBS = [name for name in all_jobs() if name.startswith("stream_")]
PUBLIC = policy(allow("*"))
OUTSIDER = policy(allow("900"))


def append_to_feed(data_dir: str, *records: tuple) -> None:
    feed_dir = Path(data_dir, f"{CRAWL_RECORDS}.parquet")
    write_table(
        CRAWL_RECORDS,
        list(records),
        feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet",
    )


@pytest.fixture(scope="module")
def in_three_batches(spark, tmp_path_factory):
    """Run each streaming job on the edge-case feed, with its shuffled and duplicate records split into three files."""
    estate = build_edge_case_estate(seed=1)
    records = estate.rows[CRAWL_RECORDS]
    estate.rows[CRAWL_RECORDS] = records[0::3]
    data_dir = estate.write(tmp_path_factory.mktemp("feed"))
    append_to_feed(data_dir, *records[1::3])
    append_to_feed(data_dir, *records[2::3])
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                all_jobs()[name], spark, data_dir, pace=TriggerConfig(files_per_batch=1)
            )
            for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("stream", STREAMING_JOBS)
def test_results_are_independent_of_batch_boundaries(in_three_batches, awkward, stream):
    assert_same_rows(in_three_batches[stream].result(), awkward[stream])


@pytest.mark.parametrize("published", [False, True])
def test_interrupted_batch_is_committed_exactly_once(
    spark, tmp_path, monkeypatch, published
):
    estate = Estate()
    output_dir = str(tmp_path / "out")
    original_publish = Store.publish
    estate.record("a", at(minutes=0), None)
    data_dir = estate.write(tmp_path / "data")

    def simulate_crash(store):
        if published:
            original_publish(store)
        raise OSError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(Store, "publish", simulate_crash)
        stream_crawl_sessions(spark, data_dir, output_dir)
    assert [
        row.records
        for row in stream_crawl_sessions(spark, data_dir, output_dir).collect()
    ] == [1]
    assert Store(spark, output_dir).version == 1


@pytest.mark.parametrize("last_batch", [0, 7])
def test_stream_with_lost_checkpoint_fails_instead_of_skipping_records(
    spark, tmp_path, last_batch
):
    estate = Estate()
    output_dir = str(tmp_path / "out")
    estate.record("a", at(minutes=0), None)
    with Store(spark, output_dir) as store:
        store.notes["stream_crawl_sessions batch"] = last_batch
    with pytest.raises(AuditError, match="has been lost"):
        stream_crawl_sessions(spark, estate.write(tmp_path / "data"), output_dir)


def test_late_record_merges_two_sessions(spark, tmp_path):
    estate = Estate()
    output_dir = str(tmp_path / "out")
    first_record = estate.record("a", at(minutes=0), None)
    estate.record("a", at(minutes=60), None)
    estate.record("a", at(minutes=90, microseconds=1), None)
    data_dir = estate.write(tmp_path / "data")
    assert stream_crawl_sessions(spark, data_dir, output_dir).count() == 3

    append_to_feed(
        data_dir,
        estate.record(
            None, at(minutes=30), None, outcome="denied", received=at(days=14)
        ),
        first_record,
    )
    sessions_df = stream_crawl_sessions(spark, data_dir, output_dir).orderBy(
        "session_start"
    )
    assert sessions_df.select("records", "failed_records").collect() == [(3, 1), (1, 0)]


def test_late_record_does_not_restore_deleted_resource(spark, tmp_path):
    estate = Estate()
    output_dir = str(tmp_path / "out")
    estate.record("a", at(days=2), None, outcome="deleted")
    data_dir = estate.write(tmp_path / "data")
    stream_current_exposure(spark, data_dir, output_dir)
    append_to_feed(
        data_dir,
        estate.record("a", at(days=1), PUBLIC),
        estate.record("b", at(days=1), PUBLIC),
    )
    assert [
        row.uri
        for row in stream_current_exposure(spark, data_dir, output_dir).collect()
    ] == ["b"]


def test_late_record_retracts_alert(spark, tmp_path):
    estate = Estate()
    output_dir = str(tmp_path / "out")
    alerted_record = estate.record("a", at(days=2), OUTSIDER)
    data_dir = estate.write(tmp_path / "data")
    assert [
        row.record_id
        for row in stream_exposure_alerts(spark, data_dir, output_dir).collect()
    ] == [alerted_record[0]]
    late_record = estate.record("a", at(days=1), PUBLIC)
    append_to_feed(data_dir, late_record)
    assert [
        row.record_id
        for row in stream_exposure_alerts(spark, data_dir, output_dir).collect()
    ] == [late_record[0]]


def test_late_record_is_compared_with_much_older_predecessor(spark, tmp_path):
    estate = Estate()
    output_dir = str(tmp_path / "out")
    estate.record("a", at(days=1), None)
    first_public, _, last_public = (
        estate.record("a", at(days=day), PUBLIC) for day in (2, 3, 40)
    )
    data_dir = estate.write(tmp_path / "data")
    stream_exposure_alerts(spark, data_dir, output_dir)
    append_to_feed(
        data_dir,
        estate.record("a", at(days=20), PUBLIC),
        estate.record("a", at(days=30), OUTSIDER),
    )
    alerts_df = stream_exposure_alerts(spark, data_dir, output_dir).select(
        "record_id", "previous_access"
    )
    assert sorted(alerts_df.collect()) == [
        (first_public[0], "None"),
        (last_public[0], "External Accounts"),
    ]


def test_emits_all_alerts_for_hot_key(spark, tmp_path):
    estate = Estate()
    output_dir = str(tmp_path / "out")
    session = create_session(spark, NO_COALESCE_CONF)
    hot_key_records = [
        estate.record("a", at(days=2), PUBLIC if i % 7 < 3 else None)
        for i in range(2100)
    ]
    data_dir = estate.write(tmp_path / "data")
    expected_ids = [record[0] for record in hot_key_records[::7]]
    assert (
        sorted(
            row.record_id
            for row in stream_exposure_alerts(session, data_dir, output_dir).collect()
        )
        == expected_ids
    )
    append_to_feed(data_dir, late_record := estate.record("a", at(days=1), PUBLIC))
    updated_ids = sorted(
        row.record_id
        for row in stream_exposure_alerts(session, data_dir, output_dir).collect()
    )
    assert updated_ids == [*expected_ids[1:], late_record[0]]


def test_late_record_with_earlier_grant_retracts_burst(spark, tmp_path):
    estate = Estate()
    output_dir = str(tmp_path / "out")
    for i, kind in enumerate(
        [("s3", "Bucket")] * 3 + [("kms", "Key"), ("sqs", "Queue")]
    ):
        estate.record(f"r{i}", at(days=1, minutes=i), OUTSIDER, kind=kind)
    data_dir = estate.write(tmp_path / "data")
    assert (
        stream_backdoor_bursts(spark, data_dir, output_dir)
        .select("resources", "services")
        .collect()
        == [(5, 3)] * 4
    )
    append_to_feed(data_dir, estate.record("r0", at(days=0), OUTSIDER))
    assert stream_backdoor_bursts(spark, data_dir, output_dir).collect() == []


def test_streams_sharing_output_dir_each_process_full_feed(spark, tmp_path):
    estate = Estate()
    output_dir = str(tmp_path / "out")
    estate.record("a", at(days=1), PUBLIC)
    data_dir = estate.write(tmp_path / "data")
    assert (
        stream_current_exposure(spark, data_dir, output_dir).count()
        == stream_crawl_sessions(spark, data_dir, output_dir).count()
        == 1
    )


def test_stream_can_start_with_empty_source_dir(spark, tmp_path):
    estate = Estate()
    output_dir = str(tmp_path / "out")
    (tmp_path / f"{CRAWL_RECORDS}.parquet").mkdir()
    assert stream_crawl_sessions(spark, str(tmp_path), output_dir).collect() == []
    append_to_feed(str(tmp_path), estate.record("a", at(days=1), None))
    assert stream_crawl_sessions(spark, str(tmp_path), output_dir).count() == 1


def test_compaction_preserves_data_and_bounds_part_count(spark, tmp_path):
    table = AggregatingTable(
        "sums", lambda df: df.groupBy("id").agg(F.sum("amount").alias("amount"))
    )
    num_batches = 2 * FAN_IN + 1
    for _ in range(num_batches):
        with Store(spark, str(tmp_path)) as store:
            table.add(
                store, spark.range(2, numPartitions=1).withColumn("amount", lit(1))
            )
    assert sorted(table.read(store).collect()) == [(0, num_batches), (1, num_batches)]
    assert len(store.parts("sums")) == 3


def test_point_lookup_scans_small_fraction_of_state(spark, tmp_path):
    session = create_session(spark, {"spark.sql.adaptive.enabled": "false"})
    table = AggregatingTable("keys", lambda df: df.distinct(), found_by=["id"])
    with Store(session, str(tmp_path)) as store:
        table.add(store, session.range(1_000_000))
        _, result_df = table.add_and_reread(store, session.range(7, 8), ["id"])
    assert result_df.collect() == [(7,)]
    assert 0 < scanned_rows(result_df) < 50_000


def test_known_grants_are_pruned_to_buckets_in_batch(spark, tmp_path, monkeypatch):
    def spy_in_buckets_of(*args):
        df = in_buckets_of(*args)
        row_counts.append(df.count())
        return df

    estate, row_counts = Estate(), []
    estate.resource("a", policy(allow(*map(str, range(1000, 6000)))))
    first_record = estate.record("b", at(hours=1), policy(allow("1000", "900", "200")))
    estate.record("c", at(hours=2), OUTSIDER)
    monkeypatch.setattr(outsiders, "in_buckets_of", spy_in_buckets_of)
    pairs_df = outsiders.stream_new_external_accounts(
        spark, estate.write(tmp_path)
    ).drop("first_seen")
    assert pairs_df.collect() == [("100", "900", first_record[0], "b", 2)]
    assert 1 <= sum(row_counts) < 10


def test_compaction_skips_parts_at_max_merges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("grantlens.streaming.tables.FAN_IN", 2)
    log_table = AggregatingTable("log", lambda df: df, max_merges=1)
    oldest_parts = []
    for i in range(7):
        with Store(spark, str(tmp_path)) as store:
            log_table.add(store, spark.range(i, i + 1, numPartitions=1))
        oldest_parts.append(store.parts("log")[0])
    assert sorted(row.id for row in log_table.read(store).collect()) == list(range(7))
    assert len(set(oldest_parts[2:])) == 1
    assert len(store.parts("log")) == 4
