"""Tests for the tables written by an import, including repeated and interrupted runs."""

from __future__ import annotations

import json
import os

import pytest

from grantlens.model import RDS_SNAPSHOTS
from grantlens.operators.merge import find_first_unused_id
from grantlens.plans.history import REGISTER, findings_upsert, upsert_load
from grantlens.plans.importing import (
    crawl_validation,
    import_and_audit,
    snapshot_import,
)
from grantlens.sinks.quarantine import CRAWL_QUARANTINE
from grantlens.sources.files import read_crawl
from grantlens.sources.schemas import (
    ATTRIBUTES,
    CRAWL_RECORDS,
    IMPORT_JOBS,
    RESOURCES,
    SHARE_TABLES,
)
from grantlens.sources.snapshot import read_snapshot
from grantlens.storage.store import Store
from tests.comparison import assert_same_rows
from tests.estate import Estate, allow, at, policy, root, write_table


def test_import_merges_crawl_records_into_resources_and_attributes(spark, tmp_path):
    estate = Estate()
    public_policy = policy(allow("*"))
    first_id = estate.resource(
        "twice", public_policy, public_policy, tags={"team": "first"}
    )
    estate.resource("twice", public_policy, tags={"team": "second"})
    for uri in ("deleted", "detached", "now a share", "untouched"):
        estate.resource(uri, public_policy, tags={"team": uri})
    estate.attribute(1000, "Tag", "team", '"orphan"')
    estate.record("twice", at(days=2), policy(allow("900")), account="200")
    estate.record("twice", at(days=1), None, outcome="deleted", received=at(days=3))
    estate.record("deleted", at(days=1), None, outcome="deleted")
    estate.record("detached", at(days=1), None)
    estate.record("now a share", at(days=1), '["all"]', kind=("rds", "DBSnapshot"))
    estate.record("untouched", at(days=1), None, outcome="denied")
    estate.record("new", at(days=1), "{}")
    snapshot_import(spark, estate.write(tmp_path / "data"), str(tmp_path / "out"))

    store = Store(spark, str(tmp_path / "out"))
    resources = {row.uri: row for row in store.read(RESOURCES).collect()}
    uri_by_id = {row.id: uri for uri, row in resources.items()}
    attribute_rows = store.read(ATTRIBUTES).orderBy("id").collect()
    attributes = [
        (uri_by_id.get(row.resource_id), json.loads(row.attr_value))
        for row in attribute_rows
    ]
    assert sorted(resources) == ["detached", "new", "twice", "untouched"]
    assert (resources["twice"].id, resources["twice"].account_id) == (first_id, "200")
    assert resources["new"].id > 1000
    assert attributes == [
        ("twice", {"Statement": [allow(root("900"))]}),
        ("twice", "first"),
        ("detached", "detached"),
        ("untouched", json.loads(public_policy)),
        ("untouched", "untouched"),
        (None, "orphan"),
        ("new", {"Statement": []}),
    ]
    assert store.read(RDS_SNAPSHOTS.table).collect() == [("now a share", '["all"]')]
    assert store.read(CRAWL_QUARANTINE).select("uri", "verdict").collect() == [
        ("untouched", "not_read")
    ]


def test_import_is_idempotent(spark, tmp_path, awkward):
    out_dir = str(tmp_path)
    snapshot_import(spark, awkward.data_dir, out_dir)
    first_store = Store(spark, out_dir)
    snapshot_import(
        spark, out_dir, out_dir, crawl_path=f"{awkward.data_dir}/crawl_record.parquet"
    )
    second_store = Store(spark, out_dir)

    assert second_store.version == first_store.version + 1
    for table in (RESOURCES, ATTRIBUTES, *SHARE_TABLES):
        assert_same_rows(second_store.read(table), first_store.read(table))
    for table in (RESOURCES, ATTRIBUTES):
        assert (
            second_store.read(table).groupBy("id").count().filter("count > 1").isEmpty()
        )


def test_late_arriving_record_does_not_overwrite_newer_record(spark, tmp_path):
    first = Estate()
    second = Estate()
    out_dir = str(tmp_path / "out")
    first.record("a", at(days=2), None, outcome="deleted")
    second.record("a", at(days=1), policy(allow("*")), received=at(days=9))
    second.record("b", at(days=9), None)
    snapshot_import(spark, first.write(tmp_path / "first"), out_dir)
    merged_df = snapshot_import(
        spark,
        out_dir,
        out_dir,
        crawl_path=f"{second.write(tmp_path / 'second')}/crawl_record.parquet",
    )
    assert [row.uri for row in merged_df.collect()] == ["b"]


@pytest.mark.parametrize(
    ("used", "first"), [([], 1), ([-5], 1), ([7, 41], 42), ([41, 2**63 - 1], 42)]
)
def test_new_ids_follow_existing_ids_without_overflow(spark, used, first):
    assert (
        find_first_unused_id(
            spark.createDataFrame([(used_id,) for used_id in used], "id long")
        )
        == first
    )


def test_validation_stores_every_record_once(spark, tmp_path, awkward):
    crawl_validation(spark, awkward.data_dir, str(tmp_path))
    table_path = Store(spark, str(tmp_path)).path(CRAWL_RECORDS)
    crawl_df = read_crawl(spark, awkward.data_dir)
    valid_df, rejected_df = (
        spark.read.parquet(f"{table_path}/destination={name}")
        for name in ("valid", "quarantine")
    )
    assert_same_rows(
        valid_df.union(rejected_df).select(*crawl_df.columns), crawl_df.distinct()
    )
    invalid_rows = [
        tuple(row.values())
        for row in awkward.rows("crawl_validation")
        if row["verdict"] != "valid"
    ]
    assert sorted(
        rejected_df.select("record_id", "verdict", "deliveries").collect()
    ) == sorted(invalid_rows)


def test_upsert_is_idempotent_and_independent_of_batching(spark, tmp_path, awkward):
    crawl_df = read_crawl(spark, awkward.data_dir)
    members_df = read_snapshot(spark, awkward.data_dir).members
    for remainder in (1, 0, 1):
        with Store(spark, str(tmp_path)) as store:
            upsert_load(
                store, crawl_df.filter(f"record_id % 2 = {remainder}"), members_df
            )
    assert_same_rows(
        REGISTER.read(Store(spark, str(tmp_path))), awkward["findings_upsert"]
    )


def test_upsert_ingests_late_arriving_file_without_reprocessing_others(spark, tmp_path):
    estate = Estate()
    out_dir = str(tmp_path / "out")
    crawl_dir = tmp_path / "data" / f"{CRAWL_RECORDS}.parquet"
    estate.record("a", at(days=1), policy(allow("*")))
    estate.record("b", at(days=35), policy(allow("*")))
    data_dir = estate.write(tmp_path / "data")
    findings_upsert(spark, data_dir, out_dir)
    late_rows = [
        estate.record("from March", at(days=2), None),
        estate.record("a", at(days=36), None, outcome="deleted"),
    ]
    write_table(CRAWL_RECORDS, late_rows, crawl_dir / "late.parquet")
    os.utime(crawl_dir / "late.parquet", (at(days=2).timestamp(),) * 2)

    states_df = findings_upsert(spark, data_dir, out_dir).select("uri", "finding_state")
    assert dict(states_df.collect()) == {
        "a": "resolved",
        "b": "open",
        "from March": "clean",
    }
    assert sorted(
        row.uri for row in Store(spark, out_dir).read(REGISTER.name, skip=2).collect()
    ) == ["a", "from March"]
