"""Verify that output directories are updated atomically and that data not being replaced is preserved."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from grantlens.errors import AuditError, ConcurrentUpdateError, InputError
from grantlens.session import ensure_shared_folder, new_scratch_path
from grantlens.storage.filesystem import Folder
from grantlens.storage.store import Store
from tests.sessions import create_session


def ids(store: Store, table_name: str) -> list[int]:
    return sorted(row.id for row in store.read(table_name).collect())


def test_commits_are_atomic(spark, tmp_path):
    output_dir = str(tmp_path)
    (tmp_path / "mine.txt").write_text("not the store's")
    with Store(spark, output_dir) as store:
        store.replace_all(
            {"a": spark.range(1), "b": spark.range(1), "c": spark.range(1)}
        )
    with pytest.raises(RuntimeError), Store(spark, output_dir) as store:
        store.replace("a", spark.range(9))
        raise RuntimeError("stopped half-way")

    with Store(spark, output_dir) as store:
        store.replace("a", spark.range(2))
        store.append("b", spark.range(2))
        assert ids(Store(spark, output_dir), "a") == [0]

    store = Store(spark, output_dir)
    assert [ids(store, table_name) for table_name in "abc"] == [[0, 1], [0, 0, 1], [0]]
    assert len(store.superseded()) == 2 and store.path("a") not in store.superseded()
    assert (tmp_path / "mine.txt").exists()


def test_store_opens_latest_version(spark, tmp_path):
    for version in range(20):
        with Store(spark, str(tmp_path)) as store:
            assert store.version == store.notes.get("next", 0) == version
            store.notes["next"] = version + 1


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_store = Store(spark, str(tmp_path))
    second_store = Store(spark, str(tmp_path))
    first_store.publish()
    with pytest.raises(ConcurrentUpdateError):
        second_store.publish()


def test_unknown_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(InputError, match="nothing named grants"):
        Store(spark, str(tmp_path)).read("grants")


def test_scratch_path_is_under_configured_checkpoint_dir(spark, tmp_path):
    ensure_shared_folder(spark)
    session = create_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert new_scratch_path(session, "job").startswith(str(tmp_path))


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(AuditError, match=r"spark\.checkpoint\.dir"):
        ensure_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_replace_text_overwrites_entire_file_on_each_filesystem(
    spark, tmp_path, scheme
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.replacing.link./out", tmp_path.as_uri()
    )
    folder = Folder(
        spark, tmp_path.as_uri() if scheme == "file" else "viewfs://replacing/out"
    )
    for text in ("the old text", "new"):
        folder.replace_text("index.html", text)
    assert (folder.names_in("."), folder.read_text("index.html")) == (
        ["index.html"],
        "new",
    )
