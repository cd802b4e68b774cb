"""CLI tests, run in-process against the test Spark session."""

from __future__ import annotations

from pathlib import Path

import pytest

from grantlens.cli import main
from grantlens.jobs import all_jobs
from grantlens.storage.store import Store
from tests.estate import Estate, allow, at, policy


@pytest.fixture
def data(spark, tmp_path):
    estate = Estate()
    estate.resource("imported", policy(allow("200")))
    estate.record("crawled", at(days=1), policy(allow("*")))
    return estate.write(tmp_path / "data")


def test_audit_with_skip_import_and_account_override(spark, tmp_path, data, capsys):
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "audit",
                "--snapshot",
                data,
                "--output",
                output_dir,
                "--skip-import",
                "--text",
                "--account",
                "200",
            ]
        )
        == 0
    )
    assert [
        row.value
        for row in spark.read.text(Store(spark, output_dir).path("text")).collect()
    ] == [
        "Arn imported Service s3 Resource Bucket Is Public false External Accounts [] In-Org Accounts []"
    ]
    assert "Unreadable documents: 0" in capsys.readouterr().out
    assert "06 May 2024" not in Path(output_dir, "index.html").read_text("utf-8")


@pytest.mark.parametrize(
    ("moment", "uris"), [("2024-03-01T23:59", []), ("2024-03-02", ["crawled"])]
)
def test_run_passes_parameters_and_publishes_the_result(
    spark, tmp_path, data, moment, uris
):
    output_dir = str(tmp_path / "out")
    assert (
        main(
            [
                "run",
                "exposure_as_of",
                "--data",
                data,
                "--output",
                output_dir,
                "--set",
                f"moment={moment}",
            ]
        )
        == 0
    )
    assert [
        row.uri for row in Store(spark, output_dir).read("exposure_as_of").collect()
    ] == uris


def test_crawl_loads_api_from_import_path(tmp_path, data, capsys):
    feed_dir = str(tmp_path / "feed")
    assert (
        main(
            [
                "crawl",
                "--api",
                "tests.test_crawler:MadeUpCloud",
                "--snapshot",
                data,
                "--crawl",
                feed_dir,
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.splitlines() == [
        "deleted: 2",
        "denied: 3",
        "present: 4",
    ]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ([], "cannot be read"),
        (["--set", "n=1"], "has no parameter n"),
        (["--set", "k=many"], "is no int"),
    ],
)
def test_errors_print_to_stderr_and_exit_nonzero(
    spark, tmp_path, capsys, arguments, complaint
):
    assert (
        main(["run", "top_shared_resources", "--data", str(tmp_path), *arguments]) == 1
    )
    assert complaint in capsys.readouterr().err


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in all_jobs() if f"`{name}`" not in readme] == []
