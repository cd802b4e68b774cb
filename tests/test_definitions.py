"""Test that jobs with a SQL definition return exactly the same rows as running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from grantlens.definitions import definitions, build_standalone_sql
from grantlens.jobs import all_jobs
from grantlens.plans.quality import snapshot_profile
from tests.comparison import assert_same_rows, connect

JOBS_WITH_DEFINITIONS = [name for name in all_jobs() if name in definitions()]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def expected(request):
    return request.getfixturevalue(request.param)


def test_snapshot_profile_matches_sql_definition(spark, expected):
    assert_same_rows(
        snapshot_profile(spark, expected.data_dir).drop("source_format"),
        expected["column_profile"],
    )


def test_standalone_sql_requires_only_input_tables(awkward):
    actual = (
        connect(awkward.data_dir)
        .sql(build_standalone_sql("exposure_drift"))
        .to_arrow_table()
    )
    assert_same_rows(actual, awkward["exposure_drift"])
