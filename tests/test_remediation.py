"""Tests for remediating exposures that reviewers marked as unintended."""

from __future__ import annotations

import json

from grantlens.model import EC2_IMAGES, RDS_SNAPSHOTS
from grantlens.plans.grants import grant_inventory
from grantlens.plans.reviews import CHANGED_DOCUMENTS, exposure_remediation
from grantlens.sinks.quarantine import QUARANTINE
from grantlens.storage.store import Store
from tests.estate import Estate, allow, at, policy, root

IMAGE = "arn:aws:ec2:r:100:image/i"
COPY = "arn:aws:rds:r:100:snapshot:s"


def test_remediation_removes_only_entries_granting_external_access(spark, tmp_path):
    estate, out_dir = Estate(), str(tmp_path / "out")
    conditional = allow(
        "*", Condition={"StringEquals": {"aws:PrincipalAccount": ["200", "900"]}}
    )
    with_service = {
        "Effect": "Allow",
        "Principal": {"AWS": "900", "Service": "logs.example"},
    }
    deny_all = {"Effect": "Deny", "Principal": "*"}
    # The second policy is deliberately truncated.
    estate.resource(
        "mixed",
        policy(allow(root("100"), "900", None), conditional, with_service, deny_all),
        '{"State',
    )
    estate.resource(
        "public",
        json.dumps({"Id": 7, "Statement": {"Effect": "Allow", "Principal": "*"}}),
    )
    estate.resource("closed", policy(allow("200")))
    estate.resource("not reviewed", policy(allow("*")))
    for _ in range(2):
        estate.share(EC2_IMAGES, IMAGE, '[{"Group": "ALL"}, {"UserId": "201"}, {}]')
    estate.share(RDS_SNAPSHOTS, COPY, '["900"]')
    for uri in ("mixed", "public", "closed", IMAGE, COPY):
        estate.review(uri, at(days=1), "unintended")

    assert sorted(
        exposure_remediation(spark, estate.write(tmp_path / "data"), out_dir).collect()
    ) == [
        (IMAGE, 2, "*", "201", ""),
        (COPY, 1, "900", "", ""),
        ("mixed", 1, "900", "100", "200"),
        ("public", 1, "*", "", ""),
    ]
    assert {
        row.arn: json.loads(row.corrected)
        for row in Store(spark, out_dir).read(CHANGED_DOCUMENTS).collect()
    } == {
        IMAGE: [{"UserId": "201"}, {}],
        COPY: [],
        "mixed": {
            "Statement": [
                allow(root("100"), None),
                allow(Principal={"Service": "logs.example"}),
                deny_all,
            ]
        },
        "public": {"Id": 7, "Statement": []},
    }
    assert [
        row.document for row in Store(spark, out_dir).read(QUARANTINE).collect()
    ] == ['{"State']


def test_remediation_adds_no_grants_and_is_idempotent(spark, tmp_path, awkward):
    remediated = exposure_remediation(spark, awkward.data_dir, str(tmp_path)).collect()
    before = {
        (row["arn"], row["account_id"]) for row in awkward.rows("grant_inventory")
    }
    after = {
        (row.arn, row.account_id)
        for row in grant_inventory(spark, str(tmp_path)).collect()
    }
    assert after < before
    assert {arn for arn, _ in before - after} == {row.arn for row in remediated}
    assert (
        exposure_remediation(
            spark, str(tmp_path), review_dir=awkward.data_dir
        ).collect()
        == []
    )
