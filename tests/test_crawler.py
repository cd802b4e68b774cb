"""Test the crawler against a fake cloud API that simulates pagination, throttling and access-denied errors."""

from __future__ import annotations

from grantlens.plans.importing import crawl_accounts, import_and_audit
from grantlens.sources.cloud_api import AccessDenied, NotFound, Page, Throttled
from tests.estate import Estate, allow, policy


class MadeUpCloud:
    def __init__(self) -> None:
        self.calls = 0

    def list_resources(self, account_id: str, service: str, token: str | None) -> Page:
        if service != "s3":
            return Page([])
        if account_id == "200":
            raise AccessDenied
        if token is None:
            return Page(
                [("Bucket", "open"), ("Bucket", "bare"), ("Unsupported", "skipped")],
                next_token="more",
            )
        return Page([("Bucket", "open"), ("Bucket", "locked"), ("Bucket", "gone")])

    def read_document(
        self, account_id: str, service: str, provider_type: str, uri: str
    ) -> str | None:
        self.calls += 1
        error_type = (
            Throttled
            if self.calls % 2
            else {"locked": AccessDenied, "gone": NotFound}.get(uri)
        )
        if error_type:
            raise error_type
        return policy(allow("*")) if uri == "open" else None


def test_repeated_crawls_append_to_feed_and_can_be_audited(spark, tmp_path):
    data_dir = Estate(members=("100", "100", "200")).write(tmp_path / "data")
    feed_dir = str(tmp_path / "feed")
    records = crawl_accounts(
        spark, data_dir, MadeUpCloud, feed_dir, callers=2
    ).collect()
    assert sorted(
        (row.account_id, row.uri or "", row.outcome, row.payload is not None)
        for row in records
    ) == [
        ("100", "bare", "present", False),
        ("100", "gone", "deleted", False),
        ("100", "locked", "denied", False),
        ("100", "open", "present", True),
        ("200", "", "denied", False),
    ]

    crawl_accounts(spark, data_dir, MadeUpCloud, feed_dir, callers=2)
    assert sorted(
        row.record_id for row in spark.read.parquet(feed_dir).collect()
    ) == list(range(1, 11))
    assert import_and_audit(spark, data_dir, crawl_path=feed_dir).select(
        "arn", "access"
    ).collect() == [("open", "Public")]
