"""Build small test datasets row by row. All accounts, ARNs and policies in the tests are synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from grantlens.model import ShareKind
from grantlens.sources import schemas

OWNER = "100"
MEMBERS = (OWNER, "200", "201")
AUDITOR = f"arn:aws:iam::{OWNER}:user/auditor"
START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def root(account: str) -> str:
    return f"arn:aws:iam::{account}:root"


def role_arn(name: str, account: str = OWNER) -> str:
    return f"arn:aws:iam::{account}:role/{name}"


def allow(*principals: object, **elements: object) -> dict:
    return {"Effect": "Allow", "Principal": {"AWS": list(principals)}, **elements}


def deny(*principals: object, **elements: object) -> dict:
    return {**allow(*principals, **elements), "Effect": "Deny"}


def policy(*statements: object) -> str:
    return json.dumps({"Statement": statements})


def write_table(table: str, rows: list[tuple], path: Path) -> None:
    schema = to_arrow_schema(schemas.SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


class Estate:
    """Builder for all input tables, seeded with the member accounts and, by default, a completed import of `OWNER`."""

    def __init__(
        self, members: tuple[str, ...] = MEMBERS, imported: bool = True
    ) -> None:
        self.rows: dict[str, list[tuple]] = {table: [] for table in schemas.SCHEMAS}
        self.rows[schemas.MEMBERS] = [(account, "ACTIVE") for account in members]
        self.rows[schemas.PROVIDERS] = [(1, "o-1"), (2, "OrgDummy:100"), (3, None)]
        self.ids = count(1)
        if imported:
            self.import_job(START)

    def import_job(
        self, ended_at: datetime | None, principal: object = AUDITOR, provider: int = 1
    ) -> None:
        configuration = json.dumps({"principal": {"provider_uri": principal}})
        self.rows[schemas.IMPORT_JOBS].append(
            (next(self.ids), at(days=-60), ended_at, provider, configuration)
        )

    def resource(
        self,
        uri: str,
        *policies: str | None,
        kind: tuple[str | None, str | None] = ("s3", "Bucket"),
        account: str | None = OWNER,
        tags: dict[str, object] | None = None,
    ) -> int:
        resource_id = next(self.ids)
        self.rows[schemas.RESOURCES].append((resource_id, uri, *kind, account))
        for document in policies:
            self.attribute(resource_id, "Metadata", "Policy", document)
        for name, value in (tags or {}).items():
            self.attribute(resource_id, "Tag", name, json.dumps(value))
        return resource_id

    def attribute(
        self, resource_id: int, kind: str | None, name: str | None, value: str | None
    ) -> None:
        self.rows[schemas.ATTRIBUTES].append(
            (next(self.ids), resource_id, kind, name, value)
        )

    def share(self, kind: ShareKind, uri: str, document: str | None) -> None:
        self.rows[kind.table].append((uri, document))

    def record(
        self,
        uri: str | None,
        observed_at: datetime | None,
        payload: str | None,
        outcome: str | None = "present",
        kind: tuple[str | None, str | None] = ("s3", "Bucket"),
        account: str = OWNER,
        received: datetime | None = None,
    ) -> tuple:
        row = (
            next(self.ids),
            account,
            uri,
            *kind,
            observed_at,
            received or observed_at or START,
            outcome,
            payload,
        )
        self.rows[schemas.CRAWL_RECORDS].append(row)
        return row

    def review(self, uri: str, reviewed_at: datetime, verdict: str | None) -> None:
        self.rows[schemas.REVIEWS].append((next(self.ids), uri, reviewed_at, verdict))

    def write(self, data_dir: Path) -> str:
        for table, rows in self.rows.items():
            write_table(table, rows, data_dir / f"{table}.parquet" / "part-0.parquet")
        return str(data_dir)
