"""Command-line interface: `python -m grantlens COMMAND`, or `spark-submit grantlens/__main__.py COMMAND`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import Any
from zoneinfo import available_timezones

from grantlens.errors import AuditError
from grantlens.jobs import all_jobs
from grantlens.plans.audit import AuditOptions, database_report, export_account_report
from grantlens.plans.importing import MERGED_SNAPSHOT, crawl_accounts, import_and_audit
from grantlens.session import build_session
from grantlens.sinks.html_report import INDEX
from grantlens.sinks.quarantine import CRAWL_QUARANTINE, QUARANTINE
from grantlens.sources.cloud_api import CloudApi
from grantlens.sources.database import Database
from grantlens.sources.files import FILE_FORMATS
from grantlens.storage.store import Store
from grantlens.streaming.feed import TriggerConfig

PASSWORD_VARIABLE = "GRANTLENS_DATABASE_PASSWORD"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("grantlens").setLevel(logging.INFO)
    try:
        options.command(options)
    except AuditError as error:
        print(f"grantlens: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "grantlens", description="Find out who can reach each cloud resource."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    audit = subparsers.add_parser(
        "audit", help="import the crawl feed, audit the snapshot and write the reports"
    )
    audit.add_argument(
        "--snapshot", required=True, help="folder with the snapshot's tables"
    )
    audit.add_argument(
        "--format",
        choices=FILE_FORMATS,
        default="parquet",
        help="file format of those tables",
    )
    audit.add_argument(
        "--crawl",
        help="Parquet crawl records; by default those in the snapshot's folder",
    )
    audit.add_argument(
        "--skip-import", action="store_true", help="audit the snapshot as it is"
    )
    _add_report_arguments(audit, _audit)

    database = subparsers.add_parser(
        "audit-database", help="audit a snapshot in a relational database"
    )
    database.add_argument("--url", required=True, help="JDBC address")
    database.add_argument(
        "--user", help=f"the password is taken from ${PASSWORD_VARIABLE}"
    )
    database.add_argument(
        "--connections", type=int, default=8, help="parallel reads per table"
    )
    database.add_argument(
        "--table",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="TABLE=NAME",
        help="a table's name there",
    )
    _add_report_arguments(database, _audit_database)

    account = subparsers.add_parser(
        "account-report", help="write one account's part of org_wide_report as CSV"
    )
    account.add_argument("account", metavar="ACCOUNT")
    account.add_argument(
        "--findings", required=True, help="output folder of org_wide_report"
    )
    account.add_argument("--output", required=True, help="folder for the report")
    account.set_defaults(command=_run_account_report)

    crawl = subparsers.add_parser(
        "crawl", help="read the member accounts through a provider's API"
    )
    crawl.add_argument(
        "--api",
        type=_resolve_api_factory,
        required=True,
        metavar="MODULE:NAME",
        help="what opens the API",
    )
    crawl.add_argument(
        "--snapshot", required=True, help="folder with the table of members"
    )
    crawl.add_argument(
        "--crawl", required=True, help="folder to add the crawl records to"
    )
    crawl.add_argument(
        "--callers", type=int, help="parallel connections; by default one per core"
    )
    crawl.set_defaults(command=_crawl)

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.add_argument(
        "--output",
        help="folder to publish the result in; without it the first rows are shown",
    )
    run.add_argument(
        "--set",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, such as '5 minutes'"
    )
    run.set_defaults(command=_run_job)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _add_report_arguments(
    parser: argparse.ArgumentParser, command: Callable[[argparse.Namespace], None]
) -> None:
    parser.add_argument("--output", default="output", help="folder for the reports")
    parser.add_argument(
        "--text", action="store_true", help="also write the text report"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on unreadable policies and share lists",
    )
    parser.add_argument(
        "--account", help="audit this account instead of the latest import's"
    )
    parser.add_argument(
        "--time-zone",
        type=_validate_time_zone,
        default="UTC",
        help="time zone of the times in the report",
    )
    parser.set_defaults(command=command)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return name, value


def _validate_time_zone(name: str) -> str:
    if name != "UTC" and name not in available_timezones():
        raise argparse.ArgumentTypeError(
            f"{name!r} is not a time zone like Europe/Berlin"
        )
    return name


def _resolve_api_factory(name: str) -> Callable[[], CloudApi]:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_audit_options(options: argparse.Namespace) -> AuditOptions:
    formats = ("csv", "html", "text") if options.text else ("csv", "html")
    return AuditOptions(
        formats, options.strict, options.account, zone=options.time_zone
    )


def _audit(options: argparse.Namespace) -> None:
    spark = build_session()
    import_and_audit(
        spark,
        options.snapshot,
        options.output,
        _build_audit_options(options),
        crawl_path=options.crawl,
        skip_import=options.skip_import,
        file_format=options.format,
    )
    _print_reports(Store(spark, options.output), options.text)
    if not options.skip_import:
        merged = Store(spark, f"{options.output}/{MERGED_SNAPSHOT}")
        print(
            f"Rejected crawl records: {merged.read(CRAWL_QUARANTINE).count()}, in {merged.path(CRAWL_QUARANTINE)}"
        )
        print(f"Merged snapshot: {merged.root.path}")


def _audit_database(options: argparse.Namespace) -> None:
    spark = build_session()
    password = os.environ.get(PASSWORD_VARIABLE)
    database = Database(
        options.url, options.user, password, options.connections, dict(options.table)
    )
    database_report(spark, database, options.output, _build_audit_options(options))
    _print_reports(Store(spark, options.output), options.text)


def _run_account_report(options: argparse.Namespace) -> None:
    print(
        f"CSV report: {export_account_report(build_session(), options.findings, options.account, options.output)}"
    )


def _crawl(options: argparse.Namespace) -> None:
    crawl_df = crawl_accounts(
        build_session(),
        options.snapshot,
        options.api,
        options.crawl,
        callers=options.callers,
    )
    for outcome, count in sorted(crawl_df.groupBy("outcome").count().collect()):
        print(f"{outcome}: {count}")


def _print_reports(store: Store, include_text: bool) -> None:
    print(f"HTML report: {store.root.path}/{INDEX}")
    print(f"CSV report: {store.path('csv')}")
    if include_text:
        print(f"Text report: {store.path('text')}")
    print(
        f"Unreadable documents: {store.read(QUARANTINE).count()}, in {store.path(QUARANTINE)}"
    )


def _run_job(options: argparse.Namespace) -> None:
    job = all_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    unknown_params = [name for name, _ in options.set if name not in parameters]
    if unknown_params:
        raise AuditError(f"{options.job} has no parameter {', '.join(unknown_params)}")

    optional_kwargs = {
        "output_dir": options.output,
        "pace": TriggerConfig(options.every),
    }
    job_kwargs = {
        name: value for name, value in optional_kwargs.items() if name in parameters
    }
    job_kwargs.update(
        (name, _parse_parameter_value(parameters[name], text))
        for name, text in options.set
    )

    spark = build_session()
    result_df = job(spark, options.data, **job_kwargs)
    if options.output is None:
        result_df.show(truncate=60)
        return
    with Store(spark, options.output) as store:
        store.replace(options.job, result_df)
    print(store.path(options.job))


def _parse_parameter_value(parameter: inspect.Parameter, text: str) -> Any:
    """Parse a value by its annotation: strings as is, datetimes as ISO 8601 (UTC by default), the rest as JSON."""
    try:
        if parameter.annotation in ("datetime", "datetime | None"):
            timestamp = datetime.fromisoformat(text)
            return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
        return (
            text if parameter.annotation in ("str", "str | None") else json.loads(text)
        )
    except ValueError as error:
        raise AuditError(
            f"{text!r} is no {parameter.annotation} for {parameter.name}"
        ) from error


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
