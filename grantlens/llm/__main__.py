"""The command line: `python -m grantlens.llm JOB --data FOLDER [--output FOLDER]`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from grantlens.errors import AuditError
from grantlens.llm import jobs
from grantlens.session import build_session
from grantlens.storage.store import Store

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_rule_verdicts,
        jobs.quality_grades,
        jobs.language_model_scores,
        jobs.document_sketches,
        jobs.near_duplicates,
        jobs.repeated_passage_removal,
        jobs.secret_findings,
        jobs.chat_transcripts,
        jobs.source_mixture,
        jobs.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. With `--output`, publish the result under the job's name, next to its ledger if it has one."""
    job_help = "\n".join(
        f"{name:26}{inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "grantlens.llm", epilog=job_help, formatter_class=argparse.RawTextHelpFormatter
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output",
        help="folder to publish the result in; without it the first rows are shown",
    )
    args = parser.parse_args(argv)

    spark, job = build_session(), JOBS[args.job]
    dir_kwargs = dict.fromkeys(
        {"output_dir", "ledger_dir"} & set(inspect.signature(job).parameters),
        args.output,
    )
    try:
        result = job(spark, args.data, **dir_kwargs)
    except AuditError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.output is None:
        result.show(truncate=60)
        return
    with Store(spark, args.output) as output_store:
        output_store.replace(args.job, result)
    print(output_store.path(args.job))


if __name__ == "__main__":
    main()
