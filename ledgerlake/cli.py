"""Command-line interface for running jobs."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from ledgerlake.jobs import Job, all_jobs
from ledgerlake.session import build_session
from ledgerlake.sources.ledger import FILE_OPTIONS, Ledger
from ledgerlake.streaming.runner import Pace

# argparse options for a job's keyword-only parameters, keyed by type annotation.
_OPTIONS = {
    "int": {"type": int},
    "float": {"type": float},
    "Decimal": {"type": Decimal},
    "str | None": {},
    "tuple[int, int]": {"type": int, "nargs": 2, "metavar": ("WARNING", "CRITICAL")},
    "Sequence[int] | None": {"type": int, "nargs": "+"},
    "timedelta": {
        "type": lambda seconds: timedelta(seconds=int(seconds)),
        "metavar": "SECONDS",
    },
    "Pace": {
        "type": lambda interval: Pace(poll_interval=interval),
        "metavar": "INTERVAL",
        "help": "keep running and look for new files this often, such as '1 minute'",
    },
}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("source", help="folder that holds the input tables")
    parser.add_argument("--source-format", choices=FILE_OPTIONS, default="parquet")
    parser.add_argument(
        "--result",
        help="new folder for the job's result; without it the first rows are shown",
    )
    parser.add_argument("--result-format", choices=FILE_OPTIONS, default="parquet")
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "output":
            parser.add_argument(
                "--output",
                required=True,
                help="location of the stored tables; reuse it to resume",
            )
        elif parameter.kind is parameter.KEYWORD_ONLY:
            kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
                **_OPTIONS[parameter.annotation],
            }
            parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ledgerlake", description="Run a job on a banking ledger."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    args = parser.parse_args(argv)

    spark = build_session()
    ledger = Ledger(spark, args.source, file_format=args.source_format)
    job_kwargs = {
        name: getattr(args, name)
        for name in list(inspect.signature(args.job).parameters)[2:]
    }
    result = args.job(spark, ledger, **job_kwargs)
    if args.result:
        result.write.options(**FILE_OPTIONS[args.result_format]).save(
            args.result, args.result_format
        )
    else:
        result.show(truncate=False)
