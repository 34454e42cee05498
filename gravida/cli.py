"""Command-line interface: ``python -m gravida JOB --input DIR... [--output DIR] [options]``.

Each job is exposed as a subcommand, with its keyword-only parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gravida.analyses.infants import birth_outcomes_of
from gravida.analyses.recorded_changes import latest_changes_of, medication_trail_pieces
from gravida.maintenance.audited import replay_demographics
from gravida.maintenance.backfills import impute_ages
from gravida.maintenance.backups import (
    back_up_demographics,
    changes_since_backup,
    restore_demographics,
)
from gravida.maintenance.compaction import compact_table
from gravida.maintenance.history import demographics_as_of
from gravida.maintenance.statements import edit_demographics
from gravida.plans import catalog
from gravida.plans.publish import publish_study
from gravida.plans.refresh import study_tables_refresh
from gravida.plans.report import study_report_run
from gravida.quality.reconciliation import rows_absent_from
from gravida.session import build_session
from gravida.sources.store import get_output_table
from gravida.sources.tables import Folders

JOBS = (
    study_tables_refresh,
    study_report_run,
    *catalog.STUDY_QUESTIONS,
    *catalog.OTHER_JOBS,
)

# These depend on their arguments, previous runs or the current time, so they have no fixed result.
TOOLS = (
    catalog.run_sql,
    back_up_demographics,
    birth_outcomes_of,
    changes_since_backup,
    compact_table,
    demographics_as_of,
    edit_demographics,
    impute_ages,
    latest_changes_of,
    medication_trail_pieces,
    publish_study,
    replay_demographics,
    restore_demographics,
    rows_absent_from,
)

_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "str": {"type": str},
    "Sequence[str]": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="gravida", description="Run a job of the GDM study."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*JOBS, *TOOLS):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input", required=True, nargs="+", help="data folders, in order"
        )
        subparser.add_argument(
            "--output", help="folder to store in; leave it out for a trial run"
        )
        subparser.add_argument(
            "--show", type=int, default=100, help="number of rows to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if (
                parameter.kind is parameter.KEYWORD_ONLY
                and parameter.annotation in _ARGPARSE_KWARGS_BY_TYPE
            ):
                _add_option(subparser, parameter)
    return parser


def run_job(
    job: Callable[..., DataFrame], data_dir: Folders, output_dir: str | None, **options
) -> DataFrame:
    """Run a job and return its result.

    If ``output_dir`` is set and the job does not write its own output, the result is written to a
    table named after the job.
    """
    spark = build_session()
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir=output_dir, **options)
    result = job(spark, data_dir, **options)
    return (
        get_output_table(spark, output_dir, job.__name__).replace(result)
        if output_dir
        else result
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gravida").setLevel(logging.INFO)
    job, data_dir, output_dir, num_rows = map(
        options.pop, ("job", "input", "output", "show")
    )
    run_job(job, data_dir, output_dir, **options).show(num_rows, truncate=60)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if parameter.default is parameter.empty:
        option_kwargs = {"required": True}
    flag = f"--{parameter.name.replace('_', '-')}"
    subparser.add_argument(
        flag, **option_kwargs, **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation]
    )
