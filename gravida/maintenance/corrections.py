"""Run correction scripts on the clinical tables, logging every value they assign."""

from __future__ import annotations

import tomllib
from collections.abc import Sequence
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gravida.maintenance.statements import (
    AddColumn,
    Delete,
    Statement,
    Update,
    read_assignment_log,
    run_script,
    derive_script_name,
)
from gravida.sources.tables import Folders

_ACTIONS = {"update": Update, "delete": Delete, "add_column": AddColumn}


def read_script(path: str = "") -> list[Statement]:
    """Parse the statements in a TOML file, by default ``study_corrections.toml``.

    Each ``[[statement]]`` has an ``action`` plus the arguments of the matching statement class.
    """
    file = (
        Path(path) if path else resources.files(__package__) / "study_corrections.toml"
    )
    entries = tomllib.loads(file.read_text(encoding="utf-8")).get("statement", [])
    if unknown_actions := {entry.get("action") for entry in entries} - _ACTIONS.keys():
        raise ValueError(
            f"An action is one of {list(_ACTIONS)}, and not {unknown_actions}"
        )
    return [_ACTIONS[entry.pop("action")](**entry) for entry in entries]


def cohort_correction_script(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    statements: Sequence[Statement] | None = None,
    script_file: str = "",
    name: str = "",
) -> DataFrame:
    """Run a correction script on the clinical tables, and return each assignment's old and new value.

    The script comes from ``statements`` or ``script_file``, and defaults to the study's corrections.
    The job is idempotent: each statement runs once per output folder, so pass a different ``name``
    to rerun a script. Each statement's matched row count is logged and stored with its version.
    """
    script = read_script(script_file) if statements is None else statements
    name = name or derive_script_name(script)
    return read_assignment_log(
        run_script(spark, data_dir, script, output_dir=output_dir, name=name)
    )
