from datetime import date

import pytest

from gravida import cli
from gravida.maintenance import backfills, cleaning
from gravida.maintenance.audited import AUDIT_LOG
from gravida.maintenance.corrections import cohort_correction_script
from gravida.maintenance.statements import (
    ASSIGNMENTS,
    AddColumn,
    Delete,
    Insert,
    Update,
    run_script,
)
from gravida.maintenance.working_table import ChangedInputError
from gravida.sources.store import get_output_table
from tests.support import rows

CORRECTIONS_SCRIPT = """
[[statement]]
action = "update"
table = "documentation_track"
assignments = { us_edd = "add_months(us_edd, 12)" }
where = "us_edd < date_form_signed"

[[statement]]
action = "delete"
table = "documentation_track"
where = "year(date_form_signed) = 1900"
"""


def test_audit_log_matches_stored_rows_for_nondeterministic_statements(
    spark, study, output_dir
):
    # Unlike rand(), this expression has no seed, so re-evaluating it gives different values.
    random_expr = "double(reflect('java.lang.Math', 'random'))"
    study.add_rows("demographics", "height_m", *[(key, -1.0) for key in range(300)])
    script = [
        Update(
            {"height_m": random_expr, "bmi_kgm2_v1": "rand()"}, f"{random_expr} < 0.5"
        ),
        Delete(f"height_m < 0 AND {random_expr} < 0.5"),
    ]
    update_result, delete_result = run_script(
        spark, study.path, script, output_dir=output_dir
    )

    table = get_output_table(spark, output_dir, "demographics")
    updated_df = table.read().filter("height_m >= 0")
    audit_df = table.read(AUDIT_LOG)
    assert rows(updated_df, "participant_id height_m bmi_kgm2_v1") == rows(
        audit_df.filter("op = 'UPDATE'"),
        "participant_id new_row.height_m new_row.bmi_kgm2_v1",
    )
    height_assignments_df = table.read(ASSIGNMENTS).filter("column_name = 'height_m'")
    assert rows(height_assignments_df, "participant_id new_number") == rows(
        updated_df, "participant_id height_m"
    )
    deleted_ids = rows(audit_df.filter("op = 'DELETE'"), "participant_id")
    assert sorted(deleted_ids + rows(table.read(), "participant_id")) == [
        *zip(range(300))
    ]
    assert (update_result.matched_rows, delete_result.matched_rows) == (
        updated_df.count(),
        len(deleted_ids),
    )


def test_statements_apply_once_in_order_and_persist_across_jobs(
    spark, study, output_dir
):
    def run_corrections(**options):
        return cohort_correction_script(
            spark, study.path, output_dir=output_dir, statements=script, **options
        )

    study.add_rows("glucose_tests", "hba1c_v1 hba1c_v2", (1, 30, 40), (2, None, 40))
    swap_assignments = {
        "hba1c_v1": "hba1c_v2",
        "hba1c_v2": "hba1c_v1",
        "swapped": "true",
    }
    script = [
        AddColumn("swapped", "boolean", table="glucose_tests"),
        Update(swap_assignments, "hba1c_v1 != hba1c_v2", table="glucose_tests"),
    ]
    expected = [
        (2, "glucose_tests", 1, "hba1c_v1", None, None, 30.0, 40.0),
        (2, "glucose_tests", 1, "hba1c_v2", None, None, 40.0, 30.0),
        (2, "glucose_tests", 1, "swapped", None, "true", None, None),
    ]
    assert rows(run_corrections()) == expected
    cleaning.medication_fill_unknown(spark, study.path, output_dir=output_dir)
    backfills.therapy_prediction_backfill(
        spark, [output_dir, study.path], output_dir=output_dir
    )
    assert rows(run_corrections()) == expected
    stored_df = get_output_table(spark, output_dir, "glucose_tests").read()
    assert rows(stored_df, "hba1c_v1 swapped insulin_metformin") == [
        (None, None, "Unknown"),
        (40, True, "Unknown"),
    ]
    with pytest.raises(ValueError, match="already has"):
        run_corrections(name="again")

    study.add_rows("glucose_tests", "", (3,))
    with pytest.raises(ChangedInputError):
        cleaning.medication_fill_unknown(spark, study.path, output_dir=output_dir)


def test_script_file_applies_to_table_with_duplicate_rows(
    spark, study, output_dir, tmp_path
):
    early_edd_row = (1, date(2020, 5, 1), date(2019, 11, 1))
    forms = [early_edd_row, early_edd_row, (2, date(1900, 1, 1), None), (3, None, None)]
    study.add_rows("documentation_track", "date_form_signed us_edd", *forms)
    (script_path := tmp_path / "script.toml").write_text(CORRECTIONS_SCRIPT)
    path_args = ["--input", study.path, "--output", output_dir]
    cli.main(
        ["cohort_correction_script", *path_args, "--script-file", str(script_path)]
    )
    duplicate_insert = Insert(
        spark.range(3, 4).toDF("participant_id"), table="documentation_track"
    )
    run_script(spark, study.path, [duplicate_insert], output_dir=output_dir)

    table = get_output_table(spark, output_dir, "documentation_track")
    due_date = date(2020, 11, 1)
    assert rows(table.read(), "participant_id us_edd") == [
        (1, due_date),
        (1, due_date),
        (3, None),
        (3, None),
    ]
    assert (
        rows(table.read(ASSIGNMENTS), "old_text new_text")
        == [("2019-11-01", "2020-11-01")] * 2
    )


@pytest.mark.parametrize(
    "statement",
    [
        Delete("true", table="events"),
        Update({"absent": "1"}),
        AddColumn("Smoking", "int"),
    ],
)
def test_invalid_statement_commits_nothing(spark, study, output_dir, statement):
    with pytest.raises(ValueError):
        cohort_correction_script(
            spark, study.path, output_dir=output_dir, statements=[statement]
        )
    assert not get_output_table(spark, output_dir, statement.table).exists()
