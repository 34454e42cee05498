"""End-to-end tests for the refresh and report pipelines and the CLI."""

from pathlib import Path

import pyarrow as pa
import pytest

from gravida import cli
from gravida.analyses import glucose, labs
from gravida.plans import catalog, refresh
from gravida.plans.refresh import study_tables_refresh
from gravida.plans.report import study_report_run
from gravida.sources.schemas import CHANGE_FEED, SchemaMismatchError
from gravida.sources.store import QUARANTINE, get_output_table
from tests.support import assert_matches_sql, make_change, rows


def get_current_versions(spark, output_dir):
    table_names = [table_dir.name for table_dir in Path(output_dir).iterdir()]
    return {
        name: get_output_table(spark, output_dir, name).current().number
        for name in table_names
    }


def stop(*_):
    raise InterruptedError


def test_refresh_derives_columns_from_merged_rows(spark, study, output_dir):
    study.add_rows("demographics", "age_above_30", (1, 0))
    study.add(
        CHANGE_FEED,
        [
            make_change(1, 1, "UPDATE", new_row={"age_above_30": 1}),
            make_change(2, 1, "?"),
        ],
    )
    study.add_rows("glucose_tests", "glucose_lowering_therapy", (1, 1))
    study.add_rows("infant_outcomes", "birth_weight", (1, 3400.0))
    study_tables_refresh(spark, study.path, output_dir=output_dir, as_of_year=2000)

    def read_first_row(table_name, *read_args):
        return get_output_table(spark, output_dir, table_name).read(*read_args).first()

    participant = read_first_row("demographics")
    glucose_test = read_first_row("glucose_tests")
    assert (
        participant.high_risk_pregnancy
        and 30 < participant.age == 2000 - participant.birth_year
    )
    assert (glucose_test.insulin_metformin, glucose_test.therapy_prediction) == (
        "Unknown",
        "Already on therapy",
    )
    assert read_first_row("demographics", QUARANTINE).reason == "unknown_operation"
    assert (
        read_first_row("birth_weight_bands", QUARANTINE).reason
        == "weight_outside_bands"
    )


def test_refresh_reruns_only_incomplete_or_stale_steps(
    spark, study, output_dir, monkeypatch
):
    def refresh_and_get_versions():
        result_df = study_tables_refresh(spark, study.path, output_dir=output_dir)
        assert_matches_sql(result_df, study_tables_refresh, study.path)
        return get_current_versions(spark, output_dir)

    study.add_rows("glucose_tests", "diagnosed_gdm", (1, 1))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "ranked_arterial_pressures", stop)
        refresh_and_get_versions()
    assert len(get_current_versions(spark, output_dir)) == 6

    resumed_versions = refresh_and_get_versions()
    assert list(resumed_versions.values()) == [1] * 7
    study.add_rows("glucose_tests", "diagnosed_gdm", (2, 1))
    assert refresh_and_get_versions() == {
        **resumed_versions,
        "glucose_tests": 2,
        "gdm_patients_list": 2,
    }


@pytest.mark.parametrize("run", [study_tables_refresh, study_report_run])
def test_schema_mismatch_writes_no_output(spark, study, output_dir, run):
    study.replace("vital_signs", pa.table({"participant_id": [1]}))
    with pytest.raises(SchemaMismatchError):
        run(spark, study.path, output_dir=output_dir)
    assert not Path(output_dir).exists()


def test_interrupted_report_keeps_completed_results(
    spark, study, output_dir, monkeypatch
):
    monkeypatch.setattr(catalog, "STUDY_QUESTIONS", [glucose.gdm_counts, stop])
    with pytest.raises(InterruptedError):
        study_report_run(spark, study.path, output_dir=output_dir)

    monkeypatch.setattr(
        catalog, "STUDY_QUESTIONS", [glucose.gdm_counts, labs.vitd_drop]
    )
    report_df = study_report_run(spark, study.path, output_dir=output_dir)
    assert rows(report_df) == [("gdm_counts", 2), ("vitd_drop", 0)]
    assert set(get_current_versions(spark, output_dir).values()) == {1}


def test_cli_runs_refresh(spark, study, output_dir, capsys):
    cli.main(["study_tables_refresh", "--input", study.path, "--output", output_dir])
    assert "demographics_audit" in capsys.readouterr().out
    assert len(get_current_versions(spark, output_dir)) == 7


def test_cli_passes_options_and_writes_analysis_output(spark, study, output_dir):
    study.add_rows("demographics", "", (1,), (2,), (3,))
    path_args = ["--input", study.path, "--output", output_dir]
    cli.main(["participant_id_range", *path_args, "--low", "2", "--high", "9"])
    assert rows(get_output_table(spark, output_dir, "participant_id_range").read()) == [
        (2,),
        (3,),
    ]


def test_ad_hoc_sql_can_query_tables_and_views(spark, study, capsys):
    study.add_rows("demographics", "smoking", (1, "Ex"))
    study.add_rows("pregnancy_info", "gestational_age_v1", (1, "12+3"))
    statement = "SELECT smoking || gestational_days FROM demographics NATURAL JOIN gestational_days"
    cli.main(["run_sql", "--input", study.path, "--statement", statement])
    assert "Ex87" in capsys.readouterr().out


def test_every_job_is_listed_in_help_and_docs():
    help_text = cli.build_parser().format_help()
    documentation = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    for job in (*cli.JOBS, *cli.TOOLS):
        assert job.__name__ in help_text
        assert f"| `{job.__name__}` |" in documentation
