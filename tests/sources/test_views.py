import pytest
from pyspark.errors import AnalysisException

from gravida.analyses import glucose, labs, pregnancy
from gravida.maintenance.statements import AddColumn, Delete, Update, run_script
from gravida.maintenance.stored_results import gdm_patient_list_refresh
from gravida.plans import catalog
from gravida.plans.publish import PUBLISHED_AS, publish_study
from gravida.sources.store import get_output_table
from gravida.sources.tables import read_table
from gravida.sources.views import MaterializedView, create_session_snapshot
from tests.support import assert_matches_sql, rows

VIEW_SOURCE_TABLES = (
    "glucose_tests",
    "biomarkers",
    "demographics",
    "pregnancy_info",
    "infant_outcomes",
    "screening",
)


def enrol_patient(study, participant_id):
    study.add_rows("glucose_tests", "diagnosed_gdm", (participant_id, 1))
    study.add_rows("biomarkers", "calcium_v1 calcium_v3", (participant_id, 2.0, 2.5))
    for name in VIEW_SOURCE_TABLES[2:]:
        study.add_rows(name, "", (participant_id,))


def assert_all_views_contain(spark, expected_ids):
    for source in (
        "calcium_trend",
        "edd_method_labels",
        "gestational_days",
        "hba1c_progression",
        "hba1c_unit_conversion()",
        "restricted_extract",
        "vw_participant_ethnicity",
        "range(5), LATERAL birth_outcomes(id)",
    ):
        assert rows(spark.sql(f"SELECT participant_id FROM {source}")) == [
            *zip(expected_ids)
        ], source


def test_shared_views_and_functions_read_files_added_after_registration(spark, study):
    enrol_patient(study, 1)
    catalog.register_shared_views(spark, study.path)
    enrol_patient(study, 2)
    assert_all_views_contain(spark, [1, 2])


def test_shared_views_and_functions_read_latest_committed_version(
    spark, study, output_dir
):
    for participant_id in (1, 2):
        enrol_patient(study, participant_id)
    reader_session = spark.newSession()
    catalog.register_shared_views(reader_session, [output_dir, study.path])
    for retained_id in (1, 2):
        for name in VIEW_SOURCE_TABLES:
            source_df = read_table(spark, study.path, name)
            filtered_df = source_df.filter(f"participant_id = {retained_id}")
            get_output_table(spark, output_dir, name).replace(filtered_df)
        assert_all_views_contain(reader_session, [retained_id])

    get_output_table(spark, output_dir, "biomarkers").replace(spark.range(1))
    with pytest.raises(AnalysisException):
        reader_session.table("calcium_trend")


def test_version_in_first_data_dir_takes_precedence(spark, study, output_dir):
    enrol_patient(study, 1)
    glucose.HBA1C_PROGRESSION.register(spark, [output_dir, study.path])
    source_df = read_table(spark, study.path, "glucose_tests")
    for data_dir, written_id, expected_id in [
        (study.path, 2, 2),
        (output_dir, 3, 3),
        (study.path, 4, 3),
    ]:
        updated_df = source_df.replace(1, written_id, "participant_id")
        get_output_table(spark, data_dir, "glucose_tests").replace(updated_df)
        assert rows(spark.table("hba1c_progression"), "participant_id") == [
            (expected_id,)
        ]


def test_published_views_match_analysis_results(spark, small_sample, tmp_path):
    publish_dir = str(tmp_path / "the team's tables")
    publish_study(
        spark.newSession(), small_sample, output_dir=publish_dir, database="whole"
    )
    for query in (
        labs.calcium_trend,
        glucose.hba1c_progression,
        pregnancy.edd_method_labels,
    ):
        view_df = spark.newSession().table(f"whole.{PUBLISHED_AS[query.__name__]}")
        assert_matches_sql(view_df, query, small_sample)
    assert not spark.catalog.getTable("whole.calcium_trends_by_gdm").isTemporary
    with pytest.raises(ValueError, match="does not belong"):
        publish_study(spark, small_sample, output_dir=str(tmp_path), database="whole")


def test_published_views_reflect_edits_but_materialized_results_need_refresh(
    spark, study, output_dir
):
    def read_published_ids():
        return [
            [
                key
                for (key,) in rows(
                    reader_session.sql(f"SELECT participant_id FROM {source}")
                )
            ]
            for source in (
                "followed.calcium_trends_by_gdm",
                "range(5), LATERAL birth_outcomes(id)",
                "followed.gdm_patients_list",
            )
        ]

    reader_session = spark.newSession()
    data_dirs = [output_dir, study.path]
    enrol_patient(study, 1)
    publish_study(
        spark.newSession(), study.path, output_dir=output_dir, database="followed"
    )
    reader_session.catalog.setCurrentDatabase("followed")
    enrol_patient(study, 2)
    assert read_published_ids() == [[1, 2], [1, 2], [1]]

    statements = [
        AddColumn("review", "string", table="glucose_tests"),
        Update({"diagnosed_gdm": "0"}, "participant_id = 1", table="glucose_tests"),
        Delete("participant_id = 2", table="screening"),
    ]
    run_script(spark, data_dirs, statements, output_dir=output_dir)
    assert read_published_ids() == [[2], [1], [1]]
    assert "review" in reader_session.table("followed.glucose_tests").columns

    gdm_patient_list_refresh(spark, data_dirs, output_dir=output_dir)
    assert read_published_ids() == [[2], [1], [2]]


def test_materialized_view_is_stale_until_refreshed(spark, output_dir):
    row_counts = iter([1, 2])
    view = MaterializedView(
        spark, output_dir, "kept", lambda: spark.range(next(row_counts))
    )
    assert (
        view.open().count() == view.open().count() == spark.table("kept").count() == 1
    )
    assert view.refresh().count() == spark.table("kept").count() == 2

    with pytest.raises(StopIteration):
        view.refresh()
    assert view.open().count() == spark.table("kept").count() == 2


def test_session_snapshot_is_immutable_and_session_scoped(spark, output_dir):
    spark.range(2).write.parquet(output_dir)
    create_session_snapshot(spark.read.parquet(output_dir), "frozen")
    spark.range(5).write.parquet(output_dir, mode="overwrite")

    assert rows(spark.table("frozen")) == [(0,), (1,)]
    assert not spark.newSession().catalog.tableExists("frozen")
