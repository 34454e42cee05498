from datetime import datetime
from decimal import Decimal

import pytest

from gravida import cli
from gravida.maintenance import cascade, history, incremental, migration, statements
from gravida.maintenance.audited import AUDIT_LOG, AuditedDemographicsTable
from gravida.maintenance.changes import audit_value_columns
from gravida.maintenance.statements import Delete, Insert, Update
from gravida.operators.edits import DuplicateKeyError
from gravida.sources.schemas import CHANGE_FEED
from gravida.sources.store import QUARANTINE, get_output_table
from gravida.sources.tables import read_table
from tests.support import make_change, rows


def test_incremental_load_accumulates_batches_and_is_idempotent(
    spark, study, output_dir
):
    before_cutoff = datetime(2025, 2, 28, 23, 59)
    at_cutoff = datetime(2025, 3, 1)
    feed = [
        make_change(10, 1, "DELETE", received_at=before_cutoff),
        make_change(11, 3, "?", received_at=before_cutoff),
        make_change(5, 1, "UPDATE", received_at=at_cutoff),
        make_change(12, 3, "INSERT", received_at=at_cutoff),
    ]
    study.add_rows("demographics", "", (1,), (2,)).add(CHANGE_FEED, feed * 2)
    for _ in range(2):
        runs_df = incremental.demographics_incremental_load(
            spark, study.path, output_dir=output_dir, cuts=["2025-03-01"]
        )
        assert rows(runs_df) == [(1, 1, 1, 0, 1, 1), (2, 2, 0, 1, 3, 2)]

    table = get_output_table(spark, output_dir, "demographics")
    assert rows(table.read(), "participant_id") == [(2,), (3,)]
    assert rows(table.read(AUDIT_LOG), "log_id change_id") == [(1, 10), (2, 5), (3, 12)]


def test_run_metrics_include_empty_batches_and_changes_with_nulls(
    spark, study, output_dir
):
    feed = [
        make_change(1, None, "INSERT"),
        make_change(2, 1, None),
        make_change(3, 1, "UPDATE", new_row=None),
        make_change(4, 2, "INSERT"),
    ]
    study.add_rows("demographics", "", (1,)).add(CHANGE_FEED, feed * 2)
    runs_df = incremental.demographics_incremental_load(
        spark, study.path, output_dir=output_dir, cuts=["2025-03-01", "2025-05-01"]
    )
    assert rows(runs_df) == [(1, 0, 0, 0, 0, 1), (2, 1, 3, 0, 1, 2), (3, 0, 0, 0, 1, 2)]

    quarantine_df = get_output_table(spark, output_dir, "demographics").read(QUARANTINE)
    assert rows(quarantine_df, "change_id reason") == [
        (1, "missing_participant_id"),
        (2, "unknown_operation"),
        (3, "missing_new_row"),
    ]


def test_load_uses_rows_and_high_water_marks_from_other_writers(
    spark, study, output_dir
):
    def load(run_number, *batch):
        feed_df = read_table(spark, study.add(CHANGE_FEED, batch * 2).path, CHANGE_FEED)
        table = AuditedDemographicsTable(spark, study.path, output_dir)
        incremental.load_delivery(table, feed_df, run_number)
        return rows(
            table.version.read(incremental.RUNS), "run_number stale_count table_rows"
        )[-1]

    study.add_rows("demographics", "", (None,), (1,), (1,), (2,), (2,))
    assert load(1, make_change(5, 1, "UPDATE")) == (1, 0, 4)

    insert_df = spark.sql("SELECT 3 AS participant_id, 9 AS last_change_id")
    statements.run_script(spark, study.path, [Insert(insert_df)], output_dir=output_dir)
    assert load(2) == (2, 0, 5)
    assert load(3, make_change(7, 3, "DELETE")) == (3, 1, 5)
    assert load(4, make_change(8, 3, "DELETE"), make_change(10, 2, "DELETE")) == (
        4,
        1,
        3,
    )


def test_ad_hoc_statements_apply_in_order_and_share_audit_log(spark, study, output_dir):
    def run(*edits):
        return statements.run_statements(
            spark, input_dirs, edits, output_dir=output_dir
        )

    input_dirs = [output_dir, study.path]
    insert_df = spark.range(3, 4).toDF("participant_id")
    study.add_rows(
        "demographics", "ethnicity bmi_kgm2_v1", (1, "a", 20.0), (2, "b", None)
    )
    run(
        Insert(insert_df),
        Update(
            {"bmi_kgm2_v1": "bmi_kgm2_v1 + 1.005", "ethnicity": "'c'"},
            "ethnicity = 'a'",
        ),
    )
    with pytest.raises(DuplicateKeyError):
        run(Insert(insert_df), Delete("true"))
    with pytest.raises(ValueError, match="participant_id"):
        run(Update({"participant_id": "0"}))
    cli.main(
        [
            "edit_demographics",
            "--input",
            *input_dirs,
            "--output",
            output_dir,
            "--delete-where",
            "bmi_kgm2_v1 > 21",
        ]
    )

    table = get_output_table(spark, output_dir, "demographics")
    assert rows(table.read(), "participant_id") == [(2,), (3,)]
    timestamped_df = table.read(AUDIT_LOG).filter("changed_date IS NOT NULL")
    audit_df = timestamped_df.select("log_id", "participant_id", *audit_value_columns())
    assert rows(audit_df, "log_id participant_id operation ethnicity bmi_kgm2_v1") == [
        (1, 3, "Insert", None, None),
        (2, 1, "Update", "a", Decimal("21.01")),
        (3, 1, "Delete", "c", Decimal("21.01")),
    ]


def test_schema_migration_reports_backup_diff_and_rejects_rerun(
    spark, study, output_dir
):
    study.add_rows(
        "demographics",
        "height_m medications",
        (1, 1.645, "x"),
        (2, 1.6, None),
        (3, 1e9, None),
    )
    diff_df = migration.demographics_schema_migration(
        spark, study.path, output_dir=output_dir
    )
    assert rows(diff_df.filter("difference != 'same_type'")) == [
        ("bmi_kgm2_v1", "double", "decimal(10,2)", "type_differs", 0, 0, 0),
        ("height_m", "double", "decimal(10,2)", "type_differs", 3, 2, 2),
        ("high_risk_pregnancy", None, "boolean", "missing_from_backup", None, 0, None),
        ("medications", "string", None, "missing_from_base", 1, None, None),
    ]
    with pytest.raises(ValueError, match="already has"):
        migration.demographics_schema_migration(
            spark, output_dir, output_dir=output_dir
        )
    assert (
        "medications"
        in get_output_table(spark, output_dir, "demographics_backup").read().columns
    )


def test_version_history_and_point_in_time_snapshots(spark, study, output_dir):
    labels = {1: "Ex", 2: "ex", 4: "ex"}
    feed = [
        make_change(n, 1, "UPDATE", new_row={"smoking": label})
        for n, label in labels.items()
    ]
    study.add(
        CHANGE_FEED,
        [*feed, *feed, make_change(3, 1, "DELETE"), make_change(5, 2, "DELETE")],
    )
    study.add_rows("demographics", "smoking", (1, "Ex"))
    versions_df = history.demographics_version_history(
        spark, study.path, output_dir=output_dir
    )

    assert rows(versions_df, "version_number smoking from_change_id to_change_id") == [
        (1, "Ex", None, 2),
        (2, "ex", 2, 3),
        (3, "ex", 4, None),
    ]
    snapshots = [
        history.demographics_as_of(spark, output_dir, change_id=n) for n in range(1, 5)
    ]
    assert [rows(snapshot, "smoking") for snapshot in snapshots] == [
        [("Ex",)],
        [("ex",)],
        [],
        [("ex",)],
    ]


def test_cascades_only_when_latest_change_is_delete(spark, study, output_dir):
    feed = [
        make_change(2, 1, "DELETE"),
        make_change(1, 1, "UPDATE"),
        make_change(3, 2, "DELETE"),
    ]
    study.add(
        CHANGE_FEED,
        [
            *feed,
            make_change(4, 2, "INSERT"),
            make_change(5, 3, "DELETE", via_view=True),
        ],
    )
    study.add_rows("vital_signs", "", *zip([1, 1, 2, 3, 3]))
    for expected_removed in ((2, 1), (0, 0)):
        counts_df = cascade.cohort_delete_cascade(
            spark, [output_dir, study.path], output_dir=output_dir
        )
        assert rows(counts_df)[-1] == ("vital_signs", *expected_removed, 3, 2)
    assert rows(read_table(spark, output_dir, "vital_signs"), "participant_id") == [
        (2,),
        (3,),
        (3,),
    ]
