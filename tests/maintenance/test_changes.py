import random
from datetime import datetime
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gravida.maintenance import audited, changes, guards
from gravida.maintenance.audited import AUDIT_LOG, MAX_LOGGED_ID
from gravida.maintenance.statements import Delete, run_script
from gravida.operators.change_feed import refused_changes
from gravida.operators.edits import DuplicateKeyError
from gravida.sources.schemas import CHANGE_FEED
from gravida.sources.store import QUARANTINE, get_output_table
from gravida.sources.tables import read_table
from tests.awkward_study import generate_edge_case_changes
from tests.support import Study, assert_matches_sql, make_change, rows


def test_audit_log_records_old_and_new_values_and_is_idempotent(
    spark, study, output_dir
):
    old_row = {"ethnicity": "old", "height_m": 1.005, "bmi_kgm2_v1": 20.0}
    new_row = {"ethnicity": "new", "height_m": 1e9, "bmi_kgm2_v1": 28.945}
    changed_at = datetime(2025, 1, 1)
    received_at = datetime(2025, 3, 1)
    feed = [
        make_change(30, 7, "DELETE", old_row=old_row),
        make_change(20, 7, "UPDATE", old_row=old_row, new_row=new_row),
        make_change(10, 7, "INSERT", new_row=new_row, changed_at=changed_at),
        make_change(15, 7, "TRUNCATE"),
    ]
    study.add(CHANGE_FEED, feed * 2)
    for _ in range(2):
        audit_df = changes.demographics_audit_log(
            spark, study.path, output_dir=output_dir
        )

    assert rows(
        audit_df, "log_id operation ethnicity height_m bmi_kgm2_v1 changed_date"
    ) == [
        (1, "Insert", "new", None, Decimal("28.95"), changed_at),
        (2, "Update", "old", Decimal("1.01"), Decimal("28.95"), received_at),
        (3, "Delete", "old", Decimal("1.01"), Decimal("20.00"), received_at),
    ]
    quarantine_df = get_output_table(spark, output_dir, "demographics_audit_log").read(
        QUARANTINE
    )
    assert rows(quarantine_df, "change_id reason") == [(15, "unknown_operation")]


def test_merge_commits_table_and_audit_log_atomically(
    spark, study, output_dir, monkeypatch
):
    def merge():
        return changes.demographics_merge_changes(
            spark, study.path, output_dir=output_dir
        )

    def failing_with_row_number(df, *_, **__):
        return df.selectExpr("*", "bigint(op) AS log_id")

    def read_committed_change_ids():
        version = get_output_table(spark, output_dir, "demographics").current()
        return rows(version.read(), "last_change_id"), rows(
            version.read(AUDIT_LOG), "change_id"
        )

    study.add(CHANGE_FEED, [make_change(1, 7, "INSERT")])
    merge()
    study.add(CHANGE_FEED, [make_change(2, 7, "UPDATE")])
    with monkeypatch.context() as patch, pytest.raises(
        (PySparkException, Py4JJavaError)
    ):
        patch.setattr(audited, "with_row_number", failing_with_row_number)
        merge()
    assert read_committed_change_ids() == ([(1,)], [(1,)])

    merge()
    assert read_committed_change_ids() == ([(2,)], [(1,), (2,)])


@pytest.mark.parametrize("in_place", [False, True])
def test_incremental_merges_match_single_full_merge(
    spark, study, tmp_path, output_dir, in_place
):
    rng = random.Random(0)
    feed = generate_edge_case_changes(rng)
    participants = [(key, "Never") for key in range(0, 400, 3)]
    study.add_rows("demographics", "smoking", *participants)
    late_update_batches = [
        [make_change(2**40, 999, "DELETE")],
        [],
        [make_change(2**39, 999, "UPDATE")],
    ]
    for batch_index, extra_changes in enumerate(late_update_batches):
        batch = rng.choices(feed, k=500) + extra_changes
        batch_study = Study(tmp_path / str(batch_index)).add_rows(
            "demographics", "smoking", *participants
        )
        for target_study in (batch_study, study):
            target_study.add(CHANGE_FEED, batch)
        input_dirs = [output_dir, batch_study.path] if in_place else batch_study.path
        merged_df = changes.demographics_merge_changes(
            spark, input_dirs, output_dir=output_dir
        )

    assert_matches_sql(merged_df, changes.demographics_merge_changes, study.path)
    table = get_output_table(spark, output_dir, "demographics")
    full_feed_df = read_table(spark, study.path, CHANGE_FEED)
    columns = [
        "change_id",
        "participant_id",
        *changes.audit_value_columns(),
        "changed_date",
    ]
    assert rows(table.read(AUDIT_LOG).select(columns)) == rows(
        changes.build_audit_rows(full_feed_df).distinct()
    )
    assert rows(table.read(QUARANTINE), "change_id") == rows(
        refused_changes(full_feed_df), "change_id"
    )


def test_repeated_change_id_is_skipped_only_if_in_audit_log(spark, study, output_dir):
    def merge(*batch):
        study.add(CHANGE_FEED, batch * 2)
        changes.demographics_merge_changes(spark, study.path, output_dir=output_dir)
        return tuple(table.current().facts.values())

    table = get_output_table(spark, output_dir, "demographics")
    assert merge(
        make_change(1, 1, "INSERT"),
        make_change(2, 2, None),
        make_change(3, None, "INSERT"),
    ) == (1, 2, 0)
    changes.enrol_with_serial_ids(spark, study.path, output_dir=output_dir)
    assert merge() == (0, 0, 0)
    assert merge(
        make_change(1, 1, None), make_change(2, 2, "INSERT"), make_change(4, None, None)
    ) == (1, 1, 0)
    assert rows(table.read(AUDIT_LOG), "log_id change_id") == [(1, 1), (2, 3), (3, 2)]
    assert rows(table.read(QUARANTINE), "change_id") == [(2,), (4,)]


@pytest.mark.parametrize("is_noted", [True, False])
def test_participant_id_found_only_in_audit_log_is_not_reused(
    spark, study, output_dir, is_noted
):
    def delete(condition):
        run_script(spark, study.path, [Delete(condition)], output_dir=output_dir)

    study.add_rows("demographics", "", (None,), (1,), (2,), (9,), (9,))
    delete("participant_id = 9 OR participant_id IS NULL")
    if not is_noted:
        with get_output_table(spark, output_dir, "demographics").new_version(
            keep_parts=True
        ) as staged_version:
            del staged_version.progress[MAX_LOGGED_ID]
    delete("false")
    delete("participant_id = 2")

    study.add(CHANGE_FEED, [make_change(1, None, "INSERT")] * 2)
    enrolled_df = changes.enrol_with_serial_ids(
        spark, study.path, output_dir=output_dir
    )
    assert rows(enrolled_df, "participant_id") == [(1,), (10,)]


def test_later_enrolment_ingests_new_rows_and_fails_on_duplicate_key(
    spark, study, output_dir
):
    def enrol(input_dirs):
        changes.enrol_with_serial_ids(spark, input_dirs, output_dir=output_dir)
        return rows(
            read_table(spark, [output_dir, study.path], "demographics"),
            "participant_id",
        )

    study.add_rows("demographics", "", (5,)).add(
        CHANGE_FEED, [make_change(1, None, "INSERT")]
    )
    assert enrol(study.path) == [(5,), (6,)]
    study.add_rows("demographics", "", (50,))
    assert enrol(study.path) == [(5,), (6,), (50,)]
    study.add(CHANGE_FEED, [make_change(2, None, "INSERT")])
    assert enrol([output_dir, study.path]) == [(5,), (6,), (50,), (51,)]
    study.add_rows("demographics", "", (6,))
    with pytest.raises(DuplicateKeyError, match=r"\[6\]"):
        enrol(study.path)


def test_enrolled_participant_ids_are_stable_across_runs(spark, study, output_dir):
    def enrol():
        enrolled_df = changes.enrol_with_serial_ids(
            spark, study.path, output_dir=output_dir
        )
        return rows(enrolled_df, "participant_id source_change_id")

    study.add_rows("demographics", "", (5,))
    requests = [make_change(30, None, "INSERT"), make_change(20, None, "INSERT")]
    study.add(CHANGE_FEED, [*requests, *requests, make_change(1, 9, "TRUNCATE")])
    initial_rows = [(5, None), (10, 20), (11, 30)]
    assert enrol() == enrol() == initial_rows

    study.add(CHANGE_FEED, [make_change(10, None, "INSERT"), *requests])
    assert enrol() == [*initial_rows, (12, 10)]


def test_flags_insert_as_duplicate_while_participant_exists(spark, study):
    study.add_rows("demographics", "", (1,))
    feed = [
        make_change(1, 1, "INSERT"),
        make_change(2, 1, "DELETE", via_view=True),
        make_change(3, 1, "INSERT"),
        make_change(4, 1, "DELETE"),
        make_change(5, 1, "INSERT"),
        make_change(6, 2, "INSERT"),
        make_change(7, 3, "UPDATE"),
        make_change(8, 3, "INSERT"),
    ]
    study.add(CHANGE_FEED, feed[::-1] * 2)

    result_df = guards.duplicate_insert_check(spark, study.path)
    assert rows(result_df, "change_id notice") == [
        (1, "Duplicate participant_id already exist 1"),
        (3, "Duplicate participant_id already exist 1"),
        (5, None),
        (6, None),
        (8, "Duplicate participant_id already exist 3"),
    ]


def test_delete_via_view_does_not_remove_row(spark, study):
    study.add_rows("demographics", "ethnicity", (1, "Asian"))
    study.add(
        CHANGE_FEED,
        [make_change(key, key, "DELETE", via_view=True) for key in (1, 1, 2)],
    )

    assert rows(guards.view_delete_guard(spark, study.path), "change_id") == [(1,)]
    assert rows(spark.table("vw_participant_ethnicity")) == [(1, "Asian")]
    assert rows(changes.demographics_merge_changes(spark, study.path), "ethnicity") == [
        ("Asian",)
    ]


def test_null_bmi_creates_history_version(spark, study):
    bmi_by_change_id = {1: 20.0, 3: 21.5, 4: None, 5: 22.0}
    feed = [
        make_change(n, 7, "UPDATE", new_row={"bmi_kgm2_v1": bmi})
        for n, bmi in bmi_by_change_id.items()
    ]
    study.add(CHANGE_FEED, [*feed, make_change(2, 7, "DELETE")])

    history_df = changes.bmi_change_history(spark, study.path)
    assert rows(history_df, "version_number previous_bmi bmi_change") == [
        (1, None, None),
        (2, 20.0, 1.5),
        (3, 21.5, None),
        (4, None, None),
    ]
