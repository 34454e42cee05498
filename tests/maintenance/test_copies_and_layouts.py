import logging
from datetime import datetime

import pytest

from gravida.analyses.labs import calcium_trend
from gravida.analyses.pregnancy import year_ethnicity_cohort
from gravida.analyses.risk_factors import gdm_factor_correlations
from gravida.maintenance import backfills, backups, partitioned, stored_results
from gravida.sources.store import QUARANTINE, StoredTable, Version, get_output_table
from gravida.sources.tables import read_table
from tests.support import assert_matches_sql, get_physical_plan, rows


def test_incomplete_backup_does_not_overwrite_previous_backup(
    spark, output_dir, monkeypatch
):
    table = StoredTable(spark, output_dir)
    backups.create_backup(spark.range(3), table)

    original_write = Version.write
    monkeypatch.setattr(
        Version, "write", lambda version, df: original_write(version, df.limit(4))
    )
    with pytest.raises(backups.BackupError):
        backups.create_backup(spark.range(5), table)
    assert table.read().count() == 3


def test_backup_diff_reports_value_and_schema_differences(spark, caplog):
    base_df = spark.createDataFrame(
        [(1, "a", 1, 1)], "id int, same string, retyped int, new int"
    )
    backup_df = spark.createDataFrame(
        [(1, "b", "x")], "id int, same string, retyped string"
    )
    with caplog.at_level(logging.WARNING):
        assert rows(backups.find_backup_differences(base_df, backup_df, "id")) == [
            (1, "changed", "same")
        ]
    assert "retyped is string instead of int; new is missing" in caplog.text


def test_rerun_of_interrupted_batch_load_does_not_lose_or_duplicate_rows(
    spark, study, output_dir, monkeypatch
):
    def load():
        return backups.infant_batch_load(
            spark, study.path, output_dir=output_dir, source="vital_signs", batch_size=3
        )

    def interrupt(*_):
        raise InterruptedError

    study.add_rows("vital_signs", "pulse_v1", (9, 60), *[(4, 70)] * 5, (1, 80))
    source_df = read_table(spark, study.path, "vital_signs")
    target_table = get_output_table(spark, output_dir, "vital_signs_copy")
    load()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backups, "with_row_number", interrupt)
        load()
    assert (target_table.read().dtypes, rows(target_table.read())) == (
        source_df.dtypes,
        [],
    )

    assert rows(load()) == [(1, 3, 3, 1, 4), (2, 3, 6, 4, 4), (3, 1, 7, 9, 9)]
    assert rows(target_table.read()) == rows(source_df)


def test_every_birth_weight_is_loaded_quarantined_or_skipped(spark, study, output_dir):
    weights = [
        *[(1, 1.0)] * 3,
        (1, 2.5),
        (2, 6.0),
        (2, 6.0),
        (3, -1.0),
        (4, None),
        (5, 0.0),
    ]
    study.add_rows("infant_outcomes", "birth_weight", *weights)
    for _ in range(2):
        loaded_df = partitioned.birth_weight_partition_load(
            spark, study.path, output_dir=output_dir
        )

    assert rows(loaded_df) == [
        (1, 1.0, "very_low_bw"),
        (1, 2.5, "normal_bw"),
        (5, 0.0, "extremely_low_bw"),
    ]
    assert rows(
        get_output_table(spark, output_dir, "birth_weight_bands").read(QUARANTINE)
    ) == [
        (1, 1.0, "repeated_key", 2),
        (2, 6.0, "weight_outside_bands", 2),
        (3, -1.0, "weight_outside_bands", 1),
    ]

    study.add_rows("infant_outcomes", "birth_weight", (6, 2.0))
    stored_range_df = partitioned.birth_weight_range_read(
        spark, study.path, output_dir=output_dir, low=0.5, high=2.6
    )
    assert rows(stored_range_df) == [(1, 1.0), (1, 2.5)]


@pytest.mark.usefixtures("without_broadcasts")
def test_bucketed_tables_return_same_results_without_shuffle(
    spark, awkward, output_dir
):
    bucketed_dir = f"{output_dir}/the team's tables"
    partitioned.participant_bucket_layout(
        spark, awkward, output_dir=bucketed_dir, buckets=5
    )
    for backfill in (
        backfills.high_risk_backfill,
        backfills.therapy_prediction_backfill,
    ):
        backfill(spark, [bucketed_dir, awkward], output_dir=bucketed_dir)

    for query in (year_ethnicity_cohort, gdm_factor_correlations, calcium_trend):
        assert "hashpartitioning(participant_id" in get_physical_plan(
            query(spark, awkward)
        )
        result_df = query(spark, [bucketed_dir, awkward])
        assert "hashpartitioning(participant_id" not in get_physical_plan(result_df)
        assert_matches_sql(result_df, query, awkward)
    assert spark.catalog.listTables(pattern="gravida_*") == []


def test_materialized_patient_list_changes_only_on_refresh(spark, study, output_dir):
    study.add_rows("glucose_tests", "diagnosed_gdm", (1, 1))
    stored_results.gdm_patient_list(spark, study.path, output_dir).open()
    study.add_rows("glucose_tests", "diagnosed_gdm", (2, 1))

    new_session = spark.newSession()
    assert rows(
        stored_results.gdm_patient_list(new_session, study.path, output_dir).open()
    ) == [(1,)]
    stored_results.gdm_patient_list_refresh(
        new_session, study.path, output_dir=output_dir
    )
    assert rows(new_session.table("gdm_patients_list")) == [(1,), (2,)]


def test_series_starts_at_50_and_decrements_in_timestamp_order(spark, study):
    events = [(None, 5.0), (datetime(2025, 1, 2), 4.0), (datetime(2025, 1, 1), 1.995)]
    study.add(
        "events", [{"event_id": 1, "ts": ts, "value": value} for ts, value in events]
    )
    series_df = stored_results.decrementing_series(spark, study.path)
    assert rows(series_df, "step_number balance reduced_by") == [
        (0, 50, None),
        (1, 48, -2),
        (2, 44, -4),
        (3, 39, -5),
    ]
