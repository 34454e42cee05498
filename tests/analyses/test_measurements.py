"""Tests with hand-computed results for lab markers, glucose, medication and vital signs."""

import logging
from decimal import Decimal

import pytest

from gravida.analyses import follow_up, glucose, labs, medication, vitals
from tests.support import rows


def test_calcium_trend_sorts_null_changes_last(spark, study):
    readings = [
        (1, 0.0, 2.5),
        (2, 2.0, 2.5),
        (3, 1.6, 1.59),
        (4, 2.0, None),
        (5, 2.0, 2.0),
    ]
    study.add_rows("biomarkers", "calcium_v1 calcium_v3", *readings)
    study.add_rows(
        "glucose_tests", "diagnosed_gdm", (1, 1), (2, 1), (3, 1), (4, 1), (5, 0)
    )

    trend = labs.calcium_trend(spark, study.path).collect()
    assert [(row[0], row[3]) for row in trend] == [(3, -0.63), (2, 25.0), (1, None)]


def test_albumin_rise_is_rounded_before_threshold_comparison(spark, study):
    study.add_rows(
        "kidney_function",
        "creatinine_change_percent u_albumin_v1 u_albumin_v3",
        *[(1, 21.0, 10.0, 12.0004), (2, 21.0, 10.0, 12.0005), (3, 20.0, 10.0, 30.0)],
    )
    assert rows(labs.kidney_marker_rise(spark, study.path)) == [(2, 21.0, 20.01)]
    assert labs.kidney_marker_rise(spark, study.path, above=19).count() == 3


def test_vitamin_d_drop_must_exceed_50_percent(spark, study):
    study.add_rows(
        "biomarkers", "vitd_v1 vitd_v3", (1, 0.3, 0.15), (2, 100.0, 49.999), (3, 0, -1)
    )
    assert rows(labs.vitd_drop(spark, study.path)) == [(2, 100.0, 49.999, 50.0)]


def test_hemoglobin_change_rounds_half_to_even_and_groups_null_ethnicity(spark, study):
    study.add_rows("demographics", "ethnicity", (1, None), (2, None), (3, ""))
    study.add_rows(
        "biomarkers", "hb_v1 hb_v3", (1, 10.0, 12.5), (2, 12.0, 10.5), (3, 12.0, 11.25)
    )
    assert rows(
        labs.hemoglobin_change_by_ethnicity(spark, study.path),
        "participant_id hb_change group_mean_change avg_hb_change_per_ethnicity",
    ) == [(1, 2, 0.5, 0), (2, -2, 0.5, 0), (3, -1, -0.75, -1)]


def test_hba1c_progression_assigns_and_counts_statuses(spark, study):
    expected_statuses = {
        (40, 30, 35): "Progression",
        (None, 30, 35): "Progression",
        (30, 35, None): "Progression",
        (30, 40, 35): "Progression",
        (None, 40, 35): "STABLE",
        (40, 35, 35): "STABLE",
        (None, 35, None): "STABLE",
        (40, None, 35): "Regression",
        (40, 35, None): "Regression",
        (40, None, None): "INSUFFICIENT DATA",
    }
    patients = [(key, 1, *readings) for key, readings in enumerate(expected_statuses)]
    study.add_rows(
        "glucose_tests", "diagnosed_gdm hba1c_v1 hba1c_v2 hba1c_v3", *patients
    )

    result = glucose.hba1c_progression(spark, study.path).collect()
    assert {row[1:4]: row.status for row in result} == expected_statuses
    summary = glucose.hba1c_progression_summary(spark, study.path).collect()
    assert [row.participant_count for row in summary] == [1, 2, 3, 4]


def test_hba1c_requires_attention_at_41_or_above(spark, study):
    study.add_rows("glucose_tests", "hba1c_v1", (1, 40), (2, 41), (3, None))
    assert rows(glucose.hba1c_unit_conversion(spark, study.path)) == [
        (1, 40, Decimal("5.81"), "Normal"),
        (2, 41, Decimal("5.9015"), "Requires Attention"),
        (3, None, None, "No data"),
    ]


def test_ogtt_screen_accepts_custom_threshold_and_warns_when_empty(
    spark, study, caplog
):
    study.add_rows("glucose_tests", "ogtt_0h ogtt_1h ogtt_2h", (1, 9.0, None, 9.0))
    with caplog.at_level(logging.WARNING):
        assert rows(glucose.ogtt_screen(spark, study.path)) == []
    assert "No participant" in caplog.text

    study.add_rows("glucose_tests", "ogtt_0h ogtt_1h ogtt_2h", (2, 7.78, 7.78, 7.79))
    assert rows(glucose.ogtt_screen(spark, study.path)) == [(2, 7.78, "not suspected")]
    assert rows(glucose.ogtt_screen(spark, study.path, threshold=7.7)) == [
        (2, 7.78, "suspected")
    ]


def test_medication_mix_truncates_percentages_and_accepts_custom_spellings(
    spark, study
):
    medications = [
        (1, 1, "Insulin"),
        (2, 1, "Insulin"),
        (3, 1, "Metformin"),
        (4, 0, "Metformnin"),
    ]
    study.add_rows("glucose_tests", "diagnosed_gdm insulin_metformin", *medications)

    assert dict(rows(medication.medication_mix(spark, study.path))) == {
        "Insulin": 66,
        "Insulin & Metformin": 0,
        "Metformin": 0,
        "No Medication": 0,
    }
    spellings = {"Tablets": ("Metformin", "Metformnin")}
    assert rows(medication.medication_mix(spark, study.path, spellings=spellings)) == [
        ("Tablets", 33)
    ]


def test_insulin_only_share_can_exceed_100_percent(spark, study):
    medications = [
        (1, 1, "no INSULIN"),
        (2, 0, "Insulin"),
        (3, None, "Insulin"),
        (4, 0, "İlaç"),
    ]
    study.add_rows("glucose_tests", "diagnosed_gdm insulin_metformin", *medications)
    assert rows(medication.insulin_use_shares(spark, study.path)) == [(100.0, 200, 2)]


def test_letter_position_counts_unicode_characters(spark, study):
    study.add_rows(
        "glucose_tests", "insulin_metformin", *enumerate([None, "", " ", "No", "İ💊n"])
    )
    positions_df = medication.medication_letter_position(spark, study.path)
    assert dict(rows(positions_df)) == {"Unknown": 2, " ": 0, "No": 1, "İ💊n": 3}


def test_arterial_pressure_truncates_toward_diastolic(spark, study):
    bp_columns = "systolic_bp_v1 diastolic_bp_v1 systolic_bp_v3 diastolic_bp_v3"
    study.add_rows(
        "vital_signs", bp_columns, (1, 132, 85, 85, 132), (2, 120, 80, None, 80)
    )

    per_visit_df = vitals.arterial_pressure_per_visit(spark, study.path)
    assert rows(per_visit_df) == [(1, 100, 117), (2, 93, None)]
    exact_rows = rows(vitals.arterial_pressure_per_visit(spark, study.path, exact=True))
    assert exact_rows[0] == pytest.approx((1, 302 / 3, 349 / 3))
    assert rows(vitals.arterial_pressure_distribution(spark, study.path)) == [
        ("both", "NORMAL", "HIGH", 1),
        ("visit_1", "NORMAL", None, 1),
        ("visit_3", None, "HIGH", 1),
    ]


def test_pulse_outliers_include_all_readings_of_outlier_participant(spark, study):
    pulses = [(1, 81, 60), (1, 70, 70), (1, None, 70), (2, 60, 80)]
    study.add_rows("vital_signs", "pulse_v1 pulse_v3", *pulses)
    outliers_df = vitals.pulse_outliers(spark, study.path)
    assert rows(outliers_df, "participant_id pulse_diff") == [
        (1, None),
        (1, 0),
        (1, 21),
    ]


def test_null_blood_pressure_defaults_to_normal_unless_label_is_given(spark, study):
    study.add_rows(
        "vital_signs", "systolic_bp_v3 diastolic_bp_v3", (1, None, None), (2, 180, 120)
    )
    study.add_rows("maternal_health_info", "pre_eclampsia", (1, 0), (2, 1))

    stage_2_row = ("4. Hypertension_stage2", 1, 0)
    assert rows(vitals.preeclampsia_crosstab(spark, study.path)) == [
        ("1. Normal", 0, 1),
        stage_2_row,
    ]
    custom_label_df = vitals.preeclampsia_crosstab(
        spark, study.path, unmeasured="0. Unmeasured"
    )
    assert rows(custom_label_df) == [("0. Unmeasured", 0, 1), stage_2_row]


def test_alerts_from_multiple_rows_are_deduplicated_and_sorted(spark, study):
    readings = [(1, 140, 60, 60), (1, 150, 60, 90), (2, 139, 60, 80)]
    study.add_rows("vital_signs", "systolic_bp_v3 pulse_v1 pulse_v3", *readings)
    study.add_rows("biomarkers", "hb_v3", (1, 10.4), (2, 10.5))
    study.add_rows("glucose_tests", "hba1c_v1 diagnosed_gdm", (2, 40, 1), (3, 41, 0))
    assert rows(follow_up.participant_alert_list(spark, study.path)) == [
        (1, "anemia, hypertension, pulse", 3, None),
        (3, "hba1c", 1, 0),
    ]
