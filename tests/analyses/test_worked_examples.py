"""Check queries against hand-computed results for boundary values, nulls and invalid codes."""

import math
from datetime import date

import pytest

from gravida.analyses import (
    cohort,
    enrolment,
    extracts,
    follow_up,
    glucose,
    infants,
    labs,
    medication,
    outcome_risks,
    pregnancy,
    risk_factors,
)
from gravida.maintenance import backups, changes, partitioned, stored_results
from gravida.operators import joins
from gravida.quality import keys
from gravida.sources.schemas import CHANGE_FEED
from gravida.sources.store import get_output_table
from tests.support import make_change, largest_task_share, rows


@pytest.fixture
def fill(study):
    """Return a function that adds one row per value, with sequential ids starting at 1."""

    def add_rows(table, columns, *values):
        records = [value if isinstance(value, tuple) else (value,) for value in values]
        study.add_rows(table, columns, *[(n, *row) for n, row in enumerate(records, 1)])

    return add_rows


@pytest.fixture
def answer(spark, study):
    return lambda query, columns="*", **options: rows(
        query(spark, study.path, **options), columns
    )


def test_participant_wide_record(study, fill, answer):
    fill("demographics", "smoking", "Ex", None)
    fill("screening", "previous_gdm", 9)
    study.add_rows(
        "documentation_track",
        "date_form_signed",
        (1, date(2015, 3, 1)),
        (1, None),
        (1, date(2014, 1, 1)),
    )
    study.add_rows(
        "body_compositions",
        "weight_change_percent",
        *[(1, 2.0)] * 3,
        (1, 5.0),
        (1, None),
    )
    study.add_rows(
        "vital_signs", "systolic_bp_v3 diastolic_bp_v3", (1, 140, 70), (1, 120, 90)
    )
    study.add_rows(
        "infant_outcomes", "birth_weight", (1, 3.0), (1, 3.0), (1, None), (7, 2.0)
    )
    columns = """participant_id smoking previous_gdm first_form_signed mean_weight_change_percent
                 max_systolic_bp_v3 max_diastolic_bp_v3 min_birth_weight infant_count"""
    assert answer(stored_results.participant_wide_record, columns) == [
        (1, "Ex", 9, date(2014, 1, 1), 3.5, 140, 90, 3.0, 2),
        (2, *[None] * 7, 0),
    ]


def test_visit_change_summary(study, fill, answer):
    fill("glucose_tests", "diagnosed_gdm", 1, 0, 9)
    pulses = [
        (1, 50, 60),
        (1, 50, 60),
        (1, 100, 90),
        (1, 0, 0),
        (1, None, 70),
        (2, 80, 80),
        (3, 60, None),
        (4, 0, 5),
    ]
    study.add_rows("vital_signs", "pulse_v1 pulse_v3", *pulses)
    assert [
        row[1:] for row in answer(follow_up.visit_change_summary) if row[0] == "pulse"
    ] == [
        ("GDM", 4, 3, 1, 1, 1, 5.0, pytest.approx(math.sqrt(450))),
        ("Non-GDM", 1, 1, 0, 0, 1, 0.0, None),
        ("Unknown", 2, 1, 1, 0, 0, None, None),
    ]


def test_risk_factor_shares_and_histories(fill, answer):
    fill("glucose_tests", "diagnosed_gdm", 1, 1, 1, 9, None, 0, 0, 1)
    participants = [
        (1, 25.0, 1, 1),
        (9, 24.99, 1, None),
        (None, None, 9, 0),
        *[(1, 30.0, 1, 1)] * 4,
    ]
    fill(
        "demographics",
        "age_above_30 bmi_kgm2_v1 family_history highrisk",
        *participants,
    )
    fill("screening", "previous_gdm", 1, 9)
    assert answer(risk_factors.gdm_risk_factor_shares) == [
        (14.29, 33.33, 33.33, 66.67, 33.33, 0.67, 67)
    ]
    assert answer(risk_factors.gdm_own_and_family_history) == [
        ("both", 1, 0.33),
        ("either", 2, 0.67),
        ("family_only", 1, 0.33),
        ("neither", 1, 0.33),
        ("own_only", 0, 0.0),
    ]


def test_infant_composite_score_and_newborn_attention(study, fill, answer):
    fill("glucose_tests", "diagnosed_gdm", 1, 9, None)
    at_risk = [
        (1, 6, None, 2.49, 1),
        (2, 9, 6, 3.0, 0),
        (2, 9, 6, 3.0, 0),
        (3, None, None, -1.0, 0),
    ]
    births = [*at_risk, (1, 7, 7, 2.5, None), (1, None, None, None, 8)]
    study.add_rows(
        "infant_outcomes",
        "apgar_1_min apgar_3_min birth_weight fetal_jaundice",
        *births,
    )
    assert answer(infants.infant_composite_score) == [
        ("GDM", 3, 3.667),
        ("Non-GDM", 2, 1.0),
    ]
    assert answer(infants.newborn_attention) == [row[:4] for row in at_risk]


def test_missing_orphan_and_duplicate_ids(study, fill, answer):
    fill("demographics", "smoking", None, None)
    study.add_rows("vital_signs", "pulse_v1", (1, None), (5, 60), (5, 60), (5, 70))
    violations = answer(keys.missing_and_orphan_records)
    assert violations[-2:] == [
        ("vital_signs", 2, "missing", 0),
        ("vital_signs", 5, "orphan", 3),
    ]
    assert len(violations) == 20
    assert answer(keys.duplicate_participant_report) == [("vital_signs", 5, 3)]


def test_means_avoid_double_rounding(study, fill, answer):
    fill("demographics", "nutritional_counselling", 1, 9, None)
    weight_changes = [
        (1, 1.0),
        (1, 1.0),
        (1, 1.01),
        (1, None),
        (2, -39.00499999999),
        (3, 5.0),
    ]
    study.add_rows("body_compositions", "weight_change_percent", *weight_changes)
    assert answer(cohort.counselling_weight_change) == [(1, 2, 1.01), (9, 1, -39.0)]

    readings = [
        (1, 7.785, 7.785, 7.78499999999),
        (0, 7.785, 7.785, 7.785),
        (9, 9.0, None, 9.0),
    ]
    fill("glucose_tests", "diagnosed_gdm ogtt_0h ogtt_1h ogtt_2h", *readings)
    fill("pregnancy_info", "ga_delivery", 39.00499999999, None, 30.0)
    assert answer(pregnancy.delivery_age_by_gdm) == [("GDM", 39.0), ("Non-GDM", None)]
    assert answer(glucose.ogtt_screen) == [
        (1, 7.78, "not suspected"),
        (2, 7.79, "suspected"),
    ]


def test_vitamin_d_and_gdm(fill, answer):
    fill("glucose_tests", "diagnosed_gdm", 1, 1, 0, 0, None)
    biomarkers = [
        (1, 0.0, 5.0),
        (0, 20.0, math.nan),
        (0, 30.0, None),
        (0, 50.0, math.inf),
        (1, 9.0, 9.0),
    ]
    fill("biomarkers", "diagnosed_with_vitd_deficiency vitd_v1 vitd_v3", *biomarkers)
    assert answer(labs.vitd_gdm_correlation) == [(0.57735,)]
    assert answer(labs.vitd_levels_by_gdm) == [
        (1, 2, 2, 10.0, 40.0, -0.83205),
        (3, 1, 0, 5.0, None, None),
    ]


def test_gdm_with_anemia(fill, answer):
    fill("glucose_tests", "diagnosed_gdm", 1, 1, 1, 1, 9)
    fill(
        "biomarkers",
        "hb_v1 hb_v3",
        (10.99, None),
        (12.0, 10.49),
        (11.0, 10.5),
        (9.0, 9.0),
        (9.0, 9.0),
    )
    assert answer(labs.gdm_with_anemia) == [(3,)]


def test_abnormal_alt_and_liver_review(fill, answer):
    alt_changes = [(value, 1, 1) for value in (5.89, 5.9, 97.1, 97.11, None)]
    columns = "alt_change_percent vitd_supplements diagnosed_with_vitd_deficiency"
    fill("biomarkers", columns, *alt_changes, (math.nan, 0, 1), (0.0, 9, 9))
    assert answer(labs.abnormal_alt) == [(1, 5.89, 1), (4, 97.11, 1)]
    statuses = [
        "abnormal_low",
        "normal",
        "normal",
        "abnormal_high",
        "unmeasured",
        "unmeasured",
    ]
    assert [row[2] for row in answer(labs.vitd_deficiency_liver_review)] == statuses


def test_single_column_aggregates(fill, answer):
    fill("kidney_function", "u_creatinine_v1", 1.0, 2.0, None, 6.0)
    assert answer(labs.creatinine_stddev) == [(2.65,)]
    fill(
        "glucose_tests",
        "ogtt_high_10 hba1c_v3",
        *[(1, 30)] * 7,
        (1, 31),
        (1, None),
        (9, 99),
    )
    assert answer(glucose.hba1c_high_ogtt) == [(31, 30, 30.13)]
    fill(
        "maternal_health_info",
        "epidural_spinal",
        *["No", None] * 3,
        *["no", "Spinal"] * 2,
        "",
    )
    assert answer(pregnancy.common_anesthesia) == [("Spinal", 2)]


def test_aggregates_by_ethnicity(fill, answer):
    participants = [
        ("Asian", 1),
        ("Asian", 9),
        ("Asian", None),
        ("asian", 0),
        ("", 1),
        (None, 1),
    ]
    fill("demographics", "ethnicity age_above_30", *participants)
    fill("glucose_tests", "diagnosed_gdm", 1, 0, 0, 9, None, 1)
    assert answer(cohort.ethnicity_age_counts) == [
        (None, "Above 30", 1),
        ("", "Above 30", 1),
        ("Asian", "Above 30", 1),
        ("Asian", "Below 30", 2),
        ("asian", "Below 30", 1),
    ]
    assert answer(cohort.gdm_prevalence_by_ethnicity) == [
        (None, 1, 1, 100.0),
        ("Asian", 3, 1, 33.33),
    ]
    all_counts = [
        ("all", None, 1),
        ("all", "", 1),
        ("all", "Asian", 3),
        ("all", "asian", 1),
    ]
    assert answer(partitioned.ethnicity_layout_counts) == [
        *all_counts,
        ("single", "Asian", 3),
    ]


def test_consent_forms(study, answer):
    friday = date(2015, 5, 1)
    end_of_may = date(2015, 5, 31)
    next_year = date(2016, 6, 3)
    forms = [
        (1, friday),
        (1, friday),
        (1, next_year),
        (2, end_of_may),
        (2, None),
        (3, None),
    ]
    study.add_rows("documentation_track", "date_form_signed", *forms)
    assert answer(enrolment.signups_by_year) == [(None, 2), (2015, 3), (2016, 1)]
    assert answer(enrolment.admissions_in_month) == [(2015, 3)]
    assert answer(enrolment.signings_by_weekday) == [
        (None, 2),
        ("Friday", 1),
        ("Sunday", 1),
    ]
    latest_forms = answer(
        enrolment.latest_consent_forms, "participant_id date_form_signed"
    )
    assert latest_forms == [(1, next_year), (2, end_of_may), (3, None)]


def test_pagination_and_last_participant(fill, answer):
    fill("demographics", "bmi_kgm2_v1", None, 25.0, 20.0, 25.0, None)
    page = answer(
        extracts.participant_page, "row_position participant_id", size=3, offset=1
    )
    assert page == [(2, 2), (3, 4), (4, 1)]
    assert answer(extracts.last_participant) == [(5, *[None] * 10)]


def test_intake_json_fields(fill, answer):
    # These records are synthetic.
    names = ["12345678901234567890.123456789", "1e400", '{"first":"𠮷田"}', '"Ann"']
    fill(
        "screening",
        "info",
        *[f'{{"name": {name}, "address": {{"city": "Ö"}}}}' for name in names],
        "{",
    )
    expected = [(n, name, "Ö") for n, name in enumerate(names, 1)]
    assert answer(extracts.intake_json_fields) == [*expected, (5, None, None)]


def test_arterial_pressure_ranking(fill, answer):
    pressures = [
        (60, 89, 60, 90),
        (90, 122, 90, 123),
        (60, 88, 60, 92),
        (None, 120, 80, 120),
    ]
    fill(
        "vital_signs",
        "diastolic_bp_v1 systolic_bp_v1 diastolic_bp_v3 systolic_bp_v3",
        *pressures,
    )
    assert answer(stored_results.arterial_pressure_ranking) == [
        (1, 69, 70, "LOW", "NORMAL", 69.83, 2),
        (2, 100, 101, "NORMAL", "HIGH", 100.83, 1),
        (3, 69, 70, "LOW", "NORMAL", 70.0, 2),
    ]


def test_backups_and_net_changes(spark, study, fill, answer, output_dir):
    fill("demographics", "smoking", "Ex", "Ex", "Ex")
    updates = [
        (1, {"smoking": "ex", "highrisk": 1}),
        (2, {}),
        (2, {"smoking": "Ex"}),
        (4, {}),
    ]
    feed = [
        make_change(n, key, "UPDATE", new_row=row)
        for n, (key, row) in enumerate(updates)
    ]
    study.add(CHANGE_FEED, [*feed, make_change(9, 3, "DELETE")])
    with pytest.raises(FileNotFoundError, match="demographics_backup"):
        backups.changes_since_backup(spark, study.path, output_dir=output_dir)
    backups.back_up_demographics(spark, study.path, output_dir=output_dir)
    changes.demographics_merge_changes(spark, study.path, output_dir=output_dir)
    assert rows(
        backups.changes_since_backup(spark, output_dir, output_dir=output_dir)
    ) == [
        (1, "changed", "smoking,highrisk"),
        (3, "missing_from_base", None),
        (4, "missing_from_backup", None),
    ]
    column_diff_df = get_output_table(spark, output_dir, "demographics_backup").read(
        backups.COLUMN_DIFFERENCES
    )
    assert ("smoking", "string", "string", "same_type", 3, 2, 1) in rows(column_diff_df)
    net_changes = answer(changes.demographics_net_changes, "participant_id op smoking")
    assert net_changes == [
        (1, "UPDATE", "ex"),
        (3, "DELETE", None),
        (4, "INSERT", None),
    ]

    study.add_rows("documentation_track", "", (1,), (1,))
    assert answer(backups.documentation_session_backup) == [(1, None, None)] * 2


def test_medication_initial_counts(fill, answer):
    fill(
        "glucose_tests",
        "insulin_metformin",
        "Insulin",
        "INSULIN",
        "insulin",
        " No",
        "",
        None,
    )
    assert answer(medication.medication_initial_counts) == [
        (" ", 1),
        ("I", 2),
        ("Unknown", 2),
        ("i", 1),
    ]


def test_cumulative_insulin_share(study, fill, answer):
    treatments = [(1, "no INSULIN"), (1, None), (1, "Insulin"), (9, "Insulin")]
    fill("glucose_tests", "diagnosed_gdm insulin_metformin", *treatments)
    forms = [
        (1, date(2015, 3, 9)),
        (1, date(2016, 1, 1)),
        (2, date(1900, 1, 1)),
        (3, None),
    ]
    study.add_rows("documentation_track", "date_form_signed", *forms)
    assert answer(medication.cumulative_insulin_share) == [
        (None, 1, 1, 3, 2, 66.67),
        (date(1900, 1, 1), 1, 0, 1, 0, 0.0),
        (date(2015, 3, 1), 1, 1, 2, 1, 50.0),
    ]


def test_gdm_outcome_risks(study, fill, answer):
    fill("glucose_tests", "diagnosed_gdm", 1, 1, 0, 0, 0, 0, 0, 9)
    fill("infant_outcomes", "birth_weight", 0.0, 2.5, 2.49, 3.0, 3.0, 5.99, 6.0, 1.0)
    study.add_rows("infant_outcomes", "birth_weight", (1, 3.0), (2, -1.0))
    fill("maternal_health_info", "caesarean", 1, 9, 0)
    risks = {row[0]: row[1:] for row in answer(outcome_risks.gdm_outcome_risks)}
    ci_factor = math.exp(1.96 * math.sqrt(1.25))
    assert risks["low_birth_weight"] == pytest.approx(
        (2, 1, 4, 1, 2.0, 2 / ci_factor, 2 * ci_factor)
    )
    assert risks["caesarean"] == (1, 1, 1, 0, None, None, None) and len(risks) == 8


@pytest.mark.usefixtures("without_broadcasts")
def test_birth_outcomes_join_distributes_hot_key_across_tasks(
    spark, study, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    for table in ("glucose_tests", "pregnancy_info", "screening"):
        study.add_rows(table, "", (1,), (2,))
    study.add_rows(
        "infant_outcomes", "apgar_1_min", (2, 0), *[(1, n) for n in range(5000)]
    )
    outcomes_df = infants.get_birth_outcomes(
        spark.range(2).toDF("participant_id"), study.path
    )
    assert outcomes_df.count() == 5000 and largest_task_share(outcomes_df) < 0.3
