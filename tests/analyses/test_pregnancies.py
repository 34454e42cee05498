"""Tests with hand-computed results for enrolment, due dates, pregnancies and infants."""

from datetime import date

from gravida.analyses import enrolment, infants, pregnancy
from gravida.sources.tables import read_table
from tests.support import rows


def test_busiest_signing_day_counts_distinct_participants_and_breaks_ties_by_name(
    spark, study
):
    monday = date(2015, 1, 5)
    friday = date(2015, 1, 9)
    signing_dates = [(1, monday), (1, monday), (1, friday), (2, None)]
    study.add_rows("documentation_track", "date_form_signed", *signing_dates)

    assert rows(enrolment.busiest_signing_day(spark, study.path)) == [("Friday", 1)]
    assert rows(enrolment.admissions_by_month(spark, study.path)) == [(2015, 1, 3)]
    assert rows(enrolment.admissions_by_month(spark, study.path, year=2016)) == []


def test_gestational_age_is_parsed_to_days(spark, study):
    expected_days = {
        "12+3": 87,
        " 12 + 3 ": 87,
        "12+3+1": 87,
        "12": 84,
        "12+": 84,
        "0+9": 9,
        None: 0,
    }
    expected_days |= dict.fromkeys(
        ["", "+3", "12.3", "12w3d", "12+?", "12+ ", "１２", "306783379", "1\x00"]
    )
    study.add_rows("pregnancy_info", "gestational_age_v1", *enumerate(expected_days))
    assert {
        row[1]: row[2] for row in rows(pregnancy.gestational_days(spark, study.path))
    } == expected_days


def test_post_term_days_rounds_half_to_even(spark, study):
    study.add_rows("pregnancy_info", "ga_delivery", (1, 40.0), (2, 40.5), (3, 41.5))
    assert rows(pregnancy.post_term_days(spark, study.path)) == [
        (2, 40.5, 4),
        (3, 41.5, 10),
    ]


def test_unknown_exposure_counts_as_neither_exposed_nor_unexposed(spark, study):
    exposures = [
        (1, "Current", None),
        (2, "current", 0),
        (3, None, 0),
        (4, "Current", 1),
    ]
    study.add_rows("demographics", "smoking alcohol_intake", *exposures)
    study.add_rows("pregnancy_info", "miscarried", (1, 1), (2, 1), (3, 1), (4, 0))
    assert rows(pregnancy.miscarriage_exposure(spark, study.path)) == [
        (3, 33.33, 33.33)
    ]


def test_caesarean_shares_and_rates_have_different_denominators(spark, study):
    study.add_rows("maternal_health_info", "caesarean", (1, 1), (2, 1), (3, 0), (4, 1))
    study.add_rows("glucose_tests", "diagnosed_gdm", (1, 1), (2, 0), (3, 0), (4, None))

    assert rows(pregnancy.caesarean_share(spark, study.path)) == [(25.0, 50.0)]
    rates_df = pregnancy.caesarean_rate_by_gdm(spark, study.path)
    assert rows(rates_df) == [("GDM", 1, 1, 100.0), ("Non-GDM", 2, 1, 50.0)]


def test_apgar_recoveries_are_ordered_by_severity_then_improvement(spark, study):
    scores = [(1, 3, 7), (2, 3, 9), (3, 0, 7), (3, 0, 7), (4, 4, 9), (5, 1, 6)]
    study.add_rows("infant_outcomes", "apgar_1_min apgar_3_min", *scores)
    result = rows(
        infants.apgar_recovery_order(spark, study.path), "recovery_order participant_id"
    )
    assert result == [(1, 3), (2, 3), (3, 2), (4, 1)]


def test_gdm_birth_outcomes_match_lateral_join_per_patient(spark, awkward):
    result_df = infants.gdm_birth_outcomes(spark, awkward)
    lateral_df = spark.sql(
        "SELECT found.* FROM {patients} AS p, LATERAL birth_outcomes(p.participant_id) AS found",
        patients=read_table(spark, awkward, "glucose_tests").filter(
            "diagnosed_gdm = 1"
        ),
    )
    assert lateral_df.dtypes == result_df.dtypes
    assert rows(lateral_df) == rows(result_df) != []


def test_birth_outcomes_lookup_ignores_diagnosis(spark, study):
    mother_id = 2**40
    for name in ("glucose_tests", "pregnancy_info", "screening"):
        study.add_rows(name, "", (mother_id,), (2,))
    study.add_rows(
        "infant_outcomes", "birth_weight", (mother_id, 2.1), (mother_id, 2.3), (2, 3.0)
    )

    outcomes_df = infants.birth_outcomes_of(spark, study.path, participant_id=mother_id)
    assert rows(outcomes_df, "birth_weight") == [(2.1,), (2.3,)]
