"""Tests with hand-computed results for cohort categories, rankings, samples and codes."""

from collections import Counter

import pytest

from gravida.analyses import cohort, extracts, risk_factors
from gravida.sources.schemas import CHANGE_FEED
from tests.support import Study, make_change, rows


def test_bmi_categories_are_sorted_by_ascending_bmi(spark, study):
    readings = [30.0, 25.0, 24.999, 18.5, 18.4, None]
    study.add_rows("demographics", "bmi_kgm2_v1", *enumerate(readings))
    assert cohort.bmi_categories(spark, study.path).collect() == [
        ("Underweight", 1),
        ("Normal weight", 2),
        ("Overweight", 1),
        ("Obese", 1),
    ]


@pytest.mark.parametrize(
    ("rank", "expected"),
    [(1, [(1, 1.8, 1), (2, 1.8, 1)]), (2, [(3, 1.7, 2), (4, 1.7, 2)]), (3, [])],
)
def test_height_ranking_excludes_nulls(spark, study, rank, expected):
    study.add_rows("demographics", "height_m", *enumerate([None, 1.8, 1.8, 1.7, 1.7]))
    assert rows(cohort.second_tallest(spark, study.path, rank=rank)) == expected


def test_highest_bmi_is_selected_after_rounding(spark, study):
    study.add_rows("demographics", "height_m", (1, 0.0), (2, None), (3, 2.0), (4, 2.0))
    weights = [(1, 90.0), (2, 90.0), (3, 119.0), (3, 120.0), (4, 122.0)]
    study.add_rows("body_compositions", "weight_v3", *weights)
    assert rows(cohort.highest_bmi_v3(spark, study.path)) == [(3, 2.0, 120.0, 30.0)]


def test_odd_position_rows_filters_on_row_number_not_id(spark, study):
    study.add_rows("demographics", "", (8,), (2,), (4,), (3,), (20,))
    odd_rows_df = extracts.odd_position_rows(spark, study.path)
    assert rows(odd_rows_df, "participant_id odd_row_number") == [
        (2, 1),
        (4, 3),
        (20, 5),
    ]


def test_correlation_ranking_breaks_ties_by_factor_name(spark, study):
    flags = [(n, n % 2, 1 - n % 2, 9, 1.7) for n in range(7)]
    study.add_rows(
        "demographics", "highrisk family_history age_above_30 height_m", *flags
    )
    study.add_rows(
        "glucose_tests", "diagnosed_gdm", *[(n, int(n in (1, 3))) for n in range(7)]
    )

    ranked_df = risk_factors.gdm_factor_correlations(spark, study.path)
    assert rows(ranked_df, "strength_rank factor pair_count correlation")[:3] == [
        (1, "family_history", 7, pytest.approx(-((8 / 15) ** 0.5))),
        (2, "highrisk", 7, pytest.approx((8 / 15) ** 0.5)),
        (3, "age_above_30", 0, None),
    ]


@pytest.mark.parametrize(
    "draw", [extracts.random_high_risk_sample, extracts.random_gdm_sample]
)
def test_sampling_is_deterministic_and_uniform_over_eligible_rows(
    spark, tmp_path, draw
):
    participants = [(n, f"group {n}", None, (1, 0, 9, None)[n % 4]) for n in range(80)]
    eligible_rows = participants[::4]
    single_file = Study(tmp_path / "whole")
    multi_file = Study(tmp_path / "split")
    for study, files in [
        (single_file, [participants]),
        (multi_file, [participants[:29:-1], participants[:30]]),
    ]:
        for file_rows in files:
            study.add_rows(
                "demographics", "ethnicity age_above_30 highrisk", *file_rows
            )
            study.add_rows(
                "glucose_tests",
                "diagnosed_gdm",
                *[(row[0], row[3]) for row in file_rows],
            )

    samples = [rows(draw(spark, single_file.path, seed=seed)) for seed in range(20)]
    assert all(len(set(sample)) == 10 for sample in samples)
    assert len(set(map(tuple, samples))) == 20
    selection_counts = Counter(row for sample in samples for row in sample)
    assert selection_counts == {row: pytest.approx(10, abs=7) for row in eligible_rows}
    assert rows(draw(spark, multi_file.path, seed=3)) == samples[3]
    assert rows(draw(spark, single_file.path, size=99)) == eligible_rows


def test_codes_are_generated_only_for_enrolled_positive_ids(spark, study):
    study.add_rows("demographics", "", (-1,), (0,), (123,), (10**16,))
    study.add(
        CHANGE_FEED,
        [make_change(n, key, "UPDATE") for n, key in enumerate([123, 60578, None])],
    )

    codes = {
        key: rest for key, *rest in rows(extracts.participant_codes(spark, study.path))
    }
    code, digits_added = codes.pop(123)
    assert (code[:3], len(code), code.isdigit(), digits_added) == ("123", 16, True, 13)
    assert codes == {
        -1: [None, 0],
        0: [None, 0],
        60578: [None, 0],
        10**16: [str(10**16), 0],
    }
    assert (123, code, 13) in rows(extracts.participant_codes(spark, study.path))
    assert (123, code, 13) not in rows(
        extracts.participant_codes(spark, study.path, seed=1)
    )
