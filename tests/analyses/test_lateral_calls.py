"""Tests for table functions called through lateral joins."""

import pytest

from gravida.analyses import infants, recorded_changes
from gravida.sources.schemas import CHANGE_FEED
from tests.support import make_change, configured, largest_task_share, rows

# AQE skew join thresholds, scaled down to the size of the test tables.
LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256",
}


@pytest.mark.parametrize("different_rows", [1, 2000])
def test_lateral_join_splits_skewed_key_across_tasks(
    spark, study, without_broadcasts, different_rows
):
    for name in ("glucose_tests", "pregnancy_info", "screening"):
        study.add_rows(name, "", (1,), (2,), (3,))
    hot_key_rows = [(1, n % different_rows) for n in range(2000)]
    for _ in range(8):
        study.add_rows("infant_outcomes", "apgar_1_min", *hot_key_rows)
    study.add_rows("infant_outcomes", "apgar_1_min", (2, 9), (3, 8))
    infants.BIRTH_OUTCOMES.register(spark, study.path)
    with configured(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        result_df = spark.sql(
            "SELECT found.* FROM range(3), LATERAL birth_outcomes(id) AS found"
        )
        assert rows(result_df, "participant_id apgar_1_min") == sorted(
            [*hot_key_rows * 8, (2, 9)]
        )
        assert largest_task_share(result_df) < 0.3


def test_keep_all_preserves_unmatched_rows(spark, study):
    study.add(
        CHANGE_FEED,
        [
            *(make_change(n, 1, "UPDATE") for n in range(3)),
            make_change(3, None, "INSERT"),
        ],
    )
    participants_df = spark.createDataFrame(
        [(1,), (2,), (2,), (None,)], "participant_id long"
    )
    result_df = recorded_changes.with_latest_changes(
        participants_df, study.path, 2, keep_all=True
    )
    assert rows(result_df, "participant_id recency change_id") == [
        (None, None, None),
        (1, 1, 2),
        (1, 2, 1),
        *[(2, None, None)] * 2,
    ]
