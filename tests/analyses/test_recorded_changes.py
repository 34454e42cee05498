import math
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from gravida.analyses import recorded_changes, screen_accuracy
from gravida.quality import reconciliation
from gravida.sources.schemas import CHANGE_FEED
from tests.support import make_change, get_physical_plan, rows


def count_shuffled_rows(df, key):
    """Return the number of rows written by each shuffle on ``key``. Collect ``df`` first."""

    def walk_plan(node):
        node_name = node.nodeName()
        if node_name == "Exchange" and re.fullmatch(
            rf"hashpartitioning\({key}#\w+, \d+\)", node.outputPartitioning().toString()
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node_name.endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def test_lookup_returns_latest_applied_changes_per_row(spark, study):
    feed = [
        make_change(1, 1, "INSERT", new_row={"medications": "first"}),
        make_change(
            2,
            1,
            "UPDATE",
            old_row={"medications": "first"},
            new_row={"medications": "second"},
        ),
        make_change(
            3,
            1,
            "DELETE",
            old_row={"medications": "gone"},
            new_row={"medications": "stray"},
        ),
        make_change(4, 1, "DELETE", via_view=True),
        make_change(5, 1, "UPDATE", new_row=None),
        make_change(6, 2, "DELETE"),
        make_change(7, None, "INSERT"),
        make_change(8, 3, "update"),
    ]
    study.add(CHANGE_FEED, feed * 2)
    study.add_rows("glucose_tests", "diagnosed_gdm", (1, 1), (2, 0), (3, 1))
    gdm_changes_df = recorded_changes.gdm_latest_changes(spark, study.path, count=2)
    assert rows(gdm_changes_df, "recency change_id medications") == [
        (1, 3, "gone"),
        (2, 2, "second"),
    ]

    participant_df = recorded_changes.latest_changes_of(
        spark, study.path, participant_id=1, count=2
    )
    assert rows(participant_df) == rows(gdm_changes_df)
    assert "EqualTo(participant_id,1)" in get_physical_plan(participant_df)
    assert rows(spark.sql("FROM latest_changes(1)"), "change_id") == [(1,), (2,), (3,)]

    visits = pa.table({"participant_id": [2, 2, 3, None], "visit": [1, 2, 3, 4]})
    joined_df = recorded_changes.with_latest_changes(
        spark.createDataFrame(visits), study.path
    )
    assert rows(joined_df, "visit change_id medications") == [
        (1, 6, None),
        (2, 6, None),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_hot_key_is_reduced_before_shuffle_by_participant(spark, study):
    feed = [make_change(change_id, 1, "UPDATE") for change_id in range(5000)]
    study.add(CHANGE_FEED, feed + feed[-1:] * 5000)
    study.add_rows("glucose_tests", "diagnosed_gdm", (1, 1))
    result_df = recorded_changes.gdm_latest_changes(spark, study.path)

    assert "LateralJoin" in result_df._jdf.queryExecution().analyzed().toString()
    assert sorted(row.change_id for row in result_df.collect()) == [4997, 4998, 4999]
    assert 0 < max(count_shuffled_rows(result_df, "participant_id")) <= 3 * 8


def test_medication_trail_skips_nulls_and_only_consecutive_duplicates(spark, study):
    medications = [None, "Iron", "Aspirin", "Iron", "iron", ""]
    feed = [
        make_change(n - 9, 1, "UPDATE", new_row={"medications": m})
        for n, m in enumerate(medications)
    ]
    feed += [
        make_change(10, 1, "DELETE", new_row={"medications": "x"}),
        make_change(11, 2, "INSERT"),
    ]
    study.add(CHANGE_FEED, feed[::-1] * 2)
    study.add_rows("demographics", "medications", (1, "Iron"), (3, ""))
    assert rows(recorded_changes.medication_trail(spark, study.path)) == [
        (1, "Iron -> Aspirin -> Iron -> iron -> ", 5),
        (3, "", 1),
    ]


def test_null_id_in_feed_marks_unmatched_participants_undecided(spark, study):
    def get_reconciliation_rows():
        return rows(reconciliation.feed_id_reconciliation(spark, study.path))

    def get_ids_absent_from_feed():
        tables = {"table": "demographics", "other": CHANGE_FEED}
        return rows(
            reconciliation.rows_absent_from(spark, study.path, **tables),
            "participant_id",
        )

    study.add_rows("demographics", "", (1,), (2,))
    study.add(
        CHANGE_FEED,
        [
            make_change(1, 1, "?"),
            make_change(2, 3, "DELETE"),
            make_change(2, 3, "DELETE"),
        ],
    )
    assert get_reconciliation_rows() == [
        ("demographics", 2, 1, "absent"),
        (CHANGE_FEED, 3, 2, "absent"),
    ]
    assert get_ids_absent_from_feed() == [(2,)]

    study.add(CHANGE_FEED, [make_change(3, None, "INSERT")])
    assert get_reconciliation_rows() == [
        ("demographics", 2, 1, "undecided"),
        (CHANGE_FEED, None, 1, "undecided"),
        (CHANGE_FEED, 3, 2, "absent"),
    ]
    assert get_ids_absent_from_feed() == []


def test_ogtt_mean_equal_to_threshold_screens_negative(spark, study):
    readings = [(0, 5.005), (1, 5.01), (0, 6.0), (1, 7.0)]
    readings += [(9, 8.0), (1, math.nan), (1, 1e9), (0, None)]
    columns = "diagnosed_gdm ogtt_0h ogtt_1h ogtt_2h"
    study.add_rows(
        "glucose_tests",
        columns,
        *[(n, d, x, x, x) for n, (d, x) in enumerate(readings)],
    )
    assert rows(screen_accuracy.ogtt_threshold_accuracy(spark, study.path)) == [
        (Decimal("5.01"), 1, 1, 1, 1, 0.5, 0.5),
        (Decimal("6.00"), 1, 0, 1, 2, 0.5, 1.0),
        (Decimal("7.00"), 0, 0, 2, 2, 0.0, 1.0),
    ]
    assert rows(
        screen_accuracy.ogtt_best_thresholds(spark, study.path), "rule threshold"
    ) == [
        ("rule_in", Decimal("6.00")),
        ("youden", Decimal("6.00")),
    ]


def test_direct_change_conflicts_with_latest_view_edit_in_preceding_24_hours(
    spark, study
):
    def make_update(change_id, hour, **fields):
        changed_at = (
            None if hour is None else datetime(2025, 3, 1) + timedelta(hours=hour)
        )
        return make_change(change_id, 7, "UPDATE", changed_at=changed_at, **fields)

    view_edits = [
        make_update(10, 0, via_view=True),
        make_update(20, 5, via_view=True),
        make_update(21, 5, via_view=True),
    ]
    direct_changes = [
        make_update(1, -1),
        make_update(15, 5),
        make_update(15, 5),
        make_update(30, 29),
        make_update(31, 30),
        make_update(32, None),
    ]
    study.add(CHANGE_FEED, view_edits + direct_changes)
    conflicts_df = recorded_changes.view_edit_conflicts(spark, study.path)
    assert rows(conflicts_df, "change_id view_change_id overrides_view_edit") == [
        (15, 21, False),
        (30, 21, True),
    ]
