"""Check pushdown, pruning, scans and shuffles in physical plans so jobs scale to large tables."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from gravida.analyses import enrolment, extracts, follow_up, infants, labs, pregnancy
from gravida.maintenance import audited, changes, guards, incremental
from gravida.maintenance.statements import Enrol, Merge, run_script
from gravida.quality import keys
from gravida.sources.schemas import CHANGE_FEED
from gravida.sources.tables import read_table
from tests.support import make_change, configured, get_physical_plan, rows


@pytest.fixture
def plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame subsequently written or collected."""
    captured_plans = []

    def patch_action(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            captured_plans.append(get_physical_plan(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    patch_action(type(spark.range(0)), "collect", lambda df: df)
    return captured_plans


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (
            enrolment.admissions_by_month,
            "GreaterThanOrEqual(date_form_signed,2015-01-01)",
        ),
        (pregnancy.year_ethnicity_cohort, "LessThanOrEqual(edd_v1,2015-12-31)"),
        (pregnancy.year_ethnicity_cohort, "EqualTo(ethnicity,White)"),
        (labs.calcium_trend, "EqualTo(diagnosed_gdm,1)"),
        (extracts.participant_id_range, "LessThanOrEqual(participant_id,200)"),
    ],
)
def test_filters_are_pushed_down(spark, small_sample, query, pushed):
    assert pushed in get_physical_plan(query(spark, small_sample))


def test_point_lookup_filter_is_pushed_to_all_four_scans(spark, small_sample):
    plan = get_physical_plan(
        infants.birth_outcomes_of(spark, small_sample, participant_id=7)
    )
    assert plan.count("EqualTo(participant_id,7)") == 4


@pytest.mark.parametrize(
    "query", [changes.bmi_change_history, guards.duplicate_insert_check]
)
def test_row_structs_are_pruned_to_one_field(spark, small_sample, plans, query):
    query(spark, small_sample).collect()
    scanned_structs = re.findall(r"(\w+_row):struct<(.*?)>", "".join(plans))
    assert set(scanned_structs) == {("new_row", "bmi_kgm2_v1:double")}


@pytest.mark.parametrize(
    ("job", "wide", "narrow"),
    [
        (changes.bmi_change_history, 0, 1),
        (guards.duplicate_insert_check, 0, 1),
        (changes.demographics_audit_log, 2, 2),
        (changes.demographics_merge_changes, 3, 2),
    ],
)
def test_change_feed_scan_count(spark, small_sample, plans, job, wide, narrow):
    job(spark, small_sample).collect()
    read_schemas = re.findall(
        rf"Location: .*{CHANGE_FEED}(?s:.*?)ReadSchema: (.*)", "".join(plans)
    )
    assert (
        sorted("ethnicity" in schema for schema in read_schemas)
        == [False] * narrow + [True] * wide
    )


def test_each_incremental_load_scans_change_feed_once(spark, study, plans):
    change_records = [
        make_change(1, 1, "INSERT", received_at=datetime(2025, 2, 1)),
        make_change(2, 1, "UPDATE"),
    ]
    study.add(CHANGE_FEED, change_records)
    incremental.demographics_incremental_load(spark, study.path, cuts=["2025-03-01"])
    assert len(re.findall(rf"Location: .*{CHANGE_FEED}", "".join(plans))) == 2


def test_incremental_load_reads_target_only_to_rewrite_it(
    spark, study, plans, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda _: pytest.fail("Rows were recounted")
    )
    change_records = [
        make_change(2, 1, "INSERT", received_at=datetime(2025, 2, 1)),
        make_change(1, 1, "UPDATE"),
    ]
    study.add(CHANGE_FEED, [*change_records, make_change(3, 1, "?")])
    runs_df = incremental.demographics_incremental_load(
        spark, study.path, cuts=["2025-03-01"]
    )
    assert rows(runs_df) == [(1, 1, 0, 0, 1, 1), (2, 1, 1, 1, 2, 1)]
    assert "struct<participant_id:bigint,last_change_id:bigint>" not in "".join(plans)


@pytest.mark.parametrize(("writer", "feed_scans"), [(Merge, 2), (Enrol, 1)])
def test_writer_scan_count_with_no_new_changes(spark, study, plans, writer, feed_scans):
    study.add(
        CHANGE_FEED,
        [
            make_change(1, 1, "UPDATE"),
            make_change(2, None, "INSERT"),
            make_change(3, 1, "?"),
        ],
    )
    feed_df = read_table(spark, study.path, CHANGE_FEED)
    table = run_script(spark, study.path, [Merge(feed_df), Enrol(feed_df)])[0].table
    plans.clear()
    # Disable AQE because an adaptive plan only shows reused exchanges after execution.
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}), table.step(
        "again"
    ):
        assert writer(feed_df).run(table) == 0
    assert len(re.findall(rf"Location: .*{CHANGE_FEED}", "".join(plans))) == feed_scans


def test_enrolment_scans_audit_log_once(spark, study, output_dir, plans):
    def enrol_and_get_audit_plans(change_id):
        study.add(CHANGE_FEED, [make_change(change_id, None, "INSERT")])
        plans.clear()
        changes.enrol_with_serial_ids(spark, study.path, output_dir=output_dir)
        return [
            plan
            for plan in plans
            if re.search(rf"Location: .*{audited.AUDIT_LOG}-", plan)
        ]

    assert not enrol_and_get_audit_plans(1)
    (audit_plan,) = enrol_and_get_audit_plans(2)
    assert "struct<source_change_id:bigint>" in audit_plan


def test_row_counts_do_not_rescan_written_output(spark, study, plans):
    study.add(CHANGE_FEED, [make_change(1, 1, "UPDATE"), make_change(2, 2, "DELETE")])
    statements = [Merge(read_table(spark, study.path, CHANGE_FEED))] * 2
    assert [
        result.matched_rows for result in run_script(spark, study.path, statements)
    ] == [2, 0]
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", "".join(plans))
    assert not {"is_stale:boolean,feed_position:bigint", "_is_known:boolean"} & set(
        read_schemas
    )


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (extracts.last_participant, 0),
        (extracts.participant_page, 0),
        (extracts.random_high_risk_sample, 0),
        (extracts.participant_codes, 1),
        (follow_up.participant_alert_list, 1),
        (keys.duplicate_participant_report, 1),
        (keys.missing_and_orphan_records, 1),
    ],
)
def test_shuffle_count(spark, small_sample, query, expected):
    assert count_shuffles(get_physical_plan(query(spark, small_sample))) == expected


def test_duplicate_report_groups_by_id_and_scales_partitions_with_row_count(
    spark, study, monkeypatch
):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 1_000)
    study.add_rows("screening", "", *[(i,) for i in range(40_000)])
    report_df = keys.duplicate_participant_report(spark, study.path)
    assert set(re.findall(r"Keys \[(\d+)\]", get_physical_plan(report_df))) == {"1"}
    assert 30 <= report_df.rdd.getNumPartitions() <= 50


def test_hot_key_is_pre_aggregated_before_shuffle(spark, study):
    study.add_rows("screening", "", *[(i if i % 5 else 0,) for i in range(40_000)])
    plan = get_physical_plan(keys.duplicate_participant_report(spark, study.path))
    assert len(re.findall(r"Exchange \(\d+\)\n.*HashAggregate", plan)) == 1


@pytest.mark.usefixtures("without_broadcasts")
def test_audit_log_payload_columns_are_not_reshuffled(spark, study, output_dir, plans):
    def pop_shuffled_payload_columns():
        exchange_inputs = re.findall(
            r"^\(\d+\) Exchange\nInput (.*)", "".join(plans), re.MULTILINE
        )
        plans.clear()
        return set(
            re.findall(
                r"\b(old_row|new_row|row|medications)#", "".join(exchange_inputs)
            )
        )

    study.add_rows("demographics", "", (1,), (2,), (3,))
    study.add(CHANGE_FEED, [make_change(1, 1, "UPDATE"), make_change(2, 2, "DELETE")])
    statements = [Merge(read_table(spark, study.path, CHANGE_FEED))]
    table = run_script(spark, study.path, statements, output_dir=output_dir)[0].table
    assert pop_shuffled_payload_columns()

    feed_df = read_table(
        spark, study.add(CHANGE_FEED, [make_change(3, 1, "UPDATE")]).path, CHANGE_FEED
    )
    assert [
        row.change_id for row in table.unseen(feed_df, audited.AUDIT_LOG).collect()
    ] == [3]
    assert not pop_shuffled_payload_columns()

    audited.verify_audit_log(
        read_table(spark, study.path, "demographics"), table.version
    )
    assert not pop_shuffled_payload_columns()

    assert [row[-1] for row in rows(audited.get_audit_history(table.version))] == [
        True,
        False,
    ]
    assert not pop_shuffled_payload_columns()
