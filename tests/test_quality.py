from datetime import UTC, datetime

import pyarrow as pa
import pytest

from gravida.quality import constraints, keys, statistics
from gravida.sources.schemas import SchemaMismatchError
from gravida.sources.store import get_output_table
from tests.support import assert_matches_sql, rows, sql_rows


def test_invalid_rows_are_quarantined_once_per_violated_rule(spark, study, output_dir):
    study.add_rows("demographics", "highrisk", (1, 9), (2, None))
    study.add_rows(
        "infant_outcomes", "birth_weight", (1, 3.0), (1, 3.1), (2, None), (5, 6.0)
    )
    violation_counts_df = constraints.cohort_constraint_check(
        spark, study.path, output_dir=output_dir
    )

    quarantine = get_output_table(spark, output_dir, "constraint_quarantine")
    assert rows(
        quarantine.read("infant_outcomes"), "participant_id birth_weight rule_name"
    ) == [
        (1, 3.1, "unique_key"),
        (5, 6.0, "foreign_key"),
        (5, 6.0, "range"),
    ]
    assert rows(quarantine.read("demographics"), "participant_id column_name") == [
        (1, "highrisk")
    ]
    assert rows(violation_counts_df, "violation_count") == [(0,)] * 28 + [(1,)] * 4


def test_schema_drift_fails_constraint_check_but_allows_profiling(
    spark, study, output_dir
):
    study.replace(
        "screening", pa.table({"odd name": ["a", None], "participant_id": [1.0, 1.0]})
    )
    with pytest.raises(SchemaMismatchError, match="screening"):
        constraints.cohort_constraint_check(spark, study.path, output_dir=output_dir)
    assert not get_output_table(spark, output_dir, "constraint_quarantine").exists()

    expected_row = ("screening", 2, "{odd name: string, participant_id: double}", 2, 1)
    assert expected_row in rows(statistics.data_dictionary(spark, study.path))
    assert ("screening", 2, 2, 1, 0) in rows(
        keys.participant_key_coverage(spark, study.path)
    )


@pytest.mark.parametrize(("repeated", "copies"), [(7, 2), (7, 5_000), (None, 5_000)])
def test_duplicates_are_counted_per_table_including_null_ids(
    spark, study, repeated, copies
):
    assert rows(keys.duplicate_participant_report(spark, study.path)) == []

    study.add_rows("demographics", "", (None,), (None,), (1,), (7,))
    study.add_rows("screening", "", (1,), (-2,), (-2,), *[(repeated,)] * copies)
    report_df = keys.duplicate_participant_report(spark, study.path)
    expected = {
        ("demographics", None, 2),
        ("screening", -2, 2),
        ("screening", repeated, copies),
    }
    assert set(rows(report_df)) == expected
    assert_matches_sql(report_df, keys.duplicate_participant_report, study.path)


def test_coverage_lists_only_tables_with_the_column(spark, study):
    study.add_rows("screening", "previous_gdm", (1, 0), (2, 0), (3, None))
    coverage_df = keys.participant_key_coverage(
        spark, study.path, column="previous_gdm"
    )
    assert rows(coverage_df) == [("screening", 2, 3, 1, 1)]


def test_table_statistics_keep_timestamped_history(spark, study, output_dir):
    def compute_statistics(table_name):
        return statistics.table_statistics(
            spark, study.path, output_dir=output_dir, tables=[table_name]
        )

    def get_timestamps():
        return statistics.get_statistics_timestamps(spark, output_dir)

    assert set(get_timestamps().values()) == {None}
    start_time = datetime.now(UTC)
    compute_statistics("kidney_function")
    compute_statistics("biomarkers")
    assert compute_statistics("kidney_function").count() == 5

    timestamps = get_timestamps()
    assert start_time < timestamps["biomarkers"] < timestamps["kidney_function"]
    assert timestamps["demographics"] is None
    timestamps_df = get_output_table(spark, output_dir, "table_statistics").read(
        statistics.LAST_GATHERED
    )
    assert rows(timestamps_df.dropna(), "table_name") == [
        ("biomarkers",),
        ("kidney_function",),
    ]
    history_df = get_output_table(spark, output_dir, "table_statistics").read()
    assert rows(history_df.groupBy("gathered_at").count(), "count") == [
        (5,),
        (5,),
        (10,),
    ]


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
class TestEstimatesAgainstExactCounts:
    @pytest.fixture
    def data_dir(self, request, data):
        return request.getfixturevalue(data)

    def test_distinct_counts(self, spark, data_dir):
        estimates = rows(statistics.distinct_count_estimates(spark, data_dir))
        assert len(estimates) == 44
        for table, column, count, estimate in estimates:
            exact_counts = value_counts(data_dir, table, column)
            assert count == sum(exact_counts.values())
            assert estimate == pytest.approx(len(exact_counts), rel=0.05)

    def test_histogram_bounds(self, spark, data, data_dir):
        estimates = rows(statistics.histogram_bound_estimates(spark, data_dir))
        assert len(estimates) == (0 if data == "empty" else 14 * 101)
        exact_counts = {
            column: value_counts(data_dir, *column)
            for column in {row[:2] for row in estimates}
        }
        for table, column, percentile, total, bound in estimates:
            counts = exact_counts[table, column]
            count_below = sum(count for value, count in counts.items() if value < bound)
            assert total == sum(counts.values())
            assert count_below <= (percentile / 100 + 0.002) * total + 1
            assert count_below + counts[bound] >= (percentile / 100 - 0.002) * total - 1

    def test_common_values(self, spark, data_dir):
        estimates = rows(statistics.common_value_estimates(spark, data_dir))
        for table, columns in statistics.WATCHED_COLUMNS.items():
            for column in columns:
                exact_counts = value_counts(data_dir, table, f"{column}::VARCHAR")
                total = sum(exact_counts.values())
                reported = {
                    row[2]: row[3:] for row in estimates if row[:2] == (table, column)
                }
                assert {
                    value
                    for value in exact_counts
                    if exact_counts[value] >= 0.01 * total
                } <= set(reported)
                for value, reported_counts in reported.items():
                    assert exact_counts[value] >= 0.005 * total
                    assert reported_counts == (
                        pytest.approx(exact_counts[value], abs=0.005 * total),
                        total,
                    )


def value_counts(data_dir, table, column):
    sql = f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY ALL"
    return dict(sql_rows(sql, data_dir))
