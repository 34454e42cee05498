"""Test that sketches stay within their error bounds on multi-partition data beyond their capacity."""

import numpy as np
import pytest

from gravida.operators import profile
from tests.support import rows


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(400_000, numPartitions=20).selectExpr(
        "id",
        "if(id % 3 = 0, 0, pow(id % 99991, 2)) AS lopsided",
        """CASE WHEN id % 2 = 0 THEN NULL
                WHEN id < 4000 THEN 'just one percent'
                WHEN id < 5998 THEN 'under half a percent'
                WHEN id % 10 = 1 THEN ''
                ELSE string(id) END AS text""",
        "double(NULL) AS nothing",
    )


def test_distinct_counts_are_within_five_percent(table):
    exact_stats = profile.exact_statistics(table).collect()
    assert rows(profile.estimate_distinct_counts(table)) == sorted(
        (
            c.column_name,
            c.row_count - c.null_count,
            pytest.approx(c.distinct_count, rel=0.05),
        )
        for c in exact_stats
    )


def test_percentiles_are_column_values_within_rank_error(table):
    values = np.sort(table.toArrow()["lopsided"])
    percentile_rows = rows(profile.estimate_percentiles(table, ["lopsided", "nothing"]))
    assert [row[:3] for row in percentile_rows] == [
        ("lopsided", p, len(values)) for p in range(101)
    ]

    estimates = np.array([row[3] for row in percentile_rows])
    probabilities = np.linspace(0, 1, 101)
    assert (estimates[0], estimates[-1]) == (values[0], values[-1])
    assert np.isin(estimates, values).all() and (np.diff(estimates) >= 0).all()
    assert (
        np.searchsorted(values, estimates, "left")
        <= (probabilities + 0.002) * len(values)
    ).all()
    assert (
        np.searchsorted(values, estimates, "right")
        >= (probabilities - 0.002) * len(values)
    ).all()


def test_finds_frequent_values_in_high_cardinality_column(table):
    assert rows(
        profile.estimate_frequent_values(table, ["id", "text", "nothing"], 0.01)
    ) == [
        ("text", "", pytest.approx(39_400, abs=200), 200_000),
        ("text", "just one percent", pytest.approx(2000, abs=200), 200_000),
    ]
