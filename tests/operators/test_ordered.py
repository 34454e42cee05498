import random
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gravida.operators import ordered
from tests.support import normalize_rows, largest_task_share, get_physical_plan, rows

SCAN_OPTIONS = {
    "number": "n",
    "totals": {"total": "amount"},
    "previous": {"before": "amount"},
}


def naive_scan(records, grouped):
    """Yield each (group, time, id, amount) record with its row number, running total and lag."""
    amounts_by_group = defaultdict(list)
    for record in sorted(
        records, key=lambda r: (r[1] is None, r[1] or datetime.min, r[2])
    ):
        amounts = amounts_by_group[record[0] if grouped else None]
        previous_amount = amounts[-1] if amounts else None
        amounts.append(record[3])
        yield (*record, len(amounts), sum(filter(None, amounts)), previous_amount)


@pytest.fixture(scope="module")
def records():
    rng = random.Random(0)
    times = [
        None,
        *[datetime(2025, 1, 1) + timedelta(microseconds=n) for n in range(300)],
    ]
    groups = [*["hot", None] * 100, *map(str, range(100))]
    amounts = [None, -3, 0, 5]
    return [
        (rng.choice(groups), rng.choice(times), n, rng.choice(amounts))
        for n in range(3000)
    ]


@pytest.fixture(scope="module")
def table(spark, records):
    return spark.createDataFrame(
        records, "owner string, at timestamp_ntz, id long, amount long"
    )


@pytest.mark.parametrize("group_by", [[], ["owner"]])
def test_running_columns_match_naive_scan(table, records, group_by):
    result_df = ordered.with_running_columns(
        table, ["at", "id"], group_by=group_by, **SCAN_OPTIONS
    )
    expected = normalize_rows(naive_scan(records, grouped=bool(group_by)))
    assert rows(result_df, "owner at id amount n total before") == expected
    assert sorted(result_df.columns) == sorted([*table.columns, "n", "total", "before"])


@pytest.mark.parametrize(
    "sampled", ["false", "id < 40", "owner = 'hot' AND at IS NULL"]
)
def test_biased_sample_does_not_change_result(table, records, monkeypatch, sampled):
    biased_df = table.filter(sampled).withColumn("id", F.col("id") * 3)
    sample_keys = ordered._sample_keys
    monkeypatch.setattr(
        ordered, "_sample_keys", lambda _, key: sample_keys(biased_df, key)
    )
    result_df = ordered.with_running_columns(
        table, ["at", "id"], group_by=["owner"], **SCAN_OPTIONS
    )
    expected = normalize_rows(naive_scan(records, grouped=True))
    assert rows(result_df, "owner at id amount n total before") == expected


@pytest.mark.parametrize("group_by", [[], ["owner"]])
@pytest.mark.parametrize("copies", ["1 + id % 3", "if(id = 7, 1500, 1)"])
def test_drop_copies_counts_duplicate_rows_once(table, records, group_by, copies):
    duplicated_df = table.selectExpr(
        "*", f"explode(sequence(1, {copies})) AS copy"
    ).drop("copy")
    result_df = ordered.with_running_columns(
        duplicated_df, ["at", "id"], group_by=group_by, drop_copies=True, **SCAN_OPTIONS
    )
    expected = normalize_rows(naive_scan(records, grouped=bool(group_by)))
    assert rows(result_df, "owner at id amount n total before") == expected


@pytest.mark.parametrize(
    ("key", "combined_first"),
    [("id div 2", False), ("if(id % 3 = 0, 0, id)", True), ("id % 2", True)],
)
def test_deduplicates_before_shuffle_only_when_keys_are_hot(spark, key, combined_first):
    df = spark.range(30_000).selectExpr(f"{key} AS key", f"string({key}) AS payload")
    plan = get_physical_plan(
        ordered.with_row_number(df, ["key"], "n", drop_copies=True)
    )
    assert bool(re.search(r"Keys .*payload", plan)) == combined_first


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("group_by", [[], ["owner"]])
def test_hot_group_is_distributed_across_tasks(spark, group_by):
    skewed_df = spark.range(120_000).withColumn(
        "owner", F.expr("if(id % 2 = 0, 0, id)")
    )
    result_df = ordered.with_running_columns(
        skewed_df, ["id"], group_by=group_by, number="n"
    )
    assert largest_task_share(result_df) < 0.25


def test_row_numbers_are_consecutive_across_ties(spark):
    tied_df = spark.range(1000).select((F.col("id") % 3).alias("x"))
    numbered_df = ordered.with_row_number(tied_df, [-F.col("x")], "n")
    assert rows(numbered_df, "n x") == list(
        enumerate([2] * 333 + [1] * 333 + [0] * 334, start=1)
    )


@pytest.mark.parametrize("broadcast_limit", [2, 100])
@pytest.mark.parametrize(
    ("kind", "ascending"),
    [
        (
            "double",
            [
                float("-inf"),
                -1.5,
                0.0,
                5e-324,
                0.1 + 0.2,
                float("inf"),
                float("nan"),
                None,
            ],
        ),
        ("string", ["", " ", '"', "Z", "a\\", "é", "ｚ", "\U0001f48a", None]),
        ("decimal(38,2)", [Decimal(10**25), Decimal(10**25) + Decimal("0.01"), None]),
        ("long", [-(2**63), 2**53, 2**53 + 1, 2**63 - 1]),
    ],
)
def test_dense_rank_across_data_types(
    spark, monkeypatch, broadcast_limit, kind, ascending
):
    monkeypatch.setattr(ordered, "MAX_BROADCAST_RANKS", broadcast_limit)
    df = spark.createDataFrame(
        list(enumerate(ascending, start=1)) * 2, f"place long, x {kind}"
    )
    ranked_df = ordered.with_dense_rank(df, ["x"], "rank")
    assert ranked_df.columns == ["place", "x", "rank"]
    assert rows(ranked_df, "place rank") == rows(df, "place place")


@pytest.mark.usefixtures("without_broadcasts")
def test_dense_rank_uses_sort_merge_join_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_BROADCAST_RANKS", 50)
    assert "SortMergeJoin" not in get_physical_plan(
        ordered.with_dense_rank(spark.range(50), ["id"], "rank")
    )
    assert "SortMergeJoin" in get_physical_plan(
        ordered.with_dense_rank(spark.range(51), ["id"], "rank")
    )


def test_pagination_returns_each_row_once_across_top_k_limit(spark, monkeypatch):
    monkeypatch.setattr(ordered, "MAX_TOP_K", 60)
    df = spark.range(100).select(F.nullif("id", F.lit(0)).alias("x"))
    pages = [
        ordered.page(df, ["x"], "n", size=30, offset=start)
        for start in range(0, 150, 30)
    ]
    assert [row for page in pages for row in rows(page, "n x")] == [
        *[(n, n) for n in range(1, 100)],
        (100, None),
    ]


@pytest.mark.parametrize(("size", "offset"), [(0, 0), (1, -1)])
def test_page_rejects_invalid_size_or_offset(spark, size, offset):
    with pytest.raises(ValueError):
        ordered.page(spark.range(1), ["id"], "n", size=size, offset=offset)
