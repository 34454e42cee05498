import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gravida.operators import joins
from gravida.operators.lateral import asof_join
from tests.support import normalize_rows, largest_task_share, rows

LEFT_SCHEMA = pa.schema({"id": pa.int32(), "time": pa.int32(), "key": pa.string()})
HISTORY_SCHEMA = pa.schema({"id": pa.int64(), "time": pa.int64(), "weight": pa.int64()})


def make_dataframe(spark, schema, records):
    row_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(pa.Table.from_pylist(row_dicts, schema)).repartition(2)


def naive_lateral_join(
    left_rows, history_rows, count, inclusive=False, within=None, keep_all=False
):
    history_by_key = defaultdict(list)
    for key, time, weight in set(history_rows):
        if None not in (key, time):
            history_by_key[key].append(
                (time, weight is None, weight or 0, (key, time, weight))
            )
    for key, time, label in left_rows:
        candidates = [
            entry
            for entry_time, *_, entry in sorted(history_by_key[key], reverse=True)
            if time is not None
            and (entry_time <= time if inclusive else entry_time < time)
            and (within is None or time - entry_time <= within)
        ]
        matches = list(enumerate(candidates[:count], 1)) or [(None, None)] * keep_all
        yield from ((key, time, label, recency, entry) for recency, entry in matches)


@pytest.mark.parametrize(
    "options",
    [{"count": 3, "keep_all": True}, {"count": 2, "inclusive": True, "within": 4}],
)
def test_asof_join_matches_naive_join_with_ties_nulls_duplicates_and_hot_key(
    spark, options
):
    rng = random.Random(0)

    def generate_records(values):
        keys = [*[7] * 20, None, *range(40)]
        times = [None, *range(-5, 150)]
        return [tuple(map(rng.choice, (keys, times, values))) for _ in range(1500)]

    left_rows = generate_records(["a", None])
    history_rows = generate_records([None, 1, 2])
    input_dfs = make_dataframe(spark, LEFT_SCHEMA, left_rows), make_dataframe(
        spark, HISTORY_SCHEMA, history_rows
    )
    joined_df = asof_join(*input_dfs, "id", "time", then_by=["weight"], **options)
    assert joined_df.columns == [*LEFT_SCHEMA.names, "recency", "found"]
    assert rows(joined_df) == normalize_rows(
        naive_lateral_join(left_rows, history_rows, **options)
    )


def test_asof_join_keeps_rows_differing_only_in_null_position(spark):
    history_df = spark.sql(
        "VALUES (1, 1, 5, NULL), (1, 1, NULL, 5) AS t(id, time, a, b)"
    )
    joined_df = asof_join(
        make_dataframe(spark, LEFT_SCHEMA, [(1, 2, "x")]),
        history_df,
        "id",
        "time",
        count=9,
    )
    assert rows(joined_df, "found.a found.b") == [(None, 5), (5, None)]


@pytest.mark.parametrize(
    ("asking", "history"), [([(1, 2, "x")], []), ([], [(1, 1, 1)])]
)
def test_asof_join_handles_empty_input(spark, asking, history):
    input_dfs = make_dataframe(spark, LEFT_SCHEMA, asking), make_dataframe(
        spark, HISTORY_SCHEMA, history
    )
    joined_df = asof_join(*input_dfs, "id", "time", keep_all=True)
    assert rows(joined_df) == [(*row, None, None) for row in asking]


def test_asof_join_avoids_task_skew_with_hot_key_and_hot_timestamp(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 0.1)
    base_df = spark.range(1, 90_001).select(F.lit(7).alias("who"), "id")
    left_df = base_df.withColumn("time", F.expr("if(id % 2 = 0, 500, id)"))
    history_df = base_df.select("who", (F.col("id") - 1).alias("time"))
    joined_df = asof_join(left_df, history_df, "who", "time")
    assert joined_df.agg(F.count("*"), F.max(F.expr("time - found.time"))).first() == (
        90_000,
        1,
    )
    assert largest_task_share(joined_df) < 0.25


def test_asof_join_rejects_non_positive_count(spark):
    with pytest.raises(ValueError, match="positive count"):
        asof_join(spark.range(1), spark.range(1), "id", "id", count=0)
