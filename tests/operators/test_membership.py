import random
import re
from itertools import product

import pyarrow as pa
import pytest

from gravida.operators import joins, membership
from gravida.operators.membership import (
    filter_not_in,
    find_unmatched_rows,
    with_in_subquery_flag,
    with_exists_flag,
)
from tests.support import normalize_rows, largest_task_share, get_physical_plan, rows


def ids(spark, values):
    return spark.createDataFrame(pa.table({"id": pa.array(values, pa.int64())}))


@pytest.mark.parametrize(
    ("others", "certain", "undecided"),
    [
        ([], [None, 1, 2, 2], []),
        ([1, 1, 9], [2, 2], [None]),
        ([1, None], [], [None, 2, 2]),
        ([None], [], [None, 1, 2, 2]),
    ],
)
def test_not_in_follows_sql_null_semantics(spark, others, certain, undecided):
    left_df = ids(spark, [1, 2, 2, None])
    right_df = ids(spark, others)
    sql_df = spark.sql(
        "SELECT id FROM {a} WHERE id NOT IN (SELECT id FROM {b})", a=left_df, b=right_df
    )
    assert (
        rows(filter_not_in(left_df, right_df, "id")) == rows(sql_df) == [*zip(certain)]
    )
    assert rows(find_unmatched_rows(left_df, right_df, "id", "sure"), "sure id") == [
        *[(False, key) for key in undecided],
        *[(True, key) for key in certain],
    ]


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("hot", ["NULL", "-1"])
def test_not_in_avoids_broadcast_and_distributes_hot_key(spark, monkeypatch, hot):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    left_df = spark.range(60_000).selectExpr(
        f"if(id % 2 = 0, {hot}, id) AS id", "id AS value"
    )
    right_df = spark.range(1000).selectExpr("nullif(id, 5) AS id")
    unmatched_df = find_unmatched_rows(left_df, right_df, "id", "sure")
    for df in (unmatched_df, filter_not_in(left_df, right_df, "id")):
        assert not re.search("Broadcast|NestedLoop", get_physical_plan(df))
    assert largest_task_share(unmatched_df) < 0.25


@pytest.mark.parametrize("broadcast_ids", [0, 10])
@pytest.mark.parametrize(
    "others", [[], [2, 2, 9, None], [1, 2, 2, 3, None], [1, 2, 3, 4]]
)
def test_exists_flag_is_correct_for_any_match_rate_and_broadcast_limit(
    spark, monkeypatch, others, broadcast_ids
):
    monkeypatch.setattr(membership, "MAX_BROADCAST_IDS", broadcast_ids)
    keys = [None, 1, 2, 2, 3, 4, 4]
    flagged_df = with_exists_flag(ids(spark, keys), ids(spark, others), "id", "found")
    assert rows(flagged_df) == [
        (key, key is not None and key in others) for key in keys
    ]


@pytest.mark.parametrize("keys", [[], [None], [None, 1, 1]])
def test_exists_flag_when_all_non_null_ids_match(spark, keys):
    flagged_df = with_exists_flag(
        ids(spark, keys), ids(spark, [1, None]), "id", "found"
    )
    assert rows(flagged_df) == [(key, key == 1) for key in keys]


def is_in(key, right_keys):
    """Evaluate SQL's three-valued ``IN`` by comparing ``key`` with each of ``right_keys``."""
    if None not in key and key in right_keys:
        return True
    could_match = (
        all(None in pair or pair[0] == pair[1] for pair in zip(key, other))
        for other in right_keys
    )
    return None if any(could_match) else False


KEYS = list(product([None, 1, 2, 3], [None, "", "a", "b"], [None, 0.5, 1.5]))


@pytest.mark.parametrize(
    "others",
    [
        [],
        [(None, None, None)],
        [(1, "a", 0.5), (1, "a", 0.5), (2, None, 1.5), (None, "b", 0.5)],
        *[random.Random(seed).sample(KEYS[1:], 6) for seed in range(2)],
    ],
)
def test_composite_key_follows_sql_null_semantics(spark, others):
    left_df = spark.createDataFrame(
        [*KEYS, *KEYS[::5]], "side int, known string, theirs double"
    )
    right_df = spark.createDataFrame(others, "side long, known string, theirs double")
    flagged_rows = rows(
        with_in_subquery_flag(left_df, right_df, left_df.columns, "found")
    )
    assert flagged_rows == normalize_rows(
        (*key, is_in(key, others)) for key in [*KEYS, *KEYS[::5]]
    )
    query = "SELECT * FROM {a} WHERE (side, known, theirs) NOT IN (SELECT * FROM {b})"
    unmatched_rows = [row[:-1] for row in flagged_rows if row[-1] is False]
    assert unmatched_rows == rows(spark.sql(query, a=left_df, b=right_df))


def test_blocking_key_gives_same_result_as_pairwise_comparison(spark):
    rng = random.Random(0)
    left_keys = [(block, *key) for block in range(12) for key in KEYS]
    right_keys = [
        (block, *key) for block in range(1, 14) for key in rng.choices(KEYS, k=block)
    ]
    schema = "block long, side int, known string, theirs double"
    left_df, right_df = (
        spark.createDataFrame(keys, schema) for keys in (left_keys, right_keys)
    )
    flagged_rows = rows(
        with_in_subquery_flag(left_df, right_df, left_df.columns, "found")
    )
    assert flagged_rows == normalize_rows(
        (*key, is_in(key, right_keys)) for key in left_keys
    )
    assert {row[-1] for row in flagged_rows} == {None, False, True}


def test_rare_null_patterns_do_not_inflate_join_inputs(spark, monkeypatch):
    join_input_counts = []

    def counting_lookup(left, right, *args):
        join_input_counts.extend([left.count(), right.count()])
        return joins.lookup(left, right, *args)

    monkeypatch.setattr(membership, "lookup", counting_lookup)
    null_pattern_keys = [(-1, *values) for values in product([None, 1], repeat=4)]
    left_keys = [*null_pattern_keys, *[(i, 1, 1, 1, i % 2) for i in range(500)]]
    right_keys = [*null_pattern_keys, *[(i, 1, 1, 1, 1) for i in range(500)]]
    schema = "id long, a int, b int, c int, d int"
    left_df, right_df = (
        spark.createDataFrame(keys, schema) for keys in (left_keys, right_keys)
    )
    flagged_df = with_in_subquery_flag(left_df, right_df, left_df.columns, "found")
    assert rows(flagged_df.groupBy("found").count()) == [
        (None, 15),
        (False, 250),
        (True, 251),
    ]
    assert max(join_input_counts) < 2 * len(left_keys)


@pytest.mark.usefixtures("without_broadcasts")
def test_composite_key_avoids_nested_loop_join_and_distributes_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    # The hot-key rows are exact duplicates, so they can only be split by input partition.
    base_df = spark.range(0, 60_000, numPartitions=64)
    left_df = base_df.selectExpr(
        "if(id % 2 = 0, -1, id) AS a", "nullif(id % 2, 0) AS b"
    )
    right_df = spark.range(1000).selectExpr("nullif(id, 4) AS a", "id % 2 AS b")
    flagged_df = with_in_subquery_flag(left_df, right_df, ["a", "b"], "found")
    assert not re.search(
        "Broadcast|NestedLoop|Cartesian", get_physical_plan(flagged_df)
    )
    assert rows(flagged_df.groupBy("found").count()) == [
        (None, 30_000),
        (False, 29_500),
        (True, 500),
    ]
    assert largest_task_share(flagged_df) < 0.25


@pytest.mark.parametrize("types", [("int", "long"), ("long", "int"), ("int", "double")])
def test_hot_key_matches_across_numeric_types(spark, monkeypatch, types):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    left_df = spark.range(20_000).selectExpr(
        f"cast(if(id < 3, id, 7) AS {types[0]}) AS id", "id AS n"
    )
    right_df = spark.range(1, 8).selectExpr(f"cast(id AS {types[1]}) AS id")
    assert rows(filter_not_in(left_df, right_df, "id")) == [(0, 0)]
