import pytest
from pyspark.sql import functions as F

from gravida.operators import joins
from tests.support import normalize_rows, largest_task_share, get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where duplicates of keys 0, null and -1 are each a quarter of the rows."""
    key = F.expr("decode(id % 4, 0, 0, 1, NULL, 2, -1, id % 100)").alias("key")
    return spark.range(120_000, numPartitions=64).select(key)


@pytest.fixture
def names(spark):
    keys = [None, *range(50)]
    return spark.createDataFrame(
        [(key, f"name {key}") for key in keys], "key long, name string"
    )


def count_by_row(df):
    return rows(df.groupBy(*df.columns).count())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(skewed, names, how):
    assert count_by_row(joins.lookup(skewed, names, "key", how)) == count_by_row(
        skewed.join(names, "key", how)
    )


def test_lookup_distributes_duplicate_hot_key_rows_across_tasks(skewed, names):
    duplicates_df = skewed.filter("key = 0")
    assert largest_task_share(duplicates_df.join(names, "key")) == 1
    assert largest_task_share(joins.lookup(duplicates_df, names, "key")) < 0.25


def test_salt_count_depends_on_key_share_not_row_count(spark, skewed):
    def count_keys_by_salt_count(df):
        return {
            num_salts: len(keys)
            for num_salts, keys in joins.find_hot_keys(df, "key").items()
        }

    assert sum(count_keys_by_salt_count(skewed).values()) == 3
    assert count_keys_by_salt_count(spark.range(100_000).toDF("key")) == {}
    mixed_skew_df = spark.range(2_000_000).selectExpr(
        "if(id % 3 = 0, -1, id % 29) AS key"
    )
    assert count_keys_by_salt_count(mixed_skew_df) == {32: 1, 2: 7}


@pytest.mark.parametrize(
    "exceeded", [None, "MAX_BROADCAST_GROUPS", "MAX_BROADCAST_KEY_BYTES"]
)
def test_group_aggregates_match_window_and_broadcast_only_when_small(
    skewed, monkeypatch, exceeded
):
    if exceeded:
        monkeypatch.setattr(joins, exceeded, 0)
    aggregates = {"size": F.count("*")}
    result_df = joins.with_group_aggregates(skewed, "key", aggregates)

    assert ("Broadcast" in get_physical_plan(result_df)) == (exceeded is None)
    assert count_by_row(result_df) == count_by_row(
        skewed.selectExpr("key", "count(*) OVER (PARTITION BY key) n")
    )
    null_keys_df = skewed.filter("key IS NULL")
    assert (
        largest_task_share(joins.with_group_aggregates(null_keys_df, "key", aggregates))
        < 0.25
    )


def test_lookup_rejects_full_outer_join(skewed, names):
    with pytest.raises(ValueError):
        joins.lookup(skewed, names, "key", "full")


def test_tiled_join_emits_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 4)
    left = [(1, n) for n in range(30)] + [(1, 0), (2, 0), (3, 0), (None, 0)]
    right = [(1, n) for n in range(9)] + [(2, 7)] * 10 + [(4, 0), (None, 0)]
    joined_df = joins.tiled_join(
        spark.createDataFrame(left, "key int, a int"),
        spark.createDataFrame(right, "key int, b int"),
        "key",
    )
    assert joined_df.columns == ["key", "a", "b"]
    assert rows(joined_df) == normalize_rows(
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key == right_key and key is not None
    )


def test_tiled_join_distributes_hot_key_pairs_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    df = spark.range(300).withColumn("key", F.col("id") * 0)
    joined_df = joins.tiled_join(df.toDF("a", "key"), df.toDF("b", "key"), "key")
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("looked_up", [False, True])
def test_tiled_join_matches_plain_join_on_duplicates_nulls_and_schema(
    spark, monkeypatch, looked_up
):
    monkeypatch.setattr(joins, "TILE_ROWS", 10)
    monkeypatch.setattr(joins, "STRIP_ROWS", 3)
    if looked_up:
        monkeypatch.setattr(joins, "MAX_BROADCAST_GROUPS", 0)
    left_df = spark.range(50).selectExpr(
        "nullif(id % 7, 0) AS a", "int(nullif(id % 3, 0)) AS key"
    )
    right_df = spark.range(70).selectExpr(
        "nullif(id % 5, 0) AS b", "id % 4 AS key", "array(b) AS c"
    )
    for other_df in (right_df, right_df.select("key"), right_df.filter("key = 3")):
        joined_df = joins.tiled_join(left_df, other_df, "key")
        expected_df = left_df.join(other_df, "key")
        assert joined_df.dtypes == expected_df.dtypes
        assert (
            joined_df.exceptAll(expected_df).isEmpty()
            and joined_df.count() == expected_df.count()
        )


def test_tiled_join_scales_task_count_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 20)
    monkeypatch.setattr(joins, "PAIRS_PER_TASK", 2_000)
    df = spark.range(300, numPartitions=4).withColumn("key", F.col("id") * 0)
    joined_df = joins.tiled_join(df.toDF("a", "key"), df.toDF("b", "key"), "key")
    assert get_physical_plan(joined_df).count("hashpartitioning") == 2
    assert largest_task_share(joined_df) < 0.08


def test_tiled_join_hot_key_output_compresses_below_two_bits_per_pair(spark, tmp_path):
    df = spark.range(2_000).selectExpr(
        "pmod(xxhash64(id), 1000000000) AS id", "id * 0 AS key"
    )
    joined_df = joins.tiled_join(df.toDF("a", "key"), df.toDF("b", "key"), "key")
    output_path = tmp_path / "pairs"
    joined_df.write.parquet(str(output_path))

    pair_count = spark.read.parquet(str(output_path)).count()
    assert pair_count == 2_000**2
    assert (
        8
        * sum(file.stat().st_size for file in output_path.glob("*.parquet"))
        / pair_count
        < 2
    )
