from pyspark.sql import functions as F

from gravida.llm.execution import salted_join
from gravida.llm.expressions import count_below
from tests.support import largest_task_share


def test_salted_join_spreads_skewed_key_across_tasks(spark, without_broadcasts):
    df = spark.range(20_000).withColumn("group", F.col("id") % 2 * F.col("id"))
    joined = salted_join(
        df, df.groupBy("group").agg(F.count("*").alias("size")), "group"
    )
    assert sorted(joined.groupBy("size").count().collect()) == [
        (1, 10_000),
        (10_000, 10_000),
    ]
    assert largest_task_share(joined) < 0.25


def test_count_below_matches_linear_scan(spark):
    cases = [
        (sorted([1, 1, 3, 5, 5, 5, 8, 9][:size]), value)
        for size in range(9)
        for value in range(11)
    ]
    df = spark.createDataFrame(cases, "values array<int>, value int")
    result_df = df.withColumn("below", count_below(F.col("values"), F.col("value")))
    for values, value, count in result_df.collect():
        assert count == sum(other < value for other in values)
