from pathlib import Path

import pytest

from gravida.sources.layouts import BAND, HashLayout, RangeLayout
from gravida.sources.store import StoredTable
from tests.support import rows

RANGE_LAYOUT = RangeLayout("x", names=("low", "middle", "high"), edges=(0, 10, 20, 30))


def corrupt_partitions_except(table: StoredTable, intact_partitions):
    """Corrupt all partitions except ``intact_partitions``, so a read fails unless it prunes them."""
    for file in Path(table.path).rglob("*.parquet"):
        if file.parent.name not in intact_partitions:
            file.write_bytes(b"not parquet")


@pytest.mark.parametrize(
    ("low", "high", "bands"),
    [(10, 20, ["middle"]), (5, 11, ["low", "middle"]), (29, 99, ["high"]), (-9, 0, [])],
)
def test_read_range_prunes_non_overlapping_partitions(
    spark, output_dir, low, high, bands
):
    table = StoredTable(spark, output_dir)
    table.replace(
        spark.range(30).toDF("x").withColumn(BAND, RANGE_LAYOUT.band()), [BAND]
    )
    corrupt_partitions_except(table, [f"band={band}" for band in bands])

    assert rows(RANGE_LAYOUT.read_range(table, low, high)) == [
        (x,) for x in range(30) if low <= x < high
    ]


def test_hash_layout_round_trips_arbitrary_strings(spark, output_dir):
    texts = [None, "", " ", "a", "A", "a/b=%c", "é" * 1000]
    table = StoredTable(spark, output_dir)
    layout = HashLayout("text", buckets=3)
    df = spark.createDataFrame(zip(texts), "text string")

    assert rows(layout.write(df, table)) == rows(df)
    for text in texts:
        assert rows(layout.read_value(table, text)) == [(text,)]


def test_read_value_scans_only_one_bucket(spark, output_dir):
    table = StoredTable(spark, output_dir)
    layout = HashLayout("text", buckets=4)
    layout.write(
        spark.range(40, numPartitions=1).selectExpr("string(id) AS text"), table
    )
    bucket = table.read().filter("text = '7'").first().bucket
    corrupt_partitions_except(table, [f"bucket={bucket}"])

    assert rows(layout.read_value(table, "7")) == [("7",)]
