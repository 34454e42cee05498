from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gravida.maintenance.compaction import compact_table
from gravida.sources.schemas import SchemaMismatchError
from gravida.sources.store import StoredTable
from tests.support import rows


@pytest.fixture
def table(spark, output_dir):
    return StoredTable(spark, f"{output_dir}/a table")


def test_read_fails_before_first_commit(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_commits_new_version_without_affecting_existing_readers(spark, table):
    first_version_df = table.replace(spark.range(2))
    table.replace(first_version_df.selectExpr("id + 10 AS shifted"))

    assert rows(StoredTable(spark, table.path).read(), "shifted") == [(10,), (11,)]
    assert rows(first_version_df) == [(0,), (1,)]


def test_parts_are_committed_atomically(spark, table):
    table.replace(spark.range(1))
    with table.new_version() as version:
        version.write_parts({"rows": spark.range(2), "audit": spark.range(3)})
        version.facts["note"] = "both"
        assert (table.read().count(), list(table.current().schemas)) == (1, ["rows"])

    current = table.current()
    assert (current.read().count(), current.read("audit").count()) == (2, 3)
    assert (current.number, current.facts) == (2, {"note": "both"})


def test_failed_write_is_not_committed(spark, table):
    table.replace(spark.range(1))
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
    with pytest.raises(
        (PySparkException, Py4JJavaError)
    ), table.new_version() as version:
        version.write_parts({"rows": spark.range(2), "audit": failing_df})

    assert (table.current().number, rows(table.read())) == (1, [(0,)])


def test_concurrent_writer_cannot_overwrite_committed_version(spark, table):
    with pytest.raises(FileExistsError), table.new_version() as slow_writer:
        slow_writer.write(spark.range(1))
        table.replace(spark.range(2))
    assert table.read().count() == 2


def test_write_based_on_stale_version_is_rejected(spark, table):
    table.replace(spark.range(1))
    base_version = table.current()
    table.replace(spark.range(2))
    with pytest.raises(FileExistsError), table.new_version(
        after=base_version
    ) as stale_writer:
        stale_writer.write(spark.range(3))
    assert table.read().count() == 2


def test_compaction_merges_appended_folders_and_preserves_progress(
    spark, table, output_dir
):
    for i in range(13):
        with table.new_version(keep_parts=True) as version:
            version.append(spark.range(i, i + 1, numPartitions=1))
            version.progress["appends"] = version.progress.get("appends", 0) + 1
    assert rows(compact_table(spark, [], output_dir=output_dir, table="a table")) == [
        ("rows", 13)
    ]

    assert rows(table.read()) == [(i,) for i in range(13)]
    assert (len(table.current().locations()), table.current().progress) == (
        1,
        {"appends": 13},
    )


def test_append_rejects_schema_mismatch(spark, table):
    table.replace(spark.range(1))
    with pytest.raises(SchemaMismatchError), table.new_version(
        keep_parts=True
    ) as version:
        version.append(spark.range(1).toDF("renamed"))


def test_empty_table_preserves_schema(spark, table):
    empty_df = spark.range(0).selectExpr("id", "'x' AS band")
    stored_df = table.replace(empty_df, partition_by=["band"])
    assert (stored_df.dtypes, stored_df.count()) == (empty_df.dtypes, 0)

    with table.new_version() as version:
        version.clear(empty_df.schema)
    assert (table.read().dtypes, table.read().count()) == (empty_df.dtypes, 0)


def test_superseded_folders_are_listed_but_not_deleted(spark, table):
    table.replace(spark.range(1))
    old_locations = table.current().locations()
    table.replace(spark.range(1))

    assert table.superseded_folders() == old_locations
    assert Path(old_locations[0]).is_dir()
