"""Helpers for writing small study tables and comparing Spark results with DuckDB."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from gravida.equivalent_sql import get_equivalent_sql
from gravida.sources.schemas import SCHEMAS


class Study:
    """Builder for a test data directory in which every table is initially empty."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        for table_name in SCHEMAS:
            self.add(table_name, [])

    def add(self, table_name: str, records: Iterable[dict]) -> Study:
        """Append records to a table as a new Parquet file. Omitted columns are null."""
        records = list(records)
        assert {column for record in records for column in record} <= set(
            SCHEMAS[table_name].names
        )
        return self._add_file(
            table_name,
            pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[table_name])),
        )

    def add_rows(self, table_name: str, columns: str, *values: Sequence) -> Study:
        """Append tuples of ``participant_id`` followed by values for the space-separated columns."""
        column_names = ["participant_id", *columns.split()]
        return self.add(
            table_name, [dict(zip(column_names, row, strict=True)) for row in values]
        )

    def replace(self, table_name: str, arrow_table: pa.Table) -> Study:
        """Overwrite a table with a single Parquet file, which may have any schema."""
        for file in Path(self.path, f"{table_name}.parquet").iterdir():
            file.unlink()
        return self._add_file(table_name, arrow_table)

    def _add_file(self, table_name: str, arrow_table: pa.Table) -> Study:
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(arrow_table, table_dir / ".incoming")
        (table_dir / ".incoming").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
        return self


def make_change(
    change_id: int, participant_id: int | None, op: str | None, **overrides
) -> dict:
    """Build a change feed record. Inserts and updates default to an all-null ``new_row``."""
    return {
        "change_id": change_id,
        "participant_id": participant_id,
        "op": op,
        "via_view": False,
        "received_at": datetime(2025, 3, 1),
        "new_row": None if op == "DELETE" else {},
        **overrides,
    }


def normalize_rows(records: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted with nulls first and ignoring floating-point noise."""

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    return sorted(
        map(tuple, records), key=lambda row: [sort_key(value) for value in row]
    )


def rows(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the space-separated columns of a DataFrame as sorted tuples."""
    return normalize_rows(df.select(*columns.split()).collect())


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each table in the data directory registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).to_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of ``run_sql`` as sorted tuples."""
    return _to_sorted_tuples(run_sql(sql, data_dir))


def assert_matches_sql(result_df: DataFrame, query, data_dir: str) -> None:
    """Assert that a result has the same columns, types and rows as the query's equivalent SQL."""
    actual = result_df.toArrow()
    expected = run_sql(get_equivalent_sql(query), data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set Spark configs. They are unset on exit; prior values are not restored."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def force_shuffle_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return configured(spark, settings)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including scan details."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the DataFrame's largest output partition."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type) for field in table.schema]


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    return normalize_rows(zip(*[column.to_pylist() for column in table.columns]))


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
