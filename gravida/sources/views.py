"""Views, table functions and snapshots that other queries can reference by name.

Views and table functions are defined as SQL text, which Spark re-resolves on every use. They
therefore pick up new input files and newly published versions of stored tables. Each can be
registered in a single session, or published to a database for all sessions sharing the catalog.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gravida.session import map_concurrently, run_concurrently
from gravida.sources.files import Folder
from gravida.sources.names import (
    create_or_alter_view,
    quote_identifier,
    get_global_temp_database,
    get_global_temp_name,
)
from gravida.sources.scratch import stored
from gravida.sources.store import StoredTable, get_output_table
from gravida.sources.tables import Folders, to_folder_list, read_table

_TABLE_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


@dataclass(frozen=True)
class View:
    """A named query evaluated on each use. Source tables are ``{table}`` placeholders."""

    name: str
    query: str

    def register(
        self, spark: SparkSession, data_dir: Folders
    ) -> Mapping[str, DataFrame]:
        """Create the temporary view and return its source tables from ``data_dir``."""
        return _register_query(spark, data_dir, f"VIEW {self.name} AS", self.query)

    def open(self, spark: SparkSession, data_dir: Folders) -> DataFrame:
        """Register the view and return its result as a DataFrame."""
        return spark.sql(self.query, **self.register(spark, data_dir))

    def publish(self, spark: SparkSession, database: str) -> None:
        """Create or alter the view in ``database``, over that database's tables."""
        create_or_alter_view(
            spark, database, self.name, _qualify_table_names(self.query, database)
        )


@dataclass(frozen=True)
class TableFunction:
    """A parameterised SQL table function. Spark inlines it and rewrites lateral calls as joins."""

    name: str
    parameters: str
    query: str

    def register(
        self, spark: SparkSession, data_dir: Folders
    ) -> Mapping[str, DataFrame]:
        """Create the temporary function and return its source tables from ``data_dir``."""
        return _register_query(
            spark, data_dir, f"FUNCTION {self._signature}", self.query
        )

    def publish(self, spark: SparkSession, database: str) -> None:
        """Create or replace the function in ``database``, over that database's tables."""
        body = _qualify_table_names(self.query, database)
        spark.sql(
            f"CREATE OR REPLACE FUNCTION {quote_identifier(database)}.{self._signature} {body}"
        )

    @property
    def _signature(self) -> str:
        return f"{self.name}({self.parameters}) RETURNS TABLE RETURN"


class MaterializedView:
    """A persisted query result. Reads, including by view name, are stale until it is refreshed."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str | None,
        name: str,
        query: Callable[[], DataFrame],
    ):
        self.name = name
        self.table = get_output_table(spark, output_dir, name)
        self._query = query

    def open(self) -> DataFrame:
        """Return the persisted result, materializing it first if it does not exist."""
        return self._named(self.table.read()) if self.table.exists() else self.refresh()

    def refresh(self) -> DataFrame:
        """Rerun the query and atomically replace the persisted result."""
        return self._named(self.table.replace(self._query()))

    def _named(self, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(self.name)
        return df


def create_session_snapshot(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` and register the snapshot as a session-scoped temporary view."""
    stored(df).createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _register_query(
    spark: SparkSession, data_dir: Folders, ddl_header: str, query: str
) -> dict[str, DataFrame]:
    """Validate and register the source tables, then create a temporary view or function on them."""
    table_names = sorted(set(_TABLE_PLACEHOLDER.findall(query)))
    folders = to_folder_list(data_dir)
    validated_dfs, view_names = run_concurrently(
        spark,
        lambda: map_concurrently(
            spark, lambda name: read_table(spark, folders, name), table_names
        ),
        lambda: map_concurrently(
            spark, lambda name: _register_table(spark, folders, name), table_names
        ),
    )
    body = _TABLE_PLACEHOLDER.sub(
        lambda match: view_names[table_names.index(match[1])], query
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY {ddl_header} {body}")
    return dict(zip(table_names, validated_dfs))


def _register_table(spark: SparkSession, folders: list[str], table_name: str) -> str:
    """Register a global temporary view for a table and return its qualified name.

    The view falls back to the remaining folders until the table exists in the first one.
    """
    primary_dir, *fallback_dirs = folders
    view_name = get_global_temp_name(
        spark, [f"{folder}/{table_name}" for folder in folders]
    )
    if StoredTable(spark, f"{primary_dir}/{table_name}").current().locations():
        read_table(spark, primary_dir, table_name).createOrReplaceGlobalTempView(
            view_name
        )
    else:
        raw_path = f"{primary_dir}/{table_name}.parquet"
        use_primary = not fallback_dirs or Folder(spark, raw_path).exists()
        source = (
            f"parquet.{quote_identifier(raw_path)}"
            if use_primary
            else _register_table(spark, fallback_dirs, table_name)
        )
        spark.sql(
            f"CREATE OR REPLACE GLOBAL TEMPORARY VIEW {view_name} AS SELECT * FROM {source}"
        )
    return f"{get_global_temp_database(spark)}.{view_name}"


def _qualify_table_names(query: str, database: str) -> str:
    return _TABLE_PLACEHOLDER.sub(
        lambda match: f"{quote_identifier(database)}.{match[1]}", query
    )
