"""Spark catalog entries that point to a table's current files.

Views reference these entries instead of file paths, and Spark resolves them on each query. When a
new table version is published, repointing its entries therefore updates every view in every
session. There are two kinds of entry:

- An output directory can have a *database*, in which tables are registered under their own names.
  The database location is inside the output directory, which is how writers discover it.
- Session-scoped views reference global temporary views, whose names are derived from the table
  path. These do not require write access to the catalog.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from gravida.sources.files import Folder
from gravida.sources.schemas import SCHEMAS, cast_to_declared_schema

DATABASES = "_databases"


def quote_identifier(name: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def create_database(spark: SparkSession, output_dir: str, database: str) -> None:
    """Create a database in ``output_dir`` if needed. Raise if it exists at another location."""
    location = Folder(spark, f"{output_dir}/{DATABASES}/{database}").full_path()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {location!r}"
    )
    if database not in list_databases(spark, output_dir):
        raise ValueError(f"The database {database} does not belong to {output_dir}")


def list_databases(spark: SparkSession, output_dir: str) -> list[str]:
    """List the databases in this application's catalog that are located in ``output_dir``."""

    def is_in_output_dir(name: str) -> bool:
        expected_location = Folder(
            spark, f"{output_dir}/{DATABASES}/{name}"
        ).full_path()
        location = spark.catalog.getDatabase(name).locationUri
        return expected_location in {
            Folder(spark, path).full_path() for path in (location, unquote(location))
        }

    names = Folder(spark, f"{output_dir}/{DATABASES}").names("*")
    return [
        name
        for name in names
        if spark.catalog.databaseExists(name) and is_in_output_dir(name)
    ]


def create_or_alter_view(
    spark: SparkSession, database: str, name: str, query: str
) -> None:
    """Create or alter a persistent view. Unlike replacing, altering keeps it available to readers."""
    view = f"{quote_identifier(database)}.{quote_identifier(name)}"
    if spark.catalog.tableExists(view):
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        spark.sql(f"CREATE VIEW {view} WITH SCHEMA TYPE EVOLUTION AS {query}")


def register_parquet_files(
    spark: SparkSession, database: str, name: str, data_path: str
) -> None:
    """Register Parquet files as a persistent view in ``database``."""
    path = Folder(spark, data_path).full_path()
    create_or_alter_view(
        spark, database, name, f"SELECT * FROM parquet.{quote_identifier(path)}"
    )


def get_global_temp_database(spark: SparkSession) -> str:
    """Return the name of the database that holds global temporary views."""
    return spark.conf.get("spark.sql.globalTempDatabase")


def get_global_temp_name(spark: SparkSession, table_paths: Sequence[str]) -> str:
    """Derive a table's global temporary view name from its ordered search paths."""
    full_paths = (Folder(spark, path).full_path().encode() for path in table_paths)
    return "_".join(
        ["source", *[hashlib.sha256(path).hexdigest()[:16] for path in full_paths]]
    )


def repoint_catalog_entries(
    spark: SparkSession, table_path: str, data_path: str, schema: StructType
) -> None:
    """Point a stored table's existing catalog entries at the files in ``data_path``."""
    output_dir, _, table_name = table_path.rpartition("/")
    for database in list_databases(spark, output_dir):
        if spark.catalog.tableExists(
            f"{quote_identifier(database)}.{quote_identifier(table_name)}"
        ):
            register_parquet_files(spark, database, table_name, data_path)
    if table_name in SCHEMAS:
        pattern = f"{get_global_temp_name(spark, [table_path])}*"
        views_df = spark.sql(
            f"SHOW VIEWS IN {get_global_temp_database(spark)} LIKE '{pattern}'"
        )
        for view in views_df.collect():
            df = cast_to_declared_schema(
                spark.read.schema(schema).parquet(data_path), table_name
            )
            df.createOrReplaceGlobalTempView(view.viewName)
