"""Publish the study's tables and views to a database so other sessions can query them by name."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from gravida.maintenance.stored_results import gdm_patient_list, map_analysis
from gravida.operators.stacking import values_as_rows
from gravida.plans.catalog import FEED_VIEWS, SHARED_VIEWS
from gravida.session import map_concurrently
from gravida.sources.files import create_scratch_folder
from gravida.sources.names import create_database, register_parquet_files
from gravida.sources.schemas import CHANGE_FEED, CLINICAL_TABLES
from gravida.sources.tables import Folders, to_folder_list, locate_table, read_table
from gravida.sources.views import View

# Maps internal view names to the names that downstream consumers use.
PUBLISHED_AS = {
    "calcium_trend": "calcium_trends_by_gdm",
    "edd_method_labels": "pregnancy_info_transformed",
    "hba1c_progression": "hba1c_progression_status",
}


def publish_study(
    spark: SparkSession,
    data_dir: Folders,
    *,
    output_dir: str | None = None,
    database: str = "study",
) -> DataFrame:
    """Publish tables, views, table functions and materialized results to a database and list them.

    Any session sharing the catalog can query them as ``database.name``, even after this session
    ends. When a job writes a table to ``output_dir``, its catalog entry and dependent views reflect
    the change immediately. A materialized result is built if needed and then stays unchanged until
    it is refreshed.

    Spark does not accept database-qualified table function names, so run ``USE database`` first.
    """
    output_root = output_dir or create_scratch_folder(spark)
    tables = (*CLINICAL_TABLES, CHANGE_FEED)
    search_dirs = [output_root, *to_folder_list(data_dir)]
    map_concurrently(spark, lambda name: read_table(spark, search_dirs, name), tables)
    create_database(spark, output_root, database)

    results = [
        factory(spark, search_dirs, output_root)
        for factory in (gdm_patient_list, map_analysis)
    ]
    map_concurrently(spark, lambda result: result.open(), results)
    kinds = dict.fromkeys(tables, "table") | {
        result.name: "stored result" for result in results
    }

    def publish_table(name: str) -> None:
        register_parquet_files(
            spark, database, name, locate_table(spark, search_dirs, name).path
        )

    map_concurrently(spark, publish_table, kinds)
    views = [
        replace(view, name=PUBLISHED_AS.get(view.name, view.name))
        for view in (*SHARED_VIEWS, *FEED_VIEWS)
    ]
    map_concurrently(spark, lambda view: view.publish(spark, database), views)
    kinds |= {
        view.name: "view" if isinstance(view, View) else "table function"
        for view in views
    }
    return values_as_rows(spark, kinds, "name", "kind", "string")
