"""Helpers for building document keys and joining operator results back to documents."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<id: long, text_hash: long>"

# Thai, Lao, Burmese, Khmer, kana and Han have no spaces between words, so each character is
# treated as a word boundary.
UNSPACED_SCRIPT_RANGES = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"

_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty()`` with malformed UTF-8 replaced, so it is safe to decode."""
    return F.make_valid_utf8(text_or_empty())


def document_key() -> Column:
    """Return a non-null key that sorts by id and matches only for equal ids and texts."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(
        doc_id.alias("id"), F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("key")


def doc_id_from_key(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return F.nullif(key["id"], F.lit(_NULL_ID_SENTINEL))


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_expr: Column, *fields: str) -> DataFrame:
    """Add fields of an expensive struct expression as columns, evaluating it once per row."""
    temp_col = make_unique_column_name(docs, "_result")
    # Unlike a projection, a generator is never inlined into the columns and filters that use it.
    evaluated_df = docs.select(
        "*", F.explode_outer(F.array(struct_expr)).alias(temp_col)
    )
    return evaluated_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, which is null for unmatched
    documents. ``results`` must have at most one row per ``key``.
    """
    key_col = make_unique_column_name(docs, "_key")
    result_col = make_unique_column_name(docs, "_result")
    packed_df = results.select(
        F.col("key").alias(key_col), F.struct("*").alias(result_col)
    )
    joined_df = docs.withColumn(key_col, document_key()).join(
        packed_df, key_col, "left"
    )
    return joined_df.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )
