"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "key",
    "_key",
    "_result",
    "_slice",
    "size",
    "data",
    "node",
    "row",
    "lines",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n",
    "\x00",
    "12 34",
    "a",
    "İ K ß ǅ",
    "𠮷田 日本語",
    "x\r\ny\tz\x0b",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu va ze"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows(text: str) -> list[tuple]:
    """Return rows of edge-case texts, plus ``text`` with a duplicate row, duplicate id and null id."""
    id_edge_cases = [
        (2**40, text),
        (2**40, text),
        (2**40, f"{text} and more"),
        (None, text),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS, -len(EDGE_CASE_TEXTS)), *id_edge_cases]


def to_arrow_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, lang])`` tuples."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from the same tuples as ``to_arrow_table``, adding ``COLLIDING_COLUMNS``."""
    extra_columns = [F.lit(name).alias(name) for name in COLLIDING_COLUMNS]
    return spark.createDataFrame(to_arrow_table(rows)).select("*", *extra_columns)


def write_data_folder(folder: Path, **tables: pa.Table) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, table: str, columns: str) -> list[tuple]:
    """Read the space-separated ``columns`` of a Parquet table as tuples, without Spark."""
    arrow_table = pq.read_table(f"{folder}/{table}.parquet", columns=columns.split())
    return list(zip(*arrow_table.to_pydict().values()))


def collect_results(df: DataFrame, columns: str) -> list[tuple]:
    """Collect the space-separated ``columns``, asserting that ``COLLIDING_COLUMNS`` are unchanged."""
    records = df.toArrow().to_pylist()
    assert all(record[name] == name for record in records for name in COLLIDING_COLUMNS)
    return [tuple(record[name] for name in columns.split()) for record in records]


def sort_rows(rows: Iterable) -> list:
    """Sort rows by ``repr`` for order-independent comparison."""
    return sorted(rows, key=repr)
