"""Five-stage pipeline that cleans and tokenizes a text corpus.

    python corpus_pipeline.py DATA OUTPUT

Each stage takes the Spark session, the previous stage's output, and the data directory. All but the
last preserve the input columns, regardless of their names. See ``gravida.llm`` for how null ids,
duplicate rows and empty tables are handled.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm.bpe import Vocabulary, with_token_ids
from gravida.llm.decontamination import with_contamination
from gravida.llm.documents import make_unique_column_name, text_or_empty
from gravida.llm.language_id import train_language_models, with_language
from gravida.llm.line_dedup import remove_repeated_lines
from gravida.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicates_before_cleaning,
)
from gravida.llm.queries import read_texts
from gravida.session import build_session
from gravida.sources.files import Folder
from gravida.sources.scratch import materialize_with_cleanup

MIN_LANGUAGE_SCORE = 0.5

_USED_COLUMNS = ("doc_id", "text", "lang", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or a language score of at most ``MIN_LANGUAGE_SCORE``.

    Models are trained on the labelled documents, and a null ``lang`` is filled with the prediction.
    Raises ``ValueError`` if some documents contain letters but there is no training data.
    """

    def filter_by_language(docs: DataFrame) -> DataFrame:
        models = train_language_models(docs)
        if (
            not models.trees
            and not docs.filter(text_or_empty().rlike(r"\p{L}")).isEmpty()
        ):
            raise ValueError("No document has both a lang and a letter to learn from")
        predicted = with_language(docs, models)
        high_confidence = predicted.filter(F.col("score") > MIN_LANGUAGE_SCORE)
        return high_confidence.withColumn("lang", F.coalesce("lang", "lang_pred"))

    return _filter_preserving_columns(docs, filter_by_language)


def remove_repeated_runs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and runs, and drop documents that become blank as a result."""

    def deduplicate_lines(docs: DataFrame) -> DataFrame:
        cleaned = remove_repeated_lines(docs)
        retained = cleaned.filter(
            (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
        )
        return retained.withColumn("n_chars", F.length("text").cast("long"))

    return _filter_preserving_columns(docs, deduplicate_lines)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Line deduplication removes the lines a near duplicate shares with its original, so the two may
    no longer match. If the data directory contains the raw documents, those are compared as well.
    """
    if not Folder(spark, f"{sf_dir}/documents.parquet").exists():
        return drop_near_duplicates(docs)
    duplicate_ids = materialize_with_cleanup(
        lambda: find_duplicates_before_cleaning(docs, read_texts(spark, sf_dir))
    )
    is_duplicate = F.col("doc_id") == F.col(
        id_column := make_unique_column_name(docs, "copy_id")
    )
    return drop_near_duplicates(docs).join(
        duplicate_ids.toDF(id_column), is_duplicate, "left_anti"
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from ``benchmark.parquet``."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _filter_preserving_columns(
        docs,
        lambda docs: with_contamination(docs, benchmark).filter("NOT contaminated"),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``lossless`` round-trip flag."""
    temp_names = {
        name: make_unique_column_name(docs, "own")
        for name in docs.columns
        if name.lower() == "decoded"
    }
    encoded = with_token_ids(
        docs.withColumnsRenamed(temp_names), Vocabulary.from_file(), decode=True
    )
    counted = encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))
    checked = counted.withColumn("lossless", F.col("decoded") == text_or_empty())
    return checked.drop("text", "decoded").withColumnsRenamed(
        dict(zip(temp_names.values(), temp_names))
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_runs),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
    return docs


def _filter_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, temporarily renaming pass-through columns to avoid name collisions."""
    temp_names = [
        name if name in _USED_COLUMNS else f"_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*temp_names)).select(temp_names).toDF(*docs.columns)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and turn it into token ids."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
