"""Queries that run each operator with default parameters on a full table in a data directory.

Results contain counts and digests instead of text, so that runs are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gravida.llm.bpe import Vocabulary, with_token_ids
from gravida.llm.decontamination import with_contamination
from gravida.llm.documents import text_or_empty
from gravida.llm.language_id import train_language_models, with_language
from gravida.llm.language_model import train_language_model, with_model_scores
from gravida.llm.licenses import with_licenses
from gravida.llm.line_dedup import remove_repeated_lines
from gravida.llm.near_duplicates import with_similarity_class
from gravida.llm.quality_rules import with_quality
from gravida.llm.repeated_substrings import remove_repeated_substrings
from gravida.llm.token_alignment import count_links, score_links, with_alignment
from gravida.llm.tokenizer_pair import TokenizerPair
from gravida.llm.warc import (
    page_id_from_record_id,
    build_page_records,
    read_archives,
    write_archives,
)
from gravida.sources.files import Folder, create_scratch_folder
from gravida.sources.scratch import stored

# Spark only creates one input split per core if there are at least this many bytes per core.
MIN_SPLIT_BYTES = 4 * 2**20


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it if it is too small to yield one split per core."""
    path = f"{data_dir}/{table_name}.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    if Folder(spark, path).size_in_bytes() < n_cores * MIN_SPLIT_BYTES:
        return df.repartition(n_cores, df.columns[0])
    return df


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, allowing an edit rate of up to 10%."""
    benchmark_df = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    flagged_df = with_contamination(read_texts(spark, data_dir), benchmark_df)
    return flagged_df.select("doc_id", "contaminated", "n_items", "edit_rate")


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and summarize what remains of each document."""
    deduplicated_df = remove_repeated_substrings(read_texts(spark, data_dir))
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_texts(spark, data_dir)
    held_out = _is_in_fold(1, of=3)
    predictions_df = with_language(docs, train_language_models(docs.filter(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read back and summarize each record."""
    archive_dir = f"{output_dir or create_scratch_folder(spark)}/archives"
    write_archives(
        build_page_records(spark.read.parquet(f"{data_dir}/pages.parquet")), archive_dir
    )
    headers = F.col("headers")
    is_response = headers["WARC-Type"] == "response"
    content_length = F.regexp_extract(
        F.col("http_head").cast("string"), r"Content-Length: (\d+)", 1
    )
    header_digest = F.substring_index(headers["WARC-Payload-Digest"], ":", -1)
    # Size and digest come from the bytes read for responses, and from the headers for revisits.
    payload_bytes = F.when(is_response, F.col("stored_bytes")).otherwise(
        content_length.cast("long")
    )
    last_chunks_df = read_archives(spark, archive_dir).filter("is_last")
    return last_chunks_df.select(
        page_id_from_record_id(F.col("record_id")).alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        F.when(is_response, F.col("running_sha256"))
        .otherwise(header_digest)
        .alias("payload_digest"),
        headers["WARC-Type"].alias("record_type"),
        page_id_from_record_id(headers["WARC-Refers-To"]).alias("refers_to"),
        (F.col("chunk_number") + 1).alias("n_chunks"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count (Jaccard 0.8, 5-word shingles)."""
    classified_df = with_similarity_class(read_texts(spark, data_dir))
    return classified_df.select("doc_id", "class_id", "n_links")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a language model, holding out a seventh of them from training."""
    docs = read_texts(spark, data_dir)
    held_out = _is_in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    return with_model_scores(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen paragraphs, boilerplate and line sequences from each document."""
    cleaned_df = remove_repeated_lines(read_texts(spark, data_dir))
    return cleaned_df.select("doc_id", "n_lines", "n_lines_removed", "text")


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str = ""
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token IDs and decoded text."""
    vocabulary = Vocabulary.from_file(tokenizer_file)
    encoded_df = with_token_ids(read_texts(spark, data_dir), vocabulary, decode=True)
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses mentioned in each document and its highest detection confidence."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return with_licenses(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.start").cast("long").alias("first_word"),
        F.array_max("mentions.start").cast("long").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "detections.label")).alias("labels"),
        F.zeroifnull(F.array_max("detections.confidence")).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality flags and line removal metrics."""
    return with_quality(read_texts(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_lines_removed"),
        "lost_share",
    )


def token_alignments(
    spark: SparkSession, data_dir: str, *, a_file: str = "", b_file: str = ""
) -> DataFrame:
    """Align two tokenizations of each document and score its links by corpus frequency."""
    tokenizers = TokenizerPair.from_files(a_file, b_file)
    count_cols = ["n_a", "n_b", "n_groups"]
    aligned_df = with_alignment(
        read_texts(spark, data_dir), tokenizers, [*count_cols, "groups", "links"]
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    links_df = stored(
        aligned_df.select("doc_id", *count_cols, "links", digest.alias("groups_sha256"))
    )
    scored_df = score_links(links_df, stored(count_links(links_df)))
    return scored_df.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
