"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus.

The suffix array of a corpus does not fit on one machine, so it is built in independent blocks:

1. Each window of ``min_length`` bytes has an *anchor* (minimizer), the minimum hash of its shorter
   substrings. Identical windows have the same anchor, and adjacent windows usually share one. This
   splits a text into overlapping *pieces*, one per anchor.
2. A piece with a unique anchor cannot contain a repeat. The remaining pieces are extracted,
   deduplicated and partitioned by anchor, so all pieces of an anchor go to the same block.
3. A suffix array and a Burrows-Wheeler transform are built for each block. Interval expansion
   computes longest common prefixes (LCP) up to ``min_length``, which identify repeated windows.

Pieces of a skewed (``crowded``) anchor that would overflow a block are split recursively using
longer anchors. Recursion ends at the latest when the anchor spans the whole window, since all its
pieces are then identical.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.llm.arrays import (
    get_bytes_and_offsets,
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
    slice_rows_by_bytes,
    rolling_hashes,
)
from gravida.llm.burrows_wheeler import MAX_SYMBOLS, build_lcp_array, build_suffix_array
from gravida.llm.documents import join_document_results, document_key, text_or_empty
from gravida.llm.execution import salted_join, map_batches
from gravida.llm.expressions import let
from gravida.session import shuffle_width
from gravida.sources.scratch import stored

# Both sizes keep a task's working set close to the CPU cache size.
SCAN_BYTES = 2**15
BLOCK_BYTES = 2**17

MAX_ANCHOR_BYTES = MAX_SYMBOLS // 2


def remove_repeated_substrings(
    docs: DataFrame, *, min_length: int = 200, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that occurs more than once.

    Adds ``removed``, the maximal removed spans as byte offsets ``start`` and ``end`` (exclusive),
    and ``kept``, the remaining bytes. ``kept`` is binary, since a span may end mid-character.

    All occurrences are removed, including the first, even if they overlap, are in the same document
    or come from duplicate rows. Matches never span documents, so shorter, empty and null texts have
    nothing removed. ``max_anchor_bytes`` bounds task memory and has no effect on the result.
    """
    if not 0 < min_length <= BLOCK_BYTES or max_anchor_bytes > MAX_ANCHOR_BYTES:
        raise ValueError(
            f"min_length is 1 to {BLOCK_BYTES}, max_anchor_bytes to {MAX_ANCHOR_BYTES}"
        )
    data = text_or_empty().cast("binary")
    texts_df = docs.select(
        document_key(), data.alias("data"), F.lit(1).cast("long").alias("copies")
    )
    spans_df = _find_repeated_spans(
        texts_df, min_length, max(1, min_length // 4), max_anchor_bytes
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = F.coalesce(result["spans"], F.array())
        return {
            "removed": spans,
            "kept": let(data, lambda text_bytes: _remove_spans(text_bytes, spans)),
        }

    return join_document_results(docs, spans_df, build_output_columns)


def _find_repeated_spans(
    texts_df: DataFrame, window: int, anchor_length: int, limit: int
) -> DataFrame:
    """Return the repeated ``spans`` for each ``key``, counting its ``data`` ``copies`` times."""
    candidates_df = stored(
        _find_candidate_pieces(texts_df, window, anchor_length, limit)
    )
    pieces_df = candidates_df.groupBy("anchor", "crowded", "data").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("size")
    )
    pieces_df = pieces_df.withColumn("piece", _digest("data"))
    blocks_df = pieces_df.filter("NOT crowded").repartition(
        shuffle_width(texts_df.sparkSession), "anchor"
    )
    matches_df = map_batches(
        blocks_df.sortWithinPartitions("anchor"),
        partial(_search_blocks, window=window),
        "piece binary, size long, spans array<struct<start: int, end: int>>",
    )
    if not candidates_df.filter("crowded").isEmpty():
        skewed_df = stored(
            pieces_df.filter("crowded").withColumnRenamed("piece", "key")
        )
        next_anchor_length = window - (window - anchor_length) // 2
        skewed_spans_df = _find_repeated_spans(
            skewed_df.select("key", "data", "copies"), window, next_anchor_length, limit
        )
        matches_df = matches_df.union(
            skewed_spans_df.join(skewed_df, "key").select("key", "size", "spans")
        )

    joined_df = salted_join(
        candidates_df.select("key", "offset", "piece"), stored(matches_df), "piece"
    )
    spans_df = joined_df.select("key", "offset", F.inline("spans"))
    absolute_span = F.struct(
        *[(F.col("offset") + F.col(field)).alias(field) for field in ("start", "end")]
    )
    spans_by_key_df = spans_df.groupBy("key").agg(
        F.collect_set(absolute_span).alias("spans")
    )
    return spans_by_key_df.withColumn("spans", _merge_spans(F.col("spans")))


def _find_candidate_pieces(
    texts_df: DataFrame, window: int, anchor_length: int, limit: int
) -> DataFrame:
    """Return pieces that may repeat, with their bytes. Only metadata is shuffled to find them."""
    key_type = texts_df.schema["key"].dataType.simpleString()
    split_func = partial(_split_at_anchors, window=window, anchor_length=anchor_length)
    ranges_df = stored(
        map_batches(
            texts_df,
            split_func,
            f"key {key_type}, offset int, length int, anchor long, hits long",
        )
    )
    anchor_stats_df = ranges_df.groupBy("anchor").agg(
        F.count("*").alias("size"),
        F.sum("hits").alias("all_hits"),
        ((F.sum(F.col("length") + 1) > limit) & F.lit(anchor_length < window)).alias(
            "crowded"
        ),
    )
    candidate_ranges_df = salted_join(
        ranges_df, stored(anchor_stats_df.filter(F.col("all_hits") > 1)), "anchor"
    )
    ranges_by_key_df = candidate_ranges_df.groupBy("key").agg(
        F.collect_set(F.struct("offset", "length", "anchor", "crowded")).alias("cuts")
    )

    def extract_pieces(data: Column) -> Column:
        return F.transform(
            "cuts",
            lambda piece: piece.withField(
                "data", F.substring(data, piece.offset + 1, piece["length"])
            ),
        )

    candidates_df = texts_df.join(ranges_by_key_df, "key").select(
        "key", "copies", F.inline(let(F.col("data"), extract_pieces))
    )
    return candidates_df.withColumn("piece", _digest("data"))


def _digest(column: str) -> Column:
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans by sorting starts and ends separately to find the gaps."""

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return let(
        starts, lambda starts: let(ends, lambda ends: merge_sorted(starts, ends))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    remaining_segments = F.zip_with(
        F.concat(F.array(F.lit(0)), spans["end"]),
        F.concat(spans["start"], F.array(F.length(data))),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(remaining_segments, "").cast("binary")


def _split_at_anchors(
    batches: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["data"])
        # Windows that start in the last ``window - 1`` bytes of a text cross into the next text.
        boundaries = np.union1d(
            offsets, np.maximum(offsets[1:] - window + 1, offsets[:-1])
        )
        runs = [
            _find_anchor_runs(data, scan_start, boundaries, window, anchor_length)
            for scan_start in range(0, len(data) - window + 1, SCAN_BYTES)
        ]
        if not runs:
            continue
        starts, window_counts, anchors, hits = map(np.concatenate, zip(*runs))
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        pieces = {
            "key": batch["key"].take(row_indices),
            "offset": (starts - offsets[row_indices]).astype(np.int32),
            "length": (window_counts + window - 1).astype(np.int32),
            "anchor": anchors.view(np.int64),
            "hits": hits * batch["copies"].to_numpy()[row_indices],
        }
        yield pa.record_batch(pieces).filter(
            starts + window <= offsets[row_indices + 1]
        )


def _find_anchor_runs(
    data: np.ndarray,
    scan_start: int,
    boundaries: np.ndarray,
    window: int,
    anchor_length: int,
) -> tuple[np.ndarray, ...]:
    """Return the start, window count, anchor and anchor occurrence count of each run in a scan."""
    hashes = rolling_hashes(
        data[scan_start : scan_start + SCAN_BYTES + window - 1], anchor_length
    )
    position_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    covered_bytes = anchor_length
    while covered_bytes < window:
        step = min(covered_bytes - anchor_length + 1, window - covered_bytes)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered_bytes = covered_bytes + step

    is_boundary = np.zeros(len(minimizers), bool)
    is_boundary[
        boundaries[
            slice(
                *np.searchsorted(boundaries, [scan_start, scan_start + len(minimizers)])
            )
        ]
        - scan_start
    ] = True
    starts = np.flatnonzero(run_start_mask(minimizers) | is_boundary)
    anchors = hashes[minimizers[starts] & position_mask]
    # In periodic text the anchor position shifts every period. Merge these runs to limit row count.
    group_starts = np.flatnonzero(
        run_start_mask(anchors) | run_start_mask(starts // window) | is_boundary[starts]
    )
    window_counts = np.diff(starts[group_starts], append=len(minimizers))
    hits = np.diff(group_starts, append=len(starts))
    return starts[group_starts] + scan_start, window_counts, anchors[group_starts], hits


def _search_blocks(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Find repeats in pieces sorted by anchor, keeping all pieces of an anchor in the same block."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in slice_rows_by_bytes(batch["data"], BLOCK_BYTES):
            block = pa.concat_batches([*pending, batch[row_slice]])
            anchors = block["anchor"].to_numpy()
            last_anchor_start = int(np.searchsorted(anchors, anchors[-1]))
            pending = [block[last_anchor_start:]]
            if last_anchor_start:
                yield _search_block(block[:last_anchor_start], window)
    yield from (_search_block(block, window) for block in pending)


def _search_block(pieces: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = get_bytes_and_offsets(pieces["data"])
    # Terminate each piece with the sentinel 0. Windows that contain a sentinel get zero weight.
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    piece_starts = offsets[:-1] + np.arange(len(pieces))
    window_counts = np.diff(offsets) - window + 1
    weights = np.zeros(len(symbols), np.int64)
    weights[concat_ranges(piece_starts, window_counts)] = np.repeat(
        pieces["copies"].to_numpy(), window_counts
    )

    suffix_array = build_suffix_array(symbols, window)
    substring_ids = np.cumsum(
        build_lcp_array(symbols[suffix_array - 1], window) < window
    )
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[suffix_array] = (np.bincount(substring_ids, weights[suffix_array]) > 1)[
        substring_ids
    ]

    edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
    piece_indices = np.searchsorted(piece_starts, edges[::2], "right") - 1
    starts = edges[::2] - piece_starts[piece_indices]
    ends = edges[1::2] - piece_starts[piece_indices] + window - 1
    spans = pa.StructArray.from_arrays(
        np.array([starts, ends], np.int32), ["start", "end"]
    )
    row_indices, span_counts = np.unique(piece_indices, return_counts=True)
    span_lists = pa.ListArray.from_arrays(
        sizes_to_offsets(span_counts).astype(np.int32), spans
    )
    return (
        pieces.select(["piece", "size"])
        .take(row_indices)
        .append_column("spans", span_lists)
    )
