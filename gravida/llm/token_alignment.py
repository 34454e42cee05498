"""Align the tokens of two tokenizers and count id co-occurrences across a corpus.

Each token is a byte interval of the text prefixed with a space. The intervals of both tokenizers
are sorted by start offset and merged into groups: a new group begins when a start offset is at or
past the running maximum end offset. Within a group, every token of A is linked to every token of B.
Groups allow per-token scores to be transferred between models, and link counts map one vocabulary
to the other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravida.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
    slice_rows_by_bytes,
)
from gravida.llm.documents import (
    make_unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from gravida.llm.execution import prepare_workers
from gravida.llm.tokenizer_pair import TokenizerPair, Tokens
from gravida.operators.joins import lookup
from gravida.sources.scratch import stored

LINKS_TYPE = "array<struct<a_id: int, b_id: int, n: long>>"

ALIGNMENT_COLUMNS = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_groups": "array<int>",
    "b_groups": "array<int>",
    "n_a": "long",
    "n_b": "long",
    "n_groups": "long",
    "groups": "string",
    "links": LINKS_TYPE,
}

# Approximate size in bytes of each chunk of texts aligned at once.
CHUNK_BYTES = 2**20

# Maximum number of id pairs whose counts are broadcast. The most frequent pairs are chosen.
MAX_BROADCAST_PAIRS = 2**18


def with_alignment(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    columns: Sequence[str] = tuple(ALIGNMENT_COLUMNS),
) -> DataFrame:
    """Add token alignment columns. Only the requested columns are computed:

    - ``a_ids`` and ``b_ids``: each tokenizer's token ids, with their counts in ``n_a`` and ``n_b``.
    - ``a_groups`` and ``b_groups``: each token's zero-based group, with the total in ``n_groups``.
    - ``groups``: the ids by group, serialized as ``a1,a2|b1;a3|b2,b3``.
    - ``links``: the sorted linked pairs of ``a_id`` and ``b_id``, each with its link count ``n``.

    A text has no tokens if it is null, empty or invalid UTF-8, or if it does not round-trip through
    both tokenizers. Its arrays and ``groups`` are then empty and its counts are 0. Special token
    strings are treated as plain text. Rows are aligned independently, and document ids are ignored.
    """
    prepare_workers(docs.sparkSession)
    tokenizers_bc = docs.sparkSession.sparkContext.broadcast(tokenizers)
    names = list(columns)

    @F.arrow_udf(
        f"struct<{', '.join(f'{name}: {ALIGNMENT_COLUMNS[name]}' for name in names)}>"
    )
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def align_chunk(texts: pa.Array) -> pa.Array:
            alignment = Alignment(*tokenizers_bc.value.encode(texts))
            return pa.StructArray.from_arrays(
                [alignment.column(name) for name in names], names
            )

        for texts in batches:
            yield pa.concat_arrays(
                [
                    align_chunk(texts[rows])
                    for rows in slice_rows_by_bytes(texts, CHUNK_BYTES)
                ]
            )

    valid_text = F.coalesce(F.try_validate_utf8(text_or_empty()), F.lit(""))
    return with_struct_fields(docs, align(valid_text), *names)


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the rows whose ``links`` contain each (``a_id``, ``b_id``) pair, as ``n_documents``.

    ``is_best`` flags the pairs with the highest count for their ``a_id``, including ties.
    Duplicate rows are counted separately.
    """
    links_df = aligned_df.select(F.inline("links"))
    counts_df = links_df.groupBy("a_id", "b_id").agg(F.count("*").alias("n_documents"))
    # Each window partition is bounded: it has at most one row per id in B's vocabulary.
    max_count = F.max("n_documents").over(Window.partitionBy("a_id"))
    return counts_df.withColumn("is_best", F.col("n_documents") == max_count)


def score_links(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Replace ``links`` with the per-document totals ``n_links``, ``n_best`` and ``count_sum``.

    ``n_best`` counts the links flagged ``is_best``, and ``count_sum`` sums the links' corpus
    counts. Pairs missing from ``counts_df`` count as 0. Frequent pairs, which make up nearly all
    links, use a broadcast lookup; only rare pairs need a shuffle join. ``counts_df`` is read
    several times, so it should be materialized.
    """
    spark = aligned_df.sparkSession
    struct_col = make_unique_column_name(aligned_df, "_scored")
    prepare_workers(spark)
    frequent_pairs_bc = spark.sparkContext.broadcast(_FrequentPairs(counts_df))

    @F.arrow_udf(
        f"struct<n_links: long, n_best: long, count_sum: long, rare: {LINKS_TYPE}>"
    )
    def score(links: pa.Array) -> pa.Array:
        return frequent_pairs_bc.value.score(links)

    key_col = make_unique_column_name(aligned_df, "_key")
    rare_totals_col = make_unique_column_name(aligned_df, "_rest")
    scored_df = aligned_df.withColumn(struct_col, score("links")).drop("links")
    rare_links = F.col(struct_col)["rare"]
    # Documents with the same rare links share a join key, so their counts are joined only once.
    digest = F.unhex(F.sha2(F.to_json(rare_links), 256))
    scored_df = stored(
        scored_df.withColumn(key_col, F.when(F.size(rare_links) > 0, digest))
    )
    with_rare_df, frequent_only_df = (
        scored_df.filter(predicate(key_col)) for predicate in (F.isnotnull, F.isnull)
    )

    rare_links_df = (
        with_rare_df.select(key_col, F.inline(rare_links))
        .distinct()
        .join(counts_df, ["a_id", "b_id"])
    )
    rare_totals_df = rare_links_df.groupBy(key_col).agg(
        F.struct(
            F.sum(F.col("n") * F.col("is_best").cast("long")).alias("n_best"),
            F.sum(F.col("n") * F.col("n_documents")).alias("count_sum"),
        ).alias(rare_totals_col)
    )
    packed_df = with_rare_df.select(key_col, F.struct("*").alias(struct_col))
    joined_df = lookup(packed_df, rare_totals_df, key_col, "left").select(
        f"{struct_col}.*", rare_totals_col
    )
    combined_df = joined_df.union(
        frequent_only_df.withColumn(rare_totals_col, F.lit(None))
    )

    def sum_partials(name: str) -> Column:
        return F.col(struct_col)[name] + F.zeroifnull(F.col(rare_totals_col)[name])

    score_columns = {
        "n_links": F.col(struct_col)["n_links"],
        **{name: sum_partials(name) for name in ("n_best", "count_sum")},
    }
    return combined_df.withColumns(score_columns).drop(
        struct_col, key_col, rare_totals_col
    )


def coalesce_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return each interval's group index, grouping intervals that overlap transitively."""
    order = np.lexsort([starts])
    running_max_end = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order[1:]] >= running_max_end[:-1])
    return groups


class Alignment:
    """Alignment groups for two encodings of the same concatenated texts."""

    def __init__(self, a: Tokens, b: Tokens):
        self._a, self._b = a, b
        ends = np.concatenate([np.cumsum(a.sizes), np.cumsum(b.sizes)])
        groups = coalesce_intervals(ends - np.concatenate([a.sizes, b.sizes]), ends)
        self._a_groups, self._b_groups = np.split(groups, [len(a.ids)])
        self._group_offsets = np.append(self._a_groups, groups.max(initial=-1) + 1)[
            a.offsets
        ]

    def column(self, name: str) -> pa.Array:
        """Build the named column from ``ALIGNMENT_COLUMNS``, with one value per text."""
        a, b = self._a, self._b
        builders = {
            "a_ids": lambda: _to_list_array(a.offsets, pa.array(a.ids)),
            "b_ids": lambda: _to_list_array(b.offsets, pa.array(b.ids)),
            "a_groups": lambda: self._numbered_within_texts(self._a_groups, a.offsets),
            "b_groups": lambda: self._numbered_within_texts(self._b_groups, b.offsets),
            "n_a": lambda: pa.array(np.diff(a.offsets)),
            "n_b": lambda: pa.array(np.diff(b.offsets)),
            "n_groups": lambda: pa.array(np.diff(self._group_offsets)),
            "groups": self._written,
            "links": self._links,
        }
        return builders[name]()

    @cached_property
    def _id_bits(self) -> int:
        return int(
            max(self._a.ids.max(initial=0), self._b.ids.max(initial=0))
        ).bit_length()

    def _numbered_within_texts(
        self, groups: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        local_groups = groups - np.repeat(self._group_offsets[:-1], np.diff(offsets))
        return _to_list_array(offsets, pa.array(local_groups, pa.int32()))

    def _written(self) -> pa.Array:
        a, b = self._a, self._b
        a_group_starts, b_group_starts = (
            sizes_to_offsets(np.bincount(g)) for g in (self._a_groups, self._b_groups)
        )
        ids = np.empty(len(a.ids) + len(b.ids), np.int32)
        ids[np.arange(len(a.ids)) + b_group_starts[self._a_groups]] = a.ids
        ids[np.arange(len(b.ids)) + a_group_starts[self._b_groups + 1]] = b.ids
        separators = pa.array([",", "|", ";", ""])
        separator_indices = np.zeros(len(ids) + 1, np.int8)
        separator_indices[a_group_starts[1:] + b_group_starts[:-1]] = 1
        separator_indices[a_group_starts + b_group_starts] = 2
        separator_indices[a.offsets + b.offsets] = 3
        id_strings = pa.array(ids).cast(pa.string())
        entries = pc.binary_join_element_wise(
            separators.take(separator_indices[:-1]), id_strings, ""
        )
        return pc.binary_join(_to_list_array(a.offsets + b.offsets, entries), "")

    def _links(self) -> pa.Array:
        """Count the links per id pair in each text.

        Duplicate ids within a group are aggregated before the cross product, because a long run of
        one character can form a single large group.
        """
        bits = self._id_bits
        num_texts = len(self._a.offsets) - 1
        mask = (1 << bits) - 1
        a_keys, a_counts = np.unique(
            self._a_groups << bits | self._a.ids, return_counts=True
        )
        b_keys, b_counts = np.unique(
            self._b_groups << bits | self._b.ids, return_counts=True
        )
        groups = a_keys >> bits
        b_sizes = np.bincount(b_keys >> bits)
        b_indices = concat_ranges(sizes_to_offsets(b_sizes)[groups], b_sizes[groups])

        text_indices = np.repeat(np.arange(num_texts), np.diff(self._group_offsets))[
            groups
        ]
        keys = (
            np.repeat((text_indices << bits | a_keys & mask) << bits, b_sizes[groups])
            | b_keys[b_indices] & mask
        )
        weights = np.repeat(a_counts, b_sizes[groups]) * b_counts[b_indices]
        order = np.argsort(keys)
        run_starts = np.flatnonzero(run_start_mask(keys[order]))
        keys = keys[order[run_starts]]
        totals = np.add.reduceat(weights[order], run_starts)
        fields = [
            (keys >> bits & mask).astype(np.int32),
            (keys & mask).astype(np.int32),
            totals,
        ]
        offsets = np.searchsorted(keys >> 2 * bits, np.arange(num_texts + 1))
        return _to_list_array(
            offsets, pa.StructArray.from_arrays(fields, ["a_id", "b_id", "n"])
        )


class _FrequentPairs:
    """Lookup table of counts for the most frequent id pairs.

    The count threshold is the smallest power of two that keeps the table small enough to broadcast.
    """

    def __init__(self, counts_df: DataFrame):
        magnitude = F.length(F.bin("n_documents")).alias("magnitude")
        min_bit_length, total_pairs = math.inf, 0
        for bit_length, num_pairs in sorted(
            counts_df.groupBy(magnitude).count().collect(), reverse=True
        ):
            if (total_pairs := total_pairs + num_pairs) > MAX_BROADCAST_PAIRS:
                break
            min_bit_length = bit_length
        table = counts_df.filter(magnitude >= min_bit_length).toArrow()
        keys = _pack_pair_keys(table["a_id"], table["b_id"])
        order = np.argsort(keys)
        # Append a sentinel larger than any key so that searchsorted always returns a valid index.
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._counts = np.append(table["n_documents"].to_numpy()[order], 0)
        self._is_best = np.append(table["is_best"].to_numpy()[order], False).astype(
            bool
        )

    def score(self, link_lists: pa.ListArray) -> pa.StructArray:
        """Return each list's link count, partial sums over frequent pairs, and rare links."""
        links = link_lists.flatten()
        offsets = sizes_to_offsets(pc.list_value_length(link_lists).to_numpy())
        keys = _pack_pair_keys(links.field("a_id"), links.field("b_id"))
        link_counts = links.field("n").to_numpy()
        indices = np.searchsorted(self._keys, keys)
        is_rare = self._keys[indices] != keys
        indices[is_rare] = -1
        terms = (
            link_counts,
            link_counts * self._is_best[indices],
            link_counts * self._counts[indices],
        )
        sums = [np.diff(sizes_to_offsets(term)[offsets]) for term in terms]
        rare_links = _to_list_array(
            sizes_to_offsets(is_rare)[offsets], links.filter(pa.array(is_rare))
        )
        return pa.StructArray.from_arrays(
            [*sums, rare_links], ["n_links", "n_best", "count_sum", "rare"]
        )


def _pack_pair_keys(a_ids: pa.Array, b_ids: pa.Array) -> np.ndarray:
    return a_ids.to_numpy().astype(np.int64) << 32 | b_ids.to_numpy()


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
