"""Detect benchmark contamination in documents using approximate string matching.

An excerpt of m characters has m - q + 1 q-grams, and each edit changes at most q of them. A copy
with up to e edits therefore shares at least m - q + 1 - q * e q-grams, which lie on e + 1 adjacent
diagonals (the q-gram lemma; Jokinen and Ukkonen, 1991). Shared q-grams are counted in overlapping
diagonal bands. Within each band that meets the bound, the same bound on trigrams gives candidate
start positions, and only those are aligned. The filter is lossless: every match within the edit
budget is found, regardless of its position.

Short items are filtered with a smaller q, so that at least one q-gram survives the allowed edits.

The benchmark is broadcast in blocks of bounded size and indexed on the workers. The search does not
shuffle document text.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.llm.arrays import (
    run_start_mask,
    iter_chunks,
    normalize_texts,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
)
from gravida.llm.documents import (
    KEY_TYPE,
    join_document_results,
    document_key,
    valid_utf8_text,
)
from gravida.llm.execution import map_batches
from gravida.sources.scratch import stored

log = logging.getLogger(__name__)

# Shorter items occur in ordinary text by chance, so a match is not evidence of contamination.
MIN_ITEM_CHARS = 20

MATCH_SCHEMA = f"key {KEY_TYPE}, item_id long, passage int, chars int, edits int"

CHUNK_BYTES = 2**20
SCAN_CHARS = 2**15
MAX_HITS_AT_ONCE = 2**21
BANDS_AT_ONCE = 2**9
INDEX_BATCH_SIZE = 2**20
MAX_SLOT_BITS = 24


class PassageIndex:
    """An inverted q-gram index over a block of benchmark passages.

    Matches excerpts of at least ``excerpt_chars`` characters. Shorter passages must match in full,
    as must all passages when ``excerpt_chars`` is not set.
    """

    def __init__(
        self,
        passages: Sequence[tuple],
        q: int,
        error_rate: float,
        excerpt_chars: int | None = None,
    ):
        item_ids, passage_numbers, texts = zip(*passages)
        self.item_ids = pa.array(item_ids, pa.int64())
        self.numbers = pa.array(passage_numbers, pa.int32())
        self.q = q
        self.error_rate = error_rate
        self.points = _to_code_points("".join(texts))
        self.lengths = np.array([*map(len, texts)], np.int32)
        self.firsts = sizes_to_offsets(self.lengths)[:-1]
        self.shortest = np.minimum(self.lengths, excerpt_chars or self.lengths)
        # Any longer excerpt splits into pieces in this range, one with an equal or lower edit rate.
        self.longest = np.minimum(self.lengths, 2 * self.shortest - 1)
        chars = np.arange(self.longest.max() + 1)
        self.budgets = _compute_max_edits(chars, error_rate)
        min_shared_qgrams = chars - q + 1 - q * self.budgets
        self.needed = np.array(
            [
                min_shared_qgrams[a:b].min()
                for a, b in zip(self.shortest, self.longest + 1)
            ]
        )
        if self.needed.min() < 1:
            raise ValueError(f"The edits could destroy every {q}-gram of a passage")
        # A band is two strides wide, so any e + 1 adjacent diagonals fit within a single band.
        self.stride_bits = int(self.budgets.max()).bit_length()
        self.band = 2 << self.stride_bits
        self.reach = int(self.lengths.max()) + self.band
        self.slot_bits = min(len(self.points).bit_length() + 3, MAX_SLOT_BITS)
        self.postings, self.slot_starts = self._postings()
        self.slot_used = self.slot_starts[1:] > self.slot_starts[:-1]

    def search(self, texts: list[str]) -> np.ndarray:
        """Return the text index, passage index, edits and length of matches in normalized texts.

        The best match for each text and passage is always included.
        """
        # Separators match nothing and are wide enough that no band or alignment spans two texts.
        padding = "\0" * self.reach
        separator = "\0" * 2 * self.band
        code_points = _to_code_points(padding + separator.join(texts) + padding)
        text_starts = (
            sizes_to_offsets([len(text) + len(separator) for text in texts])
            + self.reach
        )
        bands = np.hstack([*self._bands(code_points, 0, len(code_points))])
        matches = [np.empty((4, 0), np.int64)]
        for batch_start in range(0, bands.shape[1], BANDS_AT_ONCE):
            band_batch = bands[:, batch_start : batch_start + BANDS_AT_ONCE]
            passages, offsets, positions = self._starts(code_points, *band_batch)
            rows = (
                np.searchsorted(text_starts, positions + self.band * 3 // 2, "right")
                - 1
            )
            pair_ids = rows * len(self.lengths) + passages
            # Align each pair's best candidate first: after an exact match, the rest can be skipped.
            batch = np.unique(pair_ids, return_index=True)[1]
            pending = np.ones(len(pair_ids), bool)
            while len(batch):
                edits, chars = self._align(
                    code_points, passages[batch], offsets[batch], positions[batch]
                )
                matches.append(
                    np.array([rows[batch], passages[batch], edits, chars])[:, chars > 0]
                )
                pending[batch] = False
                pending &= ~np.isin(pair_ids, pair_ids[batch][edits == 0])
                batch = np.flatnonzero(pending)[:BANDS_AT_ONCE]
        return np.unique(np.hstack(matches), axis=1)

    def _postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the q-gram postings sorted by hash slot, and the start offset of each slot.

        The postings are updated in place, in batches, to avoid large temporary arrays.
        """
        passage_by_position = np.repeat(
            np.arange(len(self.lengths), dtype=np.int32), self.lengths
        )
        postings = np.flatnonzero(
            passage_by_position[self.q - 1 :]
            == passage_by_position[: len(passage_by_position) - self.q + 1]
        )
        batches = np.array_split(postings, math.ceil(len(postings) / INDEX_BATCH_SIZE))
        for batch in batches:
            batch |= (
                self._slots(self.points[batch[0] : batch[-1] + self.q])[
                    batch - batch[0]
                ]
                << 32
            )
        postings.sort()
        slot_starts = np.zeros(2**self.slot_bits + 1, np.int32)
        for batch in batches:
            np.add.at(slot_starts, (batch >> 32) + 1, np.int32(1))
            batch &= 0xFFFFFFFF
            passages = passage_by_position[batch].astype(np.int64)
            # Adding a text position to a posting gives the passage and the diagonal of that hit.
            batch[:] = (passages << 32) + self.reach - (batch - self.firsts[passages])
        return postings, np.cumsum(slot_starts, dtype=np.int32, out=slot_starts)

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        return (
            rolling_hashes(code_points, self.q) >> np.uint64(64 - self.slot_bits)
        ).view(np.int64)

    def _bands(
        self, code_points: np.ndarray, first: int, end: int
    ) -> Iterator[np.ndarray]:
        """Yield the passage and lowest diagonal of candidate bands for the range [first, end)."""
        if end - first <= SCAN_CHARS:
            slots = self._slots(code_points[first : end + self.reach])
            positions = np.flatnonzero(self.slot_used[slots])
            starts = self.slot_starts[slots[positions]]
            sizes = self.slot_starts[slots[positions] + 1] - starts
            if sizes.sum() <= MAX_HITS_AT_ONCE or end - first <= self.reach:
                hits = self.postings[concat_ranges(starts, sizes)] + np.repeat(
                    positions, sizes
                )
                bands = self._meeting_the_bound(hits)
                yield np.array([bands >> 32, (bands & 0xFFFFFFFF) + first - self.reach])
                return
        yield from self._bands(code_points, first, (first + end) // 2)
        yield from self._bands(code_points, (first + end) // 2, end)

    def _meeting_the_bound(self, hits: np.ndarray) -> np.ndarray:
        strides = np.sort(hits >> self.stride_bits)
        run_starts = np.flatnonzero(run_start_mask(strides))
        strides = strides[run_starts]
        counts = np.diff(run_starts, append=len(hits))
        min_hits = self.needed[strides >> (32 - self.stride_bits)]
        # A match can have all its hits in one stride but start or end in the previous stride.
        previous_strides = strides[counts >= min_hits] - 1
        counts[:-1] += counts[1:] * (np.diff(strides) == 1)
        return (
            np.union1d(strides[counts >= min_hits], previous_strides)
            << self.stride_bits
        )

    def _starts(
        self, code_points: np.ndarray, passages: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Return the passage, offset and minimum text position of candidate starts, best first."""
        lengths = self.lengths[passages, None]
        min_lengths = self.shortest[passages, None]
        width, overlap = lengths.max(), min(self.q, 3) - 1
        pattern = self.points.take(
            self.firsts[passages, None] + np.arange(width), mode="clip"
        )
        text = code_points.take(
            diagonals[:, None] + np.arange(width + self.band), mode="clip"
        )
        is_shared = np.zeros((len(passages), width - overlap), bool)
        for band_offset in range(self.band):
            char_matches = text[:, band_offset : band_offset + width] == pattern
            shifted = (
                char_matches[:, n : n + width - overlap] for n in range(overlap + 1)
            )
            is_shared |= reduce(np.logical_and, shifted)

        # Cumulative count of trigrams missing from the band, and its excess over the edit budget.
        offsets = np.arange(width - overlap + 1)
        max_miss_rate = (overlap + 1) * self.error_rate
        misses = np.pad(np.cumsum(~is_shared, axis=1, dtype=np.int32), ((0, 0), (1, 0)))
        excess = misses - max_miss_rate * offsets
        end_excess = np.where(offsets <= lengths - overlap, excess, np.inf)
        suffix_min = np.minimum.accumulate(end_excess[:, ::-1], axis=1)[:, ::-1]
        ends = np.minimum(offsets + min_lengths - overlap, width - overlap)
        min_excess = np.take_along_axis(suffix_min, ends, axis=1) - excess
        within_budget = min_excess <= overlap * max_miss_rate + 1e-6
        bands, starts = np.nonzero(within_budget & (offsets + min_lengths <= lengths))
        order = np.argsort(misses[bands, ends[bands, starts]] - misses[bands, starts])
        return np.array([passages[bands], starts, diagonals[bands] + starts])[:, order]

    def _align(
        self,
        code_points: np.ndarray,
        passages: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the banded edit distance and length of the best excerpt from each start.

        The length is 0 if no excerpt matches.
        """
        min_lengths = self.shortest[passages]
        band_offsets = np.arange(self.band, dtype=np.int32)[:, None]
        max_lengths = np.minimum(
            self.longest[passages], self.lengths[passages] - offsets
        )
        text = code_points.take(
            positions + np.arange(max_lengths.max() + self.band)[:, None], mode="clip"
        )
        costs = np.zeros((self.band, len(passages)), np.int32)
        pattern_starts = self.firsts[passages] + offsets
        edits = np.ones_like(passages)
        chars = np.zeros_like(passages)
        for row in range(max_lengths.max()):
            pattern_chars = self.points.take(pattern_starts + row, mode="clip")
            next_costs = costs + (text[row : row + self.band] != pattern_chars)
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            # Each insertion moves up one diagonal at a cost of one, computed as a running minimum.
            costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            length, min_edits = row + 1, costs.min(axis=0)
            is_match = (
                (min_lengths <= length)
                & (length <= max_lengths)
                & (min_edits <= self.budgets[length])
            )
            is_better = is_match & (min_edits * chars < edits * length)
            edits[is_better], chars[is_better] = min_edits[is_better], length
        return edits, chars


@dataclass(frozen=True)
class _PassageBlock:
    """A broadcast block of passages. Each worker indexes it once, grouped by largest usable q."""

    passages: pa.Table
    q: int
    error_rate: float
    excerpt_chars: int

    @cached_property
    def indexes(self) -> list[PassageIndex]:
        @cache
        def compute_max_q(length: int) -> int:
            chars = np.arange(min(length, self.excerpt_chars), length + 1)
            return int(
                (chars // (_compute_max_edits(chars, self.error_rate) + 1)).min(
                    initial=self.q
                )
            )

        passages_by_q = defaultdict(list)
        for passage in zip(*self.passages.to_pydict().values()):
            passages_by_q[compute_max_q(len(passage[-1]))].append(passage)
        return [
            PassageIndex(passages_by_q[q], q, self.error_rate, self.excerpt_chars)
            for q in passages_by_q
        ]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    error_rate: float = 0.1,
    q: int = 8,
    passage_chars: int = 80,
    block_chars: int = 2**24,
) -> DataFrame:
    """Find the passages of ``benchmark`` (``item_id``, ``text``) that occur in each document.

    Both sides are normalized to lowercase letters and digits, with other characters collapsed to a
    single space. Any excerpt of at least ``passage_chars`` can match, at any offset in its item;
    shorter items must match in full. A match may have up to ``error_rate`` edits per character,
    rounded down. Items that are null or have no letters or digits never match. ``q`` is the q-gram
    length, reduced for items that require it, and only affects performance.

    Returns the document ``key``, ``item_id``, ``passage`` number, and the ``chars`` and ``edits``
    of the best-matching excerpt. Documents are scanned once per ``block_chars`` characters of
    passages, and each worker needs about 17 bytes per character in a block.
    """
    if not (q > 0 and passage_chars > 0 and 0 <= error_rate < 1 / 3):
        raise ValueError(
            "q and passage_chars must be positive, and error_rate under a third"
        )
    spark = docs.sparkSession
    items = benchmark.select(
        F.col("item_id").cast("long"), valid_utf8_text().alias("text")
    )
    split_items = partial(_split_into_passages, passage_chars=passage_chars)
    passages = stored(
        map_batches(
            items, split_items, "item_id long, passage int, text string"
        ).distinct()
    )
    num_blocks = math.ceil(
        passages.agg(F.zeroifnull(F.sum(F.length("text")))).first()[0] / block_chars
    )
    texts = docs.select(document_key(), valid_utf8_text().alias("text"))
    block_matches = []
    for block_id in range(num_blocks):
        block_passages = passages.filter(
            F.pmod(F.xxhash64(*passages.columns), num_blocks) == block_id
        )
        block = _PassageBlock(block_passages.toArrow(), q, error_rate, passage_chars)
        broadcast_block = spark.sparkContext.broadcast(block)
        block_matches.append(
            stored(
                map_batches(
                    texts,
                    partial(_search_passages, block=broadcast_block),
                    MATCH_SCHEMA,
                )
            )
        )
        broadcast_block.destroy()
    matches = reduce(
        DataFrame.union, block_matches or [spark.createDataFrame([], MATCH_SCHEMA)]
    )
    best_match = F.min(F.struct(F.col("edits") / F.col("chars"), "chars", "edits"))
    return matches.groupBy("key", "item_id", "passage").agg(
        best_match["chars"].alias("chars"), best_match["edits"].alias("edits")
    )


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_item_chars: int = MIN_ITEM_CHARS,
    **options,
) -> DataFrame:
    """Add the ``contaminated``, ``n_items`` and ``edit_rate`` columns to each document.

    ``n_items`` is the number of benchmark items matched. ``edit_rate`` is the lowest number of
    edits per character, or null for a clean document. Null and empty texts are clean. Items shorter
    than ``min_item_chars`` are unreliable evidence and are excluded: their count is logged as a
    warning, and ``build_short_item_report`` lists them. ``options`` are passed to
    ``find_benchmark_matches``.
    """
    short_items, eligible_items = _split_by_length(benchmark, min_item_chars)
    if num_excluded := short_items.count():
        log.warning("%d benchmark items are too short to flag a document", num_excluded)
    match_stats = (
        find_benchmark_matches(docs, eligible_items, **options)
        .groupBy("key")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            F.min(F.col("edits") / F.col("chars")).alias("edit_rate"),
        )
    )

    def build_result_columns(stats: Column) -> dict[str, Column]:
        return {
            "contaminated": stats.isNotNull(),
            "n_items": F.zeroifnull(stats["n_items"]),
            "edit_rate": stats["edit_rate"],
        }

    return join_document_results(docs, match_stats, build_result_columns)


def build_short_item_report(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_item_chars: int = MIN_ITEM_CHARS,
    **options,
) -> DataFrame:
    """Return ``item_id``, ``chars`` and ``n_documents`` for items too short to flag a document.

    ``n_documents`` counts the distinct documents containing the item, by the usual matching rules.
    """
    short_items, _ = _split_by_length(benchmark, min_item_chars)
    matches = (
        find_benchmark_matches(docs, short_items, **options)
        .select("item_id", "key")
        .distinct()
    )
    items_and_matches = short_items.unionByName(matches, allowMissingColumns=True)
    return items_and_matches.groupBy("item_id").agg(
        F.max(F.length("text")).alias("chars"), F.count("key").alias("n_documents")
    )


def _split_by_length(benchmark: DataFrame, chars: int) -> tuple[DataFrame, DataFrame]:
    """Normalize the items and split them into those shorter than ``chars`` and the rest."""

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, CHUNK_BYTES):
            yield chunk.set_column(
                1, "text", pa.array(normalize_texts(chunk["text"], keep_digits=True))
            )

    items = benchmark.select(
        F.col("item_id").cast("long"), valid_utf8_text().alias("text")
    )
    items = stored(map_batches(items, normalize_batches, "item_id long, text string"))
    return items.filter(F.length("text") < chars), items.filter(
        F.length("text") >= chars
    )


def _compute_max_edits(chars: np.ndarray, error_rate: float) -> np.ndarray:
    return np.floor(np.round(chars * error_rate, 9)).astype(np.int32)


def _split_into_passages(
    batches: Iterator[pa.RecordBatch], passage_chars: int
) -> Iterator[pa.RecordBatch]:
    """Split normalized items into overlapping passages.

    The overlap ensures that any excerpt shorter than twice ``passage_chars`` fits in one passage.
    """
    stride = 2 * passage_chars
    for items in iter_chunks(batches, CHUNK_BYTES):
        passages = []
        for row, text in enumerate(normalize_texts(items["text"], keep_digits=True)):
            starts = (
                range(0, max(len(text) - passage_chars, 0) + 1, stride) if text else ()
            )
            passages += [
                (row, n, text[start : start + 2 * stride - 2])
                for n, start in enumerate(starts)
            ]
        if passages:
            rows, passage_numbers, texts = map(pa.array, zip(*passages))
            columns = [
                items["item_id"].take(rows),
                passage_numbers.cast(pa.int32()),
                texts,
            ]
            yield pa.record_batch(columns, names=["item_id", "passage", "text"])


def _search_passages(
    batches: Iterator[pa.RecordBatch], block: Broadcast
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        texts = normalize_texts(chunk["text"], keep_digits=True)
        for index in block.value.indexes:
            rows, passages, edits, chars = index.search(texts)
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(rows),
                    "item_id": index.item_ids.take(passages),
                    "passage": index.numbers.take(passages),
                    "chars": chars.astype(np.int32),
                    "edits": edits.astype(np.int32),
                }
            )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)
