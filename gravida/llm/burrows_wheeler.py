"""Suffix array and bounded longest common prefix (LCP) array for one text block within a task."""

from __future__ import annotations

import numpy as np

from gravida.llm.arrays import run_start_mask, concat_ranges

# Two ranks and a position are packed into one 63-bit sort key, which limits the block size.
_INDEX_BITS = 21
MAX_SYMBOLS = 2**_INDEX_BITS

_SYMBOL_BITS = 9
_INITIAL_PREFIX_LENGTH = 4


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all rotations, sorted by at least the first ``depth`` symbols.

    Uses prefix doubling, re-sorting only the rows that are still tied in each iteration.
    """
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A block holds at most {MAX_SYMBOLS} symbols, not {size}")
    keys = np.zeros(size, np.int64)
    for shift in range(_INITIAL_PREFIX_LENGTH):
        keys = keys << _SYMBOL_BITS | np.roll(symbols, -shift)
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    rows = starts = np.arange(size)
    prefix_length = _INITIAL_PREFIX_LENGTH
    while True:
        packed = np.sort(keys << _INDEX_BITS | starts)
        suffix_array[rows] = starts = packed & (MAX_SYMBOLS - 1)
        is_run_start = run_start_mask(packed >> _INDEX_BITS)
        rank[starts] = np.maximum.accumulate(rows * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
        if prefix_length >= depth or not len(tied):
            return suffix_array
        rows, starts = rows[tied], starts[tied]
        keys = rank[starts] << _INDEX_BITS | rank.take(
            starts + prefix_length, mode="wrap"
        )
        prefix_length *= 2


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the LCP of each Burrows-Wheeler transform row with the previous row, up to ``limit``.

    Rows that share a prefix form an interval. Starting from the empty string, each iteration
    extends the current intervals backwards by every symbol that precedes them. A boundary first
    reached in iteration n has an LCP of n, and only those intervals are extended further (Beller,
    Gog, Ohlebusch and Schnattinger, 2013). Boundaries not reached after ``limit`` iterations are
    set to ``limit``.
    """
    size = len(bwt)
    symbol_order = np.argsort(bwt, kind="stable")
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[symbol_order] = np.arange(size)
    is_new_symbol = run_start_mask(bwt[symbol_order])
    prev_occurrence[symbol_order] = np.where(
        is_new_symbol, -1, np.roll(symbol_order, 1)
    )
    next_occurrence[symbol_order] = np.where(
        np.roll(is_new_symbol, -1), size, np.roll(symbol_order, -1)
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    for length in range(limit):
        widths = high - low
        rows = concat_ranges(low, widths)
        # A symbol's first and last occurrences in an interval map to the extended interval's ends.
        first_rows = rows.compress(prev_occurrence[rows] < np.repeat(low, widths))
        last_rows = rows.compress(next_occurrence[rows] >= np.repeat(high, widths))
        low = np.sort(lf_mapping[first_rows])
        high = np.sort(lf_mapping[last_rows]) + 1
        unvisited = np.flatnonzero(lcp.take(high) == limit)
        if not len(unvisited):
            break
        low, high = low[unvisited], high[unvisited]
        lcp[high] = length
    return lcp[:size]
