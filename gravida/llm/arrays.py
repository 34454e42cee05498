"""Vectorized NumPy helpers for Arrow text columns that avoid per-character Python loops."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of several texts: distinct words, flat ids and counts per text."""

    distinct: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the raw bytes and value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_rows_by_bytes(column: pa.Array, target_bytes: int) -> list[slice]:
    """Return row slices of about ``target_bytes`` each. Larger values are never split."""
    starts = get_bytes_and_offsets(column)[1][:-1] + np.arange(len(column))
    boundaries = [
        *np.flatnonzero(run_start_mask(starts // target_bytes)).tolist(),
        len(column),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks with about ``target_bytes`` of ``text`` each."""
    for batch in batches:
        yield from (
            batch[rows] for rows in slice_rows_by_bytes(batch["text"], target_bytes)
        )


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values, computed by doubling."""
    hashes = (values.astype(np.uint64) + np.uint64(1)) * GOLDEN_RATIO_64
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        mixed = hashes[:-step] >> np.uint64(29)
        mixed ^= hashes[:-step]
        mixed *= GOLDEN_RATIO_64
        mixed += hashes[step:]
        hashes, window_size = mixed, window_size + step
    return hashes


def dictionary_encode_words(word_lists: pa.Array) -> EncodedWords:
    """Dictionary-encode the non-empty strings in a list column."""
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())
    encoded = words.filter(pa.array(non_empty)).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.diff(sizes_to_offsets(non_empty)[offsets]),
    )


def normalize_texts(texts: pa.Array, *, keep_digits: bool) -> list[str]:
    """Lowercase texts, keeping only single-space-separated runs of letters (optionally digits)."""
    strings = texts.to_pylist()
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    code_points = _build_normalization_table(keep_digits).take(code_points)
    keep_mask = (code_points != SPACE) | run_start_mask(code_points)
    offsets = sizes_to_offsets([len(string) for string in strings])
    offsets = (offsets - np.searchsorted(np.flatnonzero(~keep_mask), offsets)).tolist()
    joined = code_points[keep_mask].tobytes().decode("utf-32-le")
    return [joined[start:end].strip(" ") for start, end in zip(offsets, offsets[1:])]


@cache
def _build_normalization_table(keep_digits: bool) -> np.ndarray:
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    characters = table.copy().view("U1")
    for code_point in np.flatnonzero(np.strings.istitle(characters)):
        table[code_point] = ord(chr(code_point).lower()[0])
    is_word_char = np.strings.isalnum if keep_digits else np.strings.isalpha
    table[~is_word_char(characters)] = SPACE
    return table
