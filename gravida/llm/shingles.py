"""Vectorized word shingling (n-grams) and Jaccard matching over Arrow text arrays.

Text is lowercased and split on whitespace. A text shorter than the shingle width produces a single
shingle, and a text with no words produces none.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gravida.llm.arrays import (
    EncodedWords,
    run_start_mask,
    sizes_to_offsets,
    concat_ranges,
    rolling_hashes,
    dictionary_encode_words,
)

SHINGLE_BATCH_SIZE = 2**11


def shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened 64-bit shingle hashes, indices of texts with shingles, and their counts."""
    words = _words(texts)
    row_indices = np.flatnonzero(words.counts)
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    padded, starts, counts = _build_shingle_layout(
        word_hashes[words.ids], words.counts[row_indices], width
    )
    return rolling_hashes(padded, width)[starts], row_indices, counts


def build_shingle_hash_sets(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle hash, text index) pairs. Hashes are stable across tasks."""
    hashes, row_indices, counts = shingle_hashes(texts, width)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    text_indices = np.repeat(row_indices, counts)[order]
    is_first = run_start_mask(hashes) | run_start_mask(text_indices)
    return hashes[is_first], text_indices[is_first]


def build_shingle_id_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (shingle ID, text index) pairs. Every text must contain a word.

    Unlike hashes, the IDs are collision-free but only valid within this call.
    """
    words = _words(texts)
    padded, starts, counts = _build_shingle_layout(
        words.ids.astype(np.int64) + 1, words.counts, width
    )
    base = len(words.distinct) + 1
    packed_keys = np.zeros(len(starts), np.int64)
    digits = [(padded[starts + offset], base) for offset in range(width)]
    for digit, radix in [
        *digits,
        (np.repeat(np.arange(len(texts)), counts), len(texts)),
    ]:
        if (int(packed_keys.max()) + 1) * radix >= 2**63:
            packed_keys = np.unique(packed_keys, return_inverse=True)[1]
        packed_keys = packed_keys * radix + digit
    packed_keys.sort()
    return np.divmod(packed_keys[run_start_mask(packed_keys)], len(texts))


def match_by_jaccard(
    texts: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
    width: int,
) -> np.ndarray:
    """Return a ``left`` by ``right`` mask of text pairs with Jaccard similarity >= ``threshold``."""
    shingle_ids, text_indices = build_shingle_id_sets(texts, width)
    set_sizes = np.bincount(text_indices, minlength=len(texts))
    is_first = run_start_mask(shingle_ids)
    is_shared = ~(is_first & np.append(is_first[1:], True))
    columns = np.cumsum(is_first[is_shared]) - 1
    text_indices = text_indices[is_shared]
    intersection = np.zeros((len(left), len(right)), np.int64)
    batch_offsets = [
        *np.flatnonzero(run_start_mask(columns // SHINGLE_BATCH_SIZE)),
        len(columns),
    ]
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        incidence = np.zeros(
            (len(texts), columns[end - 1] % SHINGLE_BATCH_SIZE + 1), np.float32
        )
        incidence[text_indices[start:end], columns[start:end] % SHINGLE_BATCH_SIZE] = 1
        intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
    union = set_sizes[left, None] + set_sizes[right] - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _words(texts: pa.Array) -> EncodedWords:
    return dictionary_encode_words(pc.utf8_split_whitespace(pc.utf8_lower(texts)))


def _build_shingle_layout(
    values: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Zero-pad short texts and return the values, shingle offsets and shingle count per text."""
    padded_lengths = np.maximum(word_counts, width)
    text_starts = sizes_to_offsets(padded_lengths)[:-1]
    shingle_counts = padded_lengths - width + 1
    padded = np.zeros(padded_lengths.sum(), values.dtype)
    padded[concat_ranges(text_starts, word_counts)] = values
    return padded, concat_ranges(text_starts, shingle_counts), shingle_counts
