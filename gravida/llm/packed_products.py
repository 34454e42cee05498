"""Exact integer inner products, packed several per multiplication using Kronecker substitution.

The same component of several candidates is biased to be non-negative and packed into separate bit
fields of one wide integer. Multiplying that by the anchor's component and summing over all
components leaves one inner product in each field. Intermediate carries and borrows between fields
cancel out, so a field only has to be wide enough for the final score, which the norms bound.
"""

from __future__ import annotations

import math

import numpy as np

WORD_BITS = 64

# Scores too wide for a machine word are packed into Python integers of about this size.
LONG_WORD_BITS = 4096


class PackedCandidates:
    """Integer vectors, bit-packed for inner products with anchors of norm <= ``anchor_norm``."""

    def __init__(self, candidates: np.ndarray, anchor_norm: int):
        self._count, dimensions = candidates.shape
        self._bound = norm_upper_bound(candidates) * anchor_norm
        self.field_bits = (2 * self._bound).bit_length()
        fits_uint64 = self.field_bits < WORD_BITS
        self._type = np.uint64 if fits_uint64 else object
        self.fields = (WORD_BITS if fits_uint64 else LONG_WORD_BITS) // self.field_bits
        self._shifts = (np.arange(self.fields) * self.field_bits).astype(self._type)[
            :, None
        ]
        self._bias = -int(candidates.min(initial=0))

        n_words = -(-self._count // self.fields)
        biased = np.zeros((self.fields * n_words, dimensions), self._type)
        biased[: self._count] = candidates.astype(self._type) + self._bias
        self._words = (
            biased.reshape(self.fields, n_words, -1) << self._shifts[:, None]
        ).sum(axis=0)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Return all anchor-candidate inner products. Raise OverflowError if one exceeds 64 bits."""
        anchors = anchors.astype(self._type)
        # Remove the bias from every field and offset its score into the range [0, 2 * bound].
        correction = self._bound - self._bias * anchors.sum(axis=1, keepdims=True)
        # This axis order keeps each packed row in cache while it is multiplied by all anchors.
        products = np.einsum("wd,ad->wa", self._words, anchors)
        packed_scores = np.add(
            products.T, correction * (1 << self._shifts).sum(), order="C"
        )
        fields = packed_scores[:, None] >> self._shifts
        fields &= (1 << self.field_bits) - 1
        fields -= self._bound
        return fields.reshape(len(anchors), -1)[:, : self._count].astype(np.int64)


def norm_upper_bound(vectors: np.ndarray) -> int:
    """Return a positive integer upper bound on the Euclidean norm of every row."""
    max_squared_norm = np.square(vectors, dtype=np.float64).sum(axis=1).max(initial=0)
    return math.floor(math.sqrt(max_squared_norm) * (1 + 1e-9)) + 1
