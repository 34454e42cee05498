"""An LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

Each text has one *label* per tree: the tree index followed by a few MinHash symbols. The sorted
labels represent the tries, and a trie node is the range of labels sharing a prefix. Two texts with
Jaccard similarity s share d symbols of a label with probability s ** d, so shorter prefixes
increase recall but also produce more false positives.

The search starts at the leaves and shortens the prefix one tree at a time. It stops once the
expected recall, given the similarity distribution measured on the corpus, reaches the target.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.llm.arrays import get_bytes_and_offsets
from gravida.llm.documents import KEY_TYPE
from gravida.llm.execution import salted_join, map_batches
from gravida.llm.expressions import indices
from gravida.sources.scratch import stored

log = logging.getLogger(__name__)

SYMBOL_DTYPE = np.dtype(">u2")

# Similarities estimated from signatures are lowered by this many standard errors.
SAFETY_FACTOR = 2


@dataclass(frozen=True)
class Forest:
    """An LSH forest, configured by its number of trees and of symbols per label."""

    trees: int = 32
    depth: int = 8

    def signatures(self, shingle_hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Compute each text's labels as one binary value, from concatenated shingle hashes."""
        values = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
        hashed = None
        labels = np.empty((len(offsets), self.trees, 1 + self.depth), SYMBOL_DTYPE)
        labels[:, :, 0] = np.arange(self.trees)
        for (tree, position), multiplier in np.ndenumerate(
            self._multipliers().astype(np.uint32)
        ):
            hashed = np.multiply(values, multiplier, out=hashed)
            labels[:, tree, 1 + position] = np.minimum.reduceat(hashed, offsets)
        return pa.array([signature.tobytes() for signature in labels], pa.binary())

    def shorten(
        self, similarities: np.ndarray, link_counts: np.ndarray, recall: float
    ) -> np.ndarray:
        """Return per-tree prefix lengths whose expected recall on the links reaches ``recall``."""
        lengths = np.full(self.trees, self.depth)
        while (
            np.average(_miss_probability(similarities, lengths), weights=link_counts)
            > 1 - recall
        ):
            if lengths.max() == 1:
                raise ValueError(
                    f"{self.trees} trees cannot reach a recall of {recall}"
                )
            lengths[lengths.argmax()] -= 1
        return lengths

    def shared_nodes(
        self, texts: DataFrame, threshold: float, recall: float
    ) -> tuple[DataFrame, np.ndarray]:
        """Bucket texts (``node``, ``signature``) to find pairs with similarity >= ``threshold``.

        Returns a row for each text and ``tree`` in which it shares its final prefix with another
        text, with the minimum node in that bucket as ``leader``. Also returns the prefix lengths.
        """
        min_lengths = self.shorten(np.array([threshold]), np.ones(1), recall)
        label_bytes = (1 + self.depth) * SYMBOL_DTYPE.itemsize
        labels = texts.select(
            "node",
            F.explode(_split_fixed_width("signature", label_bytes)).alias("label"),
        )
        # Range partitioning by label and node avoids skew even if a third of texts share a label.
        candidates = map_batches(
            labels.orderBy("label", "node"),
            partial(self._with_neighbours, shortest=min_lengths),
            f"node {KEY_TYPE}, label binary, tree int, matched int, twin {KEY_TYPE}",
        )
        candidates = stored(candidates)
        lengths = self.shorten(*self._measure(candidates, texts, threshold), recall)
        log.info(
            "Prefixes of %s symbols reach a recall of %s", lengths.tolist(), recall
        )

        length = F.lit(lengths.tolist())[F.col("tree")]
        prefix = F.substring("label", 1, (1 + length) * SYMBOL_DTYPE.itemsize).alias(
            "prefix"
        )
        entries = candidates.filter(F.col("matched") >= length).select(
            "node", "tree", prefix
        )
        buckets = entries.groupBy("prefix").agg(
            F.min("node").alias("leader"), F.count("*").alias("size")
        )
        members = salted_join(
            entries, stored(buckets.filter(F.col("size") > 1)), "prefix"
        )
        return members.select("node", "tree", "leader"), lengths

    def prefix_hashes(self, signatures: pa.Array) -> np.ndarray:
        """Return a hash of every prefix, indexed by ``[prefix length - 1, text, tree]``."""
        symbols = (
            get_bytes_and_offsets(signatures)[0]
            .view(SYMBOL_DTYPE)
            .reshape(-1, self.trees, 1 + self.depth)
        )
        return np.moveaxis(
            np.cumsum(symbols[:, :, 1:] * self._multipliers(), axis=2), 2, 0
        ).copy()

    def _multipliers(self) -> np.ndarray:
        shape = (self.trees, self.depth)
        return np.random.default_rng(0).integers(
            2**64, size=shape, dtype=np.uint64
        ) | np.uint64(1)

    def _with_neighbours(
        self, batches: Iterator[pa.RecordBatch], shortest: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Drop sorted labels that are unique even at the shortest prefix, which is nearly all.

        A label's longest common prefix is always with an adjacent label. ``twin`` is the previous
        text if it has the same label. The first and last rows of a batch are always kept, since
        they cannot be compared with both neighbors.
        """
        for batch in batches:
            symbols = (
                get_bytes_and_offsets(batch["label"])[0]
                .view(SYMBOL_DTYPE)
                .reshape(-1, 1 + self.depth)
            )
            common_lengths = (
                np.logical_and.accumulate(symbols[1:] == symbols[:-1], axis=1).sum(
                    axis=1
                )
                - 1
            )
            match_lengths = np.maximum(
                np.append(self.depth, common_lengths),
                np.append(common_lengths, self.depth),
            )
            rows = np.flatnonzero(match_lengths >= shortest[symbols[:, 0]])
            previous_rows = pa.array(
                rows - 1, mask=np.append(0, common_lengths)[rows] < self.depth
            )
            yield pa.record_batch(
                {
                    "node": batch["node"].take(rows),
                    "label": batch["label"].take(rows),
                    "tree": symbols[rows, 0].astype(np.int32),
                    "matched": match_lengths[rows].astype(np.int32),
                    "twin": batch["node"].take(previous_rows),
                }
            )

    def _measure(
        self, candidates: DataFrame, texts: DataFrame, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate the similarity distribution of links from adjacent texts that share a leaf.

        Each pair is weighted by its inverse collision probability to account for pairs the leaves
        missed. One extra link at the threshold keeps the estimate conservative for a corpus with
        few pairs.
        """
        leaf_pairs = (
            candidates.filter(F.col("twin").isNotNull())
            .select("node", "twin")
            .distinct()
        )
        other_signatures = texts.select(
            F.col("node").alias("twin"), F.col("signature").alias("other")
        )
        signature_pairs = leaf_pairs.join(texts, "node").join(other_signatures, "twin")
        symbols = [
            _split_fixed_width(column, SYMBOL_DTYPE.itemsize)
            for column in ("signature", "other")
        ]
        n_equal = F.size(
            F.filter(
                F.zip_with(*symbols, lambda a, b: a == b), lambda is_equal: is_equal
            )
        )
        histogram = signature_pairs.groupBy(n_equal.alias("equal")).count().collect()

        equal_counts, pair_counts = np.array(histogram, float).reshape(-1, 2).T
        estimates = (equal_counts - self.trees) / (self.trees * self.depth)
        margin = SAFETY_FACTOR * np.sqrt(
            threshold * (1 - threshold) / (self.trees * self.depth)
        )
        similarities = np.maximum(estimates - margin, threshold)
        collision_probs = 1 - _miss_probability(
            similarities, np.full(self.trees, self.depth)
        )
        link_counts = pair_counts / collision_probs * (estimates + margin >= threshold)
        return np.append(similarities, threshold), np.append(link_counts, 1)


def find_first_collision_tree(
    prefix_hashes: np.ndarray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the tree in which each pair of texts first collides, or -1 if it never does."""
    trees = np.full(len(left), -1)
    pending = np.arange(len(left))
    for length in range(len(prefix_hashes), lengths.min() - 1, -1):
        level_hashes = prefix_hashes[length - 1]
        collisions = (level_hashes[left[pending]] == level_hashes[right[pending]]) & (
            lengths <= length
        )
        collided = collisions.any(axis=1)
        trees[pending[collided]], pending = (
            collisions.argmax(axis=1)[collided],
            pending[~collided],
        )
    return trees


def _miss_probability(similarities: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.prod(1 - similarities[:, None] ** lengths, axis=1)


def _split_fixed_width(column: str, width: int) -> Column:
    chunk_indices = indices((F.length(column) / width).cast("int"))
    return F.transform(
        chunk_indices, lambda i: F.substring(column, i * width + 1, width)
    )
