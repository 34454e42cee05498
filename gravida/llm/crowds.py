"""Two exact similarity bounds that resolve large candidate groups without enumerating pairs.

Large groups form around a passage that many texts quote, or around a text that is copied with small
edits. In the first case, most texts are *isolated nodes*: they have too many unique shingles to be
similar to any other text. In the second, most form a *clique*: they are so close to one consensus
shingle set that every pair must be similar. Both bounds run in time linear in the number of
candidates, which must be materialized with ``stored``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravida.llm.arrays import run_start_mask, iter_chunks
from gravida.llm.documents import KEY_TYPE
from gravida.llm.execution import salted_join, map_batches, map_groups
from gravida.llm.expressions import indices
from gravida.llm.shingles import build_shingle_hash_sets, build_shingle_id_sets
from gravida.sources.scratch import stored

CHUNK_BYTES = 2**20

# Texts sampled per group to build its consensus. Only affects how many pairs are resolved here.
CONSENSUS_SAMPLE_SIZE = 15


def find_isolated_nodes(
    candidates: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return each ``node`` whose ``text`` shares too few of its ``shingles`` to match any other.

    Hash collisions can only make a shingle look shared, so a text with a match is never returned.
    """
    partial_counts = map_batches(
        candidates.select("node", "text"),
        partial(_count_shingle_frequencies, width=width),
        f"shingle long, holders long, node {KEY_TYPE}",
    )
    # The node is only used for shingles found in one text, so its fields can be aggregated
    # independently as plain numbers.
    owner_node = F.struct(
        *[F.min(f"node.{name}").alias(name) for name in ("id", "text_hash")]
    )
    frequencies = partial_counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), owner_node.alias("node")
    )
    unique_counts = (
        frequencies.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    node_stats = unique_counts.join(candidates.select("node", "shingles"), "node")
    size = F.col("shingles")
    is_isolated = (
        size - F.col("own")
    ) * threshold.denominator < size * threshold.numerator
    return stored(node_stats.filter(is_isolated).select("node"))


def find_clique_links(
    candidates: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return each clique ``node``, the clique's minimum node as ``parent``, and a ``links`` count.

    ``links`` counts the copies of the clique's other texts. ``candidates`` has one row per distinct
    ``text``, with its number of ``copies``, its group's ``leader``, ``size`` and ``blocks``, and
    its ``block`` within that group. Groups with the same consensus share a clique.
    """
    # Sample fewer texts when they are long, so that the sample is never larger than a block.
    sample_size = F.least(
        F.lit(CONSENSUS_SAMPLE_SIZE), F.ceil(F.col("size") / F.col("blocks"))
    )
    sample_buckets = candidates.groupBy(
        "leader", F.pmod(F.xxhash64("node"), sample_size)
    )
    sample = candidates.join(
        sample_buckets.agg(F.min("node").alias("node")), "node", "left_semi"
    )
    replication_cols = {
        "block": F.explode(indices(F.col("blocks"))),
        "votes": F.lit(True),
    }
    near_consensus = map_groups(
        candidates.withColumn("votes", F.lit(False)).unionByName(
            sample.withColumns(replication_cols)
        ),
        ["leader", "block"],
        partial(_find_texts_near_consensus, threshold=threshold, width=width),
        f"node {KEY_TYPE}, copies long, consensus binary",
    )
    near_consensus = stored(near_consensus)
    cliques = near_consensus.groupBy("consensus").agg(
        F.min("node").alias("parent"),
        F.sum("copies").alias("total"),
        F.count("*").alias("size"),
    )
    members = salted_join(near_consensus, stored(cliques), "consensus")
    link_count = F.col("total") - F.col("copies")
    return stored(members.select("node", "parent", link_count.alias("links")))


def _count_shingle_frequencies(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        hashes, row_indices = build_shingle_hash_sets(chunk["text"], width)
        run_starts = np.flatnonzero(run_start_mask(hashes))
        yield pa.record_batch(
            {
                "shingle": hashes[run_starts].view(np.int64),
                "holders": np.diff(run_starts, append=len(hashes)),
                "node": chunk["node"].take(row_indices[run_starts]),
            }
        )


def _find_texts_near_consensus(
    block: pa.Table, threshold: Fraction, width: int
) -> pa.Table:
    """Return texts within half the allowed pairwise difference of the consensus, with its digest.

    If two texts are missing d and e of the c consensus shingles and add a and b others, their
    intersection is at least c - d - e and their union at most c + a + b. They are therefore similar
    if (c - 2d) / (c + 2a) and (c - 2e) / (c + 2b) both meet the threshold.
    """
    (batch,) = block.combine_chunks().to_batches()
    is_sample = batch["votes"].to_numpy(zero_copy_only=False)

    def select_majority(sample_shingles: np.ndarray) -> np.ndarray:
        distinct, counts = np.unique(sample_shingles, return_counts=True)
        return distinct[2 * counts > is_sample.sum()]

    shingles, row_indices = build_shingle_id_sets(batch["text"], width)
    consensus = select_majority(shingles[is_sample[row_indices]])
    num_shared = np.bincount(
        row_indices[np.isin(shingles, consensus)], minlength=len(batch)
    )
    num_missing = len(consensus) - num_shared
    num_extra = np.bincount(row_indices) - num_shared
    min_intersection = len(consensus) - 2 * num_missing
    max_union = len(consensus) + 2 * num_extra
    is_near = (
        min_intersection * threshold.denominator >= max_union * threshold.numerator
    )

    hashes, _ = build_shingle_hash_sets(batch["text"].filter(is_sample), width)
    digest = hashlib.sha256(select_majority(hashes).tobytes()).digest()
    near_consensus = block.select(["node", "copies"]).filter(is_near & ~is_sample)
    return near_consensus.append_column(
        "consensus", pa.repeat(digest, len(near_consensus))
    )
