"""Exact hard negative mining on labelled vectors, for contrastive training.

Positives and negatives are both found by scoring every anchor against every row. Anchors and rows
are hash-partitioned into blocks by id, so frequent labels or vectors do not cause skew. Each pair
of blocks forms a tile of bounded size, which emits only its local top-k rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravida.llm.execution import prepare_workers
from gravida.llm.packed_products import PackedCandidates, norm_upper_bound
from gravida.operators.edits import deduplicate_keep_last
from gravida.session import shuffle_width
from gravida.sources.scratch import stored

# Target number of vector components per block, and maximum number of rows per anchor block.
BLOCK_COMPONENTS = 2**22
BLOCK_ANCHORS = 2**14

# Every tile emits its top-k rows regardless of its size, so blocks are not split below this size
# just to use idle tasks.
MIN_BLOCK_COMPONENTS = 2**16

# Approximate number of scores a tile computes at a time.
SCORE_BATCH_SIZE = 2**20

# Number of rows per block that are ranked first to estimate a pruning threshold.
PILOT_SAMPLE_ROWS = 2**11

_FULL_SCORE_RANGE = (-(2**63), 2**63 - 1)
_HIT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")


@dataclass(frozen=True)
class Mining:
    """Mining configuration: how many positives and negatives to find, and the negative score band.

    Each component ``x`` is quantized to the integer ``floor(scale * x)``. A negative must score
    between ``min_percent`` and ``max_percent`` of its positive's score, inclusive. Lower scores
    give no training signal, and higher scores are likely mislabelled positives.
    """

    positives: int = 5
    negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90
    scale: float = 256

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or self.min_percent > self.max_percent
        ):
            raise ValueError(
                "Mining needs a positive, a negative and a band between the percents"
            )

    def band(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum score allowed for a negative."""
        min_score = -(-self.min_percent * positive_score // 100)
        return min_score, self.max_percent * positive_score // 100


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, mining: Mining = Mining()
) -> DataFrame:
    """Mine training triplets from ``vec_id``, ``embedding`` and a ``label`` of any simple type.

    A row's score is its integer inner product with the anchor. Rows are ranked by descending score,
    with ties broken by smaller id. An anchor's positives are the top other rows with its label.
    Each positive is paired with the top rows of other labels within its score band, so a positive
    that scores below zero gets none. The result has ``anchor_id``, ``positive_id``, a 1-based
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the greatest label and vector. Shorter vectors are zero-padded.
    Other columns are ignored, and empty input gives an empty result. Raises if a component or
    score overflows 64 bits, since the result could not represent it.
    """
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < math.inf
    )
    finite_df = vectors.filter(is_finite).select(
        F.col("vec_id").cast("long"), "label", "embedding", is_anchor.alias("is_anchor")
    )
    rows = stored(
        deduplicate_keep_last(
            finite_df.dropna(subset=["vec_id", "label"]), ["vec_id"], ["label"]
        )
    )
    grid = _BlockGrid.of(rows)
    anchors = rows.filter("is_anchor")

    # When searching for positives, each anchor serves as its own placeholder positive.
    placeholder = F.struct(
        F.col("vec_id").alias("id"), F.lit(0).cast("long").alias("score")
    )
    positive_search = _TopKSearch(
        True, mining.positives, lambda _: _FULL_SCORE_RANGE, mining.scale
    )
    positives = grid.search(
        anchors.withColumn("positives", F.array(placeholder)), positive_search
    )
    positives_by_anchor = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias(
            "positives"
        )
    )
    negative_search = _TopKSearch(False, mining.negatives, mining.band, mining.scale)
    return grid.search(
        anchors.join(stored(positives_by_anchor), "vec_id"), negative_search
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


@dataclass(frozen=True)
class _TopKSearch:
    """Search for the top ``count`` rows within the score ``band`` of each anchor-positive pair."""

    same_label: bool
    count: int
    band: Callable[[int], tuple[int, int]]
    scale: float

    def in_tile(self, anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """Return the top-k rows of one row block for each anchor-positive pair of one anchor block."""
        pairs = []
        hit_ids = [np.empty(0, np.int64)]
        hit_scores = [np.empty(0, np.int64)]
        rows = rows.sort_by("vec_id")
        ids = rows["vec_id"].to_numpy()
        anchor_ids = anchors["vec_id"].to_pylist()
        labels, anchor_labels = _encode_labels(rows["label"], anchors["label"])
        positives = anchors["positives"].to_pylist()
        pilot_indices = np.arange(min(len(ids), PILOT_SAMPLE_ROWS))

        def filter_eligible(indices: np.ndarray, anchor_idx: int) -> np.ndarray:
            label_matches = labels[indices] == anchor_labels[anchor_idx]
            return indices[
                (label_matches == self.same_label)
                & (ids[indices] != anchor_ids[anchor_idx])
            ]

        for anchor_idx, scores in enumerate(self._scores(anchors, rows)):
            bands = [self.band(positive["score"]) for positive in positives[anchor_idx]]
            threshold = _estimate_pruning_threshold(
                scores[filter_eligible(pilot_indices, anchor_idx)], bands, self.count
            )
            indices = filter_eligible(np.flatnonzero(scores >= threshold), anchor_idx)
            for positive, band in zip(positives[anchor_idx], bands):
                top_indices = indices[
                    _top_k_in_range(scores[indices], *band, self.count)
                ]
                pairs.append(
                    (anchor_ids[anchor_idx], positive["id"], positive["score"])
                )
                hit_ids.append(ids[top_indices])
                hit_scores.append(scores[top_indices])
        repeated_pairs = (
            np.array(pairs, np.int64)
            .reshape(-1, 3)
            .repeat([*map(len, hit_ids[1:])], axis=0)
        )
        columns = [
            *repeated_pairs.T,
            np.concatenate(hit_ids),
            np.concatenate(hit_scores),
        ]
        return pa.table(columns, _HIT_COLUMNS)

    def _scores(self, anchors: pa.Table, rows: pa.Table):
        if not (len(anchors) and len(rows)):
            return
        embeddings = [table["embedding"].combine_chunks() for table in (anchors, rows)]
        # Components beyond the longest vector of either side would only be multiplied by zero.
        shared_dims = min(
            pc.max(pc.list_value_length(vectors)).as_py() for vectors in embeddings
        )
        queries, candidates = (
            _quantize(vectors, max(shared_dims, 1), self.scale)
            for vectors in embeddings
        )
        packed = PackedCandidates(candidates, norm_upper_bound(queries))
        batch_size = max(SCORE_BATCH_SIZE // len(rows), 1)
        for start in range(0, len(queries), batch_size):
            yield from packed.scores(queries[start : start + batch_size])


@dataclass(frozen=True)
class _BlockGrid:
    """The candidate rows, and the number of blocks that anchors and rows are partitioned into."""

    rows: DataFrame
    anchor_blocks: int
    row_blocks: int

    @classmethod
    def of(cls, rows: DataFrame) -> _BlockGrid:
        """Build a grid of bounded blocks, with at least one tile per task if there is enough data."""
        row_size = F.size("embedding") + 1
        num_anchors, anchor_components, total_components = rows.agg(
            F.count_if("is_anchor"),
            F.zeroifnull(F.sum(F.when(F.col("is_anchor"), row_size))),
            F.zeroifnull(F.sum(row_size)),
        ).first()
        anchor_blocks = math.ceil(
            max(num_anchors / BLOCK_ANCHORS, anchor_components / BLOCK_COMPONENTS, 1)
        )
        parallel_blocks = min(
            shuffle_width(rows.sparkSession) / anchor_blocks,
            total_components / MIN_BLOCK_COMPONENTS,
        )
        return cls(
            rows,
            anchor_blocks,
            math.ceil(max(total_components / BLOCK_COMPONENTS, parallel_blocks, 1)),
        )

    def search(self, anchors: DataFrame, search: _TopKSearch) -> DataFrame:
        """Return the top-k rows across all tiles per anchor-positive pair, with their ``rank``."""
        spark = anchors.sparkSession
        grid_width = F.lit(self.row_blocks).cast("long")
        last_tile = F.lit(self.anchor_blocks * self.row_blocks - 1)
        first_anchor_tile = (
            F.pmod(F.xxhash64("vec_id"), F.lit(self.anchor_blocks)) * grid_width
        )
        first_row_tile = F.pmod(F.xxhash64("vec_id"), grid_width)

        def replicate_to_tiles(df: DataFrame, tile_ids: Column):
            # Repartition explicitly: Spark coalesces by byte size, a poor proxy for compute cost.
            replicated_df = df.withColumn("tile", F.explode(tile_ids))
            return replicated_df.toDF(*replicated_df.columns).repartition(
                shuffle_width(spark), "tile"
            )

        prepare_workers(spark)
        tiles = (
            replicate_to_tiles(
                anchors,
                F.sequence(first_anchor_tile, first_anchor_tile + grid_width - 1),
            )
            .groupBy("tile")
            .cogroup(
                replicate_to_tiles(
                    self.rows, F.sequence(first_row_tile, last_tile, grid_width)
                ).groupBy("tile")
            )
        )
        hits = tiles.applyInArrow(
            lambda anchors, rows: search.in_tile(anchors, rows),
            ", ".join(f"{name} long" for name in _HIT_COLUMNS),
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            F.desc("score"), "vec_id"
        )
        ranked_df = hits.withColumn("rank", F.row_number().over(rank_window))
        return ranked_df.filter(F.col("rank") <= search.count)


def _encode_labels(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Encode labels as integers. Labels missing from the first column are encoded as -1."""
    known_labels = pc.unique(columns[0])
    return [
        pc.index_in(column, known_labels).fill_null(-1).to_numpy() for column in columns
    ]


def _quantize(vectors: pa.ListArray, dimensions: int, scale: float) -> np.ndarray:
    """Quantize vectors to an integer matrix, truncating or zero-padding them to ``dimensions``."""
    vectors = pc.list_slice(vectors, 0, dimensions)
    values = np.floor(
        vectors.flatten().cast(pa.float64(), safe=False).to_numpy() * scale
    )
    if np.abs(values).max(initial=0) >= 2.0**63:
        raise OverflowError(f"A component exceeds 64 bits at the scale {scale}")
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = values
    return matrix


def _estimate_pruning_threshold(
    sample_scores: np.ndarray, bands: list[tuple[int, int]], count: int
) -> int:
    """Use a sample to find a score below which no row can be in the top-k of any band.

    Take ``count`` sampled rows that exceed no band's upper bound. Any band that contains a
    lower-scoring row also contains all of them, so that row can be pruned.
    """
    lower_bounds, upper_bounds = zip(*bands)
    top_indices = _top_k_in_range(
        sample_scores, min(lower_bounds), min(upper_bounds), count
    )
    return (
        sample_scores[top_indices[-1]]
        if len(top_indices) == count
        else min(lower_bounds)
    )


def _top_k_in_range(
    scores: np.ndarray, min_score: int, max_score: int, count: int
) -> np.ndarray:
    """Return the indices of the top scores in an inclusive range, breaking ties by lower index."""
    indices = np.flatnonzero((scores >= min_score) & (scores <= max_score))
    if len(indices) > count:
        indices = indices[
            scores[indices] >= np.partition(scores[indices], -count)[-count]
        ]
    return indices[np.argsort(~scores[indices], kind="stable")[:count]]
