import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gravida.llm import hard_negatives
from gravida.llm.hard_negatives import Mining, mine_hard_negatives
from gravida.llm.packed_products import PackedCandidates, norm_upper_bound
from tests.llm.corpus import read_rows
from tests.support import get_physical_plan, rows

COLLIDING_COLUMNS = (
    "tile",
    "score",
    "rank",
    "is_anchor",
    "positives",
    "anchor_id",
    "a.b",
)


def make_vectors_df(spark, records, label_type=pa.int32()):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": label_type}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    return spark.createDataFrame(table).select(
        "*", *[F.lit(0).alias(name) for name in COLLIDING_COLUMNS]
    )


def reference_triplets(records, anchor_stride, config=Mining()):
    valid_records = [
        (vec_id, label, vector)
        for vec_id, vector, label in records
        if None not in (vec_id, vector, label, *(vector or ()))
        and all(map(math.isfinite, vector))
    ]
    by_id = {
        vec_id: (label, [math.floor(config.scale * x) for x in vector])
        for vec_id, label, vector in sorted(valid_records)
    }
    triplets = []
    for anchor, (label, query) in by_id.items():
        if anchor % anchor_stride:
            continue
        scores = {
            n: sum(a * b for a, b in zip(query, by_id[n][1]))
            for n in by_id
            if n != anchor
        }
        ranked = sorted(scores, key=lambda n: (-scores[n], n))
        for positive in [n for n in ranked if by_id[n][0] == label][: config.positives]:
            low, high = (
                config.min_percent * scores[positive],
                config.max_percent * scores[positive],
            )
            negatives = [
                n
                for n in ranked
                if by_id[n][0] != label and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(negatives[: config.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 62),
    st.integers(0, 62),
    st.integers(1, 9),
    st.integers(1, 40),
    st.randoms(),
)
def test_packed_products_are_exact_or_raise_on_overflow(
    anchor_bits, candidate_bits, dimensions, n_candidates, rng
):
    def random_matrix(n_rows, bits):
        bound = 2**bits
        return [
            [rng.randint(-bound, bound) for _ in range(dimensions)]
            for _ in range(n_rows)
        ]

    anchors = random_matrix(3, anchor_bits)
    candidates = random_matrix(n_candidates, candidate_bits)
    expected = [
        [sum(a * c for a, c in zip(row, candidate)) for candidate in candidates]
        for row in anchors
    ]
    packed = PackedCandidates(np.array(candidates), norm_upper_bound(np.array(anchors)))
    if all(-(2**63) <= score < 2**63 for row in expected for score in row):
        assert packed.scores(np.array(anchors)).tolist() == expected
    else:
        with pytest.raises(OverflowError):
            packed.scores(np.array(anchors))


def test_unit_vectors_are_packed_three_per_word():
    candidates = np.array([[256, 0], [-256, 0], [0, 256], [181, -182]])
    packed = PackedCandidates(candidates, norm_upper_bound(candidates))
    assert packed.fields == 3
    assert (packed.scores(candidates) == candidates @ candidates.T).all()


def test_matches_brute_force_on_sample(spark, sample):
    vectors_df = spark.read.parquet(f"{sample}/embeddings.parquet")
    triplets_df = mine_hard_negatives(vectors_df, F.col("vec_id") % 20 == 0)
    assert rows(triplets_df) == reference_triplets(
        read_rows(sample, "embeddings", "vec_id embedding label"), 20
    )
    assert "Cartesian" not in get_physical_plan(
        triplets_df
    ) and "NestedLoop" not in get_physical_plan(triplets_df)


def test_handles_ties_and_skew_across_many_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", 100)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    rng = random.Random(0)
    records = [
        (
            (n, [1.0, 1.0, 2.0], "hot")
            if n % 3 == 0
            else (
                n,
                [float(rng.randint(-2, 3)) for _ in range(3)],
                rng.choice(["a", "b", "hot"]),
            )
        )
        for n in range(-50, 250)
    ]
    config = Mining(positives=3, negatives=4, min_percent=-50, max_percent=100, scale=1)
    vectors_df = make_vectors_df(spark, records, pa.string())
    actual = rows(mine_hard_negatives(vectors_df, F.col("vec_id") % 10 == 0, config))
    assert actual == reference_triplets(records, 10, config) != []


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9)),
    st.lists(
        st.tuples(st.integers(-10, 10), st.integers(-10, 10)), min_size=1, max_size=4
    ),
    st.integers(0, 20),
    st.integers(1, 3),
)
def test_pruning_threshold_keeps_top_k_scores(scores, bands, pilot_size, k):
    threshold = hard_negatives._estimate_pruning_threshold(
        np.array(scores[:pilot_size], np.int64), bands, k
    )
    for low, high in bands:
        top_k = sorted(score for score in scores if low <= score <= high)[-k:]
        assert all(score >= threshold for score in top_k)


def test_matches_brute_force_when_blocks_exceed_pilot_sample(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "shuffle_width", lambda _: 1)
    rng = random.Random(2)
    size = 4 * hard_negatives.PILOT_SAMPLE_ROWS
    records = [
        (n, [rng.randint(-9, 9) / 256 for _ in range(3)], n % 7) for n in range(size)
    ]
    triplets_df = mine_hard_negatives(
        make_vectors_df(spark, records), F.col("vec_id") % 500 == 0
    )
    assert rows(triplets_df) == reference_triplets(records, 500) != []


def test_handles_edge_case_rows(spark):
    rng = random.Random(1)
    records = [
        (n, [rng.uniform(-0.2, 1) for _ in range(4)], n % 3) for n in range(20, 60)
    ]
    records += [
        *records[:3],
        (20, [0.5] * 4, 7),
        (None, [1.0] * 4, 0),
        (0, None, 0),
        (2, [1.0] * 4, None),
        (4, [1.0, None, 1.0, 1.0], 0),
        (6, [1.0, math.nan, 1.0, 1.0], 0),
        (8, [1.0, -math.inf, 1.0, 1.0], 0),
        (10, [], 1),
        (12, [0.0] * 4, 2),
        (14, [0.7], 0),
        (16, [0.3] * 5000, 1),
        (18, [-1.0] * 4, 1),
        (2**62, [0.4] * 4, 99),
        (1, [1e13] * 4, 1),
    ]
    triplets_df = mine_hard_negatives(
        make_vectors_df(spark, records), F.col("vec_id") % 2 == 0
    )
    assert rows(triplets_df) == reference_triplets(records, 2)


@pytest.mark.parametrize(
    "records", [[], [(0, [1.0], 0)], [(1, [1.0], 0), (3, [1.0], 1)]]
)
def test_returns_empty_result_when_no_triplets_exist(spark, records):
    triplets_df = mine_hard_negatives(
        make_vectors_df(spark, records), F.col("vec_id") % 2 == 0
    )
    assert rows(triplets_df) == []
    assert dict(triplets_df.dtypes)["rank"] == "int"


def test_rejects_empty_score_band():
    with pytest.raises(ValueError, match="band"):
        Mining(min_percent=90, max_percent=30)
