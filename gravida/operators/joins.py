"""Skew-resistant joins that distribute hot keys across the cluster.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which rules out joining to an aggregate. It also measures a partition by its input size, not by the
rows it will produce. These joins therefore salt hot keys explicitly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravida.operators.stacking import union_with_label
from gravida.session import shuffle_width
from gravida.sources.scratch import stored

SAMPLE_FRACTION = 0.01

# A key with fewer rows than this is never worth salting.
HOT_KEY_ROWS = 10_000

# Salt buckets are hash-partitioned, so the load only balances with several buckets per task.
SALT_BUCKETS_PER_TASK = 8

# Aggregates are broadcast only within these limits on group count and total key size.
MAX_BROADCAST_GROUPS = 100_000
MAX_BROADCAST_KEY_BYTES = 8 * 2**20

# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 2_000

# Right-side rows of a tile joined per chunk. Small enough that values repeat often within a Parquet
# page, and a multiple of eight so that their bit-packed values repeat as identical bytes.
STRIP_ROWS = 128

# A many-to-many join gets at least one task per this many output rows.
PAIRS_PER_TASK = 20_000_000

_SALT = "_slice"
_GROUP = "_group"
_TILE = "_tile"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``table`` with one row per key.

    The rows of a hot key are salted, and its table row is replicated to every salt bucket. Hot key
    detection affects only performance, never the result. If ``rows`` is expensive to compute, pass
    a cheaper DataFrame with the same skew as ``keys_from`` to sample instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A lookup keeps rows of its left side only, so it cannot be {how!r}"
        )
    hot_keys = find_hot_keys(rows if keys_from is None else keys_from, key)
    if not hot_keys:
        return rows.join(table, key, how)

    def get_bucket_count(column: str) -> Column:
        cases = [
            F.when(hash_isin([column], hashes), n) for n, hashes in hot_keys.items()
        ]
        return F.coalesce(*cases, F.lit(1))

    # Equal numbers of different types hash differently, so cast the table key to its type in rows.
    cast_key = F.col(key).try_cast(rows.schema.toNullable()[key].dataType)
    replicated = table.withColumn(_SALT, cast_key).withColumn(
        _SALT, _explode_salts(get_bucket_count(_SALT))
    )
    salted = rows.withColumn(_SALT, _assign_salt(rows.columns, get_bucket_count(key)))
    return salted.join(replicated, [key, _SALT], how).drop(_SALT)


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    aggregates: Mapping[str, Column],
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function. Null keys form one group.

    For low-cardinality keys such as dates and labels, the aggregates are broadcast and the rows are
    not shuffled. Otherwise they are joined with ``lookup``. ``keys_from`` can be a cheaper
    DataFrame that contains all keys of ``rows``.
    """
    group_key = F.struct(key).alias(_GROUP)
    keys = (rows if keys_from is None else keys_from).select(group_key)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated = rows.groupBy(key).agg(*agg_exprs).select(group_key, *aggregates)
    keyed = rows.select("*", group_key)
    if _fit_in_broadcast(keys):
        joined = keyed.join(F.broadcast(aggregated), _GROUP)
    else:
        joined = lookup(keyed, aggregated, _GROUP, keys_from=keys)
    return joined.drop(_GROUP)


def tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many inner join whose output is much larger than its input.

    Each key's cross product is a grid, split into tiles of about ``TILE_ROWS`` rows per side. The
    number of tasks scales with the output size, and tiles are distributed across them so that no
    task holds or joins an entire hot key. Each tile is joined in chunks of ``STRIP_ROWS`` right-side
    rows. The resulting row order compresses well on write, however many rows share a key.
    """
    is_left = F.col("_side") == "left"
    height = F.col("_height")
    width = F.col("_width")
    keys = union_with_label(
        {"left": left.select(key), "right": right.select(key)}, "_side"
    )
    grids = keys.groupBy(key).agg(
        F.ceil(F.count_if(is_left) / TILE_ROWS).cast("int").alias("_height"),
        F.ceil(F.count_if(~is_left) / TILE_ROWS).cast("int").alias("_width"),
        (F.count_if(is_left) / PAIRS_PER_TASK * F.count_if(~is_left)).alias("_tasks"),
    )
    grids = stored(grids.filter((height > 0) & (width > 0)))
    (min_partitions,) = grids.agg(F.zeroifnull(F.ceil(F.sum("_tasks")))).first()
    num_partitions = max(min_partitions, shuffle_width(left.sparkSession))
    if _fit_in_broadcast(grids.select(F.struct(key).alias(_GROUP))):
        left_with_grid, right_with_grid = (
            side.join(F.broadcast(grids), key) for side in (left, right)
        )
    else:
        left_with_grid, right_with_grid = (
            lookup(side, grids, key) for side in (left, right)
        )
    left_tiles = left_with_grid.select(
        *left.columns,
        _assign_salt(left.columns, height).alias("_y"),
        _explode_salts(width).alias("_x"),
    )
    right_tiles = right_with_grid.select(
        *right.columns,
        _explode_salts(height).alias("_y"),
        _assign_salt(right.columns, width).alias("_x"),
    )
    # The tile key must have exactly the same type on both sides, or the join adds another shuffle.
    tile_key = (
        F.struct(key, "_y", "_x")
        .cast(grids.select(key, height, width).schema)
        .alias(_TILE)
    )
    # Repartition explicitly because Spark plans by input size. It would otherwise coalesce the
    # partitions, or broadcast one side without accounting for its replication.
    left_df = left_tiles.select(tile_key, *left.columns).repartition(
        num_partitions, _TILE
    )
    right_df = right_tiles.select(tile_key, *right.drop(key).columns).repartition(
        num_partitions, _TILE
    )
    # The chunks go on the left because a sort-merge join preserves the order of that side.
    joined = _chunk_tile_rows(right_df).join(left_df.hint("merge"), _TILE)
    return joined.select(key, *left.drop(key).columns, F.inline("_strip"))


def find_hot_keys(rows: DataFrame, key: str) -> dict[int, list[int]]:
    """Detect hot keys by sampling, and return their hashes grouped by salt bucket count.

    Each key gets buckets in proportion to its share of the rows, so the total is a few per task
    regardless of data size. Only the top N keys are considered, where N is the number of shuffle
    partitions; any other key has less than one partition's share of the rows.
    """
    num_partitions = shuffle_width(rows.sparkSession)
    sample = rows.select(F.xxhash64(key).alias("hash")).sample(SAMPLE_FRACTION, seed=0)
    frequent_keys = (
        sample.rollup("hash")
        .count()
        .filter(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    )
    counts = dict(
        frequent_keys.orderBy(F.desc("count")).limit(num_partitions + 1).collect()
    )
    total = counts.pop(None, 0)
    hot_keys = defaultdict(list)
    for key_hash, count in counts.items():
        target_buckets = count / total * num_partitions * SALT_BUCKETS_PER_TASK
        if target_buckets > 1:
            hot_keys[2 ** math.ceil(math.log2(target_buckets))].append(key_hash)
    return dict(hot_keys)


def hash_isin(columns: Iterable[str], hashes: Iterable[int]) -> Column:
    """Check whether the ``xxhash64`` of the columns is in ``hashes``. Null keys are hashed too."""
    hash_literals = ", ".join(f"{value}L" for value in sorted(hashes))
    quoted_cols = ", ".join(f"`{column}`" for column in columns)
    return (
        F.expr(f"xxhash64({quoted_cols}) IN ({hash_literals})")
        if hash_literals
        else F.lit(False)
    )


def _fit_in_broadcast(keys: DataFrame) -> bool:
    key_bytes = F.zeroifnull(F.sum(F.octet_length(F.col(_GROUP).cast("string"))))
    num_groups, total_bytes = keys.distinct().agg(F.count("*"), key_bytes).first()
    return num_groups <= MAX_BROADCAST_GROUPS and total_bytes <= MAX_BROADCAST_KEY_BYTES


def _chunk_tile_rows(rows: DataFrame) -> DataFrame:
    """Collect each tile's rows into ``_strip`` arrays of at most ``STRIP_ROWS`` elements."""
    row_index = F.row_number().over(Window.partitionBy(_TILE).orderBy(F.lit(0))) - 1
    numbered = rows.withColumn("_number", F.floor(row_index / STRIP_ROWS))
    chunk = F.collect_list(F.struct(*rows.drop(_TILE).columns))
    return numbered.groupBy(_TILE, "_number").agg(chunk.alias("_strip"))


def _assign_salt(columns: Iterable[str], num_buckets: Column) -> Column:
    """Assign each row a salt in ``[0, num_buckets)`` that is stable across task retries.

    The partition id separates exact duplicates, which a hash of their values cannot. It is added
    rather than hashed, so that partitions fill the buckets evenly in round-robin order.
    """
    hash_bucket = F.pmod(F.xxhash64(*columns), num_buckets)
    salt = F.pmod(hash_bucket + F.spark_partition_id(), num_buckets).cast("int")
    return F.when(num_buckets > 1, salt).otherwise(0)


def _explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))
