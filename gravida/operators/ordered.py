"""Scalable row numbers, ranks, running totals and lag values for large or skewed groups.

A Spark window sends each partition to one task, and an unpartitioned window sends the whole table.
These operators first split the sort order into ranges at sampled split points. The window runs
within each range, and the carry-over from earlier ranges (row count, totals and last values) is
applied afterwards.

A row's range depends only on its values, so no caching or checkpointing is needed and task retries
produce the same result. The input is read more than once, so it must be deterministic.

Sorting is ascending with nulls last; negate a numeric column to sort descending. Tied rows stay in
the same range, so add a unique column as a final tiebreaker if many rows can tie.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from gravida.operators.joins import hash_isin, lookup
from gravida.operators.stacking import create_single_row_df
from gravida.session import shuffle_width

# Ranges vary in size and are hash-partitioned, so each task needs several to balance the load.
RANGES_PER_TASK = 8
MIN_RANGES = 250

# A group with fewer sampled keys than this is small enough for a single task.
LARGE_GROUP_SAMPLES = 4

# Maximum number of distinct values for which ranks are broadcast.
MAX_BROADCAST_RANKS = 10_000

# Maximum offset + size for serving a page with a top-k query, which finishes in a single task.
MAX_TOP_K = 1_000

_KEY = "_key"
_RANGE = "_range"
_CARRY = "_carry"
_IS_FIRST = "_is_first"
_POSITION = "_position"
_VALUE = "_value"

_FULL_PRECISION = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

SortOrder = Sequence[Column | str]


def with_running_columns(
    rows: DataFrame,
    order_by: SortOrder,
    *,
    group_by: Sequence[str] = (),
    number: str | None = None,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    stretch: str | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Add row number, running total and lag columns over the whole table or within each group.

    ``number`` names the 1-based row number column. ``totals`` maps each running total column to its
    source column, treating null as 0. ``previous`` maps each lag column to its source column.
    ``stretch`` names a column for the range ID, which increases with the sort order within a group
    and is shared by no more of the group's rows than fit in one task.

    If only exact duplicates tie in the sort order, ``drop_copies`` deduplicates them. This takes
    one less shuffle than calling ``distinct`` first.
    """
    totals, previous = totals or {}, previous or {}
    key = _build_sort_key(order_by, group_by)
    split_points = _sample_keys(rows, key)
    is_split = F.lit(True)
    if drop_copies and _has_hot_key(split_points, shuffle_width(rows.sparkSession)):
        rows = rows.distinct()
    if group_by:
        split_points, large_groups = _filter_large_groups(split_points)
        is_split = hash_isin(group_by, large_groups)
    ranged_df = _with_range_id(rows.withColumn(_KEY, key), split_points)
    split_df = ranged_df.filter(is_split)

    window = Window.partitionBy(_RANGE, *group_by).orderBy(*_ascending(order_by))
    row_num = F.row_number().over(window)
    if drop_copies:
        split_df = split_df.dropDuplicates([_KEY, _RANGE, *group_by])
        ranged_df = ranged_df.withColumn(
            _IS_FIRST, row_num == F.rank().over(window)
        ).filter(_IS_FIRST)

    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    columns = {_POSITION: row_num.cast("bigint")}
    columns |= {
        name: F.zeroifnull(F.sum(source).over(running))
        for name, source in totals.items()
    }
    columns |= {name: F.lag(source).over(window) for name, source in previous.items()}
    result_df = ranged_df.withColumns(columns)
    if split_points:
        carries_df = _compute_range_carries(split_df, group_by, totals, previous)
        result_df = _apply_range_carries(
            carries_df, result_df, group_by, totals, previous
        )
    result_df = result_df.withColumnRenamed(_POSITION, number) if number else result_df
    result_df = result_df.withColumnRenamed(_RANGE, stretch) if stretch else result_df
    return result_df.drop(_KEY, _RANGE, _IS_FIRST, _CARRY, _POSITION)


def with_row_number(
    rows: DataFrame, order_by: SortOrder, name: str, *, drop_copies: bool = False
) -> DataFrame:
    """Add a global row number, starting at 1, with no gaps or ties."""
    return with_running_columns(rows, order_by, number=name, drop_copies=drop_copies)


def with_dense_rank(rows: DataFrame, order_by: SortOrder, name: str) -> DataFrame:
    """Add a global dense rank, starting at 1. Ties share a rank and no rank is skipped.

    Only distinct values are ranked. At low cardinality, the ranks are broadcast so the input rows
    are not shuffled. Otherwise the values are numbered with ``with_row_number`` and joined back.
    """
    keyed_df = rows.withColumn(_VALUE, _build_sort_key(order_by))
    distinct_df = keyed_df.select(_VALUE).distinct()
    fetch_limit = MAX_BROADCAST_RANKS + 1
    keys = _collect_sorted_keys(
        distinct_df.toDF(_KEY).limit(fetch_limit), at_most=fetch_limit
    )
    if len(keys) == fetch_limit:
        ranked_df = lookup(
            keyed_df, with_row_number(distinct_df, [_VALUE], name), _VALUE
        )
    else:
        exploded = F.posexplode(
            _to_array_literal(keys, distinct_df.schema[_VALUE].dataType)
        )
        ranks_df = create_single_row_df(rows.sparkSession).select(
            exploded.alias("_index", _VALUE)
        )
        rank = F.col("_index").cast("bigint") + 1
        ranked_df = keyed_df.join(F.broadcast(ranks_df), _VALUE).withColumn(name, rank)
    return ranked_df.select(*rows.columns, name)


def page(
    rows: DataFrame, order_by: SortOrder, name: str, *, size: int, offset: int
) -> DataFrame:
    """Return ``size`` rows after skipping ``offset``, with the row number in column ``name``."""
    if size < 1 or offset < 0:
        raise ValueError("A page needs a positive size and an offset of at least 0")
    page_end = offset + size
    if page_end <= MAX_TOP_K:
        sort_cols = _ascending(order_by)
        row_num = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
        numbered_df = rows.orderBy(*sort_cols).limit(page_end).withColumn(name, row_num)
    else:
        numbered_df = with_row_number(rows, order_by, name)
    return numbered_df.filter(F.col(name).between(offset + 1, page_end))


def _ascending(order_by: SortOrder) -> list[Column]:
    return [F.asc_nulls_last(column) for column in order_by]


def _build_sort_key(order_by: SortOrder, group_by: Sequence[str] = ()) -> Column:
    """Build a struct sort key. Group columns are hashed, as the order of groups is irrelevant."""
    fields = [F.xxhash64(*group_by).alias("group")] if group_by else []
    for index, column in enumerate(order_by):
        value = F.col(column) if isinstance(column, str) else column
        fields += [
            value.isNull().alias(f"missing_{index}"),
            value.alias(f"value_{index}"),
        ]
    return F.struct(*fields)


def _collect_sorted_keys(keys_df: DataFrame, at_most: int) -> list[str]:
    """Collect the first ``at_most`` sort keys in order, as JSON so that any type round-trips."""
    sorted_df = (
        keys_df.orderBy(_KEY).limit(at_most).select(F.to_json(_KEY, _FULL_PRECISION))
    )
    return [json_key for (json_key,) in sorted_df.collect()]


def _to_array_literal(json_keys: Sequence[str], kind: DataType) -> Column:
    return F.from_json(
        F.lit(f"[{','.join(json_keys)}]"), ArrayType(kind), _FULL_PRECISION
    )


def _sample_keys(rows: DataFrame, key: Column) -> list[str]:
    """Return a sorted uniform sample of keys, sized by shuffle partition count, not data volume.

    Runs in a single pass: keys are hashed into buckets, and each bucket keeps the key with the
    smallest hash. Each key gets a trailing ``slot_rows`` field holding its bucket's row count.
    """
    num_buckets = max(shuffle_width(rows.sparkSession) * RANGES_PER_TASK, MIN_RANGES)
    fields_df = rows.select(key.alias(_KEY)).select(f"{_KEY}.*")
    # Aggregate each field separately, because a struct-valued aggregate makes Spark sort its input.
    min_by_exprs = ", ".join(
        f"min_by({name}, _hash) AS {name}" for name in fields_df.columns
    )
    sample_df = (
        fields_df.withColumn("_hash", F.xxhash64(*fields_df.columns))
        .groupBy(F.pmod("_hash", F.lit(num_buckets)))
        .agg(F.expr(f"struct({min_by_exprs}, count(*) AS slot_rows)").alias(_KEY))
    )
    return _collect_sorted_keys(sample_df, at_most=num_buckets)


def _has_hot_key(sampled_keys: list[str], num_tasks: int) -> bool:
    """Return whether one key's duplicates would fill a task, requiring map-side deduplication."""
    bucket_sizes = [json.loads(key)["slot_rows"] for key in sampled_keys]
    return max(bucket_sizes, default=0) > sum(bucket_sizes) / num_tasks


def _filter_large_groups(sampled_keys: list[str]) -> tuple[list[str], set[int]]:
    """Return the sampled keys and group hashes of the groups that span several ranges.

    Keys sort by group first, so every other group then falls within a single range.
    """
    hashes = [json.loads(key)["group"] for key in sampled_keys]
    large_groups = {
        group
        for group, count in Counter(hashes).items()
        if count >= LARGE_GROUP_SAMPLES
    }
    return [
        key for key, group in zip(sampled_keys, hashes) if group in large_groups
    ], large_groups


def _with_range_id(keyed_df: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Add the range ID: the number of split points below the row's key, found by binary search.

    Each step is a separate projection, which keeps the search within Spark's code generation.
    """
    key_type = keyed_df.schema[_KEY].dataType
    ranged_df = keyed_df.withColumn(_RANGE, F.lit(0))
    for level in reversed(range(len(split_points).bit_length())):
        stride = 2**level
        pivots = _to_array_literal(split_points[stride - 1 :: 2 * stride], key_type)
        is_above = F.get(pivots, F.col(_RANGE)) < F.col(_KEY)
        ranged_df = ranged_df.withColumn(
            _RANGE, 2 * F.col(_RANGE) + F.when(is_above, 1).otherwise(0)
        )
    return ranged_df


def _compute_range_carries(
    split_df: DataFrame,
    group_by: Sequence[str],
    totals: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    """Compute the carry-over from earlier ranges for each range of each split group.

    Each split point adds at most two rows here, regardless of data volume. This bounds the size of
    both the window below and the broadcast of its result.
    """
    summary_df = split_df.groupBy(_RANGE, *group_by).agg(
        F.count("*").alias("_rows"),
        *[F.sum(source).alias(name) for name, source in totals.items()],
        *[F.max_by(source, _KEY).alias(name) for name, source in previous.items()],
    )
    window = Window.partitionBy(*group_by).orderBy(_RANGE)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [
        F.sum(name).over(preceding).alias(name) for name in ("_rows", *totals)
    ]
    carry_cols += [F.lag(name).over(window).alias(name) for name in previous]
    return summary_df.select(F.struct(_RANGE, *group_by, *carry_cols).alias(_CARRY))


def _apply_range_carries(
    carries_df: DataFrame,
    windowed_df: DataFrame,
    group_by: Sequence[str],
    totals: Iterable[str],
    previous: Iterable[str],
) -> DataFrame:
    """Apply the carry-over to convert per-range results into results over the full sort order."""
    carry, row_num = F.col(_CARRY), F.col(_POSITION)
    join_condition = [
        carry[name].eqNullSafe(F.col(name)) for name in (_RANGE, *group_by)
    ]
    columns = {_POSITION: F.zeroifnull(carry["_rows"]) + row_num}
    columns |= {name: F.zeroifnull(carry[name]) + F.col(name) for name in totals}
    columns |= {
        name: F.when(row_num == 1, carry[name]).otherwise(F.col(name))
        for name in previous
    }
    return windowed_df.join(
        F.broadcast(carries_df), join_condition, "left"
    ).withColumns(columns)
