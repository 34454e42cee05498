"""Null-aware anti-joins that treat a null key as unknown, like SQL's ``NOT IN``.

Spark executes ``NOT IN`` on a nullable column by broadcasting the entire other table, regardless of
size. Beyond a plain anti-join, however, null handling needs only two facts about that table:
whether it is empty and whether it contains a null. Only those are broadcast here.

For a composite key, Spark also compares every pair of rows. But two keys can match if and only if
they agree on the columns that are non-null in both. So each key is projected onto those columns,
once per null pattern on the other side, and the projected keys are compared with an equi-join.

Few keys need this replication. Exact matches are resolved first. The remaining keys can match only
within their *block*, the keys that agree on all columns that are never null, so only the null
patterns in that block are considered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from gravida.operators.joins import lookup
from gravida.operators.stacking import union_with_label
from gravida.sources.scratch import stored

# Limits the number of null patterns, and therefore the replicas of each key, to 256.
MAX_KEY_COLUMNS = 8

# Maximum number of ids to broadcast in order to avoid shuffling the rows.
MAX_BROADCAST_IDS = 1_000_000

_KEY = "_member_key"
_MAY_MATCH = "_may_match"


def find_unmatched_rows(
    rows: DataFrame, other: DataFrame, key: str, certain_col: str
) -> DataFrame:
    """Return the rows with no matching key in ``other``, adding the boolean column ``certain_col``.

    A null key could equal any value, so a non-match is certain only if ``other`` is empty, or if
    neither the row's key nor any key in ``other`` is null. Duplicate rows are preserved.
    """
    return _anti_join(rows, other, key).withColumn(
        certain_col, _is_null_unambiguous(other, key)
    )


def filter_not_in(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Filter rows with SQL ``NOT IN`` semantics. Any null key in ``other`` gives an empty result."""
    return _anti_join(
        rows.filter(_is_null_unambiguous(other, key)), other, key, keys_from=rows
    )


def with_exists_flag(
    rows: DataFrame, other: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column for whether the row's numeric id is in ``other``. Null ids give false.

    The ids are compared separately, and only the smaller set, present or absent, is joined back.
    Wide rows are therefore shuffled only if both sets are large. ``rows`` is read more than once.
    """
    # With nulls filtered out, both joins use an identical set of ids, which Spark computes once.
    ids = rows.select(key).filter(F.isnotnull(key)).distinct()
    matched_ids = (
        other.select(key)
        .join(ids, key, "left_semi")
        .distinct()
        .withColumn(name, F.lit(True))
    )
    flagged_ids = ids.join(matched_ids, key, "left").withColumn(name, F.isnotnull(name))
    observation = Observation()
    counts = F.count_if(name).alias("present"), F.count_if(~F.col(name)).alias("absent")
    materialized_ids = stored(flagged_ids.observe(observation, *counts))
    present_count = observation.get["present"]
    absent_count = observation.get["absent"]
    majority_flag = present_count > absent_count
    minority_count = min(present_count, absent_count)
    if not minority_count:
        return rows.withColumn(name, F.isnotnull(key) & F.lit(majority_flag))

    minority_ids = materialized_ids.filter(F.col(name) != majority_flag)
    if minority_count <= MAX_BROADCAST_IDS:
        joined = rows.join(F.broadcast(minority_ids), key, "left")
    else:
        joined = lookup(rows, minority_ids.hint("merge"), key, "left")
    is_present = F.isnotnull(key) & F.coalesce(name, F.lit(majority_flag))
    return joined.select(*rows.columns, is_present.alias(name))


def with_in_subquery_flag(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Add SQL's ``(keys) IN (SELECT keys FROM other)`` as a boolean column.

    The result is true if a row of ``other`` matches on all columns, false if every row differs in a
    column that is non-null on both sides, and null otherwise. Duplicate rows are preserved. The cost
    scales with the row count, and with the number of null patterns only in blocks that contain a
    key with no exact match.
    """
    if not 0 < len(keys) <= MAX_KEY_COLUMNS:
        raise ValueError(f"A key has from 1 to {MAX_KEY_COLUMNS} columns")
    unmatched_keys = _find_unmatched_keys(rows.select(*keys), other.select(*keys))
    keyed = rows.withColumn(
        _KEY, F.struct(*keys).cast(unmatched_keys.schema[_KEY].dataType)
    )
    is_member = F.when(F.isnull(_MAY_MATCH), True).when(~F.col(_MAY_MATCH), False)
    return (
        lookup(keyed, unmatched_keys, _KEY, "left")
        .withColumn(name, is_member)
        .drop(_KEY, _MAY_MATCH)
    )


def _find_unmatched_keys(asked: DataFrame, held: DataFrame) -> DataFrame:
    """Return ``asked`` keys with no exact match in ``held``, flagging possible matches via nulls."""
    bits = {f"column_{index}": 2**index for index in range(len(asked.columns))}
    own_mask = F.col("known")
    other_mask = F.col("theirs")
    sides = {"asked": asked.toDF(*bits), "held": held.toDF(*bits)}
    side_flags = [F.bool_or(F.col("side") == side).alias(side) for side in sides]
    non_null_mask = sum(
        F.isnotnull(column).cast("int") * bit for column, bit in bits.items()
    )
    is_unmatched = F.col("asked") & ~(
        F.col("held") & (non_null_mask == sum(bits.values()))
    )
    projection = [
        F.struct(*bits).alias(_KEY),
        non_null_mask.alias("known"),
        is_unmatched.alias("open"),
        "held",
    ]
    distinct_keys = stored(
        union_with_label(sides, "side")
        .groupBy(*bits)
        .agg(*side_flags)
        .select(projection)
    )

    never_null_mask = distinct_keys.agg(F.zeroifnull(F.bit_and(own_mask))).first()[0]
    never_null_cols = [
        F.col(_KEY)[column] for column, bit in bits.items() if never_null_mask & bit
    ]
    # The first field is constant across keys. It keeps this an equi-join if there are no other fields.
    block_key = F.struct(own_mask.bitwiseAND(never_null_mask), *never_null_cols).alias(
        "block"
    )

    def explode_null_patterns(keys: DataFrame, other_keys: DataFrame) -> DataFrame:
        patterns = other_keys.groupBy(block_key).agg(
            F.collect_set(own_mask).alias("theirs")
        )
        joined = stored(
            lookup(keys.select(_KEY, own_mask, block_key), patterns, "block").drop(
                "block"
            )
        )
        return joined.withColumn("theirs", F.explode(other_mask))

    def project_key(held_mask: Column) -> Column:
        masked_cols = [
            F.when(other_mask.bitwiseAND(bit) > 0, F.col(_KEY)[column]).alias(column)
            for column, bit in bits.items()
        ]
        return F.struct(held_mask.alias("pattern"), *masked_cols).alias("reduced")

    unmatched_keys = distinct_keys.filter("open")
    candidates = explode_null_patterns(distinct_keys.filter("held"), unmatched_keys)
    probe_keys = explode_null_patterns(unmatched_keys, candidates).select(
        _KEY, project_key(other_mask)
    )
    # Force a sort-merge join: Spark goes by compressed file size and would broadcast the exploded rows.
    candidate_keys = candidates.select(project_key(own_mask)).distinct().hint("merge")
    possible_matches = lookup(probe_keys, candidate_keys, "reduced", "left_semi")
    combined = union_with_label(
        {"open": unmatched_keys.select(_KEY), "met": possible_matches.select(_KEY)},
        "side",
    )
    return combined.groupBy(_KEY).agg(
        F.bool_or(F.col("side") == "met").alias(_MAY_MATCH)
    )


def _is_null_unambiguous(other: DataFrame, key: str) -> Column:
    has_null = other.select(F.bool_or(F.isnull(key))).scalar()
    return has_null.isNull() | (~has_null & F.isnotnull(key))


def _anti_join(
    rows: DataFrame, other: DataFrame, key: str, keys_from: DataFrame | None = None
) -> DataFrame:
    other_keys = other.select(key).dropna().distinct()
    return lookup(rows, other_keys, key, "left_anti", keys_from=keys_from).select(
        rows.columns
    )
