"""Expressions that map values and conditions to labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(
    column: str, boundaries: Sequence[float], labels: Sequence[str | None]
) -> Column:
    """Map each value to the label of its bucket, preserving nulls.

    ``labels`` names the buckets below, between and above the ``boundaries``. A value equal to a
    boundary falls in the upper bucket.
    """
    if len(labels) != len(boundaries) + 1 or list(boundaries) != sorted(
        set(boundaries)
    ):
        raise ValueError("Cuts must rise, and need one label more than there are cuts")
    value = F.col(column)
    label_expr = F.when(value.isNull(), None)
    for upper_bound, label in zip(boundaries, labels):
        label_expr = label_expr.when(value < upper_bound, label)
    return label_expr.otherwise(labels[-1])


def concat_matching_labels(conditions: Mapping[str, Column], separator: str) -> Column:
    """Concatenate the labels whose condition is true, in the order given."""
    return F.concat_ws(
        separator,
        *[F.when(condition, label) for label, condition in conditions.items()],
    )
