"""Building blocks for array expressions whose cost stays linear in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the integers in ``[0, count)``. Unlike ``sequence``, this never counts down."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, by binary search."""
    num_bits = F.ceil(F.log2(F.size(sorted_array) + 1)).cast("int")

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(F.reverse(indices(num_bits)), F.lit(0), search_step)
