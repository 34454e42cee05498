"""Ratios, means and percentage changes with exact decimal rounding.

Readings are recorded as decimals but stored as doubles. A change from 1.6 to 1.61 is exactly
0.625 percent, but floating-point error can put it on either side of that rounding midpoint. These
functions therefore use the full decimal precision of each reading, round once (half away from
zero) and return doubles. Division by zero returns null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_COUNT_DECIMAL_TYPE = "DECIMAL(19, 0)"
_TOTAL_DECIMAL_TYPE = "DECIMAL(30, 0)"

# Holds a double's 17 significant digits from 1e-8 up to where doubles cannot resolve hundredths.
_READING_DECIMAL_TYPE = "DECIMAL(38, 24)"


def ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return the rounded quotient of two integer columns."""
    quotient = F.try_divide(
        numerator.cast(_COUNT_DECIMAL_TYPE), denominator.cast(_COUNT_DECIMAL_TYPE)
    )
    return F.round(quotient, places).cast("double")


def percentage(
    condition: Column, among: Column | None = None, places: int = 2
) -> Column:
    """Aggregate the percentage of rows matching ``condition``, optionally filtered by ``among``."""
    if among is None:
        return ratio(100 * F.count_if(condition), F.count("*"), places)
    return ratio(100 * F.count_if(among & condition), F.count_if(among), places)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.nullif(F.lit(divisor), F.lit(0)))


def checked_multiply(left: Column, right: Column) -> Column:
    """Multiply two counts, raising on overflow regardless of the session's ANSI mode."""
    return F.coalesce(
        F.try_multiply(left, right), F.raise_error("A count exceeds 64 bits")
    )


def pair_count(group_size: Column) -> Column:
    """Return n choose 2, halving the even factor first to avoid intermediate overflow."""
    return checked_multiply(
        integer_divide(group_size, 2), group_size - 1 + group_size % 2
    )


def mean_reading(column: str, places: int = 2) -> Column:
    """Aggregate the rounded mean of a column's non-null readings."""
    return _rounded_mean(
        *map(F.sum, _split_for_exact_sum(column)), F.count(column), places
    )


def row_mean(columns: Sequence[str], places: int = 2) -> Column:
    """Return the rounded row-wise mean of the given columns, or null if any is null."""
    totals = [
        sum(rest, first) for first, *rest in zip(*map(_split_for_exact_sum, columns))
    ]
    return _rounded_mean(*totals, F.lit(len(columns)), places)


def percent_change_sql(before: str, after: str, places: int = 2) -> str:
    """Return ``percent_change`` as a SQL expression string, for use in views.

    Uses double arithmetic unless the result is near a rounding midpoint. In that case both readings
    are rescaled by a power of ten that brings the first near 1 and evaluated as decimals, so their
    magnitude does not matter. Only changes by a factor of a billion or more always use doubles.
    """

    def rescale_to_decimal(column: str) -> str:
        mantissa, exponent = (
            f"split_part(string({column}), 'E', {part})" for part in (1, 2)
        )
        shifted_exponent = f"zeroifnull(try_cast({exponent} AS INT)) - try_cast(log10(abs({before})) AS INT)"
        return (
            f"try_cast(concat({mantissa}, 'E', {shifted_exponent}) AS DECIMAL(30, 21))"
        )

    before_decimal = rescale_to_decimal(before)
    after_decimal = rescale_to_decimal(after)
    half_units = f"(({after_decimal} - {before_decimal}) * {200 * 10**places}) div {before_decimal}"
    scaled_change = f"{100 * 10**places} * try_divide({after} - {before}, {before})"
    is_safe_to_round = f"abs({scaled_change} - rint({scaled_change})) + abs({scaled_change}) * 1e-12 < 0.499"
    return f"""coalesce(
        if({is_safe_to_round} AND abs({before}) > 1e-300, rint({scaled_change}) / {10**places} + 0, NULL),
        round({half_units} / 2) / {10**places},
        round(100 * try_divide({after} - {before}, {before}), {places})
    )"""


def percent_change(before: str, after: str, places: int = 2) -> Column:
    """Return the rounded percentage change from the ``before`` column to the ``after`` column."""
    return F.expr(percent_change_sql(before, after, places))


def round_statistic(value: Column, places: int) -> Column:
    """Round a double-valued statistic so that floating-point error does not affect midpoints."""
    return F.round(F.round(value, 12), places)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate the Pearson correlation over non-null pairs, or null if either column is constant.

    Spark's built-in ``corr`` fails on a constant column in ANSI mode. Constant columns are detected
    with min and max, because merging partial variances can leave a tiny residual instead of zero.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(both_vary & ~F.isnan(coefficient), coefficient)


def _split_for_exact_sum(column: str) -> tuple[Column, Column, Column]:
    """Split a reading into an integer part, a fraction and a double for values too large to cast.

    The first two can be summed separately over any number of rows without loss of precision.
    """
    decimal_value = F.col(column).try_cast(_READING_DECIMAL_TYPE)
    overflow = F.when(decimal_value.isNull(), F.col(column)).otherwise(0.0)
    integer_part, fraction = _split_integer_and_fraction(
        F.coalesce(decimal_value, F.lit(0).cast(_READING_DECIMAL_TYPE))
    )
    return integer_part.cast(_COUNT_DECIMAL_TYPE), fraction, overflow


def _split_integer_and_fraction(value: Column) -> tuple[Column, Column]:
    return value.cast("bigint"), value % 1


def _rounded_mean(
    integer_sum: Column,
    fraction_sum: Column,
    overflow_sum: Column,
    count: Column,
    places: int,
) -> Column:
    """Compute the rounded mean from the component sums.

    The total is counted in half-units of the last decimal place, as finer precision cannot affect
    the rounding.
    """
    carry, remainder = _split_integer_and_fraction(fraction_sum)
    scale_factor = 2 * 10**places
    half_units = (integer_sum + carry).cast(_TOTAL_DECIMAL_TYPE) * scale_factor
    floor_total = half_units + F.floor(remainder * scale_factor)
    ceil_total = half_units + F.ceil(remainder * scale_factor)
    adjusted_total = F.when(floor_total >= 0, floor_total + count).otherwise(
        ceil_total - count
    )
    return integer_divide(adjusted_total, 2 * count) / 10**places + F.try_divide(
        overflow_sum, count
    )
