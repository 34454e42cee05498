"""Calendar expressions. Names are English and unpadded whatever the locale or time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

SATURDAY, SUNDAY = 5, 6


def is_in_year(column: str, year: int) -> Column:
    """Whether a date lies in ``year``. Parquet can skip by this range, but not by ``year()``."""
    return F.expr(
        f"{column} >= DATE'{year:04d}-01-01' AND {column} <= DATE'{year:04d}-12-31'"
    )


def month_name(month: Column) -> Column:
    """The name of a month numbered from 1."""
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(15)), "MMMM")


def weekday_name(weekday: Column) -> Column:
    """The name of a day numbered as by ``weekday``, from 0 for Monday."""
    return F.get(F.lit(list(_DAY_NAMES)), weekday)
