"""An as-of join to the latest rows before each row's timestamp, equivalent to this lateral join::

    FROM rows, LATERAL (SELECT * FROM history
                        WHERE history.key = rows.key AND history.at < rows.at
                        ORDER BY history.at DESC LIMIT count)

Executed as written, it pairs every timestamp of a key with all earlier rows, which is quadratic for
a hot key. Instead, both sides are unioned into one timeline with a running count of history rows.
A timestamp preceded by n history rows of its key matches the rows numbered n, n - 1 and so on,
which an equi-join retrieves. The cost scales with input and output size, regardless of key skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravida.operators.joins import lookup
from gravida.operators.ordered import with_running_columns
from gravida.operators.stacking import union_by_name
from gravida.sources.scratch import stored

RECENCY_RANK = "recency"
FOUND = "found"


def asof_join(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    *,
    count: int = 1,
    then_by: Sequence[str] = (),
    inclusive: bool = False,
    within: float | timedelta | None = None,
    keep_all: bool = False,
) -> DataFrame:
    """Join each row to the latest ``count`` rows of ``history`` that precede it.

    Both sides must have the columns ``key`` and ``time_col``. Each match is returned in the struct
    ``found``, ranked by ``recency`` from 1 for the latest. ``inclusive`` also matches equal
    timestamps, and ``within`` sets the maximum lookback. Among rows with the same timestamp, the
    highest in ``then_by`` is the latest, with nulls highest. Other ties break deterministically.

    Null keys and timestamps never match. Unmatched rows are dropped, or kept once with nulls if
    ``keep_all`` is set. Duplicates in ``rows`` are preserved, while ``history`` is deduplicated.
    Both inputs are read more than once, so they must be deterministic.
    """
    if count < 1:
        raise ValueError("A lateral join needs a positive count")
    rows = rows.drop(RECENCY_RANK, FOUND)
    timeline = stored(
        _build_numbered_timeline(rows, history, key, time_col, then_by, inclusive)
    )

    seq_num = F.col("number")
    ranks = F.explode(F.sequence(F.lit(1), F.least(seq_num, F.lit(count)).cast("int")))
    probes = timeline.filter((F.col("weight") == 0) & (seq_num > 0)).withColumn(
        RECENCY_RANK, ranks
    )
    lookup_keys = probes.select(
        F.struct("key", "moment").alias("asked"),
        F.struct("key", (seq_num - F.col(RECENCY_RANK) + 1).alias("number")).alias(
            "entry"
        ),
        RECENCY_RANK,
    )
    history_rows = timeline.filter("weight = 1").select(
        F.struct("key", "number").alias("entry"), FOUND
    )
    matches = lookup(lookup_keys, history_rows, "entry").drop("entry")
    if within is not None:
        matches = matches.filter(
            F.col("asked.moment") - F.col(FOUND)[time_col] <= F.lit(within)
        )

    join_key = F.struct(key, time_col).cast(matches.schema["asked"].dataType)
    keyed_rows = rows.select(join_key.alias("asked"), F.struct("*").alias("row"))
    joined = lookup(keyed_rows, matches, "asked", "left" if keep_all else "inner")
    return joined.select("row.*", RECENCY_RANK, FOUND)


def _build_numbered_timeline(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    time_col: str,
    then_by: Sequence[str],
    inclusive: bool,
) -> DataFrame:
    """Union history (``weight`` 1) and probe rows (weight 0), with a running total in ``number``."""
    timeline_cols = [F.col(key).alias("key"), F.col(time_col).alias("moment")]
    tiebreakers = {f"tie_{index}": column for index, column in enumerate(then_by)}
    history_rows = history.select(
        *timeline_cols,
        *[F.col(column).alias(name) for name, column in tiebreakers.items()],
        F.struct("*").alias(FOUND),
        F.lit(1).alias("weight"),
    )
    combined = union_by_name(
        [history_rows, rows.select(*timeline_cols, F.lit(0).alias("weight"))]
    )
    side_order = -F.col("weight") if inclusive else F.col("weight")
    # xxhash64 skips null fields, so also hash the string form to distinguish (1, null) and (null, 1).
    content_hash = F.xxhash64(FOUND, F.col(FOUND).cast("string"))
    return with_running_columns(
        combined.filter(F.isnotnull("key") & F.isnotnull("moment")),
        ["moment", side_order, *tiebreakers, content_hash],
        group_by=["key"],
        totals={"number": "weight"},
        drop_copies=True,
    ).drop(*tiebreakers)
