"""Range and hash partitioning layouts that enable partition pruning on stored tables.

Spark prunes partitions only when filtering on the partition column itself, so each layout
provides both the partition column and the matching read filter.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.functions.labels import bucketize
from gravida.sources.store import StoredTable

BAND = "band"
BUCKET = "bucket"


@dataclass(frozen=True)
class RangeLayout:
    """Range partitioning on a numeric column. Band ``i`` covers ``[edges[i], edges[i + 1])``."""

    column: str
    names: Sequence[str]
    edges: Sequence[float]

    def band(self) -> Column:
        """Return the partition value for each row, or null if the row falls in no band."""
        return bucketize(self.column, self.edges, [None, *self.names, None])

    def read_range(self, table: StoredTable, low: float, high: float) -> DataFrame:
        """Read rows with ``low <= value < high``, scanning only the overlapping partitions."""
        bands = zip(self.names, self.edges, self.edges[1:])
        overlapping_bands = [
            name for name, start, end in bands if start < high and low < end
        ]
        value = F.col(self.column)
        predicate = (
            F.col(BAND).isin(overlapping_bands) & (value >= low) & (value < high)
        )
        return table.read().filter(predicate).drop(BAND)


@dataclass(frozen=True)
class HashLayout:
    """Hash partitioning on a string column, with each file sorted by that column.

    Partitioning by the raw value would conflate null with the empty string, and free text would
    create an unbounded number of partitions.
    """

    column: str
    buckets: int = 64

    def write(self, rows: DataFrame, table: StoredTable) -> DataFrame:
        """Write ``rows`` and read them back. Each bucket gets one file, or several if large."""
        bucket = self._bucket(F.col(self.column))
        bucketed_df = rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET)
        written_df = table.replace(
            bucketed_df.sortWithinPartitions(BUCKET, self.column), [BUCKET]
        )
        return written_df.drop(BUCKET)

    def read_value(self, table: StoredTable, value: str | None) -> DataFrame:
        """Read rows matching ``value`` (null-safe), scanning only its hash bucket."""
        lookup_value = F.lit(value).cast("string")
        bucket_df = table.read().filter(F.col(BUCKET) == self._bucket(lookup_value))
        return bucket_df.filter(F.col(self.column).eqNullSafe(lookup_value)).drop(
            BUCKET
        )

    def _bucket(self, value: Column) -> Column:
        return F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("int")
