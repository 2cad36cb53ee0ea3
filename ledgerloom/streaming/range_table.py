"""A copy-on-write table partitioned by block range, where an increment rewrites only the affected ranges.

An increment atomically writes the full new contents of its ranges, then records those folders as the current
versions. Reads are a plain scan of the current folders. Superseded folders are retained, so a crash loses no
data and in-flight queries can finish.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from ledgerloom.sinks.files import FileFormat
from ledgerloom.storage import checkpoint, empty_table
from ledgerloom.streaming.increments import INCREMENT, Increment, Tables

# Each range is further partitioned by this column.
SUBPARTITION = "shelf"
CANONICAL = "standing"

_RANGE = "blocks"
_FORMAT = FileFormat(folders=[_RANGE, SUBPARTITION])


@dataclass(frozen=True)
class RangeTable:
    """A table partitioned as ``blocks=<chain>_<first number>``. ``blocks_per_range`` must not change between runs."""

    name: str
    blocks_per_range: int = 1000

    def rewrite(
        self,
        increment: Increment,
        changes: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite every range that contains a (chain, block_number) from ``changes``.

        ``merge`` receives the union of the changes and the existing rows of those ranges. It must return the new
        contents, with at least one row per range and the same columns plus ``SUBPARTITION``.
        """
        changes = checkpoint(changes)
        affected_ranges = checkpoint(self._ranged(changes).select(_RANGE).distinct())
        versions = self._current(increment)
        existing = self._stored_in(increment, affected_ranges, changes.schema)
        merged = self._ranged(merge(changes.unionByName(existing))).hint(
            "rebalance", _RANGE
        )
        increment.start_writing(self.name, merged, _FORMAT)
        new_versions = affected_ranges.withColumn("version", lit(increment.number))
        increment.write_last(
            self._versions,
            versions.join(affected_ranges, _RANGE, "left_anti").union(new_versions),
        )

    def stored_near(self, increment: Increment, df: DataFrame) -> DataFrame:
        """Read the rows that earlier increments stored in any subpartition of ``df``'s ranges, using its schema."""
        return self._stored_in(
            increment, self._ranged(df).select(_RANGE).distinct(), df.schema
        )

    @property
    def range_start(self) -> str:
        """SQL expression for the start of the range that contains ``block_number``."""
        return f"block_number DIV {self.blocks_per_range:d} * {self.blocks_per_range:d}"

    def read(
        self, tables: Tables, schema: StructType | str, subpartition: str = CANONICAL
    ) -> DataFrame:
        """Read the current rows of a subpartition, selecting the columns in ``schema``."""
        df = self._read(
            tables.spark, tables.folder, tables.latest(self._versions), schema
        )
        return df.where(col(SUBPARTITION) == subpartition).drop(SUBPARTITION)

    def _current(self, increment: Increment) -> DataFrame:
        return increment.previous(self._versions, f"{_RANGE} string, version int")

    def _stored_in(
        self, increment: Increment, ranges: DataFrame, schema: StructType
    ) -> DataFrame:
        versions = self._current(increment).join(ranges, _RANGE, "left_semi")
        return self._read(increment.spark, increment.folder, versions, schema).drop(
            SUBPARTITION
        )

    def _read(
        self,
        spark: SparkSession,
        folder: str,
        versions: DataFrame,
        schema: StructType | str,
    ) -> DataFrame:
        empty_df = empty_table(spark, schema).withColumn(SUBPARTITION, lit(""))
        base_path = f"{folder}/{self.name}"
        # Collects one path per folder to the driver, which Spark's own file listing would hold anyway.
        paths = [
            f"{base_path}/{INCREMENT}={version}/{_RANGE}={name}"
            for name, version in versions.collect()
        ]
        if not paths:
            return empty_df
        return (
            spark.read.schema(empty_df.schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*empty_df.columns)
        )

    def _ranged(self, df: DataFrame) -> DataFrame:
        # Chains whose names differ only in special characters share partitions, which is harmless.
        range_sql = rf"concat(regexp_replace(left(chain, 100), r'\W', '-'), '_', {self.range_start})"
        return df.withColumn(_RANGE, expr(range_sql))

    @property
    def _versions(self) -> str:
        return f"{self.name}_versions"
