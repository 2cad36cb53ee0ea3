"""Performance settings, read from the Spark session so they can be overridden with ``--conf``.

They affect only how work is distributed, never the results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Target number of rows per task for order-dependent operations.
ROWS_PER_TASK = Setting("spark.ledgerloom.rowsPerTask", 200_000)

# Target size of an archive micro-batch, in on-disk bytes per cluster core.
INCREMENT_BYTES_PER_CORE = Setting("spark.ledgerloom.incrementBytesPerCore", 256 << 20)

# A table is broadcast only if its measured size is at most this many bytes.
BROADCAST_BYTES = Setting("spark.ledgerloom.broadcastBytes", 32 << 20)
