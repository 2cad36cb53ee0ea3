"""SparkSession defaults tuned for these jobs. The jobs also work with any other session."""

import threading

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streams checkpoint DataFrames in every micro-batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A body value can be several megabytes, so the default 4096 rows per batch would use gigabytes.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Every micro-batch reruns dozens of identical plans; cache their generated code and keep plan descriptions short.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}
_CLUSTER_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Without its native library, Hadoop spawns a process for each local file it creates and several for each streaming
# checkpoint rename. In local mode, skip the extra checkpoint checksum file and use plain FileSystem renames.
_LOCAL_CONFIG = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}
_PARSER_IS_PREPARED = threading.Event()


def session_builder(
    local_cores: int | None = None, local_memory: str = "8g"
) -> SparkSession.Builder:
    """Return a session builder that uses local mode if ``local_cores`` is set, otherwise the spark-submit settings."""
    builder = SparkSession.builder.appName("ledgerloom").config(map=_DEFAULTS)
    if local_cores is None:
        return builder.config(map=_CLUSTER_CONFIG)
    return (
        builder.master(f"local[{local_cores}]")
        .config("spark.driver.memory", local_memory)
        .config(map=_LOCAL_CONFIG)
        .config("spark.sql.shuffle.partitions", local_cores)
    )


def prepare_for_threads(spark: SparkSession) -> None:
    """Warm up the SQL parser for thread-safe use. Call before starting threads; repeated calls are no-ops.

    Spark's parser has a shared cache for the first thousand text positions, populated without locking when it finds
    a single-character token at one. On ARM, a thread can see a partially initialized entry and read the wrong
    character. Parsing a digit at each of those positions fully populates the cache and avoids the race condition.
    """
    if not _PARSER_IS_PREPARED.is_set():
        digits = f"0 IN ({','.join('0' * 500)})"
        spark.range(0).selectExpr(
            *(
                " " * offset + (digits if offset < 2 else "0")
                for offset in range(len("0 IN ("))
            )
        )
        _PARSER_IS_PREPARED.set()
