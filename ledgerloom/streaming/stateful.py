"""Keyed state for streaming steps, backed by Spark's state store.

Stateful operators require a streaming plan, but a step is batch code over one micro-batch. A stateful job therefore
runs as two chained queries. The step parses and pre-aggregates its input and writes the result to a staging folder
(the inbox). A second query streams the inbox through a deduplication, aggregation, join or processor with timers.
The step blocks on that query, which keeps both on the same increment, and then continues with its output.

The second query runs for the lifetime of the job, so its RocksDB stores stay loaded on the executors. The cost of an
increment depends on the number of keys it touches, not on the total state size.
"""

import logging
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import QueryProgressEvent

from ledgerloom.sinks.files import PARQUET
from ledgerloom.storage import SharedPath, force_evaluation

BATCH = "batch"

Operator = Callable[[DataFrame], DataFrame]

_log = logging.getLogger(__name__)

_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint only each increment's changes; snapshots are taken in the background.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Timers fire and outer joins emit in a separate batch, after the one that advances the watermark.
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
    "spark.sql.streaming.pollingDelay": "25ms",
}


def deduplicate_by_key(*key_columns: str) -> Operator:
    """Return an operator that emits only the first row seen for each key."""
    return lambda stream: stream.dropDuplicates(list(key_columns))


def latest_value_lookup(*key_columns: str) -> Operator:
    """Return an update-mode operator that stores the latest ``value`` per key and emits it on lookup.

    Writes have a value and their increment number in ``stored_in``. Lookups have theirs in ``asked_in``.
    """

    def aggregate(stream: DataFrame) -> DataFrame:
        max_increments = (F.max(name).alias(name) for name in ("stored_in", "asked_in"))
        latest = stream.groupBy(*key_columns).agg(
            max_by("value", "stored_in").alias("value"), *max_increments
        )
        requested = latest.where("asked_in >= stored_in").observe(
            "recall", count("*").alias("recalled")
        )
        return requested.select(*key_columns, "value.*")

    return aggregate


def read_state_variable(
    spark: SparkSession, folder: str, name: str, variable_name: str
) -> DataFrame:
    """Read the ``key`` and ``value`` of each entry in a processor's state variable for the job in ``folder``."""
    reader = (
        _with_state_store(spark)
        .read.format("statestore")
        .option("stateVarName", variable_name)
    )
    return reader.load(f"{folder}/_state/{name}/progress").select("key", "value")


class StatefulQueries:
    """A context manager for the stateful queries of the job in ``folder``. Each query starts on its first input."""

    def __init__(self, folder: str):
        self._folder, self._stopped = folder, False
        self._queries: dict[str, _StatefulQuery] = {}

    def feed(
        self,
        name: str,
        df: DataFrame,
        operator: Operator,
        mode: str,
        output_path: str,
        writer_id: str,
    ) -> DataFrame:
        """Submit an increment's rows to a query exactly once and return the result written to ``output_path``."""
        if self._stopped:
            raise RuntimeError("the job has been stopped")
        if name not in self._queries:
            self._queries[name] = _StatefulQuery(
                f"{self._folder}/_state/{name}", name, df, operator, mode
            )
        return self._queries[name].feed(df, output_path, writer_id)

    def stop(self) -> None:
        self._stopped = True
        while self._queries:
            self._queries.popitem()[1].stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()


class ProgressLogger(StreamingQueryListener):
    """Logs the observed metrics and the updated and total state row counts for each batch of a stateful query."""

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        metrics = {
            name: value
            for row in progress.observedMetrics.values()
            for name, value in row.asDict().items()
        }
        metrics["state_updated"] = sum(
            state.numRowsUpdated for state in progress.stateOperators
        )
        metrics["state_held"] = sum(
            state.numRowsTotal for state in progress.stateOperators
        )
        _log.info("%s, batch %d: %s", progress.name, progress.batchId, metrics)

    def onQueryStarted(self, event: object) -> None:
        return None

    def onQueryTerminated(self, event: object) -> None:
        return None


class _StatefulQuery:
    """A single stateful query, with its inbox and checkpoint under ``base_path``."""

    def __init__(
        self,
        base_path: str,
        name: str,
        template_df: DataFrame,
        operator: Operator,
        mode: str,
    ):
        self._session = _with_state_store(template_df.sparkSession)
        self._inbox = f"{base_path}/inbox"
        stream = operator(
            self._session.readStream.schema(template_df.schema).parquet(
                f"{self._inbox}/[0-9]*"
            )
        )
        writer = (
            stream.writeStream.queryName(name).outputMode(mode).foreachBatch(self._save)
        )
        self._schema = stream.schema.toDDL()
        self._writer = writer.option("checkpointLocation", f"{base_path}/progress")
        self._query: StreamingQuery | None = None
        self._listener = ProgressLogger() if _log.isEnabledFor(logging.INFO) else None
        if self._listener:
            self._session.streams.addListener(self._listener)

    def feed(self, df: DataFrame, output_path: str, writer_id: str) -> DataFrame:
        spark = df.sparkSession
        staging_path = f"{self._inbox}/{output_path.rpartition('=')[2]}"
        self._output, self._author = output_path, writer_id
        # If the output path exists, the query has already received these rows, though it may not have finished them.
        staged = not SharedPath(spark, output_path).exists() and PARQUET.write_once(
            df, staging_path, writer_id
        )
        if self._query is None or not self._query.isActive:
            self._query = self._writer.start()
        self._query.processAllAvailable()
        if not self._query.isActive:
            raise RuntimeError(
                f"{self._query.name} was stopped before it had finished {output_path}"
            )
        if staged:
            # The file source lists the inbox many times a second, so remove processed files to keep it small.
            SharedPath(spark, staging_path).remove()
        return spark.read.schema(self._schema).parquet(output_path).drop(BATCH)

    def stop(self) -> None:
        if self._query:
            self._query.stop()
        if self._listener:
            self._session.streams.removeListener(self._listener)

    def _save(self, batch_df: DataFrame, batch_id: int) -> None:
        if not PARQUET.write_once(
            batch_df, f"{self._output}/{BATCH}={batch_id}", self._author
        ):
            force_evaluation(batch_df)


def _with_state_store(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    settings = spark.conf.getAll | _STATE_STORE_CONFIG
    if spark.sparkContext.master.startswith("local["):
        # Each partition has its own RocksDB instance, so local mode gains nothing from more partitions than cores.
        settings[_PARTITIONS] = min(
            int(spark.conf.get(_PARTITIONS)), spark.sparkContext.defaultParallelism
        )
    for key, value in settings.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session
