"""Exactly-once tables for ``foreachBatch``.

A streaming job is a *step* that processes one increment (micro-batch) of its input at a time. It writes
``<table>/increment=<n>`` partitions, each committed atomically and never rewritten, so replaying an
increment after a failure is idempotent.

Per-chain state is stored in another such table, which the next increment reads. Keying the state store by chain
would put all rows of the busiest chain in one task. A step is ordinary batch code instead: it pre-aggregates,
splits hot chains across many tasks and shares its logic with the historical batch jobs. Per-block and
per-transaction state is kept in Spark's state store; see :mod:`ledgerloom.streaming.stateful`.
"""

import logging
from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerloom.functions.sql import project, struct_of
from ledgerloom.retry import Retry
from ledgerloom.run import Run
from ledgerloom.session import prepare_for_threads
from ledgerloom.sinks.files import PARQUET, FileFormat
from ledgerloom.sources.feeds import Feed, RowFeed, assign_arrival_seq
from ledgerloom.storage import (
    SharedPath,
    force_evaluation,
    empty_table,
    new_shared_path,
)
from ledgerloom.streaming.stateful import (
    BATCH,
    Operator,
    StatefulQueries,
    latest_value_lookup,
)

INCREMENT = "increment"
PROGRESS = "_progress"
RESTART_POLICY = Retry(attempts=3)

_POLL_INTERVAL_SECONDS = 0.2
_QUERY_ID = "sql.streaming.queryId"
# Rows without a ``seq`` are numbered starting at the increment number times this value.
_ROWS_PER_INCREMENT = 1 << 36


class JobFinished(Exception):
    """Raised by a step, before any write, to stop the stream without committing the current increment."""


class Increment(Run):
    """A run over one increment. Increments are numbered consecutively from 0.

    ``job_id`` distinguishes output that this job wrote before a failure from output that it does not own.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed: Feed,
        folder: str,
        number: int,
        job_id: str,
        state: StatefulQueries,
    ):
        super().__init__(spark, feed, folder)
        self.number = number
        self.job_id = job_id
        self.repeated = False
        self.first_seq = number * _ROWS_PER_INCREMENT
        self._state = state

    def path(self, name: str, folder: str | None = None) -> str:
        return f"{super().path(name, folder)}/{INCREMENT}={self.number}"

    def store(self, df: DataFrame, path: str, file_format: FileFormat) -> None:
        if not file_format.write_once(df, path, self.job_id):
            self.repeated = True

    def hand_over(self, step: "Step", rows: DataFrame) -> None:
        """Run another step on ``rows`` as part of this increment and wait for its writes to finish."""
        apply_step(step, rows, self.folder, self.number, self.job_id, self._state)

    def previous(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the previous increment's partition of a table; empty for the first increment."""
        return self._written_by(self.number - 1, name, schema)

    def last_written(self, name: str, schema: StructType | str) -> DataFrame:
        """Like :meth:`previous`, for a table that is only written by increments that change it."""
        increments = Tables(self.spark, self.folder).increments(name)
        return self._written_by(
            max((n for n in increments if n < self.number), default=-1), name, schema
        )

    def through(
        self,
        name: str,
        rows: DataFrame,
        operator: Operator,
        output_mode: str = "append",
    ) -> DataFrame:
        """Apply a stateful streaming ``operator`` to ``rows``, using the state from all previous increments.

        The output is appended to the table ``name`` and returned. Every increment must pass the same operator.
        """
        return self._state.feed(
            name, rows, operator, output_mode, self.path(name), self.job_id
        )

    def recall(self, name: str, schema: StructType | str, keys: DataFrame) -> DataFrame:
        """Look up the latest row that any previous increment wrote to a table for each of ``keys``.

        Each increment writes at most one row per key. The next increment upserts those rows into the state
        store while looking up its own keys.
        """
        previous = self.previous(name, schema)
        key_cols = keys.columns
        if not self.number:
            return previous
        updates = project(
            previous,
            *key_cols,
            value=struct_of(*previous.drop(*key_cols).columns),
            stored_in=str(self.number),
        )
        rows = updates.unionByName(
            project(keys, *key_cols, asked_in=str(self.number)),
            allowMissingColumns=True,
        )
        return self.through(
            f"{name}_recalled", rows, latest_value_lookup(*key_cols), "update"
        )

    def _written_by(
        self, number: int, name: str, schema: StructType | str
    ) -> DataFrame:
        if number < 0:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{name}/{INCREMENT}={number}"
        )

    def _finish(self) -> None:
        """Stage the ``write_last`` tables concurrently with the other writes, and commit them after those finish."""
        for name, df in self._closing.items():
            if not PARQUET.write_once(
                df, self.path(name), self.job_id, wait=self._await_started
            ):
                self.repeated = True
        self._await_started()


Step = Callable[[Increment, DataFrame], None]


@dataclass(frozen=True)
class Tables:
    """Reader for the Parquet tables that a job's increments have written under ``folder``."""

    spark: SparkSession
    folder: str

    def increments(self, name: str) -> list[int]:
        """List the numbers of the increments that have written to a table."""
        return SharedPath(self.spark, f"{self.folder}/{name}").partition_numbers(
            INCREMENT
        )

    def versions(self, name: str) -> DataFrame:
        """Read all rows of a table, including the ``increment`` partition column."""
        return self.spark.read.parquet(f"{self.folder}/{name}").drop(BATCH)

    def appended(self, name: str) -> DataFrame:
        """Read all rows of an append-only table."""
        return self.versions(name).drop(INCREMENT)

    def latest(self, name: str) -> DataFrame:
        """Read the latest snapshot of a table that every increment writes in full."""
        return self.spark.read.parquet(
            f"{self.folder}/{name}/{INCREMENT}={self.increments(name)[-1]}"
        )


@dataclass(frozen=True)
class RunningJob:
    """A proxy for a streaming ``query`` that also stops the step's stateful queries when the query terminates."""

    query: StreamingQuery
    state: StatefulQueries

    def __getattr__(self, name: str) -> object:
        return getattr(self.query, name)

    def awaitTermination(self, timeout: float | None = None) -> bool | None:
        try:
            return self.query.awaitTermination(timeout)
        finally:
            if not self.query.isActive:
                self.state.stop()

    def stop(self) -> None:
        self.query.stop()
        self.state.stop()


def apply_step(
    step: Step,
    rows: DataFrame,
    folder: str,
    number: int,
    job_id: str = "scheduled",
    state: StatefulQueries | None = None,
) -> None:
    """Run a step on one increment. A scheduler may call this directly instead of using a stream.

    Without the ``state`` of a running job, any stateful queries are resumed for this increment only.
    """
    rows = assign_arrival_seq(rows, number * _ROWS_PER_INCREMENT)
    with (
        nullcontext(state) if state else StatefulQueries(folder) as queries,
        Increment(
            rows.sparkSession, RowFeed(rows), folder, number, job_id, queries
        ) as increment,
    ):
        step(increment, rows)
    if increment.repeated:
        # Upstream stateful operators only commit their state if the rows are evaluated.
        force_evaluation(rows)


def start(
    stream: DataFrame,
    step: Step,
    folder: str,
    every: str | None = None,
    *,
    wake_up: bool = False,
) -> RunningJob:
    """Start ``step`` on a stream, resuming from the checkpoint in ``folder``.

    With ``every``, such as ``"5 seconds"``, the query triggers at that interval until it is stopped.
    Otherwise it processes all available data and terminates. ``wake_up`` makes every trigger produce an
    increment, for steps that have work to do even without new rows; it must be set from the first run.
    """
    if wake_up:
        heartbeats = stream.sparkSession.readStream.format("rate-micro-batch").options(
            rowsPerBatch=1, numPartitions=1
        )
        stream = stream.unionByName(
            heartbeats.load().where("value < 0").select(), allowMissingColumns=True
        )
    return _start(stream, lambda rows, _: rows, step, folder, every)


def follow(
    stream: DataFrame,
    step: Step,
    folder: str | None,
    every: str | None = None,
    *,
    wake_up: bool = False,
) -> Tables:
    """Like :func:`start`, but run the query to termination using :func:`run_with_restarts`."""
    folder = folder or new_shared_path(stream.sparkSession, "run")
    run_with_restarts(lambda: start(stream, step, folder, every, wake_up=wake_up))
    return Tables(stream.sparkSession, folder)


def run_planned_increments(
    spark: SparkSession,
    num_increments: int,
    rows_of: Callable[[int], DataFrame],
    step: Step,
    folder: str,
) -> Tables:
    """Run ``step`` on ``rows_of(number)`` for each unprocessed increment number below ``num_increments``.

    The query reads one marker file per increment, so its checkpoint tracks which are complete. It is
    stopped after the first increment and resumed, so that a job that cannot resume fails at the start
    of a long backfill rather than at its first outage.
    """
    marker_dir = f"{folder}/_tickets"
    num_markers = len(SharedPath(spark, marker_dir).partition_numbers(INCREMENT))
    for end in sorted({min(num_markers + 1, num_increments), num_increments}):
        for number in range(num_markers, end):
            SharedPath(spark, f"{marker_dir}/{INCREMENT}={number}").write_text(
                f"{number}\n"
            )
        num_markers = max(num_markers, end)
        stream = spark.readStream.option("maxFilesPerTrigger", 1).text(marker_dir)
        run_with_restarts(
            partial(
                _start, stream, lambda _, number: rows_of(number), step, folder, None
            )
        )
    return Tables(spark, folder)


def run_with_restarts(
    start_query: Callable[[], RunningJob],
    until: Callable[[RunningJob], bool] = lambda query: False,
    retry: Retry = RESTART_POLICY,
) -> None:
    """Run a query until it terminates, its step raises :class:`JobFinished` or ``until`` returns true.

    The query is restarted on failure. Only consecutive failures count towards the ``retry`` limit.
    """
    failures = 0
    while True:
        query = start_query()
        try:
            while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
                if until(query):
                    query.stop()
            return
        except StreamingQueryException as error:
            if f"{JobFinished.__name__}: " in str(error):
                return
            failures = 1 if query.lastProgress else failures + 1
            if failures >= retry.attempts:
                raise
            logging.getLogger(__name__).warning(
                "restarting query %s after: %s", query.id, error
            )
            retry.pause(failures)


def _start(
    stream: DataFrame,
    rows_of: Callable[[DataFrame, int], DataFrame],
    step: Step,
    folder: str,
    every: str | None,
) -> RunningJob:
    state = StatefulQueries(folder)

    def process_batch(batch: DataFrame, number: int) -> None:
        # The query id is stable across restarts as long as the checkpoint is kept.
        job_id = batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
        apply_step(step, rows_of(batch, number), folder, number, job_id, state)

    prepare_for_threads(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return RunningJob(
        writer.option("checkpointLocation", f"{folder}/{PROGRESS}").start(), state
    )
