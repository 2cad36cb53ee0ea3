"""Shared ingest job orchestration: parse input once, quarantine rejected records and write tables."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Protocol, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import prepare_for_threads
from ledgerloom.sinks.files import PARQUET, FileFormat
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.documents import rejected, filter_valid_records
from ledgerloom.sources.feeds import Feed
from ledgerloom.storage import checkpoint, new_shared_path

QUARANTINE = "quarantine"

_MAX_CONCURRENT_JOBS = 8


class Layout(Protocol):
    """Interface for parsing a table's raw rows into records and rejection reasons."""

    name: str
    table: str

    def parse(self, raw: DataFrame) -> DataFrame: ...


def read_records(feed: Feed, layout: Layout) -> DataFrame:
    """Return a layout's valid records, for reports that read them once and need no quarantine."""
    return filter_valid_records(layout.parse(feed.raw(layout.table)))


class Run:
    """A single pass over a feed that writes its tables under ``folder``.

    Use as a context manager. Independent steps are submitted to Spark concurrently;
    exiting the context waits for all of them and raises if any failed.
    """

    def __init__(self, spark: SparkSession, feed: Feed, folder: str | None = None):
        prepare_for_threads(spark)
        self.spark = spark
        self.feed = feed
        self.folder = folder or new_shared_path(spark, "run")
        self._threads = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
        self._started: list[Future] = []
        self._closing: dict[str, DataFrame] = {}
        self._records: dict[Layout, Future[DataFrame]] = {}

    @classmethod
    def over_archive(
        cls, spark: SparkSession, data_dir: str, out_dir: str | None = None
    ) -> Self:
        return cls(spark, Archive(spark, data_dir), out_dir)

    def records(self, layout: Layout) -> DataFrame:
        """Return a layout's valid records. The input is parsed once and the result is reused.

        Rejected input is written to ``quarantine/source=<layout>`` with the rejection reason.
        """
        return self.records_of(layout)[0]

    def records_of(self, *layouts: Layout) -> list[DataFrame]:
        """Return :meth:`records` for several layouts, parsing them concurrently."""
        for layout in layouts:
            if layout not in self._records:
                # Layouts sharing a name differ only in level of detail and reject the same rows, so quarantine once.
                is_first = all(
                    existing.name != layout.name for existing in self._records
                )
                self._records[layout] = self.start(self._parse, layout, is_first)
        return [self._records[layout].result() for layout in layouts]

    def write(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads the written files."""
        self.store(df, self.path(name), file_format)
        return file_format.read(self.spark, self.path(name), df.schema)

    def start_writing(
        self, name: str, df: DataFrame, file_format: FileFormat = PARQUET
    ) -> None:
        """Write a table asynchronously. Use when no other step in this run depends on it."""
        self.start(self.store, df, self.path(name), file_format)

    def write_last(self, name: str, df: DataFrame) -> None:
        """Defer writing a table, such as a cursor, until all other writes in this run have succeeded."""
        self._closing[name] = df

    def start(self, action: Callable, *args: object) -> Future:
        """Run ``action`` in a background thread that inherits the caller's Spark job group."""
        future = self._threads.submit(
            inheritable_thread_target(self.spark)(action), *args
        )
        self._started.append(future)
        return future

    def path(self, name: str, folder: str | None = None) -> str:
        """Return a table's output path under ``folder``, which defaults to the run's directory."""
        return f"{folder or self.folder}/{name}"

    def store(self, df: DataFrame, path: str, file_format: FileFormat) -> None:
        """Write ``df`` to a :meth:`path`. Fails rather than overwriting an earlier run's output."""
        file_format.write(df, path)

    def _parse(self, layout: Layout, quarantine_rejects: bool) -> DataFrame:
        parsed = checkpoint(layout.parse(self.feed.raw(layout.table)))
        if quarantine_rejects:
            self.start_writing(f"{QUARANTINE}/source={layout.name}", rejected(parsed))
        return filter_valid_records(parsed)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                self._finish()
        finally:
            self._threads.shutdown(cancel_futures=True)

    def _finish(self) -> None:
        self._await_started()
        for name, df in self._closing.items():
            self.store(df, self.path(name), PARQUET)

    def _await_started(self) -> None:
        # The list can grow during iteration if one action submits another.
        errors = [error for future in self._started if (error := future.exception())]
        if errors:
            raise errors[0]
