"""Output sinks for entity tables. Any object with a compatible ``write`` method can be used as one."""

import sys
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerloom.retry import Retry
from ledgerloom.run import Run
from ledgerloom.sinks.files import (
    HOURLY_FOLDERS,
    PARQUET,
    FileFormat,
    partition_by_block_hour,
)
from ledgerloom.sinks.messages import (
    as_json,
    as_kafka_records,
    build_keyed_messages,
    topic_per_chain,
)
from ledgerloom.sinks.outbox import Outbox
from ledgerloom.sinks.webhook import HttpSender, Sender, deliver
from ledgerloom.sources import lake
from ledgerloom.storage import checkpoint, compact_partitions
from ledgerloom.streaming.increments import Increment


@dataclass(frozen=True)
class OutputTable:
    """A table to write, with its ``key`` column and a SQL expression for its event time in milliseconds."""

    name: str
    rows: DataFrame
    key: str
    time: str = "ts"


class Output(Protocol):
    """An output sink. In a stream, it is called once per micro-batch and again if that batch is replayed."""

    def write(self, run: Run, table: OutputTable) -> None: ...


@dataclass(frozen=True)
class FileOutput:
    """Writes files to ``<folder>/<table>``. ``folder`` defaults to the run's directory."""

    folder: str | None = None
    file_format: FileFormat = PARQUET
    hourly: bool = False

    def write(self, run: Run, table: OutputTable) -> None:
        df, file_format = table.rows, self.file_format
        if self.hourly:
            df = partition_by_block_hour(df, table.time)
            file_format = replace(file_format, folders=HOURLY_FOLDERS)
        run.store(df, run.path(table.name, self.folder), file_format)


@dataclass(frozen=True)
class LakeFileOutput:
    """Writes EVM tables as JSON or CSV lines with the lake's short field names, partitioned by chain.

    Rows that would not round-trip are written to the run's ``<table>_unstorable`` table with the reason.
    """

    folder: str | None = None
    csv: bool = False

    def write(self, run: Run, table: OutputTable) -> DataFrame:
        """Write the table and return the written (chain, line) rows."""
        serialized = checkpoint(
            lake.to_lines(table.rows, lake.layout_for(table.name), csv=self.csv)
        )
        run.write(
            f"{table.name}_unstorable",
            compact_partitions(serialized.where("reason IS NOT NULL")),
        )
        lines = serialized.where("reason IS NULL").drop("reason")
        run.store(
            lines,
            run.path(table.name, self.folder),
            FileFormat("text", folders=["chain"]),
        )
        return lines


@dataclass(frozen=True)
class ConsoleOutput:
    """Prints each row as a JSON line, fetching one rebalanced partition to the driver at a time."""

    def write(self, run: Run, table: OutputTable) -> None:
        for (line,) in (
            table.rows.select(as_json(table.rows)).hint("rebalance").toLocalIterator()
        ):
            sys.stdout.write(f"{line}\n")


@dataclass(frozen=True)
class NoopOutput:
    """Writes nothing. Intended for runs that only produce alerts."""

    def write(self, run: Run, table: OutputTable) -> None:
        return None


@dataclass(frozen=True)
class KafkaOutput:
    """Publishes keyed JSON messages to ``topic`` (default ``<chain>.<table>``). Requires the Kafka connector."""

    servers: str
    topic: str | None = None

    def records(self, table: OutputTable) -> DataFrame:
        topic = lit(self.topic) if self.topic else topic_per_chain(table.name)
        return as_kafka_records(build_keyed_messages(table.rows, topic, table.key))

    def write(self, run: Run, table: OutputTable) -> None:
        self.records(table).write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()


@dataclass(frozen=True)
class WebhookOutput:
    """Sends one JSON payload per row, retrying according to ``retry``.

    A stream keeps undelivered payloads in an :class:`~ledgerloom.sinks.outbox.Outbox` for later micro-batches.
    A batch run fails once retries are exhausted, and records accepted payloads in ``<table>_delivered``.
    """

    sender: Sender
    retry: Retry = Retry()

    def write(self, run: Run, table: OutputTable) -> None:
        payloads = table.rows.select(as_json(table.rows).alias("payload"))
        if isinstance(run, Increment):
            Outbox(self.sender, at_first=self.retry).send(run, table.name, payloads)
        else:
            run.write(
                f"{table.name}_delivered", deliver(payloads, self.sender, self.retry)
            )


def parse_output(
    text: str, file_format: FileFormat = PARQUET, *, hourly: bool = False
) -> Output:
    """Parse a sink spec: ``console``, ``none``, ``kafka://servers[/topic]``, an HTTP URL, ``lake:path`` or a path."""
    scheme, _, rest = text.partition("://")
    if text == "console":
        return ConsoleOutput()
    if text == "none":
        return NoopOutput()
    if text.startswith("lake:"):
        return LakeFileOutput(text.removeprefix("lake:"), csv=file_format.name == "csv")
    if scheme == "kafka":
        servers, _, topic = rest.partition("/")
        return KafkaOutput(servers, topic or None)
    if scheme in ("http", "https"):
        return WebhookOutput(HttpSender(text))
    return FileOutput(text, file_format, hourly)
