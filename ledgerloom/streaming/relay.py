"""Consume an exporter's topics and republish each entity as a keyed message with the lake's short field names.

Input records use the schema of Spark's Kafka source, and topics are named ``<chain>.<feed>``, e.g. ``eth.log.etl``.
The source can be any stream with that schema, and the sink any function that accepts the messages.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ledgerloom.entities import DecodedInputs, IngestOptions, find_entity
from ledgerloom.functions.sql import project, struct_of
from ledgerloom.operators.ordered import Slicing, number_rows
from ledgerloom.sinks.messages import as_kafka_records
from ledgerloom.sources import exporter, lake
from ledgerloom.sources.feeds import SOURCE, union_with_source_tag
from ledgerloom.sources.lines import LineLayout
from ledgerloom.storage import checkpoint
from ledgerloom.streaming.increments import Increment, JobFinished, Tables, follow

MESSAGES = "messages"

Destination = Callable[[Increment, DataFrame], object]

_BACKLOG = "backlog"
_SENT = "messages_sent"
_FEEDS = (
    exporter.BLOCKS,
    exporter.TRANSACTIONS,
    exporter.TRANSFERS,
    exporter.LOGS,
    exporter.FAT_TRANSACTIONS,
)
# Maps imported column names to their names in the lake.
_COLUMN_RENAMES = {
    name: name.removeprefix("receipt_") for name in exporter.TRANSACTIONS.late_fields
} | {
    "receipt_root": "receipts_root",
    "transaction_hash": "hash",
}


def to_files(increment: Increment, messages: DataFrame) -> None:
    """Append the messages to the job's ``messages`` table, exactly once."""
    increment.write(MESSAGES, messages)


def to_kafka(bootstrap_servers: str) -> Destination:
    """Return a destination that publishes to Kafka with at-least-once delivery. Requires Spark's Kafka connector."""
    options = {"kafka.bootstrap.servers": bootstrap_servers}
    return (
        lambda _, messages: as_kafka_records(messages)
        .write.format("kafka")
        .options(**options)
        .save()
    )


@dataclass(frozen=True)
class Relay:
    """Republishes each valid record as one message, replacing the topic's ``.etl`` suffix with ``.lake``.

    Blank and header lines are skipped. Malformed lines are quarantined, with their topic and offset in ``seq``.

    Attributes:
        topics: Regular expression matching the full names of the topics to consume.
        destination: Sink for the output messages.
        limit: Maximum number of messages to publish in this run. Any excess is kept in a backlog for the next run.
        run_number: Identifies the run. Restarting with the same number resumes it without resetting its message count.
    """

    topics: str = r"(?s).*\.etl"
    destination: Destination = to_files
    limit: int | None = None
    run_number: int = 1

    def run(
        self,
        records: DataFrame,
        folder: str | None,
        trigger_interval: str | None = None,
    ) -> Tables:
        """Relay records from the offsets checkpointed in ``folder`` until the stream ends or the limit is reached."""
        raw = project(
            records.where(col("topic").rlike(rf"^(?:{self.topics})\z")),
            seq=struct_of("topic", "partition", "offset"),
            received_at="timestamp",
            chain=r"regexp_replace(topic, r'\.[^.]+\.etl\z', '')",
            feed="substring_index(topic, '.', -2)",
            body="string(value)",
        )
        return follow(
            raw, self._step, folder, trigger_interval, wake_up=trigger_interval is None
        )

    def _step(self, increment: Increment, raw: DataFrame) -> None:
        progress = increment.previous(_SENT, "run_number int, sent bigint").where(
            col("run_number") == self.run_number
        )
        sent_count = sum(row.sent for row in progress.collect())
        if self.limit is not None and sent_count >= self.limit:
            raise JobFinished(
                f"run {self.run_number} has published {sent_count} messages"
            )
        # Every feed filters the same records, so checkpoint them to fetch from the source only once.
        increment.hand_over(
            lambda inner, _: self._publish(inner, sent_count), checkpoint(raw)
        )

    def _publish(self, increment: Increment, sent_count: int) -> None:
        increment.records_of(*_FEEDS)
        decoded = union_with_source_tag(
            {feed.name: _build_messages(increment, feed) for feed in _FEEDS}
        ).drop(SOURCE)
        outgoing = checkpoint(
            decoded.unionByName(increment.previous(_BACKLOG, decoded.schema))
        )
        count, backlog = outgoing.count(), outgoing.limit(0)
        if self.limit is not None and sent_count + count > self.limit:
            count, by_offset = self.limit - sent_count, Slicing.for_tasks(
                outgoing, "source_offset"
            )
            tiebreakers = ["source_topic", "source_partition"]
            numbered = checkpoint(
                number_rows(
                    project(outgoing, "*", feed="0"),
                    ["feed"],
                    by_offset,
                    "place",
                    tiebreakers,
                )
            )
            outgoing, backlog = (
                numbered.where(f"place {op} {count}").select(*outgoing.columns)
                for op in ("<", ">=")
            )
        increment.start(
            self.destination,
            increment,
            outgoing.withColumn("run_number", lit(self.run_number)),
        )
        increment.start_writing(_BACKLOG, backlog)
        progress = project(
            increment.spark.range(1),
            run_number=f"{self.run_number:d}",
            sent=f"{sent_count + count}L",
        )
        increment.write_last(_SENT, progress)


def _build_messages(increment: Increment, feed: LineLayout) -> DataFrame:
    entity = find_entity(feed.name)
    lake_layout = lake.layout_for(feed.name.removesuffix(".etl"))
    metadata_exprs = {
        **{
            f"source_{name}": f"seq.{name}" for name in ("topic", "partition", "offset")
        },
        "topic": f"concat(chain, '.{lake_layout.name}')",
        "message_key": f"string({entity.key})",
        "message_ts": entity.time,
    }
    imported = entity.build(
        DecodedInputs(increment, IngestOptions(), with_headers=False)
    )
    renamed = project(
        imported, "*", **metadata_exprs, simulation="string(NULL)"
    ).withColumnsRenamed(_COLUMN_RENAMES)
    lines = lake.to_lines(renamed, lake_layout, *metadata_exprs)
    return project(
        lines, *list(metadata_exprs)[:-1], ts="message_ts", message_value="line"
    )
