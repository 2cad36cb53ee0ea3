"""Jobs that export transactions as files or messages."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size

from ledgerloom.functions.sql import project
from ledgerloom.operators.transaction_feed import deduplicate_by_seq
from ledgerloom.run import Run
from ledgerloom.sinks.files import HOURLY_FOLDERS, FileFormat, partition_by_block_hour
from ledgerloom.sinks.messages import build_keyed_messages, topic_per_chain
from ledgerloom.sources.archive import Archive
from ledgerloom.sources.feeds import union_with_source_tag
from ledgerloom.storage import checkpoint, new_shared_path

_BLOCK_MS = "unix_millis(block_time)"


def hourly_folder_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    rows_per_file: int = 5000,
    bytes_per_file: int | None = None,
) -> DataFrame:
    """Stream the full transaction feed to Parquet, partitioned by chain, date and hour.

    Partitions use the block time in UTC, so late rows are written to earlier partitions. Returns
    per-partition statistics computed from the written files.
    """
    archive = Archive(spark, data_dir)
    run_dir = out_dir or new_shared_path(spark, "run")
    base_format = FileFormat("parquet", HOURLY_FOLDERS, rows_per_file, bytes_per_file)
    file_format = base_format.sized_for(archive.table("tx_feed"))
    partitioned = partition_by_block_hour(
        archive.as_streams().table("tx_feed"), _BLOCK_MS
    )
    file_format.start_stream(
        partitioned, f"{run_dir}/transactions", f"{run_dir}/_progress"
    ).awaitTermination()

    written = file_format.read(spark, f"{run_dir}/transactions", partitioned.schema)
    file_stats = written.groupBy(*HOURLY_FOLDERS, "_metadata.file_name").agg(
        count("*").alias("rows"),
        F.sum(size("logs.index")).alias("logs"),
        F.min("block_number").alias("first"),
        F.max("block_number").alias("last"),
    )
    return file_stats.groupBy(*HOURLY_FOLDERS).agg(
        F.sum("rows").alias("row_count"),
        F.sum("logs").alias("log_count"),
        F.min("first").alias("first_block"),
        F.max("last").alias("last_block"),
        count("*").alias("file_count"),
    )


def keyed_message_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    send: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """Serialise transactions and heads as keyed JSON messages for a broker.

    Transactions go to the topic ``<chain>.tx``, keyed by hash, and heads to ``<chain>.block``, keyed by number.
    Messages are passed to ``send`` if provided, and otherwise written to Parquet partitioned by topic.
    """
    archive = Archive(spark, data_dir)
    ts = expr(_BLOCK_MS).alias("ts")
    transactions = build_keyed_messages(
        deduplicate_by_seq(archive.table("tx_feed")),
        topic_per_chain("tx"),
        "hash",
        "seq",
        ts,
    )
    blocks = build_keyed_messages(
        archive.table("chain_heads"),
        topic_per_chain("block"),
        "block_number",
        "seq",
        ts,
    )
    messages = transactions.unionByName(blocks).select(
        "topic", "seq", "message_key", "ts", "message_value"
    )
    if send:
        send(messages)
        return messages
    with Run(spark, archive, out_dir) as run:
        return run.write("messages", messages, FileFormat("parquet", folders=["topic"]))


def stored_format_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    formats: Sequence[str] = ("json", "csv", "parquet"),
) -> DataFrame:
    """Write the feed's transactions in each of ``formats``, then read them back and return their union.

    The round trip is lossless: nulls stay distinct from empty strings, and amounts keep full precision.
    """
    file_formats = [FileFormat(name) for name in formats]
    transactions = project(
        Archive(spark, data_dir).table("tx_feed"),
        "seq",
        "chain",
        ts=_BLOCK_MS,
        i="transaction_index",
        hash="hash",
        blk="block_number",
        from_address="from_address",
        to_address="to_address",
        inp="input",
        v="string(value)",
        tip="max_priority_fee_per_gas",
        st="receipt_status",
    )
    deduplicated = checkpoint(deduplicate_by_seq(transactions))
    with Run.over_archive(spark, data_dir, out_dir) as run:
        futures = {
            fmt.name: run.start(run.write, fmt.name, deduplicated, fmt)
            for fmt in file_formats
        }
    written_by_format = {name: future.result() for name, future in futures.items()}
    return union_with_source_tag(written_by_format, "file_format").select(
        "file_format", *deduplicated.columns
    )
