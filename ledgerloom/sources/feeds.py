"""Feeds other than the archive: text files, Kafka topics and existing DataFrames."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, unix_micros

from ledgerloom.functions.sql import project
from ledgerloom.operators.joins import low_cardinality_join
from ledgerloom.operators.ordered import Slicing, preceding
from ledgerloom.storage import checkpoint

SOURCE = "source"

# Column identifying the file split a text feed row was read from. Dropped by :func:`assign_arrival_seq`.
ORIGIN = "origin"

_KAFKA_PARTITIONS = 1 << 16


class Feed(Protocol):
    """A source of raw rows, looked up by archive table name."""

    def raw(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class RowFeed:
    """A feed backed by a DataFrame. If it holds several tables, the ``source`` column identifies each row's table."""

    rows: DataFrame

    def raw(self, name: str) -> DataFrame:
        if SOURCE in self.rows.columns:
            return self._ordered.where(col(SOURCE) == name).drop(SOURCE)
        return self._ordered

    @cached_property
    def _ordered(self) -> DataFrame:
        return assign_arrival_seq(self.rows)


def union_with_source_tag(
    feeds: Mapping[str, DataFrame], tag_column: str = SOURCE
) -> DataFrame:
    """Union batch or streaming DataFrames, recording each row's feed name in ``tag_column``."""
    tagged_dfs = (df.withColumn(tag_column, lit(name)) for name, df in feeds.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )


def read_text_feed(
    spark: SparkSession,
    path: str,
    chain: str,
    *,
    delimiter: str | None = "\n",
    streaming: bool = False,
) -> DataFrame:
    """Read messages from text files as raw rows (seq, received_at, chain, body).

    Without a ``delimiter`` each file is one message, which suits very large blocks. ``received_at``
    is the file's modification time. Streaming rows cannot be numbered, so ``seq`` holds that time as
    a placeholder until :func:`assign_arrival_seq` is applied, which every job does.
    """
    reader = spark.readStream if streaming else spark.read
    lines_df = reader.text(path, wholetext=not delimiter, lineSep=delimiter or None)
    modified_at = col("_metadata.file_modification_time")
    return lines_df.select(
        unix_micros(modified_at).alias("seq"),
        modified_at.alias("received_at"),
        lit(chain).alias("chain"),
        col("value").alias("body"),
        struct(
            modified_at.alias("written"),
            "_metadata.file_path",
            "_metadata.file_block_start",
        ).alias(ORIGIN),
    )


def assign_arrival_seq(df: DataFrame, start_seq: int = 0) -> DataFrame:
    """Number text feed rows from ``start_seq``, ordered by file modification time, path and line.

    All ``part-`` files from the same Spark write use the earliest modification time among them.
    Other rows keep their ``seq``. Only per-split counts are shuffled, not the rows themselves.
    """
    if ORIGIN not in df.columns:
        return df
    indexed_df = checkpoint(project(df, "*", place="monotonically_increasing_id()"))
    splits_df = indexed_df.where(f"{ORIGIN} IS NOT NULL").groupBy(ORIGIN)
    splits_df = splits_df.agg(F.min("place").alias("top"), count("*").alias("lines"))
    write_key = rf"regexp_replace({ORIGIN}.file_path, r'/part-\d+-([-0-9a-f]{{36}})[^/]*$', '/$1')"
    splits_df = checkpoint(
        project(
            splits_df,
            "*",
            feed="0",
            written=f"min({ORIGIN}.written) OVER (PARTITION BY {write_key})",
        )
    )
    slicing = Slicing.for_tasks(splits_df, "written")
    tiebreakers = [f"{ORIGIN}.file_path", f"{ORIGIN}.file_block_start"]
    cumulative_df = preceding(
        splits_df, ["feed"], slicing, then_by=tiebreakers, before=("sum", "lines")
    )
    offsets_df = checkpoint(
        project(cumulative_df, ORIGIN, shift=f"{start_seq}L + before - top")
    )
    joined_df = low_cardinality_join(indexed_df, offsets_df, [ORIGIN], "place", "left")
    return joined_df.withColumn("seq", expr("coalesce(place + shift, seq)")).select(
        df.drop(ORIGIN).columns
    )


def read_kafka_feed(
    spark: SparkSession, servers: str, topic: str, chain: str, **options: str
) -> DataFrame:
    """Stream a Kafka topic as raw rows. Requires Spark's Kafka connector, to which ``options`` are passed."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    return from_kafka_records(reader.options(subscribe=topic, **options).load(), chain)


def from_kafka_records(kafka_df: DataFrame, chain: str) -> DataFrame:
    """Convert Kafka records to raw rows. ``seq`` encodes offset, then partition, so it is unique within a topic."""
    return kafka_df.select(
        (col("offset") * _KAFKA_PARTITIONS + col("partition")).alias("seq"),
        col("timestamp").alias("received_at"),
        lit(chain).alias("chain"),
        col("value").cast("string").alias("body"),
    )
