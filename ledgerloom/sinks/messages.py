"""Serialize rows as keyed JSON messages for a message broker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_json, unix_millis
from pyspark.sql.types import TimestampType


def as_json(df: DataFrame) -> Column:
    """Serialize each row as single-line JSON, with timestamp columns in epoch milliseconds."""
    fields = (
        (
            unix_millis(field.name).alias(field.name)
            if isinstance(field.dataType, TimestampType)
            else col(field.name)
        )
        for field in df.schema
    )
    return to_json(struct(*fields))


def build_keyed_messages(
    df: DataFrame, topic: Column, key: str, *keep: Column | str
) -> DataFrame:
    """Build one message per row with ``topic``, ``message_key`` (from the ``key`` column) and ``message_value``."""
    message_key = col(key).cast("string").alias("message_key")
    return df.select(
        topic.alias("topic"), message_key, as_json(df).alias("message_value"), *keep
    )


def topic_per_chain(entity: str) -> Column:
    """Return a column with the topic name ``<chain>.<entity>``."""
    return concat("chain", lit(f".{entity}"))


def as_kafka_records(messages: DataFrame) -> DataFrame:
    """Select the message columns under the names Spark's Kafka sink expects."""
    return messages.selectExpr("topic", "message_key AS key", "message_value AS value")
