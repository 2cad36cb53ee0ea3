"""Helpers for reading corpus tables and joining corpus-wide results back to their rows."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, md5, unhex, xxhash64

from ledgerloom.storage import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and have Spark clean up its upstream shuffle files.

    Shuffle files can be as large as the corpus and would otherwise remain until the next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def text_or_empty(column: str) -> str:
    """Return a SQL expression that replaces nulls in a text column with an empty string."""
    return f"coalesce({quoted(column)}, '')"


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def row_key(id_column: str, *content_columns: str) -> Column:
    """Build a 16-byte hash key that identifies a row by its id and ``content_columns``.

    Unlike the id, the key is never null, and it distinguishes different texts that share an id.
    """
    composite_key = concat_ws(
        ":",
        col(quoted(id_column)).cast("string"),
        xxhash64(*map(quoted, content_columns)),
    )
    return unhex(md5(composite_key))


def make_temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with any input column."""
    return f"{prefix}_{uuid.uuid4().int >> 64}"


def join_lookup_column(
    docs: DataFrame, join_key: Column, lookup_df: DataFrame, output_column: str
) -> DataFrame:
    """Left join ``lookup_df`` (key, value) to ``docs``, adding the value as ``output_column`` (null if unmatched).

    The lookup table is materialized first so that Spark can split partitions skewed by heavily duplicated rows.
    """
    key_column = make_temp_column_name("key")
    # Use a sort-merge join: the lookup grows with the corpus, and its compressed size poorly predicts broadcast cost.
    materialized_df = store(lookup_df).toDF(key_column, output_column).hint("merge")
    return (
        docs.withColumn(key_column, join_key)
        .join(materialized_df, key_column, "left")
        .drop(key_column)
    )
