"""Bucketed Parquet tables that later runs can join on the bucket key without a shuffle.

Spark keeps bucketing metadata only in its catalog, which does not outlive the session without a metastore. Each
table directory therefore also stores its DDL, which is used to re-register the table on read if needed.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import literal
from ledgerloom.storage import PARQUET_OPTIONS, SharedPath

_DEFINITION_FILE = "_definition.sql"


def write_bucketed(df: DataFrame, path: str, key: Sequence[str], buckets: int) -> None:
    """Write one sorted file per bucket to ``path``, which must not already exist."""
    spark, columns = df.sparkSession, ", ".join(key)
    if SharedPath(spark, path).exists():
        raise FileExistsError(f"{path} is in use")
    writer = (
        df.repartition(buckets, *key)
        .write.format("parquet")
        .bucketBy(buckets, *key)
        .sortBy(*key)
    )
    writer.options(
        path=SharedPath(spark, path).qualified(), **PARQUET_OPTIONS
    ).saveAsTable(_table_name(spark, path))
    bucket_spec = (
        f"CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {buckets:d} BUCKETS"
    )
    SharedPath(spark, f"{path}/{_DEFINITION_FILE}").write_text(
        f"({df.schema.toNullable().toDDL()}) USING parquet {bucket_spec}"
    )


def read_bucketed(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_bucketed` in this or an earlier session."""
    ddl = SharedPath(spark, f"{path}/{_DEFINITION_FILE}").read_text()
    name = _table_name(spark, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} {ddl} LOCATION {literal(SharedPath(spark, path).qualified())}"
    )
    return spark.table(name)


def _table_name(spark: SparkSession, path: str) -> str:
    return f"ledgerloom_{hashlib.sha256(SharedPath(spark, path).uri().encode()).hexdigest()[:32]}"
