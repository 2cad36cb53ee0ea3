"""Search all rows of an index for a given set of queries, partitioned into tiles of bounded size."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema


def search_in_tiles(
    index_df: DataFrame,
    queries_df: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    *,
    shards: int,
    blocks: int,
) -> DataFrame:
    """Apply ``search_fn`` to each (index shard, query block) tile in its own task and cast the results to ``schema``.

    Index rows need a ``shard`` column and queries a ``block`` column, both zero-based. Index rows are replicated to
    every block unless they already have a ``block`` column. Nothing is broadcast or collected to the driver.
    """
    if "block" not in index_df.columns:
        index_df = index_df.withColumn(
            "block", explode(sequence(lit(0), lit(blocks - 1)))
        )
    queries_df = queries_df.withColumn(
        "shard", explode(sequence(lit(0), lit(shards - 1)))
    )
    tile_id = (col("block") * shards + col("shard")).cast("int")
    grouped_index, grouped_queries = (
        df.withColumn("tile", tile_id)
        .drop("shard", "block")
        .repartitionById(blocks * shards, "tile")
        .groupBy("tile")
        for df in (index_df, queries_df)
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            search_fn(shard, block).cast(schema)
            if len(shard) and len(block)
            else schema.empty_table()
        )

    return grouped_index.cogroup(grouped_queries).applyInArrow(
        search_tile, from_arrow_schema(schema)
    )


def assign_buckets(
    df: DataFrame, bucket_column: str, key_column: str, num_buckets: int
) -> DataFrame:
    """Add ``bucket_column`` by hashing ``key_column`` evenly into ``num_buckets`` buckets."""
    return df.withColumn(bucket_column, pmod(xxhash64(key_column), lit(num_buckets)))
