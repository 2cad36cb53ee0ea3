"""Joins that Spark would otherwise run as nested loops or in a single skewed task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, collect_set, explode, expr

from ledgerloom.settings import BROADCAST_BYTES
from ledgerloom.storage import materialize


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a materialized DataFrame and return whether it is small enough to broadcast."""
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).collect()[0][0]
    return size_bytes <= BROADCAST_BYTES.get(df.sparkSession)


def filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the materialized ``keys``, broadcasting them if small enough to avoid a shuffle."""
    return df.join(
        broadcast(keys) if fits_broadcast(keys) else keys, keys.columns, "left_semi"
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a ``lookup`` with one row per key.

    Spark splits a skewed partition only if both sides of the join come directly from a shuffle,
    which is not true of a lookup just grouped by the join keys. Materializing it first fixes that,
    and if it turns out to be small, ``df`` is not shuffled at all.
    """
    return df.join(materialize(lookup), list(keys), how)


def low_cardinality_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on low-cardinality keys, where one key may account for most of ``df``.

    ``lookup`` is measured first and broadcast if it is small. Otherwise a key with more rows than one
    shuffle partition should hold is salted with a hash of ``spread_by``, and only its lookup rows are replicated.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = materialize(df.groupBy(*keys).count())
    target_rows = (counts.agg(F.sum("count")).first()[0] or 1) / num_partitions
    # Safe to broadcast: there are always fewer hot keys than shuffle partitions.
    hot_keys = broadcast(
        counts.select(*keys, ceil(col("count") / target_rows).alias("salts")).where(
            "salts > 1"
        )
    )

    def add_salt(side: DataFrame, salt_expr: str) -> DataFrame:
        return (
            side.join(hot_keys, list(keys), "left")
            .withColumn("salt", expr(salt_expr))
            .drop("salts")
        )

    salted_df = add_salt(df, f"pmod(xxhash64({spread_by}), coalesce(salts, 1))")
    salted_lookup = add_salt(lookup, "explode(sequence(0L, coalesce(salts, 1) - 1))")
    return salted_df.join(salted_lookup.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def per_chain_join(
    df: DataFrame, chain_lookup: DataFrame, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` on ``chain`` to ``chain_lookup``, which has one row per chain."""
    return low_cardinality_join(df, chain_lookup, ["chain"], spread_by, how)


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    *,
    point: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to the ranges with the same key that contain it, bounds inclusive.

    Bounds must be non-negative. Each range gets a bin width of 16^k based on its length, so it
    spans at most 17 bins however long it is. Each point is looked up once per bin width in use,
    of which there are at most 16. This turns the range join into an equi-join.
    """
    binned_ranges = (
        ranges.where(f"{start} <= {end}")
        .withColumn("bin_bits", expr(f"4 * (length(hex({end} - {start})) - 1)"))
        .withColumn(
            "bin",
            expr(
                f"explode(sequence(shiftright({start}, bin_bits), shiftright({end}, bin_bits)))"
            ),
        )
    )
    bin_widths = binned_ranges.groupBy(*keys).agg(
        collect_set("bin_bits").alias("bin_bits")
    )
    binned_points = (
        low_cardinality_join(points, bin_widths, keys, point)
        .withColumn("bin_bits", explode("bin_bits"))
        .withColumn("bin", expr(f"shiftright({point}, bin_bits)"))
    )
    candidates = binned_points.join(binned_ranges, [*keys, "bin_bits", "bin"])
    return candidates.where(f"{point} BETWEEN {start} AND {end}").drop(
        "bin_bits", "bin"
    )
