"""Exact per-group median that never gathers one group into one task.

``F.median`` / ``percentile`` keep every distinct value of a group in one
aggregation buffer, so a product that holds a third of all order rows would be
sorted by a single task.  Here the middle values are found in two steps:

1. Rows are counted per key and exact value, which is combined map-side, and then
   per key and range of values.  The ranges get wider with the value, so a key has
   at most ``120 * RANGES_PER_DOUBLING`` of them, whatever the data size.  Running
   counts over the ranges tell which one holds the middle rank.
2. Only the values in that range are ranked.

The values whose rank range holds ``(n-1)//2`` or ``n//2`` (0-based) are the
middle values; their mean is the interpolated median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordersmith.session import checkpointed

RANGES_PER_DOUBLING = 1024
#: Medians are sent to all tasks up to this size.
BROADCAST_BYTES = 50_000_000


def value_counts(df: DataFrame, key: str, value: str, scale: int) -> DataFrame:
    """``(k, r, u, c)``: how often each exact value ``u`` of range ``r`` occurs per non-null key."""
    unscaled = (F.col(value) * F.lit(10 ** scale)).cast("long")
    counts = (df.where(F.col(key).isNotNull() & F.col(value).isNotNull())
              .select(F.col(key).alias("k"), unscaled.alias("u"))
              .groupBy("k", "u").agg(F.count(F.lit(1)).alias("c")))
    u = F.col("u")
    order = F.signum(u) * F.log2(F.abs(u) + 1) * RANGES_PER_DOUBLING
    return counts.withColumn("r", F.coalesce(F.floor(order), F.lit(0)))


def exact_group_median(df: DataFrame, key: str, value: str, scale: int = 3,
                       result_type: DecimalType = DecimalType(18, 3)) -> DataFrame:
    """Exact median of ``value`` per non-null ``key``.

    Returns ``(key, known_count, median)`` for every key with at least one
    non-null value; ``median`` is the middle value, or the mean of the two
    middle values for an even count, repeats counted.  ``scale`` is the
    number of decimal places of ``value``.
    """
    def holds_middle(below: Column, count: Column) -> Column:
        low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
        return (below <= high) & (low < below + count)

    def before(column: str, window) -> Column:
        rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(rows), F.lit(0))

    counts = value_counts(df, key, value, scale)
    of_key = Window.partitionBy("k")
    ranges = (counts.groupBy("k", "r").agg(F.sum("c").alias("in_range"))
              .select("k", "r", "in_range", F.sum("in_range").over(of_key).alias("n"),
                      before("in_range", of_key.orderBy("r")).alias("start"))
              .where(holds_middle(F.col("start"), F.col("in_range")))
              .select("k", "r", "n", "start"))
    below = F.col("start") + before("c", Window.partitionBy("k", "r").orderBy("u"))
    both = (counts.join(ranges, ["k", "r"]).withColumn("below", below)
            .where(holds_middle(F.col("below"), F.col("c")))
            .groupBy("k").agg(F.max("n").alias("n"), F.min("u").alias("lo"), F.max("u").alias("hi")))
    twice = (F.col("lo") + F.col("hi")).cast(DecimalType(38, 0))
    median = (twice / F.lit(2 * 10 ** scale)).cast(result_type)
    return both.select(F.col("k").alias(key), F.col("n").alias("known_count"),
                       median.alias("median"))


def stored_medians(df: DataFrame, key: str, value: str) -> tuple[DataFrame, bool]:
    """Stored medians (``key``, ``median``) and whether they are small.

    Small ones are marked to be sent to all tasks.
    """
    medians = checkpointed(exact_group_median(df, key, value).select(
        key, F.col("median").cast(df.schema[value].dataType).alias("median")))
    size = medians.agg(F.sum(F.octet_length(F.col(key).cast("string")) + 24)).first()[0] or 0
    small = size <= BROADCAST_BYTES
    return (F.broadcast(medians) if small else medians), small


def fill_with_group_median(df: DataFrame, key: str = "product",
                           value: str = "amount") -> DataFrame:
    """Fill null ``value`` with the exact median of its ``key`` group.

    The median is taken over all rows of ``df`` (any status or date).  A row
    whose key is null, or whose group has no value, keeps a null.

    If the stored medians are small, no row of ``df`` is shuffled; else only rows
    without a value are.
    """
    medians, small = stored_medians(df, key, value)
    medians = medians.withColumnRenamed("median", "_median")

    def filled(rows: DataFrame, found: DataFrame) -> DataFrame:
        return (rows.join(found, key, "left")
                .withColumn(value, F.coalesce(value, "_median")).select(*df.columns))

    if small:
        return filled(df, medians)
    return df.where(F.col(value).isNotNull()).unionByName(
        filled(df.where(F.col(value).isNull()), medians))
