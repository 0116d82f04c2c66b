"""Exact global ranks without a single-partition window.

``rank() OVER (ORDER BY x)`` with no partition sends the whole table to one task.
Here the values are first reduced to distinct values with their counts and divided into
ranges. A window inside each range counts the smaller values there, and the totals of the
ranges (one row each, so their size is bounded by the partition count) turn that into a
global count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.session import checkpoint_root


def numbered_ranges(df: DataFrame, partitions: int | None, *cols: str) -> DataFrame:
    """``df`` with the number of each row's range of ``cols`` in ``_range``.

    Spark samples the boundaries anew whenever it repeats the shuffle, so the numbered rows are
    checkpointed: all that reads them sees the same ranges."""
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, *cols).withColumn("_range", F.spark_partition_id()).checkpoint()


def value_rank_counts(df: DataFrame, col: str, partitions: int | None = None) -> DataFrame:
    """Per distinct non-null value of ``col``: rows with a smaller value
    (``n_smaller``), rows with that value (``n_equal``) and rows with a larger value
    (``n_larger``), counted over all non-null rows of ``df``; plus ``n_total``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_equal"))
    ranged = numbered_ranges(counts, partitions, col)
    up_to = Window.partitionBy("_range").orderBy(col).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_before", F.sum("n_equal").over(up_to) - F.col("n_equal"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.sum("n_equal").alias("_rows")).select(
        "_range",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(F.lit(0))).alias("n_total"),
    )
    smaller = F.col("_offset") + F.col("_before")
    return local.join(F.broadcast(offsets), "_range").select(
        col, smaller.alias("n_smaller"), "n_equal", (F.col("n_total") - smaller - F.col("n_equal")).alias("n_larger"), "n_total"
    )
