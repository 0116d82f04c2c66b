"""Gaps between consecutive rows of each key, without grouping a key into one task.

A window ``lag() OVER (PARTITION BY key ORDER BY t)`` holds each key in one task, so a
key with a large share of the rows becomes the straggler. Here rows are divided into
ranges of (key, t), which split a hot key. A window inside each range gives most gaps; the
first and last row of every range (one row each, so their size is bounded by the partition
count) supply the gaps between ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.operators.ranking import numbered_ranges


def consecutive_gaps(df: DataFrame, key: str, t: str, partitions: int | None = None) -> DataFrame:
    """(key, gap) for every pair of consecutive rows of a key ordered by numeric ``t``
    (rows with null key or ``t`` are ignored). Equal ``t`` values give gap 0."""
    base = df.select(F.col(key).cast("string").alias("k"), F.col(t).cast("double").alias("t")).where(
        F.col("k").isNotNull() & F.col("t").isNotNull()
    )
    ranged = numbered_ranges(base, partitions, "k", "t")
    before = F.lag("t").over(Window.partitionBy("_range", "k").orderBy("t"))
    inner = ranged.select("k", (F.col("t") - before).alias("gap")).where(F.col("gap").isNotNull())
    bounds = ranged.groupBy("_range").agg(F.min(F.struct("k", "t")).alias("f"), F.max(F.struct("k", "t")).alias("l"))
    order = Window.orderBy("_range")
    edges = bounds.select(
        F.col("f.k").alias("fk"), F.col("f.t").alias("ft"),
        F.lag("l.k").over(order).alias("pk"), F.lag("l.t").over(order).alias("pt"),
    )
    crossing = edges.where(F.col("pk") == F.col("fk")).select(F.col("fk").alias("k"), (F.col("ft") - F.col("pt")).alias("gap"))
    return inner.unionByName(crossing).withColumnRenamed("k", key)
