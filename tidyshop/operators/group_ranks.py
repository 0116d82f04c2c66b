"""Exact ranks and quantiles inside groups, without a task that holds a whole group.

Rows are first reduced to distinct values with their counts. Values are then divided into steps that
are about 1.6% wide, so a group has a few thousand steps at most, however many values it has. The rows of
earlier steps are summed over these, and a value is ranked among those of its own step only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _step(value: Column) -> Column:
    """A whole number that never falls as the value rises."""
    return (F.signum(value) * F.floor(F.log1p(F.abs(value)) * 64)).cast("int")


def group_ranks(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Per group and distinct value: ``rows`` with it, rows ``before`` it (smaller values) and the group's ``total``.

    ``value`` is numeric; rows where it is null or NaN are left out. A null is a group of its own.
    """
    keys = list(groups)
    counts = df.where(F.col(value).isNotNull() & ~F.isnan(value)).groupBy(*keys, value).agg(F.count("*").alias("rows"))
    counts = counts.withColumn("_step", _step(F.col(value)))
    steps = counts.groupBy(*keys, "_step").agg(F.sum("rows").alias("_rows"))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    starts = steps.select(*keys, "_step", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"), F.sum("_rows").over(whole).alias("total"))
    same = [F.col(f"c.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    placed = counts.alias("c").join(starts.alias("s"), [F.col("c._step") == F.col("s._step"), *same]).select("c.*", "_start", "total")
    smaller = Window.partitionBy(*keys, "_step").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("_start") + F.sum("rows").over(smaller) - F.col("rows")
    return placed.select(*keys, value, "rows", before.alias("before"), "total")


def group_quantiles(df: DataFrame, groups: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Per group, the number of ``rows`` with a value and one column per named quantile.

    A quantile q lies at position 1 + q(n - 1) of the group's n sorted values; between two ranks it is
    interpolated. Groups without a value are left out.
    """

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("before") + F.col("rows")), F.col(value)))

    def quantile(q: float) -> Column:
        place = (F.col("total") - 1) * F.lit(float(q))
        low, high = at(F.floor(place)), at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    ranked = group_ranks(df, groups, value)
    return ranked.groupBy(*groups).agg(F.max("total").alias("rows"), *[quantile(q).alias(name) for name, q in quantiles.items()])
