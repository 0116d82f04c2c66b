"""Filling missing values with an exact per-group median.

The medians of all columns are found together, by ranks that are spread over tasks, and
joined back on the group key. The joined median table has one row per group, so Spark's
adaptive planner broadcasts it when its measured size is small and falls back to a
shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshop.operators.group_ranks import group_quantiles


def group_medians(df: DataFrame, group: str, columns: Sequence[str], prefix: str = "median_") -> DataFrame:
    """Exact median (mean of the two middle values for an even count) per non-null group
    that has a value in any of ``columns``."""
    values = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in columns])
    long = df.where(F.col(group).isNotNull()).select(group, F.inline(values))
    medians = group_quantiles(long, [group, "_column"], "_value", {"_median": 0.5})
    return medians.groupBy(group).agg(*[F.max(F.when(F.col("_column") == c, F.col("_median"))).alias(prefix + c) for c in columns])


def fill_with_group_median(
    df: DataFrame,
    group: str,
    columns: Sequence[str],
    keep_values_without_group: bool = False,
) -> DataFrame:
    """Fill nulls in ``columns`` with the median of their ``group``.

    By default a row whose group is null gets null in every listed column, known
    values included: that is how a group-wise transform that leaves null-key rows out
    behaves, and downstream data produced by this preparation depends on it. Pass
    ``keep_values_without_group=True`` to keep such values instead.
    """
    cols = [c for c in columns if c in df.columns]
    if not cols:
        return df
    med = group_medians(df, group, cols, prefix="_med_")
    joined = df.join(med, on=group, how="left")
    out = []
    for c in df.columns:
        if c in cols:
            filled = F.coalesce(F.col(c), F.col("_med_" + c))
            if not keep_values_without_group:
                filled = F.when(F.col(group).isNotNull(), filled)
            out.append(filled.alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
