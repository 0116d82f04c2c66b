"""Deterministic deduplication.

``keep_first`` keeps the first row in file order per key. It is a
``row_number() = 1`` window, which Spark plans with a partial ``WindowGroupLimit``
before the shuffle: each map task already keeps one row per key, so a key that holds
a large share of the table (a hot postal prefix) moves only one row per task.
``dropDuplicates(keys)`` is not used because it keeps an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyshop import ORDER_COL


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = ORDER_COL) -> DataFrame:
    """Keep, per key, the row with the smallest ``order_col``; null keys form one group."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).asc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None, order_col: str = ORDER_COL) -> DataFrame:
    """One row per set of rows equal on ``columns`` (default: all data columns).

    Nulls compare equal. The surviving row keeps the smallest position, so later
    order-dependent steps still see file order. Aggregation is two-phase, so repeated
    rows collapse before the shuffle.
    """
    if order_col not in df.columns:
        return df.distinct() if columns is None else df.dropDuplicates(list(columns))
    cols = [c for c in (columns or df.columns) if c != order_col]
    others = [c for c in df.columns if c not in cols and c != order_col]
    aggs = [F.min(order_col).alias(order_col)] + [F.min_by(c, order_col).alias(c) for c in others]
    return df.groupBy(*cols).agg(*aggs).select(*df.columns)
