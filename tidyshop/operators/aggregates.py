"""Order-aware aggregates.

Both helpers are ordinary two-phase aggregates: partial results are built before the
shuffle, so a key holding many rows never has to be collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyshop import ORDER_COL


def first_non_null(value: str, order_col: str = ORDER_COL) -> Column:
    """The first non-null ``value`` in ``order_col`` order; null if there is none.

    ``min_by`` ignores rows whose ordering is null, so nulling the ordering of null
    values skips them.
    """
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order_col)))


def ordered_distinct_concat(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    sep: str = ", ",
    order_col: str = ORDER_COL,
    extra_aggs: dict[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Per key: the distinct non-null ``value``s joined by ``sep``, each placed by its
    first row in ``order_col`` order (null when no value), plus extra aggregates.

    ``extra_aggs`` maps an output name to ``(function, column)`` with function one of
    ``sum``, ``max``, ``min``, ``count``. They are computed in the same pass.

    The distinct values are reduced first per (key, value) with their first position,
    so the per-key list holds one entry per distinct value, never one per row.
    """
    extra_aggs = extra_aggs or {}
    fns = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
    merge = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum}
    per_value = df.groupBy(*keys, value).agg(
        F.min(order_col).alias("_first"),
        *[fns[fn](F.col(col)).alias(f"_p_{name}") for name, (fn, col) in extra_aggs.items()],
    )
    pairs = F.array_sort(
        F.collect_list(F.when(F.col(value).isNotNull(), F.struct(F.col("_first"), F.col(value).alias("v"))))
    )
    joined = per_value.groupBy(*keys).agg(
        pairs.alias("_pairs"),
        *[merge[fn](F.col(f"_p_{name}")).alias(name) for name, (fn, _) in extra_aggs.items()],
    )
    values = F.transform(F.col("_pairs"), lambda s: s["v"])
    return joined.select(
        *keys,
        F.when(F.size(values) > 0, F.array_join(values, sep)).alias(value),
        *extra_aggs.keys(),
    )
