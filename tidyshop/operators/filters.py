"""Row predicates used by the cleaners.

Every predicate is false for a missing value: null, and NaN for floating-point
columns (Spark orders NaN above every number, so ``NaN >= 0`` would otherwise pass).
Bounds are inclusive. A predicate may be null for a null input; ``where`` drops such
rows, and ``F.coalesce(pred, False)`` gives a strict boolean for flag columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num_ok(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def in_range(c: Column, low: float, high: float) -> Column:
    """``low <= c <= high``; null and NaN fail."""
    return _num_ok(c) & c.between(low, high)


def nonnegative(c: Column) -> Column:
    """``c >= 0``; null and NaN fail."""
    return _num_ok(c) & (c >= 0)


def in_set(c: Column, values: Iterable[str]) -> Column:
    """Exact, case-sensitive membership; null fails."""
    return c.isNotNull() & c.isin(*list(values))
