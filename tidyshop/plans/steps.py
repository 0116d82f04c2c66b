"""Cleaning recipes as ordered steps.

A recipe is the ordered list of steps of one cleaner. The same recipe runs in two
modes:

* ``apply_steps`` removes rows: the cleaned table. Column rewrites marked
  ``deferrable`` (their outputs are read by no later key or predicate) run after the
  row-removing steps, so text is repaired only on surviving rows.
* ``mark_steps`` keeps every row and adds ``_reason``, the first step that removes
  it (null for kept rows). Quarantine lists and deduplication audits are read off
  this column, so they can never disagree with the cleaner.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyshop import ORDER_COL
from tidyshop.operators.dedup import distinct_rows, keep_first

REASON_COL = "_reason"


@dataclass(frozen=True)
class Step:
    kind: str  # "map", "filter", "dedup_key" or "dedup_row"
    reason: str | None = None
    keys: tuple[str, ...] = ()
    predicate: Callable[[], Column] | None = None
    columns: Callable[[DataFrame], dict[str, Column]] | None = None
    deferrable: bool = False
    name: str = field(default="")


def rewrite(fn: Callable[[DataFrame], dict[str, Column]], deferrable: bool = True, name: str = "") -> Step:
    return Step("map", columns=fn, deferrable=deferrable, name=name)


def keep_if(predicate: Callable[[], Column], reason: str) -> Step:
    return Step("filter", reason=reason, predicate=predicate)


def first_per(keys: Sequence[str], reason: str = "duplicate_key") -> Step:
    return Step("dedup_key", reason=reason, keys=tuple(keys))


def distinct_whole_rows(reason: str = "duplicate_row") -> Step:
    return Step("dedup_row", reason=reason)


def _data_cols(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (ORDER_COL, REASON_COL, "_alive") and not c.startswith("_raw__")]


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    deferred: list[Step] = []
    for s in steps:
        if s.kind == "map":
            if s.deferrable:
                deferred.append(s)
            else:
                df = df.withColumns(s.columns(df))
        elif s.kind == "filter":
            df = df.where(s.predicate())
        elif s.kind == "dedup_key":
            df = keep_first(df, s.keys)
        elif s.kind == "dedup_row":
            df = distinct_rows(df, _data_cols(df))
        else:
            raise ValueError(s.kind)
    for s in deferred:
        df = df.withColumns(s.columns(df))
    return df


def mark_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """All rows, with ``_reason`` naming the first step that removes each one.

    A deduplication step finds the first position of every key among the rows still
    alive with a two-phase ``min`` aggregate (a key holding many rows collapses before
    the shuffle) and joins it back on the position, which is unique: no window ever
    gathers a key's rows in one task."""
    df = df.withColumn(REASON_COL, F.lit(None).cast("string"))
    for s in steps:
        alive = F.col(REASON_COL).isNull()
        if s.kind == "map":
            df = df.withColumns(s.columns(df))
            continue
        if s.kind == "filter":
            drop = alive & ~F.coalesce(s.predicate(), F.lit(False))
        else:
            keys = list(s.keys) if s.kind == "dedup_key" else _data_cols(df)
            firsts = (
                df.where(alive).groupBy(*keys).agg(F.min(ORDER_COL).alias(ORDER_COL)).select(
                    ORDER_COL, F.lit(True).alias("_first")
                )
            )
            df = df.join(firsts, ORDER_COL, "left")
            drop = alive & F.col("_first").isNull()
        df = df.withColumn(REASON_COL, F.when(drop, F.lit(s.reason)).otherwise(F.col(REASON_COL)))
        if "_first" in df.columns:
            df = df.drop("_first")
    return df
