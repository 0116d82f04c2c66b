"""Left joins with the semantics of a data-frame merge.

* null keys match each other (``<=>``), still planned as an equi-join;
* many left rows with a null key can be spread over several tasks;
* the key keeps its position on the left side and appears once;
* other columns present on both sides get ``_x`` (left) and ``_y`` (right) suffixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NULL_GROUPS = 256


def left_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    null_safe: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
    right_key: str | None = None,
    spread: str | None = None,
) -> DataFrame:
    """Left outer join on one key column, keeping every left row.

    With ``spread``, left rows whose key is null are dealt to groups by that column, and each group
    meets its own copy of the right rows with a null key. Use it where the right side has few of those.
    """
    rkey = right_key or key
    lk, rk = F.col("_l." + key), F.col("_r." + rkey)
    cond = lk.eqNullSafe(rk) if null_safe else lk == rk
    r_cols = [c for c in right.columns if c != rkey]
    clash = set(left.columns) & set(r_cols)
    left_rows, right_rows = left.alias("_l"), right.alias("_r")
    if spread and null_safe:
        group = F.when(lk.isNull(), F.pmod(F.xxhash64("_l." + spread), F.lit(_NULL_GROUPS))).otherwise(F.lit(0))
        groups = F.when(rk.isNull(), F.sequence(F.lit(0), F.lit(_NULL_GROUPS - 1))).otherwise(F.array(F.lit(0)))
        left_rows = left_rows.select("_l.*", group.cast("int").alias("_left_group")).alias("_l")
        right_rows = right_rows.select("_r.*", F.explode(groups).alias("_right_group")).alias("_r")
        cond = cond & (F.col("_left_group") == F.col("_right_group"))
    joined = left_rows.join(right_rows, cond, "left")
    out = []
    for c in left.columns:
        name = c + suffixes[0] if c in clash else c
        out.append(f"_l.{_q(c)} AS {_q(name)}")
    for c in r_cols:
        name = c + suffixes[1] if c in clash else c
        out.append(f"_r.{_q(c)} AS {_q(name)}")
    return joined.selectExpr(*out)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
