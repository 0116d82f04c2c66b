"""The wide master table: one row per cleaned line of each cleaned order.

Logical definition (and column order): start from the cleaned orders, then left-join
customers on customer_id, lines on order_id, products on product_id, sellers on
seller_id, the payment and review summaries on order_id and the customer location on
the postal prefix, and derive the line total and delivery days.

Physical order: left joins whose predicates only read columns of the left side
commute, so the order-grain joins (customers, location, payments, reviews) run before
the lines multiply the rows, the three order_id joins share one partitioning, and
only the product and seller joins run at line grain. Columns are then put back in the
logical order. Order-level payment and review values repeat on every line of an
order: summing them over lines overcounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshop import ORDER_COL
from tidyshop.functions.time import days_between_floor
from tidyshop.operators.joins import left_join
from tidyshop.plans.rollups import customer_geo_lookup, payments_per_order, reviews_per_order

# (stage name, table it joins, join key) in the logical order of the master table.
JOIN_STAGES: tuple[tuple[str, str, str], ...] = (
    ("customers", "customers", "customer_id"),
    ("order_items", "order_items", "order_id"),
    ("products", "products", "product_id"),
    ("sellers", "sellers", "seller_id"),
    ("payments", "payments", "order_id"),
    ("reviews", "reviews", "order_id"),
    ("geolocation", "geolocation", "customer_zip_code_prefix"),
)


def _right_sides(cleaned: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The table each stage joins, without position columns."""
    sides: dict[str, DataFrame] = {}
    for name in ("customers", "order_items", "products", "sellers"):
        if name in cleaned:
            sides[name] = cleaned[name].drop(ORDER_COL)
    if "payments" in cleaned:
        sides["payments"] = payments_per_order(cleaned["payments"])
    if "reviews" in cleaned:
        sides["reviews"] = reviews_per_order(cleaned["reviews"])
    if "geolocation" in cleaned:
        sides["geolocation"] = customer_geo_lookup(cleaned["geolocation"])
    return sides


def _derive(m: DataFrame) -> DataFrame:
    cols = set(m.columns)
    if {"price", "freight_value"} <= cols:
        m = m.withColumn("order_item_total", F.col("price") + F.col("freight_value"))
    if {"order_purchase_timestamp", "order_delivered_customer_date"} <= cols:
        m = m.withColumn(
            "delivery_days", days_between_floor("order_purchase_timestamp", "order_delivered_customer_date")
        )
    return m


def master_stages(cleaned: dict[str, DataFrame]) -> list[tuple[str, DataFrame]]:
    """The master after each stage, in logical order: start, each join that has its
    table (a join whose key is not present yet is skipped), final."""
    if "shop_orders" not in cleaned:
        raise ValueError("the master table needs the orders table")
    sides = _right_sides(cleaned)
    m = cleaned["shop_orders"].drop(ORDER_COL)
    stages = [("start", m)]
    for stage, table, key in JOIN_STAGES:
        if table in sides and key in m.columns:
            null_safe = table not in ("payments", "reviews")
            m = left_join(m, sides[table], key, null_safe=null_safe)
            stages.append((stage, m))
    stages.append(("final", _derive(m)))
    return stages


# Physical join order: order-grain joins first, then the lines and line-grain joins.
_PHYSICAL_ORDER: tuple[tuple[str, str], ...] = (
    ("customers", "customer_id"),
    ("geolocation", "customer_zip_code_prefix"),
    ("payments", "order_id"),
    ("reviews", "order_id"),
    ("order_items", "order_id"),
    ("products", "product_id"),
    ("sellers", "seller_id"),
)

# Orders without lines have no product or seller, and those without a known customer no postal prefix.
_SPARSE_KEYS = ("geolocation", "products", "sellers")


def _logical_columns(orders_cols: list[str], sides: dict[str, DataFrame]) -> list[str] | None:
    """Column names of the logical join order, or None when names clash (then the
    logical plan itself decides the suffixes)."""
    cols = list(orders_cols)
    for _, table, key in JOIN_STAGES:
        if table in sides and key in cols:
            right = [c for c in sides[table].columns if c != key]
            if set(right) & set(cols):
                return None
            cols += right
    if {"price", "freight_value"} <= set(cols):
        cols.append("order_item_total")
    if {"order_purchase_timestamp", "order_delivered_customer_date"} <= set(cols):
        cols.append("delivery_days")
    return cols


def master_table(cleaned: dict[str, DataFrame]) -> DataFrame:
    """The master table from whichever cleaned tables are present."""
    if "shop_orders" not in cleaned:
        raise ValueError("the master table needs the orders table")
    sides = _right_sides(cleaned)
    m = cleaned["shop_orders"].drop(ORDER_COL)
    logical = _logical_columns(m.columns, sides)
    if logical is None:
        return master_stages(cleaned)[-1][1]
    for table, key in _PHYSICAL_ORDER:
        if table in sides and key in m.columns:
            # The summaries have no null order, so that all order_id joins can compare alike and share a shuffle.
            m = left_join(m, sides[table], key, spread="order_id" if table in _SPARSE_KEYS and "order_id" in m.columns else None)
    return _derive(m).select(*logical)


def _key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows per key value (null is a key value, as in the null-safe joins)."""
    return df.groupBy(F.col(key).alias(f"_{name}_k")).agg(F.count(F.lit(1)).alias(f"_{name}_n"))


def _ns_left(left: DataFrame, right: DataFrame, lkey: str, rkey: str) -> DataFrame:
    return left.join(right, left[lkey].eqNullSafe(right[rkey]), "left")


def _stage_columns(orders_cols: list[str], sides: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """(stage, column count) in logical order, from the schemas alone."""
    cols = list(orders_cols)
    out = [("start", len(cols))]
    for stage, table, key in JOIN_STAGES:
        if table in sides and key in cols:
            cols += [c for c in sides[table].columns if c != key]
            out.append((stage, len(cols)))
    derived = int({"price", "freight_value"} <= set(cols)) + int(
        {"order_purchase_timestamp", "order_delivered_customer_date"} <= set(cols)
    )
    out.append(("final", len(cols) + derived))
    return out


def join_audit(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns of the master after each stage, exposing fan-out.

    Row counts are derived, not materialised. Each right side that can repeat a key
    (customers per customer_id, products per product_id, sellers per seller_id) is
    reduced to a row count per key, and each stage's size follows at order grain: an
    order with c customer matches and lines 1..n, line i having p_i product and s_i
    seller matches, yields c * sum(max(1, p_i) * max(1, s_i)) rows (c * 1 without
    lines). The payment and review summaries are grouped by order_id and the location
    lookup keeps one row per prefix, so those stages never multiply rows. No stage's
    wide join is built; the audit costs a few aggregates over keys whatever the
    fan-out. Column counts come from the schemas.
    """
    if "shop_orders" not in cleaned:
        raise ValueError("the master table needs the orders table")
    sides = {n: cleaned[n].drop(ORDER_COL) for n in ("customers", "order_items", "products", "sellers") if n in cleaned}
    for name, schema_of in (("payments", payments_per_order), ("reviews", reviews_per_order), ("geolocation", customer_geo_lookup)):
        if name in cleaned:
            sides[name] = schema_of(cleaned[name])
    stages = _stage_columns(cleaned["shop_orders"].drop(ORDER_COL).columns, sides)
    present = {name for name, _ in stages}
    one = F.lit(1).cast("bigint")

    def mult(c: str) -> F.Column:
        return F.greatest(F.coalesce(F.col(c), F.lit(0)), one)

    o = cleaned["shop_orders"].select("order_id", "customer_id")
    c_factor = F.lit(1)
    if "customers" in present:
        o = _ns_left(o, _key_counts(sides["customers"], "customer_id", "c"), "customer_id", "_c_k")
        c_factor = mult("_c_n")
    line_sizes: dict[str, F.Column] = {}
    if "order_items" in present:
        items = sides["order_items"].select("order_id", "product_id", "seller_id")
        p_mult = s_mult = F.lit(1)
        if "products" in present:
            items = _ns_left(items, _key_counts(sides["products"], "product_id", "p"), "product_id", "_p_k")
            p_mult = mult("_p_n")
        if "sellers" in present:
            items = _ns_left(items, _key_counts(sides["sellers"], "seller_id", "s"), "seller_id", "_s_k")
            s_mult = mult("_s_n")
        per_order = items.groupBy(F.col("order_id").alias("_i_k")).agg(
            F.count(F.lit(1)).alias("_i_n"), F.sum(p_mult).alias("_ip_n"), F.sum(p_mult * s_mult).alias("_ips_n")
        )
        o = _ns_left(o, per_order, "order_id", "_i_k")
        line_sizes = {
            "order_items": mult("_i_n"),
            "products": F.when(F.col("_i_n").isNull(), one).otherwise(F.col("_ip_n")),
            "sellers": F.when(F.col("_i_n").isNull(), one).otherwise(F.col("_ips_n")),
        }
    line_part = F.lit(1)
    sizes = []
    for name, _ in stages:
        line_part = line_sizes.get(name, line_part)
        sizes.append(F.lit(1) if name == "start" else c_factor * line_part)
    sums = o.agg(*[F.sum(e).cast("bigint").alias(f"_s{i}") for i, e in enumerate(sizes)])
    rows = [
        F.struct(
            F.lit(i + 1).cast("int").alias("stage_no"),
            F.lit(name).alias("stage"),
            F.coalesce(F.col(f"_s{i}"), F.lit(0)).cast("bigint").alias("row_count"),
            F.lit(ncols).cast("bigint").alias("column_count"),
        )
        for i, (name, ncols) in enumerate(stages)
    ]
    return sums.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")
