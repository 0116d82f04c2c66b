"""Audits of the cleaning: what each step removed, what it could not fix, and which
links between cleaned tables are broken.

Removal audits run the cleaners' own recipes in marking mode (see ``steps``), so the
counts and row lists always agree with what the cleaners drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshop import ORDER_COL
from tidyshop.functions.dates import parse_timestamp
from tidyshop.functions.text import MASKED_SECOND_CHARS, repair_text
from tidyshop.plans.cleaners import RECIPES
from tidyshop.plans.steps import REASON_COL, apply_steps, mark_steps
from tidyshop.sources.schemas import DATE_COLUMNS

# Tables with a deduplication step, in cleaning order.
DEDUP_TABLES: tuple[str, ...] = ("geolocation", "shop_orders", "order_items", "customers", "sellers", "products", "reviews")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows entering its deduplication step and rows that step removed.

    Only counts are needed, so no row is ranked: the rows reaching the step (after
    the cleaner's earlier steps) are counted, and so are their distinct keys (whole
    rows for a whole-row step; a null key counts as one value). Both are two-phase
    aggregates, so a key with many copies collapses before any shuffle."""
    parts = []
    for name in DEDUP_TABLES:
        if name not in raw:
            continue
        steps = RECIPES[name]
        first = next(i for i, s in enumerate(steps) if s.kind in ("dedup_key", "dedup_row"))
        before = apply_steps(raw[name], steps[:first])
        step = steps[first]
        keys = list(step.keys) if step.kind == "dedup_key" else [c for c in before.columns if c != ORDER_COL]
        parts.append(
            before.agg(
                F.count(F.lit(1)).alias("rows_before"),
                F.count_distinct(F.struct(*keys)).alias("_distinct"),
            ).select(
                F.lit(name).alias("table_name"),
                F.col("rows_before").cast("bigint"),
                (F.col("rows_before") - F.col("_distinct")).cast("bigint").alias("rows_removed"),
            )
        )
    return _union(parts)


def rejected_rows(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table, every raw row a cleaner removes: its raw columns, its 1-based
    position in file order (``row_number``) and the first step removing it."""
    out = {}
    for name, steps in RECIPES.items():
        if name not in raw:
            continue
        df = raw[name]
        data = [c for c in df.columns if c != ORDER_COL]
        keep = df.select(*[F.col(c).alias("_raw__" + c) for c in data], *[F.col(c) for c in df.columns])
        marked = mark_steps(keep, steps).where(F.col(REASON_COL).isNotNull())
        out[name] = marked.select(
            (F.col(ORDER_COL) + 1).cast("bigint").alias("row_number"),
            F.col(REASON_COL).alias("reason"),
            *[F.col("_raw__" + c).alias(c) for c in data],
        )
    return out


def quarantine_listing(rejected: dict[str, DataFrame]) -> DataFrame:
    return _union([df.select(F.lit(n).alias("table_name"), "row_number", "reason") for n, df in rejected.items()])


def write_quarantine(rejected: dict[str, DataFrame], out_dir: str) -> None:
    """Write each table's rejected rows, with all raw columns, as Parquet data sets
    named quarantine_<table> (replacing earlier output). The writes are independent
    jobs and are submitted together, so the scheduler can overlap them."""
    from concurrent.futures import ThreadPoolExecutor

    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.mode("overwrite").parquet(f"{out_dir}/quarantine_{name}")

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, rejected.items()))


# (link name, child table, child key, target table, target key)
LINKS: tuple[tuple[str, str, str, str, str], ...] = (
    ("items_to_orders", "order_items", "order_id", "shop_orders", "order_id"),
    ("payments_to_orders", "payments", "order_id", "shop_orders", "order_id"),
    ("reviews_to_orders", "reviews", "order_id", "shop_orders", "order_id"),
    ("orders_to_customers", "shop_orders", "customer_id", "customers", "customer_id"),
    ("items_to_products", "order_items", "product_id", "products", "product_id"),
    ("items_to_sellers", "order_items", "seller_id", "sellers", "seller_id"),
    ("customers_to_locations", "customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers_to_locations", "sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("products_to_translation", "products", "product_category_name", "product_translation", "product_category_name"),
)


def orphan_references(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per link: child rows with a non-null key, and those matching no target row.

    Target keys are made distinct first, so the left join never multiplies child rows."""
    parts = []
    for link, child, ckey, target, tkey in LINKS:
        if child not in cleaned or target not in cleaned:
            continue
        keys = cleaned[target].select(F.col(tkey).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        c = cleaned[child].select(F.col(ckey).alias("_k")).where(F.col("_k").isNotNull())
        parts.append(
            c.join(keys.withColumn("_hit", F.lit(True)), "_k", "left")
            .agg(F.count(F.lit(1)).alias("child_rows"), F.count_if(F.col("_hit").isNull()).alias("orphan_rows"))
            .select(F.lit(link).alias("link"), F.col("child_rows").cast("bigint"), F.col("orphan_rows").cast("bigint"))
        )
    return _union(parts)


def date_parse_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw date column: values present, those still unparseable, and sentinels."""
    parts = []
    for table, cols in DATE_COLUMNS.items():
        if table not in raw:
            continue
        df = raw[table]
        aggs = []
        for c in cols:
            v = F.col(c)
            present = v.isNotNull() & (v != "########")
            aggs += [
                F.count_if(present).alias(f"{c}__p"),
                F.count_if(present & parse_timestamp(v).isNull()).alias(f"{c}__u"),
                F.count_if(v == "########").alias(f"{c}__s"),
            ]
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.explode(
                F.array(*[
                    F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__p").alias("present"),
                             F.col(f"{c}__u").alias("unparsed"), F.col(f"{c}__s").alias("sentinels"))
                    for c in cols
                ])
            ).alias("_s")
        )
        parts.append(
            stacked.select(
                F.lit(table).alias("table_name"), "_s.column_name",
                F.col("_s.present").cast("bigint").alias("present"),
                F.col("_s.unparsed").cast("bigint").alias("unparsed"),
                F.col("_s.sentinels").cast("bigint").alias("sentinels"),
            )
        )
    return _union(parts)


REPAIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_city",),
    "sellers": ("seller_city",),
    "reviews": ("review_comment_title", "review_comment_message"),
    "geolocation": ("geolocation_city",),
}


def text_repair_changes(raw: dict[str, DataFrame]) -> DataFrame:
    """Per repaired column: non-null values the repair alters, and values holding a
    pattern that the rule order leaves broken (masked)."""
    parts = []
    for table, cols in REPAIRED_COLUMNS.items():
        if table not in raw:
            continue
        aggs = []
        for c in cols:
            v = F.col(c)
            masked = None
            for ch in MASKED_SECOND_CHARS:
                hit = F.contains(v, F.lit("Ã" + ch))
                masked = hit if masked is None else (masked | hit)
            aggs += [
                F.count_if(v.isNotNull() & (repair_text(v) != v)).alias(f"{c}__c"),
                F.count_if(v.isNotNull() & masked).alias(f"{c}__m"),
            ]
        wide = raw[table].agg(*aggs)
        for c in cols:
            parts.append(
                wide.select(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                    F.col(f"{c}__c").cast("bigint").alias("changed"), F.col(f"{c}__m").cast("bigint").alias("masked"),
                )
            )
    return _union(parts)


DEDUP_KEYS: dict[str, str] = {
    "shop_orders": "order_id",
    "customers": "customer_unique_id",
    "sellers": "seller_id",
    "products": "product_id",
    "reviews": "review_id",
}


def duplicate_key_conflicts(raw: dict[str, DataFrame]) -> DataFrame:
    """Keys sent more than once whose copies disagree: copies and distinct versions.

    Rows are first counted per (key, whole row), two-phase, so a key with many
    identical copies collapses before any shuffle."""
    parts = []
    for table, key in DEDUP_KEYS.items():
        if table not in raw:
            continue
        cols = [c for c in raw[table].columns if c != ORDER_COL]
        versions = raw[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            versions.groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .where((F.col("copies") >= 2) & (F.col("versions") >= 2))
            .select(F.lit(table).alias("table_name"), "key_value", "copies", "versions")
        )
    return _union(parts)


def zip_coverage(clean_customers: DataFrame, clean_geolocation: DataFrame) -> DataFrame:
    """Per customer postal prefix: cleaned customers using it, and whether a cleaned
    location exists for it."""
    located = clean_geolocation.select(F.col("geolocation_zip_code_prefix").alias("customer_zip_code_prefix")).distinct()
    return (
        clean_customers.where(F.col("customer_zip_code_prefix").isNotNull())
        .groupBy("customer_zip_code_prefix")
        .agg(F.count(F.lit(1)).alias("customers"))
        .join(located.withColumn("located", F.lit(True)), "customer_zip_code_prefix", "left")
        .select("customer_zip_code_prefix", "customers", F.coalesce(F.col("located"), F.lit(False)).alias("located"))
    )


def category_translation_coverage(dedup_products: DataFrame, translation: DataFrame) -> DataFrame:
    """Per product category: products in it and how many English names it has."""
    names = translation.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("english_names"))
    return (
        dedup_products.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"))
        .join(names, "product_category_name", "left")
        .select("product_category_name", "products", F.coalesce(F.col("english_names"), F.lit(0)).cast("bigint").alias("english_names"))
    )
