"""Seller, delivery and geography reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.functions.geo import haversine_km
from tidyshop.functions.time import days_between_floor, hours_between, month_key
from tidyshop.operators.nearest import nearest_per_group


def delivered_orders(clean_orders: DataFrame) -> DataFrame:
    return clean_orders.where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    )


def _delivered_with_state(clean_orders: DataFrame, clean_customers: DataFrame) -> DataFrame:
    from tidyshop.operators.joins import left_join

    d = delivered_orders(clean_orders).drop("_ord")
    c = clean_customers.select("customer_id", "customer_state")
    return left_join(d, c, "customer_id").withColumn(
        "delivery_days", days_between_floor("order_purchase_timestamp", "order_delivered_customer_date")
    )


def delivery_performance_by_state(clean_orders: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Delivered orders per customer state: mean delivery days and late share."""
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return (
        _delivered_with_state(clean_orders, clean_customers)
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("delivery_days").alias("avg_delivery_days"),
            F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late_orders"),
        )
        .withColumn("late_share", F.col("late_orders") / F.col("orders"))
    )


def approx_delivery_day_quantiles(clean_orders: DataFrame, clean_customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    ``percentile_approx`` keeps a bounded summary per group (rank error at most
    rows / ``accuracy``) and merges summaries across partitions."""
    q = F.percentile_approx("delivery_days", [0.5, 0.9], accuracy)
    return (
        _delivered_with_state(clean_orders, clean_customers)
        .groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("customer_state", "orders", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))
    )


def review_score_vs_delay(clean_orders: DataFrame, reviews_per_order: DataFrame) -> DataFrame:
    """Mean review score by whole days between estimated and actual delivery."""
    o = clean_orders.where(
        F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        "order_id",
        days_between_floor("order_estimated_delivery_date", "order_delivered_customer_date").alias("days_late"),
    )
    r = reviews_per_order.where(F.col("review_score").isNotNull()).select("order_id", "review_score")
    return o.join(r, "order_id").groupBy("days_late").agg(
        F.count(F.lit(1)).alias("orders"), F.avg("review_score").alias("avg_review_score")
    )


def approval_lag_stats(clean_orders: DataFrame) -> DataFrame:
    """Hours from purchase to payment approval, per purchase month."""
    lag = hours_between("order_purchase_timestamp", "order_approved_at")
    return (
        clean_orders.where(F.col("order_purchase_timestamp").isNotNull() & F.col("order_approved_at").isNotNull())
        .select(month_key("order_purchase_timestamp").alias("month"), lag.alias("lag_hours"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("lag_hours").alias("avg_lag_hours"),
            F.max("lag_hours").alias("max_lag_hours"),
            F.count_if(F.col("lag_hours") <= 24).cast("bigint").alias("within_24h"),
        )
    )


def review_response_time(clean_reviews: DataFrame) -> DataFrame:
    """Hours from review creation to answer, per review score."""
    return (
        clean_reviews.where(F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
        .groupBy("review_score")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg(hours_between("review_creation_date", "review_answer_timestamp")).alias("avg_answer_hours"),
        )
    )


def seller_response_sla(clean_reviews: DataFrame, lines: DataFrame, hours: int = 48) -> DataFrame:
    """Per seller, the share of reviews answered within ``hours`` of their creation.

    A review counts once for each seller in its order; without an answer it counts as late."""
    sellers = lines.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").distinct()
    in_time = hours_between("review_creation_date", "review_answer_timestamp") <= hours
    dated = clean_reviews.where(F.col("review_creation_date").isNotNull()).select("order_id", in_time.alias("in_time"))
    return (
        dated.join(sellers, "order_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.coalesce("in_time", F.lit(False))).alias(f"within_{hours}h"))
        .withColumn(f"share_within_{hours}h", F.col(f"within_{hours}h") / F.col("reviews"))
    )


def late_delivery_rate_by_seller(master: DataFrame) -> DataFrame:
    """Per seller: delivered orders and those that arrived after the estimate, each
    order counted once however many lines it has."""
    per_order = (
        master.where(
            F.col("seller_id").isNotNull()
            & (F.col("order_status") == "delivered")
            & F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        )
        .groupBy("seller_id", "order_id")
        .agg(F.max(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("_late"))
    )
    return (
        per_order.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_late")).cast("bigint").alias("late_orders"))
        .withColumn("late_rate", F.col("late_orders") / F.col("orders"))
    )


def seller_scorecard(master: DataFrame) -> DataFrame:
    """Per seller: city, state, orders, lines, goods revenue and the mean review score
    of its distinct orders. Lines are first reduced per (seller, order)."""
    per_order = (
        master.where(F.col("seller_id").isNotNull())
        .groupBy("seller_id", "order_id")
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("price").alias("_revenue"),
            F.max("review_score").alias("_score"),
            F.max("seller_city").alias("_city"),
            F.max("seller_state").alias("_state"),
        )
    )
    return per_order.groupBy("seller_id").agg(
        F.max("_city").alias("seller_city"),
        F.max("_state").alias("seller_state"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("_lines").cast("bigint").alias("items"),
        F.sum("_revenue").alias("revenue"),
        F.avg("_score").alias("avg_review_score"),
    )


def top_sellers_per_state(lines: DataFrame, clean_sellers: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sellers with the highest goods revenue in each seller state (ties by
    seller id). Revenue is aggregated per seller before the join; the per-state
    ``row_number() <= k`` plans a partial group limit before its shuffle."""
    revenue = lines.groupBy("seller_id").agg(F.sum("price").alias("revenue"))
    sellers = clean_sellers.select("seller_id", "seller_state")
    ranked = revenue.join(sellers, "seller_id").withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("seller_state").orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc())
        ),
    )
    return ranked.where(F.col("rank") <= k).select("seller_state", F.col("rank").cast("int"), "seller_id", "revenue")


def running_revenue_by_seller(clean_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Goods revenue per seller and purchase date, with its running total. Lines are
    reduced to (seller, date) first, so the per-seller window sees one row per date."""
    o = clean_orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.to_date("order_purchase_timestamp").alias("order_date")
    )
    daily = clean_items.join(o, "order_id").groupBy("seller_id", "order_date").agg(F.sum("price").alias("revenue"))
    w = Window.partitionBy("seller_id").orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(w))


def monthly_active_sellers(clean_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Distinct sellers and products with a cleaned line, per purchase month."""
    o = clean_orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_key("order_purchase_timestamp").alias("month")
    )
    return (
        clean_items.join(o, "order_id")
        .groupBy("month")
        .agg(
            F.count_distinct("seller_id").alias("sellers"),
            F.count_distinct("product_id").alias("products"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def seller_customer_distance(master: DataFrame, clean_geolocation: DataFrame) -> DataFrame:
    """Mean great-circle distance between seller and customer per state pair."""
    seller_geo = clean_geolocation.select(
        F.col("geolocation_zip_code_prefix").alias("seller_zip_code_prefix"),
        F.col("geolocation_lat").alias("_slat"),
        F.col("geolocation_lng").alias("_slng"),
    )
    rows = master.where(F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull()).join(
        seller_geo, "seller_zip_code_prefix"
    )
    d = haversine_km(F.col("_slat"), F.col("_slng"), F.col("customer_lat"), F.col("customer_lng"))
    return rows.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("lines"), F.avg(d).alias("avg_distance_km")
    )


def freight_share_by_state(master: DataFrame) -> DataFrame:
    """Freight as a share of goods plus freight, per customer state."""
    return (
        master.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("freight_value").alias("_f"),
            F.sum("order_item_total").alias("_t"),
        )
        .select("customer_state", "lines", F.when(F.col("_t") != 0, F.col("_f") / F.col("_t")).alias("freight_share"))
    )


def geo_order_density(master: DataFrame) -> DataFrame:
    """Distinct orders per one-degree cell of the customer's location."""
    return (
        master.where(F.col("customer_lat").isNotNull() & F.col("customer_lng").isNotNull())
        .groupBy(
            F.floor("customer_lat").cast("bigint").alias("lat_cell"),
            F.floor("customer_lng").cast("bigint").alias("lng_cell"),
        )
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def nearest_seller_by_category(lines: DataFrame, products: DataFrame, clean_sellers: DataFrame, clean_customers: DataFrame, clean_geolocation: DataFrame) -> DataFrame:
    """For every located postal prefix of customers and every category, the nearest seller who has sold it.

    ``lines`` are lines of cleaned orders, ``products`` one row per product. Sellers without a
    location and products without a category are left out; all other sellers count at any distance."""
    located = clean_geolocation.select(F.col("geolocation_zip_code_prefix").alias("_prefix"), F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"))
    category = products.where(F.col("product_category_name").isNotNull()).select("product_id", "product_category_name")
    sold = lines.select("seller_id", "product_id").distinct().join(category, "product_id").select("seller_id", "product_category_name").distinct()
    at = clean_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("_prefix"))
    # Sellers at one prefix are equally far from everywhere, so the smallest id stands for them.
    points = sold.join(at, "seller_id").groupBy("product_category_name", "_prefix").agg(F.min("seller_id").alias("seller_id")).join(located, "_prefix")
    places = clean_customers.select(F.col("customer_zip_code_prefix").alias("_prefix")).distinct().join(located, "_prefix")
    return nearest_per_group(places.withColumnRenamed("_prefix", "customer_zip_code_prefix"), points, "customer_zip_code_prefix", "product_category_name", "seller_id")
