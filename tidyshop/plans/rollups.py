"""Per-order and per-category summaries feeding the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshop.functions.time import days_between_floor
from tidyshop.operators.aggregates import first_non_null, ordered_distinct_concat
from tidyshop.operators.impute import group_medians
from tidyshop.plans.cleaners import PRODUCT_DIMENSIONS

GEO_TO_CUSTOMER = {
    "geolocation_zip_code_prefix": "customer_zip_code_prefix",
    "geolocation_lat": "customer_lat",
    "geolocation_lng": "customer_lng",
    "geolocation_city": "customer_geo_city",
    "geolocation_state": "customer_geo_state",
}


def payments_per_order(clean_payments: DataFrame) -> DataFrame:
    """One row per non-null order_id: distinct payment types in order of first use
    joined by ', ' (null when none), the highest instalment count and the total paid
    (every row counted, repeats included)."""
    return ordered_distinct_concat(
        clean_payments.where(F.col("order_id").isNotNull()),
        ["order_id"],
        "payment_type",
        extra_aggs={
            "payment_installments": ("max", "payment_installments"),
            "payment_value": ("sum", "payment_value"),
        },
    )


def reviews_per_order(clean_reviews: DataFrame) -> DataFrame:
    """One row per non-null order_id: mean score, and the first non-null creation date
    and message in file order, each chosen on its own."""
    return (
        clean_reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.avg(F.col("review_score").cast("double")).alias("review_score"),
            first_non_null("review_creation_date").alias("review_creation_date"),
            first_non_null("review_comment_message").alias("review_comment_message"),
        )
    )


def customer_geo_lookup(clean_geolocation: DataFrame) -> DataFrame:
    """Cleaned locations renamed for a join on the customer's postal prefix."""
    cols = [c for c in clean_geolocation.columns if c in GEO_TO_CUSTOMER]
    return clean_geolocation.select(*[F.col(c).alias(GEO_TO_CUSTOMER[c]) for c in cols])


def category_median_dimensions(products_with_translation: DataFrame) -> DataFrame:
    """Per non-null category: rows after the translation join and the exact median of
    each dimension (the values used to fill missing dimensions)."""
    dims = [c for c in PRODUCT_DIMENSIONS if c in products_with_translation.columns]
    counts = (
        products_with_translation.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    med = group_medians(products_with_translation, "product_category_name", dims, prefix="median_")
    renamed = med.select(
        "product_category_name",
        *[F.col("median_" + c).alias("median_" + c.removeprefix("product_")) for c in dims],
    )
    return counts.join(renamed, "product_category_name", "left")


def delivery_days_per_order(clean_orders: DataFrame) -> DataFrame:
    """Whole days from purchase to customer delivery, floored; negatives kept."""
    return clean_orders.select(
        "order_id",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        days_between_floor("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
    )
