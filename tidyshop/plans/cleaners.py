"""The eight table cleaners.

Step order is part of each cleaner's result: geolocation and orders deduplicate
before they validate (an invalid first row removes its key even when a later copy is
valid), while reviews validate first (the first *valid* row wins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidyshop.functions.dates import parse_timestamp
from tidyshop.functions.text import repair_text, strip_all_whitespace
from tidyshop.operators.dedup import keep_first
from tidyshop.operators.filters import in_range, in_set, nonnegative
from tidyshop.operators.impute import fill_with_group_median
from tidyshop.operators.joins import left_join
from tidyshop.plans.steps import Step, apply_steps, distinct_whole_rows, first_per, keep_if, rewrite
from tidyshop.sources.schemas import DATE_COLUMNS

# Order statuses accepted by the orders cleaner (exact, case-sensitive).
VALID_ORDER_STATUSES: tuple[str, ...] = ("delivered", "shipped", "processing", "canceled", "invoiced", "created")

PRODUCT_DIMENSIONS: tuple[str, ...] = ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")


def _parse_dates(columns: tuple[str, ...]):
    return lambda df: {c: parse_timestamp(c) for c in columns if c in df.columns}


def _repair(columns: tuple[str, ...]):
    return lambda df: {c: repair_text(c) for c in columns if c in df.columns}


GEOLOCATION_STEPS: tuple[Step, ...] = (
    rewrite(_repair(("geolocation_city",))),
    first_per(["geolocation_zip_code_prefix"]),
    keep_if(
        lambda: in_range(F.col("geolocation_lat"), -90, 90) & in_range(F.col("geolocation_lng"), -180, 180),
        "invalid_coordinates",
    ),
)

ORDER_STEPS: tuple[Step, ...] = (
    rewrite(_parse_dates(DATE_COLUMNS["shop_orders"])),
    first_per(["order_id"]),
    keep_if(lambda: in_set(F.col("order_status"), VALID_ORDER_STATUSES), "invalid_status"),
)

ORDER_ITEM_STEPS: tuple[Step, ...] = (
    # Parsed before the whole-row comparison, so copies differing only by an
    # unparseable date collapse.
    rewrite(_parse_dates(DATE_COLUMNS["order_items"]), deferrable=False),
    keep_if(lambda: nonnegative(F.col("price")) & nonnegative(F.col("freight_value")), "invalid_amount"),
    distinct_whole_rows(),
)

CUSTOMER_STEPS: tuple[Step, ...] = (
    rewrite(_repair(("customer_city",))),
    first_per(["customer_unique_id"]),
)

SELLER_STEPS: tuple[Step, ...] = (
    rewrite(_repair(("seller_city",))),
    first_per(["seller_id"]),
)

PRODUCT_STEPS: tuple[Step, ...] = (first_per(["product_id"]),)

PAYMENT_STEPS: tuple[Step, ...] = (
    keep_if(lambda: nonnegative(F.col("payment_value")), "invalid_payment"),
    rewrite(lambda df: {"payment_type": strip_all_whitespace(F.lower(F.col("payment_type")))}),
)

REVIEW_STEPS: tuple[Step, ...] = (
    rewrite(_parse_dates(DATE_COLUMNS["reviews"])),
    rewrite(_repair(("review_comment_title", "review_comment_message"))),
    keep_if(lambda: in_range(F.col("review_score"), 1, 5), "invalid_score"),
    first_per(["review_id"]),
)

# Row-removing recipe of every cleaned table, by table name.
RECIPES: dict[str, tuple[Step, ...]] = {
    "geolocation": GEOLOCATION_STEPS,
    "shop_orders": ORDER_STEPS,
    "order_items": ORDER_ITEM_STEPS,
    "customers": CUSTOMER_STEPS,
    "sellers": SELLER_STEPS,
    "products": PRODUCT_STEPS,
    "payments": PAYMENT_STEPS,
    "reviews": REVIEW_STEPS,
}


def clean_geolocation(geolocation: DataFrame) -> DataFrame:
    """Repair city text, keep the first reading per postal prefix, then drop it if its
    coordinates are out of range (bounds included)."""
    return apply_steps(geolocation, GEOLOCATION_STEPS)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Parse the five dates, keep the first row per order, keep recognised statuses."""
    return apply_steps(orders, ORDER_STEPS)


def clean_order_items(items: DataFrame) -> DataFrame:
    """Parse the shipping limit date, drop negative or missing amounts, drop repeats."""
    return apply_steps(items, ORDER_ITEM_STEPS)


def clean_customers(customers: DataFrame, person_key: str = "customer_unique_id") -> DataFrame:
    """Repair city text and keep the first row per person.

    ``person_key`` defaults to ``customer_unique_id``: a person's later customer_ids
    are dropped, and orders placed under them find no customer row downstream. Pass
    ``"customer_id"`` to keep one row per customer id instead.
    """
    steps = CUSTOMER_STEPS if person_key == "customer_unique_id" else (CUSTOMER_STEPS[0], first_per([person_key]))
    return apply_steps(customers, steps)


def clean_sellers(sellers: DataFrame) -> DataFrame:
    """Repair city text and keep the first row per seller."""
    return apply_steps(sellers, SELLER_STEPS)


def dedup_products_with_translation(products: DataFrame, translation: DataFrame | None) -> DataFrame:
    """First row per product, then the English category name (not deduplicated, so a
    category listed twice yields two rows per product)."""
    p = apply_steps(products, PRODUCT_STEPS)
    if translation is None:
        return p
    t = translation.drop("_ord")
    return left_join(p, t, "product_category_name")


def clean_products(
    products: DataFrame,
    translation: DataFrame | None = None,
    keep_values_without_category: bool = False,
) -> DataFrame:
    """Keep the first row per product, add the English category name, and fill each
    missing dimension with the exact median of its category (over the joined rows).
    Rows without a category lose their dimensions unless
    ``keep_values_without_category`` is set."""
    p = dedup_products_with_translation(products, translation)
    return fill_with_group_median(p, "product_category_name", PRODUCT_DIMENSIONS, keep_values_without_category)


def clean_payments(payments: DataFrame) -> DataFrame:
    """Drop negative or missing values and normalise the payment type (lower case, no
    outer white space). Repeated payments are kept."""
    return apply_steps(payments, PAYMENT_STEPS)


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Parse two dates, repair title and message, keep scores 1..5, then keep the first
    remaining row per review id."""
    return apply_steps(reviews, REVIEW_STEPS)


CLEANERS = {
    "geolocation": clean_geolocation,
    "shop_orders": clean_orders,
    "order_items": clean_order_items,
    "customers": clean_customers,
    "sellers": clean_sellers,
    "payments": clean_payments,
    "reviews": clean_reviews,
}


def clean_all(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Clean every loaded table that has a cleaner; other tables pass through as loaded."""
    out: dict[str, DataFrame] = {}
    for name, df in tables.items():
        if name == "products":
            out[name] = clean_products(df, tables.get("product_translation"))
        elif name in CLEANERS:
            out[name] = CLEANERS[name](df)
        else:
            out[name] = df
    return out


def person_of_customer_id(customers: DataFrame) -> DataFrame:
    """customer_id -> (customer_unique_id, customer_state) of its first row in file
    order, over customers as loaded (not cleaned, which drops a person's later ids)."""
    return keep_first(customers.select("customer_id", "customer_unique_id", "customer_state", "_ord"), ["customer_id"])
