"""Sales and catalogue reports over the cleaned tables and the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.functions.time import month_key
from tidyshop.operators.group_ranks import group_quantiles, group_ranks
from tidyshop.plans.cleaners import VALID_ORDER_STATUSES


def lines_of_clean_orders(clean_items: DataFrame, clean_orders: DataFrame) -> DataFrame:
    """Cleaned lines whose order survived cleaning (a semi join: never multiplies)."""
    return clean_items.join(clean_orders.select("order_id"), "order_id", "left_semi")


def daily_sales(master: DataFrame) -> DataFrame:
    """Orders, lines, goods revenue and freight per purchase date."""
    return (
        master.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.to_date("order_purchase_timestamp").alias("order_date"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count("order_item_id").alias("items"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
        )
    )


def monthly_category_revenue(master: DataFrame) -> DataFrame:
    """Lines and goods revenue per purchase month and English category."""
    return (
        master.where(F.col("order_item_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy(
            month_key("order_purchase_timestamp").alias("month"),
            F.col("product_category_name_english").alias("category"),
        )
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    )


def revenue_rollup_state_month(master: DataFrame) -> DataFrame:
    """Revenue and orders per (customer state, month), per state, and overall.

    ``rollup`` plus ``grouping_id`` tells a subtotal row apart from a group whose
    state is null."""
    agg = (
        master.where(F.col("order_purchase_timestamp").isNotNull())
        .withColumn("month", month_key("order_purchase_timestamp"))
        .rollup("customer_state", "month")
        .agg(
            F.grouping_id().alias("_gid"),
            F.count_distinct("order_id").alias("orders"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        )
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return agg.select(level.alias("level"), "customer_state", "month", "orders", "revenue")


def order_status_funnel(clean_orders: DataFrame) -> DataFrame:
    """Cleaned orders per purchase month in each accepted status, one column each."""
    counts = [
        F.count_if(F.col("order_status") == s).cast("bigint").alias(s) for s in VALID_ORDER_STATUSES
    ]
    return (
        clean_orders.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(month_key("order_purchase_timestamp").alias("month"))
        .agg(*counts, F.count(F.lit(1)).alias("total"))
    )


def payment_type_mix(clean_payments: DataFrame) -> DataFrame:
    """Payments, value and share of all value per normalised payment type. The grand
    total is one number, computed first and used as a literal."""
    total = F.lit(clean_payments.agg(F.sum("payment_value")).first()[0]).cast("double")
    return (
        clean_payments.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("total_value"))
        .withColumn("value_share", F.when(total != 0, F.col("total_value") / total))
    )


def installment_distribution(clean_payments: DataFrame) -> DataFrame:
    """Credit-card payments per instalment count, with the average value."""
    return (
        clean_payments.where(F.col("payment_type") == "credit_card")
        .groupBy("payment_installments")
        .agg(F.count(F.lit(1)).alias("payments"), F.avg("payment_value").alias("avg_value"))
    )


def basket_size_distribution(clean_orders: DataFrame, clean_items: DataFrame) -> DataFrame:
    """Number of cleaned orders having 0, 1, 2, ... cleaned lines."""
    per_order = clean_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return (
        clean_orders.select("order_id")
        .join(per_order, "order_id", "left")
        .groupBy(F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def product_revenue(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))


def top_products_by_revenue(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest goods revenue (ties by product id).

    ``orderBy().limit()`` plans a per-partition top-k merged on one task, so only
    ``k`` rows per partition move; ranks are numbered on those ``k`` rows."""
    top = product_revenue(lines).orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "lines", "revenue")


def heavy_hitter_products(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Products holding at least ``min_share`` of all lines, with their line counts.

    Counts are exact: a two-phase aggregate moves one partial count per product and
    partition. The total line count is computed first and used as a literal."""
    n = F.lit(lines.agg(F.count(F.lit(1))).first()[0])
    return (
        lines.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") >= F.lit(min_share) * n)
    )


def category_price_percentiles(master: DataFrame) -> DataFrame:
    """Exact price quartiles per English category, linear interpolation between ranks."""
    lines = master.select(F.col("product_category_name_english").alias("category"), "price")
    quartiles = group_quantiles(lines, ["category"], "price", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return quartiles.withColumnRenamed("rows", "lines")


def payment_installment_value_bands(clean_payments: DataFrame, bands: int = 4) -> DataFrame:
    """Credit-card payments of each instalment count in bands of equal size by value.

    Edge k of n payments is the value at rank ceil(k * n / bands). Equal values share a band, so a
    band can hold more than its part or none, and then it has no row."""
    cards = clean_payments.where(F.col("payment_type") == "credit_card")
    ranked = group_ranks(cards, ["payment_installments"], "payment_value")
    # A value is up to edge k if fewer than ceil(k * n / bands) values are smaller.
    band = F.floor(F.col("before") * bands / F.col("total")).cast("int") + 1
    found = ranked.groupBy("payment_installments", band.alias("band")).agg(
        F.min("payment_value").alias("_smallest"),
        F.max("payment_value").alias("upper_edge"),
        F.sum("rows").alias("payments"),
        F.sum(F.col("payment_value") * F.col("rows")).alias("total_value"),
    )
    below = F.lag("upper_edge").over(Window.partitionBy("payment_installments").orderBy("band"))
    return found.select("payment_installments", "band", F.coalesce(below, "_smallest").alias("lower_edge"), "upper_edge", "payments", "total_value")


def month_over_month_growth(master: DataFrame) -> DataFrame:
    """Monthly goods revenue, the previous calendar month's revenue and the change."""
    monthly = (
        master.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.date_trunc("month", "order_purchase_timestamp").alias("_m"))
        .agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    )
    prev = monthly.select(
        F.add_months(F.col("_m"), 1).cast("timestamp_ntz").alias("_m"), F.col("revenue").alias("prev_revenue")
    )
    return (
        monthly.join(prev, "_m", "left")
        .select(
            F.date_format("_m", "yyyy-MM").alias("month"),
            "revenue",
            "prev_revenue",
            F.when(F.col("prev_revenue") != 0, (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue")).alias(
                "growth"
            ),
        )
    )


def review_score_by_category(master: DataFrame) -> DataFrame:
    """Mean review score of lines per English category (an order weighs once per line)."""
    return (
        master.where(F.col("order_item_id").isNotNull() & F.col("review_score").isNotNull())
        .groupBy(F.col("product_category_name_english").alias("category"))
        .agg(F.count(F.lit(1)).alias("lines"), F.avg("review_score").alias("avg_review_score"))
    )


def product_pairs_copurchase(lines: DataFrame, min_orders: int = 2, block_size: int = 256) -> DataFrame:
    """Pairs of different products bought together in at least ``min_orders`` orders.

    Only products bought in at least ``min_orders`` orders can be in such a pair. The products
    of an order are dealt into blocks of about ``block_size``, and every two blocks of an order
    meet under a key of their own, so no task lists the pairs of a whole large order. An order
    of usual size is a single block.
    """
    basket = lines.select("order_id", "product_id").distinct()
    frequent = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
    kept = basket.join(frequent.select("product_id"), "product_id", "left_semi")
    blocks = kept.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(block_size)).alias("_blocks")).where(F.col("_blocks") > 0)
    own = kept.join(blocks, "order_id").withColumn("_own", F.pmod(F.xxhash64("product_id"), F.col("_blocks")))
    dealt = own.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
    keyed = dealt.withColumns({"_low": F.least("_own", "_other"), "_high": F.greatest("_own", "_other")})
    key = ["order_id", "_low", "_high"]
    a = keyed.select(*key, F.col("_own").alias("_a"), F.col("product_id").alias("product_a"))
    b = keyed.select(*key, F.col("_own").alias("_b"), F.col("product_id").alias("product_b"))
    meet = (F.col("_low") == F.col("_high")) | (F.col("_a") != F.col("_b"))
    return (
        a.join(b, key).where(meet & (F.col("product_a") < F.col("product_b")))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
        .where(F.col("orders") >= min_orders)
    )


def geolocation_city_mode(raw_geolocation: DataFrame) -> DataFrame:
    """Most frequent repaired city spelling per postal prefix (ties: smallest text),
    with the prefix's readings and distinct spellings. Readings are first counted per
    (prefix, spelling), so a prefix holding many readings never gathers them."""
    from tidyshop.functions.text import repair_text

    per_spelling = (
        raw_geolocation.withColumn("city", repair_text("geolocation_city"))
        .groupBy("geolocation_zip_code_prefix", "city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_spelling.groupBy("geolocation_zip_code_prefix")
        .agg(
            F.min(F.when(F.col("city").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("city")))).alias("_best"),
            F.sum("n").alias("readings"),
            F.count("city").alias("spellings"),
        )
        .where(F.col("_best").isNotNull())
        .select("geolocation_zip_code_prefix", F.col("_best.city").alias("city"), "readings", "spellings")
    )


def order_payment_reconciliation(clean_orders: DataFrame, clean_items: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """What each order's lines cost against what was paid, for every order that any of the three tables names.

    The tables are stacked and summed by order in one shuffle, so no line or payment is lost or counted
    twice. A missing side is null and counts as 0 in the difference."""
    parts = [
        clean_orders.select("order_id", "order_status"),
        clean_items.select("order_id", (F.col("price") + F.col("freight_value")).alias("charged")),
        clean_payments.where(F.col("order_id").isNotNull()).select("order_id", F.col("payment_value").alias("paid")),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    sums = stacked.groupBy("order_id").agg(F.max("order_status").alias("order_status"), F.sum("charged").alias("charged"), F.sum("paid").alias("paid"))
    difference = F.round(F.coalesce("paid", F.lit(0.0)) - F.coalesce("charged", F.lit(0.0)), 2)
    outcome = F.when(F.col("difference") > 0, "overpaid").when(F.col("difference") < 0, "underpaid").otherwise("balanced")
    return sums.withColumn("difference", difference).withColumn("outcome", outcome)


def review_words_by_category(clean_reviews: DataFrame, lines: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Words in review messages of each English category, with the mean score of the reviews that have them.

    A word is a run of letters and combining marks, in lower case. A review belongs to each category among
    its order's ``lines`` once, and has each of its words once."""
    category = clean_products.select("product_id", F.col("product_category_name_english").alias("category"))
    ordered = lines.select("order_id", "product_id").join(category, "product_id", "left").select("order_id", "category").distinct()
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_comment_message", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)), F.lower))
    written = clean_reviews.where(F.col("review_comment_message").isNotNull()).select("order_id", "review_score", words.alias("words"))
    # The empty word stands for the review itself, so one aggregate also gives each category's mean.
    told = written.join(ordered, "order_id").select("category", "review_score", F.explode(F.array_append("words", "")).alias("word"))
    scores = told.groupBy("category", "word").agg(F.count("*").alias("reviews"), F.avg("review_score").alias("avg_review_score"))
    means = scores.where("word = ''").select(F.col("category").alias("_category"), F.col("avg_review_score").alias("_mean"))
    found = scores.where("word <> ''").join(means, F.col("category").eqNullSafe(F.col("_category")))
    return found.select("category", "word", "reviews", "avg_review_score", (F.col("avg_review_score") - F.col("_mean")).alias("score_gap"))
