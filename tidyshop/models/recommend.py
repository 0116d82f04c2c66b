"""Product recommendations from co-purchases and review scores.

Item-to-item scoring: a candidate product scores for a person by how many of the
person's products it was co-purchased with (pairs bought together in at least
``min_orders`` orders), weighted by the candidate's mean review score over its lines.
Products the person already bought are excluded and the best ``k`` are kept.

Persons with the same products get the same recommendations, so each distinct basket is
scored once. A popular product has thousands of partners and is in a large share of the
baskets, so only partners that can reach a basket's best ``k`` are scored: at least ``k`` partners
score as much as one list alone gives them, and whatever stays below an equal part of that score
in every long list, and is in no short one, cannot come near them. Scores stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.plans.sales import product_pairs_copurchase
from tidyshop.session import checkpoint_root

# Score levels per point, by which the best partners of a product are found without reading all.
_LEVELS = 8


def _partners(pairs: DataFrame, quality: DataFrame) -> DataFrame:
    """Both directions of every pair: owned, candidate, weight, quality, and the score ``part`` that one product gives."""
    links = pairs.select(F.col("product_a").alias("owned"), F.col("product_b").alias("candidate"), "orders").unionByName(
        pairs.select(F.col("product_b").alias("owned"), F.col("product_a").alias("candidate"), "orders")
    )
    told = links.join(quality, "candidate", "left").select(
        "owned", "candidate", F.log1p("orders").alias("weight"), F.coalesce("_q", F.lit(3.0)).alias("quality")
    )
    return told.withColumn("part", F.col("weight") * F.col("quality") / F.lit(5.0))


def _best_of_baskets(members: DataFrame, partners: DataFrame, k: int, short: int) -> DataFrame:
    """basket, rank, candidate, score: the ``k`` best candidates of every basket.

    ``members`` has a row per basket and product in it; lists of up to ``short`` partners are read whole."""
    lists = partners.groupBy("owned").agg((F.count("*") > short).alias("_long"), F.max("part").alias("_top"))
    level = F.floor(F.col("part") * _LEVELS)
    placed = partners.select("owned", "part", F.row_number().over(Window.partitionBy("owned").orderBy(F.col("part").desc())).alias("_place"))
    # A list never names its own product, so its first k + n - 1 partners have k that are not among the basket's n.
    basket = Window.partitionBy("basket")
    sized = members.withColumn("_place", F.count("*").over(basket) + (k - 1))
    bounds = sized.join(lists, "owned").join(placed, ["owned", "_place"], "left").select(
        "basket", "owned", "_long", "_top", F.try_divide(F.max("part").over(basket), F.count_if("_long").over(basket)).alias("_least")
    )
    # The small amount keeps rounding from losing a candidate.
    lowest = F.floor(F.coalesce("_least", F.lit(0.0)) * _LEVELS - 1e-6)
    highest = F.floor(F.col("_top") * _LEVELS)
    levels = F.when(~F.col("_long"), F.array(F.lit(-1).cast("bigint"))).when(lowest <= highest, F.sequence(F.greatest(lowest, F.lit(0)), highest))
    wanted = bounds.select("basket", "owned", F.explode(levels).alias("_level"))
    leveled = partners.join(lists, "owned").select("owned", "candidate", F.when(F.col("_long"), level).otherwise(-1).alias("_level"))
    own = members.withColumnRenamed("owned", "candidate")
    found = wanted.join(leveled, ["owned", "_level"]).select("basket", "candidate").distinct().join(own, ["basket", "candidate"], "left_anti")
    scored = (
        found.join(members, "basket").join(partners.drop("part"), ["owned", "candidate"])
        .groupBy("basket", "candidate")
        .agg((F.sum("weight") * F.max("quality") / F.lit(5.0)).alias("score"))
    )
    best = Window.partitionBy("basket").orderBy(F.col("score").desc(), F.col("candidate"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def recommendations(
    lines: DataFrame, order_person: DataFrame, reviews_per_order: DataFrame, k: int = 10, min_orders: int = 2, short: int = 50
) -> DataFrame:
    """customer_unique_id, rank, product_id, score (higher is better)."""
    checkpoint_root(lines.sparkSession)
    quality = (
        lines.join(reviews_per_order.select("order_id", "review_score"), "order_id")
        .groupBy(F.col("product_id").alias("candidate"))
        .agg(F.avg("review_score").alias("_q"))
    )
    partners = _partners(product_pairs_copurchase(lines, min_orders), quality).checkpoint()
    bought = lines.join(order_person, "order_id").select("customer_unique_id", F.col("product_id").alias("owned"))
    # Products without partners neither lead to candidates nor are candidates.
    linked = bought.join(partners.select("owned").distinct(), "owned", "left_semi")
    persons = linked.groupBy("customer_unique_id").agg(F.sort_array(F.collect_set("owned")).alias("products")).checkpoint()
    baskets = persons.select("products").distinct().withColumn("basket", F.monotonically_increasing_id()).checkpoint()
    best = _best_of_baskets(baskets.select("basket", F.explode("products").alias("owned")), partners, k, short)
    # One row per basket meets its persons, and is unfolded after that.
    listed = best.groupBy("basket").agg(F.collect_list(F.struct(F.col("rank").cast("int").alias("rank"), F.col("candidate").alias("product_id"), "score")).alias("_best"))
    return persons.join(baskets.join(listed, "basket"), "products").select("customer_unique_id", F.inline("_best"))
