"""Training labels: what each person had done up to many points in time, and what came after."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.functions.time import days_between_floor
from tidyshop.plans.persons import orders_with_person


def _month(ts: Column) -> Column:
    """The number of a timestamp's month, counted from year 0."""
    return F.year(ts) * 12 + F.month(ts) - 1


def _month_start(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def churn_labels_by_month(clean_orders: DataFrame, raw_customers: DataFrame, payments_per_order: DataFrame, clean_reviews: DataFrame, horizon: int = 90) -> DataFrame:
    """Per month start and person with an earlier order: the history up to then, and ``churned``, true if
    the person buys nothing in the following ``horizon`` days.

    Months run from the first after the earliest purchase to the last whose horizon the orders cover.

    Orders and reviews are first summed per person and the month from which they count. Running sums over
    these few rows give every state of a person's history, and each state is repeated for the months it
    lasts, so orders never meet the months they precede.
    """
    dated = clean_orders.where(F.col("order_purchase_timestamp").isNotNull())
    first, last = dated.agg(F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp")).first()
    number = lambda t: t.year * 12 + t.month - 1
    start, end = (number(first) + 1, number(last - timedelta(days=horizon))) if first else (0, -1)

    bought = F.col("order_purchase_timestamp")
    orders = orders_with_person(dated, raw_customers).select("order_id", "customer_unique_id", "order_purchase_timestamp")
    paid = orders.join(payments_per_order.select("order_id", "payment_value"), "order_id", "left")
    order_events = paid.select("customer_unique_id", (_month(bought) + 1).alias("month"), F.lit(1).alias("orders"), "payment_value", bought.alias("last"))
    created = F.col("review_creation_date")
    reviewed = orders.join(clean_reviews.where(created.isNotNull()).select("order_id", "review_score", "review_creation_date"), "order_id")
    review_events = reviewed.select("customer_unique_id", (_month(F.greatest(bought, created)) + 1).alias("month"), "review_score")
    events = order_events.unionByName(review_events, allowMissingColumns=True).groupBy("customer_unique_id", "month").agg(
        F.sum("orders").alias("orders"),
        F.sum("payment_value").alias("paid"),
        F.max("last").alias("last"),
        F.sum("review_score").alias("score"),
        F.count("review_score").alias("reviews"),
    )
    person = Window.partitionBy("customer_unique_id").orderBy("month")
    so_far = person.rowsBetween(Window.unboundedPreceding, 0)
    until = F.least(F.coalesce(F.lead("month").over(person) - 1, F.lit(end)), F.lit(end))
    sums = [F.sum(c).over(so_far).alias(c) for c in ("orders", "paid", "score", "reviews")]
    states = events.select("customer_unique_id", F.greatest("month", F.lit(start)).alias("_from"), until.alias("_until"), F.max("last").over(so_far).alias("last"), *sums)
    monthly = states.where("_from <= _until").withColumn("month", F.explode(F.sequence("_from", "_until")))

    # A purchase keeps its person for the months that start at most a horizon before it.
    since = _month(bought - F.make_dt_interval(F.lit(horizon))) + 1
    kept = orders.where(since <= _month(bought)).select("customer_unique_id", F.explode(F.sequence(since, _month(bought))).alias("month")).distinct()
    labelled = monthly.join(kept.withColumn("_kept", F.lit(True)), ["customer_unique_id", "month"], "left")
    snapshot = _month_start(F.col("month"))
    return labelled.select(
        snapshot.alias("snapshot"),
        "customer_unique_id",
        "orders",
        days_between_floor(F.col("last"), snapshot.cast("timestamp_ntz")).alias("days_since_last"),
        F.coalesce("paid", F.lit(0.0)).alias("total_paid"),
        F.when(F.col("reviews") > 0, F.col("score") / F.col("reviews")).alias("avg_review_score"),
        F.col("_kept").isNull().alias("churned"),
    )
