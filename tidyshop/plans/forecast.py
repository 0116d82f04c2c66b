"""Forecasts of daily demand per product category.

A category's level is the mean of its daily lines, in which a day counts half as much for every half-life that has
passed since. It is multiplied by how the weekday usually compares with other days in the whole shop. The
half-life is the one whose forecasts came closest on the last days, which are held back from learning for that.

Days without lines need no rows: they add nothing to a sum, and the sum of all days' weights follows from the
calendar.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF_LIVES = (7, 14, 28, 56, 112, 365)


def daily_lines(lines: DataFrame, clean_orders: DataFrame, clean_products: DataFrame) -> DataFrame:
    """``category``, ``day`` and ``lines``, one row per category and purchase date with a line."""
    bought = clean_orders.where(F.col("order_purchase_timestamp").isNotNull()).select("order_id", F.to_date("order_purchase_timestamp").alias("day"))
    category = clean_products.select("product_id", F.col("product_category_name_english").alias("category"))
    sold = lines.select("order_id", "product_id").join(bought, "order_id").join(category, "product_id", "left")
    return sold.groupBy("category", "day").agg(F.count("*").alias("lines"))


def _expected(daily: DataFrame, first: date, last: date, days: int, half_lives: tuple[int, ...]) -> DataFrame:
    """``category``, ``day`` and ``expected`` lines (one number per half-life) for the ``days`` after ``last``."""
    known = daily.where(F.col("day") <= F.lit(last))
    ages = range((last - first).days + 1)
    total = {h: sum(0.5 ** (a / h) for a in ages) for h in half_lives}
    by_weekday = {h: [sum(0.5 ** (a / h) for a in ages if (last - timedelta(days=a)).weekday() == d) for d in range(7)] for h in half_lives}

    def weighted(h: int) -> Column:
        return F.sum(F.col("lines") * F.pow(F.lit(0.5), F.date_diff(F.lit(last), "day") / h))

    def per_day(h: int) -> Column:
        weights = F.get(F.array(*map(F.lit, by_weekday[h])), F.col("weekday"))
        return F.when(weights > 0, F.col(f"w{h}") / weights).otherwise(0.0)

    weekdays = known.groupBy(F.weekday("day").alias("weekday")).agg(*[weighted(h).alias(f"w{h}") for h in half_lives])
    all_days = weekdays.agg(*[(F.sum(f"w{h}") / total[h]).alias(f"all{h}") for h in half_lives])
    usual = weekdays.join(F.broadcast(all_days)).select("weekday", F.array(*[per_day(h) / F.col(f"all{h}") for h in half_lives]).alias("usual"))
    levels = known.groupBy("category").agg(F.array(*[weighted(h) / total[h] for h in half_lives]).alias("level"))
    ahead = F.explode(F.sequence(F.lit(last + timedelta(days=1)), F.lit(last + timedelta(days=days)))).alias("day")
    future = levels.select("category", "level", ahead).withColumn("weekday", F.weekday("day"))
    factor = F.coalesce("usual", F.array_repeat(F.lit(0.0), len(half_lives)))
    return future.join(usual, "weekday", "left").select("category", "day", F.zip_with("level", factor, lambda a, b: a * b).alias("expected"))


def _range(daily: DataFrame) -> tuple[date | None, date | None]:
    return tuple(daily.agg(F.min("day"), F.max("day")).first())


def held_back_errors(daily: DataFrame, days: int = 28, half_lives: tuple[int, ...] = HALF_LIVES) -> dict[int | str, float]:
    """The root mean square error of forecasts for the last ``days``, learned from the days before.

    One entry per half-life, and ``last_week`` for repeating the week before. Empty if the history is too short.
    """
    first, last = _range(daily)
    cut = last - timedelta(days=days) if last else None
    if cut is None or (cut - first).days < 7:
        return {}
    week = daily.where((F.col("day") > F.lit(cut - timedelta(days=7))) & (F.col("day") <= F.lit(cut)))
    repeated = F.explode(F.sequence(F.date_add("day", 7), F.lit(last), F.expr("INTERVAL 7 DAYS"))).alias("day")
    none = F.array_repeat(F.lit(0.0), len(half_lives))
    parts = [
        _expected(daily, first, cut, days, half_lives).withColumns({"lines": F.lit(0), "repeated": F.lit(0)}),
        daily.where(F.col("day") > F.lit(cut)).select("category", "day", none.alias("expected"), "lines", F.lit(0).alias("repeated")),
        week.select("category", repeated, none.alias("expected"), F.lit(0).alias("lines"), F.col("lines").alias("repeated")),
    ]
    names = [f"e{h}" for h in half_lives]
    together = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("category", "day")
    met = together.agg(F.sum("lines").alias("lines"), F.sum("repeated").alias("last_week"), *[F.sum(F.get("expected", F.lit(i))).alias(n) for i, n in enumerate(names)])
    cells = daily.select("category").distinct().count() * days
    errors = met.agg(*[F.sum(F.pow(F.col(c) - F.col("lines"), 2)) for c in (*names, "last_week")]).first()
    return {k: (e / cells) ** 0.5 for k, e in zip((*half_lives, "last_week"), errors, strict=True)}


def category_demand_forecast(daily: DataFrame, days: int = 28) -> DataFrame:
    """``forecast_lines`` of every category on each of the ``days`` after the last purchase."""
    first, last = _range(daily)
    if last is None:
        return daily.select("category", F.col("day").alias("forecast_date"), F.col("lines").cast("double").alias("forecast_lines"))
    errors = held_back_errors(daily, days)
    best = min(HALF_LIVES, key=lambda h: errors.get(h, 0.0))
    return _expected(daily, first, last, days, (best,)).select("category", F.col("day").alias("forecast_date"), F.col("expected")[0].alias("forecast_lines"))
