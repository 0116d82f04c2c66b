"""Demand forecasts on made-up sales with a known weekly pattern, and on the sample tables."""

import random
from datetime import date, timedelta

import pytest

from tidyshop.plans import forecast, jobs


def test_forecast_follows_level_and_weekdays(spark):
    draw, start = random.Random(5), date(2021, 1, 4)
    rate = lambda category, day: {"books": 20, None: 8}[category] * (2.0 if day.weekday() >= 5 else 0.6)
    days = [start + timedelta(days=i) for i in range(300)]
    rows = [(c, d, sum(draw.random() < rate(c, d) / 60 for _ in range(60))) for c in ("books", None) for d in days]
    rows = [r for r in rows if r[2]] + [("rare", start, 1)]
    daily = spark.createDataFrame(rows, "category string, day date, lines bigint")
    found = {(r.category, r.forecast_date): r.forecast_lines for r in forecast.category_demand_forecast(daily).collect()}
    ahead = [days[-1] + timedelta(days=i) for i in range(1, 29)]
    assert set(found) == {(c, d) for c in ("books", None, "rare") for d in ahead}
    for category in ("books", None):
        for day in ahead:
            assert found[category, day] == pytest.approx(rate(category, day), rel=0.3)
    assert 0 <= found["rare", ahead[0]] < 0.1
    errors = forecast.held_back_errors(daily)
    assert min(v for k, v in errors.items() if k != "last_week") < 0.85 * errors["last_week"]


def test_held_back_errors_equal_a_plain_version(spark):
    """One category, one half-life: the forecast is written out by hand."""
    start = date(2021, 3, 1)
    lines = {start + timedelta(days=i): 1 + i % 5 for i in range(0, 60, 2)}
    daily = spark.createDataFrame([("a", d, n) for d, n in lines.items()], "category string, day date, lines bigint")
    last = max(lines)
    cut = last - timedelta(days=28)
    known = [start + timedelta(days=i) for i in range((cut - start).days + 1)]
    weight = {d: 0.5 ** ((cut - d).days / 14) for d in known}
    mean = lambda chosen: sum(weight[d] * lines.get(d, 0) for d in chosen) / sum(weight[d] for d in chosen)
    held = [cut + timedelta(days=i) for i in range(1, 29)]
    error = lambda guess: (sum((guess(d) - lines.get(d, 0)) ** 2 for d in held) / 28) ** 0.5
    found = forecast.held_back_errors(daily, half_lives=(14,))
    assert found[14] == pytest.approx(error(lambda d: mean([k for k in known if k.weekday() == d.weekday()])))
    assert found["last_week"] == pytest.approx(error(lambda d: lines.get(cut - timedelta(days=(cut - d).days % 7), 0)))


def test_sample_tables(spark, data_root):
    source = f"{data_root}/sf0.01"
    found = jobs.category_demand_forecast(spark, source).toPandas()
    tables = jobs.cleaned_tables(spark, source, "shop_orders", "order_items", "products")
    daily = forecast.daily_lines(tables["order_items"], tables["shop_orders"], tables["products"])
    assert len(found) == 28 * daily.select("category").distinct().count()
    assert found.forecast_lines.between(0, 1e6).all()
    errors = forecast.held_back_errors(daily)
    assert min(errors, key=errors.get) != "last_week"
    empty = daily.limit(0)
    assert forecast.category_demand_forecast(empty).count() == 0
