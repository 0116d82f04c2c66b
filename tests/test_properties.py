"""Laws that hold for any input: results do not depend on partitioning, dedup keys
are unique, the master has the documented number of rows, and plans stay native."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import _norm
from tidyshop.plans import jobs
from tidyshop.plans.cleaners import clean_all
from tidyshop.plans.master import master_table
from tidyshop.sources.load import load_tables


@pytest.fixture(scope="module")
def odd(data_root):
    path = os.path.join(data_root, "odd")
    return path if os.path.isdir(path) else os.path.join(data_root, "sf0.001")


def _rows(df):
    return Counter(tuple(_norm(v, 6) for v in r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(jobs.master_table(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = _rows(jobs.master_table(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_dedup_keys_unique(spark, odd):
    c = jobs.cleaned_tables(spark, odd)
    for table, key in [("shop_orders", "order_id"), ("customers", "customer_unique_id"), ("sellers", "seller_id"),
                       ("reviews", "review_id"), ("geolocation", "geolocation_zip_code_prefix")]:
        assert c[table].groupBy(key).count().where("count > 1").count() == 0, table
    items = c["order_items"].drop("_ord")
    assert items.count() == items.distinct().count()


@pytest.mark.parametrize("sample", ["odd", "sf0.001", "sf0.01"])
def test_master_row_law(spark, data_root, sample):
    path = os.path.join(data_root, sample)
    if not os.path.isdir(path):
        pytest.skip("no such sample")
    tables, _ = load_tables(spark, path)
    cleaned = clean_all(tables)
    orders = cleaned["shop_orders"]
    custs = cleaned["customers"]
    if custs.groupBy("customer_id").count().where("count > 1").count():
        pytest.skip("customer_id repeats in the cleaned customers")
    lines = (
        cleaned["order_items"].select("order_id", "product_id")
        .join(cleaned["products"].groupBy("product_id").agg(F.count(F.lit(1)).alias("pm")), "product_id", "left")
        .groupBy("order_id").agg(F.sum(F.coalesce("pm", F.lit(1))).alias("n"))
    )
    expected = orders.join(lines, "order_id", "left").agg(F.sum(F.greatest(F.coalesce("n", F.lit(0)), F.lit(1)))).first()[0]
    assert master_table(cleaned).count() == expected


def test_master_plan_is_native(spark, odd):
    plan = jobs.master_table(spark, odd)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
