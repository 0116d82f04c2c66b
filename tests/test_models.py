"""Models checked by held-out accuracy, brute force and a planted structure."""

import math
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tidyshop.models.churn import churn_scores
from tidyshop.models.recommend import recommendations
from tidyshop.plans.master import master_table
from tidyshop.plans.rollups import payments_per_order, reviews_per_order


@pytest.fixture(scope="module")
def src(data_root):
    return os.path.join(data_root, "sf0.01")


def test_recommendations_match_brute_force(spark):
    # Made-up baskets: person, order, product.
    baskets = [("u1", "o1", "a"), ("u1", "o1", "b"), ("u2", "o2", "a"), ("u2", "o2", "b"), ("u2", "o2", "c"),
               ("u3", "o3", "a"), ("u3", "o3", "c"), ("u4", "o4", "b"), ("u4", "o4", "c"), ("u5", "o5", "a")]
    scores = {"o1": 5.0, "o2": 2.0, "o3": 4.0, "o4": 1.0, "o5": 3.0}
    lines = spark.createDataFrame([(o, p, 1.0) for _, o, p in baskets], "order_id string, product_id string, price double")
    person = spark.createDataFrame(sorted({(o, u) for u, o, _ in baskets}), "order_id string, customer_unique_id string")
    reviews = spark.createDataFrame(list(scores.items()), "order_id string, review_score double")
    got = {(r[0], r[2]): r[3] for r in recommendations(lines, person, reviews, k=10).collect()}

    orders_of = defaultdict(set)
    for _, o, p in baskets:
        orders_of[p].add(o)
    prods = sorted(orders_of)
    pair = {(a, b): len(orders_of[a] & orders_of[b]) for a in prods for b in prods if a != b}
    pair = {k: v for k, v in pair.items() if v >= 2}
    quality = {p: sum(scores[o] for o in orders_of[p]) / len(orders_of[p]) for p in prods}
    owned = defaultdict(set)
    for u, _, p in baskets:
        owned[u].add(p)
    want = {}
    for u, ps in owned.items():
        for c in prods:
            if c in ps:
                continue
            w = sum(math.log1p(pair[(p, c)]) for p in ps if (p, c) in pair)
            if w:
                want[(u, c)] = w * quality[c] / 5.0
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_recommendations_of_popular_products_match_plain_scoring(spark):
    """Long lists of partners are read only as far as they matter, and no score or rank changes."""
    rng = random.Random(11)
    # Made-up persons and orders; low product numbers are in many baskets.
    orders = [(f"o{i}", f"u{i * 3 // 4}", {f"p{int(40 * rng.random() ** 2):02d}" for _ in range(rng.randint(1, 5))}) for i in range(500)]
    scores = {o: float(rng.randint(1, 5)) for o, _, _ in orders}
    lines = spark.createDataFrame([(o, p) for o, _, ps in orders for p in ps], "order_id string, product_id string")
    person = spark.createDataFrame([(o, u) for o, u, _ in orders], "order_id string, customer_unique_id string")
    reviews = spark.createDataFrame(list(scores.items()), "order_id string, review_score double")
    together, given, owned = defaultdict(int), defaultdict(list), defaultdict(set)
    for o, u, ps in orders:
        owned[u] |= ps
        for a in ps:
            given[a].append(scores[o])
            for b in ps - {a}:
                together[a, b] += 1
    want = {}
    for u, ps in owned.items():
        weights = {c: sum(math.log1p(together[p, c]) for p in sorted(ps) if together[p, c] >= 2) for c in given.keys() - ps}
        found = sorted((-round(w * sum(given[c]) / len(given[c]) / 5.0, 9), c) for c, w in weights.items() if w)
        want |= {(u, rank): (c, -s) for rank, (s, c) in enumerate(found[:3], 1)}
    for short in (0, 4, 50):
        got = {(r[0], r[1]): (r[2], r[3]) for r in recommendations(lines, person, reviews, k=3, short=short).collect()}
        assert got.keys() == want.keys()
        assert all(abs(got[key][1] - want[key][1]) < 1e-6 for key in want)
        assert sum(got[key][0] != want[key][0] for key in want) == 0


def test_churn_expression_scores_equal_model_transform(spark):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from tidyshop.models.churn import FEATURES, _margin
    from tidyshop.session import isolated_session

    fresh = isolated_session(spark)
    rng = random.Random(3)
    rows = [(float(rng.randint(0, 400)), float(rng.randint(1, 4)), rng.uniform(0, 900), rng.uniform(0, 700),
             float(rng.randint(1, 5)), float(rng.random() < 0.6)) for _ in range(300)]
    rows = [r[:3] + (r[3], 3.0, r[5]) if i % 10 == 0 else r for i, r in enumerate(rows)]
    df = fresh.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURES) + ", label double")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        LogisticRegression(featuresCol="_x", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(df)
    margin = _margin(model)
    got = model.transform(df).select(
        vector_to_array("probability")[1].alias("a"), (F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))).alias("b")
    ).collect()
    assert all(abs(r["a"] - r["b"]) < 1e-9 for r in got)


def test_churn_scores_read_each_order_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # Made-up orders of 60 persons over two years.
    made = spark.range(300).selectExpr(
        "concat('o', id) AS order_id", "concat('u', id % 60) AS customer_unique_id",
        "timestamp_ntz'2017-01-01 00:00:00' + make_dt_interval(int(id * id % 700)) AS order_purchase_timestamp", "double(id % 13) AS paid",
    )
    reviews = made.selectExpr("order_id", "double(1 + length(order_id)) AS review_score", "order_purchase_timestamp AS review_creation_date")
    scores, _ = churn_scores(made.mapInArrow(counted, made.schema), reviews, evaluate=False)
    assert scores.count() == 60
    assert read.value == 300
