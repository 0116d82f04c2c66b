import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidyshop.operators import (
    distinct_rows, fill_with_group_median, first_non_null, in_range, keep_first, left_join, nonnegative,
    ordered_distinct_concat, value_rank_counts,
)
from tidyshop.operators.sequences import consecutive_gaps


def test_keep_first_follows_position_not_partitioning(spark):
    rows = [(i, f"k{i % 7}" if i % 11 else None, i * 10) for i in range(500)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "_ord long, k string, v long").repartition(13)
    got = {r["k"]: r["v"] for r in keep_first(df, ["k"]).collect()}
    want = {}
    for o, k, v in sorted(rows):
        want.setdefault(k, v)
    assert got == want


def test_distinct_rows_keeps_first_position_and_null_equality(spark):
    df = spark.createDataFrame(
        [(5, "a", None), (2, "a", None), (3, "b", 1.0), (4, "b", 1.0), (1, "c", 2.0)], "_ord long, x string, y double"
    )
    got = sorted((r["_ord"], r["x"], r["y"]) for r in distinct_rows(df).collect())
    assert got == [(1, "c", 2.0), (2, "a", None), (3, "b", 1.0)]


def test_filters_fail_on_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (-1.0,), (None,), (float("nan"),), (0.0,), (90.0,)], "v double")
    assert sorted(r[0] for r in df.where(nonnegative(F.col("v"))).collect()) == [0.0, 1.0, 90.0]
    assert sorted(r[0] for r in df.where(in_range(F.col("v"), -90, 90)).collect()) == [-1.0, 0.0, 1.0, 90.0]


def test_ordered_distinct_concat(spark):
    df = spark.createDataFrame(
        [(0, "o1", "voucher", 1, 15.5), (1, "o1", "credit_card", 3, 90.0), (2, "o1", "voucher", 1, 10.0),
         (3, "o2", None, None, 5.0), (4, "o3", None, 2, 1.0), (5, "o3", "boleto", 1, 1.0)],
        "_ord long, order_id string, payment_type string, payment_installments long, payment_value double",
    )
    out = ordered_distinct_concat(
        df, ["order_id"], "payment_type",
        extra_aggs={"payment_installments": ("max", "payment_installments"), "payment_value": ("sum", "payment_value")},
    )
    got = {r["order_id"]: tuple(r)[1:] for r in out.collect()}
    assert got == {"o1": ("voucher, credit_card", 3, 115.5), "o2": (None, None, 5.0), "o3": ("boleto", 2, 2.0)}


def test_first_non_null_picks_per_column(spark):
    df = spark.createDataFrame([(2, "k", "b", None), (1, "k", None, "x"), (3, "k", "c", "y")], "_ord long, k string, a string, m string")
    r = df.groupBy("k").agg(first_non_null("a").alias("a"), first_non_null("m").alias("m")).first()
    assert (r["a"], r["m"]) == ("b", "x")


def test_group_median_even_count_and_null_group(spark):
    df = spark.createDataFrame(
        [("p1", "a", 100.0), ("p2", "a", 201.0), ("p3", "a", None), ("p4", None, 500.0), ("p5", "b", None)],
        "id string, cat string, w double",
    )
    got = {r["id"]: r["w"] for r in fill_with_group_median(df, "cat", ["w"]).collect()}
    assert got == {"p1": 100.0, "p2": 201.0, "p3": 150.5, "p4": None, "p5": None}
    kept = {r["id"]: r["w"] for r in fill_with_group_median(df, "cat", ["w"], keep_values_without_group=True).collect()}
    assert kept["p4"] == 500.0


def test_left_join_null_safe_with_suffixes(spark):
    left = spark.createDataFrame([("a", 1, "L"), (None, 2, "L2"), ("z", 3, "L3")], "k string, x long, name string")
    right = spark.createDataFrame([("a", "R"), (None, "Rn"), ("a", "R2")], "k string, name string")
    out = left_join(left, right, "k")
    assert out.columns == ["k", "x", "name_x", "name_y"]
    got = sorted((r["x"], r["name_y"] or "") for r in out.collect())
    assert got == [(1, "R"), (1, "R2"), (2, "Rn"), (3, "")]


def test_value_rank_counts_matches_brute_force(spark):
    rng = random.Random(7)
    values = [rng.choice([1.0, 2.0, 2.0, 3.5, None]) if i % 3 else float(rng.randint(0, 40)) for i in range(700)]
    # One value holds about a third of the rows, to exercise a hot range.
    values += [2.0] * 350
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["v"]: (r["n_smaller"], r["n_equal"], r["n_larger"], r["n_total"]) for r in value_rank_counts(df, "v", 5).collect()}
    present = [v for v in values if v is not None]
    for v, (s, e, lg, n) in got.items():
        assert s == sum(1 for x in present if x < v)
        assert e == sum(1 for x in present if x == v)
        assert lg == sum(1 for x in present if x > v)
        assert n == len(present)
    assert set(got) == set(present)


def test_consecutive_gaps_match_brute_force_with_hot_key(spark):
    rng = random.Random(11)
    rows = [(f"p{rng.randint(0, 30)}", float(rng.randint(0, 1000))) for _ in range(400)]
    rows += [("hot", float(rng.randint(0, 5000))) for _ in range(300)]
    rows += [("solo", 1.0), (None, 3.0), ("nul", None)]
    df = spark.createDataFrame(rows, "k string, t double")
    got = defaultdict(list)
    for r in consecutive_gaps(df, "k", "t", partitions=6).collect():
        got[r["k"]].append(r["gap"])
    by_key = defaultdict(list)
    for k, t in rows:
        if k is not None and t is not None:
            by_key[k].append(t)
    want = {k: sorted(b - a for a, b in zip(sorted(ts), sorted(ts)[1:])) for k, ts in by_key.items() if len(ts) > 1}
    assert {k: sorted(v) for k, v in got.items()} == want


def test_copurchase_pairs_with_hot_orders_match_brute_force(spark):
    from itertools import combinations

    from tidyshop.plans.sales import product_pairs_copurchase

    rng = random.Random(13)
    rows = []
    for o in range(120):
        for _ in range(rng.randint(1, 4)):
            rows.append((f"o{o}", f"p{rng.randint(0, 25)}"))
    # Three large orders sharing many products, and a repeated line.
    for h, span in (("h1", range(0, 40)), ("h2", range(10, 50)), ("h3", range(30, 45))):
        rows += [(h, f"p{i}") for i in span]
    rows.append(("h1", "p0"))
    lines = spark.createDataFrame(rows, "order_id string, product_id string")
    baskets = {}
    for o, p in rows:
        baskets.setdefault(o, set()).add(p)
    counts = {}
    for ps in baskets.values():
        for pair in combinations(sorted(ps), 2):
            counts[pair] = counts.get(pair, 0) + 1
    want = {k: v for k, v in counts.items() if v >= 2}
    for size in (3, 64):
        got = {(r[0], r[1]): r[2] for r in product_pairs_copurchase(lines, 2, block_size=size).collect()}
        assert got == want, size


def test_spread_null_keys_still_match(spark):
    left = spark.createDataFrame([(i, None if i % 3 else i) for i in range(30)], "id int, k int")
    for right_rows in ([(0, "zero"), (3, "three")], [(0, "zero"), (None, "none")]):
        right = spark.createDataFrame(right_rows, "k int, name string")
        plain, spread = left_join(left, right, "k"), left_join(left, right, "k", spread="id")
        assert spread.columns == plain.columns
        assert sorted(map(str, spread.collect())) == sorted(map(str, plain.collect()))
        assert spread.count() == 30


def test_ranks_do_not_depend_on_reused_shuffles(spark):
    df = spark.range(200_000).select(F.pmod(F.xxhash64("id"), F.lit(150_000)).alias("v"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranks = value_rank_counts(df, "v", 7)
        wrong = ranks.join(df.groupBy("v").count(), "v").where("n_equal != count or n_smaller + n_equal + n_larger != n_total")
        assert wrong.count() == 0
        place = ranks.orderBy("v").toPandas()
        assert (place.n_smaller == place.n_equal.cumsum() - place.n_equal).all()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
