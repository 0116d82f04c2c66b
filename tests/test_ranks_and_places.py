"""Ranks inside groups and nearest points, against plain versions on rows made up for the test."""

import math
import random

import numpy as np

from tidyshop.operators.group_ranks import group_quantiles, group_ranks
from tidyshop.operators.nearest import nearest_per_group


def test_ranks_equal_a_sorted_list(spark):
    draw = random.Random(1)
    values = {"a": [round(draw.lognormvariate(3, 2), 2) for _ in range(3000)], "b": [0.0, -0.0, -5.5, 1e300, -1e300, 7.0, 7.0], None: [1.0, 2.0]}
    rows = [(g, v) for g, part in values.items() for v in part] + [("a", None), ("a", math.nan), ("none", None)]
    table = spark.createDataFrame(rows, "g string, v double").repartition(5)
    found = {}
    for r in group_ranks(table, ["g"], "v").collect():
        assert r.total == len(values[r.g])
        found.setdefault(r.g, {}).update({r.before + i: r.v for i in range(r.rows)})
    assert {g: [at[i] for i in range(len(at))] for g, at in found.items()} == {g: sorted(v) for g, v in values.items()}
    for r in group_quantiles(table, ["g"], "v", {"q1": 0.25, "q2": 0.5, "q3": 1}).collect():
        assert r.rows == len(values[r.g])
        assert np.allclose([r.q1, r.q2, r.q3], np.quantile(values[r.g], [0.25, 0.5, 1]), rtol=1e-12)


def test_nearest_points_across_date_line_and_poles(spark):
    draw = random.Random(2)
    anywhere = lambda: (math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180))
    near_line = lambda: (draw.uniform(-20, 20), draw.choice([-1, 1]) * draw.uniform(178, 180))
    places = [(i, *f()) for i, f in enumerate([anywhere, near_line] * 60)] + [(200, 90.0, 0.0), (201, -90.0, 180.0), (202, 0.0, -180.0)]
    points = [(draw.choice("abc"), i, *f()) for i, f in enumerate([anywhere, near_line, near_line] * 80)]
    points += [("lonely", 900, 89.9, 10.0), ("twins", 902, 5.0, 5.0), ("twins", 901, 5.0, 5.0), *[("a", 1000 + i, *places[i][1:]) for i in range(5)]]

    def distance(a, b):
        (x, p), (y, q) = [(math.radians(u), math.radians(v)) for u, v in (a, b)]
        return 2 * 6371 * math.asin(min(1, math.sqrt(math.sin((y - x) / 2) ** 2 + math.cos(x) * math.cos(y) * math.sin((q - p) / 2) ** 2)))

    found = nearest_per_group(
        spark.createDataFrame(places, "place int, lat double, lng double"), spark.createDataFrame(points, "kind string, point int, lat double, lng double"), "place", "kind", "point"
    ).collect()
    best = {(r.place, r.kind): (r.distance_km, r.point) for r in found}
    assert len(found) == len(best) == len(places) * 5
    for i, *at in places:
        for kind in ("a", "b", "c", "lonely", "twins"):
            expected = min((distance(at, p[2:]), p[1]) for p in points if p[0] == kind)
            assert math.isclose(best[i, kind][0], expected[0], abs_tol=1e-6)
            assert best[i, kind][1] == expected[1]
