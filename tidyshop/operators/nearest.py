"""The nearest point of every group for every place, found through grid cells.

Points lie in a hierarchy of cells, from 16 degrees down to a quarter. For each place and group, the search
starts with the large cells that hold points of the group and goes down to smaller ones. On each level a
cell stays only if its nearest possible point is no farther than the farthest possible point of some other
cell. A few cells per place are left at the end, and only their points are measured.

Bounds come from distances to cell centres on the sphere, so cells on both sides of the date line and
around the poles need no special care.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidyshop.functions.geo import EARTH_RADIUS_KM, haversine_km

#: Cell sizes in degrees. Each is a quarter of the one before, so that cells nest.
_SIZES = (16.0, 4.0, 1.0, 0.25)
_SALTS = 64


def _cell(size: float, lat: str, lng: str) -> Column:
    return F.struct(F.floor((F.col(lat) + 90) / size).alias("row"), F.floor((F.col(lng) + 180) / size).alias("column"))


def _to_centre(cell: Column, size: float, lat: str, lng: str) -> Column:
    return haversine_km(F.col(lat), F.col(lng), (cell["row"] + 0.5) * size - 90, (cell["column"] + 0.5) * size - 180)


def nearest_per_group(places: DataFrame, points: DataFrame, place: str, group: str, point: str) -> DataFrame:
    """For each ``place`` and each ``group`` of points: the nearest ``point`` and ``distance_km``, ties to the smallest.

    Both tables have ``lat`` and ``lng`` in degrees, without nulls; ``place`` is unique. Every group has a result
    for every place, however far away.
    """
    levels = points.select(group, "lat", "lng", point, *[_cell(s, "lat", "lng").alias(f"cell{i}") for i, s in enumerate(_SIZES)])
    # Every place meets all groups on the first level. Salts deal these pairs evenly over the tasks.
    tops = levels.select(group, "cell0").distinct().withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salted = places.select(place, F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), F.pmod(F.xxhash64(place), F.lit(_SALTS)).cast("int").alias("_salt"))
    found = salted.join(tops, "_salt").drop("_salt")
    each = Window.partitionBy(place, group)
    for i, size in enumerate(_SIZES):
        if i:
            found = found.join(levels.select(group, f"cell{i - 1}", f"cell{i}").distinct(), [group, f"cell{i - 1}"]).drop(f"cell{i - 1}")
        # From the centre, half a side along each axis reaches any point of the cell. A metre covers rounding.
        reach = math.radians(size) * EARTH_RADIUS_KM + 0.001
        centre = _to_centre(F.col(f"cell{i}"), size, "_lat", "_lng")
        near = found.withColumn("_centre", centre).withColumn("_nearest", F.min("_centre").over(each))
        found = near.where(F.col("_centre") <= F.col("_nearest") + 2 * reach).drop("_centre", "_nearest")
    last = f"cell{len(_SIZES) - 1}"
    distance = haversine_km(F.col("_lat"), F.col("_lng"), F.col("lat"), F.col("lng")).alias("distance_km")
    measured = found.join(levels.select(group, last, "lat", "lng", point), [group, last]).select(place, group, F.struct(distance, F.col(point)).alias("best"))
    return measured.groupBy(place, group).agg(F.min("best").alias("best")).select(place, group, f"best.{point}", "best.distance_km")
