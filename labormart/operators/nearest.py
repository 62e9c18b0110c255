"""The nearest points on a sphere, without comparing all pairs.

Points become unit vectors in space and are put into cubes.  All points within a
cube's side of a point lie in the 27 cubes around it, so if its ``k`` best matches
there are no farther than that, they are final.  The few points for which they
aren't search again among larger cubes.  Space has no date line and no poles, and
the straight distance puts points in the same order as the one along the surface.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROWTH = 3.0


def nearest_points(points: DataFrame, key: str, latitude: str, longitude: str, k: int) -> DataFrame:
    """The ``k`` nearest other points of each point (all, if there are fewer):
    ``key``, ``neighbor`` and ``rank`` from 1; equal distances by lower key.  Squared
    distances are compared to 13 decimals (of the radius), so that rounding errors
    don't decide between points that are equally far.

    ``points`` has one row per key; rows without coordinates in degrees take no part."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    places = points.where(lat.isNotNull() & lon.isNotNull()).select(
        F.col(key).alias("key"), (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    places = places.checkpoint(eager=True)
    count = places.count()
    # of points at one place only the first k and the asking one can be matches
    same_place = Window.partitionBy("x", "y", "z").orderBy("key")
    matches = places.withColumn("n", F.row_number().over(same_place)).where(F.col("n") <= k + 1)
    side, asking, found = max(count, 1) ** -0.5, places, None
    while True:
        cube = lambda c: F.floor(F.col(c) / side)
        around = lambda c: F.explode(F.sequence(cube(c) - 1, cube(c) + 1))
        left = asking.select("*", around("x").alias("i")).select("*", around("y").alias("j")).select("*", around("z").alias("l"))
        right = matches.select(F.col("key").alias("neighbor"), *[F.col(c).alias(f"n{c}") for c in "xyz"],
                               cube("x").alias("i"), cube("y").alias("j"), cube("z").alias("l"))
        square = F.round(sum(((F.col(c) - F.col(f"n{c}")) ** 2 for c in "xyz"), F.lit(0.0)), 13)
        order = Window.partitionBy("key").orderBy("square", "neighbor")
        best = (left.join(right, ["i", "j", "l"]).where("key != neighbor").withColumn("square", square)
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("key", "neighbor", "rank", "square"))
        if side >= 2:  # no two points are farther apart
            return (best if found is None else found.unionByName(best)).select(F.col("key").alias(key), "neighbor", "rank")
        # a hair less than the side, for rounding in the cubes
        best = best.checkpoint(eager=True)
        final = best.where((F.col("rank") == k) & (F.col("square") < (side * (1 - 1e-9)) ** 2)).select("key")
        done = best.join(final, "key", "left_semi")
        found = done if found is None else found.unionByName(done)
        asking = asking.join(final, "key", "left_anti").checkpoint(eager=True)
        side *= GROWTH
        if asking.isEmpty():
            return found.select(F.col("key").alias(key), "neighbor", "rank")
