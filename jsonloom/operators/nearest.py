"""The nearest points on a sphere, through cubes of halving size.

Places are unit vectors, so neither the poles nor the date line need care, and the straight distance between two
vectors orders them as the great-circle distance does.  Cubes of every size are counted once.  The smallest cube
around a query that holds as many points as it wants bounds their distance; the points in the cubes of twice that
size around the query then include all nearest ones.  All joins are on equal cubes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jsonloom.session import materialize
from jsonloom.sources.tables import broadcast_if_small

EARTH_RADIUS = 6_371_000.0  # metres
FINEST = 13  # cubes have sides of 2 at level 0 and half as much at each further one: 1.6 km on the Earth at the finest
CUBE = ("level", "i", "j", "k")


def on_sphere(lat: str, lon: str) -> Column:
    """Whether a latitude and a longitude in degrees are valid."""
    return F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180)


def great_circle(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS) -> Column:
    """Great-circle distance of two places in degrees, as exact for opposite places as for near ones."""
    half = lambda a, b, sign=-1: F.radians(a + sign * b) / 2
    across = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    near = F.pow(F.sin(half(lat1, lat2)), 2) + across * F.pow(F.sin(half(lon1, lon2)), 2)
    far = F.pow(F.sin(half(lat1, lat2, 1)), 2) + across * F.pow(F.cos(half(lon1, lon2)), 2)
    return 2 * radius * F.atan2(F.sqrt(near), F.sqrt(far))


def _with_vector(df: DataFrame, lat: str, lon: str, name: str) -> DataFrame:
    a, b = F.radians(lat), F.radians(lon)
    return df.withColumn(name, F.array(F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)))


def _cube(vector: str, level: Column) -> list[Column]:
    """Position of the vector's cube of ``level`` along each axis."""
    return [F.floor((F.col(vector)[axis] + 1) * F.pow(F.lit(2.0), level - 1)).cast("int").alias(name)
            for axis, name in enumerate(CUBE[1:])]


def nearest(queries: DataFrame, points: DataFrame, id_col: str, count: str) -> DataFrame:
    """The ``count`` nearest points of each query, or all when there are fewer.

    ``queries`` has distinct places ``q_lat`` and ``q_lon`` and the number wanted, ``points`` distinct ids and ``lat`` and
    ``lon``, all valid degrees.  Adds ``distance_m``, in whole metres, and ``rank``, from 1 by distance, then id.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST))).alias("level")
    cubes = _with_vector(points, "lat", "lon", "_at").select("*", levels)
    cubes = materialize(cubes.select(*points.columns, "_at", "level", *_cube("_at", F.col("level"))))
    counts = materialize(cubes.groupBy(*CUBE).agg(F.count("*").alias("_n")))

    places = _with_vector(queries.where(F.col(count) > 0), "q_lat", "q_lon", "_from")
    around = places.select("*", levels).select("*", *_cube("_from", F.col("level")))
    full = around.join(broadcast_if_small(counts), list(CUBE)).where(F.col("_n") >= F.col(count)).groupBy("q_lat", "q_lon").agg(
        F.max("level").alias("_full"))
    # A point in the same cube of side s is within s * sqrt(3), and so within the cubes of side 2 * s around.
    places = places.join(full, ["q_lat", "q_lon"], "left").withColumn("level", F.greatest(F.col("_full") - 1, F.lit(0)))
    # A query reads many points, so few queries are already work for all tasks.  They are dealt by a text, as the window
    # below would move all the points again if it were dealt by doubles.
    places = places.withColumn("_place", F.concat_ws(" ", "q_lat", "q_lon")).repartition(
        int(places.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_place")
    for name, own in zip(CUBE[1:], _cube("_from", F.col("level"))):
        places = places.withColumn(f"_{name}", own)
    for name in CUBE[1:]:
        places = places.withColumn(name, F.explode(F.sequence(F.col(f"_{name}") - 1, F.col(f"_{name}") + 1)))
    found = places.drop("_i", "_j", "_k").join(broadcast_if_small(cubes), list(CUBE))
    apart = reduce(lambda a, b: a + b, [F.pow(F.col("_from")[a] - F.col("_at")[a], 2) for a in range(3)])
    found = found.where(F.col("_full").isNull() | (apart <= F.pow(F.lit(2.0), 4 - 2 * F.col("_full"))))
    metres = F.round(great_circle(F.col("q_lat"), F.col("q_lon"), F.col("lat"), F.col("lon"))).cast("long")
    rank = F.row_number().over(Window.partitionBy("_place").orderBy("distance_m", id_col))
    return (found.withColumn("distance_m", metres).withColumn("rank", rank).where(F.col("rank") <= F.col(count))
            .select("q_lat", "q_lon", *points.columns, "distance_m", "rank"))
