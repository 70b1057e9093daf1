"""Nearest neighbours on the sphere, exact at any density and distance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088
# Names at most this much farther away than the nearest count as equally near: 1 mm.
TIE_KM = 1e-6
# Cells of the finest grid, in km; each coarser grid has cells four times as wide, the last spans the globe.
FINEST_KM = 0.001
LAST_GRID = 13
_XYZ = ("x", "y", "z")


def _in_space(places: DataFrame) -> DataFrame:
    """Add x, y and z in km; the longitudes -180 and 180 are the same, as are all at a pole."""
    lat = F.radians("lat")
    lon = F.radians(F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == -180, 180.0).otherwise(F.col("lon")))
    r = F.lit(EARTH_RADIUS_KM)
    return places.withColumns({"x": r * F.cos(lat) * F.cos(lon), "y": r * F.cos(lat) * F.sin(lon), "z": r * F.sin(lat)})


def _along_surface(a: str, b: str) -> Column:
    """The distance in km, exact to far below 1 mm both for neighbours and for opposite sides of the globe."""
    length = lambda sign: F.sqrt(sum((F.col(f"{a}.{c}") + sign * F.col(f"{b}.{c}")) ** 2 for c in _XYZ))
    return 2 * EARTH_RADIUS_KM * F.atan2(length(-1), length(1))


def _curve(shift: float) -> Column:
    """Place on a Z-order curve over a grid of latitude and longitude, shifted by a part of its width."""
    place = F.lit(0).cast("long")
    for i, (c, width) in enumerate((("lat", 180.0), ("lon", 360.0))):
        bits = F.floor(((F.col(c) / width + 0.5) / 2 + shift) * (1 << 26)).cast("long")
        for gap in (16, 8, 4, 2, 1):  # spread the bits so that every second one is free
            keep = sum(((1 << gap) - 1) << at for at in range(0, 62, 2 * gap))
            bits = bits.bitwiseOR(F.shiftleft(bits, gap)).bitwiseAND(F.lit(keep))
        place = place.bitwiseOR(F.shiftleft(bits, i))
    return place


def _narrow(places: DataFrame, shift: float) -> DataFrame:
    """Lower ``reach`` to the distance of the nearest of the next places along a curve."""

    def look_around(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            at, reach = b[list(_XYZ)].to_numpy(), b["reach"].to_numpy(copy=True)
            for step in range(1, min(4, len(b))):
                apart = np.sqrt(((at[step:] - at[:-step]) ** 2).sum(axis=1))
                reach[step:] = np.minimum(reach[step:], apart)
                reach[:-step] = np.minimum(reach[:-step], apart)
            yield b.assign(reach=reach)

    placed = places.withColumn("_curve", _curve(shift)).repartitionByRange("_curve").sortWithinPartitions("_curve")
    return placed.drop("_curve").mapInPandas(look_around, places.schema)


def _within_reach(asking: DataFrame, places: DataFrame) -> DataFrame:
    """Each asking place (``p``) with every other place (``q``) in its reach, and the distance.

    A place looks into the few cells around it of the grid whose cells are just
    wider than twice its reach. So a lone place far from all others and one of
    thousands in a dense field both meet few candidates. Only the grids that
    some place looks into are filled.
    """
    width = lambda grid: F.lit(FINEST_KM) * F.pow(F.lit(4.0), grid)
    reach = F.col("reach") + F.lit(1e-9)
    grid = F.greatest(F.lit(0), F.ceil(F.log(2 * reach / FINEST_KM) / F.log(F.lit(4.0)))).cast("int")
    asking = asking.withColumn("grid", grid)
    used = F.broadcast(asking.select("grid").distinct())  # at most LAST_GRID + 1 rows
    looking = asking
    for c in _XYZ:
        cell = lambda edge: F.floor(edge / width(F.col("grid")))
        looking = looking.withColumn(f"c{c}", F.explode(F.sequence(cell(F.col(c) - reach), cell(F.col(c) + reach))))
    cells = ["grid", *[f"c{c}" for c in _XYZ]]
    looking = looking.select(*cells, F.struct("lat", "lon", *_XYZ, "reach").alias("p"))
    filed = places.withColumn("grid", F.explode(F.sequence(F.lit(0), F.lit(LAST_GRID)))).join(used, "grid", "left_semi").select(
        "grid", *[F.floor(F.col(c) / width(F.col("grid"))).alias(f"c{c}") for c in _XYZ], F.struct("lat", "lon", *_XYZ, "first").alias("q")
    )
    other = (F.col("p.lat") != F.col("q.lat")) | (F.col("p.lon") != F.col("q.lon"))
    return looking.join(filed, cells).where(other).select("p", "q", _along_surface("p", "q").alias("km"))


def nearest_neighbours(points: DataFrame, name: str) -> DataFrame:
    """Each point's nearest other one: ``name``, lat, lon, nearest and distance_km.

    ``points`` has one row per ``name``, with lat and lon in degrees. Of points
    equally near (to 1 mm) the smallest name is given. A point that is alone in
    the table has NULL for both. An empty table gives no rows.

    Points at one place are folded into it first. Neighbours along two
    space-filling curves then bound each place's search, the search finds the
    exact distance, and a second one within it the names that tie.
    """
    by_name = Window.partitionBy("lat", "lon").orderBy(name)
    two = points.withColumn("_at", F.row_number().over(by_name)).where("_at <= 2")
    folded = two.groupBy("lat", "lon").agg(F.min(name).alias("first"), F.max(F.when(F.col("_at") == 2, F.col(name))).alias("second"))
    start = F.when(F.col("second").isNotNull(), 0.0).otherwise(2 * EARTH_RADIUS_KM)
    places = _narrow(_narrow(_in_space(folded).withColumn("reach", start), 0.0), 1 / 3).checkpoint()

    found = _within_reach(places.where("second IS NULL"), places).groupBy("p.lat", "p.lon").agg(F.min("km").alias("km"))
    nearest = F.when(F.col("second").isNotNull(), 0.0).otherwise(F.col("km"))
    known = places.join(found, ["lat", "lon"], "left").withColumn("km", nearest).checkpoint()
    near = _within_reach(known.where("km IS NOT NULL").withColumn("reach", F.col("km") + TIE_KM), places)
    ties = near.where(F.col("km") <= F.col("p.reach")).groupBy("p.lat", "p.lon").agg(F.min("q.first").alias("other"))
    answers = known.join(ties, ["lat", "lon"], "left").select("lat", "lon", "first", "second", "other", "km")
    here = F.when(F.col(name) == F.col("first"), F.col("second")).otherwise(F.col("first"))
    return points.join(answers, ["lat", "lon"]).select(name, "lat", "lon", F.least(here, "other").alias("nearest"), F.col("km").alias("distance_km"))
