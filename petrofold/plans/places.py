"""Wells by place: map cells and distances from the reported well locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.operators.nearest import nearest_neighbours
from petrofold.plans.marts import current_dim_well
from petrofold.session import ensure_checkpoint_dir

_NUMBER = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))"
# 'POINT (longitude latitude)' and '(latitude, longitude)'; \s takes in all Unicode white space.
POINT = rf"(?U)^\s*[Pp][Oo][Ii][Nn][Tt]\s*\(\s*{_NUMBER}\s+{_NUMBER}\s*\)\s*$"
PAIR = rf"(?U)^\s*\(\s*{_NUMBER}\s*,\s*{_NUMBER}\s*\)\s*$"


def _tenths(degrees: Column, limit: int) -> Column:
    """Ten times the number in the text, rounded down; NULL beyond ``limit`` degrees.

    Worked out on the digits, since -79.9 has no exact binary form.
    """
    whole, fraction = F.regexp_extract(degrees, r"^[+-]?([0-9]*)", 1), F.regexp_extract(degrees, r"\.([0-9]*)$", 1)
    tenths = F.concat(whole, F.rpad(F.substring(fraction, 1, 1), 1, "0")).try_cast("long")
    more = fraction.substr(F.lit(2), F.length(fraction)).rlike("[1-9]").cast("long")
    inside = tenths + more <= limit * 10
    return F.when(inside, F.when(degrees.startswith("-"), -tenths - more).otherwise(tenths)).cast("int")


def _as_written() -> tuple[Column, Column]:
    """Latitude and longitude as the report gives them, NULL for text of any other form."""
    place = F.col("new_georeferenced_column")
    found = lambda pattern, group: F.nullif(F.regexp_extract(place, pattern, group), F.lit(""))
    return F.coalesce(found(POINT, 2), found(PAIR, 1)), F.coalesce(found(POINT, 1), found(PAIR, 2))


def map_cells(wells: DataFrame) -> DataFrame:
    """Wells and lifetime volumes per cell of 0.1 degrees; wells without a location share one row."""
    lat, lon = _as_written()
    located = wells.withColumns({"_lat": _tenths(lat, 90), "_lon": _tenths(lon, 180)})
    known = F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
    return located.groupBy(F.when(known, F.col("_lat")).alias("cell_lat"), F.when(known, F.col("_lon")).alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("wells"),
        F.sum("lifetime_oil_bbl").alias("oil"),
        F.sum("lifetime_gas_mcf").alias("gas"),
        F.sum("lifetime_water_bbl").alias("water"),
    )


def production_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's map layer over the well dimension."""
    return map_cells(current_dim_well(spark, data_dir))


def spacing(wells: DataFrame) -> DataFrame:
    """Each located well's nearest other well and the distance; wells without a location take no part."""
    lat, lon = _as_written()
    located = wells.where(_tenths(lat, 90).isNotNull() & _tenths(lon, 180).isNotNull())
    points = located.select("api_well_number", lat.cast("double").alias("lat"), lon.cast("double").alias("lon"))
    return nearest_neighbours(points, "api_well_number").toDF("api_well_number", "latitude", "longitude", "nearest_well", "distance_km")


def well_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How densely an area is drilled: the distance from every well to the next one."""
    ensure_checkpoint_dir(spark)
    return spacing(current_dim_well(spark, data_dir))
