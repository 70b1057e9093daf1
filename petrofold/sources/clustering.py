"""Tables laid out so that filters on any of several columns skip most files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each column is cut into 2**BITS ranges of about equally many rows.
BITS = 8


def curve_position(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add ``_curve``, a row's place on a Z-order curve over ``columns`` (name: its value as a number).

    Rows near each other on the curve are near in every column. Ranges follow
    the data's own quantiles, so a value that many rows share takes no room
    from the others. NULLs come last.
    """
    quantiles = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = df.agg(*[F.percentile_approx(value.cast("double"), quantiles).alias(c) for c, value in columns.items()]).first()
    out, place = df, F.lit(0).cast("long")
    for i, (c, value) in enumerate(columns.items()):
        splits = [-float("inf"), *sorted(set(cuts[c] or [0.0])), float("inf")]
        numbered = out.withColumn(f"_value{i}", value.cast("double"))
        out = Bucketizer(splits=splits, inputCol=f"_value{i}", outputCol=f"_range{i}", handleInvalid="keep").transform(numbered)
        number = F.least(F.col(f"_range{i}").cast("long"), F.lit(2**BITS - 1))
        for bit in range(BITS):
            place = place.bitwiseOR(F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(columns) + i))
    return out.withColumn("_curve", place).select(*df.columns, "_curve")


def write_clustered(df: DataFrame, path: str, columns: Mapping[str, Column], files: int) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` in about ``files`` files, clustered by ``columns``.

    Each file holds a stretch of the curve, so its statistics span a small part
    of every column and readers skip it for most filters. Returns a scan.
    """
    placed = curve_position(df, columns).repartitionByRange(files, "_curve", *columns)
    placed.sortWithinPartitions(*columns).drop("_curve").write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
