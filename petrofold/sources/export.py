"""Headered CSV exports and snapshots.

Spark's CSV writer trims values and escapes quotes with a backslash by
default; these helpers quote instead and keep every character, so text with
commas, quotes, line breaks and leading zeros survives a round trip. Each
export is a folder of part files, every part with its own header, so that a
large export is written in parallel rather than through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Replace the headered CSV export at ``path`` with ``df``."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def export_csv_partitioned(df: DataFrame, root: str, column: str, order: list[str]) -> None:
    """One headered CSV export per value of ``column``, as ``<root>/<column>=<value>``.

    Rows are hash-partitioned by ``column`` so each value is written by one
    task, sorted by ``order``.
    """
    (
        df.repartition(column)
        .sortWithinPartitions(column, *order)
        .write.mode("overwrite")
        .options(**_WRITE_OPTIONS)
        .partitionBy(column)
        .csv(root)
    )


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with an explicit schema: nothing is inferred."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
