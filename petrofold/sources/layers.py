"""Relations published under named layers of the session's catalog.

A layer is a schema of the catalog. Tables are registered over the folder that
holds their data, views keep their SQL, and both are found as ``LAYER.name`` by
every later query. Publishing again replaces what the name stood for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from petrofold.functions.text import sql_string
from petrofold.session import shared_dir

DEFAULT_LAYER = "STAGING"


def layer_name(declared: str | None) -> str:
    """A declared layer, trimmed and in upper case; without one, the default layer."""
    return (declared or "").strip().upper() or DEFAULT_LAYER


def _make_room(spark: SparkSession, name: str, layer: str | None) -> str:
    """Create the layer where it is missing, free the name in it, and return the full name."""
    layer = layer_name(layer)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION {sql_string(f'{shared_dir(spark)}/petrofold/layers/{layer}')}")
    full = f"`{layer}`.`{name}`"
    if spark.catalog.tableExists(f"{layer}.{name}"):
        kind = "VIEW" if spark.catalog.getTable(f"{layer}.{name}").tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} {full}")
    return full


def publish_table(spark: SparkSession, name: str, path: str, layer: str | None = None) -> DataFrame:
    """Register the Parquet table at ``path``; dropping the name later leaves its files alone."""
    full = _make_room(spark, name, layer)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet LOCATION {sql_string(path)}")
    return spark.table(full)


def publish_view(spark: SparkSession, name: str, query: str, layer: str | None = None) -> DataFrame:
    """Publish ``query`` as a view that other sessions of the same catalog see too."""
    full = _make_room(spark, name, layer)
    spark.sql(f"CREATE VIEW {full} AS {query}")
    return spark.table(full)


CATALOG_SCHEMA = "layer string, relation string, kind string, column_name string, position int, data_type string, relation_rows bigint"


def describe_relations(spark: SparkSession, relations: Sequence[tuple[str | None, str]]) -> DataFrame:
    """One row per column of each (layer, name), as the catalog has them, with the relation's rows."""
    rows = []
    for layer, name in ((layer_name(declared), name) for declared, name in relations):
        full = f"{layer}.{name}"
        kind = "view" if spark.catalog.getTable(full).tableType == "VIEW" else "table"
        count = spark.table(full).count()
        rows += [(layer, name, kind, c.name, i, c.dataType, count) for i, c in enumerate(spark.catalog.listColumns(full), 1)]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)
