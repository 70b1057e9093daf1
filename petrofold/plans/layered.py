"""All relations published in their layers, and the catalog of what is there."""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from petrofold.plans.ingest import ingest_filings
from petrofold.plans.marts import code_tables, dim_well_rows, dim_year_rows, fact_rows
from petrofold.session import ensure_checkpoint_dir, work_path
from petrofold.sources.layers import describe_relations, publish_table, publish_view
from petrofold.sources.tables import overwrite_table

# Each relation with its declared layer. Staging relations take the default one.
LAYERS = {
    "annual_production": "raw",
    "stage_filings": None,
    "dedup_well_years": "marts",
    "status_codes": "marts",
    "type_codes": "marts",
    "build_dim_well": "marts",
    "build_dim_year": "marts",
    "build_fct_annual_production": "marts",
    "wells_by_status_per_year": "marts",
    "non_productive_well_years": "marts",
    "top_wells_by_oil_in_year": "marts",
}


def publish_layers(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> dict[str, DataFrame]:
    """Load the reports and publish every relation, each after those it is built from.

    Views keep following the tables below them: after another load of the
    raw table, they show its rows.
    """
    ensure_checkpoint_dir(spark)
    out: dict[str, DataFrame] = {}

    def view(name: str) -> None:
        query = resources.files("petrofold.plans").joinpath("views", f"{name}.sql").read_text()
        out[name] = publish_view(spark, name, query, LAYERS[name])

    def table(name: str, df: DataFrame) -> None:
        path = work_path(spark, data_dir, "layers", name)
        overwrite_table(df, path)
        out[name] = publish_table(spark, name, path, LAYERS[name])

    ingest_filings(spark, data_dir)
    out["annual_production"] = publish_table(spark, "annual_production", work_path(spark, data_dir, "raw", "well_filings"), LAYERS["annual_production"])
    view("stage_filings")
    view("dedup_well_years")
    for name, codes in zip(("status_codes", "type_codes"), code_tables(spark, data_dir)):
        table(name, codes)
    well_years = out["dedup_well_years"].checkpoint()
    table("build_dim_well", dim_well_rows(well_years, out["status_codes"], out["type_codes"]))
    table("build_dim_year", dim_year_rows(well_years, as_of))
    table("build_fct_annual_production", fact_rows(well_years))
    for name in ("wells_by_status_per_year", "non_productive_well_years", "top_wells_by_oil_in_year"):
        view(name)
    return out


def publish_data_catalog(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Publish every relation in its layer and list the columns, types and rows found there."""
    publish_layers(spark, data_dir, as_of)
    return describe_relations(spark, [(layer, name) for name, layer in LAYERS.items()])
