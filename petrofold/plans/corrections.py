"""Correcting published production for reports that were delivered more than once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.functions.keys import null_as_zero
from petrofold.plans.contract import load_contract
from petrofold.plans.filings import folded_filings
from petrofold.plans.ingest import accepted_rows, cleaned_filings, file_acceptance
from petrofold.plans.marts import KEY, MEASURES, code_tables, conform_staging, dim_well_rows, fact_rows, stored_well_years
from petrofold.session import ensure_checkpoint_dir, work_path
from petrofold.sources.tables import overwrite_table, store_once

SHORT_NAMES = dict(zip(MEASURES, ("oil", "gas", "water")))


class PublishedSet:
    """Relations that readers must always see in the same state, below one folder.

    Two editions take turns. A new one is written whole before the record that
    names the current edition changes, so a publication that stops half-way
    leaves every relation as it was.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def edition(self) -> str | None:
        """The edition that readers see, None before the first."""
        try:
            return self.spark.read.schema("edition string").json(f"{self.root}/current").first().edition
        except (AnalysisException, AttributeError):  # no record, or an empty one
            return None

    def read(self, relation: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{self.edition()}/{relation}")

    def publish(self, relations: Mapping[str, DataFrame]) -> None:
        """Write all relations as the next edition, then make it the current one."""
        edition = "b" if self.edition() == "a" else "a"
        for name, rows in relations.items():
            overwrite_table(rows, f"{self.root}/{edition}/{name}")
        self.spark.createDataFrame([(edition,)], "edition string").coalesce(1).write.mode("overwrite").json(f"{self.root}/current")


def single_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each well-year that had repeated rows amounts to when every row counts once.

    Only totals per well-year are shuffled, so a pooled well's rows never meet in one task.
    """
    # Repeats do not change which files are accepted, so the gate needs no folded rows.
    gate = file_acceptance(cleaned_filings(spark, data_dir), load_contract(spark, data_dir))
    staged = conform_staging(accepted_rows(folded_filings(spark, data_dir), gate), keep=["_n"])
    per_year = staged.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("records_after"), F.sum("_n").alias("_all"),
        *[F.sum(null_as_zero(F.col(m))).alias(f"{name}_after") for m, name in SHORT_NAMES.items()],
    )
    return per_year.where("_all > records_after").drop("_all")


def _same_key(a: DataFrame, b: DataFrame) -> Column:
    return a[KEY[0]].eqNullSafe(b[KEY[0]]) & a[KEY[1]].eqNullSafe(b[KEY[1]])


def correct_redeliveries(marts: PublishedSet, singles: DataFrame, status_codes: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Count repeated deliveries once in the published well-years, well dimension and fact.

    ``singles`` gives the right totals of the well-years to correct. A well-year
    that already has them is left alone, so a second correction changes
    nothing. Months and attributes stay, since repeated rows bring no new ones;
    a well's attributes are chosen anew, since its best year can change. Wells
    and well-years without repeated rows keep their rows as published.

    Returns what changed, one row per well-year with records and volumes before
    and after. The same rows are kept beside the relations as ``corrections``.
    """
    ensure_checkpoint_dir(marts.spark)
    well_years, wells = marts.read("dedup_well_years"), marts.read("build_dim_well")
    wrong = well_years.join(singles, _same_key(well_years, singles)).where(F.col("records_aggregated") > F.col("records_after"))
    changes = wrong.select(
        *[well_years[k] for k in KEY], F.col("records_aggregated").alias("records_before"), "records_after",
        *[c for m, name in SHORT_NAMES.items() for c in (F.col(m).alias(f"{name}_before"), F.col(f"{name}_after"))],
    ).checkpoint()
    if changes.isEmpty():
        return changes
    after = {m: f"{name}_after" for m, name in SHORT_NAMES.items()} | {"records_aggregated": "records_after"}
    corrected = store_once(well_years.join(changes, _same_key(well_years, changes), "left").select(
        *[F.coalesce(after[c], c).alias(c) if c in after else well_years[c] for c in well_years.columns]
    ))
    touched = changes.select("api_well_number").distinct()
    rebuilt = dim_well_rows(corrected.join(touched, "api_well_number", "left_semi"), status_codes, type_codes)
    marts.publish({
        "dedup_well_years": corrected,
        "build_dim_well": wells.join(touched, "api_well_number", "left_anti").select(*wells.columns).unionByName(rebuilt),
        "build_fct_annual_production": fact_rows(corrected),
        "corrections": changes,
    })
    return changes


def corrected_marts(spark: SparkSession, data_dir: str) -> PublishedSet:
    """Where the production counted once per delivery is published, apart from the full marts."""
    return PublishedSet(spark, work_path(spark, data_dir, "single_deliveries"))


def remove_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the production from all rows, then take repeated deliveries out of it.

    Returns the well-years that changed, with records and volumes before and after.
    """
    marts = corrected_marts(spark, data_dir)
    status, types = code_tables(spark, data_dir)
    well_years = stored_well_years(spark, data_dir)
    marts.publish({
        "dedup_well_years": well_years,
        "build_dim_well": dim_well_rows(well_years, status, types),
        "build_fct_annual_production": fact_rows(well_years),
    })
    return correct_redeliveries(marts, single_deliveries(spark, data_dir), status, types)
