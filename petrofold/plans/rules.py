"""The project's own rules, run in one suite with the declared data tests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.operators.quality import CustomCheck, check_unique_key, evaluate_custom, evaluate_suite
from petrofold.plans.analysis import plugged_wells_producing
from petrofold.plans.checks import built_relations, checked_attributes, load_checks, reconcile_totals
from petrofold.plans.contract import load_contract
from petrofold.plans.ingest import accepted_filings
from petrofold.plans.marts import MEASURES

FACT = "build_fct_annual_production"


def _without_parent(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Fact rows whose well or year is missing from its dimension."""
    wells = relations["build_dim_well"].select("well_sk", F.lit(True).alias("has_well"))
    years = relations["build_dim_year"].select("year_sk", F.lit(True).alias("has_year"))
    found = relations[FACT].select("well_sk", "year_sk").join(wells, "well_sk", "left").join(years, "year_sk", "left")
    return found.where(F.col("has_well").isNull() | F.col("has_year").isNull())


def _well_number_parts_differ():
    """The digits within a well number disagree with the columns that repeat them."""
    part = lambda start, length: F.substring("api_well_number", start, length)
    pairs = [(part(6, 5), "api_hole_number"), (part(11, 2), "sidetrack_code"), (part(13, 2), "completion_code")]
    differs = [F.coalesce(own != F.col(repeated), F.lit(False)) for own, repeated in pairs]
    return differs[0] | differs[1] | differs[2]


def project_rules() -> list[CustomCheck]:
    missing = F.col("well_sk").isNull() | F.col("year_sk").isNull() | F.col("reporting_year").isNull()
    values = F.coalesce(F.least(*MEASURES) < 0, F.lit(False)) | F.coalesce(~F.col("months_in_production").between(0, 12), F.lit(False))
    produces = F.coalesce(F.greatest("oil_produced_bbl", "gas_produced_mcf") > 0, F.lit(False))
    known = lambda wy: wy.where(F.col("api_well_number").isNotNull() & F.col("reporting_year").isNotNull())
    return [
        CustomCheck("fact_key", FACT, "error", lambda r: check_unique_key(r[FACT], ["well_sk", "year_sk"])),
        CustomCheck("fact_values", FACT, "error", missing | values),
        CustomCheck("fact_parents", FACT, "error", _without_parent),
        CustomCheck("totals_kept", FACT, "error", lambda r: reconcile_totals(r).where(~F.col("balanced"))),
        CustomCheck("number_parts", "annual_production", "warn", _well_number_parts_differ()),
        CustomCheck("volume_without_months", "dedup_well_years", "warn", (F.col("months_in_production") == 0) & produces),
        CustomCheck("plugged_producing", "dedup_well_years", "warn", lambda r: plugged_wells_producing(known(r["dedup_well_years"]))),
    ]


def run_custom_checks(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """All declared tests and all rules of the project: failures and status of each."""
    checks = load_checks(spark, data_dir)
    relations = built_relations(spark, data_dir, as_of, attributes=checked_attributes(checks))
    declared = evaluate_suite(relations, checks, as_of=as_of)
    raw = accepted_filings(spark, data_dir).select(*load_contract(spark, data_dir).names)
    own = evaluate_custom({**relations, "annual_production": raw}, project_rules())
    named = declared.select(F.col("check_id").cast("string").alias("check_name"), "relation", "severity", "failures", "status")
    return named.unionByName(own)
