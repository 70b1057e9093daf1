"""How wells and well-years changed: versions of a well, and what each yearly refresh changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrofold.functions.keys import surrogate_key
from petrofold.operators.lookup import lookup_label
from petrofold.plans.analysis import well_years
from petrofold.plans.contract import load_contract
from petrofold.plans.ingest import cleaned_filings, violation_flags
from petrofold.plans.marts import (
    KEY,
    MEASURES,
    STATUS_DEFAULT,
    TYPE_DEFAULT,
    WELL_YEAR_COLUMNS,
    code_tables,
    combine_well_year_partials,
    conform_staging,
    merge_well_year_partials,
    well_year_partials,
)
from petrofold.session import work_path
from petrofold.sources.tables import overwrite_table

TRACKED = ["well_name", "company_name", "county", "town", "producing_formation", "production_field", "well_type_code", "well_status_code"]
VERSION_COLUMNS = [
    "well_sk", "api_well_number", "version", "valid_from", "valid_to", "is_current",
    *TRACKED[:7], "well_type_desc", "well_status_code", "well_status_desc",
]
# Volumes nearer to each other than this share count as equal: sums depend on the order of their terms.
SAME_VOLUME = 1e-9


def well_versions(wy: DataFrame, status_codes: DataFrame, type_codes: DataFrame) -> DataFrame:
    """One row per period in which none of a well's tracked attributes changed.

    A period lasts until the year before the next one starts, so years
    without a report belong to the period before them.
    """
    by_year = Window.partitionBy("api_well_number").orderBy("reporting_year")
    now = F.struct(*TRACKED)
    starts = wy.withColumn("_same", now.eqNullSafe(F.lag(now).over(by_year))).where(~F.col("_same"))
    following = F.lead("reporting_year").over(by_year)
    out = starts.withColumns({
        "version": F.row_number().over(by_year),
        "valid_from": F.col("reporting_year"),
        "valid_to": following - 1,
        "is_current": following.isNull(),
        "well_sk": surrogate_key(F.col("api_well_number")),
    })
    out = lookup_label(out, status_codes, "well_status_code", "status_code", "status_desc", "well_status_desc", STATUS_DEFAULT)
    out = lookup_label(out, type_codes, "well_type_code", "type_code", "type_desc", "well_type_desc", TYPE_DEFAULT)
    return out.select(*VERSION_COLUMNS)


def build_dim_well_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the well dimension with history (type 2) as a fully rebuilt table."""
    versions = well_versions(well_years(spark, data_dir), *code_tables(spark, data_dir))
    return overwrite_table(versions, work_path(spark, data_dir, "marts", "dim_well_history"))


def _differs(column: str) -> Column:
    old, new = F.col(f"_old.{column}"), F.col(f"_new.{column}")
    if column in MEASURES:
        return F.coalesce(F.abs(old - new) > SAME_VOLUME * F.greatest(F.abs(old), F.abs(new)), ~old.eqNullSafe(new))
    return ~old.eqNullSafe(new)


def well_year_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a refresh at the end of each calendar year changed in the well-years.

    A row counts from the year it arrived until its file first holds a failing
    row. Rows are folded to one partial aggregate per well-year and such span,
    so a well-year costs at most one row per pair of arrival years, and its
    state is computed only for the refreshes that touch it.
    """
    contract = load_contract(spark, data_dir)
    clean = cleaned_filings(spark, data_dir).withColumn("_from", F.year("received_at"))
    flags = violation_flags(contract)
    failing = (flags["_null_key"] + flags["_negative"]) > 0
    failed = clean.groupBy("source_file").agg(F.min(F.when(failing, F.col("_from"))).alias("_to"))
    per_file = well_year_partials(conform_staging(clean, ["source_file", "_from"]), ["source_file", "_from"])
    counted = per_file.join(failed, "source_file").where(F.col("_to").isNull() | (F.col("_to") > F.col("_from")))
    spans = combine_well_year_partials(counted, ["_from", "_to"])

    whole = Window.partitionBy(*KEY)
    touched = F.array_union(F.collect_set("_from").over(whole), F.collect_set("_to").over(whole))
    until = F.coalesce(F.col("_to"), F.lit(9999))
    # A span also reaches the refresh that ends it, where it adds nothing: a well-year may be gone by then.
    reached = spans.withColumn("_touched", touched).withColumn(
        "refresh_year", F.explode(F.filter("_touched", lambda y: (y >= F.col("_from")) & (y <= until)))
    )
    there = F.col("refresh_year") < until
    values = ["_months", *[f"_{m}" for m in MEASURES], "_best"]
    states = merge_well_year_partials(
        reached.withColumns({**{v: F.when(there, F.col(v)) for v in values}, "_rows": F.when(there, F.col("_rows")).otherwise(0)}), ["refresh_year"]
    )

    state = F.when(F.col("records_aggregated") > 0, F.struct(*WELL_YEAR_COLUMNS[2:]))
    pairs = states.select("refresh_year", *KEY, state.alias("_new")).withColumn("_old", F.lag("_new").over(whole.orderBy("refresh_year")))
    changed = F.array_compact(F.array(*[F.when(_differs(c), F.lit(c)) for c in WELL_YEAR_COLUMNS[2:]]))
    old, new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    change = F.when(~old & new, "insert").when(old & ~new, "delete").when(old & new & (F.size(changed) > 0), "update")
    return pairs.withColumn("change", change).where("change IS NOT NULL").select(
        F.col("refresh_year").cast("int").alias("refresh_year"),
        *KEY,
        "change",
        F.when(F.col("change") == "update", changed).alias("changed_columns"),
        *[F.col(f"_old.{m}").alias(f"{m.split('_')[0]}_before") for m in MEASURES],
        "_new.*",
    )
