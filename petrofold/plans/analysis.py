"""Analysis jobs over the well-years, the dimensions and the fact.

Per-well windows run over the well-year table, where a well holds at most
one row per reporting year; the pooled well number that dominates the raw
rows is collapsed to a few dozen rows by then, so no window partition grows
with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrofold.functions.keys import clip
from petrofold.operators.lookup import lookup_label
from petrofold.operators.profiling import histogram, previous_value
from petrofold.operators.quantiles import exact_quantiles
from petrofold.plans.marts import (
    STATUS_DEFAULT,
    WELL_YEAR_COLUMNS,
    code_tables,
    current_dim_well,
    current_well_years,
    dim_well_rows,
    fact_rows,
    stored_well_years,
)
from petrofold.session import work_path
from petrofold.sources.export import export_csv, read_csv_export
from petrofold.sources.tables import store_once

WELL = "api_well_number"
YEAR = "reporting_year"


def well_years(spark: SparkSession, data_dir: str, columns: Sequence[str] = WELL_YEAR_COLUMNS) -> DataFrame:
    """These columns of the well-years with both the well and the year present."""
    return current_well_years(spark, data_dir, columns).where(F.col(WELL).isNotNull() & F.col(YEAR).isNotNull())


# ---------------------------------------------------------------- totals and series


def totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil, gas and water per reporting year; a year never has a NULL total."""
    dd = current_well_years(spark, data_dir).where(F.col(YEAR).isNotNull())
    return (
        dd.groupBy(YEAR)
        .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in ["oil_produced_bbl", "gas_produced_mcf", "water_produced_bbl"]])
        .orderBy(YEAR)
    )


def yearly_series(totals: DataFrame, measure: str = "oil_produced_bbl") -> DataFrame:
    """(ds, y): 1 January of each year and its total."""
    return totals.select(F.make_date(F.col(YEAR).cast("int"), F.lit(1), F.lit(1)).alias("ds"), F.col(measure).alias("y")).orderBy("ds")


def oil_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The annual total-oil series, exported as the headered CSV ``oil_yearly_series``."""
    series = yearly_series(totals_by_year(spark, data_dir))
    export_csv(series, work_path(spark, data_dir, "eda", "oil_yearly_series"))
    return series


def yearly_series_tail(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` latest points of the annual oil series, oldest first."""
    series = yearly_series(totals_by_year(spark, data_dir))
    return series.orderBy(F.desc("ds")).limit(n).orderBy("ds")


def top_wells(dd: DataFrame, n: int = 20) -> DataFrame:
    return (
        dd.where(F.col(WELL).isNotNull())
        .groupBy(WELL)
        .agg(F.sum(F.coalesce(F.col("oil_produced_bbl"), F.lit(0.0))).alias("oil_produced_bbl"))
        .orderBy(F.desc("oil_produced_bbl"), WELL)
        .limit(n)
    )


def top_wells_by_lifetime_oil(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` wells with the most oil over all years, exported as ``top20_wells_oil``."""
    top = top_wells(current_well_years(spark, data_dir), n)
    path = work_path(spark, data_dir, "eda", "top20_wells_oil")
    export_csv(top, path)
    return read_csv_export(spark, path, top.schema).orderBy(F.desc("oil_produced_bbl"), WELL)


def oil_change(dd: DataFrame) -> DataFrame:
    wy = dd.where(F.col(WELL).isNotNull() & F.col(YEAR).isNotNull()).select(WELL, YEAR, "oil_produced_bbl")
    wy = previous_value(wy, WELL, YEAR, "oil_produced_bbl", "prev_oil")
    pct = F.when(F.col("prev_oil") != 0, (F.col("oil_produced_bbl") - F.col("prev_oil")) / F.col("prev_oil"))
    return wy.withColumn("decline_pct", pct)


def oil_change_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year oil change per well against its previous reported year."""
    return oil_change(current_well_years(spark, data_dir))


def oil_change_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """50-bin histogram of the year-over-year oil change, clipped to [-1, 1]."""
    ch = oil_change(stored_well_years(spark, data_dir, [WELL, YEAR, "oil_produced_bbl"])).where(F.col("decline_pct").isNotNull())
    clipped = ch.select(clip(F.col("decline_pct"), -1.0, 1.0).alias("decline_pct"))
    return histogram(clipped, ["decline_pct"], bins).drop("column_name")


def value_histograms(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histograms of months and the three volumes over the well-years."""
    cols = ["months_in_production", "gas_produced_mcf", "water_produced_bbl", "oil_produced_bbl"]
    return histogram(stored_well_years(spark, data_dir, cols), cols, bins)


def cumulative_production_by_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running oil, gas and water per well through its reported years."""
    w = Window.partitionBy(WELL).orderBy(YEAR).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wy = well_years(spark, data_dir)
    return wy.select(
        WELL,
        YEAR,
        F.sum("oil_produced_bbl").over(w).alias("cum_oil"),
        F.sum("gas_produced_mcf").over(w).alias("cum_gas"),
        F.sum("water_produced_bbl").over(w).alias("cum_water"),
    )


# ---------------------------------------------------------------- dashboards


def top_wells_by_oil_in_year(spark: SparkSession, data_dir: str, year: int | None = None, n: int = 10) -> DataFrame:
    """Top ``n`` wells by oil in ``year`` (default: the latest fact year) with well attributes."""
    all_years = stored_well_years(spark, data_dir)
    fact = fact_rows(all_years)
    if year is None:
        year = fact.agg(F.max("year_sk")).first()[0]
    rank = F.row_number().over(Window.orderBy(F.desc("oil_produced_bbl"), F.asc(WELL)))
    top = fact.where(F.col("year_sk") == F.lit(year)).orderBy(F.desc("oil_produced_bbl"), F.asc(WELL)).limit(n)
    top = top.select("well_sk", WELL, YEAR, "oil_produced_bbl").withColumn("rank", rank.cast("int"))
    # Only the wells found need their row of the dimension.
    wells = dim_well_rows(all_years.join(top.select(WELL), WELL, "left_semi"), *code_tables(spark, data_dir))
    wells = wells.select("well_sk", "well_name", "company_name", "county", "well_status_desc", "well_type_desc")
    return top.join(wells, "well_sk", "left").select(
        "rank", WELL, YEAR, "oil_produced_bbl", "well_name", "company_name", "county", "well_status_desc", "well_type_desc"
    ).orderBy("rank")


def wells_by_status_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells per year and status code (each well-year's own status) with its label.

    (well, year) is unique in the well-years, so rows per group are distinct wells.
    """
    wy = well_years(spark, data_dir)
    counts = wy.groupBy(YEAR, "well_status_code").agg(F.count(F.lit(1)).alias("wells"))
    status, _ = code_tables(spark, data_dir)
    labelled = lookup_label(counts, status, "well_status_code", "status_code", "status_desc", "well_status_desc", STATUS_DEFAULT)
    return labelled.select(YEAR, "well_status_code", "well_status_desc", "wells")


def non_productive_well_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows with no oil and no gas, or with zero months (water ignored)."""
    fact = fact_rows(current_well_years(spark, data_dir))
    cond = ((F.col("oil_produced_bbl") == 0) & (F.col("gas_produced_mcf") == 0)) | (F.col("months_in_production") == 0)
    return fact.where(cond).select("well_sk", WELL, YEAR, "oil_produced_bbl", "gas_produced_mcf", "months_in_production")


def county_production_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production and producing wells per county and year from the fact table."""
    fact = fact_rows(current_well_years(spark, data_dir))
    return fact.groupBy("county", YEAR).agg(
        F.count(F.lit(1)).alias("wells"),
        F.sum("oil_produced_bbl").alias("oil"),
        F.sum("gas_produced_mcf").alias("gas"),
        F.sum("water_produced_bbl").alias("water"),
    )


def operator_production(wy: DataFrame) -> DataFrame:
    return wy.groupBy("company_name", YEAR).agg(
        F.count(F.lit(1)).alias("wells"),
        F.sum("oil_produced_bbl").alias("oil"),
        F.sum("gas_produced_mcf").alias("gas"),
        F.sum("water_produced_bbl").alias("water"),
    )


def operator_production_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production and wells per operator name (exact text) and year."""
    return operator_production(well_years(spark, data_dir))


def operator_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operator's share of a year's oil and its rank that year (ties share a rank)."""
    ops = operator_production(well_years(spark, data_dir)).select("company_name", YEAR, "oil")
    w = Window.partitionBy(YEAR)
    total = F.sum("oil").over(w)
    return ops.select(
        "company_name",
        YEAR,
        "oil",
        F.when(total != 0, F.col("oil") / total).alias("oil_share"),
        F.rank().over(w.orderBy(F.desc("oil"))).cast("int").alias("rank"),
    )


def county_top_wells(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` highest lifetime-oil wells of every county (NULL county its own group)."""
    wells = current_dim_well(spark, data_dir)
    rank = F.row_number().over(Window.partitionBy("county").orderBy(F.desc("lifetime_oil_bbl"), F.asc(WELL)))
    return wells.select("county", WELL, "lifetime_oil_bbl", rank.alias("rank")).where(F.col("rank") <= n).select(
        "county", F.col("rank").cast("int").alias("rank"), WELL, "lifetime_oil_bbl"
    )


# ---------------------------------------------------------------- vintages and curves


def cohort_production_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oil by first-report cohort and years since first report.

    The cohort is the well's first non-null reporting year, the same value
    as the well dimension's ``first_year``; it is taken with a per-well
    window instead of a join back to the dimension.
    """
    wy = well_years(spark, data_dir)
    cohort = F.min(YEAR).over(Window.partitionBy(WELL))
    aged = wy.select(WELL, "oil_produced_bbl", cohort.alias("cohort"), YEAR).withColumn("age", F.col(YEAR) - F.col("cohort"))
    out = aged.groupBy("cohort", "age").agg(F.count(F.lit(1)).alias("wells"), F.sum("oil_produced_bbl").alias("oil"))
    return out.withColumn("mean_oil", F.col("oil") / F.col("wells"))


def type_curve_by_formation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median annual oil per well by formation and years since first oil.

    The formation is the well dimension's, i.e. that of the well's best
    well-year (most months, then most volume, then latest year, NULL year
    first); it is picked with a per-well window over the well-years.
    """
    dd = current_well_years(spark, data_dir).where(F.col(WELL).isNotNull())
    volume = F.col("oil_produced_bbl") + F.col("gas_produced_mcf") + F.col("water_produced_bbl")
    best = Window.partitionBy(WELL).orderBy(
        F.desc("months_in_production"), F.desc(volume), F.col(YEAR).desc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    per_well = Window.partitionBy(WELL)
    rows = dd.select(
        WELL,
        YEAR,
        "oil_produced_bbl",
        F.first("producing_formation").over(best).alias("producing_formation"),
        F.min(F.when((F.col("oil_produced_bbl") > 0) & F.col(YEAR).isNotNull(), F.col(YEAR))).over(per_well).alias("first_oil"),
    )
    aged = rows.where(F.col(YEAR).isNotNull() & F.col("first_oil").isNotNull()).withColumn("age", F.col(YEAR) - F.col("first_oil"))
    aged = store_once(aged.where(F.col("age") >= 0).select("producing_formation", "age", "oil_produced_bbl"))
    keys = ["producing_formation", "age"]
    stats = aged.groupBy(*keys).agg(F.count(F.lit(1)).alias("wells"), F.avg("oil_produced_bbl").alias("mean_oil"))
    medians = exact_quantiles(aged, keys, "oil_produced_bbl", [0.5]).select(
        *[F.col(k).alias(f"_m_{k}") for k in keys], F.col("oil_produced_bbl").alias("median_oil")
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_m_{k}")) for k in keys]
    return stats.join(medians, cond, "left").select(*keys, "wells", "mean_oil", "median_oil")


def new_wells_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells first and last reported in each year."""
    wells = current_dim_well(spark, data_dir)
    ev = wells.select(
        F.explode(
            F.array(
                F.struct(F.col("first_year").alias("year"), F.lit(1).alias("n"), F.lit(0).alias("l")),
                F.struct(F.col("last_year").alias("year"), F.lit(0).alias("n"), F.lit(1).alias("l")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ev.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.sum("n").cast("long").alias("new_wells"), F.sum("l").cast("long").alias("last_reported_wells"))
    )


def well_year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years strictly inside each well's reported span without a report.

    The set of a well's years is gathered per well (bounded by the number of
    reporting years) and the gaps are an ``array_except`` against the span,
    so no join back to the well-years is needed.
    """
    wy = well_years(spark, data_dir)
    per = wy.groupBy(WELL).agg(F.min(YEAR).alias("lo"), F.max(YEAR).alias("hi"), F.collect_set(YEAR).alias("years"))
    span = F.when(F.col("hi") - F.col("lo") >= 2, F.sequence(F.col("lo") + 1, F.col("hi") - 1)).otherwise(F.array().cast("array<bigint>"))
    return per.select(WELL, F.explode(F.array_except(span, F.col("years"))).alias("missing_year"))


# ---------------------------------------------------------------- changes over time


def well_operator_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator changes on a well between consecutive reported years."""
    wy = well_years(spark, data_dir, [WELL, YEAR, "company_name"])
    wy = previous_value(wy, WELL, YEAR, "company_name", "from_company")
    return wy.where(
        F.col("from_company").isNotNull() & F.col("company_name").isNotNull() & (F.col("from_company") != F.col("company_name"))
    ).select(WELL, YEAR, "from_company", F.col("company_name").alias("to_company"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How wells move between status codes from one reported year to the next."""
    wy = well_years(spark, data_dir, [WELL, YEAR, "well_status_code"])
    wy = previous_value(wy, WELL, YEAR, "well_status_code", "from_status")
    moves = wy.where(
        F.col("from_status").isNotNull() & F.col("well_status_code").isNotNull() & (F.col("from_status") != F.col("well_status_code"))
    )
    return moves.groupBy("from_status", F.col("well_status_code").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct(WELL).alias("wells")
    )


def plugged_then_producing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells reported plugged and abandoned that report production in a later year."""
    return plugged_wells_producing(well_years(spark, data_dir))


def plugged_wells_producing(wy: DataFrame) -> DataFrame:
    """The wells of ``wy`` with a productive year after a plugged one.

    The earliest plugged year with later production is the earliest plugged
    year whenever any productive year follows it.
    """
    plugged = F.min(F.when(F.col("well_status_code") == "PA", F.col(YEAR))).over(Window.partitionBy(WELL))
    productive = (F.coalesce(F.col("oil_produced_bbl"), F.lit(0.0)) + F.coalesce(F.col("gas_produced_mcf"), F.lit(0.0))) > 0
    rows = wy.select(WELL, YEAR, productive.alias("productive"), plugged.alias("plugged_year"))
    later = rows.where(F.col("productive") & (F.col(YEAR) > F.col("plugged_year")))
    return later.groupBy(WELL).agg(F.first("plugged_year").alias("plugged_year"), F.min(YEAR).alias("producing_year"))


def well_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells whose county, name or type differs across their well-years."""
    wy = well_years(spark, data_dir)
    per = wy.groupBy(WELL).agg(
        F.size(F.collect_set("county")).cast("long").alias("county_values"),
        F.size(F.collect_set("well_name")).cast("long").alias("name_values"),
        F.size(F.collect_set("well_type_code")).cast("long").alias("type_values"),
    )
    return per.where((F.col("county_values") > 1) | (F.col("name_values") > 1) | (F.col("type_values") > 1))


def year_since_flags(spark: SparkSession, data_dir: str, since: int = 2001) -> DataFrame:
    """The year dimension's ``is_2001_plus`` flag: year_sk >= ``since``."""
    from petrofold.plans.marts import dim_year

    return dim_year(spark, data_dir).select("year_sk", (F.col("year_sk") >= since).alias("is_2001_plus"))
