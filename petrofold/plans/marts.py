"""Staging, well-years, dimensions and the production fact.

Function composition gives the dependency order: ``stage_filings`` reads the
accepted raw rows, ``dedup_well_years`` collapses them to one row per
well-year, and both dimensions and the fact derive from the well-years. The
``build_*`` jobs publish a relation as a fully rebuilt Parquet table in the
shared folder and return a scan of it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrofold.functions.keys import decade_label, decade_start, null_as_zero, surrogate_key
from petrofold.functions.text import round_half_away
from petrofold.operators.dedup import best_of, desc, non_null_first, pick_representative
from petrofold.operators.lookup import lookup_label
from petrofold.plans.ingest import accepted_filings
from petrofold.session import work_path
from petrofold.sources.tables import overwrite_table, read_code_table, store_once

KEY = ["api_well_number", "reporting_year"]
MEASURES = ["oil_produced_bbl", "gas_produced_mcf", "water_produced_bbl"]
ATTRS = [
    "well_status_code",
    "well_type_code",
    "company_name",
    "county",
    "town",
    "production_field",
    "producing_formation",
    "well_name",
    "new_georeferenced_column",
]
STAGE_COLUMNS = [
    "api_well_number",
    "api_hole_number",
    "well_status_code",
    "well_type_code",
    "company_name",
    "county",
    "town",
    "production_field",
    "producing_formation",
    "well_name",
    "months_in_production",
    "gas_produced_mcf",
    "water_produced_bbl",
    "oil_produced_bbl",
    "reporting_year",
    "new_georeferenced_column",
]
WELL_YEAR_COLUMNS = [
    "api_well_number",
    "reporting_year",
    "months_in_production",
    *MEASURES,
    *ATTRS,
    "records_aggregated",
]
DIM_WELL_COLUMNS = [
    "well_sk",
    "api_well_number",
    "first_year",
    "last_year",
    "lifetime_oil_bbl",
    "lifetime_gas_mcf",
    "lifetime_water_bbl",
    "well_status_code",
    "well_status_desc",
    "well_type_code",
    "well_type_desc",
    "company_name",
    "county",
    "town",
    "production_field",
    "producing_formation",
    "well_name",
    "new_georeferenced_column",
]
FACT_COLUMNS = [
    "well_sk",
    "year_sk",
    "oil_produced_bbl",
    "gas_produced_mcf",
    "water_produced_bbl",
    "months_in_production",
    "api_well_number",
    "reporting_year",
    "county",
]
_LONG = {"reporting_year", "months_in_production", "records_aggregated"}


def _schema(cols: list[str]) -> T.StructType:
    def kind(c: str):
        if c in _LONG:
            return T.LongType()
        if c.endswith(("_bbl", "_mcf")):
            return T.DoubleType()
        return T.StringType()

    return T.StructType([T.StructField(c, kind(c)) for c in cols])


STAGE_SCHEMA = _schema(STAGE_COLUMNS)
WELL_YEAR_SCHEMA = _schema(WELL_YEAR_COLUMNS)
DIM_WELL_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c in ("first_year", "last_year") else T.DoubleType() if c.startswith("lifetime_") else T.StringType())
        for c in DIM_WELL_COLUMNS
    ]
)
STATUS_DEFAULT = "Unknown / Not Applicable"
TYPE_DEFAULT = "Unknown / Other"


# ---------------------------------------------------------------- operators


def conform_staging(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Fixed 16-column staging schema: trimmed text, upper-case codes, typed numbers.

    Months and year are rounded half away from zero to bigint; the measures
    become double. '' stays ''; NULL stays NULL. Columns named in ``keep``
    follow unchanged.
    """
    def t(c: str):
        return F.trim(F.col(c))

    return raw.select(
        F.col("api_well_number").cast("string").alias("api_well_number"),
        F.col("api_hole_number").cast("string").alias("api_hole_number"),
        F.upper(t("well_status_code")).alias("well_status_code"),
        F.upper(t("well_type_code")).alias("well_type_code"),
        *[t(c).alias(c) for c in ["company_name", "county", "town", "production_field", "producing_formation", "well_name"]],
        round_half_away(F.col("months_in_production").cast("double")).alias("months_in_production"),
        *[F.col(c).cast("double").alias(c) for c in ["gas_produced_mcf", "water_produced_bbl", "oil_produced_bbl"]],
        round_half_away(F.col("reporting_year").cast("double")).alias("reporting_year"),
        t("new_georeferenced_column").alias("new_georeferenced_column"),
        *keep,
    )


def representative_order():
    """The order that picks a well-year's representative report row."""
    volume = null_as_zero(F.col("oil_produced_bbl")) + null_as_zero(F.col("gas_produced_mcf")) + null_as_zero(
        F.col("water_produced_bbl")
    )
    return [
        desc("months_in_production"),
        desc(volume),
        non_null_first("well_name"),
        non_null_first("company_name"),
        non_null_first("production_field"),
        non_null_first("producing_formation"),
    ]


def dedup_rows(stage: DataFrame, columns: Sequence[str] = WELL_YEAR_COLUMNS) -> DataFrame:
    """One row per (well, year), NULL keys grouped; totals are preserved.

    Rows with attributes are sorted by key before they are aggregated. A job that
    names the ``columns`` it needs sorts and shuffles narrower rows; their values
    are the same. Attributes behind the last one needed never decide a tie for it.
    """
    attrs = ATTRS[: max([1 + ATTRS.index(c) for c in columns if c in ATTRS], default=0)]
    order = representative_order()
    if len(attrs) < len(ATTRS):
        keys = {f"_order{i}": o.col for i, o in enumerate(order)}
        stage = stage.select(*KEY, "months_in_production", *MEASURES, *attrs, *[c.alias(n) for n, c in keys.items()])
        order = [replace(o, col=F.col(n)) for o, n in zip(order, keys)]
    aggs = {
        "months_in_production": F.least(F.lit(12), F.max(F.coalesce(F.col("months_in_production"), F.lit(0)))).cast("long"),
        **{m: F.sum(null_as_zero(F.col(m))) for m in MEASURES},
        "records_aggregated": F.count(F.lit(1)),
    }
    return pick_representative(stage, KEY, order, attrs, aggs).select(*columns)


def well_year_partials(stage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mergeable partial aggregates of staged rows, one row per (well, year) and ``by``.

    Sums, the greatest months, the row count and the best row's ordering
    struct combine associatively, so partials computed from separate
    batches merge into exactly the well-years of all their rows.
    """
    return stage.groupBy(*KEY, *by).agg(
        F.max(F.coalesce(F.col("months_in_production"), F.lit(0))).alias("_months"),
        *[F.sum(null_as_zero(F.col(m))).alias(f"_{m}") for m in MEASURES],
        F.count(F.lit(1)).alias("_rows"),
        best_of(representative_order(), ATTRS).alias("_best"),
    )


def combine_well_year_partials(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fewer partial aggregates from many: one per (well, year) and ``by``."""
    return partials.groupBy(*KEY, *by).agg(
        F.max("_months").alias("_months"),
        *[F.sum(f"_{m}").alias(f"_{m}") for m in MEASURES],
        F.sum("_rows").alias("_rows"),
        F.min("_best").alias("_best"),
    )


def merge_well_year_partials(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Well-years from any number of partial aggregates, one for each value of ``by``."""
    null_key = F.col("api_well_number").isNull() | F.col("reporting_year").isNull()
    return combine_well_year_partials(partials, by).select(
        *by,
        *KEY,
        F.least(F.lit(12), F.col("_months")).cast("long").alias("months_in_production"),
        *[F.col(f"_{m}").alias(m) for m in MEASURES],
        *[F.when(~null_key, F.col(f"_best.{a}")).alias(a) for a in ATTRS],
        F.col("_rows").cast("long").alias("records_aggregated"),
    )


def dim_well_rows(well_years: DataFrame, status_codes: DataFrame, type_codes: DataFrame) -> DataFrame:
    """One row per well: lifetime totals and those attributes of its best well-year that ``well_years`` has.

    Best means most (capped) months, then most volume, then the latest year
    with a NULL year first. A NULL well is dropped.
    """
    volume = F.col("oil_produced_bbl") + F.col("gas_produced_mcf") + F.col("water_produced_bbl")
    order = [desc("months_in_production"), desc(volume), desc("reporting_year", nulls_first=True)]
    aggs = {
        "first_year": F.min("reporting_year"),
        "last_year": F.max("reporting_year"),
        "lifetime_oil_bbl": F.sum("oil_produced_bbl"),
        "lifetime_gas_mcf": F.sum("gas_produced_mcf"),
        "lifetime_water_bbl": F.sum("water_produced_bbl"),
    }
    wells = pick_representative(
        well_years.where(F.col("api_well_number").isNotNull()),
        ["api_well_number"],
        order,
        [a for a in ATTRS if a in well_years.columns],
        aggs,
        null_key_guard=False,
    ).withColumn("well_sk", surrogate_key(F.col("api_well_number")))
    wells = lookup_label(wells, status_codes, "well_status_code", "status_code", "status_desc", "well_status_desc", STATUS_DEFAULT)
    wells = lookup_label(wells, type_codes, "well_type_code", "type_code", "type_desc", "well_type_desc", TYPE_DEFAULT)
    return wells.select(*[c for c in DIM_WELL_COLUMNS if c in wells.columns])


def dim_year_rows(well_years: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row per distinct non-null reporting year, with recency and decade helpers."""
    as_of = as_of or dt.date.today()
    y = as_of.year
    years = well_years.where(F.col("reporting_year").isNotNull()).select(F.col("reporting_year").alias("year")).distinct()
    return years.select(
        F.col("year").alias("year_sk"),
        F.col("year"),
        (F.col("year") == y).alias("is_current_year"),
        (F.col("year") >= y - 4).alias("is_last_5_years"),
        decade_start(F.col("year")).alias("decade_start"),
        decade_label(F.col("year")).alias("decade_label"),
    )


def fact_rows(well_years: DataFrame) -> DataFrame:
    """The production fact: one row per well-year with both keys present, and its county if ``well_years`` has it."""
    return well_years.where(F.col("api_well_number").isNotNull() & F.col("reporting_year").isNotNull()).select(
        surrogate_key(F.col("api_well_number")).alias("well_sk"),
        F.col("reporting_year").alias("year_sk"),
        *MEASURES,
        "months_in_production",
        "api_well_number",
        "reporting_year",
        *[c for c in well_years.columns if c == "county"],
    )


# ---------------------------------------------------------------- jobs


def stage_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging view over the accepted raw rows (repeats kept)."""
    return conform_staging(accepted_filings(spark, data_dir))


def dedup_well_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per well and reporting year, with summed measures."""
    return dedup_rows(stage_filings(spark, data_dir))


def current_well_years(spark: SparkSession, data_dir: str, columns: Sequence[str] = WELL_YEAR_COLUMNS) -> DataFrame:
    """These columns of the well-years: of the published table when it is current, else computed."""
    from petrofold.plans.published import published

    table = published(spark, data_dir, "dedup_well_years", WELL_YEAR_SCHEMA)
    return table.select(*columns) if table is not None else dedup_rows(stage_filings(spark, data_dir), columns)


def stored_well_years(spark: SparkSession, data_dir: str, columns: Sequence[str] = WELL_YEAR_COLUMNS) -> DataFrame:
    """``current_well_years`` for a job that reads them more than once: if computed, then once and kept."""
    from petrofold.plans.published import published

    table = published(spark, data_dir, "dedup_well_years", WELL_YEAR_SCHEMA)
    if table is not None:
        return table.select(*columns)
    return store_once(dedup_rows(stage_filings(spark, data_dir), columns))


def current_dim_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well dimension: the published table when it is current, else computed."""
    from petrofold.plans.published import published

    table = published(spark, data_dir, "dim_well", DIM_WELL_SCHEMA)
    return table if table is not None else dim_well(spark, data_dir)


def code_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_code_table(spark, data_dir, "status_codes"), read_code_table(spark, data_dir, "type_codes")


def dim_well(spark: SparkSession, data_dir: str) -> DataFrame:
    status, types = code_tables(spark, data_dir)
    return dim_well_rows(dedup_well_years(spark, data_dir), status, types)


def dim_year(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return dim_year_rows(dedup_well_years(spark, data_dir), as_of)


def fct_annual_production(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_rows(dedup_well_years(spark, data_dir))


def load_code_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both code tables, unchanged, as one (code_table, code, description) table."""
    status, types = code_tables(spark, data_dir)
    both = status.select(
        F.lit("status_codes").alias("code_table"), F.col("status_code").alias("code"), F.col("status_desc").alias("description")
    ).unionByName(
        types.select(F.lit("type_codes").alias("code_table"), F.col("type_code").alias("code"), F.col("type_desc").alias("description"))
    )
    return overwrite_table(both, work_path(spark, data_dir, "marts", "code_tables"))


def build_dim_well(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the well dimension as a fully rebuilt table."""
    return overwrite_table(dim_well(spark, data_dir), work_path(spark, data_dir, "marts", "dim_well"))


def build_dim_year(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Publish the year dimension as a fully rebuilt table."""
    return overwrite_table(dim_year(spark, data_dir, as_of), work_path(spark, data_dir, "marts", "dim_year"))


def build_fct_annual_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the production fact, then check its key and measures.

    Raises when a key is NULL or repeated, a measure is negative or months
    fall outside 0..12.
    """
    from petrofold.operators.quality import assert_checks

    fact = overwrite_table(fct_annual_production(spark, data_dir), work_path(spark, data_dir, "marts", "fct_annual_production"))
    assert_checks(
        fact,
        not_null=["well_sk", "year_sk"],
        unique_key=["well_sk", "year_sk"],
        non_negative=MEASURES,
        between={"months_in_production": (0, 12)},
        what="fct_annual_production",
    )
    return fact
