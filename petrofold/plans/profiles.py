"""Profiles of the raw rows and of the well-years for the analysis notebook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from petrofold.operators import profiling
from petrofold.plans.contract import load_contract, load_null_tokens
from petrofold.plans.marts import WELL_YEAR_COLUMNS, current_well_years, dedup_well_years
from petrofold.plans.published import is_current
from petrofold.session import work_path
from petrofold.sources.tables import read_table

NUMERIC = ["reporting_year", "months_in_production", "oil_produced_bbl", "gas_produced_mcf", "water_produced_bbl", "records_aggregated"]
TEXT = [
    "api_well_number",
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


def null_counts_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per report column of the raw rows, as a file profiler counts them.

    Only the reader's default tokens count as missing; contract tokens such
    as 'UNK' do not.
    """
    contract = load_contract(spark, data_dir)
    tokens = load_null_tokens(spark, data_dir, origins=("reader_default",))
    raw = read_table(spark, data_dir, "well_filings")
    return profiling.null_counts(raw, contract.names, tokens)


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of NULLs per well-year column, highest first; from file statistics where the marts are published."""
    if is_current(spark, data_dir):
        return profiling.table_missingness(spark, work_path(spark, data_dir, "marts", "dedup_well_years"), WELL_YEAR_COLUMNS)
    return profiling.missingness(dedup_well_years(spark, data_dir), WELL_YEAR_COLUMNS)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of each numeric well-year column."""
    return profiling.describe_numeric(current_well_years(spark, data_dir), NUMERIC)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled count, distinct count and most frequent value of each text well-year column."""
    return profiling.describe_categorical(current_well_years(spark, data_dir), TEXT)
