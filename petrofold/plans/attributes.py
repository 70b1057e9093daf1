"""Alternative rules for a well-year's descriptive attributes.

The well-years take all nine attributes from one representative row. The
design also describes three other rules, offered here as separate jobs:
the most frequent value, the first non-null value in representative order,
and a well's latest non-null value by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.operators.dedup import asc, first_non_null_per_attribute, most_frequent_per_attribute
from petrofold.plans.marts import ATTRS, KEY, representative_order, stage_filings

WELL = "api_well_number"
YEAR = "reporting_year"


def most_frequent_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well-year and attribute, the non-null value in the most staged rows.

    Ties go to the value whose rows reach the most months (NULL lowest),
    then to the smallest value.
    """
    stage = stage_filings(spark, data_dir)
    return most_frequent_per_attribute(stage, KEY, ATTRS, "months_in_production").select(*KEY, *ATTRS)


def first_non_null_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well-year and attribute, the first non-null value in representative order."""
    stage = stage_filings(spark, data_dir)
    order = representative_order() + [asc(a) for a in ATTRS]
    return first_non_null_per_attribute(stage, KEY, order, ATTRS).select(*KEY, *ATTRS)


def latest_non_null_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per well, each attribute's value in its latest year where it is non-null."""
    from petrofold.plans.analysis import well_years

    wy = well_years(spark, data_dir)
    aggs = [F.max(F.when(F.col(a).isNotNull(), F.struct(F.col(YEAR).alias("y"), F.col(a).alias("v")))).alias(f"_{a}") for a in ATTRS]
    per = wy.groupBy(WELL).agg(F.max(YEAR).alias("last_year"), *aggs)
    return per.select(WELL, "last_year", *[F.col(f"_{a}.v").alias(a) for a in ATTRS])
