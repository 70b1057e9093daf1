"""Filling in missing keys from other reports, so that whole files are not refused over single rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrofold.functions.text import round_half_away
from petrofold.operators.cleaning import narrow_numeric, whole_number_flags
from petrofold.plans.analysis import WELL, YEAR
from petrofold.plans.contract import load_contract
from petrofold.plans.ingest import FILE_COLUMNS, clean_filings, violation_flags
from petrofold.session import ensure_checkpoint_dir, work_path
from petrofold.sources.tables import overwrite_table

PARTS = ["county", "api_hole_number", "sidetrack_code", "completion_code"]


def known_numbers(clean: DataFrame) -> DataFrame:
    """The well number behind each place and hole, where all reports agree on one."""
    given = [F.col(c).isNotNull() & (F.col(c) != "") for c in [WELL, *PARTS]]
    complete = clean.where(given[0] & given[1] & given[2] & given[3] & given[4])
    numbers = complete.groupBy(*_parts()).agg(F.min(WELL).alias("number"), F.max(WELL).alias("other"))
    return numbers.where(F.col("number") == F.col("other")).drop("other")


def _parts():
    """The columns that place a well; a hole number counts without its leading zeros."""
    return [(F.ltrim(F.col(c), F.lit("0")) if c == "api_hole_number" else F.col(c)).alias(f"at_{c}") for c in PARTS]


def usual_years(clean: DataFrame) -> DataFrame:
    """The most frequent reporting year of each file, unless several are."""
    counted = clean.where(F.col(YEAR).isNotNull()).groupBy("source_file", round_half_away(F.col(YEAR)).alias("year")).agg(F.count(F.lit(1)).alias("n"))
    first = F.rank().over(Window.partitionBy("source_file").orderBy(F.desc("n")))
    tops = counted.withColumn("place", first).where("place = 1")
    return tops.groupBy("source_file").agg(F.min("year").alias("year"), F.count(F.lit(1)).alias("years")).where("years = 1").drop("years")


def repair_rejected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the rows without a well number or year, and load the files that then pass.

    Only delivered values are evidence. The raw table is replaced by all rows,
    repaired ones included, of the files that the gate accepts now. Returns the
    rows that lacked a key: file, line, both keys after repair, and whether
    their file is accepted.
    """
    contract = load_contract(spark, data_dir)
    ensure_checkpoint_dir(spark)
    clean = clean_filings(spark, data_dir).checkpoint()
    lacks_key = F.col(WELL).isNull() | F.col(YEAR).isNull()
    lacking = clean.where(lacks_key).select("*", *_parts())
    repaired = (
        lacking.join(known_numbers(clean), [f"at_{c}" for c in PARTS], "left").join(usual_years(clean), "source_file", "left")
        .withColumns({WELL: F.coalesce(WELL, "number"), YEAR: F.coalesce(F.col(YEAR), F.col("year").cast("double"))})
        .select(*clean.columns).checkpoint()
    )
    whole = clean.where(~lacks_key).unionByName(repaired)
    flags = violation_flags(contract)
    refused = whole.where((flags["_null_key"] == 1) | (flags["_negative"] == 1)).select("source_file").distinct().checkpoint()
    loaded = whole.join(refused, "source_file", "left_anti").select(*contract.names)
    types = loaded.agg(*[flag.alias(c) for c, flag in whole_number_flags(contract.numeric).items()]).first().asDict()
    overwrite_table(narrow_numeric(loaded, types), work_path(spark, data_dir, "raw", "well_filings"))
    judged = repaired.join(refused.withColumn("refused", F.lit(True)), "source_file", "left")
    return judged.select(*FILE_COLUMNS, WELL, round_half_away(F.col(YEAR)).alias(YEAR), F.col("refused").isNull().alias("file_accepted"))
