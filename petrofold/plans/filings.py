"""Jobs over the delivered report rows: arrivals, restatements, names, samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.functions.keys import null_as_zero
from petrofold.functions.text import round_half_away
from petrofold.plans.contract import load_contract, load_null_tokens
from petrofold.plans.ingest import FILE_COLUMNS, accepted_filings, clean_filings, clean_rows, cleaned_filings, violation_flags
from petrofold.plans.marts import stage_filings
from petrofold.session import work_path
from petrofold.sources.export import export_csv_partitioned
from petrofold.sources.named_files import can_name_files, write_named_csv
from petrofold.sources.tables import read_table

WELL = "api_well_number"
YEAR = "reporting_year"


def late_arrivals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting year: rows, files, rows arriving a year or more after year end, last arrival.

    A row is late when it arrives on or after 1 January of year + 2, i.e.
    when its arrival year is at least year + 2.
    """
    rows = cleaned_filings(spark, data_dir).select("source_file", "received_at", round_half_away(F.col(YEAR)).alias(YEAR))
    rows = rows.where(F.col(YEAR).isNotNull())
    return rows.groupBy(YEAR).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_if(F.year("received_at") >= F.col(YEAR) + 2).alias("late_rows"),
        F.max("received_at").alias("last_received"),
    )


def restated_well_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-years reported in two or more accepted files: first versus last reported oil.

    Rows are first summed per (well-year, file), so a hot key never travels
    as raw rows; the earliest and latest file are then picked with min/max
    over (arrival, file name) structs.
    """
    rows = accepted_filings(spark, data_dir).select(
        "source_file", "received_at", WELL, round_half_away(F.col(YEAR)).alias(YEAR), "oil_produced_bbl"
    )
    rows = rows.where(F.col(WELL).isNotNull() & F.col(YEAR).isNotNull())
    per_file = rows.groupBy(WELL, YEAR, "source_file").agg(
        F.min("received_at").alias("received_at"), F.sum(F.coalesce(F.col("oil_produced_bbl"), F.lit(0.0))).alias("oil")
    )
    order = F.struct("received_at", "source_file", "oil")
    per_key = per_file.groupBy(WELL, YEAR).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min(order).alias("_first"),
        F.max(order).alias("_last"),
    )
    return per_key.where(F.col("files") >= 2).select(
        WELL, YEAR, "files", "first_received", "last_received", F.col("_first.oil").alias("oil_first"), F.col("_last.oil").alias("oil_last")
    )


def folded_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned report rows, those delivered more than once folded into one with their number ``_n``.

    Rows are compared as delivered, before anything is cleaned, whenever they
    arrived. The file gate gives the same answer on the folded rows.
    """
    contract = load_contract(spark, data_dir)
    raw = read_table(spark, data_dir, "well_filings")
    folded = raw.groupBy(*FILE_COLUMNS, *contract.names).agg(F.count(F.lit(1)).alias("_n"))
    return clean_rows(folded, contract, load_null_tokens(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files holding rows delivered more than once, and the volumes counted too often."""
    clean = folded_filings(spark, data_dir).withColumns(violation_flags(load_contract(spark, data_dir)))
    volumes = {"extra_oil": "oil_produced_bbl", "extra_gas": "gas_produced_mcf", "extra_water": "water_produced_bbl"}
    per_file = clean.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.sum(F.col("_n") - 1).alias("extra_rows"),
        F.max("_n").alias("copies"),
        (F.min("_n") == F.max("_n")).alias("complete"),
        *[F.sum((F.col("_n") - 1) * null_as_zero(F.col(c))).alias(name) for name, c in volumes.items()],
        F.max(F.greatest("_null_key", "_negative")).alias("_failed"),
    )
    return per_file.where("_failed = 0 AND extra_rows > 0").drop("_failed")


def folded_name(name: Column) -> Column:
    """The upper-cased name with everything but Unicode letters and digits removed."""
    return F.upper(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))


def operator_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator spellings that differ only in case, punctuation or spacing.

    folded_name is the upper-cased name with every character that is not a
    Unicode letter or digit removed.
    """
    names = clean_filings(spark, data_dir).where(F.col("company_name").isNotNull()).select("company_name")
    per_name = names.groupBy("company_name").agg(F.count(F.lit(1)).alias("n")).withColumn("folded_name", folded_name(F.col("company_name")))
    grouped = per_name.groupBy("folded_name").agg(
        F.sort_array(F.collect_list("company_name")).alias("variants"), F.sum("n").alias("rows"), F.count(F.lit(1)).alias("_k")
    )
    return grouped.where(F.col("_k") >= 2).select("folded_name", "variants", "rows")


def conflicting_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-years reported more than once and whether their reports disagree.

    The values of a well-year are few, so they are gathered as sets; several
    distinct counts at once would multiply every report row instead.
    """
    def values(c: str) -> Column:
        return F.size(F.collect_set(c)).cast("long")

    stage = stage_filings(spark, data_dir)
    per = stage.groupBy(WELL, YEAR).agg(
        F.count(F.lit(1)).alias("rows"),
        values("well_status_code").alias("status_values"),
        values("company_name").alias("company_values"),
        values("months_in_production").alias("months_values"),
    )
    per = per.where(F.col("rows") >= 2)
    conflicting = (F.col("status_values") > 1) | (F.col("company_values") > 1) | (F.col("months_values") > 1)
    return per.withColumn("conflicting", conflicting)


def sample_filings_head(spark: SparkSession, data_dir: str, n: int = 2000, save: bool = True) -> DataFrame:
    """The first ``n`` data lines of every delivered file, untouched text, repeats once.

    With ``save`` each file's sample is written as one headered CSV file
    named ``<file>_sample<n>.csv`` below the job's folder. In a store that only
    Spark's own writers reach, it is a folder ``sample=<that name>`` instead.
    """
    raw = read_table(spark, data_dir, "well_filings")
    head = raw.where(F.col("line_no").between(2, n + 1)).distinct()
    if save:
        root = work_path(spark, data_dir, "samples")
        out = head.withColumn("sample", F.concat(F.col("source_file"), F.lit(f"_sample{n}.csv")))
        if can_name_files(root):
            write_named_csv(out, root, "sample", ["line_no"])
        else:
            export_csv_partitioned(out, root, "sample", ["line_no"])
    return head
