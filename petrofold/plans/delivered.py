"""Jobs over the delivered report files themselves (one row per file).

Every file is parsed by the task that reads its row; records are then
exploded, so the work grows with the files and never passes through one
task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.plans.contract import Contract, load_contract, load_null_tokens
from petrofold.plans.ingest import clean_rows
from petrofold.plans.marts import KEY, MEASURES, code_tables, conform_staging, dedup_rows, dim_well_rows, dim_year_rows, fact_rows
from petrofold.session import work_path
from petrofold.sources import delimited
from petrofold.sources.tables import overwrite_table, read_table


def detect_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The guessed field delimiter of every delivered file (comma when unclear)."""
    files = read_table(spark, data_dir, "filing_files")
    return files.select("file_name", delimited.guess_delimiter(delimited.header_line(F.col("content"))).alias("delimiter"))


def parsed_records(files: DataFrame, with_header: bool = False) -> DataFrame:
    """One row per data record: file_name, received_at, delimiter, header, record_no, fields.

    With ``with_header`` the header comes too, as record 0.
    """
    skipped = 0 if with_header else 1
    with_delim = files.select(
        "file_name",
        "received_at",
        delimited.guess_delimiter(delimited.header_line(F.col("content"))).alias("delimiter"),
        delimited.split_records(F.col("content")).alias("_records"),
    )
    with_header = with_delim.select(
        "file_name",
        "received_at",
        "delimiter",
        delimited.split_fields(F.col("_records")[0], F.col("delimiter")).alias("header"),
        F.slice(F.col("_records"), skipped + 1, F.greatest(F.size("_records") - skipped, F.lit(0))).alias("_data"),
    )
    return with_header.select(
        "file_name", "received_at", "delimiter", "header", F.posexplode("_data").alias("_pos", "_record")
    ).select(
        "file_name",
        "received_at",
        "delimiter",
        "header",
        (F.col("_pos") + skipped).cast("long").alias("record_no"),
        delimited.split_fields(F.col("_record"), F.col("delimiter")).alias("fields"),
    )


def delivered_rows(spark: SparkSession, data_dir: str, contract: Contract) -> DataFrame:
    """The records of all delivered files with the contract's columns, as text.

    Headers (stripped) map to contract columns through their source header;
    absent columns are NULL, undeclared ones are dropped, and a short record
    gets NULL for its missing trailing fields.
    """
    recs = parsed_records(read_table(spark, data_dir, "filing_files")).withColumn("_h", delimited.stripped(F.col("header")))
    cols = {}
    for c in contract.columns:
        pos = F.array_position(F.col("_h"), F.lit(c.source_header)).cast("int")
        cols[c.name] = F.when(pos > 0, F.try_element_at(F.col("fields"), pos))
    return recs.select("file_name", "record_no", *[v.alias(k) for k, v in cols.items()])


def ingest_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read delivered files with the contract's schema, all text, then clean the values. No gate applies."""
    contract = load_contract(spark, data_dir)
    rows = delivered_rows(spark, data_dir, contract)
    return clean_rows(rows, contract, load_null_tokens(spark, data_dir)).select("file_name", "record_no", *contract.names)


def load_files_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """From delivered files to the finished star schema, setting single bad records aside.

    A record without a required value or with a negative number goes to the
    table ``quarantine`` with its delivered values and every reason; all others
    replace the table ``raw``, from which staging, well-years, dimensions and
    fact are rebuilt. ``file_report`` counts the delivered, loaded and
    quarantined records of each file. Returns the fact with the well's and the
    year's descriptive columns. All tables lie in this job's own folder, so the
    marts built from the gated rows stay as they are.
    """
    def write(df: DataFrame, name: str) -> DataFrame:
        return overwrite_table(df, work_path(spark, data_dir, "quarantine_load", name))

    contract = load_contract(spark, data_dir)
    rows = delivered_rows(spark, data_dir, contract).withColumn("delivered", F.struct(*contract.names))
    reasons = [F.when(F.col(c).isNull(), F.lit(f"{c} is missing")) for c in contract.required]
    reasons += [F.when(F.col(c) < 0, F.lit(f"{c} is negative")) for c in contract.non_negative]
    clean = clean_rows(rows, contract, load_null_tokens(spark, data_dir)).withColumn("reasons", F.array_compact(F.array(*reasons)))
    records = write(clean, "records")
    bad = F.size("reasons") > 0
    write(records.where(bad).select("file_name", "record_no", "delivered.*", "reasons"), "quarantine")
    raw = write(records.where(~bad).select("file_name", "record_no", *contract.names), "raw")
    counts = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("delivered"), F.count_if(~bad).alias("loaded"), F.count_if(bad).alias("quarantined"))
    files = read_table(spark, data_dir, "filing_files").select("file_name")
    write(files.join(counts, "file_name", "left").na.fill(0), "file_report")

    wells_by_year = write(dedup_rows(write(conform_staging(raw), "stage_filings")), "dedup_well_years")
    wells = write(dim_well_rows(wells_by_year, *code_tables(spark, data_dir)), "dim_well")
    years = write(dim_year_rows(wells_by_year), "dim_year")
    fact = write(fact_rows(wells_by_year), "fct_annual_production")
    described = ["well_name", "company_name", "well_status_desc", "well_type_desc", "lifetime_oil_bbl"]
    return (
        fact.join(wells.select("well_sk", *described), "well_sk", "left")
        .join(years.select("year_sk", "decade_label"), "year_sk", "left")
        .select(*KEY, "months_in_production", *MEASURES, "county", *described, "decade_label")
    )


def profile_delivered_files(spark: SparkSession, data_dir: str, n_preview: int = 10) -> DataFrame:
    """Per file and header field: delimiter, header text, record count and missing values.

    A field is missing when the record is too short, the field is empty, or
    it equals a reader-default null token. The first ``n_preview`` data
    records of each file are saved as a preview table next to the profile.
    """
    tokens = load_null_tokens(spark, data_dir, origins=("reader_default",))
    recs = parsed_records(read_table(spark, data_dir, "filing_files"), with_header=True)
    recs = recs.select("file_name", "delimiter", "record_no", "fields", F.size("header").alias("width"))
    recs = overwrite_table(recs, work_path(spark, data_dir, "profiles", "records"))
    preview = recs.where(F.col("record_no").between(1, n_preview)).select("file_name", "record_no", "fields")
    overwrite_table(preview, work_path(spark, data_dir, "profiles", "preview"))

    values = F.transform(F.sequence(F.lit(1), F.col("width")), lambda i: F.try_element_at(F.col("fields"), i))
    cells = recs.select("file_name", "delimiter", (F.col("record_no") == 0).alias("is_header"), F.posexplode(values).alias("_i", "v"))
    missing = F.col("v").isNull() | (F.col("v") == "") | F.col("v").isin(tokens)
    return (
        cells.groupBy("file_name", "delimiter", (F.col("_i") + 1).alias("column_position"))
        .agg(
            F.max(F.when(F.col("is_header"), F.col("v"))).alias("column_header"),
            F.count_if(~F.col("is_header")).alias("records"),
            F.count_if(~F.col("is_header") & missing).alias("null_count"),
        )
    )
