"""Contract-driven load of delivered report rows.

``clean_filings`` applies the value cleaning; the gate then accepts or
rejects each delivered file as a whole (NULL keys, negative numbers, and in
strict mode repeated keys) and the accepted rows replace the raw table.

Plan shape: the gate is one pass over the cleaned rows, aggregated first by
(file, key) so that a hot key or a huge file is pre-aggregated map-side
before any shuffle; the raw rows are then a semi-join of the cleaned rows
with the accepted files, whose names are broadcast.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petrofold.operators.cleaning import (
    coerce_numeric,
    narrow_numeric,
    nullify_tokens,
    strip_strings,
    uppercase,
    whole_number_flags,
)
from petrofold.operators.lookup import broadcast_if_small
from petrofold.plans.contract import Contract, load_contract, load_null_tokens
from petrofold.session import ensure_checkpoint_dir, work_path
from petrofold.sources.export import export_csv
from petrofold.sources.tables import overwrite_table, read_csv_text, read_table

log = logging.getLogger(__name__)

FILE_COLUMNS = ["source_file", "line_no"]
# A longer list of accepted files is joined without a broadcast.
MAX_LISTED_FILES = 1_000_000


def clean_rows(df: DataFrame, contract: Contract, tokens: list[str]) -> DataFrame:
    """Clean the contract's columns of ``df``; other columns pass through."""
    present = [c for c in contract.names if c in df.columns]
    text = [c for c in contract.text if c in df.columns]
    numeric = [c for c in contract.numeric if c in df.columns]
    upper = [c for c in contract.upper if c in df.columns]
    out = nullify_tokens(df, present, tokens)
    out = strip_strings(out, text)
    out = uppercase(out, upper)
    return coerce_numeric(out, numeric)


def cleaned_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned report rows with their file, line and arrival time."""
    contract = load_contract(spark, data_dir)
    tokens = load_null_tokens(spark, data_dir)
    raw = spread(read_table(spark, data_dir, "well_filings"), key=os.path.abspath(data_dir))
    return clean_rows(raw, contract, tokens).select(
        *FILE_COLUMNS, "received_at", *contract.names
    )


_SPLITS: dict[tuple, int] = {}


def spread(df: DataFrame, key: str | None = None) -> DataFrame:
    """Give a CPU-heavy scan at least one partition per core.

    A large input already splits into many more partitions than cores and
    is left alone; only a small input read as a few splits is spread
    round-robin, so the cleaning expressions use every core. The split
    count is looked up once per session and input.
    """
    sc = df.sparkSession.sparkContext
    cache_key = (sc.applicationId, key) if key else None
    if cache_key in _SPLITS:
        splits = _SPLITS[cache_key]
    else:
        splits = df.rdd.getNumPartitions()
        if cache_key:
            _SPLITS[cache_key] = splits
    cores = sc.defaultParallelism
    return df.repartition(cores) if splits < cores else df


def clean_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered report row, repeats kept, with its values cleaned."""
    contract = load_contract(spark, data_dir)
    return cleaned_filings(spark, data_dir).select(*FILE_COLUMNS, *contract.names)


def violation_flags(contract: Contract) -> dict[str, F.Column]:
    """Whether a cleaned row lacks a required value or holds a negative number, as 0 or 1."""
    null_key = F.lit(False)
    for c in contract.required:
        null_key = null_key | F.col(c).isNull()
    negative = F.lit(False)
    for c in contract.non_negative:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    return {"_null_key": null_key.cast("long"), "_negative": negative.cast("long")}


def file_gate(clean: DataFrame, contract: Contract, strict: bool = False) -> DataFrame:
    """Per delivered file: row counts, violations and the accept decision.

    ``duplicate_key_rows`` counts the file's rows whose well-year (NULLs
    equal) occurs more than once in the whole input; in strict mode
    ``repeated_key_rows`` counts rows whose key repeats within the file and
    such a file is rejected too. ``whole_<col>`` tells whether the file's
    values of each numeric column are all whole numbers that a bigint can
    hold, so that the raw table's types follow from this small report without another pass.
    """
    key = contract.key
    numeric = contract.numeric
    whole = whole_number_flags(numeric)
    per_key = (
        clean.withColumns(violation_flags(contract))
        .groupBy("source_file", *key)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("_null_key").alias("_null_key"),
            F.sum("_negative").alias("_negative"),
            *[whole[c].alias(f"_whole_{c}") for c in numeric],
        )
    )
    if strict:
        repeated = F.when(F.col("_n") > 1, F.col("_n")).otherwise(0)
        dup_name = "repeated_key_rows"
    else:
        key_rows = F.sum("_n").over(Window.partitionBy(*key))
        per_key = per_key.withColumn("_key_rows", key_rows)
        repeated = F.when(F.col("_key_rows") > 1, F.col("_n")).otherwise(0)
        dup_name = "duplicate_key_rows"
    report = per_key.groupBy("source_file").agg(
        F.sum("_n").alias("rows"),
        F.sum("_null_key").alias("null_key_rows"),
        F.sum("_negative").alias("negative_rows"),
        F.sum(repeated).alias(dup_name),
        *[F.bool_and(F.coalesce(F.col(f"_whole_{c}"), F.lit(True))).alias(f"whole_{c}") for c in numeric],
    )
    accepted = (F.col("null_key_rows") == 0) & (F.col("negative_rows") == 0)
    if strict:
        accepted = accepted & (F.col(dup_name) == 0)
    return report.withColumn("accepted", accepted)


REPORT_COLUMNS = ["source_file", "rows", "null_key_rows", "negative_rows", "duplicate_key_rows", "accepted"]
STRICT_COLUMNS = ["source_file", "rows", "null_key_rows", "negative_rows", "repeated_key_rows", "accepted"]


def accepted_rows(clean: DataFrame, report: DataFrame) -> DataFrame:
    """Cleaned rows of the accepted files (a file is taken or dropped whole).

    The list of files is computed first. Every task gets all of it, unless it is
    very long, so the wide report rows are not shuffled to meet it.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    files = report.where(F.col("accepted")).select("source_file").checkpoint()
    return clean.join(broadcast_if_small(files, MAX_LISTED_FILES), "source_file", "left_semi")


def file_acceptance(clean: DataFrame, contract: Contract) -> DataFrame:
    """(source_file, accepted) from one pre-aggregated pass: no NULL key, no negative.

    This is the gate alone, without the report's duplicate counts, so it
    costs a single shuffle of one partial row per file and task.
    """
    flags = violation_flags(contract)
    per_file = clean.groupBy("source_file").agg(
        F.max(flags["_null_key"]).alias("_bad_key"), F.max(flags["_negative"]).alias("_bad_value")
    )
    return per_file.select("source_file", ((F.col("_bad_key") == 0) & (F.col("_bad_value") == 0)).alias("accepted"))


def accepted_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows of accepted files, numbers still double: the raw table's rows."""
    contract = load_contract(spark, data_dir)
    clean = cleaned_filings(spark, data_dir)
    return accepted_rows(clean, file_acceptance(clean, contract))


def duplicate_key_rows(clean: DataFrame, key: list[str]) -> DataFrame:
    """Every row whose key (NULLs equal) occurs in two or more rows, with the count.

    Counts are computed per key with map-side pre-aggregation and joined back
    null-safely, so a hot key is never gathered into one window partition.
    """
    counts = clean.groupBy(*key).agg(F.count(F.lit(1)).alias("key_rows")).where("key_rows > 1")
    cond = [clean[k].eqNullSafe(counts[k]) for k in key]
    return clean.join(counts, cond, "inner").select(clean["*"], counts["key_rows"])


def _whole_map(report: DataFrame, contract: Contract) -> dict[str, bool]:
    row = (
        report.where(F.col("accepted"))
        .agg(*[F.bool_and(F.col(f"whole_{c}")).alias(c) for c in contract.numeric])
        .first()
    )
    return {c: (True if row is None or row[c] is None else bool(row[c])) for c in contract.numeric}


def _run_gate(spark: SparkSession, data_dir: str, strict: bool, write: bool, job: str) -> DataFrame:
    contract = load_contract(spark, data_dir)
    ensure_checkpoint_dir(spark)
    clean = cleaned_filings(spark, data_dir).checkpoint(eager=True)
    report = overwrite_table(file_gate(clean, contract, strict=strict), work_path(spark, data_dir, job, "report"))
    totals = report.agg(F.sum("rows"), F.sum(F.col("accepted").cast("int"))).first()
    log.info("%s: %s rows in %s accepted files", job, totals[0], totals[1])
    if strict:
        bad = report.where("repeated_key_rows > 0").select("source_file").limit(5)
        sample_keys = (
            clean.join(bad, "source_file", "left_semi")
            .groupBy("source_file", *contract.key)
            .count()
            .where("count > 1")
            .limit(5)
            .collect()
        )
        if sample_keys:
            log.warning("%s: repeated keys, for example %s", job, [tuple(r) for r in sample_keys])
    else:
        dups = duplicate_key_rows(clean.select(*FILE_COLUMNS, *contract.names), contract.key)
        export_csv(dups.limit(200), work_path(spark, data_dir, job, "duplicate_key_sample"))
        n_dup = report.agg(F.sum("duplicate_key_rows")).first()[0]
        log.warning("%s: %s rows share a well-year with another row", job, n_dup)
    if write:
        whole = _whole_map(report, contract)
        raw = narrow_numeric(accepted_rows(clean, report).select(*contract.names), whole)
        overwrite_table(raw, work_path(spark, data_dir, "raw", "well_filings"))
    return report.select(*(STRICT_COLUMNS if strict else REPORT_COLUMNS))


def ingest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered rows: clean, gate each file, replace the raw table.

    Returns the per-file report. A duplicate-key sample of up to 200 rows is
    saved next to it, and rejected files contribute nothing to the table.
    """
    return _run_gate(spark, data_dir, strict=False, write=True, job="ingest")


def ingest_filings_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate exactly as the real load does, but write no table."""
    return _run_gate(spark, data_dir, strict=False, write=False, job="ingest_dry_run")


def ingest_filings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with key uniqueness enforced per file; repeated keys reject a file."""
    return _run_gate(spark, data_dir, strict=True, write=True, job="ingest_strict")


def raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table written by the last ``ingest_filings`` run."""
    return spark.read.parquet(work_path(spark, data_dir, "raw", "well_filings"))


def narrow_numeric_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric column: non-null count, whole-only flag, chosen type.

    A column of whole numbers stays double where one is too large for a bigint.
    """
    contract = load_contract(spark, data_dir)
    clean = clean_filings(spark, data_dir)
    cols = contract.numeric
    flags = whole_number_flags(cols)
    row = clean.agg(
        *[F.count(c).alias(f"n_{c}") for c in cols],
        *[F.bool_and(F.col(c) % 1 == 0).alias(f"w_{c}") for c in cols],
        *[flags[c].alias(f"fits_{c}") for c in cols],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n_{c}").alias("non_null"),
                    F.coalesce(F.col(f"w_{c}"), F.lit(True)).alias("whole_only"),
                    F.when(F.coalesce(F.col(f"fits_{c}"), F.lit(True)), "bigint").otherwise("double").alias("chosen_type"),
                )
                for c in cols
            ]
        )
    )
    return row.select(stacked.alias("s")).select("s.*")


def duplicate_key_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned row whose well-year occurs more than once, all of them."""
    contract = load_contract(spark, data_dir)
    clean = clean_filings(spark, data_dir)
    return duplicate_key_rows(clean, contract.key).select(
        "source_file", "line_no", "api_well_number", "reporting_year", "key_rows"
    )


def check_negative_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine list: one row per negative month or volume, with file and line."""
    contract = load_contract(spark, data_dir)
    clean = clean_filings(spark, data_dir)
    cols = contract.non_negative
    melted = clean.select(
        "source_file",
        "line_no",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("m"),
    ).select("source_file", "line_no", "m.column_name", "m.value")
    return melted.where(F.col("value") < 0)


def check_allowed_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn-level report of cleaned code values outside the contract's allowed sets.

    The loader declares the sets but never enforces them, so nothing fails.
    """
    contract = load_contract(spark, data_dir)
    clean = clean_filings(spark, data_dir)
    sets = contract.allowed_sets
    if not sets:
        return clean.sparkSession.createDataFrame([], "column_name string, value string, rows bigint")
    melted = clean.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(c).alias("value"),
                        (~F.col(c).isin(list(allowed))).alias("outside"),
                    )
                    for c, allowed in sets.items()
                ]
            )
        ).alias("m")
    ).select("m.*")
    out = (
        melted.where(F.col("value").isNotNull() & F.col("outside"))
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return out


def ingest_csv(
    spark: SparkSession,
    path: str,
    contract: Contract,
    tokens: list[str],
    table_path: str,
    delimiter: str = ",",
    enforce_unique: bool = False,
    dry_run: bool = False,
) -> DataFrame:
    """Load report CSV files under ``path`` as one load: rename, clean, validate, replace.

    Headers map to contract columns through their (stripped) source header;
    undeclared columns pass through as text. The whole load is gated: a
    NULL required value or a negative number raises, as does a repeated key
    with ``enforce_unique``; otherwise rows sharing a key are logged. A dry
    run or a failed gate leaves ``table_path`` untouched. Returns the
    cleaned, typed rows that were (or would be) written.
    """
    from petrofold.operators.cleaning import rename_columns
    from petrofold.operators.quality import validate_rows

    raw = read_csv_text(spark, path, delimiter)
    mapping = {c: contract.header_map.get(c.strip(), c) for c in raw.columns}
    renamed = rename_columns(raw, mapping)
    clean = clean_rows(renamed, contract, tokens)
    dup_rows = validate_rows(clean, contract.required, contract.non_negative, [k for k in contract.key if k in clean.columns], enforce_unique)
    log.warning("csv load: %s rows share a key with another row", dup_rows)
    numeric = [c for c in contract.numeric if c in clean.columns]
    flags = clean.agg(*[v.alias(k) for k, v in whole_number_flags(numeric).items()]).first().asDict() if numeric else {}
    typed = narrow_numeric(clean, flags)
    if dry_run:
        return typed
    return overwrite_table(typed, table_path)
