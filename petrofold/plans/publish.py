"""Publishing: the marts refresh, partitioned fact layout, exports and snapshots."""

from __future__ import annotations

import datetime as dt
import logging
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrofold.operators.profiling import missingness as missingness_of
from petrofold.operators.quality import CheckFailed, evaluate_suite
from petrofold.plans.analysis import top_wells, yearly_series
from petrofold.plans.checks import load_checks
from petrofold.plans.marts import (
    WELL_YEAR_COLUMNS,
    WELL_YEAR_SCHEMA,
    code_tables,
    current_well_years,
    conform_staging,
    dedup_rows,
    dim_well_rows,
    dim_year_rows,
    fact_rows,
)
from petrofold.plans.ingest import accepted_filings
from petrofold.plans.published import input_signature, is_current, mark_building, mark_published
from petrofold.session import work_path
from petrofold.sources.clustering import write_clustered
from petrofold.sources.export import export_csv, read_csv_export
from petrofold.sources.tables import overwrite_counted, overwrite_table

log = logging.getLogger(__name__)


def publish_marts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Build and publish every relation in dependency order; return scans of them and the rows written.

    Each relation is written once and the next one reads the written table,
    so no lineage is recomputed. The code tables are published before the
    well dimension that looks labels up in them.
    """
    out: dict[str, DataFrame] = {}
    rows: dict[str, int] = {}

    def publish(relation: str, df: DataFrame, folder: str | None = None) -> None:
        out[relation], rows[relation] = overwrite_counted(df, work_path(spark, data_dir, "marts", folder or relation))

    signature = input_signature(spark, data_dir)
    mark_building(spark, data_dir)
    status, types = code_tables(spark, data_dir)
    publish("stage_filings", conform_staging(accepted_filings(spark, data_dir)))
    publish("dedup_well_years", dedup_rows(out["stage_filings"]))
    publish("status_codes", status)
    publish("type_codes", types)
    wy = out["dedup_well_years"]
    publish("build_dim_well", dim_well_rows(wy, out["status_codes"], out["type_codes"]), "dim_well")
    publish("build_dim_year", dim_year_rows(wy, as_of), "dim_year")
    publish("build_fct_annual_production", fact_rows(wy), "fct_annual_production")
    mark_published(spark, data_dir, signature)
    return out, rows


def refresh_marts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None, fail_on_error: bool = False) -> DataFrame:
    """Full refresh of the marts, then the declared checks.

    Returns one row per published relation: its row count and how many
    error-severity checks failed on it. The refresh has failed when any did.
    A scheduled job sets ``fail_on_error``: it then raises ``CheckFailed``
    after every check has been evaluated and logged. The writes stay.
    """
    rel, written = publish_marts(spark, data_dir, as_of)
    results = evaluate_suite(rel, load_checks(spark, data_dir), as_of=as_of)
    results = overwrite_table(results, work_path(spark, data_dir, "marts", "check_results"))
    failed = results.where(F.col("status") != "pass").collect()
    for r in failed:
        log.warning("check %s %s.%s %s: %s failures (%s)", r.check_id, r.relation, r.column_name, r.check_type, r.failures, r.status)
    errors = [r for r in failed if r.status == "fail"]
    failed_checks = Counter(r.relation for r in errors)
    counts = spark.createDataFrame([(name, n, failed_checks[name]) for name, n in written.items()], "relation string, row_count long, failed_checks long")
    if errors and fail_on_error:
        raise CheckFailed(f"{len(errors)} error-severity checks failed: {[r.check_id for r in errors]}")
    return counts


def write_fct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact partitioned by reporting year; count the rows read back per year.

    A filter on ``reporting_year`` over the folder prunes to that year's
    subfolder. A large year is written by several tasks. A rerun replaces the whole folder.
    """
    from petrofold.plans.marts import fct_annual_production

    path = work_path(spark, data_dir, "marts", "fct_by_year")
    fact = fct_annual_production(spark, data_dir).hint("rebalance", "reporting_year")
    back = overwrite_table(fact, path, partition_by=["reporting_year"])
    return back.groupBy(F.col("reporting_year").cast("long").alias("reporting_year")).agg(F.count(F.lit(1)).alias("rows"))


def write_fct_clustered(spark: SparkSession, data_dir: str, files: int = 64) -> DataFrame:
    """Write the fact clustered by well and year, so that a filter on either skips most files.

    Returns what each file spans: file, rows, first_well, last_well,
    first_year, last_year.
    """
    fact = fact_rows(current_well_years(spark, data_dir))
    order = {"api_well_number": F.col("api_well_number").try_cast("double"), "reporting_year": F.col("reporting_year")}
    table = write_clustered(fact, work_path(spark, data_dir, "marts", "fct_clustered"), order, files)
    return table.groupBy(F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[f(c).alias(n) for c, n in (("api_well_number", "well"), ("reporting_year", "year")) for f, n in ((F.min, f"first_{n}"), (F.max, f"last_{n}"))],
    )


def export_eda_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the notebook's five result tables as headered CSV exports.

    Exports: snapshot (the well-years), missingness, totals_by_year,
    top20_wells_oil and oil_yearly_series. The well-years are published
    once and every export derives from that table. Returns one row per
    export with the data rows written.
    """
    rel_path = work_path(spark, data_dir, "marts", "dedup_well_years")
    wy = overwrite_table(dedup_rows(conform_staging(accepted_filings(spark, data_dir))), rel_path)
    totals = (
        wy.where(F.col("reporting_year").isNotNull())
        .groupBy("reporting_year")
        .agg(*[F.coalesce(F.sum(m), F.lit(0.0)).alias(m) for m in ["oil_produced_bbl", "gas_produced_mcf", "water_produced_bbl"]])
        .orderBy("reporting_year")
    )
    exports = {
        "snapshot": wy,
        "missingness": missingness_of(wy, WELL_YEAR_COLUMNS),
        "totals_by_year": totals,
        "top20_wells_oil": top_wells(wy, 20),
        "oil_yearly_series": yearly_series(totals),
    }
    rows = []
    for name, df in exports.items():
        path = work_path(spark, data_dir, "eda", name)
        export_csv(df, path)
        rows.append((name, spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path).count()))
    return spark.createDataFrame(rows, "export string, rows bigint")


def _complete_snapshots(spark: SparkSession, path: str) -> list[str]:
    """The snapshot's completely written copies, newest first."""
    found = []
    for copy in ("a", "b"):
        done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{copy}/_SUCCESS")
        fs = done.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(done):
            found.append((fs.getFileStatus(done).getModificationTime(), f"{path}/{copy}"))
    return [copy for _, copy in sorted(found, reverse=True)]


def read_with_snapshot(
    spark: SparkSession, table_path: str, snapshot_path: str, schema: T.StructType, prepare: Callable[[], None] = lambda: None
) -> DataFrame:
    """Read a published relation and refresh its CSV snapshot; on failure read the snapshot.

    Two copies take turns: the older one is replaced while the newer one stays
    as it is, so a read that fails half-way never costs the last good snapshot.
    The snapshot is read back with the relation's schema, so text keeps its
    leading zeros and years stay integers. ``prepare`` runs first, to bring the
    relation up to date; its failure counts as one of the read.
    """
    copies = _complete_snapshots(spark, snapshot_path)
    try:
        prepare()
        df = spark.read.schema(schema).parquet(table_path)
        df.limit(1).collect()
        df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
        export_csv(df, f"{snapshot_path}/{'b' if copies[:1] == [f'{snapshot_path}/a'] else 'a'}")
        return df
    except Exception as exc:  # any read failure falls back to the snapshot
        if not copies:
            raise
        log.warning("reading %s failed (%s); using the snapshot", table_path, exc)
        return read_csv_export(spark, copies[0], schema)


def read_marts_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published well-years, with a CSV snapshot kept as a fallback.

    Marts built from other inputs than today's are rebuilt first. Whatever
    fails on the way, the last good snapshot is returned.
    """
    table = work_path(spark, data_dir, "marts", "dedup_well_years")
    snapshot = work_path(spark, data_dir, "eda", "dedup_well_years_snapshot")

    def rebuild_if_stale() -> None:
        if not is_current(spark, data_dir):
            overwrite_table(dedup_rows(conform_staging(accepted_filings(spark, data_dir))), table)

    return read_with_snapshot(spark, table, snapshot, WELL_YEAR_SCHEMA, rebuild_if_stale)
