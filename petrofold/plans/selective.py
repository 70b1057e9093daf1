"""Refreshing only those relations whose inputs have changed."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petrofold.plans.contract import contract_of
from petrofold.plans.ingest import accepted_rows, clean_rows, file_acceptance
from petrofold.plans.marts import conform_staging, dedup_rows, dim_well_rows, dim_year_rows, fact_rows
from petrofold.plans.published import code_signature
from petrofold.session import collect_bounded
from petrofold.sources.tables import overwrite_counted

REPORTS = ("well_filings", "ingest_contract", "null_tokens")
# What each relation is built from, in an order that builds parents first.
PARENTS = {
    "stage_filings": REPORTS,
    "dedup_well_years": ("stage_filings",),
    "status_codes": ("status_codes",),
    "type_codes": ("type_codes",),
    "build_dim_well": ("dedup_well_years", "status_codes", "type_codes"),
    "build_dim_year": ("dedup_well_years",),
    "build_fct_annual_production": ("dedup_well_years",),
}


def content_signature(table: DataFrame) -> str:
    """A digest of a table's rows that depends neither on their order nor on their files.

    Two sums of row hashes and the row count, all from one pass.
    """
    hashes = [F.sum(F.xxhash64(F.lit(salt), *sorted(table.columns)).cast("decimal(38,0)")).cast("string") for salt in (1, 2)]
    return json.dumps([sorted(table.dtypes), *table.agg(F.count(F.lit(1)), *hashes).first()])


def input_tables(relation: str) -> set[str]:
    """The input tables that a relation depends on, directly or through others."""
    return {t for p in PARENTS[relation] for t in (input_tables(p) if p in PARENTS and p != relation else {p})}


def _stage(inputs: Mapping[str, DataFrame]) -> DataFrame:
    contract = contract_of(inputs["ingest_contract"])
    tokens = sorted({r["token"] for r in collect_bounded(inputs["null_tokens"], 10_000, "null_tokens")})
    clean = clean_rows(inputs["well_filings"], contract, tokens)
    return conform_staging(accepted_rows(clean, file_acceptance(clean, contract)))


def refresh_changed(spark: SparkSession, inputs: Mapping[str, DataFrame], root: str, as_of: dt.date | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Bring the relations below ``root`` up to date with ``inputs``, rebuilding only what they affect.

    A relation is rebuilt when an input table it depends on holds other rows
    than at its last build (or the code has changed, or for the year dimension
    the year of ``as_of``). Each build is written to a folder of its own, and
    only then does the relation's record point there: a refresh that stops
    half-way leaves every relation whole, and the next one builds the rest.
    The data of other relations is not touched.

    Returns scans of all relations, and the report: relation, rebuilt and
    row_count, counted while writing.
    """
    as_of = as_of or dt.date.today()
    signatures = {name: content_signature(table) for name, table in inputs.items()}
    build = {
        "stage_filings": lambda now: _stage(inputs),
        "dedup_well_years": lambda now: dedup_rows(now["stage_filings"]),
        "status_codes": lambda now: inputs["status_codes"],
        "type_codes": lambda now: inputs["type_codes"],
        "build_dim_well": lambda now: dim_well_rows(now["dedup_well_years"], now["status_codes"], now["type_codes"]),
        "build_dim_year": lambda now: dim_year_rows(now["dedup_well_years"], as_of),
        "build_fct_annual_production": lambda now: fact_rows(now["dedup_well_years"]),
    }
    now: dict[str, DataFrame] = {}
    report = []
    for relation in PARENTS:
        depends_on = [code_signature(), *(signatures[t] for t in sorted(input_tables(relation)))]
        wanted = json.dumps([*depends_on, as_of.year] if relation == "build_dim_year" else depends_on)
        record = f"{root}/{relation}/record"
        try:
            last = spark.read.schema("signature string, folder string, rows long").json(record).first()
        except AnalysisException:
            last = None
        rebuilt = last is None or last["signature"] != wanted
        if rebuilt:
            folder = f"{root}/{relation}/{uuid.uuid4().hex}"
            now[relation], rows = overwrite_counted(build[relation](now), folder)
            spark.createDataFrame([(wanted, folder, rows)], "signature string, folder string, rows long").coalesce(1).write.mode("overwrite").json(record)
        else:
            now[relation], rows = spark.read.parquet(last["folder"]), last["rows"]
        report.append((relation, rebuilt, rows))
    return now, spark.createDataFrame(report, "relation string, rebuilt boolean, row_count long")
