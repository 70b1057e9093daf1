"""Reuse of published marts by the analysis jobs.

``refresh_marts`` writes the relations once; analysis jobs then read them
instead of re-cleaning and re-aggregating every raw row. A relation is
reused only while the inputs it was built from are unchanged: the refresh
records a signature of the inputs (path, length and modification time of
every file, and a hash of this package's code) after every write has
succeeded, and marks the marts as being rebuilt before it starts.

The check lists the input files with a Spark job that reads no file's
content, which is small next to re-reading and re-cleaning the raw rows.
"""

from __future__ import annotations

import functools
import hashlib
import json
import pathlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import petrofold
from petrofold.session import work_path
from petrofold.sources.tables import path_kind

INPUTS = ["well_filings", "ingest_contract", "null_tokens", "status_codes", "type_codes"]


@functools.cache
def code_signature() -> str:
    """Hash of this package's source, so marts built by other code are not reused."""
    root = pathlib.Path(petrofold.__file__).parent
    h = hashlib.sha256(petrofold.__version__.encode())
    for f in sorted(root.rglob("*")):
        if f.suffix in (".py", ".sql"):
            h.update(str(f.relative_to(root)).encode())
            h.update(f.read_bytes())
    return h.hexdigest()


def input_signature(spark: SparkSession, data_dir: str) -> str:
    """A digest over path, length and modification time of every input file, and the code.

    Two independent sums of hashes stand for the list of files, so its order
    does not matter and nothing but the totals reaches the driver process.
    """
    tables = [f"{data_dir.rstrip('/')}/{name}.parquet" for name in INPUTS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([t for t in tables if path_kind(spark, t)])
    stamp = [F.col("path"), F.col("length"), F.unix_micros("modificationTime")]
    total = files.agg(
        F.count(F.lit(1)).alias("files"),
        *[F.sum(F.xxhash64(F.lit(salt), *stamp).cast("decimal(38,0)")).cast("string").alias(f"hashes_{salt}") for salt in (1, 2)],
    ).first()
    return json.dumps({"code": code_signature(), **total.asDict()}, sort_keys=True)


def _stamp_path(spark: SparkSession, data_dir: str) -> str:
    return work_path(spark, data_dir, "marts", "_stamp")


def _write_stamp(spark: SparkSession, data_dir: str, value: str) -> None:
    spark.createDataFrame([(value,)], "signature string").coalesce(1).write.mode("overwrite").json(_stamp_path(spark, data_dir))


def mark_building(spark: SparkSession, data_dir: str) -> None:
    _write_stamp(spark, data_dir, "building")


def mark_published(spark: SparkSession, data_dir: str, signature: str) -> None:
    """Stamp the marts with the signature that the inputs had before the first of them was read."""
    _write_stamp(spark, data_dir, signature)


def is_current(spark: SparkSession, data_dir: str) -> bool:
    """True when the published marts were built from the current inputs."""
    try:
        rows = spark.read.schema("signature string").json(_stamp_path(spark, data_dir)).collect()
    except AnalysisException:
        return False
    return len(rows) == 1 and rows[0]["signature"] == input_signature(spark, data_dir)


def published(spark: SparkSession, data_dir: str, relation: str, schema) -> DataFrame | None:
    """The published relation if it is current, else None."""
    if not is_current(spark, data_dir):
        return None
    try:
        return spark.read.schema(schema).parquet(work_path(spark, data_dir, "marts", relation))
    except AnalysisException:
        return None
