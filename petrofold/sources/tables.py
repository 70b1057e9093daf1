"""Scans of the input tables and of published relations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from petrofold.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def path_kind(spark: SparkSession, path: str) -> str | None:
    """'folder', 'file' or, where nothing exists, None."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(place):
        return None
    return "folder" if fs.getFileStatus(place).isDirectory() else "file"


def count_folders(spark: SparkSession, path: str) -> int:
    """How many folders lie directly in ``path``, without reading any."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return sum(f.isDirectory() for f in fs.listStatus(place)) if fs.exists(place) else 0


def file_stamp(spark: SparkSession, path: str) -> tuple:
    """Path, length and modification time of a small table's files, to notice a change without reading it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(place):
        return ()
    return tuple((str(f.getPath()), f.getLen(), f.getModificationTime()) for f in fs.listStatus(place))


CODE_TABLE_SCHEMAS = {
    "status_codes": T.StructType(
        [T.StructField("status_code", T.StringType()), T.StructField("status_desc", T.StringType())]
    ),
    "type_codes": T.StructType(
        [T.StructField("type_code", T.StringType()), T.StructField("type_desc", T.StringType())]
    ),
}


def read_code_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a code table with its explicit text schema.

    No null token, trimming or case change applies: ``UNK`` is a real code.
    """
    schema = CODE_TABLE_SCHEMAS[name]
    df = read_table(spark, data_dir, name)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def overwrite_counted(df: DataFrame, path: str, partition_by: list[str] | None = None) -> tuple[DataFrame, int]:
    """Replace the Parquet table at ``path`` with ``df``; return a scan of it and the rows written.

    A rerun replaces the table rather than appending, so reloads are
    idempotent. The returned DataFrame reads the written files, which cuts
    the lineage of everything computed before. The rows are counted while
    they are written, so the count costs no second pass.
    """
    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns), seen.get["rows"]


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """``overwrite_counted`` where only the scan of the written table is wanted."""
    return overwrite_counted(df, path, partition_by)[0]


def store_once(df: DataFrame) -> DataFrame:
    """``df`` computed once, for a job that reads it more than once.

    Compressed columns take a fraction of a checkpoint's space, and a reader
    loads only those it needs. The folder is new each time and goes when the
    application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/petrofold/stored/{uuid.uuid4().hex}"
    stored = overwrite_table(df, path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(place)
    return stored


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a relation as a temporary view (default) or as a fully rebuilt table.

    A view is recomputed by every reader; a table is written once to
    ``path`` and read back, so downstream jobs reuse it.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if path is None:
            raise ValueError("a table needs a path")
        out = overwrite_table(df, path)
        out.createOrReplaceTempView(name)
        return out
    raise ValueError(f"unknown kind {kind!r}")


def read_csv_text(spark: SparkSession, path: str, delimiter: str = ",", line_breaks: bool = True) -> DataFrame:
    """Read headered delimited files with every column as text.

    Nothing is inferred, so identifiers keep their leading zeros. Quoted
    fields may hold delimiters, doubled quotes and line breaks; a short
    row is padded with NULLs. Values are not trimmed and no text is
    treated as NULL here: null tokens are the cleaning step's business.

    A file whose quoted fields may hold line breaks is read by one task. With
    ``line_breaks=False`` each line is a record, and large files are split.
    """
    return (
        spark.read.option("header", "true")
        .option("sep", delimiter)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", str(line_breaks).lower())
        .option("mode", "PERMISSIVE")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )


def load_seed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load a small headered code-table CSV with an explicit schema (no null tokens)."""
    return spark.read.schema(schema).option("header", "true").option("nullValue", "\u0000").csv(path)
