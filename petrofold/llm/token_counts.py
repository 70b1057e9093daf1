"""Token counts with a cache of what has been counted before."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm.rows import text_or_empty
from petrofold.llm.tokens import TokenCounter

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def tokenizer_version(path: str) -> str:
    """The digest of a tokenizer file: counts of another version are never used."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def _read_cache(spark, cache_dir: str) -> DataFrame:
    folder = spark._jvm.org.apache.hadoop.fs.Path(cache_dir)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], CACHE_SCHEMA)
    return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)


def count_tokens(docs: DataFrame, model_file: str, cache_dir: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each text's tokens, encoding only texts that the cache does not hold.

    The cache is a table of (tokenizer version, text digest, count) in
    ``cache_dir``. Texts without an entry are encoded once each, however many
    copies there are, and appended; then every row takes its count from the
    cache. A failed run appends nothing, and entries that two runs both add
    count once.

    Returns one row per input row: the id, n_bytes and n_tokens. NULL counts
    as the empty text, which has no tokens; repeated rows each get a row; an
    empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    version = tokenizer_version(model_file)
    rows = docs.select(F.col(id_col), text_or_empty(text_col).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    cached = lambda: _read_cache(spark, cache_dir).where(F.col("tokenizer") == version)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(model_file)
        for batch in batches:
            for at in range(0, len(batch), 1024):
                some = batch.iloc[at : at + 1024]
                yield pd.DataFrame({"tokenizer": version, "digest": some["digest"], "n_tokens": counter.count(some["text"].tolist())})

    misses = rows.select("digest", "text").join(cached(), "digest", "left_anti").dropDuplicates(["digest"])
    misses.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    counts = cached().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.select(id_col, "digest", F.octet_length("text").cast("long").alias("n_bytes")).join(counts, "digest").select(
        id_col, "n_bytes", "n_tokens"
    )
