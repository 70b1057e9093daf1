"""Exact deduplication of texts by sorting their content."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from petrofold.llm.rows import hashes128, shuffle_width, text_or_empty
from petrofold.operators.lookup import broadcast_if_small

SPLITTER_CHARS = 32


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hot_copies: int = 20_000) -> DataFrame:
    """Find for each row the row that stays for its text: the one with the largest id.

    Sampled splitters deal the texts out by range, an external sort puts equal
    texts next to each other, and neighbours are compared in full. The sort
    starts with the first characters and the digest, so that the sample Spark
    takes of the keys stays small however long the texts are. A text with more
    than ``hot_copies`` copies is sorted in several runs, dealt by id, whose
    results are combined.

    Returns one row per input row: the id, keep_id, group_size, kept,
    text_sha256. NULL counts as the empty text; nothing else is normalised.
    Rows without an id stay only if no copy has one. Of rows repeating the
    kept id in a group, one stays. An empty table gives no rows.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    hot = broadcast_if_small(
        rows.groupBy(*hashes128(F.col("text"))).agg(F.count("*").alias("copies"))
        .where(F.col("copies") > hot_copies)
        .select("h1", "h2", F.ceil(F.col("copies") / hot_copies).alias("runs")).checkpoint()
    )
    keyed = (
        rows.select("*", *hashes128(F.col("text"))).join(hot, ["h1", "h2"], "left")
        .select(
            "id", "text", F.substring("text", 1, SPLITTER_CHARS).alias("head"), F.sha2("text", 256).alias("digest"), "runs",
            F.coalesce(F.pmod(F.xxhash64("id"), F.col("runs")), F.lit(0)).alias("run"),
        )
        .repartitionByRange(shuffle_width(docs), "head", "digest", "run")
    )
    same = Window.partitionBy("head", "digest", "run", "text")
    best_first = same.orderBy(F.col("id").desc_nulls_last())
    found = keyed.select(
        "id", "digest", "runs",
        F.first("id").over(best_first).alias("keep_id"),
        F.row_number().over(best_first).alias("place"),
        F.count("*").over(best_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    ).checkpoint()
    # Only texts sorted in several runs have rows here: few, by their number of copies.
    merged = (
        found.where(F.col("runs").isNotNull() & (F.col("place") == 1))
        .groupBy("digest").agg(F.max("keep_id").alias("all_keep"), F.sum("n").alias("all_n"))
    )
    keep = F.when(F.col("runs").isNull(), F.col("keep_id")).otherwise(F.col("all_keep"))
    return found.join(merged, "digest", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("all_n", "n").cast("long").alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
