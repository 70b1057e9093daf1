"""Dealing documents out to shards that are equal in bytes, words and rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm.rows import WORD, hashes128, running_totals, text_or_empty
from petrofold.session import collect_bounded

LOADS = ["size", "words", "rows"]
# Groups below this share of every total are placed together with others.
BUNDLES = 4096


def place_vectors(loads: np.ndarray, shards: int) -> np.ndarray:
    """Vector bin packing by dot product: the shard of each item.

    Loads are taken relative to a shard's fair share. Items go in order of
    their largest load, each to the shard where the dot product of its loads
    with the shard's remaining room is highest, among those with room for it
    if there are any.
    """
    share = np.maximum(loads.sum(0) / shards, 1e-9)
    scaled, room = loads / share, np.ones((shards, loads.shape[1]))
    out = np.zeros(len(loads), np.int64)
    for i in np.argsort(-scaled.max(1), kind="stable"):
        fits = (room >= scaled[i]).all(1)
        fit = room @ scaled[i]
        out[i] = np.argmax(np.where(fits, fit, fit - 1e6) if fits.any() else fit)
        room[out[i]] -= scaled[i]
    return out


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place every document in one of ``shards`` shards, copies of a text together.

    Equal texts form a group. Groups holding a sizeable part of any total are
    placed one by one and all others in bundles dealt by hash, so the number
    of items to place is bounded whatever the size of the table. Only a group
    larger than a shard's fair share is split, by id.

    Returns one row per input row: the id, size (UTF-8 bytes and one for the
    row's end), text_crc32, shard and slot, which numbers a shard's rows from
    0. NULL counts as the empty text; an empty table gives no rows; other
    columns are ignored.
    """
    text = text_or_empty(text_col)
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"), F.lit(1).cast("long").alias("rows"),
        F.crc32(text).alias("text_crc32"), *hashes128(text),
    ).checkpoint()
    sums = [F.sum(c).alias(c) for c in LOADS]
    totals = rows.agg(*sums).first()
    share = F.greatest(*[F.col(c) / F.lit(max(totals[c] or 0, 1)) for c in LOADS])
    # At most BUNDLES groups for each kind of load can be that large.
    large = F.broadcast(
        rows.groupBy("h1", "h2").agg(*sums).where(share >= 1 / BUNDLES)
        .select("h1", "h2", F.ceil(share * shards).alias("parts")).checkpoint()
    )
    part = F.concat_ws(":", "h1", "h2", F.pmod(F.xxhash64("id"), F.col("parts")))
    items = rows.join(large, ["h1", "h2"], "left").withColumn("item", F.coalesce(F.when(F.col("parts").isNotNull(), part), F.pmod("h1", F.lit(BUNDLES)).cast("string")))
    loads = sorted(collect_bounded(items.groupBy("item").agg(*sums), (3 + shards) * BUNDLES * 2, "shard plan"))
    placed = place_vectors(np.array([r[1:] for r in loads], float).reshape(-1, len(LOADS)), shards)
    plan = docs.sparkSession.createDataFrame([(r[0], int(s)) for r, s in zip(loads, placed)], "item string, shard int")
    out = items.join(F.broadcast(plan), "item").select("id", "size", "text_crc32", "shard", "rows")
    return running_totals(out, "shard", ["id", "text_crc32", "size"], {"rows": "slot"}).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )
