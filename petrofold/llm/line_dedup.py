"""Dropping lines that many documents share, such as menus, footers and licences."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.llm.rows import hashes128, text_or_empty

WHITE = " \t\n\x0b\x0c\r"


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` and ``n_dropped`` to every row.

    Lines are compared with white space stripped at both ends and A-Z in lower
    case. A line of at least ``min_chars`` characters found in at least
    ``min_docs`` documents stays only in the document with the largest id;
    the others keep their remaining lines in order. NULL and empty texts are
    one empty line. Rows sharing an id count as one document, rows without an
    id as one more that ranks below all others; an empty table gives no rows.
    Columns that already have one of the new names are replaced.

    Only hashes and line positions are shuffled by line, never the lines; a
    line found everywhere is counted by partial sums.
    """
    key = F.translate(F.btrim("line", F.lit(WHITE)), string.ascii_uppercase, string.ascii_lowercase)
    row = F.xxhash64(text_or_empty(text_col))
    lines = (
        docs.select(F.col(id_col).alias("_id"), row.alias("_row"), F.posexplode(F.split(text_or_empty(text_col), "\n", -1)).alias("pos", "line"))
        .where(F.length("line") >= min_chars)
        .select("_id", "_row", "pos", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("_id", "_row", "pos", *hashes128(F.col("key")))
    )
    shared = (
        lines.select("h1", "h2", "_id").distinct()
        .groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.max("_id").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "keeper")
    )
    drops = (
        lines.join(shared, ["h1", "h2"])
        .where(~F.col("_id").eqNullSafe(F.col("keeper")))
        .groupBy("_id", "_row").agg(F.collect_set("pos").alias("_drops"))
    )
    # The outer transform binds the split text once per row.
    kept = F.transform(
        F.array(F.split(text_or_empty(text_col), "\n", -1)),
        lambda ls: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), drops["_drops"]), lambda p: F.get(ls, p)), "\n"
        ),
    )[0]
    joined = docs.join(drops, docs[id_col].eqNullSafe(drops["_id"]) & (row == drops["_row"]), "left")
    return joined.select(
        *[docs[c] for c in docs.columns if c.lower() not in ("kept_text", "n_lines", "n_dropped")],
        F.when(drops["_drops"].isNull(), text_or_empty(text_col)).otherwise(kept).alias("kept_text"),
        F.size(F.split(text_or_empty(text_col), "\n", -1)).cast("long").alias("n_lines"),
        F.coalesce(F.size(drops["_drops"]), F.lit(0)).cast("long").alias("n_dropped"),
    )
