"""Label lookups against small code tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.session import collect_bounded

# A code table larger than this is joined without a broadcast.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking that it holds at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def lookup_label(
    df: DataFrame, codes: DataFrame, code_col: str, key: str, label: str, out: str, default: str
) -> DataFrame:
    """Left-join a label for ``code_col``; NULL or unmatched codes get ``default``.

    The code is kept unchanged whether it matches or not. Code-table keys are
    unique, so the join never multiplies rows.
    """
    table = broadcast_if_small(codes.select(F.col(key).alias("_code"), F.col(label).alias("_label")))
    joined = df.join(table, df[code_col] == table["_code"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_label"), F.lit(default))).drop("_code", "_label")


def code_set(codes: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> list[str]:
    """The distinct codes of a small table, as a Python list (size-checked)."""
    return sorted({r[0] for r in collect_bounded(codes.select(key).distinct(), max_rows, "code table")})
