"""Row-level helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def shuffle_width(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def hashes128(value: Column) -> list[Column]:
    """Two independent 64-bit hashes; together they tell different texts apart."""
    return [F.xxhash64(value).alias("h1"), F.xxhash64(F.lit(7), value).alias("h2")]


def running_totals(df: DataFrame, group: str, order: list[str], values: dict[str, str], cells: int = 1024) -> DataFrame:
    """Add, for each value column, its total over the earlier rows of the group.

    ``values`` maps a value column to the new column. Rows are ordered by
    hash cell, then by ``order``. Each cell is summed on its own and a cell's
    start comes from the totals of the cells before it, so a group holding a
    large share of all rows is spread over ``cells`` tasks. ``group`` must not
    be NULL; rows equal in all ``order`` columns may trade places.
    """
    cell = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    earlier = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inner = cell.withColumns({f"_in_{v}": F.coalesce(F.sum(v).over(earlier), F.lit(0)) for v in values})
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cell.groupBy(group, "_cell")
        .agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
        .select(group, "_cell", *[F.coalesce(F.sum(f"_sum_{v}").over(before), F.lit(0)).alias(f"_at_{v}") for v in values])
    )
    out = inner.join(starts, [group, "_cell"]).withColumns({new: F.col(f"_at_{v}") + F.col(f"_in_{v}") for v, new in values.items()})
    return out.select(*df.columns, *values.values())
