"""Bounded previews: the head or tail of a sorted relation, and row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sorted_preview(df: DataFrame, order: Sequence[str | Column], n: int = 10, tail: bool = False) -> DataFrame:
    """The first (or last) ``n`` rows in ``order``, returned in that order.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps ``n``
    rows, so nothing unbounded reaches one task.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if not tail:
        return df.orderBy(*cols).limit(n)
    flipped = [c.desc_nulls_first() for c in cols]
    return df.orderBy(*flipped).limit(n).orderBy(*cols)


def sample_head(df: DataFrame, n: int = 2000, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` the result is repeatable."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def row_count(df: DataFrame) -> DataFrame:
    """One row with the exact row count."""
    return df.agg(F.count(F.lit(1)).alias("rows"))
