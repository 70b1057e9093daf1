"""Keys, flags and numeric helpers for the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(c: Column) -> Column:
    """Lowercase hexadecimal MD5 of the key's UTF-8 text."""
    return F.md5(c.cast("string"))


def clip(c: Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (unlike greatest/least)."""
    return F.when(c < lo, F.lit(lo)).when(c > hi, F.lit(hi)).otherwise(c)


def decade_start(year: Column) -> Column:
    return (F.floor(year / 10) * 10).cast("long")


def decade_label(year: Column) -> Column:
    return F.concat(decade_start(year).cast("string"), F.lit("s"))


def null_as_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))
