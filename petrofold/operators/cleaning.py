"""Contract-driven value cleaning.

The order is fixed and matters: null tokens are matched on the raw text
first (so ``' UNK '`` survives and is then trimmed to ``'UNK'``), then white
space is stripped, codes are upper-cased and numbers are parsed.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.functions.text import null_if_token_named, parse_decimal, strip_ws


def nullify_tokens(df: DataFrame, cols: Iterable[str], tokens: Iterable[str]) -> DataFrame:
    """A value exactly equal to a token becomes NULL (case-sensitive, before trimming)."""
    tokens = list(tokens)
    return df.withColumns({c: null_if_token_named(c, tokens) for c in cols})


def strip_strings(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing white space of every listed text column."""
    return df.withColumns({c: strip_ws(F.col(c)) for c in cols})


def uppercase(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.withColumns({c: F.upper(F.col(c)) for c in cols})


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Parse report text as double; unparsable text becomes NULL."""
    return df.withColumns({c: parse_decimal(F.col(c)) for c in cols})


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename by exact name; unmapped columns keep their names.

    ``toDF`` renames positionally, so no rename can chain into another.
    """
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def whole_number_flags(cols: Iterable[str]) -> dict[str, F.Column]:
    """Aggregates telling, per column, whether every non-null value is whole and fits a bigint.

    The result is NULL when a column holds no value; callers treat that as
    whole, so an all-NULL column becomes an integer column.
    """
    return {c: F.bool_and(((F.col(c) % 1) == 0) & (F.abs(F.col(c)) < 2.0**63)) for c in cols}


def narrow_numeric(df: DataFrame, whole: Mapping[str, bool | None]) -> DataFrame:
    """Cast each column to bigint when it is whole-only, else to double."""
    return df.withColumns(
        {c: F.col(c).try_cast("long" if flag in (True, None) else "double") for c, flag in whole.items()}
    )
