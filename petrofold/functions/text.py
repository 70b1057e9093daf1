"""Text cleaning expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() knows it, as code points: tab to carriage
# return, the four information separators, space, next line, no-break space,
# Ogham space mark, en quad to hair space, line and paragraph separators,
# narrow no-break space, medium mathematical space, ideographic space.
WHITE_SPACE = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
_WS_CHARS = "".join(chr(c) for c in WHITE_SPACE)

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and fraction alone), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included.

    Plain ``trim`` removes only the ASCII space; trimming the explicit set
    of white-space characters needs no regular expression. A blank value
    becomes ''.
    """
    return F.trim(c, F.lit(_WS_CHARS))


def null_if_token(c: Column, tokens: Iterable[str]) -> Column:
    """NULL when the whole value equals one of ``tokens`` (case-sensitive, untrimmed)."""
    tokens = sorted(set(tokens))
    if not tokens:
        return c
    return F.when(~c.isin(tokens), c)


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def null_if_token_named(name: str, tokens: Iterable[str]) -> Column:
    """``null_if_token`` for a column given by name, built as one SQL expression.

    The token list becomes a single ``IN`` list (planned as a hash set),
    instead of one literal object per token and column.
    """
    tokens = sorted(set(tokens))
    if not tokens:
        return F.col(name)
    in_list = ", ".join(sql_string(t) for t in tokens)
    return F.expr(f"CASE WHEN `{name}` IN ({in_list}) THEN NULL ELSE `{name}` END")


def parse_decimal(c: Column) -> Column:
    """Parse report text as a number: strip, drop every comma, read a decimal.

    Anything that is not a plain decimal number ('' , 'abc', '1O0', 'NaN',
    '0x1p3', '1_0') becomes NULL; signs are kept.
    """
    s = F.replace(strip_ws(c), F.lit(","), F.lit(""))
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def round_half_away(c: Column) -> Column:
    """Round to the nearest whole number, halves away from zero, as bigint."""
    return F.round(c, 0).try_cast("long")
