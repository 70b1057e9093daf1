"""Delimited report files held as text, split into records and fields in Spark.

Delivered files arrive whole, one row per file, with their delimiter
unknown. Everything here is a built-in string expression applied to that
row, so a file is parsed by the task that reads it and no shuffle or
Python worker is involved:

* the delimiter is guessed from the header line, counting each candidate
  outside double-quoted sections;
* records are the runs of unquoted text and quoted sections up to a line
  feed or the end of the file (a quoted section may hold line feeds); LF and
  CR LF end a record alike. An empty line is a record, but the nothing after
  the last line break is not;
* fields are found by prefixing the record with the delimiter and matching
  "delimiter, then unquoted text or quoted sections"; a quoted field loses
  its outer quotes and each doubled quote becomes one.

The patterns use possessive quantifiers so that long values never make the
regular-expression engine backtrack or recurse deeply.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from petrofold.functions.text import strip_ws

# Candidate delimiters in order of preference; a comma wins ties and empty headers.
DELIMITERS = [",", ";", "|", "\t"]

_RECORD = r'(?:[^"\n]++|"[^"]*+(?:"|\z))*+(?:\n|\z)'
_UNQUOTED_SECTIONS = r'"[^"]*+(?:"|$)'


def _escape(d: str) -> str:
    return {"\t": r"\t", "|": r"\|"}.get(d, d)


def _field_pattern(d: str) -> str:
    e = _escape(d)
    return rf'{e}((?:[^"{e}]++|"[^"]*+")*+)'


def strip_bom(content: Column) -> Column:
    return F.regexp_replace(content, "^﻿", "")


def header_line(content: Column) -> Column:
    """Text before the first line feed, without a byte-order mark or trailing CR."""
    return F.regexp_replace(F.substring_index(strip_bom(content), "\n", 1), "\r$", "")


def guess_delimiter(header: Column) -> Column:
    """The candidate occurring most often outside quotes; a comma when none or tied."""
    outside = F.regexp_replace(header, _UNQUOTED_SECTIONS, "")
    counts = [F.length(outside) - F.length(F.replace(outside, F.lit(d), F.lit(""))) for d in DELIMITERS]
    top = F.greatest(*counts)
    n_top = sum((c == top).cast("int") for c in counts)
    out = F.when((top == 0) | (n_top > 1), F.lit(","))
    for d, c in zip(DELIMITERS, counts):
        out = out.when(c == top, F.lit(d))
    return out


def split_records(content: Column) -> Column:
    """array<string> of the file's records, the header first."""
    recs = F.regexp_extract_all(strip_bom(content), F.lit(_RECORD), 0)
    recs = F.slice(recs, 1, F.size(recs) - 1)  # the last match is the empty one at the end of the text
    return F.transform(recs, lambda r: F.regexp_replace(r, r"\r?\n\z|\r\z", ""))


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def split_fields(record: Column, delimiter: Column) -> Column:
    """array<string> of a record's fields, unquoted; '' for an empty field."""
    out = None
    for d in DELIMITERS:
        raw = F.regexp_extract_all(F.concat(F.lit(d), record), F.lit(_field_pattern(d)), 1)
        out = (F.when(delimiter == d, raw) if out is None else out.when(delimiter == d, raw))
    return F.transform(out, unquote)


def stripped(fields: Column) -> Column:
    return F.transform(fields, strip_ws)
