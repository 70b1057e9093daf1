"""DuckDB SQL stating what the queries return, for checking the Spark jobs.

Each ``*.sql`` file beside this module computes one relation from the
input tables (or from relations of the other files, referred to by name).
``expected_queries`` turns them into self-contained statements by adding
the relations a statement needs as common table expressions.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"\b([a-z_]+)\b")


def _sql_files() -> dict[str, str]:
    out = {}
    for f in resources.files("petrofold.plans").joinpath("sql").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text().strip().rstrip(";")
    return out


def _deps(name: str, files: dict[str, str], seen: list[str]) -> None:
    body = re.sub(r"--[^\n]*", "", files[name])
    for ref in dict.fromkeys(_REF.findall(body)):
        if ref in files and ref != name and ref not in seen:
            _deps(ref, files, seen)
    if name not in seen:
        seen.append(name)


def expected_queries() -> dict[str, str]:
    """Query name -> one DuckDB statement over the input tables as views."""
    files = _sql_files()
    out = {}
    for name in files:
        if name.startswith("_"):
            continue
        order: list[str] = []
        _deps(name, files, order)
        ctes = [f"{n} AS (\n{files[n]}\n)" for n in order if n != name]
        body = files[name]
        if ctes:
            out[name] = "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + body + "\n)"
        else:
            out[name] = body
    return out
