"""The ingest contract: report columns, their classes and validations."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from petrofold.session import collect_bounded
from petrofold.sources.tables import file_stamp, read_table

NUMERIC_CLASSES = ("integer", "numeric")


@dataclass(frozen=True)
class ContractColumn:
    name: str
    source_header: str
    position: int
    column_class: str
    uppercase: bool
    required: bool
    non_negative: bool
    in_key: bool
    allowed_values: tuple[str, ...] | None


@dataclass(frozen=True)
class Contract:
    columns: tuple[ContractColumn, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def text(self) -> list[str]:
        return [c.name for c in self.columns if c.column_class not in NUMERIC_CLASSES]

    @property
    def numeric(self) -> list[str]:
        return [c.name for c in self.columns if c.column_class in NUMERIC_CLASSES]

    @property
    def upper(self) -> list[str]:
        return [c.name for c in self.columns if c.uppercase]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def non_negative(self) -> list[str]:
        return [c.name for c in self.columns if c.non_negative]

    @property
    def key(self) -> list[str]:
        return [c.name for c in self.columns if c.in_key]

    @property
    def allowed_sets(self) -> dict[str, tuple[str, ...]]:
        return {c.name: c.allowed_values for c in self.columns if c.allowed_values is not None}

    @property
    def header_map(self) -> dict[str, str]:
        return {c.source_header: c.name for c in self.columns}


_CACHE: dict[tuple, tuple] = {}


def _cached(spark: SparkSession, table: str, data_dir: str, build):
    """What ``build`` made of a small table, made anew once the table's files have changed."""
    key = (spark.sparkContext.applicationId, table, os.path.abspath(data_dir))
    stamp = file_stamp(spark, f"{data_dir.rstrip('/')}/{table}.parquet")
    if key not in _CACHE or _CACHE[key][0] != stamp:
        _CACHE[key] = (stamp, build())
    return _CACHE[key][1]


def load_contract(spark: SparkSession, data_dir: str) -> Contract:
    """Read the ``ingest_contract`` table (a small, fixed-size table) when it is new or has changed."""
    return _cached(spark, "ingest_contract", data_dir, lambda: contract_of(read_table(spark, data_dir, "ingest_contract")))


def contract_of(table: DataFrame) -> Contract:
    """The contract that a table of report columns declares."""
    rows = collect_bounded(table, 10_000, "ingest_contract")
    cols = []
    for r in sorted(rows, key=lambda r: r["position"]):
        allowed = r["allowed_values"]
        cols.append(
            ContractColumn(
                name=r["column_name"],
                source_header=r["source_header"],
                position=int(r["position"]),
                column_class=r["column_class"],
                uppercase=bool(r["uppercase"]),
                required=bool(r["required"]),
                non_negative=bool(r["non_negative"]),
                in_key=bool(r["in_key"]),
                allowed_values=None if allowed is None else tuple(allowed),
            )
        )
    return Contract(tuple(cols))


def load_null_tokens(spark: SparkSession, data_dir: str, origins: tuple[str, ...] | None = None) -> list[str]:
    """Null tokens, optionally only those of the given origins."""
    rows = _cached(
        spark, "null_tokens", data_dir, lambda: collect_bounded(read_table(spark, data_dir, "null_tokens"), 10_000, "null_tokens")
    )
    return sorted({r["token"] for r in rows if origins is None or r["origin"] in origins})
