"""Collapse repeated reports to one row per key.

A representative row is chosen by a total ordering and its attributes are
copied whole. Instead of ranking rows with a window (which gathers every
row of a key into one task, and a pooled key may hold a large share of all
rows), the ordering is encoded as a struct whose minimum is the best row.
``min`` is an ordinary aggregate, so Spark pre-aggregates it map-side
together with the sums and counts: each task ships one partial row per key
and the hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One ordering term: a column, its direction and where NULLs go."""

    col: Column
    descending: bool = False
    nulls_first: bool = False
    never_null: bool = False


def asc(c: Column | str, nulls_first: bool = False) -> Order:
    return Order(F.col(c) if isinstance(c, str) else c, False, nulls_first)


def desc(c: Column | str, nulls_first: bool = False) -> Order:
    return Order(F.col(c) if isinstance(c, str) else c, True, nulls_first)


def non_null_first(c: str) -> Order:
    return Order(F.col(c).isNull(), never_null=True)


def best_of(order: Sequence[Order], attrs: Sequence[str]) -> Column:
    """Aggregate returning a struct of ``attrs`` taken from the best row.

    Descending terms must be numeric (they are negated). Ties on the whole
    ordering are broken by the attributes themselves, ascending with NULLs
    last, so the pick is deterministic.
    """
    fields = []
    for i, o in enumerate(order):
        flag = o.col.isNotNull() if o.nulls_first else o.col.isNull()
        value = -o.col if o.descending else o.col
        fields += [flag.alias(f"_f{i}"), value.alias(f"_v{i}")]
    for a in attrs:
        fields += [F.col(a).isNull().alias(f"_n_{a}"), F.col(a).alias(a)]
    return F.min(F.struct(*fields))


# Ends each value of a packed text; a zero character within a value is followed by \x01.
_END = "\0\0"


def packed_texts(cols: Sequence[str]) -> Column:
    """Text columns as one text that sorts as they do one after another, ascending with NULLs last."""
    values = [F.concat(F.lit("0"), F.replace(F.col(c), F.lit("\0"), F.lit("\0\1")), F.lit(_END)) for c in cols]
    return F.concat(*[F.coalesce(v, F.lit("1" + _END)) for v in values])


def unpacked_text(value: Column) -> Column:
    """A column's own text from its part of a text that ``packed_texts`` made."""
    return F.when(value.startswith("0"), F.replace(F.substring(value, 2, 2**31 - 1), F.lit("\0\1"), F.lit("\0")))


def pick_representative(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Order],
    attrs: Sequence[str],
    aggs: dict[str, Column] | None = None,
    null_key_guard: bool = True,
) -> DataFrame:
    """One row per key: ``aggs`` plus the attributes of the best row.

    With ``null_key_guard`` a key holding a NULL part gets NULL attributes,
    as a join of the aggregate back to its representative would give.

    The rows are picked as by ``best_of``. The attributes, all text, travel as
    one packed text, so that sorted and shuffled rows are narrow.
    """
    aggs = dict(aggs or {})
    if attrs:
        fields = []
        for o in order:
            if not o.never_null:
                fields.append(o.col.isNotNull() if o.nulls_first else o.col.isNull())
            fields.append(-o.col if o.descending else o.col)
        aggs["_best"] = F.min(F.struct(*[f.alias(f"_{i}") for i, f in enumerate(fields)], packed_texts(attrs).alias("attrs")))
    grouped = df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    if attrs:
        grouped = grouped.withColumn("_best", F.split("_best.attrs", _END))  # once, not for each attribute
    values = {a: unpacked_text(F.col("_best")[i]) for i, a in enumerate(attrs)}
    picked = {a: F.when(~null_key, v) if null_key_guard else v for a, v in values.items()}
    return grouped.withColumns(picked).drop("_best")


def first_non_null_per_attribute(
    df: DataFrame, keys: Sequence[str], order: Sequence[Order], attrs: Sequence[str]
) -> DataFrame:
    """Per key and attribute, the attribute's first non-null value in ``order``.

    Each attribute gets its own min-struct restricted to rows where it is
    non-null, so gaps of the best row are filled from the next rows; all
    minima are computed in one aggregate.
    """
    tie = list(order) + [asc(a) for a in attrs]
    aggs = []
    for a in attrs:
        fields = []
        for i, o in enumerate(tie):
            flag = o.col.isNotNull() if o.nulls_first else o.col.isNull()
            value = -o.col if o.descending else o.col
            fields += [flag.alias(f"_f{i}"), value.alias(f"_v{i}")]
        fields.append(F.col(a).alias("value"))
        aggs.append(F.min(F.when(F.col(a).isNotNull(), F.struct(*fields))).alias(f"_b_{a}"))
    grouped = df.groupBy(*keys).agg(*aggs)
    return grouped.select(*keys, *[F.col(f"_b_{a}.value").alias(a) for a in attrs])


def most_frequent_per_attribute(
    df: DataFrame, keys: Sequence[str], attrs: Sequence[str], weight: str
) -> DataFrame:
    """Per key and attribute, the non-null value held by the most rows.

    Ties go to the value whose rows reach the greatest ``weight`` (NULL
    lowest), then to the smallest value. The attributes are unpivoted and
    counted with one pre-aggregated ``groupBy``; the winner is a min-struct.
    """
    melted = df.select(
        *keys,
        F.col(weight).alias("_w"),
        F.explode(F.array(*[F.struct(F.lit(a).alias("attr"), F.col(a).alias("value")) for a in attrs])).alias("_m"),
    ).select(*keys, "_w", "_m.attr", "_m.value")
    counted = melted.groupBy(*keys, "attr", "value").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_w").alias("_w")
    )
    best = counted.groupBy(*keys, "attr").agg(
        F.min(
            F.struct(
                F.col("value").isNull().alias("vnull"),
                (-F.col("_n")).alias("n"),
                F.col("_w").isNull().alias("wnull"),
                (-F.col("_w")).alias("w"),
                F.col("value").alias("value"),
            )
        ).alias("_b")
    )
    return best.groupBy(*keys).pivot("attr", list(attrs)).agg(F.first("_b.value")).select(*keys, *attrs)
