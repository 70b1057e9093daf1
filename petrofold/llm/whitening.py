"""Whitening of embedding vectors: uncorrelated components of unit variance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petrofold.session import collect_bounded

# Vectors of different lengths are whitened apart; more lengths than this are refused.
MOST_LENGTHS = 1000
MOST_STEPS = 20
# Eigenvalues this close, as a share of their sum, are never told apart by a division through their difference.
CLUSTER_GAP = 1e-8


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, to double precision.

    Single-precision eigenvectors are corrected by matrix products in double
    precision (Ogita and Aishima 2018, 2019), each step doubling the number
    of right digits. Eigenvalues too close for a step to tell apart form a
    cluster, whose own small problem is solved within the space it spans.
    """
    scale = np.trace(matrix) or 1.0
    a, one = matrix / scale, np.eye(len(matrix))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(float)[:, ::-1]
    last = np.inf
    for _ in range(MOST_STEPS):
        r = one - x.T @ x
        s = x.T @ (a @ x)
        s = (s + s.T) / 2
        e = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(-e, kind="stable")
        x, e, r, s = x[:, order], e[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        unsure = max(CLUSTER_GAP, 2 * (np.linalg.norm(s - np.diag(e)) + np.linalg.norm(a) * np.linalg.norm(r)))
        gap = e[None, :] - e[:, None]
        clear = np.abs(gap) > unsure
        step = np.where(clear, (s + e[None, :] * r) / np.where(clear, gap, 1), r / 2)
        x = x + x @ step
        for cluster in np.split(np.arange(len(e)), np.flatnonzero(e[:-1] - e[1:] > unsure) + 1):
            if len(cluster) > 1:
                part = x[:, cluster]
                inner = part.T @ (a @ part - e[cluster].mean() * part)
                x[:, cluster] = part @ np.linalg.eigh((inner + inner.T) / 2)[1][:, ::-1]
        size = np.abs(step).max(initial=0)
        if size < 1e-15 or size >= last / 2 and size < 1e-12:
            break
        last = size
    x /= np.linalg.norm(x, axis=0)
    e = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-e, kind="stable")
    return e[order] * scale, x[:, order]


def _matrices(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of vector: the length, the row numbers and the vectors as a matrix."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values, starts = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield int(size), at, values[starts[at][:, None] + np.arange(size)]


def _totals(fit: DataFrame) -> dict[int, tuple[int, np.ndarray, np.ndarray]]:
    """For each length: the number of vectors, their sum (modulo 2**64) and their mean."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for b in batches:
            for size, at, x in _matrices(b["x"]):
                mine = found.setdefault(size, [0, 0, 0.0])
                for k, part in enumerate((len(at), x.sum(axis=0), x.astype(float).sum(axis=0))):
                    mine[k] = mine[k] + part
        rows = [{"size": s, "n": n, "total": t.tolist(), "about": a.tolist()} for s, (n, t, a) in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("size", pa.int32()), ("n", pa.int64()), ("total", pa.list_(pa.int64())), ("about", pa.list_(pa.float64()))]))

    def combine(key, parts):
        totals, about = np.stack(parts["total"]).sum(axis=0), np.stack(parts["about"]).sum(axis=0)
        return parts.iloc[:1].assign(n=parts["n"].sum(), total=[totals], about=[about])

    schema = "size int, n long, total array<long>, about array<double>"
    sums = fit.mapInArrow(add, schema).groupBy("size").applyInPandas(combine, schema)
    out = {}
    for r in collect_bounded(sums, MOST_LENGTHS, "The list of vector lengths"):
        total, about = np.array(r["total"], np.int64), np.array(r["about"])
        out[r["size"]] = r["n"], total, np.where(np.abs(about) < 2.0**62, total, about) / r["n"]
    return out


def _leading(fit: DataFrame, totals: dict, k: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each length: at most k whitening directions, as columns, and the shares of variance they explain."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for b in batches:
            for size, _, x in _matrices(b["x"]):
                centred = x - totals[size][2]
                found[size] = found.get(size, 0) + centred.T @ centred
        part = TaskContext.get().partitionId()
        for size, products in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([v] * size, pa.int32()) for v in (size, part)] + [pa.array(range(size), pa.int32()), pa.array(list(products), pa.list_(pa.float64()))],
                ["size", "part", "row", "products"],
            )

    def combine(key, parts):
        ordered = parts.sort_values("part")
        return ordered.iloc[:1].assign(products=[np.stack(ordered["products"]).sum(axis=0)])

    def solve(key, rows):
        covariance = np.stack(rows.sort_values("row")["products"]) / totals[key[0]][0]
        values, vectors = eigenvectors(covariance)
        real = [i for i in range(min(k, len(values))) if values[i] > 1e-12 * np.trace(covariance)]
        directions = pd.Series([vectors[:, i] / np.sqrt(values[i]) for i in real], dtype=object)
        return pd.DataFrame({"size": key[0], "row": real, "products": directions, "share": [values[i] / np.trace(covariance) for i in real]})

    schema = "size int, part int, row int, products array<double>"
    products = fit.mapInArrow(multiply, schema).groupBy("size", "row").applyInPandas(combine, schema)
    found = products.groupBy("size").applyInPandas(solve, "size int, row int, products array<double>, share double").collect()
    out = {}
    for size in {r["size"] for r in found}:
        mine = sorted((r for r in found if r["size"] == size), key=lambda r: r["row"])
        out[size] = np.array([r["products"] for r in mine]).T, np.array([r["share"] for r in mine])
    return out


def _identity_errors(fit: DataFrame, totals: dict, leading: dict) -> dict[int, float]:
    """For each length: how far the covariance of the whitened vectors is from the identity."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for b in batches:
            for size, _, x in _matrices(b["x"]):
                if size in leading:
                    white = (x - totals[size][2]) @ leading[size][0]
                    found[size] = found.get(size, 0) + np.vstack([white.T @ white, white.sum(axis=0)])
        rows = [{"size": s, "i": i, "j": j, "value": v} for s, m in found.items() for (i, j), v in np.ndenumerate(m)]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("size", pa.int32()), ("i", pa.int32()), ("j", pa.int32()), ("value", pa.float64())]))

    sums = fit.mapInArrow(multiply, "size int, i int, j int, value double").groupBy("size", "i", "j").agg(F.sum("value").alias("value")).collect()
    out = {}
    for size, (directions, _) in leading.items():
        k = directions.shape[1]
        means = np.zeros((k + 1, k))
        for r in sums:
            if r["size"] == size:
                means[r["i"], r["j"]] = r["value"] / totals[size][0]
        out[size] = float(np.abs(means[:k] - np.outer(means[k], means[k]) - np.eye(k)).max())
    return out


def whiten(vectors: DataFrame, components: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Project vectors on their principal components and scale these to unit variance.

    Components x of a vector become floor(256 * x). Mean and covariance are
    taken over the different vectors, each once, so copies weigh nothing.

    Returns for each vector and each of the leading ``components``: the id,
    component (from 1, by falling variance), n (different vectors), deviation
    (sum over the dimensions of (n * x - sum of x)**2, exact; NULL beyond
    2**63), whitened, explained (the component's share of the variance) and
    identity_error (largest entry of the whitened covariance minus identity).

    Vectors that are NULL, empty or hold NULL or non-finite components are left
    out. Repeated rows and rows without an id each get theirs. Vectors of
    different lengths are whitened apart. Components without variance are left
    out, so a table of equal vectors gives no rows, as does an empty one. Other
    columns are ignored.
    """
    number = F.col(vector_col).cast("array<double>")
    usable = F.forall(number, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (
        vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)).where(usable)
        .select(F.col(id_col).alias("id"), F.transform(number, lambda v: F.floor(v * 256)).alias("x"))
    )
    fit = rows.select("x").distinct().checkpoint()
    totals = _totals(fit)
    leading = _leading(fit, totals, components)
    errors = _identity_errors(fit, totals, leading)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for size, at, x in _matrices(b["x"]):
                if size not in leading:
                    continue
                (n, total, mean), (directions, shares) = totals[size], leading[size]
                k = len(shares)
                centred = x - mean
                # Whole numbers wrap around at 2**64, which leaves a sum right wherever it fits.
                deviation = ((x * n - total) ** 2).sum(axis=1)
                fits = (centred**2).sum(axis=1) * float(n) ** 2 < 2.0**63 * (1 - 1e-9)
                each = np.repeat(np.arange(len(at)), k)
                yield pa.RecordBatch.from_arrays(
                    [
                        b["id"].take(pa.array(at[each])),
                        pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(at))),
                        pa.array(np.full(len(each), n, np.int64)),
                        pa.array(deviation[each], mask=~fits[each]),
                        pa.array((centred @ directions).ravel()),
                        pa.array(np.tile(shares, len(at))),
                        pa.array(np.full(len(each), errors[size])),
                    ],
                    [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    kind = vectors.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        project, f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
