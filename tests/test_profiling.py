"""Profiles agree with NumPy and pandas computed on the same values."""

import numpy as np
import pandas as pd


def _values():
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.normal(100, 30, 500).round(2), [0.0, 0.01, 1e6]])
    return x


def test_exact_quantiles_by_group_match_pandas(spark):
    from petrofold.operators.quantiles import exact_quantiles

    rng = np.random.default_rng(3)
    g = rng.integers(0, 4, 2000)
    v = rng.integers(0, 60, 2000).astype(float)
    v[g == 3] = rng.normal(0, 1, (g == 3).sum()).round(3)
    pdf = pd.DataFrame({"g": g.astype(int), "v": v})
    df = spark.createDataFrame(pdf).repartition(5)
    got = exact_quantiles(df, ["g"], "v", [0.0, 0.25, 0.5, 0.9, 1.0]).toPandas()
    for (grp, q), row in got.set_index(["g", "q"]).iterrows():
        assert np.isclose(row["v"], pdf[pdf.g == grp].v.quantile(q)), (grp, q)
    assert len(got) == 4 * 5


def test_exact_quantiles_with_null_group(spark):
    from petrofold.operators.quantiles import exact_quantiles

    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0)], "g string, v double")
    got = {r.g: r.v for r in exact_quantiles(df, ["g"], "v", [0.5]).collect()}
    assert got == {None: 2.0, "a": 2.0}
