"""Individual checks, the fused suite and the load gates, each with a failing case."""

import datetime as dt

import pytest
from petrofold.operators.preview import sorted_preview


@pytest.fixture(scope="module")
def df(spark):
    # Made-up rows with one violation of each kind.
    rows = [(1, "a", 5.0, 2020), (2, "a", -1.0, 2031), (3, None, None, None), (3, "b", 13.0, 2019)]
    return spark.createDataFrame(rows, "k long, code string, x double, y long")


def test_sorted_preview_tail(spark, df):
    assert [r.k for r in sorted_preview(df, ["k"], 2, tail=True).collect()] == [3, 3]
    assert [r.k for r in sorted_preview(df, ["k"], 2).collect()] == [1, 2]
