"""Value cleaning: tokens before trimming, Unicode white space, number parsing."""

from pyspark.sql import functions as F

from petrofold.functions.text import parse_decimal, round_half_away, strip_ws
from petrofold.operators.cleaning import narrow_numeric, nullify_tokens, whole_number_flags


def test_parse_decimal(spark):
    # Made-up report values, including deliberately malformed numbers.
    cases = {
        "1,234": 1234.0, "1.234e+03": 1234.0, "12.0": 12.0, "-37": -37.0, "+5": 5.0, ".5": 0.5, "5.": 5.0,
        " 7 ": 7.0, " 8\t": 8.0, "1e3": 1000.0,
        "abc": None, "TBD": None, "#VALUE!": None, "1O0": None, "approx 40": None, "": None,
        "1d": None, "0x1p3": None, "NAN": None, "NaN": None, "inf": None, "1_0": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_decimal(F.col("s")).alias("v")).collect()}
    assert got == cases


def test_strip_unicode_white_space(spark):
    values = ["\t a \n", " b ", "　c ", "\x1cd\x1f", "  ", "e​"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.v for r in df.select(strip_ws(F.col("s")).alias("v")).collect()]
    assert got == [v.strip() for v in values]


def test_tokens_match_before_trimming(spark):
    df = spark.createDataFrame([("UNK",), (" UNK ",), ("",), (None,), ("unk",)], "s string")
    out = nullify_tokens(df, ["s"], ["UNK", ""])
    assert [r.s for r in out.collect()] == [None, " UNK ", None, None, "unk"]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(6.5,), (-6.5,), (12.4,), (None,)], "x double")
    assert [r.v for r in df.select(round_half_away(F.col("x")).alias("v")).collect()] == [7, -7, 12, None]


def test_narrowing(spark):
    df = spark.createDataFrame([(1.0, 1.5, None), (2.0, None, None)], "a double, b double, c double")
    flags = df.agg(*[v.alias(k) for k, v in whole_number_flags(["a", "b", "c"]).items()]).first().asDict()
    assert flags == {"a": True, "b": False, "c": None}
    out = narrow_numeric(df, flags)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "bigint"]


def test_tokens_with_quotes_and_backslashes(spark):
    tokens = ["it's", "a\\b", "#N/A N/A", "-1.#IND"]
    df = spark.createDataFrame([(t,) for t in tokens] + [("x",)], "s string")
    assert [r.s for r in nullify_tokens(df, ["s"], tokens).collect()] == [None, None, None, None, "x"]
