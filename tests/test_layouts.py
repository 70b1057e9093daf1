"""Named CSV files, clustered tables and counts from file footers."""

import csv
import os

from pyspark.sql import functions as F
from petrofold.plans import filings, publish
from petrofold.session import work_path
from petrofold.sources.clustering import write_clustered
from petrofold.sources.named_files import can_name_files, write_named_csv
from tests.fixtures import golden_rows, write_tables


def test_each_name_is_one_file(spark, tmp_path):
    rows = [("a b.csv", 2, 'say "hi", all\nof you'), ("a b.csv", 1, ""), ("é.csv", 1, None), ("a b.csv", 10, "x")]
    df = spark.createDataFrame(rows, "name string, n int, text string").repartition(4)
    for _ in range(2):
        write_named_csv(df, str(tmp_path / "out"), "name", ["n"])
    assert sorted(os.listdir(tmp_path / "out")) == ["_SUCCESS", "a b.csv", "é.csv"]
    with open(tmp_path / "out" / "a b.csv", newline="", encoding="utf-8") as f:
        assert list(csv.reader(f)) == [["n", "text"], ["1", ""], ["2", 'say "hi", all\nof you'], ["10", "x"]]
    assert (tmp_path / "out" / "é.csv").read_text() == '"n","text"\n"1",\n'


def test_heads_of_delivered_files(spark, sf001):
    data_dir = write_tables(sf001, golden_rows())
    assert filings.sample_filings_head(spark, data_dir, 4).count() == 4
    folder = work_path(spark, data_dir, "samples")
    assert set(os.listdir(folder)) == {"_SUCCESS", "golden_2013.csv_sample4.csv"}
    with open(f"{folder}/golden_2013.csv_sample4.csv", newline="") as f:
        assert [r["line_no"] for r in csv.DictReader(f)] == ["2", "3", "4", "5"]
    assert not can_name_files("viewfs://cluster/samples")


def test_filters_on_either_column_skip_most_files(spark, tmp_path):
    df = spark.range(40_000).select((F.col("id") % 200).alias("a"), F.floor(F.col("id") / 200).alias("b"), F.col("id").cast("string").alias("text"))
    df = df.unionByName(spark.createDataFrame([(None, 3, "x"), (7, None, None)], "a long, b long, text string"))
    out = write_clustered(df, str(tmp_path / "t"), {"a": F.col("a"), "b": F.col("b")}, 64)
    assert out.count() == 40_002 and out.exceptAll(df).isEmpty()
    spans = out.groupBy(F.input_file_name()).agg(F.min("a"), F.max("a"), F.min("b"), F.max("b")).collect()
    assert 50 <= len(spans) <= 64
    for value in (0, 57, 199):
        for low, high in ((1, 2), (3, 4)):
            assert sum(s[low] <= value <= s[high] for s in spans) <= 20
