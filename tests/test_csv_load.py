"""Loading report CSV files from a path gives the same rows as the table path."""

import pytest
from petrofold.plans import ingest
from petrofold.plans.contract import load_contract, load_null_tokens
from tests.fixtures import GOLDEN_CSV, golden_rows, write_tables


def test_csv_load_matches_table_cleaning(spark, sf001, tmp_path):
    data_dir = write_tables(sf001, golden_rows())
    contract, tokens = load_contract(spark, sf001), load_null_tokens(spark, sf001)
    src = tmp_path / "in"
    src.mkdir()
    (src / "golden.csv").write_text(GOLDEN_CSV)
    out = ingest.ingest_csv(spark, str(src), contract, tokens, str(tmp_path / "raw"))
    expected = ingest.clean_filings(spark, data_dir).drop("source_file", "line_no")
    assert out.columns == expected.columns
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    types = dict(out.dtypes)
    assert types["reporting_year"] == "bigint" and types["gas_produced_mcf"] == "double" and types["api_hole_number"] == "string"
    assert out.where("api_hole_number = '00001'").count() == 4


def test_large_files_without_line_breaks_are_split(spark, tmp_path):
    from petrofold.sources.tables import read_csv_text

    (tmp_path / "a.csv").write_text("x,y\n" + "".join(f'0{i},"a, b"\n' for i in range(60_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        split, whole = (read_csv_text(spark, str(tmp_path / "a.csv"), line_breaks=b) for b in (False, True))
        assert split.rdd.getNumPartitions() > 4 and whole.rdd.getNumPartitions() == 1
        assert split.exceptAll(whole).isEmpty() and split.where("y = 'a, b' AND x LIKE '0%'").count() == 60_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
