"""Delivered files are split exactly as Python's csv module splits them."""

import csv
import datetime as dt
import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from petrofold.plans import delivered
from petrofold.sources.delimited import split_records
from tests.fixtures import write_tables, golden_rows

HEADER = ["API Well Number", "County", "Company Name", "Gas Produced, Mcf", "Reporting Year", "Remarks"]

# Invented file contents: a byte-order mark, CRLF, quoted delimiters, quotes and line breaks,
# a short record, a semicolon file and a pipe file without a final line break.
FILES = {
    "a.csv": "﻿" + ",".join(f'"{h}"' if "," in h else h for h in HEADER) + "\r\n"
    '31000000010000,North,"Acme, ""Big"" Inc.","1,200",2009,ok\r\n'
    '31000000020000,South,"Line\nbreak",5,2010\r\n',
    "b.csv": "API Well Number;County;Reporting Year\n1;X;2001\n2;;2002\n",
    "c.csv": "API Well Number|Reporting Year\t|County\n3|2003|Y",
}


def _expected(text: str, delimiter: str):
    if text.startswith("﻿"):
        text = text[1:]
    return [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter) if r]


@pytest.fixture(scope="module")
def files_dir(sf001):
    ff = pd.DataFrame({"file_name": list(FILES), "received_at": [dt.datetime(2020, 1, 1)] * 3, "content": list(FILES.values())})
    ff["received_at"] = ff["received_at"].astype("datetime64[us]")
    return write_tables(sf001, golden_rows(), {"filing_files": ff})


def test_delimiters(spark, files_dir):
    got = {r.file_name: r.delimiter for r in delivered.detect_delimiters(spark, files_dir).collect()}
    assert got == {"a.csv": ",", "b.csv": ";", "c.csv": "|"}


def test_records_match_csv_module(spark, files_dir):
    delims = {"a.csv": ",", "b.csv": ";", "c.csv": "|"}
    recs = delivered.parsed_records(spark.read.parquet(f"{files_dir}/filing_files.parquet")).collect()
    for name, text in FILES.items():
        expected = _expected(text, delims[name])
        mine = sorted((r for r in recs if r.file_name == name), key=lambda r: r.record_no)
        assert [list(r.fields) for r in mine] == expected[1:]
        assert list(mine[0].header) == expected[0]


def test_contract_mapping_and_short_records(spark, files_dir):
    rows = {(r.file_name, r.record_no): r for r in delivered.ingest_delivered_files(spark, files_dir).collect()}
    a2 = rows[("a.csv", 2)]
    assert a2.company_name == "Line\nbreak" and a2.new_georeferenced_column is None and a2.reporting_year == 2010.0
    a1 = rows[("a.csv", 1)]
    assert a1.company_name == 'Acme, "Big" Inc.' and a1.gas_produced_mcf == 1200.0
    assert rows[("b.csv", 2)].county is None
    assert rows[("c.csv", 1)].reporting_year == 2003.0 and rows[("c.csv", 1)].county == "Y"


def test_sample_files_match_csv_module(spark, sf01):
    files = pd.read_parquet(f"{sf01}/filing_files.parquet")
    recs = delivered.parsed_records(spark.read.parquet(f"{sf01}/filing_files.parquet")).toPandas()
    delims = {r.file_name: r.delimiter for r in delivered.detect_delimiters(spark, sf01).collect()}
    for f in files.itertuples():
        expected = _expected(f.content, delims[f.file_name])
        mine = recs[recs.file_name == f.file_name].sort_values("record_no")
        assert len(mine) == len(expected) - 1
        assert [list(x) for x in mine.fields] == expected[1:]


def test_profile_counts_reader_tokens_only(spark, files_dir):
    prof = {(r.file_name, r.column_position): r for r in delivered.profile_delivered_files(spark, files_dir).collect()}
    assert prof[("a.csv", 6)].column_header == "Remarks" and prof[("a.csv", 6)].null_count == 1
    assert prof[("b.csv", 2)].null_count == 1 and prof[("b.csv", 2)].records == 2
    assert prof[("a.csv", 4)].column_header == "Gas Produced, Mcf"


def test_blank_lines_are_records_whatever_ends_a_line(spark):
    for end in ("\n", "\r\n"):
        for last in ("", end):
            text = end.join(["h", "1", "", '"a' + end + 'b"', "2"]) + last
            got = spark.createDataFrame([(text,)], "t string").select(split_records(F.col("t"))).first()[0]
            assert got == ["h", "1", "", '"a' + end + 'b"', "2"]
    assert spark.createDataFrame([("",)], "t string").select(split_records(F.col("t"))).first()[0] == []
