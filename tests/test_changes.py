"""Versions of wells, yearly changes, repeated deliveries, map cells, operator names and quarantine, on invented rows."""

import datetime as dt

import pandas as pd
import pytest

from petrofold.plans import delivered, filings, history, operators_map, places
from petrofold.session import work_path
from tests.fixtures import REPORT_COLUMNS, STATUS, TYPES, write_tables

A, B = "31000000010000", "31000000020000"


def report(file, line, arrived, well, oil, year="2009", **more):
    row = dict.fromkeys(REPORT_COLUMNS) | {"api_well_number": well, "oil_produced_bbl": oil, "reporting_year": year, "months_in_production": "12"}
    return {"source_file": file, "line_no": line, "received_at": dt.datetime(arrived, 3, 1)} | row | more


@pytest.fixture(scope="module")
def data_dir(sf001):
    rows = [
        report("a.csv", 2, 2010, A, "100"), report("a.csv", 3, 2010, B, "7"),
        report("b.csv", 2, 2011, A, "50"), report("b.csv", 2, 2011, A, "50"), report("b.csv", 3, 2011, A, "5"),
        # The first file comes again with a negative volume, so nothing of it counts any more.
        report("a.csv", 4, 2017, B, "-1"),
        report("c.csv", 2, 2018, B, "1,000", "2012"), report("c.csv", 2, 2018, B, "1,000", "2012"),
    ]
    return write_tables(sf001, pd.DataFrame(rows))


def test_change_feed(spark, data_dir):
    got = {(r.refresh_year, r.api_well_number, r.reporting_year): r for r in history.well_year_change_feed(spark, data_dir).collect()}
    assert {k: (r.change, r.oil_before, r.oil_produced_bbl, r.records_aggregated) for k, r in got.items()} == {
        (2010, A, 2009): ("insert", None, 100, 1), (2010, B, 2009): ("insert", None, 7, 1),
        (2011, A, 2009): ("update", 100, 205, 4),
        (2017, A, 2009): ("update", 205, 105, 3), (2017, B, 2009): ("delete", 7, None, None),
        (2018, B, 2012): ("insert", None, 2000, 2),
    }
    assert got[2011, A, 2009].changed_columns == ["oil_produced_bbl", "records_aggregated"]
    assert got[2017, B, 2009].changed_columns is None


def test_redelivered_files(spark, data_dir):
    got = {tuple(r) for r in filings.redelivered_files(spark, data_dir).collect()}
    assert got == {("b.csv", 3, 1, 2, False, 50, 0, 0), ("c.csv", 2, 1, 2, True, 1000, 0, 0)}


def test_versions(spark):
    base = dict.fromkeys(history.TRACKED) | {"well_status_code": "AC", "well_type_code": "XX"}
    rows = [(A, 2001, "P"), (A, 2002, "P"), (A, 2005, None), (A, 2006, None), (A, 2009, "P"), (B, 2003, None)]
    wells = [{"api_well_number": w, "reporting_year": y} | base | {"company_name": c} for w, y, c in rows]
    schema = "api_well_number string, reporting_year long, " + ", ".join(f"{c} string" for c in history.TRACKED)
    codes = spark.createDataFrame(STATUS, "status_code string, status_desc string"), spark.createDataFrame(TYPES, "type_code string, type_desc string")
    got = history.well_versions(spark.createDataFrame(wells, schema), *codes).collect()
    assert {(r.api_well_number, r.version, r.valid_from, r.valid_to, r.is_current, r.company_name) for r in got} == {
        (A, 1, 2001, 2004, False, "P"), (A, 2, 2005, 2008, False, None), (A, 3, 2009, None, True, "P"), (B, 1, 2003, None, True, None),
    }
    assert {(r.well_status_desc, r.well_type_desc) for r in got} == {("Active", "Unknown / Other")}


@pytest.mark.parametrize("text, cell", [
    ("POINT (-79.95 42.1)", (421, -800)), ("point( -79.9  42 )", (420, -799)), ("(42.19, -79.91)", (421, -800)),
    (" ( +0.05 , -.05 ) ", (0, -1)), ("(90.0, 180)", (900, 1800)), ("(-90, -180.00)", (-900, -1800)), ("(5., 6)", (50, 60)),
    ("(90.01, 0)", None), ("(0, -180.001)", None), ("(99999999999999999999999, 1)", None),
    ("42.1, -79.9", None), ("POINT (1, 2)", None), ("(1 2)", None), ("", None), (None, None),
])
def test_map_cell(spark, text, cell):
    wells = spark.createDataFrame([(text, 1.0, 2.0, 3.0)], "new_georeferenced_column string, lifetime_oil_bbl double, lifetime_gas_mcf double, lifetime_water_bbl double")
    assert [tuple(r) for r in places.map_cells(wells).collect()] == [(*(cell or (None, None)), 1, 1, 2, 3)]


def test_operator_names(spark):
    aliases = spark.createDataFrame([("Acme, Inc", "Zeta"), ("ACME INC.", "Beta"), ("beta", "Gamma"), ("--", "Nobody")], "alias_name string, operator_name string")
    names = spark.createDataFrame([("acme inc",), ("Beta",), ("Delta",), ("...",)], "company_name string")
    got = {tuple(r) for r in operators_map.resolve_operators(names, aliases).collect()}
    assert got == {("acme inc", "Beta", True), ("Beta", "Gamma", True), ("Delta", "Delta", False), ("...", "...", False)}


def test_quarantine(spark, sf001):
    header = "API Well Number,Reporting Year,\"Oil Produced, bbl\",Months in Production\n"
    files = pd.DataFrame({
        "file_name": ["x.csv", "empty.csv"], "received_at": [pd.Timestamp(2010, 1, 1)] * 2,
        "content": [header + f"{A},2009,10,12\n{A},2009,5,1\n,2009,1,1\n{B},N/A,-3,1\n{B},2010,-0,-2\n", header],
    }).astype({"received_at": "datetime64[us]"})
    folder = write_tables(sf001, pd.DataFrame([report("x", 2, 2010, A, "1")]), {"filing_files": files})
    fact = delivered.load_files_with_quarantine(spark, folder).collect()
    assert [(r.api_well_number, r.reporting_year, r.oil_produced_bbl, r.lifetime_oil_bbl, r.decade_label) for r in fact] == [(A, 2009, 15, 15, "2000s")]
    table = lambda name: spark.read.parquet(work_path(spark, folder, "quarantine_load", name))
    assert {(r.record_no, r.oil_produced_bbl, tuple(r.reasons)) for r in table("quarantine").collect()} == {
        (3, "1", ("api_well_number is missing",)),
        (4, "-3", ("reporting_year is missing", "oil_produced_bbl is negative")),
        (5, "-0", ("months_in_production is negative",)),
    }
    assert {tuple(r) for r in table("file_report").collect()} == {("x.csv", 5, 2, 3), ("empty.csv", 0, 0, 0)}
