"""Worked examples for tracing, repairing and doubting reports, on made-up rows."""

import pytest

from petrofold.operators.forecast import best_method
from petrofold.plans import audit, ingest, marts, repairs
from tests.fixtures import golden_rows, write_tables


def test_traced_rows_add_up_to_the_well_years(spark, sf001):
    rows = golden_rows()
    data_dir = write_tables(sf001, rows.loc[[*rows.index, 0, 0]])
    traced = audit.trace_report_rows(spark, data_dir)
    assert traced.count() == len(rows) + 2
    per_year = {(r.api_well_number, r.reporting_year): r for r in marts.dedup_well_years(spark, data_dir).collect()}
    found = traced.groupBy("api_well_number", "reporting_year").agg({"oil": "sum", "oil_share": "sum", "line_no": "count"}).collect()
    assert len(found) == len(per_year)
    for w, y, *_ in found:
        mine = traced.where((traced.api_well_number == w) & (traced.reporting_year == y)).collect()
        want = per_year[w, y]
        assert sum(r.oil for r in mine) == want.oil_produced_bbl and len(mine) == want.records_aggregated
        assert sum(r.gives_attributes for r in mine) == 1


def test_a_repaired_file_is_loaded(spark, sf001):
    rows = golden_rows()
    rows.loc[1, "api_well_number"] = None  # its place and hole name one well
    rows.loc[2, "reporting_year"] = None  # 2010 is the file's most frequent year
    data_dir = write_tables(sf001, rows)
    ingest.ingest_filings(spark, data_dir)
    assert ingest.raw_table(spark, data_dir).count() == 0
    found = sorted(map(tuple, repairs.repair_rejected_files(spark, data_dir).collect()))
    assert found == [("golden_2013.csv", 3, "31000000010000", 2009, True), ("golden_2013.csv", 4, "31000000010000", 2010, True)]
    raw = ingest.raw_table(spark, data_dir)
    assert raw.count() == len(rows) and raw.where("api_well_number IS NULL OR reporting_year IS NULL").isEmpty()
    assert dict(raw.dtypes)["reporting_year"] == "bigint"


def test_each_key_gets_the_method_that_suits_it(spark):
    series = {"steady": [5.0] * 6, "halving": [64.0 / 2**i for i in range(7)], "jumping": [0.0, 9, 0, 9, 0, 9, 0, 9], "short": [3.0, 4, 9]}
    rows = [(k, 2000 + i, float(v)) for k, values in series.items() for i, v in enumerate(values)]
    found = {r.well: r for r in best_method(spark.createDataFrame(rows, "well string, year long, oil double"), "well", "year", "oil").collect()}
    assert {k: (r.method, r.backtests, r.forecast_period) for k, r in found.items()} == {
        "steady": ("naive", 3, 2006), "halving": ("decline", 4, 2007), "jumping": ("moving_average", 5, 2008), "short": ("naive", 0, 2003)
    }
    assert found["halving"].forecast_value == pytest.approx(0.5) and found["halving"].mae == 0 and found["short"].mae is None
    assert found["short"].forecast_value == 9
