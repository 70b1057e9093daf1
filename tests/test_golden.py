"""Golden fixture: eleven invented report rows through staging, well-years and dimensions."""

import pytest

from petrofold.plans import marts
from tests.fixtures import golden_rows, write_tables

A, B, C, D = "31000000010000", "31000000020000", "31000000030000", "31000000040000"


@pytest.fixture(scope="module")
def golden_dir(sf001):
    return write_tables(sf001, golden_rows())


def _by_key(df, *key):
    if len(key) == 1:
        return {r[key[0]]: r for r in df.collect()}
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_well_years(spark, golden_dir):
    wy = _by_key(marts.dedup_well_years(spark, golden_dir), "api_well_number", "reporting_year")
    assert len(wy) == 8
    expected = {
        (A, 2009): (12, 150.0, 1200.5, 10.0, "IN", "OD", "Beta", 2),
        (A, 2010): (12, 75.0, 300.0, 5.0, "AC", "OD", "Gamma", 1),
        (A, 2012): (6, 300.0, 0.0, 0.0, "PA", "OD", "Gamma", 1),
        (B, 2009): (0, 0.0, 0.0, 0.0, "VP", "NL", None, 1),
        (B, 2010): (3, 20.0, 0.0, 0.0, "ZZ", "GD", "Delta", 1),
        (C, 2010): (5, 0.0, 14.0, 6.0, "AC", None, "Foxtrot", 2),
        (D, 2010): (0, 0.0, 0.0, 99.0, "SI", "GD", "Hotel", 2),
        (D, 2012): (0, 0.0, 0.0, 99.0, "TA", "GD", "India", 1),
    }
    for key, (months, oil, gas, water, status, typ, company, records) in expected.items():
        r = wy[key]
        assert (r.months_in_production, r.oil_produced_bbl, r.gas_produced_mcf, r.water_produced_bbl) == (months, oil, gas, water)
        assert (r.well_status_code, r.well_type_code, r.company_name, r.records_aggregated) == (status, typ, company, records)
    assert wy[(B, 2010)].town == "UNK"


def test_dim_well(spark, golden_dir):
    dw = _by_key(marts.dim_well(spark, golden_dir), "api_well_number")
    expected = {
        A: (2009, 2012, 525.0, 1500.5, 15.0, "IN", "OD", "Beta"),
        B: (2009, 2010, 20.0, 0.0, 0.0, "ZZ", "GD", "Delta"),
        C: (2010, 2010, 0.0, 14.0, 6.0, "AC", None, "Foxtrot"),
        D: (2010, 2012, 0.0, 0.0, 198.0, "TA", "GD", "India"),
    }
    for well, values in expected.items():
        r = dw[well]
        got = (r.first_year, r.last_year, r.lifetime_oil_bbl, r.lifetime_gas_mcf, r.lifetime_water_bbl,
               r.well_status_code, r.well_type_code, r.company_name)
        assert got == values
    assert dw[B].well_status_desc == "Unknown / Not Applicable"
    assert dw[C].well_type_desc == "Unknown / Other"
    import hashlib

    assert dw[A].well_sk == hashlib.md5(A.encode()).hexdigest()


def test_null_key_group_keeps_measures_without_attributes(spark):
    from petrofold.plans.marts import dedup_rows

    rows = [(None, "h", "AC", "GD", "X", "c", "t", "f", "p", "n", 5, 1.0, 2.0, 3.0, 2010, None)]
    stage = spark.createDataFrame(rows, marts.STAGE_SCHEMA)
    r = dedup_rows(stage).first()
    assert r.oil_produced_bbl == 3.0 and r.records_aggregated == 1
    assert r.well_status_code is None and r.company_name is None
