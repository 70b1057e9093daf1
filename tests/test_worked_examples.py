"""Jobs over the small invented report table, against rows worked out by hand."""

import datetime as dt
import math

import pandas as pd
import pytest

from petrofold.plans import analysis, attributes, filings, forecasts, ingest, marts, publish
from tests.fixtures import golden_rows, write_tables

A, B, C, D = "31000000010000", "31000000020000", "31000000030000", "31000000040000"


@pytest.fixture(scope="module")
def data_dir(spark, sf001):
    out = write_tables(sf001, golden_rows())
    publish.refresh_marts(spark, out, fail_on_error=False)
    return out


ARRIVED = dt.datetime(2013, 3, 1)
EXPECTED = {
    # Codes that the contract doesn't list.
    ingest.check_allowed_sets: {("well_status_code", "ZZ", 1), ("well_status_code", "SI", 1), ("well_status_code", "TA", 1)},
    filings.late_arrivals_by_year: {(2009, 3, 1, 3, ARRIVED), (2010, 6, 1, 6, ARRIVED), (2012, 2, 1, 0, ARRIVED)},
    forecasts.forecast_naive: {(A, 2013, 300), (B, 2011, 20), (C, 2011, 0), (D, 2013, 0)},
    forecasts.forecast_moving_average: {(A, 2013, 175, 3), (B, 2011, 10, 2), (C, 2011, 0, 1), (D, 2013, 0, 2)},
    forecasts.forecast_backtest: {("naive", 0, None, None), ("moving_average", 0, None, None)},
    analysis.operator_share_by_year: {
        ("Beta", 2009, 150, 1, 1), (None, 2009, 0, 0, 2),
        ("Gamma", 2010, 75, 75 / 95, 1), ("Delta", 2010, 20, 20 / 95, 2), ("Foxtrot", 2010, 0, 0, 3), ("Hotel", 2010, 0, 0, 3),
        ("Gamma", 2012, 300, 1, 1), ("India", 2012, 0, 0, 2),
    },
    analysis.well_year_gaps: {(A, 2011), (D, 2011)},
    analysis.status_transitions: {("IN", "AC", 1, 1), ("AC", "PA", 1, 1), ("VP", "ZZ", 1, 1), ("SI", "TA", 1, 1)},
    analysis.well_operator_changes: {(A, 2010, "Beta", "Gamma"), (D, 2012, "Hotel", "India")},
    analysis.cumulative_production_by_well: {
        (A, 2009, 150, 1200.5, 10), (A, 2010, 225, 1500.5, 15), (A, 2012, 525, 1500.5, 15),
        (B, 2009, 0, 0, 0), (B, 2010, 20, 0, 0), (C, 2010, 0, 14, 6), (D, 2010, 0, 0, 99), (D, 2012, 0, 0, 198),
    },
    analysis.cohort_production_by_age: {
        (2009, 0, 2, 150, 75), (2009, 1, 2, 95, 47.5), (2009, 3, 1, 300, 300), (2010, 0, 2, 0, 0), (2010, 2, 1, 0, 0),
    },
    analysis.type_curve_by_formation: {("Shale", 0, 2, 85, 85), ("Shale", 1, 1, 75, 75), ("Shale", 3, 1, 300, 300)},
    analysis.new_wells_per_year: {(2009, 2, 0), (2010, 2, 2), (2012, 0, 2)},
    analysis.wells_by_status_per_year: {
        (2009, "IN", "Inactive", 1), (2009, "VP", "Voided Permit", 1),
        (2010, "AC", "Active", 2), (2010, "ZZ", "Unknown / Not Applicable", 1), (2010, "SI", "Shut in", 1),
        (2012, "PA", "Plugged & Abandoned", 1), (2012, "TA", "Temporarily abandoned", 1),
    },
    analysis.county_production_by_year: {
        ("North", 2009, 2, 150, 1200.5, 10), ("North", 2010, 2, 95, 300, 5), ("North", 2012, 1, 300, 0, 0),
        ("South", 2010, 2, 0, 14, 105), ("South", 2012, 1, 0, 0, 99),
    },
    analysis.county_top_wells: {("North", 1, A, 525), ("North", 2, B, 20), ("South", 1, C, 0), ("South", 2, D, 0)},
    analysis.top_wells_by_lifetime_oil: {(A, 525), (B, 20), (C, 0), (D, 0)},
    analysis.plugged_then_producing: set(),
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows(spark, data_dir, job):
    rows = [tuple(r) for r in job(spark, data_dir).collect()]
    assert len(rows) == len(EXPECTED[job]) and set(rows) == EXPECTED[job]


def test_attribute_rules(spark, data_dir):
    """Well A's two reports of 2009 tie on counts, so more months win; well C's tie on months too, so the smaller text wins."""
    fields = ("well_status_code", "well_type_code", "company_name", "well_name")

    def picked(job, key):
        return {tuple(r[k] for k in key): tuple(r[f] for f in fields) for r in job(spark, data_dir).collect()}

    frequent = picked(attributes.most_frequent_attributes, ("api_well_number", "reporting_year"))
    assert frequent[A, 2009] == ("IN", "OD", "Beta", "A-1") and frequent[C, 2010] == ("AC", "GD", "Echo", "C-1")
    first = picked(attributes.first_non_null_attributes, ("api_well_number", "reporting_year"))
    assert first[A, 2009] == ("IN", "OD", "Beta", "A-1") and first[C, 2010] == ("AC", "GD", "Foxtrot", "C-1")
    latest = picked(attributes.latest_non_null_attributes, ("api_well_number", "last_year"))
    assert latest[A, 2012] == ("PA", "OD", "Gamma", "A-1") and latest[C, 2010] == ("AC", None, "Foxtrot", "C-1")


def test_gate_and_restatements(spark, sf001):
    """A later file restates one well-year; a file with a negative volume and one without a well number are turned away."""
    first = golden_rows()
    later, negative, no_well = first[4 - 2 : 5 - 2].copy(), first[:2].copy(), first[:2].copy()
    later[["source_file", "oil_produced_bbl"]] = ["later_2014.csv", "80"]
    later["received_at"] = dt.datetime(2014, 3, 1)
    negative[["source_file", "reporting_year"]] = ["negative.csv", "2015"]
    negative.loc[1, "gas_produced_mcf"] = "-3"
    no_well[["source_file", "reporting_year"]] = ["no_well.csv", "2016"]
    no_well.loc[0, "api_well_number"] = None
    data_dir = write_tables(sf001, pd.concat([first, later, negative, no_well]))
    report = {tuple(r) for r in ingest.ingest_filings(spark, data_dir).collect()}
    assert report == {
        ("golden_2013.csv", 11, 0, 0, 7, True),
        ("later_2014.csv", 1, 0, 0, 1, True),
        ("negative.csv", 2, 0, 1, 2, False),
        ("no_well.csv", 2, 1, 0, 0, False),
    }
    assert ingest.raw_table(spark, data_dir).count() == 12
    restated = [tuple(r) for r in filings.restated_well_years(spark, data_dir).collect()]
    assert restated == [(A, 2010, 2, dt.datetime(2013, 3, 1), dt.datetime(2014, 3, 1), 75.0, 80.0)]


def test_decline_rate_of_the_only_well_with_three_producing_years(spark, data_dir):
    # ln(oil) is ln(150), less ln 2, plus ln 2 in the years 0, 1 and 3: a slope of 3/7 ln 2.
    (fit,) = forecasts.decline_rate_by_well(spark, data_dir).collect()
    assert (fit.api_well_number, fit.points) == (A, 3)
    assert fit.decline_rate == pytest.approx(-3 / 7 * math.log(2)) and fit.qi == pytest.approx(150 * 2 ** (-4 / 7))


def test_strict_load_rejects_the_file_that_repeats_a_well_year(spark, sf001):
    rows = golden_rows()
    once = rows.drop_duplicates(["api_well_number", "reporting_year"]).assign(source_file="once.csv")
    data_dir = write_tables(sf001, pd.concat([rows, once]))
    report = {r.source_file: r.accepted for r in ingest.ingest_filings_strict(spark, data_dir).collect()}
    assert report == {"golden_2013.csv": False, "once.csv": True}
    assert ingest.raw_table(spark, data_dir).count() == len(once)


def test_exports_hold_the_rows_they_report(spark, data_dir):
    # Eight well-years of four wells in three years.
    found = {r.export: r.rows for r in publish.export_eda_outputs(spark, data_dir).collect()}
    assert found == {"snapshot": 8, "missingness": len(marts.WELL_YEAR_COLUMNS), "totals_by_year": 3, "top20_wells_oil": 4, "oil_yearly_series": 3}
