"""Work that must not grow faster than the reports: what is shuffled, stored and kept in memory."""

import contextlib
import io

import pytest

from petrofold.operators import dedup
from petrofold.plans import analysis, corrections, filings, marts, rules, selective
from petrofold.sources.tables import read_table
from tests.fixtures import golden_rows, write_tables


@pytest.fixture
def data_dir(spark, sf001):
    """Invented reports, too many for any broadcast that Spark would choose by itself."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield write_tables(sf001, golden_rows())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        df.explain()
    return text.getvalue()


@pytest.mark.parametrize("job", [marts.stage_filings, rules.accepted_filings, analysis.well_attribute_drift, analysis.well_operator_changes, marts.dedup_well_years, analysis.status_transitions])
def test_report_rows_are_not_shuffled_to_meet_the_accepted_files(spark, data_dir, job):
    found = plan(job(spark, data_dir))
    assert "BroadcastHashJoin" in found and "SortMergeJoin" not in found


def test_a_selective_refresh_does_not_shuffle_report_rows(spark, data_dir):
    staged = plan(selective._stage({name: read_table(spark, data_dir, name) for name in selective.REPORTS}))
    assert "BroadcastHashJoin" in staged and "SortMergeJoin" not in staged


def test_type_curves_clean_the_reports_once(spark, data_dir):
    curves = analysis.type_curve_by_formation(spark, data_dir)
    assert not [f for f in curves.inputFiles() if "well_filings" in f]
    assert {(r.producing_formation, r.age, r.wells, r.median_oil) for r in curves.collect()} == {
        ("Shale", 0, 2, 85.0), ("Shale", 1, 1, 75.0), ("Shale", 3, 1, 300.0)
    }


def test_repeated_deliveries_are_folded_once(spark, data_dir):
    assert plan(corrections.single_deliveries(spark, data_dir)).count("FileScan parquet") == 1


def test_partial_aggregates_hold_each_attribute_once(spark):
    partials = marts.well_year_partials(spark.createDataFrame([], marts.STAGE_SCHEMA))
    assert [f.name for f in partials.schema["_best"].dataType if f.dataType.typeName() == "string"] == marts.ATTRS


def test_well_years_read_twice_are_stored_as_columns(spark, data_dir):
    files = marts.stored_well_years(spark, data_dir).inputFiles()
    assert files and all(f.endswith(".parquet") and "/stored/" in f for f in files)


def test_comparing_repeated_reports_multiplies_no_rows(spark, data_dir):
    found = filings.conflicting_duplicate_reports(spark, data_dir)
    assert "Expand" not in plan(found)
    assert {(r.api_well_number[-5], r.reporting_year, r.rows, r.status_values, r.company_values, r.months_values) for r in found.collect()} == {
        ("1", 2009, 2, 2, 2, 2), ("3", 2010, 2, 2, 2, 1), ("4", 2010, 2, 2, 2, 1)
    }


def test_histograms_of_volumes_sort_no_reports(spark, data_dir):
    years = marts.current_well_years(spark, data_dir, ["months_in_production", *marts.MEASURES])
    assert "HashAggregate" in plan(years) and "Sort" not in plan(years)
    assert set(analysis.stored_well_years(spark, data_dir, marts.MEASURES).columns) == set(marts.MEASURES)


@pytest.mark.parametrize("job", [analysis.well_operator_changes, analysis.status_transitions])
def test_changes_between_years_carry_no_other_attributes(spark, data_dir, job):
    sorted_rows = [line for line in plan(job(spark, data_dir)).splitlines() if "SortAggregate" in line]
    assert sorted_rows and not any("new_georeferenced_column" in line or "producing_formation" in line for line in sorted_rows)


def test_chosen_columns_hold_the_same_values(spark, sf001):
    stage = marts.stage_filings(spark, sf001).cache()
    whole = marts.dedup_rows(stage)
    for columns in ([*marts.KEY, "well_status_code"], [*marts.KEY, "company_name"], [*marts.KEY, "oil_produced_bbl"], [*marts.KEY, "well_name", "town"]):
        some = marts.dedup_rows(stage, columns)
        assert sorted(some.collect(), key=str) == sorted(whole.select(columns).collect(), key=str)


def test_attributes_travel_as_one_text(spark):
    """Made-up values, with the characters that part them, sort as the separate columns do."""
    texts = [None, "", "a", "a\0", "a\0\1", "a\0\0b", "a\1", "ab", "\0", "0", "1", "é"]
    rows = [(i % 7, i % 2, texts[i * 5 % 12], texts[i // 12]) for i in range(144)]
    df = spark.createDataFrame(rows, "key long, n long, first string, second string")
    found = dedup.pick_representative(df, ["key"], [dedup.desc("n")], ["first", "second"])
    place = lambda text: (text is None, (text or "").encode())
    best = {k: min((r for r in rows if r[0] == k), key=lambda r: (-r[1], place(r[2]), place(r[3]))) for k in range(7)}
    assert {r.key: (r.first, r.second) for r in found.collect()} == {k: r[2:] for k, r in best.items()}
    assert "_n_first" not in plan(found)
