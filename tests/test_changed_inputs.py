"""What happens after an input has changed: in one session, in a refresh, and when it cannot be read."""

import os
import shutil

import pandas as pd
import pytest

from petrofold.plans import contract, ingest, publish, selective
from petrofold.sources.tables import overwrite_counted, read_table
from tests.fixtures import golden_rows, write_tables

TABLES = [*selective.REPORTS, "status_codes", "type_codes"]


@pytest.fixture
def data_dir(spark, sf001):
    return write_tables(sf001, golden_rows())


def inputs(spark, data_dir):
    return {t: read_table(spark, data_dir, t) for t in TABLES}


def test_ingest_keeps_whole_numbers_beyond_bigint(spark, sf001):
    rows = golden_rows()
    rows.loc[0, "oil_produced_bbl"] = "99999999999999999999"
    data_dir = write_tables(sf001, rows)
    ingest.ingest_filings(spark, data_dir)
    raw = ingest.raw_table(spark, data_dir)
    assert raw.agg({"oil_produced_bbl": "max"}).first()[0] == 1e20
    types = {r.column_name: (r.whole_only, r.chosen_type) for r in ingest.narrow_numeric_types(spark, data_dir).collect()}
    assert types["oil_produced_bbl"] == (True, "double") and types["reporting_year"] == (True, "bigint")


def test_a_new_null_token_counts_at_once(spark, data_dir):
    assert "Acme, Inc." not in contract.load_null_tokens(spark, data_dir)
    path = os.path.join(data_dir, "null_tokens.parquet")
    tokens = pd.concat([pd.read_parquet(path), pd.DataFrame([("Acme, Inc.", "contract")], columns=["token", "origin"])])
    tokens.to_parquet(path)
    assert "Acme, Inc." in contract.load_null_tokens(spark, data_dir)


def test_snapshot_stands_in_for_unreadable_inputs(spark, data_dir):
    want = sorted(map(str, publish.read_marts_with_snapshot(spark, data_dir).collect()))
    with open(os.path.join(data_dir, "well_filings.parquet"), "wb") as f:
        f.write(b"PAR1 deliberately damaged for this test PAR1")
    assert sorted(map(str, publish.read_marts_with_snapshot(spark, data_dir).collect())) == want


def test_rows_are_counted_while_written(spark, tmp_path):
    for n in (0, 1234):
        table, rows = overwrite_counted(spark.range(n).repartition(3), str(tmp_path / "t"))
        assert rows == n == table.count()


def test_only_affected_relations_are_rebuilt(spark, tmp_path, data_dir):
    first, report = selective.refresh_changed(spark, inputs(spark, data_dir), str(tmp_path))
    assert all(r.rebuilt and r.row_count == first[r.relation].count() for r in report.collect())
    files = {name: sorted(df.inputFiles()) for name, df in first.items()}
    changed = inputs(spark, data_dir)
    changed["status_codes"] = changed["status_codes"].where("status_code != 'AC'")
    changed["well_filings"] = changed["well_filings"].repartition(5)
    second, report = selective.refresh_changed(spark, changed, str(tmp_path))
    assert {r.relation for r in report.collect() if r.rebuilt} == {"status_codes", "build_dim_well"}
    assert {name for name, df in second.items() if sorted(df.inputFiles()) != files[name]} == {"status_codes", "build_dim_well"}
    assert second["build_dim_well"].where("well_status_desc = 'Active'").isEmpty()


def test_a_refresh_that_stopped_is_finished_by_the_next(spark, tmp_path, data_dir, monkeypatch):
    selective.refresh_changed(spark, inputs(spark, data_dir), str(tmp_path))
    fewer = inputs(spark, data_dir)
    fewer["well_filings"] = fewer["well_filings"].where("reporting_year != '2012'")
    with monkeypatch.context() as m:
        m.setattr(selective, "dim_well_rows", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            selective.refresh_changed(spark, fewer, str(tmp_path))
    now, report = selective.refresh_changed(spark, fewer, str(tmp_path))
    rebuilt = {r.relation for r in report.collect() if r.rebuilt}
    assert rebuilt == {"build_dim_well", "build_dim_year", "build_fct_annual_production"}
    assert now["build_dim_well"].agg({"last_year": "max"}).first()[0] == 2010
