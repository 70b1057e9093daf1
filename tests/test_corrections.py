"""Production corrected for repeated deliveries equals production built without them."""

import pandas as pd

from petrofold.plans import corrections, filings, marts
from petrofold.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.fixtures import golden_rows, write_tables

RELATIONS = {"dedup_well_years": marts.dedup_well_years, "build_dim_well": marts.dim_well, "build_fct_annual_production": marts.fct_annual_production}


def _published(spark, data_dir):
    now = corrections.corrected_marts(spark, data_dir)
    return {name: now.read(name).toPandas() for name in RELATIONS}


def test_the_corrected_marts_equal_marts_without_the_extra_rows(spark, sf01):
    changes = corrections.remove_redeliveries(spark, sf01).toPandas()
    raw = read_table(spark, sf01, "well_filings").toPandas()
    once = write_tables(sf01, raw.drop_duplicates([c for c in raw.columns if c != "received_at"]))
    for table in ("status_codes", "type_codes"):
        read_table(spark, sf01, table).toPandas().to_parquet(f"{once}/{table}.parquet")
    for name, rows in _published(spark, sf01).items():
        assert_same_rows(rows, RELATIONS[name](spark, once).toPandas())
    extra = filings.redelivered_files(spark, sf01).toPandas()
    assert len(changes) and (changes.records_before - changes.records_after).sum() == extra.extra_rows.sum()
    for name in ("oil", "gas", "water"):
        gone = (changes[f"{name}_before"] - changes[f"{name}_after"]).sum()
        assert abs(gone - extra[f"extra_{name}"].sum()) <= 1e-9 * max(1, changes[f"{name}_before"].sum())


def test_a_second_correction_changes_nothing(spark, sf001):
    rows = golden_rows()
    again = rows.loc[[0, 0, 3]].assign(received_at=pd.Timestamp(2014, 1, 1))
    data_dir = write_tables(sf001, pd.concat([rows, again]))
    found = sorted(map(tuple, corrections.remove_redeliveries(spark, data_dir).collect()))
    assert found == [
        ("31000000010000", 2009, 4, 2, 350.0, 150.0, 3600.5, 1200.5, 30.0, 10.0),
        ("31000000010000", 2012, 2, 1, 600.0, 300.0, 0.0, 0.0, 0.0, 0.0),
    ]
    now = corrections.corrected_marts(spark, data_dir)
    edition, before = now.edition(), _published(spark, data_dir)
    codes = marts.code_tables(spark, data_dir)
    assert corrections.correct_redeliveries(now, corrections.single_deliveries(spark, data_dir), *codes).isEmpty()
    assert now.edition() == edition
    for name, table in _published(spark, data_dir).items():
        assert_same_rows(table, before[name])
