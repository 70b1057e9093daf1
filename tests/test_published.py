"""Analysis jobs reuse published marts only while their inputs are unchanged."""

import os
import time

from petrofold.plans import analysis, publish
from petrofold.plans.published import is_current
from tests.fixtures import golden_rows, write_tables


def test_reuse_follows_the_inputs(spark, sf001):
    data_dir = write_tables(sf001, golden_rows())
    assert not is_current(spark, data_dir)
    publish.refresh_marts(spark, data_dir, fail_on_error=False)
    assert is_current(spark, data_dir)
    files = analysis.totals_by_year(spark, data_dir).inputFiles()
    assert files and all("/marts/dedup_well_years/" in f for f in files)
    before = {r.reporting_year: r.oil_produced_bbl for r in analysis.totals_by_year(spark, data_dir).collect()}
    assert before == {2009: 150.0, 2010: 95.0, 2012: 300.0}

    rows = golden_rows()
    rows = rows[rows.reporting_year != "2012"]
    time.sleep(1.1)
    changed = write_tables(sf001, rows)
    os.replace(os.path.join(changed, "well_filings.parquet"), os.path.join(data_dir, "well_filings.parquet"))
    assert not is_current(spark, data_dir)
    after = {r.reporting_year: r.oil_produced_bbl for r in analysis.totals_by_year(spark, data_dir).collect()}
    assert after == {2009: 150.0, 2010: 95.0}
