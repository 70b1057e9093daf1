"""Physical plans: no Python in the core chain, pre-aggregation before shuffles,
broadcast lookups, pruned scans and year partition pruning."""

from pyspark.sql import functions as F

from petrofold.plans import analysis, marts, publish


def _formatted(df) -> str:
    import io
    from contextlib import redirect_stdout

    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_core_chain_has_no_python(spark, sf01):
    for df in [marts.dedup_well_years(spark, sf01), marts.dim_well(spark, sf01), analysis.totals_by_year(spark, sf01)]:
        text = _formatted(df)
        assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_dedup_pre_aggregates_before_its_shuffle(spark, sf01):
    text = _formatted(marts.dedup_well_years(spark, sf01))
    assert "Window" not in text
    assert "partial_" in text


def test_code_labels_are_broadcast(spark, sf01):
    text = _formatted(marts.dim_well(spark, sf01))
    assert text.count("BroadcastHashJoin") >= 2


def test_totals_scan_reads_only_needed_columns(spark, sf01):
    text = _formatted(analysis.totals_by_year(spark, sf01))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas
    for line in schemas:
        assert "well_name" not in line and "new_georeferenced_column" not in line


def test_year_filter_prunes_partitions(spark, sf01):
    publish.write_fct_by_year(spark, sf01)
    from petrofold.session import work_path

    df = spark.read.parquet(work_path(spark, sf01, "marts", "fct_by_year")).where(F.col("reporting_year") == 2010)
    text = _formatted(df)
    assert "PartitionFilters: [isnotnull(reporting_year" in text and "= 2010" in text
