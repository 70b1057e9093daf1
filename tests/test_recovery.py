"""What must survive a damaged file, a restart with other settings, or odd values."""

import datetime as dt
from pathlib import Path

from petrofold.operators.cleaning import narrow_numeric, whole_number_flags
from petrofold.plans.models import forecast_trend_model_yearly
from petrofold.plans.publish import read_with_snapshot
from petrofold.session import work_path


def test_snapshot_survives_a_damaged_part_file(spark, tmp_path):
    table, snapshot = str(tmp_path / "t"), str(tmp_path / "s")
    df = spark.range(100).selectExpr("id", "lpad(id, 5, '0') AS code").repartition(4)
    df.write.parquet(table)
    want = sorted(map(tuple, df.collect()))
    for _ in range(3):
        assert sorted(map(tuple, read_with_snapshot(spark, table, snapshot, df.schema).collect())) == want
    part = sorted(Path(table).glob("part-*"))[-1]
    part.write_bytes(b"PAR1 deliberately damaged for this test PAR1")
    Path(table, f".{part.name}.crc").unlink(missing_ok=True)
    for _ in range(2):
        assert sorted(map(tuple, read_with_snapshot(spark, table, snapshot, df.schema).collect())) == want


def test_whole_numbers_beyond_bigint_stay(spark):
    df = spark.createDataFrame([(1e30, 2.0), (3.0, None)], "a double, b double")
    flags = df.agg(*[e.alias(c) for c, e in whole_number_flags(df.columns).items()]).first().asDict()
    out = narrow_numeric(df, flags)
    assert dict(out.dtypes) == {"a": "double", "b": "bigint"}
    assert {r.a for r in out.collect()} == {1e30, 3.0}


def test_trend_forecasts_the_years_after_as_of(spark, data_root):
    out = forecast_trend_model_yearly(spark, f"{data_root}/sf0.001", as_of=dt.date(2025, 6, 1)).toPandas()
    assert [d.year for d in sorted(out[out.is_forecast].ds)] == [2026, 2027, 2028, 2029, 2030]
    assert (out.yhat >= 0).all()


def test_work_path_of_a_store_address_ignores_the_working_folder(spark, tmp_path, monkeypatch):
    before = work_path(spark, "s3a://bucket/tables")
    monkeypatch.chdir(tmp_path)
    assert work_path(spark, "s3a://bucket/tables") == before
