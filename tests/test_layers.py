"""Relations in named layers: where they are found, and that they follow their inputs."""

import datetime as dt

import pytest
from petrofold.sources.layers import describe_relations, layer_name, publish_table, publish_view


@pytest.mark.parametrize("declared, found", [(" raw ", "RAW"), ("Marts", "MARTS"), (None, "STAGING"), ("  ", "STAGING")])
def test_layer_names(declared, found):
    assert layer_name(declared) == found


def test_a_name_can_change_from_table_to_view_and_back(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t"))
    publish_table(spark, "numbers", str(tmp_path / "t"), "try_out")
    assert publish_view(spark, "numbers", "SELECT 'a' AS letter", " Try_out").collect()[0].letter == "a"
    publish_table(spark, "numbers", str(tmp_path / "t"), "TRY_OUT")
    assert [tuple(r) for r in describe_relations(spark, [("try_out", "numbers")]).collect()] == [("TRY_OUT", "numbers", "table", "id", 1, "bigint", 3)]
