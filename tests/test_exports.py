"""Exports read back unchanged."""

from bayline.plans import queries
from table_helpers import data_dir


def test_json_export_keeps_nulls_and_values(spark):
    root = data_dir("odd")
    back = queries.export_json(spark, root)
    table = spark.read.parquet(f"{root}/parking_locations.parquet")
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
