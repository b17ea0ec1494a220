"""Broken rules of the schema, where one value is shared by many rows."""

from bayline.operators.quality import check_constraints
from bayline.sources.tables import CORE_TABLES
from table_helpers import rows


def test_stays_are_not_sorted_by_vehicle_to_check_their_keys(spark):
    tables = {name: rows(spark, name) for name in CORE_TABLES}
    tables["driver_vehicles"] = rows(spark, "driver_vehicles", (1, None, "AB12 CDE"), (1, None, "AB12 CDE"), (2, None, "ab12 cde"))
    tables["parking_occupancy"] = rows(spark, "parking_occupancy", *[(n, None, 1) for n in range(50)], (50, None, 9), (7, None, 2), (8, None, 1))
    found = check_constraints(tables)
    keys = {tuple(r) for r in found.where("rule <> 'not_null'").collect()}
    assert keys == {("driver_vehicles", "1", "unique_plate"), ("driver_vehicles", "2", "unique_plate"),
                    ("parking_occupancy", "50", "fk"), ("parking_occupancy", "7", "pk_duplicate")}
    assert "SortMergeJoin [vehicle_id" not in found._jdf.queryExecution().toString()
