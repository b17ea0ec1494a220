"""Checking a batch against the key index finds what the full check gains from those rows."""

from datetime import datetime

import pytest

from bayline.operators.quality import check_constraints, check_new_rows, key_index, split_by_arrival
from bayline.sources.tables import CORE_TABLES, SCHEMAS, load_tables
from table_helpers import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_the_difference_of_two_full_checks(spark, folder):
    tables = load_tables(spark, data_dir(folder))
    before, new = split_by_arrival(tables, datetime(2024, 4, 1))
    # References of earlier rows to later ones are no matter of the new rows.
    want = {tuple(r) for r in check_constraints(tables).collect()} - {tuple(r) for r in check_constraints(before).collect()}
    got = [tuple(r) for r in check_new_rows(new, key_index(before)).collect()]
    assert len(got) == len(set(got)) > 50 and set(got) == want


def test_by_hand(spark):
    """Accounts and vehicles made up for this test."""
    def tables(users, vehicles):
        rows = {"users": [(i, "n", "0", mail, "h", kind, "No", None, None) for i, mail, kind in users],
                "driver_vehicles": [(v, u, p, None) for v, u, p in vehicles]}
        return {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in CORE_TABLES}

    index = key_index(tables([(1, "a@x.y", "driver"), (2, "b@x.y", "driver"), (3, "B@x.y", "driver"), (4, "d@x.y", "driver")],
                             [(10, 1, "AB1")]))
    new = tables([(5, "A@x.y", "driver"), (6, "b@X.y", "driver"), (7, None, "boss"), (4, "d@x.y", "driver"), (1, "e@x.y", "driver")],
                 [(11, 7, "ab1"), (12, 2, "CD2"), (13, 99, "EF3")])
    assert {tuple(r) for r in check_new_rows(new, index).collect()} == {
        ("users", "1", "unique_email"), ("users", "5", "unique_email"),       # the earlier row is told of too
        ("users", "6", "unique_email"),                                       # 2 and 3 clashed before
        ("users", "7", "not_null"), ("users", "7", "enum"), ("users", "1", "pk_duplicate"),
        ("driver_vehicles", "10", "unique_plate"), ("driver_vehicles", "11", "unique_plate"), ("driver_vehicles", "13", "fk")}
