"""Linked accounts, similar plates and differences between extracts against plain versions and hand-made rows."""

import random
from datetime import datetime

import duckdb

from bayline.operators.accounts import apply_changes, linked_accounts, similar_plates, snapshot_changes
from bayline.sources.tables import read_table
from table_helpers import data_dir

USER = "user_id long, email string"
VEHICLE = "vehicle_id long, user_id long, license_plate string"
TRIP = "reservation_id long, user_id long, vehicle_id long"


def grouped_by_union_find(users, vehicles, trips):
    """user -> (lowest user of the group, accounts, vehicles)"""
    parent = {u: u for u, _ in users}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    holders = {}
    letters = lambda plate: "".join(c for c in plate.upper() if c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")
    owner = {v: u for v, u, _ in vehicles}
    hubs = ([(("mail", e.lower()), u) for u, e in users] + [(("plate", letters(p)), u) for _, u, p in vehicles if letters(p)]
            + [(("car", v), u) for _, u, v in trips if owner.get(v) in parent]
            + [(("car", v), u) for v, u, _ in vehicles])
    for hub, user in hubs:
        if user in parent:
            a, b = find(holders.setdefault(hub, user)), find(user)
            parent[max(a, b)] = min(a, b)
    roots = {u: find(u) for u in parent}
    accounts, cars = {}, {}
    for u, r in roots.items():
        accounts[r] = accounts.get(r, 0) + 1
    for v, u, _ in vehicles:
        if u in roots:
            cars.setdefault(roots[u], set()).add(v)
    return {u: (r, accounts[r], len(cars.get(r, ()))) for u, r in roots.items()}


def test_linked_accounts_by_hand(spark):
    users = [(1, "a@x.y"), (2, "A@X.y"), (3, "c@x.y"), (4, "d@x.y"), (5, "e@x.y"), (6, "f@x.y"), (7, "g@x.y")]
    vehicles = [(10, 2, "AB 1"), (11, 3, "a-b1"), (12, 4, "--"), (13, 5, "é"), (14, 99, "AB1"), (15, 6, "Q 9")]
    trips = [(1, 4, 15), (2, 5, 14), (3, 98, 15), (4, 7, 404)]       # 14's owner and 98 have no account
    got = linked_accounts(spark.createDataFrame(users, USER), spark.createDataFrame(vehicles, VEHICLE),
                          spark.createDataFrame(trips, TRIP)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {
        1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 4: (4, 2, 2), 6: (4, 2, 2), 5: (5, 1, 1), 7: (7, 1, 0)}


def test_one_vehicle_shared_by_thousands(spark):
    users = [(i, f"u{i}@x.y") for i in range(1, 6001)]
    vehicles = [(1, 3000, "VISITOR")] + [(i, i, f"P{i}") for i in range(2, 50)]
    trips = [(i, i, 1) for i in range(2, 5001)]
    got = linked_accounts(spark.createDataFrame(users, USER), spark.createDataFrame(vehicles, VEHICLE),
                          spark.createDataFrame(trips, TRIP)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == grouped_by_union_find(users, vehicles, trips)


def test_linked_accounts_on_the_shipped_tables(spark):
    from bayline.plans import queries
    root = data_dir("sf0.01")
    tables = [duckdb.sql(f"SELECT {columns} FROM '{root}/{name}.parquet'").fetchall() for name, columns in (
        ("users", "user_id, email"), ("driver_vehicles", "vehicle_id, user_id, license_plate"),
        ("parking_reservations", "reservation_id, user_id, vehicle_id"))]
    assert {r[0]: tuple(r)[1:] for r in queries.linked_accounts(spark, root).collect()} == grouped_by_union_find(*tables)


def test_similar_plates_equal_all_pairs(spark):
    rng = random.Random(1)
    rows = [(i, rng.randrange(60), "".join(rng.choice("AB1") for _ in range(rng.randrange(0, 7)))) for i in range(300)]
    rows += [(400, 1, "ab12 cde"), (401, 1, "AB12-CDF"), (402, 2, "AB12CDE"), (403, 3, "BA12CDE")]
    plates = {}
    for vehicle, user, plate in rows:
        plates.setdefault(plate.upper().replace(" ", "").replace("-", ""), []).append((vehicle, user))
    plates.pop("", None)

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    want = {(a, b, len(plates[a]), len(plates[b]), bool({u for _, u in plates[a]} & {u for _, u in plates[b]}))
            for a in plates for b in plates if a < b and one_apart(a, b)}
    got = similar_plates(spark.createDataFrame(rows, VEHICLE)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_changes_turn_the_earlier_extract_into_the_later(spark):
    for folder in ("sf0.01", "odd"):
        old, new = (read_table(spark, data_dir(folder), name) for name in ("previous_users", "users"))
        after = apply_changes(old, snapshot_changes(old, new, "user_id"), "user_id")
        assert after.exceptAll(new).count() == 0 and new.exceptAll(after).count() == 0


def test_changes_by_hand(spark):
    schema = "k long, name string, seen timestamp_ntz"
    t = datetime(2024, 1, 1)
    old = spark.createDataFrame([(1, "a", t), (2, "b", None), (3, None, t), (4, "d", t), (5, None, None)], schema)
    new = spark.createDataFrame([(1, "a ", t), (2, "b", t), (3, "c", None), (5, None, None), (6, None, t)], schema)
    got = {r["k"]: (r["change"], r["changed_columns"], r["name"]) for r in snapshot_changes(old, new, "k").collect()}
    assert got == {1: ("update", ["name"], "a "), 2: ("update", ["seen"], "b"), 3: ("update", ["name", "seen"], "c"),
                   4: ("delete", None, None), 6: ("insert", None, None)}
