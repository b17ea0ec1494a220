"""Expected results on the hand-made world in fixtures.py."""

from decimal import Decimal

from pyspark.sql import functions as F

import fixtures as fx
from bayline.operators import (allocation, availability, changes, directory, sessions)
from bayline.sources import requests as rq


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_status_board(spark):
    board = availability.location_status_board(fx.locations(spark), fx.spaces(spark), fx.occupancy(spark))
    assert rows(board, "name", "available_spaces", "occupancy_percentage", "status") == [
        ("East", 40, 0, "Open"), ("North", 2, 50, "Open"), ("South", 2, 0, "Closed"), ("West", 0, None, "Open")]


def test_availability_leaves_out_closed_car_parks(spark):
    avail = availability.location_availability(fx.locations(spark), fx.spaces(spark), fx.occupancy(spark))
    assert rows(avail, "location_id", "available_spaces") == [(1, 2), (2, 40), (4, 0)]


def test_status_labels(spark):
    labels = availability.location_status_labels(fx.locations(spark), fx.spaces(spark), fx.occupancy(spark))
    got = dict(rows(labels, "location_id", "label"))
    assert got[3] == "Event Only" and got[2] == "Open" and got[1] == "Open"
    avail = dict(rows(labels, "location_id", "availability"))
    assert avail[4] == "0 (N/A%)" and avail[1] == "2 (50%)"


def test_percentage_keeps_division_order(spark):
    df = spark.createDataFrame([(23, 40), (46, 80)], "occ long, total int")
    got = [r[0] for r in df.select(availability.occupancy_percentage(F.col("occ"), F.col("total"))).collect()]
    assert got == [57, 57]


def test_open_walk_ins_minutes_left(spark):
    walk = sessions.open_walk_ins(fx.occupancy(spark), fx.spaces(spark), fx.locations(spark), fx.vehicles(spark),
                                  fx.AS_OF)
    assert rows(walk, "occupancy_id", "remaining_minutes") == [(1, 1321), (2, 0), (3, 1200)]


def test_active_sessions(spark):
    cands = sessions.all_candidates(fx.occupancy(spark), fx.spaces(spark), fx.locations(spark), fx.vehicles(spark),
                                    fx.reservations(spark), fx.AS_OF)
    active = sessions.active_sessions(cands, fx.users(spark))
    assert rows(active, "user_id", "session_type", "session_id", "total_remaining_minutes") == [
        (100000, "reservation", 1, 60), (100001, "immediate", 2, 0), (100002, "reservation", 2, 0)]


def test_countdown_boundaries(spark):
    from bayline.functions.rules import countdown_level, countdown_text
    df = spark.createDataFrame([(7200,), (7199,), (3600,), (3599,), (0,)], "s long")
    got = rows(df.select("s", countdown_text(F.col("s")), countdown_level(F.col("s"))), "*")
    assert got == [(0, "00:00:00", "danger"), (3599, "00:59:59", "danger"), (3600, "01:00:00", "warning"),
                   (7199, "01:59:59", "warning"), (7200, "02:00:00", "normal")]


def test_countdown_stops_at_zero(spark):
    from datetime import timedelta
    df = spark.createDataFrame([(1, fx.AS_OF - timedelta(seconds=5)), (2, fx.AS_OF + timedelta(hours=100))],
                               "user_id long, end_time timestamp_ntz")
    got = rows(sessions.session_countdown(df, fx.AS_OF), "user_id", "seconds_left", "countdown", "level")
    assert got == [(1, 0, "00:00:00", "danger"), (2, 360000, "100:00:00", "normal")]


def test_delete_users(spark):
    keys = spark.createDataFrame([(100004,), (100001,), (999999,)], "user_id long")
    change = changes.delete_users(fx.users(spark), fx.vehicles(spark), fx.feedback(spark), fx.occupancy(spark),
                                  fx.reservations(spark), keys, fx.AS_OF)
    assert rows(change.outcomes, "*") == [(100001, "blocked", 0, 0), (100004, "deleted", 1, 1),
                                          (999999, "not_found", 0, 0)]
    assert rows(change.snapshots["feedback"], "feedback_id", "user_id") == [(1, None)]
    assert 5 not in [r[0] for r in change.snapshots["driver_vehicles"].select("vehicle_id").collect()]


BOOKING = "/api/parking/reservations"


def _booking(location, start, hours, accessible=False):
    return ("POST", BOOKING, {"user_id": 100001, "vehicle_id": 2, "location_id": location,
                              "start_time": f"2024-03-01T{start}:00", "duration_hours": hours,
                              "needs_disabled": accessible})


def test_create_reservations(spark):
    log = fx.request_log(spark, [
        _booking(1, "12:00", 2), _booking(1, "11:00", 2), _booking(1, "11:00", 8, True),
        _booking(2, "12:00", 1), _booking(3, "12:00", 1), _booking(1, "12:00", 2),
        ("POST", BOOKING, {"user_id": 100001, "vehicle_id": 2, "location_id": 1, "start_time": "2024-03-01T12:00:00",
                           "duration_hours": 0}),
        ("POST", BOOKING, '{"user_id": 100001, "vehicle_id": 2, "loc'),
    ])
    reqs = rq.typed_commands(log, rq.BOOKING)
    change = changes.create_reservations(fx.locations(spark), fx.spaces(spark), fx.reservations(spark), reqs,
                                         fx.AS_OF)
    got = rows(change.outcomes, "seq", "outcome", "space_id", "total_cost")
    assert got == [(1, "created", 1, Decimal("4.00")), (2, "created", 2, Decimal("4.00")),
                   (3, "created", 3, Decimal("14.40")), (4, "no_space", None, None),
                   (5, "location_unavailable", None, None), (6, "created", 1, Decimal("4.00")),
                   (7, "invalid", None, None), (8, "invalid", None, None)]
    snap = change.snapshots["parking_reservations"]
    new = snap.filter(F.col("reservation_id") > 3)
    assert new.count() == 4
    assert {r[0] for r in new.select("payment_status").collect()} == {"unpaid"}
    refs = [r[0] for r in snap.select("reference_number").collect()]
    assert len(refs) == len(set(refs)) and all(r.startswith("RES-") for r in refs)
    assert sorted(r[0] for r in new.select("reservation_id").collect()) == [4, 5, 6, 7]


WALK_IN = "/api/parking/sessions"


def _walk(location, accessible=False, vehicle=2):
    return ("POST", WALK_IN, {"user_id": 100001, "vehicle_id": vehicle, "location_id": location, "duration": 2,
                              "amount_paid": 4, "needs_disabled": accessible})


def test_start_sessions(spark):
    log = fx.request_log(spark, [_walk(1), _walk(1), _walk(1), _walk(1, True), _walk(2), _walk(2), _walk(3),
                                 _walk(1, vehicle=99)])
    reqs = rq.typed_commands(log, rq.WALK_IN)
    change = changes.start_sessions(fx.spaces(spark), fx.occupancy(spark), fx.vehicles(spark), reqs, fx.AS_OF)
    got = rows(change.outcomes, "seq", "outcome", "space_id")
    assert got == [(1, "started", 2), (2, "started", 5), (3, "no_space", None), (4, "started", 3),
                   (5, "started", 6), (6, "no_space", None), (7, "started", 8), (8, "unknown_vehicle", None)]
    snap = change.snapshots["parking_occupancy"]
    new = snap.filter(F.col("occupancy_id") > 4)
    assert rows(new, "occupancy_id", "space_id") == [(5, 2), (6, 5), (7, 3), (8, 6), (9, 8)]
    assert new.filter(F.col("time_out").isNotNull()).count() == 0


def test_pick_walk_in_never_gives_a_bay_twice(spark):
    log = fx.request_log(spark, [_walk(1) for _ in range(6)])
    picks = allocation.pick_walk_in_space(rq.typed_commands(log, rq.WALK_IN), fx.spaces(spark), fx.occupancy(spark))
    bays = [r["space_id"] for r in picks.collect() if r["space_id"] is not None]
    assert sorted(bays) == [2, 5]


def test_vehicle_quota(spark):
    q = directory.vehicle_quota(fx.users(spark), fx.vehicles(spark), limit=1)
    assert rows(q, "user_id", "vehicle_count", "at_limit")[0] == (100000, 1, True)


def test_lookup_users_by_id_flags_misses(spark):
    keys = spark.createDataFrame([(100001,), (100001,), (424242,)], "key long")
    got = rows(directory.lookup_users_by_id(fx.users(spark), keys), "key", "found", "user_id")
    assert got == [(100001, True, 100001), (424242, False, None)]


def test_set_user_types_by_email(spark):
    cmds = spark.createDataFrame([(1, "USER1@example.test", "admin"), (2, "user2@example.test", "boss"),
                                  (3, "nobody@example.test", "admin"), (4, "user1@example.test", "driver")],
                                 "seq long, email string, user_type string")
    change = changes.set_user_types(fx.users(spark), cmds, fx.AS_OF, by="email")
    assert rows(change.outcomes, "seq", "outcome", "final_type") == [
        (1, "applied", "driver"), (2, "invalid", "driver"), (3, "no_match", None), (4, "applied", "driver")]
