"""Rebooking, the fewest bays and the bookings of stays against plain loops and rows made by hand."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from bayline.operators import allocation
from bayline.operators.changes import create_reservations
from bayline.operators.rebooking import Timetable, fewest_bays_plan, match_booked_stays, rebook_double_bookings
from table_helpers import data_dir, rows

NOW = datetime(2024, 7, 1)
BOOKING = ("reservation_id long, location_id long, space_id long, space_number string, start_time timestamp_ntz, "
           "end_time timestamp_ntz, payment_status string")
BAY = "space_id long, location_id long, space_number string, is_disabled boolean, special_type string"


def rebooked_one_by_one(bookings, bays, now):
    """(id, old bay, new bay) by the plain rule: settle every booking in turn."""
    clash = lambda a, b: a[2] == b[2] and a[5] > b[4] and a[4] < b[5]
    paid = sorted(b for b in bookings if b[6] == "paid")
    settled = [b for b in paid if b[4] <= now]
    left = []
    for b in paid:
        if b[4] > now:
            (left if any(clash(b, s) for s in settled) else settled).append(b)
    moved = []
    kind = {bay[0]: None if bay[4] is None else bay[4] == "disabled" for bay in bays}
    for b in left:
        place = None
        for bay in sorted(bays):
            moved_there = (*b[:2], bay[0], *b[3:])
            if (bay[1] == b[1] and bay[3] is False and kind.get(b[2]) is not None and kind[bay[0]] == kind[b[2]]
                    and not any(clash(moved_there, s) for s in settled)):
                place = bay[0]
                settled.append(moved_there)
                break
        moved.append((b[0], b[2], place))
    return sorted(moved)


def crowded_car_parks(seed=3):
    """Invented bays and far too many bookings for them; odd bays and unknown ones included."""
    rng = random.Random(seed)
    bays = [(i, 1 + i % 2, f"A{i}", rng.choice([False] * 6 + [True, None]),
             rng.choice(["standard", "electric", "disabled", None])) for i in range(1, 25)]
    bookings = []
    for i in range(1, 500):
        start = NOW + timedelta(minutes=15 * rng.randrange(-60, 900))
        bay = rng.choice(bays + [(99, 1, "?", False, None)])
        location = bay[1] if rng.random() < 0.95 else 1
        bookings.append((i, location, bay[0], bay[2], start, start + timedelta(minutes=30 * rng.randrange(1, 40)),
                         rng.choice(["paid", "paid", "unpaid", None])))
    return bookings, bays


def test_rebooking_equals_settling_one_by_one(spark):
    bookings, bays = crowded_car_parks()
    want = rebooked_one_by_one(bookings, bays, NOW)
    assert any(w[2] is None for w in want) and any(w[2] for w in want)
    change = rebook_double_bookings(spark.createDataFrame(bookings, BOOKING), spark.createDataFrame(bays, BAY), NOW)
    got = sorted((r["reservation_id"], r["old_space_id"], r["new_space_id"]) for r in change.outcomes.collect())
    assert got == want
    moved = {w[0]: w[2] for w in want if w[2]}
    after = {r["reservation_id"]: (r["space_id"], r["space_number"]) for r in change.snapshots["parking_reservations"].collect()}
    assert after == {b[0]: (moved[b[0]], f"A{moved[b[0]]}") if b[0] in moved else (b[2], b[3]) for b in bookings}


def test_rebooking_on_the_shipped_tables(spark):
    from bayline.plans import queries
    root = data_dir("sf0.01")
    bookings = duckdb.sql("SELECT reservation_id, location_id, space_id, space_number, start_time, end_time, payment_status "
                          f"FROM '{root}/parking_reservations.parquet' WHERE end_time > '2024-07-01'").fetchall()
    bays = duckdb.sql("SELECT space_id, location_id, space_number, is_disabled, special_type "
                      f"FROM '{root}/parking_spaces.parquet'").fetchall()
    got = queries.rebook_double_bookings(spark, root).collect()
    assert sorted((r[0], r[1], r[2]) for r in got) == rebooked_one_by_one(bookings, bays, NOW)


def test_rebooking_without_bookings(spark):
    change = rebook_double_bookings(spark.createDataFrame([], BOOKING), spark.createDataFrame([], BAY), NOW)
    assert change.outcomes.count() == 0 and change.snapshots["parking_reservations"].count() == 0


def test_fewest_bays(spark):
    bookings, bays = crowded_car_parks(seed=5)
    bookings.append((600, 1, 1, "A1", NOW, NOW, "paid"))                       # lasts no time
    plan = fewest_bays_plan(spark.createDataFrame(bookings, BOOKING), spark.createDataFrame(bays, BAY)).collect()
    kind = {b[0]: b[4] == "disabled" for b in bays}
    times = {b[0]: b for b in bookings if b[6] == "paid" and b[5] > b[4]}
    assert sorted(r["reservation_id"] for r in plan) == sorted(times)
    groups = defaultdict(list)
    for r in plan:
        b = times[r["reservation_id"]]
        assert (r["location_id"], r["accessible"]) == (b[1], kind.get(b[2], False))
        groups[r["location_id"], r["accessible"]].append((b[4], b[5], r["bay_number"], r["bays_needed"]))
    for rows in groups.values():
        most = max(sum(s <= moment < e for s, e, _, _ in rows) for moment, _, _, _ in rows)
        assert {r[3] for r in rows} == {most} and all(1 <= r[2] <= most for r in rows)
        for a in rows:
            assert sum(a[2] == b[2] and a[1] > b[0] and a[0] < b[1] for b in rows) == 1    # only itself


def test_bookings_of_stays(spark):
    at = lambda hour, minute=0: datetime(2024, 5, 1, hour, minute)
    bays = spark.createDataFrame([(7, 1, "A7", False, None), (8, 1, "A8", False, None), (9, 2, "A9", False, None)], BAY)
    bookings = spark.createDataFrame(
        [(1, 5, 1, 7, at(8), at(12), "paid"), (2, 5, 1, 8, at(10), at(14), "paid"), (3, 5, 1, 7, at(10), at(14), "paid"),
         (4, 6, 1, 7, at(8), at(12), "unpaid"), (5, 7, 1, 7, at(20), at(20) + timedelta(hours=8), "paid")],
        "reservation_id long, vehicle_id long, location_id long, space_id long, start_time timestamp_ntz, "
        "end_time timestamp_ntz, payment_status string")
    next_day = datetime(2024, 5, 2, 3)
    stays = spark.createDataFrame(
        [(1, 7, 5, at(8), at(12, 5)), (1, 7, 5, at(8), at(12, 5)),     # delivered twice, 5 minutes over
         (2, 7, 5, at(10), at(11)),                                    # two fit and start together: the lower id
         (3, 9, 5, at(9), at(10)),                                     # another car park
         (4, 7, 6, at(9), None),                                       # not paid
         (5, 7, 7, next_day, None), (6, 7, 7, at(19, 59), at(21)),     # after midnight; too early
         (7, 99, 5, at(9), at(10))],                                   # unknown bay
        "booked_stay_id long, space_id long, vehicle_id long, time_in timestamp_ntz, time_out timestamp_ntz")
    got = {r[0]: tuple(r)[1:] for r in match_booked_stays(stays, bookings, bays).collect()}
    none = (None, None, None)
    assert got == {1: (1, True, 5), 2: (2, False, 0), 3: none, 4: none, 5: (5, True, None), 6: none, 7: none}


def test_search_for_a_bay_passes_over_full_ones_together():
    hour, table, looked_at = 3_600_000_000, Timetable(), []
    for bay in range(1000):
        table.offer(bay)
        table.settle(bay, 0, 5 * hour if bay < 999 else hour + 1)
    free = table.free
    table.free = lambda bay, *window: looked_at.append(bay) or free(bay, *window)
    assert table.first_free(2 * hour, 3 * hour) == 999
    assert table.first_free(hour, 2 * hour) is None and table.first_free(hour + 1, 2 * hour) == 999
    assert table.first_free(5 * hour, 6 * hour) == 0
    assert len(looked_at) == 4


def test_bays_booked_many_times_over_join_as_one_stretch(spark):
    # Bays -1, 62, 63 and 64 lie in three groups; all but the last are booked 200 times in the same hours.
    day = datetime(2024, 5, 1)
    spaces = rows(spark, "parking_spaces", *[(bay, 1, f"A{bay}", False, False, None, "standard") for bay in (-1, 62, 63, 64)])
    times = [(day + timedelta(minutes=n % 50), day + timedelta(hours=3, minutes=n % 40)) for n in range(200)]
    booked = [(200 * k + n, 1, 1, 1, bay, "A", *time, None, "R", "paid")
              for k, bay in enumerate((-1, 62, 63)) for n, time in enumerate(times)]
    reservations = rows(spark, "parking_reservations", *booked, (900, 1, 1, 1, 64, "A", day + timedelta(hours=1, minutes=10),
                                                                 day + timedelta(hours=1, minutes=20), None, "R", "paid"))
    bays = allocation._in_groups(allocation.qualifying_bays(spaces))
    assert allocation.taken_times(bays, reservations).count() <= 3 * 5 + 1

    windows = {1: (1, 0, "1.00"), 2: (1, 20, "1.00"), 3: (3, 39, "2.00"), 4: (3, 38, "0.50"), 5: (0, 0, "1.00")}
    reqs = spark.createDataFrame(
        [(seq, 1, 1, 1, day + timedelta(hours=h, minutes=m), Decimal(long), False) for seq, (h, m, long) in windows.items()],
        "seq long, user_id long, vehicle_id long, location_id long, start_time timestamp_ntz, duration_hours decimal(6,2), needs_disabled boolean")
    picked = {r[0]: r[1] for r in allocation.pick_reservation_space(reqs, spaces, reservations).collect()}
    assert picked == {1: None, 2: 64, 3: -1, 4: 64, 5: 64}
    free = allocation.free_spaces_for_window(reqs, spaces, reservations).collect()
    assert sorted(map(tuple, free)) == [(2, 64), (3, -1), (3, 62), (3, 63), (3, 64), (4, 64), (5, 64)]


def test_booking_requests_are_parsed_once(spark):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(seq):
        parsed.add(1)
        return seq

    spaces = rows(spark, "parking_spaces", (1, 1, "A1", False, False, None, "standard"))
    locations = rows(spark, "parking_locations", (1, "Park", "1000", 1, False, None, Decimal("2.00")))
    reqs = spark.createDataFrame(
        [(seq, 1, 1, 1 + seq % 2, NOW, Decimal("1.00"), False) for seq in range(6)],
        "seq long, user_id long, vehicle_id long, location_id long, start_time timestamp_ntz, duration_hours decimal(6,2), needs_disabled boolean")
    change = create_reservations(locations, spaces, rows(spark, "parking_reservations"), reqs.withColumn("seq", counted("seq")), NOW)
    assert sorted((r["seq"], r["outcome"]) for r in change.outcomes.collect()) == [
        (seq, "location_unavailable" if seq % 2 else "created") for seq in range(6)]
    assert parsed.value == 6
