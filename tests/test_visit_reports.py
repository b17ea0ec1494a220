"""Overstays, no-shows and use of bays against rows worked out by hand."""

from datetime import datetime

from bayline.operators.reports import bay_utilisation, booking_no_shows, repeat_overstayers

STAY = "space_id long, vehicle_id long, time_in timestamp_ntz, time_out timestamp_ntz"


def at(day, hour, minute=0):
    return datetime(2024, 5, day, hour, minute)


def spaces(spark):
    return spark.createDataFrame([(7, 1), (8, 2), (9, 2)], "space_id long, location_id long")


def test_repeat_overstayers(spark):
    stays = spark.createDataFrame(
        [(1, 7, 5, at(1, 8), at(1, 11)), (1, 7, 5, at(1, 8), at(1, 11)),   # an hour late, delivered twice
         (2, 7, 5, at(2, 8), None),                                        # open: half an hour late
         (3, 7, 6, at(1, 8), at(1, 10)), (4, 7, 6, at(2, 7), at(2, 10)),   # one ends exactly when due
         (5, 8, 6, at(1, 8), at(3, 8)),                                    # no maximum stay
         (6, 7, 77, at(1, 0), at(1, 3)), (7, 7, 77, at(1, 4), at(1, 7))],  # unknown vehicle
        "occupancy_id long, " + STAY)
    parks = spark.createDataFrame([(1, 2), (2, None)], "location_id long, max_stay_hours int")
    vehicles = spark.createDataFrame([(5, "AB 1"), (6, "CD 2")], "vehicle_id long, license_plate string")
    got = {tuple(r) for r in repeat_overstayers(stays, spaces(spark), parks, vehicles, at(2, 10, 30)).collect()}
    assert got == {(5, "AB 1", 2, 1.5), (77, None, 2, 2.0)}


def test_booking_no_shows(spark):
    rows = [(1, 5, 1, at(1, 22), at(2, 2), "paid"),     # used the next day
            (2, 5, 1, at(3, 8), at(3, 10), "paid"),     # came a minute late
            (3, 5, 1, at(4, 8), at(4, 10), "paid"),     # came to another car park
            (4, 5, 1, at(5, 8), at(5, 10), "unpaid"),
            (5, 5, 1, at(9, 8), at(9, 12), "paid"),     # not over yet
            (6, 5, 1, at(6, 8), at(6, 10), "paid")]     # a walk-in at the last moment
    bookings = spark.createDataFrame(
        [(r, 50, v, loc, a, b, s, None) for r, v, loc, a, b, s in rows],
        "reservation_id long, user_id long, vehicle_id long, location_id long, start_time timestamp_ntz, "
        "end_time timestamp_ntz, payment_status string, amount_paid decimal(10,2)")
    walk_ins = spark.createDataFrame([(7, 5, at(6, 10), None)], STAY)
    booked = spark.createDataFrame([(7, 5, at(2, 1), None), (7, 5, at(3, 10, 1), None), (8, 5, at(4, 9), None)], STAY)
    got = booking_no_shows(bookings, walk_ins, booked, spaces(spark), at(9, 10))
    assert sorted(r["reservation_id"] for r in got.collect()) == [2, 3]


def test_bay_utilisation(spark):
    walk_ins = spark.createDataFrame(
        [(7, 1, at(1, 8), at(1, 9, 30)), (7, 1, at(1, 8, 15), at(1, 8, 45)), (7, 1, at(1, 9), at(1, 10)),
         (7, 2, at(1, 12), at(1, 11)),                                     # left before it came
         (8, 3, at(2, 22), None), (8, 4, at(2, 23), None)], STAY)
    booked = spark.createDataFrame([(7, 1, at(1, 23, 30), at(2, 0, 30))], STAY)
    got = {(r["space_id"], r["hour"]): r for r in bay_utilisation(walk_ins, booked, spaces(spark)).collect()}
    assert len(got) == 72
    assert {k: r["share"] for k, r in got.items() if r["share"]} == {
        (7, 8): 0.5, (7, 9): 0.5, (7, 23): 0.25, (7, 0): 0.25, (8, 22): 0.5, (8, 23): 0.5}
    assert {k[0] for k, r in got.items() if r["never_used"]} == {9}


def test_bay_utilisation_without_stays(spark):
    none = spark.createDataFrame([], STAY)
    assert all(r["never_used"] and r["share"] == 0 for r in bay_utilisation(none, none, spaces(spark)).collect())
