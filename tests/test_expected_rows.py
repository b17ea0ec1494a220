"""Directory, car-park, booking and card jobs and bulk changes against rows written by hand.

All names, numbers and cards are made up for the tests.
"""

from decimal import Decimal

import pytest

import fixtures as fx
from bayline.operators import allocation, availability, changes, directory, feed, pricing, reports, validation
from bayline.sources import tables as T


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.fixture
def people(spark):
    names = [(7, "bob Stone", "b@x.test", "0711"), (8, "Ann Lee", "ann@x.test", "+44 7"), (9, "ann_e Ray", "Z@X.test", "0788"),
             (17, "Émile Roy", "e%1@x.test", "0799"), (20, "Ann Lee", "lee@x.test", "0700")]
    return spark.createDataFrame([(i, n, p, m, "secret-hash", "driver", "No", None, None) for i, n, m, p in names], T.USERS)


def test_directory_never_shows_password_hashes(people):
    listed = directory.list_users(people)
    assert sorted(listed.columns) == ["email", "full_name", "phone_number", "user_id", "user_type"]
    assert "secret-hash" not in str(listed.collect()) and listed.count() == 5


@pytest.mark.parametrize("term, found", [
    ("ANN", [8, 9, 20]), ("7", [7, 8, 9, 17, 20]), ("_", [9]), ("%", [17]), ("émile", [17]), (" lee", [8, 20]), ("", [7, 8, 9, 17, 20]),
    ("nobody", []), ("+44", [8])])
def test_search(people, term, found):
    assert sorted(r["user_id"] for r in directory.search_users(people, term).collect()) == found


def test_sorting_and_pages(people):
    keys = [("full_name", "asc"), ("email", "desc")]
    order = [20, 8, 9, 7, 17]                        # by code point: capitals, small letters, accented ones
    assert [r["user_id"] for r in directory.sort_users(people, keys).orderBy("position").collect()] == order
    pages = [rows(directory.paginate_users(people, "", keys, page, 2), "position", "user_id", "total_pages") for page in (1, 2, 3, 4)]
    assert pages == [[(1, 20, 3), (2, 8, 3)], [(3, 9, 3), (4, 7, 3)], [(5, 17, 3)], []]


def test_lookup_by_email(spark, people):
    keys = spark.createDataFrame([("z@x.TEST",), ("none@x.test",), ("z@x.TEST",)], "key string")
    assert rows(directory.lookup_users_by_email(people, keys), "key", "found", "user_id") == [
        ("none@x.test", False, None), ("z@x.TEST", True, 9)]


def test_vehicles_of_users(spark):
    keys = spark.createDataFrame([(100000,), (100000,), (100003,), (5,)], "user_id long")
    assert rows(directory.user_vehicles(fx.vehicles(spark), keys)) == [(100000, 1, "PLATE1"), (100003, 4, "PLATE4")]


def test_car_parks_by_name(spark):
    listed = {a: [r["label"] for r in availability.list_locations(fx.locations(spark), a).orderBy("position").collect()]
              for a in ("driver", "admin")}
    assert listed == {"driver": ["East (1002)", "North (1001)", "South (1003) - Temporarily unavailable", "West (1004)"],
                      "admin": ["East (1002)", "North (1001)", "South (1003) - Closed", "West (1004)"]}


def test_car_park_lookup(spark):
    keys = spark.createDataFrame([(1,), (3,), (9,), (1,)], "key long")
    found = [rows(availability.lookup_locations(fx.locations(spark), keys, only), "key", "found", "name") for only in (False, True)]
    assert found == [[(1, True, "North"), (3, True, "South"), (9, False, None)], [(1, True, "North"), (3, False, None), (9, False, None)]]


def test_booking_details(spark):
    got = pricing.reservation_details(fx.reservations(spark), fx.vehicles(spark), fx.locations(spark), fx.spaces(spark))
    assert rows(got) == [
        (1, "East", "PLATE1", "B1", fx.at("11:00"), 2, Decimal("5.00"), False, "paid"),
        (2, "North", "PLATE3", "A1", fx.at("10:00"), 2, Decimal("4.00"), False, "paid"),
        (3, "North", "PLATE4", "A2", fx.at("11:00"), 4, Decimal("8.00"), False, "unpaid")]


def test_free_bays_for_a_window(spark):
    """Bay 1 is booked from 10 to 12; unpaid bookings, stays and flags don't count."""
    requests = [(1, 1, fx.at("11:00"), Decimal("1.00"), False), (2, 1, fx.at("12:00"), Decimal("1.00"), False),
                (3, 1, fx.at("11:00"), Decimal("1.00"), True), (4, 2, fx.at("12:59"), Decimal("1.00"), None),
                (5, 1, fx.at("11:00"), Decimal("0.00"), False)]
    asked = spark.createDataFrame([(s, 100000, 1, loc, t, h, d) for s, loc, t, h, d in requests],
                                  "seq long, user_id long, vehicle_id long, location_id long, start_time timestamp_ntz, "
                                  "duration_hours decimal(6,2), needs_disabled boolean")
    got = allocation.free_spaces_for_window(asked, fx.spaces(spark), fx.reservations(spark))
    assert rows(got, "seq", "space_id") == [(1, 2), (1, 5), (2, 1), (2, 2), (2, 5), (3, 3)]


def test_saved_cards(spark):
    cards = [("1", 7, "Visa", "4242", "01/30", fx.at("08:00"), None), ("2", 7, None, "1111", "02/30", fx.at("08:00"), fx.at("12:00")),
             ("3", 8, "shop card", "2222", "03/30", fx.at("08:00"), fx.at("12:01")), ("4", 8, None, "3333", "04/30", fx.at("08:00"), None)]
    got = validation.saved_card_listing(spark.createDataFrame(cards, T.SAVED_CARDS), fx.AS_OF)
    assert rows(got) == [("1", 7, "**** **** **** 4242", "VISA", True, "01/30"),
                         ("3", 8, "**** **** **** 2222", "SHOP CARD", False, "03/30"),
                         ("4", 8, "**** **** **** 3333", "UNKNOWN", False, "04/30")]


def test_double_bookings_and_shared_references(spark):
    base = (100000, 1, 1)
    bookings = [(i, *base, bay, "A", fx.at(a), fx.at(b), None, ref, status) for i, bay, a, b, ref, status in [
        (1, 1, "08:00", "10:00", "X", "paid"), (2, 1, "09:15", "12:00", "Y", "paid"), (3, 1, "12:00", "13:00", "Y", "paid"),
        (4, 1, "08:00", "13:00", "Z", "unpaid"), (5, 2, "08:00", "13:00", "PARK-00000001", "paid")]]
    bookings = spark.createDataFrame(bookings, T.RESERVATIONS)
    assert rows(reports.double_booking_report(bookings)) == [(1, 1, 2, 45)]
    assert rows(reports.reference_collisions(fx.occupancy(spark), bookings)) == [("PARK-00000001", 2), ("Y", 2)]


def test_removing_vehicles(spark):
    keys = spark.createDataFrame([(1,), (4,), (5,), (5,), (77,), (None,)], "vehicle_id long")
    change = changes.remove_vehicles(fx.vehicles(spark), fx.occupancy(spark), fx.reservations(spark), keys)
    assert rows(change.outcomes) == [(1, "blocked"), (4, "blocked"), (5, "deleted"), (77, "no_match")]
    assert rows(change.snapshots["driver_vehicles"], "vehicle_id") == [(1,), (2,), (3,), (4,)]


def test_switching_car_parks(spark):
    commands = spark.createDataFrame(
        [(1, "1", False, "Ice"), (2, "3", False, "Late"), (3, "3", True, None), (4, "9", False, "?"), (5, "1", False, " Snow ")],
        "seq long, location_id string, enabled boolean, reason string")
    after = changes.set_locations_enabled(fx.locations(spark), commands, fx.AS_OF).snapshots["parking_locations"]
    assert rows(after, "location_id", "disabled", "disabled_reason") == [
        (1, True, " Snow "), (2, False, "Event access only"), (3, False, None), (4, False, None)]


def test_payments(spark):
    pay = lambda booking, number, name="A B": (booking, number, "11/30", "123", name)
    payments = spark.createDataFrame(
        [pay("3", "4111 1111 1111 1112"), pay("3", "4111 1111 1111 1111"), pay("1", "4111"), pay("9", "4111111111111111"),
         pay("x", "4111111111111111")],
        "reservation_id string, card_number string, card_expiry string, card_cvv string, card_name string")
    change = changes.apply_payments(fx.reservations(spark), payments)
    assert rows(change.outcomes) == [(1, "declined"), (3, "paid"), (9, "no_match")]
    assert rows(change.snapshots["parking_reservations"], "reservation_id", "payment_status") == [(1, "paid"), (2, "paid"), (3, "paid")]


def test_ending_sessions(spark):
    twice = fx.occupancy(spark).unionByName(fx.occupancy(spark).where("occupancy_id = 1"))         # delivered again
    refs = spark.createDataFrame([("PARK-00000001",), ("PARK-00000004",), ("PARK-404",), (None,)], "reference_number string")
    change = changes.end_sessions(twice, refs, fx.AS_OF)
    assert rows(change.outcomes) == [("PARK-00000001", "ended", fx.AS_OF), ("PARK-00000004", "no_match", None), ("PARK-404", "no_match", None)]
    assert {(r[0], r[1]) for r in rows(change.snapshots["parking_occupancy"], "occupancy_id", "time_out")} == {
        (1, fx.AS_OF), (2, None), (3, None), (4, fx.at("11:45:59", "2024-02-28"))}


def test_new_bays(spark):
    layout = spark.createDataFrame([(1, "P", 3), (2, "Q", 0), (3, "R", None), (4, "S", 1)], "location_id long, prefix string, n int")
    assert rows(changes.generate_spaces(layout), "location_id", "space_number", "special_type") == [
        (1, "P1", "standard"), (1, "P2", "standard"), (1, "P3", "standard"), (4, "S1", "standard")]


def test_merging_late_and_repeated_changes(spark):
    change = lambda seq, stay, out: (seq, "update" if out else "insert", fx.at("12:00"), fx.at("12:00"), stay, 1, 1, fx.at("10:00"), out,
                                     "paid", None, f"R{stay}")
    feed_rows = [change(5, 1, fx.at("11:30")), change(4, 1, None), change(5, 1, fx.at("11:30")), change(6, 90, None)]
    merged = feed.merge_stay_changes(fx.occupancy(spark), spark.createDataFrame(feed_rows, T.STAY_CHANGES))
    assert rows(merged, "occupancy_id", "time_out") == [
        (1, fx.at("11:30")), (2, None), (3, None), (4, fx.at("11:45:59", "2024-02-28")), (90, None)]
