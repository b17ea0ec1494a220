"""The request-log replay writes every chunk once and resumes after the last finished one."""

import tempfile
import time
from datetime import datetime

from pyspark.sql import functions as F

from bayline.operators import changes
from bayline.plans import replay
from bayline.sources import requests
from bayline.sources.tables import SCHEMAS, load_tables, read_table
from table_helpers import data_dir, normalize, spark_rows


def test_replay_resumes_without_applying_a_chunk_twice(spark):
    root = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="replay-") + "/out"
    log = read_table(spark, root, "request_log")
    first = replay.replay_request_log(spark, load_tables(spark, root), log, folder)
    got = normalize(spark_rows(first))
    assert first.count() == log.select("seq").distinct().count()
    start = time.time()
    again = replay.replay_request_log(spark, load_tables(spark, root), log, folder)
    assert normalize(spark_rows(again)) == got
    assert time.time() - start < 30
    assert spark.read.parquet(f"{folder}/done").count() == 1
    users = spark.read.parquet(f"{folder}/chunk=0/users")
    assert users.groupBy("user_id").count().filter(F.col("count") > 1).count() == 0


def test_bookings_see_the_car_park_as_it_was_when_they_came(spark):
    """Requests made up for this test: bookings before, between and after a closure and a reopening."""
    t = load_tables(spark, data_dir("sf0.001"))
    park = t["parking_locations"].filter(~F.col("disabled")).agg(F.min("location_id")).first()[0]
    booking = ('{"user_id": 100001, "vehicle_id": 50, "location_id": %d, "start_time": "2024-09-01T10:00:00.000Z", '
               '"duration_hours": 2, "needs_disabled": false}' % park)
    admin = f"/api/admin/locations/{park}"
    far = 3 * changes.SEQ_RANGE  # bookings long after the last change on their car park
    rows = [(1, "POST", "/api/parking/reservations", booking),
            (2, "PUT", f"{admin}/disable", '{"reason": "Flood"}'),
            (3, "POST", "/api/parking/reservations", booking),
            (4, "PUT", f"{admin}/enable", None),
            (5, "POST", "/api/parking/reservations", booking),
            (6, "PUT", f"{admin}/status", '{"action": "close", "reason": "Works"}'),
            (far, "POST", "/api/parking/reservations", booking)]
    at = datetime(2024, 7, 1)
    log = spark.createDataFrame([(seq, at, *rest) for seq, *rest in rows], SCHEMAS["request_log"])
    after, outcomes = replay.apply_chunk(t, log, at)
    booked = {r.seq: r.outcome for r in outcomes.filter(F.col("route") == requests.BOOKING).collect()}
    assert booked == {1: "created", 3: "location_unavailable", 5: "created", far: "location_unavailable"}
    last = after["parking_locations"].filter(F.col("location_id") == park).first()
    assert (last.disabled, last.disabled_reason) == (True, "Works")


def test_secrets_are_not_stored_and_stays_begin_when_requested(spark):
    """Requests, card number and passwords are made up for this test."""
    t = load_tables(spark, data_dir("sf0.001"))
    open_stay = t["parking_occupancy"].filter("time_out IS NULL").select("reference_number").first()[0]
    bay = t["parking_spaces"].filter("is_disabled = false AND special_type = 'standard'").first()
    booking = t["parking_reservations"].filter("payment_status = 'unpaid'").first()["reservation_id"]
    vehicle = t["driver_vehicles"].first()
    card, password = "4111111111111111", "Secret-word-1"
    arrived, left = datetime(2024, 7, 2, 8, 15), datetime(2024, 7, 2, 9, 45)
    rows = [(1, arrived, "POST", "/api/payment/process", '{"reservation_id": %d, "card_number": "%s", "card_expiry": "11/30", '
             '"card_cvv": "987", "card_name": "A B"}' % (booking, card)),
            (2, arrived, "POST", "/api/auth/register", '{"firstName": "A", "lastName": "B", "phone": "1", "email": "new@x.y", '
             '"password": "%s", "confirmPassword": "%s", "licensePlate": "NEW 123"}' % (password, password)),
            (3, arrived, "POST", "/api/parking/sessions", '{"user_id": %d, "vehicle_id": %d, "location_id": %d, "duration": 2, '
             '"amount_paid": 4}' % (vehicle["user_id"], vehicle["vehicle_id"], bay["location_id"])),
            (4, left, "POST", f"/api/parking/sessions/{open_stay}/end", None)]
    log = spark.createDataFrame(rows, SCHEMAS["request_log"])
    parsed = requests.without_secrets(requests.classify(log))
    kept = str(parsed.collect())
    assert card not in kept and password not in kept and "987" not in kept and "new@x.y" in kept
    after, outcomes = replay.apply_chunk(t, log, datetime(2024, 8, 1))
    assert {r["seq"]: r["outcome"] for r in outcomes.collect()} == {1: "paid", 2: "registered", 3: "started", 4: "ended"}
    stays = after["parking_occupancy"]
    assert [r[0] for r in stays.filter(F.col("reference_number") == open_stay).select("time_out").distinct().collect()] == [left]
    high = t["parking_occupancy"].agg(F.max("occupancy_id")).first()[0]
    assert [r[0] for r in stays.filter(F.col("occupancy_id") > high).select("time_in").collect()] == [arrived]
