"""Late deliveries and odd requests: nothing is lost, repeated, or fails a whole job."""

from datetime import datetime, timedelta

from bayline.operators import changes, validation
from bayline.sources import requests as rq
from bayline.sources.tables import REQUEST_LOG, USERS, VEHICLES
from bayline.streaming import ingest

NOON = datetime(2024, 6, 1, 12)


def log(spark, *bodies, path="/api/parking/sessions", method="POST", seq=1, day=0):
    rows = [(seq + i, NOON + timedelta(days=day), method, path, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, REQUEST_LOG)


def test_requests_delivered_newest_first_are_all_ingested_once(spark, tmp_path):
    for at, seq in enumerate((3, 2, 1, 2)):  # weeks apart, one delivered twice
        log(spark, "{}", seq=seq, day=30 * seq).write.parquet(f"{tmp_path}/in/{at}")
        ingest.write_ingest_batch(spark.read.parquet(f"{tmp_path}/in/{at}"), f"{tmp_path}/out", at)
    seqs = [r["seq"] for r in spark.read.parquet(f"{tmp_path}/out/requests").collect()]
    assert sorted(seqs) == [1, 2, 3]


def test_bodies_that_are_not_one_object_or_not_numbers_are_rejected(spark):
    bodies = ['{"duration": "2"}', '{"duration": 2} tail', '{"duration": "NaN"}', '[1]', '{"duration": "2d"}', "{}"]
    got = {r["seq"]: r["reject_reason"] for r in rq.ingest_request_log(log(spark, *bodies)).collect()}
    assert got == {1: None, 2: "bad_json", 3: "bad_type", 4: "bad_json", 5: "bad_type", 6: None}


def test_a_zero_start_time_is_missing(spark):
    fields = "seq long, user_id string, vehicle_id string, location_id string, start_time string, duration_hours string"
    rows = spark.createDataFrame([(1, "1", "1", "1", "0", "2"), (2, "1", "1", "1", "2024-06-01T10:00", "2")], fields)
    got = rows.select("seq", validation.booking_failure("booking").alias("failed")).collect()
    assert {r["seq"]: r["failed"] for r in got} == {1: "start_time", 2: None}


def test_an_id_too_long_for_a_number_matches_nobody(spark):
    users = spark.createDataFrame([], USERS)
    commands = spark.createDataFrame([(1, "9" * 20, "admin")], "seq long, user_id string, user_type string")
    assert [r["outcome"] for r in changes.set_user_types(users, commands, NOON).outcomes.collect()] == ["no_match"]


def test_first_users_of_an_empty_table_get_ids_of_their_own(spark):
    requests = spark.createDataFrame(
        [(i, "Ann", "Lee", f"a{i}@example.com", "1", f"P{i}", "true") for i in range(3)],  # made-up people
        "seq long, firstName string, lastName string, email string, phone string, licensePlate string, mailingList string")
    change = changes.register_users(spark.createDataFrame([], USERS), spark.createDataFrame([], VEHICLES), requests, NOON)
    rows = change.snapshots["users"].collect()
    assert sorted(r["user_id"] for r in rows) == [100000, 100001, 100002]
    assert all(r["password_hash"] for r in rows)
