"""Boundary values of the pricing, card, plate, registration, feedback and status rules.

Card numbers, names, emails and passwords below are made up for the tests.
"""

import json
import random
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import functions as F

import fixtures as fx
from bayline.functions.rules import stay_price
from bayline.operators import changes, pricing, validation
from bayline.sources import requests as rq
from bayline.sources import tables as T


def test_price_ladder(spark):
    df = spark.createDataFrame([(h,) for h in (7, 8, 11, 12, 23, 24)], "h int")
    got = [r[1] for r in df.select("h", stay_price(F.lit(Decimal("2.00")), F.col("h"))).orderBy("h").collect()]
    assert got == [Decimal(x) for x in ("14.00", "14.40", "19.80", "20.40", "39.10", "38.40")]


def test_booking_summary_works_back_from_the_total(spark):
    start = fx.at("00:00")
    rows = [(i, 1, 1, 1, 1, "A1", start, start + timedelta(hours=h), Decimal(total), "RES", "paid")
            for i, (h, total) in enumerate([(8, "14.40"), (12, "20.40"), (24, "38.40")])]
    res = spark.createDataFrame(rows, T.RESERVATIONS)
    got = sorted(tuple(r) for r in pricing.booking_summary(res, fx.spaces(spark)).select(
        "reservation_id", "effective_rate", "discount_amount", "hours_label").collect())
    assert got == [(0, Decimal("1.80"), Decimal("1.60"), "8 hours"), (1, Decimal("1.70"), Decimal("3.60"), "12 hours"),
                   (2, Decimal("1.60"), Decimal("9.60"), "24 hours")]


def _payments(spark, cards):
    reqs = [("POST", "/api/payment/process", {"reservation_id": 1, "card_number": number, "card_expiry": expiry,
                                              "card_cvv": cvv, "card_name": "A Person"})
            for number, expiry, cvv in cards]
    return rq.commands(fx.request_log(spark, reqs), rq.PAYMENT)


def test_luhn(spark):
    cards = [("4111 1111 1111 1111", "12/30", "123"), ("79927398713", "12/30", "123"), ("0", "12/30", "123"),
             ("1234 5678 9012 3456", "12/30", "123"), ("abc", "12/30", "123"), ("", "12/30", "123")]
    got = [r["failed_rule"] for r in validation.validate_payments(_payments(spark, cards)).orderBy("seq").collect()]
    assert got == [None, None, None, "luhn", "luhn", "luhn"]


def test_luhn_agrees_with_a_plain_implementation(spark):
    def luhn(digits):
        total = 0
        for i, ch in enumerate(reversed(digits)):
            d = int(ch) * (2 if i % 2 else 1)
            total += d - 9 if d > 9 else d
        return bool(digits) and total % 10 == 0

    rnd = random.Random(7)
    numbers = ["".join(rnd.choice("0123456789") for _ in range(rnd.randint(1, 19))) for _ in range(300)]
    got = [r["valid"] for r in validation.validate_payments(
        _payments(spark, [(n, "12/30", "123") for n in numbers])).orderBy("seq").collect()]
    assert got == [luhn(n) for n in numbers]


def test_strict_formats(spark):
    cards = [("0", "99/99", "123"), ("0", "1/25", "123"), ("0", "12/30", "1234"), ("0", "12/30", "12")]
    got = [r["failed_rule"] for r in validation.validate_payments(_payments(spark, cards), strict=True)
           .orderBy("seq").collect()]
    assert got == [None, "expiry", None, "cvv"]


def test_normalize_cards(spark):
    cards = [("4111111111111111999", "1225", "12a345"), ("41-11", "12", "1"), ("x", "123456", "")]
    got = [tuple(r)[1:] for r in validation.normalize_cards(_payments(spark, cards)).orderBy("seq").collect()]
    assert got == [("4111 1111 1111 1111", "12/25", "1234"), ("4111", "12", "1"), ("", "12/34", "")]


def test_clean_plates(spark):
    df = spark.createDataFrame([(1, 1, "ab12 cde", None), (2, 1, "ab-12", None), (3, 1, "a", None),
                                (4, 1, "ABCDEFGHI", None), (5, 1, "  zö  9 ", None)], T.VEHICLES)
    got = [tuple(r)[1:] for r in validation.clean_plates(df).orderBy("vehicle_id").collect()]
    assert got == [("AB12 CDE", True), ("AB12", True), ("A", False), ("ABCDEFGHI", False), ("Z 9", True)]


def _registration(first, last, password, confirm=None, plate="AB12 CDE"):
    return ("POST", "/api/auth/register", {
        "firstName": first, "lastName": last, "phone": "07000000000", "email": f"{first}@example.test",
        "password": password, "confirmPassword": password if confirm is None else confirm,
        "licensePlate": plate, "mailingList": True})


def test_registration_rules(spark):
    log = fx.request_log(spark, [
        _registration("Ann", "Lee", "Abcdef1!"), _registration("Ann", "Lee", "Abcdef1_"),
        _registration("Ann", "Lee", "Abcde1!"), _registration("O'Neil", "Lee", "Abcdef1!"),
        _registration("Zoë", "Lee", "Abcdef1!"), _registration("Ann", "Lee", "Abcdef1!", "other"),
        _registration("Ann", "Lee", "Abcdef1!", plate="  ")])
    got = {r["seq"]: r for r in validation.registration_flags(rq.commands(log, rq.REGISTER)).collect()}
    assert got[1]["valid"] and not got[2]["pw_special"] and not got[3]["pw_length"]
    assert not got[4]["names_ok"] and not got[5]["names_ok"]
    assert not got[6]["passwords_match"] and not got[7]["has_plate"]
    assert [got[i]["valid"] for i in range(1, 8)] == [True] + [False] * 6


def test_feedback_rules(spark):
    log = fx.request_log(spark, [
        ("POST", "/api/feedback", {"email": "a@b.c", "message": "x" * 49}),
        ("POST", "/api/feedback", {"email": "a@b.c", "message": "x" * 50}),
        ("POST", "/api/feedback", {"email": "a@b", "message": "x" * 50}),
        ("POST", "/api/feedback", {"email": "  a@b.c \n", "message": "\n  " + "x" * 50 + "  "}),
        ("POST", "/api/feedback", {"email": "", "message": "x" * 50}),
    ])
    got = [r["failed_rule"] for r in validation.validate_feedback(rq.commands(log, rq.FEEDBACK)).orderBy("seq")
           .collect()]
    assert got == ["message_length", None, "email", None, "required"]


def test_registration_keys_compete_serially(spark):
    log = fx.request_log(spark, [
        _reg_with("e1@example.test", "P1"), _reg_with("e2@example.test", "p1"), _reg_with("E2@example.test", "P2")])
    change = changes.register_users(fx.users(spark), fx.vehicles(spark), rq.commands(log, rq.REGISTER), fx.AS_OF)
    got = [r["outcome"] for r in change.outcomes.orderBy("seq").collect()]
    assert got == ["registered", "plate_taken", "registered"]


def _reg_with(email, plate):
    return ("POST", "/api/auth/register", {
        "firstName": "Ann", "lastName": "Lee", "phone": "07000000000", "email": email, "password": "Abcdef1!",
        "confirmPassword": "Abcdef1!", "licensePlate": plate, "mailingList": False})


def test_location_actions(spark):
    log = fx.request_log(spark, [
        ("PUT", "/api/admin/locations/1/status", {"action": "close", "reason": "weather", "notes": "ice"}),
        ("PUT", "/api/admin/locations/2/status", {"action": "maintenance", "reason": "", "notes": ""}),
        ("PUT", "/api/admin/locations/4/status", {"action": "event", "reason": "", "notes": "gig"}),
        ("PUT", "/api/admin/locations/3/status", {"action": "weather", "reason": "", "notes": ""}),
        ("PUT", "/api/admin/locations/9/status", {"action": "open", "reason": "", "notes": ""}),
    ])
    cmds = rq.commands(log, rq.LOCATION_STATUS).withColumn("location_id", F.col("path_key"))
    change = changes.apply_location_actions(fx.locations(spark), cmds, fx.AS_OF)
    got = sorted(tuple(r) for r in change.outcomes.collect())
    assert got == [(1, True, "weather (ice)", 1), (2, True, "Maintenance: Scheduled maintenance", 2),
                   (4, False, "Event access only: gig", 3)]
    outcomes = sorted(tuple(r) for r in change.snapshots["request_outcomes"].collect())
    assert [o[2] for o in outcomes] == ["applied", "applied", "applied", "invalid", "no_match"]


def test_request_routes_and_types(spark):
    log = fx.request_log(spark, [
        ("POST", "/api/parking/sessions/PARK-AB12CD34/end", None),
        ("DELETE", "/api/vehicles/42", None),
        ("POST", "/api/vehicles", {"user_id": "12", "license_plate": "X"}),
        ("POST", "/api/vehicles", {"user_id": "twelve", "license_plate": "X"}),
        ("POST", "/api/vehicles", '{"user_id": 12, "lic'),
        ("POST", "/api/vehicles", json.dumps([1, 2])),
    ])
    got = [tuple(r)[2:] for r in rq.ingest_request_log(log).orderBy("seq").collect()]
    assert got == [("POST /api/parking/sessions/:ref/end", "PARK-AB12CD34", True, None),
                   ("DELETE /api/vehicles/:id", "42", True, None),
                   ("POST /api/vehicles", None, True, None),
                   ("POST /api/vehicles", None, False, "bad_type"),
                   ("POST /api/vehicles", None, False, "bad_json"),
                   ("POST /api/vehicles", None, False, "bad_json")]
