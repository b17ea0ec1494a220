"""Registrations and vehicle additions over the shipped tables equal a plain one-at-a-time replay."""

import pytest

from bayline.operators import changes
from bayline.plans.queries import AS_OF
from bayline.sources import requests as rq
from bayline.sources.tables import read_table
from table_helpers import data_dir


def _trim(v):
    return v.strip() if v is not None else None


def _as_long(v):
    try:
        return int(v)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_registrations(spark, folder):
    root = data_dir(folder)
    users, vehicles = read_table(spark, root, "users"), read_table(spark, root, "driver_vehicles")
    reqs = rq.commands(read_table(spark, root, "request_log"), rq.REGISTER)
    got = {r["seq"]: r["outcome"] for r in changes.register_users(users, vehicles, reqs, AS_OF).outcomes.collect()}
    emails = {r[0].lower() for r in users.select("email").collect()}
    plates = {r[0].lower() for r in vehicles.select("license_plate").collect()}
    want = {}
    for r in sorted(reqs.collect(), key=lambda r: r["seq"]):
        fields = [_trim(r[f]) for f in ("firstName", "lastName", "email", "phone", "licensePlate")]
        if any(not f for f in fields):
            want[r["seq"]] = "invalid"
            continue
        e, p = fields[2].lower(), fields[4].lower()
        if e in emails:
            want[r["seq"]] = "email_taken"
        elif p in plates:
            want[r["seq"]] = "plate_taken"
        else:
            emails.add(e)
            plates.add(p)
            want[r["seq"]] = "registered"
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vehicle_additions(spark, folder):
    root = data_dir(folder)
    users, vehicles = read_table(spark, root, "users"), read_table(spark, root, "driver_vehicles")
    reqs = rq.commands(read_table(spark, root, "request_log"), rq.ADD_VEHICLE)
    got = {r["seq"]: r["outcome"] for r in changes.add_vehicles(vehicles, users, reqs, AS_OF).outcomes.collect()}
    known = {r[0] for r in users.select("user_id").collect()}
    plates = {r[0].lower() for r in vehicles.select("license_plate").collect()}
    held = {}
    for r in vehicles.select("user_id").collect():
        held[r[0]] = held.get(r[0], 0) + 1
    want = {}
    for r in sorted(reqs.collect(), key=lambda r: r["seq"]):
        plate = _trim(r["license_plate"])
        if not r["user_id"] or not plate:
            want[r["seq"]] = "invalid"
        elif _as_long(r["user_id"]) not in known:
            want[r["seq"]] = "unknown_user"
        elif plate.lower() in plates:
            want[r["seq"]] = "plate_taken"
        elif held.get(_as_long(r["user_id"]), 0) >= 4:
            want[r["seq"]] = "limit_reached"
        else:
            plates.add(plate.lower())
            held[_as_long(r["user_id"])] = held.get(_as_long(r["user_id"]), 0) + 1
            want[r["seq"]] = "added"
    assert got == want
