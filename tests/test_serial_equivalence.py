"""Bulk jobs whose requests compete for unique values equal a one-at-a-time replay.

Requests are random draws from small pools of made-up emails, plates and
owners, so clashes and chains of clashes are frequent.
"""

import random

import pytest

import fixtures as fx
from bayline.operators import changes
from bayline.sources import requests as rq

EMAILS = ["a@x.test", "A@x.test", "b@x.test", "c@x.test", "user1@example.test", "d@x.test"]
PLATES = ["P1", "p1", "P2", "P3", "PLATE2", "p4 ", "P5"]


def serial_register(requests, emails, plates):
    emails, plates, out = set(emails), set(plates), []
    for email, plate in requests:
        e, p = email.strip().lower(), plate.strip().lower()
        if not email.strip() or not plate.strip():
            out.append("invalid")
        elif e in emails:
            out.append("email_taken")
        elif p in plates:
            out.append("plate_taken")
        else:
            emails.add(e)
            plates.add(p)
            out.append("registered")
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_register_users_equals_serial_replay(spark, seed):
    rnd = random.Random(seed)
    draws = [(rnd.choice(EMAILS + [""]), rnd.choice(PLATES)) for _ in range(40)]
    log = fx.request_log(spark, [("POST", "/api/auth/register", {
        "firstName": "Ann", "lastName": "Lee", "phone": "07000000000", "email": e, "password": "Abcdef1!",
        "confirmPassword": "Abcdef1!", "licensePlate": p, "mailingList": False}) for e, p in draws])
    users, vehicles = fx.users(spark), fx.vehicles(spark)
    change = changes.register_users(users, vehicles, rq.commands(log, rq.REGISTER), fx.AS_OF)
    got = [r["outcome"] for r in change.outcomes.orderBy("seq").collect()]
    want = serial_register(draws, {r[0].lower() for r in users.select("email").collect()},
                           {r[0].lower() for r in vehicles.select("license_plate").collect()})
    assert got == want
    new_users = change.snapshots["users"].count() - users.count()
    new_vehicles = change.snapshots["driver_vehicles"].count() - vehicles.count()
    assert new_users == new_vehicles == want.count("registered")


def serial_add(requests, known, held, plates, limit):
    held, plates, out = dict(held), set(plates), []
    for user, plate in requests:
        p = plate.strip().lower()
        if user is None or not plate.strip():
            out.append("invalid")
        elif user not in known:
            out.append("unknown_user")
        elif p in plates:
            out.append("plate_taken")
        elif held.get(user, 0) >= limit:
            out.append("limit_reached")
        else:
            plates.add(p)
            held[user] = held.get(user, 0) + 1
            out.append("added")
    return out


@pytest.mark.parametrize("seed", [4, 5, 6])
def test_add_vehicles_equals_serial_replay(spark, seed):
    rnd = random.Random(seed)
    owners = [100000, 100001, 100002, 424242, None]
    draws = [(rnd.choice(owners), rnd.choice(PLATES + [f"Q{i}" for i in range(8)])) for _ in range(40)]
    log = fx.request_log(spark, [("POST", "/api/vehicles", {"user_id": u, "license_plate": p}) for u, p in draws])
    users, vehicles = fx.users(spark), fx.vehicles(spark)
    change = changes.add_vehicles(vehicles, users, rq.commands(log, rq.ADD_VEHICLE), fx.AS_OF, limit=3)
    got = [r["outcome"] for r in change.outcomes.orderBy("seq").collect()]
    held = {r[0]: r[1] for r in vehicles.groupBy("user_id").count().collect()}
    want = serial_add(draws, {r[0] for r in users.select("user_id").collect()}, held,
                      {r[0].lower() for r in vehicles.select("license_plate").collect()}, 3)
    assert got == want
    assert change.snapshots["driver_vehicles"].count() - vehicles.count() == want.count("added")
