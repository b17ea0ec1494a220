"""A small hand-made car park world (all names and values are made up for the tests).

Times without a date fall on 2024-03-01; ``AS_OF`` is noon that day.
"""

import json
from datetime import datetime
from decimal import Decimal

from bayline.sources import tables as T

AS_OF = datetime(2024, 3, 1, 12, 0, 0)


def at(hhmmss: str, day: str = "2024-03-01") -> datetime:
    return datetime.fromisoformat(f"{day} {hhmmss}")


def users(spark):
    rows = [(100000 + i, f"User {i}", f"0700000000{i}", f"user{i}@example.test", "hash", "driver", "No",
             at("00:00", "2024-01-01"), None) for i in range(5)]
    return spark.createDataFrame(rows, T.USERS)


def vehicles(spark):
    rows = [(i, 100000 + i - 1, f"PLATE{i}", at("00:00", "2024-01-01")) for i in range(1, 6)]
    return spark.createDataFrame(rows, T.VEHICLES)


def feedback(spark):
    rows = [(1, 100004, "user4@example.test", "made-up message", "new", at("00:00", "2024-02-01"), None)]
    return spark.createDataFrame(rows, T.FEEDBACK)


def locations(spark):
    rows = [
        (1, "North", "1001", 4, False, None, Decimal("2.00"), 24, at("00:00", "2024-01-01"), None),
        (2, "East", "1002", 40, False, "Event access only", Decimal("2.50"), 12, at("00:00", "2024-01-01"), None),
        (3, "South", "1003", 2, True, "Maintenance: Event: Gala.", Decimal("2.00"), 24, at("00:00", "2024-01-01"),
         None),
        (4, "West", "1004", 0, False, None, Decimal("2.00"), 24, at("00:00", "2024-01-01"), None),
    ]
    return spark.createDataFrame(rows, T.LOCATIONS)


def spaces(spark):
    rows = [
        (1, 1, "A1", False, False, None, "standard"),
        (2, 1, "A2", False, True, None, "standard"),
        (3, 1, "A3", False, False, None, "disabled"),
        (4, 1, "A4", True, False, None, "standard"),
        (5, 1, "A5", False, False, None, "electric"),
        (6, 2, "B1", False, False, None, "standard"),
        (7, 2, "B2", False, False, None, None),
        (8, 3, "C1", False, False, None, "standard"),
    ]
    return spark.createDataFrame(rows, T.SPACES)


def occupancy(spark):
    rows = [
        (1, 1, 1, at("10:00:30"), None, "paid", Decimal("4.00"), "PARK-00000001"),
        (2, 1, 2, at("09:00", "2024-02-29"), None, "paid", Decimal("2.00"), "PARK-00000002"),
        (3, 4, 1, at("08:00"), None, "paid", Decimal("0.00"), "PARK-00000003"),
        (4, 6, 2, at("09:00", "2024-02-28"), at("11:45:59", "2024-02-28"), "paid", Decimal("7.50"), "PARK-00000004"),
    ]
    return spark.createDataFrame(rows, T.OCCUPANCY)


def reservations(spark):
    rows = [
        (1, 100000, 1, 2, 6, "B1", at("11:00"), at("13:00"), Decimal("5.00"), "RES-00000001", "paid"),
        (2, 100002, 3, 1, 1, "A1", at("10:00"), at("12:00"), Decimal("4.00"), "RES-00000002", "paid"),
        (3, 100003, 4, 1, 2, "A2", at("11:00"), at("15:00"), Decimal("8.00"), "RES-00000003", "unpaid"),
    ]
    return spark.createDataFrame(rows, T.RESERVATIONS)


def request_log(spark, requests):
    """A request log from (method, path, body) triples; dict bodies become JSON text."""
    rows = []
    for i, (method, path, body) in enumerate(requests, start=1):
        text = json.dumps(body) if isinstance(body, dict) else body
        rows.append((i, at("12:00"), method, path, text))
    return spark.createDataFrame(rows, T.REQUEST_LOG)
