"""Records held about accounts: who they belong to, and what must not be in them."""

import json
from datetime import datetime

from bayline.operators.personal_data import TABLES, account_documents, personal_records
from bayline.sources.tables import SCHEMAS

AT = datetime(2024, 5, 1, 12)


def rows(spark, name, *some):
    schema = SCHEMAS[name]
    return spark.createDataFrame([(*row, *[None] * (len(schema) - len(row))) for row in some], schema)


def test_records_and_documents(spark):
    # Accounts, passwords and cards are made up for this test.
    tables = {name: rows(spark, name) for name in TABLES}
    tables["users"] = rows(spark, "users", (1, "Ann", None, "Ann@x.test", "hash-a"), (2, "Bo", None, "ann@X.test", "hash-b"),
                           (3, "Cy", None, "cy@x.test", "hash-c"), (3, "Cy", None, "cy@x.test", "hash-c"))
    tables["previous_users"] = rows(spark, "previous_users", (1, "Anne", None, "a@x.test", "hash-o"), (9, "Gone"))
    tables["driver_vehicles"] = rows(spark, "driver_vehicles", (10, 3, "AB12 CDE"), (11, 9, "GONE"))
    tables["stay_changes"] = rows(spark, "stay_changes", (5, "insert", AT, AT, 70, 1, 10), (6, "insert", AT, AT, 71, 1, 11))
    tables["parking_reservations"] = rows(spark, "parking_reservations", (40, 3, 10))
    tables["feedback"] = rows(spark, "feedback", (7, 3, "ANN@x.test", "hello"), (8, None, "other@x.test", "hi"))
    bodies = ['{"user_id": "1", "nested": {"cardNumber": "4000"}}', '{"email": "CY@x.test", "password": "secret-1", "n": 1}',
              '{"reservation_id": 40, "card_number": "4111", "card_cvv": "987", "card_name": "C"}',
              '{"user_id": 3, "password": "secret-2"', '[{"user_id": 3}]', '{"user_id": 3.5}', None, '{"confirmPassword": "secret-3"}']
    tables["request_log"] = rows(spark, "request_log", *[
        (i, AT, "PUT", "/api/admin/users/2" if i >= 6 else "/x", body) for i, body in enumerate(bodies)], (0, AT, "PUT", "/x", bodies[0]))

    records = personal_records(tables).cache()
    assert sorted(tuple(r)[:3] for r in records.collect()) == sorted([
        (1, "users", "1"), (2, "users", "2"), (3, "users", "3"), (1, "previous_users", "1"), (3, "driver_vehicles", "10"),
        (3, "stay_changes", "5"), (3, "parking_reservations", "40"), (3, "feedback", "7"), (1, "feedback", "7"),
        (2, "feedback", "7"), (1, "request_log", "0"), (3, "request_log", "1"), (3, "request_log", "2"),
        (2, "request_log", "6"), (2, "request_log", "7")])
    text = "\n".join(r["record"] for r in records.collect())
    assert not any(secret in text for secret in ("hash-", "secret-", "4000", "4111", "987"))
    login = records.where("row_key = '1' AND table_name = 'request_log'").first()
    assert json.loads(login["record"])["body"] == {"email": "CY@x.test", "n": "1"}

    whole = account_documents(records).collect()
    assert sorted((d["user_id"], d["pages"], len(d["records"])) for d in whole) == [(1, 1, 4), (2, 1, 4), (3, 1, 7)]
    paged = account_documents(records, page_records=2).collect()
    assert sorted((d["user_id"], *r) for d in paged for r in d["records"]) == sorted(tuple(r) for r in records.collect())
    assert max(d["pages"] for d in paged) == 4 and all(1 <= d["page"] <= d["pages"] for d in paged)

    # Documents drop repeats themselves, so no earlier step has to send all records for that.
    raw = personal_records(tables, once=False)
    assert raw.count() > records.count()
    for pages in (2, 10_000):
        documents = account_documents(raw, page_records=pages)
        assert sorted((d["user_id"], *r) for d in documents.collect() for r in d["records"]) == sorted(tuple(r) for r in records.collect())
