"""Everything held about each account, for people who ask for their data.

A record belongs to an account that it names, or that owns the vehicle it names.  Requests may name
an account in their path or in their JSON body, by id, by email or by one of its bookings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayline.session import write_and_read
from bayline.sources.requests import is_json_object

PAGE_RECORDS = 10_000     # an account with more records gets a document of several pages
BY_USER = ("users", "previous_users", "driver_vehicles", "parking_reservations", "saved_cards")
BY_VEHICLE = ("parking_occupancy", "booked_stays", "stay_changes")
TABLES = (*BY_USER, *BY_VEHICLE, "feedback", "request_log")
# What the names of secret fields hold, apart from case and punctuation.
SECRET_NAMES = "password|passwd|cardnumber|cvv|cvc|securitycode"


def _is_secret(text: Column) -> Column:
    return F.regexp_replace(F.lower(text), "[^a-z{}]", "").rlike(SECRET_NAMES)


def _without_secrets(fields: Column) -> Column:
    """Fields of a body but the secret ones, and but nested values that name a secret."""
    return F.map_filter(fields, lambda name, value: ~_is_secret(name) & ~(
        F.coalesce(value, F.lit("")).rlike(r"^\s*[\[{]") & _is_secret(F.coalesce(value, F.lit("")))))


def _records(table: DataFrame, name: str, *owner: Column) -> DataFrame:
    """Columns ``owner``, the table's name, the first column as ``row_key`` and the row as JSON."""
    kept = [c for c in table.columns if c not in ("password_hash", "fields")]
    record = F.to_json(F.struct(*kept), {"ignoreNullFields": "false"})
    return table.select(*owner, F.lit(name).alias("table_name"), F.col(table.columns[0]).cast("string").alias("row_key"),
                        record.alias("record"))


def _id(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))


def personal_records(tables: dict[str, DataFrame], once: bool = True) -> DataFrame:
    """(``user_id``, ``table_name``, ``row_key``, ``record``) for every account in ``users``.

    ``tables`` holds those named in ``TABLES``.  ``record`` is the row as JSON without password hashes,
    passwords, card numbers and security codes.  Emails are compared in lower case.  A request body
    that is no JSON object names nobody, and is left out of its record, since it may hold secrets that
    cannot be told apart.  Repeated rows count once; without ``once`` they stay, for
    ``account_documents`` to drop, which saves sending every record twice.
    """
    users = tables["users"].where("user_id IS NOT NULL")
    accounts = users.select("user_id").distinct()
    emails = users.select("user_id", F.lower("email").alias("email")).distinct()
    owners = tables["driver_vehicles"].select("vehicle_id", "user_id").distinct()
    found = [_records(tables[name], name, F.col("user_id")) for name in BY_USER]
    for name in BY_VEHICLE:
        found.append(_records(tables[name], name, F.col("vehicle_id")).join(owners, "vehicle_id").drop("vehicle_id"))

    notes = _records(tables["feedback"], "feedback", F.col("user_id"), F.lower("email").alias("email"))
    found += [notes.drop("email"), notes.drop("user_id").join(emails, "email").drop("email")]

    fields = F.when(is_json_object(F.col("body")), F.from_json("body", "map<string,string>"))
    log = tables["request_log"].withColumn("fields", fields).withColumn("body", _without_secrets(F.col("fields")))
    requests = _records(
        log, "request_log", _id(F.regexp_extract("path", "^/api/admin/users/([0-9]+)$", 1)).alias("in_path"),
        _id(F.col("fields")["user_id"]).alias("in_body"), F.lower(F.col("fields")["email"]).alias("email"),
        _id(F.col("fields")["reservation_id"]).alias("reservation_id"))
    what = ["table_name", "row_key", "record"]
    bookings = tables["parking_reservations"].select("reservation_id", "user_id").distinct()
    found += [requests.select(F.explode(F.array("in_path", "in_body")).alias("user_id"), *what),
              requests.join(emails, "email").select("user_id", *what),
              requests.join(bookings, "reservation_id").select("user_id", *what)]

    every = found[0]
    for some in found[1:]:
        every = every.unionByName(some)
    owned = every.join(accounts, "user_id", "left_semi").select("user_id", *what)
    return owned.distinct() if once else owned


def account_documents(records: DataFrame, page_records: int = PAGE_RECORDS) -> DataFrame:
    """One document per account: ``user_id``, ``page``, ``pages`` and its ``records`` in order of table and key.

    Repeated records count once.  A document has one page unless the account has more than about
    ``page_records`` records, as shared accounts do; pages are filled by a hash of the record's key, so
    that none grows with the account.
    """
    counts = records.groupBy("user_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > page_records)
    # Few accounts are that large, so the records need not be sorted by account to find their pages.
    large = write_and_read(counts.select("user_id", F.ceil(F.col("n") / page_records).cast("int").alias("pages")), "large-accounts")
    pages = F.coalesce("pages", F.lit(1))
    paged = records.join(large, "user_id", "left").withColumn("pages", pages).withColumn(
        "page", F.pmod(F.xxhash64("table_name", "row_key"), F.col("pages")).cast("int") + 1)
    return (paged.repartition("user_id", "page").groupBy("user_id", "page", "pages")
            .agg(F.array_sort(F.collect_set(F.struct("table_name", "row_key", "record"))).alias("records")))
