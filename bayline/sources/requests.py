"""Turning the raw API request log into typed command tables.

The log holds one row per HTTP request: arrival ``seq``, method, path and a
JSON body.  Bodies are parsed with Spark's JSON reader against a per-route
schema in which every field is text; numbers therefore survive whether the
client sent ``12`` or ``"12"`` and are typed afterwards with ``try_cast`` so a
bad value becomes a rejected row, never a failed job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Route templates: method, path with ':id' / ':ref' for the variable segment.
REGISTER = "POST /api/auth/register"
LOGIN = "POST /api/auth/login"
FEEDBACK = "POST /api/feedback"
ADD_VEHICLE = "POST /api/vehicles"
DELETE_VEHICLE = "DELETE /api/vehicles/:id"
SET_USER_TYPE = "PUT /api/admin/users/:id"
DELETE_USER = "DELETE /api/admin/users/:id"
LOCATION_STATUS = "PUT /api/admin/locations/:id/status"
LOCATION_DISABLE = "PUT /api/admin/locations/:id/disable"
LOCATION_ENABLE = "PUT /api/admin/locations/:id/enable"
BOOKING = "POST /api/parking/reservations"
PAYMENT = "POST /api/payment/process"
WALK_IN = "POST /api/parking/sessions"
END_SESSION = "POST /api/parking/sessions/:ref/end"

# JSON fields each route's body carries, as sent by the clients.
ROUTE_FIELDS: dict[str, tuple[str, ...]] = {
    REGISTER: ("firstName", "lastName", "phone", "email", "password", "confirmPassword",
               "licensePlate", "mailingList"),
    LOGIN: ("email", "password"),
    FEEDBACK: ("email", "message"),
    ADD_VEHICLE: ("user_id", "license_plate"),
    DELETE_VEHICLE: (),
    SET_USER_TYPE: ("user_type",),
    DELETE_USER: (),
    LOCATION_STATUS: ("action", "reason", "notes", "event_name"),
    LOCATION_DISABLE: ("reason",),
    LOCATION_ENABLE: (),
    BOOKING: ("user_id", "vehicle_id", "location_id", "start_time", "duration_hours", "needs_disabled"),
    PAYMENT: ("reservation_id", "card_number", "card_expiry", "card_cvv", "card_name"),
    WALK_IN: ("user_id", "vehicle_id", "location_id", "duration", "amount_paid", "needs_disabled"),
    END_SESSION: (),
}

# Fields a route declares as numbers; text in them must read as a number.
NUMERIC_FIELDS: dict[str, tuple[str, ...]] = {
    ADD_VEHICLE: ("user_id",),
    BOOKING: ("user_id", "vehicle_id", "location_id", "duration_hours"),
    WALK_IN: ("user_id", "vehicle_id", "location_id", "duration", "amount_paid"),
    PAYMENT: ("reservation_id",),
}

_REF_PATH = r"^(/api/parking/sessions/)([^/]+)(/end)$"
_ID_SEGMENT = r"/(\d+)(?=/|$)"
ALL_FIELDS = tuple(sorted({f for fields in ROUTE_FIELDS.values() for f in fields}))
_BODY_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in ALL_FIELDS])


def route_of(method: Column, path: Column) -> Column:
    """``METHOD /path`` with the numeric id or session reference replaced."""
    normal = F.when(path.rlike(_REF_PATH), F.regexp_replace(path, _REF_PATH, "$1:ref$3")).otherwise(
        F.regexp_replace(path, _ID_SEGMENT, "/:id"))
    return F.concat_ws(" ", method, normal)


def path_key_of(path: Column) -> Column:
    """The id or reference that :func:`route_of` replaced, as text."""
    return F.when(path.rlike(_REF_PATH), F.regexp_extract(path, _REF_PATH, 2)).otherwise(
        F.nullif(F.regexp_extract(path, r"/(\d+)(/|$)", 1), F.lit("")))


# Decimal numbers as JSON and forms write them; words such as NaN are not numbers.
NUMBER_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def distinct_requests(log: DataFrame) -> DataFrame:
    """Repeated deliveries once: rows sharing a ``seq`` are identical copies.

    A hash aggregate over all columns (partial on the map side) is cheaper
    than keeping the first row per ``seq``, which needs a sort.
    """
    return log.distinct()


def is_json_object(body: Column) -> Column:
    """Whether a text is one JSON object and nothing else; may be null where it is not."""
    # As the only element of an array, text after the object makes the whole unreadable.
    return F.json_object_keys(body).isNotNull() & (
        F.size(F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")) == 1)


def classify(log: DataFrame) -> DataFrame:
    """Route, path key, parsed body and the verdict for every distinct request.

    ``ok`` is false when a body is present but is not a JSON object
    (``bad_json``) or a numeric field holds text that is not a number
    (``bad_type``).  Requests without a body are ok.
    """
    df = distinct_requests(log)
    df = df.select(
        "seq", "received_at", "method", "path", "body",
        route_of(F.col("method"), F.col("path")).alias("route"),
        path_key_of(F.col("path")).alias("path_key"),
        is_json_object(F.col("body")).alias("_is_object"),
        F.from_json("body", _BODY_SCHEMA).alias("b"),
    )
    bad_type = F.lit(False)
    for route, fields in NUMERIC_FIELDS.items():
        wrong = F.lit(False)
        for f in fields:
            raw = F.col(f"b.{f}")
            wrong = wrong | (raw.isNotNull() & ~raw.rlike(NUMBER_TEXT))
        bad_type = bad_type | ((F.col("route") == route) & wrong)
    reason = (F.when(F.col("body").isNull(), F.lit(None))
              .when(~F.coalesce("_is_object", F.lit(False)), F.lit("bad_json"))
              .when(bad_type, F.lit("bad_type")))
    return df.withColumn("reject_reason", reason.cast("string")).withColumn(
        "ok", F.col("reject_reason").isNull()).drop("_is_object")


# Never stored: what later steps need of these fields is checked on arrival.
SECRET_FIELDS = ("password", "confirmPassword", "card_number", "card_cvv")


def without_secrets(classified: DataFrame) -> DataFrame:
    """Classified requests that may be stored: no raw body, secret fields null."""
    fields = F.col("b")
    for name in SECRET_FIELDS:
        fields = fields.withField(name, F.lit(None).cast("string"))
    return classified.withColumn("b", fields).drop("body")


def ingest_request_log(log: DataFrame) -> DataFrame:
    """Per request: seq, received_at, route, path_key, ok and reject_reason."""
    return classify(log).select("seq", "received_at", "route", "path_key", "ok", "reject_reason")


def commands(log: DataFrame, route: str, only_ok: bool = False) -> DataFrame:
    """Body fields of one route as raw text, one row per distinct ``seq``.

    A body that is not a JSON object carries no fields at all (a server
    rejects it before reading any), so every field is NULL there and the
    jobs treat it as missing.  ``only_ok`` keeps only accepted requests.
    """
    return commands_from(classify(log), route, only_ok)


def commands_from(classified: DataFrame, route: str, only_ok: bool = False) -> DataFrame:
    """:func:`commands` over rows already passed through :func:`classify`."""
    df = classified.filter(F.col("route") == route)
    if only_ok:
        df = df.filter(F.col("ok"))
    unreadable = F.coalesce(F.col("reject_reason") == F.lit("bad_json"), F.lit(False))
    fields = [F.when(unreadable, F.lit(None).cast("string")).otherwise(F.col(f"b.{f}")).alias(f)
              for f in ROUTE_FIELDS[route]]
    return df.select("seq", "received_at", "path_key", "ok", "reject_reason", *fields)


def typed_commands(log: DataFrame, route: str, only_ok: bool = False) -> DataFrame:
    """Commands of one route with the fields cast to their declared types.

    Numbers become ``double``-checked decimals or longs via ``try_cast``;
    booleans are true only for JSON ``true``; times drop a trailing ``Z``
    (all times are UTC) and cast to ``timestamp_ntz``.
    """
    return typed_from(classify(log), route, only_ok)


def typed_from(classified: DataFrame, route: str, only_ok: bool = False) -> DataFrame:
    """:func:`typed_commands` over rows already passed through :func:`classify`."""
    df = commands_from(classified, route, only_ok)
    casts = {
        "user_id": "bigint", "vehicle_id": "bigint", "location_id": "bigint", "reservation_id": "bigint",
        "duration_hours": "decimal(6,2)", "duration": "decimal(6,2)", "amount_paid": "decimal(10,2)",
    }
    out = []
    for f in ROUTE_FIELDS[route]:
        c = F.col(f)
        if f in casts:
            out.append(c.try_cast(casts[f]).alias(f))
        elif f in ("needs_disabled", "mailingList"):
            out.append(F.coalesce(F.lower(c) == F.lit("true"), F.lit(False)).alias(f))
        elif f == "start_time":
            out.append(F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz").alias(f))
        else:
            out.append(c)
    return df.select("seq", "received_at", "path_key", *out)


def route_folder_name(route: str) -> str:
    """A folder-safe name for a route template."""
    return route.lower().replace(" /api/", "_").replace("/", "_").replace(":", "")
