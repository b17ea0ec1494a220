"""Record checks and clean-ups for payments, cards, plates, registrations,
feedback and booking requests.

Each check returns flags or the first failing rule per request, in the order
the rules are applied at the point of entry, so a request can be rejected
with a reason without ever failing the job.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayline.functions.rules import (clean_plate, js_trim, luhn_ok, plate_valid,
                                     plausible_email, present, present_trimmed, wall_clock)


def _first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first rule whose condition fails, else NULL."""
    out = None
    for name, ok in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        out = F.when(failed, F.lit(name)) if out is None else out.when(failed, F.lit(name))
    return out.otherwise(F.lit(None).cast("string"))


# ------------------------------------------------------------ payments ----
def payment_valid(payments: DataFrame) -> Column:
    """Server-side verdict: Luhn on the card digits, then required fields."""
    required = (present(F.col("reservation_id")) & present(F.col("card_number")) & present(F.col("card_expiry"))
                & present(F.col("card_cvv")) & present(F.col("card_name")))
    return luhn_ok(F.col("card_number")) & required


def validate_payments(payments: DataFrame, strict: bool = False) -> DataFrame:
    """First failing rule per payment request: luhn, required, then (strict) expiry, cvv."""
    checks = [
        ("luhn", luhn_ok(F.col("card_number"))),
        ("required", present(F.col("reservation_id")) & present(F.col("card_number"))
         & present(F.col("card_expiry")) & present(F.col("card_cvv")) & present(F.col("card_name"))),
    ]
    if strict:
        checks += [
            ("expiry", F.col("card_expiry").rlike(r"^[0-9]{2}/[0-9]{2}\z")),
            ("cvv", F.col("card_cvv").rlike(r"^[0-9]{3,4}\z")),
        ]
    failed = _first_failure(checks)
    return payments.select("seq", failed.isNull().alias("valid"), failed.alias("failed_rule"))


def normalize_cards(payments: DataFrame) -> DataFrame:
    """Card fields as the payment form formats them while typing."""
    number = F.substring(F.regexp_replace(F.col("card_number"), r"[^0-9]", ""), 1, 16)
    grouped = F.regexp_replace(number, r"([0-9]{4})(?=[0-9])", "$1 ")
    expiry = F.substring(F.regexp_replace(F.col("card_expiry"), r"[^0-9]", ""), 1, 4)
    expiry = F.when(F.length(expiry) > 2, F.concat(F.substring(expiry, 1, 2), F.lit("/"), F.substring(expiry, 3, 2))
                    ).otherwise(expiry)
    cvv = F.substring(F.regexp_replace(F.col("card_cvv"), r"[^0-9]", ""), 1, 4)
    return payments.select("seq", grouped.alias("card_number"), expiry.alias("card_expiry"),
                           cvv.alias("card_cvv"))


# -------------------------------------------------------------- plates ----
def clean_plates(vehicles: DataFrame) -> DataFrame:
    """Upper-case letters, digits and single spaces; valid at 2 to 8 characters."""
    return vehicles.select("vehicle_id", clean_plate(F.col("license_plate")).alias("clean_plate")).withColumn(
        "valid", F.coalesce(plate_valid(F.col("clean_plate")), F.lit(False)))


# -------------------------------------------------------- registrations ----
# Names: ASCII letters and white space only.
_NAME = r"(?U)^[A-Za-z\s]+\z"
# Password special characters, as the registration form lists them.
_SPECIAL = r'[!@#$%^&*(),.?":{}|<>]'


def registration_flags(reqs: DataFrame) -> DataFrame:
    """One flag per registration rule; passwords are read, never output."""
    first, last = js_trim(F.col("firstName")), js_trim(F.col("lastName"))
    pw = F.col("password")
    flags = {
        "has_required": (present_trimmed(F.col("firstName")) & present_trimmed(F.col("lastName"))
                         & present_trimmed(F.col("email")) & present_trimmed(F.col("phone")) & present(pw)),
        "names_ok": first.rlike(_NAME) & last.rlike(_NAME),
        "passwords_match": pw == F.col("confirmPassword"),
        "pw_length": F.length(pw) >= 8,
        "pw_upper": pw.rlike("[A-Z]"),
        "pw_lower": pw.rlike("[a-z]"),
        "pw_digit": pw.rlike("[0-9]"),
        "pw_special": pw.rlike(_SPECIAL),
        "has_plate": present_trimmed(F.col("licensePlate")),
    }
    cols = [F.coalesce(c, F.lit(False)).alias(name) for name, c in flags.items()]
    df = reqs.select("seq", *cols)
    valid = None
    for name in flags:
        valid = F.col(name) if valid is None else valid & F.col(name)
    return df.withColumn("valid", valid)


# ------------------------------------------------------------- feedback ----
def feedback_check(reqs: DataFrame) -> DataFrame:
    """Trimmed email and message with the first failing rule."""
    email, message = js_trim(F.col("email")), js_trim(F.col("message"))
    checks = [
        ("required", present(email) & present(message)),
        ("message_length", F.length(message) >= 50),
        ("email", plausible_email(email)),
    ]
    failed = _first_failure(checks)
    return reqs.select("seq", email.alias("email"), message.alias("message"), failed.alias("failed_rule"))


def validate_feedback(reqs: DataFrame) -> DataFrame:
    return feedback_check(reqs).select("seq", F.col("failed_rule").isNull().alias("valid"), "failed_rule")


# ------------------------------------------------------ booking requests ----
def _given_number(raw: Column) -> Column:
    """Present unless NULL, empty text, or zero when read as a number."""
    as_number = raw.try_cast("double")
    return present(raw) & ~F.coalesce(as_number == F.lit(0.0), F.lit(False))


BOOKING_REQUIRED = ("user_id", "vehicle_id", "location_id", "start_time", "duration_hours")
WALK_IN_REQUIRED = ("user_id", "vehicle_id", "location_id", "duration", "amount_paid")


def booking_failure(kind: str) -> Column:
    """First missing field of a booking or walk-in request (raw text), or a negative duration."""
    fields = BOOKING_REQUIRED if kind == "booking" else WALK_IN_REQUIRED
    duration = "duration_hours" if kind == "booking" else "duration"
    checks = [(f, _given_number(F.col(f))) for f in fields]
    checks.append(("negative_duration", ~F.coalesce(F.col(duration).try_cast("double") < 0, F.lit(False))))
    return _first_failure(checks)


def validate_bookings(bookings: DataFrame, walk_ins: DataFrame) -> DataFrame:
    """Required-field check of booking and walk-in requests (raw text fields)."""
    a = bookings.select("seq", F.lit("booking").alias("kind"), booking_failure("booking").alias("failed_field"))
    b = walk_ins.select("seq", F.lit("walk_in").alias("kind"), booking_failure("walk_in").alias("failed_field"))
    return a.unionByName(b).select("seq", "kind", F.col("failed_field").isNull().alias("valid"), "failed_field")


# --------------------------------------------------------- saved cards ----
# Card brands the saved-card list recognises.
KNOWN_BRANDS = ("visa", "mastercard", "amex", "discover")


def saved_card_listing(cards: DataFrame, as_of: datetime) -> DataFrame:
    """Cards not removed by ``as_of``, masked to the last four digits."""
    now = wall_clock(as_of)
    kept = cards.filter(F.col("removed_at").isNull() | (F.col("removed_at") > now))
    return kept.select(
        "card_key", "user_id",
        F.concat(F.lit("**** **** **** "), F.col("last4")).alias("masked"),
        F.coalesce(F.upper(F.col("card_type")), F.lit("UNKNOWN")).alias("brand"),
        F.coalesce(F.lower(F.col("card_type")).isin(*KNOWN_BRANDS), F.lit(False)).alias("known"),
        "expiry")
