"""Column expressions shared by the jobs: time arithmetic, money, text rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as JavaScript's String.prototype.trim sees it (Unicode spaces,
# line terminators and the byte-order mark).
_WS = r"[\s\x{FEFF}]"
_TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def js_trim(c: Column) -> Column:
    """Strip white space at both ends, Unicode spaces included."""
    return F.regexp_replace(c, _TRIM_PATTERN, "")


def present(c: Column) -> Column:
    """Not NULL and not the empty string."""
    return c.isNotNull() & (c != F.lit(""))


def present_trimmed(c: Column) -> Column:
    """Non-empty after trimming white space."""
    return c.isNotNull() & (js_trim(c) != F.lit(""))


def truthy_number(c: Column) -> Column:
    """A numeric field counts as given when it is present and not zero."""
    return c.isNotNull() & (c != F.lit(0))


# ----------------------------------------------------------------- time ----
def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime, independent of any time zone."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_floor(ts: Column) -> Column:
    """``ts`` cut to the hour on the wall clock (no time zone involved)."""
    # Minute and second fields of a timestamp_ntz are read from the wall clock.
    past = (F.minute(ts).cast("bigint") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("bigint"))
    return F.timestamp_add("MICROSECOND", -past, ts)


def wall_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss...`` text of a ``timestamp_ntz``, zone-free."""
    return ts.cast("string")


def from_epoch_millis(ms: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` for milliseconds since 1970-01-01 00:00, zone-free."""
    return F.timestamp_add("MILLISECOND", ms, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Exact seconds (six decimals) from ``start`` to ``end`` on the wall clock.

    Subtracting two ``timestamp_ntz`` values gives a day-time interval without
    consulting any time zone, unlike ``timestamp_diff``, which reads the
    session zone and so gains or loses an hour across a daylight-saving change.
    """
    i = end - start
    return (F.extract(F.lit("DAY"), i) * F.lit(86400) + F.extract(F.lit("HOUR"), i) * F.lit(3600)
            + F.extract(F.lit("MINUTE"), i) * F.lit(60) + F.extract(F.lit("SECOND"), i))


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return (elapsed_seconds(start, end) / F.lit(60)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return elapsed_seconds(start, end).cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return (elapsed_seconds(start, end) / F.lit(3600)).cast("bigint")


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero."""
    return (elapsed_seconds(start, end) * F.lit(1000)).cast("bigint")


def add_hours(ts: Column, hours: Column) -> Column:
    """``ts`` plus a whole number of hours."""
    return F.timestamp_add("HOUR", hours, ts)


def add_fractional_hours(ts: Column, hours: Column) -> Column:
    """``ts`` plus a possibly fractional number of hours, to the microsecond."""
    micros = (hours.cast("decimal(20,4)") * F.lit(3600000000)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, ts)


def round_half_up(x: Column) -> Column:
    """Round a double half up to an integer, as ``Math.round`` does."""
    return F.floor(x + F.lit(0.5))


def countdown_text(seconds: Column) -> Column:
    """``HH:MM:SS`` with at least two digits per part; hours may exceed 99."""
    return F.format_string(
        "%02d:%02d:%02d",
        F.floor(seconds / 3600).cast("bigint"),
        F.floor((seconds % 3600) / 60).cast("bigint"),
        (seconds % 60).cast("bigint"),
    )


def countdown_level(seconds: Column) -> Column:
    return (F.when(seconds < 3600, F.lit("danger"))
            .when(seconds < 7200, F.lit("warning"))
            .otherwise(F.lit("normal")))


# ---------------------------------------------------------------- money ----
def discount_rate(hours: Column) -> Column:
    """Long-stay discount: 20% from 24 h, 15% from 12 h, 10% from 8 h."""
    return (F.when(hours >= 24, F.lit(0.20))
            .when(hours >= 12, F.lit(0.15))
            .when(hours >= 8, F.lit(0.10))
            .otherwise(F.lit(0.0))).cast("decimal(3,2)")


def stay_price(rate: Column, hours: Column) -> Column:
    """Rate times hours less the discount, exact, rounded half up to pence."""
    exact = rate.cast("decimal(5,2)") * hours.cast("decimal(6,2)") * (F.lit(1).cast("decimal(3,2)") - discount_rate(hours))
    return F.round(exact, 2).cast("decimal(10,2)")


def pounds(amount: Column) -> Column:
    """``£n.nn`` with two decimals and no thousands separator."""
    return F.concat(F.lit("£"), amount.cast("decimal(12,2)").cast("string"))


# ----------------------------------------------------------------- text ----
def card_digits(c: Column) -> Column:
    """Every character other than 0-9 removed."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"[^0-9]", "")


def luhn_ok(card_number: Column) -> Column:
    """Digits non-empty and passing the Luhn checksum; length is not checked."""
    digits = card_digits(card_number)
    return (digits != F.lit("")) & F.coalesce(F.call_function("luhn_check", digits), F.lit(False))


def clean_plate(plate: Column) -> Column:
    """Upper-case; keep A-Z, 0-9 and spaces; collapse space runs; trim."""
    kept = F.regexp_replace(F.upper(plate), r"[^A-Z0-9 ]", "")
    return F.trim(F.regexp_replace(kept, r" +", " "))


def plate_valid(clean: Column) -> Column:
    return F.length(clean).between(2, 8)


def plausible_email(c: Column) -> Column:
    """Non-space characters, '@', non-space, '.', non-space, whole string."""
    return c.rlike(r"(?U)^\S+@\S+\.\S+\z")


def digits_only(c: Column, keep: int) -> Column:
    """Digits of ``c`` cut to the first ``keep``."""
    return F.substring(F.regexp_replace(c, r"[^0-9]", ""), 1, keep)
