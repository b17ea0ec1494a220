"""Bay allocation for booking requests and walk-in arrivals.

Bookings: a bay qualifies for a request when it is in the requested car park,
in service, of the requested class (``special_type = 'disabled'`` equals
``needs_disabled``; an untyped bay serves neither), and no *paid* booking on
it overlaps the half-open window ``[start, end)``.  Unpaid bookings never
block, so requests in one batch are independent.

Walk-ins: the k-th valid arrival (by ``seq``) in a (car park, class) takes the
k-th free bay of that class by ascending ``space_id``.

Overlap tests are range joins.  Bookings are cut into hours, where those that
take the same bay or the same time are put together, and joined with the
requests on (car park, class, hour, bay group) before the exact overlap filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayline.functions.numbering import dense_position
from bayline.functions.rules import add_fractional_hours, hour_floor
from bayline.operators.availability import free_spaces_now, in_service


def day_buckets(start: Column, end: Column) -> Column:
    """Days touched by the half-open interval ``[start, end)``."""
    last = F.when(end > start, F.timestamp_add("MICROSECOND", F.lit(-1), end)).otherwise(start)
    return F.explode(F.sequence(F.to_date(start), F.to_date(last), F.expr("INTERVAL 1 DAY")))


def qualifying_bays(spaces: DataFrame) -> DataFrame:
    """In-service bays with a class: (space_id, location_id, space_number, accessible)."""
    return (in_service(spaces)
            .filter(F.col("special_type").isNotNull())
            .select("space_id", "location_id", "space_number",
                    (F.col("special_type") == F.lit("disabled")).alias("accessible")))


def valid_booking_requests(reqs: DataFrame) -> DataFrame:
    """Typed booking requests with every field given and a positive duration, plus the window."""
    ok = (F.col("user_id").isNotNull() & (F.col("user_id") != 0)
          & F.col("vehicle_id").isNotNull() & (F.col("vehicle_id") != 0)
          & F.col("location_id").isNotNull() & (F.col("location_id") != 0)
          & F.col("start_time").isNotNull()
          & F.col("duration_hours").isNotNull() & (F.col("duration_hours") > 0))
    return reqs.filter(ok).withColumn(
        "end_time", add_fractional_hours(F.col("start_time"), F.col("duration_hours"))).withColumn(
        "accessible", F.coalesce(F.col("needs_disabled"), F.lit(False)))


_WINDOW = ["location_id", "accessible", "start_time", "end_time"]


def _windows(reqs: DataFrame) -> DataFrame:
    """Distinct booking windows: requests with the same window get the same answer."""
    return reqs.select(*_WINDOW).distinct()


# Bays are looked at in groups of this many ids, whose states fit into the bits of one number.
BAY_GROUP = 63


def _in_groups(bays: DataFrame) -> DataFrame:
    """Add ``first``, the lowest id of a bay's group, and ``bit``, the bay's own bit in it."""
    place = F.pmod(F.col("space_id"), F.lit(BAY_GROUP))
    return bays.withColumn("first", F.col("space_id") - place).withColumn(
        "bit", F.call_function("shiftleft", F.lit(1).cast("bigint"), place.cast("int")))


def hour_buckets(start: Column, end: Column) -> Column:
    """Hours (on the hour) touched by the half-open interval ``[start, end)``."""
    last = F.when(end > start, F.timestamp_add("MICROSECOND", F.lit(-1), end)).otherwise(start)
    return F.explode(F.sequence(hour_floor(start), hour_floor(last), F.expr("INTERVAL 1 HOUR")))


def taken_times(bays: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per group of bays and hour, the stretches of time with the ``taken`` bays as bits.

    However often a bay is booked in an hour, what matters is until when it is taken from the
    hour's start and from when to its end, besides bookings that begin and end inside the hour.
    Bays taken at the same time then share a row, so a busy hour has few rows however many bookings.
    """
    hour_end = F.col("hour") + F.expr("INTERVAL 1 HOUR")
    pieces = (reservations.filter(F.col("payment_status") == F.lit("paid"))
              .select("space_id", "start_time", "end_time", hour_buckets(F.col("start_time"), F.col("end_time")).alias("hour"))
              .select("space_id", "hour", F.greatest("start_time", "hour").alias("since"),
                      F.least(F.col("end_time"), hour_end).alias("until")))
    to_end = (F.col("until") == hour_end) & (F.col("since") > F.col("hour"))
    merged = pieces.groupBy("space_id", "hour", to_end.alias("_to_end"), F.when(~to_end, F.col("since")).alias("_from")).agg(
        F.min("since").alias("since"), F.max("until").alias("until"))
    return (merged.join(bays.select("space_id", "location_id", "accessible", "first", "bit"), "space_id")
            .groupBy("location_id", "accessible", "first", "hour", "since", "until").agg(F.bit_or("bit").alias("taken")))


def free_bays(windows: DataFrame, spaces: DataFrame, reservations: DataFrame) -> DataFrame:
    """For each window and group of bays (``first``), the bits of the bays ``free`` for the whole window.

    Windows and taken times meet per (car park, class, group, hour); groups without a free bay are left out.
    """
    bays = _in_groups(qualifying_bays(spaces))
    groups = bays.groupBy("location_id", "accessible", "first").agg(F.bit_or("bit").alias("every"))
    asked = windows.join(groups, ["location_id", "accessible"]).select(
        *_WINDOW, "first", "every", hour_buckets(F.col("start_time"), F.col("end_time")).alias("hour"))
    overlaps = (F.col("until") > F.col("start_time")) & (F.col("since") < F.col("end_time"))
    taken = F.coalesce(F.bit_or(F.when(overlaps, F.col("taken"))), F.lit(0))
    return (asked.join(taken_times(bays, reservations), ["location_id", "accessible", "first", "hour"], "left")
            .groupBy(*_WINDOW, "first", "every").agg(taken.alias("taken"))
            .select(*_WINDOW, "first", F.col("every").bitwiseAND(F.bitwise_not("taken")).alias("free"))
            .filter(F.col("free") != 0))


def free_spaces_for_window(reqs: DataFrame, spaces: DataFrame, reservations: DataFrame) -> DataFrame:
    """One row per (valid request, bay) with the bay free for the whole window."""
    valid = valid_booking_requests(reqs)
    bays = _in_groups(qualifying_bays(spaces)).select("space_id", "location_id", "accessible", "first", "bit")
    free = (free_bays(_windows(valid), spaces, reservations).join(bays, ["location_id", "accessible", "first"])
            .filter(F.col("free").bitwiseAND(F.col("bit")) != 0))
    return valid.select("seq", *_WINDOW).join(free, _WINDOW).select("seq", "space_id")


def pick_reservation_space(reqs: DataFrame, spaces: DataFrame, reservations: DataFrame) -> DataFrame:
    """Lowest free bay id per valid request, or NULL when none qualifies."""
    valid = valid_booking_requests(reqs)
    free = F.col("free")
    # The bits below the lowest one that is set tell its place.
    lowest = F.bit_count(free.bitwiseAND(-free) - F.lit(1))
    best = (free_bays(_windows(valid), spaces, reservations)
            .groupBy(*_WINDOW).agg(F.min(F.col("first") + lowest).alias("space_id")))
    numbers = qualifying_bays(spaces).groupBy("location_id", "accessible", "space_id").agg(
        F.min("space_number").alias("space_number"))
    best = best.join(numbers, ["location_id", "accessible", "space_id"])
    return valid.select("seq", *_WINDOW).join(best, _WINDOW, "left").select("seq", "space_id", "space_number")


def valid_walk_in_requests(reqs: DataFrame) -> DataFrame:
    """Typed walk-in requests with every field given and a positive duration."""
    ok = (F.col("user_id").isNotNull() & (F.col("user_id") != 0)
          & F.col("vehicle_id").isNotNull() & (F.col("vehicle_id") != 0)
          & F.col("location_id").isNotNull() & (F.col("location_id") != 0)
          & F.col("duration").isNotNull() & (F.col("duration") > 0)
          & F.col("amount_paid").isNotNull() & (F.col("amount_paid") != 0))
    return reqs.filter(ok).withColumn("accessible", F.coalesce(F.col("needs_disabled"), F.lit(False)))


def assign_walk_in_bays(arrivals: DataFrame, free: DataFrame) -> DataFrame:
    """Match the k-th arrival of each (car park, class) to the k-th free bay.

    ``arrivals`` needs seq, location_id and accessible; ``free`` needs
    space_id, location_id, space_number and accessible.  Returns every arrival
    with space_id and space_number, NULL once the class is full.
    """
    a = dense_position(arrivals.select("seq", "location_id", "accessible"),
                       ["location_id", "accessible"], "seq", "rank")
    b = dense_position(free.filter(F.col("accessible").isNotNull())
                       .select("space_id", "location_id", "space_number", "accessible"),
                       ["location_id", "accessible"], "space_id", "rank")
    return a.join(b, ["location_id", "accessible", "rank"], "left").select(
        "seq", "location_id", "accessible", "space_id", "space_number")


def pick_walk_in_space(reqs: DataFrame, spaces: DataFrame, occupancy: DataFrame) -> DataFrame:
    """One distinct free bay per valid walk-in arrival, in arrival order."""
    arrivals = valid_walk_in_requests(reqs)
    return assign_walk_in_bays(arrivals, free_spaces_now(spaces, occupancy)).select("seq", "space_id")
