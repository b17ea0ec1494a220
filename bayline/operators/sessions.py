"""Active sessions: open walk-ins, running bookings, time left and countdowns.

``as_of`` stands in for the current time.  A walk-in ends ``max_stay_hours``
after it began and stays listed when overdue, with zero minutes left; a paid
booking is running on the closed interval ``[start_time, end_time]``.  A
user's active session is the latest-starting candidate; ties go to the walk-in,
then to the higher id.

The top-1 per user is a ``max_by`` aggregate, which combines partially on the
map side, so a user with many candidates (a shared visitor account) never
lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.functions.rules import (add_hours, wall_clock, countdown_level, countdown_text, hours_between,
                                     minutes_between, seconds_between)
from bayline.operators.directory import vehicle_quota


def _ts(as_of: datetime):
    return wall_clock(as_of)


def open_stays(occupancy: DataFrame) -> DataFrame:
    """Distinct stays with no exit time."""
    return occupancy.filter(F.col("time_out").isNull()).distinct()


def open_walk_ins(occupancy: DataFrame, spaces: DataFrame, locations: DataFrame,
                  vehicles: DataFrame, as_of: datetime) -> DataFrame:
    """Open stays with owner, bay, car park, end time and minutes left."""
    now = _ts(as_of)
    stays = open_stays(occupancy)
    owners = vehicles.select("vehicle_id", "user_id")
    bays = spaces.select("space_id", "location_id", "space_number")
    parks = locations.select("location_id", F.col("name").alias("location_name"),
                             F.col("code").alias("location_code"), "hourly_rate", "max_stay_hours")
    df = stays.join(owners, "vehicle_id").join(bays, "space_id").join(parks, "location_id")
    limit = F.col("max_stay_hours")
    left = F.greatest(F.lit(0).cast("bigint"), limit.cast("bigint") * 60 - minutes_between(F.col("time_in"), now))
    return df.select(
        "occupancy_id", "user_id", "reference_number", "time_in", "space_number", "location_name",
        "location_code", "hourly_rate",
        add_hours(F.col("time_in"), limit).alias("end_time"),
        F.when(limit.isNull(), F.lit(None)).otherwise(left).cast("bigint").alias("remaining_minutes"),
        limit.cast("bigint").alias("max_stay_hours"),
    )


def current_reservations(reservations: DataFrame, locations: DataFrame, as_of: datetime) -> DataFrame:
    """Paid bookings running at ``as_of`` (both ends included) with time left."""
    now = _ts(as_of)
    running = reservations.filter((F.col("payment_status") == F.lit("paid"))
                                  & (F.col("start_time") <= now) & (F.col("end_time") >= now))
    parks = locations.select("location_id", F.col("name").alias("location_name"),
                             F.col("code").alias("location_code"))
    return running.join(parks, "location_id").select(
        "reservation_id", "user_id", "reference_number", "start_time", "end_time", "space_number",
        "location_name", "location_code",
        hours_between(F.col("start_time"), F.col("end_time")).cast("bigint").alias("duration_hours"),
        F.greatest(F.lit(0).cast("bigint"), minutes_between(now, F.col("end_time"))).cast("bigint")
        .alias("remaining_minutes"),
    )


CANDIDATE_COLUMNS = ["session_type", "session_id", "user_id", "reference_number", "time_in", "end_time",
                     "duration_hours", "remaining_minutes", "space_number", "location_name", "location_code"]


def session_candidates(walk_ins: DataFrame, running: DataFrame) -> DataFrame:
    """Open walk-ins and running bookings in one shape, tagged by kind."""
    a = walk_ins.select(
        F.lit("immediate").alias("session_type"), F.col("occupancy_id").alias("session_id"), "user_id",
        "reference_number", "time_in", "end_time", F.col("max_stay_hours").alias("duration_hours"),
        "remaining_minutes", "space_number", "location_name", "location_code")
    b = running.select(
        F.lit("reservation").alias("session_type"), F.col("reservation_id").alias("session_id"), "user_id",
        "reference_number", F.col("start_time").alias("time_in"), "end_time", "duration_hours",
        "remaining_minutes", "space_number", "location_name", "location_code")
    return a.select(*CANDIDATE_COLUMNS).unionByName(b.select(*CANDIDATE_COLUMNS))


def all_candidates(occupancy, spaces, locations, vehicles, reservations, as_of) -> DataFrame:
    return session_candidates(open_walk_ins(occupancy, spaces, locations, vehicles, as_of),
                              current_reservations(reservations, locations, as_of))


def active_sessions(candidates: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """One row per user with a candidate: the latest start, walk-ins first, then higher id."""
    if users is not None:
        candidates = candidates.join(users.select("user_id"), "user_id", "left_semi")
    order = F.struct(F.col("time_in"), (F.col("session_type") == F.lit("immediate")).cast("int"),
                     F.col("session_id"))
    payload = F.struct(*[F.col(c) for c in CANDIDATE_COLUMNS if c != "user_id"])
    best = candidates.groupBy("user_id").agg(F.max_by(payload, order).alias("s")).select("user_id", "s.*")
    minutes = F.col("remaining_minutes")
    return best.select(
        "user_id", "session_id", "reference_number", "session_type", "time_in", "end_time", "space_number",
        "location_name", "location_code",
        minutes.cast("bigint").alias("total_remaining_minutes"),
        F.floor(minutes / 60).cast("bigint").alias("remaining_hours"),
        (minutes % 60).cast("bigint").alias("remaining_minutes"),
    )


def session_countdown(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Seconds left as ``HH:MM:SS``, stopping at zero, with a warning level."""
    s = F.greatest(F.lit(0).cast("bigint"), seconds_between(_ts(as_of), F.col("end_time")))
    return sessions.filter(F.col("end_time").isNotNull()).select(
        "user_id", s.cast("bigint").alias("seconds_left")).select(
        "user_id", "seconds_left", countdown_text(F.col("seconds_left")).alias("countdown"),
        countdown_level(F.col("seconds_left")).alias("level"))


def overdue_stays(occupancy: DataFrame, spaces: DataFrame, locations: DataFrame, as_of: datetime) -> DataFrame:
    """Open walk-ins past their car park's maximum stay at ``as_of``."""
    now = _ts(as_of)
    stays = open_stays(occupancy).filter(F.col("time_in") <= now)
    bays = spaces.select("space_id", "location_id")
    parks = locations.filter(F.col("max_stay_hours").isNotNull()).select("location_id", "max_stay_hours")
    df = stays.join(bays, "space_id").join(parks, "location_id").withColumn(
        "end_time", add_hours(F.col("time_in"), F.col("max_stay_hours")))
    return df.filter(F.col("end_time") < now).select(
        "occupancy_id", "location_id", "vehicle_id", "end_time",
        minutes_between(F.col("end_time"), now).cast("bigint").alias("overdue_minutes"))


def driver_dashboard(users, vehicles, occupancy, spaces, locations, reservations, as_of, limit: int = 4):
    """Per user: active session, countdown and level, vehicle count and quota flag."""
    sessions = active_sessions(all_candidates(occupancy, spaces, locations, vehicles, reservations, as_of), users)
    countdown = session_countdown(sessions, as_of).select("user_id", "countdown", "level")
    quota = vehicle_quota(users, vehicles, limit)
    return (users.select("user_id")
            .join(sessions.select("user_id", "session_type", "reference_number", "total_remaining_minutes"),
                  "user_id", "left")
            .join(countdown, "user_id", "left")
            .join(quota, "user_id", "left")
            .select("user_id", "session_type", "reference_number", "total_remaining_minutes", "countdown",
                    "level", "vehicle_count", "at_limit"))
