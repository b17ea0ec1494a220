"""Occupancy and availability of car parks and bays.

A bay is *occupied* when it is in service (``is_disabled`` exactly false) and
either flagged reserved or holding at least one open stay (``time_out`` NULL).
Capacity is the declared ``total_spaces``, not a count of bays, so
``available = total_spaces - occupied`` may go negative.  Bookings never count.

Open stays are a small, bounded slice of the stay history, so they are reduced
to distinct bay ids before any join; the per-location count is a partial
(map-side) aggregate, so a hot car park costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.functions.numbering import global_position
from bayline.functions.rules import round_half_up


def open_stay_bays(occupancy: DataFrame) -> DataFrame:
    """Distinct ``space_id`` of bays that hold at least one open stay."""
    return occupancy.filter(F.col("time_out").isNull()).select("space_id").distinct()


def in_service(spaces: DataFrame) -> DataFrame:
    return spaces.filter(F.col("is_disabled") == F.lit(False))


def occupied_spaces(spaces: DataFrame, occupancy: DataFrame) -> DataFrame:
    """In-service bays flagged reserved or holding an open stay, each once."""
    open_bays = open_stay_bays(occupancy).withColumn("_open", F.lit(True))
    return (in_service(spaces)
            .join(open_bays, "space_id", "left")
            .filter(F.coalesce(F.col("is_reserved"), F.lit(False)) | F.col("_open").isNotNull())
            .select("space_id", "location_id", "space_number"))


def occupied_counts(spaces: DataFrame, occupancy: DataFrame) -> DataFrame:
    return occupied_spaces(spaces, occupancy).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("occupied"))


def _with_occupancy(locations: DataFrame, spaces: DataFrame, occupancy: DataFrame) -> DataFrame:
    counts = occupied_counts(spaces, occupancy)
    occupied = F.coalesce(F.col("occupied"), F.lit(0)).cast("bigint")
    return (locations.join(counts, "location_id", "left")
            .withColumn("occupied", occupied)
            .withColumn("available_spaces", (F.col("total_spaces").cast("bigint") - F.col("occupied"))))


def occupancy_percentage(occupied, total):
    """occupied / total * 100 in doubles, then rounded half up; NULL at zero capacity."""
    pct = round_half_up(occupied.cast("double") / total.cast("double") * F.lit(100.0))
    return F.when(total == F.lit(0), F.lit(None)).otherwise(pct).cast("bigint")


def location_availability(locations: DataFrame, spaces: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Total and available bays for every open car park (``disabled`` exactly false)."""
    open_locations = locations.filter(F.col("disabled") == F.lit(False))
    return _with_occupancy(open_locations, spaces, occupancy).select(
        "location_id", "total_spaces", "available_spaces")


def location_status_board(locations: DataFrame, spaces: DataFrame, occupancy: DataFrame) -> DataFrame:
    """Every car park: available bays, occupancy percentage, status, reason, last update."""
    df = _with_occupancy(locations, spaces, occupancy)
    return df.select(
        "location_id", "name", "code", "total_spaces", "available_spaces",
        occupancy_percentage(F.col("occupied"), F.col("total_spaces")).alias("occupancy_percentage"),
        F.when(F.col("disabled") == F.lit(True), F.lit("Closed")).otherwise(F.lit("Open")).alias("status"),
        F.col("disabled_reason").alias("reason"),
        F.col("updated_at").alias("last_updated"),
    )


def status_labels(board: DataFrame, locations: DataFrame) -> DataFrame:
    """Admin labels for status-board rows.

    ``Event Only`` needs a closed car park whose reason contains ``Event``
    (case-sensitive); the ``event`` action itself leaves a car park open and
    so shows as ``Open``.
    """
    flags = locations.select("location_id", "disabled", "disabled_reason")
    closed = F.col("disabled") == F.lit(True)
    event = closed & F.coalesce(F.col("disabled_reason").contains("Event"), F.lit(False))
    label = F.when(event, F.lit("Event Only")).when(closed, F.lit("Closed")).otherwise(F.lit("Open"))
    reason = F.when(F.col("disabled_reason") != F.lit(""), F.col("disabled_reason"))
    restrictions = F.when(closed, F.coalesce(reason, F.lit("Administrative closure"))).otherwise(F.lit("None"))
    availability = F.concat(
        F.col("available_spaces").cast("string"), F.lit(" ("),
        F.coalesce(F.col("occupancy_percentage").cast("string"), F.lit("N/A")), F.lit("%)"))
    return board.join(flags, "location_id", "left").select(
        "location_id", label.alias("label"), restrictions.alias("restrictions"),
        availability.alias("availability"))


def location_status_labels(locations: DataFrame, spaces: DataFrame, occupancy: DataFrame) -> DataFrame:
    return status_labels(location_status_board(locations, spaces, occupancy), locations)


def free_spaces_now(spaces: DataFrame, occupancy: DataFrame) -> DataFrame:
    """In-service bays with no open stay, with their class.

    ``accessible`` is true for ``special_type = 'disabled'``, false for other
    types and NULL for an untyped bay, which serves neither class.
    """
    return (in_service(spaces)
            .join(open_stay_bays(occupancy), "space_id", "left_anti")
            .select("space_id", "location_id", "space_number",
                    (F.col("special_type") == F.lit("disabled")).alias("accessible")))


def list_locations(locations: DataFrame, audience: str = "driver") -> DataFrame:
    """All car parks by name with a display label marking closed ones."""
    suffix = " - Closed" if audience == "admin" else " - Temporarily unavailable"
    label = F.concat(F.col("name"), F.lit(" ("), F.col("code"), F.lit(")"),
                     F.when(F.col("disabled") == F.lit(True), F.lit(suffix)).otherwise(F.lit("")))
    ranked = locations.select("location_id", label.alias("label"), F.lower(F.col("name")).alias("_name"))
    return global_position(ranked, [F.col("_name"), F.col("location_id")]).select(
        "location_id", "label", "position")


def lookup_locations(locations: DataFrame, keys: DataFrame, open_only: bool = False) -> DataFrame:
    """Full car-park rows for the distinct ``key`` values; misses are flagged."""
    found = locations
    if open_only:
        found = found.filter(F.col("disabled") == F.lit(False))
    found = found.select(F.col("location_id").alias("key"), "name", "code", "hourly_rate",
                         "max_stay_hours", F.lit(True).alias("found"))
    return (keys.select("key").distinct().join(found, "key", "left")
            .select("key", F.coalesce(F.col("found"), F.lit(False)).alias("found"),
                    "name", "code", "hourly_rate", "max_stay_hours"))
