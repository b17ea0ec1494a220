"""Prices and receipts of bookings.

A booking costs ``hourly_rate x hours`` less a long-stay discount on the whole
stay (10% from 8 h, 15% from 12 h, 20% from 24 h), so 24 h can cost less than
23 h.  All money is exact decimal arithmetic rounded half up to pence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.functions.rules import discount_rate, hours_between, stay_price


def price_bookings(reqs: DataFrame, locations: DataFrame) -> DataFrame:
    """Price each booking request with a readable car park and positive hours."""
    priced = reqs.filter(F.col("location_id").isNotNull() & (F.col("duration_hours") > 0))
    parks = locations.select("location_id", "hourly_rate")
    hours = F.col("duration_hours").cast("decimal(6,2)")
    return priced.join(parks, "location_id").select(
        "seq", "hourly_rate", hours.alias("duration_hours"),
        discount_rate(hours).alias("discount"),
        stay_price(F.col("hourly_rate"), hours).alias("total_cost"))


def booking_summary(reservations: DataFrame, spaces: DataFrame) -> DataFrame:
    """Receipt fields worked back from the stored, discounted total."""
    h = hours_between(F.col("start_time"), F.col("end_time"))
    df = (reservations.filter(F.col("amount_paid").isNotNull())
          .withColumn("_h", h.cast("bigint")).filter(F.col("_h") > 0))
    bays = spaces.select("space_id", (F.col("special_type") == F.lit("disabled")).alias("_accessible"))
    d = discount_rate(F.col("_h"))
    amount = F.col("amount_paid").cast("decimal(10,2)")
    rate = F.round(amount / F.col("_h").cast("decimal(10,0)"), 2).cast("decimal(10,2)")
    discount = F.round(amount * d / (F.lit(1).cast("decimal(3,2)") - d), 2).cast("decimal(10,2)")
    hours_label = F.when(F.col("_h") == 1, F.lit("1 hour")).otherwise(
        F.concat(F.col("_h").cast("string"), F.lit(" hours")))
    bay_label = F.when(F.coalesce(F.col("_accessible"), F.lit(False)), F.lit("Disabled Bay")).otherwise(
        F.lit("Standard Bay"))
    return df.join(bays, "space_id", "left").select(
        "reservation_id", "end_time", rate.alias("effective_rate"), discount.alias("discount_amount"),
        hours_label.alias("hours_label"), bay_label.alias("bay_label"))


def reservation_details(reservations: DataFrame, vehicles: DataFrame, locations: DataFrame,
                        spaces: DataFrame) -> DataFrame:
    """Each booking with car park, plate, bay, hours, cost and bay class."""
    plates = vehicles.select("vehicle_id", "license_plate")
    parks = locations.select("location_id", F.col("name").alias("location_name"))
    bays = spaces.select("space_id", (F.col("special_type") == F.lit("disabled")).alias("_accessible"))
    df = reservations.join(plates, "vehicle_id").join(parks, "location_id").join(bays, "space_id")
    return df.select(
        "reservation_id", "location_name", "license_plate", "space_number", "start_time",
        hours_between(F.col("start_time"), F.col("end_time")).cast("bigint").alias("hours"),
        F.col("amount_paid").alias("total_cost"),
        F.coalesce(F.col("_accessible"), F.lit(False)).alias("needs_disabled"),
        "payment_status")


def booking_receipts(reservations: DataFrame, vehicles: DataFrame, locations: DataFrame,
                     spaces: DataFrame) -> DataFrame:
    """Booking details joined to the price breakdown."""
    details = reservation_details(reservations, vehicles, locations, spaces).select(
        "reservation_id", "location_name", "license_plate", "space_number", "start_time", "total_cost")
    summary = booking_summary(reservations, spaces)
    return details.join(summary, "reservation_id").select(
        "reservation_id", "location_name", "license_plate", "space_number", "start_time", "end_time",
        F.col("total_cost").cast("decimal(10,2)").alias("total_cost"), "effective_rate", "discount_amount",
        "hours_label", "bay_label")
