"""Reports over the booking and stay history."""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayline.functions.rules import (add_hours, discount_rate, elapsed_seconds, hour_floor, hours_between,
                                     minutes_between, wall_clock)
from bayline.operators.allocation import day_buckets
from bayline.operators.changes import location_action_state
from bayline.sources.requests import LOCATION_DISABLE, LOCATION_ENABLE, LOCATION_STATUS, classify, commands_from

HOUR = 3_600_000_000  # microseconds


def double_booking_report(reservations: DataFrame) -> DataFrame:
    """Pairs of paid bookings on one bay whose windows overlap.

    A self-join on the bay alone would pair every booking of a busy bay with
    every other.  Bookings are instead cut into day buckets and joined on
    (bay, day); a pair is kept only in the day where the later of the two
    starts falls, so each overlapping pair appears once and no pair that does
    not share a day is ever formed.
    """
    paid = (reservations.filter(F.col("payment_status") == F.lit("paid"))
            .select("reservation_id", "space_id", "start_time", "end_time"))
    cut = paid.select("*", day_buckets(F.col("start_time"), F.col("end_time")).alias("day"))
    a = cut.select(*[F.col(c).alias("a_" + c) for c in cut.columns])
    b = cut.select(*[F.col(c).alias("b_" + c) for c in cut.columns])
    later_start = F.greatest(F.col("a_start_time"), F.col("b_start_time"))
    pairs = a.join(b, (F.col("a_space_id") == F.col("b_space_id")) & (F.col("a_day") == F.col("b_day"))
                   & (F.col("a_reservation_id") < F.col("b_reservation_id")))
    pairs = pairs.filter((F.col("a_end_time") > F.col("b_start_time"))
                         & (F.col("a_start_time") < F.col("b_end_time"))
                         & (F.to_date(later_start) == F.col("a_day")))
    earlier_end = F.least(F.col("a_end_time"), F.col("b_end_time"))
    return pairs.select(
        F.col("a_space_id").alias("space_id"), F.col("a_reservation_id").alias("first_id"),
        F.col("b_reservation_id").alias("second_id"),
        minutes_between(later_start, earlier_end).cast("bigint").alias("overlap_minutes"))


def reference_collisions(occupancy: DataFrame, reservations: DataFrame) -> DataFrame:
    """Reference numbers held by two or more distinct stays or bookings."""
    stays = occupancy.select("reference_number", F.concat(F.lit("s"), F.col("occupancy_id")).alias("holder"))
    books = reservations.select("reference_number", F.concat(F.lit("r"), F.col("reservation_id")).alias("holder"))
    refs = stays.unionByName(books).filter(F.col("reference_number").isNotNull()).distinct()
    return (refs.groupBy("reference_number").agg(F.count(F.lit(1)).cast("bigint").alias("holders"))
            .filter(F.col("holders") >= 2))


def _ceil_hour(ts):
    floor = hour_floor(ts)
    return F.when(floor == ts, floor).otherwise(F.timestamp_add("HOUR", F.lit(1), floor))


def occupancy_timeline(occupancy: DataFrame, spaces: DataFrame, locations: DataFrame) -> DataFrame:
    """Occupied and available bays per car park at every hour of the stays' span.

    A bay is occupied at hour ``h`` when a stay on it has ``time_in <= h`` and
    no exit or an exit after ``h``; a bay counts once per hour.  Closed stays
    are expanded into the hours they cover (their length is bounded by real
    visits).  Open stays never end, so each bay contributes a single start
    hour from its earliest open stay, and a running sum per car park carries
    the count forward; hours a bay already holds from an open stay are not
    counted again from its closed stays.
    """
    stays = occupancy.distinct().filter(F.col("time_out").isNull() | (F.col("time_out") >= F.col("time_in")))
    # The span is two numbers: read them once and use them as literals.
    lo, hi = occupancy.agg(hour_floor(F.min("time_in")), hour_floor(F.max("time_in"))).first()
    bays = spaces.filter(F.col("is_disabled") == F.lit(False)).select("space_id", "location_id")
    located = stays.join(bays, "space_id").withColumn("h0", wall_clock(lo)).withColumn(
        "h1", wall_clock(hi))
    first = _ceil_hour(F.col("time_in"))

    open_since = (located.filter(F.col("time_out").isNull())
                  .groupBy("space_id", "location_id").agg(F.min(first).alias("open_since")))

    last = F.least(hour_floor(F.timestamp_add("MICROSECOND", F.lit(-1), F.col("time_out"))), F.col("h1"))
    closed = (located.filter(F.col("time_out").isNotNull())
              .select("space_id", "location_id", first.alias("_a"), last.alias("_b"))
              .filter(F.col("_a") <= F.col("_b"))
              .select("space_id", "location_id",
                      F.explode(F.sequence(F.col("_a"), F.col("_b"), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
              .distinct()
              .join(open_since.select("space_id", "open_since"), "space_id", "left")
              .filter(F.col("open_since").isNull() | (F.col("hour") < F.col("open_since"))))
    closed_counts = closed.groupBy("location_id", "hour").agg(F.count(F.lit(1)).alias("_closed"))
    opened = open_since.groupBy("location_id", F.col("open_since").alias("hour")).agg(
        F.count(F.lit(1)).alias("_opened"))

    grid = locations.select("location_id", "total_spaces", F.explode(F.sequence(
        wall_clock(lo), wall_clock(hi), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    running = Window.partitionBy("location_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    df = (grid.join(closed_counts, ["location_id", "hour"], "left")
          .join(opened, ["location_id", "hour"], "left")
          .withColumn("_open_now", F.sum(F.coalesce(F.col("_opened"), F.lit(0))).over(running)))
    occupied = (F.coalesce(F.col("_closed"), F.lit(0)) + F.col("_open_now")).cast("bigint")
    return df.select("location_id", "hour", occupied.alias("occupied"),
                     (F.col("total_spaces").cast("bigint") - occupied).alias("available"))


def revenue_by_location_day(occupancy: DataFrame, spaces: DataFrame, reservations: DataFrame) -> DataFrame:
    """Paid stay and booking money per car park and day, and the discount given on bookings.

    Stays count once, on the day they began, for the car park of their bay (null if the bay is
    unknown); bookings on the day they start.  Both become daily sums before they meet.
    """
    money, paid = "decimal(20,2)", F.col("payment_status") == F.lit("paid")
    amount = F.coalesce(F.col("amount_paid"), F.lit(0)).cast("decimal(10,2)")
    stays = (occupancy.filter(paid).select("occupancy_id", "space_id", F.to_date("time_in").alias("day"), amount.alias("stay"))
             .distinct().groupBy("space_id", "day").agg(F.sum("stay").alias("stay"))
             .join(spaces.select("space_id", "location_id"), "space_id", "left"))
    rate = discount_rate(hours_between(F.col("start_time"), F.col("end_time")).cast("bigint"))
    discount = F.round(amount * rate / (F.lit(1).cast("decimal(3,2)") - rate), 2)
    bookings = reservations.filter(paid).select(
        "location_id", F.to_date("start_time").alias("day"), amount.alias("booking"), discount.alias("discount"))
    none = F.lit(0).cast("decimal(10,2)")
    both = (stays.select("location_id", "day", "stay", none.alias("booking"), none.alias("discount"))
            .unionByName(bookings.select("location_id", "day", none.alias("stay"), "booking", "discount")))
    return both.groupBy("location_id", "day").agg(
        F.sum("stay").cast(money).alias("stay_revenue"), F.sum("booking").cast(money).alias("booking_revenue"),
        F.sum("discount").cast(money).alias("discount_given"))


def repeat_overstayers(occupancy: DataFrame, spaces: DataFrame, locations: DataFrame, vehicles: DataFrame,
                       as_of: datetime) -> DataFrame:
    """Vehicles with two or more stays past their car park's maximum stay, and the hours overdue.

    An open stay ends at ``as_of``.  Car parks without a maximum stay are left out.
    """
    parks = locations.filter(F.col("max_stay_hours").isNotNull()).select("location_id", "max_stay_hours")
    stays = (occupancy.select("occupancy_id", "space_id", "vehicle_id", "time_in", "time_out").distinct()
             .join(spaces.select("space_id", "location_id"), "space_id").join(parks, "location_id"))
    due = add_hours(F.col("time_in"), F.col("max_stay_hours"))
    end = F.coalesce(F.col("time_out"), wall_clock(as_of))
    late = stays.select("vehicle_id", due.alias("due"), end.alias("end")).filter("end > due")
    totals = late.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("overstays"),
        (F.sum(elapsed_seconds(F.col("due"), F.col("end"))).cast("double") / 3600).alias("overdue_hours"))
    return (totals.filter("overstays >= 2").join(vehicles.select("vehicle_id", "license_plate"), "vehicle_id", "left")
            .select("vehicle_id", "license_plate", "overstays", "overdue_hours"))


def booking_no_shows(reservations: DataFrame, occupancy: DataFrame, booked_stays: DataFrame, spaces: DataFrame,
                     as_of: datetime) -> DataFrame:
    """Paid bookings over by ``as_of`` whose vehicle opened no stay in that car park in the booked time.

    Walk-ins and stays with a booking both count as a visit.  Bookings and arrivals meet per
    vehicle, car park and day, so a shared vehicle's history is never one group.
    """
    over = reservations.filter((F.col("payment_status") == "paid") & (F.col("end_time") < wall_clock(as_of))).select(
        "reservation_id", "user_id", "vehicle_id", "location_id", "start_time", "end_time", "amount_paid")
    visit = ["vehicle_id", "space_id", "time_in"]
    arrivals = (occupancy.select(*visit).unionByName(booked_stays.select(*visit))
                .join(spaces.select("space_id", "location_id"), "space_id")
                .select(F.col("vehicle_id").alias("v"), F.col("location_id").alias("l"), "time_in",
                        F.to_date("time_in").alias("d")).distinct())
    last_day = F.to_date(F.greatest("start_time", "end_time"))
    days = over.withColumn("day", F.explode(F.sequence(F.to_date("start_time"), last_day, F.expr("INTERVAL 1 DAY"))))
    used = days.join(arrivals, (F.col("vehicle_id") == F.col("v")) & (F.col("location_id") == F.col("l"))
                     & (F.col("day") == F.col("d")) & F.col("time_in").between(F.col("start_time"), F.col("end_time")),
                     "left_semi").select("reservation_id")
    return over.join(used, "reservation_id", "left_anti")


def bay_utilisation(occupancy: DataFrame, booked_stays: DataFrame, spaces: DataFrame) -> DataFrame:
    """Share of every hour of the day that each bay was occupied, over all days of the history.

    Stays are cut at midnight and overlaps removed per bay and day, so time covered twice counts
    once and no task holds a bay's whole history.  Stays that last to the end of the history
    are one per bay before they are cut: the earliest covers the others.
    """
    columns = ["space_id", "time_in", "time_out"]
    stays = occupancy.select(*columns).unionByName(booked_stays.select(*columns))
    first, last = stays.agg(F.to_date(F.min("time_in")), F.to_date(F.max("time_in"))).first()
    days = (last - first).days + 1 if first else 1
    close = wall_clock(datetime.combine(last, time()) + timedelta(days=1) if last else None)
    ended = stays.select("space_id", "time_in", F.least(F.coalesce("time_out", close), close).alias("until"))
    to_the_end = ended.filter(F.col("until") == close).groupBy("space_id").agg(
        F.min("time_in").alias("time_in"), F.max("until").alias("until"))
    whole = ended.filter((F.col("until") < close) & (F.col("until") > F.col("time_in"))).distinct().unionByName(to_the_end)

    midnight = F.col("day").cast("timestamp_ntz")
    micros = [(elapsed_seconds(midnight, F.col(c)) * 1_000_000).cast("bigint") for c in ("time_in", "until")]
    parts = whole.withColumn("day", day_buckets(F.col("time_in"), F.col("until"))).select(
        "space_id", "day", F.greatest(micros[0], F.lit(0)).alias("a"), F.least(micros[1], F.lit(24 * HOUR)).alias("b"))
    before = Window.partitionBy("space_id", "day").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    fresh = parts.withColumn("a", F.greatest("a", F.max("b").over(before))).filter("a < b")
    hour = F.explode(F.sequence(F.floor(F.col("a") / HOUR), F.floor((F.col("b") - 1) / HOUR)))
    covered = F.least(F.col("b"), (F.col("hour") + 1) * HOUR) - F.greatest(F.col("a"), F.col("hour") * HOUR)
    busy = fresh.withColumn("hour", hour).groupBy("space_id", F.col("hour").cast("int").alias("hour")).agg(
        F.sum(covered).alias("busy"))

    grid = spaces.select("space_id", "location_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    share = F.coalesce(F.col("busy") / F.lit(float(HOUR * days)), F.lit(0.0))
    return grid.join(busy, ["space_id", "hour"], "left").select(
        "space_id", "location_id", "hour", share.alias("share"),
        (F.max(share).over(Window.partitionBy("space_id")) == 0).alias("never_used"))


def closure_history(log: DataFrame, locations: DataFrame) -> DataFrame:
    """Periods between the admin requests on each car park, with the state and reason each one set.

    Every request on a known car park opens a period, even if it changes nothing; unknown actions
    and unreadable bodies do not.  The next request is looked up within the day first and
    then among the days' first requests, so no task holds a car park's whole log.
    """
    requests = classify(log).filter(~F.col("reject_reason").eqNullSafe(F.lit("bad_json")))
    actions = location_action_state(commands_from(requests, LOCATION_STATUS).withColumn("location_id", F.col("path_key")))
    key = F.col("path_key").try_cast("bigint").alias("location_id")
    off = commands_from(requests, LOCATION_DISABLE).select(
        "seq", key, F.lit(True).alias("disabled"), F.col("reason").alias("disabled_reason"))
    on = commands_from(requests, LOCATION_ENABLE).select(
        "seq", key, F.lit(False).alias("disabled"), F.lit(None).cast("string").alias("disabled_reason"))
    changes = (actions.filter(F.col("disabled").isNotNull()).unionByName(off).unionByName(on)
               .join(locations.select("location_id"), "location_id", "left_semi")
               .join(requests.select("seq", F.col("received_at").alias("valid_from")), "seq")
               .withColumn("day", F.to_date("valid_from")))
    in_day = Window.partitionBy("location_id", "day").orderBy("valid_from", "seq")
    next_day = changes.groupBy("location_id", "day").agg(F.min("valid_from").alias("begins")).withColumn(
        "next_day", F.lead("begins").over(Window.partitionBy("location_id").orderBy("day"))).drop("begins")
    return (changes.withColumn("in_day", F.lead("valid_from").over(in_day)).join(next_day, ["location_id", "day"])
            .select("seq", "location_id", "valid_from", F.coalesce("in_day", "next_day").alias("valid_to"),
                    "disabled", "disabled_reason"))
