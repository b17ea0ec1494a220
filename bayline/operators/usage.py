"""How car parks are really used: bays in use over time, visits, visitors and a forecast.

All of these read two tables of stays, walk-ins and those of drivers with a booking.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayline.functions.rules import hour_floor, minutes_between, wall_clock
from bayline.functions.running import running
from bayline.operators.availability import in_service
from bayline.session import write_and_read

STAY = ["space_id", "vehicle_id", "time_in", "time_out"]
NEVER = datetime(9999, 1, 1)  # stands for the end of an open stay


def all_stays(occupancy: DataFrame, booked_stays: DataFrame) -> DataFrame:
    """Both tables of stays in one, each stay once: (``booked``, ``stay_id``) and the common columns."""
    walk_ins = occupancy.select(F.lit(False).alias("booked"), F.col("occupancy_id").alias("stay_id"), *STAY)
    booked = booked_stays.select(F.lit(True).alias("booked"), F.col("booked_stay_id").alias("stay_id"), *STAY)
    return walk_ins.unionByName(booked).distinct()


def span_of_days(*tables: DataFrame) -> tuple:
    """First and last day with an arrival in any of the tables, None if there is none."""
    spans = [t.agg(F.to_date(F.min("time_in")), F.to_date(F.max("time_in"))).first() for t in tables]
    days = [day for span in spans for day in span if day is not None]
    return (min(days), max(days)) if days else (None, None)


def each_step(locations: DataFrame, first: datetime, last: datetime, step: str) -> DataFrame:
    """(``location_id``, ``at``) for every car park and every step from ``first`` to ``last``."""
    moments = F.sequence(wall_clock(first), wall_clock(last), F.expr(f"INTERVAL 1 {step}"))
    return locations.select("location_id", F.explode(moments).alias("at"))


def bays_in_use(stays: DataFrame, spaces: DataFrame, moments: DataFrame) -> DataFrame:
    """(``location_id``, ``at``, ``in_use``) whenever the number of occupied bays may change.

    ``moments`` (location_id, at) adds moments at which the number is wanted anyway.  A bay in
    service counts once however many stays it has.  Each stay adds to its bay only the time
    that no earlier stay covers, so the number is a running sum of arrivals less departures.
    """
    until = F.coalesce("time_out", wall_clock(NEVER))
    stays = stays.select("space_id", "time_in", until.alias("until")).where("until > time_in")
    covered = running(stays, ["space_id"], ["time_in", "until"], "until", "before")
    fresh = covered.select("space_id", F.greatest("time_in", "before").alias("since"), "until").where("since < until")
    steps = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"))))
    changes = (fresh.join(in_service(spaces).select("space_id", "location_id"), "space_id")
               .select("location_id", steps.alias("s")).select("location_id", "s.*").where(F.col("at") < wall_clock(NEVER)))
    net = (changes.unionByName(moments.select("location_id", "at", F.lit(0).alias("change")))
           .groupBy("location_id", "at").agg(F.sum("change").alias("change")))
    return running(net, ["location_id"], ["at"], "change", "in_use", "sum", with_row=True, piece="hour").select(
        "location_id", "at", "in_use")


def peak_occupancy(occupancy: DataFrame, booked_stays: DataFrame, spaces: DataFrame, locations: DataFrame) -> DataFrame:
    """The most bays in use at once per car park and day, and the first moment with that number.

    Days run from the first to the last arrival of both tables; without arrivals there are none.
    """
    columns = ["space_id", "time_in", "time_out"]
    first, last = span_of_days(occupancy, booked_stays)
    if first is None:
        return locations.select("location_id", F.lit(None).cast("date").alias("day"), F.lit(0).cast("bigint").alias("peak"),
                                F.lit(None).cast("timestamp_ntz").alias("peak_at")).limit(0)
    days = each_step(locations, datetime.combine(first, time()), datetime.combine(last, time()), "DAY")
    level = bays_in_use(occupancy.select(*columns).unionByName(booked_stays.select(*columns)), spaces, days)
    # The lowest struct has the greatest number and, among equals, the earliest moment.
    top = F.min(F.struct((-F.col("in_use")).alias("less"), "at"))
    daily = level.where(F.to_date("at") <= F.lit(last)).groupBy("location_id", F.to_date("at").alias("day")).agg(
        top.alias("top"))
    # Bays of car parks that are not listed are left out.
    return daily.join(locations.select("location_id"), "location_id", "left_semi").select(
        "location_id", "day", (-F.col("top.less")).alias("peak"),
        F.when(F.col("top.less") < 0, F.col("top.at")).alias("peak_at"))


def vehicle_visits(occupancy: DataFrame, booked_stays: DataFrame, spaces: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Stays of a vehicle less than ``gap_minutes`` (1 or more) apart, joined into visits.

    A stay that is open or ends before it began counts as ending at once.  The latest end so far
    is carried over days, so a shared vehicle's history is spread over its days.
    """
    until = F.greatest("time_in", F.coalesce("time_out", "time_in"))
    stays = all_stays(occupancy, booked_stays).withColumn("until", until)
    order = ["time_in", "until", "booked", "stay_id"]
    stays = running(stays, ["vehicle_id"], order, "until", "before")
    opens = F.col("before").isNull() | (
        F.col("time_in") >= F.timestamp_add("MINUTE", F.lit(gap_minutes), F.col("before")))
    stays = running(stays.withColumn("opens_at", F.when(opens, F.col("time_in"))),
                    ["vehicle_id"], order, "opens_at", "visit_start", with_row=True)
    located = stays.join(spaces.select("space_id", "location_id"), "space_id", "left")
    # First per car park, so that counting different ones needs no set of rows.
    parts = located.groupBy("vehicle_id", "visit_start", "location_id").agg(
        F.max("until").alias("until"), F.count(F.lit(1)).alias("stays"), F.max(F.col("time_out").isNull()).alias("open"))
    return parts.groupBy("vehicle_id", "visit_start").agg(
        F.max("until").alias("visit_end"), F.sum("stays").alias("stays"), F.count("location_id").alias("car_parks"),
        F.max("open").alias("still_open"))


# Sketches of this size (2 ** 14 registers) are off by less than 1%, small counts hardly at all.
SKETCH_BITS = 14


def daily_visitors(occupancy: DataFrame, booked_stays: DataFrame, spaces: DataFrame) -> DataFrame:
    """Per car park and day a mergeable summary (``sketch``) of the vehicles that arrived."""
    columns = ["space_id", "vehicle_id", "time_in"]
    arrivals = occupancy.select(*columns).unionByName(booked_stays.select(*columns))
    return (arrivals.join(spaces.select("space_id", "location_id"), "space_id")
            .groupBy("location_id", F.to_date("time_in").alias("day"))
            .agg(F.hll_sketch_agg("vehicle_id", F.lit(SKETCH_BITS)).alias("sketch")))


def visitors_between(summary: DataFrame, first, last) -> DataFrame:
    """Different vehicles per car park from ``first`` to ``last`` (dates), by the daily summary alone."""
    return summary.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("location_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("visitors"))


def visitor_counts(summary: DataFrame, locations: DataFrame, first, last, days: int = 28) -> DataFrame:
    """Different vehicles per car park in the ``days`` days up to each day from ``first`` to ``last``."""
    grid = each_step(locations, datetime.combine(first, time()), datetime.combine(last, time()), "DAY").select(
        "location_id", F.to_date("at").alias("day"))
    number = F.datediff("day", F.lit(first))
    recent = Window.partitionBy("location_id").orderBy(number).rangeBetween(-(days - 1), 0)
    seen = grid.join(summary, ["location_id", "day"], "left").withColumn("union", F.hll_union_agg("sketch").over(recent))
    return seen.select("location_id", "day", F.coalesce(
        F.hll_sketch_estimate("union").cast("double"), F.lit(0.0)).alias("visitors"))


# --------------------------------------------------------- published data ----
PERIODS = ["hour", "day", "month"]


def publish_stay_counts(occupancy: DataFrame, booked_stays: DataFrame, spaces: DataFrame, k: int = 10) -> DataFrame:
    """Stays and vehicles per car park and period, only for groups of at least ``k`` vehicles.

    Arrivals of an hour with too few vehicles are grouped again by day, what is left of that by
    month.  The last rest is returned as well, with a null ``period``: it must not be published.
    """
    stays = all_stays(occupancy, booked_stays).join(spaces.select("space_id", "location_id"), "space_id")
    # A row per car park, hour and vehicle is all that any period needs.
    left = stays.groupBy("location_id", hour_floor(F.col("time_in")).alias("starts"), "vehicle_id").agg(
        F.count(F.lit(1)).alias("stays"))
    published = []
    for period in PERIODS:
        if period != "hour":
            begins = F.to_date("starts") if period == "day" else F.trunc(F.to_date("starts"), "month")
            left = left.groupBy("location_id", begins.cast("timestamp_ntz").alias("starts"), "vehicle_id").agg(
                F.sum("stays").alias("stays"))
        left = write_and_read(left, f"stays-by-{period}")
        groups = left.groupBy("location_id", "starts").agg(
            F.sum("stays").alias("stays"), F.count(F.lit(1)).alias("vehicles")).where(F.col("vehicles") >= k)
        published.append(groups.select("location_id", F.lit(period).alias("period"), "starts", "stays", "vehicles"))
        left = left.join(groups.select("location_id", "starts"), ["location_id", "starts"], "left_anti")
    withheld = left.groupBy("location_id", F.lit(None).cast("string").alias("period"), "starts").agg(
        F.sum("stays").alias("stays"), F.countDistinct("vehicle_id").alias("vehicles"))
    hours, days, months = published
    return hours.unionByName(days).unionByName(months).unionByName(withheld)


# ------------------------------------------------------------- forecast ----
WEEK = timedelta(days=7)


def known_before(occupancy: DataFrame, as_of: datetime) -> DataFrame:
    """Stays as they were known just before ``as_of``: later arrivals missing, later exits still open."""
    now = wall_clock(as_of)
    return occupancy.where(F.col("time_in") < now).withColumn("time_out", F.when(F.col("time_out") < now, F.col("time_out")))


def forecast_occupancy(occupancy: DataFrame, spaces: DataFrame, locations: DataFrame, as_of: datetime,
                       weeks: int = 8, fade: float = 0.85) -> DataFrame:
    """Expected bays in use per car park for the 168 hours from ``as_of``, from earlier hours only.

    Each hour of the week has a usual number: its mean over the last ``weeks`` weeks, a week
    counting ``fade`` times as much as the one after it.  Bays taken for good (stays never closed)
    raise all hours alike, so the numbers are shifted to the level of the last week.
    """
    first = as_of - weeks * WEEK
    hours = each_step(locations, first, as_of - timedelta(hours=1), "HOUR")
    level = bays_in_use(known_before(occupancy, as_of), spaces, hours)
    ago = F.floor((minutes_between(F.col("at"), wall_clock(as_of)) - 1) / (7 * 24 * 60)).cast("int")
    past = (level.where((F.col("at") >= wall_clock(first)) & (F.col("at") < wall_clock(as_of))
                        & (hour_floor(F.col("at")) == F.col("at")))
            .withColumn("ago", ago)
            .withColumn("hour", F.timestamp_add("DAY", 7 * (F.col("ago") + 1), F.col("at"))))
    weekly = Window.partitionBy("location_id", "ago")
    past = past.withColumn("mean", F.avg("in_use").over(weekly))
    weight = F.pow(F.lit(fade), F.col("ago"))
    shape = F.sum((F.col("in_use") - F.col("mean")) * weight) / F.sum(weight)
    recent = F.max(F.when(F.col("ago") == 0, F.col("mean")))
    fitted = past.groupBy("location_id", "hour").agg((shape + recent).alias("expected"))
    coming = each_step(locations, as_of, as_of + WEEK - timedelta(hours=1), "HOUR").withColumnRenamed("at", "hour")
    return coming.join(fitted, ["location_id", "hour"], "left").select(
        "location_id", "hour", F.greatest(F.coalesce("expected", F.lit(0.0)), F.lit(0.0)).alias("expected"))
