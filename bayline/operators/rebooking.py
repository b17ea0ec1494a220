"""Who parks where: untangling double bookings, the fewest bays for all bookings, and bookings of stays."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayline.functions.numbering import global_position
from bayline.functions.rules import elapsed_seconds, minutes_between, wall_clock
from bayline.functions.running import running
from bayline.operators.allocation import qualifying_bays
from bayline.operators.changes import Change
from bayline.session import write_and_read

QUARTER = 15 * 60 * 1_000_000  # microseconds
DAY = 96 * QUARTER
# Order in which the rows of a group are read.
BAY, TAKEN, WAITING = 0, 1, 2


class Timetable:
    """The bays of a group and the bookings settled so far on them.

    ``taken`` has the times per bay and day.  ``full`` has, per quarter of an hour, the bays that are
    taken for all of it, as the bits of one number: a search passes over those together.
    """

    def __init__(self):
        self.bays, self.place = [], {}
        self.taken, self.full = defaultdict(list), defaultdict(int)

    def offer(self, bay: int) -> None:
        self.place.setdefault(bay, len(self.bays))
        self.bays.append(bay)

    def free(self, bay: int, start: int, end: int) -> bool:
        return not any(e > start and s < end for day in range(start // DAY, end // DAY + 1)
                       for s, e in self.taken.get((bay, day), ()))

    def settle(self, bay: int, start: int, end: int) -> None:
        for day in range(start // DAY, end // DAY + 1):
            self.taken[bay, day].append((start, end))
        if bay in self.place:
            for quarter in range(-(-start // QUARTER), end // QUARTER):
                self.full[quarter] |= 1 << self.place[bay]

    def first_free(self, start: int, end: int) -> int | None:
        """The first bay offered that is free from ``start`` to ``end``."""
        left = (1 << len(self.bays)) - 1
        if start < end:
            for quarter in range(start // QUARTER, -(-end // QUARTER)):
                left &= ~self.full.get(quarter, 0)
                if not left:
                    return None
        while left:
            lowest = left & -left
            bay = self.bays[lowest.bit_length() - 1]
            if self.free(bay, start, end):
                return bay
            left ^= lowest
        return None


def settled_in_order(rows: DataFrame, group: list[str]) -> DataFrame:
    """Give each waiting booking, by id, the lowest of its group's bays that is free for its time.

    ``rows`` has the ``group`` columns and kind, id, space_id, since, until (microseconds): bays on
    offer, times already taken and bookings waiting.  A waiting booking depends on all earlier ones
    of its group, so a group is read in order by one task, row by row; what it keeps in memory is the
    timetable of the group's bays, on which bookings never overlap.
    """
    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, table = None, Timetable()
        for batch in batches:
            found = []
            keys = zip(*[batch[c] for c in group])
            for key, kind, number, bay, since, until in zip(
                    keys, batch["kind"], batch["id"], batch["space_id"], batch["since"], batch["until"]):
                if key != current:
                    current, table = key, Timetable()
                if kind == BAY:
                    table.offer(bay)
                elif kind == TAKEN:
                    table.settle(bay, since, until)
                else:
                    place = table.first_free(since, until)
                    if place is not None:
                        table.settle(place, since, until)
                    found.append((number, place))
            yield pd.DataFrame(found, columns=["id", "place"]).astype({"id": "int64", "place": "Int64"})

    return rows.repartition(*group).sortWithinPartitions(*group, "kind", "id", "space_id").mapInPandas(
        settle, "id long, place long")


def rebook_double_bookings(reservations: DataFrame, spaces: DataFrame, as_of: datetime) -> Change:
    """Move later-made paid bookings that share a bay with earlier ones to free bays of their car park.

    Bookings begun by ``as_of`` stay.  The others keep their bay in order of id unless it is taken;
    then those left over get, in the same order, the lowest free bay of their car park and class.
    Without one a booking stays as it is.  The next bookings carry the new bays.
    """
    epoch = wall_clock(datetime(1970, 1, 1))
    since, until = ((elapsed_seconds(epoch, F.col(c)) * 1_000_000).cast("bigint") for c in ("start_time", "end_time"))
    paid = reservations.where((F.col("payment_status") == "paid") & (F.col("end_time") > wall_clock(as_of))).select(
        F.col("reservation_id").alias("id"), "space_id", "location_id", "start_time", "end_time",
        since.alias("since"), until.alias("until"))
    # Of the bookings already running on a bay, the one that lasts longest blocks for all.
    begun = paid.where(F.col("start_time") <= wall_clock(as_of)).groupBy("space_id").agg(
        F.max_by(F.struct("since", "until", "start_time", "end_time"), "until").alias("b")).select("space_id", "b.*")
    later = paid.where(F.col("start_time") > wall_clock(as_of))

    # Bookings of a bay whose times hang together form a run; runs do not touch each other.
    both = later.withColumn("kind", F.lit(WAITING)).unionByName(
        begun.withColumns({"kind": F.lit(TAKEN), "id": F.lit(0).cast("bigint"), "location_id": F.lit(None).cast("bigint")}))
    both = running(both, ["space_id"], ["start_time", "end_time", "id"], "end_time", "before")
    opens = F.when(F.col("before").isNull() | (F.col("start_time") >= F.col("before")), F.col("since"))
    both = write_and_read(running(both.withColumn("opens", opens), ["space_id"], ["start_time", "end_time", "id"],
                                  "opens", "run", with_row=True), "bookings-by-run")
    shared = both.groupBy("space_id", "run").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    columns = ["kind", "id", "space_id", "since", "until"]
    tangled = both.join(shared, ["space_id", "run"], "left_semi").select("run", *columns)
    own_bay = shared.select("run", F.lit(BAY).alias("kind"), F.lit(0).cast("bigint").alias("id"), "space_id",
                            F.lit(0).cast("bigint").alias("since"), F.lit(0).cast("bigint").alias("until"))
    rows = tangled.unionByName(own_bay).withColumn("bay", F.col("space_id"))
    lost = settled_in_order(rows, ["bay", "run"]).where("place IS NULL").select("id")
    moving = write_and_read(later.join(lost, "id"), "bookings-without-bay")

    bays = qualifying_bays(spaces)
    group = ["location_id", "accessible"]
    kinds = spaces.where("special_type IS NOT NULL").select("space_id", (F.col("special_type") == "disabled").alias("accessible"))
    waiting = moving.join(kinds, "space_id").withColumn("kind", F.lit(WAITING)).select(*group, *columns)
    kept = later.join(moving.select("id"), "id", "left_anti").select("space_id", "since", "until").unionByName(
        begun.select("space_id", "since", "until"))
    taken = kept.join(bays, "space_id").withColumns({"kind": F.lit(TAKEN), "id": F.lit(0).cast("bigint")}).select(*group, *columns)
    offered = bays.withColumns({"kind": F.lit(BAY), "id": F.lit(0).cast("bigint"), "since": F.lit(0).cast("bigint"),
                                "until": F.lit(0).cast("bigint")}).select(*group, *columns)
    wanted = waiting.select(*group).distinct()
    settled = settled_in_order(taken.unionByName(offered).join(wanted, group, "left_semi").unionByName(waiting), group)

    named = spaces.select(F.col("space_id").alias("place"), F.col("space_number").alias("new_space_number"))
    outcomes = write_and_read(
        moving.select("id", F.col("space_id").alias("old_space_id")).join(settled, "id", "left").join(named, "place", "left")
        .select(F.col("id").alias("reservation_id"), "old_space_id", F.col("place").alias("new_space_id"), "new_space_number"),
        "rebookings")
    moved = outcomes.where("new_space_id IS NOT NULL").drop("old_space_id")
    following = (reservations.join(moved, "reservation_id", "left")
                 .withColumn("space_id", F.coalesce("new_space_id", "space_id"))
                 .withColumn("space_number", F.coalesce("new_space_number", "space_number")).select(*reservations.columns))
    return Change(outcomes, {"parking_reservations": following})


def fewest_bays_plan(reservations: DataFrame, spaces: DataFrame) -> DataFrame:
    """The fewest bays that hold all paid bookings of a car park and class, and a bay number for each booking.

    With ``n`` bays needed, the ``i``-th booking to start follows, on the same bay, the one that is
    ``i - n``-th to end: that many have ended by then, as no more than ``n`` run at once.  The first
    ``n`` bookings open the bays; the others find theirs by following these links, in steps that double.
    """
    group = ["location_id", "accessible"]
    accessible = F.coalesce(F.col("special_type") == "disabled", F.lit(False)).alias("accessible")
    paid = (reservations.where((F.col("payment_status") == "paid") & (F.col("end_time") > F.col("start_time")))
            .join(spaces.select("space_id", "special_type"), "space_id", "left")
            .select("reservation_id", "location_id", accessible, "start_time", "end_time"))
    paid = write_and_read(paid, "paid-bookings")
    steps = paid.select(*group, F.explode(F.array(
        F.struct(F.col("start_time").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("change")))).alias("s")).select(*group, "s.*")
    net = steps.groupBy(*group, "at").agg(F.sum("change").alias("change"))
    needed = running(net, group, ["at"], "change", "now", "sum", with_row=True).groupBy(*group).agg(
        F.max("now").alias("bays_needed"))

    # Rank in the whole order less the bookings of the groups before.
    before = Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1)
    ahead = paid.groupBy(*group).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "ahead", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")

    def ranked(time: str, name: str) -> DataFrame:
        return global_position(paid, [*group, time, "reservation_id"], name).join(ahead, group).withColumn(
            name, F.col(name) - F.col("ahead")).drop("ahead")

    starts = ranked("start_time", "i").join(needed, group).select("reservation_id", *group, "i", "bays_needed")
    ends = ranked("end_time", "e").select("reservation_id", "e")
    both = write_and_read(starts.join(ends, "reservation_id"), "booking-ranks")
    ended = both.select(*group, (F.col("e") + F.col("bays_needed")).alias("i"), F.col("i").alias("follows"))
    links = write_and_read(both.select(*group, "i", "bays_needed").join(ended, [*group, "i"], "left").select(
        *group, "i", "bays_needed", F.coalesce("follows", "i").alias("bay")), "bay-links")
    while links.where("bay > bays_needed").limit(1).count():
        further = links.select(*group, F.col("i").alias("bay"), F.col("bay").alias("next"))
        links = write_and_read(links.join(further, [*group, "bay"]).select(
            *group, "i", "bays_needed", F.col("next").alias("bay")), "bay-links")
    return both.select("reservation_id", *group, "i").join(links, [*group, "i"]).select(
        "reservation_id", *group, F.col("bay").alias("bay_number"), "bays_needed")


def match_booked_stays(booked_stays: DataFrame, reservations: DataFrame, spaces: DataFrame) -> DataFrame:
    """The paid booking that each booked stay used, if any, and how far past its end the stay lasted.

    Stays and bookings meet per vehicle, car park and day; the latest-starting booking wins.
    """
    stays = booked_stays.distinct().join(spaces.select("space_id", "location_id"), "space_id", "left")
    last_day = F.greatest(F.to_date("start_time"), F.to_date("end_time"))
    bookings = reservations.where(F.col("payment_status") == "paid").select(
        "vehicle_id", "location_id", "reservation_id", F.col("space_id").alias("booked_bay"), "start_time", "end_time",
        F.explode(F.sequence(F.to_date("start_time"), last_day, F.expr("INTERVAL 1 DAY"))).alias("day"))
    key = ["vehicle_id", "location_id", "day"]
    best = (stays.withColumn("day", F.to_date("time_in")).join(bookings, key)
            .where(F.col("time_in").between(F.col("start_time"), F.col("end_time")))
            .groupBy("booked_stay_id").agg(F.max(F.struct(
                "start_time", (-F.col("reservation_id")).alias("less"), "booked_bay", "end_time")).alias("b")))
    late = F.greatest(minutes_between(F.col("b.end_time"), F.col("time_out")), F.lit(0).cast("bigint"))
    return stays.join(best, "booked_stay_id", "left").select(
        "booked_stay_id", (-F.col("b.less")).alias("reservation_id"),
        (F.col("space_id") == F.col("b.booked_bay")).alias("on_booked_bay"),
        F.when(F.col("time_out").isNotNull() & F.col("b").isNotNull(), late).alias("overrun_minutes"))
