"""Watching active sessions: changes of each user's active session, and countdowns.

A user's active session is the latest-starting one that runs (walk-ins win ties,
then the higher id).  The watch keeps, per user and day, the *pieces* of time in
which one session was active.  Both results are read off the pieces: a piece that
begins with a change is a session change, and a countdown level is entered where
its moment (two hours, one hour or nothing left) falls into a piece.

The stay change feed arrives as a stream, in any order and however late.  Every
micro-batch stores its changes, finds the users they touch and the first day they
can alter, and writes these users' pieces anew from that day on; readers take the
newest revision of each day.  So nothing waits for a watermark, no change comes too
late, and a restarted stream goes on where it stopped.  Known bookings are laid out
ahead; readers pass the moment up to which they want to see rows.

Pieces are found in one pass over sessions sorted by user, day and start.  A task
holds only the running sessions of one user and day, so an account with a large
share of all stays is split over its days.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bayline.functions.rules import add_hours, wall_clock
from bayline.operators.feed import STAY_COLUMNS, merge_stay_changes
from bayline.session import fresh_folder, read_if_written
from bayline.sources.tables import STAY_CHANGES, read_table, stream_path

EPOCH = datetime(1970, 1, 1)
DAY = 86_400_000_000  # microseconds
FOREVER = 1 << 62
PIECES = ("user_id long, day long, at long, until long, changed boolean, running boolean, session_type string, "
          "session_id long, reference_number string, end_time long, previous_type string, previous_reference string")
# Microseconds before the end at which a level begins: under two hours, under one hour, nothing left.
LEVELS = [("warning", 7_200_000_000 - 1), ("danger", 3_600_000_000 - 1), ("zero", 0)]


def _micros(moment: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", wall_clock(EPOCH), moment)


def _moment(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, wall_clock(EPOCH))


def _day(micros: Column) -> Column:
    """The midnight at or before a moment."""
    return micros - F.pmod(micros, F.lit(DAY))


def all_sessions(stays: DataFrame, vehicles: DataFrame, spaces: DataFrame, locations: DataFrame,
                 reservations: DataFrame) -> DataFrame:
    """Walk-ins and paid bookings with the time they run, ``[start, stop)``, in microseconds."""
    walk_ins = (stays.join(vehicles.select("vehicle_id", "user_id"), "vehicle_id")
                .join(spaces.select("space_id", "location_id"), "space_id")
                .join(locations.select("location_id", "max_stay_hours"), "location_id")
                .select("user_id", F.lit("immediate").alias("session_type"), F.col("occupancy_id").alias("session_id"),
                        "reference_number", _micros(F.col("time_in")).alias("start"),
                        F.coalesce(_micros(F.col("time_out")), F.lit(FOREVER)).alias("stop"),
                        _micros(add_hours(F.col("time_in"), F.col("max_stay_hours"))).alias("end_time")))
    end = _micros(F.col("end_time"))
    bookings = (reservations.where(F.col("payment_status") == "paid")
                .select("user_id", F.lit("reservation").alias("session_type"),
                        F.col("reservation_id").alias("session_id"), "reference_number",
                        _micros(F.col("start_time")).alias("start"), (end + 1).alias("stop"), end.alias("end_time")))
    return walk_ins.unionByName(bookings).where("user_id IS NOT NULL AND start < stop")


class _Day:
    """One user's day: the running sessions, latest start on top, and the piece under way."""

    def __init__(self, first: dict):
        self.user, self.day, self.close = first["user_id"], first["day"], first["close"]
        self.running: list[dict] = []
        self.active = self.previous = None
        self.at, self.changed = self.day, False
        self.pieces: list[dict] = []

    def write(self, until: int) -> None:
        if until > self.at and (self.active or self.changed):
            shown = self.active or self.previous
            self.pieces.append({
                "user_id": self.user, "day": self.day, "at": self.at, "until": until, "changed": self.changed,
                "running": self.active is not None, "session_type": shown["session_type"],
                "session_id": shown["session_id"], "reference_number": self.active and shown["reference_number"],
                "end_time": self.active and shown["end_time"],
                "previous_type": self.previous and self.previous["session_type"],
                "previous_reference": self.previous and self.previous["reference_number"]})

    def switch(self, at: int, to: dict | None) -> None:
        self.write(at)
        if at > self.at or not self.changed:
            self.previous, self.at, self.changed = self.active, at, True
        self.active = to

    def stop_before(self, moment: int) -> None:
        while self.active and self.active["stop"] < moment:
            at = self.active["stop"]
            while self.running and self.running[-1]["stop"] <= at:
                self.running.pop()
            self.switch(at, self.running[-1] if self.running else None)

    def begin(self, session: dict) -> None:
        if session["start"] < self.day:  # runs since an earlier day
            self.active = session
        else:
            self.stop_before(session["start"])
            self.switch(session["start"], session)
        self.running.append(session)

    def finish(self) -> None:
        self.stop_before(self.close)
        self.write(self.close)


def _walk(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Pieces of sessions that come sorted by user, day and start."""
    day = None
    for batch in batches:
        pieces = []
        for session in batch.to_pylist():
            if day is None or (day.user, day.day) != (session["user_id"], session["day"]):
                if day:
                    day.finish()
                    pieces += day.pieces
                day = _Day(session)
            day.begin(session)
        if day:
            pieces += day.pieces
            day.pieces = []
        yield pa.RecordBatch.from_pylist(pieces, schema=schema)
    if day:
        day.finish()
        yield pa.RecordBatch.from_pylist(day.pieces, schema=schema)


def active_pieces(sessions: DataFrame, since: DataFrame | None = None) -> DataFrame:
    """When each session was its user's active one, cut at midnight.

    ``since`` (``user_id``, ``since``: first day) limits the work to some users and days.
    A session that runs on is followed to the last day on which any session starts or stops.
    """
    last = sessions.agg(F.max(F.greatest("start", F.when(F.col("stop") < FOREVER, F.col("stop"))))).first()[0] or 0
    last_day = last // DAY * DAY
    first = _day(F.col("start"))
    if since is not None:
        sessions = sessions.join(since, "user_id").where(F.col("stop") >= F.col("since"))
        first = F.greatest(first, F.col("since"))
    final = F.least(_day(F.col("stop")), F.lit(last_day))
    days = (sessions.withColumn("first", first).withColumn("final", final).where("first <= final")
            .withColumn("day", F.explode(F.sequence("first", "final", F.lit(DAY))))
            .withColumn("close", F.when(F.col("day") == last_day, F.lit(FOREVER)).otherwise(F.col("day") + DAY))
            .drop("first", "final", "since"))
    # Names sort as ties are settled: "immediate" must come last, on top.
    ordered = days.repartition("user_id", "day").sortWithinPartitions(
        "user_id", "day", "start", F.desc("session_type"), "session_id")
    kinds = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in PIECES.split(", "))])
    return ordered.mapInArrow(lambda batches: _walk(batches, schema), PIECES)


def session_watch(spark: SparkSession, source: str, occupancy: DataFrame, vehicles: DataFrame, spaces: DataFrame,
                  locations: DataFrame, reservations: DataFrame, out: str, checkpoint: str,
                  pattern: str | None = None, files_per_trigger: int | None = None) -> None:
    """Process all changes that ``source`` has and the checkpoint has not seen.

    Batch N writes ``changes``, ``revisions`` and ``pieces`` under ``batch_id=N``; a batch that is
    repeated after a failure replaces its own output.
    """
    reader = spark.readStream.schema(STAY_CHANGES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")
        seen = spark.read.schema(f"{_ddl(batch)}, batch_id long").parquet(f"{out}/changes").where(
            F.col("batch_id") <= batch_id)
        sessions = all_sessions(merge_stay_changes(occupancy, seen), vehicles, spaces, locations, reservations)
        if batch_id == 0:
            touched = sessions
        else:
            # Every known version of the changed stays, since a change may name another vehicle or start.
            stays = seen.where(F.col("batch_id") == batch_id).select("occupancy_id").distinct()
            versions = occupancy.select(*STAY_COLUMNS).unionByName(seen.select(*STAY_COLUMNS)).join(
                stays, "occupancy_id", "left_semi").withColumn("time_out", F.lit(None).cast("timestamp_ntz"))
            touched = all_sessions(versions, vehicles, spaces, locations, reservations.limit(0))
        touched.groupBy("user_id").agg(_day(F.min("start")).alias("since")).write.mode("overwrite").parquet(
            f"{out}/revisions/batch_id={batch_id}")
        since = None if batch_id == 0 else spark.read.parquet(f"{out}/revisions/batch_id={batch_id}")
        active_pieces(sessions, since).write.mode("overwrite").parquet(f"{out}/pieces/batch_id={batch_id}")

    query = (reader.parquet(source).writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if read_if_written(spark, f"{out}/pieces") is None:  # an empty feed: bookings and the snapshot remain
        apply(spark.createDataFrame([], STAY_CHANGES), 0)


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def current_pieces(spark: SparkSession, out: str) -> DataFrame:
    """The newest revision of every user's days."""
    newer = Window.partitionBy("user_id").orderBy(F.desc("batch_id")).rowsBetween(Window.unboundedPreceding, -1)
    revisions = spark.read.schema("user_id long, since long, batch_id long").parquet(f"{out}/revisions").select(
        "user_id", "batch_id", F.coalesce(F.min("since").over(newer), F.lit(FOREVER)).alias("replaced"))
    pieces = spark.read.schema(f"{PIECES}, batch_id long").parquet(f"{out}/pieces")
    return (pieces.join(revisions, ["user_id", "batch_id"]).where("at < replaced")
            .withColumn("until", F.least("until", "replaced")).drop("batch_id", "replaced"))


def session_changes(pieces: DataFrame) -> DataFrame:
    """A row whenever a user's active session starts, switches or ends."""
    change = F.when(~F.col("running"), "ended").when(F.col("previous_type").isNull(), "started").otherwise("switched")
    return pieces.where("changed").select(
        "user_id", _moment(F.col("at")).alias("at"), change.alias("change"), "session_type", "session_id",
        "reference_number", "previous_reference")


def countdown_levels(pieces: DataFrame) -> DataFrame:
    """A row whenever an active session enters a countdown level, also by becoming active in it."""
    begins = [F.col("end_time") - before for _, before in LEVELS]
    nexts = [*begins[1:], F.lit(FOREVER)]
    levels = F.array(*[F.struct(F.lit(name).alias("level"), begin.alias("begins"), then.alias("next"))
                       for (name, _), begin, then in zip(LEVELS, begins, nexts)])
    entered = F.greatest("begins", "at")
    return (pieces.where("running AND end_time IS NOT NULL").select("*", F.inline(levels))
            .where((F.col("begins") >= F.col("at")) | (F.col("changed") & (F.col("next") > F.col("at"))))
            .where(entered < F.col("until"))
            .select("user_id", _moment(entered).alias("at"), "level", "session_type", "session_id",
                    "reference_number", _moment(F.col("end_time")).alias("end_time")))


def watch_tables(spark: SparkSession, root: str) -> DataFrame:
    """Run the watch over the tables in ``root`` and return the pieces."""
    folder = fresh_folder(spark, "session-watch")
    tables = [read_table(spark, root, name) for name in (
        "parking_occupancy", "driver_vehicles", "parking_spaces", "parking_locations", "parking_reservations")]
    session_watch(spark, stream_path(root, "stay_changes"), *tables, f"{folder}/out", f"{folder}/checkpoint")
    return current_pieces(spark, f"{folder}/out")


def active_session_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a user's active session."""
    return session_changes(watch_tables(spark, root))


def countdown_transitions_job(spark: SparkSession, root: str) -> DataFrame:
    """Every countdown level an active session enters: warning, danger, zero."""
    return countdown_levels(watch_tables(spark, root))
