"""Replaying the whole request log against the table snapshots.

The log is cut into consecutive time chunks (the whole log by default, or
calendar months).
Within a chunk, commands are applied kind by kind in the order their effects
depend on each other: new accounts before their vehicles, car-park closures
before bookings, bookings before payments, walk-ins before the end of
sessions, and deletes last.  Each kind is one bulk job over all of its
commands in the chunk, which equals applying them one at a time in ``seq``
order within that kind.  A booking sees its car park open or closed as it was
when the booking came, and a stay begins or ends when its request came.

After each chunk the seven snapshots and the outcomes are written to
``chunk=<n>`` folders and a marker is written last; a restarted replay finds
the newest marker and continues from that chunk's snapshots, so a stop loses
at most the chunk in progress and never applies a chunk twice.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayline.functions.rules import wall_clock
from bayline.operators import changes
from bayline.operators.validation import payment_valid
from bayline.session import materialize, read_if_written
from bayline.sources import requests as rq
from bayline.sources.tables import CORE_TABLES, SCHEMAS


def _chunks(spark: SparkSession, log: DataFrame, chunking: str = "all") -> list[tuple[datetime, datetime]]:
    """Time ranges covering the log: one for ``all``, calendar months for ``month``."""
    span = log.agg(F.min("received_at"), F.max("received_at")).first()
    if span[0] is None:
        return []
    if chunking == "all":
        return [(span[0], span[1] + timedelta(microseconds=1))]
    lo, hi = span[0].replace(day=1, hour=0, minute=0, second=0, microsecond=0), span[1]
    out = []
    while lo <= hi:
        nxt = lo.replace(year=lo.year + 1, month=1) if lo.month == 12 else lo.replace(month=lo.month + 1)
        out.append((lo, nxt))
        lo = nxt
    return out


def _outcome_rows(cmds: DataFrame, outcomes: DataFrame, key: str | None, route: str) -> DataFrame:
    """Outcome per request; per-key outcomes are given to every request naming the key."""
    if key is None:
        return outcomes.select("seq", F.lit(route).alias("route"), "outcome")
    return cmds.select("seq", F.col(key)).join(outcomes.select(key, "outcome"), key, "left").select(
        "seq", F.lit(route).alias("route"), F.coalesce(F.col("outcome"), F.lit("invalid")).alias("outcome"))


def apply_chunk(tables: dict[str, DataFrame], log: DataFrame, as_of: datetime) -> tuple[dict, DataFrame]:
    """Apply one chunk of the log; returns the next snapshots and the outcomes."""
    t = dict(tables)
    results = []
    # Parse the chunk's bodies once; every kind below reads this copy.  Passwords and card numbers
    # are not in it: cards are checked here and only the verdict is kept.
    parsed = rq.classify(log)
    classified = materialize(rq.without_secrets(parsed))
    pays = rq.commands_from(parsed, rq.PAYMENT)
    pays = materialize(pays.select("seq", "reservation_id", payment_valid(pays).alias("card_ok")))

    def cmds(route):
        return rq.commands_from(classified, route)

    def typed(route):
        return rq.typed_from(classified, route)

    reg = cmds(rq.REGISTER)
    ch = changes.register_users(t["users"], t["driver_vehicles"], reg, as_of)
    t.update(ch.snapshots)
    results.append(_outcome_rows(reg, ch.outcomes, None, rq.REGISTER))

    add = cmds(rq.ADD_VEHICLE)
    ch = changes.add_vehicles(t["driver_vehicles"], t["users"], add, as_of)
    t.update(ch.snapshots)
    results.append(_outcome_rows(add, ch.outcomes, None, rq.ADD_VEHICLE))

    types = cmds(rq.SET_USER_TYPE).withColumn("user_id", F.col("path_key"))
    ch = changes.set_user_types(t["users"], types, as_of)
    t.update(ch.snapshots)
    results.append(_outcome_rows(types, ch.outcomes, None, rq.SET_USER_TYPE))

    actions = cmds(rq.LOCATION_STATUS).withColumn("location_id", F.col("path_key"))
    ch = changes.apply_location_actions(t["parking_locations"], actions, as_of)
    results.append(ch.snapshots["request_outcomes"].select("seq", F.lit(rq.LOCATION_STATUS).alias("route"),
                                                           "outcome"))

    off = cmds(rq.LOCATION_DISABLE).select("seq", F.col("path_key").alias("location_id"),
                                          F.lit(False).alias("enabled"), "reason")
    on = cmds(rq.LOCATION_ENABLE).select("seq", F.col("path_key").alias("location_id"),
                                        F.lit(True).alias("enabled"), F.lit(None).cast("string").alias("reason"))
    switches = off.unionByName(on)
    # Both kinds of request set the same state, so they count in one order of arrival.
    before = t["parking_locations"]
    changed = materialize(changes.location_changes(actions, switches))
    t["parking_locations"] = changes.apply_location_changes(before, changed, as_of)
    known = t["parking_locations"].select(F.col("location_id").cast("string").alias("location_id"),
                                          F.lit("applied").alias("outcome"))
    results.append(switches.join(known, "location_id", "left").select(
        "seq", F.lit("PUT /api/admin/locations/:id/enable|disable").alias("route"),
        F.coalesce(F.col("outcome"), F.lit("no_match")).alias("outcome")))

    bookings = typed(rq.BOOKING)
    ch = changes.create_reservations(t["parking_locations"], t["parking_spaces"], t["parking_reservations"],
                                     bookings, as_of, changes.disabled_at_request(before, changed, bookings))
    t.update(ch.snapshots)
    results.append(_outcome_rows(bookings, ch.outcomes, None, rq.BOOKING))

    ch = changes.apply_payments(t["parking_reservations"], pays)
    t.update(ch.snapshots)
    pay_keys = pays.withColumn("reservation_id", F.col("reservation_id").try_cast("bigint"))
    results.append(_outcome_rows(pay_keys, ch.outcomes, "reservation_id", rq.PAYMENT))

    walks = typed(rq.WALK_IN)
    ch = changes.start_sessions(t["parking_spaces"], t["parking_occupancy"], t["driver_vehicles"], walks, "received_at")
    t.update(ch.snapshots)
    results.append(_outcome_rows(walks, ch.outcomes, None, rq.WALK_IN))

    ends = cmds(rq.END_SESSION).withColumn("reference_number", F.col("path_key"))
    ch = changes.end_sessions(t["parking_occupancy"], ends, "received_at")
    t.update(ch.snapshots)
    results.append(_outcome_rows(ends, ch.outcomes, "reference_number", rq.END_SESSION))

    drops = cmds(rq.DELETE_VEHICLE).withColumn("vehicle_id", F.col("path_key").try_cast("bigint"))
    ch = changes.remove_vehicles(t["driver_vehicles"], t["parking_occupancy"], t["parking_reservations"],
                                 drops.select("vehicle_id"))
    t.update(ch.snapshots)
    results.append(_outcome_rows(drops, ch.outcomes, "vehicle_id", rq.DELETE_VEHICLE))

    gone = cmds(rq.DELETE_USER).withColumn("user_id", F.col("path_key").try_cast("bigint"))
    ch = changes.delete_users(t["users"], t["driver_vehicles"], t["feedback"], t["parking_occupancy"],
                              t["parking_reservations"], gone.select("user_id"), as_of)
    t.update(ch.snapshots)
    results.append(_outcome_rows(gone, ch.outcomes, "user_id", rq.DELETE_USER))

    notes = cmds(rq.FEEDBACK)
    ch = changes.submit_feedback(t["feedback"], notes, as_of)
    t.update(ch.snapshots)
    results.append(_outcome_rows(notes, ch.outcomes, None, rq.FEEDBACK))

    logins = cmds(rq.LOGIN)
    emails = t["users"].select(F.lower(F.col("email")).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    results.append(logins.withColumn("_k", F.lower(F.col("email"))).join(emails, "_k", "left").select(
        "seq", F.lit(rq.LOGIN).alias("route"),
        F.when(F.col("_hit").isNotNull(), F.lit("found")).otherwise(F.lit("not_found")).alias("outcome")))

    outcomes = results[0]
    for r in results[1:]:
        outcomes = outcomes.unionByName(r)
    return t, outcomes


def _done_chunks(spark: SparkSession, folder: str) -> list[int]:
    done = read_if_written(spark, f"{folder}/done")
    return sorted(r[0] for r in done.select("chunk").collect()) if done else []


def replay_request_log(spark: SparkSession, tables: dict[str, DataFrame], log: DataFrame, folder: str,
                       chunking: str = "all") -> DataFrame:
    """Apply the whole log chunk by chunk; resumes after the newest finished chunk.

    ``chunking="all"`` applies the log as one chunk, kind by kind; ``"month"``
    keeps the order between kinds at month granularity at the cost of a full
    set of bulk jobs per month.
    """
    chunks = _chunks(spark, log, chunking)
    done = _done_chunks(spark, folder)
    current = dict(tables)
    if done:
        last = done[-1]
        current = {n: spark.read.schema(SCHEMAS[n]).parquet(f"{folder}/chunk={last}/{n}") for n in CORE_TABLES}
    for i, (lo, hi) in enumerate(chunks):
        if i in done:
            continue
        part = log.filter((F.col("received_at") >= wall_clock(lo)) & (F.col("received_at") < wall_clock(hi)))
        nxt, outcomes = apply_chunk(current, part, hi)
        base = f"{folder}/chunk={i}"
        for n in CORE_TABLES:
            nxt[n].select(*SCHEMAS[n].fieldNames()).write.mode("overwrite").parquet(f"{base}/{n}")
        outcomes.write.mode("overwrite").parquet(f"{base}/outcomes")
        spark.createDataFrame([(i, lo, hi)], "chunk int, start timestamp_ntz, stop timestamp_ntz") \
            .write.mode("append").parquet(f"{folder}/done")
        current = {n: spark.read.schema(SCHEMAS[n]).parquet(f"{base}/{n}") for n in CORE_TABLES}
    return spark.read.parquet(*[f"{folder}/chunk={i}/outcomes" for i in range(len(chunks))]) if chunks else \
        spark.createDataFrame([], "seq long, route string, outcome string")
