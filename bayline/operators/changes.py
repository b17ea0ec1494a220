"""Bulk changes: apply a batch of commands to table snapshots.

Each job takes the current snapshots and a command table (one row per
arrival ``seq``) and returns an outcome per command plus the next snapshots.
The result equals applying the commands one at a time in ``seq`` order.

Where commands compete for a unique value (an email, a plate, a car's quota),
the serial meaning is kept without a serial loop over rows: a request that is
the earliest still undecided on every key it competes for is certainly
accepted, so each round accepts all such requests at once, rejects the later
requests they block, and repeats on what is left.  Rounds are cut from their
lineage with ``checkpoint()`` into the shared checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayline.functions.numbering import dense_position
from bayline.functions.rules import js_trim, present, present_trimmed, stay_price, wall_clock
from bayline.operators.allocation import (assign_walk_in_bays, pick_reservation_space,
                                          valid_booking_requests)
from bayline.operators.availability import free_spaces_now
from bayline.operators.validation import feedback_check, payment_valid
from bayline.session import materialize

# Stored for accounts without a password yet: no hash equals it, so nobody can log in before a reset.
NO_PASSWORD = "!"


@dataclass
class Change:
    """Outcome per command and the next version of each changed table."""

    outcomes: DataFrame
    snapshots: dict[str, DataFrame] = field(default_factory=dict)


def _ts(value: datetime | str) -> Column:
    """A moment for all rows, or that in the column of this name."""
    return F.col(value) if isinstance(value, str) else wall_clock(value)


_cut = materialize


def _uncontended(rows: DataFrame, keys: list[str]) -> Column:
    """True for rows that share none of ``keys`` with another row (a window-free count per key)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & (F.col(f"_n_{k}") == 1)
    return cond


def _with_key_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    for k in keys:
        rows = rows.join(rows.groupBy(k).agg(F.count(F.lit(1)).alias(f"_n_{k}")), k)
    return rows


def _is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


# ------------------------------------------------------------ stamping ----
# Reference codes are a permutation of 0 .. 36^8 - 1 written in base 36, so two
# ids never share a code; a code that an existing row already holds moves the
# row to its next attempt.
CODE_SPACE = 36 ** 8
CODE_MULTIPLIER = 2_654_435_761
CODE_STEP = 1_000_003


def reference_code(prefix: str, key: Column, attempt: int = 0) -> Column:
    """``prefix`` plus eight base-36 characters derived from ``key``."""
    mixed = F.pmod(key.cast("decimal(38,0)") * F.lit(CODE_MULTIPLIER).cast("decimal(38,0)")
                   + F.lit(attempt * CODE_STEP).cast("decimal(38,0)"), F.lit(CODE_SPACE).cast("decimal(38,0)"))
    return F.concat(F.lit(prefix), F.lpad(F.conv(mixed.cast("bigint").cast("string"), 10, 36), 8, "0"))


def assign_references(rows: DataFrame, key: str, prefix: str, taken: DataFrame) -> DataFrame:
    """Add ``reference_number`` unique against ``taken`` (a column of that name) and each other."""
    taken = taken.select("reference_number").filter(F.col("reference_number").isNotNull()).distinct()
    pending, done, attempt = rows, [], 0
    while True:
        tried = _cut(pending.withColumn("reference_number", reference_code(prefix, F.col(key), attempt)))
        free = tried.join(taken, "reference_number", "left_anti")
        clash = tried.join(taken, "reference_number", "left_semi").drop("reference_number")
        done.append(free)
        if _is_empty(clash):
            break
        taken = taken.unionByName(free.select("reference_number"))
        pending, attempt = _cut(clash), attempt + 1
    return reduce(DataFrame.unionByName, done)


def stamp_new_rows(rows: DataFrame, existing: DataFrame, id_col: str, as_of: datetime,
                   prefix: str | None = None, defaults: dict | None = None, first_id: int = 1) -> DataFrame:
    """New rows with dense ids after the current maximum, defaults and references.

    ``rows`` carries ``seq``; the id is ``max(existing id) + rank of seq``, and ids start at
    ``first_id`` where none exist.
    """
    # The high-water mark is one number: read it once and add it as a literal.
    high = max(existing.agg(F.max(id_col)).first()[0] or 0, first_id - 1)
    ranked = dense_position(rows, [], "seq", "_rank")
    out = ranked.withColumn(id_col, (F.lit(high) + F.col("_rank")).cast("bigint")).drop("_rank")
    for column, value in (defaults or {}).items():
        if isinstance(value, Column):
            out = out.withColumn(column, value)
        else:
            out = out.withColumn(column, F.coalesce(F.col(column), F.lit(value)) if column in out.columns
                                 else F.lit(value))
    if prefix is not None:
        out = assign_references(out, id_col, prefix, existing)
    return out


def stamp_new_stays(rows: DataFrame, occupancy: DataFrame, as_of: datetime) -> DataFrame:
    """New open, paid stays: dense ids, ``time_in = as_of``, 0.00 for a missing amount, a PARK- code."""
    stamped = stamp_new_rows(
        rows, occupancy, "occupancy_id", as_of, "PARK-",
        {"time_in": _ts(as_of), "payment_status": F.lit("paid"),
         "amount_paid": F.coalesce(F.col("amount_paid"), F.lit(0)).cast("decimal(10,2)")})
    return stamped


# --------------------------------------------------------------- rounds ----
def _earliest_on_all(pending: DataFrame, keys: list[str]) -> DataFrame:
    ready = pending
    for k in keys:
        first = pending.groupBy(k).agg(F.min("seq").alias("_first"))
        ready = ready.join(first, k).filter(F.col("seq") == F.col("_first")).drop("_first")
    return ready


def _serial_rounds(pending: DataFrame, keys: list[str], decide, blocking: list[str] | None = None,
                   ready_fn=None) -> DataFrame:
    """Decide requests competing on ``keys`` in rounds; see the module notes.

    ``pending`` has ``seq`` and the key columns.  ``decide(ready, state)``
    receives the requests that are earliest on all their keys and returns them
    with an ``outcome``; accepted rows (outcome ``accepted``) block later
    requests sharing one of the ``blocking`` keys (all ``keys`` by default).
    Returns seq and outcome; a blocked request's outcome is ``taken:<key>``.
    """
    blocking = list(keys) if blocking is None else blocking
    decided = []
    state = None
    pending = _cut(pending)
    # The earliest pending request is always decided, so every round makes progress.
    while not _is_empty(pending):
        # Each round reads the last one several times; cutting its lineage keeps
        # the plan from growing with the number of rounds.
        _cut_round = _cut
        ready = ready_fn(pending) if ready_fn is not None else _earliest_on_all(pending, keys)
        verdict, state = decide(ready, state)
        verdict = _cut_round(verdict)
        decided.append(verdict.select("seq", "outcome"))
        accepted = verdict.filter(F.col("outcome") == F.lit("accepted"))
        blocked = []
        for k in blocking:
            winners = accepted.select(k, F.col("seq").alias("_win"))
            lost = pending.join(winners, k).filter(F.col("seq") > F.col("_win")).select(
                "seq", F.lit(k).alias("_key"))
            blocked.append(lost)
        lost = _cut_round(reduce(DataFrame.unionByName, blocked).groupBy("seq").agg(F.min("_key").alias("_key")))
        decided.append(lost.select("seq", F.concat(F.lit("taken:"), F.col("_key")).alias("outcome")))
        pending = _cut_round(pending.join(verdict.select("seq"), "seq", "left_anti")
                             .join(lost.select("seq"), "seq", "left_anti"))
    if not decided:
        return pending.select("seq", F.lit(None).cast("string").alias("outcome"))
    return reduce(DataFrame.unionByName, decided)


# ---------------------------------------------------------- registration ----
def register_users(users: DataFrame, vehicles: DataFrame, reqs: DataFrame, as_of: datetime,
                   id_start: int = 100000) -> Change:
    """Add a user and a first vehicle per registration, both or neither.

    Outcomes: invalid, email_taken (existing or earlier in the batch, case
    ignored), plate_taken (trimmed plate, likewise), registered.
    """
    email = js_trim(F.col("email"))
    plate = js_trim(F.col("licensePlate"))
    req = reqs.select(
        "seq", email.alias("email"), plate.alias("license_plate"),
        F.concat(js_trim(F.col("firstName")), F.lit(" "), js_trim(F.col("lastName"))).alias("full_name"),
        js_trim(F.col("phone")).alias("phone_number"),
        F.when(F.lower(F.col("mailingList")) == F.lit("true"), F.lit("Yes")).otherwise(F.lit("No")).alias(
            "mailing_list"),
        (present_trimmed(F.col("firstName")) & present_trimmed(F.col("lastName")) & present_trimmed(F.col("email"))
         & present_trimmed(F.col("phone")) & present_trimmed(F.col("licensePlate"))).alias("_ok"),
    ).withColumn("email_key", F.lower(F.col("email"))).withColumn("plate_key", F.lower(F.col("license_plate")))
    # Parse the requests once; the rounds and every output read this copy.
    req = _cut(req)
    valid = req.filter(F.col("_ok"))
    user_emails = users.select(F.lower(F.col("email")).alias("email_key")).distinct()
    plates = vehicles.select(F.lower(F.col("license_plate")).alias("plate_key")).distinct()
    email_free = valid.join(user_emails, "email_key", "left_anti")
    contenders = email_free.join(plates, "plate_key", "left_anti")

    def decide(ready, state):
        return ready.select("seq", "email_key", "plate_key", F.lit("accepted").alias("outcome")), state

    # A request sharing neither key with another contender is accepted outright;
    # only the rest compete in rounds.
    counted = _cut(_with_key_counts(contenders.select("seq", "email_key", "plate_key"), ["email_key", "plate_key"]))
    free = counted.filter(_uncontended(counted, ["email_key", "plate_key"])).select("seq")
    rounds = _serial_rounds(counted.filter(~_uncontended(counted, ["email_key", "plate_key"]))
                            .select("seq", "email_key", "plate_key"), ["email_key", "plate_key"], decide)
    winners = free.unionByName(rounds.filter(F.col("outcome") == "accepted").select("seq"))
    accepted = _cut(contenders.join(winners, "seq", "left_semi"))
    # A rejected request is email_taken when its email was taken before it (at
    # batch start or by an earlier acceptance), else plate_taken.
    claimed = accepted.select("email_key", F.col("seq").alias("_by"))
    email_before = (valid.join(claimed, "email_key", "left").filter(F.col("_by") < F.col("seq"))
                    .select("seq").unionByName(valid.join(user_emails, "email_key", "left_semi").select("seq"))
                    .distinct().withColumn("_email_taken", F.lit(True)))
    outcome = (F.when(~F.col("_ok"), F.lit("invalid"))
               .when(F.col("_acc").isNotNull(), F.lit("registered"))
               .when(F.col("_email_taken").isNotNull(), F.lit("email_taken"))
               .otherwise(F.lit("plate_taken")))
    outcomes = (req.join(accepted.select("seq", F.lit(True).alias("_acc")), "seq", "left")
                .join(email_before, "seq", "left")
                .select("seq", outcome.alias("outcome"), "full_name", "mailing_list"))
    new_users = stamp_new_rows(
        accepted.select("seq", "full_name", "phone_number", "email", "mailing_list"),
        users, "user_id", as_of,
        defaults={"password_hash": F.lit(NO_PASSWORD), "user_type": F.lit("driver"),
                  "created_at": _ts(as_of), "updated_at": _ts(as_of)}, first_id=id_start)
    new_vehicles = stamp_new_rows(
        new_users.select("seq", "user_id").join(accepted.select("seq", "license_plate"), "seq"),
        vehicles, "vehicle_id", as_of, defaults={"created_at": _ts(as_of)})
    next_users = users.unionByName(new_users.select(*users.columns))
    next_vehicles = vehicles.unionByName(new_vehicles.select(*vehicles.columns))
    return Change(outcomes, {"users": next_users, "driver_vehicles": next_vehicles})


def add_vehicles(vehicles: DataFrame, users: DataFrame, reqs: DataFrame, as_of: datetime,
                 limit: int = 4) -> Change:
    """Add vehicles when the owner exists, the plate is free and the owner is under ``limit``.

    Outcomes in order: invalid, unknown_user, plate_taken, limit_reached, added.
    """
    plate = js_trim(F.col("license_plate"))
    req = reqs.select(
        "seq", F.col("user_id").try_cast("bigint").alias("user_id"), plate.alias("license_plate"),
        (present(F.col("user_id")) & present(F.col("license_plate")) & (plate != F.lit(""))).alias("_ok"),
    ).withColumn("plate_key", F.lower(F.col("license_plate")))
    known = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    # Parse the requests once; the rounds and every output read this copy.
    req = _cut(req.join(known, "user_id", "left"))
    plates = vehicles.select(F.lower(F.col("license_plate")).alias("plate_key")).distinct()
    held = vehicles.groupBy("user_id").agg(F.count(F.lit(1)).alias("_held"))
    valid = req.filter(F.col("_ok") & F.col("_known").isNotNull())
    contenders = valid.join(plates, "plate_key", "left_anti")
    base = contenders.join(held, "user_id", "left").select(
        "seq", "user_id", "plate_key", F.coalesce(F.col("_held"), F.lit(0)).alias("_held"))

    def owner_prefix(pending):
        """Requests earliest on their plate, up to the owner's first one that is not."""
        first = pending.groupBy("plate_key").agg(F.min("seq").alias("_first"))
        marked = pending.join(first, "plate_key").withColumn("_head", F.col("seq") == F.col("_first"))
        stop = marked.filter(~F.col("_head")).groupBy("user_id").agg(F.min("seq").alias("_stop"))
        return (marked.join(stop, "user_id", "left")
                .filter(F.col("_head") & (F.col("_stop").isNull() | (F.col("seq") < F.col("_stop"))))
                .drop("_first", "_head", "_stop"))

    def decide(ready, state):
        # `state` holds the vehicles accepted so far per user; an owner's ready
        # requests are decided in seq order, accepted while the quota allows.
        ranked = dense_position(ready, ["user_id"], "seq", "_k")
        counts = ranked.join(state, "user_id", "left") if state is not None else ranked.withColumn(
            "_added", F.lit(0))
        counts = counts.withColumn("_added", F.coalesce(F.col("_added"), F.lit(0)))
        verdict = counts.select(
            "seq", "user_id",
            F.when(F.col("_held") + F.col("_added") + F.col("_k") <= F.lit(limit), F.lit("accepted"))
            .otherwise(F.lit("limit_reached")).alias("outcome"), "plate_key")
        gained = verdict.filter(F.col("outcome") == "accepted").groupBy("user_id").agg(
            F.count(F.lit(1)).alias("_new"))
        if state is None:
            new_state = gained.select("user_id", F.col("_new").alias("_added"))
        else:
            new_state = (state.join(gained, "user_id", "full")
                         .select("user_id", (F.coalesce(F.col("_added"), F.lit(0))
                                             + F.coalesce(F.col("_new"), F.lit(0))).alias("_added")))
        return verdict, _cut(new_state)

    counted = _cut(_with_key_counts(base, ["plate_key", "user_id"]))
    alone = _uncontended(counted, ["plate_key", "user_id"])
    # A lone request of its owner with a plate nobody else asks for needs no round.
    direct = counted.filter(alone).select(
        "seq", F.when(F.col("_held") < F.lit(limit), F.lit("accepted")).otherwise(F.lit("limit_reached"))
        .alias("outcome"))
    rounds = _serial_rounds(counted.filter(~alone).select("seq", "user_id", "plate_key", "_held"),
                            ["plate_key", "user_id"], decide, blocking=["plate_key"],
                            ready_fn=owner_prefix).unionByName(direct)
    verdicts = rounds.withColumn(
        "outcome", F.when(F.col("outcome") == "taken:plate_key", F.lit("plate_taken"))
        .when(F.col("outcome") == "accepted", F.lit("added")).otherwise(F.col("outcome")))
    outcome = (F.when(~F.col("_ok"), F.lit("invalid"))
               .when(F.col("_known").isNull(), F.lit("unknown_user"))
               .when(F.col("_v").isNull(), F.lit("plate_taken"))
               .otherwise(F.col("_v")))
    outcomes = req.join(verdicts.select("seq", F.col("outcome").alias("_v")), "seq", "left").select(
        "seq", outcome.alias("outcome"), "license_plate")
    added = req.join(verdicts.filter(F.col("outcome") == "added").select("seq"), "seq", "left_semi")
    new_vehicles = stamp_new_rows(added.select("seq", "user_id", "license_plate"), vehicles, "vehicle_id", as_of,
                                  defaults={"created_at": _ts(as_of)})
    return Change(outcomes, {"driver_vehicles": vehicles.unionByName(new_vehicles.select(*vehicles.columns))})


# --------------------------------------------------------------- deletes ----
def remove_vehicles(vehicles: DataFrame, occupancy: DataFrame, reservations: DataFrame,
                    keys: DataFrame) -> Change:
    """Delete vehicles by id unless a stay or booking names them."""
    ids = keys.select(F.col("vehicle_id").cast("bigint")).filter(F.col("vehicle_id").isNotNull()).distinct()
    used = (occupancy.select("vehicle_id").unionByName(reservations.select("vehicle_id"))
            .distinct().withColumn("_used", F.lit(True)))
    exists = vehicles.select("vehicle_id").distinct().withColumn("_exists", F.lit(True))
    df = ids.join(exists, "vehicle_id", "left").join(used, "vehicle_id", "left")
    outcome = (F.when(F.col("_exists").isNull(), F.lit("no_match"))
               .when(F.col("_used").isNotNull(), F.lit("blocked")).otherwise(F.lit("deleted")))
    outcomes = _cut(df.select("vehicle_id", outcome.alias("outcome")))
    gone = outcomes.filter(F.col("outcome") == "deleted").select("vehicle_id")
    return Change(outcomes, {"driver_vehicles": vehicles.join(gone, "vehicle_id", "left_anti")})


def delete_users(users: DataFrame, vehicles: DataFrame, feedback: DataFrame, occupancy: DataFrame,
                 reservations: DataFrame, keys: DataFrame, as_of: datetime | None = None) -> Change:
    """Delete users with their vehicles and unlink their feedback, unless unknown or referenced."""
    ids = keys.select(F.col("user_id").cast("bigint")).filter(F.col("user_id").isNotNull()).distinct()
    exists = users.select("user_id").distinct().withColumn("_exists", F.lit(True))
    owned = vehicles.select("vehicle_id", "user_id").join(ids, "user_id", "left_semi")
    # A shared vehicle has a large part of all stays, so each vehicle is named once before the join.
    used = occupancy.select("vehicle_id").distinct().unionByName(reservations.select("vehicle_id").distinct())
    by_vehicle = used.join(owned, "vehicle_id").select("user_id")
    by_booking_user = reservations.select("user_id").join(ids, "user_id", "left_semi")
    blocked = (by_vehicle.unionByName(by_booking_user)
               .distinct().withColumn("_blocked", F.lit(True)))
    n_vehicles = owned.groupBy("user_id").agg(F.count(F.lit(1)).alias("_nv"))
    n_feedback = (feedback.select("user_id").join(ids, "user_id", "left_semi")
                  .groupBy("user_id").agg(F.count(F.lit(1)).alias("_nf")))
    df = (ids.join(exists, "user_id", "left").join(blocked, "user_id", "left")
          .join(n_vehicles, "user_id", "left").join(n_feedback, "user_id", "left"))
    outcome = (F.when(F.col("_exists").isNull(), F.lit("not_found"))
               .when(F.col("_blocked").isNotNull(), F.lit("blocked")).otherwise(F.lit("deleted")))
    deleted = outcome == F.lit("deleted")
    outcomes = _cut(df.select(
        "user_id", outcome.alias("outcome"),
        F.when(deleted, F.coalesce(F.col("_nv"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
            "vehicles_removed"),
        F.when(deleted, F.coalesce(F.col("_nf"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
            "feedback_unlinked")))
    gone = outcomes.filter(F.col("outcome") == "deleted").select("user_id")
    unlink = gone.withColumn("_gone", F.lit(True))
    next_feedback = feedback.join(unlink, "user_id", "left").withColumn(
        "user_id", F.when(F.col("_gone").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("user_id")))
    if as_of is not None:
        next_feedback = next_feedback.withColumn(
            "updated_at", F.when(F.col("_gone").isNotNull(), _ts(as_of)).otherwise(F.col("updated_at")))
    return Change(outcomes, {
        "users": users.join(gone, "user_id", "left_anti"),
        "driver_vehicles": vehicles.join(gone, "user_id", "left_anti"),
        "feedback": next_feedback.select(*feedback.columns),
    })


# --------------------------------------------------------------- updates ----
def set_user_types(users: DataFrame, cmds: DataFrame, as_of: datetime, by: str = "id") -> Change:
    """Set users to admin or driver; the applied request with the highest seq wins.

    ``by="id"`` reads ``user_id`` from the commands; ``by="email"`` reads
    ``email`` and matches it ignoring case (every account with that email).
    """
    if by == "email":
        keys = users.select("user_id", F.lower(F.col("email")).alias("_k"))
        cmds = (cmds.withColumn("_k", F.lower(F.col("email"))).join(keys, "_k", "left")
                .withColumn("user_id", F.col("user_id")).drop("_k"))
    cmd = cmds.select("seq", F.col("user_id").try_cast("bigint").alias("user_id"), "user_type")
    exists = users.select("user_id", F.col("user_type").alias("_current"))
    df = cmd.join(exists, "user_id", "left")
    outcome = (F.when(~F.coalesce(F.col("user_type").isin("admin", "driver"), F.lit(False)), F.lit("invalid"))
               .when(F.col("_current").isNull(), F.lit("no_match")).otherwise(F.lit("applied")))
    df = _cut(df.withColumn("outcome", outcome))
    final = (df.filter(F.col("outcome") == "applied").groupBy("user_id")
             .agg(F.max_by("user_type", "seq").alias("_final")))
    outcomes = df.join(final, "user_id", "left").select(
        "seq", "user_id", "outcome", F.coalesce(F.col("_final"), F.col("_current")).alias("final_type"))
    changed = users.join(final, "user_id", "left")
    moved = F.col("_final").isNotNull() & (F.col("_final") != F.col("user_type"))
    next_users = changed.withColumn("updated_at", F.when(moved, _ts(as_of)).otherwise(F.col("updated_at"))) \
        .withColumn("user_type", F.coalesce(F.col("_final"), F.col("user_type"))).select(*users.columns)
    return Change(outcomes, {"users": next_users})


def update_profiles(users: DataFrame, edits: DataFrame, as_of: datetime) -> Change:
    """Overwrite name, email and phone; an email held by another user is refused.

    An edit takes an email that another user held at batch start, or that an
    earlier accepted edit of another user claimed.  Acceptance on one email
    depends only on the edits naming that email, so one grouped pass per email
    gives the serial answer: the email belongs to its unique holder at batch
    start, else to the user of the earliest edit claiming it.
    """
    e = edits.select("seq", F.col("user_id").cast("bigint").alias("user_id"), "name", "email", "telephone")
    known = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    e = e.join(known, "user_id", "left").withColumn("_key", F.lower(F.col("email")))
    holders = (users.select(F.lower(F.col("email")).alias("_key"), "user_id")
               .groupBy("_key").agg(F.countDistinct("user_id").alias("_holders"),
                                    F.min("user_id").alias("_holder")))
    first_claim = (e.filter(F.col("_known").isNotNull()).groupBy("_key")
                   .agg(F.min_by("user_id", "seq").alias("_claimant")))
    df = e.join(holders, "_key", "left").join(first_claim, "_key", "left")
    owner = F.when(F.col("_holders").isNotNull(), F.col("_holder")).otherwise(F.col("_claimant"))
    free = F.coalesce(F.col("_holders"), F.lit(0)) <= 1
    taken = ~(free & (owner == F.col("user_id")))
    outcome = (F.when(F.col("_known").isNull(), F.lit("no_match"))
               .when(F.coalesce(taken, F.lit(True)), F.lit("email_taken")).otherwise(F.lit("applied")))
    df = _cut(df.withColumn("outcome", outcome))
    outcomes = df.select("seq", "user_id", "outcome")
    last = (df.filter(F.col("outcome") == "applied").groupBy("user_id")
            .agg(F.max_by(F.struct("name", "email", "telephone"), "seq").alias("_e")))
    joined = users.join(last, "user_id", "left")
    hit = F.col("_e").isNotNull()
    next_users = (joined
                  .withColumn("full_name", F.when(hit, F.col("_e.name")).otherwise(F.col("full_name")))
                  .withColumn("email", F.when(hit, F.col("_e.email")).otherwise(F.col("email")))
                  .withColumn("phone_number", F.when(hit, F.col("_e.telephone")).otherwise(F.col("phone_number")))
                  .withColumn("updated_at", F.when(hit, _ts(as_of)).otherwise(F.col("updated_at")))
                  .select(*users.columns))
    return Change(outcomes, {"users": next_users})


def submit_feedback(feedback: DataFrame, reqs: DataFrame, as_of: datetime) -> Change:
    """Append valid contact messages as new, unlinked feedback."""
    checked = _cut(feedback_check(reqs))
    outcomes = checked.select(
        "seq", F.when(F.col("failed_rule").isNull(), F.lit("accepted")).otherwise(F.lit("invalid")).alias("outcome"),
        "email", F.length(F.col("message")).cast("int").alias("message_length"))
    accepted = checked.filter(F.col("failed_rule").isNull()).select("seq", "email", "message")
    new_rows = stamp_new_rows(accepted, feedback, "feedback_id", as_of, defaults={
        "user_id": F.lit(None).cast("bigint"), "status": F.lit("new"),
        "created_at": _ts(as_of), "updated_at": _ts(as_of)})
    return Change(outcomes, {"feedback": feedback.unionByName(new_rows.select(*feedback.columns))})


# ------------------------------------------------------------- car parks ----
def location_action_state(cmds: DataFrame) -> DataFrame:
    """disabled and disabled_reason produced by each status action (NULL state when invalid)."""
    def given(c):
        return F.when(present(F.col(c)), F.col(c))

    action, reason = F.col("action"), given("reason")
    notes = given("notes")
    event = given("event_name")
    notes = F.when(event.isNotNull(), F.concat(F.lit("Event: "), event, F.lit(". "), F.coalesce(notes, F.lit("")))
                   ).otherwise(notes)
    disabled = (F.when(action == "close", F.lit(True)).when(action == "event", F.lit(False))
                .when(action == "maintenance", F.lit(True)).when(action == "open", F.lit(False)))
    text = (F.when(action == "close", F.concat(F.coalesce(reason, F.lit("Administrative closure")),
                                                F.when(notes.isNotNull(), F.concat(F.lit(" ("), notes, F.lit(")")))
                                                .otherwise(F.lit(""))))
            .when(action == "event", F.concat(F.lit("Event access only"),
                                              F.when(notes.isNotNull(), F.concat(F.lit(": "), notes))
                                              .otherwise(F.lit(""))))
            .when(action == "maintenance", F.concat(F.lit("Maintenance: "),
                                                    F.coalesce(notes, F.lit("Scheduled maintenance")))))
    return cmds.select("seq", F.col("location_id").try_cast("bigint").alias("location_id"),
                       disabled.alias("disabled"), text.alias("disabled_reason"))


def _apply_location_state(locations: DataFrame, final: DataFrame, as_of: datetime) -> DataFrame:
    joined = locations.join(final.select("location_id", F.col("disabled").alias("_d"),
                                         F.col("disabled_reason").alias("_r"), F.lit(True).alias("_hit")),
                            "location_id", "left")
    hit = F.col("_hit").isNotNull()
    moved = hit & (~F.col("disabled").eqNullSafe(F.col("_d")) | ~F.col("disabled_reason").eqNullSafe(F.col("_r")))
    return (joined.withColumn("updated_at", F.when(moved, _ts(as_of)).otherwise(F.col("updated_at")))
            .withColumn("disabled", F.when(hit, F.col("_d")).otherwise(F.col("disabled")))
            .withColumn("disabled_reason", F.when(hit, F.col("_r")).otherwise(F.col("disabled_reason")))
            .select(*locations.columns))


def apply_location_actions(locations: DataFrame, cmds: DataFrame, as_of: datetime) -> Change:
    """Apply close, event, maintenance and open; other actions are invalid."""
    state = location_action_state(cmds)
    known = locations.select("location_id").distinct().withColumn("_known", F.lit(True))
    df = state.join(known, "location_id", "left")
    outcome = (F.when(F.col("disabled").isNull(), F.lit("invalid"))
               .when(F.col("_known").isNull(), F.lit("no_match")).otherwise(F.lit("applied")))
    df = _cut(df.withColumn("outcome", outcome))
    final = (df.filter(F.col("outcome") == "applied").groupBy("location_id")
             .agg(F.max_by(F.struct("disabled", "disabled_reason"), "seq").alias("s"), F.max("seq").alias("last_seq"))
             .select("location_id", "s.disabled", "s.disabled_reason", "last_seq"))
    return Change(final, {"parking_locations": _apply_location_state(locations, final, as_of),
                          "request_outcomes": df.select("seq", "location_id", "outcome")})


def set_locations_enabled(locations: DataFrame, cmds: DataFrame, as_of: datetime) -> Change:
    """Disable with the reason as sent, or enable and clear it; the last request wins.

    ``cmds`` has seq, location_id, enabled and reason.
    """
    known = locations.select("location_id").distinct()
    c = cmds.select("seq", F.col("location_id").try_cast("bigint").alias("location_id"), "enabled", "reason") \
        .join(known, "location_id", "left_semi")
    final = (c.groupBy("location_id").agg(F.max_by(F.struct("enabled", "reason"), "seq").alias("s"),
                                          F.max("seq").alias("last_seq"))
             .select("location_id", (~F.col("s.enabled")).alias("disabled"),
                     F.when(F.col("s.enabled"), F.lit(None).cast("string")).otherwise(F.col("s.reason"))
                     .alias("disabled_reason"), "last_seq"))
    return Change(final, {"parking_locations": _apply_location_state(locations, final, as_of)})


def location_changes(actions: DataFrame, switches: DataFrame) -> DataFrame:
    """State set by each valid request, from status actions and from enable and disable requests."""
    switched = switches.select(
        "seq", F.col("location_id").try_cast("bigint").alias("location_id"), (~F.col("enabled")).alias("disabled"),
        F.when(~F.col("enabled"), F.col("reason")).alias("disabled_reason"))
    return location_action_state(actions).filter(F.col("disabled").isNotNull()).unionByName(switched)


def apply_location_changes(locations: DataFrame, changed: DataFrame, as_of: datetime) -> DataFrame:
    """Car parks in the state that the last request on each one set."""
    final = (changed.groupBy("location_id").agg(F.max_by(F.struct("disabled", "disabled_reason"), "seq").alias("s"))
             .select("location_id", "s.*"))
    return _apply_location_state(locations, final, as_of)


# Requests are ordered in ranges of this many seqs, so that no task orders a busy car park's whole log.
SEQ_RANGE = 65_536


def disabled_at_request(locations: DataFrame, changed: DataFrame, reqs: DataFrame) -> DataFrame:
    """(``seq``, ``disabled``): the state of each request's car park when the request came.

    ``locations`` is the state before the first change.  Within a range of seqs the last change
    before a request counts, otherwise the last one of the ranges before, otherwise ``locations``.
    """
    asked = reqs.select("seq", "location_id", F.lit(None).cast("boolean").alias("disabled"), F.lit(True).alias("_asked"))
    rows = changed.select("seq", "location_id", "disabled", F.lit(False).alias("_asked")).unionByName(asked).withColumn(
        "_range", F.floor(F.col("seq") / F.lit(SEQ_RANGE)))
    in_range = Window.partitionBy("location_id", "_range").orderBy("seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranges_before = Window.partitionBy("location_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy("location_id", "_range")
               .agg(F.max_by("disabled", F.when(~F.col("_asked"), F.col("seq"))).alias("_last"))
               .select("location_id", "_range", F.last("_last", ignorenulls=True).over(ranges_before).alias("_earlier")))
    start = locations.select("location_id", F.col("disabled").alias("_start"))
    return (rows.withColumn("disabled", F.last("disabled", ignorenulls=True).over(in_range)).filter("_asked")
            .join(earlier, ["location_id", "_range"]).join(start, "location_id")
            .select("seq", F.coalesce("disabled", "_earlier", "_start").alias("disabled")))


# -------------------------------------------------------------- bookings ----
def create_reservations(locations: DataFrame, spaces: DataFrame, reservations: DataFrame, reqs: DataFrame,
                        as_of: datetime, disabled_then: DataFrame | None = None) -> Change:
    """Validate, require an open car park, pick a bay, price, and append unpaid bookings.

    ``disabled_then`` (seq, disabled) tells the car park's state at each request; without it
    the state in ``locations`` holds for all.
    """
    # Parse the requests once; every step below reads this copy.
    reqs = _cut(reqs)
    valid = valid_booking_requests(reqs)
    parks = locations.select("location_id", "hourly_rate", "disabled")
    is_open = F.col("disabled") == F.lit(False)
    if disabled_then is None:
        open_reqs = valid.join(parks.filter(is_open).drop("disabled"), "location_id")
    else:
        open_reqs = (valid.join(disabled_then.filter(is_open), "seq", "left_semi")
                     .join(parks.drop("disabled"), "location_id"))
    picks = pick_reservation_space(open_reqs.drop("hourly_rate", "end_time", "accessible"), spaces, reservations)
    placed = (open_reqs.join(picks, "seq", "left")
              .withColumn("total_cost", stay_price(F.col("hourly_rate"), F.col("duration_hours"))))
    df = (reqs.select("seq")
          .join(valid.select("seq", "user_id", "vehicle_id", "location_id", "start_time",
                             F.lit(True).alias("_valid")), "seq", "left")
          .join(placed.select("seq", "space_id", "space_number", "end_time", "total_cost",
                              F.lit(True).alias("_open")), "seq", "left"))
    outcome = (F.when(F.col("_valid").isNull(), F.lit("invalid"))
               .when(F.col("_open").isNull(), F.lit("location_unavailable"))
               .when(F.col("space_id").isNull(), F.lit("no_space")).otherwise(F.lit("created")))
    created = F.col("outcome") == F.lit("created")
    # Decide every request once; the outcomes and the new rows both read this copy.
    decided = _cut(df.withColumn("outcome", outcome).select(
        "seq", "outcome", "user_id", "vehicle_id", "location_id", "start_time",
        *[F.when(created, F.col(c)).alias(c) for c in ("space_id", "space_number", "end_time", "total_cost")]))
    outcomes = decided.select("seq", "outcome", "space_id", "space_number", "end_time", "total_cost")
    new_rows = (decided.filter(created).drop("outcome")
                .withColumnRenamed("total_cost", "amount_paid"))
    stamped = stamp_new_rows(new_rows, reservations, "reservation_id", as_of, "RES-",
                             {"payment_status": F.lit("unpaid")})
    next_res = reservations.unionByName(stamped.select(*reservations.columns))
    return Change(outcomes, {"parking_reservations": next_res})


def apply_payments(reservations: DataFrame, payments: DataFrame) -> Change:
    """Mark bookings paid when any payment naming them passes the card checks.

    Payments may carry the result of the checks (``card_ok``) instead of card numbers.
    """
    valid = F.col("card_ok") if "card_ok" in payments.columns else payment_valid(payments)
    p = payments.select(F.col("reservation_id").try_cast("bigint").alias("reservation_id"), valid.alias("_valid")).filter(F.col("reservation_id").isNotNull())
    named = p.groupBy("reservation_id").agg(F.max(F.col("_valid").cast("int")).alias("_any"))
    exists = reservations.select("reservation_id").distinct().withColumn("_exists", F.lit(True))
    df = named.join(exists, "reservation_id", "left")
    outcome = (F.when(F.col("_exists").isNull(), F.lit("no_match"))
               .when(F.col("_any") == 1, F.lit("paid")).otherwise(F.lit("declined")))
    outcomes = _cut(df.select("reservation_id", outcome.alias("outcome")))
    paid = outcomes.filter(F.col("outcome") == "paid").select("reservation_id", F.lit(True).alias("_paid"))
    next_res = reservations.join(paid, "reservation_id", "left").withColumn(
        "payment_status", F.when(F.col("_paid").isNotNull(), F.lit("paid")).otherwise(F.col("payment_status"))
    ).select(*reservations.columns)
    return Change(outcomes, {"parking_reservations": next_res})


# ------------------------------------------------------------- walk-ins ----
def start_sessions(spaces: DataFrame, occupancy: DataFrame, vehicles: DataFrame, reqs: DataFrame,
                   as_of: datetime | str) -> Change:
    """Give each valid walk-in a distinct free bay of its class and open a paid stay.

    Stays begin at ``as_of``, or at the time in the column of ``reqs`` that it names.
    """
    from bayline.operators.allocation import valid_walk_in_requests
    valid = valid_walk_in_requests(reqs)
    known = vehicles.select("vehicle_id").distinct()
    arrivals = valid.join(known, "vehicle_id", "left_semi")
    given = assign_walk_in_bays(arrivals, free_spaces_now(spaces, occupancy))
    df = (reqs.select("seq", "amount_paid", "vehicle_id", _ts(as_of).alias("_begins"))
          .join(valid.select("seq", F.lit(True).alias("_valid")), "seq", "left")
          .join(arrivals.select("seq", F.lit(True).alias("_known")), "seq", "left")
          .join(given.select("seq", "space_id"), "seq", "left"))
    outcome = (F.when(F.col("_valid").isNull(), F.lit("invalid"))
               .when(F.col("_known").isNull(), F.lit("unknown_vehicle"))
               .when(F.col("space_id").isNull(), F.lit("no_space")).otherwise(F.lit("started")))
    started = F.col("outcome") == F.lit("started")
    # Decide every arrival once; the outcomes and the new stays both read this copy.
    decided = _cut(df.withColumn("outcome", outcome).select(
        "seq", "outcome", "vehicle_id", F.when(started, F.col("space_id")).alias("space_id"),
        F.when(started, F.col("_begins")).alias("time_in"),
        F.when(started, F.col("amount_paid")).cast("decimal(10,2)").alias("amount_paid")))
    outcomes = decided.select("seq", "outcome", "space_id", "time_in", "amount_paid")
    new_rows = decided.filter(started).select("seq", "space_id", "vehicle_id", "time_in", "amount_paid")
    stamped = stamp_new_stays(new_rows, occupancy, "time_in").withColumn("time_out", F.lit(None).cast("timestamp_ntz"))
    return Change(outcomes, {"parking_occupancy": occupancy.unionByName(stamped.select(*occupancy.columns))})


def end_sessions(occupancy: DataFrame, refs: DataFrame, as_of: datetime | str) -> Change:
    """Close the open stay named by each reference; unknown, closed or ambiguous ones are no_match.

    Stays end at ``as_of``, or at the earliest time in the column of ``refs`` that it names.
    """
    keys = refs.filter(F.col("reference_number").isNotNull()).groupBy("reference_number").agg(F.min(_ts(as_of)).alias("_ends"))
    open_rows = (occupancy.filter(F.col("time_out").isNull()).distinct()
                 .join(keys, "reference_number", "left_semi")
                 .groupBy("reference_number").agg(F.count(F.lit(1)).alias("_n")))
    df = keys.join(open_rows, "reference_number", "left")
    ended = F.col("_n") == F.lit(1)
    outcomes = _cut(df.select("reference_number",
                              F.when(ended, F.lit("ended")).otherwise(F.lit("no_match")).alias("outcome"),
                              F.when(ended, F.col("_ends")).alias("time_out")))
    closing = outcomes.filter(F.col("outcome") == "ended").select("reference_number", F.col("time_out").alias("_end"))
    next_occ = occupancy.join(closing, "reference_number", "left").withColumn(
        "time_out", F.coalesce("time_out", "_end")).select(*occupancy.columns)
    return Change(outcomes, {"parking_occupancy": next_occ})


# ----------------------------------------------------------- bulk loads ----
def load_locations(locations: DataFrame, rows: DataFrame, as_of: datetime) -> Change:
    """Append new car parks, each with a four-digit code (1000-9999) no other car park holds.

    Free codes are numbered in ascending order and new rows by ``seq``; the
    k-th new row takes the k-th free code.  Rows beyond the free codes get
    ``no_code``, taking the highest seqs.
    """
    spark = rows.sparkSession
    used = locations.select(F.col("code")).distinct()
    codes = spark.range(1000, 10000).select(F.col("id").cast("string").alias("code"))
    free = dense_position(codes.join(used, "code", "left_anti").withColumn("_n", F.col("code").cast("bigint")),
                          [], "_n", "_k").drop("_n")
    ranked = dense_position(rows, [], "seq", "_k")
    df = ranked.join(free, "_k", "left")
    outcome = F.when(F.col("code").isNull(), F.lit("no_code")).otherwise(F.lit("loaded"))
    df = df.withColumn("outcome", outcome).withColumn(
        "max_stay_hours", F.coalesce(F.col("max_stay_hours").cast("int"), F.lit(24)))
    outcomes = df.select("seq", "outcome", "code", "max_stay_hours")
    accepted = df.filter(F.col("outcome") == "loaded").drop("_k", "outcome")
    new_rows = stamp_new_rows(accepted, locations, "location_id", as_of, defaults={
        "disabled": F.lit(False), "disabled_reason": F.lit(None).cast("string"),
        "created_at": _ts(as_of), "updated_at": _ts(as_of)})
    return Change(outcomes, {"parking_locations": locations.unionByName(
        new_rows.select(*[F.col(c).cast(locations.schema[c].dataType) for c in locations.columns]))})


def generate_spaces(layout: DataFrame) -> DataFrame:
    """Bays ``prefix1`` .. ``prefixN`` per layout row, with default flags."""
    rows = layout.filter(F.col("n").isNotNull() & (F.col("n") >= 1))
    numbered = rows.select("location_id", "prefix",
                           F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("_i"))
    return numbered.select(
        F.col("location_id").cast("bigint").alias("location_id"),
        F.concat(F.col("prefix"), F.col("_i").cast("string")).alias("space_number"),
        F.lit(False).alias("is_disabled"), F.lit(False).alias("is_reserved"),
        F.lit(None).cast("timestamp_ntz").alias("reserved_until"),
        F.lit("standard").alias("special_type"))
