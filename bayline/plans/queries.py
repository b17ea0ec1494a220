"""Whole-table jobs: each function reads the tables it needs from a folder of
Parquet files and returns its result as a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet``
per table.  Jobs that change tables also write the next snapshots and the
outcome of every command to a new folder under the session's checkpoint
folder, then return the outcomes read back from what was written.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayline.operators import (accounts, allocation, availability, changes, directory, feed, personal_data,
                               pricing, quality, rebooking, reports, sessions, usage, validation)
from bayline.session import fresh_folder, write_and_read
from bayline.sources import exports
from bayline.sources import requests as rq
from bayline.sources.tables import CORE_TABLES, load_tables, read_table

# The tables were extracted at this moment; it stands in for "now".
AS_OF = datetime(2024, 7, 1, 0, 0, 0)
# Directory view used by the sorting and paging jobs.
DIRECTORY_SORT = [("full_name", "asc"), ("email", "desc")]
SEARCH_TERM = "an"
PAGE, PAGE_SIZE = 2, 10


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _log(spark, root):
    return _t(spark, root, "request_log")


def commit(spark: SparkSession, change: changes.Change, purpose: str) -> DataFrame:
    """Write outcomes and next snapshots to a new folder; return the outcomes as written."""
    folder = fresh_folder(spark, purpose)
    for name, df in change.snapshots.items():
        exports.write_parquet(df, f"{folder}/{name}")
    exports.write_parquet(change.outcomes, f"{folder}/outcomes")
    return spark.read.parquet(f"{folder}/outcomes")


# ----------------------------------------------------------- availability ----
def location_status_board(spark, root):
    t = load_tables(spark, root, ["parking_locations", "parking_spaces", "parking_occupancy"])
    board = availability.location_status_board(t["parking_locations"], t["parking_spaces"], t["parking_occupancy"])
    folder = exports.export_json(board, fresh_folder(spark, "status-board"))
    return exports.read_json_export(spark, folder, board)


def location_status_board_lazy(spark, root):
    t = load_tables(spark, root, ["parking_locations", "parking_spaces", "parking_occupancy"])
    return availability.location_status_board(t["parking_locations"], t["parking_spaces"], t["parking_occupancy"])


def location_availability(spark, root):
    t = load_tables(spark, root, ["parking_locations", "parking_spaces", "parking_occupancy"])
    return availability.location_availability(t["parking_locations"], t["parking_spaces"], t["parking_occupancy"])


def location_status_labels(spark, root):
    t = load_tables(spark, root, ["parking_locations", "parking_spaces", "parking_occupancy"])
    return availability.location_status_labels(t["parking_locations"], t["parking_spaces"], t["parking_occupancy"])


def occupied_spaces(spark, root):
    return availability.occupied_spaces(_t(spark, root, "parking_spaces"), _t(spark, root, "parking_occupancy"))


def free_spaces_now(spark, root):
    return availability.free_spaces_now(_t(spark, root, "parking_spaces"), _t(spark, root, "parking_occupancy"))


def list_locations(spark, root, audience: str = "driver"):
    return availability.list_locations(_t(spark, root, "parking_locations"), audience)


def lookup_locations(spark, root, open_only: bool = True):
    reqs = rq.typed_commands(_log(spark, root), rq.BOOKING)
    keys = reqs.select(F.col("location_id").alias("key")).filter(F.col("key").isNotNull())
    return availability.lookup_locations(_t(spark, root, "parking_locations"), keys, open_only)


def occupancy_timeline(spark, root):
    return reports.occupancy_timeline(_t(spark, root, "parking_occupancy"), _t(spark, root, "parking_spaces"),
                                      _t(spark, root, "parking_locations"))


def revenue_by_location_day(spark, root):
    return reports.revenue_by_location_day(_t(spark, root, "parking_occupancy"), _t(spark, root, "parking_spaces"),
                                           _t(spark, root, "parking_reservations"))


def repeat_overstayers(spark, root, as_of: datetime = AS_OF):
    t = load_tables(spark, root, ["parking_occupancy", "parking_spaces", "parking_locations", "driver_vehicles"])
    return reports.repeat_overstayers(*t.values(), as_of)


def booking_no_shows(spark, root, as_of: datetime = AS_OF):
    t = load_tables(spark, root, ["parking_reservations", "parking_occupancy", "booked_stays", "parking_spaces"])
    return reports.booking_no_shows(*t.values(), as_of)


def bay_utilisation(spark, root):
    t = load_tables(spark, root, ["parking_occupancy", "booked_stays", "parking_spaces"])
    return reports.bay_utilisation(*t.values())


def closure_history(spark, root):
    return reports.closure_history(_log(spark, root), _t(spark, root, "parking_locations"))


# ------------------------------------------------------------------ usage ----
_STAYS = ["parking_occupancy", "booked_stays", "parking_spaces"]


def peak_occupancy(spark, root):
    return usage.peak_occupancy(*load_tables(spark, root, [*_STAYS, "parking_locations"]).values())


def vehicle_visits(spark, root, gap_minutes: int = 30):
    return usage.vehicle_visits(*load_tables(spark, root, _STAYS).values(), gap_minutes)


def visitor_counts(spark, root, days: int = 28):
    """Write the daily summary of visitors, which answers any other range too, and count from it."""
    t = load_tables(spark, root, _STAYS)
    summary = write_and_read(usage.daily_visitors(*t.values()), "daily-visitors")
    first, last = usage.span_of_days(t["parking_occupancy"], t["booked_stays"])
    return usage.visitor_counts(summary, _t(spark, root, "parking_locations"), first, last, days)


def forecast_occupancy(spark, root, as_of: datetime | None = None):
    """Bays in use per car park for a week from ``as_of``; by default the last week of the history."""
    t = load_tables(spark, root, ["parking_occupancy", "parking_spaces", "parking_locations"])
    if as_of is None:
        last = usage.span_of_days(t["parking_occupancy"])[1]
        as_of = datetime.combine(last, time()) - timedelta(days=7) if last else AS_OF
    return usage.forecast_occupancy(*t.values(), as_of)


def publish_stay_counts(spark, root, k: int = 10):
    """Write what may be published and, apart from it, how many stays are withheld."""
    counts = write_and_read(usage.publish_stay_counts(*load_tables(spark, root, _STAYS).values(), k), "stay-counts")
    folder = fresh_folder(spark, "published-stays")
    exports.write_parquet(counts.where("period IS NULL").agg(
        F.coalesce(F.sum("stays"), F.lit(0)).alias("withheld_stays")), f"{folder}/withheld")
    exports.write_parquet(counts.where("period IS NOT NULL"), f"{folder}/published")
    return spark.read.parquet(f"{folder}/published")


# --------------------------------------------------- bookings and accounts ----
def rebook_double_bookings(spark, root, as_of: datetime = AS_OF):
    t = load_tables(spark, root, ["parking_reservations", "parking_spaces"])
    return commit(spark, rebooking.rebook_double_bookings(*t.values(), as_of), "rebookings")


def fewest_bays_plan(spark, root):
    return rebooking.fewest_bays_plan(*load_tables(spark, root, ["parking_reservations", "parking_spaces"]).values())


def match_booked_stays(spark, root):
    t = load_tables(spark, root, ["booked_stays", "parking_reservations", "parking_spaces"])
    return rebooking.match_booked_stays(*t.values())


def linked_accounts(spark, root):
    return accounts.linked_accounts(*load_tables(spark, root, ["users", "driver_vehicles", "parking_reservations"]).values())


def similar_plates(spark, root):
    return accounts.similar_plates(_t(spark, root, "driver_vehicles"))


def snapshot_changes(spark, root):
    """Write the accounts that changed since the earlier extract with all new values; list what changed."""
    found = accounts.snapshot_changes(_t(spark, root, "previous_users"), _t(spark, root, "users"), "user_id")
    return write_and_read(found, "account-changes").select("user_id", "change", "changed_columns")


def export_personal_data(spark, root):
    """Write a document with everything held about each account; list the records in them."""
    tables = load_tables(spark, root, personal_data.TABLES)
    records = write_and_read(personal_data.personal_records(tables, once=False), "personal-records", "zstd")
    exports.export_json(personal_data.account_documents(records), fresh_folder(spark, "personal-data"), "gzip")
    return records.select("user_id", "table_name", "row_key").distinct()


# -------------------------------------------------------------- directory ----
def list_users(spark, root):
    return directory.list_users(_t(spark, root, "users"))


def search_users(spark, root, term: str = SEARCH_TERM):
    return directory.search_users(_t(spark, root, "users"), term)


def sort_users(spark, root, keys=None):
    return directory.sort_users(_t(spark, root, "users"), keys or DIRECTORY_SORT)


def paginate_users(spark, root, term: str = SEARCH_TERM, keys=None, page: int = PAGE, size: int = PAGE_SIZE):
    return directory.paginate_users(_t(spark, root, "users"), term, keys or DIRECTORY_SORT, page, size)


def lookup_users(spark, root):
    logins = rq.commands(_log(spark, root), rq.LOGIN)
    keys = logins.select(F.col("email").alias("key")).filter(F.col("key").isNotNull())
    return directory.lookup_users_by_email(_t(spark, root, "users"), keys)


def user_vehicles(spark, root):
    users = _t(spark, root, "users")
    return directory.user_vehicles(_t(spark, root, "driver_vehicles"), users.select("user_id"))


def vehicle_quota(spark, root, limit: int = 4):
    return directory.vehicle_quota(_t(spark, root, "users"), _t(spark, root, "driver_vehicles"), limit)


# --------------------------------------------------------------- sessions ----
def _session_tables(spark, root):
    return load_tables(spark, root, ["users", "driver_vehicles", "parking_occupancy", "parking_spaces",
                                     "parking_locations", "parking_reservations"])


def open_walk_ins(spark, root, as_of: datetime = AS_OF):
    t = _session_tables(spark, root)
    return sessions.open_walk_ins(t["parking_occupancy"], t["parking_spaces"], t["parking_locations"],
                                  t["driver_vehicles"], as_of).drop("max_stay_hours")


def current_reservations(spark, root, as_of: datetime = AS_OF):
    t = _session_tables(spark, root)
    return sessions.current_reservations(t["parking_reservations"], t["parking_locations"], as_of)


def session_candidates(spark, root, as_of: datetime = AS_OF):
    t = _session_tables(spark, root)
    c = sessions.all_candidates(t["parking_occupancy"], t["parking_spaces"], t["parking_locations"],
                                t["driver_vehicles"], t["parking_reservations"], as_of)
    return c.select("session_type", "session_id", "user_id", "reference_number", "time_in", "end_time",
                    "duration_hours", "remaining_minutes")


def _active(spark, root, as_of):
    t = _session_tables(spark, root)
    c = sessions.all_candidates(t["parking_occupancy"], t["parking_spaces"], t["parking_locations"],
                                t["driver_vehicles"], t["parking_reservations"], as_of)
    return sessions.active_sessions(c, t["users"])


def active_sessions(spark, root, as_of: datetime = AS_OF):
    return _active(spark, root, as_of)


def session_countdown(spark, root, as_of: datetime = AS_OF):
    return sessions.session_countdown(_active(spark, root, as_of), as_of)


def overdue_stays(spark, root, as_of: datetime = AS_OF):
    return sessions.overdue_stays(_t(spark, root, "parking_occupancy"), _t(spark, root, "parking_spaces"),
                                  _t(spark, root, "parking_locations"), as_of)


def driver_dashboard(spark, root, as_of: datetime = AS_OF):
    t = _session_tables(spark, root)
    return sessions.driver_dashboard(t["users"], t["driver_vehicles"], t["parking_occupancy"], t["parking_spaces"],
                                     t["parking_locations"], t["parking_reservations"], as_of)


# ---------------------------------------------------------------- pricing ----
def price_bookings(spark, root):
    reqs = rq.typed_commands(_log(spark, root), rq.BOOKING)
    return pricing.price_bookings(reqs, _t(spark, root, "parking_locations"))


def booking_summary(spark, root):
    return pricing.booking_summary(_t(spark, root, "parking_reservations"), _t(spark, root, "parking_spaces"))


def reservation_details(spark, root):
    t = _session_tables(spark, root)
    return pricing.reservation_details(t["parking_reservations"], t["driver_vehicles"], t["parking_locations"],
                                       t["parking_spaces"])


def booking_receipts(spark, root):
    t = _session_tables(spark, root)
    return pricing.booking_receipts(t["parking_reservations"], t["driver_vehicles"], t["parking_locations"],
                                    t["parking_spaces"])


# ------------------------------------------------------------- validation ----
def validate_payments(spark, root, strict: bool = False):
    return validation.validate_payments(rq.commands(_log(spark, root), rq.PAYMENT), strict)


def normalize_cards(spark, root):
    return validation.normalize_cards(rq.commands(_log(spark, root), rq.PAYMENT))


def clean_plates(spark, root):
    return validation.clean_plates(_t(spark, root, "driver_vehicles"))


def validate_registrations(spark, root):
    return validation.registration_flags(rq.commands(_log(spark, root), rq.REGISTER))


def validate_feedback(spark, root):
    return validation.validate_feedback(rq.commands(_log(spark, root), rq.FEEDBACK))


def validate_bookings(spark, root):
    log = _log(spark, root)
    return validation.validate_bookings(rq.commands(log, rq.BOOKING), rq.commands(log, rq.WALK_IN))


def saved_card_listing(spark, root, as_of: datetime = AS_OF):
    return validation.saved_card_listing(_t(spark, root, "saved_cards"), as_of)


# ---------------------------------------------------------------- reports ----
def double_booking_report(spark, root):
    return reports.double_booking_report(_t(spark, root, "parking_reservations"))


def reference_collisions(spark, root):
    return reports.reference_collisions(_t(spark, root, "parking_occupancy"), _t(spark, root, "parking_reservations"))


# ------------------------------------------------------------ allocation ----
def free_spaces_for_window(spark, root):
    reqs = rq.typed_commands(_log(spark, root), rq.BOOKING)
    return allocation.free_spaces_for_window(reqs, _t(spark, root, "parking_spaces"),
                                             _t(spark, root, "parking_reservations"))


def pick_reservation_space(spark, root):
    reqs = rq.typed_commands(_log(spark, root), rq.BOOKING)
    return allocation.pick_reservation_space(reqs, _t(spark, root, "parking_spaces"),
                                             _t(spark, root, "parking_reservations"))


def pick_walk_in_space(spark, root):
    reqs = rq.typed_commands(_log(spark, root), rq.WALK_IN)
    return allocation.pick_walk_in_space(reqs, _t(spark, root, "parking_spaces"),
                                         _t(spark, root, "parking_occupancy"))


# -------------------------------------------------------- quality, loading ----
def check_constraints(spark, root):
    return quality.check_constraints(load_tables(spark, root))


def check_new_rows(spark, root, since: datetime = AS_OF - timedelta(days=7), index: str | None = None):
    """Breaches that the rows since ``since`` add.

    ``index`` is the folder of a key index written for the earlier rows; without it one is written.
    """
    before, new = quality.split_by_arrival(load_tables(spark, root), since)
    known = spark.read.parquet(index) if index else write_and_read(quality.key_index(before), "key-index")
    return quality.check_new_rows(new, known)


def load_parking_tables(spark, root):
    """Read the seven tables typed; write deduplicated copies and quarantined rows; report counts."""
    tables = load_tables(spark, root)
    folder = fresh_folder(spark, "typed-tables")
    for name in CORE_TABLES:
        exports.write_parquet(tables[name].distinct(), f"{folder}/tables/{name}")
        bad = quality.out_of_domain_rows(tables[name], name)
        if bad is not None:
            exports.write_parquet(bad, f"{folder}/quarantine/{name}")
    exports.write_parquet(quality.load_parking_tables(tables), f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary")


def export_json(spark, root):
    """Write car parks as JSON records with explicit nulls and read them back."""
    locations = _t(spark, root, "parking_locations")
    folder = exports.export_json(locations, fresh_folder(spark, "locations-json"))
    return exports.read_json_export(spark, folder, locations)


def ingest_request_log(spark, root, folder: str | None = None):
    """Type the request log per route, quarantine rejects, and record the highest seq.

    Given the ``folder`` of an earlier run, only requests that it lacks are typed and added.
    """
    from bayline.streaming import ingest
    folder = folder or fresh_folder(spark, "ingest")
    ingest.write_ingest_batch(_log(spark, root), folder, ingest.next_batch(spark, folder))
    return ingest.ingested(spark, folder).select("seq", "received_at", "route", "path_key", "ok", "reject_reason")


def merge_stay_changes(spark, root):
    """Merge the feed into the snapshot, write it to a new folder with the highest change_seq merged."""
    merged = feed.merge_stay_changes(_t(spark, root, "parking_occupancy"), _t(spark, root, "stay_changes"))
    folder = fresh_folder(spark, "occupancy-merged")
    exports.write_parquet(merged, f"{folder}/parking_occupancy")
    exports.write_parquet(feed.highest_change_seq(_t(spark, root, "stay_changes")), f"{folder}/merged_through")
    return spark.read.parquet(f"{folder}/parking_occupancy")


# --------------------------------------------------------- bulk changes ----
def _keys(log, route, name):
    return (rq.commands(log, route).select(F.col("path_key").try_cast("bigint").alias(name))
            .filter(F.col(name).isNotNull()))


def create_reservations(spark, root, as_of: datetime = AS_OF):
    t = load_tables(spark, root, ["parking_locations", "parking_spaces", "parking_reservations"])
    reqs = rq.typed_commands(_log(spark, root), rq.BOOKING)
    change = changes.create_reservations(t["parking_locations"], t["parking_spaces"], t["parking_reservations"],
                                         reqs, as_of)
    return commit(spark, change, "reservations")


def apply_payments(spark, root):
    change = changes.apply_payments(_t(spark, root, "parking_reservations"),
                                    rq.commands(_log(spark, root), rq.PAYMENT))
    return commit(spark, change, "payments")


def start_sessions(spark, root, as_of: datetime = AS_OF):
    t = load_tables(spark, root, ["parking_spaces", "parking_occupancy", "driver_vehicles"])
    reqs = rq.typed_commands(_log(spark, root), rq.WALK_IN)
    change = changes.start_sessions(t["parking_spaces"], t["parking_occupancy"], t["driver_vehicles"], reqs, as_of)
    return commit(spark, change, "walk-ins")


def end_sessions(spark, root, as_of: datetime = AS_OF):
    refs = rq.commands(_log(spark, root), rq.END_SESSION).select(F.col("path_key").alias("reference_number"))
    change = changes.end_sessions(_t(spark, root, "parking_occupancy"), refs, as_of)
    return commit(spark, change, "end-sessions")


def register_users(spark, root, as_of: datetime = AS_OF):
    reqs = rq.commands(_log(spark, root), rq.REGISTER)
    change = changes.register_users(_t(spark, root, "users"), _t(spark, root, "driver_vehicles"), reqs, as_of)
    return commit(spark, change, "registrations")


def add_vehicles(spark, root, as_of: datetime = AS_OF, limit: int = 4):
    reqs = rq.commands(_log(spark, root), rq.ADD_VEHICLE)
    change = changes.add_vehicles(_t(spark, root, "driver_vehicles"), _t(spark, root, "users"), reqs, as_of, limit)
    return commit(spark, change, "vehicles")


def remove_vehicles(spark, root):
    t = load_tables(spark, root, ["driver_vehicles", "parking_occupancy", "parking_reservations"])
    keys = _keys(_log(spark, root), rq.DELETE_VEHICLE, "vehicle_id")
    change = changes.remove_vehicles(t["driver_vehicles"], t["parking_occupancy"], t["parking_reservations"], keys)
    return commit(spark, change, "vehicle-removals")


def set_user_types(spark, root, as_of: datetime = AS_OF):
    cmds = rq.commands(_log(spark, root), rq.SET_USER_TYPE).withColumn("user_id", F.col("path_key"))
    return commit(spark, changes.set_user_types(_t(spark, root, "users"), cmds, as_of), "user-types")


def delete_users(spark, root, as_of: datetime = AS_OF):
    t = load_tables(spark, root)
    keys = _keys(_log(spark, root), rq.DELETE_USER, "user_id")
    change = changes.delete_users(t["users"], t["driver_vehicles"], t["feedback"], t["parking_occupancy"],
                                  t["parking_reservations"], keys, as_of)
    return commit(spark, change, "user-deletions")


def submit_feedback(spark, root, as_of: datetime = AS_OF):
    reqs = rq.commands(_log(spark, root), rq.FEEDBACK)
    return commit(spark, changes.submit_feedback(_t(spark, root, "feedback"), reqs, as_of), "feedback")


def apply_location_actions(spark, root, as_of: datetime = AS_OF):
    cmds = rq.commands(_log(spark, root), rq.LOCATION_STATUS).withColumn("location_id", F.col("path_key"))
    change = changes.apply_location_actions(_t(spark, root, "parking_locations"), cmds, as_of)
    return commit(spark, change, "location-actions")


def location_switch_commands(log: DataFrame) -> DataFrame:
    """Disable and enable requests as (seq, location_id, enabled, reason)."""
    off = rq.commands(log, rq.LOCATION_DISABLE).select(
        "seq", F.col("path_key").alias("location_id"), F.lit(False).alias("enabled"), "reason")
    on = rq.commands(log, rq.LOCATION_ENABLE).select(
        "seq", F.col("path_key").alias("location_id"), F.lit(True).alias("enabled"),
        F.lit(None).cast("string").alias("reason"))
    return off.unionByName(on)


def set_locations_enabled(spark, root, as_of: datetime = AS_OF):
    cmds = location_switch_commands(_log(spark, root))
    change = changes.set_locations_enabled(_t(spark, root, "parking_locations"), cmds, as_of)
    return commit(spark, change, "location-switches")


def replay_request_log(spark, root, folder: str | None = None):
    """Apply the whole request log to the snapshots; outcome per request.

    Given the ``folder`` of a run that was stopped, it goes on after the last chunk finished there.
    """
    from bayline.plans import replay
    return replay.replay_request_log(spark, load_tables(spark, root), _log(spark, root), folder or fresh_folder(spark, "replay"))
