"""The session watch agrees with the batch active-session job at any moment, in whatever order changes come."""

from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bayline.operators import feed, sessions
from bayline.sources.tables import load_tables
from bayline.streaming import sessions as watch
from table_helpers import data_dir

TABLES = ["parking_occupancy", "driver_vehicles", "parking_spaces", "parking_locations", "parking_reservations"]


@pytest.fixture(scope="module")
def watched(spark):
    return {name: watch.watch_tables(spark, data_dir(name)).cache() for name in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("moment", [datetime(2024, 3, 5, 12, 0), datetime(2024, 6, 20, 8, 30),
                                    datetime(2024, 6, 28, 18, 0)])
def test_active_session_at_a_moment_equals_batch(spark, watched, folder, moment):
    t = load_tables(spark, data_dir(folder), ["users", *TABLES, "stay_changes"])
    merged = feed.merge_stay_changes(t["parking_occupancy"], t["stay_changes"])
    open_then = merged.filter((F.col("time_in") <= F.lit(moment))
                              & (F.col("time_out").isNull() | (F.col("time_out") > F.lit(moment)))
                              ).withColumn("time_out", F.lit(None).cast("timestamp_ntz"))
    cands = sessions.all_candidates(open_then, t["parking_spaces"], t["parking_locations"], t["driver_vehicles"],
                                    t["parking_reservations"], moment)
    want = sessions.active_sessions(cands, t["users"]).select("user_id", "session_type", "session_id")
    rows = watch.session_changes(watched[folder]).filter(F.col("at") <= F.lit(moment))
    last = (rows.withColumn("r", F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("at"))))
            .filter((F.col("r") == 1) & (F.col("change") != "ended"))
            .join(t["users"].select("user_id"), "user_id", "left_semi")
            .select("user_id", "session_type", "session_id"))
    assert want.count() > 0
    assert want.exceptAll(last).count() == 0
    assert last.exceptAll(want).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_countdown_levels_match_time_left(spark, watched, folder):
    rows = watch.countdown_levels(watched[folder]).withColumn(
        "left", F.timestamp_diff("SECOND", F.col("at"), F.col("end_time")))
    bad = rows.filter(
        ((F.col("level") == "warning") & ~((F.col("left") >= 3600) & (F.col("left") < 7200)))
        | ((F.col("level") == "danger") & ~((F.col("left") >= 0) & (F.col("left") < 3600)))
        | ((F.col("level") == "zero") & (F.col("left") > 0)))
    assert rows.count() > 0
    assert bad.count() == 0
    # A session that becomes active again re-enters its level; the same entry is never written twice.
    twice = rows.groupBy("user_id", "session_type", "session_id", "level", "at").count().filter("count > 1")
    assert twice.count() == 0


def test_late_changes_and_restarts_lose_nothing(spark, tmp_path):
    """Newest changes first, then a restart that brings older ones: the same rows as all at once."""
    t = load_tables(spark, data_dir("sf0.001"), [*TABLES, "stay_changes"])
    # The snapshot is cut to stays before the feed, so that every later stay is known from its changes only.
    begin = t["stay_changes"].agg(F.min("changed_at")).first()[0]
    dimensions = [t["parking_occupancy"].where(F.col("time_in") < F.lit(begin)), *(t[name] for name in TABLES[1:])]
    for part in (2, 1, 0):
        t["stay_changes"].where(F.col("change_seq") % 3 == part).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/feed")
        watch.session_watch(spark, f"{tmp_path}/feed", *dimensions, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    watch.session_watch(spark, f"{tmp_path}/feed", *dimensions, f"{tmp_path}/once", f"{tmp_path}/checkpoint-once")
    for rows_of in (watch.session_changes, watch.countdown_levels):
        steps = rows_of(watch.current_pieces(spark, f"{tmp_path}/out"))
        once = rows_of(watch.current_pieces(spark, f"{tmp_path}/once"))
        assert once.count() > 0
        assert steps.exceptAll(once).count() == 0
        assert once.exceptAll(steps).count() == 0
