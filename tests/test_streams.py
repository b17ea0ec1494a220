"""Streams end equal to their batch jobs and survive a stop between runs."""

import os
import tempfile

from pyspark.sql import functions as F

from bayline.operators import availability, feed
from bayline.sources import requests as rq
from bayline.sources.tables import read_table
from bayline.streaming import ingest, live, sessions
from table_helpers import data_dir


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, in key order, as a feed would deliver them."""
    key = df.columns[0]
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"])
                                                       .Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_request_ingest_stream_restarts_without_loss_or_repeats(spark):
    root = data_dir("sf0.01")
    log = read_table(spark, root, "request_log")
    work = tempfile.mkdtemp(prefix="ingest-stream-")
    src = os.path.join(work, "src")
    _split(log, os.path.join(work, "all"), 3)
    os.makedirs(src)
    for i in (1, 2):
        os.rename(os.path.join(work, "all", f"part-{i:03d}"), os.path.join(src, f"part-{i:03d}"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    ingest.stream_request_ingest(spark, src + "/*", out, ckpt, files_per_trigger=1)
    first = ingest.ingested(spark, out).count()
    os.rename(os.path.join(work, "all", "part-003"), os.path.join(src, "part-003"))
    ingest.stream_request_ingest(spark, src + "/*", out, ckpt, files_per_trigger=1)
    got = ingest.ingested(spark, out)
    want = rq.ingest_request_log(log)
    assert first < got.count()
    cols = ["seq", "route", "path_key", "ok", "reject_reason"]
    assert got.select(cols).exceptAll(want.select(cols)).count() == 0
    assert want.select(cols).exceptAll(got.select(cols)).count() == 0
    raw = spark.read.parquet(f"{out}/requests")
    assert raw.groupBy("seq").count().filter("count > 1").count() == 0


def test_live_status_equals_the_board_over_the_merged_snapshot(spark):
    root = data_dir("sf0.01")
    changes = read_table(spark, root, "stay_changes")
    work = tempfile.mkdtemp(prefix="live-status-")
    src = os.path.join(work, "src")
    _split(changes, os.path.join(work, "all"), 4)
    os.makedirs(src)
    for i in (1, 2):
        os.rename(os.path.join(work, "all", f"part-{i:03d}"), os.path.join(src, f"part-{i:03d}"))
    occ, loc, spc = (read_table(spark, root, n) for n in ("parking_occupancy", "parking_locations", "parking_spaces"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    live.live_location_status(spark, occ, loc, spc, src + "/*", out, ckpt, files_per_trigger=1)
    for i in (3, 4):
        os.rename(os.path.join(work, "all", f"part-{i:03d}"), os.path.join(src, f"part-{i:03d}"))
    live.live_location_status(spark, occ, loc, spc, src + "/*", out, ckpt, files_per_trigger=1)
    got = live.current_board(spark, out).select("location_id", "available_spaces", "occupancy_percentage", "status")
    want = availability.location_status_board(loc, spc, feed.merge_stay_changes(occ, changes)).select(
        "location_id", "available_spaces", "occupancy_percentage", "status")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    batches = spark.read.parquet(f"{out}/board").select("batch_id").distinct().count()
    assert batches >= 4


def _in_part_files(spark, folder, names):
    """Copies of some tables, each as a folder of several Parquet files."""
    for name in names:
        read_table(spark, data_dir("sf0.001"), name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_streams_read_stay_changes_kept_in_part_files(spark, tmp_path):
    names = ["stay_changes", "parking_occupancy", "parking_locations", "parking_spaces", "parking_reservations", "driver_vehicles"]
    root = _in_part_files(spark, tmp_path, names)
    for job in (live.live_location_status_job, sessions.active_session_changes_job):
        want = job(spark, data_dir("sf0.001"))
        assert sorted(map(str, job(spark, root).collect())) == sorted(map(str, want.collect()))


def test_request_ingest_reads_a_log_kept_in_part_files(spark, tmp_path):
    got = live.stream_request_ingest_job(spark, _in_part_files(spark, tmp_path, ["request_log"]))
    want = live.stream_request_ingest_job(spark, data_dir("sf0.001"))
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) != []
