"""A second run over the same folder adds only new requests; closed car parks always show a reason."""

import os
import tempfile

from bayline.operators.availability import location_status_labels
from bayline.plans import queries
from bayline.sources.tables import SPACES, OCCUPANCY, read_table
from table_helpers import data_dir


def test_a_later_run_goes_on_after_the_first(spark):
    root, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="bayline-ingest-")
    log = read_table(spark, root, "request_log")
    middle = log.approxQuantile("seq", [0.5], 0.0)[0]
    part = tempfile.mkdtemp(prefix="bayline-log-")
    log.where(log.seq <= middle).write.parquet(f"{part}/request_log.parquet")
    first = {r["seq"] for r in queries.ingest_request_log(spark, part, folder).collect()}
    both = sorted(tuple(r) for r in queries.ingest_request_log(spark, root, folder).select("seq").collect())
    assert both == sorted(tuple(r) for r in log.select("seq").distinct().collect()) and 0 < len(first) < len(both)
    added = spark.read.parquet(f"{folder}/requests/batch_id=1").select("seq").collect()
    assert not first & {r["seq"] for r in added} and len(added) + len(first) == len(both)
    queries.ingest_request_log(spark, root, folder)
    assert spark.read.parquet(f"{folder}/requests/batch_id=2").count() == 0
    assert os.path.isdir(f"{folder}/progress/batch_id=2")


def test_closed_without_a_reason(spark):
    parks = spark.createDataFrame(
        [(1, "a", "1000", 5, True, None), (2, "b", "1001", 5, True, ""), (3, "c", "1002", 5, True, "Event today"),
         (4, "d", "1003", 5, None, "Event access only"), (5, "e", "1004", 0, False, None)],
        "location_id long, name string, code string, total_spaces int, disabled boolean, disabled_reason string"
    ).selectExpr("*", "timestamp_ntz'2024-01-01' AS created_at", "timestamp_ntz'2024-01-01' AS updated_at")
    got = location_status_labels(parks, spark.createDataFrame([], SPACES), spark.createDataFrame([], OCCUPANCY)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == {
        1: ("Closed", "Administrative closure", "5 (0%)"), 2: ("Closed", "Administrative closure", "5 (0%)"),
        3: ("Event Only", "Event today", "5 (0%)"), 4: ("Open", "None", "5 (0%)"), 5: ("Open", "None", "0 (N/A%)")}
