"""Streaming jobs: the live status board and the restartable request ingest.

Both read their feed with Structured Streaming from Parquet files, process
all available input (``availableNow``), keep their progress in a checkpoint
folder, and write every micro-batch under its batch id so that a replayed
batch overwrites exactly its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayline.operators import availability, feed
from bayline.session import fresh_folder, read_if_written
from bayline.sources.tables import STAY_CHANGES, read_table, stream_path
from bayline.streaming import ingest


def _latest(spark: SparkSession, folder: str, kind: str, batch_id: int) -> DataFrame | None:
    """What the newest batch before ``batch_id`` wrote under ``folder/kind``, or None."""
    written = read_if_written(spark, f"{folder}/{kind}")
    if written is None:
        return None
    last = written.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return spark.read.parquet(f"{folder}/{kind}/batch_id={last}")


STATE_COLUMNS = ["occupancy_id", "space_id", "time_out", "change_seq"]


def _fold(rows: DataFrame) -> DataFrame:
    """Latest change per stay (highest ``change_seq``), keeping what the board needs."""
    payload = F.struct(*[F.col(c) for c in STATE_COLUMNS if c != "occupancy_id"])
    return (rows.groupBy("occupancy_id").agg(F.max_by(payload, F.col("change_seq")).alias("s"))
            .select("occupancy_id", "s.*"))


def live_location_status(spark: SparkSession, snapshot: DataFrame, locations: DataFrame, spaces: DataFrame,
                         source: str, folder: str, checkpoint: str, files_per_trigger: int | None = None,
                         pattern: str | None = None):
    """Keep the status board current while stay changes stream in.

    Only open stays move the board, so the snapshot is reduced once to its open
    stays.  Each micro-batch folds its changes into a compacted state (latest
    change per stay) and removes every stay it names from the open snapshot
    stays; the board is recomputed from both.  Closed stays stay
    in the state with their last ``change_seq``, so a change that arrives however
    late cannot reopen them.  Each batch writes ``base/batch_id=N``,
    ``state/batch_id=N`` and ``board/batch_id=N``.
    """
    base = feed.snapshot_rows(snapshot)
    open_base = base.filter(F.col("time_out").isNull()).select("occupancy_id", "space_id", "time_out")
    open_base = open_base.checkpoint(eager=True)
    reader = spark.readStream.schema(STAY_CHANGES)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*STATE_COLUMNS)
        touched = rows.select("occupancy_id").distinct()
        # Snapshot stays still open and not yet named by the feed.
        base = _latest(spark, folder, "base", batch_id)
        base = (open_base if base is None else base).join(touched, "occupancy_id", "left_anti")
        base.write.mode("overwrite").parquet(f"{folder}/base/batch_id={batch_id}")
        previous = _latest(spark, folder, "state", batch_id)
        if previous is not None:
            rows = previous.select(*STATE_COLUMNS).unionByName(rows)
        _fold(rows).write.mode("overwrite").parquet(f"{folder}/state/batch_id={batch_id}")
        state = spark.read.parquet(f"{folder}/state/batch_id={batch_id}")
        base = spark.read.parquet(f"{folder}/base/batch_id={batch_id}")
        stays = (base.select("occupancy_id", "space_id", "time_out")
                 .unionByName(state.filter(F.col("time_out").isNull()).select("occupancy_id", "space_id", "time_out")))
        board = availability.location_status_board(locations, spaces, stays)
        board.write.mode("overwrite").parquet(f"{folder}/board/batch_id={batch_id}")

    query = (stream.writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def current_board(spark: SparkSession, folder: str) -> DataFrame:
    """The board written by the newest micro-batch."""
    boards = spark.read.parquet(f"{folder}/board")
    last = boards.agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{folder}/board/batch_id={last}")


def live_location_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the stay change feed over the occupancy snapshot; return the final board."""
    folder = fresh_folder(spark, "live-status")
    live_location_status(spark, read_table(spark, root, "parking_occupancy"),
                         read_table(spark, root, "parking_locations"), read_table(spark, root, "parking_spaces"),
                         stream_path(root, "stay_changes"), f"{folder}/out", f"{folder}/checkpoint")
    return current_board(spark, f"{folder}/out").select(
        "location_id", "available_spaces", "occupancy_percentage", "status")


def stream_request_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the request log as a stream; return every ingested request once."""
    folder = fresh_folder(spark, "request-stream")
    ingest.stream_request_ingest(spark, stream_path(root, "request_log"), f"{folder}/out", f"{folder}/checkpoint")
    return ingest.ingested(spark, f"{folder}/out").select("seq", "route", "path_key", "ok", "reject_reason")
