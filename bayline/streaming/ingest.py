"""Typing the request log, as a batch job or as a restartable stream.

Each batch of requests is classified once and written as
``requests/batch_id=N`` (route, path key and verdict of every request),
``commands/<route>/batch_id=N`` (typed commands per route),
``quarantine/batch_id=N`` (rejected requests with their reason) and
``progress/batch_id=N`` (the highest ``seq`` in the batch).  Writing a batch
again with the same id replaces exactly what it wrote before, so a stream that
replays its last micro-batch after a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bayline.session import read_if_written
from bayline.sources import requests as rq
from bayline.sources.tables import REQUEST_LOG


def not_yet_ingested(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Requests of ``batch`` that no earlier batch wrote, however long ago that was.

    Only earlier batches whose range of ``seq`` overlaps this one's are read.
    """
    spark = batch.sparkSession
    progress = read_if_written(spark, f"{folder}/progress")
    if progress is None:
        return batch
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    if low is None:
        return batch
    near = progress.where((F.col("batch_id") < batch_id) & (F.col("min_seq") <= high) & (F.col("max_seq") >= low))
    written = [f"{folder}/requests/batch_id={row[0]}" for row in near.select("batch_id").collect()]
    return batch.join(spark.read.parquet(*written).select("seq"), "seq", "left_anti") if written else batch


def write_ingest_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Classify the new requests of one batch and write its outputs idempotently."""
    classified = rq.classify(not_yet_ingested(batch, folder, batch_id)).persist()
    try:
        part = f"batch_id={batch_id}"
        (classified.select("seq", "received_at", "route", "path_key", "ok", "reject_reason")
         .write.mode("overwrite").parquet(f"{folder}/requests/{part}"))
        for route in rq.ROUTE_FIELDS:
            typed = rq.typed_from(classified, route, only_ok=True)
            typed.drop(*rq.SECRET_FIELDS).write.mode("overwrite").parquet(f"{folder}/commands/{rq.route_folder_name(route)}/{part}")
        (classified.filter(~F.col("ok"))
         .select("seq", "received_at", "method", "path", F.length("body").alias("body_length"), "reject_reason")
         .write.mode("overwrite").parquet(f"{folder}/quarantine/{part}"))
        (classified.agg(F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"), F.count(F.lit(1)).alias("requests"))
         .write.mode("overwrite").parquet(f"{folder}/progress/{part}"))
    finally:
        classified.unpersist()


def next_batch(spark: SparkSession, folder: str) -> int:
    """The number after the last batch that was finished in ``folder``; one cut short is written anew."""
    progress = read_if_written(spark, f"{folder}/progress")
    last = progress.agg(F.max("batch_id")).first()[0] if progress is not None else None
    return 0 if last is None else last + 1


def stream_request_ingest(spark: SparkSession, source: str, folder: str, checkpoint: str,
                          files_per_trigger: int | None = None, pattern: str | None = None):
    """Read the request log as a stream and ingest it with exactly-once output.

    Copies of a request share its ``seq``; one that an earlier batch wrote is skipped, in
    whatever order and however late files arrive.  ``source`` is a folder
    of Parquet files; ``pattern`` narrows it to matching file names.  Returns
    the finished query (the stream runs until all available input is processed).
    """
    reader = spark.readStream.schema(REQUEST_LOG)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: write_ingest_batch(df, folder, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Every ingested request once, whatever batches it was written by."""
    return spark.read.parquet(f"{folder}/requests").drop("batch_id").distinct()
