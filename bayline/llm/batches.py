"""Bound what one exchange between Spark and Python holds."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int):
    """Send at most ``rows`` rows at once to Python in the jobs started inside."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(rows))
    try:
        yield
    finally:
        spark.conf.set(key, before)
