"""Writing results out: JSON records with explicit nulls, Parquet snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def export_json(df: DataFrame, folder: str, compression: str | None = None) -> str:
    """Write ``df`` as JSON lines that keep NULL fields as ``null``.

    Timestamps are written as ISO text without a zone and decimals keep their
    scale.  Each task writes its own part file; ``folder`` must not exist.
    ``compression`` names a codec such as ``gzip``.
    """
    (df.write.mode("errorifexists")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
     .json(folder, compression=compression))
    return folder


def read_json_export(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """Read an :func:`export_json` folder back with the schema of ``like``."""
    return (spark.read.schema(like.schema)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(folder))


def json_records(df: DataFrame) -> DataFrame:
    """One JSON text per row, NULL fields kept, as a single ``json`` column."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("json"))


def write_parquet(df: DataFrame, folder: str) -> str:
    """Write a snapshot to a new folder (never over an input)."""
    df.write.mode("errorifexists").parquet(folder)
    return folder
