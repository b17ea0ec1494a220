"""Spark session settings the jobs rely on, and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock arithmetic, ANSI errors instead of
# silent nulls, adaptive execution for skewed keys and small-side joins.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Shuffle partitions are coalesced at run time towards this size, and file
    # splits are read at the same size, so a task's input fits in executor memory
    # whatever the scale; on a cluster set spark.sql.shuffle.partitions to about
    # the largest shuffle's bytes / 128 MB and let adaptive execution shrink it.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "bayline", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(BASE_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach; a
    cluster session without it is refused, since a folder on the driver's disk
    would be missing on the executors.  Only a local session, whose executor
    runs in this process, gets a fresh temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="bayline-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused output folder under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return it without lineage.

    Use it where a result is read more than once and must be the same rows
    each time, or where a loop would otherwise grow the plan without bound.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_and_read(df, purpose: str, compression: str | None = None):
    """Write ``df`` as Parquet to a fresh shared folder and read that copy back.

    Like ``materialize``, but later reads take only the columns they need and
    every row has a fixed place (file and row number).  ``compression`` names a
    Parquet codec other than the session's.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str):
    """The Parquet table at ``path``, or None if nothing was written there yet.

    Only a missing path counts as that; any other error is raised, since taking a
    storage fault for a fresh start would apply finished work again.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
