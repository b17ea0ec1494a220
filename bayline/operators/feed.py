"""Upserting the stay change feed into the occupancy snapshot.

The feed carries one row per delivered change (an ``insert`` when a stay
opens, an ``update`` when it closes), possibly late and possibly twice.  The
state of a stay is the change with the highest ``change_seq`` for it, whatever
order the changes arrived in, so replaying the same feed again is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.sources.tables import OCCUPANCY

STAY_COLUMNS = [f.name for f in OCCUPANCY.fields]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per stay, the change with the highest ``change_seq`` (repeats count once)."""
    payload = F.struct(*[F.col(c) for c in STAY_COLUMNS if c != "occupancy_id"], F.col("change_seq"))
    return (changes.groupBy("occupancy_id")
            .agg(F.max_by(payload, F.col("change_seq")).alias("s"))
            .select("occupancy_id", "s.*"))


def snapshot_rows(occupancy: DataFrame) -> DataFrame:
    """One row per stay of the snapshot: a closed row beats an open one, then the latest exit."""
    payload = F.struct(*[F.col(c) for c in STAY_COLUMNS if c != "occupancy_id"])
    order = F.struct(F.col("time_out").isNotNull().cast("int"), F.col("time_out"))
    return (occupancy.groupBy("occupancy_id").agg(F.max_by(payload, order).alias("s"))
            .select("occupancy_id", "s.*"))


def merge_stay_changes(occupancy: DataFrame, changes: DataFrame) -> DataFrame:
    """The snapshot with every changed stay replaced by its latest delivered state."""
    latest = latest_changes(changes)
    kept = snapshot_rows(occupancy).join(latest.select("occupancy_id"), "occupancy_id", "left_anti")
    return kept.select(*STAY_COLUMNS).unionByName(latest.select(*STAY_COLUMNS))


def highest_change_seq(changes: DataFrame) -> DataFrame:
    return changes.agg(F.max("change_seq").alias("change_seq"))
