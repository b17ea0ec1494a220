"""Dense numbering inside groups without funnelling a group into one task.

A plain ``row_number().over(Window.partitionBy(g).orderBy(k))`` sorts a whole
group inside a single task; one hot group (a third of all rows) would then
sit on one executor.  Here each group is cut into fixed-width ranges of the
ordering key: rows are numbered within a range (a bounded task), ranges are
counted (a partial aggregate, one row per range), the counts are turned into
offsets over the small table of ranges, and offset plus local number gives the
dense position.  The result equals the plain window exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayline.session import materialize

# Width of a key range.  Keys are arrival numbers or ids, so a range holds at
# most this many rows, whatever the size of the group.
DEFAULT_RANGE_WIDTH = 1 << 16


def dense_position(df: DataFrame, group_cols: list[str], order_col: str, name: str = "position",
                   range_width: int = DEFAULT_RANGE_WIDTH) -> DataFrame:
    """Add ``name``: 1, 2, ... by ascending ``order_col`` within ``group_cols``.

    ``order_col`` must be a non-null integer key, unique within a group.
    """
    keys = list(group_cols)
    bucket = "_range"
    staged = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(range_width)).cast("bigint"))
    local = Window.partitionBy(*keys, bucket).orderBy(F.col(order_col))
    staged = staged.withColumn("_local", F.row_number().over(local))
    counts = staged.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    joined = staged.join(offsets, on=[*keys, bucket], how="inner")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        bucket, "_local", "_offset")


def global_position(df: DataFrame, order_cols: list, name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based rank of each row in a total order.

    The order must be total (end ``order_cols`` with a unique key).  Rows are
    range-partitioned on the order (a sampled, distributed sort) and sorted
    inside each range; ``monotonically_increasing_id`` then holds the range
    number in its upper 31 bits and the row's place in the range in its lower
    33 bits, so the local number needs no further shuffle.  Ranges are counted,
    counts become offsets over the small table of ranges, and offset plus local
    number is the position.  No task ever holds the whole table.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from sampling, and two evaluations may sample
    # differently; the numbered rows are therefore written once and both the
    # counts and the final rows are read from that copy.
    ranged = materialize(
        df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
        .withColumn("_id", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_id"), 33))
        .withColumn("_local", F.col("_id") - F.shiftleft(F.col("_part"), 33) + F.lit(1))
        .drop("_id"))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    return (ranged.join(offsets, "_part", "inner")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))
