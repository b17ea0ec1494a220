"""Running totals and maxima over a long history without one task per key.

A plain window over a key sorts all rows of that key in one task, which a shared
vehicle or the busiest car park would make very large.  Here a key's history is cut
into days or hours: rows are combined inside their piece, the pieces' totals are carried
forward over the small table of pieces, and both are put together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayline.functions.rules import hour_floor


def running(df: DataFrame, keys: list[str], order: list[str], value: str, name: str, how: str = "max",
            with_row: bool = False, piece: str = "day") -> DataFrame:
    """Add ``name``: the greatest (``how="max"``) or summed (``"sum"``) ``value`` of a key's earlier rows.

    Rows stand in ``order``, which starts with a non-null timestamp; ``with_row`` counts the row
    itself too.  Null values are passed over.  The first row of a key has null if nothing is before it.
    """
    start = F.col(order[0])
    cut = F.to_date(start) if piece == "day" else hour_floor(start)
    combine = F.sum if how == "sum" else F.max
    until = Window.currentRow if with_row else -1
    inside = Window.partitionBy(*keys, "_piece").orderBy(*order).rowsBetween(Window.unboundedPreceding, until)
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_piece", cut)
    carried = df.groupBy(*keys, "_piece").agg(combine(value).alias("_total")).withColumn(
        "_carried", combine("_total").over(before)).drop("_total")
    here, carry = F.col("_here"), F.col("_carried")
    both = F.coalesce(here + carry, here, carry) if how == "sum" else F.greatest(here, carry)
    return (df.withColumn("_here", combine(value).over(inside)).join(carried, [*keys, "_piece"])
            .withColumn(name, both).drop("_piece", "_here", "_carried"))
