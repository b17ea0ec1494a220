"""Deal documents into shards of near-equal size, equal texts kept together.

The schedule is longest-processing-time first: groups sorted by size each go to
the least-loaded shard, taken from a heap.  A corpus has too many groups to
schedule one by one on the driver, so groups are hashed into a fixed number of
bundles.  The largest group of every bundle is scheduled on its own and the rest
of the bundle as one more item, so the heap sees at most ``2 * BUNDLES`` items
whatever the size of the corpus, and the small items that close the gaps between
shards are still a tiny part of a shard.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayline.llm.text import text_identity, whole_text
from bayline.session import fresh_folder

BUNDLES = 1 << 13


def least_loaded_first(items: list[tuple[int, object]], n_shards: int) -> dict:
    """Shard of every ``(size, key)`` item: largest first, to the least-loaded shard."""
    heap = [(0, shard) for shard in range(n_shards)]
    placed = {}
    for size, key in sorted(items, key=lambda item: (-item[0], item[1])):
        load, shard = heap[0]
        placed[key] = shard
        heapq.heapreplace(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, n_shards: int = 16, text_col: str = "text") -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1) and ``shard`` to every row.

    Rows with equal texts get the same shard; a null text counts as an empty one.
    A group larger than an even share fills a shard alone.  Columns of the input
    named ``size`` or ``shard`` are replaced.
    """
    text = whole_text(text_col)
    first, second = text_identity(text)
    docs = docs.drop("size", "shard").withColumns({
        "size": (F.octet_length(text) + 1).cast("long"),
        "__first": first, "__second": second,
        "__bundle": F.pmod(first, F.lit(BUNDLES)).cast("int")})
    groups = docs.groupBy("__bundle", "__first", "__second", "size").agg(
        (F.count(F.lit(1)) * F.col("size")).alias("bytes"))
    # One row per bundle: its largest group, and the bytes of all its groups.
    bundles = groups.groupBy("__bundle").agg(
        F.sum("bytes").alias("bytes"),
        F.max(F.struct("bytes", "__first", "__second")).alias("top")).collect()
    items = []
    for row in bundles:
        items.append((row["top"]["bytes"], (row["__bundle"], 0)))
        items.append((row["bytes"] - row["top"]["bytes"], (row["__bundle"], 1)))
    placed = least_loaded_first(items, n_shards)
    schedule = docs.sparkSession.createDataFrame(
        [(r["__bundle"], r["top"]["__first"], r["top"]["__second"], placed[r["__bundle"], 0], placed[r["__bundle"], 1])
         for r in bundles],
        "__bundle int, __top_first long, __top_second long, __top_shard int, __rest_shard int")
    is_top = (F.col("__first") == F.col("__top_first")) & (F.col("__second") == F.col("__top_second"))
    # The schedule has at most BUNDLES rows of five numbers.
    return (docs.join(F.broadcast(schedule), "__bundle")
            .withColumn("shard", F.when(is_top, F.col("__top_shard")).otherwise(F.col("__rest_shard")))
            .drop("__bundle", "__first", "__second", "__top_first", "__top_second", "__top_shard", "__rest_shard"))


def write_shards(docs: DataFrame, path: str, n_shards: int = 16, text_col: str = "text") -> DataFrame:
    """Write all rows to ``path``, one ``shard=N`` folder per shard, and read them back.

    Returns the written rows with ``size``, ``shard`` and ``slot``, the gapless
    place (from 0) of the row in its shard: files in name order, rows in file
    order.  An empty input gives no rows.  Large shards are split over several
    tasks and files.
    """
    assigned = assign_shards(docs, n_shards, text_col).drop("slot")
    assigned.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    rows = docs.sparkSession.read.schema(assigned.schema).parquet(path)
    place = {"__file": F.col("_metadata.file_path"), "__row": F.col("_metadata.row_index")}
    files = rows.withColumns(place).groupBy("shard", "__file").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("__file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__offset"))
    return (rows.withColumns(place).join(offsets, "__file")
            .withColumn("slot", (F.col("__offset") + F.col("__row")).cast("long"))
            .drop("__file", "__row", "__offset"))


def shard_documents(docs: DataFrame, n_shards: int = 16, text_col: str = "text") -> DataFrame:
    """``write_shards`` into a new folder under the shared checkpoint folder."""
    return write_shards(docs, fresh_folder(docs.sparkSession, "shards"), n_shards, text_col)
