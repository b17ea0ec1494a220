"""Exact search for the vectors with the highest inner products, by pivots and distances.

With one more component that makes all indexed vectors equally long, the highest inner
product is the smallest distance.  Every vector is keyed by its nearest pivot and its
distance to it; sorted by that key, consecutive vectors form rings (annuli) around a pivot.
The triangle inequality bounds the distance from a query to everything in a ring by the
query's distance to the pivot and the ring's inner and outer radius.

A query first visits the rings with the best bounds, which gives it a score to beat.  It
then expands to further rings only while their bound can still reach that score.  All rings
are kept in full and bounds are rounded outwards, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayline.llm.batches import rows_per_batch
from bayline.session import write_and_read

PIVOTS = 32
SAMPLE_ROWS = 2048       # vectors from which pivots are chosen
RING_ROWS = 2048         # at least; rings grow so that there are about MAX_RINGS at most
MAX_RINGS = 1 << 14
QUERY_ROWS = 512
FIRST_RINGS = 2
EXACT_IN_DOUBLE = 2.0 ** 52


def as_integers(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` per component; null unless every component is a finite number."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.when(vector.isNotNull() & usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Rows far from each other: each next one is the farthest from those chosen."""
    chosen = [0]
    far = np.square(sample - sample[0]).sum(axis=1)
    while len(chosen) < min(count, len(sample)) and far.max() > 0:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.square(sample - sample[chosen[-1]]).sum(axis=1))
    return sample[chosen]


class Pivots:
    """Pivots among vectors lengthened to the norm ``sqrt(limit)``."""

    def __init__(self, sample: np.ndarray, limit: float):
        self.limit = limit
        self.rows = choose_pivots(self.lengthened(sample), PIVOTS)

    def lengthened(self, rows: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.limit - np.square(rows).sum(axis=1), 0))
        return np.column_stack([rows, rest])

    def distances(self, rows: np.ndarray) -> np.ndarray:
        squared = (np.square(rows).sum(axis=1)[:, None] + np.square(self.rows).sum(axis=1) - 2 * rows @ self.rows.T)
        return np.sqrt(np.maximum(squared, 0))


def _matrix(data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, dtype="<i8").reshape(-1, width)


def build_rings(vectors: DataFrame, pivots: Pivots, ring_rows: int) -> DataFrame:
    """Pack (id, vector) rows into rings: ``ring``, ``pivot``, ``near``, ``far``, ``ids``, ``rows``."""
    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                distances = pivots.distances(pivots.lengthened(np.vstack(batch["vector"]).astype(float)))
                yield batch.assign(pivot=distances.argmin(axis=1), distance=distances.min(axis=1))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0

        def ring_of(rows: pd.DataFrame) -> pd.DataFrame:
            nonlocal number
            number += 1
            return pd.DataFrame({
                "ring": [(part << 32) + number], "pivot": [rows["pivot"].iloc[0]],
                "near": [rows["distance"].min()], "far": [rows["distance"].max()],
                "ids": [rows["id"].to_numpy("<i8").tobytes()],
                "rows": [np.vstack(rows["vector"]).astype("<i8").tobytes()]})

        waiting = None
        for batch in batches:
            rows = batch if waiting is None else pd.concat([waiting, batch])
            waiting = None
            for pivot, group in rows.groupby("pivot"):
                for at in range(0, len(group), ring_rows):
                    ring = group.iloc[at:at + ring_rows]
                    if len(ring) < ring_rows and pivot == rows["pivot"].iloc[-1]:
                        waiting = ring  # the next batch may go on with this pivot
                    else:
                        yield ring_of(ring)
        if waiting is not None:
            yield ring_of(waiting)

    spark = vectors.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (vectors.mapInPandas(keyed, "id long, vector array<long>, pivot int, distance double")
               .repartitionByRange(parts, "pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id"))
    return ordered.mapInPandas(packed, "ring long, pivot int, near double, far double, ids binary, rows binary")


def visit_rings(queries: DataFrame, rings: DataFrame, shape: pd.DataFrame, pivots: Pivots, width: int, k: int,
                first_only: bool) -> DataFrame:
    """Scores of (query_id, vec_id) pairs from the rings that each query has to visit.

    ``queries`` has ``id``, ``vector`` and ``floor``, the score to beat (null: none).
    At most ``k`` pairs per query and ring are returned.
    """
    ring_ids, near, far = (shape[c].to_numpy() for c in ("ring", "near", "far"))
    of_pivot = shape["pivot"].to_numpy()

    def gathered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= QUERY_ROWS:
                yield pd.concat(waiting)
                waiting = []
        if waiting:
            yield pd.concat(waiting)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in gathered(batches):
            for at in range(0, len(batch), QUERY_ROWS):
                block = batch.iloc[at:at + QUERY_ROWS]
                rows = np.vstack(block["vector"]).astype("<i8")
                plain = np.column_stack([rows.astype(float), np.zeros(len(rows))])
                to_pivot = pivots.distances(plain)[:, of_pivot]
                apart = np.maximum(np.maximum(near - to_pivot, to_pivot - far), 0)
                norms = np.square(plain).sum(axis=1)[:, None] + pivots.limit
                best = (norms - np.square(apart)) / 2 + 1e-9 * norms + 1  # rounded outwards
                if first_only:
                    few = min(FIRST_RINGS, best.shape[1])
                    wanted = np.zeros(best.shape, dtype=bool)
                    np.put_along_axis(wanted, np.argpartition(-best, few - 1, axis=1)[:, :few], True, axis=1)
                else:
                    wanted = best >= block["floor"].fillna(-np.inf).to_numpy(float)[:, None]
                ids, floors = block["id"].to_numpy("<i8"), block["floor"].fillna(-2.0 ** 63).to_numpy("<f8")
                used = np.flatnonzero(wanted.any(axis=0))
                yield pd.DataFrame({
                    "wanted_ring": ring_ids[used],
                    "query_ids": [ids[wanted[:, r]].tobytes() for r in used],
                    "floors": [floors[wanted[:, r]].tobytes() for r in used],
                    "query_rows": [rows[wanted[:, r]].tobytes() for r in used]})

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind = float if pivots.limit < EXACT_IN_DOUBLE else np.int64
        for batch in batches:
            for row in batch.itertuples():
                ids, query_ids = np.frombuffer(row.ids, "<i8"), np.frombuffer(row.query_ids, "<i8")
                scores = _matrix(row.query_rows, width).astype(kind) @ _matrix(row.rows, width).astype(kind).T
                good = (scores >= np.frombuffer(row.floors, "<f8")[:, None]) & (query_ids[:, None] != ids)
                at_query, at_row = np.nonzero(good)
                found = scores[at_query, at_row].astype(np.int64)
                order = np.lexsort((ids[at_row], -found, at_query))
                at_query, at_row, found = at_query[order], at_row[order], found[order]
                starts = np.searchsorted(at_query, at_query)  # first place of the same query
                top = np.arange(len(found)) - starts < k
                yield pd.DataFrame({"query_id": query_ids[at_query[top]], "vec_id": ids[at_row[top]], "score": found[top]})

    wanted = queries.mapInPandas(blocks, "wanted_ring long, query_ids binary, floors binary, query_rows binary")
    return wanted.join(rings, F.col("wanted_ring") == F.col("ring")).select(
        "ids", "rows", "query_ids", "floors", "query_rows").mapInPandas(scored, "query_id long, vec_id long, score long")


def best_of(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors.

    ``queries`` is a condition on the rows that are searched for; every row is a candidate
    for all queries but itself.  Components become ``floor(scale * x)``.  Ties go to the
    smaller id.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Rows without an id and vectors that are null or hold null or non-finite components take
    no part, nor do vectors of another length than the commonest one.  Repeated rows are
    one row.  With fewer than ``k`` candidates all are returned.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), as_integers(F.col(vector_col), scale).alias("vector"),
                            queries.alias("is_query")).where("id IS NOT NULL AND size(vector) > 0").distinct()
    usable = write_and_read(usable, "vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    lengths = usable.groupBy(F.size("vector").alias("width")).agg(
        F.count(F.lit(1)).alias("n"), F.max(squares).alias("limit")).orderBy(F.desc("n"), "width").head()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = lengths["width"]
    usable = usable.where(F.size("vector") == width)
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()
    pivots = Pivots(np.array([row["vector"] for row in sample], dtype=float), float(lengths["limit"]))
    ring_rows = max(RING_ROWS, lengths["n"] // MAX_RINGS)
    rings = write_and_read(build_rings(usable.select("id", "vector"), pivots, ring_rows), "rings")
    shape = rings.select("ring", "pivot", "near", "far").toPandas()  # about MAX_RINGS rows at most

    asked = usable.where("is_query").select("id", "vector")
    with rows_per_batch(spark, 16):
        first = write_and_read(visit_rings(asked.withColumn("floor", F.lit(None).cast("double")), rings, shape,
                                           pivots, width, k, first_only=True), "first-scores")
        floors = best_of(first, k).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
        again = asked.join(floors, F.col("id") == F.col("query_id"), "left").select("id", "vector", "floor")
        found = write_and_read(visit_rings(again, rings, shape, pivots, width, k, first_only=False), "scores")
    return best_of(found, k).select("query_id", "rank", "vec_id", "score")
