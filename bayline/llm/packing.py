"""Pack pieces into as few sequences of a fixed capacity as possible.

Which lengths go together is decided on the histogram of lengths, whose size does not
depend on the corpus.  A configuration is a set of lengths that fit in one sequence, and
the fewest sequences are the optimum of a linear program over all configurations.
Multiplicative weights solve it approximately: lengths that are still uncovered weigh more,
and a knapsack dynamic program finds the configuration worth most at these weights.  Each
one is rounded to whole sequences as it is chosen; the few pieces left over are packed best-fit.

The pieces of each length are numbered while texts are tokenized; Spark looks up the sequence of
every number.  Token ids travel once, to their sequence.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayline.llm.tokenize import checksum, token_pieces
from bayline.session import write_and_read

CLASSES = 1024
FULL = 0.995                # a sequence filled less is left to best-fit
# Small, so that a length's worth stays close to its size and full sequences win.
LEARNING_RATE = 0.02
# Pieces up to this length go into the plan in bundles, which have no rounded ends.
SHORT = 128
BROADCAST_ROWS = 1 << 20    # about 40 MB; beyond it the table of counts is joined by a shuffle


def most_valuable(value: np.ndarray, capacity: int) -> np.ndarray:
    """How often each size (index + 1) stands in the fullest-valued set of at most ``capacity``."""
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        worth = value[:room] + best[room - 1::-1][:room]
        choice[room] = pick = int(worth.argmax())
        best[room] = worth[pick]
    counts, room = np.zeros(len(value), dtype=np.int64), capacity
    while room > 0 and value[choice[room]] > 0:
        counts[choice[room]] += 1
        room -= int(choice[room]) + 1
    return counts


def fullest_set(value: np.ndarray, left: np.ndarray, capacity: int) -> np.ndarray:
    """Like ``most_valuable``, but with no more of a size than ``left`` has."""
    sizes = np.arange(1, len(value) + 1)
    use, room = np.zeros_like(left), capacity
    while room > 0:
        more = np.minimum(most_valuable(np.where(use < left, value, 0.0), room), left - use)
        if not more.any():
            break
        use += more
        room = capacity - int((use * sizes).sum())
    return use


def configurations(demand: np.ndarray, capacity: int) -> tuple[list[tuple[np.ndarray, int]], np.ndarray]:
    """Whole-numbered (configuration, copies) that cover ``demand`` by size (index + 1), and what is left.

    Each configuration is used as often as its pieces last, so every step uses up a size and their
    number is bounded by that of sizes.  The end comes when no set of pieces fills a sequence.
    """
    left, chosen = demand.copy(), []
    sizes = np.arange(1, len(demand) + 1)
    # Of equally full sets the one with long pieces wins, so that short ones are kept for the gaps they
    # leave.  Over a whole sequence that is worth half a token, so it never beats a fuller set.
    price, weight = sizes * (1 + sizes / (2 * capacity ** 2)), np.ones(len(demand))
    while left.any():
        use = fullest_set(price * weight, left, capacity)
        if (use * sizes).sum() < FULL * capacity:
            if (weight == 1).all():
                break
            weight = np.ones(len(demand))    # the weights led away from sets that are still full
            continue
        used = use > 0
        copies = int((left[used] // use[used]).min())
        left -= use * copies
        weight *= np.exp(-LEARNING_RATE * use * copies / np.maximum(demand, 1))
        chosen.append((use, copies))
    return chosen, left


def best_fit(demand: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Pack the histogram longest first, each into the fullest sequence with room.

    Sequences with equal contents are handled together, so the work depends on the number
    of sizes and not on the number of pieces.
    """
    rooms: dict[int, list[tuple[dict[int, int], int]]] = {}
    for size in range(len(demand), 0, -1):
        left = int(demand[size - 1])
        fitting = [room for room in rooms if room >= size]
        heapq.heapify(fitting)
        while left and fitting:
            room = heapq.heappop(fitting)
            while left and rooms.get(room):
                content, copies = rooms[room].pop()
                each = min(room // size, max(left // copies, 1))
                filled = min(copies, left // each)
                if filled < copies:
                    rooms[room].append((content, copies - filled))
                rooms.setdefault(room - each * size, []).append((content | {size: each}, filled))
                left -= filled * each
        if left:
            each = min(capacity // size, left)
            if left // each:
                rooms.setdefault(capacity - each * size, []).append(({size: each}, left // each))
            if left % each:
                rooms.setdefault(capacity - left % each * size, []).append(({size: left % each}, 1))
    return [group for groups in rooms.values() for group in groups]


def plan_sequences(demand: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """(how many of each size, copies) for all of ``demand``; best-fit takes what the program leaves."""
    chosen, left = configurations(demand.astype(np.int64), capacity)
    return [({int(i) + 1: int(use[i]) for i in np.flatnonzero(use)}, copies) for use, copies in chosen] + best_fit(left, capacity)


def units_of(histogram: dict[int, int], capacity: int) -> tuple[int, np.ndarray, list[tuple]]:
    """Sort pieces into at most ``CLASSES`` classes of size: the class width, demand by class, and places.

    A piece belongs to the class that its length is rounded up to.  Short pieces of one length are
    first tied together, as many as a class is wide, so that a bundle fills its class exactly.  A place is
    (length, pieces in bundles, class and first number of the bundles, class and first number of the others).
    """
    width = -(-capacity // CLASSES)
    room = capacity // width
    demand, places = np.zeros(room, dtype=np.int64), []
    for length, n in sorted(histogram.items()):
        bundled = n // width * width if length <= min(SHORT, room) else 0
        # A length in the last, partial class fills a sequence by itself.
        single = min(-(-length // width), room)
        bundle = min(length, room)
        first = int(demand[bundle - 1])
        demand[bundle - 1] += bundled // width
        places.append((length, bundled, bundle, first, single, int(demand[single - 1])))
        demand[single - 1] += n - bundled
    return width, demand, places


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``length``, ``task`` and ``nth`` number the pieces as ``token_pieces`` does.  Offsets are gapless
    from 0 in every sequence.  ``pieces`` is read several times, so pass a written table.
    """
    spark = pieces.sparkSession
    counts = write_and_read(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    # At most one row per length.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    width, demand, places = units_of(histogram, capacity)
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    given, sequence = dict.fromkeys(range(1, len(demand) + 1), 0), 0
    for content, copies in plan_sequences(demand, capacity // width):
        for size, each in content.items():
            runs.setdefault(size, []).append((given[size], given[size] + each * copies, each, sequence))
            given[size] += each * copies
        sequence += copies
    runs_of = spark.createDataFrame(
        list(runs.items()), "class int, runs array<struct<first:long,end:long,each:long,sequence:long>>")
    places_of = spark.createDataFrame(
        places, "length long, bundled long, bundle int, bundle_first long, single int, single_first long")

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    befores = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    if counts.count() <= BROADCAST_ROWS:
        befores = F.broadcast(befores)
    # The other two tables have at most one row per length or class.
    numbered = (pieces.join(befores, ["length", "task"]).join(F.broadcast(places_of), "length")
                .withColumn("number", F.col("before") + F.col("nth")))
    in_bundle = F.col("number") < F.col("bundled")
    numbered = numbered.withColumns({
        "class": F.when(in_bundle, F.col("bundle")).otherwise(F.col("single")),
        "unit": F.when(in_bundle, F.col("bundle_first") + F.floor(F.col("number") / width)).otherwise(
            F.col("single_first") + F.col("number") - F.col("bundled"))})
    placed = numbered.join(F.broadcast(runs_of), "class").withColumn(
        "run", F.filter("runs", lambda r: (r["first"] <= F.col("unit")) & (F.col("unit") < r["end"]))[0])
    sequence_id = F.col("run.sequence") + F.floor((F.col("unit") - F.col("run.first")) / F.col("run.each"))
    placed = placed.select(*pieces.columns, sequence_id.alias("sequence_id"))
    earlier = Window.partitionBy("sequence_id").orderBy("length", "task", "nth").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)).cast("long"))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokenize, cut and pack all documents: one row per sequence.

    Columns: ``sequence_id``, ``ids`` (its tokens as little-endian numbers, of 16 bits where the
    vocabulary fits in them and of 32 otherwise) and ``pieces``, which tells in order of ``offset`` whose
    tokens they are.  Repeated rows and rows without an id are packed like all others, and an empty
    table gives no rows.
    """
    pieces = write_and_read(token_pieces(docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text")),
                                         tokenizer_file, capacity, id_col="__id", text_col="__text"), "pieces", "zstd")
    return pack_pieces(pieces, capacity).groupBy("sequence_id").agg(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        F.array_sort(F.collect_list(F.struct("offset", "length", F.col("__id").alias(id_col), "piece", "start"))).alias(
            "pieces"))


def packed_pieces(sequences: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The pieces in packed sequences, with the checksum of the ids (as 32-bit numbers) that stand at their place."""
    @F.pandas_udf("long")
    def checksums(ids: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([checksum(some, np.dtype(f"<u{len(some) // n}")) for some, n in zip(ids, lengths)], dtype="int64")

    last = F.element_at("pieces", -1)
    size = (F.octet_length("ids") / (last["offset"] + last["length"])).cast("int")
    ids = F.substring("ids", (F.col("size") * F.col("p.offset") + 1).cast("int"),
                      (F.col("size") * F.col("p.length")).cast("int"))
    return (sequences.select("sequence_id", "ids", size.alias("size"), F.explode("pieces").alias("p"))
            .select("sequence_id", "p.*", ids.alias("there"))
            .select(id_col, "piece", "start", "length", checksums("there", "length").alias("ids_crc32"), "sequence_id",
                    "offset"))
