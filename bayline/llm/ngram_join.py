"""Link documents whose sets of word n-grams have a Jaccard similarity above a threshold.

The join is exact and never compares all pairs:

* Documents with equal sets are one node.
* All n-grams have one global order, rare ones first, by how many times their hash cell
  occurs in the whole corpus.  Two similar sets share at least ``m`` of their first
  ``size - needed + m`` n-grams.  Each set picks its own ``m``: where its prefix holds
  frequent n-grams, which would bring many candidates, the prefix grows by a few n-grams and
  that many more have to match before a pair is verified.
* Large groups of near copies are joined to a common member first.  After that only pairs
  from different groups are compared, so a group costs about its size, not its square.
* A small sketch of each set bounds how much two sets can have in common.  Whole sets are
  only fetched for pairs that may be similar by that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayline.functions.components import connected_components
from bayline.llm.batches import rows_per_batch
from bayline.llm.text import whole_text
from bayline.session import write_and_read

WORDS = 5
PERCENT = 75
CELL_BITS = 20            # cells in which n-grams are counted
CELL_ROWS = 64            # rows in which a task reports its counts
PREFIXES_PER_BUCKET = 1 << 20
CROWDED = 16              # nodes with a common n-gram that are first tried as a group
TEXTS_PER_BATCH = 2000
FILTER_BITS = 1 << 27     # size of the filter that finds the texts to verify: 16 MB
PAGE_BITS = 1 << 15       # bits in one row of it
SKETCH_BITS = 4           # bits of a sketch per n-gram, at least

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _mixed(h: np.ndarray) -> np.ndarray:
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def ngram_set(text: bytes, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of a UTF-8 text, ASCII letters lower-cased.

    A text with fewer words has one n-gram, the whole sequence; one without words has none.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.translate(_LOWER).split()), np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    grams = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        grams = grams * _STEP + hashes[k:k + len(grams)]
    return np.unique(_mixed(grams))


def set_key(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) - (1 << 63)


def sketch(grams: np.ndarray) -> bytes:
    """The bits on which the n-grams of a set fall; their number is a power of two."""
    bits = np.zeros(max(64, 1 << (SKETCH_BITS * len(grams) - 1).bit_length()), bool)
    bits[(grams & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def may_be_similar(x: bytes, y: bytes, size_x: int, size_y: int, percent: int = PERCENT) -> bool:
    """Whether two sets can be similar by their sketches; true for all that are.

    Each bit that only one sketch has stands for an n-gram that only this set has.
    """
    a, b = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
    while len(a) > len(b):
        a = a[:len(a) // 2] | a[len(a) // 2:]
    while len(b) > len(a):
        b = b[:len(b) // 2] | b[len(b) // 2:]
    both = min(size_x - int(np.bitwise_count(a & ~b).sum()), size_y - int(np.bitwise_count(b & ~a).sum()))
    return 100 * both >= percent * (size_x + size_y - both)


def needed(size, percent: int = PERCENT):
    """Fewest common n-grams with any set similar to one of ``size``."""
    return -(-percent * size // 100)


def describe_sets(docs: DataFrame) -> DataFrame:
    """Per row its ``size``, ``node`` (key of the set) and ``sketch``; plus rows with a ``part`` of
    the corpus counts of each task in ``counts``."""
    columns = ["id", "size", "node", "sketch", "part", "counts"]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            sets = [ngram_set(text) for text in batch["text"]]
            if sets:
                places = (np.concatenate(sets) >> np.uint64(64 - CELL_BITS)).astype(np.int64)
                cells += np.bincount(places, minlength=len(cells))
            yield pd.DataFrame({"id": batch["id"], "size": [len(s) for s in sets], "node": [set_key(s) for s in sets],
                                "sketch": [sketch(s) for s in sets], "part": None, "counts": None})[columns]
        # A task's counts are small numbers, so they take one or two bytes each.
        parts = cells.astype(np.min_scalar_type(cells.max())).reshape(CELL_ROWS, -1)
        yield pd.DataFrame({"id": None, "size": None, "node": None, "sketch": None, "part": range(CELL_ROWS),
                            "counts": [p.tobytes() for p in parts]})[columns]

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(describe, f"id {kind}, size long, node long, sketch binary, part int, counts binary")


def corpus_counts(described: DataFrame) -> np.ndarray:
    """Occurrences of every cell over the whole corpus: a table of fixed size."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"], batch["counts"]):
                width = len(counts) * CELL_ROWS >> CELL_BITS
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, f"<u{width}").astype("<i8")
        yield pd.DataFrame({"part": list(sums), "counts": [s.tobytes() for s in sums.values()]})

    parts = described.where("part IS NOT NULL").select("part", "counts")
    rows = parts.repartition(CELL_ROWS, "part").mapInPandas(add, "part int, counts binary").collect()
    cells = np.zeros((CELL_ROWS, (1 << CELL_BITS) // CELL_ROWS), np.int64)
    for row in rows:
        cells[row["part"]] = np.frombuffer(row["counts"], "<i8")
    return cells.ravel()


def prefix(grams: np.ndarray, cells: np.ndarray, usual: float, percent: int = PERCENT) -> tuple[np.ndarray, int]:
    """The first n-grams of a set in the global order, and how many of them must match."""
    seen = cells[(grams >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    order = np.argsort(seen, kind="stable")
    base, most = len(grams) - needed(len(grams), percent), needed(len(grams), percent)
    # Candidates that the prefix is likely to bring, by its length: what its cells hold beyond the usual.
    candidates = np.cumsum(np.maximum(seen[order] - usual, 0))
    matches = 1
    cost = candidates[base] + 1
    longer = 2
    while longer <= min(most, 256):
        now = candidates[base + longer - 1] / longer + longer
        if now < cost:
            matches, cost = longer, now
        longer *= 2
    return grams[order[:base + matches]], matches


def shared_prefixes(docs: DataFrame, cells: np.ndarray, buckets: int) -> DataFrame:
    """(``gram``, ``node``, ``place``, ``matches``) of the prefix n-grams that several nodes have.

    Prefixes travel as packed arrays, one row per task and bucket of n-grams.  An n-gram from
    a very full cell is spread over further buckets by node and kept without a check.
    """
    usual = cells.mean() + 4 * np.sqrt(cells.mean())
    crowd = max(4 * usual, PREFIXES_PER_BUCKET / 16)
    shared_cells = docs.sparkSession.sparkContext.broadcast(cells)  # a few MB whatever the corpus

    def pack(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pd.DataFrame:
        grams, nodes, infos = (np.concatenate(part) for part in zip(*found))
        full = shared_cells.value[(grams >> np.uint64(64 - CELL_BITS)).astype(np.int64)] > crowd
        bucket = (grams % np.uint64(buckets)).astype(np.int64)
        bucket[full] = buckets + nodes[full] % buckets
        order = np.argsort(bucket, kind="stable")
        used, starts = np.unique(bucket[order], return_index=True)
        split = [np.split(part[order], starts[1:]) for part in (grams, nodes, infos)]
        return pd.DataFrame({"bucket": used, **{name: [p.tobytes() for p in parts]
                                                for name, parts in zip(("grams", "nodes", "infos"), split)}})

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        found, waiting = [], 0
        for batch in batches:
            for text in batch["text"]:
                grams = ngram_set(text)
                node = set_key(grams) if len(grams) else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                first, matches = prefix(grams, shared_cells.value, usual)
                infos = (np.arange(len(first), dtype=np.uint32) << np.uint32(4)) + np.uint32(matches.bit_length() - 1)
                found.append((first, np.full(len(first), node, np.int64), infos))
                waiting += len(first)
                if waiting > max(1 << 19, 64 * buckets):
                    yield pack(found)
                    found, waiting = [], 0
        if found:
            yield pack(found)

    def common(group: pd.DataFrame) -> pd.DataFrame:
        grams, nodes, infos = (np.frombuffer(b"".join(group[c]), kind)
                               for c, kind in (("grams", np.uint64), ("nodes", np.int64), ("infos", np.uint32)))
        order = np.lexsort((nodes, grams))
        grams, nodes, infos = grams[order], nodes[order], infos[order]
        new = np.append(True, (grams[1:] != grams[:-1]) | (nodes[1:] != nodes[:-1]))  # copies from several tasks
        grams, nodes, infos = grams[new], nodes[new], infos[new]
        if group["bucket"].iloc[0] < buckets:
            same = grams[1:] == grams[:-1]
            keep = np.append(False, same) | np.append(same, False)
            grams, nodes, infos = grams[keep], nodes[keep], infos[keep]
        return pd.DataFrame({"gram": grams.view(np.int64), "node": nodes, "place": (infos >> 4).astype(np.int64),
                             "matches": 1 << (infos & 15).astype(np.int64)})

    packed = docs.select("text").mapInPandas(send, "bucket long, grams binary, nodes binary, infos binary")
    return packed.groupBy("bucket").applyInPandas(common, "gram long, node long, place long, matches long")


def flag_ids(docs: DataFrame, ids: DataFrame, flag: str, key: str = "id") -> DataFrame:
    """Add the column ``flag``: true for rows whose ``key`` is an ``id`` of ``ids``, and for a few others.

    The ids travel as a bit filter of fixed size, so that texts are not shuffled to find them.
    More ids than it has bits let more other rows through, but lose none.
    """
    def page_and_bit(column: str) -> tuple[Column, Column]:
        place = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
        return F.floor(place / PAGE_BITS).alias("__page"), place % PAGE_BITS

    page, bit = page_and_bit("id")
    pages = ids.groupBy(page).agg(F.bitmap_construct_agg(bit).alias("__bits"))
    page, bit = page_and_bit(key)
    byte = F.conv(F.hex(F.substring("__bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return docs.withColumn("__page", page).join(F.broadcast(pages), "__page", "left").select(
        *docs.columns, F.coalesce(is_set, F.lit(False)).alias(flag))


def rows_with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``id`` is in ``ids``, and a few others."""
    return flag_ids(docs, ids, "__found").where("__found").drop("__found")


def likely_pairs(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) without those that their sketches rule out."""
    @F.pandas_udf("boolean")
    def likely(left: pd.Series, right: pd.Series, size_left: pd.Series, size_right: pd.Series) -> pd.Series:
        return pd.Series([may_be_similar(*row, percent) for row in zip(left, right, size_left, size_right)], dtype=bool)

    members = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = rows_with_ids(described.select(F.col("node").alias("id"), "size", "sketch"), members).dropDuplicates(["id"])
    a, b = (found.select(F.col("id").alias(end), F.col("size").alias(f"size_{end}"), F.col("sketch").alias(f"sketch_{end}"))
            for end in "ab")
    return (pairs.join(a, "a").join(b, "b").where(likely("sketch_a", "sketch_b", "size_a", "size_b")).select("a", "b"))


def verified(pairs: DataFrame, docs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs of nodes (``a``, ``b``) that are similar, by their whole sets."""
    pairs = write_and_read(likely_pairs(pairs, described, percent), "likely-pairs")
    members = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    # One text speaks for all documents with the same set.
    texts = described.join(members, "node").groupBy("node").agg(F.min("id").alias("id")).select("id")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [ngram_set(text) for text in batch["text"]]
            yield pd.DataFrame({"node": [set_key(g) for g in grams], "grams": [g.tobytes() for g in grams]})

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)
        return pd.Series([one(x, y) for x, y in zip(left, right)], dtype=bool)

    # Both joins read the one shuffle by node that drops repeated sets.
    found = rows_with_ids(docs, texts).mapInPandas(sets, "node long, grams binary").dropDuplicates(["node"])
    return (pairs.join(found.select(F.col("node").alias("a"), F.col("grams").alias("left")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("grams").alias("right")), "b")
            .where(similar("left", "right")).select("a", "b"))


def pairs_with_common_members(shared: DataFrame) -> DataFrame:
    """Each node of a crowded n-gram with the most typical node there, for its best two such nodes.

    Copies of one text differ from each other about twice as much as from their source, and
    the source has most of the n-grams that are common in the group.
    """
    crowded = shared.groupBy("gram").count().where(F.col("count") >= CROWDED).select("gram")
    members = write_and_read(shared.select("gram", "node").join(crowded, "gram"), "crowded")
    typical = members.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
    centres = members.join(typical, "node").groupBy("gram").agg(F.max(F.struct("n", "node"))["node"].alias("b"))
    met = members.join(centres, "gram").where("node <> b").groupBy(F.col("node").alias("a"), "b").count()
    best = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    return met.withColumn("n", F.row_number().over(best)).where("n <= 2").select("a", "b")


def pairs_between_groups(shared: DataFrame, groups: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes from different groups that share enough prefix n-grams to be similar.

    The first common n-gram of a similar pair stands so early in both that all needed ones can
    follow it; only such places are joined.  A pair found that way must then share as many
    n-grams of both prefixes as the less demanding of the two asks for.
    """
    # Nodes get their group before they meet their n-grams, of which there are many more.
    rooted = sizes.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    early = shared.join(rooted, "node").where((F.col("size") - F.col("place")) * 100 >= percent * F.col("size"))
    early = write_and_read(early, "early-ngrams")
    # Both sides of the join read the one shuffle by n-gram that finds those of several groups.
    same = Window.partitionBy("gram")
    early = early.withColumns({"low": F.min("root").over(same), "high": F.max("root").over(same)}).where("low <> high")
    columns = ("node", "root", "size", "place", "matches")
    left = early.select("gram", *[F.col(c).alias(f"{c}_a") for c in columns])
    right = early.select("gram", *[F.col(c).alias(f"{c}_b") for c in columns])
    room = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    pairs = (left.join(right, "gram").where(
        (F.col("root_a") < F.col("root_b"))
        & ((100 + percent) * room >= percent * (F.col("size_a") + F.col("size_b"))))
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), F.least("matches_a", "matches_b").alias("least"))
        .distinct())
    prefixes = shared.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node").groupBy(
        "node").agg(F.collect_list("gram").alias("grams"))
    return (pairs.join(prefixes.select(F.col("node").alias("a"), F.col("grams").alias("left")), "a")
            .join(prefixes.select(F.col("node").alias("b"), F.col("grams").alias("right")), "b")
            .where(F.size(F.array_intersect("left", "right")) >= F.col("least")).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of 5-word n-grams have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest id that links lead to.  Texts that
    are null or have no words have 0 n-grams and only themselves.  Rows with a null id take
    part and have the id of their group, null if no other row has one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), whole_text(text_col).cast("binary").alias("text"))
    with rows_per_batch(spark, TEXTS_PER_BATCH):
        written = write_and_read(describe_sets(docs), "ngram-counts")
        cells = corpus_counts(written)
        described = written.where("part IS NULL").select("id", "size", "node", "sketch")
        buckets = 1 + int(cells.sum()) * (100 - percent) // 100 // PREFIXES_PER_BUCKET
        shared = write_and_read(shared_prefixes(docs, cells, buckets), "shared-prefixes")
        sizes = described.where("size > 0").select("node", "size").distinct()
        first = write_and_read(verified(write_and_read(pairs_with_common_members(shared), "pairs"),
                                        docs, described, percent), "similar")
        groups = connected_components(first)
        further = write_and_read(verified(write_and_read(pairs_between_groups(shared, groups, sizes, percent), "pairs"),
                                          docs, described, percent), "similar")
        groups = connected_components(first.unionByName(further))
    # Equal sets are one node; empty ones have nothing in common.
    rooted = described.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.where("size > 0").groupBy("root").agg(F.min("id").alias("lowest"))
    return rooted.join(lowest, "root", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("id")).alias("component_id"))
