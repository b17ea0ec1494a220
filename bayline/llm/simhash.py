"""Group documents whose 64-bit SimHash fingerprints differ in at most four bits.

Four differing bits touch at most four of the eight bytes, so two such fingerprints have at
least four bytes in common at the same positions.  An inverted index lists fingerprints by what
stands at chosen positions.  The positions are chosen so that any four contain one of the
choices, hence every similar pair meets in some list.  Pairs that meet are tallied by the
bytes they share, those with four or more are compared bit by bit, and of the links in a list
only as many are kept as hold its groups together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bayline.functions.components import connected_components
from bayline.llm.batches import rows_per_batch
from bayline.llm.text import whole_text
from bayline.session import write_and_read

SHINGLE = 4
SEED = 42
BYTES, MAX_BITS = 8, 4
SHARED_BYTES = BYTES - MAX_BITS
LIST_ROWS = 4096           # longer lists are compared block by block
SHINGLES_AT_ONCE = 1 << 16
TEXTS_PER_BATCH = 2000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: bytes) -> int:
    """SimHash of the 4-word shingles of a UTF-8 text, ASCII letters lower-cased, as a signed long.

    A text with fewer words is one shingle; without words the fingerprint is zero.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(SHINGLE, len(words))
    starts, ends = starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(k, k + SHINGLES_AT_ONCE)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[part], ends[part])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprints(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its ``fingerprint``."""
    @F.pandas_udf("long")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text) for text in texts], dtype="int64")

    others = [c for c in docs.columns if c != text_col]
    return docs.select(*others, measured(whole_text(text_col).cast("binary")).alias("fingerprint"))


def position_sets(size: int) -> list[tuple[int, ...]]:
    """Sets of 2 or 3 byte positions, one of which lies inside any four of the eight positions.

    Positions stand in three parts.  Of four positions two are in one part; and either three are
    in one part, or two are in one and another in the part after it.
    """
    def chosen(positions: tuple[int, ...]) -> bool:
        inside = [sum(p // 3 == part for p in positions) for part in range(3)]
        return size in inside or size == 3 and any(inside[k] == 2 and inside[(k + 1) % 3] == 1 for k in range(3))
    return [positions for positions in combinations(range(BYTES), size) if chosen(positions)]


def postings(fingerprints: DataFrame, size: int) -> DataFrame:
    """The inverted index: (``place``, ``fingerprint``), a row for each list a fingerprint is in."""
    def place(number: int, positions: tuple[int, ...]):
        key = F.lit(number)
        for p in positions:
            key = key * 256 + F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(F.lit(255))
        return key.cast("long")
    places = [place(number, positions) for number, positions in enumerate(position_sets(size))]
    return fingerprints.select(F.explode(F.array(*places)).alias("place"), "fingerprint")


def in_blocks(index: DataFrame) -> DataFrame:
    """Split long lists into blocks and give every pair of blocks to a task of its own (``block``)."""
    long_lists = index.groupBy("place").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LIST_ROWS).select(
        "place", F.ceil(F.col("n") / LIST_ROWS).alias("blocks"))
    dealt = index.join(long_lists, "place", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    return dealt.select("place", "fingerprint", "blocks", own.alias("own"), other.alias("other")).select(
        "place", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("block"), "fingerprint")


def similar(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs share enough bytes and, of those, differ in few enough bits."""
    differing = a ^ b
    tally = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    return (tally >= SHARED_BYTES) & (np.bitwise_count(differing) <= MAX_BITS)


def links_in_lists(lists: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links between similar fingerprints of the same list, without those that close a circle.

    ``lists`` is sorted.  Each fingerprint is compared with the next one of its list, then with the one
    after that, and so on; pairs already connected are passed over.
    """
    label = np.arange(len(prints))
    found: list[tuple[int, int]] = []

    def root(x: int) -> int:
        while label[x] != x:
            x = label[x]
        return x

    first, step = np.arange(len(prints)), 1
    while len(first):
        first = first[first + step < len(prints)]
        first = first[lists[first] == lists[first + step]]
        apart = first[label[first] != label[first + step]]
        near = apart[similar(prints[apart], prints[apart + step])]
        for a in near.tolist():
            x, y = root(a), root(a + step)
            if x != y:
                label[max(x, y)] = min(x, y)
                found.append((a, a + step))
        if len(near):
            while (label[label] != label).any():
                label = label[label]
        step += 1
    places = np.array(found, np.int64).reshape(-1, 2)
    return prints[places[:, 0]], prints[places[:, 1]]


def similar_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all different fingerprints at most four bits apart."""
    # With a few hundred million fingerprints lists of two bytes get long, and three are used.
    size = 2 if fingerprints.count() < LIST_ROWS << 15 else 3

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            new = (rows[["place", "block"]].to_numpy()[1:] != rows[["place", "block"]].to_numpy()[:-1]).any(axis=1)
            lists = np.append(0, np.cumsum(new)) if len(rows) else np.zeros(0, np.int64)
            done = lists < lists[-1] if len(rows) else lists > 0     # the last list may go on
            yield frame(lists[done], rows["fingerprint"].to_numpy()[done])
            rest = rows[~done]
        if rest is not None:
            yield frame(np.zeros(len(rest), np.int64), rest["fingerprint"].to_numpy())

    def frame(lists: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame(dict(zip("ab", links_in_lists(lists, np.ascontiguousarray(prints)))))

    index = in_blocks(postings(fingerprints, size))
    return index.repartition("place", "block").sortWithinPartitions("place", "block").mapInPandas(linked, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links between similar fingerprints lead to.  Null texts
    count as empty; texts without words have fingerprint zero and are linked like others.  Rows
    with a null id take part and show the id of their group, null if no other row has one.  Repeated
    rows each get their row; other columns of ``docs`` are not read.
    """
    with rows_per_batch(docs.sparkSession, TEXTS_PER_BATCH):
        rows = write_and_read(with_fingerprints(
            docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "fingerprints")
    lowest = write_and_read(rows.groupBy("fingerprint").agg(F.min("id").alias("lowest")), "different-fingerprints")
    links = write_and_read(similar_fingerprints(lowest.select("fingerprint")), "similar-fingerprints")
    groups = connected_components(links)
    rooted = lowest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    members = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return rows.join(members, "fingerprint").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
