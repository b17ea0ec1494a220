"""Phrases whose words stand together far more often than apart, per language.

Phrases are counted by prefix-free parsing.  Every text is one stream of words with marks where
phrases end.  Wherever the hash of three successive words fits, a new chunk begins, so equal
passages are cut alike; each chunk reaches three words into the next, so every run of four words
lies whole in the one chunk where it begins.  Equal chunks are counted as one with a frequency,
and runs are counted inside different chunks only.

Runs then meet by their first word, or by their first two or three where those are very common.
They travel sorted, numbered and compressed, and only counts that reach the limit come back.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bayline.llm.batches import rows_per_batch
from bayline.llm.text import whole_text
from bayline.session import write_and_read

LONGEST = 4                 # words in a phrase
OVERLAP = LONGEST - 1
CHUNK_WORDS = 32            # on average
MOST_CHUNK_WORDS = 1024     # chunks are cut there even if no hash fits
TEXTS_PER_BATCH = 2000
WORDS_AT_ONCE = 1 << 20
BUCKET_BYTES = 16 << 20     # text per bucket of runs
SAMPLE_TEXTS = 1000         # finds common words; results don't depend on it
RANKING_PARTS = 64
COMMON = 1000               # a word or pair is common from one in so many on

END = b"\n"
_WORDS = bytes(10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b + 32 if 65 <= b <= 90 else b for b in range(256))


def chunks(text: bytes) -> list[bytes]:
    """Overlapping chunks of a text, words joined by spaces and ``END`` between pieces and at the end."""
    words = [w for w in text.translate(_WORDS).replace(END, b" \n ").split(b" ") if w]
    if not words:
        return []
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    words += [END] * OVERLAP
    mixed = np.zeros(max(len(codes) - 2, 0), np.uint64)
    for k in range(3):
        mixed = (mixed ^ codes[k:k + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
    fits = np.flatnonzero((mixed >> np.uint64(32)) % np.uint64(CHUNK_WORDS) == 0)
    starts = np.unique(np.append(0, fits))
    ends = np.append(starts[1:], len(codes))
    found = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        for cut in range(start, end, MOST_CHUNK_WORDS):
            found.append(b" ".join(words[cut:min(cut + MOST_CHUNK_WORDS, end) + OVERLAP]))
    return found


def parse(docs: DataFrame) -> DataFrame:
    """The dictionary of different chunks (``lang``, ``chunk``) and how often each occurs (``n``)."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter()
            for lang, text in zip(batch["lang"], batch["text"]):
                seen.update((lang, chunk) for chunk in chunks(text))
            yield pd.DataFrame([(lang, chunk, n) for (lang, chunk), n in seen.items()], columns=["lang", "chunk", "n"])

    return docs.mapInPandas(cut, "lang string, chunk binary, n long").groupBy("lang", "chunk").agg(F.sum("n").alias("n"))


def runs_in(parts: list[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The words of some chunks, runs of up to four of them by number (0: none), and each run's chunk."""
    words = b" ".join(parts).split(b" ")
    number = defaultdict()
    number.default_factory = number.__len__
    number[END]
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    sizes = np.fromiter((part.count(b" ") + 1 for part in parts), np.int64, len(parts))
    chunk = np.repeat(np.arange(len(parts)), sizes)
    begins = ids > 0
    for k in range(1, OVERLAP + 1):
        begins[np.cumsum(sizes) - k] = False     # the next chunk has these
    first = np.flatnonzero(begins)
    runs = np.zeros((LONGEST, len(first)), np.int64)
    runs[0] = ids[first]
    for k in range(1, LONGEST):
        runs[k] = np.where(runs[k - 1] > 0, ids[first + k], 0)
    return list(number), runs, chunk[first]


def summed(runs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different runs in order, and the sum of the weights of each."""
    if not len(weights):
        return runs, weights
    front, back = runs[0] << 32 | runs[1], runs[2] << 32 | runs[3]
    order = np.lexsort((back, front))
    front, back = front[order], back[order]
    new = np.flatnonzero(np.append(True, (front[1:] != front[:-1]) | (back[1:] != back[:-1])))
    return runs[:, order[new]], np.add.reduceat(weights[order], new)


def packed(numbers: np.ndarray) -> bytes:
    """Compress numbers; bytes of equal weight stand together, which makes sorted ones small."""
    return zstandard.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T).tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(width, -1).T).view(kind).ravel()


def common_beginnings(docs: DataFrame) -> dict[str, tuple[set[bytes], set[tuple[bytes, bytes]]]]:
    """Per language the words and pairs that begin more than one in ``COMMON`` runs of a sample.

    They only decide which task counts what.  There are at most ``COMMON`` of each.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                parts = [chunk for text in texts for chunk in chunks(text)]
                if parts:
                    words, runs, _ = runs_in(parts)
                    for pair in (False, True):
                        keys, n = np.unique(runs[0] << 32 | (runs[1] if pair else 0), return_counts=True)
                        often = n * COMMON > n.sum()
                        yield pd.DataFrame({"lang": lang, "first": [words[k >> 32] for k in keys[often]],
                                            "second": [words[k & 0xFFFFFFFF] if pair and k & 0xFFFFFFFF else None for k in keys[often]]})

    found = defaultdict(lambda: (set(), set()))
    for row in docs.limit(SAMPLE_TEXTS).mapInPandas(count, "lang string, first binary, second binary").distinct().collect():
        first, second = bytes(row["first"]), row["second"]
        if second is None:
            found[row["lang"]][0].add(first)
        else:
            found[row["lang"]][1].add((first, bytes(second)))
    return dict(found)


def count_phrases(dictionary: DataFrame, buckets: int, common: dict, least: int) -> DataFrame:
    """(``lang``, ``phrase``, ``n``) of all phrases of up to four words that occur ``least`` times.

    The empty phrase stands for all words of the language.
    """
    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = defaultdict(lambda: ([], [])), 0
        for batch in batches:
            for lang, chunk, n in zip(batch["lang"], batch["chunk"], batch["n"]):
                parts, weights = waiting[lang]
                parts.append(chunk)
                weights.append(n)
                size += len(chunk)
            if size > 6 * WORDS_AT_ONCE:
                for lang, (parts, weights) in waiting.items():
                    yield dealt(lang, parts, weights)
                waiting.clear()
                size = 0
        for lang, (parts, weights) in waiting.items():
            yield dealt(lang, parts, weights)

    def dealt(lang: str, parts: list[bytes], weights: list[int]) -> pd.DataFrame:
        words, runs, chunk = runs_in(parts)
        runs, weights = summed(runs, np.array(weights, np.int64)[chunk])
        code = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
        firsts, pairs = common.get(lang, ((), ()))
        number = {word: i for i, word in enumerate(words)}
        spread = np.isin(runs[0], [number[w] for w in firsts if w in number])
        wide = np.isin(runs[0] << 32 | runs[1], [number[a] << 32 | number[b] for a, b in pairs if a in number and b in number])
        key = code[runs[0]]
        for depth, further in ((1, spread | wide), (2, wide)):
            key = np.where(further, (key ^ code[runs[depth]]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20), key)
        bucket = (key % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        used, starts = np.unique(bucket[order], return_index=True)
        rows = []
        for b, places in zip(used.tolist(), np.split(order, starts[1:])):
            inside, small = np.unique(np.append(0, runs[:, places]), return_inverse=True)
            rows.append((lang, b, zstandard.compress(b" ".join(words[i] for i in inside), 1),
                         packed(small[1:].astype("<u4")), packed(weights[places].astype("<i8"))))
        return pd.DataFrame(rows, columns=["lang", "bucket", "words", "runs", "weights"])

    def count(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        number = defaultdict()
        number.default_factory = number.__len__
        number[END]
        runs, weights = [], []
        for words, part, n in zip(group["words"], group["runs"], group["weights"]):
            ids = np.fromiter(map(number.__getitem__, zstandard.decompress(words).split(b" ")), np.int64)
            runs.append(ids[unpacked(part, "<u4")].reshape(LONGEST, -1))
            weights.append(unpacked(n, "<i8"))
        runs, weights = summed(np.concatenate(runs, axis=1), np.concatenate(weights))
        words = list(number)
        firsts, pairs = common.get(key[0], ((), ()))
        found = [("", int(weights.sum()))]
        new = np.zeros(len(weights), bool)
        new[:1] = True
        for length in range(1, LONGEST + 1):
            column = runs[length - 1]
            new[1:] |= column[1:] != column[:-1]
            starts = np.flatnonzero(new)
            n = np.add.reduceat(weights, starts)
            # Other tasks may have more of what is common, so those counts are always passed on.
            keep = n >= least
            if length == 1:
                keep |= np.isin(column[starts], [number[w] for w in firsts if w in number])
            if length == 2:
                keep |= np.isin(runs[0, starts] << 32 | column[starts],
                                [number[a] << 32 | number[b] for a, b in pairs if a in number and b in number])
            keep &= column[starts] > 0
            for run, times in zip(runs[:length, starts[keep]].T.tolist(), n[keep].tolist()):
                found.append((b" ".join(words[i] for i in run).decode(), times))
        return pd.DataFrame([(key[0], *f) for f in found], columns=["lang", "phrase", "n"])

    sent = dictionary.mapInPandas(send, "lang string, bucket long, words binary, runs binary, weights binary")
    return (sent.groupBy("lang", "bucket").applyInPandas(count, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")))


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the weakest of their cuts: ``a``, ``l``, ``r`` and ``score``."""
    words = F.split("phrase", " ")
    cuts = (counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
            .where(F.size("words") > 1)
            .select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                    F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right")))
    both = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.call_function("div", F.lit(2_000_000).cast("decimal(10,0)") * F.col("a").cast("decimal(20,0)"),
                            F.col("l").cast("decimal(20,0)") + F.col("r"))
    weakest = both.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def inside_longer(counts: DataFrame, percent: int) -> DataFrame:
    """Phrases that stand inside one longer phrase in ``percent`` of their places or more."""
    words = F.split("phrase", " ")
    longer = counts.select("lang", words.alias("words"), F.col("n").alias("longer")).where(F.size("words") > 2)
    size = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")
    start = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start")
    parts = longer.select("*", size).select("*", start).select(
        "lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase"), "longer")
    most = parts.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return most.join(counts, ["lang", "phrase"]).where(
        F.col("longer").cast("decimal(20,0)") * 100 >= F.col("n").cast("decimal(20,0)") * percent).select("lang", "phrase")


def collocations(docs: DataFrame, least: int = 30, percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words per language by how firmly their weakest cut holds.

    Returns ``lang``, ``rank``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r`` (those of the parts at
    the weakest cut), ``n`` (all words) and ``score`` = floor(2000000 a / (l + r)).  Phrases rarer than
    ``least`` are left out, as are those inside a longer one in ``percent`` of their places.  Null texts
    are empty, a null language is ``und``, repeated rows count each, and an empty table gives no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    with rows_per_batch(docs.sparkSession, TEXTS_PER_BATCH):
        counts = write_and_read(count_phrases(
            parse(docs), 1 + size // BUCKET_BYTES, common_beginnings(docs), least), "phrase-counts")
    total = counts.where("phrase = ''").select("lang", F.col("n"))
    counts = counts.where("phrase <> ''")
    firmest = [F.desc("score"), F.desc("a"), "phrase"]
    found = scored(counts).join(inside_longer(counts, percent), ["lang", "phrase"], "left_anti")
    # The best of each part first, so that the last step has a bounded number of phrases per language.
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).orderBy(*firmest)
    found = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    best = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*firmest))).where(F.col("rank") <= top)
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
