"""How far the vocabulary of each source of a language lies from the others', and by which terms.

Every source has a smoothed share ``p`` of each term, in whole billionths; the divergence from
shares ``q`` is the sum of ``(p - q) ** 2 / q``, rounded down term by term.  Summed naively that
costs a step for every term and pair of sources.  Instead:

* all terms are first taken as missing in both sources, which is one product;
* a term that a source has corrects that against all others, once per different count;
* terms that several sources have are rows of (source, count) in the order of sources.  As a
  tree of frequent patterns, rows with the same beginning share its nodes.  A node corrects the
  pairs of its source with those above it once, times the number of terms below.

The tree is never held whole: rows are sorted, so only the places where a row leaves the one
before it open new nodes.  A node whose rows lie in several tasks is corrected in parts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayline.llm.batches import rows_per_batch
from bayline.llm.text import whole_text
from bayline.session import write_and_read

SHARE = 1_000_000_000
MIN_DOCUMENTS = 3
TOP_TERMS = 200
TEXTS_PER_BATCH = 2000
TERMS_IN_MEMORY = 500_000
WIDE = "decimal(38,0)"

# Letters: ASCII ones lower-cased and everything beyond ASCII; the rest separates terms.
_TERMS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``term``, ``n``, ``docs``): occurrences and documents, in several parts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses, docs = defaultdict(Counter), defaultdict(Counter)

        def parts() -> Iterator[pd.DataFrame]:
            for (lang, source), terms in uses.items():
                size = len(terms)
                if size:     # texts without letters have no terms
                    yield pd.DataFrame({"lang": [lang] * size, "source": [source] * size, "term": list(map(bytes.decode, terms)),
                                        "n": np.fromiter(terms.values(), np.int64, size),
                                        "docs": np.fromiter(map(docs[lang, source].__getitem__, terms), np.int64, size)})
            uses.clear()
            docs.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = text.translate(_TERMS).split()
                uses[lang, source].update(terms)
                docs[lang, source].update(set(terms))
            if sum(map(len, uses.values())) > TERMS_IN_MEMORY:
                yield from parts()
        yield from parts()

    return docs.mapInPandas(count, "lang string, source string, term string, n long, docs long")


def kept_terms(counted: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Per language and term its ``total`` and, in the order of sources, ``sources`` and ``counts``.

    Parts meet by term, so one shuffle serves the sums per source, the filter and the rows.
    """
    use = F.struct("source", "n")
    return (counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"),
                                         F.array_sort(F.collect_list(use)).alias("uses"))
            .where(F.col("docs") >= min_documents)
            .select("lang", "term", "total", F.col("uses.source").alias("sources"), F.col("uses.n").alias("counts")))


def share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10**9 * (count + 1) / (total + terms))``, by long division: the product may pass 64 bits."""
    smoothed = total + terms
    first = (count + 1) * 1000
    second = first % smoothed * 1000
    third = second % smoothed * 1000
    return sum((F.call_function("div", part, smoothed) * F.lit(unit)
                for part, unit in ((first, 1_000_000), (second, 1000), (third, 1))), F.lit(1))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shares(counts: np.ndarray, smoothed: np.ndarray) -> np.ndarray:
    """The same shares for arrays."""
    result, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        rest = rest * 1000
        result, rest = result * 1000 + rest // smoothed, rest % smoothed
    return result + 1


def _joint(p: np.ndarray, q: np.ndarray, none_p: np.ndarray, none_q: np.ndarray) -> np.ndarray:
    """What a term in both sources adds to the corrections for having it in either."""
    def apart(x, y):
        return (x - y) * (x - y) // y
    return apart(p, q) - apart(p, none_q) - apart(none_p, q) + apart(none_p, none_q)


def tree_corrections(sources: np.ndarray, counts: np.ndarray, terms: np.ndarray, smoothed: np.ndarray):
    """(source, other, correction) arrays for all pairs of a node and one above it.

    Row ``r`` is a path: ``sources[r]`` (ascending, -1 past its end) with ``counts[r]``, and ``terms[r]``
    terms have it.  Rows are sorted.  ``smoothed`` is the divisor of each source's shares.
    """
    valid = sources >= 0
    same = (sources[1:] == sources[:-1]) & (counts[1:] == counts[:-1])
    opens = valid.copy()
    opens[1:] &= ~np.logical_and.accumulate(same, axis=1)
    p = shares(counts, smoothed[sources])
    none = shares(np.zeros_like(counts), smoothed[sources])
    found = [[np.zeros(0, np.int64)] * 3]
    for depth in range(1, sources.shape[1]):
        nodes = np.flatnonzero(opens[:, depth])
        if not len(nodes):
            continue
        below = np.add.reduceat(np.where(valid[:, depth], terms, 0), nodes)
        for above in range(depth):
            a, b = (nodes, above), (nodes, depth)
            found.append([sources[a], sources[b], below * _joint(p[a], p[b], none[a], none[b])])
            found.append([sources[b], sources[a], below * _joint(p[b], p[a], none[b], none[a])])
    return [np.concatenate(part) for part in zip(*found)]


def pair_corrections(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``item``, ``value``): corrections for terms that both sources have, in parts."""
    # One entry per source and language; the result has a row for every two of them.
    smoothed = defaultdict(dict)
    for row in groups.select("lang", "source", (F.col("n") + F.col("terms")).alias("smoothed")).collect():
        smoothed[row["lang"]][row["source"]] = row["smoothed"]
    smoothed = dict(smoothed)

    def corrected(rows: pd.DataFrame, lang: str) -> pd.DataFrame:
        names = sorted(smoothed[lang])
        number = {name: i for i, name in enumerate(names)}
        lengths = rows["sources"].map(len).to_numpy()
        inside = np.arange(lengths.max()) < lengths[:, None]
        sources, counts = np.full(inside.shape, -1), np.zeros(inside.shape, np.int64)
        sources[inside] = [number[name] for path in rows["sources"] for name in path]
        counts[inside] = np.concatenate(rows["counts"].to_numpy())
        a, b, value = tree_corrections(sources, counts, rows["n"].to_numpy(), np.array([smoothed[lang][s] for s in names]))
        pairs, place = np.unique(a * len(names) + b, return_inverse=True)
        sums = np.zeros(len(pairs), np.int64)
        np.add.at(sums, place, value)
        return pd.DataFrame({"lang": lang, "source": [names[i // len(names)] for i in pairs],
                             "item": [names[i % len(names)] for i in pairs], "value": sums})

    def correct(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang", sort=False):
                yield corrected(rows, lang)

    paths = terms.where(F.size("sources") > 1).groupBy("lang", "sources", "counts").agg(F.count(F.lit(1)).alias("n"))
    items = F.arrays_zip("sources", "counts")
    ordered = paths.withColumn("path", items).repartitionByRange("lang", "path").sortWithinPartitions("lang", "path").drop("path")
    return ordered.mapInPandas(correct, "lang string, source string, item string, value long")


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare every source with the others of its language and list the terms that set it apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.  Part ``pair``: the
    divergence from each other source.  Part ``term``: the ``top_terms`` terms more common in the
    source than in its language.  Null text, language and source count as empty; sources without
    terms are compared too.  Repeated rows count each; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source")], whole_text("text").cast("binary").alias("text"))
    with rows_per_batch(docs.sparkSession, TEXTS_PER_BATCH):
        terms = write_and_read(kept_terms(count_terms(docs)), "terms")
        uses = terms.select("lang", "term", "total", F.explode(F.arrays_zip("sources", "counts")).alias("u")).select(
            "lang", "term", "total", F.col("u.sources").alias("source"), F.col("u.counts").alias("count"))
        sizes = uses.groupBy("lang", "source").agg(F.sum("count").alias("n"))
        langs = terms.groupBy("lang").agg(F.sum("total").alias("lang_n"), F.count(F.lit(1)).alias("terms"))
        groups = write_and_read(
            docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
            .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "lang_n", "terms")]), "sources")
        corrections = write_and_read(pair_corrections(terms, groups), "pair-corrections")
    return ranked_pairs(uses, groups, corrections).unionByName(ranked_terms(uses, groups, top_terms))


def ranked_pairs(uses: DataFrame, groups: DataFrame, corrections: DataFrame) -> DataFrame:
    size = F.when(F.col("terms") > 0, share(F.lit(0), F.col("n"), F.col("terms")))
    one = groups.select("lang", "source", "terms", size.alias("p0"))
    other = groups.select("lang", F.col("source").alias("item"), size.alias("q0"))
    pairs = one.join(other, "lang").where("source <> item")
    p, p0, q0 = F.col("p"), F.col("p0"), F.col("q0")
    empty = pairs.where("terms > 0").select(
        "lang", "source", "item", (divergence(p0, q0).cast(WIDE) * F.col("terms")).alias("value"))
    # How many terms a source has equally often; each such count is compared with every other source once.
    often = uses.groupBy("lang", "source", "count").agg(F.count(F.lit(1)).alias("times")).join(groups, ["lang", "source"]).select(
        "lang", "source", share(F.col("count"), F.col("n"), F.col("terms")).alias("p"), size.alias("p0"), "times")
    often = often.join(other, "lang").where("source <> item")
    as_source = often.groupBy("lang", "source", "item").agg(
        F.sum((divergence(p, q0) - divergence(p0, q0)) * F.col("times")).alias("value"))
    as_item = often.groupBy("lang", F.col("item").alias("source"), F.col("source").alias("item")).agg(
        F.sum((divergence(q0, p) - divergence(q0, p0)) * F.col("times")).alias("value"))
    without = pairs.where("terms = 0").select("lang", "source", "item", F.lit(0).alias("value"))
    parts = [part.withColumn("value", F.col("value").cast(WIDE)) for part in (empty, as_source, as_item, corrections, without)]
    total = parts[0]
    for part in parts[1:]:
        total = total.unionByName(part)
    summed = total.groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def ranked_terms(uses: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    with_shares = uses.join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), share(F.col("count"), F.col("n"), F.col("terms")).alias("p"),
        share(F.col("total"), F.col("lang_n"), F.col("terms")).alias("q")).where("p > q")
    valued = with_shares.select("lang", "source", "item", divergence(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return valued.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
