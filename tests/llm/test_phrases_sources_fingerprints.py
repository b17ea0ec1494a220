"""Collocations, source divergence and SimHash groups against plain versions on invented texts."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

from bayline.llm import collocations, simhash
from bayline.llm.collocations import collocations as find_collocations
from bayline.llm.source_divergence import shares, source_divergence

DOCS = "doc_id long, text string, lang string, source string, rank int, fingerprint string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def table(spark, rows):
    """Documents with extra columns named like those of the results."""
    return spark.createDataFrame([(*row, 1, "x") for row in rows], DOCS)


def invented_texts(seed=4, n=160):
    """Few words, so that phrases repeat; copies, nulls, odd white space and one long text."""
    rng = random.Random(seed)
    words = ["the", "The", "car", "park", "bay", "new", "york", "city", "é", "É", "a\x00b", "ß", "x1", "日本", " ", "of"]
    def text(length):
        return "".join(rng.choice(words) + rng.choice([" "] * 8 + ["  ", "\t", ". ", ", ", "\n", "\x0b", "! "]) for _ in range(length))
    rows = [(i, text(rng.randrange(60)), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", "", None])) for i in range(n)]
    rows += [(n + i, rows[7][1], "en", "s1") for i in range(12)] + rows[:3]
    rows += [(900, None, "en", "s1"), (901, "", "fr", "s9"), (902, " \n\t", "fr", "s8"), (903, text(9000), "en", "s2"),
             (None, "new york city", "en", "s3"), (904, "a " * 5000, "en", "s1")]
    return rows


def plain_collocations(rows, least, percent, top):
    found = {}
    for _, text, lang, _ in rows:
        counts = found.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            counts.update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, counts in found.items():
        n = sum(c for phrase, c in counts.items() if len(phrase) == 1)
        candidates = {p: c for p, c in counts.items() if len(p) > 1 and c >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * c >= percent * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, c in candidates.items()):
                continue
            score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(result)


def test_collocations_equal_plain_counts(spark):
    rows = invented_texts()
    want = plain_collocations(rows, 30, 80, 2000)
    assert len(want) > 50
    assert sorted(map(tuple, find_collocations(table(spark, rows)).collect())) == want
    assert sorted(map(tuple, find_collocations(table(spark, rows), least=5, top=50).collect())) == plain_collocations(rows, 5, 80, 50)


def test_common_words_are_counted_in_several_tasks(spark):
    """Many buckets and every word common: counts from all tasks add up."""
    rows = invented_texts(seed=9, n=60)
    docs = table(spark, rows).selectExpr("coalesce(lang, 'und') AS lang", "CAST(coalesce(text, '') AS BINARY) AS text")
    words = {w.encode() for _, text, _, _ in rows for w in re.findall("[^\x20\x09.,;:!?\x0a-\x0d]+", (text or "").translate(LOWER))}
    everything = {lang: (words, {(b"the", b"the"), (b"new", b"york"), (b"a", b"a")}) for lang in ("en", "de", "und", "fr")}
    dictionary = collocations.parse(docs)
    few, many = ({tuple(r) for r in collocations.count_phrases(dictionary, n, common, 3).collect()}
                 for n, common in ((1, {}), (17, everything)))
    assert few == many and len(few) > 100


def test_chunks_hold_every_run_of_four_words_once():
    text = " ".join(random.Random(1).choices("abcdefgh", k=3000)).encode() + b" z" * 3000
    words = text.split()
    runs = Counter()
    for chunk in collocations.chunks(text):
        inside = chunk.split(b" ")
        runs.update(tuple(inside[i:i + 4]) for i in range(len(inside) - 3))
    assert runs == Counter(tuple((words + [b"\n"] * 3)[i:i + 4]) for i in range(len(words)))


def plain_divergence(rows, top):
    letters = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
    groups, spread = {}, {}
    for _, text, lang, source in rows:
        words = [w.translate(LOWER) for w in letters.findall(text or "")]
        groups.setdefault((lang or "", source or ""), Counter()).update(words)
        spread.setdefault(lang or "", Counter()).update(set(words))
    result = []
    for lang, docs in spread.items():
        kept = [t for t, n in docs.items() if n >= 3]
        sources = {s: c for (l, s), c in groups.items() if l == lang}
        whole = sum(sources.values(), Counter())
        def share(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // total for t in kept}
        p, q = {s: share(c) for s, c in sources.items()}, share(whole)
        f = lambda a, b: (a - b) ** 2 // b
        for s in sources:
            pairs = [(-sum(f(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-f(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                result += [(lang, s, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(sorted(found)[:most])]
    return sorted(result)


def test_divergence_equals_plain_sums(spark):
    rng = random.Random(6)
    rare = [(2000 + i, " ".join(rng.choices([f"w{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(300)], k=20)), "en",
             rng.choice(["s1", "s2", "s3", "s4", "s5", "s6"])) for i in range(150)]
    rows = invented_texts() + rare
    assert sorted(map(tuple, source_divergence(table(spark, rows)).collect())) == plain_divergence(rows, 200)
    assert sorted(map(tuple, source_divergence(table(spark, rows), top_terms=3).collect())) == plain_divergence(rows, 3)


def test_shares_of_huge_counts():
    counts, divisor = [0, 10 ** 12, 3 * 10 ** 14, 10 ** 15 - 1], 10 ** 15 + 7
    assert shares(np.array(counts), np.array([divisor] * 4)).tolist() == [1 + 10 ** 9 * (c + 1) // divisor for c in counts]


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    rows = [(r[0], r[1]) for r in invented_texts()]
    long = [rng.choice("abcdefghijklmnop") * rng.randrange(1, 5) for _ in range(1500)]
    for i in range(60):
        copy = long[:]
        for _ in range(rng.randrange(12)):
            copy[rng.randrange(len(copy))] = "changed"
        rows.append((3000 - i, " ".join(copy)))
    prints = [plain_fingerprint(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    want = sorted(((r[0] is None, r[0] or 0), f"{p:016x}", lowest[g]) for r, p, g in zip(rows, prints, group))
    got = simhash.near_duplicates(table(spark, [(*r, None, None) for r in rows])).collect()
    assert sorted(((r[0] is None, r[0] or 0), r[1], r[2]) for r in got) == want
    assert len(set(group)) < len({*prints}) < len(rows)


def test_any_four_bytes_hold_a_chosen_set():
    for size in (2, 3):
        sets = [set(s) for s in simhash.position_sets(size)]
        assert all(any(s <= set(four) for s in sets) for four in combinations(range(8), 4))


def test_links_of_long_and_short_lists_join_the_same_groups(spark, monkeypatch):
    """Fingerprints a few bits around one centre fill lists far beyond a block."""
    rng = random.Random(3)
    prints = {0}
    for _ in range(1500):
        prints.add(sum(1 << b for b in rng.sample(range(62), rng.randrange(1, 6))))
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint long")

    def groups(links):
        root = {p: p for p in prints}
        for a, b in links:
            old, new = root[a], root[b]
            if old != new:
                root = {p: new if r == old else r for p, r in root.items()}
        return {frozenset(p for p in prints if root[p] == r) for r in set(root.values())}

    want = groups((a, b) for a, b in combinations(prints, 2) if (a ^ b).bit_count() <= 4)
    for rows in (1 << 20, 100):
        monkeypatch.setattr(simhash, "LIST_ROWS", rows)
        assert groups(map(tuple, simhash.similar_fingerprints(frame).collect())) == want


def test_empty_tables(spark):
    docs = table(spark, [])
    for result in (find_collocations(docs), source_divergence(docs), simhash.near_duplicates(docs)):
        assert result.count() == 0
