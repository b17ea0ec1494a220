"""Corpus operators against brute force on small made-up rows, odd ones included."""

import os
import re
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bayline.llm import (line_dedup, mixing, ngram_join, packing, quality_model, quality_rules, sharding, token_counts,
                         tokenize, topk, url_rules)
from bayline.functions.components import connected_components
from bayline.session import write_and_read

WORDS = "the of and river stone cloud seven paper green house winter garden silver music bridge Ocean".split()
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for these tests: copies, near copies, nulls, empty, repeated and very long rows."""
    rng = np.random.default_rng(5)
    base = sentence(rng, 120).split()
    texts = [sentence(rng, int(n)) for n in rng.integers(1, 300, 40)]
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (0, 17, 40, 119)] + [" ".join(base)] * 6
    texts += [None, "", " \n ", "one", "a b c", "A B c", sentence(rng, 5000), "x" * 3000, "é ñ  ü\n\nß", "word " * 60]
    found = [(i, t, [None, "en", "fr"][i % 3], [None, "b", "a", "é"][i % 4], None, "kept?", "own") for i, t in enumerate(texts)]
    return found + [found[3], (None, texts[5], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_sketches_rule_out_half_equal_sets_and_no_similar_ones():
    rng = np.random.default_rng(7)
    for size in (1, 3, 40, 300, 5000):
        grams = np.unique(rng.integers(0, 1 << 63, size * 2, np.uint64))
        for changed in np.linspace(0, size, 20).astype(int):
            x, y = grams[:size], grams[changed:changed + size - changed // 7]
            both = len(np.intersect1d(x, y))
            likely = ngram_join.may_be_similar(ngram_join.sketch(x), ngram_join.sketch(y), len(x), len(y))
            share = both / (len(x) + len(y) - both)
            assert likely or share < 0.75
            assert not likely or share > 0.5 or size < 300


def test_pairs_that_are_only_half_equal_do_not_fetch_their_sets(spark):
    rng = np.random.default_rng(8)
    base = [sentence(rng, 150) for _ in range(20)]
    texts = [text for k, text in enumerate(base) for text in (text + " " + sentence(rng, 60), text + f" end{k}", text)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").withColumn("text", F.col("text").cast("binary"))
    described = ngram_join.describe_sets(docs).where("part IS NULL")
    node = {r["id"]: r["node"] for r in described.collect()}
    near = {(node[k + 1], node[k + 2]) for k in range(0, 60, 3)}
    far = {(node[k], node[(k + 3) % 60]) for k in range(0, 60, 3)}
    pairs = spark.createDataFrame(sorted(near | far), "a long, b long")
    assert {tuple(r) for r in ngram_join.likely_pairs(pairs, described, 75).collect()} == near


def test_groups_are_joined_to_texts_before_their_ngrams(spark, monkeypatch):
    written = []
    monkeypatch.setattr(ngram_join, "write_and_read", lambda df, purpose: written.append(df) or df)
    # Texts 1 and 2 are one group already, and text 3 has three n-grams in common with each.
    shared = spark.createDataFrame([(gram, node, gram, 1) for gram in range(3) for node in (1, 2, 3)],
                                   "gram long, node long, place long, matches long")
    sizes = spark.createDataFrame([(node, 20) for node in (1, 2, 3)], "node long, size long")
    groups = spark.createDataFrame([(1, 1), (2, 1)], "node long, root long")
    found = ngram_join.pairs_between_groups(shared, groups, sizes, 75)
    assert {tuple(r) for r in found.collect()} == {(1, 3), (2, 3)}
    outer_join = written[0]._jdf.queryExecution().optimizedPlan().toString().partition("LeftOuter")[2]
    assert "root#" in outer_join and "gram#" not in outer_join


def test_near_duplicates_equal_all_pairs(docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    root = {i: i for i in sets}
    for _ in sets:
        for a, b in combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = ngram_join.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {(r[0], r[1], r[2]) for r in got if r[0] is not None} == {(i, len(s), root[i]) for i, s in sets.items()}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rng = np.random.default_rng(11)
    a, b, c, d = (sentence(rng, 80) for _ in range(4))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, d), (None, d), (None, a), (4, ""), (4, "")]
    docs = write_and_read(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), "documents")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (2, b), (3, c), (None, d), (4, ""), (4, "")], key=str)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=6).round(1)]) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 340)]  # ties
    odd = [(400, None), (401, [float("nan")] * 6), (402, [None] * 6), (403, [float("inf")] * 6), (404, [1.0]), (None, [1.0] * 6)]
    frame = spark.createDataFrame(vectors + odd + vectors[:1], "vec_id long, embedding array<float>")
    whole = {i: np.floor(np.array(v, dtype=np.float32).astype(float) * 64).astype(int) for i, v in vectors}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, topk.top_products(frame, F.col("vec_id") % 20 == 0).collect())) == want
    assert topk.top_products(frame.limit(0), F.lit(True)).count() == 0


def test_shards_are_balanced_gapless_and_keep_equal_texts(docs, rows):
    got = sharding.shard_documents(docs, n_shards=4).collect()
    assert len(got) == len(rows)
    places, loads, slots = defaultdict(set), defaultdict(int), defaultdict(list)
    for r in got:
        places[r["text"] or ""].add(r["shard"])
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        assert r["size"] == len((r["text"] or "").encode()) + 1
    assert all(len(shards) == 1 for shards in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.least_loaded_first([(5, "a"), (4, "b"), (3, "c"), (3, "d")], 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_repeated_passages_go_and_everything_else_stays(spark):
    rng = np.random.default_rng(9)
    passage = [sentence(rng, 30), sentence(rng, 25)]
    own = [sentence(rng, 70) for _ in range(4)]
    texts = ["\n".join([own[0], *passage]), "\n".join([*passage, own[1]]), "\n".join([own[2], passage[0]]),
             own[3], own[3], None, "", "\n\n"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(frame).collect()}
    # One line of 30 words is too short to be a passage; document 4 repeats document 3.
    assert got == {**dict(enumerate(texts)), 1: own[1], 4: ""}


def test_passages_are_found_wherever_they_begin(spark):
    rng = np.random.default_rng(10)
    passage, tail = sentence(rng, 50).split(), sentence(rng, 400).split()
    own = [[f"{w}{i}" for w in sentence(rng, 60).split()] for i in range(6)]
    words = [own[0] + passage + own[1], own[2] + passage + own[3], own[4] + passage[1:] + own[5],
             tail, own[5][:9] + tail[7:222] + ["edited"] + tail[223:390] + own[4][:9], (own[0][:7] * 20)]
    texts = [" ".join(w + "\n" * (rng.random() < 0.1) for w in some) for some in words]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(frame).collect()}
    seen, want = {}, {}
    for doc, some in enumerate(words):  # one window after the other
        gone = set()
        for i in range(len(some) - 49):
            where = seen.setdefault(tuple(some[i:i + 50]), (doc, i))
            if where[0] < doc or where[1] + 50 <= i:
                gone |= set(range(i, i + 50))
        want[doc] = [w for i, w in enumerate(some) if i not in gone]
    assert {doc: r["text"].split() for doc, r in got.items()} == want
    assert want[1] == own[2] + own[3] and want[2] == words[2] and got[2]["text"] == texts[2]


def test_texts_are_split_once_and_equal_windows_have_one_mark(spark):
    rng = np.random.default_rng(12)
    shared = sentence(rng, 130)
    texts = [sentence(rng, 90) + " " + shared, shared + " " + sentence(rng, 70), "same " * 120, sentence(rng, 49), ""]
    docs = spark.createDataFrame([(i, 0, 0, t) for i, t in enumerate(texts)], "__id long, __first long, __second long, __text string")
    for size in (1, 5, 50):
        found = line_dedup.segments_of(docs, size)
        assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
        marks, windows = {}, []
        for r in found.collect():
            for i in range(r["start"], r["last"] + 1):
                windows.append((r["__id"], i))
                assert marks.setdefault(tuple(texts[r["__id"]].split()[i:i + size]), r["mark"]) == r["mark"]
        assert sorted(windows) == [(d, i) for d, t in enumerate(texts) for i in range(len(t.split()) - size + 1)]


def test_texts_without_repeats_are_not_shuffled(spark):
    rng = np.random.default_rng(11)
    texts = [" ".join(f"{w}{i}" for w in sentence(rng, 60).split()) for i in range(30)]
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate([*texts, texts[4]])], "doc_id long, text string, id long")
    found = line_dedup.drop_repeated_lines(frame)
    assert {r["doc_id"]: (r["text"], r["id"]) for r in found.collect()} == {**{i: (t, i) for i, t in enumerate(texts)}, 30: ("", 30)}
    joined = found.where("size(removed) > 0 OR text = ''").select("doc_id")
    assert [r["doc_id"] for r in joined.collect()] == [30]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lstrip().startswith("Union")  # one side is joined, the other only read


def test_mix_meets_targets_without_exceeding_three_passes(docs, rows):
    mixed = mixing.mix_sources(docs, n_shards=3).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"] and r["taken"] == sum(s["end"] - s["first"] for s in r["spans"])
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    weights = dict(zip(["a", "b", "é", None], [1, 2, 3, 1]))
    want, free = {}, set(sizes)
    while True:  # share, cap at three times the size, share the excess again
        left = sum(sizes.values()) - sum(want.values())
        level = left / sum(weights[s] for s in free)
        capped = {s for s in free if level * weights[s] > 3 * sizes[s]}
        if not capped:
            break
        want |= {s: 3 * sizes[s] for s in capped}
        free -= capped
    want |= {s: level * weights[s] for s in free}
    assert {s: round(t, 6) for s, t in targets.items()} == {s: round(t, 6) for s, t in want.items()}
    assert all(abs(taken[s] - want[s]) <= 2 * mixing.BLOCK_WORDS for s in sizes)
    applied = mixing.apply_mix(mixing.mix_sources(docs, n_shards=3))
    assert applied.select(F.sum(mixing.count_words(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_packing_round_trip(docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), path, capacity=512).cache()
    got = packing.packed_pieces(packed).collect()
    tokens = {r["sequence_id"]: np.frombuffer(r["ids"], "<u2") for r in packed.collect()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc, text in {r[0]: r[1] for r in rows if r[0] is not None}.items():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        parts = sorted(pieces[doc], key=lambda r: r["piece"])
        assert [r["ids_crc32"] for r in parts] == [zlib.crc32(ids[i:i + 512].tobytes()) for i in range(0, len(ids), 512)]
        assert [r["start"] for r in parts] == list(range(0, len(ids), 512))
        there = [tokens[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] for r in parts]
        assert np.array_equal(np.concatenate(there), ids)
    assert {k: len(ids) for k, ids in tokens.items()} == {k: sum(n for _, n in v) for k, v in sequences.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= 1.1 * sum(r["length"] for r in got) / 512 + 1


def test_token_counts_equal_the_library_in_any_chunking():
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()
    from tokenizers import Tokenizer
    plain, small = Tokenizer.from_str(definition), token_counts.TokenCounter(definition, chunk=60, overlap=8)
    texts = ["", " ", "  a  b ", "a\n\n b\x1cc", "<|endoftext|> x<|endoftext|>", "日本語" * 90, "x" * 400 + " y " + "z" * 300,
             "I'm  she's 're", "word " * 100, "é\u0301 ñ"]
    want = [len(plain.encode(t, add_special_tokens=False)) for t in texts]
    assert token_counts.TokenCounter(definition).counts(texts) == want
    assert [small.count_in_chunks(t) for t in texts if t] == want[1:]


def test_word_encoder_equals_the_library():
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    from tokenizers import Tokenizer
    plain, encoder = Tokenizer.from_str(definition), tokenize.WordEncoder(definition)
    texts = ["", "The CAT's 42 mice, don't!", "<|endoftext|>a", "Ünï \u0130 ΑΣ 日本 a\x1cb", "e\u0301 \n\n x&&&"]
    assert encoder.encode(texts) == [np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_quality_counts_equal_plain_python(docs):
    for r in quality_rules.measure(docs).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = defaultdict(list)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        repeated = {k for starts in windows.values() if len(starts) > 1 for i in starts for k in range(i, i + 8)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.judge_documents(docs).count() == docs.count()
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0


def test_classifier_separates_held_out_texts(spark):
    rng = np.random.default_rng(2)
    good = [sentence(rng, int(n)) + "." for n in rng.integers(3, 200, 150)]
    bad = [" ".join(w + "%%%" for w in sentence(rng, int(n)).split()) for n in rng.integers(3, 200, 150)]  # corrupted on purpose
    rows = [(i, t, int(i < 150)) for i, t in enumerate(good + bad)] + [(900, None, None), (901, "", 7)]
    measured = quality_model.with_statistics(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    model = quality_model.train(measured.where("doc_id % 3 > 0"))
    scored = quality_model.score(measured.where("doc_id % 3 = 0 AND quality IS NOT NULL"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in scored]) > 0.95
    assert quality_model.train(measured.where("quality = 1")) is None


def test_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")],
                                  "host string, path string, verdict string")
    urls = {"http://A.Example.ORG/es/1?q#f": ("example.org/es/", "block"), "http://example.org/e": ("org/", "allow"),
            "x://org": (None, "allow"), "http://notexample.org/es/": ("org/", "allow"), "https://a.com/de/": ("com/de/", "block"),
            "no scheme": (None, "allow"), None: (None, "allow"), "://": (None, "allow")}
    frame = spark.createDataFrame([(u, "old") for u in [*urls, "http://example.org/e"]], "url string, host string")
    got = url_rules.judge_urls(frame, rules).collect()
    assert len(got) == 9 and {r["url"]: (r["rule"], r["verdict"]) for r in got} == urls
    assert next(r for r in got if r["rule"] == "example.org/es/")["host"] == "a.example.org"
