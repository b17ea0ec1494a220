"""The plan of sequences against exact solutions of small cases and the bound of large ones."""

import os
from collections import Counter
from functools import cache

import numpy as np
import pytest

from bayline.llm.packing import configurations, pack_documents, packed_pieces, plan_sequences, units_of


@cache
def fewest(pieces, capacity):
    """Exact number of sequences for a sorted tuple of sizes, by trying every set that holds the longest."""
    if not pieces:
        return 0
    first, rest = pieces[-1], pieces[:-1]
    best = len(pieces)
    for chosen in range(1 << len(rest)):
        inside = [rest[i] for i in range(len(rest)) if chosen >> i & 1]
        if first + sum(inside) <= capacity:
            best = min(best, 1 + fewest(tuple(rest[i] for i in range(len(rest)) if not chosen >> i & 1), capacity))
    return best


def sequences(demand, capacity):
    """Check that the plan holds exactly ``demand`` and fits; return how many sequences it has."""
    plan, held = plan_sequences(demand, capacity), np.zeros_like(demand)
    for content, copies in plan:
        assert copies > 0 and sum(size * n for size, n in content.items()) <= capacity
        for size, n in content.items():
            held[size - 1] += n * copies
    assert (held == demand).all()
    return sum(copies for _, copies in plan)


def test_small_cases_need_at_most_one_sequence_more_than_the_exact_optimum():
    rng = np.random.default_rng(1)
    extra = []
    for _ in range(60):
        pieces = tuple(sorted(rng.integers(1, 21, rng.integers(1, 9)).tolist()))
        extra.append(sequences(np.bincount(pieces, minlength=21)[1:], 20) - fewest(pieces, 20))
    assert min(extra) >= 0 and max(extra) <= 1 and extra.count(0) >= 55


@pytest.mark.parametrize("scale", [1, 1000])
def test_the_program_places_nearly_all(scale):
    rng = np.random.default_rng(2)
    demand = np.bincount(np.minimum(rng.lognormal(4.5, 1.0, 8000).astype(int) + 1, 1024), minlength=1025)[1:] * scale
    total = sequences(demand, 1024)
    chosen, _ = configurations(demand, 1024)
    assert sum(copies for _, copies in chosen) >= 0.95 * total
    assert total <= np.ceil((demand * np.arange(1, 1025)).sum() / 1024) * 1.005 + 1


def test_nothing_to_pack():
    assert plan_sequences(np.zeros(8, np.int64), 8) == []


def test_short_pieces_fill_sequences_exactly():
    for length, n, least in ((5, 100_000, 123), (1, 20_000, 5)):
        width, demand, _ = units_of({length: n}, 4096)
        assert sum(copies for _, copies in plan_sequences(demand, 4096 // width)) <= least + 1


@pytest.mark.parametrize("capacity", [7, 1000, 1030, 4096])
def test_every_length_has_room_in_its_class(capacity):
    histogram = {length: 1 + length % 11 for length in range(1, capacity + 1)}
    width, demand, places = units_of(histogram, capacity)
    units = set()
    for length, bundled, bundle, bundle_first, single, single_first in places:
        assert bundled == 0 or width * length <= width * bundle
        assert length <= width * single or single == len(demand)
        units |= {(bundle, bundle_first + i) for i in range(bundled // width)}
        units |= {(single, single_first + i) for i in range(histogram[length] - bundled)}
    assert Counter(size for size, _ in units) == {i + 1: n for i, n in enumerate(demand.tolist()) if n}


def test_repeated_rows_and_rows_without_id_are_all_packed(spark):
    rows = [(1, "a river"), (1, "a river"), (None, "stone"), (None, None), (2, ""), (3, "word " * 3000)] * 30
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = packed_pieces(pack_documents(docs, file, 1024)).collect()
    assert Counter((r["doc_id"], r["start"], r["length"]) for r in got) == {
        (1, 0, 3): 60, (None, 0, 2): 30, (None, 0, 1): 30, (2, 0, 1): 30, (3, 0, 1024): 30, (3, 1024, 1024): 30,
        (3, 2048, 953): 30}
    ends = Counter()
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 1024
    assert packed_pieces(pack_documents(docs.limit(0), file, 1024)).count() == 0
