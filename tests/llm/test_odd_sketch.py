"""Near duplicates by shingle sets against a comparison of all pairs, on made-up texts."""

import random

import numpy as np
import plain
import pytest

from aerodrift.llm import odd_sketch


def shingles(text):
    words = plain.WORD.findall((text or "").translate(plain.LOWER))
    return set(zip(words, words[1:])) or set(words)


def slow_groups(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = list(range(len(sets)))
    for x, (_, a) in enumerate(sets):
        for y in range(x):
            b = sets[y][1]
            if a and 100 * len(a & b) >= 80 * len(a | b) and group[x] != group[y]:
                group = [group[y] if g == group[x] else g for g in group]
    names = {}
    for (i, _), g in zip(sets, group):
        names[g] = min(names.get(g, i), i)
    return sorted((i, len(s), names[g], names[g] == i) for (i, s), g in zip(sets, group))


def made_up_texts():
    draw = random.Random(5)
    prose = lambda n: [draw.choice("abcdefgh") + str(draw.randrange(60)) for _ in range(n)]
    texts = [None, "", " \n\t", "one", "ONE", "one two", "One  Two", "two one", "É é", "a a a a", "a a", "x" * 5000]
    for size in (6, 12, 40, 300):
        for _ in range(6):
            start = prose(size)
            texts.append(" ".join(start))
            for changes in (0, 1, 2, size // 25, size // 18, size // 12):
                copy = list(start)
                for at in draw.sample(range(size), changes):
                    copy[at] = draw.choice(prose(3))
                texts.append("\n".join(copy).upper() if changes == 1 else " ".join(copy))
    passage = prose(100)                                              # half of each of these is the same passage
    texts += [" ".join(passage + prose(draw.randrange(20, 70))) for _ in range(60)]
    draw.shuffle(texts)
    return texts


def grouped(spark, rows):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_shingles int")
    return sorted(tuple(r) for r in odd_sketch.near_duplicate_sets(docs).collect())


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(odd_sketch, "HELD_AT_ONCE", 2)
    monkeypatch.setattr(odd_sketch, "PASSING_AT_ONCE", 3)
    rows = list(enumerate(made_up_texts(), 100))
    assert grouped(spark, rows) == slow_groups(rows)


def test_repeated_and_missing_ids(spark):
    assert grouped(spark, []) == []
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c d"), (None, "c d"), (None, "e f")], "doc_id long, text string")
    found = odd_sketch.near_duplicate_sets(docs).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [
        (0, 0, False), (0, 1, False), (1, 1, True), (1, 1, True), (1, 1, True)]


@pytest.mark.parametrize("shared", [800, 900, 980])
def test_sketches_tell_how_many_samples_differ(shared):
    draw = np.random.default_rng(shared)
    for _ in range(200):
        values = draw.integers(0, 1 << 63, 1000, dtype=np.uint64)
        own = (1000 - shared) // 2
        a, b = (odd_sketch.minhash(s) for s in (values[own:], values[:1000 - own]))
        assert set(odd_sketch.band_values(a)) & set(odd_sketch.band_values(b))
        differ = int((a != b).sum())
        flips = int(np.bitwise_count(odd_sketch.odd_sketch(a) ^ odd_sketch.odd_sketch(b)).sum())
        assert flips <= 2 * differ <= 2 * odd_sketch.MOST_DIFFERENT
        expected = 256 * (1 - (1 - 2 / 512) ** (2 * differ))
        assert abs(flips - expected) <= 6 * differ ** 0.5 + 2
