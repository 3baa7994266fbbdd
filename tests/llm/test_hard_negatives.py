"""Hard negatives against a comparison of all pairs, on made-up vectors."""

import math
import random

from aerodrift.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def slow(rows, anchors, positives=5, negatives=5):
    good = {(i, tuple(v), y) for i, v, y in rows
            if None not in (v, y) and all(x is not None and math.isfinite(x) for x in v)}
    steps = lambda v: [math.floor(256 * x) for x in v]
    out = set()
    for a, va, ya in good:
        if a not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(steps(va), steps(v))), i, y) for i, v, y in good)
        best = [(i, -s) for s, i, y in scored if y == ya and i != a][:positives]
        for p, top in best:
            fits = [(i, -s) for s, i, y in scored if y != ya and 80 * top <= -100 * s <= 100 * top][:negatives]
            out |= {(a, p, rank, n, top, s) for rank, (n, s) in enumerate(fits, 1)}
    return out


def mined(spark, rows, anchors):
    table = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine_hard_negatives(
        table, table.where(table["vec_id"].isin(anchors))).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART_BYTES", 4_000)
    draw = random.Random(3)
    rows = [(i, [draw.randrange(-64, 160) / 256 for _ in range(6)], draw.randrange(3)) for i in range(300)]
    rows += [(300 + i, rows[5][1], i % 4) for i in range(60)]          # one frequent vector, so many ties
    rows += rows[:20] * 3
    rows += [(500, None, 1), (501, [0.5] * 6, None), (502, [float("nan")] * 6, 1), (503, [0.5, None], 1),
             (504, [float("inf")] * 6, 2), (505, [0.5, 0.5], 1), (506, [], 2), (-1, [0.25] * 6, 9)]
    anchors = [0, 5, 10, 77, 301, 500, 501, 505, 506, -1]
    found = mined(spark, rows, anchors)
    assert found == slow(rows, anchors)
    assert len({a for a, *_ in found}) > 5


def test_few_rows(spark):
    assert mined(spark, [], [1]) == set()
    assert mined(spark, [(1, [0.5], 1)], [1]) == set()
    rows = [(1, [0.5], 1), (2, [0.5], 1), (3, [0.5], 2), (4, [0.25], 2)]
    assert mined(spark, rows, [1]) == {(1, 2, 1, 3, 128 * 128, 128 * 128)}
