"""Laws for jobs whose exact output is open: split shares, importance tables."""

from __future__ import annotations

import pytest


def test_risk_model_flow(spark, sf001):
    from aerodrift.plans import warning as wn
    run = wn.WarningRun(spark, sf001, "G")
    metrics = run.metrics.collect()
    assert metrics, "at least one fold trains"
    best = run.best
    assert best["recall"] == max(m["recall"] for m in metrics)
    assert best["fold"] == min(m["fold"] for m in metrics if m["recall"] == best["recall"])
    risk = run.risk().collect()
    assert risk and all(0.0 <= r["risk"] <= 1.0 for r in risk)
    sessions = run.features.count()
    assert len(risk) == sessions
    windows = run.gaussian_windows().collect()
    assert all((w["first_alert"] is None) == (w["probability"] == 0.0) for w in windows)


def test_global_positions_match_a_single_numbering(spark):
    from aerodrift.operators.ordering import global_positions

    # Small made-up rows: repeated keys, a NULL time and more slices than rows.
    rows = [(i % 7, None if i == 3 else (i * 37) % 11, f"s{i % 5}") for i in range(60)]
    rows += [(1, 4, "s1"), (1, 4, "s1")]
    df = spark.createDataFrame(rows, "a int, t int, s string")
    order = ["t", "a", "s"]
    got = global_positions(df, order).collect()
    assert len(got) == len(rows)
    assert {r["_n"] for r in got} == {len(rows)}
    assert sorted(r["_pos"] for r in got) == list(range(len(rows)))
    by_pos = sorted(got, key=lambda r: r["_pos"])
    keys = [tuple(r[c] for c in order) for r in by_pos]

    def sort_key(k):
        return tuple((v is not None, v) for v in k)

    assert keys == sorted(keys, key=sort_key)
