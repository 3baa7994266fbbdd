"""Fold rule, scaling, labels and comparisons on small made-up tables with positives."""

from __future__ import annotations

import datetime

import numpy as np

from aerodrift.functions.indicators import disagreement
from aerodrift.operators import folds, labels
from aerodrift.operators.riskmodel import thinned

DAY = datetime.datetime(2024, 1, 1)


def _sessions(spark, counts):
    rows = [(a, i, DAY + datetime.timedelta(days=i, hours=k), float(i))
            for k, (a, n) in enumerate(counts.items()) for i in range(n)]
    return spark.createDataFrame(rows, "asset_id string, session_id int, mid_ts timestamp_ntz, std double")


def test_every_aircraft_is_in_training_whatever_its_number_of_sessions(spark):
    for counts in ({"a": 2, "b": 5, "c": 5}, {"a": 2, "b": 5, "c": 25}):
        f = folds.fleet_time_series_folds(_sessions(spark, counts))
        last = f.where("fold = 4 and role = 'train'").select("asset_id").distinct().collect()
        assert {r["asset_id"] for r in last} == set(counts)


def test_scaling_uses_the_training_rows_only(spark):
    s = _sessions(spark, {"a": 12})
    f = folds.fleet_time_series_folds(s)
    scaler = folds.fold_scaler(s, f, ["std"], 0).first()
    assert scaler["_m_std"] == 0.5 and scaler["_s_std"] == 0.5
    z = {r["session_id"]: r["z_std"] for r in folds.apply_scaler(s, folds.fold_scaler(s, f, ["std"], 0), ["std"]).collect()}
    assert z[0] == -1.0 and z[1] == 1.0 and z[11] == 21.0


def test_a_widening_session_is_labelled_after_thirty_quiet_ones(spark):
    rows = [("a", i, 1.0 + (i % 5) / 10) for i in range(35)] + [("a", 35, 9.0), ("a", 36, 0.5)]
    got = labels.label_iqr_exceedance(spark.createDataFrame(rows, "asset_id string, session_id int, iqr double"))
    assert {r["session_id"] for r in got.where("label = 1").collect()} >= {35}
    assert got.where("session_id = 36").first()["label"] == 0
    assert got.where("session_id < 30 and threshold is not null").count() == 0


def test_signed_disagreement_shows_the_low_sensor(spark):
    df = spark.createDataFrame([(200.0, 210.0), (200.0, None), (None, 200.0)], "a double, b double")
    got = [tuple(r) for r in df.select(disagreement("a", "b"), disagreement("a", "b", "none")).collect()]
    assert got == [(-10.0, -10.0), (200.0, None), (None, None)]


def test_exact_percentile_of_any_values(spark, monkeypatch):
    monkeypatch.setattr(labels, "MOST_COUNTED", 300)
    draw = np.random.default_rng(2)
    values = {"even": draw.random(5_000), "far apart": np.exp(draw.normal(0, 30, 3_001)), "ties": draw.integers(0, 3, 4_000) * 0.1,
              "one": np.array([7.5]), "two": np.array([1.0, 2.0]), "same": np.full(2_000, 3.0),
              "rare between frequent": np.repeat([1.0, 2.0, 3.0], [39_600, 450, 9_950])}
    rows = spark.createDataFrame([(a, float(v)) for a, some in values.items() for v in some] + [("none", None), ("one", None)],
                                 "asset_id string, value double")
    for p in (0.8, 0.0):
        got = {r["asset_id"]: (r["value"], r["n"]) for r in labels.asset_percentile(rows, p).collect()}
        assert got.pop("none") == (None, 1) and got.pop("one") == (7.5, 2)
        for a, (value, n) in got.items():
            assert n == len(values[a]) and np.isclose(value, np.quantile(values[a], p), rtol=1e-12, atol=0)


def test_thinning_keeps_positives_and_gives_every_negative_its_turn(spark):
    rows = spark.range(1_000).selectExpr("'a' AS asset_id", "id AS session_id", "CAST(id % 100 = 0 AS int) AS label")
    turns = [thinned(rows, "label", 10, t).collect() for t in range(1, 11)]
    assert all(sum(r["label"] for r in t) == 10 and 50 < len(t) < 160 for t in turns)
    assert len({r["session_id"] for t in turns for r in t}) == 1_000
