"""Small hand-built inputs with known answers, including boundary and odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerodrift.operators import alerts as al
from aerodrift.operators import features as feat
from aerodrift.operators import folds as fo
from aerodrift.operators import forecast as fc
from aerodrift.operators import shape, spectral
from aerodrift.operators.sessions import build_sessions, session_summary

X = [0, 1, 3, 3, 1, 0, 2, 8, 2, 0]


def series(spark, values, key="f1"):
    rows = [("A", key, i, dt.datetime(2024, 1, 1, 10, 0, 0) + dt.timedelta(seconds=i), float(v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "asset_id string, flight_id string, row_idx int, ts timestamp_ntz, value double")


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_robust_spread_reads_its_rows_once(spark):
    rows = [("A", "f1", v) for v in X] + [("A", "f1", None), ("A", "f2", None), ("A", "f3", 4), (None, "f1", 1), ("A", None, 1)]
    s = spark.createDataFrame([(a, f, None if v is None else float(v)) for a, f, v in rows],
                              "asset_id string, flight_id string, value double")
    got = shape.robust_spread(s, ["asset_id", "flight_id"])
    assert sorted(tuple(r) for r in got.collect()) == [("A", "f1", 2.5, 1.5), ("A", "f2", None, None), ("A", "f3", 0.0, 0.0)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1 and "Join" not in plan


def test_shape_goldens(spark):
    s = series(spark, X)
    keys = ["asset_id", "flight_id"]
    assert one(shape.robust_spread(s, keys))["iqr"] == pytest.approx(2.5)
    assert one(shape.robust_spread(s, keys))["mad"] == pytest.approx(1.5)
    assert one(shape.mean_autocorrelation(s, keys))["autocorr"] == pytest.approx(24.6)
    assert one(shape.trend_slope(s, keys))["slope"] == pytest.approx(0.169697, abs=1e-6)
    assert one(shape.spectral_energy(s, keys))["energy"] == pytest.approx(920)
    assert one(shape.peak_count(s, keys))["peaks"] == 2
    assert one(spectral.dominant_frequency(s, keys))["dominant_bin"] == 2


def test_autocorrelation_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=37)
    brute = np.mean([np.sum(x[: len(x) - k] * x[k:]) for k in range(len(x))])
    got = one(shape.mean_autocorrelation(series(spark, x), ["asset_id", "flight_id"]))["autocorr"]
    assert got == pytest.approx(brute)


def test_peaks_plateaus_and_ends(spark):
    keys = ["asset_id", "flight_id"]
    # plateau peak counted once; an end plateau never counts
    assert one(shape.peak_count(series(spark, [0, 5, 5, 5, 0, 1, 9, 9]), keys))["peaks"] == 1


def test_spectrum_golden_and_parseval(spark):
    s = series(spark, X)
    amp = [r["amplitude"] for r in spectral.amplitude_spectrum(s, ["asset_id", "flight_id"])
           .orderBy("bin").collect()]
    assert amp == pytest.approx([20, 5.150521, 12.905587, 5.955849, 4.842089], abs=1e-6)
    full = np.abs(np.fft.fft(np.array(X, dtype=float))) ** 2
    assert full.sum() == pytest.approx(len(X) * np.sum(np.square(X)))


def test_short_flights_give_no_bins(spark):
    s = series(spark, [3.0])
    assert spectral.amplitude_spectrum(s, ["asset_id", "flight_id"]).count() == 0
    assert one(spectral.dominant_frequency(s, ["asset_id", "flight_id"]))["dominant_bin"] is None


def test_wavelet_properties(spark):
    taps = spectral.DB4_LOW
    assert taps.sum() == pytest.approx(math.sqrt(2))
    assert np.sum(taps ** 2) == pytest.approx(1.0)
    a, d = spectral._dwt_level(np.full(40, 3.0))
    assert np.allclose(d, 0.0, atol=1e-9)
    assert np.allclose(a, 3.0 * math.sqrt(2))
    ramp = np.arange(64, dtype=float)
    _, d = spectral._dwt_level(ramp)
    assert np.allclose(d[4:-4], 0.0, atol=1e-9)
    assert len(a) == (40 + 7) // 2
    rows = spectral.wavelet_decompose(series(spark, list(range(60))), ["asset_id", "flight_id"]).collect()
    levels = {(r["band"], r["level"]) for r in rows}
    assert levels == {("a", 3), ("d", 1), ("d", 2), ("d", 3)}


def test_sessions_gap_strictly_above(spark):
    ts = [dt.datetime(2024, 1, 1, 0), dt.datetime(2024, 1, 1, 4), dt.datetime(2024, 1, 1, 8, 0, 1)]
    rows = [("A", "f", i, t, 1.0 + i) for i, t in enumerate(ts)]
    tl = spark.createDataFrame(rows, "asset_id string, flight_id string, row_idx int, ts timestamp_ntz, value double")
    s = session_summary(build_sessions(tl, 4, 1)).orderBy("session_id").collect()
    assert [r["n"] for r in s] == [2, 1]
    assert s[0]["mid_ts"] == ts[1]


def test_sessions_discard_short_and_renumber(spark):
    base = dt.datetime(2024, 1, 1)
    times = [base + dt.timedelta(seconds=i) for i in range(12)]
    times += [base + dt.timedelta(hours=5, seconds=i) for i in range(3)]
    times += [base + dt.timedelta(hours=10, seconds=i) for i in range(10)]
    rows = [("A", "f", i, t, float(i % 4)) for i, t in enumerate(times)]
    tl = spark.createDataFrame(rows, "asset_id string, flight_id string, row_idx int, ts timestamp_ntz, value double")
    s = session_summary(build_sessions(tl, 4, 10)).orderBy("session_id").collect()
    assert [(r["session_id"], r["n"]) for r in s] == [(0, 12), (1, 10)]


def test_std_ratio_and_ewma(spark):
    rows = [("A", i, float(s)) for i, s in enumerate([1, 2, 3])]
    df = spark.createDataFrame(rows, "asset_id string, session_id int, std double")
    got = [r["std_ratio"] for r in feat.with_std_ratio(df).orderBy("session_id").collect()]
    assert got == pytest.approx([1000000, 1.999998, 1.999999], rel=1e-6)
    rows = [("A", i, float(s)) for i, s in enumerate([1, 2, 3, 4])]
    df = spark.createDataFrame(rows, "asset_id string, session_id int, std double")
    got = [r["ewma"] for r in feat.ewma_std(df).orderBy("session_id").collect()]
    assert got == pytest.approx([0, 1, 1.3, 1.81])


def test_rolling_alert_golden(spark):
    rows = [("A", i, dt.datetime(2024, 1, 1 + i), r) for i, r in enumerate([0.2, 0.6, 0.9, 0.0])]
    df = spark.createDataFrame(rows, "asset_id string, session_id int, mid_ts timestamp_ntz, risk double")
    got = [r["alert"] for r in al.rolling_alert(df, rows=1).orderBy("session_id").collect()]
    assert got == [False, True, True, False]
    got = [r["alert"] for r in al.rolling_alert(df, rows=2).orderBy("session_id").collect()]
    assert got == [False, False, True, False]


def test_folds_golden(spark):
    rows = [("A", i) for i in range(20)] + [("B", i) for i in range(5)]
    df = spark.createDataFrame(rows, "asset_id string, session_id int")
    f = fo.time_series_folds(df).collect()
    assert {r["asset_id"] for r in f} == {"A"}
    tests = sorted((r["fold"], r["session_id"]) for r in f if r["role"] == "test")
    starts = [min(s for fo_, s in tests if fo_ == i) for i in range(5)]
    assert starts == [5, 8, 11, 14, 17]
    assert all(sum(1 for fo_, _ in tests if fo_ == i) == 3 for i in range(5))
    train0 = sorted(r["session_id"] for r in f if r["fold"] == 0 and r["role"] == "train")
    assert train0 == list(range(5))


def _windows(spark, mu, sigma):
    first = spark.createDataFrame([("A", dt.datetime(2024, 3, 1, 12))], "asset_id string, first_alert timestamp_ntz")
    lead = spark.createDataFrame([("A", float(mu), float(sigma), 7)], "asset_id string, mu double, sigma double, events int")
    return fc.gaussian_fault_window(first, lead)


@pytest.mark.parametrize("mu,sigma,days,prob,percents", [
    (6, 2, (2, 10), 0.954500, [2.6373, 6.3266, 11.8197, 17.1976, 19.4874, 17.1976, 11.8197, 6.3266, 2.6373]),
    (5, 1.1, (2, 7), None, [0.9120, 7.1996, 24.8708, 37.5968, 24.8708]),
    (1, 1, (0, 3), 0.818595, [21.1422, 34.8576, 21.1422, 4.7175]),
])
def test_gaussian_window_goldens(spark, mu, sigma, days, prob, percents):
    w = _windows(spark, mu, sigma)
    r = one(w)
    assert (r["first_day"], r["last_day"]) == days
    if prob is not None:
        assert r["probability"] == pytest.approx(prob, abs=1e-6)
    got = [x["percent"] for x in fc.daily_failure_probability(w).orderBy("day_offset").collect()]
    assert got == pytest.approx(percents, abs=1e-4)


def test_point_mass_and_no_alert(spark):
    r = one(_windows(spark, 4, 0))
    assert (r["first_day"], r["last_day"], r["probability"]) == (4, 4, 1.0)
    first = spark.createDataFrame([("A", None)], "asset_id string, first_alert timestamp_ntz")
    lead = spark.createDataFrame([("A", 6.0, 2.0, 0)], "asset_id string, mu double, sigma double, events int")
    r = one(fc.gaussian_fault_window(first, lead))
    assert r["probability"] == 0.0 and r["window_start"] is None
    rep = one(fc.warning_report(fc.gaussian_fault_window(first, lead)))
    assert rep["status"] == "no signal"


def test_normal_cdf_against_erf(spark):
    from aerodrift.functions.normal import normal_cdf
    zs = [-12.0, -3.0, -1.2, 0.0, 0.7, 2.0, 9.5]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r["p"] for r in df.select(normal_cdf(F.col("z")).alias("p")).collect()]
    want = [0.5 * (1 + math.erf(z / math.sqrt(2))) for z in zs]
    assert got == pytest.approx(want, abs=1e-12)


def test_extended_features_equal_the_single_operators(spark):
    """Made-up sessions with plateaus, ties with the mean and a constant stretch."""
    from datetime import datetime, timedelta

    from aerodrift.operators import features, sessions, shape, spectral
    signals = [[1, 3, 3, 2, 2, 5, 1, 1, 4, 4, 0], [2] * 12, [0, 1] * 6, [5, 4, 3, 3, 3, 6, 6, 1, 9, 9, 9]]
    start = datetime(2024, 1, 1)
    rows = [("A", f"f{k}", i, start + timedelta(days=k, seconds=i), float(v))
            for k, signal in enumerate(signals) for i, v in enumerate(signal)]
    line = spark.createDataFrame(rows, "asset_id string, flight_id string, row_idx int, ts timestamp_ntz, value double")
    index = sessions.build_sessions(line)
    got = {r["session_id"]: r for r in features.extended_features(index).collect()}
    assert sorted(got) == [0, 1, 2, 3]
    x = sessions.kept_samples(index)
    keys = sessions.KEYS
    for part in (shape.robust_spread(x, keys), shape.mean_autocorrelation(x, keys), shape.spectral_energy(x, keys),
                 shape.trend_slope(x, keys, pos_col="pos"), shape.peak_count(x, keys, order_col="pos"),
                 spectral.dominant_frequency(x, keys, order_col="pos")):
        for r in part.collect():
            for name in set(part.columns) - set(keys):
                assert got[r["session_id"]][name] == pytest.approx(r[name]), (r["session_id"], name)
    assert [got[k]["peaks"] for k in range(4)] == [3, 0, 5, 1]
