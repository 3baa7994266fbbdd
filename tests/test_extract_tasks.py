"""Extract samples are dealt over more tasks as they grow, so no task's memory grows with the fleet."""

from __future__ import annotations

import pytest

from aerodrift import session
from aerodrift.plans import flights as fl
from aerodrift.plans import sessions as se
from aerodrift.sources import extracts
from aerodrift.sources.tables import read_table


@pytest.mark.parametrize("job", [
    fl.peak_count,
    fl.amplitude_spectrum,
    fl.asset_timeline,
    fl.pre_fault_trend,
    fl.difference,
    fl.dominant_frequency,
    fl.wavelet_decompose,
    fl.zscore,
    fl.value_range,
    fl.robust_spread,
    fl.mean_autocorrelation,
    fl.spectral_energy,
    fl.time_domain_indicators,
    fl.trend_slope,
    se.approx_asset_percentile,
    se.samples_around_fault,
    se.fixed_fault_window,
    se.horizon_stats,
    se.label_iqr_exceedance,
])
def test_samples_are_dealt_by_row_count(spark, sf0001, monkeypatch, job):
    dealt = []

    def watched(df, *keys):
        dealt.append(session.spread(df, *keys))
        return dealt[-1]

    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(extracts, "spread", watched)
    job(spark, sf0001)
    tasks = -(-read_table(spark, sf0001, "cruise_extracts").count() // 100)
    assert tasks > spark.sparkContext.defaultParallelism
    assert {df.rdd.getNumPartitions() for df in dealt} == {tasks}


@pytest.mark.parametrize("plans, job, keys", [
    (fl, fl.pre_fault_trend, ("asset_id", "flight_id")),
    (se, se.label_iqr_exceedance, ("asset_id", "session_id")),
])
def test_stored_samples_are_dealt_by_row_count_again(spark, sf0001, monkeypatch, plans, job, keys):
    dealt = []

    def watched(df, *by):
        dealt.append((by, df.count(), session.spread(df, *by).rdd.getNumPartitions()))
        return session.spread(df, *by)

    monkeypatch.setattr(session, "TASK_ROWS", 100)
    monkeypatch.setattr(plans, "spread", watched)
    job(spark, sf0001)
    [(by, rows, tasks)] = dealt
    assert by == keys and tasks == -(-rows // 100) > spark.sparkContext.defaultParallelism
