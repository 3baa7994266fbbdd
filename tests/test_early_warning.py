"""The early-warning flow on a small made-up fleet in which one sensor degrades."""

from __future__ import annotations

import datetime
import random

import pandas as pd
import pytest

from aerodrift.plans import warning

START = datetime.datetime(2024, 1, 1, 8)
DAYS, SAMPLES, FAULT_DAY = 60, 10, 43


def write_fleet(folder, days=DAYS, aircraft=4, spoilt_from=None):
    """One flight a day.  The spread of Q-BAD's airspeeds grows from FAULT_DAY on.

    spoilt_from: day from which on every value of every aircraft is different.
    """
    draw = random.Random(1)
    rows = []
    for day in range(days):
        take_off = START + datetime.timedelta(days=day)
        for a in range(aircraft):
            bad = a == 0 and day >= FAULT_DAY
            for k in range(SAMPLES):
                gap = 2 + draw.random() + (bad and k % 2 and 2.0 * (day - FAULT_DAY + 1))
                if spoilt_from is not None and day >= spoilt_from:
                    gap = 500 - 3 * gap
                stamp = (take_off + datetime.timedelta(seconds=5 * k)).strftime("1900-01-01 %H:%M:%S")
                rows.append(("Q-BAD" if a == 0 else f"Q-{a:05}", take_off.strftime("%Y%m%d_%H%M%S.csv"), k, stamp,
                             250.0 + gap, 250.0, gap, take_off))
    columns = ["folder", "file_name", "row_no", "stamp", "ias_capt", "ias_fo", "ias_diff", "written_at"]
    pd.DataFrame(rows, columns=columns).to_parquet(f"{folder}/cruise_extracts.parquet", index=False, coerce_timestamps="us")
    return str(folder)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    return warning.WarningRun(spark, write_fleet(tmp_path_factory.mktemp("fleet")), "G")


def training_rows(run):
    """What the last fold trains on."""
    keys = ["asset_id", "fold", "session_id", "role"]
    rows = run.fold_labels.join(run.scaled, keys).where("fold = 4 and role = 'train'").drop("fold", "role")
    return {tuple(r) for r in rows.collect()}


def test_later_samples_change_no_training_row(spark, run, tmp_path):
    """Everything from the last fold's test period on is replaced; what the fold trains on stays the same."""
    test_day = DAYS - DAYS // 6
    later = warning.WarningRun(spark, write_fleet(tmp_path, spoilt_from=test_day), "G")
    rows = training_rows(run)
    assert rows == training_rows(later) and len(rows) > 150
    last = run.folds.join(run.features, ["asset_id", "session_id"]).where("fold = 4 and role = 'train'").agg({"mid_ts": "max"})
    assert last.first()[0] < START + datetime.timedelta(days=test_day - 7, minutes=1)
    positive = run.labels.where("label = 1").select("asset_id").distinct().collect()
    assert [r["asset_id"] for r in positive] == ["Q-BAD"]


def test_a_stored_model_gives_the_same_risks(run, tmp_path):
    run.store(str(tmp_path / "model"))
    stored = warning.score_stored(str(tmp_path / "model"), run.features, run.preset.features)
    risks = {tuple(r) for r in run.risk().collect()}
    assert {tuple(r) for r in stored.collect()} == risks
    late = [(r[0], r[3]) for r in risks if r[1] >= FAULT_DAY]
    assert max(late, key=lambda r: r[1])[0] == "Q-BAD"


def test_a_fleet_with_few_sessions_gets_no_signal(spark, tmp_path):
    folder = write_fleet(tmp_path, days=2, aircraft=2)
    rows = warning.early_warning_y2(spark, folder).collect()
    assert {r["asset_id"] for r in rows} == {"Q-BAD", "Q-00001"}
    assert all(r["fold"] is None and r["alerts"] == 0 and r["feature_ranking"] == [] for r in rows)
