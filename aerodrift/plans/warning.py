"""The early-warning flow: features, labels, folds, network, risk, alerts, forecast.

Four presets share the flow and differ in features, labels, network size,
class weight and what they report:

=====  ==============  ===================  ==========  ======  ==========================
name   features        labels               hidden      weight  reports
=====  ==============  ===================  ==========  ======  ==========================
G      nine basic      future volatility    64, 32      10      first alert, Gaussian
                                                                window, daily probability
W      nine basic      future volatility    64, 32      10      first alert, Gaussian window
Y1     nine basic      two-sided            64, 32      100     alerts, flagged times,
                                                                midpoint, daily risk, fixed
                                                                window from the last session
Y2     thirteen        IQR exceedance       128, 64     50      alerts, fixed window after
       extended                                                 the first alert, feature
                                                                permutation importance
=====  ==============  ===================  ==========  ======  ==========================

Sessions are small (one row per operating session), so the feature table is
persisted once and reused by every fold's fit.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodrift.functions.timecols import add_seconds
from aerodrift.operators import alerts as al
from aerodrift.operators import features as feat
from aerodrift.operators import folds as fo
from aerodrift.operators import forecast as fc
from aerodrift.operators import importance as imp
from aerodrift.operators import labels as lab
from aerodrift.operators import riskmodel as rm
from aerodrift.operators import shape
from aerodrift.operators.horizon import FUTURE
from aerodrift.operators.sessions import kept_samples
from aerodrift.plans.sessions import SessionJob
from aerodrift.session import materialize, scratch_folder


@dataclass
class Preset:
    name: str
    features: list[str]
    labels: str
    spec: rm.RiskModelSpec = field(default_factory=rm.RiskModelSpec)


PRESETS = {
    "G": Preset("G", feat.BASIC, "future", rm.RiskModelSpec(hidden=(64, 32), positive_weight=10)),
    "W": Preset("W", feat.BASIC, "future", rm.RiskModelSpec(hidden=(64, 32), positive_weight=10)),
    "Y1": Preset("Y1", feat.BASIC, "two_sided", rm.RiskModelSpec(hidden=(64, 32), positive_weight=100)),
    "Y2": Preset("Y2", feat.EXTENDED, "iqr", rm.RiskModelSpec(hidden=(128, 64), positive_weight=50)),
}


class WarningRun:
    """One preset's trained state: features, labels, folds, models and risk."""

    def __init__(self, spark: SparkSession, data_dir: str, preset: str = "G", until: str | None = None):
        """until: samples from this time on are left out."""
        self.preset = PRESETS[preset]
        self.job = SessionJob(spark, data_dir, until=until)
        basic = self.job.basic()
        if self.preset.features == feat.EXTENDED:
            base = feat.extended_features(self.job.index)
        else:
            base = basic
        self.features = materialize(base)
        self.labels = materialize(self._labels(basic))
        # Folds run over the fleet's sessions in time order, so no aircraft drops out.
        self.folds = materialize(fo.fleet_time_series_folds(self._settled()))
        self.scaled = fo.standardize(self.features, self.folds, self.preset.features, by_asset=False)
        self._risk = None

    def _settled(self) -> DataFrame:
        """The sessions with the time after which nothing changes their features or label."""
        ahead = 0 if self.preset.labels == "iqr" else FUTURE[2]
        ends = self.job.index.sessions.select("asset_id", "session_id", "end_ts")
        return (self.features.select("asset_id", "session_id", "mid_ts").join(ends, ["asset_id", "session_id"])
                .withColumn("settled_ts", F.greatest("end_ts", add_seconds(F.col("mid_ts"), ahead))))

    @cached_property
    def fold_labels(self) -> DataFrame:
        """Labels by fold and role.

        Test sessions keep their labels.  Training sessions are compared with
        what was known of their aircraft when the test period started.
        """
        keys = ["asset_id", "session_id"]
        rows = self.folds.join(self.labels.select(*keys, "label"), keys)
        if self.preset.labels == "iqr":
            return rows
        label, p = {"future": (self.job.future_labels, 0.8), "two_sided": (self.job.two_sided_labels, 0.75)}[self.preset.labels]
        starts = materialize(fo.period_starts(self.folds.join(self.features.select(*keys, "mid_ts"), keys)))
        known = materialize(self.job.percentile_before(p, starts))
        out = rows.where("role = 'test'")
        for (fold,) in starts.select("fold").collect():
            then = label(known.where(F.col("fold") == fold).drop("fold"))
            trained = self.folds.where((F.col("fold") == fold) & (F.col("role") == "train"))
            out = out.unionByName(trained.join(then.select(*keys, "label"), keys))
        return materialize(out)

    @cached_property
    def _trained(self) -> tuple:
        return rm.train_folds(self.scaled, self.fold_labels, self.preset.features, self.preset.spec)

    @property
    def metrics(self) -> DataFrame:
        return self._trained[0]

    @property
    def models(self) -> dict:
        return self._trained[1]

    @cached_property
    def best(self):
        """The chosen fold's metrics; None if there are too few sessions to train any."""
        return rm.select_best_fold(self.metrics).first() if self.models else None

    @property
    def fold(self):
        """The chosen fold as a column, null if there is none."""
        return F.lit(None if self.best is None else int(self.best["fold"])).cast("int")

    def _labels(self, basic: DataFrame) -> DataFrame:
        kind = self.preset.labels
        if kind == "future":
            return self.job.future_labels()
        if kind == "two_sided":
            return self.job.two_sided_labels()
        iqr = shape.robust_spread(kept_samples(self.job.index), ["asset_id", "session_id"])
        return lab.label_iqr_exceedance(iqr.select("asset_id", "session_id", "iqr"))

    def scored(self) -> DataFrame:
        """Every session scaled with the best fold's scaler and scored; risk 0 if no fold could be trained."""
        if self.best is None:
            return self.features.withColumn("p", F.lit(0.0))
        names = self.preset.features
        return rm.positive_probability(self.models[int(self.best["fold"])],
                                       fo.apply_scaler(self.features, self.scaler(), names))

    def scaler(self) -> DataFrame:
        """The best fold's feature means and deviations."""
        return fo.fold_scaler(self.features, self.folds, self.preset.features, int(self.best["fold"]))

    def store(self, folder: str) -> None:
        """Write the best fold's network and scaler, and all folds' metrics, to a shared folder."""
        self.metrics.write.parquet(f"{folder}/fold_metrics")
        if self.best is not None:
            self.scaler().write.parquet(f"{folder}/scaler")
            self.models[int(self.best["fold"])].write().save(f"{folder}/network")

    def risk(self) -> DataFrame:
        if self._risk is None:
            # One row per session, read by every report: scored once.
            self._risk = materialize(self.scored().select("asset_id", "session_id", "mid_ts",
                                                          F.col("p").alias("risk")))
        return self._risk

    def alerts(self) -> DataFrame:
        return al.rolling_alert(self.risk())

    def gaussian_windows(self) -> DataFrame:
        future = self.labels if self.preset.labels == "future" else self.job.future_labels()
        return fc.gaussian_fault_window(al.first_alert(self.alerts()), fc.lead_time_stats(future))

    def feature_importance(self, repeats: int = 10, seed: int = 42) -> DataFrame:
        """Permutation importance of each feature on the best fold's test rows."""
        if self.best is None:
            return self.features.sparkSession.createDataFrame([], "feature string, mda double, mda_sd double, fold int")
        names = self.preset.features
        fold = int(self.best["fold"])
        test = (self.scaled.where((F.col("fold") == fold) & (F.col("role") == "test"))
                .join(self.labels.select("asset_id", "session_id", "label"),
                      ["asset_id", "session_id"])
                .withColumn("label", F.col("label").cast("double")))
        zcols = [f"z_{c}" for c in names]
        out = imp.permutation_importance(self.models[fold], test, zcols,
                                         ["asset_id", "session_id"], "label", repeats, seed)
        return (out.withColumn("feature", F.regexp_replace("channel", "^z_", ""))
                .select("feature", "mda", "mda_sd")
                .withColumn("fold", F.lit(fold)))


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold test metrics of the network trained on five expanding folds (preset G)."""
    return WarningRun(spark, data_dir, "G").metrics


def select_best_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fold kept for scoring: highest test recall, earliest on ties."""
    return rm.select_best_fold(WarningRun(spark, data_dir, "G").metrics)


def score_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class probability of every session under the chosen model."""
    return WarningRun(spark, data_dir, "G").risk()


def score_stored(folder: str, features: DataFrame, names: list[str]) -> DataFrame:
    """Risk of every session of features from a stored model, without training.

    A model whose training found too few sessions for a fold gives risk 0.
    """
    spark = features.sparkSession
    if spark.read.parquet(f"{folder}/fold_metrics").isEmpty():
        scored = features.withColumn("p", F.lit(0.0))
    else:
        scaled = fo.apply_scaler(features, spark.read.parquet(f"{folder}/scaler"), names)
        scored = rm.positive_probability(PipelineModel.load(f"{folder}/network"), scaled)
    return scored.select("asset_id", "session_id", "mid_ts", F.col("p").alias("risk"))


def score_new_sessions(spark: SparkSession, data_dir: str, cutoff: str = "2024-04-01 00:00:00") -> DataFrame:
    """Train on everything before cutoff, store the model, then score and alert on later sessions from it."""
    folder = scratch_folder(spark)
    WarningRun(spark, data_dir, "G", until=cutoff).store(folder)
    later = SessionJob(spark, data_dir).basic().where(F.col("mid_ts") >= F.lit(cutoff).cast("timestamp_ntz"))
    return al.rolling_alert(score_stored(folder, later, PRESETS["G"].features))


def risk_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permutation importance of the thirteen extended features (preset Y2)."""
    return WarningRun(spark, data_dir, "Y2").feature_importance()


def _daily_array(daily: DataFrame) -> DataFrame:
    return daily.groupBy("asset_id").agg(F.sort_array(F.collect_list(
        F.struct("day_offset", "date", "percent"))).alias("daily_probability"))


def early_warning_g(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset G: first alert, Gaussian window and daily probabilities per aircraft."""
    run = WarningRun(spark, data_dir, "G")
    windows = materialize(run.gaussian_windows())
    daily = _daily_array(fc.daily_failure_probability(windows))
    return (windows.drop("lo", "hi").join(daily, "asset_id", "left")
            .withColumn("preset", F.lit("G")).withColumn("fold", run.fold))


def early_warning_w(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset W: first alert and Gaussian window per aircraft."""
    run = WarningRun(spark, data_dir, "W")
    return (run.gaussian_windows().drop("lo", "hi")
            .withColumn("preset", F.lit("W")).withColumn("fold", run.fold))


def early_warning_y1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset Y1: alerts, flagged times, midpoint, daily risk, window from last session."""
    run = WarningRun(spark, data_dir, "Y1")
    alerts = run.alerts()
    flagged = al.flagged_times(alerts, run.labels).groupBy("asset_id").agg(
        F.sort_array(F.collect_list(F.struct("mid_ts", "kind", "session_id"))).alias("flagged"))
    daily = al.daily_risk(alerts).groupBy("asset_id").agg(F.sort_array(F.collect_list(
        F.struct("day", "mean_risk", "sessions", "flagged"))).alias("daily_risk"))
    counts = alerts.groupBy("asset_id").agg(F.count_if("alert").alias("alerts"),
                                            F.count(F.lit(1)).alias("sessions"))
    out = (counts.join(al.alert_midpoint(alerts, run.labels), "asset_id", "left")
           .join(fc.fixed_fault_window(alerts, "last_session"), "asset_id", "left")
           .join(flagged, "asset_id", "left").join(daily, "asset_id", "left"))
    return out.withColumn("preset", F.lit("Y1")).withColumn("fold", run.fold)


def early_warning_y2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preset Y2: alerts, fixed window after the first alert, feature importance."""
    run = WarningRun(spark, data_dir, "Y2")
    alerts = run.alerts()
    counts = alerts.groupBy("asset_id").agg(F.count_if("alert").alias("alerts"),
                                            F.count(F.lit(1)).alias("sessions"))
    importance = run.feature_importance().collect()
    ranked = [r["feature"] for r in sorted(importance, key=lambda r: (-r["mda"], r["feature"]))]
    out = counts.join(fc.fixed_fault_window(alerts, "first_alert"), "asset_id", "left")
    return (out.withColumn("feature_ranking", F.array(*[F.lit(f) for f in ranked]).cast("array<string>"))
            .withColumn("preset", F.lit("Y2")).withColumn("fold", run.fold))
