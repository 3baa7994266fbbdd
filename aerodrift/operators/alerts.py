"""Alerts from a per-session risk score, and their per-aircraft summaries.

All windows here run over one row per session, never over samples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.functions.timecols import micros_between

KEYS = ["asset_id", "session_id"]


def stand_in_risk(features: DataFrame) -> DataFrame:
    """risk = std / (max std over the asset's sessions), 0 when that max is 0.

    A deterministic score that lets the alert and forecast steps run and be
    checked without a trained model.
    """
    mx = F.max("std").over(Window.partitionBy("asset_id"))
    return features.select(*KEYS, "mid_ts",
                           F.when(mx > 0, F.col("std") / mx).otherwise(F.lit(0.0)).alias("risk"))


def rolling_alert(risk: DataFrame, rows: int = 120, threshold: float = 0.45) -> DataFrame:
    """smooth = mean risk over this and up to rows-1 earlier sessions; alert above threshold."""
    w = Window.partitionBy("asset_id").orderBy("session_id").rowsBetween(-(rows - 1), 0)
    return (risk.withColumn("smooth", F.avg("risk").over(w))
            .withColumn("alert", F.col("smooth") > threshold)
            .select(*KEYS, "mid_ts", "risk", "smooth", "alert"))


def first_alert(alerts: DataFrame) -> DataFrame:
    """Per asset with sessions: earliest alerting mid_ts (or NULL) and alert count."""
    return (alerts.groupBy("asset_id")
            .agg(F.min(F.when(F.col("alert"), F.col("mid_ts"))).alias("first_alert"),
                 F.count_if(F.col("alert")).alias("alerts")))


def _halfway(lo, hi):
    return F.timestamp_add("MICROSECOND", F.floor(micros_between(lo, hi) / 2).cast("long"), lo)


def alert_midpoint(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Halfway between first and last alert, else first and last positive label."""
    a = (alerts.groupBy("asset_id")
         .agg(F.min(F.when(F.col("alert"), F.col("mid_ts"))).alias("_a0"),
              F.max(F.when(F.col("alert"), F.col("mid_ts"))).alias("_a1")))
    lab = (labels.groupBy("asset_id")
           .agg(F.min(F.when(F.col("label") == 1, F.col("mid_ts"))).alias("_l0"),
                F.max(F.when(F.col("label") == 1, F.col("mid_ts"))).alias("_l1")))
    j = a.join(lab, "asset_id", "left")
    midpoint = (F.when(F.col("_a0").isNotNull(), _halfway(F.col("_a0"), F.col("_a1")))
                .when(F.col("_l0").isNotNull(), _halfway(F.col("_l0"), F.col("_l1"))))
    source = (F.when(F.col("_a0").isNotNull(), F.lit("alert"))
              .when(F.col("_l0").isNotNull(), F.lit("label")).otherwise(F.lit("none")))
    return j.select("asset_id", midpoint.alias("midpoint"), source.alias("source"))


def flagged_times(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Midpoints of alerting sessions (kind 'alert') and positive ones ('label')."""
    a = alerts.where(F.col("alert")).select(*KEYS, F.lit("alert").alias("kind"), "mid_ts")
    lab = labels.where(F.col("label") == 1).select(*KEYS, F.lit("label").alias("kind"), "mid_ts")
    return a.unionByName(lab)


def daily_risk(alerts: DataFrame, threshold: float = 0.45) -> DataFrame:
    """Mean risk per asset and calendar day, every day from first to last session day."""
    per_day = (alerts.withColumn("day", F.to_date("mid_ts"))
               .groupBy("asset_id", "day")
               .agg(F.avg("risk").alias("mean_risk"), F.count(F.lit(1)).alias("sessions")))
    span = per_day.groupBy("asset_id").agg(F.min("day").alias("_d0"), F.max("day").alias("_d1"))
    days = span.select("asset_id", F.explode(F.sequence("_d0", "_d1")).alias("day"))
    out = days.join(per_day, ["asset_id", "day"], "left")
    return out.select("asset_id", "day", "mean_risk",
                      F.coalesce(F.col("sessions"), F.lit(0)).cast("long").alias("sessions"),
                      F.coalesce(F.col("mean_risk") > threshold, F.lit(False)).alias("flagged"))
