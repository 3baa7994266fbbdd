"""Expanding time-ordered folds and per-fold feature scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.operators.ordering import global_positions


def time_series_folds(sessions: DataFrame, splits: int = 5) -> DataFrame:
    """Assign each asset's sessions (positions by session_id) to expanding folds.

    With n sessions and t = n div (splits + 1), fold i tests positions
    [n - (splits - i) t, n - (splits - i) t + t) and trains on every earlier
    position.  Assets with fewer than splits + 1 sessions get no folds.
    """
    w = Window.partitionBy("asset_id")
    s = (sessions.select("asset_id", "session_id")
         .withColumn("_n", F.count(F.lit(1)).over(w))
         .withColumn("_pos", F.row_number().over(w.orderBy("session_id")) - 1)
         .where(F.col("_n") >= splits + 1))
    t = F.floor(F.col("_n") / (splits + 1))
    s = s.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
    start = F.col("_n") - (splits - F.col("fold")) * t
    role = (F.when(F.col("_pos") < start, F.lit("train"))
            .when(F.col("_pos") < start + t, F.lit("test")))
    return (s.withColumn("role", role).where(F.col("role").isNotNull())
            .select("asset_id", F.col("fold").cast("int").alias("fold"), "session_id", "role"))


def fleet_time_series_folds(sessions: DataFrame, splits: int = 5) -> DataFrame:
    """Expanding folds over the whole fleet's sessions in time order.

    Every aircraft takes part, whatever its number of sessions.  The
    fleet-wide position comes from global_positions, so no task holds the
    whole session table.

    A session's label may look at days after it.  Where `sessions` says in
    `settled_ts` when its features and label are settled, a fold trains only on
    sessions settled before its test period starts, so that nothing recorded
    later reaches its training rows.
    """
    known = ["settled_ts"] if "settled_ts" in sessions.columns else []
    s = global_positions(sessions.select("asset_id", "session_id", "mid_ts", *known),
                         ["mid_ts", "asset_id", "session_id"])
    s = s.where(F.col("_n") >= splits + 1)
    t = F.floor(F.col("_n") / (splits + 1))
    s = s.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
    start = F.col("_n") - (splits - F.col("fold")) * t
    role = (F.when(F.col("_pos") < start, F.lit("train"))
            .when(F.col("_pos") < start + t, F.lit("test")))
    s = s.withColumn("role", role).withColumn("fold", F.col("fold").cast("int")).where(F.col("role").isNotNull())
    if known:
        s = (s.join(F.broadcast(period_starts(s)), "fold")
             .where((F.col("role") == "test") | (F.col("settled_ts") < F.col("test_start"))))
    return s.select("asset_id", "fold", "session_id", "role")


def period_starts(sessions: DataFrame) -> DataFrame:
    """fold and test_start, the earliest midpoint of its test sessions: one row per fold."""
    return sessions.where(F.col("role") == "test").groupBy("fold").agg(F.min("mid_ts").alias("test_start"))


def standardize(features: DataFrame, folds: DataFrame, names: list[str],
                by_asset: bool = True) -> DataFrame:
    """z_f = (f - mean) / std with the fold's train-row mean and population std.

    A zero std divides by 1; a NULL result becomes 0.  Statistics are per
    asset and fold, so no fold sees its own test rows.
    """
    j = folds.join(features.select("asset_id", "session_id", *names), ["asset_id", "session_id"])
    train = j.where(F.col("role") == "train")
    group = ["asset_id", "fold"] if by_asset else ["fold"]
    stats = train.groupBy(*group).agg(
        *[F.avg(c).alias(f"_m_{c}") for c in names],
        *[F.stddev_pop(c).alias(f"_s_{c}") for c in names])
    out = j.join(stats, group, "left")
    zs = []
    for c in names:
        sd = F.col(f"_s_{c}")
        z = (F.col(c) - F.col(f"_m_{c}")) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        zs.append(F.coalesce(z, F.lit(0.0)).alias(f"z_{c}"))
    return out.select("asset_id", "fold", "session_id", "role", *zs)


def fold_scaler(features: DataFrame, folds: DataFrame, names: list[str], fold: int) -> DataFrame:
    """One row: mean and population std of each feature over the fold's training rows."""
    train = (folds.where((F.col("fold") == fold) & (F.col("role") == "train"))
             .join(features.select("asset_id", "session_id", *names), ["asset_id", "session_id"]))
    return train.agg(*[F.avg(c).alias(f"_m_{c}") for c in names],
                     *[F.stddev_pop(c).alias(f"_s_{c}") for c in names])


def apply_scaler(features: DataFrame, scaler: DataFrame, names: list[str]) -> DataFrame:
    """Add z_ features scaled with the scaler's one row; a zero std divides by 1, NULL becomes 0."""
    p = scaler.first()
    zs = [F.coalesce((F.col(c) - F.lit(p[f"_m_{c}"])) / F.lit(p[f"_s_{c}"] or 1.0), F.lit(0.0)).alias(f"z_{c}")
          for c in names]
    return features.select("*", *zs)
