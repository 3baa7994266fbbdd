"""Per-session features for the early-warning models."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.functions.timecols import seconds_between
from aerodrift.operators import spectral
from aerodrift.operators.sessions import KEYS, SessionIndex, kept_samples, session_summary
from aerodrift.session import materialize

BASIC = ["mean", "std", "max", "min", "amplitude", "duration_h", "tail_std", "std_ratio",
         "skewness"]
EXTENDED = ["mean", "std", "iqr", "mad", "max", "min", "amplitude", "duration_h", "autocorr",
            "slope", "dominant_bin", "energy", "peaks"]


def with_std_ratio(sessions: DataFrame, eps: float = 1e-6) -> DataFrame:
    """std / (mean std of all earlier sessions of the asset + eps); 0 mean first.

    The window runs over one row per session.
    """
    w = Window.partitionBy("asset_id").orderBy("session_id")
    history = F.coalesce(F.avg("std").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return sessions.withColumn("std_ratio", F.col("std") / (history + eps))


def basic_features(index: SessionIndex, tail_rows: int = 1, eps: float = 1e-6) -> DataFrame:
    """Nine features per kept session, plus mid_ts."""
    s = with_std_ratio(session_summary(index, tail_rows), eps)
    return s.select(*KEYS, "mid_ts", *BASIC)


def ewma_std(features: DataFrame, alpha: float = 0.3) -> DataFrame:
    """EWMA of earlier sessions' std, seeded with the first; 0 for session 0.

    Terms older than m sessions weigh less than 1e-17 and are left out, so
    each session reads a bounded frame of at most m earlier rows.
    """
    m = int(math.ceil(math.log(1e-17) / math.log(1 - alpha))) + 1 if alpha < 1 else 1
    w = Window.partitionBy("asset_id").orderBy("session_id").rowsBetween(-m, -1)
    hist = F.collect_list("std").over(w)
    e = F.aggregate(F.slice(hist, 2, m), hist[0], lambda acc, v: alpha * v + (1 - alpha) * acc)
    return features.select(*KEYS, "std", F.when(F.size(hist) == 0, F.lit(0.0))
                           .otherwise(e).alias("ewma"))


def extended_features(index: SessionIndex) -> DataFrame:
    """Thirteen time-domain and spectral features per kept session.

    The stored session samples are read three times: for moments and
    quantiles, for what builds on these (deviations from the median, peaks
    above the mean), and for the spectrum.  Definitions as in operators.shape.
    """
    s = materialize(kept_samples(index).select(*KEYS, "pos", "s_n", "ts", "value"))
    x, n, total, squares = F.col("value"), F.count("value"), F.sum("value"), F.sum(F.col("value") * F.col("value"))
    base = s.groupBy(*KEYS).agg(
        F.max(F.when(F.col("pos") == F.floor(F.col("s_n") / 2), F.col("ts"))).alias("mid_ts"),
        F.avg(x).alias("mean"), F.stddev_pop(x).alias("std"), F.max(x).alias("max"), F.min(x).alias("min"),
        (F.max(x) - F.min(x)).alias("amplitude"),
        (seconds_between(F.min("ts"), F.max("ts")) / 3600.0).alias("duration_h"),
        F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"),
        ((total * total + squares) / (2 * n)).alias("autocorr"),
        F.regr_slope(x, F.col("pos").cast("double")).alias("slope"), (n * squares).alias("energy"))

    w = Window.partitionBy(*KEYS).orderBy("pos")
    # A run of equal values is a peak if it was entered by a rise and is left by a fall.
    step = F.when(x != F.lag(x).over(w), x > F.lag(x).over(w))
    steps = (s.join(base.select(*KEYS, F.col("mean").alias("_mean"), F.col("_q")[1].alias("_median")), KEYS)
             .withColumns({"_step": step, "_falls": F.lead(x).over(w) < x}))
    risen = F.last("_step", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    around = steps.withColumn("_risen", risen).groupBy(*KEYS).agg(
        F.percentile(F.abs(x - F.col("_median")), 0.5).alias("mad"),
        F.count_if(F.col("_risen") & F.col("_falls") & (x >= F.col("_mean"))).cast("int").alias("peaks"))

    dominant = spectral.dominant_frequency(s, KEYS, order_col="pos")
    return (base.withColumn("iqr", F.col("_q")[2] - F.col("_q")[0])
            .join(around, KEYS).join(dominant, KEYS).select(*KEYS, "mid_ts", *EXTENDED))
