"""Session labels: heuristic volatility labels and labels from the fault log.

The heuristic labels compare a session's spread with the spread of the
aircraft's samples in a later (and, for the two-sided label, an earlier)
horizon and with a high percentile of all the aircraft's values.  Labels
from the fault log use recorded defects instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.functions.timecols import SECONDS_PER_DAY, add_seconds
from aerodrift.session import materialize

KEYS = ["asset_id", "session_id"]
#: Values that asset_percentile counts one by one, and the steps of its histograms.
MOST_COUNTED = 10_000
STEPS = 100


def asset_percentile(timeline: DataFrame, p: float = 0.8, keys: tuple[str, ...] = ("asset_id",)) -> DataFrame:
    """Exact p-quantile (linear interpolation) of each asset's values, and n.

    Only values in a range around the quantile are counted one by one.  While
    that range holds more than MOST_COUNTED of them, an equal-depth histogram of
    it gives a range a fraction as deep.  So an asset costs a fixed amount of
    memory, however many values it has and however they are spread.
    """
    keys = list(keys)
    rows = materialize(timeline.select(*keys, "value"))
    place = p * (F.col("_inside") - 1)
    spans = materialize(
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count("value").alias("_inside"),
                                F.min("value").alias("lo"), F.max("value").alias("hi"))
        .withColumns({"_low": F.floor(place), "_high": F.ceil(place), "_share": place - F.floor(place),
                      "_below": F.lit(0).cast("long"), "_between": F.col("_inside")}))
    while not spans.where(F.col("_between") > MOST_COUNTED).isEmpty():
        spans = materialize(_narrowed(rows, spans, keys))
    ranked = Window.partitionBy(*keys).orderBy("value")
    counted = (rows.join(spans.drop("n"), keys).where(F.col("value").between(F.col("lo"), F.col("hi")))
               .groupBy(*keys, "value", "_low", "_high", "_below").agg(F.count(F.lit(1)).alias("_rows"))
               .withColumn("_up_to", F.col("_below") + F.sum("_rows").over(ranked)))
    at = lambda rank: F.min(F.when(F.col("_up_to") > F.col(rank), F.col("value")))
    found = counted.groupBy(*keys).agg(at("_low").alias("_v"), at("_high").alias("_w"))
    return (spans.join(found, keys, "left")
            .select(*keys, (F.col("_v") + F.col("_share") * (F.col("_w") - F.col("_v"))).alias("value"), "n"))


def _narrowed(rows: DataFrame, spans: DataFrame, keys: list[str]) -> DataFrame:
    """Each range that is too deep cut to the histogram steps around its ranks, and counted anew."""
    wide = rows.join(spans.where(F.col("_between") > MOST_COUNTED).select(*keys, "lo", "hi"), keys)
    steps = wide.where(F.col("value").between(F.col("lo"), F.col("hi"))).groupBy(*keys).agg(
        F.percentile_approx("value", [k / STEPS for k in range(STEPS + 1)], 10 * STEPS).alias("_steps"))
    # One step further out on both sides allows for the histogram's error, a tenth of a step.
    step = lambda rank: (F.col(rank) - F.col("_below")) / F.col("_inside") * STEPS
    first, last = F.floor(step("_low")).cast("int") - 1, F.ceil(step("_high")).cast("int") + 1
    cut = spans.join(steps, keys, "left").withColumns({
        "lo": F.when(F.col("_steps").isNull() | (first <= 0), F.col("lo")).otherwise(F.get("_steps", first)),
        "hi": F.when(F.col("_steps").isNull() | (last >= STEPS), F.col("hi")).otherwise(F.get("_steps", last))})
    # Frequent values at both ends can keep a range as it is; what lies between them is then counted as it is.
    cut = cut.join(spans.select(*keys, F.col("lo").alias("_lo"), F.col("hi").alias("_hi")), keys)
    cut = cut.withColumn("_stays", (F.col("lo") == F.col("_lo")) & (F.col("hi") == F.col("_hi")))
    cut = cut.drop("_steps", "_below", "_inside", "_between", "_lo", "_hi")
    value, lo, hi = F.col("value"), F.col("lo"), F.col("hi")
    counts = rows.join(cut.select(*keys, "lo", "hi"), keys).groupBy(*keys).agg(
        F.count_if(value < lo).alias("_below"), F.count_if(value.between(lo, hi)).alias("_inside"),
        F.count_if((value > lo) & (value < hi)).alias("_between"))
    return (cut.join(counts, keys, "left")
            .withColumn("_between", F.when(F.col("_stays"), 0).otherwise(F.col("_between"))).select(spans.columns))


def approx_asset_percentile(timeline: DataFrame, p: float = 0.8, accuracy: int = 10_000) -> DataFrame:
    """Approximate p-quantile per asset (rank error about 1/accuracy), exact n."""
    return (timeline.groupBy("asset_id")
            .agg(F.percentile_approx("value", p, accuracy).alias("value"),
                 F.count(F.lit(1)).alias("n")))


def label_future_volatility(features: DataFrame, horizons: DataFrame,
                            percentile: DataFrame) -> DataFrame:
    """1 when the future horizon's std beats both the session std and the percentile."""
    fut = horizons.where(F.col("horizon") == "future").select(
        *KEYS, F.col("std").alias("future_std"), F.col("first_ts").alias("_first"))
    j = (features.select(*KEYS, "mid_ts", "std").join(fut, KEYS, "left")
         .join(percentile.select("asset_id", F.col("value").alias("_q")),
               "asset_id", "left"))
    hit = (F.col("future_std") > F.col("std")) & (F.col("future_std") > F.col("_q"))
    label = F.when(hit, 1).otherwise(0)
    return j.select(*KEYS, "mid_ts", "future_std", label.alias("label"),
                    F.when(hit, F.col("_first")).alias("fault_ts"))


def label_two_sided(features: DataFrame, horizons: DataFrame, percentile: DataFrame,
                    factor: float = 1.2) -> DataFrame:
    """1 when the future or the past horizon's std beats factor * std and the percentile."""
    j = (horizons.select(*KEYS, "std").withColumnRenamed("std", "h_std")
         .join(features.select(*KEYS, "mid_ts", "std"), KEYS)
         .join(percentile.select("asset_id", F.col("value").alias("_q")),
               "asset_id", "left"))
    hit = (F.col("h_std") > factor * F.col("std")) & (F.col("h_std") > F.col("_q"))
    agg = j.groupBy(*KEYS, "mid_ts").agg(F.bool_or(F.coalesce(hit, F.lit(False))).alias("_hit"))
    return agg.select(*KEYS, "mid_ts", F.when(F.col("_hit"), 1).otherwise(0).alias("label"))


def label_iqr_exceedance(features: DataFrame, history: int = 30, p: float = 0.8) -> DataFrame:
    """1 when iqr exceeds the p-quantile of the previous `history` sessions' iqr."""
    w = Window.partitionBy("asset_id").orderBy("session_id").rowsBetween(-history, -1)
    threshold = F.when(F.count("iqr").over(w) >= history, F.percentile("iqr", p).over(w))
    out = features.select(*KEYS, "iqr").withColumn("threshold", threshold)
    label = F.when(F.col("iqr") > F.col("threshold"), 1).otherwise(0)
    return out.select(*KEYS, "iqr", "threshold", label.alias("label"))


def label_from_fault_log(sessions: DataFrame, faults: DataFrame, horizon_days: int = 6) -> DataFrame:
    """Faults of the aircraft with mid_ts <= fault_ts <= mid_ts + horizon_days.

    Each fault is spread over the calendar days its matching midpoints can
    fall on, so the join is on (asset_id, day) and never pairs a fault with
    all of its aircraft's sessions.
    """
    f = faults.where(F.col("fault_ts").isNotNull()).select("asset_id", "fault_ts")
    f = f.withColumn("_day", F.explode(F.sequence(
        F.to_date(add_seconds(F.col("fault_ts"), -horizon_days * SECONDS_PER_DAY)),
        F.to_date(F.col("fault_ts")))))
    s = sessions.select(*KEYS, "mid_ts").withColumn("_day", F.to_date("mid_ts"))
    hits = (s.join(f, ["asset_id", "_day"])
            .where((F.col("fault_ts") >= F.col("mid_ts"))
                   & (F.col("fault_ts") <= add_seconds(F.col("mid_ts"), horizon_days * SECONDS_PER_DAY)))
            .groupBy(*KEYS).agg(F.count(F.lit(1)).cast("int").alias("faults"),
                                F.min("fault_ts").alias("fault_ts")))
    out = sessions.select(*KEYS, "mid_ts").join(hits, KEYS, "left")
    faults_n = F.coalesce(F.col("faults"), F.lit(0))
    return out.select(*KEYS, "mid_ts", faults_n.alias("faults"),
                      F.when(faults_n > 0, 1).otherwise(0).alias("label"), "fault_ts")


def samples_around_fault(samples: DataFrame, faults: DataFrame, before_s: int = 1800,
                         after_s: int = 600, width: int = 3600) -> DataFrame:
    """Samples from before_s seconds before to after_s after each fault, inclusive.

    `samples` must carry the chunk index of width `width`; each fault is
    joined with the (at most few) chunks its window touches.
    """
    from aerodrift.functions.timecols import chunk_of, seconds_between
    f = (faults.where(F.col("fault_ts").isNotNull())
         .select("fault_id", "asset_id", "fault_ts",
                 add_seconds(F.col("fault_ts"), -before_s).alias("_lo"),
                 add_seconds(F.col("fault_ts"), after_s).alias("_hi")))
    f = f.withColumn("chunk", F.explode(F.sequence(chunk_of(F.col("_lo"), width),
                                                  chunk_of(F.col("_hi"), width))))
    j = (samples.join(f, ["asset_id", "chunk"])
         .where(F.col("ts").between(F.col("_lo"), F.col("_hi"))))
    return j.select("fault_id", "asset_id", "flight_id", "row_idx", "ts",
                    seconds_between(F.col("fault_ts"), F.col("ts")).alias("offset_s"), "value")
