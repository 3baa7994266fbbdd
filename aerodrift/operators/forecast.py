"""Failure-window forecasts from alerts and historical lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.functions.normal import normal_cdf
from aerodrift.functions.timecols import SECONDS_PER_DAY, add_days, seconds_between


def lead_time_stats(labels: DataFrame, min_events: int = 5, default_mu: float = 6.0,
                    default_sigma: float = 2.0) -> DataFrame:
    """Mean and population std of whole days from positive sessions to their fault.

    With fewer than min_events positives an asset gets (default_mu,
    default_sigma).  Assets without positives appear with events 0.
    """
    lead = F.floor(seconds_between(F.col("mid_ts"), F.col("fault_ts")) / SECONDS_PER_DAY)
    pos = F.col("label") == 1
    agg = (labels.groupBy("asset_id")
           .agg(F.count_if(pos).cast("int").alias("events"),
                F.avg(F.when(pos, lead)).alias("_mu"),
                F.stddev_pop(F.when(pos, lead)).alias("_sigma")))
    enough = F.col("events") >= min_events
    return agg.select("asset_id",
                      F.when(enough, F.col("_mu")).otherwise(F.lit(default_mu)).alias("mu"),
                      F.when(enough, F.col("_sigma")).otherwise(F.lit(default_sigma)).alias("sigma"),
                      "events")


def fixed_fault_window(alerts: DataFrame, anchor: str = "first_alert", lead_days: int = 6,
                       span_days: int = 3) -> DataFrame:
    """[anchor + lead_days, anchor + lead_days + span_days] per asset with sessions."""
    if anchor == "first_alert":
        a = F.min(F.when(F.col("alert"), F.col("mid_ts")))
    elif anchor == "last_session":
        a = F.max("mid_ts")
    else:
        raise ValueError(f"unknown anchor {anchor!r}")
    out = alerts.groupBy("asset_id").agg(a.alias("anchor_ts"))
    return out.select("asset_id", "anchor_ts",
                      add_days(F.col("anchor_ts"), lead_days).alias("window_start"),
                      add_days(F.col("anchor_ts"), lead_days + span_days).alias("window_end"))


def gaussian_fault_window(first: DataFrame, lead: DataFrame) -> DataFrame:
    """Window of days mu +- 2 sigma after the first alert, with its coverage.

    lo = max(0, mu - 2 sigma), hi = mu + 2 sigma; the window runs from
    floor(lo) to floor(hi) days after the first alert and its probability is
    Phi(2) - Phi((lo - mu) / sigma).  A zero sigma is a point mass: one day,
    floor(mu), probability 1.  No alert gives no window and probability 0.
    """
    j = first.select("asset_id", "first_alert").join(lead, "asset_id", "left")
    mu, sigma = F.col("mu"), F.col("sigma")
    point = sigma == 0
    lo = F.greatest(F.lit(0.0), mu - 2 * sigma)
    hi = mu + 2 * sigma
    alert = F.col("first_alert").isNotNull()
    first_day = F.when(alert, F.when(point, F.floor(mu)).otherwise(F.floor(lo))).cast("int")
    last_day = F.when(alert, F.when(point, F.floor(mu)).otherwise(F.floor(hi))).cast("int")
    prob = F.when(~alert, F.lit(0.0)).when(point, F.lit(1.0)).otherwise(
        normal_cdf(F.lit(2.0)) - normal_cdf((lo - mu) / sigma))
    out = (j.withColumn("first_day", first_day).withColumn("last_day", last_day)
           .withColumn("probability", prob)
           .withColumn("lo", lo).withColumn("hi", hi))
    return out.select("asset_id", "first_alert", "mu", "sigma", "events", "first_day", "last_day",
                      add_days(F.col("first_alert"), F.col("first_day")).alias("window_start"),
                      add_days(F.col("first_alert"), F.col("last_day")).alias("window_end"),
                      "probability", "lo", "hi")


def daily_failure_probability(windows: DataFrame) -> DataFrame:
    """Normal density over the window's days, rescaled to its probability, in percent.

    Days are first_day + i for i < floor(hi - lo + 1); a zero sigma gives the
    single day floor(mu) at 100 percent.
    """
    w = windows.where(F.col("first_alert").isNotNull())
    count = F.when(F.col("sigma") == 0, F.lit(1)).otherwise(
        F.floor(F.col("hi") - F.col("lo") + 1).cast("int"))
    w = w.withColumn("_cnt", count).where(F.col("_cnt") >= 1)
    days = w.withColumn("day_offset", F.explode(F.sequence(
        F.col("first_day"), F.col("first_day") + F.col("_cnt") - 1)))
    dens = F.when(F.col("sigma") == 0, F.lit(1.0)).otherwise(
        F.exp(-F.pow((F.col("day_offset") - F.col("mu")) / F.col("sigma"), 2) / 2))
    days = days.withColumn("_w", dens)
    total = F.sum("_w").over(Window.partitionBy("asset_id"))
    prob = F.when(F.col("sigma") == 0, F.lit(1.0)).otherwise(F.col("probability"))
    return days.select("asset_id", F.col("day_offset").cast("int").alias("day_offset"),
                       F.date_add(F.to_date("first_alert"), F.col("day_offset")).alias("date"),
                       (100 * prob * F.col("_w") / total).alias("percent"))


def warning_report(windows: DataFrame) -> DataFrame:
    """One readable line per asset: alert, window, percentage and events, or no signal."""
    alert = F.col("first_alert").isNotNull()
    percent = F.round(100 * F.col("probability"), 2)
    message = F.when(alert, F.format_string(
        "warning: first alert %s; failure expected between %s and %s (%.2f%% window coverage, "
        "%d past events)", F.date_format("first_alert", "yyyy-MM-dd HH:mm:ss"),
        F.date_format("window_start", "yyyy-MM-dd"), F.date_format("window_end", "yyyy-MM-dd"),
        percent, F.coalesce(F.col("events"), F.lit(0)))).otherwise(F.lit("no signal"))
    return windows.select("asset_id",
                          F.when(alert, F.lit("warning")).otherwise(F.lit("no signal")).alias("status"),
                          "first_alert", F.to_date("window_start").alias("window_from"),
                          F.to_date("window_end").alias("window_to"), percent.alias("percent"),
                          "events", message.alias("message"))

