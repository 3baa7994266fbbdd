"""Condition indicators of a signal as Spark aggregate expressions.

All fourteen indicators are computed in one aggregation from algebraic
partial aggregates, so a group's samples are never collected.  Divisions go
through try_divide: a zero denominator gives NULL, as do statistics that are
undefined for a single row or a constant group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INDICATORS = [
    "mean", "variance", "std_dev", "peak_to_peak", "rms", "smr", "cv", "skewness",
    "kurtosis", "kurtosis_factor", "crest_factor", "margin_factor", "impulse_factor",
    "shape_factor",
]


def indicator_partials(x: Column) -> list[Column]:
    """Aggregates from which every indicator is derived (see finish_indicators)."""
    return [
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.var_samp(x).alias("variance"),
        F.stddev_samp(x).alias("std_dev"),
        F.max(x).alias("_max"),
        F.min(x).alias("_min"),
        F.avg(x * x).alias("_ms"),
        F.avg(F.sqrt(F.abs(x))).alias("_msr"),
        F.avg(F.abs(x)).alias("_mabs"),
        F.skewness(x).alias("skewness"),
        F.kurtosis(x).alias("kurtosis"),
    ]


def finish_indicators(df: DataFrame) -> DataFrame:
    """Derive the remaining indicators from indicator_partials' columns.

    smr is the square of the mean square root of |x|.  kurtosis_factor is the
    fourth central moment over the sample std to the fourth, that is
    (kurtosis + 3) * ((n - 1) / n)^2.  The crest, margin and impulse factors
    divide max(x) (not max |x|) by rms, smr and mean |x|.
    """
    n = F.col("n").cast("double")
    rms = F.sqrt(F.col("_ms"))
    smr = F.pow(F.col("_msr"), 2)
    out = (df
           .withColumn("peak_to_peak", F.col("_max") - F.col("_min"))
           .withColumn("rms", rms)
           .withColumn("smr", smr)
           .withColumn("cv", F.try_divide(F.col("std_dev"), F.col("mean")))
           .withColumn("kurtosis_factor",
                       (F.col("kurtosis") + 3) * F.pow(F.try_divide(n - 1, n), 2))
           .withColumn("crest_factor", F.try_divide(F.col("_max"), F.col("rms")))
           .withColumn("margin_factor", F.try_divide(F.col("_max"), F.col("smr")))
           .withColumn("impulse_factor", F.try_divide(F.col("_max"), F.col("_mabs")))
           .withColumn("shape_factor", F.try_divide(F.col("rms"), F.col("_mabs"))))
    return out.drop("_max", "_min", "_ms", "_msr", "_mabs")


def disagreement(capt: str, fo: str, fill: str = "zero") -> Column:
    """Signed captain minus first-officer value; fill "zero" reads a missing second value as 0, "none" as none."""
    return F.col(capt) - (F.coalesce(F.col(fo), F.lit(0.0)) if fill == "zero" else F.col(fo))
