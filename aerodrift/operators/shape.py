"""Shape statistics of a signal per group (a flight or a session).

Each takes the grouping keys, the ordering column and the value column.
Aggregates are algebraic (partial aggregation before the shuffle) except the
exact quantiles, which Spark keeps as value-count maps per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def robust_spread(df: DataFrame, keys: list[str], value_col: str = "value") -> DataFrame:
    """iqr = q75 - q25 and mad = median |x - median|, linear interpolation.

    The quartiles come from a window over the group, so its rows are read once
    and joined to nothing.  Groups with a NULL key are left out.
    """
    x = F.col(value_col)
    q = F.percentile(x, [0.25, 0.5, 0.75]).over(Window.partitionBy(*keys))
    for key in keys:
        df = df.where(F.col(key).isNotNull())
    return (df.select(*keys, x.alias("_x"), q.alias("_q"))
            .select(*keys, "_x", (F.col("_q")[2] - F.col("_q")[0]).alias("_iqr"), F.col("_q")[1].alias("_med"))
            .groupBy(*keys).agg(F.first("_iqr").alias("iqr"),
                                F.percentile(F.abs(F.col("_x") - F.col("_med")), 0.5).alias("mad")))


def mean_autocorrelation(df: DataFrame, keys: list[str], value_col: str = "value") -> DataFrame:
    """Mean over lags 0..n-1 of the raw autocorrelation sum_t x_t x_(t+l).

    Summing r(l) over all lags counts every pair once plus the diagonal
    again, so the mean is ((sum x)^2 + sum x^2) / (2n): no pairs are formed.
    """
    x = F.col(value_col)
    return (df.groupBy(*keys)
            .agg(F.sum(x).alias("_s"), F.sum(x * x).alias("_s2"), F.count(x).alias("_n"))
            .select(*keys, ((F.col("_s") * F.col("_s") + F.col("_s2")) / (2 * F.col("_n")))
                    .alias("autocorr")))


def positions(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Adds _pos, the 0-based position in order_col order within the group."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    return df.withColumn("_pos", (F.row_number().over(w) - 1).cast("double"))


def trend_slope(df: DataFrame, keys: list[str], order_col: str = "row_idx",
                value_col: str = "value", pos_col: str | None = None) -> DataFrame:
    """Least-squares slope of the value against sample position (NULL if n < 2)."""
    if pos_col is None:
        df = positions(df, keys, order_col)
        pos_col = "_pos"
    return (df.groupBy(*keys)
            .agg(F.regr_slope(F.col(value_col), F.col(pos_col).cast("double")).alias("slope")))


def spectral_energy(df: DataFrame, keys: list[str], value_col: str = "value") -> DataFrame:
    """Sum of squared DFT magnitudes over all bins, n * sum x^2 by Parseval."""
    x = F.col(value_col)
    return df.groupBy(*keys).agg((F.count(x) * F.sum(x * x)).alias("energy"))


def peak_count(df: DataFrame, keys: list[str], order_col: str = "row_idx",
               value_col: str = "value") -> DataFrame:
    """Local maxima at or above the group mean; a plateau counts once.

    Equal consecutive samples collapse into runs; a run is a peak when both
    neighbouring runs exist and are strictly lower, so runs touching either
    end never count.
    """
    x = F.col(value_col)
    w = Window.partitionBy(*keys).orderBy(order_col)
    prev = F.lag(x).over(w)
    marked = (df.withColumn("_mean", F.avg(x).over(Window.partitionBy(*keys)))
              .withColumn("_start", (prev.isNull() | (x != prev)).cast("int")))
    marked = marked.withColumn("_run", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = marked.groupBy(*keys, "_run").agg(F.first(x).alias("_v"), F.first("_mean").alias("_mean"))
    wr = Window.partitionBy(*keys).orderBy("_run")
    is_peak = ((F.col("_v") > F.lag("_v").over(wr)) & (F.col("_v") > F.lead("_v").over(wr))
               & (F.col("_v") >= F.col("_mean")))
    return (runs.withColumn("_peak", is_peak)
            .groupBy(*keys).agg(F.count_if(F.col("_peak")).cast("int").alias("peaks")))


def difference(df: DataFrame, keys: list[str], order_col: str = "row_idx",
               value_col: str = "value", order: int = 1) -> DataFrame:
    """Repeated first difference in order_col order; NULL where undefined."""
    w = Window.partitionBy(*keys).orderBy(order_col)
    out = df.withColumn("diff", F.col(value_col))
    for _ in range(order):
        out = out.withColumn("diff", F.col("diff") - F.lag("diff").over(w))
    return out


def zscore(df: DataFrame, keys: list[str], value_col: str = "value", truncate: bool = True) -> DataFrame:
    """(y - mean y) / population std y per group, y = x truncated toward zero."""
    y = F.col(value_col).cast("long").cast("double") if truncate else F.col(value_col)
    w = Window.partitionBy(*keys)
    std = F.stddev_pop(y).over(w)
    z = F.when(std != 0, (y - F.avg(y).over(w)) / std)
    return df.withColumn("z", z)
