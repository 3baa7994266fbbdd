"""Jobs over the stored cruise extracts, per flight and per aircraft.

They answer "how does the captain/first-officer airspeed disagreement behave
in each cruise, and which flights drift outside their aircraft's normal
range?": the repaired timeline, block and whole-flight condition
indicators, control limits and exceedances, and per-flight shape and
spectral statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodrift.operators import blocks as blk
from aerodrift.operators import shape, spc, spectral
from aerodrift.plans.sql_parts import (CLEAN_FAULTS_CTE, TIMELINE_CTE, blocks_cte, exceedance_select,
                                       indicator_select, limits_cte)
from aerodrift.session import materialize, spread
from aerodrift.sources.extracts import asset_timeline as build_timeline
from aerodrift.sources.extracts import normalise_asset
from aerodrift.sources.faults import clean_fault_log
from aerodrift.sources.tables import read_table

FLIGHT = ["asset_id", "flight_id"]


def timeline_of(spark: SparkSession, data_dir: str, with_ordinal: bool = False) -> DataFrame:
    return build_timeline(read_table(spark, data_dir, "cruise_extracts"), with_ordinal)


def blocks_of(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """The block indicator table, stored once.

    Limits, counts and chart series all read it next to the limits derived
    from it; one row per 500 samples, it is cheap to keep and saves running
    the timeline and the block aggregation twice.
    """
    return materialize(blk.block_indicators(timeline_of(spark, data_dir), size))


# ---------------------------------------------------------------- timeline

ASSET_TIMELINE_SQL = f"""WITH {TIMELINE_CTE}
SELECT asset_id, flight_id, row_idx, ts, value,
       row_number() OVER (PARTITION BY asset_id ORDER BY ts, flight_id, row_idx) AS ord
FROM timeline"""


def asset_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable extract sample with its repaired time and asset ordinal."""
    return timeline_of(spark, data_dir, with_ordinal=True)


VALUE_RANGE_SQL = f"""WITH {TIMELINE_CTE}
SELECT asset_id, min(value) AS min_value, max(value) AS max_value,
       (max(value) - min(value)) / 10 AS step, count(*) AS n
FROM timeline GROUP BY asset_id"""


def value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: min and max disagreement and a tenth of the span as axis step."""
    t = timeline_of(spark, data_dir)
    return (t.groupBy("asset_id")
            .agg(F.min("value").alias("min_value"), F.max("value").alias("max_value"),
                 F.count(F.lit(1)).alias("n"))
            .withColumn("step", (F.col("max_value") - F.col("min_value")) / 10)
            .select("asset_id", "min_value", "max_value", "step", "n"))


# ---------------------------------------------------------------- indicators

BLOCK_INDICATORS_SQL = f"""WITH {TIMELINE_CTE}, {blocks_cte()}
SELECT * FROM blocks"""


def block_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fourteen condition indicators of every 500-sample block of every flight."""
    return blocks_of(spark, data_dir)


TIME_DOMAIN_INDICATORS_SQL = f"""WITH {TIMELINE_CTE},
mu_ AS (SELECT *, avg(value) OVER (PARTITION BY asset_id, flight_id) AS mu FROM timeline)
SELECT asset_id, flight_id, count(*) AS n,
{indicator_select("value", "mu")}
FROM mu_ GROUP BY asset_id, flight_id"""


def time_domain_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fourteen indicators over each whole cruise extract."""
    return blk.time_domain_indicators(timeline_of(spark, data_dir))


FLIGHT_BLOCK_HISTORY_SQL = f"""WITH {TIMELINE_CTE}, {blocks_cte()},
top_ AS (SELECT upper(trim(folder)) AS a, count(*) AS c FROM cruise_extracts
         GROUP BY 1 ORDER BY c DESC, a LIMIT 1),
fl_ AS (SELECT max(file_name) AS f FROM cruise_extracts
        WHERE upper(trim(folder)) = (SELECT a FROM top_))
SELECT asset_id, flight_id, block_id, n, mean, std_dev, skewness, kurtosis FROM blocks
WHERE asset_id = (SELECT a FROM top_) AND flight_id = (SELECT f FROM fl_)"""


def flight_block_history_of(blocks: DataFrame, asset_id: str, flight_id: str) -> DataFrame:
    return (blocks.where((F.col("asset_id") == normalise_asset(F.lit(asset_id)))
                         & (F.col("flight_id") == F.lit(flight_id)))
            .select("asset_id", "flight_id", "block_id", "n", "mean", "std_dev", "skewness",
                    "kurtosis"))


def flight_block_history(spark: SparkSession, data_dir: str, asset_id: str | None = None,
                         flight_id: str | None = None) -> DataFrame:
    """Block indicator rows of one chosen flight (default: the fleet's most recent extract).

    With no flight given, the flight is the latest take-off stamp of the
    aircraft with the most extract rows, found by two small aggregations.
    """
    if asset_id is None or flight_id is None:
        asset_id, flight_id = default_flight(spark, data_dir)
    extracts = read_table(spark, data_dir, "cruise_extracts").where(F.col("file_name") == flight_id)
    return flight_block_history_of(blk.block_indicators(build_timeline(extracts, with_ordinal=False)), asset_id, flight_id)


def default_flight(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    ce = read_table(spark, data_dir, "cruise_extracts")
    top = (ce.groupBy(normalise_asset(F.col("folder")).alias("a")).count()
           .orderBy(F.desc("count"), "a").first())
    flight = (ce.where(normalise_asset(F.col("folder")) == top["a"])
              .agg(F.max("file_name").alias("f")).first())
    return top["a"], flight["f"]


# ---------------------------------------------------------------- control charts

CONTROL_LIMITS_SQL = f"""WITH {TIMELINE_CTE}, {blocks_cte()}, {limits_cte()}
SELECT * FROM limits"""


def control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset centre line and 1/2/3-sigma limits of block skewness."""
    return spc.control_limits(blocks_of(spark, data_dir))


EXCEEDANCE_COUNTS_SQL = f"""WITH {TIMELINE_CTE}, {blocks_cte()}, {limits_cte()}
{exceedance_select()}"""


def exceedance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight, blocks whose skewness breaches the 1/2/3-sigma limits."""
    b = blocks_of(spark, data_dir)
    return spc.exceedance_counts(b, spc.control_limits(b))


PRE_FAULT_TREND_SQL = f"""WITH {TIMELINE_CTE}, {blocks_cte()}, {limits_cte()}, {CLEAN_FAULTS_CTE},
counts_ AS ({exceedance_select()}),
starts_ AS (SELECT asset_id, flight_id, min(ts) AS ts FROM timeline GROUP BY asset_id, flight_id),
next_ AS (
  SELECT c.*, s.ts, (SELECT min(f.fault_ts) FROM faults f WHERE f.asset_id = s.asset_id AND f.fault_ts >= s.ts) AS fault_ts
  FROM counts_ c JOIN starts_ s USING (asset_id, flight_id)
),
left_ AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY asset_id, fault_ts ORDER BY ts DESC, flight_id DESC) AS INT) AS flights_left
  FROM next_ WHERE fault_ts IS NOT NULL
)
SELECT flights_left, count(*) AS flights, CAST(sum(blocks) AS BIGINT) AS blocks,
       CAST(sum(count_1) AS BIGINT) AS breaches_1, CAST(sum(count_2) AS BIGINT) AS breaches_2,
       CAST(sum(count_3) AS BIGINT) AS breaches_3, sum(count_1) / sum(blocks) AS rate_1,
       sum(count_2) / sum(blocks) AS rate_2, sum(count_3) / sum(blocks) AS rate_3
FROM left_ GROUP BY flights_left"""


def pre_fault_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether control-limit breaches grow as a logged fault nears, over the whole fleet."""
    timeline = materialize(timeline_of(spark, data_dir))
    blocks = materialize(blk.block_indicators(spread(timeline, *FLIGHT)))
    starts = timeline.groupBy(*FLIGHT).agg(F.min("ts").alias("ts"))
    return spc.breaches_before_faults(spc.exceedance_counts(blocks, spc.control_limits(blocks)), starts,
                                      clean_fault_log(read_table(spark, data_dir, "fault_log")))


CONTROL_CHART_SERIES_SQL = f"""WITH {TIMELINE_CTE}, {blocks_cte()}, {limits_cte()}
SELECT b.asset_id,
       row_number() OVER (PARTITION BY b.asset_id ORDER BY b.flight_id, b.block_id) AS point,
       b.flight_id, b.block_id, b.skewness AS value, l.center, l.ucl_1, l.lcl_1, l.ucl_2, l.lcl_2,
       l.ucl_3, l.lcl_3, CASE WHEN b.block_id = 0 THEN substr(b.flight_id, 1, 8) END AS label
FROM blocks b LEFT JOIN limits l USING (asset_id)"""


def control_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every block in flight order with its value and its asset's limits."""
    b = blocks_of(spark, data_dir)
    return spc.control_chart_series(b, spc.control_limits(b))


BASELINE_LIMITS_SQL = f"""WITH {TIMELINE_CTE}, {blocks_cte()},
v_ AS (
  SELECT asset_id, skewness AS v,
         row_number() OVER (PARTITION BY asset_id ORDER BY flight_id, block_id) AS r
  FROM blocks WHERE skewness IS NOT NULL
),
s_ AS (
  SELECT asset_id, avg(v) AS center, stddev_pop(v) FILTER (WHERE r <= 7) AS sigma
  FROM v_ GROUP BY asset_id
)
SELECT asset_id, center, sigma, center + sigma AS ucl_1, center - sigma AS lcl_1,
       center + 2 * sigma AS ucl_2, center - 2 * sigma AS lcl_2,
       center + 3 * sigma AS ucl_3, center - 3 * sigma AS lcl_3
FROM s_"""


def baseline_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits with sigma from each asset's first seven blocks, centre from all."""
    return spc.baseline_limits(blocks_of(spark, data_dir))


IN_CONTROL_BLOCKS_SQL = f"""WITH {TIMELINE_CTE}, {blocks_cte()}, {limits_cte()}
SELECT b.asset_id, b.flight_id, b.block_id, b.skewness AS value
FROM blocks b JOIN limits l USING (asset_id)
WHERE b.skewness BETWEEN l.lcl_3 - 1e-12 * (abs(l.center) + 3 * l.sigma)
                     AND l.ucl_3 + 1e-12 * (abs(l.center) + 3 * l.sigma)"""


def in_control_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks whose skewness lies within their asset's three-sigma limits."""
    b = blocks_of(spark, data_dir)
    return spc.in_control_blocks(b, spc.control_limits(b))


FLIGHT_SERIES_SQL = f"""WITH {TIMELINE_CTE}, {blocks_cte()}
SELECT asset_id, flight_id,
       CAST(try_strptime(substr(flight_id, 1, 8), '%Y%m%d') AS DATE) AS flight_date,
       list(skewness ORDER BY block_id) AS "values"
FROM blocks GROUP BY asset_id, flight_id"""


def flight_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight, the block skewness values in block order."""
    return spc.flight_series(blocks_of(spark, data_dir))


TRAILING_EXCEEDANCES_SQL = f"""WITH {TIMELINE_CTE}, {blocks_cte()}, {limits_cte()},
counts AS ({exceedance_select()})
SELECT asset_id, flight_id,
       CAST(row_number() OVER w AS INT) AS seq, count_3 AS count,
       CAST(sum(count_3) OVER (w ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative,
       CAST(sum(count_3) OVER (w ROWS 9 PRECEDING) AS BIGINT) AS trailing_10
FROM counts WINDOW w AS (PARTITION BY asset_id ORDER BY flight_id)"""


def trailing_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running and ten-flight trailing totals of three-sigma exceedances."""
    b = blocks_of(spark, data_dir)
    return spc.trailing_exceedances(spc.exceedance_counts(b, spc.control_limits(b)))


# ---------------------------------------------------------------- shape statistics

DIFFERENCE_SQL = f"""WITH {TIMELINE_CTE}
SELECT asset_id, flight_id, row_idx,
       value - lag(value) OVER (PARTITION BY asset_id, flight_id ORDER BY row_idx) AS diff
FROM timeline"""


def difference(spark: SparkSession, data_dir: str, order: int = 1) -> DataFrame:
    """First (or higher-order) difference of the disagreement within each flight."""
    t = timeline_of(spark, data_dir)
    return shape.difference(t, FLIGHT, order=order).select(*FLIGHT, "row_idx", "diff")


ZSCORE_SQL = f"""WITH {TIMELINE_CTE},
y_ AS (SELECT *, CAST(trunc(value) AS DOUBLE) AS y FROM timeline)
SELECT asset_id, flight_id, row_idx,
       (y - avg(y) OVER f) / nullif(stddev_pop(y) OVER f, 0) AS z
FROM y_ WINDOW f AS (PARTITION BY asset_id, flight_id)"""


def zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreement truncated to integers, standardised per flight."""
    t = timeline_of(spark, data_dir)
    return shape.zscore(t, FLIGHT).select(*FLIGHT, "row_idx", "z")


ROBUST_SPREAD_SQL = f"""WITH {TIMELINE_CTE},
q_ AS (
  SELECT asset_id, flight_id, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
         quantile_cont(value, 0.5) AS med
  FROM timeline GROUP BY asset_id, flight_id
)
SELECT t.asset_id, t.flight_id, any_value(q.iqr) AS iqr, quantile_cont(abs(t.value - q.med), 0.5) AS mad
FROM timeline t JOIN q_ q USING (asset_id, flight_id) GROUP BY t.asset_id, t.flight_id"""


def robust_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile range and median absolute deviation per flight."""
    return shape.robust_spread(timeline_of(spark, data_dir), FLIGHT)


MEAN_AUTOCORRELATION_SQL = f"""WITH {TIMELINE_CTE}
SELECT asset_id, flight_id, (sum(value) * sum(value) + sum(value * value)) / (2 * count(*)) AS autocorr
FROM timeline GROUP BY asset_id, flight_id"""


def mean_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw autocorrelation over all lags per flight."""
    return shape.mean_autocorrelation(timeline_of(spark, data_dir), FLIGHT)


TREND_SLOPE_SQL = f"""WITH {TIMELINE_CTE},
p_ AS (SELECT *, row_number() OVER (PARTITION BY asset_id, flight_id ORDER BY row_idx) - 1 AS pos
       FROM timeline)
SELECT asset_id, flight_id, regr_slope(value, pos) AS slope FROM p_ GROUP BY asset_id, flight_id"""


def trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of the disagreement against sample position per flight."""
    return shape.trend_slope(timeline_of(spark, data_dir), FLIGHT)


SPECTRAL_ENERGY_SQL = f"""WITH {TIMELINE_CTE}
SELECT asset_id, flight_id, count(*) * sum(value * value) AS energy
FROM timeline GROUP BY asset_id, flight_id"""


def spectral_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total DFT energy of the disagreement per flight."""
    return shape.spectral_energy(timeline_of(spark, data_dir), FLIGHT)


PEAK_COUNT_SQL = f"""WITH {TIMELINE_CTE},
m_ AS (
  SELECT *, avg(value) OVER (PARTITION BY asset_id, flight_id) AS mu,
         CASE WHEN lag(value) OVER w IS NULL OR lag(value) OVER w <> value THEN 1 ELSE 0 END AS st
  FROM timeline WINDOW w AS (PARTITION BY asset_id, flight_id ORDER BY row_idx)
),
r_ AS (
  SELECT *, sum(st) OVER (PARTITION BY asset_id, flight_id ORDER BY row_idx ROWS UNBOUNDED PRECEDING) AS run
  FROM m_
),
runs_ AS (SELECT asset_id, flight_id, run, any_value(value) AS v, any_value(mu) AS mu
          FROM r_ GROUP BY ALL),
nb_ AS (SELECT *, lag(v) OVER w AS pv, lead(v) OVER w AS nv
        FROM runs_ WINDOW w AS (PARTITION BY asset_id, flight_id ORDER BY run))
SELECT asset_id, flight_id, CAST(count(*) FILTER (WHERE v > pv AND v > nv AND v >= mu) AS INT) AS peaks
FROM nb_ GROUP BY asset_id, flight_id"""


def peak_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local maxima at or above the flight mean, plateaus counted once."""
    return shape.peak_count(timeline_of(spark, data_dir), FLIGHT)


# ---------------------------------------------------------------- spectra

def amplitude_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised DFT magnitudes for the lower half of each flight's bins."""
    return spectral.amplitude_spectrum(timeline_of(spark, data_dir), FLIGHT)


def dominant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin of the largest non-DC magnitude of each flight."""
    return spectral.dominant_frequency(timeline_of(spark, data_dir), FLIGHT)


def wavelet_decompose(spark: SparkSession, data_dir: str, level: int | None = None) -> DataFrame:
    """Multilevel db4 approximation and detail bands of each flight."""
    return spectral.wavelet_decompose(timeline_of(spark, data_dir), FLIGHT, level=level)
