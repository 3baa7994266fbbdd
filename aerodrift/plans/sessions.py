"""Jobs over operating sessions: features, horizons, labels, alerts, forecasts.

Sessions cut each aircraft's disagreement timeline at gaps of more than four
hours.  Their features feed the early-warning model; their labels say
whether the disagreement became markedly more volatile in the following (or
preceding) days; alerts smooth a risk score over recent sessions; and the
forecast turns the first alert plus past lead times into a failure window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodrift.functions.timecols import micros_between
from aerodrift.operators import alerts as al
from aerodrift.operators import features as feat
from aerodrift.operators import folds as fo
from aerodrift.operators import forecast as fc
from aerodrift.operators import labels as lab
from aerodrift.operators.horizon import FUTURE, PAST
from aerodrift.operators.horizon import horizon_stats as build_horizons
from aerodrift.operators.sessions import SessionIndex, build_sessions, session_summary
from aerodrift.plans.flights import timeline_of
from aerodrift.session import materialize, spread
from aerodrift.plans.sql_parts import (ALERTS_CTE, CLEAN_FAULTS_CTE, FUTURE_LABELS_CTE, HORIZONS_CTE,
                                       TIMELINE_CTE, TWO_SIDED_LABELS_CTE, percentile_cte,
                                       sessions_cte)
from aerodrift.sources.faults import clean_fault_log as clean_faults
from aerodrift.sources.tables import read_table

SESSION_KEYS = ["asset_id", "session_id"]


class SessionJob:
    """The shared inputs of one session job, built lazily from a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, gap_hours: float = 4.0,
                 min_rows: int = 10, until: str | None = None):
        self.spark, self.data_dir = spark, data_dir
        self.timeline = timeline_of(spark, data_dir)
        if until is not None:
            self.timeline = self.timeline.where(F.col("ts") < F.lit(until).cast("timestamp_ntz"))
        self.index: SessionIndex = build_sessions(self.timeline, gap_hours, min_rows)
        self._basic: dict[int, DataFrame] = {}
        self._horizons: dict[tuple, DataFrame] = {}

    def basic(self, tail_rows: int = 1) -> DataFrame:
        """Basic features, built once per job (one row per session, so cheap to keep)."""
        if tail_rows not in self._basic:
            self._basic[tail_rows] = materialize(feat.basic_features(self.index, tail_rows))
        return self._basic[tail_rows]

    def horizons(self, wanted: tuple = (FUTURE, PAST)) -> DataFrame:
        if wanted not in self._horizons:
            self._horizons[wanted] = materialize(build_horizons(self.index, self.basic(), wanted))
        return self._horizons[wanted]

    def percentile(self, p: float) -> DataFrame:
        return lab.asset_percentile(self.index.samples, p)

    def percentile_before(self, p: float, starts: DataFrame) -> DataFrame:
        """Each aircraft's p-quantile of the samples before each test period (fold, test_start)."""
        earlier = self.index.samples.join(F.broadcast(starts), F.col("ts") < F.col("test_start"))
        return lab.asset_percentile(earlier, p, ("asset_id", "fold"))

    def future_labels(self, percentile: DataFrame | None = None) -> DataFrame:
        return lab.label_future_volatility(self.basic(), self.horizons((FUTURE,)), percentile or self.percentile(0.8))

    def two_sided_labels(self, percentile: DataFrame | None = None) -> DataFrame:
        return lab.label_two_sided(self.basic(), self.horizons(), percentile or self.percentile(0.75))

    def alerts(self) -> DataFrame:
        return al.rolling_alert(al.stand_in_risk(self.basic()))

    def faults(self) -> DataFrame:
        return clean_faults(read_table(self.spark, self.data_dir, "fault_log"))

    def gaussian_windows(self) -> DataFrame:
        return fc.gaussian_fault_window(al.first_alert(self.alerts()),
                                        fc.lead_time_stats(self.future_labels()))


# ---------------------------------------------------------------- sessions and features

SESSIONIZE_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}
SELECT asset_id, session_id, n, start_ts, end_ts, mid_ts, flights FROM sessions"""


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating sessions of each aircraft with their bounds and midpoint."""
    job = SessionJob(spark, data_dir)
    return session_summary(job.index).select("asset_id", "session_id", "n", "start_ts",
                                             "end_ts", "mid_ts", "flights")


SESSION_BASIC_FEATURES_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}
SELECT asset_id, session_id, mid_ts, mean, std, max, min, amplitude, duration_h, tail_std,
       std_ratio, skewness
FROM features"""


def session_basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine disagreement features per session."""
    return SessionJob(spark, data_dir).basic()


def session_extended_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen time-domain and spectral features per session."""
    return feat.extended_features(SessionJob(spark, data_dir).index)


EWMA_STD_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()},
pairs_ AS (
  SELECT i.asset_id, i.session_id,
         sum(CASE WHEN j.session_id = 0 THEN pow(0.7, i.session_id - 1) * j.std
                  ELSE 0.3 * pow(0.7, i.session_id - 1 - j.session_id) * j.std END) AS e
  FROM features i JOIN features j ON j.asset_id = i.asset_id AND j.session_id < i.session_id
  GROUP BY i.asset_id, i.session_id
)
SELECT f.asset_id, f.session_id, f.std, coalesce(p.e, 0.0) AS ewma
FROM features f LEFT JOIN pairs_ p USING (asset_id, session_id)"""


def ewma_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially weighted average of earlier sessions' standard deviations."""
    return feat.ewma_std(SessionJob(spark, data_dir).basic())


# ---------------------------------------------------------------- horizons and percentiles

HORIZON_STATS_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}, {HORIZONS_CTE}
SELECT * FROM horizons"""


def horizon_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, spread and first time of samples 4-7 days after and 3-0 days before."""
    job = SessionJob(spark, data_dir)
    return build_horizons(job.index, session_summary(job.index))


ASSET_PERCENTILE_SQL = f"""WITH {TIMELINE_CTE}, {percentile_cte(0.8, "pct")}
SELECT * FROM pct"""


def asset_percentile(spark: SparkSession, data_dir: str, p: float = 0.8) -> DataFrame:
    """Exact p-quantile of each aircraft's disagreement values."""
    return lab.asset_percentile(timeline_of(spark, data_dir), p)


def approx_asset_percentile(spark: SparkSession, data_dir: str, p: float = 0.8) -> DataFrame:
    """Approximate p-quantile per aircraft for fleets too large for exact ones."""
    return lab.approx_asset_percentile(timeline_of(spark, data_dir), p)


# ---------------------------------------------------------------- labels

LABEL_FUTURE_VOLATILITY_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}, {HORIZONS_CTE},
{FUTURE_LABELS_CTE}
SELECT * FROM flabels"""


def label_future_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive when the disagreement 4-7 days later is more volatile."""
    return SessionJob(spark, data_dir).future_labels()


LABEL_TWO_SIDED_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}, {HORIZONS_CTE},
{TWO_SIDED_LABELS_CTE}
SELECT * FROM tlabels"""


def label_two_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive when the following or preceding days are markedly more volatile."""
    return SessionJob(spark, data_dir).two_sided_labels()


LABEL_IQR_EXCEEDANCE_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()},
iqr_ AS (
  SELECT asset_id, session_id,
         quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr
  FROM ses_samples GROUP BY asset_id, session_id
),
th_ AS (
  SELECT *, CASE WHEN count(iqr) OVER w >= 30 THEN quantile_cont(iqr, 0.8) OVER w END AS threshold
  FROM iqr_ WINDOW w AS (PARTITION BY asset_id ORDER BY session_id
                         ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT asset_id, session_id, iqr, threshold, CASE WHEN iqr > threshold THEN 1 ELSE 0 END AS label
FROM th_"""


def label_iqr_exceedance(spark: SparkSession, data_dir: str, history: int = 30) -> DataFrame:
    """Positive when a session's IQR tops the 80th percentile of the previous 30."""
    job = SessionJob(spark, data_dir)
    from aerodrift.operators import shape
    from aerodrift.operators.sessions import kept_samples
    samples = spread(materialize(kept_samples(job.index).select(*SESSION_KEYS, "value")), *SESSION_KEYS)
    iqr = shape.robust_spread(samples, SESSION_KEYS).select(*SESSION_KEYS, "iqr")
    return lab.label_iqr_exceedance(iqr, history)


CLEAN_FAULT_LOG_SQL = f"""WITH {CLEAN_FAULTS_CTE}
SELECT * FROM faults"""


def clean_fault_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The maintenance log with normalised aircraft and re-reports collapsed."""
    return clean_faults(read_table(spark, data_dir, "fault_log"))


LABEL_FROM_FAULT_LOG_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}, {CLEAN_FAULTS_CTE},
m_ AS (
  SELECT s.asset_id, s.session_id, count(f.fault_ts) AS faults, min(f.fault_ts) AS fault_ts
  FROM sessions s JOIN faults f ON f.asset_id = s.asset_id AND f.fault_ts IS NOT NULL
   AND f.fault_ts BETWEEN s.mid_ts AND s.mid_ts + to_days(6)
  GROUP BY s.asset_id, s.session_id
)
SELECT s.asset_id, s.session_id, s.mid_ts, CAST(coalesce(m.faults, 0) AS INT) AS faults,
       CASE WHEN coalesce(m.faults, 0) > 0 THEN 1 ELSE 0 END AS label, m.fault_ts
FROM sessions s LEFT JOIN m_ m USING (asset_id, session_id)"""


def label_from_fault_log(spark: SparkSession, data_dir: str, horizon_days: int = 6) -> DataFrame:
    """Positive when a logged fault of the aircraft follows the midpoint within six days."""
    job = SessionJob(spark, data_dir)
    return lab.label_from_fault_log(session_summary(job.index), job.faults(), horizon_days)


SAMPLES_AROUND_FAULT_SQL = f"""WITH {TIMELINE_CTE}, {CLEAN_FAULTS_CTE}
SELECT f.fault_id, t.asset_id, t.flight_id, t.row_idx, t.ts,
       date_diff('second', f.fault_ts, t.ts) AS offset_s, t.value
FROM faults f JOIN timeline t ON t.asset_id = f.asset_id
 AND t.ts BETWEEN f.fault_ts - to_minutes(30) AND f.fault_ts + to_minutes(10)"""


def samples_around_fault(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disagreement samples from 30 minutes before to 10 minutes after each fault."""
    from aerodrift.operators.ordering import add_chunk
    samples = add_chunk(timeline_of(spark, data_dir))
    faults = clean_faults(read_table(spark, data_dir, "fault_log"))
    return lab.samples_around_fault(samples, faults)


# ---------------------------------------------------------------- alerts

ROLLING_ALERT_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}, {ALERTS_CTE}
SELECT asset_id, session_id, mid_ts, risk, smooth, alert FROM alerts2"""


def rolling_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts where the trailing mean of a stand-in risk over 120 sessions tops 0.45."""
    return SessionJob(spark, data_dir).alerts()


FIRST_ALERT_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}, {ALERTS_CTE}
SELECT asset_id, min(mid_ts) FILTER (WHERE alert) AS first_alert, count(*) FILTER (WHERE alert) AS alerts
FROM alerts2 GROUP BY asset_id"""


def first_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft, the time of its earliest alerting session."""
    return al.first_alert(SessionJob(spark, data_dir).alerts())


FLAGGED_TIMES_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}, {ALERTS_CTE}, {HORIZONS_CTE},
{TWO_SIDED_LABELS_CTE}
SELECT asset_id, session_id, 'alert' AS kind, mid_ts FROM alerts2 WHERE alert
UNION ALL
SELECT asset_id, session_id, 'label' AS kind, mid_ts FROM tlabels WHERE label = 1"""


def flagged_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Midpoints of alerting sessions and of positively labelled sessions."""
    job = SessionJob(spark, data_dir)
    return al.flagged_times(job.alerts(), job.two_sided_labels())


ALERT_MIDPOINT_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}, {ALERTS_CTE}, {HORIZONS_CTE},
{TWO_SIDED_LABELS_CTE},
a_ AS (SELECT asset_id, min(mid_ts) FILTER (WHERE alert) AS a0, max(mid_ts) FILTER (WHERE alert) AS a1
       FROM alerts2 GROUP BY asset_id),
l_ AS (SELECT asset_id, min(mid_ts) FILTER (WHERE label = 1) AS l0,
              max(mid_ts) FILTER (WHERE label = 1) AS l1
       FROM tlabels GROUP BY asset_id)
SELECT a.asset_id,
       CASE WHEN a0 IS NOT NULL THEN a0 + to_microseconds((epoch_us(a1) - epoch_us(a0)) // 2)
            WHEN l0 IS NOT NULL THEN l0 + to_microseconds((epoch_us(l1) - epoch_us(l0)) // 2) END
         AS midpoint,
       CASE WHEN a0 IS NOT NULL THEN 'alert' WHEN l0 IS NOT NULL THEN 'label' ELSE 'none' END AS source
FROM a_ a LEFT JOIN l_ l USING (asset_id)"""


def alert_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Halfway between first and last alert, falling back to positive labels."""
    job = SessionJob(spark, data_dir)
    return al.alert_midpoint(job.alerts(), job.two_sided_labels())


DAILY_RISK_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}, {ALERTS_CTE},
d_ AS (SELECT asset_id, CAST(mid_ts AS DATE) AS day, avg(risk) AS mean_risk, count(*) AS sessions
       FROM alerts2 GROUP BY ALL),
span_ AS (SELECT asset_id, min(day) AS d0, max(day) AS d1 FROM d_ GROUP BY asset_id),
days_ AS (SELECT asset_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day
          FROM span_)
SELECT x.asset_id, x.day, d.mean_risk, coalesce(d.sessions, 0) AS sessions,
       coalesce(d.mean_risk > 0.45, false) AS flagged
FROM days_ x LEFT JOIN d_ d USING (asset_id, day)"""


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session risk per aircraft and day, gaps shown unflagged."""
    return al.daily_risk(SessionJob(spark, data_dir).alerts())


FIXED_FAULT_WINDOW_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}, {ALERTS_CTE},
a_ AS (SELECT asset_id, min(mid_ts) FILTER (WHERE alert) AS anchor_ts FROM alerts2 GROUP BY asset_id)
SELECT asset_id, anchor_ts, anchor_ts + to_days(6) AS window_start, anchor_ts + to_days(9) AS window_end
FROM a_"""


def fixed_fault_window(spark: SparkSession, data_dir: str, anchor: str = "first_alert") -> DataFrame:
    """A failure window six to nine days after the first alert (or last session)."""
    return fc.fixed_fault_window(SessionJob(spark, data_dir).alerts(), anchor)


# ---------------------------------------------------------------- forecasts

LEAD_TIME_STATS_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()}, {HORIZONS_CTE}, {FUTURE_LABELS_CTE},
l_ AS (
  SELECT asset_id, CAST(count(*) FILTER (WHERE label = 1) AS INT) AS events,
         avg(floor(date_diff('second', mid_ts, fault_ts) / 86400)) FILTER (WHERE label = 1) AS m,
         stddev_pop(floor(date_diff('second', mid_ts, fault_ts) / 86400)) FILTER (WHERE label = 1) AS s
  FROM flabels GROUP BY asset_id
)
SELECT asset_id, CASE WHEN events >= 5 THEN m ELSE 6.0 END AS mu,
       CASE WHEN events >= 5 THEN s ELSE 2.0 END AS sigma, events
FROM l_"""


def lead_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of whole days from positive sessions to their fault."""
    return fc.lead_time_stats(SessionJob(spark, data_dir).future_labels())


def gaussian_fault_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure window after the first alert from past lead times, with coverage."""
    return SessionJob(spark, data_dir).gaussian_windows().drop("lo", "hi")


def daily_failure_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft and window day, the failure probability in percent."""
    return fc.daily_failure_probability(SessionJob(spark, data_dir).gaussian_windows())


def warning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable early-warning line per aircraft."""
    return fc.warning_report(SessionJob(spark, data_dir).gaussian_windows())


# ---------------------------------------------------------------- folds

TIME_SERIES_FOLDS_SQL = f"""WITH {TIMELINE_CTE}, {sessions_cte()},
p_ AS (SELECT asset_id, session_id, count(*) OVER (PARTITION BY asset_id) AS n,
              row_number() OVER (PARTITION BY asset_id ORDER BY session_id) - 1 AS pos
       FROM sessions),
f_ AS (SELECT p_.*, CAST(fold AS INT) AS fold, n - (5 - fold) * (n // 6) AS st, n // 6 AS t
       FROM p_, range(5) r(fold) WHERE n >= 6)
SELECT asset_id, fold, session_id, CASE WHEN pos < st THEN 'train' ELSE 'test' END AS role
FROM f_ WHERE pos < st + t"""


def warning_backtest(spark: SparkSession, data_dir: str, first_day: int = 6, last_day: int = 9) -> DataFrame:
    """Per aircraft: faults announced by an alert first_day to last_day days before, missed faults, false alerts."""
    job = SessionJob(spark, data_dir)
    sessions = job.alerts()
    alerts = sessions.where("alert").select("asset_id", "session_id", "mid_ts")
    faults = job.faults().where("fault_ts is not null").select("asset_id", "fault_id", "fault_ts")
    # Pairs meet on the few days an announcing alert can fall on, not on the aircraft alone.
    day = faults.withColumn("day", F.explode(F.sequence(F.date_sub(F.to_date("fault_ts"), last_day),
                                                        F.date_sub(F.to_date("fault_ts"), first_day))))
    lead = micros_between(F.col("mid_ts"), F.col("fault_ts")) / (24 * 3600 * 1_000_000)
    pairs = (alerts.withColumn("day", F.to_date("mid_ts")).join(day, ["asset_id", "day"])
             .withColumn("lead", lead).where(F.col("lead").between(first_day, last_day)))
    announced = (pairs.groupBy("asset_id", "fault_id").agg(F.max("lead").alias("lead"))
                 .groupBy("asset_id").agg(F.count("*").alias("announced"), F.avg("lead").alias("mean_lead_days")))
    useful = pairs.groupBy("asset_id").agg(F.count_distinct("session_id").alias("useful"))
    table = (sessions.groupBy("asset_id").agg(F.count("*").alias("sessions"), F.count_if("alert").alias("alerts"))
             .join(faults.groupBy("asset_id").agg(F.count("*").alias("faults")), "asset_id", "full")
             .join(announced, "asset_id", "left").join(useful, "asset_id", "left"))
    n = lambda c: F.coalesce(F.col(c), F.lit(0).cast("long"))
    return table.select("asset_id", n("sessions").alias("sessions"), n("alerts").alias("alerts"),
                        n("faults").alias("faults"), n("announced").alias("announced"),
                        (n("faults") - n("announced")).alias("missed"),
                        (n("alerts") - n("useful")).alias("false_alerts"), "mean_lead_days")



def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding time-ordered train/test folds of each aircraft's sessions."""
    return fo.time_series_folds(SessionJob(spark, data_dir).basic())


def _standardize_sql() -> str:
    names = feat.BASIC
    means = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in names)
    zs = ",\n       ".join(
        f"coalesce((j.{c} - s.m_{c}) / CASE WHEN s.s_{c} = 0 THEN 1 ELSE s.s_{c} END, 0.0) AS z_{c}"
        for c in names)
    return f"""WITH {TIMELINE_CTE}, {sessions_cte()},
p_ AS (SELECT asset_id, session_id, count(*) OVER (PARTITION BY asset_id) AS n,
              row_number() OVER (PARTITION BY asset_id ORDER BY session_id) - 1 AS pos
       FROM sessions),
f_ AS (SELECT p_.*, CAST(fold AS INT) AS fold, n - (5 - fold) * (n // 6) AS st, n // 6 AS t
       FROM p_, range(5) r(fold) WHERE n >= 6),
folds AS (SELECT asset_id, fold, session_id, CASE WHEN pos < st THEN 'train' ELSE 'test' END AS role
          FROM f_ WHERE pos < st + t),
j AS (SELECT * FROM folds JOIN features USING (asset_id, session_id)),
s AS (SELECT asset_id, fold, {means} FROM j WHERE role = 'train' GROUP BY asset_id, fold)
SELECT j.asset_id, j.fold, j.session_id, j.role,
       {zs}
FROM j LEFT JOIN s USING (asset_id, fold)"""


STANDARDIZE_FEATURES_SQL = _standardize_sql()


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session features scaled per fold by the training rows' mean and std."""
    job = SessionJob(spark, data_dir)
    f = job.basic()
    return fo.standardize(f, fo.time_series_folds(f), feat.BASIC)
