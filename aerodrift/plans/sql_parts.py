"""SQL building blocks (DuckDB dialect) for the reference statements.

Each constant defines one or more named common table expressions over the
raw tables, so a statement is `WITH <parts>, ... SELECT ...`.
"""

# Cruise extracts -> repaired timeline (CTE `timeline`); copies count once.
TIMELINE_CTE = r"""
ce_ AS (
  SELECT DISTINCT upper(trim(folder)) AS asset_id, file_name AS flight_id, row_no AS row_idx,
         stamp, ias_diff
  FROM cruise_extracts
),
tok_ AS (
  SELECT *, regexp_extract(stamp, '(\S+)\s*$', 1) AS t,
         CASE WHEN regexp_matches(substr(flight_id, 1, 8), '^[0-9]{8}$')
              THEN CAST(try_strptime(substr(flight_id, 1, 8), '%Y%m%d') AS DATE) END AS d
  FROM ce_
),
tod_ AS (
  SELECT asset_id, flight_id, row_idx, ias_diff AS value, d,
         CASE WHEN regexp_matches(t, '^[0-9]{2}:[0-9]{2}:[0-9]{2}$')
               AND TRY_CAST(substr(t, 1, 2) AS INT) < 24 AND TRY_CAST(substr(t, 4, 2) AS INT) < 60
               AND TRY_CAST(substr(t, 7, 2) AS INT) < 60
              THEN TRY_CAST(substr(t, 1, 2) AS INT) * 3600 + TRY_CAST(substr(t, 4, 2) AS INT) * 60
                   + TRY_CAST(substr(t, 7, 2) AS INT) END AS tod
  FROM tok_
),
wrap_ AS (
  SELECT *, CASE WHEN lag(tod) OVER (PARTITION BY asset_id, flight_id ORDER BY row_idx) - tod > 43200
                 THEN 1 ELSE 0 END AS wrap
  FROM tod_ WHERE tod IS NOT NULL
),
wraps_ AS (
  SELECT *, sum(wrap) OVER (PARTITION BY asset_id, flight_id ORDER BY row_idx
                            ROWS UNBOUNDED PRECEDING) AS wraps
  FROM wrap_
),
timeline AS (
  SELECT asset_id, flight_id, row_idx,
         CAST(d AS TIMESTAMP) + to_days(CAST(wraps AS INT)) + to_seconds(tod) AS ts, value
  FROM wraps_ WHERE value IS NOT NULL AND d IS NOT NULL
)"""


def blocks_cte(size: int = 500, source: str = "timeline", name: str = "blocks") -> str:
    """Block indicators of `source` (asset_id, flight_id, row_idx, value) as CTE `name`."""
    return rf"""
{name}_pos AS (
  SELECT *, (row_number() OVER (PARTITION BY asset_id, flight_id ORDER BY row_idx) - 1) // {size}
            AS block_id
  FROM {source}
),
{name}_mu AS (
  SELECT *, avg(value) OVER (PARTITION BY asset_id, flight_id, block_id) AS mu FROM {name}_pos
),
{name} AS (
  SELECT asset_id, flight_id, CAST(block_id AS INT) AS block_id,
         CAST(block_id * {size} AS BIGINT) AS start_row,
         CAST(block_id * {size} + count(*) AS BIGINT) AS end_row,
         count(*) AS n,
{indicator_select("value", "mu")}
  FROM {name}_mu GROUP BY asset_id, flight_id, block_id
)"""


def indicator_select(x: str, mu: str) -> str:
    """The fourteen indicators of column x given its group mean mu."""
    m2 = f"avg(pow({x} - {mu}, 2))"
    const = f"min({x}) = max({x})"
    return f"""         avg({x}) AS mean, var_samp({x}) AS variance, stddev_samp({x}) AS std_dev,
         max({x}) - min({x}) AS peak_to_peak, sqrt(avg({x} * {x})) AS rms,
         pow(avg(sqrt(abs({x}))), 2) AS smr,
         stddev_samp({x}) / nullif(avg({x}), 0) AS cv,
         CASE WHEN NOT ({const}) THEN avg(pow({x} - {mu}, 3)) / pow({m2}, 1.5) END AS skewness,
         CASE WHEN NOT ({const}) THEN avg(pow({x} - {mu}, 4)) / pow({m2}, 2) - 3 END AS kurtosis,
         CASE WHEN NOT ({const}) AND count(*) > 1
              THEN avg(pow({x} - {mu}, 4)) / pow(var_samp({x}), 2) END AS kurtosis_factor,
         max({x}) / nullif(sqrt(avg({x} * {x})), 0) AS crest_factor,
         max({x}) / nullif(pow(avg(sqrt(abs({x}))), 2), 0) AS margin_factor,
         max({x}) / nullif(avg(abs({x})), 0) AS impulse_factor,
         sqrt(avg({x} * {x})) / nullif(avg(abs({x})), 0) AS shape_factor"""


def limits_cte(source: str = "blocks", indicator: str = "skewness", name: str = "limits") -> str:
    return f"""
{name}_ AS (
  SELECT asset_id, avg({indicator}) AS center, stddev_pop({indicator}) AS sigma,
         count({indicator}) AS blocks
  FROM {source} WHERE {indicator} IS NOT NULL GROUP BY asset_id
),
{name} AS (
  SELECT asset_id, center, sigma, center + sigma AS ucl_1, center - sigma AS lcl_1,
         center + 2 * sigma AS ucl_2, center - 2 * sigma AS lcl_2,
         center + 3 * sigma AS ucl_3, center - 3 * sigma AS lcl_3, blocks
  FROM {name}_
)"""


def exceedance_select(blocks: str = "blocks", limits: str = "limits",
                      indicator: str = "skewness") -> str:
    tol = "1e-12 * (abs(l.center) + {k} * l.sigma)"
    counts = ",\n".join(
        f"       CAST(count(*) FILTER (WHERE b.{indicator} >= l.center + {k} * l.sigma - {tol.format(k=k)})"
        f" + count(*) FILTER (WHERE b.{indicator} <= l.center - {k} * l.sigma + {tol.format(k=k)})"
        f" AS INT) AS count_{k}"
        for k in (1, 2, 3))
    return f"""SELECT b.asset_id, b.flight_id, CAST(count(*) AS INT) AS blocks,
{counts}
FROM {blocks} b LEFT JOIN {limits} l USING (asset_id)
GROUP BY b.asset_id, b.flight_id"""


def sessions_cte(gap_hours: float = 4, min_rows: int = 10, tail_rows: int = 1) -> str:
    """Sessions of `timeline` as CTEs `ses_samples` (per sample) and `sessions`."""
    gap_us = int(gap_hours * 3600 * 1_000_000)
    return f"""
g_ AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > {gap_us}
                 THEN 1 ELSE 0 END AS brk
  FROM timeline WINDOW w AS (PARTITION BY asset_id ORDER BY ts, flight_id, row_idx)
),
r_ AS (
  SELECT *, sum(brk) OVER (PARTITION BY asset_id ORDER BY ts, flight_id, row_idx
                           ROWS UNBOUNDED PRECEDING) AS raw
  FROM g_
),
sz_ AS (SELECT asset_id, raw, count(*) AS s_n FROM r_ GROUP BY asset_id, raw),
kept_ AS (
  SELECT asset_id, raw, s_n,
         CAST(row_number() OVER (PARTITION BY asset_id ORDER BY raw) - 1 AS INT) AS session_id
  FROM sz_ WHERE s_n >= {min_rows}
),
ses_samples AS (
  SELECT r.asset_id, r.flight_id, r.row_idx, r.ts, r.value, k.session_id, k.s_n,
         row_number() OVER (PARTITION BY r.asset_id, r.raw ORDER BY r.ts, r.flight_id, r.row_idx) - 1
           AS pos,
         avg(r.value) OVER (PARTITION BY r.asset_id, r.raw) AS mu
  FROM r_ r JOIN kept_ k USING (asset_id, raw)
),
sessions AS (
  SELECT asset_id, session_id, count(*) AS n, min(ts) AS start_ts, max(ts) AS end_ts,
         max(CASE WHEN pos = s_n // 2 THEN ts END) AS mid_ts,
         CAST(count(DISTINCT flight_id) AS INT) AS flights,
         avg(value) AS mean, stddev_pop(value) AS std, max(value) AS max, min(value) AS min,
         max(value) - min(value) AS amplitude,
         date_diff('second', min(ts), max(ts)) / 3600.0 AS duration_h,
         stddev_pop(value) FILTER (WHERE pos >= s_n - {tail_rows}) AS tail_std,
         CASE WHEN count(*) <= 2 THEN 0.0 WHEN min(value) = max(value) THEN NULL
              ELSE avg(pow(value - mu, 3)) / pow(avg(pow(value - mu, 2)), 1.5) END AS skewness
  FROM ses_samples GROUP BY asset_id, session_id
),
features AS (
  SELECT *, std / (coalesce(avg(std) OVER (PARTITION BY asset_id ORDER BY session_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1e-6) AS std_ratio
  FROM sessions
)"""


HORIZONS_CTE = """
hz_ AS (
  SELECT s.asset_id, s.session_id, h.horizon, s.mid_ts + h.lo AS lo_ts, s.mid_ts + h.hi AS hi_ts
  FROM sessions s,
       (SELECT 'future' AS horizon, to_days(4) AS lo, to_days(7) AS hi
        UNION ALL SELECT 'past', to_days(-3), to_days(0)) h
),
horizons AS (
  SELECT h.asset_id, h.session_id, h.horizon, count(t.ts) AS n,
         coalesce(stddev_pop(t.value), 0) AS std, min(t.ts) AS first_ts
  FROM hz_ h LEFT JOIN timeline t
    ON t.asset_id = h.asset_id AND t.ts BETWEEN h.lo_ts AND h.hi_ts
  GROUP BY h.asset_id, h.session_id, h.horizon
)"""


def percentile_cte(p: float, name: str) -> str:
    return f"""
{name} AS (SELECT asset_id, quantile_cont(value, {p}) AS value, count(*) AS n
           FROM timeline GROUP BY asset_id)"""


ALERTS_CTE = """
risk_ AS (
  SELECT asset_id, session_id, mid_ts,
         CASE WHEN max(std) OVER (PARTITION BY asset_id) > 0
              THEN std / max(std) OVER (PARTITION BY asset_id) ELSE 0.0 END AS risk
  FROM features
),
alerts AS (
  SELECT *, avg(risk) OVER (PARTITION BY asset_id ORDER BY session_id
                            ROWS BETWEEN 119 PRECEDING AND CURRENT ROW) AS smooth
  FROM risk_
),
alerts2 AS (SELECT *, smooth > 0.45 AS alert FROM alerts)"""

FUTURE_LABELS_CTE = """
q80 AS (SELECT asset_id, quantile_cont(value, 0.8) AS q FROM timeline GROUP BY asset_id),
flabels AS (
  SELECT f.asset_id, f.session_id, f.mid_ts, h.std AS future_std,
         CASE WHEN h.std > f.std AND h.std > q.q THEN 1 ELSE 0 END AS label,
         CASE WHEN h.std > f.std AND h.std > q.q THEN h.first_ts END AS fault_ts
  FROM features f JOIN horizons h ON h.asset_id = f.asset_id AND h.session_id = f.session_id
                                   AND h.horizon = 'future'
  LEFT JOIN q80 q ON q.asset_id = f.asset_id
)"""

TWO_SIDED_LABELS_CTE = """
q75 AS (SELECT asset_id, quantile_cont(value, 0.75) AS q FROM timeline GROUP BY asset_id),
tlabels AS (
  SELECT f.asset_id, f.session_id, f.mid_ts,
         CASE WHEN bool_or(h.std > 1.2 * f.std AND h.std > q.q) THEN 1 ELSE 0 END AS label
  FROM features f JOIN horizons h ON h.asset_id = f.asset_id AND h.session_id = f.session_id
  LEFT JOIN q75 q ON q.asset_id = f.asset_id
  GROUP BY f.asset_id, f.session_id, f.mid_ts
)"""

CLEAN_FAULTS_CTE = """
faults AS (
  SELECT arg_min(fault_id, (reported_at, fault_id)) AS fault_id, upper(trim(registration)) AS asset_id,
         fault_ts, min(reported_at) AS reported_at,
         arg_min(ata_chapter, (reported_at, fault_id)) AS ata_chapter, description,
         CAST(count(*) AS INT) AS report_count
  FROM fault_log GROUP BY upper(trim(registration)), fault_ts, description
)"""


def _recorder_channels():
    from aerodrift.functions.channels import CHANNELS
    return CHANNELS


# Raw deliveries -> quarantine (CTE `quarantine`), catalog (`catalog`) and
# typed samples (`samples`).  Header and sample lines are ASCII, so plain
# UTF-8 decoding suffices for these statements.
RECORDER_CTE_HEAD = r"""
lines_ AS (SELECT DISTINCT file_id, line_no, line FROM recorder_lines),
txt_ AS (SELECT file_id, line_no, regexp_replace(TRY(decode(line)), '\r$', '') AS text
         FROM lines_ WHERE line_no >= 8),
f_ AS (
  SELECT *, upper(trim(folder)) AS asset_id,
         coalesce(regexp_matches(file_name, '^[^_]*_[^_]*_[^_]*_[^_]*_[0-9]{8}_[0-9]{6}\.csv$')
           AND try_strptime(regexp_extract(file_name, '_([0-9]{8}_[0-9]{6})\.csv$', 1),
                            '%Y%m%d_%H%M%S') IS NOT NULL, false) AS good
  FROM recorder_files
),
rk_ AS (
  SELECT *, CASE WHEN good THEN sum(CAST(good AS INT)) OVER (PARTITION BY asset_id, file_name
              ORDER BY landed_at, file_id ROWS UNBOUNDED PRECEDING) END AS rk
  FROM f_
),
hdr_ AS (SELECT file_id, list_transform(string_split(text, ','), lambda x: trim(x)) AS names
         FROM txt_ WHERE line_no = 8),
has_s_ AS (SELECT DISTINCT file_id FROM lines_ WHERE line_no >= 10),
quarantine AS (
  SELECT r.file_id, r.folder, r.file_name, r.asset_id, r.landed_at,
         CASE WHEN NOT r.good THEN 'bad_name' WHEN r.rk > 1 THEN 'duplicate'
              WHEN h.file_id IS NULL THEN 'no_header'
              WHEN NOT (list_contains(h.names, 'DMU INTERNAL FLIGHT PHASE')
                        AND list_contains(h.names, 'COMPUTED AIRSPEED CAPT')
                        AND list_contains(h.names, 'COMPUTED AIRSPEED F/O')) THEN 'missing_channel'
              WHEN s.file_id IS NULL THEN 'no_samples' END AS reason
  FROM rk_ r LEFT JOIN hdr_ h USING (file_id) LEFT JOIN has_s_ s USING (file_id)
),
catalog AS (
  SELECT q.file_id, q.asset_id, regexp_replace(q.file_name, '\.csv$', '') AS flight_id,
         string_split(q.file_name, '_')[1] AS registration,
         string_split(q.file_name, '_')[2] AS aircraft_type,
         string_split(q.file_name, '_')[3] AS flight_no,
         TRY_CAST(string_split(q.file_name, '_')[4] AS INT) AS recorder_id,
         try_strptime(regexp_extract(q.file_name, '_([0-9]{8}_[0-9]{6})\.csv$', 1),
                      '%Y%m%d_%H%M%S') AS takeoff_ts,
         q.landed_at
  FROM quarantine q WHERE q.reason IS NULL
),
catalog2 AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY asset_id ORDER BY takeoff_ts, flight_id) AS INT)
            AS flight_seq
  FROM catalog
)"""


def recorder_samples_cte() -> str:
    ch = _recorder_channels()
    pos = ",\n         ".join(f"list_position(h.names, '{hdr}') AS p_{col}" for hdr, col in ch.items())
    cells = ",\n         ".join(
        f"CASE WHEN trim(c.cells[p_{col}]) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(c.cells[p_{col}]) END AS {col}"
        for col in ch.values())
    fill = ",\n         ".join(
        f"last_value({col} IGNORE NULLS) OVER w AS {col}" for col in list(ch.values()) + ["tcell"])
    nums = ",\n         ".join(
        f"CASE WHEN isnan(TRY_CAST({col} AS DOUBLE)) THEN NULL ELSE TRY_CAST({col} AS DOUBLE) END AS {col}"
        for col in ch.values() if col != "phase")
    return f"""
pos_ AS (
  SELECT h.file_id, {pos}
  FROM hdr_ h
),
cells_ AS (
  SELECT t.file_id, t.line_no - 10 AS row_idx, string_split(t.text, ',') AS cells
  FROM txt_ t WHERE t.line_no >= 10
),
picked_ AS (
  SELECT c.file_id, c.row_idx,
         CASE WHEN trim(c.cells[1]) IN ('', 'NA', 'NaN') THEN NULL ELSE trim(c.cells[1]) END AS tcell,
         {cells}
  FROM cells_ c JOIN pos_ p USING (file_id) JOIN catalog2 k USING (file_id)
),
filled_ AS (
  SELECT file_id, row_idx,
         {fill}
  FROM picked_ WINDOW w AS (PARTITION BY file_id ORDER BY row_idx ROWS UNBOUNDED PRECEDING)
),
typed_ AS (
  SELECT file_id, row_idx,
         CASE WHEN regexp_matches(tcell, '^[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
               AND TRY_CAST(substr(tcell, 1, 2) AS INT) < 24 AND TRY_CAST(substr(tcell, 4, 2) AS INT) < 60
               AND TRY_CAST(substr(tcell, 7, 2) AS INT) < 60
              THEN TRY_CAST(substr(tcell, 1, 2) AS INT) * 3600 + TRY_CAST(substr(tcell, 4, 2) AS INT) * 60
                   + TRY_CAST(substr(tcell, 7, 2) AS INT) END AS tod,
         CAST(trunc(CASE WHEN isnan(TRY_CAST(phase AS DOUBLE)) THEN NULL
                         ELSE TRY_CAST(phase AS DOUBLE) END) AS INT) AS phase,
         {nums}
  FROM filled_
),
wr_ AS (
  SELECT *, CASE WHEN last_value(tod IGNORE NULLS) OVER (PARTITION BY file_id ORDER BY row_idx
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - tod > 43200 THEN 1 ELSE 0 END AS wrap
  FROM typed_
),
samples AS (
  SELECT w.file_id, k.asset_id, k.flight_id, CAST(w.row_idx AS INT) AS row_idx,
         CAST(CAST(k.takeoff_ts AS DATE) AS TIMESTAMP)
           + to_days(CAST(sum(w.wrap) OVER (PARTITION BY w.file_id ORDER BY w.row_idx
                                            ROWS UNBOUNDED PRECEDING) AS INT))
           + to_seconds(w.tod) AS ts,
         w.phase, {", ".join("w." + c for c in ch.values() if c != "phase")}
  FROM wr_ w JOIN catalog2 k USING (file_id)
)"""


def runs_cte(source: str = "samples", phase: int = 6, name: str = "runs") -> str:
    """Runs of `phase` in `source` as CTEs `<name>_rows` (in-phase rows) and `<name>`."""
    return f"""
{name}_m AS (
  SELECT *, coalesce(phase = {phase}, false) AS inside,
         lead(ts) OVER w AS next_ts, lead(row_idx) OVER w IS NOT NULL AS has_next,
         CASE WHEN coalesce(phase = {phase}, false) AND NOT coalesce(lag(phase = {phase}) OVER w, false)
              THEN 1 ELSE 0 END AS st
  FROM {source} WINDOW w AS (PARTITION BY file_id ORDER BY row_idx)
),
{name}_rows AS (
  SELECT *, CAST(sum(st) OVER (PARTITION BY file_id ORDER BY row_idx ROWS UNBOUNDED PRECEDING) AS INT)
            AS run_no
  FROM {name}_m
),
{name}_a AS (
  SELECT file_id, run_no, min(row_idx) AS first_row, max(row_idx) AS last_row,
         arg_min(ts, row_idx) AS start_ts,
         arg_max(CASE WHEN has_next THEN next_ts ELSE ts END, row_idx) AS end_ts,
         count(*) AS rows
  FROM {name}_rows WHERE inside GROUP BY file_id, run_no
),
{name} AS (
  SELECT *, date_diff('second', start_ts, end_ts) AS seconds,
         row_number() OVER (PARTITION BY file_id ORDER BY date_diff('second', start_ts, end_ts)
                            DESC NULLS LAST, run_no) = 1 AS is_longest
  FROM {name}_a
)"""
