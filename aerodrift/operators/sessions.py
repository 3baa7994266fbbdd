"""Operating sessions: stretches of an aircraft's timeline without long gaps.

A session starts at an aircraft's first sample and wherever the gap to the
previous sample (ordered by ts, flight_id, row_idx) is strictly above the
threshold.  Sessions with fewer than `min_rows` samples are discarded and the
kept ones are numbered from 0 in time order.

Session boundaries are found on the chunk table: chunks are no wider than the
gap threshold, so no gap inside a chunk can break a session and only the
distance from a chunk's first sample to the previous chunk's last sample
matters.  Samples then learn their session, ordinal and position with one
join against the small chunk map.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.functions.timecols import MICROS_PER_SECOND, micros_between, seconds_between
from aerodrift.operators.ordering import ORDER_COLS, add_chunk, chunk_summary
from aerodrift.session import materialize, spread

KEYS = ["asset_id", "session_id"]


@dataclass
class SessionIndex:
    """Everything derived from one sessionisation of a timeline.

    samples  every timeline row with chunk, ord, session_id (NULL for rows of
             discarded sessions), pos (0-based within the session) and s_n
    chunks   per (asset_id, chunk) counts and value moments of all samples
    sessions kept sessions: asset_id, session_id, n, start_ts, end_ts
    width    chunk width in seconds
    """

    samples: DataFrame
    chunks: DataFrame
    sessions: DataFrame
    width: int


def chunk_width(gap_hours: float) -> int:
    return int(max(1, min(3600, int(gap_hours * 3600))))


def session_bounds(chunks: DataFrame, gap_hours: float, min_rows: int) -> tuple[DataFrame, DataFrame]:
    """The chunks with `offset` and `raw_session`, and the kept sessions numbered in time order.

    Of the chunk table, asset_id, chunk, n, first_ts and last_ts are read.
    """
    gap_us = int(gap_hours * 3600 * MICROS_PER_SECOND)
    w = Window.partitionBy("asset_id").orderBy("chunk")
    prev_last = F.lag("last_ts").over(w)
    brk = prev_last.isNull() | (micros_between(prev_last, F.col("first_ts")) > gap_us)
    marked = (chunks
              .withColumn("_brk", brk.cast("int"))
              .withColumn("offset", F.coalesce(
                  F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long")))
    marked = marked.withColumn("raw_session", F.sum("_brk").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    raw = (marked.groupBy("asset_id", "raw_session")
           .agg(F.sum("n").alias("n"), F.min("offset").alias("start_offset"),
                F.min("first_ts").alias("start_ts"), F.max("last_ts").alias("end_ts")))
    kept = (raw.where(F.col("n") >= min_rows)
            .withColumn("session_id", (F.row_number().over(
                Window.partitionBy("asset_id").orderBy("raw_session")) - 1).cast("int")))
    return marked, kept


def build_sessions(timeline: DataFrame, gap_hours: float = 4.0, min_rows: int = 10) -> SessionIndex:
    """Sessionise a timeline of (asset_id, flight_id, row_idx, ts, value)."""
    width = chunk_width(gap_hours)
    # The chunked samples feed both the chunk table and the per-sample join;
    # storing them reads and parses the extracts once.
    s = materialize(add_chunk(timeline.select("asset_id", "flight_id", "row_idx", "ts", "value"), width))
    chunks = chunk_summary(s)
    marked, kept = session_bounds(chunks, gap_hours, min_rows)
    chunk_map = (marked.select("asset_id", "chunk", "offset", "raw_session")
                 .join(kept.select("asset_id", "raw_session", "session_id",
                                   F.col("n").alias("s_n"), "start_offset"),
                       ["asset_id", "raw_session"], "left"))
    inner = Window.partitionBy("asset_id", "chunk").orderBy(*ORDER_COLS)
    samples = (spread(s, "asset_id", "chunk").withColumn("_rn", F.row_number().over(inner))
               .join(chunk_map, ["asset_id", "chunk"])
               .withColumn("ord", F.col("offset") + F.col("_rn"))
               .withColumn("pos", F.col("ord") - 1 - F.col("start_offset"))
               .drop("_rn", "offset", "start_offset"))
    sessions = kept.select("asset_id", "session_id", "n", "start_ts", "end_ts")
    return SessionIndex(samples=samples, chunks=chunks, sessions=sessions, width=width)


def kept_samples(index: SessionIndex) -> DataFrame:
    """Samples of kept sessions only."""
    return index.samples.where(F.col("session_id").isNotNull())


def session_summary(index: SessionIndex, tail_rows: int = 1) -> DataFrame:
    """One aggregation over kept samples: bounds, midpoint and basic moments.

    mid_ts is the ts of the session's zero-based row n div 2; tail_std is the
    population std of its last `tail_rows` rows; skewness is the biased
    sample skewness, 0 when n <= 2 and NULL for a constant session.
    """
    x = F.col("value")
    is_mid = F.col("pos") == F.floor(F.col("s_n") / 2)
    is_tail = F.col("pos") >= F.col("s_n") - tail_rows
    agg = (kept_samples(index).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.max(F.when(is_mid, F.col("ts"))).alias("mid_ts"),
        F.count_distinct("flight_id").cast("int").alias("flights"),
        F.avg(x).alias("mean"),
        F.stddev_pop(x).alias("std"),
        F.max(x).alias("max"),
        F.min(x).alias("min"),
        F.skewness(x).alias("_skew"),
        F.stddev_pop(F.when(is_tail, x)).alias("tail_std")))
    return (agg
            .withColumn("amplitude", F.col("max") - F.col("min"))
            .withColumn("duration_h", seconds_between(F.col("start_ts"), F.col("end_ts")) / 3600.0)
            .withColumn("skewness", F.when(F.col("n") <= 2, F.lit(0.0)).otherwise(F.col("_skew")))
            .drop("_skew"))


def sessionize(timeline: DataFrame, gap_hours: float = 4.0, min_rows: int = 10) -> DataFrame:
    """Kept sessions: asset_id, session_id, n, start_ts, end_ts, mid_ts, flights."""
    index = build_sessions(timeline, gap_hours, min_rows)
    return session_summary(index).select(
        "asset_id", "session_id", "n", "start_ts", "end_ts", "mid_ts", "flights")
