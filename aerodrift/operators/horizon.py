"""Range statistics of an aircraft's samples around each session midpoint.

For a horizon [mid + lo, mid + hi] the statistics (count, population std,
first timestamp) are assembled from two kinds of parts:

* chunks lying wholly inside the horizon contribute pre-aggregated moments.
  They come from a tree of time intervals: a node of level k stores the merged
  moments of 2^k neighbouring chunks, and a horizon joins the few largest nodes
  that fill it instead of every chunk;
* the (at most two) chunks holding the horizon's ends contribute the samples
  that fall inside, found by an equi-join on (asset_id, chunk).

Parts are merged with the parallel-variance formula (sum of m2 plus the
spread of part means), so the result is exact and a horizon never pairs a
session with more than two chunks of raw samples.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.functions.timecols import SECONDS_PER_DAY, add_seconds, chunk_of
from aerodrift.operators.sessions import SessionIndex

FUTURE = ("future", 4 * SECONDS_PER_DAY, 7 * SECONDS_PER_DAY)
PAST = ("past", -3 * SECONDS_PER_DAY, 0)
HKEYS = ["asset_id", "session_id", "horizon"]
MOMENTS = ["n", "mean", "m2", "min_v", "max_v", "first_ts"]


def merge_moments(parts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with the moments of all its parts together."""
    w = Window.partitionBy(*keys)
    mean = F.sum(F.col("n") * F.col("mean")).over(w) / F.sum("n").over(w)
    spread = F.col("m2") + F.col("n") * F.pow(F.col("mean") - F.col("_mean"), 2)
    return (parts.withColumn("_mean", mean).groupBy(*keys)
            .agg(F.sum("n").alias("n"), F.first("_mean").alias("mean"), F.sum(spread).alias("m2"),
                 F.min("min_v").alias("min_v"), F.max("max_v").alias("max_v"),
                 F.min("first_ts").alias("first_ts")))


def interval_tree(chunks: DataFrame, levels: int) -> DataFrame:
    """Moments of every node: level k, node i covers the chunks from i * 2^k up to (i + 1) * 2^k - 1."""
    nodes = F.array(*[F.struct(F.lit(k).alias("level"), F.shiftright("chunk", k).alias("node")) for k in range(levels)])
    return merge_moments(chunks.select("asset_id", F.inline(nodes), *MOMENTS), ["asset_id", "level", "node"])


def covering_nodes(first: Column, last: Column, levels: int) -> Column:
    """The nodes that together cover the chunks first..last once: at most two of each level.

    A level adds a node at either end where the next level's nodes would reach
    beyond the interval.  `levels` must suffice for the interval's length.
    """
    found = []
    for k in range(levels):
        lo, hi = F.shiftright(first + (2 ** k - 1), k), F.shiftright(last + 1, k)
        for odd_end, node in ((lo, lo), (hi, hi - 1)):
            found.append(F.when((lo < hi) & (F.abs(odd_end) % 2 == 1),
                                F.struct(F.lit(k).alias("level"), node.alias("node"))))
    return F.array_compact(F.array(*found))


def horizon_stats(index: SessionIndex, sessions: DataFrame,
                  horizons: tuple = (FUTURE, PAST)) -> DataFrame:
    """One row per session and horizon: n, std (0 when empty), first_ts.

    `sessions` needs asset_id, session_id and mid_ts; the samples counted are
    all timeline rows of the aircraft, including discarded short sessions.
    """
    width = index.width
    spec = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi"))
                     for name, lo, hi in horizons])
    h = (sessions.select("asset_id", "session_id", "mid_ts")
         .withColumn("_h", F.explode(spec))
         .select("asset_id", "session_id", F.col("_h.name").alias("horizon"),
                 add_seconds(F.col("mid_ts"), F.col("_h.lo")).alias("lo_ts"),
                 add_seconds(F.col("mid_ts"), F.col("_h.hi")).alias("hi_ts")))
    h = (h.withColumn("c_lo", chunk_of(F.col("lo_ts"), width))
         .withColumn("c_hi", chunk_of(F.col("hi_ts"), width)))

    most_chunks = max(hi - lo for _, lo, hi in horizons) // width + 1
    levels = int(most_chunks).bit_length()
    inner = (h.select(*HKEYS, F.inline(covering_nodes(F.col("c_lo") + 1, F.col("c_hi") - 1, levels)))
             .join(interval_tree(index.chunks, levels), ["asset_id", "level", "node"])
             .select(*HKEYS, *MOMENTS))

    edge = h.select(*HKEYS, "lo_ts", "hi_ts",
                    F.explode(F.array_distinct(F.array("c_lo", "c_hi"))).alias("chunk"))
    edge_parts = (edge.join(index.samples.select("asset_id", "chunk", "ts", "value"),
                            ["asset_id", "chunk"])
                  .where(F.col("ts").between(F.col("lo_ts"), F.col("hi_ts")))
                  .groupBy(*HKEYS, "chunk")
                  .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                       (F.var_pop("value") * F.count(F.lit(1))).alias("m2"),
                       F.min("value").alias("min_v"), F.max("value").alias("max_v"),
                       F.min("ts").alias("first_ts"))
                  .drop("chunk"))

    merged = merge_moments(inner.unionByName(edge_parts), HKEYS)
    std = (F.when(F.col("min_v") == F.col("max_v"), F.lit(0.0))
           .otherwise(F.sqrt(F.greatest(F.lit(0.0), F.col("m2") / F.col("n")))))
    merged = merged.withColumn("std", std)
    return (h.select(*HKEYS)
            .join(merged.select(*HKEYS, "n", "std", "first_ts"), HKEYS, "left")
            .select(*HKEYS,
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
                    F.coalesce(F.col("std"), F.lit(0.0)).alias("std"),
                    "first_ts"))
