"""Per-aircraft ordering without one task per aircraft.

A window partitioned by aircraft alone would put a whole aircraft, which may
hold a third of the fleet's rows, into one task.  Instead samples are cut
into fixed-width time chunks: rows are numbered inside (aircraft, chunk) and
every chunk learns, from a small chunk-level table, how many rows of its
aircraft come before it.  The chunk table has one row per aircraft-hour with
data, so its own per-aircraft window stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.functions.timecols import chunk_of
from aerodrift.session import materialize, spread

DEFAULT_CHUNK_SECONDS = 3600
ORDER_COLS = ("ts", "flight_id", "row_idx")


def add_chunk(samples: DataFrame, width_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    return samples.withColumn("chunk", chunk_of(F.col("ts"), width_seconds))


def chunk_summary(samples: DataFrame) -> DataFrame:
    """One row per (asset_id, chunk): counts, time span and value moments.

    The moments (mean, m2 = sum of squared deviations, min, max) let range
    queries combine whole chunks exactly without touching their samples.
    """
    return (samples.groupBy("asset_id", "chunk")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts"),
                 F.avg("value").alias("mean"),
                 (F.var_pop("value") * F.count(F.lit(1))).alias("m2"),
                 F.min("value").alias("min_v"),
                 F.max("value").alias("max_v")))


def chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Adds `offset`: rows of the aircraft in all earlier chunks."""
    w = Window.partitionBy("asset_id").orderBy("chunk")
    return chunks.withColumn("offset", F.coalesce(
        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long"))


def with_asset_ordinal(samples: DataFrame, width_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Adds `ord`, the 1-based position of each sample within its aircraft."""
    s = materialize(add_chunk(samples, width_seconds))
    offsets = chunk_offsets(s.groupBy("asset_id", "chunk").agg(F.count(F.lit(1)).alias("n")))
    inner = Window.partitionBy("asset_id", "chunk").orderBy(*ORDER_COLS)
    s = spread(s, "asset_id", "chunk").withColumn("_rn", F.row_number().over(inner))
    return (s.join(offsets.select("asset_id", "chunk", "offset"), ["asset_id", "chunk"])
            .withColumn("ord", (F.col("offset") + F.col("_rn")).cast("long"))
            .drop("_rn", "offset"))


def global_positions(df: DataFrame, order: list[str]) -> DataFrame:
    """Adds `_pos` (0-based position in `order`) and `_n` (row count) to every row.

    Rows are range partitioned on the order into slices and the
    slice id is stored with the table, so every later read agrees on it.
    The whole-table windows then run over one row per slice, and rows are
    numbered inside their own slice.  Equal order keys share a slice, so the
    positions form one total order.
    """
    d = materialize(df.repartitionByRange(*[F.col(c) for c in order])
                    .withColumn("_slice", F.spark_partition_id()))
    # One row per slice: the only table that is ordered as a whole.
    counts = d.groupBy("_slice").agg(F.count(F.lit(1)).alias("_c"))
    counts = (counts.withColumn("_before", F.coalesce(F.sum("_c").over(
        Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy())))
    inner = Window.partitionBy("_slice").orderBy(*order)
    return (d.join(F.broadcast(counts.select("_slice", "_before", "_n")), "_slice")
            .withColumn("_pos", (F.col("_before") + F.row_number().over(inner) - 1).cast("long"))
            .drop("_slice", "_before"))
