"""Horizons join few tree nodes, and the nodes cover each chunk once."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerodrift.operators.horizon import covering_nodes, interval_tree


def test_nodes_cover_every_interval_once(spark):
    bounds = [(a, a + n - 1) for a in range(-9, 70, 3) for n in (0, 1, 2, 3, 7, 31, 64, 72)]
    df = spark.createDataFrame(bounds, "a long, b long")
    for r in df.select("a", "b", covering_nodes(F.col("a"), F.col("b"), 7).alias("nodes")).collect():
        covered = [c for level, node in r["nodes"] for c in range(node << level, (node + 1) << level)]
        assert sorted(covered) == list(range(r["a"], r["b"] + 1))
        assert len(r["nodes"]) <= 12


def test_tree_nodes_hold_the_moments_of_their_samples(spark):
    samples = spark.range(1000).selectExpr("'A' AS asset_id", "id div 50 AS chunk", "1e6 + id * id % 97 AS value",
                                           "CAST(timestamp_seconds(id) AS timestamp_ntz) AS ts")
    from aerodrift.operators.ordering import chunk_summary
    tree = interval_tree(chunk_summary(samples), 4)
    direct = samples.groupBy(F.shiftright("chunk", 3).alias("node")).agg(
        F.count("*").alias("n2"), F.avg("value").alias("mean2"), (F.var_pop("value") * F.count("*")).alias("m22"),
        F.min("ts").alias("first2"))
    rows = tree.where("level = 3").join(direct, "node").collect()
    assert len(rows) == 3
    for r in rows:
        assert (r["n"], r["first_ts"]) == (r["n2"], r["first2"])
        assert abs(r["mean"] - r["mean2"]) < 1e-6 and abs(r["m2"] / r["m22"] - 1) < 1e-6
