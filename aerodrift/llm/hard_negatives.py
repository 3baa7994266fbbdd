"""Hard negatives: for each anchor and positive, the differently labelled vectors that score just below the positive.

The positives' scores are upper limits that cut an anchor's score range into
disjoint slots.  One pass over the vectors keeps the best few negatives of
every slot.  A positive's window is its own slot and all below, so merging the
slots from there down answers all overlapping windows without another pass.

Vectors are dealt into parts that fit a task's memory, and the anchors, which
are the stated query set, stream through every part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.llm.common import stored

#: Bytes of vectors a task holds, as doubles, and of scores it computes at once.
PART_BYTES = 32 << 20
#: Scores up to here are exact; larger ones count as this.
TOP_SCORE = 1 << 53


def _matrix(vectors: list[np.ndarray], width: int, scale: int) -> np.ndarray:
    """One row per vector in whole steps of 1 / scale; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return np.floor(out * scale)


def _best(scores: np.ndarray, ids: np.ndarray, limits: np.ndarray, keep: int) -> Iterator[tuple[int, int, int]]:
    """(slot, id, score) of the `keep` highest scores in each slot between ascending limits, small ids first."""
    slots = np.searchsorted(limits, scores)
    for slot in range(len(limits)):
        here = np.flatnonzero(slots == slot)
        if len(here) > keep:
            here = here[scores[here] >= np.partition(scores[here], -keep)[-keep]]
        best = here[np.lexsort((ids[here], -scores[here]))[:keep]]
        yield from zip([slot] * len(best), ids[best].tolist(), scores[best].astype(np.int64).tolist())


def _search(parts: DataFrame, anchors: DataFrame, n_parts: int, width: int, scale: int, keep: int,
            same_label: bool, lowest: float) -> DataFrame:
    """The best `keep` vectors (anchor_id, slot, vec_id, score) of every anchor's slots.

    anchors has `limits`, ascending.  Scores under `lowest` times the first
    limit are left out.
    """
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, matrix = None, [], None
        for batch in batches:
            found = []
            for (p, asking), rows in batch.groupby(["part", "asking"]):
                if p != part:
                    part, held, matrix = p, [], None
                if not asking:
                    held.append((rows["vec_id"].to_numpy(), rows["kind"].to_numpy(),
                                 _matrix(rows["embedding"].tolist(), width, scale)))
                    continue
                if matrix is None and held:
                    ids, kinds, matrix = (np.concatenate(c) for c in zip(*held))
                    held = []
                if matrix is None:
                    continue
                step = max(1, PART_BYTES // 8 // len(matrix))
                for k in range(0, len(rows), step):
                    some = rows.iloc[k:k + step]
                    scores = np.clip(_matrix(some["embedding"].tolist(), width, scale) @ matrix.T, -TOP_SCORE, TOP_SCORE)
                    for anchor, kind, limits, line in zip(some["vec_id"].tolist(), some["kind"], some["limits"], scores):
                        wanted = (kinds == kind) & (ids != anchor) if same_label else kinds != kind
                        wanted &= (line <= limits[-1]) & (line >= lowest * limits[0])
                        found += [(anchor, *b) for b in _best(line[wanted], ids[wanted], limits, keep)]
            yield pd.DataFrame(found, columns=["anchor_id", "slot", "vec_id", "score"])

    asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))).alias("part"), F.lit(True).alias("asking"),
                           "vec_id", "kind", "embedding", "limits")
    rows = parts.select("part", F.lit(False).alias("asking"), "vec_id", "kind", "embedding",
                        F.lit(None).cast("array<long>").alias("limits"))
    found = (rows.union(asked).repartition(n_parts, "part").sortWithinPartitions("part", "asking")
             .mapInPandas(search, "anchor_id long, slot int, vec_id long, score long"))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep).drop("place")


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        low: int = 80, scale: int = 256) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have vec_id, embedding and label.  A score is the inner product
    of the vectors in whole steps of 1 / scale.  An anchor's positives are the
    best `positives` other vectors of its label; each gets the best `negatives`
    vectors of other labels that score at least `low` percent of it and at most
    as much.  Ties go to the smaller vec_id.

    Rows with a null id, label or vector, or a null or non-finite component take
    no part.  Repeated rows count once, and an anchor id with several vectors
    uses the smallest.  Shorter vectors are filled up with zeros.  Empty tables
    give no rows; extra columns are ignored.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = lambda df: (df.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
                         .where(F.forall("embedding", finite))
                         .select("vec_id", F.xxhash64("label").alias("kind"), "embedding"))
    rows = stored(usable(vectors).distinct())
    size = rows.agg(F.count("*").alias("rows"), F.max(F.size("embedding")).alias("width")).first()
    width = max(1, size["width"] or 0)
    n_parts = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-size["rows"] * width * 8 // PART_BYTES))
    parts = rows.withColumn("part", F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_parts)).cast("int"))
    asked = stored(usable(anchors).groupBy("vec_id").agg(F.min(F.struct("kind", "embedding")).alias("v"))
                   .select("vec_id", "v.*"))

    unlimited = F.array(F.lit(TOP_SCORE))
    near = stored(_search(parts, asked.withColumn("limits", unlimited), n_parts, width, scale, positives, True, -1.0)
                  .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    limits = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.array_sort(F.collect_set("positive_score")).alias("limits"))
    slots = _search(parts, asked.join(limits, "vec_id"), n_parts, width, scale, negatives, False, low / 100 - 1e-9)

    below = slots.select("anchor_id", F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    return (near.join(below, "anchor_id")
            .where(f"{low} * positive_score <= 100 * negative_score AND negative_score <= positive_score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
