"""Near-duplicate documents by word shingles: MinHash bands propose pairs, odd sketches and full sets confirm them.

A text's MinHash samples serve twice.  Rows of them form bands, and texts that
agree in a band become candidates.  All of them are also folded into an odd
sketch, a bitmap that keeps the parity of the samples falling on each bit.  The
XOR of two sketches counts the samples that differ, which tells similar pairs
from dissimilar ones without their texts.  What passes is compared in full.

The members of a band are first compared with one of them, its hub, so a group
of near copies costs one comparison per member.  Bands with the same hub form a
crowd.  Where that leaves a crowd in several groups, the members outside its
largest one are compared with the whole crowd, block by block, and only links
leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from aerodrift.llm.common import stored
from aerodrift.llm.simhash import connect

#: 32 bands of 4 samples miss a pair of similarity 0.8 once in 20 million times.
BANDS, ROWS = 32, 4
SKETCH_BITS = 512
#: A pair of similarity 0.8 differs in more samples than this once in 5 million times.
MOST_DIFFERENT = 50
#: Members of a crowd that a task holds, and that pass by them.
HELD_AT_ONCE, PASSING_AT_ONCE = 500, 2_000

_ODD = np.random.default_rng(13).integers(0, 1 << 63, (3, BANDS * ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of x over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * _ODD[2, 0]
    x = (x ^ (x >> np.uint64(29))) * _ODD[2, 1]
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Hashes of the text's distinct 2-word shingles, sorted; of its one word if there is no second; none without words."""
    words = np.array([xxh64_intdigest(w) for w in (text or "").encode().lower().split()], dtype=np.uint64)
    if len(words) < 2:
        return words
    return np.unique(_mix(words[:-1] * _ODD[2, 2] + words[1:] * _ODD[2, 3]))


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    low = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for k in range(0, len(shingles), 2048):
        np.minimum(low, (shingles[k:k + 2048, None] * _ODD[0]).min(axis=0), out=low)
    return low


def band_values(samples: np.ndarray) -> np.ndarray:
    """One number per band, which also tells the bands apart."""
    return _mix((samples * _ODD[1]).reshape(BANDS, ROWS).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity of the number of samples on each bit, as 64-bit numbers."""
    bits = _mix(samples + _ODD[1]) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def _signatures(text: Column) -> Column:
    @F.pandas_udf("n_shingles long, content binary, bands array<long>, sketch array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            shingles = shingle_set(t)
            samples = minhash(shingles)
            rows.append((len(shingles), xxh3_128_digest(shingles.tobytes()), band_values(samples).view(np.int64),
                         odd_sketch(samples).view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "content", "bands", "sketch"])
    return of(text)


def _alike(a: str, b: str, percent: int) -> str:
    """SQL condition: neither the sizes nor the sketches of a and b rule out `percent` similarity."""
    differing = " + ".join(f"bit_count({a}.sketch[{k}] ^ {b}.sketch[{k}])" for k in range(SKETCH_BITS // 64))
    return (f"100 * least({a}.n_shingles, {b}.n_shingles) >= {percent} * greatest({a}.n_shingles, {b}.n_shingles) "
            f"AND {differing} <= {2 * MOST_DIFFERENT}")


def confirm(rows: DataFrame, sets: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the held and the other members of each crowd, checked on full sets.

    rows has crowd, id, group and held; members of one group are linked already,
    so a crowd needs only the links that join its groups.  Held members are
    dealt into blocks that fit a task, and the others pass by every block in
    shares, so neither side is held as a whole.
    """
    sizes = rows.groupBy("crowd").agg(F.greatest(F.lit(1), F.ceil(F.count_if("held") / HELD_AT_ONCE)).alias("blocks"),
                                      F.greatest(F.lit(1), F.ceil(F.count_if(~F.col("held")) / PASSING_AT_ONCE)).alias("shares"))
    texts = docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("text_key"), "text")
    placed = rows.join(sizes, "crowd").join(sets.select("id", "first.*", "sketch", "n_shingles"), "id")
    placed = placed.join(texts, placed["doc_id"].eqNullSafe(texts["_doc"]) & (placed["text_key"] == texts["text_key"]))
    up_to = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    tasks = F.when(F.col("held"), F.transform(up_to("shares"), lambda k: own("blocks") * F.col("shares") + k)).otherwise(
        F.transform(up_to("blocks"), lambda k: k * F.col("shares") + own("shares")))
    spread = placed.select("crowd", F.explode(tasks).alias("task"), (~F.col("held")).alias("passing"), "id", "group",
                           "n_shingles", "sketch", "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, held, groups, counts, sketches = None, [], None, None, None
        for batch in batches:
            links = []
            for crowd, task, passing, b, group, count, sketch, text in batch.itertuples(index=False):
                if (crowd, task) != now:
                    now, held, groups = (crowd, task), [], None
                if not passing:
                    held.append((b, group, count, sketch, shingle_set(text)))
                    continue
                if groups is None:
                    groups, counts = (np.array([h[k] for h in held], dtype=np.int64) for k in (1, 2))
                    sketches = np.array([h[3] for h in held], dtype=np.int64).reshape(-1, SKETCH_BITS // 64)
                flips = np.bitwise_count((sketches ^ np.asarray(sketch)).view(np.uint64)).sum(axis=1)
                alike = ((flips <= 2 * MOST_DIFFERENT) & (groups != group)
                         & (100 * np.minimum(counts, count) >= percent * np.maximum(counts, count)))
                own = shingle_set(text) if alike.any() else None
                for k in np.flatnonzero(alike).tolist():
                    if groups[k] != group and _overlap(held[k][4], own, percent):
                        links.append((held[k][0], b))
                        groups[groups == groups[k]] = group
            yield pd.DataFrame(links, columns=["a", "b"])

    return (spread.repartition("crowd", "task").sortWithinPartitions("crowd", "task", "passing")
            .mapInPandas(compare, "a long, b long").distinct())


def _overlap(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def near_duplicate_sets(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets of 2-word shingles share at least
    `percent` percent of their union.  component_id is the smallest doc_id
    reachable, and kept marks the document of that id.  Documents without words
    are linked with nothing.  Rows that repeat an id are linked like others; a
    null id names a group only if it has no other.  Extra columns are ignored,
    and an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text")
    prints = stored(docs.select("doc_id", F.xxhash64("text").alias("text_key"), _signatures(F.col("text")).alias("s"))
                    .select("doc_id", "text_key", "s.*"))
    sets = stored(prints.where("n_shingles > 0").groupBy("content").agg(
        F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("smallest"),
        F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands"),
        F.any_value("sketch").alias("sketch")).withColumn("id", F.monotonically_increasing_id()))
    short = sets.select("id", "n_shingles", "sketch")

    posts = sets.select("id", F.explode("bands").alias("band"))
    hubs = posts.groupBy("band").agg(F.min("id").alias("crowd"), F.count("*").alias("n")).where("n > 1")
    crowds = stored(posts.join(hubs, "band").where("id <> crowd").select("crowd", "id").distinct())
    stars = stored(crowds.join(short.alias("x"), F.col("crowd") == F.col("x.id")).join(short.alias("y"), crowds["id"] == F.col("y.id"))
                   .where(_alike("x", "y", percent)).select("crowd", F.col("y.id").alias("id")))
    rows = stars.select("crowd", "id", F.col("id").alias("group"), F.lit(False).alias("held")).union(
        stars.select("crowd", "crowd", "crowd", F.lit(True)).distinct())
    links = stored(confirm(rows, sets, docs, percent))

    # What a crowd's hub leaves apart: all but its largest group are compared with the whole crowd.
    groups = connect(links)
    placed = stored(crowds.join(groups, crowds["id"] == groups["node"], "left")
                    .select("crowd", "id", F.coalesce("root", "id").alias("group")))
    largest = (placed.groupBy("crowd", "group").agg(F.count("*").alias("n")).groupBy("crowd")
               .agg(F.max(F.struct("n", "group")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
               .select("crowd", F.col("main.group").alias("main")))
    apart = placed.join(largest, "crowd").select("crowd", "id", "group", (F.col("group") != F.col("main")).alias("held"))
    rows = stored(apart.union(apart.where("held").withColumn("held", F.lit(False))))
    groups = connect(links.union(confirm(rows, sets, docs, percent)))

    rooted = sets.join(groups, sets["id"] == groups["node"], "left").select(
        "content", "smallest", F.coalesce("root", "id").alias("root"))
    names = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    members = rooted.join(names, "root").select("content", "component_id")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (prints.select("doc_id", "n_shingles", "content").join(members, "content", "left")
            .select("doc_id", "n_shingles", alone.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))))
