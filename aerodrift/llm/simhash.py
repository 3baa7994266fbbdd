"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

A BK-tree keeps fingerprints as nodes whose children are keyed by their Hamming
distance to the parent; a search follows only the edges within its radius.
One tree over a corpus would grow without bound, so the corpus is sharded: two
fingerprints that differ in at most r bits agree on at least one of r + 1
bands, hence each band value has a tree of its own and no pair is missed.
Tree shards travel to their tasks by a shuffle, not as broadcasts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerodrift.llm.common import stored

#: Fingerprints a band value may hold before it is split by further bands.
SHARD_LIMIT = 2_000


def text_fingerprint(text: str | None, shingle: int) -> int:
    """64 bits, each set in over half of the hashes of the text's word shingles; 0 without words."""
    raw = (text or "").encode().lower().split()
    if not raw:
        return 0
    line = b" ".join(raw)
    if len(raw) <= shingle:
        return xxh64_intdigest(line, 42)
    ends = np.cumsum([len(w) + 1 for w in raw]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(raw) - shingle + 1].tolist()
    view = memoryview(line)
    hashes = np.array([xxh64_intdigest(view[a:b], 42) for a, b in zip(starts, ends[shingle - 1:].tolist())],
                      dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[k:k + 8192].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of each text as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))
    return of(text)


class BKTree:
    """Distinct fingerprints, each below the nodes at the distances on its path."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, code: int) -> None:
        if self.root is None:
            self.root = (code, {})
            return
        node = self.root
        while True:
            d = (node[0] ^ code).bit_count()
            if d not in node[1]:
                node[1][d] = (code, {})
                return
            node = node[1][d]

    def within(self, code: int, radius: int) -> list[int]:
        found, waiting = [], [self.root] if self.root else []
        while waiting:
            value, children = waiting.pop()
            d = (value ^ code).bit_count()
            if d <= radius:
                found.append(value)
            waiting += [c for k, c in children.items() if d - radius <= k <= d + radius]
        return found


def shard_links(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """For each fingerprint of a shard but the first of its group: the link to that first one."""
    tree, first = BKTree(), {}

    def top(c: int) -> int:
        while first[c] != c:
            first[c] = first[first[c]]
            c = first[c]
        return c

    for code in codes:
        first[code] = code
        for near in tree.within(code, radius):
            a, b = sorted((top(code), top(near)))
            first[b] = a
        tree.add(code)
    return [(c, top(c)) for c in codes if top(c) != c]


def _bands(code: Column, low: int, width: int, count: int) -> list[Column]:
    """`count` bands of nearly equal width from the bits low .. low + width - 1."""
    cuts = [low + width * k // count for k in range(count + 1)]
    return [F.shiftrightunsigned(code, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(cuts, cuts[1:])]


def link_fingerprints(codes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints (column code, distinct) within `radius` bits.

    Each group of a shard is a star around its smallest member, so links grow
    with the fingerprints and not with the pairs.  A crowded band value is
    split by bands of the bits outside it, which still keeps every pair
    together in some shard.
    """
    n = radius + 1
    keyed = codes.select("code", F.explode(F.array(*[
        F.struct(F.lit(k).alias("band"), v.alias("value"))
        for k, v in enumerate(_bands(F.col("code"), 0, 64, n))])).alias("b")).select("code", "b.*")
    counts = keyed.groupBy("band", "value").agg(F.count("*").alias("members")).where("members > 1")
    shared = keyed.join(counts, ["band", "value"])

    # Bits outside the band, rotated to the bottom, give the bands of the second level.
    width = 64 // n
    shift = ((F.col("band") + 1) * 64 / n).cast("int")
    rest = F.when(shift < 64, F.call_function("shiftrightunsigned", F.col("code"), shift).bitwiseOR(
        F.call_function("shiftleft", F.col("code"), 64 - shift))).otherwise(F.col("code"))
    finer = F.array(*[F.struct(F.lit(k).alias("band2"), v.alias("value2"))
                      for k, v in enumerate(_bands(F.col("rest"), 0, 64 - width - 1, n))])
    whole = F.array(F.struct(F.lit(-1).alias("band2"), F.lit(0).cast("long").alias("value2")))
    shards = (shared.withColumn("rest", rest)
              .withColumn("s", F.explode(F.when(F.col("members") > SHARD_LIMIT, finer).otherwise(whole)))
              .select("code", F.xxhash64("band", "value", "s.band2", "s.value2").alias("shard")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, now = [], None
        for batch in batches:
            links = []
            for shard, code in zip(batch["shard"].tolist(), batch["code"].to_numpy().view(np.uint64).tolist()):
                if shard != now:
                    links += shard_links(held, radius)
                    held, now = [], shard
                held.append(code)
            yield _pairs(links)
        yield _pairs(shard_links(held, radius))

    return (shards.repartition("shard").sortWithinPartitions("shard", "code")
            .mapInPandas(search, "a long, b long").distinct())


def _pairs(links: list[tuple[int, int]]) -> pd.DataFrame:
    return pd.DataFrame(np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])


def connect(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): node and root, one row per linked node.

    Alternates large-star and small-star steps until the links stop changing.
    Each step is stored, so a lost executor repeats one step at most.  Merge
    joins keep the links, which grow with the corpus, off the driver.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.union(low.where("low < a").select("a", F.col("low").alias("b"))).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low.hint("merge"), "a").where("b <> low").select(F.greatest("b", "low").alias("a"),
                                                               F.least("b", "low").alias("b"))
        links = stored(small.union(low.select("a", F.col("low").alias("b"))).distinct())
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, fingerprint (hex), component_id.

    component_id is the smallest doc_id reachable over links of at most
    `radius` differing bits.  Texts without words share the fingerprint zero.
    Copies meet in one fingerprint before anything is compared.  Null ids never
    name a group unless it has no other; extra columns are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("code")))
    codes = stored(prints.groupBy("code").agg(F.min("doc_id").alias("smallest")))
    groups = connect(link_fingerprints(codes, radius))
    rooted = (codes.join(groups, codes["code"] == groups["node"], "left")
              .select("code", "smallest", F.coalesce("root", "code").alias("root")))
    names = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    members = rooted.join(names, "root").select("code", "component_id")
    return prints.join(members, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
