"""Find benchmark passages inside documents by winnowing.

Winnowing keeps the smallest word k-gram hash of every sliding window.  Two
texts that share a passage as long as the window share its smallest hash too,
so joining these few fingerprints misses no such passage.  Each hit is then
extended to the passages around it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodrift.llm.common import lower_ascii, stored

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Largest fingerprint table that is sent to all executors; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def plain_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and characters outside ASCII; none for null."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), NO_WORD), "")


def fingerprints(texts: DataFrame, passage: int) -> DataFrame:
    """The winnowed fingerprints of texts (column text): other columns, n_words, fingerprint and spans.

    spans holds the hashes of the `passage`-word spans, with their positions,
    that have this fingerprint inside.
    """
    gram = (passage + 1) // 2
    reach = passage - gram + 1
    kept = [c for c in texts.columns if c != "text"]
    get = lambda name, i: F.get(F.col(name), i)
    upto = lambda name, n: F.slice(name, 1, F.greatest(F.size(name) - n, F.lit(0)))
    hashes = texts.select(*kept, F.transform(plain_words(F.col("text")), lambda w: F.xxhash64(w)).alias("h"))
    hashes = hashes.where(F.size("h") >= passage)
    grams = hashes.select(*kept, F.transform(upto("h", gram - 1), lambda x, i: F.xxhash64(
        x, *[get("h", i + k) for k in range(1, gram)])).alias("g"))
    # Two k-grams that overlap or touch cover a whole passage.
    spans = grams.select(*kept, "g", F.transform(upto("g", reach - 1), lambda x, i: F.struct(
        i.alias("at"), F.xxhash64(x, get("g", i + reach - 1)).alias("span"),
        (F.least(x, *[get("g", i + k) for k in range(1, reach)]) if reach > 1 else x).alias("low"))).alias("s"))
    # A smallest hash counts once while the window slides over it.
    first = lambda x, i: ((i == 0) | (x["low"] != get("s", i - 1)["low"])
                          | ((i >= reach) & (x["low"] == get("s", i - reach)["low"])))
    picked = spans.select(*kept, "s", F.filter("s", first).alias("p"))
    return picked.select(*kept, F.explode(F.transform("p", lambda x: F.struct(
        x["low"].alias("fingerprint"), F.slice(F.col("s"), x["at"] + 1, F.lit(reach)).alias("spans")))).alias("f")).select(
        *kept, "f.*")


def _sent_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def passage_hits(docs: DataFrame, items: DataFrame, passage: int) -> DataFrame:
    """Rows (columns of docs but text, at, length, item_id): a passage of an item starts at this word."""
    marks = stored(fingerprints(items, passage))
    known = stored(marks.select("item_id", F.explode("spans.span").alias("span")).distinct())
    low = _sent_if_small(stored(marks.select("fingerprint").distinct()))
    kept = [c for c in docs.columns if c != "text"]
    near = fingerprints(docs, passage).join(low, "fingerprint", "left_semi")
    return (near.select(*kept, F.explode("spans").alias("s")).select(*kept, "s.at", "s.span")
            .join(_sent_if_small(known), "span")
            .select(*kept, "at", F.lit(passage).alias("length"), "item_id"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, passage: int = 10) -> DataFrame:
    """One row per row of docs (doc_id, text): doc_id, text_key, n_words, n_hit, items and hits.

    A word is hit if it lies in `passage` consecutive words of a benchmark text
    (item_id, text), or in the whole of a text with fewer words.  hits lists the
    hit stretches as (start, end) word positions, items the item_ids.  Null and
    empty texts have no words and no hits.  Repeated rows are judged alike;
    other columns are ignored.  Words are compared by 64-bit hashes.
    """
    n = F.size(plain_words(F.col("text")))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    short = [r[0] for r in benchmark.select(n.alias("n")).where((F.col("n") > 0) & (F.col("n") < passage))
             .distinct().collect()]
    # A shorter item is one passage of its own length.
    parts = [passage_hits(keyed, benchmark.where(n >= passage).select("item_id", "text"), passage)]
    parts += [passage_hits(keyed, benchmark.where(n == m).select("item_id", "text"), m) for m in sorted(short)]
    found = reduce(DataFrame.union, parts)

    starts = found.groupBy("doc_id", "text_key", "at").agg(
        F.max("length").alias("length"), F.collect_set("item_id").alias("items"))
    # Merge stretches in order of their start; each step only looks at the last one.
    merged = F.aggregate(
        F.sort_array(F.collect_list(F.struct("at", (F.col("at") + F.col("length")).alias("end")))),
        F.array().cast("array<struct<start:int,end:int>>"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["at"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.try_element_at(done, F.lit(-1))["start"].alias("start"),
                F.greatest(F.try_element_at(done, F.lit(-1))["end"], s["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(F.struct(s["at"].alias("start"), s["end"].alias("end"))))))
    hits = starts.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        merged.alias("hits"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    counted = keyed.select("doc_id", "text_key", n.cast("long").alias("n_words"))
    return (counted.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
            .select("doc_id", "text_key", "n_words",
                    F.coalesce(F.aggregate("hits", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"]),
                               F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"),
                    F.coalesce("hits", F.array().cast("array<struct<start:int,end:int>>")).alias("hits")))
