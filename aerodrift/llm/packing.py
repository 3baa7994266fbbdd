"""Pack tokenized documents into fixed-length training sequences with a controlled source mixture.

Each source is a queue of documents.  Deficit round-robin serves the queues:
in every round a source earns its share of one window of tokens, sends what it
has earned, and carries the rest over to a later one.  With all documents waiting from the
start, the round in which a document leaves follows from the tokens queued
before it, so the schedule is a sum and a division per document instead of a
loop, and deficits carry across windows and partitions by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerodrift.llm.common import stored
from aerodrift.llm.tokens import token_ids

#: A source sends at least a 64th of a window when it sends.
LEAST_SHARE = 1 / 64


def running_start(df: DataFrame, queue: list[str], part: str, order: list[str], size: str) -> DataFrame:
    """Add `start`: the sum of `size` over the rows before each row of its queue.

    A queue is summed in parts (column `part`, ordered), then the parts' totals
    are summed, so that no task holds a whole queue.
    """
    inside = Window.partitionBy(*queue, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*(queue or [F.lit(0)])).orderBy(part).rowsBetween(Window.unboundedPreceding, 0)
    keys = [*queue, part]
    bases = (df.groupBy(*keys).agg(F.sum(size).alias("_total"))
             .withColumn("_base", F.sum("_total").over(before) - F.col("_total"))
             .select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_base"))
    same = [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]
    return (df.withColumn("_run", F.sum(size).over(inside) - F.col(size))
            .join(bases, same)
            .withColumn("start", F.col("_base") + F.col("_run"))
            .drop("_run", "_base", *[f"_b_{k}" for k in keys]))


def pack_documents(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2,
                   targets: dict[str, float] | None = None) -> DataFrame:
    """Cut docs (doc_id, text, source) into pieces and place them in sequences.

    targets gives the wanted token proportions by source; sources it leaves out,
    and all of them by default, keep their share of the corpus.  Every document
    ends with end_id, so a null or empty text is one token.  Documents are cut
    where their source's turn ends, so every window holds each source's share,
    or the saved-up tokens of a rare one, until a source runs out.

    Returns one row per piece: doc_id, source, start, length, ids_crc32,
    doc_tokens, sequence_id, offset.  All sequences but the last are full.
    Repeated rows and ids are packed as often as they occur; an empty table
    gives no pieces; extra columns are ignored.
    """
    end = end_id.to_bytes(4, "little").hex()
    tokens = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source",
        F.concat(token_ids(F.col("text"), tokenizer), F.unhex(F.lit(end))).alias("ids"))
        .withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long")), compression="zstd")

    totals = tokens.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    share = F.col("tokens") / F.sum("tokens").over(Window.partitionBy(F.lit(0)))
    for name, wanted in (targets or {}).items():
        share = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(wanted))).otherwise(share)
    # Sources with few tokens a window save them up, so that they don't fall to crumbs.
    every = F.ceil(LEAST_SHARE / share)
    quanta = stored(totals.select(F.col("source").alias("_queue"), every.alias("every"),
                                  (share * window * every).alias("quantum")))
    queued = running_start(tokens.select("row", "source", "doc_tokens", F.shiftright("row", 33).alias("part")),
                           ["source"], "part", ["row"], "doc_tokens")
    # A queue is cut at whole multiples of what it sends in a round, so documents are cut only where a round ends.
    due = lambda turn: F.ceil(turn * F.col("quantum")).cast("long")
    end = F.col("start") + F.col("doc_tokens")
    first, last = (F.floor(p / F.col("quantum")).cast("long") for p in (F.col("start"), end - 1))
    rounds = (queued.join(quanta, F.col("source").eqNullSafe(F.col("_queue")))
              .withColumn("turn", F.explode(F.sequence(first - 1, last + 1)))
              .withColumn("from", F.greatest(F.col("start"), due(F.col("turn"))) - F.col("start"))
              .withColumn("size", F.least(end, due(F.col("turn") + 1)) - F.col("start") - F.col("from")).where("size > 0")
              .withColumn("round", F.col("turn") * F.col("every") + F.pmod(F.hash("source"), F.col("every")))
              .select("round", "source", "row", "from", "size"))

    order = ["round", "source", "row", "from"]
    served = stored(rounds.select(*order, "size").repartitionByRange(*order)
                    .withColumn("part", F.spark_partition_id()))
    placed = running_start(served, [], "part", order, "size")

    last = F.col("start") + F.col("size") - 1
    pieces = (placed.withColumn("sequence_id", F.explode(F.sequence(
                  F.floor(F.col("start") / window), F.floor(last / window))))
              .withColumn("at", F.greatest("start", F.col("sequence_id") * window))
              .select("row", "sequence_id",
                      (F.col("at") - F.col("sequence_id") * window).alias("offset"),
                      (F.col("from") + F.col("at") - F.col("start")).alias("start"),
                      (F.least(last + 1, (F.col("sequence_id") + 1) * window) - F.col("at")).alias("length")))
    ids = F.substring(F.col("ids"), (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    # Pieces grow with the corpus: each task hashes its own instead of the driver sending all of them around.
    return pieces.hint("shuffle_hash").join(tokens, "row").select(
        "doc_id", "source", "start", "length", F.crc32(ids).alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
