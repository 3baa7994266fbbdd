"""The prefix trie of conversations: which openings they share, and what encoding each opening once saves.

Nothing walks a tree.  Identical conversations collapse into one weighted
sequence with a list of the conversations that end there.  An anti-join drops
the sequences that are proper prefixes of others, which leaves the trie's
leaves.  Each sequence then sends its weight to its prefixes, where the
weights are added up.

A prefix is named by sums of hashes of its turns, each hashed with its
position.  Sums can be taken in parts, so a conversation of any length is
spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodrift.llm.common import running_sums, stored, words

#: Turn numbers that are ordered within one task.
TURNS_PER_PART = 1_000
#: Ids joined into one text before they are hashed.
IDS_PER_PIECE = 1_000
HASHES = ("h1", "h2", "h3", "h4")


class PrefixTrie(NamedTuple):
    """nodes: one row per distinct prefix.  ends: the node at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def turn_part(turn: Column) -> Column:
    """The part of its conversation that a turn is ordered in; null turns come first."""
    return F.coalesce(F.floor(turn / TURNS_PER_PART), F.lit(-(1 << 62)))


def _numbered(turns: DataFrame) -> DataFrame:
    """conv_id, part, depth (from 1), words and four hashes of each turn at its depth."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    short = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", turn_part(F.col("turn")).alias("part"), F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), text, role).alias("b"), F.size(words(text)).cast("long").alias("words"))
    placed = running_sums(short, ["conv_id"], "part", ["turn", "a", "b"], before=F.lit(1).cast("long"))
    placed = placed.withColumn("depth", F.col("before") + 1)
    first, second = F.xxhash64("depth", "a", "b"), F.xxhash64("depth", "b", "a")
    half = F.lit((1 << 32) - 1)
    return placed.select("conv_id", "part", "depth", "words",
                         first.bitwiseAND(half).alias("h1"), F.shiftrightunsigned(first, 32).alias("h2"),
                         second.bitwiseAND(half).alias("h3"), F.shiftrightunsigned(second, 32).alias("h4"))


def _node(depth: Column, sums: list[Column]) -> Column:
    return F.struct(F.xxhash64(depth, *sums).alias("a"), F.xxhash64(*reversed(sums), depth).alias("b"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of turns (conv_id, turn, role, text), rooted at the empty prefix.

    Conversations are ordered by turn, null first; turns that share a number
    are ordered by a hash of role and text, and repeated rows count as often as
    they occur.  Null roles and texts are empty; rows without conv_id are left
    out.  `conversations` (conv_id) may name further conversations, which have
    no turns and end at the root.  Extra columns are ignored.  Without any
    conversation there is no node.

    nodes: node, conv_id (the smallest that starts with this prefix), depth,
    parent, parent_conv_id, n_convs (conversations that start with it),
    n_children, n_leaves (sequences below that no other extends), saved_tokens
    (words that need not be encoded again when every node of the subtree is
    encoded once).  conv_id and depth together also name a node.
    ends: node, conv_id.
    """
    rows = stored(_numbered(turns))
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").where("conv_id IS NOT NULL"))
    zero = F.lit(0).cast("long")
    whole = (rows.select("conv_id", F.lit(1).alias("n"), *HASHES)
             .union(ids.distinct().select("conv_id", F.lit(0), *[zero] * 4))
             .groupBy("conv_id").agg(F.sum("n").alias("depth"), *[F.sum(h).alias(h) for h in HASHES]))
    ends = stored(whole.select(_node(F.col("depth"), [F.col(h) for h in HASHES]).alias("node"), "conv_id"))

    # Identical conversations are one sequence, which its smallest conv_id stands for.
    sequences = ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"))
    paths = running_sums(rows.join(sequences.select("conv_id"), "conv_id", "left_semi"), ["conv_id"], "part", ["depth"],
                         **{f"s_{h}": F.col(h) for h in HASHES})
    above = [F.col(f"s_{h}") for h in HASHES]
    paths = paths.select("conv_id", "part", "depth", "words",
                         _node(F.col("depth"), [s + F.col(h) for s, h in zip(above, HASHES)]).alias("node"),
                         _node(F.col("depth") - 1, above).alias("parent"))
    top = _node(zero, [zero] * 4)
    roots = sequences.select("conv_id", F.lit(-(1 << 63)).alias("part"), zero.alias("depth"), zero.alias("words"),
                             top.alias("node"), F.lit(None).cast(paths.schema["parent"].dataType).alias("parent"))
    paths = stored(paths.union(roots))

    leaves = (sequences.join(paths.select(F.col("parent").alias("node")).distinct(), "node", "left_anti")
              .select("conv_id", F.lit(1).alias("leaf")))
    weights = sequences.join(leaves, "conv_id", "left").select("conv_id", "weight", "leaf")
    nodes = stored(paths.join(weights, "conv_id").groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.coalesce(F.sum("leaf"), zero).alias("n_leaves"),
        ((F.sum("weight") - 1) * F.first("words")).alias("saved")))

    # A node's saving counts for every prefix of the one sequence that names it, summed from the far end.
    savings = paths.join(nodes.select("conv_id", "depth", "saved"), ["conv_id", "depth"], "left").select(
        "conv_id", F.bitwise_not("part").alias("part"), (-F.col("depth")).alias("up"), "node",
        F.coalesce("saved", zero).alias("saved"))
    below = running_sums(savings, ["conv_id"], "part", ["up"], deeper=F.col("saved"))
    totals = (below.select("node", (F.col("deeper") + F.col("saved")).alias("saved_tokens"), zero.alias("n_children"))
              .union(nodes.where("depth > 0").select("parent", zero, F.lit(1).cast("long")))
              .groupBy("node").agg(F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_children").alias("n_children")))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return PrefixTrie(
        nodes.join(totals, "node").join(parents, "parent", "left").select(
            "node", "conv_id", "depth", "parent", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        ends)


def digest_ends(ends: DataFrame) -> DataFrame:
    """node and ends_sha256: the SHA-256 of its conversations' ids, ascending and joined by commas.

    Ids are joined into pieces wherever they lie after sorting.  Only the hash
    itself follows a node's pieces one after another, and it holds one at a time.
    """
    def join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            same = batch[["a", "b"]].ne(batch[["a", "b"]].shift()).any(axis=1).cumsum()
            piece = batch.groupby(same).cumcount() // IDS_PER_PIECE
            yield batch.assign(ids=batch["conv_id"].astype(str)).groupby([same, piece], sort=False).agg(
                a=("a", "first"), b=("b", "first"), low=("conv_id", "first"), ids=("ids", ",".join))

    def hash_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(batch["a"].tolist(), batch["b"].tolist(), batch["ids"]):
                if (a, b) == now:
                    state.update(b"," + ids.encode())
                else:
                    if now:
                        done.append((*now, state.hexdigest()))
                    now, state = (a, b), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if now:
            yield pd.DataFrame([(*now, state.hexdigest())], columns=["a", "b", "ends_sha256"])

    order = ["a", "b", "conv_id"]
    pieces = (ends.select("node.*", "conv_id").repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInPandas(join_ids, "a long, b long, low long, ids string"))
    hashed = (pieces.repartition("a", "b").sortWithinPartitions("a", "b", "low")
              .mapInPandas(hash_pieces, "a long, b long, ends_sha256 string"))
    return hashed.select(F.struct("a", "b").alias("node"), "ends_sha256")
