"""Prepare a document table for training, stage by stage.

Each stage reads what the one before it kept, and its result is stored as
Parquet before the next one starts.  Stages take (spark, docs, data_dir) and,
except for the last, return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodrift.llm import decontaminate, packing, pii, quality, simhash, tokens
from aerodrift.llm.common import stored
from aerodrift.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """docs with text_key, which tells rows apart whose doc_id is null or used twice."""
    return docs.withColumn("text_key", F.xxhash64("text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """docs without the rows named by rejected (doc_id, text_key).

    These grow with the corpus, so each task hashes its own instead of the
    driver sending all of them around.
    """
    named = rejected.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(named.hint("shuffle_hash"), same, "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = quality.judge_quality(_keyed(docs).select("doc_id", "text_key", "text", "lang", "source"))
    return _without(docs, judged.where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    keyed = _keyed(docs).select(F.struct("doc_id", "text_key").alias("doc_id"), "text")
    copies = simhash.near_duplicates(keyed).where("doc_id <> component_id").select("doc_id.*")
    once = _without(docs, copies).withColumn("_key", F.xxhash64("text"))
    return once.dropDuplicates(["doc_id", "_key"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    found = decontaminate.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and n_chars set anew."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of fixed-length training sequences."""
    return packing.pack_documents(docs, tokens.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
