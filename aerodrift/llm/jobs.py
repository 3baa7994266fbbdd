"""Corpus jobs over a data folder: each applies one operator to a whole table.

Every job takes (spark, data_dir), where data_dir holds the Parquet tables
documents, pages and benchmark, and returns one row per input row (packing: per
piece).  Besides the operator's verdicts the jobs return digests, so results
can be compared without moving texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerodrift.llm import (decontaminate, html_text, langid, odd_sketch, packing, pii, quality, simhash,
                           tokens, url_rules, warc)
from aerodrift.sources.tables import read_table

#: Host, path and verdict of the crawl's address rules.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
TOKEN_LIMIT = 2048


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the exactly matched ones."""
    found = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(exact, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.EXACT), F.sha2(joined(exact), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    judged = quality.judge_quality(read_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "distance")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    text = pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences, one row per piece."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokens.default_tokenizer())


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts of every document, and how much of it fits the limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = tokens.count_tokens(docs, tokens.default_tokenizer(), TOKEN_LIMIT)
    size: Column = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fit_chars")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a web archive and read back, repeated payloads as revisits."""
    return warc.round_trip(read_table(spark, data_dir, "pages"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The address rule that decides on every page."""
    values = ", ".join(f"('{host}', '{path}', '{verdict}')" for host, path, verdict in URL_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {values} AS rules(host, path, verdict)")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).drop("url")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = decontaminate.find_contamination(read_table(spark, data_dir, "documents"),
                                             read_table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    known = langid.fit_languages(docs.where("not held_out"))
    return (docs.select("doc_id", "held_out", langid.identify(F.col("text"), known).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document whose word pairs overlap by 80% or more, and the one to keep."""
    return odd_sketch.near_duplicate_sets(read_table(spark, data_dir, "documents"))
