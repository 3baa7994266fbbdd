"""Identify the language of a text with a bit-sliced Bloom filter of character n-grams.

The filter is one array of language bitmasks, as wide as the languages need.  An n-gram's slots, combined by
AND, name all languages that know it at once.  Hits are counted per language,
freed of the expected false positives, and the largest share decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodrift.llm.common import stored

NOT_LETTERS = re.compile(r"[\W\d_]+")
HASHES = 3


def gram_hashes(text: str, size: int) -> np.ndarray:
    """Hashes of the text's lower-cased letter n-grams, word ends included; empty without letters."""
    plain = NOT_LETTERS.sub(" ", text.lower()).strip()
    if not any(map(str.isalpha, plain)):  # signs such as ½ count as parts of words, but are no letters
        return np.empty(0, np.uint64)
    codes = np.frombuffer(f" {plain} ".encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    size = min(size, len(codes))
    h = np.zeros(len(codes) - size + 1, np.uint64)
    for k in range(size):
        h = (h ^ codes[k:k + len(h)]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


@dataclass
class LanguageFilter:
    """languages[i] owns bit i % 64 of mask i // 64 in every slot; false_rates[i] is its share of chance hits."""

    languages: list[str]
    slots: np.ndarray
    false_rates: np.ndarray
    gram: int

    def slot_numbers(self, h: np.ndarray) -> list[np.ndarray]:
        top = np.uint64(len(self.slots) - 1)
        return [(h >> np.uint64(20 * k)) & top for k in range(HASHES)]

    def add(self, language: int, h: np.ndarray) -> None:
        for at in self.slot_numbers(h):
            self.slots[at, language // 64] |= np.uint64(1 << language % 64)

    def knows(self, masks: np.ndarray, language: int) -> np.ndarray:
        """Which rows of masks have the language's bit."""
        return masks[:, language // 64] & np.uint64(1 << language % 64) != 0

    def shares(self, text: str) -> np.ndarray | None:
        """Per language the share of the text's n-grams it knows; None without letters."""
        h = gram_hashes(text, self.gram)
        if not len(h):
            return None
        known = np.bitwise_and.reduce([self.slots[at] for at in self.slot_numbers(h)])
        hits = np.array([np.count_nonzero(self.knows(known, i)) for i in range(len(self.languages))])
        return np.clip((hits / len(h) - self.false_rates) / (1 - self.false_rates), 0, 1)


def fit_languages(labelled: DataFrame, gram: int = 4, texts_per_language: int = 2_000,
                  grams_per_language: int = 4_000, slots: int = 1 << 17) -> LanguageFilter:
    """Learn from labelled (text, lang), rows with nulls aside.

    Uses about texts_per_language distinct texts of each language, chosen by
    their hash, and the grams_per_language n-grams that most of them contain.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    languages = [r["lang"] for r in sizes]
    result = LanguageFilter(languages, np.zeros((slots, -(-len(languages) // 64)), np.uint64), np.zeros(len(languages)), gram)
    if not languages:
        return result
    parts = 1 << 30
    limits = labelled.sparkSession.createDataFrame(
        [(r["lang"], min(parts, parts * texts_per_language // r["count"])) for r in sizes], "lang string, most long")
    chosen = (rows.join(F.broadcast(limits), "lang").where(F.pmod(F.xxhash64("text"), F.lit(parts)) < F.col("most"))
              .select("text", "lang"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                h, n = np.unique(np.concatenate([np.unique(gram_hashes(t, gram)) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": h.view(np.int64), "n": n})

    # Stored, so that the texts are read once and not once per language.
    counts = stored(chosen.distinct().mapInPandas(count, "lang string, gram long, n long")
                    .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    for i, lang in enumerate(languages):
        top = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(grams_per_language)
        result.add(i, top.select("gram").toPandas()["gram"].to_numpy(np.int64).view(np.uint64))
    filled = [np.mean(result.knows(result.slots, i)) for i in range(len(languages))]
    result.false_rates = np.array(filled) ** HASHES
    return result


def identify(text: Column, languages: LanguageFilter) -> Column:
    """A struct of lang_pred and score (0 to 1) for each text.

    Null texts and texts without letters are `und` with score 0; ties go to the
    language with more labelled texts.
    """
    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            shares = languages.shares(t) if t and languages.languages else None
            best = None if shares is None else int(np.argmax(shares))
            rows.append(("und", 0.0) if best is None else (languages.languages[best], float(shares[best])))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])
    return judge(text)
