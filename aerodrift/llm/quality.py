"""Quality rules for documents: fixed limits and robust multivariate outliers.

Each document becomes a vector of transformed text statistics.  For every
language and source the minimum-covariance-determinant method estimates centre
and spread from the most central half of its documents, so junk can't widen the
limits it is judged by unless it is the majority.  Documents at too large a Mahalanobis
distance are rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodrift.llm.common import SPACES, stored, words

STATISTICS = ["word_length", "symbol_rate", "repeat_line_rate", "repeat_word_rate"]
#: Smallest standard deviation of each statistic: below it, differences mean nothing.
LEAST_SPREAD = [0.08, 0.3, 0.5, 0.5]
#: Share of central documents: the least that is still a majority, so the estimate stands most junk.
CENTRAL = 0.5


def text_statistics(docs: DataFrame) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words added.

    n_repeat_words counts the words inside three-word windows that occur at
    least twice in the text.  Windows are compared by 64-bit hashes.
    """
    text, kept = F.coalesce("text", F.lit("")), docs.columns
    has_word = F.lit(f"[^{SPACES}]")
    lines = docs.withColumns({
        "_words": words(text),
        "_lines": F.filter(F.split(text, "\n"), lambda line: F.rlike(line, has_word))})
    hashed = lines.select(
        *kept, F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"))
    kept = [*kept, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    at = lambda name, i: F.get(F.col(name), i)
    windows = hashed.select(*kept, F.when(F.size("_hashes") > 3, F.transform(
        F.slice("_hashes", 1, F.size("_hashes") - 2),
        lambda h, i: F.xxhash64(h, at("_hashes", i + 1), at("_hashes", i + 2)))).alias("_windows"))
    # Only texts with some repeated window pay for sorting them.
    ordered = windows.select(*kept, F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("_sorted"))
    twice = ordered.select(*kept, F.filter("_sorted", lambda w, k: (
        w["h"].eqNullSafe(at("_sorted", k - 1)["h"]) | w["h"].eqNullSafe(at("_sorted", k + 1)["h"]))).alias("_twice"))
    covered = F.array_distinct(F.flatten(F.transform(
        "_twice", lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))))
    return twice.select(*kept, F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"))


def _vector(s: DataFrame) -> dict[str, Column]:
    """The statistics on scales where ordinary texts are roughly normal."""
    per_100 = lambda c: F.log1p(F.col(c) * 100 / F.greatest("n_words", F.lit(1)))
    return {"word_length": F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))),
            "symbol_rate": per_100("n_symbols"), "repeat_line_rate": per_100("n_dup_lines"),
            "repeat_word_rate": per_100("n_repeat_words")}


def _chi2_below(x: float, dims: int) -> float:
    """Share of a chi-square distribution below x, for an even number of dimensions."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(dims // 2))


def _chi2_limit(share: float, dims: int) -> float:
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if _chi2_below(mid, dims) < share else (low, mid)
    return low


def _estimates(central: DataFrame, widen: float) -> DataFrame:
    """Per stratum the centre and the inverse Cholesky factor of the covariance, as columns m_i and w_i_j."""
    dims = range(len(STATISTICS))
    t = central.groupBy("stratum").agg(
        *[F.avg(STATISTICS[i]).alias(f"m_{i}") for i in dims],
        *[F.covar_pop(STATISTICS[i], STATISTICS[j]).alias(f"c_{i}_{j}") for i in dims for j in range(i + 1)])
    for i in dims:
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") * widen - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            least = F.lit(LEAST_SPREAD[i] ** 2)
            t = t.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(0.0)) + least) if i == j else rest / F.col(f"l_{j}_{j}"))
    for j in dims:
        for i in range(j, len(dims)):
            above = sum((F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)), F.lit(0.0))
            t = t.withColumn(f"w_{i}_{j}", (F.lit(float(i == j)) - above) / F.col(f"l_{i}_{i}"))
    return t.select("stratum", *[f"m_{i}" for i in dims], *[f"w_{i}_{j}" for i in dims for j in range(i + 1)])


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """rows with the squared Mahalanobis distance to their stratum's centre."""
    axes = [sum((F.col(f"w_{i}_{j}") * (F.col(STATISTICS[j]) - F.col(f"m_{j}")) for j in range(i + 1)), F.lit(0.0))
            for i in range(len(STATISTICS))]
    joined = rows.drop("distance").join(estimates, "stratum")
    return joined.select(*rows.drop("distance").columns, sum((a * a for a in axes), F.lit(0.0)).alias("distance"))


def judge_quality(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5,
                  farthest: float = 9.0, steps: int = 3, least_rows: int = 200) -> DataFrame:
    """docs without text, with the statistics, base_failed and kept added.

    base_failed: fewer than least_words words, or more than most_repeated of
    them in repeated windows.  The others are kept unless they lie more than
    `farthest` robust standard deviations from their centre.  Languages and sources with under least_rows
    documents are judged by the estimate for their language, and languages with
    as few by one for all documents.  Word lengths then count relative to their
    language's median, since they differ between languages.  Null texts have no words; null languages and sources count as values; other
    columns pass through, except that clashing names are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    names = [c for c in docs.columns if c not in (*made, "text", "distance")]
    carried = F.struct(*names).alias("row")
    s = text_statistics(docs.select("text", "lang", "source", carried))
    s = s.select("row", "lang", "source", *made[:5],
                 ((F.col("n_words") < least_words)
                  | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))).alias("base_failed"))
    s = stored(s.withColumns(_vector(s)))
    judged = s.where(~F.col("base_failed"))

    counts = judged.groupBy("lang", "source").agg(F.count("*").alias("n"))
    by_lang = judged.groupBy("lang").agg(F.count("*").alias("n_lang"), F.percentile_approx("word_length", 0.5).alias("usual_length"))
    same_lang, same_source = F.col("s.lang").eqNullSafe(F.col("c.lang")), F.col("s.source").eqNullSafe(F.col("c.source"))
    # Tables with a row per stratum are stored: their size is then known, and small ones need no shuffle.
    strata = stored(counts.alias("s").join(by_lang.alias("c"), same_lang).select(
        "s.lang", "s.source", "usual_length", F.when(F.col("n") >= least_rows, F.xxhash64("s.lang", "s.source", F.lit(2)))
        .when(F.col("n_lang") >= least_rows, F.xxhash64("s.lang", F.lit(1))).otherwise(F.lit(0)).alias("stratum")))
    # A stratum that judges small groups is estimated from all documents of its language, or of the table.
    levels = F.explode(F.array_distinct(F.array("stratum", F.xxhash64("lang", F.lit(1)), F.lit(0))))
    parts = stored(strata.select("lang", "source", "usual_length", levels.alias("stratum"))
                   .join(strata.select("stratum").distinct(), "stratum", "left_semi"))
    relative = F.when(F.col("stratum") == 0, F.col("word_length") - F.col("usual_length")).otherwise(F.col("word_length"))
    rows, sample = (judged.alias("s").join(t.alias("c"), same_lang & same_source).select("s.*", "stratum", "usual_length")
                    .withColumn("word_length", relative).drop("usual_length") for t in (strata, parts))

    # Start from medians and scaled median deviations, then let each step keep the central rows.
    # LEAST_SPREAD, part of every estimate, makes even those from a few rows usable.
    middle = stored(sample.groupBy("stratum").agg(*[F.percentile_approx(x, 0.5).alias(f"_m{i}") for i, x in enumerate(STATISTICS)]))
    start = sum((((F.col(x) - F.col(f"_m{i}")) / LEAST_SPREAD[i]) ** 2 for i, x in enumerate(STATISTICS)), F.lit(0.0))
    near = sample.join(middle, "stratum").select("stratum", *STATISTICS, start.alias("distance"))
    widen = CENTRAL / _chi2_below(_chi2_limit(CENTRAL, len(STATISTICS)), len(STATISTICS) + 2)
    for _ in range(steps):
        cut = stored(near.groupBy("stratum").agg(F.percentile_approx("distance", CENTRAL).alias("_cut")))
        estimates = stored(_estimates(near.join(cut, "stratum").where("distance <= _cut"), widen))
        near = _with_distance(near, estimates)
    verdicts = _with_distance(rows, estimates).withColumn("kept", F.col("distance") <= farthest ** 2)
    failed = s.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    columns = ["row.*", *made, "distance"]
    return verdicts.select(*columns).unionByName(failed.select(*columns))
