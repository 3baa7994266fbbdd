"""Judge page addresses by a list of host and path rules.

A blocked Bloom filter of the listed addresses keeps the bits of a key in one
block, so one lookup per candidate passes the few possible hits on to an exact
join with the list, which removes false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerodrift.llm.common import lower_ascii

#: Listed keys per 64-bit block; eight leave about one false positive in forty.
KEYS_PER_BLOCK = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ://."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    rest = F.when(rest.isNotNull(), F.substring(url, F.length(rest) + F.lit(4), F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return (lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def _bits(key: Column) -> Column:
    """Three of a block's 64 bits, taken from different parts of the key."""
    one = F.lit(1).cast("long")
    at = [F.shiftrightunsigned(key, s).bitwiseAND(F.lit(63)).cast("int") for s in (40, 48, 56)]
    parts = [F.call_function("shiftleft", one, a) for a in at]
    return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2])


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """pages (url) with host, path, rule and verdict added (clashing columns are replaced).

    rules has host, path and verdict.  A rule fits its host and every subdomain
    if the address's path starts with the rule's path; the longest fitting rule
    decides, and `otherwise` where none fits.  Null rules fit nothing.
    """
    listed = rules.where("host is not null and path is not null").select(
        "host", "path", "verdict", F.xxhash64("host", "path").alias("key"))
    lengths = F.collect_set(F.length("path"))
    size = listed.agg(F.count("*"), F.max(F.size(F.split("host", r"\."))), lengths).first()
    blocks, labels, lengths = max(1, size[0] // KEYS_PER_BLOCK), size[1] or 0, sorted(size[2])
    bloom = (listed.groupBy(F.pmod("key", F.lit(blocks)).alias("block"))
             .agg(F.bit_or(_bits(F.col("key"))).alias("bits")))

    host, path = host_and_path(F.col("url"))
    urls = pages.select("url", host.alias("host"), path.alias("path")).distinct()
    # Only as many trailing labels and as long path prefixes as some rule has.
    names = F.split("host", r"\.")
    tails = F.transform(F.sequence(F.lit(1), F.least(F.size(names), F.lit(max(labels, 1)))),
                        lambda n: F.array_join(F.slice(names, -n, n), "."))
    heads = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths])
                     if lengths else F.array().cast("array<string>"), lambda p: p.isNotNull())
    tried = (urls.select("url", F.explode(tails).alias("host"), heads.alias("heads"))
             .select("url", "host", F.explode("heads").alias("path"))
             .withColumn("key", F.xxhash64("host", "path"))
             .withColumn("block", F.pmod("key", F.lit(blocks))))
    possible = tried.join(bloom, "block").where(F.col("bits").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))
    fitting = possible.select("url", "host", "path").join(listed.drop("key"), ["host", "path"])
    rule = F.struct((F.length("host") + F.length("path")).alias("n"), F.length("host").alias("h"),
                    F.concat("host", "path").alias("rule"), "verdict")
    best = fitting.groupBy(F.col("url").alias("_url")).agg(F.max(rule).alias("_best"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*kept, host.alias("host"), path.alias("path"))
            .join(best, F.col("url") == F.col("_url"), "left")
            .select(*kept, "host", "path", F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(otherwise)).alias("verdict")))
