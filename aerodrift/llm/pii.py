"""Find and redact personal data: exact formats first, boosted trees for everything looser.

Patterns with a check of their own (addresses, card numbers, phone numbers) are
taken as they are.  Wider patterns then propose further spans, which may
overlap.  Gradient-boosted trees score them by format and context, and a
threshold per kind, set on held-out examples, selects those to redact.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerodrift.llm.common import stored

OCTET = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Kinds in the order that breaks ties: a text that must occur, the pattern, and the check of a match.
#: Matches start where a run of their characters starts, or right after the last match.
EXACT = {
    "email": ("@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              lambda v: F.lit(True)),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
           lambda v: v.rlike(rf"^({OCTET}\.){{3}}{OCTET}$")),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++",
             lambda v: F.length(_digits(v)).between(14, 19) & F.call_function("luhn_check", _digits(v))),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]",
              lambda v: F.length(_digits(v)).between(10, 15)),
}
#: Wider patterns; what they find is only a candidate.
LOOSE = {
    "secret": ("", r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{20,}+={0,2}+"),
    "phone": ("", r"(?<![0-9+.-])[(]?[0-9]{2,4}[) ./-]{1,2}[0-9]{3,4}[ ./-]?[0-9]{3,5}(?![0-9.-])"),
    "email": ("at", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++"
                    r"(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++"),
}
KINDS = [*EXACT, "secret"]
CONTEXT = 24
FEATURES = ["is_secret", "is_phone", "is_email", "size", "digit_share", "letter_share", "groups", "changes",
            "hex_only", "mixed_case", "named_before", "quoted", "joined"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def matches(text: Column, needed: str, pattern: str, kind: str, exact: bool) -> Column:
    """All matches in order: start and end in code points, kind, exact, value and the text around it."""
    of = "array<struct<start:int,end:int,kind:string,exact:boolean,value:string,before:string,after:string>>"
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(gaps.alias("gap"), F.concat(hits, F.array(F.lit(""))).alias("hit"),
                         F.concat(F.slice(gaps, 2, F.size(gaps)), F.array(F.lit(""))).alias("next"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"),
                        F.lit(exact).alias("exact"), x["hit"].alias("value"),
                        F.right(x["gap"], F.lit(CONTEXT)).alias("before"), F.left(x["next"], F.lit(1)).alias("after"))
        good = EXACT[kind][2](x["hit"]) if exact else F.lit(True)
        found = F.when((x["hit"] != "") & good, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    none = F.array().cast(of)
    walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.contains(needed) & text.rlike(pattern), walked).otherwise(none)


def with_features(spans: DataFrame) -> DataFrame:
    """Add the numbers the trees see; spans has kind, value, before and after."""
    value, size = F.col("value"), F.greatest(F.length("value"), F.lit(1))
    share = lambda kept: F.length(F.regexp_replace(value, f"[^{kept}]+", "")) / size
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    named = r"(?i)(token|secret|key|passw|api|auth|tel|phone|fon|mobil|call|mail|contact)[^A-Za-z0-9]{0,12}$"
    return spans.withColumns({
        "is_secret": flag(F.col("kind") == "secret"), "is_phone": flag(F.col("kind") == "phone"),
        "is_email": flag(F.col("kind") == "email"), "size": size.cast("double"),
        "digit_share": share("0-9"), "letter_share": share("A-Za-z"),
        "groups": F.size(F.split(value, "[^A-Za-z0-9]+")).cast("double"),
        # Random codes change between small letters, capitals and digits far more often than words do.
        "changes": (F.size(F.split(value, "(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])")) - 1) / size,
        "hex_only": flag(value.rlike("^([0-9a-f]+|[0-9A-F]+)$")),
        "mixed_case": flag(value.rlike("[a-z]") & value.rlike("[A-Z]")),
        "named_before": flag(F.col("before").rlike(named)),
        "quoted": flag(F.col("before").rlike("[\"'`]$")),
        "joined": flag(F.col("before").rlike("[A-Za-z0-9/_=.-]$") | F.col("after").rlike("^[A-Za-z0-9/_=]"))})


def examples(spark: SparkSession, rows: int) -> DataFrame:
    """Labelled candidates with made-up numbers, drawn from typical ways of writing them."""
    digits = lambda k, n: F.lpad(F.pmod(F.xxhash64("id", F.lit(k)), F.lit(10 ** n)).cast("string"), n, "0")
    code = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(code)), "[^A-Za-z0-9]", "x")
    raw = F.base64(F.unhex(F.concat(code, F.sha2(code, 256))))
    say = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
    kinds = [
        ("secret", F.substring(code, 1, 40), 'token = "', '"', 1), ("secret", F.substring(code, 1, 32), "api_key=", " ", 1),
        ("secret", F.substring(base64, 1, 36), "secret: ", " ", 1), ("secret", F.upper(F.substring(code, 1, 40)), 'TOKEN = "', '"', 1),
        ("secret", F.substring(raw, 1, 40), 'secret_key = "', '"', 1), ("secret", F.substring(raw, 9, 40), "with ", " ", 1),
        ("secret", F.repeat(raw, 4), "token: ", " ", 1), ("secret", raw, "key=", " ", 1),
        ("secret", say("/images/", digits(1, 4), "/", digits(2, 2), "/photo-of-the-house"), "see ", ".", 0),
        ("secret", say("/path/", digits(1, 4), "/The-Story-of-Anna-and-Tom/"), "example.com", " ", 0),
        ("secret", say("/Users/Anna", digits(1, 2), "/Documents/Reports"), "in ", " ", 0),
        ("secret", say("page-", digits(1, 4), "-of-the-yearly-report"), "see ", " ", 0),
        ("secret", say("chapter_", digits(2, 2), "_introduction_text"), "in ", ".", 0),
        ("secret", say(digits(3, 12), digits(4, 12)), "number ", " ", 0),
        ("secret", say("img-", digits(5, 8), "-", digits(6, 8)), "/", ".", 0),
        ("phone", say("(", digits(1, 3), ") ", digits(2, 3), "-", digits(3, 4)), "Tel. ", " ", 1),
        ("phone", say(digits(1, 3), "-", digits(2, 3), "-", digits(3, 4)), "call ", ".", 1),
        ("phone", say("(", digits(4, 3), ") ", digits(5, 3), "-", digits(6, 4)), "the ", " ", 1),
        ("phone", say(digits(4, 3), " ", digits(5, 3), " ", digits(6, 3)), "about ", " ", 0),
        ("phone", say(F.lit("2024"), "/", digits(1, 3), "/", digits(2, 4)), "file ", " ", 0),
        ("phone", say(digits(1, 3), ".", digits(2, 3), digits(3, 3)), "sum of ", " ", 0),
        ("email", say("user", digits(1, 3), " (at) example (dot) com"), "mail ", " ", 1),
        ("email", say("user", digits(1, 3), "[at]example.org"), "write to ", " ", 1),
        ("email", say("look (at) page", digits(1, 2), ".", digits(2, 2)), "please ", " ", 0),
    ]
    drawn = F.get(F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value"), F.lit(b).alias("before"),
                                     F.lit(a).alias("after"), F.lit(float(y)).alias("label"))
                            for k, v, b, a, y in kinds]), F.pmod("id", F.lit(len(kinds))).cast("int"))
    return spark.range(rows).repartition(1).select("id", drawn.alias("x")).select("id", "x.*")


def fit_scorer(spark: SparkSession, rows: int = 4_800) -> tuple[PipelineModel, dict[str, float]]:
    """Boosted trees over candidate features, and per kind the score above all held-out false candidates."""
    table = with_features(examples(spark, rows)).cache()
    held = F.pmod(F.xxhash64("id"), F.lit(4)) == 0
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxDepth=3, maxIter=8, stepSize=0.3, seed=7).fit(assembler.transform(table.where(~held)))
    model = PipelineModel([assembler, trees])
    false = (model.transform(table.where(held & (F.col("label") == 0)))
             .groupBy("kind").agg(F.max(_score()).alias("most")).collect())
    table.unpersist()
    return model, {r["kind"]: max(0.5, r["most"] + 0.01) for r in false}


def _score() -> Column:
    return vector_to_array("probability")[1]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of docs (doc_id, text) with spans.

    spans is an array of start, end (code points, end exclusive), kind and
    exact, by start, then kind.  Matches of the exact formats always stay;
    candidates join them if the trees accept them and they don't lie inside
    another span.  Spans may overlap, as a card number in a key does.  Null and empty texts have none; repeated rows are alike; other
    columns are ignored.
    """
    spark, text = docs.sparkSession, F.coalesce("text", F.lit(""))
    numbered = text.rlike("[0-9]")
    found = F.concat(*[F.when(numbered | F.lit(kind == "email"), matches(text, needed, pattern, kind, True))
                       .otherwise(F.array()) for kind, (needed, pattern, _) in EXACT.items()],
                     *[F.when(numbered | F.lit(kind == "email"), matches(text, needed, pattern, kind, False))
                       .otherwise(F.array()) for kind, (needed, pattern) in LOOSE.items()])
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", found.alias("found")))
    spans = rows.select("row", F.explode("found").alias("s")).select("row", "s.*")

    model, least = fit_scorer(spark)
    wanted = F.coalesce(*[F.when(F.col("kind") == k, F.lit(t)) for k, t in least.items()], F.lit(0.5))
    loose = model.transform(with_features(spans.where("not exact"))).where(_score() >= wanted).select(*spans.columns)
    order = Window.partitionBy("row").orderBy("start", F.desc("exact"), F.desc("end"))
    covered = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    chosen = spans.where("exact").union(loose).withColumn("covered", covered).where(F.col("exact") | (F.col("covered") < F.col("end")))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    sorted_spans = F.transform(
        F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind", "exact"))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"), s["exact"].alias("exact")))
    per_row = chosen.groupBy("row").agg(sorted_spans.alias("spans"))
    return rows.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(per_row.schema["spans"].dataType)).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text and others) with every span in text replaced by its kind, like <EMAIL>.

    Overlapping spans are replaced as one, by the kind of the first.  A null
    text stays null; all other columns stay as they are.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_key"))
    found = (find_personal_data(docs.select(key.alias("doc_id"), "text")).where(F.size("spans") > 0)
             .dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("_found"), F.col("spans").alias("_spans")))

    def step(done: Column, s: Column) -> Column:
        part = F.concat(F.substring("text", done["at"] + 1, s["start"] - done["at"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        new = F.when(s["start"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], F.array(part)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), new.alias("parts"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    redacted = F.aggregate("_spans", none, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring("text", done["at"] + 1, F.length("text"))))
    text = F.when(F.col("_spans").isNotNull(), redacted).otherwise(F.col("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_found.doc_id")) & (F.xxhash64("text") == F.col("_found.text_key"))
    return docs.join(found, same, "left").withColumn("text", text).drop("_found", "_spans")
