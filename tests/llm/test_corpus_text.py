"""Corpus operators on small made-up rows, compared with their slow versions."""

from __future__ import annotations

import base64
import hashlib

import plain
import pytest
from pyspark.sql import functions as F

from aerodrift.llm import decontaminate, langid, pii, quality, simhash

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
BODY = " ".join(f"word{i}" for i in range(60))
ODD = [None, "", "   \n\t ", "one", "Two words", "É À ß Σ İ 　 x", BODY, BODY, BODY + " more", "the the " * 40,
       "a\n\na\nb b b b\n" * 3, "#*$ %&| <>", "z" * 5000, " ".join(f"w{i % 900}" for i in range(4000))]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, one row repeated, one without an id, and a column named like an output."""
    rows = [(i, t, "en" if i % 3 else None, "s", "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[6], (None, "no id here", None, None, None)], SCHEMA)


# Made up for the test: none of these addresses, numbers or keys is real.
PERSONAL = ["write to a.b+c@mail-1.example.com, or x@y", "a@b.com_x@y.de..z@q.org", "1.2.3.4.5.6.7.8 and 256.1.1.1 0012.3.4.5",
            "card 4111 1111 1111 1111 and 4111111111111112, 4111-1111-1111-1111 5", "+1 (017) 555-7713 then +12 34",
            "é" * 9 + "+49 (0)30 1234567 q@w.io", "1 " * 3000, "a." * 3000 + "@x.y", "9" * 4000, "+" + " " * 3000]


def test_exact_personal_data_equals_the_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate([*PERSONAL, None, ""])), "doc_id long, text string")
    got = {r["doc_id"]: [(s["start"], s["end"], s["kind"]) for s in r["spans"] if s["exact"]]
           for r in pii.find_personal_data(docs).collect()}
    assert got == {i: plain.exact_spans(t) for i, t in enumerate([*PERSONAL, None, ""])}


def test_redaction_covers_loose_formats_and_leaves_clean_text(spark):
    key = hashlib.sha256(b"made up").hexdigest()[:40]
    docs = spark.createDataFrame([(1, f'token = "{key}" ok', 5), (2, "mail me@example.org now", 5),
                                  (3, "Version 2.0 of chapter_12_introduction_text, 1999.", 5), (4, None, 5)],
                                 "doc_id long, text string, spans int")
    got = {r["doc_id"]: (r["text"], r["spans"]) for r in pii.redact(docs).collect()}
    assert got == {1: ('token = "<SECRET>" ok', 5), 2: ("mail <EMAIL> now", 5),
                   3: ("Version 2.0 of chapter_12_introduction_text, 1999.", 5), 4: (None, 5)}


def test_redaction_covers_a_phone_number_inside_an_address(spark):
    # Made up for the test.
    docs = spark.createDataFrame([(1, "ask sales+20240115001-jane.doe@x.com or me@x.org now")], "doc_id long, text string")
    assert pii.redact(docs).first()["text"] == "ask <EMAIL> or <EMAIL> now"


def test_a_secret_is_redacted_whole_whatever_it_contains(spark):
    # Made up for the test: no real key.
    key = "sk_live_4111111111111111abcdEFGHijkl99"
    (row,) = pii.redact(spark.createDataFrame([(1, f"the key is {key} today")], "doc_id long, text string")).collect()
    assert not any(part in row["text"] for part in ("sk_live", "4111", "abcd", "kl99"))
    assert row["text"].startswith("the key is <") and row["text"].endswith("> today")


def test_long_and_divided_secrets_are_found_and_paths_are_not(spark):
    # Made up for the test: parts of hashes, not real keys.
    code = base64.b64encode(b"".join(hashlib.sha256(bytes([i])).digest() for i in range(9))).decode()
    late = "AbCdEfGhIjKlMnOpQrStUvWxYzAbCdEfGhIjK" + code[:30]
    divided = "wJk3/" + "/".join(code.replace("/", "x").replace("+", "y")[i:i + 11] for i in (0, 11, 22))[:35]
    texts = [f'secret_key = "{x}" ok' for x in (divided, code, late)]
    clean = ["see /docs/2024/05/notes-on-the-garden.html now", "and https://example.com/news/2023/the-long-way-home/ too"]
    docs = spark.createDataFrame(list(enumerate(texts + clean)), "doc_id long, text string")
    got = [r["text"] for r in pii.redact(docs).orderBy("doc_id").collect()]
    assert got == ['secret_key = "<SECRET>" ok'] * 3 + clean


def test_near_duplicates_equal_all_pairs(spark, odd):
    edits = [" ".join(w if k != i else "changed" for k, w in enumerate(BODY.split() * 6)) for i in range(0, 360, 9)]
    docs = odd.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(edits)], "doc_id long, text string"))
    rows = [r for r in docs.collect() if r["doc_id"] is not None]
    codes = {r["doc_id"]: plain.fingerprint(r["text"]) for r in rows}
    want = plain.groups(codes, 3)
    got = simhash.near_duplicates(docs).where("doc_id is not null").collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in got} == {
        (i, f"{c:016x}", want[i]) for i, c in codes.items()}


def test_crowded_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_LIMIT", 3)
    codes = [0, 1, 3, 7, 0xFF, 1 << 63, (1 << 63) | 15, 0xABCDEF0123456789, 0xABCDEF0123456789 ^ (1 << 15) ^ (1 << 40),
             *[(1 << 33) ^ (7 << k) for k in range(0, 60, 3)]]
    signed = [(c - (1 << 64) if c >> 63 else c,) for c in codes]
    groups = simhash.connect(simhash.link_fingerprints(spark.createDataFrame(signed, "code long"), 3)).collect()
    root = {r["node"]: r["root"] for r in groups}
    want = plain.groups(dict(enumerate(codes)), 3)
    pairs = [(i, j) for i in want for j in want]
    same = {(i, j) for i, j in pairs if root.get(signed[i][0], signed[i][0]) == root.get(signed[j][0], signed[j][0])}
    assert same == {(i, j) for i, j in pairs if want[i] == want[j]}


def test_statistics_equal_plain_counts(odd):
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = quality.text_statistics(odd).where("doc_id is not null").select("doc_id", *names).collect()
    assert {tuple(r) for r in got} == {(i, *plain.statistics(t)) for i, t in enumerate(ODD)}


def test_outliers_go_and_ordinary_documents_stay(spark):
    clean = [(i, " ".join(f"w{(i * 7 + k * 13) % 997}" for k in range(80 + i % 50)), "en", f"s{i % 2}", "c") for i in range(500)]
    junk = [(1000 + i, " | ".join(f"w{k}{i}" for k in range(90)), "en", "s1", "c") for i in range(60)]
    rare = [(2000, " ".join(f"unusuallylongword{k}" for k in range(90)), "yy", None, "c")]
    rare_junk = [(2001, " | ".join(f"w{k}" for k in range(90)), "xx", None, "c"),
                 *[(3000 + i, " | ".join(f"w{k}{i}" for k in range(90)), "en", "s2", "c") for i in range(5)]]
    got = quality.judge_quality(spark.createDataFrame(clean + junk + rare + rare_junk, SCHEMA))
    kept = {r["doc_id"] for r in got.where("kept").select("doc_id").collect()}
    assert kept == {r[0] for r in clean + rare}, "rare languages and sources are judged by all documents, but for their word length"
    few = quality.judge_quality(spark.createDataFrame(clean[:20] + junk[:5], SCHEMA)).where("kept")
    assert {r["doc_id"] for r in few.select("doc_id").collect()} == {r[0] for r in clean[:20]}
    assert quality.judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
    clashing = spark.createDataFrame(clean[:20], SCHEMA).withColumn("distance", F.lit("far"))
    assert dict(quality.judge_quality(clashing).dtypes)["distance"] == "double"


def test_junk_short_of_half_a_group_is_rejected(spark):
    clean = [(i, " ".join(f"w{(i * 7 + k * 13) % 997}" for k in range(80 + i % 50)), "en", "s", "c") for i in range(360)]
    junk = [(1000 + i, " | ".join(f"w{k}{i}" for k in range(90)), "en", "s", "c") for i in range(240)]
    got = quality.judge_quality(spark.createDataFrame(clean + junk, SCHEMA)).where("kept").select("doc_id").collect()
    assert {r["doc_id"] for r in got} == {r[0] for r in clean}


def test_contamination_equals_plain_search(spark, odd):
    items = {1: " ".join(BODY.split()[20:45]), 2: "Two WORDS", 3: None, 4: "", 5: "the the the the the the the the the the the",
             6: " ".join(BODY.split()[30:40]), 7: " ".join(BODY.split()[30:39]) + " other words follow here"}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = decontaminate.find_contamination(odd, bench).where("doc_id is not null").collect()
    assert {(r["doc_id"], r["n_words"], r["n_hit"], tuple(sorted(r["items"]))) for r in got} == {
        (i, n, hit, tuple(found)) for i, t in enumerate(ODD) for n, hit, found in [plain.contamination(t, items)]}
    assert len(got) == len(ODD) + 1


def test_languages_are_told_apart_on_held_out_texts(spark):
    words = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["krk", "vlk", "prst", "smrt"], "cc": ["aloha", "mahalo", "keiki"]}
    text = lambda lang, i: " ".join(words[lang][(i * k + k) % len(words[lang])] for k in range(1, 12))
    known = spark.createDataFrame([(text(k, i), k) for k in words for i in range(20)] + [(None, "aa"), ("x", None)],
                                  "text string, lang string")
    model = langid.fit_languages(known)
    asked = spark.createDataFrame([*[(text(k, i), k) for k in words for i in range(30, 40)],
                                   (None, "und"), ("", "und"), ("12 % 3", "und"), ("½ ² ①", "und")], "text string, lang string")
    rows = asked.select("lang", langid.identify(F.col("text"), model).alias("p")).select("lang", "p.*").collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in rows)


def test_more_than_64_languages_are_learned(spark):
    text = lambda k: " ".join(chr(0x4E00 + 50 * k + i) * 3 for i in range(20))
    known = spark.createDataFrame([(text(k), f"l{k:02}") for k in range(70)], "text string, lang string")
    found = known.select("lang", langid.identify(F.col("text"), langid.fit_languages(known))["lang_pred"].alias("p")).collect()
    assert len(found) == 70 and all(r["lang"] == r["p"] for r in found)
