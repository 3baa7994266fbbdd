"""Tokens, packing, pages, addresses and archives on small made-up rows."""

from __future__ import annotations

import io
import random
import re
import struct
import time
import zipfile
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from aerodrift.llm import html_text, packing, tokens, url_rules, warc

TEXTS = [None, "", " ", "It's Don't ÀÉÎ œuvre <|endoftext|>x 12a3 ΣΑΣ İstanbul\t\x1c a  b\n\nc á 日本語。\r\n(hello), x-y --",
         "word " * 300, "plain text.", "plain text."]


@pytest.fixture(scope="module")
def ids():
    encode = Tokenizer.from_file(tokens.default_tokenizer()).encode
    return lambda text: encode(text or "", add_special_tokens=False).ids


def test_prefix_counts_equal_the_tokenizer_at_every_prefix(spark, ids):
    docs = spark.createDataFrame([(t, "clash") for t in TEXTS], "text string, n_tokens string")
    for r in tokens.count_tokens(docs, tokens.default_tokenizer(), 20, prefixes=True).collect():
        counts = [len(ids(r["text"][:n])) for n in range(len(r["text"] or "") + 1)] if r["text"] else [0]
        assert r["prefix_tokens"] == counts and r["n_tokens"] == counts[-1]
        assert r["fit_chars"] == max(n for n, c in enumerate(counts) if c <= 20)


def test_prefix_counts_of_mixed_scripts_and_signs_equal_the_tokenizer(ids):
    words = tokens.vocabulary(tokens.default_tokenizer())
    pick = random.Random(5)
    signs = ["abcdeth ", "thein's!?", "ACGT", "01aé÷×ß ", "".join(map(chr, range(256))), "日本語のaé ", "😂🇺🇸!", "e\u0301İΣς "]
    texts = ["".join(pick.choices(s, k=50)) for s in signs for _ in range(15)]
    for text in [*texts, "they'll've 'r 'lland", "a!<|endoftext|>?<|startoftext|b"]:
        counts, want = tokens.PrefixCounts(text, words), [len(ids(text[:n])) for n in range(len(text) + 1)]
        assert counts.table() == want
        assert [counts.longest_within(b) for b in range(want[-1])] == [
            max(n for n, c in enumerate(want) if c <= b) for b in range(want[-1])]
        assert words.ids(text) == struct.pack(f"<{want[-1]}I", *ids(text))


def test_short_texts_are_counted_by_their_prefixes_too(monkeypatch):
    """A text within the budget gets its count from the prefix counts, not from encoding it whole."""
    words = tokens.vocabulary(tokens.default_tokenizer())
    monkeypatch.setattr(words.prefixes, "counts", lambda piece: [7] * len(piece))
    assert tokens.PrefixCounts("two words", words).total == 14


@pytest.mark.parametrize("signs", ["ACGT", "日本語の", "=-_"])
def test_long_texts_without_spaces_are_counted_at_once(ids, signs):
    text = "".join(random.Random(7).choices(signs, k=100_000))
    started = time.monotonic()
    counts = tokens.PrefixCounts(text, tokens.vocabulary(tokens.default_tokenizer()))
    end = counts.longest_within(2048)
    assert time.monotonic() - started < 30
    assert counts.total == len(ids(text)) and len(ids(text[:end])) <= 2048 < len(ids(text[:end + 1]))


@pytest.mark.parametrize("targets", [None, {"a": 0.9, None: 0.1}])
def test_packing_keeps_every_token_once(spark, ids, targets):
    rows = [(i % 9, TEXTS[i % len(TEXTS)], ["a", "a", "b", None][i % 4], "clash") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, length string")
    pieces = packing.pack_documents(docs, tokens.default_tokenizer(), window=64, targets=targets).collect()
    whole = {(d, *ids(t), 2) for d, t, _, _ in rows}
    assert sum(p["length"] for p in pieces) == sum(len(ids(t)) + 1 for _, t, _, _ in rows)
    for p in pieces:
        cut = slice(p["start"] + 1, p["start"] + 1 + p["length"])
        assert any(len(w) - 1 == p["doc_tokens"] and w[0] == p["doc_id"]
                   and zlib.crc32(struct.pack(f"<{p['length']}I", *w[cut])) == p["ids_crc32"]
                   for w in whole if len(w) >= cut.stop)
    last = max(p["sequence_id"] for p in pieces)
    for k in range(last + 1):
        end = 0
        for p in sorted((p for p in pieces if p["sequence_id"] == k), key=lambda p: p["offset"]):
            assert p["offset"] == end
            end += p["length"]
        assert end == 64 or k == last


def test_every_window_keeps_the_source_mixture(spark):
    rows = [(i, "word " * (5 + i % 7), "big" if i % 4 else "small") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    pieces = packing.pack_documents(docs, tokens.default_tokenizer(), window=256).toPandas()
    shares = pieces[pieces["source"] == "small"].groupby("sequence_id")["length"].sum() / 256
    assert shares.iloc[:-1].between(0.25 - 0.12, 0.25 + 0.12).all()


def test_main_text_leaves_out_everything_around_the_article(spark):
    page = ('<html><title>T</title><script>var t="</p>";</script><body><header><a href="/">Home</a></header>'
            '<nav><a>A</a> <a>B</a></nav><!-- <p>no</p> --><div class="cookie-notice">We use cookies on this site.</div>'
            '<article><header><h1>Cats &amp; dogs</h1></header><p>First&nbsp;one,\n<b>bo</b>ld  <a href="x>y">link</a>.<p>Yes.</p>'
            '<form><label>Mail</label><input></form></article><section id="comments"><article><p>Nice article, I say.</p>'
            '</article></section><aside>More</aside><footer>&copy; us</footer>')
    got = html_text.main_text(page)
    assert got == "Cats & dogs First one, bold link. Yes."
    assert [html_text.main_text(p) for p in (None, "", "<p", "<!-- x", "<script>a")] == [""] * 5
    df = spark.createDataFrame([(page,), (None,)], "html string").select(html_text.extract_text(F.col("html")).alias("t"))
    assert {r["t"] for r in df.collect()} == {got, ""}


@pytest.mark.parametrize("before", ['<svg class="i"/>', "<button>", "<select>", "<object>", "<noscript>", "<svg>"])
def test_unclosed_elements_swallow_no_article(before):
    later = "<button>Send</button><svg><text>x</text></svg><select></select><object></object><noscript>n</noscript>"
    page = f"<body><div>{before}</div><article><p>{'Cats sleep. ' * 20}</p></article><footer>{later}</footer>"
    assert html_text.main_text(page) == " ".join(["Cats sleep."] * 20)


@pytest.mark.parametrize("wrapper", ['body class="no-sidebar comments-open"', 'div class="header-fixed"', 'body class="widget"',
                                     'div class="elementor-widget"', 'div class="widget"', 'form id="page-form"'])
@pytest.mark.parametrize("inner", ["article", "div"])
def test_layout_names_around_the_article_lose_no_text(wrapper, inner):
    page = (f"<{wrapper}><{inner}><p>{'Cats sleep. ' * 30}</p></{inner}>"
            f"<section id='comments'><article><p>{'I say so. ' * 9}</p></article></section></{wrapper.split()[0]}>")
    assert html_text.main_text(page) == " ".join(["Cats sleep."] * 30)


def test_the_longest_fitting_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("b.com", "/x", "block"), ("a.b.com", "/x/", "allow"),
                                   (None, "/", "block")], "host string, path string, verdict string")
    cases = [("http://B.com/xy", "b.com/x", "block"), ("http://a.b.com/x/1?q", "a.b.com/x/", "allow"),
             ("https://a.b.com/x", "b.com/x", "block"), ("http://ab.com/x", "com/", "allow"), ("http://b.com", None, "allow"),
             ("b.com/x", None, "allow"), (None, None, "allow"), ("http://b.com/xy", "b.com/x", "block")]
    pages = spark.createDataFrame([(i, u, "clash") for i, (u, _, _) in enumerate(cases)], "page_id long, url string, rule string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: (rule, verdict) for i, (_, rule, verdict) in enumerate(cases)}
    assert url_rules.judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(cases)


def test_archives_return_every_payload(spark, tmp_path):
    long = "<p>é\r\n\r\n</p>" * 30
    pages = spark.createDataFrame([(5, "http://a/ä b", long), (3, None, long), (9, "u", long), (7, "u", "short"), (8, "u", "short"),
                                   (1, "u", None), (2, "u", "")], "page_id long, url string, html string")
    archives = warc.write_archives(pages, str(tmp_path))
    rows = {r["page_id"]: r for r in warc.read_archives(archives, str(tmp_path), payloads=True).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in rows.items()} == {
        3: ("response", None), 5: ("revisit", 3), 9: ("revisit", 3), **{i: ("response", None) for i in (1, 2, 7, 8)}}
    assert rows[3]["payload"] == long.encode() and rows[5]["payload_bytes"] == len(long.encode())
    assert warc.round_trip(pages.limit(0)).count() == 0


def test_zip_directories_with_64_bit_fields_are_read():
    class Sized(io.BytesIO):
        def size(self) -> int:
            return len(self.getvalue())

    file = Sized()
    with zipfile.ZipFile(file, "w") as z:
        for i in range(66_000):
            z.writestr(f"{i}", b"")
        z.writestr("last", b"content")
    start, length = warc.stored_members(file)["last"]
    assert file.getvalue()[start:start + length] == b"content"


def test_every_window_keeps_to_the_mixture_with_long_documents(spark):
    # Made-up sources with 50, 30 and 20 percent of the tokens, in documents of up to several windows.
    lengths = {"a": [3000, 10, 1989, 1], "b": [2500, 500], "c": [1990, 10]}
    docs = spark.createDataFrame([(f"{s}{i}", "word " * (n - 1), s) for s, sizes in lengths.items() for i, n in enumerate(sizes)],
                                 "doc_id string, text string, source string")
    pieces = packing.pack_documents(docs, tokens.default_tokenizer(), window=1000).toPandas()
    assert len(pieces.groupby("sequence_id")) == 10 and pieces["length"].sum() == 10_000
    filled = pieces.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    for source, share in (("a", 500), ("b", 300), ("c", 200)):
        assert filled[source].between(share - 1, share + 1).all()


def outer_join(df):
    """The kind of the last join in df's physical plan."""
    return re.search(r"\w+Join", df._jdf.queryExecution().executedPlan().toString())[0]


def test_rows_that_grow_with_the_corpus_are_not_sent_through_the_driver(spark):
    """Neither pieces nor rejected documents are broadcast, even while they are few."""
    docs = spark.createDataFrame([(k, "a few words", "web") for k in range(20)], "doc_id long, text string, source string")
    assert outer_join(packing.pack_documents(docs, tokens.default_tokenizer())) == "ShuffledHashJoin"
    rejected = docs.where("doc_id < 5").select("doc_id", F.xxhash64("text").alias("text_key"))
    left = corpus_pipeline._without(docs, rejected)
    assert outer_join(left) == "ShuffledHashJoin"
    assert sorted(r["doc_id"] for r in left.collect()) == list(range(5, 20))
