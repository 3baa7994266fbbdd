"""Extract the main text of web pages with shallow text features.

A page becomes a flat list of text blocks.  A decision tree, trained on a small
table of labelled example pages, judges each block by its own word count and
link density, those of its neighbours, and the part of the page it stands in.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Comments, elements whose content is no text, and tags.  Unclosed comments and elements of raw text end with
#: the page, as in browsers; the others count as plain tags when unclosed.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(template|noscript|iframe|svg|object|select|button)\b[^>]*>(?:(?!<\2\b).)*?</\2\s*>"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/a-zA-Z][^<>]*(?:>|\Z)", re.S | re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
#: Elements that can hold others and mark a part of the page.
PARTS = set("article aside blockquote body div dl fieldset figure footer form header main menu nav ol "
            "section table ul".split())
ASIDE = {"nav", "footer", "aside", "form", "menu", "header"}
#: Names in a class, id or role that mark text beside the article.  A name counts only as a whole: "site-header"
#: does, "header-fixed" and "no-sidebar" tell of the layout.
_BESIDE = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|disqus|footer|gdpr|"
    r"header|login|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|"
    r"search|share|sharing|sidebar|social|sponsor\w*|subscribe|tags|toolbar|widget\w*)")
_PLACE = (r"(?:area|bar|bottom|box|buttons?|container|form|global|inner|items?|left|links?|list|main|page|posts?|"
          r"primary|right|secondary|section|site|top|wrap|wrapper)")
BESIDE = re.compile(rf"(?<!\S)(?:{_PLACE}[_-]+)*{_BESIDE}(?:[_-]+(?:{_BESIDE}|{_PLACE}))*(?!\S)", re.I)
#: Names of parts whose <article> elements are not the page's own.
OTHERS = re.compile(r"(?<!\S)(?:comments?|disqus|related|replies|respond)(?![^\s_-])", re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Block:
    text: str
    words: int
    linked: int
    part: int
    start: int


def _named(names: re.Pattern, attributes: str) -> bool:
    return bool(attributes) and any(names.search(a or b or c) for a, b, c in NAMES.findall(attributes))


def _close(open_parts: list[tuple], tag: str) -> list[tuple]:
    """Take the innermost open element of that tag, and all inside it, off open_parts."""
    depth = next((k for k in range(len(open_parts) - 1, -1, -1) if open_parts[k][0] == tag), len(open_parts))
    closed = open_parts[depth:]
    del open_parts[depth:]
    return closed


def _wrappers(page: str, marks: list[re.Match]) -> set[int]:
    """Where the elements start that hold the article, or most of the text in it or in a page without one."""
    spans: list[tuple[int, int, int]] = []
    open_parts: list[tuple[str, int, int, bool]] = []
    size, at, article = 0, 0, None
    for m in marks:
        size += len(page[at:m.start()].strip())
        at, tag = m.end(), (m[4] or "").lower()
        if tag in PARTS and not m[3]:
            others = bool(open_parts) and open_parts[-1][3] or tag != "body" and _named(OTHERS, m[5])
            if article is None and tag in ("article", "main") and not others:
                article = m.start()
            open_parts.append((tag, m.start(), size, others))
        elif tag in PARTS:
            spans += [(start, at, size - before) for _, start, before, _ in _close(open_parts, tag)]
    size += len(page[at:].strip())
    spans += [(start, len(page), size - before) for _, start, before, _ in open_parts]
    inside = next((range(start, end) for start, end, _ in spans if start == article), range(len(page)))
    return {start for start, end, held in spans
            if article is not None and start <= article < end or start in inside and 2 * held > size}


def _part(tag: str, attributes: str, outer: int, wrapper: bool) -> int:
    """1 inside the article, -1 beside it, 0 elsewhere; comments inside comments stay beside."""
    beside = _named(BESIDE, attributes) or tag in ASIDE and not (tag == "header" and outer == 1)
    if beside and not wrapper and tag != "body":
        return -1
    if tag in ("article", "main") and outer != -1:
        return 1
    return outer


def blocks(page: str) -> list[Block]:
    """The page's text blocks in order, with references decoded and white space evened."""
    found: list[Block] = []
    open_parts: list[tuple[str, int]] = []
    texts: list[str] = []
    linked, in_link, start, at = 0, False, 0, 0

    def close(end: int) -> None:
        nonlocal linked, start
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            part = open_parts[-1][1] if open_parts else 0
            found.append(Block(text, text.count(" ") + 1, linked, part, start))
        texts.clear()
        linked, start = 0, end

    marks = list(MARKUP.finditer(page))
    wrappers = _wrappers(page, marks)
    for m in [*marks, None]:
        piece = page[at:m.start()] if m else page[at:]
        if piece:
            texts.append(piece)
            linked += len(piece.split()) if in_link else 0
        if m is None:
            break
        at = m.end()
        tag = (m[4] or "").lower()
        if tag == "a":
            in_link = not m[3]
        if tag in INLINE or not tag:
            continue
        close(at)
        in_link = False
        if tag in PARTS and not m[3]:
            open_parts.append((tag, _part(tag, m[5], open_parts[-1][1] if open_parts else 0, m.start() in wrappers)))
        elif tag in PARTS:
            _close(open_parts, tag)
    close(len(page))
    return found


def features(found: list[Block]) -> np.ndarray:
    """Per block: words and link density of the one before, itself and the next; then the part."""
    own = np.array([(b.words, min(1.0, b.linked / b.words)) for b in found], dtype=float).reshape(-1, 2)
    around = np.vstack([np.zeros((1, 2)), own, np.zeros((1, 2))])
    parts = np.array([[b.part] for b in found], dtype=float).reshape(-1, 1)
    return np.hstack([around[:-2], own, around[2:], parts])


#: Example pages made up for training.  Lines marked + are article text, others are not;
#: {n} stands for n words.
EXAMPLES = """
  <html><body>
- <div id="top"><a href="/">{2}</a> <a href="/b">{1}</a></div>
- <nav><ul><li><a href="/1">{1}</a></li><li><a href="/2">{2}</a></li><li><a>{1}</a></li></ul></nav>
- <div class="cookie-notice">{22} <a>{2}</a></div>
  <article>
+ <h1>{6}</h1><p>{45}</p><p>{80} <a>{3}</a> {20}</p><p>{3}</p><p>{1}</p><h2>{3}</h2><p>{60}</p>
- <div class="share">{2} <a>{1}</a> <a>{1}</a></div>
+ <p>{12}</p><ul><li>{7}</li><li>{5}</li></ul>
  </article>
- <aside><h3>{2}</h3><p>{30}</p><a>{8}</a></aside>
- <section id="comments"><article><p>{40}</p></article><article><p>{9}</p></article></section>
- <footer>{9} <a>{1}</a></footer>
  </body></html>
=
- <header><h1><a>{2}</a></h1><p>{8}</p></header>
- <ul class="menu"><li><a>{1}</a></li><li><a>{1}</a></li></ul>
  <main>
+ <h1>{9}</h1><p>{2}</p><p>{130}</p><p>{25}</p><p><a>{4}</a></p><p>{33}</p>
- <form><p>{14}</p></form>
  </main>
- <div class="sidebar"><p>{35}</p><p>{20}</p></div>
- <footer><p>{40}</p></footer>
=
- <div><a>{2}</a> <a>{2}</a> <a>{1}</a></div><div>{3}</div>
  <div>
+ <h1>{7}</h1><p>{50}</p><p>{70}</p><p>{6}</p><p>{40}</p><p>{28} <a>{2}</a></p><p>{55}</p>
  </div>
- <div><a>{6}</a></div><div><a>{5}</a></div><div>{4}</div>
- <div class="ad">{12}</div><div class="ad">{45}</div>
=
- <table><tr><td><a>{1}</a></td><td><a>{2}</a></td></tr></table>
+ <p>{90}</p><p>{15}</p><p>{64}</p>
- <p><a>{3}</a> <a>{2}</a></p><p>{3}</p>
"""


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of the example pages' blocks."""
    rows, labels = [], []
    for page in EXAMPLES.split("\n=\n"):
        marks, text = [], ""
        for line in page.strip("\n").split("\n"):
            marks.append((len(text), line[0] == "+"))
            text += re.sub(r"\{(\d+)\}", lambda m: " ".join(["word"] * int(m[1])), line[2:])
        found = blocks(text)
        rows.append(features(found))
        labels += [next(keep for at, keep in reversed(marks) if at <= b.start) for b in found]
    return np.vstack(rows), np.array(labels)


def grow(x: np.ndarray, y: np.ndarray, depth: int = 5) -> tuple | bool:
    """A decision tree by Gini impurity: a verdict, or (feature, limit, tree below or at it, tree above)."""
    verdict = bool(y.mean() >= 0.5)
    if depth == 0 or y.all() or not y.any():
        return verdict
    impurity = lambda part: len(part) * part.mean() * (1 - part.mean())
    splits = [(impurity(y[x[:, f] <= t]) + impurity(y[x[:, f] > t]), f, (t + after) / 2)
              for f in range(x.shape[1]) for t, after in zip(np.unique(x[:, f]), np.unique(x[:, f])[1:])]
    if not splits or min(splits)[0] >= impurity(y):
        return verdict
    _, f, t = min(splits)
    low = x[:, f] <= t
    return int(f), float(t), grow(x[low], y[low], depth - 1), grow(x[~low], y[~low], depth - 1)


@lru_cache(maxsize=1)
def trained_tree() -> tuple | bool:
    return grow(*labelled_blocks())


def is_article(row: np.ndarray, tree: tuple | bool) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if row[tree[0]] <= tree[1] else tree[3]
    return tree


def main_text(page: str | None) -> str:
    """The article's blocks joined by single spaces; empty for null, empty and text-free pages."""
    found = blocks(page or "")
    tree = trained_tree()
    return " ".join(b.text for b, row in zip(found, features(found).tolist()) if is_article(row, tree))


def extract_text(page: Column) -> Column:
    """The main text of each HTML page, from the whole page."""
    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)
    return extract(page)
