"""Slow, direct versions of what the corpus operators compute."""

from __future__ import annotations

import re
from collections import Counter

from xxhash import xxh64_intdigest

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


EXACT = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(p) <= 255 for p in v.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 14 <= len(d) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 10 <= len(d) <= 15),
}


def exact_spans(text: str | None) -> list[tuple[int, int, str]]:
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, good)) in enumerate(EXACT.items())
             for m in re.finditer(pattern, text or "") if good(m[0], re.sub("[^0-9]", "", m[0]))]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest id reachable over links of at most radius bits, by comparing all pairs."""
    top = {i: i for i in codes}

    def find(i: int) -> int:
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(codes)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if (codes[i] ^ codes[j]).bit_count() <= radius:
                a, b = sorted((find(i), find(j)))
                top[b] = a
    return {i: find(i) for i in ids}


def statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def contamination(text: str | None, items: dict[int, str | None], passage: int = 10) -> tuple[int, int, list[int]]:
    """n_words, n_hit and the items found."""
    words = PLAIN_WORD.findall((text or "").translate(LOWER))
    hit, found = set(), set()
    for item, content in items.items():
        wanted = PLAIN_WORD.findall((content or "").translate(LOWER))
        size = min(passage, len(wanted))
        windows = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)
