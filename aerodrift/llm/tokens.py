"""Exact token counts at every prefix of a text, and token ids, without re-encoding.

The encoders read here mark the ends of words, and their tokens never cross a
piece: a run of letters, a digit, or a run of other signs.  The count at a
prefix is therefore the count of the whole pieces before it plus that of the
piece it cuts.  Counts within a piece come from dynamic programming: of all
tokens that could end a prefix, one alone stands unmerged beside the last token
of the shorter prefix before it, so a prefix costs a few look-ups, however long
the piece is.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cached_property, lru_cache
from itertools import chain, groupby

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

#: A worker remembers the counts of this many pieces, of at most so many characters each.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 1 << 18, 32
#: The letters, digits and white space of western European texts, and how the encoder cuts such texts.
LETTERS, DIGITS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
WESTERN_PIECE = re.compile(f"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[{DIGITS}]|[^{SPACES}{LETTERS}{DIGITS}]+")
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
CLITIC = re.compile("'(?:[stmd]|re|ve|ll)")
IS_SPACE = np.array([re.match(f"[{SPACES}]", chr(c)) is not None for c in range(256)])
#: Closes a piece where the vocabulary marks the end of a word; white space is in no piece.
END = b"\n"


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in the vocabulary: printable bytes themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def ids_by_bytes(model: dict) -> dict[bytes, int]:
    """Token ids by the bytes they stand for, closed by END where they end a word."""
    sign, suffix = byte_signs(), model["end_of_word_suffix"]
    inner = {token: token.removesuffix(suffix) for token in model["vocab"]}
    return {bytes(map(sign.__getitem__, inner[t])) + END * (inner[t] != t): i for t, i in model["vocab"].items()}


class PiecePrefixes:
    """Token counts at the prefixes of pieces, by dynamic programming over a vocabulary's merges."""

    def __init__(self, model: dict):
        vocab, ids = model["vocab"], ids_by_bytes(model)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: When a pair of tokens merges, and what each merged token was made of and when.
        self.merge_time = {(vocab[a], vocab[b]): n for n, (a, b) in enumerate(pairs)}
        self.made = {vocab[a + b]: (n, vocab[a], vocab[b]) for n, (a, b) in enumerate(pairs)}
        #: The token inside a word and the token ending one for each string of bytes that ends some token.
        self.endings: dict[bytes, tuple[int, int]] = {}
        for token in ids:
            body = token.removesuffix(END)
            for k in range(len(body)):
                self.endings.setdefault(body[k:], (ids.get(body[k:], -1), ids.get(body[k:] + END, -1)))
        self.stand_apart = lru_cache(1 << 17)(self._stand_apart)
        self._remembered = lru_cache(REMEMBERED_PIECES)(self._counts)

    def _stand_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves two tokens side by side.

        Takes their merges back, latest first, and looks for two neighbours
        across the border that would have merged with each other before.
        """
        limit = len(self.merge_time)
        while True:
            if self.merge_time.get((left, right), limit) < limit:
                return False
            left_time, _, left_end = self.made.get(left, (-1, 0, 0))
            right_time, right_start, _ = self.made.get(right, (-1, 0, 0))
            if left_time < 0 and right_time < 0:
                return True
            if left_time > right_time:
                limit, left = left_time, left_end
            else:  # of equal merges the left one comes first, so one across the border precedes this one
                limit, right = right_time + 1, right_start

    def counts(self, piece: str) -> list[int]:
        """Token counts of the piece's prefixes of 1, 2, ... code points."""
        return (self._remembered if len(piece) <= REMEMBERED_LENGTH else self._counts)(piece)

    def _counts(self, piece: str) -> list[int]:
        if CLITIC.fullmatch(piece):  # cut short, it is an apostrophe and a letter
            return [1, 2][:len(piece) - 1] + [self._piece_counts(piece)[-1]]
        return self._piece_counts(piece)

    def _piece_counts(self, piece: str) -> list[int]:
        data, endings, stand_apart = piece.encode(), self.endings.get, self.stand_apart
        last, inside, counts = [-1], [0], []
        for end in range(1, len(data) + 1):
            token, count, whole = -1, 0, 0
            for start in range(end - 1, -1, -1):
                found = endings(data[start:end])
                if found is None:
                    break
                inner, final = found
                if token < 0 <= inner and (not start or stand_apart(last[start], inner)):
                    token, count = inner, inside[start] + 1
                    if whole:
                        break
                if not whole and final >= 0 and (not start or stand_apart(last[start], final)):
                    whole = inside[start] + 1
                    if token >= 0:
                        break
            last.append(token)
            inside.append(count)
            if end == len(data) or data[end] & 0xC0 != 0x80:
                counts.append(whole)
        return counts


class Vocabulary:
    """A vocabulary with word ends, read from a tokenizer's file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.path, model, special = path, config["model"], [t["content"] for t in config.get("added_tokens", [])]
        suffix = model.get("end_of_word_suffix")
        if not suffix or PIECE_PATTERN not in json.dumps(config["pre_tokenizer"]).replace("\\\\", "\\"):
            raise ValueError(f"{path}: only vocabularies with word ends and the piece pattern {PIECE_PATTERN} can be read")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = special
        self._remembered_word = lru_cache(REMEMBERED_PIECES)(self._odd_word)
        self.splitter = Split(Regex(PIECE_PATTERN), "removed", invert=True)
        #: Characters and strings that WESTERN_PIECE doesn't cut as the encoder does.
        self.odd = re.compile("|".join(["[^\x00-\xff]", *map(re.escape, special)]))

        ids = ids_by_bytes(model)
        self.fast = tiktoken.Encoding("words", pat_str=r"[^\n]*\n", mergeable_ranks=ids, special_tokens={})

    @cached_property
    def prefixes(self) -> PiecePrefixes:
        """Loaded when first asked for, as encoding alone doesn't need it."""
        with open(self.path, encoding="utf-8") as f:
            return PiecePrefixes(json.load(f)["model"])

    def runs(self, text: str) -> list[tuple[str, bool]]:
        """The text cut at blanks into runs of western words and of others, which are marked True."""
        if not self.odd.search(text):
            return [(text, False)]
        words = text.replace("\n", " ").split(" ")
        return [(" ".join(run), odd) for odd, run in groupby(words, lambda w: self.odd.search(w) is not None)]

    def run_ids(self, run: str, odd: bool) -> np.ndarray:
        if odd:
            return np.array(self.tokenizer.encode(run, add_special_tokens=False).ids, "<u4")
        pieces = WESTERN_PIECE.findall(run.lower())
        return self.fast.encode_to_numpy("\n".join([*pieces, ""])).astype("<u4", copy=False) if pieces else np.empty(0, "<u4")

    def ids(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit numbers."""
        return b"".join(self.run_ids(*run).tobytes() for run in self.runs(text))

    def _odd_word(self, word: str) -> list[int]:
        """Token counts of the word's prefixes of 1, 2, ... code points."""
        plain = self.tokenizer.normalizer.normalize_str(word)
        if len(plain) != len(word) or not unicodedata.is_normalized("NFC", word) or any(s in word for s in self.special):
            # Combining characters and special strings: prefixes differ in more than their end.
            return [len(self.run_ids(word[:n], True)) for n in range(1, len(word) + 1)]
        counts, before = [], 0
        for piece, (start, _) in self.splitter.pre_tokenize_str(plain):
            counts += [before] * (start - len(counts))
            counts += [before + n for n in self.prefixes.counts(piece)]
            before = counts[-1]
        return counts + [before] * (len(word) - len(counts))

    def run_counts(self, run: str, odd: bool) -> np.ndarray:
        """Token counts of the run's prefixes of 1, 2, ... code points."""
        if odd:
            words = [self._remembered_word(w) if len(w) <= REMEMBERED_LENGTH else self._odd_word(w) for w in run.split(" ")]
            lengths = [len(w) + 1 for w in words]
            # The blank after a word adds nothing to it; the last word has none.
            flat = np.fromiter(chain.from_iterable([*w, w[-1] if w else 0] for w in words), np.int64, sum(lengths))
            return add_earlier(flat, lengths)[:-1]
        pieces = WESTERN_PIECE.findall(run.lower())
        lengths = list(map(len, pieces))
        counts = map(self.prefixes.counts, pieces)
        flat = np.fromiter(chain.from_iterable(counts), np.int64, sum(lengths))
        # Every character but white space is in a piece, and white space adds nothing to the prefix before it.
        inside = ~IS_SPACE[np.frombuffer(run.encode("latin-1"), np.uint8)]
        return np.append(0, add_earlier(flat, lengths))[np.cumsum(inside)]


def add_earlier(counts: np.ndarray, lengths: list[int]) -> np.ndarray:
    """Counts within consecutive parts of these lengths, each raised by the last counts of all parts before it."""
    if not lengths:
        return counts
    last = counts[np.cumsum(lengths) - 1]
    return counts + np.repeat(np.cumsum(last) - last, lengths)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


class PrefixCounts:
    """Exact token counts at every prefix of one text."""

    def __init__(self, text: str, words: Vocabulary):
        parts, before = [[0]], 0
        for k, run in enumerate(words.runs(text)):
            if k:  # the blank between two runs
                parts.append([before])
            parts.append(words.run_counts(*run) + before)
            before = parts[-1][-1] if len(parts[-1]) else before
        self.counts = np.concatenate(parts).astype(np.int64, copy=False)

    @property
    def total(self) -> int:
        return int(self.counts[-1])

    def longest_within(self, budget: int) -> int:
        """Length in code points of the longest prefix of at most `budget` tokens."""
        return int(np.flatnonzero(self.counts <= budget)[-1])

    def table(self) -> list[int]:
        """The counts at prefixes of 0, 1, ... len(text) code points."""
        return self.counts.tolist()


def token_ids(text: Column, tokenizer: str) -> Column:
    """The token ids of each text as little-endian unsigned 32-bit numbers; none for null."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        words = vocabulary(tokenizer)
        return pd.Series([words.ids(t) if t else b"" for t in texts], dtype=object)
    return encode(text)


def count_tokens(docs: DataFrame, tokenizer: str, budget: int, prefixes: bool = False) -> DataFrame:
    """Add n_tokens and fit_chars to docs (columns of those names are replaced).

    fit_chars is the length of the longest prefix within `budget` tokens.  With
    prefixes=True a third column, prefix_tokens, stores the exact count at every
    prefix.  Null and empty texts have no tokens; extra columns pass through.
    """
    kind = "n_tokens long, fit_chars long" + ", prefix_tokens array<int>" * prefixes

    @F.pandas_udf(kind)
    def count(texts: pd.Series) -> pd.DataFrame:
        words = vocabulary(tokenizer)
        rows = []
        for t in texts:
            p = PrefixCounts(t or "", words)
            rows.append((p.total, p.longest_within(budget), *([p.table()] if prefixes else ())))
        return pd.DataFrame(rows, columns=["n_tokens", "fit_chars", "prefix_tokens"][:2 + prefixes])

    kept = [c for c in docs.columns if c not in ("n_tokens", "fit_chars", "prefix_tokens")]
    counted = docs.select(*kept, count(F.col("text")).alias("_count"))
    return counted.select(*kept, "_count.*")
