"""The conversation trie against a slow version on small made-up conversations."""

import hashlib
from collections import defaultdict

import plain
import pytest

from aerodrift.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, part string, node int"


def slow_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    saved = {n: (len(m) - 1) * len(plain.WORD.findall(n[-1][1])) if n else 0 for n, m in members.items()}
    out = {}
    for n, m in members.items():
        below = [b for b in members if b[:len(n)] == n]
        ends = ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(n))
        out[min(m), len(n)] = (
            min(members[n[:-1]]) if n else None, len(m), sum(len(b) == len(n) + 1 for b in below),
            sum(not any(o[:-1] == b for o in members if o) for b in below), sum(saved[b] for b in below),
            hashlib.sha256(ends.encode()).hexdigest())
    return out


def built(spark, rows, extra=()):
    made = trie.prefix_trie(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA),
                            spark.createDataFrame([(c,) for c in extra], "conv_id long"))
    digests = {tuple(r["node"]): r["ends_sha256"] for r in trie.digest_ends(made.ends).collect()}
    nodes = made.nodes.collect()
    assert len({(r["conv_id"], r["depth"]) for r in nodes}) == len(nodes)
    return {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"],
                                         r["saved_tokens"], digests.get(tuple(r["node"]), hashlib.sha256().hexdigest()))
            for r in nodes}


@pytest.mark.parametrize("part_size", [1_000, 2])
def test_nodes_match_a_walk_over_all_prefixes(spark, monkeypatch, part_size):
    monkeypatch.setattr(trie, "TURNS_PER_PART", part_size)
    monkeypatch.setattr(trie, "IDS_PER_PIECE", 3)
    hello, bye, long = ("user", "hello there you"), ("assistant", "bye\tnow"), ("user", "one two  three four\n")
    talks = {9: [hello, bye], 10: [hello, bye, long], 3: [hello], 4: [bye], 8: [hello, long, bye, hello, bye, hello],
             21: [hello, long, bye, hello, bye, long], 5: [("", "")], 6: [("", "")], 7: [], 2: [bye, hello]}
    talks |= {c: [hello, bye, long] for c in range(100, 120)}
    rows = [(c, 3 * k, r or None, t or None) for c, turns in talks.items() for k, (r, t) in enumerate(turns)]
    assert built(spark, rows, [7]) == slow_trie(talks)


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 5, "user", "b"), (1, None, "user", "a"), (1, 5, "user", "b"), (None, 1, "user", "lost"), (2, 0, "user", "a")]
    assert built(spark, rows) == slow_trie({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "a")]})


def test_no_conversation_gives_no_node(spark):
    assert built(spark, []) == {}
