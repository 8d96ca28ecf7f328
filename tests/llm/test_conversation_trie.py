"""The conversation trie against nested dictionaries, over chat turns made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from venuegrid.llm.conversation_trie import conversation_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append((conv, depth == len(turns)))
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(WORD.findall(n[-1][1])) for n in below if n)
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below)
        ends = ",".join(str(c) for c in sorted(c for c, end in convs if end))
        up = min(c for c, _ in members[node[:-1]]) if node else None
        out.add((min(c for c, _ in convs), len(node), up, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie(spark):
    rng = random.Random(2)
    texts = ["", "hello there", "a b  c\td", "漢字 é", "yes", "long " * 3000]
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for c in range(-40, 900, 7)}
    same = [("user", "hello there"), ("bot", "yes"), ("user", "yes")]
    conversations |= {c: same for c in range(2000, 3500)} | {5000: same + [("bot", "a b  c\td")] * 700, 5001: same[:1]}
    rows = [(c, None if i == 0 else i, role or None, text or None, "x", 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rows.append((None, 1, "user", "of no conversation", "x", 1))
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, a string, Depth int").repartition(5)
    got = conversation_trie(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")).collect()
    assert len(got) == len(set(got))
    short = {c: t for c, t in conversations.items() if c != 5000}
    long = {r for r in got if r.depth > 4 and r.conv_id == 5000}
    assert len(long) == 699 and {r.n_convs for r in long} == {1}
    want = brute_trie(short | {5000: conversations[5000][:4]})
    # The long conversation ends further down, so its fourth turn is neither an end nor a leaf.
    assert len({tuple(r) for r in got if r not in long} ^ want) == 2


def test_trie_without_rows(spark):
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert conversation_trie(turns).count() == 0
    assert [tuple(r)[:7] for r in conversation_trie(turns, spark.createDataFrame([(4,), (3,)], "conv_id bigint")).collect()] == [(3, 0, None, 2, 0, 1, 0)]
