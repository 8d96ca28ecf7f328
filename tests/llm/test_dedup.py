"""Exact, near and line deduplication against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from venuegrid.llm import near_dedup
from venuegrid.llm.exact_dedup import DigestIndex, document_copies, drop_exact_copies, duplicate_groups, text_digest
from venuegrid.llm.line_dedup import LineRuns, drop_shared_lines
from venuegrid.llm.near_dedup import drop_near_copies, near_groups, print_links, simhash
from venuegrid.operators.components import component_stars
from venuegrid.session import fresh_work_dir

SPACE = " \t\n\x0b\x0c\r"


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_exact_groups(make_docs, odd_rows):
    groups = defaultdict(list)
    for i, text, _ in odd_rows:
        groups[normal(text)].append(i)
    want = {(i, min(g), len(g), i == min(g)) for g in groups.values() for i in g}
    got = duplicate_groups(make_docs(odd_rows)).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got} == want
    assert len(got) == len(odd_rows)
    digests = {r.doc_id: bytes(r.digest) for r in got}
    assert all(digests[i] == hashlib.sha256(normal(t).encode()).digest() for i, t, _ in odd_rows)


def test_exact_copies_leave_one_row(make_docs):
    rows = [(5, "a  b", "x"), (3, "a b", "x"), (3, "a b", "x"), (7, "c", None), (None, "a b", "x"), (None, "d", "x")]
    docs = make_docs(rows)
    kept = drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "a b"), (0, "d"), (3, "a b"), (7, "c")]
    assert drop_exact_copies(make_docs([])).count() == 0


def test_a_copy_without_an_id_leaves_the_smallest_id(make_docs):
    rows = [(i, f"text {i}", "a") for i in range(40)] + [(i, "again", "a") for i in (50, 51)] + [(None, "again", "a"), (None, "alone", "a")]
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in duplicate_groups(make_docs(rows)).collect() if r.doc_id is None or r.doc_id >= 50}
    assert got == {(50, 50, 3, True), (51, 50, 3, False), (None, 50, 3, False), (None, None, 1, True)}


def test_digest_index_outlives_its_table(spark, make_docs):
    folder = fresh_work_dir(spark, "digests")
    digests = lambda rows: make_docs(rows).select("doc_id", text_digest(F.col("text")).alias("digest"))
    DigestIndex(spark, folder, 4).add(digests([(4, "a", None), (2, "a", None), (5, "b", None)]))
    again = DigestIndex(spark, folder, 4)
    again.add(digests([(1, "a", None), (9, "c", None)]))
    assert sorted(r.keep_id for r in again.entries().collect()) == [2, 5, 9]


def brute_simhash(text, n=3):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", lower(text or "")) if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in near:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("paired", [64, 2])
def test_near_groups(make_docs, odd_rows, monkeypatch, paired):
    monkeypatch.setattr(near_dedup, "PAIRED", paired)
    prints = {i: brute_simhash(t) for i, t, _ in odd_rows}
    assert all(simhash(t, 3) % (1 << 64) == prints[i] for i, t, _ in odd_rows)
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 2]
    want = components(prints, near)
    assert len({*want.values()}) < len(want) - 10
    got = {r.doc_id: r.component_id for r in near_groups(make_docs(odd_rows)).collect()}
    assert got == want


@pytest.mark.parametrize("bits,paired", [(0, 64), (1, 64), (2, 64), (1, 1), (2, 1)])
def test_links_join_exactly_the_near_prints(spark, monkeypatch, bits, paired):
    """A chain of prints at one to three bits' distance, among far ones."""
    monkeypatch.setattr(near_dedup, "PAIRED", paired)
    value, prints = 0x0123456789ABCDEF, {}
    for i in range(60):
        prints[i] = value
        for b in range(1 + i % 3):
            value ^= 1 << (i * 7 + b * 13) % 64
    prints = {i: v - (1 << 64) if v >> 63 else v for v, i in {v: i for i, v in sorted(prints.items(), reverse=True)}.items()}
    apart = lambda a, b: ((prints[a] ^ prints[b]) % (1 << 64)).bit_count()
    want = components(prints, [(a, b) for a in prints for b in prints if a < b and apart(a, b) <= bits])
    links = print_links(spark.createDataFrame(list(prints.items()), "first bigint, print bigint"), bits)
    stars = {r.node: r.component for r in component_stars(links).collect()}
    assert {i: stars.get(i, i) for i in prints} == want


def test_near_copies_leave_one_row(make_docs, odd_rows):
    docs = make_docs(odd_rows + odd_rows[:3] + [(None, "no id", None)])
    groups = {r.component_id for r in near_groups(make_docs(odd_rows)).collect()}
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(groups)
    assert drop_near_copies(make_docs([])).count() == 0


def test_shared_lines(make_docs, odd_rows):
    holders = defaultdict(set)
    key = lambda line: lower(line.strip(SPACE))
    for i, text, _ in odd_rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text, _ in odd_rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        want[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    assert sum(w[1] for w in want.values()) > 50
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in drop_shared_lines(make_docs(odd_rows)).collect()}
    assert got == want
    assert drop_shared_lines(make_docs([])).count() == 0
    assert drop_shared_lines(make_docs([(None, "x" * 30, None)] * 4)).filter("n_dropped = 0").count() == 4


def test_line_runs_keep_the_first_holder_through_compactions(spark):
    runs = LineRuns(spark, fanout=2)
    for batch in ([(1, 90), (1, 95), (2, 91)], [(1, 80), (3, 81)], [(3, 70), (4, 71)], [(4, 60), (5, 61)]):
        runs.add(spark.createDataFrame(batch, "line bigint, doc_id bigint"))
    assert {(r.line, r.keeper) for r in runs.keepers().collect()} == {(1, 95), (2, 91), (3, 81), (4, 71), (5, 61)}
    assert len(runs.runs()) == 1


def test_copies_of_stored_documents(spark, tiny):
    rows = document_copies(spark, tiny)
    assert rows.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert rows.filter("kept").count() == rows.select("text_sha256").distinct().count()


def test_rows_that_share_an_id_are_judged_apart(make_docs):
    """An id given to different texts loses none of them to another text's group."""
    rows = [(5, "text x", "a"), (7, "text x", "a"), (3, "other y", "a"), (5, "other y", "a"), (5, "text x", "a"), (None, "text x", "a")]
    want = [(None, "text x"), (3, "other y"), (5, "text x")]
    for drop in (drop_exact_copies, drop_near_copies):
        assert sorted(((r.doc_id, r.text) for r in drop(make_docs(rows)).collect()), key=str) == sorted(want, key=str)


def test_lines_of_rows_that_share_an_id(spark, make_docs):
    line = "a line that many documents share"
    rows = [(1, f"first\nsecond\n{line}", "a"), (1, "only a line of its own, long enough", "a"), (2, line, "a"), (3, line, "a")]
    tables = spark.catalog.listTables()
    got = drop_shared_lines(make_docs(rows)).collect()
    assert sorted((r.doc_id, r.n_dropped, r.text) for r in got) == [
        (1, 0, "only a line of its own, long enough"), (1, 1, "first\nsecond"), (2, 1, ""), (3, 0, line)]
    assert spark.catalog.listTables() == tables
