"""Mixing, packing, sharding and fingerprints against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from venuegrid.llm import packing
from venuegrid.llm.fingerprint import RUN, likeness, with_anchors
from venuegrid.llm.mixing import document_sizes, draw_copies, mix_sources, source_targets
from venuegrid.llm.packing import deal, default_tokenizer, pack, window_lengths
from venuegrid.llm.sharding import place_documents, slot_owners, write_shards
from venuegrid.session import fresh_work_dir


def brute_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Deal out the total by weight, again and again, until no target is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in names if x not in full) for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_targets(make_docs, odd_rows):
    rows = odd_rows + [(1000 + i, "one two three", "big") for i in range(700)]
    sizes, size = Counter(), {}
    for i, text, source in rows:
        size[i] = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += size[i]
    want = brute_targets(sizes)
    found = document_sizes(make_docs(rows))
    targets = source_targets(found)
    assert {r.key: r.target for r in targets.collect()} == pytest.approx({"1" if s is None else "0" + s: t for s, t in want.items()})
    source = {i: s for i, _, s in rows}
    got = draw_copies(found, targets).collect()
    assert {r.doc_id: r["size"] for r in got} == size
    taken, largest = Counter(), Counter()
    for r in got:
        assert 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.copies * r["size"]
        largest[source[r.doc_id]] = max(largest[source[r.doc_id]], r["size"])
    assert all(abs(taken[s] - want[s]) <= 2 * largest[s] for s in want)
    assert sorted(map(tuple, got)) == sorted(map(tuple, draw_copies(found, targets).collect()))


def test_mix_returns_whole_rows(make_docs, odd_rows):
    docs = make_docs(odd_rows + odd_rows[:2] + [(None, "a b", "a")])
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    texts = {i: t for i, t, _ in odd_rows}
    assert all(r.text == texts[r.doc_id] for r in mixed.collect() if r.doc_id is not None)
    assert mix_sources(make_docs([])).count() == 0
    assert mix_sources(make_docs([(1, None, None)])).count() == 0


def test_packing_is_an_exact_round_trip(make_docs, odd_rows, monkeypatch):
    texts = [(700, "Don't stop... <|endoftext|> it's 42.5%\u00a0OK,\tna\u0308ive\x1c!\x1c! ΑΣ. ΟΔΟΣ, İI.", None), (701, "a", "a"), (701, "a", "a")]
    rows = odd_rows + texts
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = pack(make_docs(rows), default_tokenizer()).collect()
    spans = defaultdict(list)
    sequences = defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and p.length > 0
        spans[p.doc_id].append((p.start, p.length, list(np.frombuffer(p.ids, "<u4")), p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert {s[3] for s in spans[i]} == {len(ids)}
        copies = sum(r[0] == i for r in rows)
        assert sorted(x for start, n, _, _ in spans[i] for x in range(start, start + n)) == sorted([*range(len(ids))] * copies)
        assert all(part == ids[start : start + n] for start, n, part, _ in spans[i])
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] == 4096 or ends[-1].bit_count() == 1
    assert sorted(sequences) == list(range(len(sequences)))
    assert pack(make_docs([]), default_tokenizer()).count() == 0


def test_windows_keep_the_mixture():
    """Two sources at 3 to 1, the second already owed a window's worth from earlier chunks."""
    queues = {"a": deque((i, 3000) for i in range(100)), "b": deque((100 + i, 1000) for i in range(100))}
    lengths = window_lengths(400_000)
    assert sum(lengths) == 400_000 and lengths[0] == 4096
    got = defaultdict(Counter)
    for document, _, length, window, _ in deal(queues, {"a": 0.75, "b": 0.25}, {"a": -4096.0, "b": 4096.0}, lengths):
        got[window]["a" if document < 100 else "b"] += length
    assert got[0]["b"] > got[0]["a"]
    so_far = np.cumsum([got[w]["b"] for w in range(80)])
    fair = 4096 + 1024 * np.arange(1, 81)
    assert np.abs(so_far - fair).max() <= 2 * packing.PIECE + 1000


def test_windows_keep_the_mixture_of_documents_stored_by_source(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK", 1 << 15)
    share = {"a": 0.6, "b": 0.3, None: 0.1}
    rows = [(s, i) for s, part in share.items() for i in range(int(1000 * part))]
    docs = spark.createDataFrame([(n, "word " * (99 + i % 100), s) for n, (s, i) in enumerate(rows)], "doc_id bigint, text string, source string")
    windows = defaultdict(Counter)
    for p in pack(docs, default_tokenizer()).collect():
        windows[p.sequence_id][p.source] += p.length
    full = [w for w in windows.values() if w.total() == 4096]
    assert len(full) > 25
    assert all(abs(w[s] - part * 4096) <= 2 * packing.PIECE for w in full for s, part in share.items())


def test_sources_of_one_document_are_spread_over_chunks(spark, monkeypatch):
    monkeypatch.setattr(packing, "CHUNK", 1000)
    sizes = spark.createDataFrame([(i % 3, f"s{i}", 0, 100) for i in range(200)], "part int, source string, before bigint, tokens bigint")
    chunks = Counter(r.chunk for r in packing.spread(sizes, sizes)[0].collect())
    assert chunks.total() == 200 and set(chunks) <= set(range(20)) and len(chunks) > 15 and max(chunks.values()) <= 30


def test_slots_are_shared_evenly_and_stay_put():
    names = [f"s{i}" for i in range(20)]
    owners = slot_owners(names, 5003)
    counts = Counter(owners)
    assert max(counts.values()) - min(counts.values()) <= 1
    fewer = slot_owners(names[:-1], 5003)
    moved = sum(a != b for a, b in zip(owners, fewer) if a != 19)
    assert moved < 0.2 * 5003
    for bad in (lambda: slot_owners(names, 5000), lambda: slot_owners(["a", "a"], 5003), lambda: slot_owners([], 5003)):
        with pytest.raises(ValueError):
            bad()


def test_every_document_has_a_shard(make_docs, odd_rows):
    placed = place_documents(make_docs(odd_rows + [odd_rows[0], (None, "x", None)]), ["a", "b", "c"], 101).collect()
    assert len(placed) == len(odd_rows) + 2
    owners = slot_owners(["a", "b", "c"], 101)
    assert all(p.shard == "abc"[owners[p.slot]] for p in placed)
    assert place_documents(make_docs([])).count() == 0


def test_shards_hold_whole_documents_in_files_of_bounded_size(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows + [odd_rows[0], (None, "x", None)])
    stored = write_shards(docs, fresh_work_dir(spark, "shards"), ["1", "2", "3"], 101)
    assert stored.columns == [*docs.columns, "slot", "shard"]
    assert Counter(stored.drop("slot", "shard").collect()) == Counter(docs.collect())
    assert {r.shard for r in stored.select("shard").collect()} == {"1", "2", "3"}
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "64k")
    try:
        large = spark.range(40_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
        assert len(write_shards(large, fresh_work_dir(spark, "shards"), ["only"], 101).inputFiles()) > 3
    finally:
        spark.conf.unset(size)


def test_anchors_are_closed_syncmers(spark, make_docs, odd_rows):
    docs = with_anchors(make_docs(odd_rows), "text", "anchors").select("doc_id", "anchors").collect()
    anchors = {r.doc_id: r.anchors for r in docs}
    pieces = {i: re.findall(r"[^\x20\x09-\x0D]{1,3}", t or "") for i, t, _ in odd_rows}
    names = sorted({u for p in pieces.values() for u in p})
    hashes = dict(spark.createDataFrame([(n,) for n in names], "u string").select("u", F.xxhash64("u")).collect())
    for i, units in pieces.items():
        h = [hashes[u] for u in units]
        want = [j for j in range(len(h) - RUN + 1) if min(h[j], h[j + RUN - 1]) == min(h[j : j + RUN])]
        want = want if len(h) >= RUN else [0] if h else []
        assert [a.place for a in anchors[i]] == want


def test_fingerprints_follow_the_text(spark):
    words = [f"w{i * 7919 % 9973}" for i in range(600)]
    first, second = " ".join(words[:300]), " ".join(words[300:])
    rows = [(first, first), (first, second), (first, " ".join(words[150:450])), ("", None), ("", first), ("ab", "ab"), ("ab", "abc")]
    df = spark.createDataFrame(rows, "a string, b string")
    df = with_anchors(with_anchors(df, "a", "fa"), "b", "fb")
    got = df.select(likeness(F.col("fa"), F.col("fb")).alias("near"), "fa", "fb").collect()
    assert [r.near for r in got] == [1, 0, pytest.approx(0.5, abs=0.05), 1, 0, 1, 0]
    assert got[0].fa == got[0].fb and got[3].fa == got[3].fb == []
    for r in got:
        a, b = {x["hash"] for x in r.fa}, {x["hash"] for x in r.fb}
        assert r.near == pytest.approx(2 * len(a & b) / (len(a) + len(b)) if a or b else 1)


def test_long_texts_share_the_anchors_of_a_short_passage(spark):
    passage = " ".join(f"shared{i * 31 % 97}" for i in range(60))
    text = lambda name: " ".join(f"{name}{i * 7919 % 99991}" for i in range(10_000))
    df = spark.createDataFrame([(f"{text('p')} {passage} {text('q')}", f"{text('r')} {passage}", passage)], "a string, b string, c string")
    for c in "abc":
        df = with_anchors(df, c, f"f{c}")
    got = df.select("fa", "fb", "fc", likeness(F.col("fa"), F.col("fb")).alias("near")).first()
    places = [{x["hash"]: x["place"] for x in f} for f in (got.fa, got.fb, got.fc)]
    assert got.near > 0 and len(places[2]) > 20
    for other in places[:2]:
        assert len({other[h] - place for h, place in places[2].items()}) == 1


def test_rows_without_an_id_follow_their_source(make_docs):
    """Three sources of one size and weights 3, 1, 2: each is taken by its own weight."""
    docs = make_docs([(None, f"{s} word {i} x y z", s) for s in "abc" for i in range(40)])
    taken = Counter(r.source for r in mix_sources(docs, share=1.0).collect())
    assert taken["a"] > taken["c"] > taken["b"] and sum(taken.values()) < 200


def test_sharding_again_replaces_the_earlier_placement(make_docs):
    once = place_documents(make_docs([(i, "x", "a") for i in range(20)]))
    assert sorted(map(tuple, place_documents(once).collect()), key=str) == sorted(map(tuple, once.collect()), key=str)
