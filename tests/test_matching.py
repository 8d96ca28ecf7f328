"""Probable duplicates: made-up venues with planted misspelt copies."""

from __future__ import annotations

import random
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

from venuegrid.operators.matching import probable_matches
from venuegrid.operators.pair_blocks import pairs_with_alike, pairs_with_equal
from venuegrid.session import require_checkpoint_dir

SCHEMA = "name string, neighborhood string, phone string, website_url string, full_address string"


def test_planted_copies_are_found(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abdeghiklmnorstu", k=rng.randint(3, 8))).title() for _ in range(250)]
    hoods = [f"Hood {c}" for c in "ABCDEFGHIJ"] + ["Unknown/Other"]
    maybe = lambda x, share: x if rng.random() < share else None
    phone = lambda: "+2519" + "".join(rng.choices("0123456789", k=8))

    def misspelt(name):
        i = rng.randrange(1, len(name) - 1)
        return name[:i] + rng.choice([name[i + 1 :], rng.choice("xyzq") + name[i:], name[i + 1] + name[i] + name[i + 2 :]])

    rows, planted = {}, set()
    for _ in range(1500):
        name = " ".join(rng.sample(words, 2)) + rng.choice([" Cafe", " Hotel", ""])
        row = (maybe(phone(), 0.8), maybe(f"http://www.{name.lower().replace(' ', '')}.example", 0.6), maybe(f"Street {rng.randrange(900)}", 0.7))
        rows[name, rng.choice(hoods)] = row
    for (name, hood), (tel, site, address) in rng.sample(sorted(rows.items(), key=str), 200):
        other = misspelt(name)
        if (other, hood) not in rows:
            rows[other, hood] = (maybe(tel, 0.8), maybe(site, 0.7), maybe(address, 0.7))
            planted.add(frozenset([(name, hood), (other, hood)]))
    rows |= {("Chain Cafe", hood): ("+251911000000", "http://chain.example", f"{hood} road") for hood in hoods[:10]}  # branches
    rows |= {("", "Hood A"): (None, None, None), ("漢", "Hood A"): (None, "", "")}
    got = probable_matches(spark.createDataFrame([(*k, *v) for k, v in rows.items()], SCHEMA).repartition(4)).collect()
    found = {frozenset([(r.name_a, r.neighborhood_a), (r.name_b, r.neighborhood_b)]) for r in got}
    assert len(found) == len(got)
    right = len(found & planted)
    chain = {f for f in found if all(name == "Chain Cafe" for name, _ in f)}
    assert right / len(planted) > 0.8 and right / len(found - chain) > 0.95, (right, len(planted), len(found), len(chain))


def test_few_venues(spark):
    assert probable_matches(spark.createDataFrame([], SCHEMA)).count() == 0
    assert probable_matches(spark.createDataFrame([("A", "B", None, None, None)], SCHEMA)).count() == 0


def test_pairs_are_not_stored(spark):
    """600 made-up venues on one site make 180,000 pairs, which would take tens of megabytes."""
    rows = [(f"Mesob {i:03}", f"Hood {i % 7}", None, "http://shared.example", None) for i in range(600)]
    require_checkpoint_dir(spark)
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = sum(f.stat().st_size for f in folder.rglob("part-*"))
    probable_matches(spark.createDataFrame(rows, SCHEMA)).count()
    stored = sum(f.stat().st_size for f in folder.rglob("part-*")) - before
    assert 0 < stored < 1_000_000


def test_blocks_meet_once(spark):
    """Groups of many small blocks give the same pairs as plain loops."""
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", None]), [*{rng.randrange(12) for _ in range(rng.randrange(7))}], i) for i in range(150)]
    table = spark.createDataFrame(rows, "key string, grams array<bigint>, row int")
    both = [(a, b) for a, b in combinations(rows, 2) if a[0] is not None and a[0] == b[0]]
    equal = [tuple(r) for r in pairs_with_equal(table.drop("grams"), ["key"], size=9).collect()]
    assert sorted(equal) == [(a[2], b[2]) for a, b in both]
    alike = [tuple(r) for r in pairs_with_alike(table, ["key"], 0.5, size=9).collect()]
    assert sorted(alike) == [(a[2], b[2]) for a, b in both if 2 * len({*a[1]} & {*b[1]}) >= len({*a[1]} | {*b[1]}) > 0]
