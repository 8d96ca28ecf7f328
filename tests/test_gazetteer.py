"""Place names from a gazetteer table against a full search."""

from __future__ import annotations

import random

from venuegrid.constants import GAZETTEER
from venuegrid.operators.gazetteer import first_mentions, resolve_by_table
from venuegrid.operators.merge import load_listing_sources, null_sentinels, union_sources, with_resolved_neighborhood

from row_checks import rows_of_df


def test_a_hundred_thousand_entries(spark):
    """Made-up names, some of them short, repeated or inside others."""
    rng = random.Random(8)
    name = lambda low, high: "".join(rng.choices("abcdeér ", k=rng.randint(low, high)))
    entries = list(dict.fromkeys(["", "a b", "é", "漢", *[name(5, 12) for _ in range(100_000)]]))
    texts = ["", None, "漢", *[name(0, 60) for _ in range(300)], *[rng.choice(entries) + " street" for _ in range(100)]]
    gazetteer = spark.createDataFrame([(e, i) for i, e in enumerate(entries)] + [(entries[9], 10**6)], "entry string, priority int")
    table = spark.createDataFrame([(t,) for t in texts + texts[:50]], "text string")
    found = first_mentions(table, gazetteer)
    want = {t: next((e for e in entries if e and e in t), None) for t in texts if t}
    assert {r.text: r.entry for r in found.collect()} == {t: e for t, e in want.items() if e}
    plan = lambda df: len(df._jdf.queryExecution().optimizedPlan().toString().splitlines())
    assert plan(found) == plan(first_mentions(table, gazetteer.limit(5)))


def test_equals_the_built_in_gazetteer(spark, sf001):
    rows = null_sentinels(union_sources(load_listing_sources(spark, sf001)))
    table = spark.createDataFrame([(e, i) for i, e in enumerate(GAZETTEER)], "entry string, priority int")
    assert rows_of_df(resolve_by_table(rows, table)) == rows_of_df(with_resolved_neighborhood(rows))
