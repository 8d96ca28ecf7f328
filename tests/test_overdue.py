"""Overdue requests over arriving files, compared with plain Python; requests and searches are made up."""

from __future__ import annotations

import datetime as dt
import random

from venuegrid.sources.responses import RESPONSE_SCHEMA
from venuegrid.streaming.overdue import overdue_terms

START = dt.datetime(2026, 3, 1)
TERMS = "term_id bigint, raw_input string, reply string, requested_at timestamp"


def test_overdue_terms_do_not_depend_on_arrival(spark, tmp_path):
    rng = random.Random(6)
    day = lambda n: START + dt.timedelta(days=n)
    terms = [(i, rng.choice(["Spa", "gym ", "Bar", "zoo", "!!"]), None, day(rng.randrange(60))) for i in range(60)]
    searches = [(i, rng.choice(["smart", "smart", "web"]), rng.choice(["spa", "gym", "bar"]), "", 0, "", 0, rng.choice([200, 500]), day(rng.randrange(50)), None) for i in range(40)]
    # One just in time, one at the moment of the request, and the newest response, which serves nobody.
    terms += [(100, "pub", None, day(10)), (101, "inn", None, day(10)), (102, "hut", None, day(10))]
    searches += [(90 + i, "smart", slug, "", 0, "", 0, 200, day(n), None) for i, (slug, n) in enumerate([("pub", 17), ("inn", 10), ("hut", 9)])]
    searches.append((99, "places", "cafes", "", 0, "", 0, 500, day(55), None))
    want = set()
    for i, typed, _, asked in terms:
        slug, due = typed.strip().lower(), asked + dt.timedelta(days=7)
        served = any(s[1] == "smart" and s[2] == slug and s[7] == 200 and asked <= s[8] <= due for s in searches)
        if slug != "!!" and not served and due < day(55):
            want.add((i, slug, asked, due))
    asked_at, found_at, work = (str(tmp_path / n) for n in ("terms", "responses", "work"))
    run = lambda: overdue_terms(spark, (asked_at, spark.createDataFrame([], TERMS).schema), (found_at, RESPONSE_SCHEMA), work)
    save = lambda rows, schema, path: spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)
    save(terms[::2], TERMS, asked_at)
    save(searches[20:], RESPONSE_SCHEMA, found_at)
    run()
    save(searches[:20] + searches[25:], RESPONSE_SCHEMA, found_at)  # earlier searches arrive late, others again
    save(terms[1::2], TERMS, asked_at)
    assert len(want) > 10 and {tuple(r) for r in run().collect()} == want
    assert {tuple(r) for r in run().collect()} == want
