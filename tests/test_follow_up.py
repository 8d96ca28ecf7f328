"""Sessions, failures, quota, vanished places, directory search and subtotals against plain Python; all rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import defaultdict

from venuegrid.operators.directory_search import directory_search
from venuegrid.operators.failures import missing_link_causes, outreach_sessions
from venuegrid.operators.quota import search_quota_use, vanished_places
from venuegrid.sources.responses import RESPONSE_SCHEMA
from venuegrid.sources.tables import read_table

START = dt.datetime(2026, 3, 1, 12)
at = lambda minutes: None if minutes is None else START + dt.timedelta(minutes=minutes)


def test_outreach_sessions(spark):
    rows = [(0, "sent"), (10, " SENT"), (40, "failed"), (71, "skipped"), (71, "sent"), (500, "failed"), (None, "failed"), (None, "sent")]
    table = spark.createDataFrame([(i, s, at(m)) for i, (m, s) in enumerate(rows)], "receipt_id int, status string, sent_at timestamp").repartition(4)
    got = {tuple(r) for r in outreach_sessions(table).collect()}
    assert got == {
        (at(0), at(40), 3, 2, 1, 1 / 3, 1200.0), (at(71), at(71), 2, 1, 0, 0.0, 0.0),
        (at(500), at(500), 1, 0, 1, 1.0, None), (None, None, 2, 1, 1, 0.5, None)}
    assert outreach_sessions(table.limit(0)).count() == 0
    assert outreach_sessions(table, "600 minutes").filter("session_start is not null").count() == 1


def test_missing_link_causes(spark):
    rng = random.Random(1)
    url = lambda: "http://chain" if rng.random() < 0.5 else f"http://site{rng.randrange(6)}"
    errors = [(i, url(), at(rng.choice([None, *range(60)])), rng.choice([None, "timeout", "404"])) for i in range(300)]
    listings = [(i, rng.choice([url(), None]), at(rng.choice([None, *range(-1, 62)]))) for i in range(200)]
    want = set()
    for i, link, when in listings:
        failed = [(t, e, text) for e, u, t, text in errors if link and when and u == link and t]
        past = max((f for f in failed if f[0] <= when), key=lambda f: f[:2], default=(None,) * 3)
        later = min((f for f in failed if f[0] > when), key=lambda f: (f[0], -f[1]), default=(None,) * 3)
        want.add((i, link, when, past[0], past[2], later[0], later[2]))
    got = missing_link_causes(
        spark.createDataFrame(listings, "id int, url string, scraped_at timestamp").repartition(3),
        spark.createDataFrame(errors, "error_id bigint, page_url string, failed_at timestamp, error string").repartition(5)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def response(run, hood, page, titles, more=False, status=200, kind="cafes", minutes=0, profile="places"):
    body = {"local_results": [{"title": t} for t in titles], "serpapi_pagination": {"next": "x" if more else ""}}
    return (run, profile, kind, "", hood, "", page, status, at(run * 1000 + minutes), json.dumps(body))


def test_vanished_places(spark):
    rows = [
        response(1, 0, 0, ["Gone", " Gone ", "Kept", "Elsewhere"]), response(1, 1, 0, ["Both", "Kept"]), response(1, 0, 0, ["Gone", " Gone ", "Kept", "Elsewhere"]),
        response(1, 1, 1, ["Past The End"]),  # read, though pagination had ended before it
        response(2, 0, 0, ["kept", "BOTH"]), response(2, 1, 0, ["x"], more=True), response(2, 1, 1, [], status=500),  # hood 1 broke off
        response(3, 0, 0, ["x"], more=True), response(3, 0, 1, []), response(3, 1, 0, ["kept", "Elsewhere"]),
        response(4, 0, 0, ["y"], kind="bars"), response(5, 0, 0, []),  # no counted page
    ]
    got = {(r.entity_type, r.name_key): (r.last_run_id, r.missed_runs) for r in vanished_places(spark.createDataFrame(rows, RESPONSE_SCHEMA)).collect()}
    assert got == {("cafes", "gone"): (1, 2), ("cafes", "both"): (2, 1), ("cafes", "past the end"): (1, 1)}


def test_search_quota_use(spark):
    rows = [response(0, h, p, ["a"], more=p < 2, minutes=10 * h + p) for h in range(5) for p in range(4)]
    rows += [response(60, 0, 0, ["b"]), response(0, 9, 0, [], profile="web", minutes=5)]
    listings = spark.createDataFrame([(0, 0, 0), (0, 0, 0), (60, 0, 0)], "run_id bigint, hood_idx int, page int")
    got = search_quota_use(spark.createDataFrame(rows + rows[:7], RESPONSE_SCHEMA).repartition(4), listings, {"Google Maps / SerpApi": 6, "Brave Search API": 1})
    month = lambda n: dt.date(2026, n, 1)
    assert {tuple(r) for r in got.collect()} == {
        ("Google Maps / SerpApi", month(3), 20, 5, 2, at(11)), ("Google Maps / SerpApi", month(4), 1, 0, 1, None), ("Brave Search API", month(3), 1, 1, 0, at(5))}


def test_directory_search(spark):
    venues = [("Pastry Corner", "Pastry shop", "Bole", None, 4.0, 5), ("Shops & Pastries", None, "Bole", None, None, None), ("Ä1 pastry", "SHOP", "Arada", "1", 4.0, None)]
    venues += [(f"Bar {i:02}", "bar", "X", None, i % 4 + 0.5, i) for i in range(30)]
    terms = [(1, "Pastry Shops"), (2, "bars"), (3, "sauna"), (4, "s - !"), (5, None), (6, "shop shop pastry"), (7, "ä1")]
    out = directory_search(
        spark.createDataFrame(terms, "term_id bigint, label string"),
        spark.createDataFrame(venues, "name string, category string, neighborhood string, phone string, rating double, review_count bigint").repartition(3)).collect()
    got = defaultdict(list)
    for r in sorted(out, key=lambda r: (r.term_id, r["rank"])):
        got[r.term_id].append((r["rank"], r.matches, r.name))
    both = [(1, 2, "Pastry Corner"), (2, 2, "Ä1 pastry")]
    bars = sorted((v for v in venues if v[1] == "bar"), key=lambda v: (-v[4], -v[5], v[0]))[:10]
    assert got == {1: both, 6: both, 7: [(1, 1, "Ä1 pastry")], 2: [(i + 1, 30, v[0]) for i, v in enumerate(bars)], **{t: [(0, 0, None)] for t in (3, 4, 5)}}
