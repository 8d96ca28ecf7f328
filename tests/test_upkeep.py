"""Upkeep queries against plain Python over the stored tables and small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from venuegrid.constants import SUB_CITIES
from venuegrid.operators import clusters
from venuegrid.operators.backlog import search_backlog
from venuegrid.operators.clusters import merge_candidates, venue_identity_clusters
from venuegrid.operators.components import component_stars
from venuegrid.operators.freshness import recollection_order, stale_listings
from venuegrid.operators.history import TRACKED
from venuegrid.operators.merge import IDENTITY, MASTER_COLUMNS, null_sentinels, prepare_master_inputs
from venuegrid.operators.outreach import campaign_results
from venuegrid.operators.similar_names import near_duplicate_names
from venuegrid.plans import upkeep_jobs as U
from venuegrid.plans.directory_jobs import stacked_listings, unranked_directory
from venuegrid.sources.responses import RESPONSE_SCHEMA

LONG_AGO = dt.datetime(1970, 1, 1)


@pytest.fixture(params=["sf0.001", "odd"])
def root(request) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def newest(row):
    return (row.scraped_at is None, -((row.scraped_at or LONG_AGO) - LONG_AGO).total_seconds(), row.source, tuple(row[c] for c in IDENTITY))


def test_stale_listings_by_hand(spark):
    day = lambda n, s=0: dt.datetime(2026, 6, 30) - dt.timedelta(days=n, seconds=s)
    rows = [
        ("web_listings", 1, 0, 0, 0, "bars", day(0)), ("web_listings", 1, 0, 0, 1, "bars", day(30)), ("web_listings", 1, 0, 0, 2, "bars", day(30, 1)),
        ("web_listings", 1, 0, 0, 2, "bars", day(30, 1)), ("web_listings", 1, 3, 0, 1, "bars", day(45)), ("web_listings", 1, 9, 0, 1, "bars", day(45)),
        ("web_listings", 1, 9, 0, 2, "bars", day(46)), ("web_listings", 1, 10, 0, 2, "cafes", day(61)), ("web_listings", 1, 10, 0, 3, "cafes", day(60)),
        ("web_listings", 1, 10, 0, 4, "cafes", None),
    ]
    listings = spark.createDataFrame(rows, "source_table string, run_id long, hood_idx int, page int, pos int, entity_type string, scraped_at timestamp")
    stale = stale_listings(listings)
    assert {(r.hood_idx, r.pos): (r.sub_city, r.age_days, r.priority) for r in stale.collect()} == {
        (0, 2): ("Bole", 30, 2), (3, 1): ("Lideta", 45, 2), (9, 1): ("Lemi Kura", 45, 1), (9, 2): ("Lemi Kura", 46, 1), (10, 2): (None, 61, 1)}
    assert stale.count() == 5
    assert [(r.entity_type, r.sub_city, r.stale) for r in recollection_order(stale).collect()] == [
        ("bars", "Lemi Kura", 2), ("bars", "Bole", 1), ("bars", "Lideta", 1), ("cafes", None, 1)]
    assert stale_listings(listings, {"cafes": 61}, 1000).count() == 0
    assert stale_listings(listings.filter("false")).count() == 0


def test_campaign_results_by_hand(spark):
    contacts = spark.createDataFrame(
        [(1, "A", "0911000001", "cafe"), (2, "A", "+251 911 000001", "bar"), (3, "B", "0911000002", "cafe"), (4, "C", "0911000003", None),
         (5, "D", "0911000004", None), (6, "E", "none", "cafe"), (7, "F", "0911000005", "cafe")], "row_no long, name string, phone string, category string")
    receipts = spark.createDataFrame(
        [("+251 911000001", " SENT "), ("+251911000001", "failed"), ("+251911000002", "failed"), ("+251911000002", "skipped"), ("+251911000003", "failed"),
         ("+251999999999", "sent"), (None, "sent")], "phone string, status string")
    log = spark.createDataFrame([(" +251911000003 ",), ("",), ("+251911000003",)], "line string")
    got = {r.category: tuple(r)[1:] for r in campaign_results(contacts, receipts, log).collect()}
    assert got == {"cafe": (3, 1, 1, 1, 1), None: (2, 1, 0, 1, 0)}


def test_merge_candidates_match_plain_counts(spark, root):
    cleaned = null_sentinels(stacked_listings(spark, root)).filter("name is not null")
    clusters = {tuple(r[c] for c in IDENTITY): (r.cluster_id, r.cluster_size) for r in venue_identity_clusters(cleaned).collect()}
    from venuegrid.functions.contacts import normalize_phone
    from venuegrid.operators.clusters import venue_host
    from venuegrid.operators.merge import with_resolved_neighborhood

    held = defaultdict(set)
    for r in with_resolved_neighborhood(cleaned).withColumns({"p": normalize_phone("phone"), "h": venue_host("website_url")}).collect():
        node = tuple(r[c] for c in IDENTITY)
        for field, value in (("phone", r.p), ("website", r.h), ("neighborhood", r.neighborhood)):
            if value is not None and value != "Unknown/Other":
                held[clusters[node], field, value].add(node)
    values = Counter((cluster, field) for cluster, field, _ in held)
    want = {(c[0], field, value, len(nodes), c[1]) for (c, field, value), nodes in held.items() if values[c, field] > 1}
    got = merge_candidates(cleaned).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_consolidated_directory_matches_union_find(spark, root):
    union = stacked_listings(spark, root)
    clusters = {tuple(r[c] for c in IDENTITY): r.cluster_id for r in venue_identity_clusters(null_sentinels(union).filter("name is not null")).collect()}
    rows = {tuple(r[c] for c in IDENTITY): r for r in prepare_master_inputs(union).withColumn("low", F.lower("name")).collect()}
    parent = {n: n for n in rows}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    first = {}
    for n in sorted(rows):
        for key in (("c", clusters[n]), ("n", rows[n].low)):
            a, b = find(first.setdefault((rows[n].neighborhood, key), n)), find(n)
            parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in rows:
        members[find(n)].append(rows[n])
    got = {r.venue_id: r for r in U.consolidated_directory_from(spark, root).collect()}
    assert set(got) == {"/".join(map(str, n)) for n in members}
    for n, listings in members.items():
        venue, listings = got["/".join(map(str, n))], sorted(listings, key=newest)
        assert venue.listings == len(listings) and venue.sources == " | ".join(sorted({r.source for r in listings}))
        for c in set(MASTER_COLUMNS) - {"source"}:
            assert venue[c] == next((r[c] for r in listings if r[c] not in (None, "")), None), c


def test_links_between_listings_do_not_grow_with_repeated_collection(spark, monkeypatch):
    """Venues made up for the test, each collected 60 times."""
    columns = ", ".join(f"{c} string" for c in MASTER_COLUMNS if c not in ("rating", "review_count", "scraped_at"))
    schema = f"source_table string, run_id long, hood_idx int, page int, pos int, scraped_at timestamp, rating double, review_count long, {columns}"
    venues = [("Abol", "0911000001", "https://abol.test/a"), ("Abol Cafe", "0911000001", None), ("Buna", None, "https://abol.test/b"), ("Tej", None, None)]
    rows = [
        {"source_table": "place_listings", "run_id": run, "hood_idx": 0, "page": 0, "pos": pos, "scraped_at": dt.datetime(2026, 1, 1) + dt.timedelta(run),
         "name": name, "neighborhood": "Bole", "phone": phone, "website_url": url, "source": "maps", "category": f"c{run}" if pos == 2 else None}
        for run in range(60) for pos, (name, phone, url) in enumerate(venues)]
    links = []
    monkeypatch.setattr(clusters, "component_stars", lambda edges: links.append(edges.count()) or component_stars(edges))
    got = clusters.consolidated_directory(spark.createDataFrame(rows, schema)).collect()
    assert {(r.venue_id, r.name, r.phone, r.category, r.listings) for r in got} == {
        ("place_listings/0/0/0/0", "Abol", "0911000001", "c59", 180), ("place_listings/0/0/0/3", "Tej", None, None, 60)}
    assert len(links) == 2 and max(links) <= len(venues)


def test_venue_history_matches_a_walk_through_time(spark, root):
    rows = prepare_master_inputs(stacked_listings(spark, root)).withColumn("name_key", F.lower("name")).collect()
    venue = lambda r: (r.name_key, r.neighborhood)
    want = set()
    for key, listings in groupby(sorted(rows, key=lambda r: (venue(r), newest(r))), venue):
        listings = list(listings)
        timed = [r for r in listings if r.scraped_at is not None] or listings[:1]
        states = {}
        for r in timed:
            states.setdefault(r.scraped_at, tuple(r[c] for c in TRACKED))
        versions = []
        for at in sorted(states) if len(states) > 1 else states:
            if not versions or versions[-1][1] != states[at]:
                versions.append((at, states[at]))
        ends = [at for at, _ in versions[1:]] + [None]
        want |= {(*key, i + 1, at, end, *state) for i, ((at, state), end) in enumerate(zip(versions, ends))}
    got = U.venue_history_from(spark, root).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    current = Counter((r.name_key, r.neighborhood) for r in got if r.valid_to is None)
    assert set(current.values()) == {1} and len(current) == unranked_directory(spark, root).count()


def brute_pairs(names):
    plain = {n: re.sub(r"[\W_]", "", n.split("|")[0].lower()) for _, n in names}
    grams = {n: {p[i : i + 3] for i in range(len(p) - 2)} for n, p in plain.items()}
    out = set()
    for (hood, a), (other, b) in combinations(sorted(names), 2):
        if hood == other and grams[a] and grams[b]:
            similarity = len(grams[a] & grams[b]) / len(grams[a] | grams[b])
            if similarity >= 0.8:
                out.add((hood, min(a, b), max(a, b), similarity))
    return out


def test_near_duplicate_names_match_all_pairs(spark, root):
    venues = unranked_directory(spark, root).checkpoint()
    got = [tuple(r) for r in near_duplicate_names(venues).collect()]
    want = brute_pairs([(r.neighborhood, r.name) for r in venues.select("neighborhood", "name").collect()])
    assert set(got) == want and len(got) == len(want) > 0


def test_near_duplicate_names_odd_rows(spark):
    names = [("x", n) for n in ("Cafe One", "cafe-one | Menu", "CAFE. ONE!", "ab", "| Menu", "", "ቡና ቤት አንድ", "ቡና ቤት አንድ |", "aaaa", "aaaaaaa", "b" * 5000)] + [("y", "Cafe One")]
    got = near_duplicate_names(spark.createDataFrame(names, "neighborhood string, name string")).collect()
    assert {tuple(r) for r in got} == brute_pairs(names) and len(got) == 5


def test_near_duplicate_names_shuffle_no_pairs(spark):
    """Pairs come from the last shuffle's join, so those that only share a trigram are never shuffled or stored."""
    rows = [("x", f"Golden {i:04}") for i in range(200)]  # made up; all share the trigrams of one word
    found = near_duplicate_names(spark.createDataFrame(rows, "neighborhood string, name string"))
    plan = found._jdf.queryExecution().executedPlan().toString().splitlines()
    assert "gram" in next(line for line in plan if "Join" in line)
    assert {tuple(r) for r in found.collect()} == brute_pairs(rows)


def test_search_backlog_by_hand(spark):
    # Made-up responses: a full page holds 20 web results, a maps page may name the next one.
    web = lambda n: '{"web": {"results": [' + ", ".join(['{"title": "a"}'] * n) + "]}}"
    maps = lambda more: '{"local_results": [{"title": "a"}], "serpapi_pagination": {' + ('"next": "more"' if more else "") + "}}"
    at = dt.datetime(2026, 1, 1)
    page = lambda run, profile, kind, hood, number, body, status=200: (run, profile, kind, SUB_CITIES[hood], hood, "q", number, status, at, body)
    rows = [
        page(1, "web", "bars", 0, 0, web(3)),  # an older run doesn't matter
        page(2, "web", "bars", 0, 0, web(20)), page(2, "web", "bars", 0, 1, web(20)), page(2, "web", "bars", 0, 2, "error", 500),
        page(2, "web", "bars", 1, 0, web(20)), page(2, "web", "bars", 1, 1, web(5)),
        page(2, "web", "bars", 2, 0, web(20)), page(2, "web", "bars", 2, 1, web(0)),
        page(2, "web", "bars", 3, 0, "not json"),
        *[page(2, "web", "bars", 4, i, web(20)) for i in range(10)],
        page(3, "places", "cafes", 0, 0, maps(True)), page(3, "places", "cafes", 1, 0, maps(False)),
    ]
    reply = lambda valid: '{"candidates": [{"content": {"parts": [{"text": "{\\"label\\": \\"juice bars\\", \\"slug\\": \\"juice\\", \\"is_valid\\": %s}"}]}}]}' % valid
    terms = spark.createDataFrame(
        [(1, "juice", reply("true"), at), (2, "nonsense", reply("false").replace("juice", "nonsense"), at)],
        "term_id long, raw_input string, reply string, requested_at timestamp")
    got = {(r.profile, r.entity_type, r.hood_idx): (r.query, r.next_page) for r in search_backlog(spark.createDataFrame(rows, RESPONSE_SCHEMA), terms).collect()}
    assert {k[2]: v[1] for k, v in got.items() if k[0] == "web"} == {0: 2, 3: 0, 5: 0, 6: 0, 7: 0, 8: 0, 9: 0}
    assert got["places", "cafes", 0] == ("cafes in Bole, Addis Ababa, Ethiopia", 1) and ("places", "cafes", 1) not in got
    assert got["smart", "juice", 9] == ("juice bars in Lemi Kura Addis Ababa Ethiopia", 0)
    assert {k[1] for k in got} == {"bars", "cafes", "juice"} and len(got) == 7 + 9 + 10
