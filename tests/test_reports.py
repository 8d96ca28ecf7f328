"""Reports and the contact log worked by hand, over made-up rows."""

from __future__ import annotations

import json

from venuegrid.operators.outreach import phone_conflicts, write_log_append
from venuegrid.plans.collector_jobs import page_yield_from
from venuegrid.session import fresh_work_dir
from venuegrid.sources.responses import RESPONSE_SCHEMA


def test_page_yield_counts_new_names_once(spark):
    """Two maps pages: one name is stored already, one comes on both pages."""
    page = lambda names, more: json.dumps({"local_results": [{"title": n} for n in names], "serpapi_pagination": {"next": "http://next.example"} if more else {}})
    rows = [(1, "places", "cafes", "Bole", 0, "q", n, 200, None, page(names, not n)) for n, names in enumerate((["A", "B", " "], ["B", "C", "D"]))]
    root = fresh_work_dir(spark, "yield")
    spark.createDataFrame(rows, RESPONSE_SCHEMA).write.parquet(f"{root}/search_responses.parquet")
    texts = ("name", "category", "neighborhood", "full_address", "rating", "review_count", "phone", "website", "links_on_site", "google_maps_url", "scraped_at")
    stored = f"run_id bigint, hood_idx int, page int, pos int, entity_type string, {', '.join(c + ' string' for c in texts)}"
    spark.createDataFrame([(0, 0, 0, 0, "cafes", "D", *[None] * 10)], stored).write.parquet(f"{root}/place_listings.parquet")
    got = {r.page: (r.profile, r.raw_results, r.new_results) for r in page_yield_from(spark, root).collect()}
    assert got == {0: ("places", 3, 2), 1: ("places", 3, 1)}


def test_confirmed_sends_are_appended_once(spark):
    path = fresh_work_dir(spark, "log")
    spark.createDataFrame([(" +251911000001 ",), ("",)], "line string").write.parquet(path)
    receipts = spark.createDataFrame(
        [("+251911000001", "sent"), ("+251 911000002", "SENT"), ("+251911000002", "sent"), ("+251911000003", "failed"), (None, "sent")], "phone string, status string")
    assert [write_log_append(receipts, spark.read.parquet(path), path) for _ in range(2)] == [1, 0]
    assert sorted(r.line for r in spark.read.parquet(path).collect()) == ["", " +251911000001 ", "+251911000002"]


def test_phone_conflicts_spare_chains_and_neighbours(spark):
    rows = [("Chain", "Bole", "0911000001"), ("chain", "Arada", "0911000001"), ("A", "Bole", "0911000002"), ("B", "Bole", "0911000002"),
            ("C", "Bole", "0911000003"), ("D", "Arada", "+251911000003"), ("c", "Arada", "0911 000003"), ("E", "Bole", "0911000004"),
            ("F", "Unknown/Other", "0911000004"), ("G", "Bole", None), ("H", "Arada", None)]
    got = phone_conflicts(spark.createDataFrame(rows, "name string, neighborhood string, phone string")).collect()
    assert [tuple(r) for r in got] == [("+251911000003", 3, 2, 2, "c", "d")]
