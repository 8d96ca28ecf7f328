"""Hand-built cases: pagination, first-seen keys, blocklists, outreach, refresh."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from venuegrid.operators.merge import drop_reference_sites
from venuegrid.operators.outreach import outreach_list, outreach_tally
from venuegrid.operators.parse import drop_aggregators
from venuegrid.sources.tables import read_table

RESPONSE_COLUMNS = (
    "run_id bigint, profile string, entity_type string, neighborhood string, hood_idx int, "
    "query string, page int, status int, body string"
)


def _web_body(n):
    return json.dumps({"web": {"results": [{"title": f"V{i}", "url": f"https://v{i}.example/"} for i in range(n)]}})


def _maps_body(n, nxt):
    body = {"local_results": [{"title": f"P{i}"} for i in range(n)]}
    if nxt:
        body["serpapi_pagination"] = {"next": "https://next.example/"}
    return json.dumps(body)


def _responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_COLUMNS).withColumn("fetched_at", F.current_timestamp())


def test_blocklists_per_profile(spark):
    rows = [(p, "https://facebook.com/x") for p in ("web", "supermarket", "smart")] + [
        ("smart", "https://www.wikipedia.org/x")]
    df = spark.createDataFrame(rows, "profile string, url string")
    kept = sorted(tuple(r) for r in drop_aggregators(df).collect())
    assert kept == [("smart", "https://facebook.com/x"), ("smart", "https://www.wikipedia.org/x")]
    master_rows = spark.createDataFrame([("https://www.wikipedia.org/x",), ("https://wikipediaXorg.example/",), (None,)],
                                        "website_url string")
    assert [r.website_url for r in drop_reference_sites(master_rows).collect()] == [None]


def test_outreach_keeps_first_row_of_a_phone(spark):
    # Made-up contacts sharing one phone written two ways, and a blank log.
    contacts = spark.createDataFrame(
        [(1, "Cafe One | Menu", "0900000001"), (2, "Cafe Two", "+251 900 000 001"), (3, None, "251900000002")],
        "row_no bigint, name string, phone string",
    )
    log = spark.createDataFrame([("  ",)], "line string")
    rows = outreach_list(contacts, log, "Hi {{restaurant}}!", "Hello").collect()
    assert [(r.row_no, r.phone, r.display_name, r.message) for r in rows] == [
        (1, "+251900000001", "Cafe One", "Hello Hi Cafe One!")
    ]
    assert rows[0].chat_url == "https://web.whatsapp.com/send?phone=+251900000001&text=Hello%20Hi%20Cafe%20One%21"
    tally = {r.reason: r.rows for r in outreach_tally(contacts, log).collect()}
    assert tally == {"eligible": 1, "invalid_phone": 1, "already_contacted": 0, "repeat_phone": 1}


def test_runnable_jobs_write_and_report(spark):
    import tempfile

    from venuegrid.plans.runs import run_collector, run_link_enrichment, run_outreach
    from venuegrid.sources import sinks

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="run-jobs-")
    summary = run_collector(spark, root, "supermarket", out, "first")
    assert summary["written"] and summary["coverage"] and summary["neighborhoods"]
    back = spark.read.parquet(f"{out}/market_listings/supermarket")
    assert back.count() == summary["coverage"][0]["total"]
    tally = run_outreach(spark, root, out)
    listed = sinks.read_csv(spark, f"{out}/outreach", ["row_no", "phone", "display_name", "message", "chat_url"])
    assert listed.count() == tally["eligible"]
    first = run_link_enrichment(spark, root, out)
    rerun = run_link_enrichment(spark, root, out)
    assert first == rerun


def test_master_job_writes_directory_and_reports(spark):
    import tempfile

    from venuegrid.plans.master import run_master_job
    from venuegrid.sources import sinks

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = tempfile.mkdtemp(prefix="run-master-")
    report = run_master_job(spark, root, out)
    assert 0 < report["audit"]["final_rows"] <= report["audit"]["raw_rows"]
    assert len(report["top_neighborhoods"]) <= 15 and len(report["top_categories"]) <= 10
    columns = ["name", "category", "neighborhood", "full_address", "phone", "rating", "review_count",
               "website_url", "google_maps_url", "links_on_site", "source", "scraped_at", "rank"]
    back = sinks.read_csv(spark, f"{out}/csv", columns)
    assert back.count() == report["audit"]["final_rows"]
    json_back = spark.read.json(f"{out}/json")
    assert json_back.count() == report["audit"]["final_rows"]
