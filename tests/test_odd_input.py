"""Malformed response bodies, and runs whose inputs are missing or empty."""

from __future__ import annotations

import json
import os
from venuegrid.plans.collector_jobs import places_ingest_from
from venuegrid.plans.contact_jobs import outreach_list_from, read_contact_log_from
from venuegrid.plans.directory_jobs import master_directory_query, merge_audit_from, neighborhood_contact_coverage_from
from venuegrid.session import fresh_work_dir
from venuegrid.sources.responses import RESPONSE_SCHEMA, read_place_responses, read_web_responses


def responses(spark, profile, bodies):
    """One made-up page 0 per body, each of its own run."""
    rows = [(i, profile, "cafes", "Bole", 0, "q", 0, 200, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_fields_of_the_wrong_json_type_are_null(spark):
    result = {"title": 5, "types": ["cafe", 1], "type": "cafe", "address": ["x"], "rating": "NaN", "reviews": 12, "phone": True, "link": None}
    body = json.dumps({"local_results": [result, 3, None, {"title": "Abol", "rating": 4, "reviews": "7"}]})
    rows = sorted(read_place_responses(responses(spark, "places", [body])).collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == [0, 1, 2, 3]
    first = rows[0]
    assert (first.title, first.types, first.type, first.address, first.rating, first.reviews, first.phone) == (None, ["cafe", None], "cafe", None, None, 12, None)
    assert (rows[1].title, rows[2].title) == (None, None)
    assert (rows[3].title, rows[3].rating, rows[3].reviews) == ("Abol", 4.0, None)
    body = json.dumps({"web": {"results": [{"title": "a", "url": 7}, "x", {"url": "http://a.example"}]}})
    rows = sorted(read_web_responses(responses(spark, "web", [body])).collect(), key=lambda r: r.pos)
    assert [(r.title, r.url, r.page_results) for r in rows] == [("a", None, 3), (None, None, 3), (None, "http://a.example", 3)]


def copy_tables(spark, tiny, names):
    """A workspace with only these of the stored tables."""
    root = fresh_work_dir(spark, "workspace")
    for name in names:
        spark.read.parquet(os.path.join(tiny, f"{name}.parquet")).write.parquet(f"{root}/{name}.parquet")
    return root


def test_first_run_without_log_and_listings(spark, tiny):
    root = copy_tables(spark, tiny, ["campaign_contacts", "search_responses", "site_pages", "web_listings"])
    assert read_contact_log_from(spark, root).count() == 0
    assert outreach_list_from(spark, root).count() > outreach_list_from(spark, tiny).count()
    assert places_ingest_from(spark, root).filter("not is_new").count() == 0
    assert neighborhood_contact_coverage_from(spark, root).filter("uncontacted <> valid_phone").count() == 0


def test_empty_listing_folders_are_skipped(spark, tiny):
    root = copy_tables(spark, tiny, ["web_listings"])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/place_listings.parquet")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
    assert {r.source for r in master_directory_query(spark, root).select("source").distinct().collect()} == {"Brave Search API"}
    assert merge_audit_from(spark, root).first().raw_rows == spark.read.parquet(f"{root}/web_listings.parquet").count()
    assert master_directory_query(spark, fresh_work_dir(spark, "none")).count() == 0
