"""The master merge against its SQL restatements and hand-worked cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from venuegrid.operators.merge import (
    load_listing_sources,
    null_sentinels,
    prepare_master_inputs,
    resolve_neighborhood,
    union_sources,
)
from venuegrid.plans import master_sql as SQL
from venuegrid.plans.master import (
    audited_master,
    category_counts,
    directory_order,
    master_directory_from,
    merge_audit,
    neighborhood_report,
)
from venuegrid.operators.merge import dedup_latest, drop_reference_sites

from row_checks import assert_same_rows


@pytest.fixture(scope="module")
def master(spark, sf001):
    return master_directory_from(spark, sf001).cache()


def test_master_directory_matches_sql(master, sf001):
    assert_same_rows(master, sf001, SQL.MASTER_DIRECTORY_SQL)


def test_master_directory_odd_rows(spark, odd):
    assert_same_rows(master_directory_from(spark, odd), odd, SQL.MASTER_DIRECTORY_SQL)


def test_reports_match_sql(master, sf001):
    assert_same_rows(category_counts(master), sf001, SQL.CATEGORY_COUNTS_SQL)
    assert_same_rows(neighborhood_report(master), sf001, SQL.MASTER_NEIGHBORHOOD_REPORT_SQL)


def test_merge_audit_matches_sql(spark, sf001):
    assert_same_rows(merge_audit(load_listing_sources(spark, sf001)), sf001, SQL.MERGE_AUDIT_SQL)


def test_conform_and_clean_match_sql(spark, sf001):
    u = union_sources(load_listing_sources(spark, sf001))
    assert_same_rows(u, sf001, SQL.UNION_SOURCES_SQL)
    kept = drop_reference_sites(u).select("source_table", "run_id", "hood_idx", "page", "pos", "website_url")
    assert_same_rows(kept, sf001, SQL.DROP_REFERENCE_SITES_SQL)
    cleaned = null_sentinels(u).select(
        "source_table", "run_id", "hood_idx", "page", "pos", "name", "category", "neighborhood",
        "full_address", "phone", "website_url", "links_on_site",
    )
    assert_same_rows(cleaned, sf001, SQL.NULL_SENTINELS_SQL)


def test_dedup_latest_matches_sql(spark, sf001):
    u = union_sources(load_listing_sources(spark, sf001))
    out = dedup_latest(prepare_master_inputs(u)).select(
        "name_key", "neighborhood", "name", "source", "source_table", "run_id", "hood_idx",
        "page", "pos", "scraped_at", "rating",
    )
    assert_same_rows(out, sf001, SQL.DEDUP_LATEST_SQL)


@pytest.mark.parametrize(
    "hood, address, name, expected",
    [
        ("yeka", "Bole Road", "Cafe", "Yeka"),
        ("Addis Ababa", "Mexico Square near Bole", "Cafe", "Bole"),
        ("1000", None, "Hayat Cafe", "Ayat"),
        ("AB", "Test Road", "Cafe", "Unknown/Other"),
        ("old sub-city", "Test Road", "Cafe", "Old Sub-City"),
        ("old sub-city", "Kolfe Keranio 3", "Cafe", "Kolfe Keranio"),
        (None, None, "Cafe", "Unknown/Other"),
    ],
)
def test_resolve_neighborhood_cases(spark, hood, address, name, expected):
    df = spark.createDataFrame([(hood, address, name)], "h string, a string, n string")
    got = df.select(resolve_neighborhood(F.col("h"), F.col("a"), F.col("n"))).first()[0]
    assert got == expected


def test_latest_row_wins_without_merging_fields(spark):
    rows = [
        ("Cafe", "Bole", 4.5, "2026-01-01T00:00:00+00:00", "place_listings", 0),
        ("CAFE", "Bole", None, "2026-02-01T00:00:00+00:00", "web_listings", 1),
    ]
    df = spark.createDataFrame(rows, "name string, neighborhood string, rating double, ts string, source_table string, pos int")
    df = df.select(
        "name", "neighborhood", "rating", F.col("ts").cast("timestamp").alias("scraped_at"),
        F.lit("s").alias("source"), "source_table", F.lit(0).cast("bigint").alias("run_id"),
        F.lit(0).alias("hood_idx"), F.lit(0).alias("page"), "pos",
    )
    out = dedup_latest(df).collect()
    assert [(r.name, r.rating) for r in out] == [("CAFE", None)]


def test_directory_order_ranks_ratings_descending_nulls_last(spark):
    rows = [("A", "Bole", "Cafe", 4.0), ("B", "Bole", "Cafe", None), ("C", "Bole", "Cafe", 4.5),
            ("D", "Bole", "Cafe", 4.5), ("Zeta", "Bole", "Bar", None), ("alpha", "Bole", "Bar", None)]
    df = spark.createDataFrame(rows, "name string, neighborhood string, category string, rating double")
    got = {r.name: r.rank for r in directory_order(df).collect()}
    assert got == {"Zeta": 1, "alpha": 2, "C": 3, "D": 4, "A": 5, "B": 6}


def test_audit_while_building(spark, sf001):
    """The counts taken during the merge are those of a merge made for counting."""
    sources = load_listing_sources(spark, sf001)
    master, audit = audited_master(spark, sources)
    assert audit == merge_audit(sources).first().asDict()
    assert master.count() == audit["final_rows"]
    assert audited_master(spark, {})[1] == {"raw_rows": 0, "duplicates_dropped": 0, "final_rows": 0}
