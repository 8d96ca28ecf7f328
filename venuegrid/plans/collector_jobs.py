"""Collector queries over a workspace folder: each takes (spark, root)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.constants import ARRIVAL
from venuegrid.functions.extract import address_neighborhood, extract_address, extract_phone, extract_rating
from venuegrid.functions.text import blank_to_null, trim_ws
from venuegrid.functions.urls import url_host
from venuegrid.operators.pages import page_cutoff, page_cutoff_from_meta, page_meta, quarantine_reasons, store_parsed
from venuegrid.operators.parse import (
    CLEANING_PROFILES,
    category_label,
    drop_aggregators,
    parse_places,
    parse_web_results,
    with_snippet_text,
)
from venuegrid.operators.ranking import first_per_group
from venuegrid.operators.terms import slug_labels
from venuegrid.plans import ingest as I
from venuegrid.session import fresh_work_dir
from venuegrid.sources.responses import PAGE_KEY, read_place_responses, read_web_responses
from venuegrid.sources.tables import LISTING_TABLES, URL_COLUMN, read_listing_table, read_stored_listings, read_table, read_table_if_any


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "search_responses")


def read_place_responses_from(spark: SparkSession, root: str) -> DataFrame:
    """Stored maps responses flattened to one row per local result."""
    return read_place_responses(_responses(spark, root))


def read_web_responses_from(spark: SparkSession, root: str) -> DataFrame:
    """Stored web responses flattened to one row per web result."""
    return read_web_responses(_responses(spark, root))


def read_stored_listings_from(spark: SparkSession, root: str) -> DataFrame:
    """The three stored listing tables with typed rating, review count and time."""
    return read_stored_listings(spark, root)


def page_cutoff_query(spark: SparkSession, root: str) -> DataFrame:
    """Which stored response pages pagination would have counted."""
    return page_cutoff(_responses(spark, root))


def quarantine_responses_from(spark: SparkSession, root: str) -> DataFrame:
    """Every stored response row with the first reason it is unusable, or 'ok'."""
    return quarantine_reasons(_responses(spark, root))


def parse_places_from(spark: SparkSession, root: str) -> DataFrame:
    """Every maps local result as a place listing (no cutoff, no dedup)."""
    return parse_places(read_place_responses(_responses(spark, root)))


def parse_web_results_from(spark: SparkSession, root: str) -> DataFrame:
    """Every web result as a listing under its own profile (no cutoff, no dedup)."""
    terms = read_table(spark, root, "search_terms")
    return parse_web_results(read_web_responses(_responses(spark, root)), slug_labels(terms))


def drop_aggregators_from(spark: SparkSession, root: str) -> DataFrame:
    """Web results whose host is not on their profile's blocklist."""
    kept = drop_aggregators(read_web_responses(_responses(spark, root)))
    return kept.select(*ARRIVAL, "profile", "url", url_host("url").alias("host"))


def _snippets(spark: SparkSession, root: str) -> DataFrame:
    return with_snippet_text(read_web_responses(_responses(spark, root)))


def snippet_text_from(spark: SparkSession, root: str) -> DataFrame:
    """The text searched for fields, per web result."""
    return _snippets(spark, root).select(*ARRIVAL, "profile", F.col("snippet").alias("text"))


def extract_phone_from(spark: SparkSession, root: str) -> DataFrame:
    """First phone-like number of each web result's snippet text."""
    return _snippets(spark, root).select(*ARRIVAL, extract_phone("snippet").alias("phone"))


def extract_rating_from(spark: SparkSession, root: str) -> DataFrame:
    """First rating phrase of each web result's snippet text, as a number."""
    return _snippets(spark, root).select(*ARRIVAL, extract_rating("snippet").alias("rating"))


def extract_address_from(spark: SparkSession, root: str) -> DataFrame:
    """Labelled address of each web result's snippet text."""
    clean = F.col("profile").isin(*CLEANING_PROFILES)
    return _snippets(spark, root).select(*ARRIVAL, extract_address("snippet", clean).alias("address"))


def address_neighborhood_from(spark: SparkSession, root: str) -> DataFrame:
    """Neighbourhood segment of each maps result's address."""
    return read_place_responses(_responses(spark, root)).select(
        *ARRIVAL, address_neighborhood("address").alias("neighborhood")
    )


def category_label_from(spark: SparkSession, root: str) -> DataFrame:
    """The category each web profile gives to each searched venue type."""
    pairs = _responses(spark, root).filter(F.col("profile").isin("web", "supermarket", "smart")).select(
        "profile", "entity_type"
    ).distinct()
    labels = slug_labels(read_table(spark, root, "search_terms"))
    joined = pairs.join(
        labels.select(F.col("slug").alias("entity_type"), F.col("label").alias("_label")), "entity_type", "left"
    )
    return joined.select(
        "profile", "entity_type",
        category_label(F.col("profile"), F.col("entity_type"), F.col("_label")).alias("category"),
    )


def _ingest(spark: SparkSession, root: str, c: I.Collector, pages: bool = True) -> DataFrame:
    terms = read_table(spark, root, "search_terms") if c.profile == "smart" else None
    site = read_table(spark, root, "site_pages") if pages else None
    responses = store_parsed(_responses(spark, root).filter(F.col("profile") == c.profile), fresh_work_dir(spark, "pages"))
    return I.ingest(c, responses, read_table_if_any(spark, root, c.stored_table), site, terms)


def places_ingest_from(spark: SparkSession, root: str) -> DataFrame:
    """Stored and newly collected place listings, links filled."""
    return _ingest(spark, root, I.PLACES)


def web_ingest_from(spark: SparkSession, root: str) -> DataFrame:
    """Stored and newly collected web listings, links filled."""
    return _ingest(spark, root, I.WEB)


def supermarket_ingest_from(spark: SparkSession, root: str) -> DataFrame:
    """Stored and newly collected supermarket listings, social links filled."""
    return _ingest(spark, root, I.SUPERMARKET)


def smart_ingest_from(spark: SparkSession, root: str) -> DataFrame:
    """Stored and newly collected free-text listings, social links filled."""
    return _ingest(spark, root, I.SMART)


def page_yield_from(spark: SparkSession, root: str) -> DataFrame:
    """Per counted page: raw results and how many became new listings.

    All collectors share one parse, one cutoff and one search for the first
    listing of each key that no stored table has.
    """
    responses = store_parsed(_responses(spark, root), fresh_work_dir(spark, "pages"))
    counted_keys = page_cutoff_from_meta(page_meta(responses)).filter("counted").checkpoint()
    counted = counted_keys.select(
        *PAGE_KEY, "profile", "query", F.col("n_results").cast("bigint").alias("raw_results")
    )
    listings = I.listing_candidates(responses).select("profile", "entity_type", "dedup_key", *ARRIVAL)
    first = I.first_arrivals(listings.join(counted_keys.select(*PAGE_KEY), list(PAGE_KEY), "left_semi"))
    saved = [(c, read_table_if_any(spark, root, c.stored_table)) for c in I.COLLECTORS.values()]
    keys = [I.listing_keys(c, I.stored_rows(c, rows)).select(F.lit(c.profile).alias("profile"), "entity_type", F.col("_key").alias("dedup_key"))
            for c, rows in saved if rows is not None]
    if keys:
        first = first.join(reduce(DataFrame.unionByName, keys), ["profile", "entity_type", "dedup_key"], "left_anti")
    news = first.groupBy(*PAGE_KEY, "profile").agg(F.count(F.lit(1)).alias("new_results"))
    joined = counted.join(news, [*PAGE_KEY, "profile"], "left")
    return joined.select(
        *PAGE_KEY, "profile", "query", "raw_results",
        F.coalesce(F.col("new_results"), F.lit(0)).cast("bigint").alias("new_results"),
    )


def _keyed_stored(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for name in LISTING_TABLES:
        df = read_listing_table(spark, root, name)
        key_src = "name" if name == "place_listings" else URL_COLUMN[name]
        profile = F.col("profile") if "profile" in df.columns else F.lit(None).cast("string")
        parts.append(df.select(
            "source_table", profile.alias("profile"), "entity_type", *ARRIVAL,
            blank_to_null(trim_ws(key_src)).alias("key"), F.col("name").alias("stored_name"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("key").isNotNull())


def require_key_from(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings with a usable trimmed key (name or URL)."""
    return _keyed_stored(spark, root).select("source_table", *ARRIVAL, "key")


def dedup_first_seen_from(spark: SparkSession, root: str) -> DataFrame:
    """First stored listing per venue type and key in arrival order."""
    keyed = _keyed_stored(spark, root)
    first = first_per_group(
        keyed, ["source_table", "profile", "entity_type", "key"], [F.col(a) for a in ARRIVAL]
    )
    return first.select("source_table", "profile", "entity_type", "key", *ARRIVAL, "stored_name")


def _incoming_web(spark: SparkSession, root: str) -> DataFrame:
    rows = drop_aggregators(read_web_responses(_responses(spark, root)).filter(F.col("profile") == "web"))
    return rows.withColumn("_key", blank_to_null(trim_ws("url"))).filter(F.col("_key").isNotNull())


def _stored_web_keys(spark: SparkSession, root: str) -> DataFrame:
    stored = read_table(spark, root, "web_listings")
    return stored.select("entity_type", blank_to_null(trim_ws("url")).alias("_key")).filter(
        F.col("_key").isNotNull()
    ).distinct()


def new_listings_from(spark: SparkSession, root: str) -> DataFrame:
    """Incoming web results whose trimmed URL is not stored for their venue type."""
    fresh = _incoming_web(spark, root).join(_stored_web_keys(spark, root), ["entity_type", "_key"], "left_anti")
    return fresh.select(*ARRIVAL, "entity_type", "url")


def resume_merge_from(spark: SparkSession, root: str, refresh: bool = False) -> DataFrame:
    """Stored web listings plus the first newly seen row per URL (only new rows on refresh)."""
    incoming = _incoming_web(spark, root)
    if not refresh:
        incoming = incoming.join(_stored_web_keys(spark, root), ["entity_type", "_key"], "left_anti")
    first = first_per_group(
        incoming.select("entity_type", "_key", "url", *ARRIVAL), ["entity_type", "_key"],
        [F.col(a) for a in ARRIVAL],
    ).select("entity_type", "url", *ARRIVAL, F.lit(True).alias("is_new"))
    if refresh:
        return first
    stored = read_table(spark, root, "web_listings").select(
        "entity_type", "url", *ARRIVAL, F.lit(False).alias("is_new")
    )
    return stored.unionByName(first)
