"""Queries that keep the directory in shape: what to collect again, what to
review and what became of each venue. Each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.operators import clusters, freshness, history
from venuegrid.operators import failures, quota
from venuegrid.operators.backlog import search_backlog
from venuegrid.operators.directory_search import directory_search
from venuegrid.operators.gazetteer import resolve_by_table, stated_places
from venuegrid.operators.links import link_health, pending_links
from venuegrid.operators.matching import probable_matches
from venuegrid.operators.merge import IDENTITY, dedup_latest, load_listing_sources, null_sentinels, prepare_master_inputs
from venuegrid.operators.outreach import campaign_results, phone_conflicts
from venuegrid.operators.pages import page_cutoff
from venuegrid.operators.reports import coverage_subtotals
from venuegrid.operators.similar_names import near_duplicate_names
from venuegrid.operators.terms import parse_term_replies
from venuegrid.plans.directory_jobs import stacked_listings, unranked_directory
from venuegrid.plans.ingest import first_arrivals, listing_candidates
from venuegrid.sources.responses import PAGE_KEY, parse_bodies
from venuegrid.sources.tables import read_contact_lines, read_stored_listings, read_table


def stale_listings_from(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings due for collection again, with the priority of their sub-city."""
    return freshness.stale_listings(read_stored_listings(spark, root))


def link_health_from(spark: SparkSession, root: str) -> DataFrame:
    """Whether each stored homepage could be fetched, and how many links it has."""
    return link_health(read_table(spark, root, "site_pages"), read_table(spark, root, "fetch_errors"))


def venue_merge_candidates_from(spark: SparkSession, root: str) -> DataFrame:
    """The fields on which the listings of one venue disagree."""
    return clusters.merge_candidates(null_sentinels(stacked_listings(spark, root)).filter(F.col("name").isNotNull()))


def consolidated_directory_from(spark: SparkSession, root: str) -> DataFrame:
    """One record per venue, completed from all its listings."""
    return clusters.consolidated_directory(stacked_listings(spark, root))


def venue_history_from(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every directory venue."""
    return history.venue_history(prepare_master_inputs(stacked_listings(spark, root)))


def near_duplicate_venues_from(spark: SparkSession, root: str) -> DataFrame:
    """Directory venues of one neighbourhood with almost the same name."""
    return near_duplicate_names(unranked_directory(spark, root))


def campaign_results_from(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of the last outreach run per business category."""
    return campaign_results(
        read_table(spark, root, "campaign_contacts"), read_table(spark, root, "delivery_receipts"), read_contact_lines(spark, root))


def phone_conflicts_from(spark: SparkSession, root: str) -> DataFrame:
    """Phones to check before outreach: different venues in different neighbourhoods share them."""
    return phone_conflicts(unranked_directory(spark, root))


def search_backlog_from(spark: SparkSession, root: str) -> DataFrame:
    """The searches the next collection run has to make or take up again."""
    return search_backlog(read_table(spark, root, "search_responses"), read_table(spark, root, "search_terms"))


def write_upkeep_tables(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the plan for the collectors and the tables for review under ``out_dir``, replacing earlier ones."""
    tables = {
        "search_backlog": search_backlog_from(spark, root),
        "recollection_order": freshness.recollection_order(stale_listings_from(spark, root)),
        "phone_conflicts": phone_conflicts_from(spark, root),
        "merge_candidates": venue_merge_candidates_from(spark, root),
        "consolidated_directory": consolidated_directory_from(spark, root),
    }
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")


def outreach_sessions_from(spark: SparkSession, root: str) -> DataFrame:
    """The sending sessions in the delivery receipts."""
    return failures.outreach_sessions(read_table(spark, root, "delivery_receipts"))


def missing_link_causes_from(spark: SparkSession, root: str) -> DataFrame:
    """Listings that wait for links, with the fetch failures of their homepage around the time they were collected."""
    times = read_stored_listings(spark, root).select(*IDENTITY, "scraped_at").distinct()
    pending = pending_links(load_listing_sources(spark, root)).distinct().join(times, list(IDENTITY))
    return failures.missing_link_causes(pending, read_table(spark, root, "fetch_errors"))


def coverage_subtotals_from(spark: SparkSession, root: str) -> DataFrame:
    """Coverage of the stored listings by table, venue type and sub-city, with subtotals."""
    return coverage_subtotals(load_listing_sources(spark, root))


def search_quota_use_from(spark: SparkSession, root: str) -> DataFrame:
    """Calls per search service and month, and the new listings they brought."""
    responses = read_table(spark, root, "search_responses")
    counted = page_cutoff(responses).filter("counted")
    listings = first_arrivals(listing_candidates(parse_bodies(responses)).join(counted.select(*PAGE_KEY), list(PAGE_KEY), "left_semi"))
    return quota.search_quota_use(responses, listings)


def vanished_places_from(spark: SparkSession, root: str) -> DataFrame:
    """Places that later collection runs no longer returned."""
    return quota.vanished_places(read_table(spark, root, "search_responses"))


def directory_search_from(spark: SparkSession, root: str) -> DataFrame:
    """Venues already collected that answer the requested venue types."""
    venues = dedup_latest(prepare_master_inputs(stacked_listings(spark, root, include_smart=True)))
    return directory_search(parse_term_replies(read_table(spark, root, "search_terms")).filter("is_valid"), venues)


def stated_neighborhoods_from(spark: SparkSession, root: str) -> DataFrame:
    """Every listing's neighbourhood, found with the place names that listings themselves state."""
    listings = null_sentinels(stacked_listings(spark, root))
    return resolve_by_table(listings, stated_places(listings)).select(*IDENTITY, "neighborhood")


def probable_venue_matches_from(spark: SparkSession, root: str) -> DataFrame:
    """Directory entries that are probably one venue, misspelt names included."""
    return probable_matches(unranked_directory(spark, root))
