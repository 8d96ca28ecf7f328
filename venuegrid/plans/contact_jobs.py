"""Link, outreach and field queries over a workspace folder: each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.constants import ARRIVAL, DEFAULT_GREETING, DEFAULT_TEMPLATE
from venuegrid.functions.contacts import display_name, normalize_phone
from venuegrid.functions.text import clean_text, iso_utc_text, parse_decimal, parse_iso_ts, title_case
from venuegrid.functions.urls import maps_link, url_host
from venuegrid.operators import links as L
from venuegrid.operators import outreach as O
from venuegrid.operators.merge import load_listing_sources
from venuegrid.operators.terms import normalize_terms, parse_term_replies
from venuegrid.sources.responses import distinct_pages
from venuegrid.sources.tables import LISTING_TABLES, URL_COLUMN, read_contact_lines, read_table


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_pages")


def extract_links_from(spark: SparkSession, root: str) -> DataFrame:
    """Absolute links of every stored homepage's anchors, one row each."""
    return L.extract_links(_pages(spark, root))


def link_sets_from(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sorted links per stored homepage."""
    return L.link_sets(_pages(spark, root))


def social_links_from(spark: SparkSession, root: str) -> DataFrame:
    """Social-link picks per stored homepage under the supermarket and free-text rules."""
    return L.social_links(_pages(spark, root))


def pending_links_from(spark: SparkSession, root: str) -> DataFrame:
    """Stored listings whose links still need harvesting."""
    return L.pending_links(load_listing_sources(spark, root))


def attach_links_from(spark: SparkSession, root: str) -> DataFrame:
    """Place listings with links filled for pending rows."""
    places = read_table(spark, root, "place_listings")
    pending = L.is_pending(F.col("website"), F.col("links_on_site"))
    out = L.attach_links(places, L.harvested_links(_pages(spark, root)), "website", pending, F.col("all_links"))
    return out.select(*ARRIVAL, "website", "links_on_site")


def link_enrichment_from(spark: SparkSession, root: str) -> DataFrame:
    """Every stored listing, pending rows filled under their collector's link rule."""
    harvested = L.harvested_links(_pages(spark, root)).checkpoint()
    parts = []
    for name in LISTING_TABLES:
        df = read_table(spark, root, name)
        url = URL_COLUMN[name]
        profile = F.col("profile") if name == "market_listings" else None
        pending = L.listing_pending(name, F.col(url), F.col("links_on_site"), profile)
        if name == "market_listings":
            pick = F.when(F.col("profile") == "smart", F.col("smart_links")).otherwise(F.col("supermarket_links"))
        else:
            pick = F.col("all_links")
        out = L.attach_links(df, harvested, url, pending, pick)
        parts.append(out.select(F.lit(name).alias("source_table"), *ARRIVAL, F.col(url).alias("url"),
                                "links_on_site", "filled"))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    return res


def _contacts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "campaign_contacts")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_contact_lines(spark, root)


def read_contact_log_from(spark: SparkSession, root: str) -> DataFrame:
    """Phones already contacted."""
    return O.read_contact_log(_log(spark, root))


def normalize_phone_from(spark: SparkSession, root: str) -> DataFrame:
    """Each contact's phone in national form, or null."""
    return _contacts(spark, root).select("row_no", normalize_phone("phone").alias("phone"))


def display_name_from(spark: SparkSession, root: str) -> DataFrame:
    """Each contact's short display name."""
    return _contacts(spark, root).select("row_no", display_name("name").alias("display_name"))


def title_case_from(spark: SparkSession, root: str) -> DataFrame:
    """Each contact's name title-cased."""
    return _contacts(spark, root).select("row_no", title_case("name").alias("title"))


def contactable_from(spark: SparkSession, root: str) -> DataFrame:
    """Contacts with a valid national phone."""
    return O.contactable(_contacts(spark, root)).select("row_no", "phone")


def suppress_contacted_from(spark: SparkSession, root: str) -> DataFrame:
    """Contactable rows whose phone is not in the contact log."""
    rows = O.contactable(_contacts(spark, root)).select("row_no", "phone")
    return O.suppress_contacted(rows, O.read_contact_log(_log(spark, root))).select("row_no", "phone")


def render_message_from(
    spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE, greeting: str = DEFAULT_GREETING
) -> DataFrame:
    """Message and chat link of every contactable row."""
    rows = O.contactable(_contacts(spark, root))
    return O.render(rows, template, greeting).select("row_no", "phone", "message", "chat_url")


def outreach_list_from(
    spark: SparkSession, root: str, template: str = DEFAULT_TEMPLATE, greeting: str = DEFAULT_GREETING
) -> DataFrame:
    """One row per valid, not yet contacted phone, with its rendered message."""
    return O.outreach_list(_contacts(spark, root), _log(spark, root), template, greeting)


def outreach_tally_from(spark: SparkSession, root: str) -> DataFrame:
    """Contact rows per outreach outcome."""
    return O.outreach_tally(_contacts(spark, root), _log(spark, root))


def append_contact_log_from(spark: SparkSession, root: str) -> DataFrame:
    """The contact log after appending confirmed sends."""
    return O.append_contact_log(read_table(spark, root, "delivery_receipts"), _log(spark, root))


def clean_text_from(spark: SparkSession, root: str) -> DataFrame:
    """Web listing names and descriptions without tags and extra whitespace."""
    return read_table(spark, root, "web_listings").select(
        *ARRIVAL, clean_text("name").alias("clean_name"), clean_text("description").alias("clean_description")
    )


def coerce_rating_from(spark: SparkSession, root: str) -> DataFrame:
    """Web listing ratings read as numbers."""
    return read_table(spark, root, "web_listings").select(*ARRIVAL, parse_decimal("rating").alias("rating"))


def url_host_from(spark: SparkSession, root: str) -> DataFrame:
    """The blocklist host of every web listing URL."""
    return read_table(spark, root, "web_listings").select(*ARRIVAL, "url", url_host("url").alias("host"))


def maps_link_from(spark: SparkSession, root: str) -> DataFrame:
    """Map search link of every market listing."""
    return read_table(spark, root, "market_listings").select(
        *ARRIVAL, maps_link(F.col("name"), F.col("neighborhood")).alias("link")
    )


def stamp_scraped_at_from(spark: SparkSession, root: str) -> DataFrame:
    """Each stored page's fetch time as ISO-8601 UTC text, and that text read back."""
    pages = distinct_pages(read_table(spark, root, "search_responses").select("run_id", "hood_idx", "page", "fetched_at"))
    text = iso_utc_text("fetched_at")
    return pages.select(
        "run_id", "hood_idx", "page", text.alias("scraped_at_text"), parse_iso_ts(text).alias("round_trip")
    )


def normalize_terms_from(spark: SparkSession, root: str) -> DataFrame:
    """Local label and slug of every search term."""
    return normalize_terms(read_table(spark, root, "search_terms"))


def parse_term_replies_from(spark: SparkSession, root: str) -> DataFrame:
    """Corrected label, slug and validity of every search term."""
    return parse_term_replies(read_table(spark, root, "search_terms"))
