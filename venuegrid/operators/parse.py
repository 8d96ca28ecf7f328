"""Turning flattened search results into listings, per collector profile.

Profiles differ in how they clean text, label categories, block hosts and
build map links; everything else is shared. All parsing is column
expressions over the flattened results, so it runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.constants import BLOCKLISTS
from venuegrid.functions.extract import address_neighborhood, snippet_text
from venuegrid.constants import ADDRESS_RE, PHONE_RE, RATING_RE
from venuegrid.functions.text import blank_to_null, clean_text_or_empty, trim_ws
from venuegrid.functions.urls import host_blocked, maps_link, url_host
from venuegrid.operators.terms import smart_category

CLEANING_PROFILES = ("supermarket", "smart")


def parse_places(results: DataFrame) -> DataFrame:
    """Maps local results in the place listing schema.

    Texts are kept as stored, except that an empty string becomes null.
    """
    types = F.col("types")
    category = F.when(F.size(types) >= 1, F.array_join(types, ", ")).otherwise(F.col("type"))
    return results.select(
        "run_id", "hood_idx", "page", "pos", "entity_type",
        blank_to_null(F.col("title")).alias("name"),
        blank_to_null(category).alias("category"),
        address_neighborhood("address").alias("neighborhood"),
        blank_to_null(F.col("address")).alias("full_address"),
        "rating",
        F.col("reviews").alias("review_count"),
        blank_to_null(F.col("phone")).alias("phone"),
        blank_to_null(F.col("website")).alias("website"),
        F.lit(None).cast("string").alias("links_on_site"),
        blank_to_null(F.col("link")).alias("google_maps_url"),
        F.col("fetched_at").alias("scraped_at"),
    )


def web_category(entity_type: Column) -> Column:
    """Web collector label: trailing 's' characters removed, then capitalised."""
    stem = F.regexp_replace(entity_type, "s+$", "")
    return F.concat(F.upper(F.substring(stem, 1, 1)), F.lower(F.substring(stem, 2, 1 << 30)))


def category_label(profile: Column, entity_type: Column, term_label: Column | None = None) -> Column:
    """The category a web collector profile gives to a searched venue type.

    ``term_label`` is the label of the free-text term behind a 'smart' slug,
    when one is known.
    """
    label = term_label if term_label is not None else F.lit(None).cast("string")
    return (
        F.when(profile == "web", web_category(entity_type))
        .when(profile == "supermarket", F.lit("Supermarket"))
        .when(profile == "smart", smart_category(entity_type, label))
    )


def blocklist_hit(url: Column, profile: Column) -> Column:
    """True when the URL's host is on the profile's blocklist (null host: false)."""
    out = F.lit(False)
    for name, entries in BLOCKLISTS.items():
        out = F.when(profile == name, host_blocked(url, entries)).otherwise(out)
    return out


def drop_aggregators(results: DataFrame) -> DataFrame:
    """Drop web results whose host contains an entry of their profile's blocklist."""
    return results.filter(~blocklist_hit(F.col("url"), F.col("profile")))


def with_snippet_text(results: DataFrame) -> DataFrame:
    """Add ``snippet``: the text searched for phones, ratings and addresses."""
    clean = F.col("profile").isin(*CLEANING_PROFILES)
    return results.withColumn("snippet", snippet_text("description", "extra_snippets", clean))


def parse_web_results(results: DataFrame, slug_labels: DataFrame | None = None) -> DataFrame:
    """Web results as listings under their own profile (no blocklist, no dedup).

    ``slug_labels`` (slug, label) names free-text types; without it a slug is
    read as words. The work is staged over projections (snippet text, then
    raw extracts, then cleaning, then empty-to-null), so each regular
    expression runs once per value.
    """
    rows = with_snippet_text(results)
    if slug_labels is not None:
        rows = rows.join(
            slug_labels.select(F.col("slug").alias("entity_type"), F.col("label").alias("_term_label")),
            "entity_type",
            "left",
        )
    else:
        rows = rows.withColumn("_term_label", F.lit(None).cast("string"))
    clean = F.col("profile").isin(*CLEANING_PROFILES)
    text = F.col("snippet")
    raw = rows.withColumns({
        "_name": F.when(clean, clean_text_or_empty(F.col("title"))).otherwise(trim_ws(F.col("title"))),
        "_desc": F.when(clean, clean_text_or_empty(F.col("description"))).otherwise(F.col("description")),
        "_addr": F.regexp_extract(text, ADDRESS_RE, 1),
        "_phone": F.regexp_extract(text, PHONE_RE, 0),
        "_rating": F.regexp_extract(text, RATING_RE, 1),
    })
    tidy = raw.withColumns({
        "_addr": F.when(clean, clean_text_or_empty(F.col("_addr"))).otherwise(trim_ws(F.col("_addr"))),
        "_phone": trim_ws(F.col("_phone")),
    })
    parsed = tidy.select(
        "run_id", "hood_idx", "page", "pos", "profile", "entity_type",
        blank_to_null(F.col("_name")).alias("name"),
        blank_to_null(F.col("url")).alias("url"),
        blank_to_null(F.col("_desc")).alias("description"),
        category_label(F.col("profile"), F.col("entity_type"), F.col("_term_label")).alias("category"),
        "neighborhood",
        blank_to_null(F.col("_addr")).alias("address"),
        blank_to_null(F.col("_phone")).alias("phone"),
        F.col("_rating").try_cast("double").alias("rating"),
        "fetched_at",
    )
    return parsed.select(
        "run_id", "hood_idx", "page", "pos", "profile", "entity_type", "name", "url",
        "description", "category", "neighborhood", "address", "phone", "rating",
        F.when(F.col("profile").isin(*CLEANING_PROFILES), maps_link(F.col("name"), F.col("neighborhood")))
        .alias("google_maps_url"),
        F.col("fetched_at").alias("scraped_at"),
    )


__all__ = [
    "blocklist_hit",
    "category_label",
    "drop_aggregators",
    "parse_places",
    "parse_web_results",
    "url_host",
    "web_category",
    "with_snippet_text",
]
