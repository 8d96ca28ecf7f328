"""Operators of the master merge: conform, stack, clean, resolve and dedup.

The master directory has twelve columns. Each stored listing table is brought
to them with a source tag, the tables are stacked, reference sites and
placeholder texts are dropped, the neighbourhood is resolved against a
gazetteer, and the newest row per (lower-cased name, neighbourhood) wins.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.constants import (
    ARRIVAL,
    GAZETTEER,
    NULL_SENTINELS,
    REFERENCE_SITES,
    SOURCE_MAPS,
    SOURCE_WEB,
    UNKNOWN_HOOD,
)
from venuegrid.functions.text import clean_columns, title_case
from venuegrid.operators.ranking import first_per_group, newest_first, nulls_last
from venuegrid.sources.tables import (
    LISTING_TABLES,
    read_table_if_any,
    typed_rating,
    typed_review_count,
    typed_scraped_at,
)

MASTER_COLUMNS = (
    "name", "category", "neighborhood", "full_address", "phone", "rating",
    "review_count", "website_url", "google_maps_url", "links_on_site", "source",
    "scraped_at",
)
IDENTITY = ("source_table",) + ARRIVAL
CLEANED_COLUMNS = (
    "name", "category", "neighborhood", "full_address", "phone", "website_url", "links_on_site",
)


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def _typed(df: DataFrame, name: str, parse, type_name: str) -> Column:
    """A column already of ``type_name`` as is; stored text parsed with ``parse``."""
    if df.schema[name].dataType.simpleString() == type_name:
        return F.col(name)
    return parse(name)


def conform_places(df: DataFrame) -> DataFrame:
    """Stored place listings in the master schema."""
    return df.select(
        "name", "category", "neighborhood", "full_address", "phone",
        _typed(df, "rating", typed_rating, "double").alias("rating"),
        _typed(df, "review_count", typed_review_count, "bigint").alias("review_count"),
        F.col("website").alias("website_url"),
        "google_maps_url", "links_on_site",
        F.lit(SOURCE_MAPS).alias("source"),
        _typed(df, "scraped_at", typed_scraped_at, "timestamp").alias("scraped_at"),
        F.lit("place_listings").alias("source_table"),
        *ARRIVAL,
    )


def conform_web(df: DataFrame) -> DataFrame:
    """Stored web listings in the master schema (no review count, no map link)."""
    return df.select(
        "name", "category", "neighborhood",
        F.col("address").alias("full_address"), "phone",
        _typed(df, "rating", typed_rating, "double").alias("rating"),
        _null("bigint").alias("review_count"),
        F.col("url").alias("website_url"),
        _null("string").alias("google_maps_url"),
        "links_on_site",
        F.lit(SOURCE_WEB).alias("source"),
        _typed(df, "scraped_at", typed_scraped_at, "timestamp").alias("scraped_at"),
        F.lit("web_listings").alias("source_table"),
        *ARRIVAL,
    )


def conform_market(df: DataFrame, profiles: Sequence[str] = ("supermarket",)) -> DataFrame:
    """Stored market listings of the given profiles in the master schema."""
    return df.filter(F.col("profile").isin(*profiles)).select(
        "name", "category", "neighborhood",
        F.col("address").alias("full_address"), "phone",
        _typed(df, "rating", typed_rating, "double").alias("rating"),
        _null("bigint").alias("review_count"),
        F.col("url").alias("website_url"),
        "google_maps_url", "links_on_site",
        F.lit(SOURCE_WEB).alias("source"),
        _typed(df, "scraped_at", typed_scraped_at, "timestamp").alias("scraped_at"),
        F.lit("market_listings").alias("source_table"),
        *ARRIVAL,
    )


def load_listing_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The stored listing tables under ``root``; missing and empty ones are skipped."""
    found = {name: read_table_if_any(spark, root, name) for name in LISTING_TABLES}
    return {name: rows for name, rows in found.items() if rows is not None}


def union_sources(sources: Mapping[str, DataFrame], include_smart: bool = False) -> DataFrame | None:
    """UNION ALL of the conformed listing tables (repeats kept).

    Place, web and supermarket listings; free-text ('smart') listings only when
    ``include_smart``. Returns None when no source is given.
    """
    parts = []
    if "place_listings" in sources:
        parts.append(conform_places(sources["place_listings"]))
    if "web_listings" in sources:
        parts.append(conform_web(sources["web_listings"]))
    if "market_listings" in sources:
        profiles = ("supermarket", "smart") if include_smart else ("supermarket",)
        parts.append(conform_market(sources["market_listings"], profiles))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reference_site_pattern(sites: Sequence[str] = REFERENCE_SITES) -> str:
    """Case-insensitive pattern of the sites, each '.' matching any character but a newline."""
    return "(?i)" + "|".join(s.replace(".", "[^\\n]") for s in sites)


def drop_reference_sites(df: DataFrame, sites: Sequence[str] = REFERENCE_SITES, url: str = "website_url") -> DataFrame:
    """Drop rows whose website mentions an encyclopedia, dictionary or map site.

    The site names are read as patterns, so each '.' matches any character.
    A null website is kept.
    """
    return df.filter(~F.coalesce(F.col(url), F.lit("")).rlike(reference_site_pattern(sites)))


def null_sentinels(df: DataFrame, columns: Sequence[str] = CLEANED_COLUMNS) -> DataFrame:
    """Clean the text columns and turn 'nan', 'None' and empty results into null."""
    return clean_columns(df, columns, NULL_SENTINELS)


def first_gazetteer_hit(text: Column, gazetteer: Sequence[str] = GAZETTEER) -> Column:
    """The first gazetteer entry, in list order, contained in ``text`` (no word boundaries)."""
    return F.coalesce(*[F.when(text.contains(e), F.lit(e)) for e in gazetteer])


def is_generic_hood(h: Column) -> Column:
    """True for a neighbourhood value that names no place: blank, 'nan', the
    city or country, digits only, or at most two characters."""
    return (
        h.isNull()
        | (h == "")
        | (h == "nan")
        | h.contains("addis")
        | h.contains("ethiopia")
        | h.rlike("^[0-9]+$")
        | (F.length(h) <= 2)
    )


def _resolve(h: Column, text: Column, gazetteer: Sequence[str]) -> Column:
    known = h.isin(*gazetteer)
    return (
        F.when(known, title_case(h))
        .otherwise(
            F.coalesce(
                title_case(first_gazetteer_hit(text, gazetteer)),
                F.when(is_generic_hood(h), F.lit(UNKNOWN_HOOD)).otherwise(title_case(h)),
            )
        )
    )


def search_text(full_address: Column, name: Column) -> Column:
    """The text in which place names are looked for: address and name in lower case."""
    return F.concat(
        F.coalesce(F.lower(full_address), F.lit("")), F.lit(" "), F.coalesce(F.lower(name), F.lit(""))
    )


def resolve_neighborhood(
    neighborhood: Column, full_address: Column, name: Column, gazetteer: Sequence[str] = GAZETTEER
) -> Column:
    """Resolved, title-cased neighbourhood of a cleaned master row.

    A known value wins; else the first gazetteer entry found in the address
    and name; else 'Unknown/Other' for a generic value; else the value itself.
    """
    return _resolve(F.lower(neighborhood), search_text(full_address, name), gazetteer)


def with_resolved_neighborhood(df: DataFrame, gazetteer: Sequence[str] = GAZETTEER) -> DataFrame:
    """Replace ``neighborhood`` by its resolved value.

    The lower-cased value and search text are built in their own projection,
    so the gazetteer tests read them instead of rebuilding them per entry.
    """
    staged = df.withColumns({
        "_h": F.lower("neighborhood"),
        "_text": search_text(F.col("full_address"), F.col("name")),
    })
    return staged.withColumn("neighborhood", _resolve(F.col("_h"), F.col("_text"), gazetteer)).drop("_h", "_text")


def prepare_master_inputs(union: DataFrame) -> DataFrame:
    """Rows that enter the dedup: reference sites dropped, texts cleaned,
    unnamed rows dropped, neighbourhood resolved."""
    cleaned = null_sentinels(drop_reference_sites(union)).filter(F.col("name").isNotNull())
    return with_resolved_neighborhood(cleaned)


def dedup_latest(inputs: DataFrame) -> DataFrame:
    """Newest row per (lower-cased name, neighbourhood); fields are never merged.

    Null times lose to any time; ties go to the smaller source, then the
    smaller (source_table, run_id, hood_idx, page, pos). Adds ``name_key``.
    """
    keyed = inputs.withColumn("name_key", F.lower("name"))
    order = [
        nulls_last(F.col("scraped_at")),
        newest_first(F.col("scraped_at")),
        F.col("source"),
        *[F.col(c) for c in IDENTITY],
    ]
    return first_per_group(keyed, ["name_key", "neighborhood"], order)
