"""Directory queries over a workspace folder: each takes (spark, root).

``root`` holds one Parquet dataset per stored table. These functions read
the tables they need and return the query's DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.functions.contacts import normalize_phone
from venuegrid.operators.merge import (
    IDENTITY,
    dedup_latest,
    drop_reference_sites,
    load_listing_sources,
    null_sentinels,
    prepare_master_inputs,
    with_resolved_neighborhood,
    union_sources,
)
from venuegrid.operators.outreach import read_contact_log
from venuegrid.plans.master import (
    MASTER_SCHEMA,
    category_counts,
    master_directory_from,
    master_rows,
    merge_audit,
    neighborhood_report,
)
from venuegrid.sources.tables import read_contact_lines, read_table


def stacked_listings(spark: SparkSession, root: str, include_smart: bool = False) -> DataFrame:
    """The stored listing tables in the master columns, one under the other."""
    u = union_sources(load_listing_sources(spark, root), include_smart)
    if u is None:
        raise FileNotFoundError(f"no stored listing table under {root}")
    return u


def conform_schema_from(spark: SparkSession, root: str) -> DataFrame:
    """Place, web and supermarket listings in the twelve master columns, with identity."""
    return stacked_listings(spark, root)


def union_sources_from(spark: SparkSession, root: str, include_smart: bool = False) -> DataFrame:
    """All conformed listings stacked (free-text listings only when asked)."""
    return stacked_listings(spark, root, include_smart)


def drop_reference_sites_from(spark: SparkSession, root: str) -> DataFrame:
    """Master inputs that survive the reference-site filter."""
    return drop_reference_sites(stacked_listings(spark, root)).select(*IDENTITY, "website_url")


def null_sentinels_from(spark: SparkSession, root: str) -> DataFrame:
    """Master inputs with cleaned texts and placeholders as null."""
    return null_sentinels(stacked_listings(spark, root)).select(
        *IDENTITY, "name", "category", "neighborhood", "full_address", "phone", "website_url",
        "links_on_site",
    )


def resolve_neighborhood_from(spark: SparkSession, root: str) -> DataFrame:
    """Resolved neighbourhood of every cleaned master input."""
    return with_resolved_neighborhood(null_sentinels(stacked_listings(spark, root))).select(*IDENTITY, "neighborhood")


def dedup_latest_from(spark: SparkSession, root: str) -> DataFrame:
    """The winning master input per (lower-cased name, neighbourhood)."""
    return dedup_latest(prepare_master_inputs(stacked_listings(spark, root))).select(
        "name_key", "neighborhood", "name", "source", *IDENTITY, "scraped_at", "rating",
    )


def master_directory_query(spark: SparkSession, root: str) -> DataFrame:
    """The clean, deduplicated master directory with its directory-order rank."""
    return master_directory_from(spark, root)


def directory_order_from(spark: SparkSession, root: str) -> DataFrame:
    """Directory-order rank of every master row."""
    return master_directory_from(spark, root).select("name", "neighborhood", "category", "rating", "rank")


def unranked_directory(spark: SparkSession, root: str) -> DataFrame:
    """The directory's rows without their rank."""
    rows = master_rows(load_listing_sources(spark, root))
    return spark.createDataFrame([], MASTER_SCHEMA) if rows is None else rows


def category_counts_from(spark: SparkSession, root: str) -> DataFrame:
    """Top 10 whole category strings of the master directory."""
    return category_counts(unranked_directory(spark, root))


def master_neighborhood_report_from(spark: SparkSession, root: str) -> DataFrame:
    """Top 15 neighbourhoods by venues in the master directory."""
    return neighborhood_report(unranked_directory(spark, root))


def merge_audit_from(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows, duplicates dropped and final rows of the master merge."""
    return merge_audit(load_listing_sources(spark, root))


def neighborhood_contact_coverage_from(spark: SparkSession, root: str) -> DataFrame:
    """Per resolved neighbourhood: venues, with website, valid phone, not yet contacted."""
    # Counted per phone before the log join, so a phone that very many venues share is one row there.
    per_phone = unranked_directory(spark, root).groupBy("neighborhood", normalize_phone("phone").alias("phone")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.coalesce(F.col("website_url").startswith("http"), F.lit(False))).alias("sites"),
    )
    logged = read_contact_log(read_contact_lines(spark, root)).withColumn("_logged", F.lit(True))
    valid = F.col("phone").isNotNull()
    return per_phone.join(logged, "phone", "left").groupBy("neighborhood").agg(
        F.sum("n").alias("venues"),
        F.sum("sites").alias("with_website"),
        F.sum(F.when(valid, F.col("n")).otherwise(0)).alias("valid_phone"),
        F.sum(F.when(valid & F.col("_logged").isNull(), F.col("n")).otherwise(0)).alias("uncontacted"),
    )


def venue_identity_clusters_from(spark: SparkSession, root: str) -> DataFrame:
    """Master inputs grouped into venues by shared phone or website host."""
    from venuegrid.operators.clusters import venue_identity_clusters

    cleaned = null_sentinels(stacked_listings(spark, root)).filter(F.col("name").isNotNull())
    return venue_identity_clusters(cleaned)


def term_validity_model_from(spark: SparkSession, root: str) -> DataFrame:
    """Validity and slug of every search term, predicted where the reply is unusable."""
    from venuegrid.operators.term_model import term_validity

    return term_validity(read_table(spark, root, "search_terms"))
