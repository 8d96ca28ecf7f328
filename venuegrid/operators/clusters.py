"""Venue identity clusters: listings linked by a shared phone or website host.

Two master inputs are the same venue when their normalised phones are equal
or their website hosts are equal (hosts of aggregators and social sites
excepted); clusters are the connected components of that relation.

Phones and hosts are linked when one listing has both, so no pair of listings
is ever emitted, and each listing belongs to the component of its keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.constants import BLOCKLISTS, LINK_SEP, SOCIAL_RULES, UNKNOWN_HOOD
from venuegrid.functions.contacts import normalize_phone
from venuegrid.functions.text import blank_to_null
from venuegrid.functions.urls import contains_any, url_host
from venuegrid.operators.components import component_stars
from venuegrid.operators.merge import IDENTITY, drop_reference_sites, null_sentinels, with_resolved_neighborhood
from venuegrid.operators.ranking import newest_first, nulls_last
from venuegrid.session import require_checkpoint_dir

SHARED_HOST_EXCLUDED = tuple(BLOCKLISTS["smart"]) + tuple(SOCIAL_RULES["smart"][0])


def venue_host(url: Column | str) -> Column:
    """The host by which a listing is known, null when aggregators and social sites share it."""
    host = url_host(url)
    return F.when(~contains_any(host, SHARED_HOST_EXCLUDED), host)


def node_keys(master_inputs: DataFrame) -> DataFrame:
    """Each distinct input's identity and its ``keys``: 'p:' + normalised phone and 'h:' + venue host."""
    keys = F.array_compact(F.array(F.concat(F.lit("p:"), normalize_phone("phone")), F.concat(F.lit("h:"), venue_host("website_url"))))
    return master_inputs.select(*IDENTITY, keys.alias("keys")).groupBy(*IDENTITY).agg(
        F.array_distinct(F.flatten(F.collect_set("keys"))).alias("keys"))


def venue_identity_clusters(master_inputs: DataFrame) -> DataFrame:
    """One row per distinct master input with its cluster id and cluster size.

    ``master_inputs`` are cleaned union rows with a name. The cluster id is
    the smallest member's (source_table, run_id, hood_idx, page, pos),
    joined by '/'.
    """
    require_checkpoint_dir(master_inputs.sparkSession)
    nodes = node_keys(master_inputs).withColumn("key", F.try_element_at("keys", F.lit(1))).checkpoint()
    node_id = lambda node: F.concat_ws("/", *[node(c).cast("string") for c in IDENTITY])
    # Far fewer keys than listings: the keys of one listing are linked, and each listing follows its first key.
    links = nodes.filter("size(keys) > 1").select("key", F.explode("keys").alias("other")).filter("key <> other").distinct()
    keyed = nodes.filter("key is not null")
    held = keyed.groupBy("key").agg(F.min(F.struct(*IDENTITY)).alias("first"), F.count(F.lit(1)).alias("n"))
    held = held.join(component_stars(links).withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("component", "key")).checkpoint()
    clusters = held.groupBy("root").agg(F.min("first").alias("first"), F.sum("n").alias("cluster_size"))
    clusters = clusters.select("root", node_id(lambda c: F.col("first")[c]).alias("cluster_id"), "cluster_size")
    found = keyed.join(held.select("key", "root").join(clusters, "root"), "key").select(*IDENTITY, "cluster_id", "cluster_size")
    alone = nodes.filter("key is null").select(*IDENTITY, node_id(F.col).alias("cluster_id"), F.lit(1).cast("bigint").alias("cluster_size"))
    return found.unionByName(alone)


def merge_candidates(master_inputs: DataFrame) -> DataFrame:
    """The phones, websites and neighbourhoods on which the listings of a cluster disagree.

    One row per cluster, disagreeing field and value, with the number of
    listings that hold it. A missing value never disagrees. Values are
    counted before anything else, so a chain's listings meet as a few rows.
    """
    hood = F.nullif("neighborhood", F.lit(UNKNOWN_HOOD))
    fields = {"phone": normalize_phone("phone"), "website": venue_host("website_url"), "neighborhood": hood}
    nodes = with_resolved_neighborhood(master_inputs).select(*IDENTITY, *[v.alias(k) for k, v in fields.items()]).distinct()
    held = nodes.join(venue_identity_clusters(master_inputs), list(IDENTITY)).unpivot(
        ["cluster_id", "cluster_size"], list(fields), "field", "value").filter("value is not null")
    values = held.groupBy("cluster_id", "cluster_size", "field", "value").agg(F.count(F.lit(1)).alias("listings")).checkpoint()
    differing = values.groupBy("cluster_id", "field").count().filter("count > 1").select("cluster_id", "field")
    return values.join(differing, ["cluster_id", "field"]).select("cluster_id", "field", "value", "listings", "cluster_size")


#: Columns of a consolidated venue that each come from the newest listing that has them.
MERGED_COLUMNS = (
    "name", "category", "full_address", "phone", "rating", "review_count", "website_url", "google_maps_url", "links_on_site", "scraped_at",
)


def consolidated_directory(union: DataFrame) -> DataFrame:
    """One complete record per venue: each field from the newest listing that has it.

    Listings of one neighbourhood are one venue when they share an identity
    cluster or a name, directly or over others. ``union`` holds the stacked
    listings; those of reference sites can link others but are no part of the
    result.
    """
    require_checkpoint_dir(union.sparkSession)
    cleaned = null_sentinels(union.withColumn("stated_url", F.col("website_url"))).filter("name is not null")
    cleaned = with_resolved_neighborhood(cleaned).withColumn("google_maps_url", blank_to_null("google_maps_url")).checkpoint()
    nodes = drop_reference_sites(cleaned, url="stated_url").withColumn("name_key", F.lower("name"))
    # Listings of one name are one venue anyway, so names are linked and merged, not listings.
    name = ["neighborhood", "name_key"]
    held = nodes.select(*IDENTITY, *name).distinct().join(venue_identity_clusters(cleaned), list(IDENTITY))
    held = held.groupBy(*name, "cluster_id").agg(F.count(F.lit(1)).alias("listings")).checkpoint()
    firsts = held.groupBy("neighborhood", "cluster_id").agg(F.min("name_key").alias("first"), F.count(F.lit(1)).alias("names")).filter("names > 1")
    links = held.join(firsts, ["neighborhood", "cluster_id"]).select(F.struct(*name).alias("a"), F.struct("neighborhood", F.col("first").alias("name_key")).alias("b"))
    stars = component_stars(links).select("node.*", F.col("component.name_key").alias("venue"))
    venues = held.groupBy(*name).agg(F.sum("listings").alias("listings")).join(stars, name, "left").withColumn("venue", F.coalesce("venue", "name_key"))

    node = F.struct(*IDENTITY)
    order = F.struct(nulls_last(F.col("scraped_at")), newest_first(F.col("scraped_at")), F.col("source"), node)
    newest = [F.min(F.when(F.col(c).isNotNull(), F.struct(order, F.col(c).alias("value")))).alias(c) for c in MERGED_COLUMNS]
    by_name = nodes.groupBy(*name).agg(*newest, F.min(node).alias("node"), F.collect_set("source").alias("sources"))
    merged = by_name.join(venues, name).groupBy("neighborhood", "venue").agg(
        *[F.min(c)["value"].alias(c) for c in MERGED_COLUMNS], F.min("node").alias("node"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("sources")))), LINK_SEP).alias("sources"), F.sum("listings").alias("listings"))
    venue_id = F.concat_ws("/", *[F.col("node")[c].cast("string") for c in IDENTITY])
    return merged.select(venue_id.alias("venue_id"), "neighborhood", *MERGED_COLUMNS, "sources", "listings")
