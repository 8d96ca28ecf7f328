"""Which stored listings are due for collection again, and where to begin."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuegrid.constants import ARRIVAL, DEFAULT_MAX_AGE_DAYS, MAX_AGE_DAYS, SUB_CITIES

DAY = 24 * 3600 * 1_000_000  # microseconds


def sub_city(hood_idx: Column | str) -> Column:
    """Name of the sub-city with that index; null for any other index."""
    return F.get(F.array(*map(F.lit, SUB_CITIES)), hood_idx)


def allowed_age(max_age_days: Mapping[str, int], default: int) -> Column:
    """Days that a listing of its venue type may be old."""
    out = F.lit(default)
    for venue_type, days in max_age_days.items():
        out = F.when(F.col("entity_type") == venue_type, days).otherwise(out)
    return out


def stale_listings(
    listings: DataFrame,
    max_age_days: Mapping[str, int] = MAX_AGE_DAYS,
    default_max_age_days: int = DEFAULT_MAX_AGE_DAYS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Listings older than their venue type allows, with the priority of their sub-city.

    ``listings`` are typed stored rows of all tables. Ages count up to
    ``as_of``, by default the latest collection time. The sub-city with most
    stale listings of a table and venue type has priority 1; equal ones share
    theirs. A listing without a readable time is never stale.
    """
    if as_of is None:
        as_of = listings.agg(F.max("scraped_at")).first()[0]
    age = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("scraped_at")
    rows = listings.select("source_table", *ARRIVAL, "entity_type", "scraped_at", age.alias("age"))
    stale = rows.filter(F.col("age") > allowed_age(max_age_days, default_max_age_days) * F.lit(DAY)).distinct()
    place = ["source_table", "entity_type", "hood_idx"]
    most_first = Window.partitionBy("source_table", "entity_type").orderBy(F.desc("count"))
    ranks = stale.groupBy(place).count().select(*place, F.rank().over(most_first).cast("bigint").alias("priority"))
    return stale.join(ranks, place).select(
        "source_table", *ARRIVAL, "entity_type", sub_city("hood_idx").alias("sub_city"), "scraped_at",
        F.floor(F.col("age") / DAY).cast("bigint").alias("age_days"), "priority")


def recollection_order(stale: DataFrame) -> DataFrame:
    """The sub-cities to collect again, per table and venue type, most urgent first."""
    places = stale.groupBy("source_table", "entity_type", "hood_idx", "sub_city", "priority").agg(F.count(F.lit(1)).alias("stale"))
    return places.orderBy("source_table", "entity_type", "priority", "hood_idx")
