"""The history of every directory venue: which values held from when to when.

A chain venue can have very many listings, so its history is not built in one
task. States are range-partitioned by venue and time; each task finds the
changes in its part, and what a part needs from its neighbours (the state
before it, the changes counted before it, the next change after it) comes
from a table with one row per venue and part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from venuegrid.operators.merge import IDENTITY
from venuegrid.operators.ranking import first_per_group
from venuegrid.session import require_checkpoint_dir

TRACKED = ("category", "full_address", "phone", "rating", "website_url")
VENUE = ("name_key", "neighborhood")


def venue_history(master_inputs: DataFrame) -> DataFrame:
    """Versions of each venue: a new one wherever a tracked value changes.

    ``master_inputs`` are the rows that enter the directory's dedup. Of the
    rows of one instant the one the directory would choose counts. Rows
    without a time count only for venues that have no other.
    """
    require_checkpoint_dir(master_inputs.sparkSession)
    keyed = master_inputs.withColumn("name_key", F.lower("name"))
    state = F.struct(*TRACKED).alias("state")
    timed = keyed.filter(F.col("scraped_at").isNotNull()).select(*VENUE, "scraped_at", "source", *IDENTITY, state)
    states = first_per_group(timed, [*VENUE, "scraped_at"], [F.col(c) for c in ("source", *IDENTITY)])
    parts = states.select(*VENUE, "scraped_at", "state").repartitionByRange(*VENUE, "scraped_at")
    parts = parts.withColumn("part", F.spark_partition_id()).checkpoint()

    by_part, in_part = Window.partitionBy(*VENUE).orderBy("part"), Window.partitionBy(*VENUE, "part").orderBy("scraped_at")
    last = parts.groupBy(*VENUE, "part").agg(F.max_by("state", "scraped_at").alias("last"))
    before = last.select(*VENUE, "part", F.lag("last").over(by_part).alias("before"))
    previous = F.coalesce(F.lag("state").over(in_part), F.col("before"))
    changes = parts.join(before, [*VENUE, "part"]).withColumn("previous", previous)
    changes = changes.filter(~F.col("state").eqNullSafe(F.col("previous"))).select(*VENUE, "part", "scraped_at", "state").checkpoint()

    earlier = by_part.rowsBetween(Window.unboundedPreceding, -1)
    around = changes.groupBy(*VENUE, "part").agg(F.count(F.lit(1)).alias("n"), F.min("scraped_at").alias("start")).select(
        *VENUE, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("counted"), F.lead("start").over(by_part).alias("following"))
    versions = changes.join(around, [*VENUE, "part"]).select(
        *VENUE, (F.row_number().over(in_part) + F.col("counted")).alias("version"), F.col("scraped_at").alias("valid_from"),
        F.coalesce(F.lead("scraped_at").over(in_part), F.col("following")).alias("valid_to"), "state.*")

    never = F.lit(None).cast("timestamp")
    untimed = first_per_group(keyed.filter("scraped_at is null").select(*VENUE, "source", *IDENTITY, *TRACKED), VENUE, [F.col(c) for c in ("source", *IDENTITY)])
    untimed = untimed.join(last, list(VENUE), "left_anti").select(
        *VENUE, F.lit(1).cast("bigint").alias("version"), never.alias("valid_from"), never.alias("valid_to"), *TRACKED)
    return versions.unionByName(untimed)
