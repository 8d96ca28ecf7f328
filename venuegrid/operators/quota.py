"""What searches cost: free calls used per month, and places that later searches no longer return."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegrid.constants import SOURCE_MAPS, SOURCE_WEB
from venuegrid.functions.text import trim_ws
from venuegrid.operators.backlog import run_progress
from venuegrid.operators.pages import page_cutoff_from_meta, page_facts, page_meta
from venuegrid.operators.running import running
from venuegrid.session import require_checkpoint_dir
from venuegrid.sources.responses import PAGE_KEY, PLACES, read_place_responses

FREE_CALLS = {SOURCE_MAPS: 100, SOURCE_WEB: 2000}
DAY_MICROS = 86_400_000_000


def search_quota_use(responses: DataFrame, listings: DataFrame, free_calls: Mapping[str, int] = FREE_CALLS) -> DataFrame:
    """Per search service and calendar month (UTC): calls, wasted calls, new listings, and when the free calls ran out.

    A call is a distinct page of ``responses``, wasted when pagination doesn't
    count it. ``listings`` holds each listing with the page that first brought it.
    """
    require_checkpoint_dir(responses.sparkSession)
    pages = page_cutoff_from_meta(page_facts(responses, "fetched_at").dropDuplicates(list(PAGE_KEY)))
    brought = listings.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("new"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / DAY_MICROS).cast("int"))
    calls = pages.join(brought, list(PAGE_KEY), "left").groupBy(
        F.when(F.col("profile") == PLACES, SOURCE_MAPS).otherwise(SOURCE_WEB).alias("source"), F.trunc(day, "month").alias("month"), "fetched_at",
    ).agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("counted")).alias("wasted"), F.sum("new").alias("new"))
    calls = calls.withColumn("ledger", F.concat_ws(" ", "source", "month"))
    made = running(calls, "ledger", ["fetched_at"], {"made": (F.sum, F.col("n"))})
    free = F.coalesce(*[F.when(F.col("source") == s, F.lit(n)) for s, n in free_calls.items()])
    return made.groupBy("source", "month").agg(
        F.sum("n").alias("calls"), F.sum("wasted").alias("wasted"), F.coalesce(F.sum("new"), F.lit(0)).alias("new_listings"),
        F.min(F.when(F.col("made") >= free, F.col("fetched_at"))).alias("used_up_at"))


def vanished_places(responses: DataFrame) -> DataFrame:
    """Places that later runs no longer returned, with the number of runs that missed them.

    A run missed a place when it finished the search of every sub-city in which
    the place was last seen. Searches that broke off prove nothing.
    """
    name = F.lower(trim_ws("title")).alias("name_key")
    seen = read_place_responses(responses).select("entity_type", name, "run_id", "hood_idx", "fetched_at").filter("name_key <> ''")
    runs = seen.groupBy("entity_type", "name_key", "run_id").agg(F.max("fetched_at").alias("last_seen"), F.sort_array(F.collect_set("hood_idx")).alias("hoods"))
    last = runs.groupBy("entity_type", "name_key").agg(F.max(F.struct("run_id", "last_seen", "hoods")).alias("last")).select("entity_type", "name_key", "last.*")
    require_checkpoint_dir(responses.sparkSession)
    last = last.checkpoint()
    done = run_progress(page_meta(responses.filter(F.col("profile") == PLACES))).filter("finished and next_page > 0")
    done = done.groupBy("entity_type", F.col("run_id").alias("later")).agg(F.collect_set("hood_idx").alias("done"))
    # Places last seen by one run in the same sub-cities were missed by the same runs.
    alike = last.select("entity_type", "run_id", "hoods").distinct().join(done, "entity_type")
    missed = alike.filter((F.col("later") > F.col("run_id")) & (F.size(F.array_except("hoods", "done")) == 0))
    missed = missed.groupBy("entity_type", "run_id", "hoods").agg(F.count(F.lit(1)).alias("missed_runs"))
    return last.join(missed, ["entity_type", "run_id", "hoods"]).select("entity_type", "name_key", F.col("run_id").alias("last_run_id"), "last_seen", "missed_runs")
