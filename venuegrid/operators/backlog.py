"""The searches that the next collection run has to make or take up again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegrid.constants import SUB_CITIES
from venuegrid.operators.pages import last_page, page_cutoff_from_meta, page_meta
from venuegrid.operators.terms import slug_labels
from venuegrid.sources.responses import PLACES

SEARCH = ("profile", "entity_type", "hood_idx")


def search_progress(responses: DataFrame) -> DataFrame:
    """``run_progress`` of the latest run of each venue type."""
    meta = page_meta(responses)
    latest = meta.groupBy("profile", "entity_type").agg(F.max("run_id").alias("run_id"))
    return run_progress(meta.join(latest, ["profile", "entity_type", "run_id"], "left_semi")).drop("run_id")


def run_progress(meta: DataFrame) -> DataFrame:
    """Per search of each run: pages counted so far, and whether it is finished.

    A search is finished when its last counted page ends it, or when the page
    after that came back without results. ``meta`` comes from ``page_meta``.
    """
    pages = page_cutoff_from_meta(meta)
    empty = (F.col("page") >= 0) & (F.col("status") == 200) & F.col("is_object") & (F.col("n_results") == 0)
    searches = pages.groupBy("run_id", *SEARCH).agg(
        F.count_if("counted").cast("int").alias("next_page"),
        F.bool_or(F.col("counted") & last_page(pages)).alias("ended"),
        F.min(F.when(empty, F.col("page"))).alias("first_empty"))
    ran_out = F.coalesce(F.col("first_empty") == F.col("next_page"), F.lit(False))
    return searches.select("run_id", *SEARCH, "next_page", (F.col("ended") | ran_out).alias("finished"))


def search_backlog(responses: DataFrame, terms: DataFrame, sub_cities: Sequence[str] = SUB_CITIES) -> DataFrame:
    """Every unfinished search with its query text and the page it resumes at.

    Wanted are all venue types searched before and every valid requested
    term, each in every sub-city. Invalid terms are never planned.
    """
    labels = slug_labels(terms).select(F.col("slug").alias("entity_type"), "label")
    types = responses.select("profile", "entity_type").union(labels.select(F.lit("smart"), "entity_type")).distinct()
    wanted = types.select("profile", "entity_type", F.posexplode(F.array(*map(F.lit, sub_cities))).alias("hood_idx", "neighborhood"))
    todo = wanted.join(search_progress(responses), list(SEARCH), "left").filter("finished is null or not finished")
    words = F.coalesce("label", F.replace("entity_type", F.lit("_"), F.lit(" ")))
    what = F.when(F.col("profile") == "smart", words).otherwise(F.col("entity_type"))
    comma = F.when(F.col("profile") == PLACES, ",").otherwise("")
    query = F.concat(what, F.lit(" in "), "neighborhood", comma, F.lit(" Addis Ababa"), comma, F.lit(" Ethiopia"))
    return todo.join(labels, "entity_type", "left").select(
        *SEARCH, "neighborhood", query.alias("query"), F.coalesce("next_page", F.lit(0)).alias("next_page"))
