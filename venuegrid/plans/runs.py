"""Runnable jobs: compute, write the outputs, and return the printed summaries.

Each job takes a workspace folder and an output folder. Outputs are written
with Spark (one dataset per venue type where a job keeps per-type data), and
the returned dict holds the small summaries the job reports.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.constants import ARRIVAL
from venuegrid.operators import links as L
from venuegrid.operators.outreach import outreach_list, outreach_tally
from venuegrid.operators.pages import split_responses
from venuegrid.operators.reports import category_tag_counts, coverage_summary, neighborhood_counts
from venuegrid.operators.terms import resolve_term
from venuegrid.plans import ingest as I
from venuegrid.sources import sinks
from venuegrid.sources.tables import LISTING_TABLES, URL_COLUMN, read_contact_lines, read_dataset_if_any, read_table, read_table_if_any

SHOWN = 50  # neighbourhoods in a run's summary


def _rows(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def known_listings(spark: SparkSession, c: I.Collector, root: str, target: str) -> DataFrame | None:
    """The collector's typed rows: what earlier runs wrote to ``target``, and the stored table for other venue types."""
    stored = read_table_if_any(spark, root, c.stored_table)
    rows = None if stored is None else I.stored_rows(c, stored).select(*c.columns, *ARRIVAL)
    earlier = read_dataset_if_any(spark, target)
    if earlier is None:
        return rows
    earlier = earlier.select(*c.columns, *ARRIVAL)
    if rows is None:
        return earlier
    return earlier.unionByName(rows.join(earlier.select("entity_type").distinct(), "entity_type", "left_anti"))


def collect_sub_cities(
    spark: SparkSession, c: I.Collector, responses: DataFrame, folder: str, keys: DataFrame | None, terms: DataFrame | None
) -> DataFrame:
    """New listings of all sub-cities, each saved under ``folder`` as soon as it is done.

    A sub-city that an earlier attempt saved is not collected again. Each
    attempt writes to a folder of its own and then notes it as done, so what
    a stopped attempt left half-written is never read.
    """
    progress = read_dataset_if_any(spark, f"{folder}/done")
    done = {r.hood_idx: r.part for r in progress.collect()} if progress is not None else {}
    hoods = sorted(r.hood_idx for r in responses.select("hood_idx").distinct().collect())
    for hood in hoods:
        if hood in done:
            continue
        part = f"{folder}/{hood}-{uuid.uuid4().hex}"
        usable = split_responses(responses.filter(F.col("hood_idx") == hood), f"{part}/quarantine")
        I.first_new(c, I.parsed_results(c, usable, terms), keys).drop("_key").write.parquet(f"{part}/listings")
        spark.createDataFrame([(hood, part)], "hood_idx int, part string").coalesce(1).write.mode("append").parquet(f"{folder}/done")
        done[hood] = part
    if not hoods:
        return I.first_new(c, I.parsed_results(c, responses, terms), keys)
    # A key found in several sub-cities stays with the first of them.
    return I.first_new(c, spark.read.parquet(*[f"{done[hood]}/listings" for hood in hoods]), keys)


def run_collector(
    spark: SparkSession,
    root: str,
    profile: str,
    out_dir: str,
    run: str,
    refresh: bool = False,
    entity_types: Sequence[str] | None = None,
) -> dict:
    """Run one collector and write its listings, one dataset per venue type.

    Listings written by earlier runs are kept and not collected again, unless
    ``refresh`` is set. ``run`` names the run: called again with the same
    name and arguments after a stop, it goes on after the last sub-city it
    saved. Unusable responses are listed with their reason beside each
    sub-city's listings. Only the venue types of this run are replaced; an
    empty result writes nothing. Prints and returns coverage and (maps)
    category-tag or (web) neighbourhood summaries of the written listings.
    """
    c = I.COLLECTORS[profile]
    terms = read_table(spark, root, "search_terms") if profile == "smart" else None
    responses = read_table(spark, root, "search_responses").filter(F.col("profile") == profile)
    target = f"{out_dir}/{c.stored_table}/{profile}"
    old = None if refresh else known_listings(spark, c, root, target)
    if entity_types:
        responses = responses.filter(F.col("entity_type").isin(*entity_types))
        old = None if old is None else old.filter(F.col("entity_type").isin(*entity_types))
    new = collect_sub_cities(spark, c, responses, f"{out_dir}/runs/{profile}/{run}", I.listing_keys(c, old), terms)
    rows = I.with_stored(c, new, old, read_table(spark, root, "site_pages")).checkpoint(eager=True)
    written = sinks.write_by_type(rows.drop("is_new"), target)
    as_stored = rows.withColumn("rating", F.col("rating").cast("string"))
    summary = {"written": written, "new": rows.filter("is_new").count()}
    summary["coverage"] = _rows(coverage_summary({c.stored_table: as_stored}))
    if profile == "places":
        summary["category_tags"] = _rows(category_tag_counts(as_stored))
    else:
        # The most frequent neighbourhoods say enough; the full list grows with the listings.
        summary["neighborhoods"] = _rows(neighborhood_counts({c.stored_table: as_stored}).orderBy("rank").limit(SHOWN))
    for name, value in summary.items():
        print(f"{name}: {value}")
    return summary


def run_term_collector(spark: SparkSession, root: str, typed: str, out_dir: str, run: str, refresh: bool = False) -> dict:
    """Run the free-text collector for one venue type as a person typed it.

    Raises ValueError for an invalid term, before anything is collected.
    """
    slug, _ = resolve_term(read_table(spark, root, "search_terms"), typed)
    return run_collector(spark, root, "smart", out_dir, run, refresh, [slug])


def run_outreach(
    spark: SparkSession, root: str, out_dir: str, template: str | None = None, greeting: str | None = None
) -> dict:
    """Write the outreach list as CSV with a header; return counts by outcome."""
    contacts = read_table(spark, root, "campaign_contacts")
    log = read_contact_lines(spark, root)
    kwargs = {k: v for k, v in (("template", template), ("greeting", greeting)) if v is not None}
    sinks.write_csv(outreach_list(contacts, log, **kwargs), f"{out_dir}/outreach")
    return {r["reason"]: r["rows"] for r in _rows(outreach_tally(contacts, log))}


def run_link_enrichment(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Fill pending links of every listing table and write each table back per venue type.

    Rows that are not pending are written unchanged, so a rerun over the same
    pages writes the same rows. Returns, per table, how many rows were filled.
    """
    harvested = L.harvested_links(read_table(spark, root, "site_pages")).checkpoint(eager=True)
    filled = {}
    for name in LISTING_TABLES:
        df = read_table(spark, root, name)
        url = URL_COLUMN[name]
        profile = F.col("profile") if name == "market_listings" else None
        pending = L.listing_pending(name, F.col(url), F.col("links_on_site"), profile)
        if name == "market_listings":
            pick = F.when(F.col("profile") == "smart", F.col("smart_links")).otherwise(F.col("supermarket_links"))
        else:
            pick = F.col("all_links")
        out = L.attach_links(df, harvested, url, pending, pick).checkpoint(eager=True)
        sinks.write_by_type(out.drop("filled"), f"{out_dir}/{name}")
        filled[name] = out.filter("filled").count()
    return filled
