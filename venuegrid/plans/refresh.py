"""Full refresh: rerun every collector, then rebuild the directory and outreach list.

The collectors run over the stored responses and resume from the stored
listings; their output replaces the place, web and supermarket listings;
the master directory and the outreach list are rebuilt from those. A second
run over the same inputs adds no listings, because every listing of the
first run is then a stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.operators.links import harvested_links
from venuegrid.operators.outreach import outreach_list
from venuegrid.operators.pages import store_parsed
from venuegrid.plans import ingest as I
from venuegrid.plans.master import master_directory, write_master
from venuegrid.session import fresh_work_dir
from venuegrid.sources import sinks
from venuegrid.sources.tables import read_contact_lines, read_table, read_table_if_any


def refreshed_listings(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three collectors' outputs, as the listing tables the merge reads.

    Response bodies are parsed and homepages searched for links once for all collectors.
    """
    collectors = (I.PLACES, I.WEB, I.SUPERMARKET)
    responses = read_table(spark, root, "search_responses").filter(F.col("profile").isin(*[c.profile for c in collectors]))
    responses = store_parsed(responses, fresh_work_dir(spark, "pages"))
    links = harvested_links(read_table(spark, root, "site_pages")).checkpoint()
    out = {}
    for c in collectors:
        rows = I.ingest(c, responses, read_table_if_any(spark, root, c.stored_table), links)
        rows = rows.drop("is_new")
        if c.stored_table == "market_listings":
            rows = rows.withColumn("profile", F.lit(c.profile))
        out[c.stored_table] = rows.checkpoint(eager=True)
    return out


def full_refresh(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Refresh listings, write them per profile and type, write the directory
    and the outreach list; returns the rebuilt master directory."""
    listings = refreshed_listings(spark, root)
    for table, rows in listings.items():
        sinks.write_by_type(rows, f"{out_dir}/listings/{table}")
    master = master_directory(spark, listings)
    write_master(master, f"{out_dir}/master")
    outreach = outreach_list(read_table(spark, root, "campaign_contacts"), read_contact_lines(spark, root))
    sinks.write_csv(outreach, f"{out_dir}/outreach")
    return master


def full_refresh_from(spark: SparkSession, root: str) -> DataFrame:
    """The master directory rebuilt after rerunning every collector."""
    return full_refresh(spark, root, fresh_work_dir(spark, "full-refresh"))
