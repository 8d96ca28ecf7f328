"""The master directory job and the reports drawn from it.

Stored listings of every collector become one clean, deduplicated directory
with resolved neighbourhoods, ranked in directory order: neighbourhood,
category, rating from highest, name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from venuegrid.operators.merge import (
    MASTER_COLUMNS,
    dedup_latest,
    load_listing_sources,
    prepare_master_inputs,
    union_sources,
)
from venuegrid.operators.ranking import global_rank
from venuegrid.sources import sinks

DIRECTORY_ORDER = (("neighborhood", False), ("category", False), ("rating", True), ("name", False))
MASTER_SCHEMA = (
    "name string, category string, neighborhood string, full_address string, phone string, "
    "rating double, review_count bigint, website_url string, google_maps_url string, "
    "links_on_site string, source string, scraped_at timestamp, rank bigint"
)


def directory_order(master: DataFrame) -> DataFrame:
    """Add ``rank``: 1 + the rows strictly before in directory order (ties share)."""
    return global_rank(master, DIRECTORY_ORDER, "rank")


def master_rows(sources: Mapping[str, DataFrame]) -> DataFrame | None:
    """Deduplicated master rows (unranked), or None without sources."""
    union = union_sources(sources)
    if union is None:
        return None
    return dedup_latest(prepare_master_inputs(union)).select(*MASTER_COLUMNS)


def master_directory(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """The master directory with its directory-order rank.

    No source gives an empty directory with the master schema.
    """
    rows = master_rows(sources)
    if rows is None:
        return spark.createDataFrame([], MASTER_SCHEMA)
    return directory_order(rows)


def master_directory_from(spark: SparkSession, root: str) -> DataFrame:
    """The master directory over the stored listing tables under ``root``."""
    return master_directory(spark, load_listing_sources(spark, root))


def top_counts(df: DataFrame, column: str, count_col: str, k: int) -> DataFrame:
    """The k most frequent non-null values, ties by value in code-point order, ranked 1..k."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    top = counts.orderBy(F.col(count_col).desc(), F.col(column).asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col(count_col).desc(), F.col(column).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("bigint"))


def category_counts(master: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent whole category strings of the directory."""
    return top_counts(master, "category", "rows", k)


def neighborhood_report(master: DataFrame, k: int = 15) -> DataFrame:
    """The k neighbourhoods with the most venues in the directory."""
    return top_counts(master, "neighborhood", "venues", k)


def merge_audit(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row: raw rows, duplicates dropped, final rows of the master merge.

    Duplicates are counted after the reference-site filter and the name
    check, so raw minus duplicates need not equal final.
    """
    union = union_sources(sources)
    if union is None:
        return union_empty_audit()
    kept = prepare_master_inputs(union).groupBy(F.lower("name").alias("name"), "neighborhood").agg(F.count(F.lit(1)).alias("n"))
    final = kept.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("kept_rows"), F.count(F.lit(1)).alias("final_rows"))
    return union.agg(F.count(F.lit(1)).alias("raw_rows")).crossJoin(final).select(
        "raw_rows", (F.col("kept_rows") - F.col("final_rows")).alias("duplicates_dropped"), "final_rows")


def union_empty_audit() -> DataFrame:
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(0, 0, 0)], "raw_rows bigint, duplicates_dropped bigint, final_rows bigint")


def write_master(master: DataFrame, out_dir: str) -> None:
    """Write the directory in directory order as CSV with a header and as JSON Lines.

    JSON keeps null fields and writes non-ASCII text as itself.
    """
    ordered = master.orderBy("rank", "name", "neighborhood")
    sinks.write_csv(ordered, f"{out_dir}/csv")
    sinks.write_json(ordered, f"{out_dir}/json")


def audited_master(spark: SparkSession, sources: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, int]]:
    """The master directory and the figures of ``merge_audit``, counted while the directory is built."""
    union = union_sources(sources)
    if union is None:
        return master_directory(spark, sources), {"raw_rows": 0, "duplicates_dropped": 0, "final_rows": 0}
    raw, kept, final = (Observation(name) for name in ("raw", "kept", "final"))
    rows = F.count(F.lit(1)).alias("rows")
    inputs = prepare_master_inputs(union.observe(raw, rows)).observe(kept, rows)
    # Ranking stores the merged rows, which settles the counts.
    master = directory_order(dedup_latest(inputs).select(*MASTER_COLUMNS).observe(final, rows))
    counts = {o: o.get["rows"] for o in (raw, kept, final)}
    return master, {"raw_rows": counts[raw], "duplicates_dropped": counts[kept] - counts[final], "final_rows": counts[final]}


def run_master_job(spark: SparkSession, root: str, out_dir: str) -> dict:
    """Build, write and report the master directory; returns the printed figures."""
    master, audit = audited_master(spark, load_listing_sources(spark, root))
    write_master(master, out_dir)
    return {
        "audit": audit,
        "top_neighborhoods": [r.asDict() for r in neighborhood_report(master).collect()],
        "top_categories": [r.asDict() for r in category_counts(master).collect()],
    }


__all__ = [
    "DIRECTORY_ORDER",
    "audited_master",
    "category_counts",
    "directory_order",
    "master_directory",
    "master_directory_from",
    "master_rows",
    "merge_audit",
    "neighborhood_report",
    "run_master_job",
    "write_master",
]
