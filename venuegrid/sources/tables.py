"""Reading the stored tables of a directory workspace.

A workspace is a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``). Listing tables hold the text their collectors
saved as CSV; ``read_stored_listings`` types them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.functions.text import blank_to_null, parse_decimal, parse_iso_ts, parse_whole

LISTING_TABLES = ("place_listings", "web_listings", "market_listings")

# Column holding a listing's own website, per listing table.
URL_COLUMN = {"place_listings": "website", "web_listings": "url", "market_listings": "url"}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table."""
    return spark.read.parquet(table_path(root, name))


def read_dataset_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet dataset, or None when it is missing or holds no files."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_table_if_any(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A stored table, or None when its dataset is missing or holds no files."""
    return read_dataset_if_any(spark, table_path(root, name))


def read_contact_lines(spark: SparkSession, root: str) -> DataFrame:
    """The raw lines of the contact log; none before the first outreach run."""
    log = read_table_if_any(spark, root, "contact_log")
    return spark.createDataFrame([], "line string") if log is None else log


def read_listing_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored listing table, with its table name in ``source_table``."""
    return read_table(spark, root, name).withColumn("source_table", F.lit(name))


def typed_rating(c: Column | str) -> Column:
    return parse_decimal(c)


def typed_review_count(c: Column | str) -> Column:
    return parse_whole(c)


def typed_scraped_at(c: Column | str) -> Column:
    return parse_iso_ts(c)


def type_listing_columns(df: DataFrame, text_columns: list[str] | None = None) -> DataFrame:
    """Type rating, review_count and scraped_at; turn empty texts into null.

    ``text_columns`` defaults to every string column other than the typed ones.
    """
    typed = {"rating", "review_count", "scraped_at"}
    if text_columns is None:
        text_columns = [
            f.name for f in df.schema.fields
            if f.dataType.typeName() == "string" and f.name not in typed and f.name != "source_table"
        ]
    cols = {c: blank_to_null(F.col(c)) for c in text_columns}
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    # Columns that already have their type (rows written by a previous run) stay as they are.
    if types.get("rating") == "string":
        cols["rating"] = typed_rating("rating")
    if types.get("review_count") == "string":
        cols["review_count"] = typed_review_count("review_count")
    if types.get("scraped_at") == "string":
        cols["scraped_at"] = typed_scraped_at("scraped_at")
    return df.withColumns(cols)


def read_stored_listings(spark: SparkSession, root: str) -> DataFrame:
    """All three stored listing tables with typed rating, review count and time.

    One row per stored row (repeats kept), with ``url`` holding the listing's
    own website whatever the table calls it.
    """
    out = None
    for name in LISTING_TABLES:
        df = read_listing_table(spark, root, name)
        review = typed_review_count("review_count") if "review_count" in df.columns else F.lit(None).cast("bigint")
        part = df.select(
            "source_table", "run_id", "hood_idx", "page", "pos", "entity_type",
            blank_to_null(F.col("name")).alias("name"),
            blank_to_null(F.col(URL_COLUMN[name])).alias("url"),
            typed_rating("rating").alias("rating"),
            review.alias("review_count"),
            typed_scraped_at("scraped_at").alias("scraped_at"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def table_stream_path(root: str, name: str) -> str:
    """A file-stream path for a table's dataset.

    File streams need a folder or a glob; a one-character class on the last
    letter of the name matches the table's dataset whether it is a single
    file or a folder of part files.
    """
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"
