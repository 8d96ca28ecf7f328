"""Export queries: write listings out and read them back; each takes (spark, root).

Each run writes under a new folder inside the shared checkpoint folder
(``spark.checkpoint.dir``), so runs never touch each other's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuegrid.plans.master import master_directory_from
from venuegrid.session import fresh_work_dir
from venuegrid.sources import sinks
from venuegrid.sources.tables import read_table

BY_TYPE_COLUMNS = ("entity_type", "run_id", "hood_idx", "page", "pos", "name", "phone", "website", "scraped_at")


def write_csv_from(spark: SparkSession, root: str) -> DataFrame:
    """Web listings exported as CSV and read back, every value as text."""
    df = read_table(spark, root, "web_listings")
    path = fresh_work_dir(spark, "web-listings-csv")
    sinks.write_csv(df, path)
    return sinks.read_csv(spark, path, df.columns)


def write_json_from(spark: SparkSession, root: str) -> DataFrame:
    """Market listings exported as JSON Lines and read back with the input schema."""
    df = read_table(spark, root, "market_listings")
    path = fresh_work_dir(spark, "market-listings-json")
    sinks.write_json(df, path)
    return sinks.read_json(spark, path, df.schema).select(*df.columns)


def write_by_type_from(spark: SparkSession, root: str) -> DataFrame:
    """Place listings kept as one dataset per venue type, after two partial rewrites.

    All types are written, then 'cafes' is rewritten with named rows only,
    then 'bakeries' is rewritten with no rows, which leaves it as it was.
    """
    df = read_table(spark, root, "place_listings").select(*BY_TYPE_COLUMNS)
    path = fresh_work_dir(spark, "places-by-type")
    sinks.write_by_type(df, path)
    sinks.write_by_type(df.filter((F.col("entity_type") == "cafes") & F.col("name").isNotNull()), path)
    sinks.write_by_type(df.filter(F.lit(False)), path)
    schema = T.StructType([f for f in df.schema.fields if f.name != "entity_type"]
                          + [T.StructField("entity_type", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*BY_TYPE_COLUMNS)


def write_directory_by_category(master: DataFrame, out_dir: str) -> None:
    """Write the directory as CSV and JSON Lines datasets, one per category.

    Only the categories present are replaced. Rows are range-sorted by
    (category, rank), so a large category is written by several tasks whose
    files, in name order, follow directory order.
    """
    ordered = master.orderBy(F.col("category").asc_nulls_first(), F.col("rank").asc())
    csv = ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("category")
    for k, v in sinks.CSV_WRITE.items():
        csv = csv.option(k, v)
    csv.csv(f"{out_dir}/csv")
    (ordered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false").partitionBy("category").json(f"{out_dir}/json"))


def directory_by_type_export_from(spark: SparkSession, root: str) -> DataFrame:
    """The master directory written per category and read back."""
    master = master_directory_from(spark, root).checkpoint(eager=True)
    out = fresh_work_dir(spark, "directory-by-category")
    write_directory_by_category(master, out)
    schema = T.StructType([f for f in master.schema.fields if f.name != "category"]
                          + [T.StructField("category", T.StringType())])
    back = spark.read.schema(schema).json(f"{out}/json")
    return back.select("category", "name", "neighborhood", "rank")
