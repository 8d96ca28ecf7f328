"""A table that a stream keeps current by key, in buckets of which a trigger replaces only those it touches.

Rows lie in ``bucket`` partitions by the hash of their key. Each bucket has
two slots. A trigger merges its rows with the bucket's current slot and writes
the result over the other one, with its own number as version; the slot with
the highest version counts. So a trigger that failed half-way can be replayed:
it ignores versions from itself on. The table holds at most two copies of each
row, however many triggers there were.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuegrid.session import require_checkpoint_dir
from venuegrid.streaming.state import path_exists

BUCKET, SLOT, VERSION = "_bucket", "_slot", "_version"


def current_slots(table: DataFrame) -> DataFrame:
    """The slot of each bucket that has the highest version."""
    versions = table.groupBy(BUCKET, SLOT).agg(F.max(VERSION).alias(VERSION))
    return versions.groupBy(BUCKET).agg(F.max_by(SLOT, VERSION).alias(SLOT))


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows; none before the first trigger."""
    return stored_slots(spark, path, schema, F.lit(True)).drop(BUCKET, SLOT)


def stored_slots(spark: SparkSession, path: str, schema: T.StructType, wanted: F.Column) -> DataFrame:
    """The current rows with their bucket and slot, from the files and versions that satisfy ``wanted``."""
    full = T.StructType([*schema.fields, T.StructField(VERSION, T.LongType()), T.StructField(BUCKET, T.IntegerType()), T.StructField(SLOT, T.IntegerType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full).drop(VERSION)
    table = spark.read.schema(full).parquet(path).filter(wanted)
    # One row per bucket, of which there is a fixed number.
    return table.join(F.broadcast(current_slots(table)), [BUCKET, SLOT]).select(*schema.names, BUCKET, SLOT)


def upsert(rows: DataFrame, path: str, keys: Sequence[str], merge: Callable[[DataFrame], DataFrame], batch_id: int, buckets: int = 64) -> None:
    """Merge ``rows`` into the table at ``path`` as trigger ``batch_id``.

    ``merge`` leaves one row per value of ``keys`` and keeps the columns. Keep
    the number of ``buckets`` for the life of a table; each is written by one task.
    """
    spark = rows.sparkSession
    require_checkpoint_dir(spark)
    new = merge(rows).select(rows.columns).withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).checkpoint()
    touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
    if not touched:
        return
    held = stored_slots(spark, path, rows.schema, F.col(BUCKET).isin(touched) & (F.col(VERSION) < batch_id))
    # Merged before the write, so that the table isn't read while one of its slots is replaced.
    held = held.checkpoint()
    slots = held.groupBy(BUCKET).agg(F.max(SLOT).alias(SLOT))
    both = merge(new.drop(BUCKET).unionByName(held.drop(BUCKET, SLOT))).select(rows.columns)
    both = both.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).join(F.broadcast(slots), BUCKET, "left")
    both = both.withColumn(SLOT, 1 - F.coalesce(SLOT, F.lit(1))).withColumn(VERSION, F.lit(batch_id).cast("bigint"))
    (both.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET, SLOT).parquet(path))
