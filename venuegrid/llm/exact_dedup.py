"""Exact deduplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. A delivery of documents is
first reduced to one row per digest, then anti-joined with the index by a
merge that reads the index bucket by bucket without shuffling it; what is new
is appended. The cost of a delivery is thus the delivery's own shuffle and one
sequential pass over the index.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.common import join_spread, keep_one, read, stored, text_mark
from venuegrid.session import fresh_work_dir


def text_digest(text: Column) -> Column:
    """SHA-256 of a text with each run of white space as one space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


class DigestIndex:
    """The digests seen so far, each with the id of the document that stays.

    ``folder`` holds the index between sessions; open it again with the same
    number of ``buckets`` (by default, the session's shuffle partitions).
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None, id_type: str = "bigint"):
        self.spark, self.folder = spark, folder
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{folder}'"
        )

    def add(self, delivery: DataFrame) -> None:
        """Append the digests of ``delivery`` (digest, doc_id) that the index lacks.

        The smallest doc_id of a delivery's equal digests is the one that stays.
        """
        new = delivery.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        known = self.spark.table(self.table).select("digest").hint("merge")
        fresh = new.join(known, "digest", "left_anti").repartition(self.buckets, "digest")
        fresh.select("digest", "keep_id").write.insertInto(self.table)

    def entries(self) -> DataFrame:
        """All digests with the id that stays."""
        return self.spark.table(self.table)

    def close(self) -> None:
        """Forget the table's name; the index stays in its folder."""
        self.spark.sql(f"DROP TABLE {self.table}")


def duplicate_groups(docs: DataFrame, deliveries: int = 4) -> DataFrame:
    """One row per document: digest, mark of the text, keep_id, group_size and whether it is kept.

    Documents enter a new index in ``deliveries`` of ascending doc_id, so the
    smallest doc_id of equal texts stays. A null text equals an empty one.
    Repeated rows count as members of their group. Documents without a doc_id
    come with the last delivery, and keep_id is null where no member has one.
    """
    spark = docs.sparkSession
    digests = stored(docs.select("doc_id", text_digest(F.col("text")).alias("digest"), text_mark(F.col("text")).alias("mark")))
    cuts = digests.select(F.percentile_approx("doc_id", [i / deliveries for i in range(1, deliveries)])).first()[0]
    index = DigestIndex(spark, fresh_work_dir(spark, "digests"), id_type=digests.schema["doc_id"].dataType.simpleString())
    bounds = [None, *sorted(set(cuts or [])), None]
    for low, high in zip(bounds, bounds[1:]):
        part = F.lit(True) if low is None else F.col("doc_id") > low
        part = part & (F.col("doc_id") <= high) if high is not None else part | F.col("doc_id").isNull()
        index.add(digests.filter(part))
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = stored(index.entries().join(sizes, "digest").withColumn("rows", F.col("group_size")))
    index.close()
    return join_spread(digests, groups, ["digest"], "rows").withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts: the one with the smallest doc_id.

    Of a row that is repeated whole, one stays. Rows without a doc_id stay.
    """
    return keep_one(docs, duplicate_groups(docs).select("doc_id", "mark", "kept"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the equal document that stays and the size of its group."""
    return duplicate_groups(read(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
