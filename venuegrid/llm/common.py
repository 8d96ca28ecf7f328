"""Helpers shared by the corpus operators.

A document table has ``doc_id`` (names a document), ``text`` and ``source``;
any further columns pass through the operators that return documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuegrid.session import require_checkpoint_dir

#: The white space the corpus operators know: space, tab, newline, vertical tab, form feed, return.
SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def ranked(df: DataFrame, order: list[str], within: str | None = None) -> DataFrame:
    """``df`` with ``rank``: each row's place (from 1) by ``order`` among the rows equal in ``within``.

    Rows are range-partitioned by their order, numbered inside each partition,
    and moved up by the number of rows in earlier partitions. Only one count
    per partition (and per value of ``within`` in it) goes through a single
    window, so a value that holds most rows is numbered by many tasks.
    ``within`` must hold no nulls. Ties get ranks in any order.
    """
    group = [within] if within else []
    placed = stored(df.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()))
    counts = placed.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*order))
    return (placed.withColumn("rank", place).join(offsets, [*group, "_part"])
            .withColumn("rank", F.col("rank") + F.col("_before")).drop("_part", "_before"))


def join_spread(rows: DataFrame, table: DataFrame, keys: list[str], matches: str, how: str = "inner") -> DataFrame:
    """``rows`` joined with ``table``, which holds each key once, however many rows share a key.

    ``table`` says in its column ``matches`` (left out of the result) how many
    rows a key has. Keys with over a ten-thousandth of all rows, of which there
    can't be ten thousand, are broadcast; the others are shuffled. Both inputs
    are read twice, so store them first.
    """
    many = F.col(matches) > rows.count() / 10_000
    rest = table.filter(~many).drop(matches)
    frequent = F.broadcast(table.filter(many).drop(matches).withColumn("_frequent", F.lit(True)))
    met = rows.join(frequent, keys, "left")
    others = met.filter("_frequent is null").select(rows.columns).join(rest, keys, how)
    return met.filter("_frequent").drop("_frequent").unionByName(others)


def text_mark(text: Column) -> Column:
    """Tells texts under one doc_id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def keep_one(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``groups`` (doc_id, mark, kept) drops, and one row only of each text kept.

    ``mark`` is the ``text_mark`` of a row, so rows that share a doc_id but
    not their text are judged apart. Rows without a doc_id stay.
    """
    groups = stored(groups.filter("doc_id is not null").groupBy("doc_id", "mark", "kept").agg(F.count(F.lit(1)).alias("rows")))
    marked = docs.select(F.col("doc_id"), text_mark(F.col("text")).alias("mark"), F.struct(*docs.columns).alias("doc"))
    once = marked.join(groups.filter("not kept or rows > 1"), ["doc_id", "mark"], "left_anti")
    again = marked.join(groups.filter("kept and rows > 1"), ["doc_id", "mark"], "left_semi").dropDuplicates(["doc_id", "mark"])
    return once.unionByName(again).select("doc.*")
