"""Mixing of sources to target weights by systematic sampling.

Each document of a source is expected ``target / source size`` times in the
mix. Documents are put in order of size, their expected copies are summed up
from a random start, and a document is taken once for each whole number its
interval of that sum crosses. As neighbours in the order have like sizes, what
one source's copies hold in words differs from its target by little more than
its largest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuegrid.llm.common import WORD, ranked, read, stored, text_mark

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)


def source_key(source: Column) -> Column:
    """A key without nulls that sorts by code point, a missing source last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``key``, ``source_size`` and ``target`` of each source in ``sizes`` (key, size).

    The sources share ``share`` of all sizes by weight. A target stops at
    ``most`` times its source's size, and what is over goes to the others by
    weight: with sources in order of size per weight, those before some place
    are full and the rest divide what is left. One row per source goes
    through these windows, however many documents it has.
    """
    per = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy("key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    per = per.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("most") / F.col("weight"), "key")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    left = total - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    per = per.withColumn("_level", level)
    # The first source that isn't full sets the level for itself and all after it.
    open_level = F.first(F.when(F.col("_level") * F.col("weight") < F.col("most"), F.col("_level")), ignorenulls=True)
    per = per.withColumn("_level", open_level.over(order.rowsBetween(Window.unboundedPreceding, 0)))
    target = F.coalesce(F.least(F.col("_level") * F.col("weight"), F.col("most")), F.col("most"))
    return per.select("key", "source_size", target.alias("target"))


def draw_copies(sizes: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """``sizes`` (doc_id, key, size) with source_size, target and ``copies``, each document's number in the mix.

    The same rows and seed give the same mix.
    """
    placed = ranked(sizes.withColumn("_tie", F.xxhash64(F.lit(seed), "doc_id")), ["size", "_tie", "doc_id"], "key")
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    start = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor(F.col("rank") * F.col("_each") + start) - F.floor((F.col("rank") - 1) * F.col("_each") + start)
    return (placed.join(targets, "key").withColumn("_each", each)
            .withColumn("copies", F.least(crossed, F.ceil("_each"))).drop("_each", "_tie", "rank"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source key and size in words; a null text has none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return stored(docs.select("doc_id", source_key(F.col("source")).alias("key"), size.alias("size")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, with the columns of ``docs``.

    Rows are told apart by id, source and text, so those without a doc_id are
    drawn like any other. A row that is repeated whole is taken alike each time.
    """
    own = F.xxhash64("doc_id", "source", text_mark(F.col("text"))).alias("doc_id")
    rows = docs.select(own, "source", "text", F.struct(*docs.columns).alias("doc"))
    sizes = document_sizes(rows)
    copies = draw_copies(sizes.distinct(), source_targets(sizes, weights, share, most)).filter("copies > 0")
    taken = copies.select("doc_id", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return rows.join(taken, "doc_id").select("doc.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's target and the words the mix takes of it."""
    sizes = document_sizes(read(spark, root, "documents"))
    mixed = draw_copies(sizes, source_targets(sizes))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
