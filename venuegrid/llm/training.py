"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, of: int) -> Column:
    """CRC-32 of the id as text, modulo ``of``: splits documents into lasting parts."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(of))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """``text`` and ``label`` of at most ``size`` documents that ``labels`` covers, drawn by a hash of the id.

    The ids are bounded by ``size``, so they are broadcast and each text is
    read where it lies. Rows without a label or a doc_id are left out.
    """
    rows = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    rows = rows.select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    drawn = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(drawn), "doc_id")
