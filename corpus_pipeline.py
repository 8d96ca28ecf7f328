"""Raw documents to packed training sequences, one stored stage after the other.

Toxic documents go, then exact copies and near copies; what is left is mixed
to the sources' target weights and packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from venuegrid.llm.common import read
from venuegrid.llm.exact_dedup import drop_exact_copies
from venuegrid.llm.mixing import mix_sources
from venuegrid.llm.near_dedup import drop_near_copies
from venuegrid.llm.packing import default_tokenizer, pack
from venuegrid.llm.toxicity import drop_toxic, fit_toxicity
from venuegrid.session import fresh_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model learned from all labels finds clean."""
    return drop_toxic(docs, fit_toxicity(docs, read(spark, sf_dir, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as its source's target weight asks for."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of one length, with their token ids."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``, each stored before the next one reads it."""
    folder = fresh_work_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
