"""Answering requested venue types from venues already collected."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuegrid.session import require_checkpoint_dir

VENUE = ("name", "category", "neighborhood", "phone", "rating", "review_count")


def search_words(text: Column) -> Column:
    """The distinct words of a text in order: lower-cased runs of letters and digits without their trailing 's'."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.sort_array(F.array_distinct(F.array_remove(F.transform(runs, lambda w: F.regexp_replace(w, "s+$", "")), "")))


def directory_search(terms: DataFrame, venues: DataFrame, answers: int = 10) -> DataFrame:
    """The first ``answers`` venues for each term (``term_id``, ``label``), best rated first.

    A venue answers when its name and category together hold every word of the
    label. ``matches`` counts all answers. A term without any has one row with
    rank 0. Terms of the same words are searched once, through the word that
    fewest venues have.
    """
    require_checkpoint_dir(terms.sparkSession)
    venues = venues.select(*VENUE, search_words(F.concat_ws(" ", "name", "category")).alias("held")).checkpoint()
    terms = terms.select("term_id", "label", F.coalesce(search_words(F.col("label")), F.array().cast("array<string>")).alias("words")).checkpoint()
    by_word = venues.select(F.explode("held").alias("word"), "*")
    common = by_word.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    sought = terms.select("words").distinct().select("words", F.explode("words").alias("word")).join(common, "word", "left")
    sought = sought.groupBy("words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "word")).alias("rarest")).select("words", "rarest.word").checkpoint()
    found = by_word.join(sought, "word").filter(F.size(F.array_except("words", "held")) == 0).select("words", *VENUE)
    best = Window.partitionBy("words").orderBy(F.desc_nulls_last("rating"), F.desc_nulls_last("review_count"), "name", "neighborhood")
    first = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= answers)
    out = terms.join(found.groupBy("words").agg(F.count(F.lit(1)).alias("matches")), "words", "left").join(first, "words", "left")
    return out.select("term_id", F.coalesce("rank", F.lit(0)).alias("rank"), "label", F.coalesce("matches", F.lit(0)).alias("matches"), *VENUE)
