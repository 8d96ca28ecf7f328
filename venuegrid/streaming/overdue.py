"""Requested venue types that weren't searched in time, from streams of requests and search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from venuegrid.operators.running import running
from venuegrid.operators.terms import parse_term_replies
from venuegrid.streaming.jobs import file_stream, run_available
from venuegrid.streaming.state import read_batches, write_batch

SMART = "smart"


def request_events(terms: DataFrame, responses: DataFrame) -> DataFrame:
    """Valid requests (with their ``term_id``), successful free-text searches, and, without a slug, other responses."""
    asked = parse_term_replies(terms, "requested_at").filter("is_valid and slug <> ''")
    searched = F.when((F.col("profile") == SMART) & (F.col("status") == 200), F.col("entity_type"))
    return asked.select("slug", "term_id", F.col("requested_at").alias("at")).unionByName(
        responses.select(searched.alias("slug"), F.lit(None).cast("bigint").alias("term_id"), F.col("fetched_at").alias("at")))


def keep_events(path: str):
    """Micro-batch step: each request and each moment of a search once, and of the other responses the newest."""
    def step(batch: DataFrame, batch_id: int) -> None:
        moment = F.when(F.col("slug").isNotNull(), F.col("at")).alias("moment")
        write_batch(batch.groupBy("slug", "term_id", moment).agg(F.max("at").alias("at")).drop("moment"), path, batch_id)

    return step


def overdue_terms(
    spark: SparkSession, terms: tuple[str, T.StructType], responses: tuple[str, T.StructType], work: str, wait: str = "7 days",
) -> DataFrame:
    """Requests that no search answered within ``wait``, once a response later than that has been seen.

    ``terms`` and ``responses`` are (path, schema) of arriving files. A late
    file still counts by the times in it, so the result doesn't depend on the
    order of arrival.
    """
    stream = request_events(file_stream(spark, *terms), file_stream(spark, *responses))
    run_available(stream, keep_events(f"{work}/events"), f"{work}/checkpoint")
    events = read_batches(spark, f"{work}/events", stream.schema)
    newest = events.filter("term_id is null").agg(F.max("at")).first()[0]
    # Backwards in time, each request takes over the search that came next; one at the same moment answers it.
    dated = events.filter("slug is not null").dropDuplicates(["slug", "term_id", "at"]).select(
        "slug", "term_id", "at", F.col("term_id").isNotNull().alias("asked"), (-F.unix_micros("at")).alias("back"))
    answered = running(dated, "slug", ["back", "asked"], {"answer": (F.min, F.when(~F.col("asked"), F.col("at")))})
    due = F.col("at") + F.expr(f"interval {wait}")
    late = answered.filter("asked").withColumn("due_at", due).filter((F.col("due_at") < F.lit(newest)) & (F.col("answer").isNull() | (F.col("answer") > F.col("due_at"))))
    return late.select("term_id", "slug", F.col("at").alias("requested_at"), "due_at")
