"""What happened around a moment: fetch failures about a listing, and sending sessions of an outreach run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegrid.operators.running import running


def missing_link_causes(pending: DataFrame, errors: DataFrame) -> DataFrame:
    """``pending`` listings with the last failed fetch of their ``url`` up to ``scraped_at`` and the first one after it.

    Of failures at one time, the greatest ``error_id`` counts. Listings and
    failures are put in one order by URL and time, in which each listing takes
    over what came before it; so a URL that fails very often is spread over
    many tasks. Listings without a URL, time or failure have nulls.
    """
    failures = errors.filter("failed_at is not null and page_url is not null").select(
        F.col("page_url").alias("url"), F.col("failed_at").alias("at"), F.lit(False).alias("listed"),
        F.struct("failed_at", "error_id", "error").alias("failure"), F.lit(None).cast(pending.schema).alias("row"))
    dated = F.col("url").isNotNull() & F.col("scraped_at").isNotNull()
    listed = pending.filter(dated).select("url", F.col("scraped_at").alias("at"), F.lit(True).alias("listed"), F.lit(None).cast(failures.schema["failure"].dataType).alias("failure"), F.struct("*").alias("row"))
    both = running(failures.unionByName(listed), "url", ["at", "listed"], {"past": (F.max, F.col("failure"))})
    # Backwards in time, a listing comes before the failures of its own moment, as those aren't later.
    both = both.select("*", (-F.unix_micros("at")).alias("back"), (~F.col("listed")).alias("failed"), F.struct(
        F.col("failure.failed_at"), (-F.col("failure.error_id")).alias("order"), F.col("failure.error")).alias("next"))
    both = running(both, "url", ["back", "failed"], {"later": (F.min, F.when(F.col("failed"), F.col("next")))})
    columns = {"failed_before": "past.failed_at", "error_before": "past.error", "failed_after": "later.failed_at", "error_after": "later.error"}
    found = both.filter("listed").select("row.*", *[F.col(c).alias(name) for name, c in columns.items()])
    return found.unionByName(pending.filter(~dated), allowMissingColumns=True)


def outreach_sessions(receipts: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Delivery receipts as sending sessions, with pace and share of failures.

    A receipt more than ``gap`` after the one before it starts a session.
    Receipts without a time form one more row.
    """
    status = F.lower(F.trim("status"))
    times = receipts.groupBy("sent_at").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(status == "sent").alias("sent"), F.count_if(status == "failed").alias("failed"))
    timed = times.filter("sent_at is not null").withColumn("log", F.lit(0))
    timed = running(timed, "log", ["sent_at"], {"previous": (F.max, F.col("sent_at"))}, before=True)
    starts = F.coalesce(F.col("sent_at") > F.col("previous") + F.expr(f"interval {gap}"), F.lit(True))
    sessions = running(timed, "log", ["sent_at"], {"session": (F.sum, starts.cast("int"))})
    rows = sessions.drop("log", "previous").unionByName(times.filter("sent_at is null"), allowMissingColumns=True)
    rows = rows.groupBy("session").agg(
        F.min("sent_at").alias("session_start"), F.max("sent_at").alias("session_end"), *[F.sum(c).alias(c) for c in ("messages", "sent", "failed")])
    answered = F.col("sent") + F.col("failed")
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1e6
    return rows.select(
        "session_start", "session_end", "messages", "sent", "failed",
        F.when(answered > 0, F.col("failed") / answered).alias("failed_share"),
        F.when(F.col("messages") > 1, seconds / (F.col("messages") - 1)).alias("seconds_per_message"))
