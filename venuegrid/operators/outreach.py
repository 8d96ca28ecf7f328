"""Outreach lists: contactable phones not yet contacted, and the contact log.

Nothing is sent from here: the list is a table for a sender, and the log is
an append-only table of phones already contacted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.constants import DEFAULT_GREETING, DEFAULT_TEMPLATE, UNKNOWN_HOOD, WS
from venuegrid.functions.contacts import chat_url, display_name, normalize_phone, render_message
from venuegrid.functions.text import trim_ws
from venuegrid.operators.ranking import first_per_group

REASONS = ("eligible", "invalid_phone", "already_contacted", "repeat_phone")


def read_contact_log(log: DataFrame) -> DataFrame:
    """Distinct trimmed, non-blank log lines: the phones already contacted."""
    return (
        log.select(trim_ws("line").alias("phone"))
        .filter(F.col("phone").isNotNull() & (F.col("phone") != ""))
        .distinct()
    )


def contactable(contacts: DataFrame) -> DataFrame:
    """Contacts whose phone normalises to a national number, with that number."""
    return contacts.withColumn("phone", normalize_phone("phone")).filter(F.col("phone").isNotNull())


def suppress_contacted(rows: DataFrame, logged: DataFrame) -> DataFrame:
    """Rows whose phone is not in the contact log (exact text comparison)."""
    return rows.join(logged.select("phone"), "phone", "left_anti")


def render(rows: DataFrame, template: str = DEFAULT_TEMPLATE, greeting: str = DEFAULT_GREETING) -> DataFrame:
    """Add display name, message and chat link to rows with a normalised phone."""
    named = rows.withColumn("display_name", display_name("name"))
    msg = render_message(F.col("display_name"), template, greeting)
    return named.withColumn("message", msg).withColumn("chat_url", chat_url(F.col("phone"), F.col("message")))


def outreach_list(
    contacts: DataFrame,
    log: DataFrame,
    template: str = DEFAULT_TEMPLATE,
    greeting: str = DEFAULT_GREETING,
) -> DataFrame:
    """One row per valid phone not yet contacted: its first contact row, rendered."""
    first = first_per_group(contactable(contacts).select("phone", "row_no", "name"), ["phone"], [F.col("row_no")])
    return render(suppress_contacted(first, read_contact_log(log)), template, greeting).select("row_no", "phone", "display_name", "message", "chat_url")


def outreach_tally(contacts: DataFrame, log: DataFrame) -> DataFrame:
    """Contact rows by outcome: eligible, invalid phone, already contacted, repeated phone.

    Rows are first counted per normalised phone, so the log join and the
    tally see one row per phone however often a phone repeats.
    """
    per_phone = contacts.select(normalize_phone("phone").alias("phone")).groupBy("phone").agg(
        F.count(F.lit(1)).alias("n")
    )
    logged = read_contact_log(log).withColumn("_logged", F.lit(True))
    classified = per_phone.join(logged, "phone", "left")
    valid = F.col("phone").isNotNull()
    in_log = valid & F.col("_logged").isNotNull()
    fresh = valid & F.col("_logged").isNull()
    totals = classified.agg(
        F.sum(F.when(fresh, 1).otherwise(0)).alias("eligible"),
        F.sum(F.when(~valid, F.col("n")).otherwise(0)).alias("invalid_phone"),
        F.sum(F.when(in_log, F.col("n")).otherwise(0)).alias("already_contacted"),
        F.sum(F.when(fresh, F.col("n") - 1).otherwise(0)).alias("repeat_phone"),
    )
    pairs = ", ".join(f"'{r}', coalesce(`{r}`, 0)" for r in REASONS)
    return totals.selectExpr(f"stack({len(REASONS)}, {pairs}) AS (reason, rows)").select(
        "reason", F.col("rows").cast("bigint")
    )


def receipt_phone() -> Column:
    """A receipt's phone without any whitespace."""
    return F.regexp_replace(F.col("phone"), f"{WS}+", "")


def confirmed_phones(receipts: DataFrame) -> DataFrame:
    """Distinct phones of confirmed sends, with all whitespace removed."""
    sent = F.lower(trim_ws("status")) == "sent"
    return receipts.filter(sent).select(receipt_phone().alias("line")).filter(
        F.col("line").isNotNull() & (F.col("line") != "")
    ).distinct()


def campaign_results(contacts: DataFrame, receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Per business category: phones reached, failed and waiting, and sends the log misses.

    A phone counts once, under the category of its first contact row. A phone
    that was reached once counts as sent whatever else was reported of it.
    """
    phones = first_per_group(contactable(contacts).select("phone", "row_no", "category"), ["phone"], [F.col("row_no")])
    status = F.lower(trim_ws("status"))
    reported = receipts.select(receipt_phone().alias("phone"), status.alias("status")).groupBy("phone").agg(
        F.bool_or(F.col("status") == "sent").alias("reached"), F.bool_or(F.col("status") == "failed").alias("missed"))
    logged = read_contact_log(log).withColumn("logged", F.lit(True))
    known = phones.join(reported, "phone", "left").join(logged, "phone", "left").fillna(False, ["reached", "missed", "logged"])
    sent = F.col("reached") | F.col("logged")
    return known.groupBy("category").agg(
        F.count(F.lit(1)).alias("phones"),
        F.count_if(sent).alias("sent"),
        F.count_if(~sent & F.col("missed")).alias("failed"),
        F.count_if(~sent & ~F.col("missed")).alias("waiting"),
        F.count_if(F.col("reached") & ~F.col("logged")).alias("unlogged"),
    )


def phone_conflicts(directory: DataFrame) -> DataFrame:
    """Phones that venues of different names in different neighbourhoods share.

    Such a phone is a call centre's or a wrong one, and a message to it would
    reach the wrong business. A chain with one phone for all its branches is
    no conflict; an unknown neighbourhood is none of its own. ``one_venue`` and
    ``other_venue`` are two of the names, lower-cased.
    """
    name = F.lower("name")
    shared = contactable(directory).groupBy("phone").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(name).alias("venues"),
        F.count_distinct(F.nullif("neighborhood", F.lit(UNKNOWN_HOOD))).alias("neighborhoods"),
        F.min(name).alias("one_venue"),
        F.max(name).alias("other_venue"),
    )
    return shared.filter("venues > 1 and neighborhoods > 1")


def new_log_lines(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """Confirmed phones that the log does not hold yet (as trimmed non-blank lines)."""
    known = read_contact_log(log).select(F.col("phone").alias("line"))
    return confirmed_phones(receipts).join(known, "line", "left_anti")


def append_contact_log(receipts: DataFrame, log: DataFrame) -> DataFrame:
    """The log after appending confirmed sends: old lines as they were, then new ones."""
    old = log.select("line", F.lit(False).alias("is_new"))
    return old.unionByName(new_log_lines(receipts, log).withColumn("is_new", F.lit(True)))


def write_log_append(receipts: DataFrame, log: DataFrame, log_path: str) -> int:
    """Append new confirmed phones to the log dataset at ``log_path``; returns lines added.

    Earlier lines are never rewritten; a rerun with the same receipts adds nothing.
    """
    lines = new_log_lines(receipts, log).checkpoint(eager=True)
    n = lines.count()
    if n:
        lines.write.mode("append").parquet(log_path)
    return n


__all__ = [
    "REASONS",
    "append_contact_log",
    "campaign_results",
    "confirmed_phones",
    "contactable",
    "new_log_lines",
    "outreach_list",
    "outreach_tally",
    "phone_conflicts",
    "read_contact_log",
    "render",
    "suppress_contacted",
    "write_log_append",
]
