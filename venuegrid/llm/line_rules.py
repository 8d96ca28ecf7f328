"""Quality rules from the lines that documents of one host share.

Menus, notices and other fixed lines stand in many documents of a host. Each
line is hashed together with its host, and the different texts that hold it
are counted. Lines above the limits are removed, and a document that loses
too much of its text is rejected, as is one that fails the rules on its own
words.

Equal texts of one host count as one document, so copies don't make a line
frequent.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from venuegrid.llm.common import SPACES, join_spread, read, stored
from venuegrid.llm.line_dedup import without_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LINES = pa.list_(pa.struct([("line", pa.binary()), ("place", pa.int32()), ("words", pa.int32())]))


def repeat_words(words: list[bytes]) -> int:
    """How many words stand in a window of three words that the text holds twice or more."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    w = np.fromiter((ids.setdefault(x, len(ids)) for x in words), np.int64, len(words))
    pairs = np.unique(w[:-1] * len(ids) + w[1:], return_inverse=True)[1]
    _, which, count = np.unique(pairs[:-1] * len(ids) + w[2:], return_inverse=True, return_counts=True)
    held = np.zeros(len(w), bool)
    for i in range(3):
        held[i : len(w) - 2 + i] |= count[which] > 1
    return int(held.sum())


def measure(text: str, host: str | None) -> tuple:
    """The counts of ``COUNTS`` and each line with a word: its hash with the host, its place and its number of words."""
    words = text.encode("utf-8", "replace").split()
    seen, repeats, lines = set(), 0, []
    salt = b"" if host is None else b"=" + host.encode("utf-8", "replace")
    for place, line in enumerate(text.split("\n")):
        key = line.strip(SPACES).translate(LOWER).encode("utf-8", "replace")
        if key:
            repeats += line in seen
            seen.add(line)
            lines.append({"line": xxh3_128_digest(salt + b"\n" + key), "place": place, "words": len(key.split())})
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeats, repeat_words(words), lines)


def measured(docs: DataFrame, host: str) -> DataFrame:
    """``doc_id``, ``page`` (digest of host and text), ``host``, the counts and the lines of every document."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(t or "", h) for t, h in zip(batch.column("text").to_pylist(), batch.column("host").to_pylist())]
            cells = list(zip(*rows)) or [()] * 6
            columns = [pa.array(c, pa.int64()) for c in cells[:5]] + [pa.array(cells[5], LINES)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("page"), batch.column("host"), *columns], ["doc_id", "page", "host", *COUNTS, "lines"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    return docs.select("doc_id", page_digest(F.col("text"), F.col(host)).alias("page"), F.col(host).cast("string").alias("host"), "text").mapInArrow(
        each, f"doc_id {kind}, page binary, host string, {counts}, lines array<struct<line:binary,place:int,words:int>>")


def page_digest(text: Column, host: Column) -> Column:
    """Digest that equal texts of one host share; a null text equals an empty one, a null host is one of its own."""
    named = F.coalesce(F.concat(F.lit("="), host.cast("string")), F.lit(""))
    return F.unhex(F.sha2(F.concat(named, F.lit("\n"), F.coalesce(text, F.lit(""))), 256))


def frequent_lines(pages: DataFrame, min_docs: int, min_share: float) -> DataFrame:
    """Lines in at least ``min_docs`` different texts of their host and in ``min_share`` of them, with that number.

    ``pages`` has ``host`` and ``lines``, one row per different text.
    """
    once = pages.select("host", F.explode(F.array_distinct("lines.line")).alias("line"))
    common = once.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.first("host").alias("host")).filter(F.col("n_docs") >= min_docs)
    common = stored(common.withColumn("host", F.xxhash64(F.col("host").isNull(), "host")))
    hosts = pages.groupBy(F.xxhash64(F.col("host").isNull(), "host").alias("host")).agg(F.count(F.lit(1)).alias("host_docs"))
    hosts = stored(hosts.join(common.groupBy("host").agg(F.count(F.lit(1)).alias("n_lines")), "host"))
    return join_spread(common, hosts, ["host"], "n_lines").filter(F.col("n_docs") >= min_share * F.col("host_docs")).select("line", "n_docs")


def line_verdicts(docs: DataFrame, host: str = "source", min_docs: int = 10, min_share: float = 0.001,
                  min_words: int = 50, max_repeats: float = 0.5, min_left: float = 0.5) -> DataFrame:
    """One row per document with its counts, what it loses and whether it is kept.

    A line is removed when at least ``min_docs`` different texts of its host
    hold it and these are at least ``min_share`` of the host's texts. Lines are
    compared without white space at their ends and with A-Z lower-cased.
    ``removed`` lists the places of the removed lines, ``removed_words`` counts
    their words. ``base_failed``: under ``min_words`` words, or more than
    ``max_repeats`` of them in repeated windows of three. ``kept``: neither
    that nor depleted, which is under ``min_words`` words left, or under
    ``min_left`` of all. A null text counts as empty; documents without a host
    form one host. Repeated rows each get a row.
    """
    rows = stored(measured(docs, host))
    pages = stored(rows.groupBy("page").agg(F.first("host").alias("host"), F.first("lines").alias("lines"), F.count(F.lit(1)).alias("copies")))
    frequent = stored(frequent_lines(pages, min_docs, min_share))
    places = stored(pages.select("page", "copies", F.explode("lines").alias("l")).select("page", "copies", "l.*"))
    lost = join_spread(places, frequent, ["line"], "n_docs").groupBy("page").agg(
        F.sum("words").alias("removed_words"), F.sort_array(F.collect_set("place")).alias("removed"), F.first("copies").alias("copies"))
    out = join_spread(rows.drop("lines", "host"), stored(lost), ["page"], "copies", "left")
    out = out.withColumn("removed_words", F.coalesce("removed_words", F.lit(0)))
    left = F.col("n_words") - F.col("removed_words")
    out = out.withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeats * F.col("n_words")))
    return out.withColumn("kept", ~F.col("base_failed") & (left >= min_words) & (left >= min_left * F.col("n_words")))


def without_frequent_lines(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """The documents that ``line_verdicts`` keeps, with all their columns and their texts without the removed lines."""
    kept = line_verdicts(docs, host, **limits).filter("kept")
    kept = stored(kept.groupBy("page").agg(F.first("removed").alias("lost"), F.count(F.lit(1)).alias("copies")))
    keyed = stored(docs.select(page_digest(F.col("text"), F.col(host)).alias("page"), F.struct("*").alias("doc")))
    out = join_spread(keyed, kept, ["page"], "copies").withColumn("lines", F.split("doc.text", "\n", -1))
    out = out.withColumn("ends", F.concat(F.array(F.lit(-1)), "lost", F.array(F.size("lines"))))
    text = F.when(F.col("lost").isNull(), F.col("doc.text")).otherwise(F.array_join(without_lines("lines", "ends"), "\n"))
    return out.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its counts and verdict."""
    return line_verdicts(read(spark, root, "documents")).select(
        "doc_id", *COUNTS, "base_failed", "kept", "removed_words")
