"""Removal of lines that many documents share.

A line is known by the 128-bit digest of its key: the line without white space
at its ends, A-Z lower-cased. Documents are taken in batches from the largest
doc_id down, so the first holder of a line is the one that keeps it. The lines
held so far lie in sorted runs: each batch merge-anti-joins the runs and adds
what is new as a run of its own, and runs of one level are compacted into one
of the next, so a batch meets few runs however many came before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.common import SPACES, ascii_lower, join_spread, read, stored, text_mark
from venuegrid.session import fresh_work_dir


class LineRuns:
    """Levelled sorted runs of (line, keeper), each a table bucketed by line, in a new shared folder."""

    def __init__(self, spark: SparkSession, fanout: int = 3):
        self.spark, self.fanout = spark, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []
        self.folder = fresh_work_dir(spark, "line-runs")

    def _write(self, lines: DataFrame, level: int) -> None:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.repartition(self.buckets, "line").write.format("parquet")
         .bucketBy(self.buckets, "line").sortBy("line").option("path", f"{self.folder}/{name}").saveAsTable(name))
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(name)

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, batch: DataFrame) -> None:
        """Add the lines of ``batch`` (line, doc_id) that no run holds, each with its largest doc_id."""
        new = batch.groupBy("line").agg(F.max("doc_id").alias("keeper"))
        for run in self.runs():
            new = new.join(run.select("line").hint("merge"), "line", "left_anti")
        self._write(new, 0)
        for level, names in enumerate(self.levels):
            if len(names) >= self.fanout:
                self.levels[level] = []
                self._write(self._union(names), level + 1)
                self._forget(names)

    def _forget(self, names: list[str]) -> None:
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        """Forget the names of all runs, once what was read from them is stored."""
        self._forget([name for level in self.levels for name in level])
        self.levels = []

    def _union(self, names: list[str]) -> DataFrame:
        out = self.spark.table(names[0])
        for name in names[1:]:
            out = out.unionByName(self.spark.table(name))
        return out

    def keepers(self) -> DataFrame:
        """Every line held, with the document that keeps it."""
        return self._union([name for level in self.levels for name in level])


def line_hashes(text: Column, min_chars: int) -> Column:
    """Digest of each line's key, null for keys under ``min_chars`` code points."""
    keys = F.transform(F.split(ascii_lower(text), "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)))
    return F.transform(keys, lambda k: F.when(F.length(k) >= min_chars, F.unhex(F.md5(k))))


def without_lines(lines: str, ends: str) -> Column:
    """The column ``lines`` without the positions in ``ends``: the slices between them.

    ``ends`` holds -1, the ascending 0-based positions to leave out, and the number of lines.
    """
    return F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(ends) - 1),
        lambda i: F.slice(lines, F.get(ends, i - 1) + 2, F.get(ends, i) - F.get(ends, i - 1) - 1)))


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20, batches: int = 4) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` without the lines that ``min_docs`` documents share.

    A shared line stays in the largest doc_id that holds it, with all its
    repeats there. Keys under ``min_chars`` code points always stay. A null or
    empty text is one empty line. Each row counts as a document; rows without
    a doc_id are not counted and lose nothing.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.select("doc_id", text.alias("text"))
    docs = docs.withColumn("mark", text_mark(F.col("text")))
    hashed = stored(docs.filter("doc_id is not null").select("doc_id", "mark", line_hashes(F.col("text"), min_chars).alias("lines")))
    once = hashed.select("doc_id", F.explode(F.array_distinct(F.array_compact("lines"))).alias("line"))
    shared = stored(once.groupBy("line").agg(F.count(F.lit(1)).alias("docs")).filter(F.col("docs") >= min_docs))
    places = hashed.select("doc_id", "mark", F.posexplode("lines").alias("place", "line")).filter("line is not null")
    places = stored(join_spread(places, shared, ["line"], "docs"))

    runs = LineRuns(docs.sparkSession)
    cuts = places.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0]
    bounds = [None, *sorted(set(cuts or []), reverse=True), None]
    for high, low in zip(bounds, bounds[1:]):
        part = F.lit(True) if high is None else F.col("doc_id") <= high
        runs.add(places.filter(part if low is None else part & (F.col("doc_id") > low)))
    keepers = stored(runs.keepers().join(shared, "line"))
    runs.close()
    lost = join_spread(places, keepers, ["line"], "docs").filter("doc_id <> keeper")
    lost = lost.groupBy("doc_id", "mark").agg(F.sort_array(F.collect_set("place")).alias("_lost"))
    lines = docs.join(lost, ["doc_id", "mark"], "left").select("doc_id", "text", "_lost", F.split("text", "\n", -1).alias("_lines"))
    lines = lines.withColumn("_ends", F.concat(F.array(F.lit(-1)), "_lost", F.array(F.size("_lines"))))
    return lines.select(
        "doc_id",
        F.size("_lines").cast("bigint").alias("n_lines"),
        F.coalesce(F.array_size("_lost"), F.lit(0)).cast("bigint").alias("n_dropped"),
        F.when(F.col("_ends").isNull(), F.col("text"))
        .otherwise(F.array_join(without_lines("_lines", "_ends"), "\n")).alias("text"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's line counts and the digest of the text that stays."""
    kept = drop_shared_lines(read(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
