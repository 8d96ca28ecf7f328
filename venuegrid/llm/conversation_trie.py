"""A trie of conversation openings, to see what conversations share and how much of it could be computed once.

A node is a sequence of first turns, known by its depth and two hashes that
sum up its turns with their places. Identical conversations are collapsed into
one weighted sequence first. Sequences that go on in another one are found by
an anti-join with all proper prefixes; those left are the leaves. Everything
about a node is then an aggregate over the weighted sequences it begins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from venuegrid.llm.common import WORD, join_spread, stored
from venuegrid.operators.running import running

NODE = ["depth", "a", "b"]
PIECE = 512  # ids that are joined to one text before the digest


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn as the node it ends: ``conv_id``, the node, the hashes of its parent, and the words of its text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("h"), F.xxhash64(F.lit(1), text, role).alias("g"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = running(rows, "conv_id", ["turn", "h", "g"], {"depth": (F.sum, F.lit(1))})
    rows = rows.select("conv_id", "depth", "words", F.xxhash64("depth", "h", "g").alias("h"), F.xxhash64("g", "h", "depth").alias("g"))
    rows = running(rows, "conv_id", ["depth"], {"a": (F.bit_xor, F.col("h")), "b": (F.bit_xor, F.col("g"))})
    return stored(rows.select("conv_id", *NODE, F.col("a").bitwiseXOR(F.col("h")).alias("up_a"), F.col("b").bitwiseXOR(F.col("g")).alias("up_b"), "words"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conv_ids in ascending order, joined by commas.

    Ids are sorted and joined in pieces by many tasks; the digest of a node
    then streams over its pieces.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
                if key != node:
                    if node:
                        done.append([*node, digest.hexdigest()])
                    node, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
            yield from rows(done)
        yield from rows([[*node, digest.hexdigest()]] if node else [])

    def rows(done: list) -> Iterator[pa.RecordBatch]:
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "ends_sha256"])

    pieces = ends.groupBy(*NODE, F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select(*NODE, "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(each, "depth bigint, a bigint, b bigint, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node, from the root without turns to the longest conversations.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``.
    ``conversations`` may list all values of ``conv_id`` once, so that those
    without turns count as members of the root. A null role or text counts as
    empty, turns without a number come first, and turns with one number are
    ordered by their hashes. Rows without a conv_id take no part.

    ``conv_id`` is the node's smallest member and ``parent_conv_id`` that of its
    parent; ``n_convs`` counts members, ``n_children`` children, ``n_leaves``
    nodes without children below or at the node. ``saved_tokens`` counts the
    words that need no second pass when members share the work on each node
    below or at this one. ``ends_sha256`` names the conversations that end here.
    """
    rows = prefixes(turns)
    ends = rows.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end")).select("conv_id", "end.*")
    if conversations is not None:
        silent = conversations.select("conv_id").join(ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in NODE]))
    ends = stored(ends)
    sequences = stored(ends.groupBy(*NODE).agg(F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id")))

    # The turns of one conversation for each sequence, and the root for every sequence.
    weights = stored(sequences.select("conv_id", "weight", F.col("depth").alias("turns")))
    roots = weights.select("conv_id", *[F.lit(0).cast("bigint").alias(c) for c in [*NODE, "up_a", "up_b"]], F.lit(0).alias("words"), "weight", "turns")
    path = join_spread(rows, weights.withColumn("rows", F.col("turns")), ["conv_id"], "rows").unionByName(roots)
    path = stored(path)
    leaves = sequences.join(path.filter("depth < turns").select(*NODE).distinct(), NODE, "left_anti")
    leaves = stored(leaves.select("conv_id", (F.col("depth") + 1).alias("rows"), F.lit(True).alias("leaf")))
    path = stored(join_spread(path, leaves, ["conv_id"], "rows", "left"))

    nodes = stored(path.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.max("words").alias("words"),
        F.min(F.when(F.col("leaf"), F.col("conv_id"))).alias("owner"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b")))

    # A node's saving is counted on one leaf's path only, so sums over leaves count it once.
    saving = nodes.select(*NODE, "owner", ((F.col("n_convs") - 1) * F.col("words")).alias("saving"), F.col("n_leaves").alias("rows"))
    down = join_spread(path.filter("leaf").select("conv_id", *NODE), saving, NODE, "rows")
    own = F.when(F.col("owner") == F.col("conv_id"), F.col("saving")).otherwise(0)
    down = running(down.select("conv_id", *NODE, own.alias("own"), (-F.col("depth")).alias("up")), "conv_id", ["up"], {"saved_tokens": (F.sum, F.col("own"))})
    saved = down.groupBy(*NODE).agg(F.sum("saved_tokens").alias("saved_tokens"))

    parent = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    below = nodes.filter("depth > 0").groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"))
    out = stored(nodes.join(saved, NODE).join(below, NODE, "left").join(end_digests(ends), NODE, "left"))
    out = out.withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("bigint")))
    parents = out.select(F.col("depth").alias("up_depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("rows"))
    out = join_spread(out.withColumn("up_depth", F.col("depth") - 1), parents, ["up_depth", "up_a", "up_b"], "rows", "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
