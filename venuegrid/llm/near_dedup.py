"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint is cut into segments that form a ring. If two fingerprints
differ in at most ``max_bits`` bits, some segment starts a chain whose first
n segments hold no more than n/segments of those differences, for every n.
So the chain's first segments are equal, and in the segments after them, up to
the second allowed difference, one half is equal too. Both together are the key
candidates are found by: 40 bits for two differing bits, so only fingerprints
that are alike meet under one, however many there are in all. The longer
chains have budgets that most candidates break before their full distance is
taken.

Fingerprints under one key can still be very many: the near copies of one text.
Pairing them would take the square of their number. Up to ``PAIRED`` are
paired. The others are linked by the values at one bit's distance: two
fingerprints within two bits share such a value, and each has 65 of them.
Either way finds every link.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from venuegrid.llm.common import join_spread, keep_one, read, stored, text_mark
from venuegrid.operators.components import component_stars

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
BLOCK = 1 << 16  # shingles whose bits are counted at once
PAIRED = 64


def simhash(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash: a bit is set when more than half the shingles' XXH64 (seed 42) have it set."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle, 0)
    spans = list(zip(starts[: last + 1].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(spans), BLOCK):
        hashes = b"".join(map(xxh64_digest, [joined[a:b] for a, b in spans[i : i + BLOCK]], repeat(42)))
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``mark`` of the text and its SimHash ``print``; a text without words has 0."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((simhash(t, shingle) for t in batch.column("text").to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("mark"), prints], ["doc_id", "mark", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_mark(F.col("text")).alias("mark"), F.col("text").cast("string").alias("text")).mapInArrow(
        each, f"doc_id {kind}, mark bigint, print bigint")


def turned(c: Column, bits: Column) -> Column:
    """``c`` rotated left."""
    return F.call_function("shiftleft", c, bits).bitwiseOR(F.call_function("shiftrightunsigned", c, 64 - bits))


def key_masks(max_bits: int, segments: int) -> list[int]:
    """Signed masks of the bits by which a chain finds its candidates; two near chains are equal under one of them.

    The first segments have no room for a difference. Those after them have
    room for one, so it leaves their first or their second half equal.
    """
    width = 64 // segments
    equal, single = (width * max(n for n in range(segments + 1) if n * max_bits // segments <= room) for room in (0, 1))
    middle = (equal + single) // 2
    ones = lambda start, end: (1 << 64 - start) - (1 << 64 - end)
    masks = {ones(0, middle), ones(0, equal) | ones(middle, single)}
    return sorted(m - (1 << 64) if m >> 63 else m for m in masks)


def chain_keys(prints: DataFrame, max_bits: int, segments: int) -> DataFrame:
    """A row for each place a chain may start at and each mask: the fingerprint turned to it, and its ``bits`` under the mask."""
    keys = [F.struct(F.lit(i * 64 // segments).alias("start"), F.lit(m).cast("bigint").alias("mask"))
            for i in range(segments) for m in key_masks(max_bits, segments)]
    starts = prints.select("first", "print", F.inline(F.array(*keys)))
    chains = starts.select("first", "start", "mask", turned(F.col("print"), F.col("start")).alias("chain"))
    return chains.withColumn("bits", F.col("chain").bitwiseAND(F.col("mask")))


def within_budgets(apart: Column, max_bits: int, segments: int) -> Column:
    """Whether the chain with the differences ``apart`` keeps each of its budgets, the last being the full distance."""
    # Of the chains with one budget, the longest says it all.
    longest = {n * max_bits // segments: n for n in range(1, segments + 1)}
    out = F.lit(True)
    for budget, n in longest.items():
        out = out & (F.bit_count(F.shiftrightunsigned(apart, 64 - n * (64 // segments))) <= budget)
    return out


def print_links(prints: DataFrame, max_bits: int = 2, segments: int = 8) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` bits, by their ``first`` document.

    ``prints`` has distinct fingerprints. Not every near pair has a link of
    its own, but every near pair is connected.
    """
    if not 0 <= max_bits <= 2 or 64 % segments:
        raise ValueError("max_bits must be 0 to 2, and segments divide 64")
    keyed = chain_keys(prints, max_bits, segments)
    key = ["start", "mask", "bits"]
    held = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    keyed = stored(keyed.join(held, key))
    few = keyed.filter(F.col("held") <= PAIRED)
    other = few.select(*key, F.col("chain").alias("chain2"), F.col("first").alias("first2"))
    near = within_budgets(F.col("chain").bitwiseXOR(F.col("chain2")), max_bits, segments)
    pairs = few.join(other, key).filter((F.col("first") < F.col("first2")) & near)
    pairs = pairs.select(F.col("first").alias("a"), F.col("first2").alias("b"))

    many = keyed.filter(F.col("held") > PAIRED).select(turned(F.col("chain"), 64 - F.col("start")).alias("print"), "first").distinct()
    flips = F.array(F.lit(0).cast("bigint"), *[F.shiftleft(F.lit(1).cast("bigint"), i) for i in range(64)])
    # Fingerprints one bit apart must not meet over a value between them when only one bit may differ.
    around = many.select("print", "first", F.explode(flips).alias("flip"))
    around = around.select("first", F.col("print").bitwiseXOR(F.col("flip")).alias("value"), (F.col("flip") == 0).alias("own"))
    hubs = around.groupBy("value").agg(F.min("first").alias("a"), F.min(F.when(F.col("own"), F.col("first"))).alias("centre"), F.count(F.lit(1)).alias("n"))
    hub = F.col("a") if max_bits == 2 else F.col("centre")
    hubs = hubs.filter("n > 1").select("value", hub.alias("a")).filter("a is not null")
    around = around if max_bits else around.filter("own")
    return pairs.unionByName(around.join(hubs, "value").filter("a <> first").select("a", F.col("first").alias("b")))


def near_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, segments: int = 8) -> DataFrame:
    """``doc_id``, ``mark``, ``print`` and ``component_id``: the smallest doc_id reachable over near fingerprints.

    Documents without words have fingerprint 0 and are linked like any other.
    A document without a doc_id gets the component of its fingerprint; when no
    document with that fingerprint has one, its component is null.
    """
    prints = stored(fingerprints(docs, shingle))
    firsts = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")))
    stars = component_stars(print_links(firsts.filter("first is not null").drop("rows"), max_bits, segments))
    firsts = firsts.join(stars, firsts["first"] == stars["node"], "left")
    firsts = stored(firsts.select("print", F.coalesce("component", "first").alias("component_id"), "rows"))
    return join_spread(prints, firsts, ["print"], "rows").select("doc_id", "mark", "print", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest doc_id.

    Of a row that is repeated whole, one stays. Rows without a doc_id stay, and
    so do different texts that share the smallest doc_id.
    """
    return keep_one(docs, near_groups(docs, shingle, max_bits).select("doc_id", "mark", (F.col("doc_id") == F.col("component_id")).alias("kept")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and group of near-duplicates."""
    groups = near_groups(read(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
