"""Comparing all rows of a group with each other, in blocks of bounded size.

A group of any size is split into blocks, and each two blocks meet in a task of
their own. Only the rows are shuffled, never their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

BITS = 256  # of the marks by which most pairs of names are told apart
PAIRS = 20_000  # about as many pairs leave a comparison at once


def in_blocks(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """``rows`` once for each two blocks (``i``, ``j``) of their group that they take part in, with their own ``block``.

    Blocks have about ``size`` rows. Rows are told apart by ``row``. Those
    alone in their group are left out, as are those with a null key.
    """
    blocks = F.ceil(F.col("held") / size)
    held = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("held")).filter("held > 1").select(*keys, blocks.alias("blocks"))
    placed = rows.join(held, keys).withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    # Small rows make many pairs, so the number of tasks follows the cores and not the bytes.
    tasks = 8 * rows.sparkSession.sparkContext.defaultParallelism
    return met.select(*rows.columns, "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).repartition(tasks, *keys, "i", "j")


def pairs_with_equal(rows: DataFrame, keys: list[str], size: int = 2000) -> DataFrame:
    """Each two of ``rows`` that agree in all ``keys``, once, the smaller as ``a`` and the other as ``b``."""
    met = in_blocks(rows, keys, size)
    one = met.withColumnsRenamed({"row": "a", "block": "block_a"})
    other = met.withColumnsRenamed({"row": "b", "block": "block_b"})
    return one.join(other, [*keys, "i", "j"]).filter("a < b and (i = j or block_a <> block_b)").select("a", "b")


def alike_sets(sets: pa.ListArray, block: np.ndarray, apart: bool, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of each two ``sets`` with a similarity of at least ``least``; those of one block are left out if ``apart``.

    Every two sets are compared by marks of a few bits. Bits that differ are
    at most as many as elements that do, so no pair is lost; the rest are
    compared by their elements.
    """
    size = np.diff(sets.offsets.to_numpy())
    order = np.argsort(size, kind="stable")
    order = order[size[order] > 0]
    sets, size, block = sets.take(pa.array(order)), size[order], block[order]
    _, codes = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    start = np.cumsum(size) - size
    bits = np.zeros((len(size), BITS), bool)
    bits[np.repeat(np.arange(len(size)), size), codes % BITS] = True
    marks = np.ascontiguousarray(np.packbits(bits, axis=1).view(np.uint64).T)
    held = np.zeros(codes.max(initial=0) + 1, bool)
    for x in range(len(size)):
        end = np.searchsorted(size, size[x] / least + 1e-9, "right")
        near = slice(x + 1, end)
        differ = sum(np.bitwise_count(m[near] ^ m[x]).astype(np.uint16) for m in marks)
        fits = differ * (1 + least) <= (size[near] + size[x]) * (1 - least) + 1e-9
        y = x + 1 + np.flatnonzero(fits & (block[near] != block[x]) if apart else fits)
        if len(y):
            own = codes[start[x] : start[x] + size[x]]
            held[own] = True
            column = np.arange(size[y].max())
            there = column < size[y, None]
            common = (held[codes[np.minimum(start[y, None] + column, len(codes) - 1)]] & there).sum(1)
            held[own] = False
            y = y[common / (size[x] + size[y] - common) >= least]
            yield np.full(len(y), order[x]), order[y]


def pairs_with_alike(rows: DataFrame, keys: list[str], least: float, size: int = 8000) -> DataFrame:
    """Each two of ``rows`` that agree in all ``keys`` and whose sets ``grams`` are alike, once, the smaller as ``a``.

    Alike means that elements in both sets are at least ``least`` of those in either.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        values, grams = table["row"].chunk(0), table["grams"].chunk(0)
        found, n = [], 0

        def pairs() -> pa.RecordBatch:
            a, b = (pa.array(np.concatenate(side)) for side in zip(*found))
            return pa.RecordBatch.from_arrays([values.take(a), values.take(b)], ["a", "b"])

        apart = table["i"][0] != table["j"][0]
        for pair in alike_sets(grams, table["block"].to_numpy(), apart, least):
            found.append(pair)
            n += len(pair[0])
            if n >= PAIRS:
                yield pairs()
                found, n = [], 0
        if n:
            yield pairs()

    schema = StructType([StructField(side, rows.schema["row"].dataType) for side in ("a", "b")])
    met = in_blocks(rows, keys, size).groupBy(*keys, "i", "j").applyInArrow(compare, schema)
    return met.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
