"""Hard negatives: rows of another label that are almost as near to an anchor as its positives.

Scores are inner products of whole numbers, so they are exact. Anchors meet
all rows in blocks, and inside a block a threshold join finds the pairs with
enough score:

- An index holds, for each dimension, the rows with their values. A row's last
  dimensions are left out where their norm is too small to lift any anchor
  over its threshold; a row left out of every dimension is never touched.
- Partial scores are summed over the indexed dimensions. A pair goes on only
  if the norms of the dimensions left out could still lift it over the
  threshold; its score is then completed.
- Thresholds start high and are lowered for the anchors whose windows aren't
  full yet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuegrid.llm.common import stored

BLOCK = 1 << 14  # rows, and anchors, that meet in one task
TILE = 256  # anchors whose scores with a block are held at once
STEP = 8  # dimensions that are left out of the index together
Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def tail_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector from every ``STEP``-th dimension on, the last being 0."""
    squares = np.add.reduceat(np.square(vectors, dtype=np.float64), np.arange(0, vectors.shape[1], STEP), axis=1)
    tails = np.sqrt(np.cumsum(squares[:, ::-1], axis=1))[:, ::-1]
    return np.hstack([tails, np.zeros((len(vectors), 1))])


def score_pairs(anchors: np.ndarray, rows: np.ndarray, floors: np.ndarray) -> Pairs:
    """All pairs (anchor, row, score) whose inner product reaches the anchor's floor."""
    anchor_tails, row_tails = tail_norms(anchors), tail_norms(rows)
    norms = np.maximum(anchor_tails[:, 0], 1e-9)
    reach = np.min(floors / norms) * (1 - 1e-9)
    # Steps of a row that are indexed: those from which on its norm can still reach a floor.
    steps = (row_tails[:, :-1] >= reach).sum(axis=1) if reach > 0 else np.full(len(rows), row_tails.shape[1] - 1)
    order = np.argsort(-steps, kind="stable")
    rows, row_tails, steps = rows[order], row_tails[order], steps[order]
    held = int((steps > 0).sum())
    scores = np.zeros((len(anchors), held), rows.dtype)
    for step in range(steps[0] if held else 0):
        n, dims = int((steps > step).sum()), slice(step * STEP, (step + 1) * STEP)
        scores[:, :n] += anchors[:, dims] @ rows[:n, dims].T
    slack = 0.5 + 1e-9 * anchor_tails[:, 0] * row_tails[:, 0].max(initial=0.0)
    out = []
    for step in np.unique(steps[:held]):
        part = slice(*np.searchsorted(-steps[:held], [-step, -step + 1]))
        most = scores[:, part] + anchor_tails[:, step, None] * row_tails[None, part, step]
        i, j = np.nonzero(most >= (floors - slack)[:, None])
        j += part.start
        score = scores[i, j].astype(np.float64)
        if step * STEP < rows.shape[1]:
            rest = slice(step * STEP, None)
            score += np.einsum("pd,pd->p", anchors[i, rest], rows[j, rest], dtype=np.float64)
        reached = score >= floors[i]
        out.append((i[reached], order[j[reached]], score[reached]))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def best(groups: np.ndarray, pairs: Pairs, ids: np.ndarray, size: int) -> np.ndarray:
    """Places of the first ``size`` pairs of each group: highest score first, then smallest id."""
    order = np.lexsort((ids[pairs[1]], -pairs[2], groups))
    groups = groups[order]
    return order[np.arange(len(order)) - np.searchsorted(groups, groups) < size]


def fill_windows(anchors: np.ndarray, rows: np.ndarray, levels: Iterable[np.ndarray], pick: Callable[[Pairs], tuple[list, np.ndarray]]) -> list:
    """What ``pick`` takes of the pairs over the first of ``levels`` that fills an anchor's windows, or over the last.

    ``pick`` gets the pairs of the anchors still open, and returns columns that
    start with the anchor, and for each anchor whether its windows are full.
    """
    levels, open_, out = list(levels), np.arange(len(anchors)), []
    for last, floors in zip([False] * (len(levels) - 1) + [True], levels):
        i, j, score = score_pairs(anchors[open_], rows, floors[open_])
        columns, full = pick((open_[i], j, score))
        done = full | last
        out.append([c[done[columns[0]]] for c in columns])
        open_ = open_[~done[open_]]
        if not len(open_):
            break
    return [np.concatenate(c) for c in zip(*out)]


def matrix(vectors: pa.ChunkedArray, scale: float, width: int, kind: type) -> np.ndarray:
    """Scaled whole-number vectors, shorter ones filled up with zeros."""
    lengths = np.asarray(vectors.combine_chunks().value_lengths())
    out = np.zeros((len(lengths), width), kind)
    values = np.floor(scale * vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def vectors_of(anchors: pa.Table, rows: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Both tables' vectors, in single precision where that is exact for all their scores."""
    width = max(max(np.asarray(t["vector"].combine_chunks().value_lengths()), default=0) for t in (anchors, rows)) or 1
    a, r = (matrix(t["vector"], scale, width, np.float64) for t in (anchors, rows))
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(r, axis=1).max() < 1 << 24:
        a, r = a.astype(np.float32), r.astype(np.float32)
    return a, r


def positives_in_block(anchors: pa.Table, rows: pa.Table, scale: float, size: int) -> pa.Table:
    """The first ``size`` other rows of each anchor's label in one block."""
    a, r = vectors_of(anchors, rows, scale)
    ids, other = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    label, row_label = anchors["label"].to_numpy(), rows["label"].to_numpy()
    out = [[np.zeros(0, np.int64)] * 3]
    for value in np.unique(label):
        mine, same = np.nonzero(label == value)[0], np.nonzero(row_label == value)[0]
        if not len(same):
            continue
        highest = np.linalg.norm(a[mine], axis=1) * np.linalg.norm(r[same], axis=1).max()
        for tile in np.array_split(np.arange(len(mine)), -(-len(mine) // TILE)):
            def pick(pairs: Pairs) -> tuple[list, np.ndarray]:
                pairs = tuple(c[ids[mine[tile]][pairs[0]] != other[same[pairs[1]]]] for c in pairs)
                first = best(pairs[0], pairs, other[same], size)
                found = [c[first] for c in pairs]
                return found, np.bincount(found[0], minlength=len(tile)) == size

            levels = [highest[tile] * share for share in (0.6, 0.4, 0.25)] + [np.full(len(tile), -np.inf)]
            i, j, score = fill_windows(a[mine[tile]], r[same], levels, pick)
            out.append([ids[mine[tile]][i], other[same][j], score.astype(np.int64)])
    return pa.table([np.concatenate(c) for c in zip(*out)], ["anchor_id", "positive_id", "positive_score"])


def negatives_in_block(anchors: pa.Table, rows: pa.Table, scale: float, size: int, low: int) -> pa.Table:
    """For each positive of each anchor, the first ``size`` rows of other labels in its window in one block."""
    a, r = vectors_of(anchors, rows, scale)
    ids, other = anchors["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
    label, row_label = anchors["label"].to_numpy(), rows["label"].to_numpy()
    counts = np.asarray(anchors["scores"].combine_chunks().value_lengths())
    tops = np.full((len(ids), counts.max()), -1, np.int64)  # a score under 0 has an empty window
    tops[np.arange(tops.shape[1]) < counts[:, None]] = anchors["scores"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    out = [[np.zeros(0, np.int64)] * 4]
    for tile in np.array_split(np.arange(len(ids)), -(-len(ids) // TILE)):
        top = tops[tile]

        def pick(pairs: Pairs) -> tuple[list, np.ndarray]:
            pairs = tuple(c[label[tile][pairs[0]] != row_label[pairs[1]]] for c in pairs)
            found, full = [], np.ones(len(tile), bool)
            for k in range(top.shape[1]):
                limit = top[pairs[0], k]
                inside = (pairs[2] <= limit) & (100 * pairs[2] >= low * limit)
                some = tuple(c[inside] for c in pairs)
                first = best(some[0], some, other, size)
                found.append([*[c[first] for c in some], np.full(len(first), k)])
                full &= (np.bincount(some[0][first], minlength=len(tile)) == size) | (top[:, k] < 0)
            return [np.concatenate(c) for c in zip(*found)], full

        lowest = np.where(top < 0, np.inf, top).min(axis=1)
        levels = [lowest * (300 + low) / 400, lowest * low / 100]
        i, j, score, k = fill_windows(a[tile], r, levels, pick)
        out.append([ids[tile][i], k, other[j], score.astype(np.int64)])
    return pa.table([np.concatenate(c) for c in zip(*out)], ["anchor_id", "slot", "negative_id", "negative_score"])


def in_blocks(anchors: DataFrame, rows: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``run`` over every block of anchors with every block of rows."""
    blocks = lambda n, least=1: max(-(-n // BLOCK), least)
    sizes = {"a": blocks(anchors.count()), "r": blocks(rows.count(), rows.sparkSession.sparkContext.defaultParallelism)}
    every = lambda side: F.explode(F.sequence(F.lit(0), F.lit(sizes[side] - 1))).alias(side)
    own = lambda side: F.pmod(F.xxhash64("vec_id"), F.lit(sizes[side])).cast("int").alias(side)
    left = anchors.select("*", own("a")).select("*", every("r"))
    right = rows.select("*", own("r")).select("*", every("a"))
    empty = pa.table({})

    def meet(a: pa.Table, r: pa.Table) -> pa.Table:
        return run(a, r) if a.num_rows and r.num_rows else empty

    names = [part.split()[0] for part in schema.split(", ")]
    empty = pa.table({name: pa.array([], pa.int64()) for name in names})
    return left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(meet, schema)


def first_rows(df: DataFrame, groups: list[str], score: str, row: str, size: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.desc(score), row)
    return df.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, scale: float = 256.0) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score ``low`` to 100 per cent of the positive.

    ``vectors`` has ``vec_id`` (an integer), ``embedding`` and ``label`` (an
    integer). A component x counts as floor(``scale`` * x), and a score is the
    inner product with the anchor; ties go to the smaller vec_id. An anchor's
    positives are the first other rows of its label. A positive whose window
    holds no row, as one with a score under 0, gives no rows.

    Rows without an id or a label, and vectors with a null or non-finite
    component, take no part, nor do vectors whose scaled norm is above 2^26,
    as their scores could not be exact. Of rows with one vec_id, the one with
    the smallest label and vector counts. Shorter vectors are filled up with
    zeros.
    """
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
    norm = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.abs(x.cast("double")) * scale + 1, F.lit(2.0)))
    rows = vectors.filter(usable).filter("vec_id is not null and label is not null").filter(norm <= 2.0 ** 52)
    rows = rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), is_anchor.alias("anchor"), F.col("label").cast("bigint").alias("label"), F.col("embedding").alias("vector"))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    rows = stored(rows.select("vec_id", "row.*"))
    anchors, rows = rows.filter("anchor").drop("anchor"), rows.drop("anchor")

    near = in_blocks(anchors, rows, lambda a, r: positives_in_block(a, r, scale, positives), "anchor_id bigint, positive_id bigint, positive_score bigint")
    near = stored(first_rows(near, ["anchor_id"], "positive_score", "positive_id", positives).withColumn("slot", F.col("rank") - 1).drop("rank"))
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("slot", "positive_score"))).alias("found"))
    sought = stored(anchors.join(scores.select("vec_id", F.col("found.positive_score").alias("scores")), "vec_id"))
    hard = in_blocks(sought, rows, lambda a, r: negatives_in_block(a, r, scale, negatives, low), "anchor_id bigint, slot bigint, negative_id bigint, negative_score bigint")
    hard = first_rows(hard, ["anchor_id", "slot"], "negative_score", "negative_id", negatives)
    return hard.join(near, ["anchor_id", "slot"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
