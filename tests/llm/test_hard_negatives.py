"""Hard negatives against a full scan, over vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from venuegrid.llm import hard_negatives as H

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, rank int"


def brute_negatives(rows: list[tuple], every: int) -> set[tuple]:
    dot = lambda x, y: sum(math.floor(256 * a) * math.floor(256 * b) for a, b in zip(x, y))
    out = set()
    for anchor, vector, label in rows:
        if anchor % every:
            continue
        scored = sorted((-dot(vector, v), i, l) for i, v, l in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            found = [s for s in scored if s[2] != label and -80 * p <= -100 * s[0] <= -100 * p][:5]
            out |= {(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(found)}
    return out


def test_hard_negatives(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    vector = lambda i: [float(x) for x in np.float32((centres[i % 6] + rng.normal(size=12)) / 4)]
    rows = [(i, vector(i), int(i % 6 if rng.random() < 0.8 else rng.integers(9))) for i in range(500)]
    common = vector(3)
    rows += [(1000 + i, common, i % 2) for i in range(300)]  # one vector under two labels
    rows += [(2000, [0.0] * 12, 1), (2010, [0.5], 2), (2020, [], 3), (2030, vector(1), 77)]
    odd = [(None, common, 1), (3000, None, 1), (3010, common, None), (3020, [1.0, None], 1), (3030, [math.nan], 1), (3040, [math.inf], 1), (3050, [1e30], 1)]
    table = spark.createDataFrame([(*r, "x", 0) for r in rows + odd + rows[:50]], SCHEMA).repartition(4)
    got = [tuple(r) for r in H.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    want = brute_negatives(rows, 10)
    assert len(want) > 1000 and len(got) == len(want) and set(got) == want


def test_no_vectors(spark):
    assert H.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


@pytest.mark.parametrize("floor", [-np.inf, -50, 0, 2000, 9000, np.inf])
def test_pairs_over_a_floor(floor):
    """The index with left-out dimensions loses no pair, whatever the threshold."""
    rng = np.random.default_rng(2)
    anchors, rows = (np.floor(rng.normal(size=(n, 21)) * 30 * rng.random((n, 1))) for n in (40, 700))
    floors = np.full(40, float(floor))
    scores = anchors @ rows.T
    i, j, score = H.score_pairs(anchors, rows, floors)
    assert set(zip(i, j)) == set(zip(*np.nonzero(scores >= floor)))
    assert (score == scores[i, j]).all()
