"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Labels tell only which documents are toxic; any other document may be toxic
too. With the share of toxic documents (the class prior) known, the risk on
clean text can be had from the unlabelled text minus the toxic share of it.
That estimate is held at zero or above, which keeps a flexible classifier
from driving it below what any data could give (non-negative
positive-unlabelled learning).

A document is the set of its words and word beginnings. Those that tell toxic
text from clean by the same correction are the classifiers' inputs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.common import read
from venuegrid.llm.training import labelled_sample, remainder

WORD = re.compile(r"\w+")
BEGINNINGS = (4, 5, 6)
BUCKETS = 1 << 20
TOXIC_ROWS = 4000  # most confirmed examples to learn from
UNLABELLED_ROWS = 8000  # most unlabelled texts to learn from
INPUTS = 512
TOXIC_SCORE = 0.7


def word_marks(word: str) -> set[int]:
    """Hashed word and word beginnings."""
    return {crc32(x.encode("utf-8", "replace")) % BUCKETS for x in ("=" + word, *(word[:n] for n in BEGINNINGS if len(word) >= n))}


def text_marks(text: str) -> list[int]:
    out: set[int] = set()
    for word in set(WORD.findall(text.lower())):
        out |= word_marks(word)
    return sorted(out)


def marked(sample: DataFrame) -> pa.Table:
    """``label`` and hashed marks of a bounded sample."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = pa.array([text_marks(t) for t in batch.column("text").to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), marks], ["label", "marks"])

    return sample.select("label", "text").mapInArrow(each, "label int, marks array<int>").toArrow()


class ToxicityModel:
    """Linear classifiers over ``inputs``, averaged."""

    def __init__(self, inputs: np.ndarray, weights: np.ndarray, bias: np.ndarray):
        self.place = {int(m): i for i, m in enumerate(inputs)}
        self.weights, self.bias = weights, bias

    def scorer(self):
        """A function from a text to its score."""
        place, weights, bias = self.place, self.weights, self.bias

        @lru_cache(1 << 18)
        def known(word: str) -> tuple[int, ...]:
            return tuple(place[m] for m in word_marks(word) if m in place)

        def score(text: str) -> float:
            found = {i for hits in map(known, set(WORD.findall(text.lower()))) if hits for i in hits}
            return float(np.mean(1 / (1 + np.exp(-(bias + weights[:, sorted(found)].sum(axis=1))))))

        return score


def fit_nnpu(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4,
             seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier that minimise the non-negative risk, by Adam."""
    w = np.random.default_rng(seed).normal(0, 0.01, toxic.shape[1] + 1)
    ones = lambda x: np.hstack([x, np.ones((len(x), 1), x.dtype)])
    toxic, unlabelled = ones(toxic), ones(unlabelled)
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) for x in (toxic, unlabelled))
        clean_risk = -np.log1p(-u + 1e-12).mean() + prior * np.log1p(-p + 1e-12).mean()
        clean = unlabelled.T @ u / len(u) - prior * (toxic.T @ p) / len(p)
        if clean_risk >= 0:
            slope = prior * (toxic.T @ (p - 1)) / len(p) + clean
        else:  # the estimate has gone below what is possible: step back from it
            slope = -clean
        slope[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None, classifiers: int = 3) -> ToxicityModel:
    """A model from the rows of ``labels`` (doc_id, toxic).

    Only their toxic rows are used as labels of texts. ``prior`` is the share
    of toxic documents; by default, that share among ``labels``. At most
    ``TOXIC_ROWS`` and ``UNLABELLED_ROWS`` texts are learned from. Without any
    toxic example every score is 0.
    """
    if prior is None:
        prior = labels.select(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    toxic = marked(labelled_sample(docs, labels.filter("toxic = 1"), "toxic", TOXIC_ROWS))
    plain = marked(labelled_sample(docs, labels.select("doc_id", F.lit(0).alias("toxic")), "toxic", UNLABELLED_ROWS))
    if not toxic.num_rows or not plain.num_rows or not prior:
        return ToxicityModel(np.zeros(0, int), np.zeros((1, 0)), np.full(1, -30.0))
    prior = min(prior, 0.9)

    def places(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        lists = table["marks"].combine_chunks()
        return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()

    (toxic_row, toxic_mark), (plain_row, plain_mark) = places(toxic), places(plain)
    p = np.bincount(toxic_mark, minlength=BUCKETS) / toxic.num_rows
    u = np.bincount(plain_mark, minlength=BUCKETS) / plain.num_rows
    clean = np.clip((u - prior * p) / (1 - prior), 0, 1)
    spread = np.sqrt((p * (1 - p) + 1 / toxic.num_rows) / toxic.num_rows + (u * (1 - u) + 1 / plain.num_rows) / plain.num_rows)
    inputs = np.sort(np.argsort(-(p - clean) / spread, kind="stable")[:INPUTS])

    def table(rows: int, row: np.ndarray, mark: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(inputs, mark), len(inputs) - 1)
        held = inputs[at] == mark
        out = np.zeros((rows, len(inputs)), np.float32)
        out[row[held], at[held]] = 1
        return out

    x_toxic, x_plain = table(toxic.num_rows, toxic_row, toxic_mark), table(plain.num_rows, plain_row, plain_mark)
    fits = []
    for i in range(classifiers):  # each with its own draw of the unlabelled text
        drawn = np.random.default_rng(i).integers(0, len(x_plain), len(x_plain))
        fits.append(fit_nnpu(x_toxic, x_plain[drawn], prior, seed=i))
    return ToxicityModel(inputs, np.array([w for w, _ in fits]), np.array([b for _, b in fits]))


def toxicity(model: ToxicityModel):
    """A pandas function from a whole text to its score, 0 to 1; a null text counts as empty."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield pd.Series([score(t or "") for t in texts], dtype=float)

    return scores


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = TOXIC_SCORE) -> DataFrame:
    """``docs`` without the rows whose text scores ``limit`` or more."""
    return docs.filter(toxicity(model)(F.col("text").cast("string")) < limit)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; the model never sees labels of the held-out third."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = fit_toxicity(docs, labels.filter(remainder("doc_id", 3) != 1))
    scores = docs.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), toxicity(model)("text").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
