"""Quality scores from an additive model of text statistics with pairwise interactions.

Each whole text is reduced to a few statistics. The model is a sum of lookup
tables, one per statistic and one per chosen pair, so its reasons can be read
off. The tables are learned by boosting in cycles: statistic after statistic
gets a tree of a few leaves, fitted to what the sum still gets wrong, and the
tree's leaves are added to that statistic's table. Then the pairs whose
quadrants explain most of the rest are boosted alike. A score is found by
binning the statistics and adding up table cells.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.llm.common import read
from venuegrid.llm.training import labelled_sample, remainder

STATISTICS = (
    "log_bytes", "word_length", "capitals", "digits", "symbols", "stops", "marks", "bars", "line_ends", "beyond_ascii",
    "word_variety", "top_word", "repeated_neighbours", "line_length", "repeated_lines",
)
LABELLED_ROWS = 20000  # most labelled texts to learn from
BINS = 32

_CLASSES = {"capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#$%&*+/<=>@\\^_`~", "stops": b".,;:", "marks": b"!?", "bars": b"|",
            "line_ends": b"\n", "beyond_ascii": bytes(range(128, 256))}
_MEMBERS = np.array([[b in members for b in range(256)] for members in _CLASSES.values()], float).T


def text_statistics(text: str) -> list[float]:
    """The values of ``STATISTICS``; all are 0 for an empty text."""
    raw = text.encode("utf-8", "replace")
    if not raw:
        return [0.0] * len(STATISTICS)
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _MEMBERS / len(raw)
    words, lines = raw.split(), raw.split(b"\n")
    n, counts = max(len(words), 1), Counter(words)
    return [
        np.log(len(raw)), len(raw) / n, *shares,
        np.log1p(len(counts)) / np.log1p(n), max(counts.values(), default=0) / n, sum(map(eq, words, words[1:])) / n,
        np.log(len(raw) / len(lines) + 1), 1 - len(set(lines)) / len(lines),
    ]


def _statistics(docs: DataFrame, keep: str, kind: str, then=None) -> DataFrame:
    """Column ``keep`` with ``stats``, or with what ``then`` makes of a batch's statistics as ``score``."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = np.array([text_statistics(t or "") for t in batch.column("text").to_pylist()]).reshape(-1, len(STATISTICS))
            out = pa.array(then(stats), pa.float64()) if then else pa.array(stats.tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(keep), out], [keep, "score" if then else "stats"])

    return docs.select(keep, F.col("text").cast("string").alias("text")).mapInArrow(each, f"{keep} {kind}, {'score double' if then else 'stats array<double>'}")


def _leaf(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope / (weight + 1.0)


def _gain(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return slope**2 / (weight + 1.0)


def small_tree(slope: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Leaf value per bin of a tree over one statistic, grown by the cut that gains most."""
    s, w = np.concatenate(([0], np.cumsum(slope))), np.concatenate(([0], np.cumsum(weight)))
    spans = [(0, len(slope))]
    while len(spans) < leaves:
        best = (1e-9, None, None)
        for a, b in spans:
            cut = np.arange(a + 1, b)
            if len(cut):
                gain = _gain(s[cut] - s[a], w[cut] - w[a]) + _gain(s[b] - s[cut], w[b] - w[cut]) - _gain(s[b] - s[a], w[b] - w[a])
                if (i := int(gain.argmax())) is not None and gain[i] > best[0]:
                    best = (gain[i], (a, b), int(cut[i]))
        if best[1] is None:
            break
        spans.remove(best[1])
        spans += [(best[1][0], best[2]), (best[2], best[1][1])]
    out = np.zeros(len(slope))
    for a, b in spans:
        out[a:b] = _leaf(s[b] - s[a], w[b] - w[a])
    return out


def quadrant_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and cell values of the tree over two statistics that cuts each once."""
    s, w = slope.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quarter = lambda t: (t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1], t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1])
    parts = list(zip(quarter(s), quarter(w)))
    gain = sum(_gain(a, b) for a, b in parts)
    i, j = np.unravel_index(int(gain.argmax()), gain.shape)
    out = np.empty(slope.shape)
    values = [_leaf(a[i, j], b[i, j]) for a, b in parts]
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = values
    return float(gain[i, j]), out


class QualityModel:
    """``edges`` bin the statistics; ``single`` and ``pairs`` hold their tables."""

    def __init__(self, edges: list[np.ndarray], start: float):
        self.edges, self.start = edges, start
        self.single = np.zeros((len(edges), BINS))
        self.pairs: dict[tuple[int, int], np.ndarray] = {}

    def bins(self, stats: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, stats[:, i], side="right") for i, e in enumerate(self.edges)])

    def total(self, bins: np.ndarray) -> np.ndarray:
        out = self.start + self.single[np.arange(len(self.edges)), bins].sum(axis=1)
        for (i, j), table in self.pairs.items():
            out += table[bins[:, i], bins[:, j]]
        return out

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.total(self.bins(stats))))


def fit_tables(stats: np.ndarray, label: np.ndarray, cycles: int = 150, pairs: int = 5, rate: float = 0.1) -> QualityModel:
    """The model of ``label`` (0 or 1) by ``stats``, a row per text."""
    base = np.clip(label.mean(), 1e-3, 1 - 1e-3) if len(label) else 0.5
    cuts = np.linspace(0, 1, BINS + 1)[1:-1]
    edges = [np.unique(np.quantile(c, cuts)) if len(label) else np.zeros(0) for c in stats.T]
    model = QualityModel(edges, float(np.log(base / (1 - base))))
    if label.min(initial=1) == label.max(initial=0):
        return model
    bins = model.bins(stats)
    total = model.total(bins)

    def sums(cells: np.ndarray, shape: int | tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        n = int(np.prod(shape))
        return np.bincount(cells, label - p, n).reshape(shape), np.bincount(cells, p * (1 - p), n).reshape(shape)

    for _ in range(cycles):
        for i in range(len(edges)):
            step = rate * small_tree(*sums(bins[:, i], BINS))
            model.single[i] += step
            total += step[bins[:, i]]
    cells = {(i, j): bins[:, i] * BINS + bins[:, j] for i in range(len(edges)) for j in range(i)}
    gains = {pair: quadrant_tree(*sums(c, (BINS, BINS)))[0] for pair, c in cells.items()}
    chosen = sorted(gains, key=lambda pair: (-gains[pair], pair))[:pairs]
    model.pairs = {pair: np.zeros((BINS, BINS)) for pair in chosen}
    for _ in range(cycles // 2):
        for pair in chosen:
            step = rate * quadrant_tree(*sums(cells[pair], (BINS, BINS)))[1]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from at most ``LABELLED_ROWS`` rows of ``labels`` (doc_id, quality).

    Where all labels are equal, or there are none, every text gets their mean
    (or 0.5) as its score.
    """
    rows = _statistics(labelled_sample(docs, labels, "quality", LABELLED_ROWS), "label", "int").toArrow()
    stats = rows["stats"].combine_chunks().flatten().to_numpy().reshape(-1, len(STATISTICS))
    return fit_tables(stats, rows["label"].to_numpy())


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each whole text; a null text counts as empty."""
    return _statistics(docs, "doc_id", docs.schema["doc_id"].dataType.simpleString(), model.scores)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality; the model never sees labels of the held-out quarter."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    scores = quality_scores(docs, fit_quality(docs, labels.filter(remainder("doc_id", 4) != 2)))
    return scores.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
