"""Classifiers: held-out accuracy on stored documents, and odd input."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from venuegrid.llm.common import read
from venuegrid.llm.quality import document_quality, fit_quality, fit_tables, quality_scores, text_statistics
from venuegrid.llm.toxicity import document_toxicity, drop_toxic, fit_nnpu, fit_toxicity, toxicity
from venuegrid.llm.url_filter import ALLOWED, BLOCKED, every, fit_urls, held_out_kinds, judge_urls, split_label, url_score


@pytest.fixture(scope="module")
def larger():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.mark.parametrize("query,label", [(document_quality, "quality"), (document_toxicity, "toxic")])
def test_held_out_accuracy(spark, larger, query, label):
    labels = spark.read.parquet(f"{larger}/labels.parquet")
    scores = query(spark, larger)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    held = scores.filter("held_out").join(labels, "doc_id").select("score", "predicted", label).toPandas()
    assert held.score.between(0, 1).all()
    assert (held.predicted == held[label]).mean() > 0.97
    assert held.predicted[held[label] == 1].mean() > 0.85


def test_interactions_are_learned():
    """A label that only two statistics together tell."""
    x = np.random.default_rng(1).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(int)
    model = fit_tables(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_unlabelled_positives_do_not_count_as_negatives():
    """A third of the unlabelled rows are positive; with the prior, their scores stay high."""
    rng = np.random.default_rng(2)
    positive = lambda n: np.column_stack([np.ones(n), rng.random(n) < 0.5]).astype(np.float32)
    negative = np.column_stack([np.zeros(2000), rng.random(2000) < 0.5]).astype(np.float32)
    w, b = fit_nnpu(positive(500), np.vstack([positive(1000), negative]), 1 / 3)
    score = lambda x: 1 / (1 + np.exp(-(x @ w + b)))
    assert score(positive(10)).min() > 0.8 and score(negative[:10]).max() < 0.2


def test_models_without_usable_labels(spark, make_docs, odd_rows):
    docs = make_docs(odd_rows + [(None, None, None)])
    none = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    alike = spark.createDataFrame([(0, 1, 0), (3, 1, 0), (None, 0, 1)], "doc_id bigint, quality int, toxic int")
    assert {r.score for r in quality_scores(docs, fit_quality(docs, none)).collect()} == {0.5}
    assert min(r.score for r in quality_scores(docs, fit_quality(docs, alike)).collect()) > 0.9
    for labels in (none, alike):
        kept = drop_toxic(docs, fit_toxicity(docs, labels))
        assert kept.columns == docs.columns and kept.count() == len(odd_rows) + 1
    assert docs.limit(0).select(toxicity(fit_toxicity(docs, none))("text")).count() == 0
    assert len(text_statistics(" \n")) == len(text_statistics(""))


def test_url_rules_and_parts(spark):
    urls = {
        "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/", "example.org/es/", "block"), "x://example.org/en/12#t": ("example.org", "/en/1", "example.org/en/1", "block"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://example.org": ("example.org", "", None, None),
        "http://a.com/de/://b.org/": ("a.com", "/de/", "com/de/", "block"), "no scheme.org/es/": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None),
        "http://poker-jackpots.example.net/en/": ("poker-jackpots.example.net", "/en/", None, "block"), "http://museum.example.net/en/": ("museum.example.net", "/en/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(got) == len(urls)
    for i, (host, path, rule, verdict) in enumerate(urls.values()):
        assert (got[i].host, got[i].rule) == (host, rule) and got[i].path.startswith(path)
        assert got[i].verdict in ("allow", "block") and (verdict is None or got[i].verdict == verdict)
    assert judge_urls(pages.limit(0)).count() == 0


def test_url_classifier():
    """It knows its own URLs, and those of hosts that it hasn't seen better than by chance."""
    weights, folds = fit_urls(), 10
    blocked, allowed = every(BLOCKED), every(ALLOWED)
    assert min(url_score(weights, *split_label(u)) for u in blocked) > 0.5 > max(url_score(weights, *split_label(u)) for u in allowed)
    unseen = {True: [], False: []}
    for fold in range(folds):
        weights = fit_urls(*[[u for i, u in enumerate(urls) if i % folds != fold] for urls in (blocked, allowed)])
        for bad, urls in ((True, blocked), (False, allowed)):
            unseen[bad] += [url_score(weights, *split_label(u)) >= 0.5 for u in urls[fold::folds]]
    assert np.mean(unseen[True]) > 0.5 and np.mean(unseen[False]) < 0.25
    assert set(held_out_kinds()) == {*BLOCKED, *ALLOWED}


def test_blocked_urls_share_no_word_with_stored_pages(spark, sf001):
    """So verdicts on those pages say something about the classifier."""
    hosts = [r.host for r in judge_urls(read(spark, sf001, "pages")).select("host").distinct().collect()]
    words = lambda names: {w for name in names for w in re.split("[^a-z]+", name.partition(".example")[0]) if len(w) > 2}
    assert hosts and not words(u.partition("/")[0] for u in every(BLOCKED)) & words(hosts)
