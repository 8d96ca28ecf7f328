"""Exports round trips, venue clusters against union-find, and the term model."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from venuegrid.functions.contacts import normalize_phone
from venuegrid.functions.urls import url_host
from venuegrid.operators.clusters import SHARED_HOST_EXCLUDED, venue_identity_clusters
from venuegrid.operators.merge import IDENTITY, load_listing_sources, null_sentinels, union_sources
from venuegrid.operators.term_model import term_validity
from venuegrid.plans.export_jobs import write_by_type_from
from venuegrid.sources import sinks
from venuegrid.sources.tables import read_table

from row_checks import rows_of_df


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up rows with quotes, newlines, commas, padding, leading zeros, nulls and empty text.
    rows = [
        ('say "hi", ok', "0900 000 001", " padded ", "line1\nline2", "ቡና | x"),
        ("", None, "", None, "plain"),
        (None, "007", "\t", "a,b", ""),
        ("\u0001", "null", "NULL", "\\N", "\u0000"),
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    path = tempfile.mkdtemp(prefix="run-csv-")
    sinks.write_csv(df.limit(1), path)
    sinks.write_csv(df, path)
    back = sinks.read_csv(spark, path, df.columns)
    assert rows_of_df(back) == rows_of_df(df)


def test_json_round_trip_keeps_nulls_and_text(spark):
    root = _root("odd")
    df = read_table(spark, root, "market_listings")
    path = tempfile.mkdtemp(prefix="run-json-")
    sinks.write_json(df, path)
    back = sinks.read_json(spark, path, df.schema)
    assert rows_of_df(back) == rows_of_df(df)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"links_on_site":null' in text
    assert "\\u" not in text


def test_write_by_type_replaces_only_rewritten_types(spark):
    root = _root("sf0.01")
    if spark.sparkContext.getCheckpointDir() is None:
        pytest.skip("no checkpoint folder")
    got = write_by_type_from(spark, root)
    places = read_table(spark, root, "place_listings").select(*got.columns)
    want = places.filter((F.col("entity_type") != "cafes") | F.col("name").isNotNull())
    assert rows_of_df(got) == rows_of_df(want)


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for node, phone, host in rows:
        parent.setdefault(node, node)
        keys = []
        if phone is not None:
            keys.append(("p", phone))
        if host is not None and not any(e in host for e in SHARED_HOST_EXCLUDED):
            keys.append(("h", host))
        for k in keys:
            by_key.setdefault(k, []).append(node)
    for members in by_key.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    out = {}
    for members in comps.values():
        smallest = min(members)
        for n in members:
            out[n] = (smallest, len(members))
    return out


@pytest.mark.parametrize("workspace", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, workspace):
    root = _root(workspace)
    cleaned = null_sentinels(union_sources(load_listing_sources(spark, root))).filter(F.col("name").isNotNull())
    got = {
        tuple(r[c] for c in IDENTITY): (r.cluster_id, r.cluster_size)
        for r in venue_identity_clusters(cleaned).collect()
    }
    rows = [
        (tuple(r[c] for c in IDENTITY), r.p, r.h)
        for r in cleaned.select(*IDENTITY, normalize_phone("phone").alias("p"), url_host("website_url").alias("h")).collect()
    ]
    want = {n: ("/".join(str(x) for x in s), size) for n, (s, size) in _union_find_clusters(rows).items()}
    assert got == want
    assert max(size for _, size in got.values()) > 1


def test_term_model_predicts_held_out_replies(spark):
    root = _root("sf0.1")
    terms = read_table(spark, root, "search_terms")
    out = term_validity(terms)
    usable = out.filter("from_model").count()
    assert out.count() == terms.count()
    assert out.filter("predicted").count() == out.count() - usable
    # Hold out every other usable reply: train on the rest, predict the held-out ones.
    from venuegrid.operators.terms import parse_term_replies

    parsed = parse_term_replies(terms).select("term_id", "is_valid", "slug", "from_model")
    held = parsed.filter(F.col("from_model") & (F.col("term_id") % 2 == 0)).select("term_id")
    masked = terms.join(held.withColumn("_held", F.lit(True)), "term_id", "left").withColumn(
        "reply", F.when(F.col("_held").isNull(), F.col("reply"))
    ).drop("_held")
    predicted = term_validity(masked).join(held, "term_id").select("term_id", F.col("is_valid").alias("p"), F.col("slug").alias("ps"))
    truth = parsed.join(held, "term_id")
    joined = predicted.join(truth, "term_id").collect()
    assert joined
    accuracy = sum(r.p == r.is_valid for r in joined) / len(joined)
    slug_accuracy = sum(r.ps == r.slug for r in joined if r.is_valid) / max(1, sum(r.is_valid for r in joined))
    assert accuracy >= 0.9
    assert slug_accuracy >= 0.8


def test_term_model_works_after_metrics_were_observed(spark):
    spark.range(1).observe(Observation(), F.count(F.lit(1)).alias("n")).count()
    out = term_validity(read_table(spark, _root("sf0.01"), "search_terms")).collect()
    assert out and all(0 <= r.p_valid <= 1 for r in out)
