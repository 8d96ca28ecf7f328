"""Streaming jobs: split input, stop, restart from the checkpoint, compare with batch."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from venuegrid.operators.outreach import append_contact_log, outreach_list
from venuegrid.sources.tables import read_table
from venuegrid.streaming.upsert import read_current, upsert

from brute import blocked, counted_results


def _root(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _split(root, table, parts, sort_keys, dest, descending=False):
    """Write the table as ``parts`` files in ``dest``, in sort order; return their paths."""
    t = pq.read_table(f"{root}/{table}.parquet")
    order = "descending" if descending else "ascending"
    t = t.sort_by([(k, order) for k in sort_keys])
    size = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), p)
        paths.append(p)
    return paths


def _arrive(paths, landing, upto):
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            shutil.copy(p, target)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-stream-")


def _expected_listings(root):
    best = {}
    for prof, et, _hood, arrival, res in counted_results(root, ("places", "web", "supermarket", "smart")):
        key_raw = res.get("title") if prof == "places" else res.get("url")
        if prof != "places" and blocked(res.get("url"), prof):
            continue
        k = key_raw.strip() if isinstance(key_raw, str) else ""
        if k and ((prof, et, k) not in best or arrival < best[(prof, et, k)]):
            best[(prof, et, k)] = arrival
    return best


def test_upsert_keeps_one_row_per_key_in_bounded_space(spark, scratch):
    """Many triggers, one of them replayed after a write that was cut short; the newest value of each key stays."""
    path, schema = os.path.join(scratch, "table"), "key int, value int"
    newest = lambda df: df.groupBy("key").agg(F.max("value").alias("value"))
    want = {}
    for trigger in range(6):
        rows = [(k, trigger * 10 + k % 3) for k in range(trigger, 40, trigger + 1)] + [(7, -1)] * 3
        if trigger == 4:  # some of its buckets were replaced before it failed
            upsert(spark.createDataFrame(rows[:5], schema), path, ["key"], newest, trigger, buckets=8)
        upsert(spark.createDataFrame(rows, schema), path, ["key"], newest, trigger, buckets=8)
        for k, v in rows:
            want[k] = max(v, want.get(k, v))
        current = read_current(spark, path, spark.createDataFrame([], schema).schema)
        assert sorted(map(tuple, current.collect())) == sorted(want.items())
    assert spark.read.parquet(path).count() <= 2 * len(want)
    old = {p: os.path.getmtime(p) for p in glob.glob(f"{path}/*/*/*.parquet")}
    upsert(spark.createDataFrame([(7, 999)], schema), path, ["key"], newest, 9, buckets=8)
    assert len(set(old) - set(glob.glob(f"{path}/*/*/*.parquet"))) <= 1
    upsert(spark.createDataFrame([], schema), path, ["key"], newest, 10, buckets=8)
