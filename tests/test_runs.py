"""Collector runs that stop, go on and follow one another."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from venuegrid.constants import ARRIVAL
from venuegrid.operators.terms import resolve_term
from venuegrid.plans import runs
from venuegrid.sources.tables import read_table

from row_checks import rows_of_df


class Stop(Exception):
    pass


@pytest.fixture
def out():
    return tempfile.mkdtemp(prefix="run-collector-")


def written(spark, out, c):
    return rows_of_df(spark.read.parquet(f"{out}/{c.stored_table}/{c.profile}").select(*c.columns, *ARRIVAL))


def test_typed_terms_are_checked_before_collecting(spark, tiny, out):
    # Made-up replies of the term-correcting model.
    reply = lambda text: '{"candidates": [{"content": {"parts": [{"text": %s}]}}]}' % __import__("json").dumps(text)
    terms = spark.createDataFrame(
        [(1, "Cofee shops", reply('{"label": "coffee", "slug": "coffee"}'), "2026-01-01"), (2, " COFEE shops", reply('{"label": "coffee shops", "slug": "coffee_shops"}'), "2026-01-02"),
         (3, "asdf", reply('{"label": "asdf", "slug": "asdf", "is_valid": false, "message": "no such venue"}'), "2026-01-01")],
        "term_id long, raw_input string, reply string, requested_at string").withColumn("requested_at", F.col("requested_at").cast("timestamp"))
    assert resolve_term(terms, "cofee shops ") == ("coffee_shops", "coffee shops")
    assert resolve_term(terms, "Juice & Tea!") == ("juice_tea", "juice & tea!")
    with pytest.raises(ValueError, match="no such venue"):
        resolve_term(terms, "ASDF")
    with pytest.raises(ValueError):
        runs.run_term_collector(spark, tiny, " !? ", out, "none")
    import os
    assert os.listdir(out) == []
