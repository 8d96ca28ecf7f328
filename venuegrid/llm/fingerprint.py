"""Document fingerprints from closed syncmers.

A text is cut into units of up to three characters within words. Of each run
of ``RUN`` units, the run is an anchor when its smallest unit (by hash) is its
first or last one. Whether a run is an anchor depends on nothing outside it,
so two texts that share a passage share the passage's anchors, wherever the
passage stands. All anchors with their places are the fingerprint, and two
fingerprints tell what share of their anchors the texts have in common.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = r"[^\x20\x09-\x0D]{1,3}"
RUN = 6


def with_anchors(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with ``out``: the anchors of column ``text``, an array of their places (in units) and hashes.

    A text with fewer than ``RUN`` units has one anchor, of all its units; one
    without any, as a null, has none.
    """
    units = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(UNIT), F.lit(0))
    df = df.withColumn("_units", F.transform(units, lambda u: F.xxhash64(u)))
    unit = lambda i, j: F.get("_units", i + j)
    inner = lambda i: F.least(*[unit(i, j) for j in range(1, RUN - 1)])
    edge = lambda i: F.least(unit(i, 0), unit(i, RUN - 1))
    places = F.filter(F.sequence(F.lit(0), F.size("_units") - RUN), lambda i: edge(i) <= inner(i))
    anchors = F.transform(places, lambda i: F.struct(i.alias("place"), F.xxhash64(*[unit(i, j) for j in range(RUN)]).alias("hash")))
    whole = reduce(lambda a, b: F.xxhash64(a, b), [F.coalesce(F.get("_units", F.lit(j)), F.lit(0)) for j in range(RUN)])
    short = F.array(F.struct(F.lit(0).alias("place"), whole.alias("hash")))
    anchors = F.when(F.size("_units") >= RUN, anchors).when(F.size("_units") > 0, short).otherwise(F.slice(short, 1, 0))
    return df.withColumn(out, anchors).drop("_units")


def likeness(a: Column, b: Column) -> Column:
    """Twice the different anchor hashes in common over those of both texts, from all anchors; 1 for two texts without any."""
    a, b = a["hash"], b["hash"]
    common = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(2 * common / (F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))))


def anchor_text(anchors: Column) -> Column:
    """All anchors as text: place and hash of each, in hexadecimal."""
    return F.array_join(F.transform(anchors, lambda x: F.concat(F.lower(F.hex(x["place"])), F.lit(":"), F.lower(F.hex(x["hash"])))), " ")
