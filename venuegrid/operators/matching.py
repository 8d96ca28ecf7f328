"""Probable duplicates among directory venues, with weights learned from the venues themselves.

Two entries of one venue agree on most fields, two random venues on almost
none. How often random venues agree is counted over random pairs. How often
entries of one venue agree is learned by expectation maximisation over
candidate pairs: those with similar names in one neighbourhood, or with a
common phone or website and a similar beginning of the name. Each field that
agrees or differs then adds its weight to the odds that a pair is one venue.
Only the counts of each pattern of agreement reach the driver, and the number
of patterns is fixed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from venuegrid.constants import UNKNOWN_HOOD
from venuegrid.functions.contacts import normalize_phone
from venuegrid.functions.urls import url_host
from venuegrid.operators.pair_blocks import pairs_with_alike, pairs_with_equal
from venuegrid.operators.similar_names import plain_name, trigrams
from venuegrid.session import require_checkpoint_dir

#: Levels of agreement of each field; -1 stands for a missing value, which tells nothing.
FIELDS = {"name": 3, "phone": 2, "website": 2, "address": 2, "hood": 2}
Pattern = tuple[int, ...]


def compared_fields(venues: DataFrame) -> DataFrame:
    """``name`` and ``neighborhood`` of each venue, and ``v`` with the values that are compared."""
    host = url_host("website_url")
    letters = F.regexp_replace(F.lower("full_address"), r"[^\p{L}\p{Nd}]", "")
    return venues.select("name", "neighborhood", F.struct(
        plain_name("name").alias("name"), normalize_phone("phone").alias("phone"), F.nullif(host, F.lit("")).alias("website"),
        F.nullif(letters, F.lit("")).alias("address"), F.nullif(F.col("neighborhood"), F.lit(UNKNOWN_HOOD)).alias("hood")).alias("v"))


def agreement(a: Column, b: Column) -> list[Column]:
    """The level of agreement of each field: equal names have 2, names with up to a quarter of other letters 1."""
    far = F.levenshtein(a["name"], b["name"])
    name = F.when(a["name"] == b["name"], 2).when(4 * far <= F.greatest(F.length(a["name"]), F.length(b["name"])), 1).otherwise(0)
    same = lambda field: F.coalesce((a[field] == b[field]).cast("int"), F.lit(-1)).alias(field)
    return [name.alias("name"), *[same(field) for field in list(FIELDS)[1:]]]


def pattern_counts(pairs: DataFrame) -> dict[Pattern, int]:
    """How many ``pairs`` (a, b) have each pattern of agreement."""
    rows = pairs.select(*agreement(F.col("a"), F.col("b"))).groupBy(*FIELDS).count().collect()
    return {tuple(r)[:-1]: r["count"] for r in rows}


def candidate_pairs(venues: DataFrame, least: float, equal: bool = False) -> DataFrame:
    """Pairs of venues worth a comparison, each once, as structs ``a`` and ``b`` of the columns of ``venues``.

    Pairs are made where they are used and never stored, as they can outgrow
    the venues by far. With ``equal``, only those with equal names are made.
    """
    row = F.struct("name", "neighborhood", "v").alias("row")
    start = (F.col("v.name") if equal else F.substring("v.name", 1, 3)).alias("start")
    a, b = F.col("a.v"), F.col("b.v")
    # Venues that share a phone or site but no start of a name are no misspelt copies of each other.
    same = lambda field: F.coalesce((a[field] == b[field]) & (F.substring(a["name"], 1, 3) == F.substring(b["name"], 1, 3)), F.lit(False))
    by_phone, by_site = (pairs_with_equal(venues.select(F.col("v")[field].alias("key"), start, row), ["key", "start"]) for field in ("phone", "website"))
    named = venues.select("neighborhood", start, trigrams("v.name").alias("grams"), row).filter("size(grams) > 0")
    by_name = pairs_with_equal(named.drop("grams"), ["neighborhood", "start"]) if equal else pairs_with_alike(named.drop("start"), ["neighborhood"], least)
    # A pair counts where it is found first.
    return by_phone.unionByName(by_site.filter(~same("phone"))).unionByName(by_name.filter(~same("phone") & ~same("website")))


def random_pairs(venues: DataFrame) -> DataFrame:
    """Each venue with the next one in an order by hash, in even groups."""
    mixed = venues.select("v", F.xxhash64("name", "neighborhood").alias("h"))
    order = Window.partitionBy(F.pmod("h", F.lit(4096))).orderBy("h")
    return mixed.select(F.col("v").alias("a"), F.lead("v").over(order).alias("b")).filter("b is not null")


def shares(counts: dict[Pattern, float], start: float = 0.5) -> list[list[float]]:
    """Per field, the share of pairs at each level among those where it isn't missing, smoothed by ``start`` pairs."""
    out = []
    for i, levels in enumerate(FIELDS.values()):
        held = [start + sum(n for p, n in counts.items() if p[i] == level) for level in range(levels)]
        out.append([h / sum(held) for h in held])
    return out


def match_probabilities(candidates: dict[Pattern, int], random: dict[Pattern, int], n_venues: int, rounds: int = 200) -> dict[Pattern, float]:
    """The probability that a pair with each pattern is one venue.

    All pairs of venues count, those outside ``candidates`` as different ones.
    """
    different = shares(random)
    same = [[0.1 ** (levels - 1 - level) for level in range(levels)] for levels in FIELDS.values()]
    same = [[x / sum(s) for x in s] for s in same]
    all_pairs = max(n_venues * (n_venues - 1) / 2, 1)
    prior = min(1 / max(n_venues, 2), 0.5)
    for _ in range(rounds):
        found = {}
        for p in candidates:
            odds = math.log(prior / (1 - prior)) + sum(math.log(same[i][level] / different[i][level]) for i, level in enumerate(p) if level >= 0)
            found[p] = 1 / (1 + math.exp(-max(min(odds, 500), -500)))
        weighted = {p: candidates[p] * found[p] for p in candidates}
        same = shares(weighted)
        prior = min(max(sum(weighted.values()) / all_pairs, 1e-12), 0.5)
    return found if candidates else {}


def probable_matches(venues: DataFrame, probability: float = 0.9, least: float = 0.5) -> DataFrame:
    """Pairs of directory ``venues`` that are one venue with at least ``probability``.

    ``venues`` has one row per name and neighbourhood. ``least`` is the
    similarity of names from which venues of one neighbourhood are compared.
    The levels tell on which fields a pair agrees (-1: missing on one side).
    """
    require_checkpoint_dir(venues.sparkSession)
    venues = compared_fields(venues).checkpoint()
    pairs = candidate_pairs(venues, least).select(F.col("a.v").alias("a"), F.col("b.v").alias("b"))
    learned = match_probabilities(pattern_counts(pairs), pattern_counts(random_pairs(venues)), venues.count())
    learned = {p: x for p, x in learned.items() if x >= probability}
    schema = ", ".join(f"{f} int" for f in FIELDS) + ", probability double"
    likely = F.broadcast(venues.sparkSession.createDataFrame([(*p, x) for p, x in learned.items()], schema))
    names = ["name_a", "neighborhood_a", "name_b", "neighborhood_b"]
    named = [F.col(side)[c].alias(f"{c}_{side}") for side in ("a", "b") for c in ("name", "neighborhood")]
    out = candidate_pairs(venues, least, equal=all(p[0] == 2 for p in learned)).select(*named, *agreement(F.col("a.v"), F.col("b.v"))).join(likely, list(FIELDS))
    return out.select(*names, "probability", *[F.col(f).alias(f"{f}_level") for f in FIELDS])
