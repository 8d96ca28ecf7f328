"""Directory venues of one neighbourhood whose names are almost the same.

Names are compared by the trigrams of their letters and digits. Two sets of
trigrams with a similarity of at least ``least`` share one of the rarest few
trigrams of each, so only those are joined on: a common trigram such as that
of "cafe" is rarely among them. Each name takes its trigrams along into that
join, which keeps only the pairs that are alike, so nothing is stored or
shuffled for the many pairs that merely share a trigram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.session import require_checkpoint_dir


def plain_name(name: Column | str) -> Column:
    """Lower-cased letters and digits of the text before the first '|'."""
    return F.regexp_replace(F.lower(F.substring_index(name, "|", 1)), r"[^\p{L}\p{Nd}]", "")


def trigrams(text: Column | str) -> Column:
    """Hashes of the distinct runs of three characters of a text; none for a shorter one."""
    text = F.col(text) if isinstance(text, str) else text
    runs = F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.xxhash64(F.substring(text, i, F.lit(3))))
    return F.when(F.length(text) >= 3, F.array_distinct(runs)).otherwise(F.array().cast("array<bigint>"))


def similarity(a: Column, b: Column) -> Column:
    """Trigrams in both ``a`` and ``b`` by trigrams in either; null when both have none."""
    common = F.size(F.array_intersect(a, b))
    return F.try_divide(common, F.size(a) + F.size(b) - common)


def alike_pairs(venues: DataFrame, least: float) -> DataFrame:
    """Pairs ``a``, ``b`` of rows of ``venues`` in one neighbourhood with their ``similarity``, each once, the smaller name as ``a``.

    ``venues`` is stored and has ``name``, ``neighborhood``, ``grams`` (the
    name's trigrams) and any columns that the pairs need.
    """
    each = venues.select("neighborhood", F.explode("grams").alias("gram"))
    held = each.groupBy("neighborhood", "gram").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    # Trigrams that no other name has take places among the rarest but find nothing.
    ranked = venues.select("neighborhood", "name", F.explode("grams").alias("gram")).join(held, ["neighborhood", "gram"], "left").groupBy("neighborhood", "name").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("held", F.lit(1)).alias("held"), "gram"))).alias("ranked"))
    n = F.size("ranked")
    first = F.slice("ranked", 1, n - F.ceil(n * least - 1e-9).cast("int") + 1)
    first = F.transform(F.filter(first, lambda g: g["held"] > 1), lambda g: g["gram"])
    rows = venues.join(ranked.select("neighborhood", "name", first.alias("first")), ["neighborhood", "name"])
    # Small rows make many pairs, so the number of tasks follows the cores and not the bytes.
    tasks = 8 * venues.sparkSession.sparkContext.defaultParallelism
    keys = rows.select("neighborhood", F.explode("first").alias("gram"), "first", F.struct(*venues.columns).alias("row")).repartition(tasks, "neighborhood", "gram")
    a, b = keys.alias("x"), keys.alias("y")
    one, other = F.col("x.row"), F.col("y.row")
    sizes = F.size(one["grams"]), F.size(other["grams"])
    same = (F.col("x.neighborhood") == F.col("y.neighborhood")) & (F.col("x.gram") == F.col("y.gram")) & (one["name"] < other["name"])
    fits = F.least(*sizes) >= F.greatest(*sizes) * least - 1e-9
    alike = F.size(F.array_intersect(one["grams"], other["grams"])) * (1 + least) >= (sizes[0] + sizes[1]) * least - 1e-9
    # A pair that shares several of its rarest trigrams is found at the first of them.
    once = F.array_intersect("x.first", "y.first")[0] == F.col("x.gram")
    found = a.join(b.hint("shuffle_merge"), same & fits & alike & once).select(one.alias("a"), other.alias("b"))
    return found.withColumn("similarity", similarity(F.col("a.grams"), F.col("b.grams"))).filter(F.col("similarity") >= least)


def near_duplicate_names(venues: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs of ``venues`` (name, neighborhood) with similar names, the smaller name first.

    Each name occurs once in a neighbourhood. Names of under three letters
    and digits match nothing.
    """
    require_checkpoint_dir(venues.sparkSession)
    plain = venues.select("neighborhood", "name", plain_name("name").alias("plain"))
    pairs = alike_pairs(plain.select("neighborhood", "name", trigrams("plain").alias("grams")).checkpoint(), least)
    return pairs.select("a.neighborhood", F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "similarity")
