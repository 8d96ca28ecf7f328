"""Finding place names in texts when the gazetteer is a table of any size.

Testing every entry on every text takes the product of both. Here each entry
is filed under one short piece of itself, the one that fewest entries have,
and a text meets only the entries filed under pieces it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.constants import UNKNOWN_HOOD
from venuegrid.functions.text import title_case
from venuegrid.operators.merge import is_generic_hood, search_text
from venuegrid.session import require_checkpoint_dir


def pieces(text: Column, size: int) -> Column:
    """The distinct substrings of ``size`` characters."""
    cut = F.transform(F.sequence(F.lit(1), F.length(text) - size + 1), lambda i: F.substring(text, i, F.lit(size)))
    return F.when(F.length(text) >= size, F.array_distinct(cut)).otherwise(F.array().cast("array<string>"))


def filed(gazetteer: DataFrame, size: int) -> DataFrame:
    """Each entry with its rarest piece of ``size`` characters; a shorter entry is its own piece."""
    entries = gazetteer.filter(F.length("entry") > 0).groupBy("entry").agg(F.min("priority").alias("priority"))
    own = F.when(F.length("entry") < size, F.array("entry")).otherwise(pieces(F.col("entry"), size))
    held = entries.select("entry", "priority", F.explode(own).alias("piece"))
    common = held.groupBy("piece").agg(F.count(F.lit(1)).alias("entries"))
    best = held.join(common, "piece").groupBy("entry", "priority").agg(F.min(F.struct("entries", "piece")).alias("best"))
    return best.select("entry", "priority", "best.piece")


def first_mentions(texts: DataFrame, gazetteer: DataFrame, size: int = 4) -> DataFrame:
    """``text`` and the ``entry`` of lowest priority it contains, for each distinct text that contains any.

    ``gazetteer`` has ``entry`` and ``priority``; ties go to the smaller entry.
    """
    require_checkpoint_dir(texts.sparkSession)
    index = filed(gazetteer, size).checkpoint()
    lengths = [r[0] for r in index.select(F.length("piece")).distinct().collect()]  # at most ``size`` values
    cut = F.array_distinct(F.concat(*[pieces(F.col("text"), n) for n in lengths])) if lengths else F.array().cast("array<string>")
    met = texts.select("text").distinct().select("text", F.explode(cut).alias("piece")).join(index, "piece")
    found = met.filter(F.col("text").contains(F.col("entry"))).groupBy("text").agg(F.min(F.struct("priority", "entry")).alias("first"))
    return found.select("text", "first.entry")


def resolve_by_table(rows: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """``with_resolved_neighborhood`` with the gazetteer as a table (``entry`` in lower case, ``priority``)."""
    require_checkpoint_dir(rows.sparkSession)
    staged = rows.withColumns({"_h": F.lower("neighborhood"), "_text": search_text(F.col("full_address"), F.col("name"))})
    # Only rows whose own value isn't an entry need a search.
    known = gazetteer.select(F.col("entry").alias("_h"), F.lit(True).alias("_known")).distinct()
    staged = staged.join(known, "_h", "left").checkpoint()
    mentions = first_mentions(staged.filter("_known is null").select(F.col("_text").alias("text")), gazetteer).checkpoint()
    found = staged.join(mentions.withColumnRenamed("text", "_text"), "_text", "left")
    own = F.when(is_generic_hood(F.col("_h")), F.lit(UNKNOWN_HOOD)).otherwise(title_case("_h"))
    value = F.when(F.col("_known"), title_case("_h")).otherwise(F.coalesce(title_case("entry"), own))
    return found.withColumn("neighborhood", value).select(rows.columns)


def stated_places(rows: DataFrame, min_listings: int = 3) -> DataFrame:
    """A gazetteer of the neighbourhoods that at least ``min_listings`` listings state, the longest names first."""
    stated = rows.select(F.lower("neighborhood").alias("entry")).filter(~is_generic_hood(F.col("entry")))
    often = stated.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_listings)
    return often.select("entry", (-F.length("entry")).alias("priority"))
