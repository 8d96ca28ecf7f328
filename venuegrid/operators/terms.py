"""Free-text venue types: local normalisation and stored model replies.

A free-text search term ("Coffee & Tea Shops!") needs a search label and a
file-safe slug. A term-correcting model was asked for both; its stored reply
is used when it is usable and local normalisation otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuegrid.functions.text import _col, blank_to_null, title_case, trim_ws
from venuegrid.constants import SLUG_RE
from venuegrid.sources.responses import with_json_object

REPLY_TEXT_PATH = "$.candidates[0].content.parts[0].text"


def term_label(raw: Column | str) -> Column:
    """Trimmed, lower-cased term; empty gives null."""
    return blank_to_null(F.lower(trim_ws(raw)))


def term_slug(raw: Column | str) -> Column:
    """Lower-cased, trimmed term with runs of other than a-z and 0-9 as '_', '_' trimmed."""
    s = F.regexp_replace(F.lower(trim_ws(raw)), SLUG_RE, "_")
    return blank_to_null(F.regexp_replace(s, "^_+|_+$", ""))


def normalize_terms(terms: DataFrame) -> DataFrame:
    """Local normalisation of every term: label, slug, corrected = raw, always valid."""
    return terms.select(
        "term_id",
        F.col("raw_input").alias("corrected"),
        term_label("raw_input").alias("label"),
        term_slug("raw_input").alias("slug"),
        F.lit(True).alias("is_valid"),
    )


def reply_text(reply: Column | str) -> Column:
    """The model's text: trimmed, with a leading code fence and trailing fence removed."""
    t = trim_ws(F.get_json_object(_col(reply), REPLY_TEXT_PATH))
    t = F.regexp_replace(t, "^```[a-z]*\\n?", "")
    return F.regexp_replace(t, "[` \\n]+$", "")


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(
        F.schema_of_variant(F.try_variant_get(v, path, "variant")) == "STRING", F.lit(False)
    )


def parse_term_replies(terms: DataFrame, *extra: str) -> DataFrame:
    """Each term's corrected text, label, slug and validity.

    A reply whose text is a JSON object with string ``label`` and ``slug`` is
    used as given (``is_valid`` true when absent); any other reply falls back
    to local normalisation with ``from_model`` false. Columns ``extra`` of the
    terms are kept.
    """
    parsed = with_json_object(terms.withColumn("_t", reply_text("reply")), "_t", "_v")
    v = F.col("_v")
    usable = _is_string(v, "$.label") & _is_string(v, "$.slug")
    has_valid_key = F.try_variant_get(v, "$.is_valid", "variant").isNotNull()
    model_valid = F.when(has_valid_key, F.coalesce(F.try_variant_get(v, "$.is_valid", "boolean"), F.lit(False))).otherwise(F.lit(True))
    return parsed.select(
        "term_id",
        F.when(usable, F.try_variant_get(v, "$.corrected", "string")).otherwise(F.col("raw_input")).alias("corrected"),
        F.when(usable, F.try_variant_get(v, "$.label", "string")).otherwise(term_label("raw_input")).alias("label"),
        F.when(usable, F.try_variant_get(v, "$.slug", "string")).otherwise(term_slug("raw_input")).alias("slug"),
        F.when(usable, model_valid).otherwise(F.lit(True)).alias("is_valid"),
        F.when(usable, F.try_variant_get(v, "$.message", "string")).alias("message"),
        usable.alias("from_model"),
        *extra,
    )


def slug_labels(terms: DataFrame) -> DataFrame:
    """Per slug, the label of its latest valid parsed term (by ``requested_at``).

    One row per slug; the term table is small next to the listings, and this
    is an aggregation, so it stays cheap however many terms share a slug.
    """
    parsed = parse_term_replies(terms).join(terms.select("term_id", "requested_at"), "term_id")
    valid = parsed.filter(F.col("is_valid") & F.col("slug").isNotNull())
    return valid.groupBy("slug").agg(
        F.max_by("label", F.struct("requested_at", "term_id")).alias("label")
    )


def resolve_term(terms: DataFrame, typed: str) -> tuple[str, str]:
    """Slug and label of a venue type as a person typed it.

    The latest stored reply for the same text (whatever its case and padding)
    decides; without one the text is normalised locally. Raises ValueError
    for a term that is invalid or has nothing to search for.
    """
    spark = terms.sparkSession
    asked = spark.createDataFrame([(typed,)], "raw_input string")
    known = terms.join(asked.select(term_label("raw_input").alias("typed")), term_label(terms["raw_input"]) == F.col("typed"), "left_semi")
    latest = known.orderBy(F.desc("requested_at"), F.desc("term_id")).limit(1)
    found = parse_term_replies(latest).first() or parse_term_replies(asked.select(F.lit(0).alias("term_id"), "raw_input", F.lit(None).cast("string").alias("reply"))).first()
    if not found.is_valid or not found.slug:
        raise ValueError(found.message or f"not a venue type: {typed!r}")
    return found.slug, found.label


def smart_category(slug: Column, label: Column) -> Column:
    """Category of a free-text type: the title-cased label, else the slug read as words."""
    return F.coalesce(title_case(label), title_case(F.replace(slug, F.lit("_"), F.lit(" "))))


__all__ = [
    "normalize_terms",
    "parse_term_replies",
    "reply_text",
    "resolve_term",
    "slug_labels",
    "smart_category",
    "term_label",
    "term_slug",
]
