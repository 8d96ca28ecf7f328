"""Stored search API responses: declared body schemas and flattening.

Each response row is one page of one query. Bodies are JSON text; they are
parsed once with a declared schema (no inference) and flattened with
``posexplode`` so every result keeps its 0-based position in the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACES = "places"
WEB_PROFILES = ("web", "supermarket", "smart")

#: JSON fields of a result, with the type each must have to be read.
PLACE_RESULT = {
    "title": "string", "types": "array<string>", "type": "string", "address": "string", "rating": "double", "reviews": "bigint",
    "phone": "string", "website": "string", "link": "string",
}
WEB_RESULT = {"title": "string", "url": "string", "description": "string", "extra_snippets": "array<string>"}

#: What ``schema_of_variant`` says of a value that may be read as each type.
JSON_KINDS = {"string": "^STRING$", "double": "^(BIGINT|DOUBLE|DECIMAL)", "bigint": "^BIGINT$"}

RESPONSE_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("profile", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("hood_idx", T.IntegerType()),
    T.StructField("query", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PAGE_KEY = ("run_id", "hood_idx", "page")
QUERY_KEY = ("run_id", "hood_idx")


def typed(value: Column, path: str, kind: str) -> Column:
    """The field at ``path`` when it has the JSON type for ``kind``, else null.

    In an array of texts, elements of another type are null.
    """
    if kind == "array<string>":
        return F.transform(F.try_variant_get(value, path, "array<variant>"), lambda x: typed(x, "$", "string"))
    held = F.schema_of_variant(F.try_variant_get(value, path, "variant")).rlike(JSON_KINDS[kind])
    return F.when(held, F.try_variant_get(value, path, kind))


def typed_results(value: Column, path: str, fields: dict[str, str]) -> Column:
    """The array at ``path`` as structs, one for each element whatever its type."""
    return F.transform(
        F.try_variant_get(value, path, "array<variant>"),
        lambda x: F.struct(*[typed(x, f"$.{name}", kind).alias(name) for name, kind in fields.items()]))


def with_json_object(df: DataFrame, text: str, out: str) -> DataFrame:
    """``df`` with ``out``: column ``text`` as a variant, null when it is not one JSON object.

    The text is parsed inside brackets, so that anything after the object
    makes it malformed.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))
    value = F.get(out, F.lit(0))
    one = (F.size(out) == 1) & F.schema_of_variant(value).startswith("OBJECT")
    return df.withColumn(out, F.try_variant_get(whole, "$", "array<variant>")).withColumn(out, F.when(one, value))


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add ``parsed``: the body as a struct, null when it is not one JSON object.

    A field of the wrong JSON type is null, and a result of the wrong type has
    only null fields; neither affects the rest.
    """
    value = F.col("_json")
    parsed = F.struct(
        typed_results(value, "$.local_results", PLACE_RESULT).alias("local_results"),
        F.struct(typed(value, "$.serpapi_pagination.next", "string").alias("next")).alias("serpapi_pagination"),
        F.struct(typed_results(value, "$.web.results", WEB_RESULT).alias("results")).alias("web"),
    )
    return with_json_object(responses, "body", "_json").withColumn("parsed", F.when(value.isNotNull(), parsed)).drop("_json")


def distinct_pages(responses: DataFrame) -> DataFrame:
    """One row per (run_id, hood_idx, page); repeated copies collapse.

    Copies of a page are identical rows, so any one of them stands for all.
    The aggregation combines copies map-side before the shuffle.
    """
    return responses.dropDuplicates(list(PAGE_KEY))


def result_count(parsed: Column, profile: Column) -> Column:
    """Number of results in the page (0 when the array is missing, null or empty)."""
    n = F.when(profile == PLACES, F.size(parsed["local_results"])).otherwise(
        F.size(parsed["web"]["results"])
    )
    return F.greatest(F.coalesce(n, F.lit(0)), F.lit(0))


def flatten_places(pages: DataFrame) -> DataFrame:
    """One row per local result of parsed maps pages, with its 0-based position."""
    nxt = F.col("parsed.serpapi_pagination.next")
    return pages.select(
        "run_id", "entity_type", "neighborhood", "hood_idx", "query", "page", "fetched_at",
        F.coalesce(nxt != "", F.lit(False)).alias("has_next"),
        F.posexplode(F.col("parsed.local_results")).alias("pos", "r"),
    ).select(
        "run_id", "entity_type", "neighborhood", "hood_idx", "query", "page", "pos",
        "fetched_at", "has_next",
        "r.title", "r.types", "r.type", "r.address", "r.rating", "r.reviews",
        "r.phone", "r.website", "r.link",
    )


def flatten_web(pages: DataFrame) -> DataFrame:
    """One row per web result of parsed web pages, with its position and the page's size."""
    results = F.col("parsed.web.results")
    return pages.select(
        "run_id", "profile", "entity_type", "neighborhood", "hood_idx", "query", "page",
        F.size(results).alias("page_results"), "fetched_at",
        F.posexplode(results).alias("pos", "r"),
    ).select(
        "run_id", "profile", "entity_type", "neighborhood", "hood_idx", "query", "page", "pos",
        "page_results", "fetched_at",
        "r.title", "r.url", "r.description", "r.extra_snippets",
    )


def good_pages(responses: DataFrame, profiles: tuple[str, ...]) -> DataFrame:
    """Distinct, parsed pages of the given profiles with status 200."""
    return parse_bodies(
        distinct_pages(responses.filter(F.col("profile").isin(*profiles) & (F.col("status") == 200)))
    )


def read_place_responses(responses: DataFrame) -> DataFrame:
    """One row per maps local result of a good page, with its position.

    Only 'places' pages with status 200 and a JSON-object body; copies of a
    page count once.
    """
    return flatten_places(good_pages(responses, (PLACES,)))


def read_web_responses(responses: DataFrame) -> DataFrame:
    """One row per web result of a good page, with its position and the page's size.

    Profiles web, supermarket and smart; status 200 and a JSON-object body;
    copies of a page count once. A missing or null ``web`` gives no rows.
    """
    return flatten_web(good_pages(responses, WEB_PROFILES))
