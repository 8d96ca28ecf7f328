"""Column functions on hand-worked cases and against Python's own string rules."""

from __future__ import annotations

from urllib.parse import quote, quote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from venuegrid.functions.contacts import display_name, normalize_phone
from venuegrid.functions.extract import address_neighborhood, extract_address, extract_phone, extract_rating
from venuegrid.functions.text import clean_text, parse_decimal, parse_iso_ts, iso_utc_text, title_case
from venuegrid.functions.urls import form_encode, percent_encode, url_host
from venuegrid.operators.terms import term_slug


def _one(spark, fn, value, type_name="string"):
    df = spark.createDataFrame([(value,)], f"v {type_name}")
    return df.select(fn(F.col("v"))).first()[0]


CASES = [
    (clean_text, "<b>Cafe</b>\r\n  One ", "Cafe One"),
    (clean_text, "a<br>b &amp; c", "ab &amp; c"),
    (clean_text, "1 < 2 and 3 > 2", "1 2"),
    (clean_text, " ቡና  ቤት", "ቡና ቤት"),
    (clean_text, " <p> </p> ", None),
    (extract_phone, "Call +251 90 000 0001 today", "+251 90 000 0001"),
    (extract_phone, "+251 90 000 0001 4.5 stars", "+251 90 000 0001 4"),
    (extract_phone, "tel 0900000001", "0900000001"),
    (extract_phone, "tel 090 000 0001", None),
    (extract_rating, "Rated 4.5 OUT OF 5", 4.5),
    (extract_rating, "3.9★ then 4.8/5", 3.9),
    (extract_rating, "19.5 stars", 9.5),
    (extract_rating, "5 stars or 4.25 stars", None),
    (extract_address, "Address: Test Road 12, Addis Ababa, Ethiopia", "Test Road 12, Addis Ababa"),
    (extract_address, "Address: Bole, Addis Ababa", "Bole, Addis Ababa"),
    (extract_address, "relocation plans ready, soon", "plans ready"),
    (address_neighborhood, "Test Road, Bole, Addis Ababa", "Bole"),
    (address_neighborhood, "Test Road, Addis Ababa, Ethiopia", "Addis Ababa"),
    (address_neighborhood, " Piassa ", "Piassa"),
    (address_neighborhood, "", None),
    (title_case, "o'neil sub-city 22nd CMC", "O'Neil Sub-City 22Nd Cmc"),
    (title_case, "ቡና ቤት", "ቡና ቤት"),
    (form_encode, "A&B café*~/", "A%26B+caf%C3%A9%2A~%2F"),
    (url_host, "https://WWW.Yelp.com:443/biz", "yelp.com:443"),
    (url_host, "https://www.wikipedia.org/x y", "ikipedia.org"),
    (url_host, "yelp.com/biz", None),
    (term_slug, "  Coffee & Tea Shops! ", "coffee_tea_shops"),
    (term_slug, "ቡና", None),
    (normalize_phone, "090-000 0001", "+251900000001"),
    (normalize_phone, "+251 11 000 0001", "+251110000001"),
    (normalize_phone, "251900000001", None),
    (normalize_phone, "0110000001", None),
    (normalize_phone, "09", "+2519"),
    (normalize_phone, "   ", None),
    (display_name, "Cafe One | Menu | Home", "Cafe One"),
    (display_name, None, "Business Owner"),
    (display_name, " | x", None),
    (parse_decimal, " 4.5 ", 4.5),
    (parse_decimal, "4,5", None),
    (parse_decimal, "4.5 stars", None),
    (parse_decimal, "nan", None),
    (parse_decimal, "inf", None),
    (parse_decimal, "1e1", 10.0),
]


@pytest.mark.parametrize("fn, value, expected", CASES)
def test_column_function_cases(spark, fn, value, expected):
    assert _one(spark, fn, value) == expected


def test_iso_text_round_trip(spark):
    df = spark.createDataFrame(
        [("2026-03-04T20:02:52.000000+00:00",), ("2026-03-04T20:02:52.123400+00:00",)], "s string"
    ).select(F.col("s").cast("timestamp").alias("t"))
    out = df.select(iso_utc_text("t").alias("x"), parse_iso_ts(iso_utc_text("t")).alias("back"), "t").collect()
    assert [r.x for r in out] == ["2026-03-04T20:02:52+00:00", "2026-03-04T20:02:52.123400+00:00"]
    assert all(r.back == r.t for r in out)
    assert _one(spark, parse_iso_ts, "2026-03-04T20:02:52Z") is not None
    assert _one(spark, parse_iso_ts, "not recorded") is None
    assert _one(spark, parse_iso_ts, "2026-03-04 20:02:52") is None


# Random text drawn from letters, marks, digits, punctuation and several scripts.
TEXT = st.text(
    alphabet=st.sampled_from(list("abcXYZ'-_ 9é \tǆǅİßΣσቡና*~/&+%") + [" "]),
    max_size=20,
)


@settings(max_examples=60, deadline=None)
@given(values=st.lists(TEXT, min_size=1, max_size=15))
def test_title_case_and_encoding_follow_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v", title_case("v").alias("t"), form_encode("v").alias("plus"), percent_encode("v").alias("pct")
    ).collect()
    for r in rows:
        assert r.t == r.v.title()
        assert r.plus == quote_plus(r.v, safe="~")
        assert r.pct == quote(r.v, safe="/~")


