"""Collectors' CSV files with different headers; their rows are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from venuegrid.sources.csv_records import csv_records
from venuegrid.sources.listing_files import ListingFile, load_listing_files, read_listing_files


def test_files_with_different_headers(spark, tmp_path):
    (tmp_path / "old files é").mkdir()
    old, new, short, empty = tmp_path / "old files é" / "bars.csv", tmp_path / "cafes.csv", tmp_path / "short.csv", tmp_path / "none.csv"
    old.write_text('﻿url,name,phone,extra\r\nhttp://a," A ""1"", b\nsecond line ",0911,x\r\nhttp://b,B,,\r\ntoo,few\r\n', encoding="utf-8")
    new.write_text('name,rating,review_count,website,address,full_address,scraped_at\nካፌ,4.5,12.0,,,Bole,2026-03-01T00:00:00Z\n"",x,,w,Arada,,\n1,2,3,4,5,6,7,8\n', encoding="utf-8")
    short.write_text("﻿name\n\n", encoding="utf-8")
    empty.write_text("name,phone,url\n")
    files = [ListingFile(str(old), "web_listings", "bars"), ListingFile(str(new), "place_listings", "cafes"), ListingFile(str(empty), "web_listings", "bars")]
    files += [ListingFile(str(short), "web_listings", "bars"), ListingFile(str(tmp_path / "missing.csv"), "web_listings", "bars")]
    got = load_listing_files(spark, files, str(tmp_path / "rejects")).select(
        "source_table", "entity_type", "name", "full_address", "phone", "rating", "review_count", "website_url", "source", "scraped_at").collect()
    web, maps = ("web_listings", "bars"), ("place_listings", "cafes")
    time = dt.datetime(2026, 3, 1)
    assert {tuple(r) for r in got} == {
        (*web, ' A "1", b\nsecond line ', None, "0911", None, None, "http://a", "Brave Search API", None),
        (*web, "B", None, None, None, None, "http://b", "Brave Search API", None),
        (*maps, "ካፌ", "Bole", None, 4.5, 12, None, "Google Maps / SerpApi", time),
        (*maps, None, "Arada", None, None, None, "w", "Google Maps / SerpApi", None)}
    bad = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert sorted((r.file.rsplit("/", 1)[1], r.line.strip()) for r in bad) == [("bars.csv", "too,few"), ("cafes.csv", "1,2,3,4,5,6,7,8")]


def test_no_files(spark, tmp_path):
    listings, bad = read_listing_files(spark, [ListingFile(str(tmp_path / "missing.csv"), "web_listings", "bars")])
    assert listings.count() == bad.count() == 0 and dict(listings.dtypes)["rating"] == "double"


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_large_files_are_read_in_parts(spark, tmp_path, line_end):
    values = ['plain', 'a "b", c', 'two\nlines', '"', '\n\n"\n,', ',"\n","', '5" pipe', "x" * 90 + "\n" + "y" * 90, " ካ "]
    values = [v for v in values if line_end == "\n" or "\n" not in v] + ["z"]
    rows = [(f"{i}", values[i * i % len(values)], values[i % len(values)]) for i in range(400)]
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if re.search('^"|[,\n]', v) else v
    path = tmp_path / "bars.csv"
    path.write_bytes(line_end.join(["name,phone,address", *[",".join(map(quoted, r)) for r in rows], "too,few", ""]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")
    try:
        assert csv_records(spark, [str(path)], line_end).count() == 401
        parts = spark.read.text(str(path)).select("_metadata.file_block_start").distinct().count()
        listings, bad = read_listing_files(spark, [ListingFile(str(path), "web_listings", "bars")])
        assert sorted(map(tuple, listings.select("name", "phone", "full_address").collect())) == sorted(rows)
        assert [r.line for r in bad.collect()] == ["too,few"] and (parts > 20 or line_end == "\r")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
