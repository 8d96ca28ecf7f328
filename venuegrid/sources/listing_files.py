"""Reading the CSV files that collectors leave behind.

Each collector writes one file per venue type, with the columns it knows, in
its own order, often behind a byte-order mark. Columns are found by the names
in a file's header, so files of different versions and collectors load into
one typed table.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegrid.constants import SOURCE_MAPS, SOURCE_WEB
from venuegrid.sources.csv_records import csv_records
from venuegrid.sources.sinks import CSV_READ
from venuegrid.sources.tables import typed_rating, typed_review_count, typed_scraped_at

MIN_BYTES = 11  # a smaller file has no rows: a mark, a line break or a stump of a header
#: Columns of the result, each with the names that collectors give it.
COLUMN_NAMES = {
    "name": ("name",), "category": ("category",), "neighborhood": ("neighborhood",), "full_address": ("full_address", "address"),
    "phone": ("phone",), "rating": ("rating",), "review_count": ("review_count",), "website_url": ("website", "url"),
    "google_maps_url": ("google_maps_url",), "links_on_site": ("links_on_site",), "scraped_at": ("scraped_at",),
}
TYPED = {"rating": typed_rating, "review_count": typed_review_count, "scraped_at": typed_scraped_at}
BAD_LINE, FILE = "_bad_line", "_file"
# For one record at a time: its line breaks all belong to values.
RECORD_READ = {k: v for k, v in CSV_READ.items() if k not in ("header", "multiLine")} | {"columnNameOfCorruptRecord": BAD_LINE}


class ListingFile(NamedTuple):
    """A saved file, the listing table whose collector wrote it, and its venue type."""

    path: str
    source_table: str
    entity_type: str


def file_key(uri: str) -> str:
    """A file's URI with one slash after its scheme, as writers of URIs differ in their number."""
    return re.sub(r"^(\w+):/+", r"\1:/", uri)


def file_header(spark: SparkSession, path: str) -> tuple[str, tuple[str, ...], str] | None:
    """A file's key, column names and line end; None when it is missing or too small to hold rows.

    Only the first line is read, through the file system that Spark uses.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p) or fs.getFileStatus(p).getLen() < MIN_BYTES:
        return None
    reader = jvm.java.util.Scanner(fs.open(p), "UTF-8")
    try:
        line = reader.findWithinHorizon(r"[^\r\n]*+(\r\n?|\n)?", 0)
    finally:
        reader.close()
    text = line.rstrip("\r\n")
    names = next(csv.reader([text.removeprefix("﻿")]), [])
    return file_key(fs.makeQualified(p).toUri().toString()), tuple(name.strip() for name in names), line[len(text):] or "\n"


def typed(name: str, text: Column) -> Column:
    return TYPED.get(name, lambda c: c)(text).alias(name)


def typed_null(name: str) -> Column:
    return typed(name, F.lit(None).cast("string"))


def read_with_header(spark: SparkSession, paths: list[str], header: tuple[str, ...], line_end: str) -> DataFrame:
    """Records of files that share one header and line end, with the columns of ``COLUMN_NAMES``.

    Columns that the header lacks are null. ``_bad_line`` holds a record whose
    number of fields isn't that of the header, ``_file`` the key of its file.
    """
    schema = ", ".join(f"c{i} string" for i in range(len(header))) + f", {BAD_LINE} string"

    def column(name: str, aliases: tuple[str, ...]) -> Column:
        held = [F.nullif(F.col(f"c{header.index(a)}"), F.lit("")) for a in aliases if a in header]
        return typed(name, F.coalesce(*held)) if held else typed_null(name)

    key = F.regexp_replace("file", r"^(\w+):/+", "$1:/")
    fields = csv_records(spark, paths, line_end).select(key.alias(FILE), F.from_csv("record", schema, RECORD_READ).alias("fields"))
    return fields.select(FILE, "fields.*").select(*[column(*c) for c in COLUMN_NAMES.items()], BAD_LINE, FILE)


def read_listing_files(spark: SparkSession, files: Iterable[ListingFile]) -> tuple[DataFrame, DataFrame]:
    """The listings in ``files`` in the master schema, and the malformed lines with their file.

    Files that are missing or hold at most 10 bytes are skipped. The listings
    carry ``source_table`` and ``entity_type`` of their file; rating, review
    count and time are typed, and empty text is null. Values keep line breaks,
    quotes, outer spaces and leading zeros. Many tasks read a large file, though
    a value may go over many lines.
    """
    alike, known = defaultdict(list), []
    for f in files:
        found = file_header(spark, f.path)
        if found:
            key, header, line_end = found
            alike[header, line_end].append(f.path)
            known.append((key, f.source_table, f.entity_type))
    read = [read_with_header(spark, paths, *kind) for kind, paths in alike.items()]
    if not read:
        read = [spark.createDataFrame([], f"{BAD_LINE} string, {FILE} string").select(*[typed_null(c) for c in COLUMN_NAMES], "*")]
    lines = reduce(DataFrame.unionByName, read)
    origin = F.broadcast(spark.createDataFrame(known, f"{FILE} string, source_table string, entity_type string"))
    source = F.when(F.col("source_table") == "place_listings", SOURCE_MAPS).otherwise(SOURCE_WEB)
    listings = lines.filter(F.col(BAD_LINE).isNull()).join(origin, FILE).withColumn("source", source)
    bad = lines.filter(F.col(BAD_LINE).isNotNull()).select(F.col(FILE).alias("file"), F.col(BAD_LINE).alias("line"))
    columns = [*COLUMN_NAMES]
    return listings.select("source_table", "entity_type", *columns[:-1], "source", columns[-1]), bad


def load_listing_files(spark: SparkSession, files: Iterable[ListingFile], rejects: str) -> DataFrame:
    """The listings in ``files``; malformed lines go to the new folder ``rejects`` with the name of their file."""
    listings, bad = read_listing_files(spark, files)
    bad.write.parquet(rejects)
    return listings
