"""Records of CSV files whose values may hold line breaks, read in many tasks per file.

A part of a file may start within a quoted value. So one pass finds, for each
part, whether it ends within quotes, depending on how it starts; in file order
that tells how every part starts. A second pass then joins lines to records.
Only records that lie over two or more parts are put together after a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuegrid.session import require_checkpoint_dir

# After its closing quote a value goes on to the next comma; a quote within an unquoted value is plain text.
REST = r'[^"]*+(?:""[^"]*+)*+"[^,]*+'
FIELD = rf'(?:"{REST}|(?!")[^,]*+)'
CLOSED = re.compile(rf"{FIELD}(?:,{FIELD})*+", re.S)
CLOSED_FROM_QUOTES = re.compile(rf"{REST}(?:,{FIELD})*+", re.S)
PIECE = pa.schema([("file", pa.string()), ("start", pa.int64()), ("begins", pa.bool_()), ("ends", pa.bool_()), ("record", pa.string())])
PART = pa.schema([("file", pa.string()), ("start", pa.int64()), ("from_plain", pa.bool_()), ("from_quotes", pa.bool_())])


def ends_in_quotes(line: str, starts_in_quotes: bool) -> bool:
    """Whether a line ends within a quoted value, which then goes on in the next line."""
    if '"' not in line:
        return starts_in_quotes
    return not (CLOSED_FROM_QUOTES if starts_in_quotes else CLOSED).fullmatch(line)


def part_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How each part of a file ends when it starts outside quotes, and when it starts within."""
    ends = {}
    for batch in batches:
        for file, start, line in zip(*(c.to_pylist() for c in batch.columns)):
            if (file, start) not in ends:
                ends[file, start] = False, True
                if start == 0:
                    continue  # the header
            if '"' in line:
                plain, quoted = ends[file, start]
                ends[file, start] = ends_in_quotes(line, plain), ends_in_quotes(line, quoted)
    yield pa.RecordBatch.from_pylist([dict(zip(PART.names, (*k, *v))) for k, v in ends.items()], PART)


def parts_in_quotes(ends: Iterable[tuple[str, int, bool, bool]]) -> set[tuple[str, int]]:
    """The parts that start within a quoted value."""
    found, last, inside = set(), None, False
    for file, start, from_plain, from_quotes in sorted(ends):
        inside = inside and file == last
        if inside:
            found.add((file, start))
        last, inside = file, from_quotes if inside else from_plain
    return found


def record_pieces(batches: Iterable[pa.RecordBatch], in_quotes: set[tuple[str, int]]) -> Iterator[pa.RecordBatch]:
    """Records without the header; one that lies over several parts comes as a piece from each."""
    part, lines, begins, inside = None, [], True, False
    for batch in batches:
        out = []
        for file, start, line in zip(*(c.to_pylist() for c in batch.columns)):
            if part != (file, start):
                if lines:
                    out.append((*part, begins, False, "\n".join(lines)))
                part, lines = (file, start), []
                inside = part in in_quotes
                begins = not inside
                if start == 0:
                    continue
            lines.append(line)
            inside = ends_in_quotes(line, inside)
            if not inside:
                out.append((file, start, begins, True, "\n".join(lines)))
                lines, begins = [], True
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), PIECE)], schema=PIECE)
    if lines:
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip((*part, begins, False, "\n".join(lines)), PIECE)], schema=PIECE)


def csv_records(spark: SparkSession, paths: list[str], line_end: str = "\n") -> DataFrame:
    """``file`` and ``record`` text for each record after the header line; empty lines are left out.

    Lines end with ``line_end`` in all files. What the driver gets is one row per part of a file.
    """
    require_checkpoint_dir(spark)
    value = F.regexp_replace("value", r"\r\z", "") if line_end == "\r\n" else F.col("value")
    lines = spark.read.text(paths, lineSep=line_end[-1]).select("_metadata.file_path", "_metadata.file_block_start", value.alias("value"))
    in_quotes = parts_in_quotes(map(tuple, lines.mapInArrow(part_ends, "file string, start long, from_plain boolean, from_quotes boolean").collect()))
    pieces = lines.mapInArrow(lambda b: record_pieces(b, in_quotes), "file string, start long, begins boolean, ends boolean, record string").checkpoint()
    # Of one part, the end of an earlier record comes before the start of the next one.
    order = Window.partitionBy("file").orderBy("start", "begins")
    cut = pieces.filter("not (begins and ends)").withColumn("number", F.sum(F.col("begins").cast("int")).over(order))
    joined = cut.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "record")))["record"].alias("records"))
    whole = pieces.filter("begins and ends and record <> ''").select("file", "record")
    return whole.unionByName(joined.select("file", F.array_join("records", "\n").alias("record")))
