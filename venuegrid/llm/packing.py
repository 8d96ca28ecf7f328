"""Packing of tokenised documents into windows that keep a mixture of sources.

Documents wait in one queue per source. Each window of ``WINDOW`` tokens pays
every source its share of the window; the source that is owed most is served
first, in pieces of at least ``PIECE`` tokens where its document has them, and
what a source is owed or has overdrawn carries over to the next window.

Tasks work on chunks of documents. Each source is spread evenly over all chunks,
whatever the order in which documents are stored, so every chunk can pay every
source. What each source is owed at the start of a chunk follows from the
tokens of all chunks before it, so the debts carry over from one chunk to the
next although the chunks are packed at the same time. What is left at the end of a chunk is cut into windows whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import math
import os
import string
import struct
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuegrid.llm.common import read, stored

WINDOW = 4096
PIECE = 512
CHUNK = 1 << 21  # tokens of a chunk, on average
BROADCAST = 1_000_000  # rows up to which the sources' sizes go to every executor


@lru_cache(1)
def word_encoder(path: str, end_id: int):
    """A function from a text to its token ids, as little-endian 32-bit numbers, with ``end_id`` after them.

    For tokenizers that split at white space and drop it: words are encoded
    one by one and remembered, as most words of a text were met before.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    model, letters = tokenizer.model, string.ascii_letters

    @lru_cache(None)
    def seen(letter: str) -> str:
        """A letter as the model sees it."""
        text = tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
        return "".join(x for x, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)) if tokenizer.pre_tokenizer else text

    def direct(word: str) -> bytes:
        ids = [x.id for x in model.tokenize("".join(map(seen, word)))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def whole(word: str) -> bytes:
        ids = tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    # Where a word is one piece to the tokenizer, its letters can go to the model at once.
    plain = direct(letters) == whole(letters)
    points = lru_cache(1 << 12)(whole)

    @lru_cache(1 << 20)
    def encoded(word: str) -> bytes:
        core = word.rstrip(".,;:!?%&$#*")
        # Latin letters never combine with each other (dotted I has a mark of its own in lower case); the points after them are tokens of their own.
        if plain and core.isalpha() and max(core) < "\u0250" and "\u0130" not in core:
            return direct(core) + points(word[len(core):])
        return whole(word)

    end = np.array([end_id], "<u4").tobytes()
    return lambda text: b"".join(map(encoded, text.replace("\n", " ").split(" "))) + end


def tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's doc_id, source, partition, tokens of its source before it in there, own tokens and compressed ids."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer, end_id)
        held: dict = {}
        for batch in batches:
            texts, sources = batch.column("text"), batch.column("source").to_pylist()
            for start in range(0, len(texts), 256):
                out = []
                for text, source in zip(texts[start : start + 256], sources[start : start + 256]):
                    ids = encode(text.as_py() or "")
                    before = held.get(source, 0)
                    out.append((before, len(ids) // 4, pa.compress(ids, "zstd", asbytes=True)))
                    held[source] = before + len(ids) // 4
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary()))]
                part = batch.slice(start, len(out))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), *columns], ["doc_id", "source", "before", "tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text"))
    rows = rows.mapInArrow(each, f"doc_id {kind}, source string, before bigint, tokens bigint, ids binary")
    return rows.withColumn("part", F.spark_partition_id())


def spread(sizes: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """``tables`` of documents with ``chunk`` and ``place``, the tokens of its source before each document.

    A source's documents, laid end to end, reach over all chunks. Each goes to
    the chunk in which one point of it lies, at a fraction of its length that
    differs between sources, so that sources of a single document don't meet
    in one chunk. ``sizes`` holds part, source and tokens of all documents.
    """
    parts = stored(sizes.groupBy("part", "source").agg(F.sum("tokens").alias("tokens")))
    count, total = parts.agg(F.count(F.lit(1)), F.sum("tokens")).first()
    chunks = max(1, math.ceil((total or 0) / CHUNK))
    own = Window.partitionBy("source")
    earlier = F.sum("tokens").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(
        F.col("part").alias("_part"), F.col("source").alias("_source"), F.coalesce(earlier, F.lit(0)).alias("_earlier"),
        F.sum("tokens").over(own).alias("_of_source"))
    parts = F.broadcast(parts) if count <= BROADCAST else parts
    same = (F.col("part") == F.col("_part")) & F.col("source").eqNullSafe(F.col("_source"))
    place = F.col("_earlier") + F.col("before")
    point = place + F.col("tokens") * F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    chunk = F.least(F.floor(point / F.col("_of_source") * chunks), F.lit(chunks - 1))
    return [t.join(parts, same).select(*t.columns, chunk.cast("bigint").alias("chunk"), place.alias("place")) for t in tables]


def opening_debts(rows: DataFrame) -> DataFrame:
    """For each chunk and source in it: its share of all tokens, what it is owed at the start, and the chunk's first sequence.

    Windows run over one row per chunk (and source), not over documents.
    """
    per = stored(rows.groupBy("chunk", "source").agg(F.sum("tokens").alias("tokens")))
    before = Window.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = per.groupBy("chunk").agg(F.sum("tokens").alias("all"))
    sequences = F.floor(F.col("all") / WINDOW) + F.bit_count(F.pmod("all", F.lit(WINDOW)))
    chunks = chunks.select(
        "chunk", F.coalesce(F.sum("all").over(before), F.lit(0)).alias("before"),
        F.coalesce(F.sum(sequences).over(before), F.lit(0)).alias("sequence"), F.sum("all").over(Window.partitionBy()).alias("total"))
    own = Window.partitionBy("source")
    served = F.coalesce(F.sum("tokens").over(own.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    per = per.select("chunk", "source", served.alias("served"), F.sum("tokens").over(own).alias("of_source"))
    share = F.col("of_source") / F.col("total")
    owed = share * F.col("before") - F.col("served")
    return per.join(chunks, "chunk").select(
        F.col("chunk").alias("chunk"), F.col("source").alias("source"), share.alias("share"), owed.alias("owed"), "sequence")


def window_lengths(tokens: int, window: int = WINDOW) -> list[int]:
    """Full windows, then the rest as falling powers of two."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << i for i in range(rest.bit_length() - 1, -1, -1) if rest >> i & 1]


def deal(queues: dict, share: dict, owed: dict, lengths: list[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Deficit round-robin over ``queues`` of (document, tokens): yields document, start, length, window, offset."""
    at = dict.fromkeys(queues, 0)
    for number, length in enumerate(lengths):
        for source in owed:
            owed[source] += share[source] * length
        offset = 0
        while offset < length:
            source = max(queues, key=owed.__getitem__)
            document, tokens = queues[source][0]
            take = min(max(int(owed[source]), PIECE), tokens - at[source], length - offset)
            yield document, at[source], take, number, offset
            offset, at[source] = offset + take, at[source] + take
            owed[source] -= take
            if at[source] == tokens:
                at[source] = 0
                queues[source].popleft()
                if not queues[source]:
                    del queues[source]


def pack_chunk(documents: pa.Table, debts: pa.Table) -> pa.Table:
    """The pieces of one chunk."""
    documents = documents.sort_by([("source", "ascending"), ("place", "ascending")])
    sources, tokens = documents["source"].to_pylist(), documents["tokens"].to_pylist()
    ids = [pa.decompress(x, n * 4, "zstd", asbytes=True) for x, n in zip(documents["ids"].to_pylist(), tokens)]
    queues: dict = {}
    for i, (source, n) in enumerate(zip(sources, tokens)):
        queues.setdefault(source, deque()).append((i, n))
    names = debts["source"].to_pylist()
    share, owed = (dict(zip(names, debts[c].to_pylist())) for c in ("share", "owed"))
    pieces = list(deal(queues, share, owed, window_lengths(sum(tokens))))
    document, start, length, number, offset = (pa.array(c, pa.int64()) for c in zip(*pieces))
    first = debts["sequence"][0].as_py()
    return pa.table({
        "doc_id": documents["doc_id"].take(document), "source": documents["source"].take(document), "start": start, "length": length,
        "ids": pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces], pa.binary()),
        "doc_tokens": documents["tokens"].take(document),
        "sequence_id": pa.array([first + x[3] for x in pieces], pa.int64()), "offset": offset,
    })


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: where it starts there, its ids (little-endian 32-bit) and its place in a sequence.

    ``tokenizer`` is the path of a tokenizers file that splits at white space.
    Every token lies in one piece, ``end_id`` after each document included; a
    null or empty text is that token alone. Documents without a source share
    a queue. A row that is repeated is packed as often. As all tokens are
    packed, the mixture is that of ``docs``; for another one, repeat or drop
    documents first (``mixing.mix_sources``).
    """
    rows = stored(tokenised(docs, tokenizer, end_id))
    sizes = stored(rows.select("part", "source", "before", "tokens"))
    rows, sizes = spread(sizes, rows, sizes)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, source string, start bigint, length bigint, ids binary, doc_tokens bigint, "
              "sequence_id bigint, offset bigint")
    debts = opening_debts(sizes)
    return rows.groupBy("chunk").cogroup(debts.groupBy("chunk")).applyInArrow(pack_chunk, schema)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document, with the checksum of its ids."""
    pieces = pack(read(spark, root, "documents"), default_tokenizer())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
