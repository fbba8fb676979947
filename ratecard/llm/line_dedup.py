"""Removal of lines that repeat across documents.

A line's key is the line without white space at its ends and with ``A``-``Z``
lower-cased.  A key found in several documents stays only in the one with the
smallest id; short keys are left alone.

1. Hashes of all keys are dealt out by range of (key, document) and sorted by
   key, document and position.  A key that a large share of all documents holds
   is thereby spread over as many tasks as it needs.
2. Each task reads its rows once, in order, and remembers just the first
   document of the current key; lines of later documents are dropped.  A range
   may begin in the middle of a key, so the first holder in each range is
   settled afterwards from one row for each end of a range.
3. What comes back is a compressed bitmap per document, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratecard.llm.words import utf8
from ratecard.session import materialize

SPACES = b" \t\n\v\f\r"


def _characters(line: bytes) -> int:
    return len(line) if line.isascii() else len(line.decode("utf-8", "replace"))


def _keys(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, digests = [], [], []
            for row, text in enumerate(utf8(batch.column(2))):
                for number, line in enumerate(text.lower().split(b"\n")):
                    key = line.strip(SPACES)
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or _characters(key) >= min_chars):
                        rows.append(row)
                        lines.append(number)
                        digests.append(xxhash.xxh3_128_digest(key))
            halves = np.frombuffer(b"".join(digests), ">i8").reshape(-1, 2).astype(np.int64)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(rows), batch.column(1).take(rows), pa.array(lines, pa.int64())],
                ["high", "low", "doc_id", "version", "line"],
            )

    return run


def _later_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by key, document and line: the lines of all but a key's first document.

    Those have no key.  Rows with a key are open: the lines that the first document
    of the range's first key has, and, with line -1, the first document of its last key.
    """
    first_key = key = holder = None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc, version, line = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        starts = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])])
        holders = doc[starts]
        if (high[0], low[0]) == key:
            holders[0] = holder
        first_key = first_key or (high[0], low[0])
        holder_of = np.repeat(holders, np.diff(np.r_[starts, len(doc)]))
        later = doc != holder_of
        opening = ~later & (high == first_key[0]) & (low == first_key[1])
        chosen = np.flatnonzero(later | opening)
        decided = later[chosen]
        yield pa.RecordBatch.from_arrays(
            [pa.array(high[chosen], mask=decided), pa.array(low[chosen], mask=decided), *(pa.array(c[chosen]) for c in (doc, version, line))],
            ["high", "low", "doc_id", "version", "line"],
        )
        key, holder = (high[-1], low[-1]), holders[-1]
    if key:
        yield pa.RecordBatch.from_arrays(
            [pa.array([int(x)], pa.int64()) for x in (*key, holder, 0, -1)], ["high", "low", "doc_id", "version", "line"]
        )


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for dropped in batch.column(2).to_pylist():
            keep = np.ones(max(dropped) // 8 * 8 + 8, bool)  # whole bytes: packing would fill up with 0
            keep[dropped] = False
            packed.append(zlib.compress(np.packbits(keep).tobytes()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(packed, pa.binary())], ["doc_id", "version", "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return (doc_id, version, keep) for the documents that lose lines.

    ``version`` is the ``xxhash64`` of the text, which tells rows with the same id
    apart; ``keep`` is a compressed bitmap with a bit for each line up to the
    last dropped one.  Keys shorter than ``min_chars`` characters are ignored.
    """
    columns = "high long, low long, doc_id long, version long, line long"
    texts = docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    keys = materialize(texts.mapInArrow(_keys(min_chars), columns), "line-keys")
    ordered = keys.repartitionByRange("high", "low", "doc_id").sortWithinPartitions("high", "low", "doc_id", "line")
    found = materialize(ordered.mapInArrow(_later_holders, columns), "repeated-lines")
    open_rows = found.where("high is not null")
    holders = open_rows.groupBy("high", "low").agg(F.min("doc_id").alias("holder"))
    settled = open_rows.join(holders, ["high", "low"]).where("doc_id > holder and line >= 0")
    dropped = found.where("high is null").select("doc_id", "version", "line").union(settled.select("doc_id", "version", "line"))
    lists = dropped.groupBy("doc_id", "version").agg(F.collect_list("line").alias("lines"))
    return lists.mapInArrow(_bitmaps, "doc_id long, version long, keep binary")


def _without_dropped(text_at: int, fields: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            texts, counts, drops = [], [], []
            for text, packed in zip(utf8(columns[text_at]), batch.column(1).to_pylist()):
                lines, dropped = text.count(b"\n") + 1, 0
                if packed:
                    keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)).astype(bool)
                    keep = np.r_[keep[:lines], np.ones(max(0, lines - len(keep)), bool)]
                    text = b"\n".join(line for line, stays in zip(text.split(b"\n"), keep) if stays)
                    dropped = int(lines - keep.sum())
                texts.append(text)
                counts.append(lines)
                drops.append(dropped)
            columns[text_at] = pa.array(texts, pa.binary()).cast(pa.string())
            row = pa.StructArray.from_arrays(columns, fields)
            yield pa.RecordBatch.from_arrays([row, pa.array(counts, pa.int64()), pa.array(drops, pa.int64())], ["row", "n_lines", "n_dropped"])

    return run


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return (row, n_lines, n_dropped) for every row of ``docs``.

    ``row`` is the whole row, of whatever columns, with the repeated lines taken
    out of ``text``; the counts are of its lines before and of the lines taken out.
    A null text is one empty line and comes back empty.  All lines of a key's
    first document stay, repeated ones too; rows that share an id count as one
    document.  A row without an id keeps all its lines and is no holder of any.
    """
    schema = StructType([StructField("row", docs.schema), StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
    bitmaps = keep_bitmaps(docs, min_chars)
    same = (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("version"))
    joined = rows.join(bitmaps, same, "left").select("row", "keep")
    return joined.mapInArrow(_without_dropped(docs.columns.index("text"), docs.columns), schema)
