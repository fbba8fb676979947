"""Drawing documents that resemble a target collection.

Importance resampling on hashed n-grams: the runs of one to three words of both
collections are counted in a fixed number of buckets.  A bucket gains what it is
more frequent in the target than in the documents, on a logarithmic scale; a
document's weight is the sum over its runs.  Adding Gumbel noise to the weights
and taking the highest scores draws without replacement in proportion to them.

Each batch of texts keeps its runs in an open-addressed table of NumPy arrays.
Slots are found by keys made of the words' XXH64 and confirmed on the bytes, so
each different run has one slot for its bucket and count, where every occurrence
then looks up what it gains.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecard.functions.sequence import ordered_rank
from ratecard.llm.words import MULTIPLIER, mix, utf8
from ratecard.session import materialize

BUCKETS = 10_000
LONGEST = 3
BATCH_WORDS = 200_000
SCALE = 1000

#: Digits, letters in lower case and everything outside ASCII make words; the rest separates them.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@lru_cache(maxsize=1)
def _zeros() -> list[np.ndarray]:
    """For 1, 2, 4, ... zero bytes: what they make of a CRC32 before them, by each byte of it."""
    values = [v << 8 * byte for byte in range(4) for v in range(256)]
    tables = [np.array([crc32(b"\0", v) ^ crc32(b"\0") for v in values], np.uint32).reshape(4, 256)]
    while len(tables) < 32:
        tables.append(_through(tables[-1], tables[-1]))
    return tables


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC32 of two texts in a row, from that of each and the length of the second."""
    crc = first.copy()
    for bit in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero(length >> bit & 1)
        crc[at] = _through(_zeros()[bit], crc[at])
    return crc ^ second


class RunTable:
    """The different runs of up to three words in a batch.

    ``slot`` holds the slot of every occurrence, ``owner`` the row of the batch
    that it belongs to; ``bucket`` and ``count`` have one place for each slot.
    ``own`` tells which words start runs; ``left`` how many words follow, itself
    included, before the text ends.
    """

    def __init__(self, found: list[bytes], row: np.ndarray, own: np.ndarray, left: np.ndarray):
        self.text = b" ".join(found) + bytes(8)
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.cumsum(lengths + 1) - 1
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
        word_crcs = np.fromiter(map(crc32, found), np.uint32, len(found))
        spaced_crcs = joined_crc(np.full(len(found), crc32(b" "), np.uint32), word_crcs, lengths)
        keys, crcs, starts, stops, rows = [], [], [], [], []
        key, crc = np.zeros(len(found), np.uint64), word_crcs.copy()
        for n in range(1, LONGEST + 1):
            at = np.flatnonzero(own & (left >= n))
            key[at] = mix(key[at] * MULTIPLIER + hashes[at + n - 1])
            if n > 1:
                crc[at] = joined_crc(crc[at], spaced_crcs[at + n - 1], lengths[at + n - 1] + 1)
            keys.append(key[at])
            crcs.append(crc[at])
            starts.append(ends[at] - lengths[at])
            stops.append(ends[at + n - 1])
            rows.append(row[at])
        self.keys, self.starts, self.stops, self.owner = map(np.concatenate, (keys, starts, stops, rows))
        self._fill(np.concatenate(crcs))

    def _same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two occurrences are the same run, byte by byte."""
        eight = np.ndarray(len(self.text) - 7, "<u8", self.text, strides=(1,))
        length = self.stops[a] - self.starts[a]
        same = (self.keys[a] == self.keys[b]) & (length == self.stops[b] - self.starts[b])
        check, done = np.flatnonzero(same & (a != b)), 0
        while len(check):
            rest = np.minimum(length[check] - done, 8).astype(np.uint64)
            differ = eight[self.starts[a[check]] + done] ^ eight[self.starts[b[check]] + done]
            equal = differ << (np.uint64(64) - np.uint64(8) * rest) == 0
            same[check[~equal]] = False
            done += 8
            check = check[equal & (length[check] > done)]
        return same

    def _fill(self, crcs: np.ndarray) -> None:
        size = 1 << (2 * len(self.keys)).bit_length()
        holder = np.full(size, -1, np.int64)
        self.slot = (self.keys & np.uint64(size - 1)).astype(np.int64)
        waiting = np.arange(len(self.keys))
        while len(waiting):
            at = self.slot[waiting]
            free = holder[at] < 0
            holder[at[free]] = waiting[free]
            waiting = waiting[~self._same(waiting, holder[at])]
            self.slot[waiting] = (self.slot[waiting] + 1) & (size - 1)
        used = np.flatnonzero(holder >= 0)
        self.bucket = np.zeros(size, np.int32)
        self.bucket[used] = crcs[holder[used]] % BUCKETS
        self.count = np.bincount(self.slot, minlength=size)

    def bucket_counts(self) -> np.ndarray:
        return np.bincount(self.bucket, self.count, BUCKETS).astype(np.int64)

    def sums(self, gains: np.ndarray, rows: int) -> np.ndarray:
        """The gains of all occurrences, added up for each row of the batch."""
        return np.bincount(self.owner, gains[self.bucket][self.slot], rows).astype(np.int64)


def _tables(texts: list[list[bytes]]) -> Iterator[RunTable]:
    """Tables over the words of a batch; a long text is spread over several without losing a run."""
    found, row, own, left = [], [], [], []

    def table() -> RunTable:
        made = RunTable(found.copy(), *map(np.concatenate, (row, own, left)))
        for part in (found, row, own, left):
            part.clear()
        return made

    for i, text in enumerate(texts):
        for start in range(0, len(text), BATCH_WORDS):
            stop = min(start + BATCH_WORDS, len(text))
            part = text[start : stop + LONGEST - 1]
            found += part
            row.append(np.full(len(part), i))
            own.append(np.arange(len(part)) < stop - start)
            left.append(np.arange(len(part), 0, -1))
            if len(found) >= BATCH_WORDS:
                yield table()
    if found:
        yield table()


def _word_lists(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, a bounded number of texts at a time."""
    every = map(words, utf8(texts))
    while some := list(islice(every, 500)):
        yield some


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in _word_lists(batch.column(0)):
            for table in _tables(texts):
                counts += table.bucket_counts()
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    counts = np.zeros(BUCKETS, np.int64)
    found = docs.select("text").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for bucket, n in found.collect():  # BUCKETS rows at most
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in thousandths, rounded down; every bucket counts once more than it occurs."""
    ratio = (target + 1.0) * (documents.sum() + BUCKETS) / ((documents + 1.0) * (target.sum() + BUCKETS))
    return np.floor(SCALE * np.log(ratio))


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, weights = [], []
            for texts in _word_lists(batch.column(1)):
                total = np.zeros(len(texts), np.int64)
                for table in _tables(texts):
                    total += table.sums(gains, len(texts))
                n_words += map(len, texts)
                weights += total.tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(weights, pa.int64())], ["doc_id", "n_words", "weight"])

    return run


def draw_alike(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Return (doc_id, n_features, weight, score, rank) for every row of ``docs``.

    Of the documents with ``least_words`` words or more, ``percent`` percent are
    drawn (rounded down): those with the highest scores, ties going to the
    smaller id.  They are numbered by ``rank`` in that order; the others have no
    rank.  ``docs`` needs ``doc_id`` and ``text``, ``target`` only ``text``; other
    columns are ignored.  A null text has no words and weighs 0.  A row without
    an id has no score and takes no part in the draw.  Rows that share an id get
    the same noise and count singly.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    weighed = docs.select("doc_id", "text").mapInArrow(_weigh(gains), "doc_id long, n_words long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    n_features = sum(F.greatest(F.col("n_words") - n, F.lit(0)) for n in range(LONGEST))
    scored = weighed.select(
        "doc_id", n_features.cast("long").alias("n_features"), "weight", (F.col("weight") + F.floor(-SCALE * F.log(-F.log(uniform)))).alias("score"),
        F.coalesce((F.col("n_words") >= least_words) & F.col("doc_id").isNotNull(), F.lit(False)).alias("eligible"),
    )
    scored = materialize(scored, "importance-scores")
    n_drawn = scored.where("eligible").count() * percent // 100
    falling = -F.col("score")
    steps = [F.floor(falling / 65536), F.floor(falling / 256), falling]
    ranked = ordered_rank(scored.where("eligible"), [falling, "doc_id", "weight"], steps, output="place")
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = ranked.select(*columns, F.when(F.col("place") <= n_drawn, F.col("place")).cast("long").alias("rank"))
    return drawn.union(scored.where("not eligible").select(*columns, F.lit(None).cast("long")))
