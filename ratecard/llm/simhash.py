"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint has one bit for each bit of a 64-bit hash: 1 if over half of the
text's shingles have it set.  Documents are linked when their fingerprints differ
in at most ``radius`` bits, and groups are the connected components of the links.

1. Documents with equal fingerprints are one node, whatever their number.
2. The bits are cut into ``radius`` + 2 blocks.  Two linked fingerprints agree in at
   least two of them, so they meet in the shard of one of the pairs of blocks.
3. Each shard keeps its fingerprints in a BK-tree: a node's children are keyed by
   their distance to it, and a search follows only the edges whose distance is
   within the radius of its own.  Trees go where their shard's rows are; sending
   all of them to every worker would have no bound.
4. Thousands of edited copies of one text crowd into the same shards, where no
   edge can be left out.  Shards above ``CROWD`` are linked through middles
   instead: two fingerprints within the radius share a number that differs from
   either in at most half of it.  A fingerprint has a fixed number of those, so
   the work grows with the rows and not with their square.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecard.llm.components import connected_components
from ratecard.llm.words import utf8, words
from ratecard.session import materialize

SEED = 42
CROWD = 4096
VISITS = 1 << 20


def simhash(text: bytes, width: int = 4) -> int:
    """The fingerprint of a text, read as an unsigned number; 0 without words."""
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(found))
    n = len(found) - width + 1
    counts = np.zeros(64, np.int64)
    for first in range(0, n, 1 << 16):
        last = min(first + (1 << 16), n)
        runs = zip(starts[first:last].tolist(), ends[first + width - 1 : last + width - 1].tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in runs), ">u8", last - first)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def _fingerprints(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(text, width) for text in utf8(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return run


class BkForest:
    """One BK-tree for each shard of a batch, grown side by side.

    ``codes`` are sorted by ``shard``.  A node's children lie together in
    ``child``, from ``first`` to ``last``, in the order of their ``edge``.
    """

    def __init__(self, shard: np.ndarray, codes: np.ndarray):
        self.codes = codes
        self.root = np.searchsorted(shard, shard)
        parent, self.edge = np.full(len(codes), -1), np.zeros(len(codes), np.int64)
        falling = np.flatnonzero(self.root != np.arange(len(codes)))
        at = self.root[falling]
        while len(falling):
            distance = np.bitwise_count(codes[falling] ^ codes[at]).astype(np.int64)
            # The first code at each distance from a node becomes its child there; the others go on below it.
            _, first, group = np.unique(at * 65 + distance, return_index=True, return_inverse=True)
            child = falling[first]
            parent[child], self.edge[child] = at[first], distance[first]
            below = child[group]
            moving = below != falling
            falling, at = falling[moving], below[moving]
        self.child = np.lexsort((self.edge, parent))
        family = parent[self.child]
        self.first = np.searchsorted(family, np.arange(len(codes)))
        self.last = np.searchsorted(family, np.arange(len(codes)), "right")

    def near(self, query: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) of one shard that differ in ``radius`` bits or fewer."""
        found, at = [], self.root[query]
        while len(query):
            distance = np.bitwise_count(self.codes[query] ^ self.codes[at]).astype(np.int64)
            hit = (distance <= radius) & (query != at)
            found.append((query[hit], at[hit]))
            n = self.last[at] - self.first[at]
            reached = self.child[np.repeat(self.first[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            follow = np.abs(self.edge[reached] - np.repeat(distance, n)) <= radius
            query, at = np.repeat(query, n)[follow], reached[follow]
        return tuple(map(np.concatenate, zip(*found)))


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links between numbers as few: each number and the smallest that it is connected to."""
    names, places = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = places[: len(a)], places[len(a) :]
    least = np.arange(len(names))
    while True:
        before = least.copy()
        low = np.minimum(least[a], least[b])
        for end in (a, b):
            np.minimum.at(least, least[end], low)
        least = least[least]
        if (least == before).all():
            break
    linked = least != np.arange(len(names))
    return names[linked], names[least[linked]]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The two columns of rows sorted by the first, so that no value of it is split over two results."""
    rest = [np.zeros(0, np.int64)] * 2
    for batch in batches:
        key, value = (np.concatenate((old, new.to_numpy())) for old, new in zip(rest, batch.columns))
        cut = np.searchsorted(key, key[-1]) if len(key) else 0
        yield key[:cut], value[:cut]
        rest = key[cut:], value[cut:]
    yield tuple(rest)


def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in _forest(a, b)], ["a", "b"])


def _search_trees(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, codes in _whole_groups(batches):
            _, start, size = np.unique(shard, return_index=True, return_counts=True)
            some = np.repeat(size > 1, size)
            shard, codes, size = shard[some], codes[some].view(np.uint64), np.repeat(size, size)[some]
            if not len(codes):
                continue
            forest = BkForest(shard, codes)
            parts = np.searchsorted(np.cumsum(size), np.arange(VISITS, size.sum(), VISITS))
            for query in np.split(np.arange(len(codes)), parts):
                a, b = forest.near(query, radius)
                yield _links(codes[a], codes[b])

    return run


def _middles(radius: int):
    """Every number that differs from a fingerprint in at most half the radius (rounded up)."""
    flips = [sum(1 << bit for bit in bits) for n in range((radius + 1) // 2 + 1) for bits in combinations(range(64), n)]
    flips = np.array(flips, np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column(0).to_numpy().view(np.uint64)
            for some in np.array_split(codes, len(codes) // 200 + 1):
                middles = (some[:, None] ^ flips).ravel().view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(middles), pa.array(np.repeat(some, len(flips)).view(np.int64))], ["middle", "bits"])

    return run


def _link_by_middle(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for middle, codes in _whole_groups(batches):
            codes = codes.view(np.uint64)
            _, start, size = np.unique(middle, return_index=True, return_counts=True)
            a, b = codes, np.repeat(codes[start], size)
            near = (a != b) & (np.bitwise_count(a ^ b) <= radius)
            yield _links(a[near], b[near])

    return run


def fingerprint_links(codes: DataFrame, radius: int = 4) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``radius`` bits of each other.

    ``codes`` has one column ``bits`` of different 64-bit numbers and is read
    several times.  Not every two near ones are listed, but they are connected.
    """
    borders = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(borders, borders[1:])]
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    shards = [F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(signed(x | y)))) for i, (x, y) in enumerate(combinations(masks, 2))]
    members = codes.select(F.explode(F.array(*shards)).alias("shard"), "bits")
    crowded = materialize(members.groupBy("shard").count().where(F.col("count") > CROWD).select("shard"), "crowded-shards")
    calm = members.join(crowded, "shard", "left_anti")
    near = calm.repartition("shard").sortWithinPartitions("shard").mapInArrow(_search_trees(radius), "a long, b long")
    if crowded.isEmpty():
        return near
    middles = members.join(crowded, "shard", "left_semi").select("bits").distinct().mapInArrow(_middles(radius), "middle long, bits long")
    return near.union(middles.repartition("middle").sortWithinPartitions("middle").mapInArrow(_link_by_middle(radius), "a long, b long"))


def simhash_groups(docs: DataFrame, radius: int = 4, width: int = 4) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The
    fingerprint is written as 16 hexadecimal digits.  A text of fewer words than
    ``width`` is one shingle; a null text, or one without words, has the
    fingerprint 0 and is linked like any other.  ``component_id`` is the smallest
    id of the group.  Rows that share an id count as one document for it only if
    their texts are near.  A row without an id has no component and links nothing.
    """
    printed = materialize(docs.select("doc_id", "text").mapInArrow(_fingerprints(width), "doc_id long, bits long"), "simhashes")
    nodes = materialize(printed.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("id")), "simhash-nodes")
    components = connected_components(fingerprint_links(nodes.select("bits"), radius)).withColumnRenamed("node", "bits")
    named = nodes.join(components, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    of_code = materialize(named.join(least, "component").select("bits", "component_id"), "simhash-components")
    return printed.join(of_code, "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )
