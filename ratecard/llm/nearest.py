"""Approximate nearest neighbours by cosine, with multiprobe p-stable hashing.

1. Vectors are scaled to length 1, where a smaller distance means a larger cosine.
   In each of several tables, a vector's bucket is given by a few projections on
   normally distributed directions, cut into intervals.
2. A query looks into its own bucket and those next to it, in the order of how
   likely they hold a neighbour: the nearer the query lies to the borders it
   crosses, the earlier.
3. The exact cosine is taken with every vector of a probed bucket.  Each bucket
   hands on only its nearest few, and the tables' finds are merged.

A large bucket is searched in blocks, each by its own task.  Of equal vectors only as
many are looked at as can be in a result.  Queries that found too few neighbours are
compared with all vectors, in blocks as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecard.llm.words import MULTIPLIER, mix
from ratecard.session import materialize

BLOCK_ROWS = 8192
FOUND = "query_id long, vec_id long, score double"


def _unit(vectors: list[np.ndarray]) -> np.ndarray:
    """Rows of length 1; first scaled by the largest component, so that no square overflows."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def bucket_keys(rows: np.ndarray, table: int, hashes: int, width: float, probes: int) -> np.ndarray:
    """The first ``probes`` buckets of each row in one table, the likeliest first; the first is its own."""
    dimensions = rows.shape[1]
    random = np.random.default_rng([table, dimensions])
    places = rows @ random.normal(size=(dimensions, hashes)) / width + random.random(hashes)
    own = np.floor(places)
    below = places - own
    steps = np.array(list(product((0, -1, 1), repeat=hashes)))
    costs = below**2 @ (steps == -1).T + (1 - below) ** 2 @ (steps == 1).T
    order = np.argsort(costs, axis=1, kind="stable")[:, :probes]
    buckets = (own[:, None, :] + steps[order]).astype(np.int64).astype(np.uint64)
    keys = np.full(buckets.shape[:2], table * 65536 + dimensions, np.uint64)
    for i in range(hashes):
        keys = mix(keys * MULTIPLIER + buckets[:, :, i])
    return keys.view(np.int64)


def _with_keys(tables: int, hashes: int, width: float, probes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(v) for v in batch.column(1).to_pylist()]
            lengths = np.array([len(v) for v in vectors])
            for length in np.unique(lengths):
                chosen = np.flatnonzero(lengths == length)
                rows = _unit([vectors[i] for i in chosen])
                for table in range(tables):
                    keys = bucket_keys(rows, table, hashes, width, probes)
                    picked = batch.take(pa.array(np.repeat(chosen, keys.shape[1])))
                    yield pa.RecordBatch.from_arrays([*picked.columns, pa.array(keys.ravel())], ["id", "vector", "key"])

    return run


def _nearest_in_block(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if vectors.num_rows and queries.num_rows:
            ids, query_ids = vectors.column("id").to_numpy(), queries.column("id").to_numpy()
            rows, query_rows = (_unit([np.array(v) for v in t.column("vector").to_pylist()]) for t in (vectors, queries))
            for start in range(0, len(query_ids), 256):
                part = slice(start, start + 256)
                scores = np.where(query_ids[part, None] == ids, -np.inf, query_rows[part] @ rows.T)
                # Matrix products round by position: take all that may tie, and score those one by one.
                last = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids)), None]
                query, row = np.nonzero((scores >= last - 1e-12) & (scores > -np.inf))
                exact = (query_rows[part][query] * rows[row]).sum(1)
                order = np.lexsort((ids[row], -exact, query))
                query, row, exact = query[order], row[order], exact[order]
                rank = np.arange(len(query)) - np.searchsorted(query, query)
                for name, values in zip(found, (query_ids[part][query], ids[row], exact)):
                    found[name].append(values[rank < k])
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table({name: pa.array(np.concatenate(v) if v else [], t) for (name, v), t in zip(found.items(), types)})

    return search


def _search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query in each block of the buckets that it shares a key with."""
    blocks = index.groupBy("key").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    index = index.join(blocks, "key").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).drop("blocks")
    queries = queries.join(blocks, "key").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    return index.groupBy("key", "block").cogroup(queries.groupBy("key", "block")).applyInArrow(_nearest_in_block(k), FOUND)


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 5, tables: int = 5, hashes: int = 4, width: float = 1.5, probes: int = 16
) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the ``k`` vectors of largest cosine found for each query.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored.  The nearest
    come first, ties by the smaller id.  A query is not its own neighbour, and rows that
    share an id count as one vector.  Rows without an id, and vectors that are null, empty,
    zero or hold a null or non-finite number, take no part; vectors of different lengths are
    not compared.  A query has fewer than ``k`` rows only if there are no more candidates.
    """
    usable = """vec_id is not null and exists(embedding, x -> x <> 0)
        and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"""
    clean = lambda df: df.where(usable).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    # No result holds more than k of several equal vectors, and one of them may be the query.
    same = Window.partitionBy("vector").orderBy("id")
    candidates = clean(vectors).withColumn("nth", F.dense_rank().over(same)).where(F.col("nth") <= k + 1).drop("nth").distinct()
    candidates, queries = materialize(candidates, "vectors"), materialize(clean(queries), "queries")
    schema = f"id long, vector {candidates.schema['vector'].dataType.simpleString()}, key long"
    index = candidates.mapInArrow(_with_keys(tables, hashes, width, 1), schema)
    probed = queries.mapInArrow(_with_keys(tables, hashes, width, probes), schema)
    in_buckets = materialize(_search(index, probed, k), "neighbours").distinct()

    served = in_buckets.groupBy("query_id").agg(F.countDistinct("vec_id").alias("n")).where(F.col("n") >= k)
    rest = queries.join(served, F.col("id") == F.col("query_id"), "left_anti")
    by_length = F.size("vector").cast("long").alias("key")
    everywhere = _search(candidates.select("*", by_length), rest.select("*", by_length), k)
    found = in_buckets.union(everywhere).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
