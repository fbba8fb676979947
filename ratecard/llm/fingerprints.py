"""Fingerprints of documents that show how much of their wording they share.

Consistent weighted sampling: each word, weighted by how often it occurs, draws
two gamma-distributed numbers and a uniform one for every sample; they place the
weight on a grid of the word's own and rank it.  The lowest rank gives the
sample.  Two texts agree in a sample with a probability equal to the generalised
Jaccard similarity of their word counts: the sum of the smaller over the sum of
the larger counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecard.llm.words import MULTIPLIER, WordHashes, mix

SAMPLES = 128
POOL = 4096
CHUNK = 1024


@lru_cache(maxsize=1)
def _pools() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Draws for every sample: grid steps, ranks (as logarithms) and grid offsets.

    A word picks a row of each pool by different bits of its hash.
    """
    random = np.random.default_rng(2010)
    shape = (POOL, SAMPLES)
    return (
        random.gamma(2, 1, shape).astype(np.float32),
        np.log(random.gamma(2, 1, shape)).astype(np.float32),
        random.random(shape).astype(np.float32),
    )


def fingerprint(hashes: np.ndarray) -> np.ndarray:
    """The fingerprint, 16 bits for each sample, of a text's word hashes; all 0 without words."""
    codes = np.zeros(SAMPLES, np.uint64)
    best = np.full(SAMPLES, np.inf, np.float32)
    terms, counts = np.unique(hashes, return_counts=True)
    steps, ranks, offsets = _pools()
    weights = np.log(counts).astype(np.float32)[:, None]
    every = np.arange(SAMPLES)
    for i in range(0, len(terms), CHUNK):
        chosen = terms[i : i + CHUNK]
        step = steps[chosen % POOL]
        offset = offsets[(chosen >> np.uint64(12)) % POOL]
        level = np.floor(weights[i : i + CHUNK] / step + offset)
        rank = ranks[(chosen >> np.uint64(24)) % POOL] - step * (level - offset + 1)
        lowest = rank.argmin(0)
        better = rank[lowest, every] < best
        best = np.where(better, rank[lowest, every], best)
        found = mix(chosen[lowest] + level[lowest, every].astype(np.int64).astype(np.uint64) * MULTIPLIER)
        codes = np.where(better, found >> np.uint64(48), codes)
    return codes.astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated similarity (0 to 1) of the texts behind two fingerprints."""
    return float((a == b).mean())


def with_successors(docs: DataFrame, least_blocks: int = 1024, block_rows: int = 20_000) -> DataFrame:
    """Deal out (doc_id, text) so that each document is followed by the next one by id.

    Returns (block, extra, doc_id, text), sorted.  A block is a range of ids, which
    starts at a document's own id; its last row, marked ``extra``, repeats the first
    document of the block after it, or of the first block after the last.  Texts are
    read and shuffled once.  Large tables get more blocks, not larger ones.  No id
    may be null.
    """
    n, least = docs.agg(F.count("*"), F.min("doc_id")).first()
    blocks = max(least_blocks, n // block_rows)
    shares = [i / blocks for i in range(1, blocks)]
    borders = docs.agg(F.percentile_approx("doc_id", shares, 5 * blocks)).first()[0] or []
    firsts = np.unique(np.array([*borders, *([least] if n else [])], np.int64))

    @F.pandas_udf("array<struct<block:int,extra:boolean>>")
    def places(ids: pd.Series) -> pd.Series:
        block = np.searchsorted(firsts, ids, "right") - 1
        before = np.where(firsts[block] == ids, (block - 1) % len(firsts), -1)
        return pd.Series([[(b, False)] if e < 0 else [(b, False), (e, True)] for b, e in zip(block.tolist(), before.tolist())])

    dealt = docs.select(F.inline(places("doc_id")), "doc_id", "text")
    return dealt.repartition("block").sortWithinPartitions("block", "extra", "doc_id", F.xxhash64("text"))


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    sample = lambda text: fingerprint(hashes.of(text.encode()))
    last = None
    for batch in batches:
        out = {name: [] for name in ("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint", "near_edited", "near_next")}
        for extra, doc_id, text in zip(*(c.to_pylist() for c in batch.columns[1:])):
            text = text or ""
            own = sample(text)
            if last:
                last_id, last_text, last_own = last
                half = len(last_text) // 2
                edited = last_text[: len(last_text) - half] + text[:half]
                changed = sample(edited)
                values = (last_id, len(last_text), edited, last_own.tobytes().hex(), changed.tobytes().hex(), likeness(last_own, changed), likeness(last_own, own))
                for column, value in zip(out.values(), values):
                    column.append(value)
            last = None if extra else (doc_id, text, own)
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], list(out))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its second half taken from the next document.

    Returns (doc_id, n_chars, edited, fingerprint, edited_fingerprint, near_edited,
    near_next).  The next document is the one with the next larger id, after the
    last the first; rows with the same id follow each other.  A null text is
    empty.  Texts without words have the fingerprint of zeros and are alike.
    Rows without an id have no place in the order and are left out.
    """
    return with_successors(docs.where("doc_id is not null")).mapInArrow(
        _compared,
        "doc_id long, n_chars long, edited string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
