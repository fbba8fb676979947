"""Byte-level BPE encoding and decoding of texts of any length.

A text is encoded as a tree: halves are encoded on their own and neighbours are
joined.  Joining re-encodes a window around the seam.  The window grows outwards
to the nearest place where white space follows another character.  No match of
the split pattern reaches across such a place, and none before it depends on what
comes after, so the tokens outside the window are those of the whole text.
Decoding joins the bytes of the tokens in the same way.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How the texts behind the rank files were split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 1024
BREAK = re.compile(r"(?<=\S)(?=[ \t\n\r])")  # white space to every regular-expression library


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> "ByteBPE":
    """The codec for the content of a rank file, made once per process."""
    return ByteBPE(ranks)


class ByteBPE:
    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        ranked = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in ranked.items()}
        self.leaf_chars = leaf_chars
        self.leaf = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranked, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self.leaf_chars:
            return self.leaf.encode_ordinary(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, middle: int, end: int, left: list[int], right: list[int]) -> list[int]:
        window_start, reach = start, 64
        while middle - reach > start:
            found = [m.start() for m in BREAK.finditer(text, middle - reach, middle)]
            if found and found[-1] < middle:
                window_start = found[-1]
                break
            reach *= 2
        match = BREAK.search(text, middle + 1, end)
        window_end = match.start() if match else end
        kept = self._count(reversed(left), len(text[window_start:middle].encode()))
        skipped = self._count(right, len(text[middle:window_end].encode()))
        window = self.leaf.encode_ordinary(text[window_start:window_end])
        return left[: len(left) - kept] + window + right[skipped:]

    def _count(self, tokens: Iterator[int], size: int) -> int:
        """How many of the tokens hold the next ``size`` bytes."""
        count = 0
        for token in tokens if size else ():
            size -= len(self.tokens[token])
            count += 1
            if size <= 0:
                break
        return count

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_chars:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The content of a rank file; the folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Tokenizer:
    """Column functions that encode and decode with one rank file.

    The file, of a few megabytes at most, is read where the job is started and
    sent to the workers, so they need no copy of it.
    """

    def __init__(self, spark: SparkSession, ranks: bytes):
        self.ranks = spark.sparkContext.broadcast(ranks)

    def encode(self, text: str | Column) -> Column:
        """The token ids of a text, as an array; a null text has none."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            # One text at a time is a Python object, and all ids share one packed array.
            ids, ends = array("i"), [0]
            for text in texts:
                ids.extend(codec(ranks.value).encode(text.as_py() or ""))
                ends.append(len(ids))
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.asarray(ids)))

        return encode(text)

    def decode(self, ids: str | Column) -> Column:
        """The bytes that an array of token ids stands for; null stands for none."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            plain = (ids.values.to_numpy().tolist() if ids.is_valid else [] for ids in lists)
            return pa.array(map(codec(ranks.value).decode, plain), pa.binary())

        return decode(ids)
