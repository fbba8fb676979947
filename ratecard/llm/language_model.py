"""Scores of texts under a word-pair model held in a log-frequency Bloom filter.

All words and all pairs of neighbouring words of the learning texts are counted, and
every count is used.  Where a count is looked up depends on how frequent it is:

* Words that make up at least 1 in ``most_words`` of all tokens are the vocabulary, so
  there are no more than that.  Their counts are sent to every worker.
* Pairs of vocabulary words that make up at least 1 in ``most_pairs`` of all tokens are
  in the filter, which is sent to every worker as well.  A pair enters once for each
  level of its count on a logarithmic scale; its count is read back by probing level
  after level until one is missing.  Level k has at most most_pairs / 1.5**(k - 1)
  pairs, which bounds the filter at 72 MB.
* All other words and pairs meet in a shuffle.  Each occurrence goes to the task that
  gets every occurrence of its pair (or of its last word, if that is not in the
  vocabulary), so counting them and scoring with the count are one step.

The probability of a word is its count after the word before it, plus ``PRIOR`` times
its share of all tokens, over the sum of that for all words (Dirichlet smoothing).  So
probabilities add up to 1 but for the filter's rare false hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecard.llm.words import MULTIPLIER, WordHashes, mix, slices, utf8
from ratecard.session import materialize

END = xxhash.xxh3_64_intdigest(b"\n")  # no word holds a line end
MOST_WORDS = 2**20
MOST_PAIRS = 2**23
PRIOR = 100.0
STEP = 1.5
BITS_PER_ENTRY = 24
SEGMENTS = 251


def tokens(hashes: WordHashes, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of the texts, each text closed by an end, and where each text starts."""
    parts = [np.append(hashes.of(text), np.uint64(END)) for text in texts]
    starts = np.cumsum([0, *map(len, parts)])[:-1]
    return np.concatenate(parts or [np.empty(0, np.uint64)]).view(np.int64), starts


def word_pairs(found: np.ndarray) -> np.ndarray:
    """A hash of each token and the one before it; the end of a text stands before the next text."""
    after = found.view(np.uint64)
    before = np.append(np.uint64(END), after[:-1])
    return mix(before * MULTIPLIER + after).view(np.int64)


def _masks(pairs: np.ndarray, level: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash that picks the filter's 64-bit word for (pair, level), and the five bits set in it."""
    place = mix(pairs.view(np.uint64) * MULTIPLIER + np.asarray(level, np.uint64))
    bits, mask = mix(place + MULTIPLIER), np.zeros(len(pairs), np.uint64)
    for i in range(5):
        mask |= np.uint64(1) << (bits >> np.uint64(6 * i) & np.uint64(63))
    return place, mask


@dataclass
class PairModel:
    """What every worker gets: the vocabulary in the order of its hashes, and the filter.

    ``counts`` and ``rounded_off`` (what the filter's levels leave out of the counts of
    a word's pairs) start with an entry for words outside the vocabulary.
    """

    words: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_words: int
    least: float = 1
    rounded_off: np.ndarray | None = None
    bits: np.ndarray | None = None

    def classes(self, found: np.ndarray) -> np.ndarray:
        """The place of each word in the vocabulary, from 1; 0 for other words."""
        if not len(self.words):
            return np.zeros(len(found), np.int64)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        return np.where(self.words[at] == found, at + 1, 0)

    def classes_before(self, classes: np.ndarray) -> np.ndarray:
        return np.append(self.classes(np.array([END], np.uint64).view(np.int64)), classes[:-1])

    def pair_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Counts read from the filter, rounded down to a level; 0 for pairs that are not in it."""
        pairs, inverse = np.unique(pairs, return_inverse=True)
        counts, left = np.zeros(len(pairs)), np.arange(len(pairs))
        size = len(self.bits) // SEGMENTS
        level = 1
        while len(left):
            place, mask = _masks(pairs[left], level)
            at = (pairs[left] % SEGMENTS) * size + (place % np.uint64(size)).astype(np.int64)
            left = left[self.bits[at] & mask == mask]
            counts[left] = self.least * STEP ** (level - 1)
            level += 1
        return counts[inverse]

    def gains(self, found: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How much the pair model adds to each token's single-word score, and which pairs are still to be counted.

        The share that a word leaves to single words is booked on the word itself, as each
        token stands before another one exactly once.  It is 0 here for words outside the vocabulary.
        """
        before = self.classes_before(classes)
        known = np.flatnonzero((classes > 0) & (before > 0))
        pairs = np.zeros(len(found))
        # A false hit can't count more than the rarer of the two words.
        most = np.minimum(self.counts[classes[known]], self.counts[before[known]])
        pairs[known] = np.minimum(self.pair_counts(word_pairs(found)[known]), most)
        share = (self.counts[classes] + 1) / (self.n_tokens + self.n_words + 1)
        left_to_words = np.where(classes > 0, PRIOR / (self.counts - self.rounded_off + PRIOR)[classes], 1)
        return np.log10(left_to_words) + np.log10(1 + pairs / (PRIOR * share)), pairs == 0


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in slices(batches):
        words, counts = np.unique(tokens(hashes, utf8(batch.column(0)))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])


def _count_pairs(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, model = WordHashes(), shared.value
        for batch in slices(batches):
            found = tokens(hashes, utf8(batch.column(0)))[0]
            classes = model.classes(found)
            before = model.classes_before(classes)
            both = (classes > 0) & (before > 0)
            pairs, first, counts = np.unique(word_pairs(found)[both], return_index=True, return_counts=True)
            arrays = [pa.array(pairs), pa.array(before[both][first]), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(arrays, ["pair", "before", "n"])

    return run


def _segment(size: int):
    def build(table: pa.Table) -> pa.Table:
        pairs, levels = (table.column(c).to_numpy() for c in ("pair", "level"))
        nth = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels) + 1
        place, mask = _masks(np.repeat(pairs, levels), nth)
        bits = np.zeros(size, np.uint64)
        np.bitwise_or.at(bits, (place % np.uint64(size)).astype(np.int64), mask)
        return pa.table({"segment": table.column("segment")[:1], "bits": pa.array([bits.tobytes()], pa.binary())})

    return build


def train_pair_model(docs: DataFrame, most_words: int = MOST_WORDS, most_pairs: int = MOST_PAIRS) -> PairModel:
    """Count the words of all texts and the pairs of frequent words; a null text is an empty one.

    What reaches the caller's process is bounded by the two limits: the vocabulary,
    one row for each of its words, and the filter.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    words = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = materialize(words, "word-counts")
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("n") * most_words >= n_tokens).toPandas().sort_values("word")
    model = PairModel(common.word.to_numpy(np.int64), np.r_[0, common.n].astype(float), n_tokens, n_words)

    model.least = max(1, n_tokens / most_pairs)
    pairs = texts.mapInArrow(_count_pairs(spark.sparkContext.broadcast(model)), "pair long, before long, n long")
    pairs = pairs.groupBy("pair", "before").agg(F.sum("n").alias("n")).where(F.col("n") >= model.least)
    level = (F.floor(F.log(F.col("n") / model.least) / float(np.log(STEP)) + 1e-9) + 1).cast("int")
    pairs = materialize(pairs.select("*", level.alias("level"), F.pmod("pair", F.lit(SEGMENTS)).alias("segment")), "word-pairs")
    rounded = F.col("n") - model.least * F.pow(F.lit(STEP), F.col("level") - 1)
    kept = pairs.groupBy("before").agg(F.sum(rounded).alias("rounded_off"), F.sum("level").alias("levels")).toPandas()
    model.rounded_off = np.zeros(len(model.counts))
    model.rounded_off[kept.before] = kept.rounded_off

    size = int(kept.levels.sum()) * BITS_PER_ENTRY // 64 // SEGMENTS + 1
    segments = pairs.groupBy("segment").applyInArrow(_segment(size), "segment long, bits binary").collect()
    model.bits = np.zeros(SEGMENTS * size, np.uint64)
    for segment, bits in segments:
        model.bits[segment * size : (segment + 1) * size] = np.frombuffer(bits, np.uint64)
    return model


TEXT_SUMS = "struct<doc_id: long, n_tokens: long, n_known: long, base: double, gain: double>"


def _look_up(shared):
    """One row with the sums of what is known for each text, and one for each token whose pair is still to be counted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, model = WordHashes(), shared.value
        for batch in slices(batches):
            rows, learnt = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "learnt"))
            found, starts = tokens(hashes, utf8(batch.column("text")))
            classes = model.classes(found)
            gains, open_pairs = model.gains(found, classes)
            lengths = np.diff(np.r_[starts, len(found)])
            sums = {
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_tokens": pa.array(lengths),
                "n_known": pa.array(np.add.reduceat((classes > 0).astype(np.int64), starts)),
                "base": pa.array(np.add.reduceat(np.log10(model.counts[classes] + 1), starts)),
                "gain": pa.array(np.add.reduceat(gains, starts)),
            }
            sums = pa.StructArray.from_arrays(list(sums.values()), list(sums))
            at, text = np.flatnonzero(open_pairs), np.repeat(np.arange(len(rows)), lengths)[open_pairs]
            pairs, rare = word_pairs(found)[at], classes[at] == 0
            whole, none = len(rows), pa.nulls(len(rows), pa.int64())
            arrays = {
                "place": pa.array(np.r_[mix(rows.astype(np.uint64)).view(np.int64), np.where(rare, found[at], pairs)]),
                "row": pa.array(np.r_[rows, rows[text]]),
                "rare_pair": pa.concat_arrays([none, pa.array(pairs, mask=~rare)]),
                "n_word": pa.concat_arrays([none, pa.array(model.counts[classes[at]].astype(np.int64), mask=rare)]),
                "learnt": pa.array(np.r_[np.zeros(whole, np.int32), learnt[text].astype(np.int32)]),
                "sums": pa.concat_arrays([sums, pa.nulls(len(at), sums.type)]),
            }
            yield pa.RecordBatch.from_arrays(list(arrays.values()), list(arrays))

    return run


def score_texts(docs: DataFrame, learn: Column, most_words: int = MOST_WORDS, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    The model is learnt from the rows for which ``learn`` is true.  ``docs`` needs
    ``doc_id`` and ``text``; other columns are ignored.  The tokens of a text are its words
    and one end, so a null or empty text has one.  ``n_known`` counts the tokens seen in
    learning texts.  Scores are log10 probabilities of the whole text: ``score`` by the pair
    model, ``base_score`` by single words with one added to every count.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learnt"))
    model = train_pair_model(docs.where("learnt"), most_words, most_pairs)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    columns = f"place long, row long, rare_pair long, n_word long, learnt int, sums {TEXT_SUMS}"
    found = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_look_up(shared), columns)
    # A vocabulary word's place is its pair; another word's place holds all its pairs.
    n_pair = F.sum("learnt").over(Window.partitionBy("place", "rare_pair"))
    n_word = F.coalesce("n_word", F.sum("learnt").over(Window.partitionBy("place")))
    found = found.withColumn("n_pair", n_pair).withColumn("n_word", n_word)

    all_words = float(model.n_tokens + model.n_words + 1)
    rare = lambda value: F.when(F.col("rare_pair").isNotNull(), value).otherwise(0)
    pair_gain = F.log10(1 + F.col("n_pair") * all_words / (PRIOR * (F.col("n_word") + 1)))
    total = lambda name, value: F.sum(F.coalesce(f"sums.{name}", value))
    n_tokens = F.max("sums.n_tokens")
    base = total("base", rare(F.log10(F.col("n_word") + 1.0))) - n_tokens * float(np.log10(all_words))
    scored = found.groupBy("row").agg(
        F.max("sums.doc_id").alias("doc_id"),
        n_tokens.alias("n_tokens"),
        total("n_known", rare((F.col("n_word") > 0).cast("long"))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (base + total("gain", pair_gain + rare(F.log10(PRIOR / (F.col("n_word") + PRIOR))))).alias("score"),
    )
    return scored.drop("row")
