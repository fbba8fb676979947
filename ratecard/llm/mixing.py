"""Mixing sources of documents to target weights.

Everything here is built-in Spark functions.

1. Each source gets a target number of words by its weight, at most a multiple
   of what it has; the excess goes to the other sources by weight.
2. A source is cut into blocks by a hash of its documents.  Its target becomes a
   quota of blocks: every block as often as the target holds the whole source,
   then blocks in permuted order for the rest.  Of the last block just enough
   documents are taken, largest first.
3. A tree splits the block quotas of all sources among the output shards: at
   each node a multivariate hypergeometric draw says how many blocks of each
   source go to the left half of the shards.  Only counts travel down the tree.
4. Shards draw disjoint ranges of each source's permuted blocks, and rows are
   shuffled within their shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecard.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"

# How many of ``quota`` blocks fall among ``draws`` taken from ``pool`` blocks.  The
# probabilities of all plausible numbers follow from one another, and the largest
# logarithm plus Gumbel noise picks each with its probability.
HYPERGEOMETRIC = """
aggregate(
  sequence(
    greatest(0L, state.draws - state.pool + quota, cast(state.draws * share - width as bigint)),
    least(quota, state.draws, cast(state.draws * share + width as bigint))),
  struct(0D as logp, double('-Infinity') as best, 0L as pick),
  (s, k) -> struct(
    s.logp + if(k < least(quota, state.draws),
      ln(double(quota - k)) + ln(double(state.draws - k))
        - ln(double(k + 1)) - ln(double(state.pool - quota - state.draws + k + 1)), 0D) as logp,
    greatest(s.best, s.logp + {noise}) as best,
    if(s.logp + {noise} > s.best, k, s.pick) as pick),
  s -> s.pick)
"""
NOISE = "-ln(-ln((pmod(xxhash64({seed}, first, shards, i, k), 1099511627776L) + 0.5D) / 1099511627776D))"


@dataclass
class Mix:
    """``sources``: the target of each source; ``blocks``: which shards draw each block."""

    sources: DataFrame
    blocks: DataFrame


def n_words(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def source_targets(sources: DataFrame, weights: Sequence[float], most_repeats: float) -> DataFrame:
    """Add ``number``, ``weight`` and ``target`` to a table of (source, source_size).

    Weights go to the sources in the order of their names, null last, and start
    again when used up.  The targets add up to all sizes.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int") + 1)
    numbered = sources.withColumn("number", F.row_number().over(in_order)).withColumn("weight", weight)
    numbered = numbered.withColumn("most", F.col("source_size") * F.lit(float(most_repeats)))
    # Sources fill up in the order of most / weight.  With those before a source
    # full, ``level`` is what is left for each unit of weight; the true level is the largest.
    before = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = numbered.withColumn("level", level)
    target = F.least("most", F.max("level").over(everything) * F.col("weight"))
    return levels.withColumn("target", target).drop("most", "level")


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Split (number, quota) of each source among shards; returns (shard, number, quota)."""
    noise = NOISE.format(seed=seed)
    left = f"""
    aggregate(
      sequence(1, size(quotas)),
      struct(cast(floor(aggregate(quotas, 0L, (a, q) -> a + q) * half / shards) as bigint) as draws,
             aggregate(quotas, 0L, (a, q) -> a + q) as pool, cast(array() as array<bigint>) as taken),
      (state, i) -> transform(array(element_at(quotas, i)), quota ->
        transform(array(quota / greatest(1L, state.pool)), share ->
          transform(array(8 * sqrt(state.draws * share * (1 - share)) + 8), width ->
            transform(array({HYPERGEOMETRIC.format(noise=noise)}), pick ->
              struct(state.draws - pick as draws, state.pool - quota as pool, array_append(state.taken, pick) as taken)
            )[0])[0])[0])[0],
      state -> state.taken)
    """
    node = quotas.agg(F.expr("transform(array_sort(collect_list(struct(number, quota))), x -> x.quota)").alias("quotas"))
    nodes = node.where("size(quotas) > 0").select(F.lit(0).alias("first"), F.lit(shards).alias("shards"), "quotas")
    for _ in range((shards - 1).bit_length()):
        halves = nodes.withColumn("half", F.expr("cast(shards / 2 as int)")).withColumn("left", F.expr(left))
        both = """inline(if(shards = 1, array(struct(first, shards, quotas)), array(
            struct(first, half as shards, left as quotas),
            struct(first + half as first, shards - half as shards, zip_with(quotas, left, (q, l) -> q - l) as quotas))))"""
        nodes = halves.selectExpr(both).toDF("first", "shards", "quotas")
    return nodes.select(F.col("first").alias("shard"), F.posexplode("quotas").alias("number", "quota")).withColumn(
        "number", F.col("number") + 1
    )


def plan_mix(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3, shards: int = 16, seed: int = 11
) -> Mix:
    """Decide how often and in which shards each block of documents appears."""
    sized = docs.select("doc_id", "source", n_words("text").alias("size"), _draw(seed).alias("draw"))
    sized = materialize(sized, "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    sources = source_targets(sources, weights, most_repeats)
    # About 64 documents a block in a small source, more in a large one.
    sources = sources.withColumn("n_blocks", F.ceil(F.pow(F.col("n") / 64, F.lit(2 / 3))))
    sources = sources.withColumn("passes", F.expr("coalesce(cast(floor(target / source_size) as bigint), 0L)"))
    sources = materialize(sources.withColumn("rest", F.expr("round(target - passes * source_size)")), "source-targets")

    in_block = sized.alias("d").join(sources.alias("s"), F.expr("d.source <=> s.source")).select(
        "number", "rest", "passes", F.expr("pmod(draw, n_blocks)").alias("block"), "doc_id", "size"
    )
    permuted = Window.partitionBy("number").orderBy(F.xxhash64("number", "block", F.lit(seed)), "block")
    blocks = in_block.groupBy("number", "block", "rest", "passes").agg(F.sum("size").alias("block_size"))
    blocks = blocks.withColumn("room", F.col("rest") - F.sum("block_size").over(permuted) + F.col("block_size"))
    blocks = materialize(blocks.select("number", "block", "passes", "block_size", "room"), "blocks")
    parts = blocks.where("0 < room and room < block_size").select("number", "block", "room")
    parts = in_block.join(parts, ["number", "block"]).groupBy("number", "block").agg(
        F.expr("""aggregate(sort_array(collect_list(struct(size, doc_id)), false),
            struct(first(room) as room, cast(array() as array<bigint>) as ids),
            (s, x) -> if(x.size <= s.room, struct(s.room - x.size as room, array_append(s.ids, x.doc_id) as ids), s),
            s -> s.ids)""").alias("picked")
    )
    blocks = blocks.withColumn("passes", F.expr("passes + if(room > 0, 1, 0)")).where("passes > 0")
    draws = blocks.select("number", "block", F.explode(F.sequence(F.lit(1).cast("long"), "passes")).alias("pass"))
    draws = draws.withColumn("place", F.row_number().over(
        Window.partitionBy("number").orderBy(F.xxhash64("number", "block", "pass", F.lit(seed + 1)), "block", "pass")
    ))
    quotas = sources.select("number").join(draws.groupBy("number").agg(F.count("*").alias("quota")), "number", "left").fillna(0)
    ranges = materialize(shard_quotas(quotas, shards, seed), "shard-quotas").withColumn(
        "until", F.sum("quota").over(Window.partitionBy("number").orderBy("shard"))
    )
    drawn = draws.alias("d").join(
        ranges.alias("r"), F.expr("d.number = r.number and d.place <= r.until and d.place > r.until - r.quota")
    ).groupBy("d.number", "block").agg(F.sort_array(F.collect_list(F.struct("pass", "shard"))).alias("shards"))
    drawn = drawn.join(parts, ["number", "block"], "left")
    # In a block that is taken in part, the last pass holds the picked documents only.
    return Mix(sources.select("source", "source_size", "target", "number", "n_blocks"), materialize(drawn, "drawn-blocks"))


def with_shards(docs: DataFrame, mix: Mix, seed: int = 11) -> DataFrame:
    """Return (row, source_size, target, shards): the shards of each document, one for each copy."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), _draw(seed).alias("draw"))
    placed = rows.join(mix.sources, F.expr("row.source <=> source")).withColumn("block", F.expr("pmod(draw, n_blocks)"))
    taken = """transform(
        if(picked is null or coalesce(array_contains(picked, row.doc_id), false), shards, slice(shards, 1, size(shards) - 1)),
        x -> x.shard)"""
    return placed.join(mix.blocks, ["number", "block"], "left").select(
        "row", "source_size", "target", F.coalesce(F.expr(taken), F.expr("cast(array() as array<int>)")).alias("shards")
    )


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: float = 3, shards: int = 16, seed: int = 11
) -> DataFrame:
    """The mix itself: the rows of ``docs``, repeated or left out, shuffled within shards.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; all its columns come back.
    A null source is a source of its own, and documents without words count
    nothing but may appear.  The same seed gives the same mix.  A source meets its
    target but for less than the size of its largest document.  Each shard is dealt
    out at random over up to 1024 tasks, and its rows lie in random order in each.
    """
    mix = plan_mix(docs, weights, most_repeats, shards, seed)
    copies = with_shards(docs, mix, seed).select("row", F.posexplode("shards").alias("copy", "shard"))
    copies = copies.withColumn("order", F.xxhash64("row.doc_id", "copy", F.lit(seed)))
    return copies.repartition("shard", F.shiftright("order", 54)).sortWithinPartitions("shard", "order").select("row.*")
