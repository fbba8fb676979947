"""Sharding by a consistent-hash ring with bounded loads.

Everything here is built-in Spark functions.

Every shard owns many points of a ring; a key belongs to the first point
clockwise of its hash.  A shard takes as many rows as its even share and no more;
the rest continue clockwise to the next points whose shards have room.  Shards
therefore differ by one row at most, and rows move only when their shard is full
or when shards come or go near them.

The overflow depends on how many rows each point has, not on the rows, so it is
worked out from one count for each point.  Rows are then numbered within their
point, in parallel, and looked up in the resulting ranges.
"""

from __future__ import annotations

import json
from itertools import chain

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecard.functions.sequence import ordered_rank

RING = 1 << 32
CELLS = 2048


def ring(spark: SparkSession, shards: int, points: int, seed: int) -> DataFrame:
    """The arcs (point, shard, cell, low, high) of the ring, cut at cell borders.

    A shard's points depend on its own number alone, so one more shard only adds
    points.  A key's cell finds the few arcs that it can lie in by an equality join.
    """
    owned = spark.range(shards * points, numPartitions=1).select(
        F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(RING)).alias("high"), F.floor(F.col("id") / points).cast("int").alias("shard"), "id"
    )
    clockwise = Window.orderBy("high", "id")
    arcs = owned.select(
        F.row_number().over(clockwise).alias("point"), "shard", F.coalesce(F.lag("high").over(clockwise) + 1, F.lit(0)).alias("low"), "high"
    )
    past_last = arcs.agg(F.max("high").alias("last"), F.min_by("shard", "point").alias("shard")).select(
        F.lit(1).alias("point"), "shard", (F.col("last") + 1).alias("low"), F.lit(RING - 1).alias("high")
    )
    width = RING // CELLS
    cells = F.sequence(F.floor(F.col("low") / width), F.floor(F.col("high") / width))
    return arcs.union(past_last).where("low <= high").withColumn("cell", F.explode(cells))


def overflow(counts: dict[int, int], owners: list[int], shards: int) -> list[dict[str, int]]:
    """Deal out the rows of each point (numbered from 1): which run of them goes to which shard.

    A run has ``n`` rows from number ``start`` on, which get the shard's slots from ``slot`` on.
    """
    total = sum(counts.values())
    limit = [total // shards + (shard < total % shards) for shard in range(shards)]
    room, runs, waiting = limit.copy(), [], []

    def give(point: int, start: int, n: int, shard: int) -> int:
        n = min(n, room[shard])
        if n:
            runs.append({"point": point, "start": start, "n": n, "shard": shard, "slot": limit[shard] - room[shard]})
            room[shard] -= n
        return n

    for point, shard in enumerate(owners, 1):
        given = give(point, 0, counts.get(point, 0), shard)
        if given < counts.get(point, 0):
            waiting.append((point, given))
    for point, given in waiting:
        for shard in chain(owners[point:], owners[:point]):
            given += give(point, given, counts[point] - given, shard)
            if given == counts[point]:
                break
    return runs


def assign_shards(rows: DataFrame, key: str, shards: int = 24, points: int = 256, seed: int = 5) -> DataFrame:
    """Return (row, shard, slot): the shard of each row and its number there, from 0 without gaps.

    ``rows`` may have any columns and is read twice.  Rows with the same key have
    the same place on the ring, but count singly: a key with more rows than a
    shard may hold is spread over several.  A null key is a key like any other.
    """
    spark = rows.sparkSession
    arcs = ring(spark, shards, points, seed)
    owners = [r.shard for r in arcs.select("point", "shard").distinct().orderBy("point").collect()]
    placed = rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("row"))
    placed = placed.withColumn("place", F.pmod(F.xxhash64(f"row.{key}"), F.lit(RING)))
    placed = placed.withColumn("cell", F.floor(F.col("place") / (RING // CELLS)))
    placed = placed.join(arcs.drop("shard"), "cell").where("place between low and high")
    counts = {r.point: r["count"] for r in placed.groupBy("point").count().collect()}  # one for each point at most
    runs = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(overflow(counts, owners, shards))), "array<struct<point:int,start:long,n:long,shard:int,slot:long>>"))
    )
    # Any fixed order within a point will do; a hash of the whole row splits even a hot key.
    scattered = placed.select("row", "point", F.xxhash64("row").alias("scatter"))
    ranked = ordered_rank(scattered, ["scatter"], [F.shiftright("scatter", 58)], ["point"], output="number")
    found = F.expr("a.point = b.point and a.number > b.start and a.number <= b.start + b.n")
    return ranked.alias("a").join(runs.alias("b"), found).select("row", "shard", F.expr("slot + number - start - 1").alias("slot"))
