"""Groups of documents with nearly the same text.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; groups are the connected components of the links.

1. Each set gets a SuperMinHash signature.  Every element draws its places in
   the signature without repetition, in rounds of rising rank, and drawing
   stops as soon as no later rank can lower any value.
2. Documents with equal sets form a class that its smallest id stands for, so
   any number of exact copies costs one set.
3. Signatures are cut into bands.  Documents that share a band are candidates.
   Instead of all pairs of a bucket, its members are first compared with one hub,
   the member that meets most others in all its buckets.  That is the original of
   many edited copies, which end up in one component and need no more comparison.
4. Members of buckets that still hold several components meet anew where they share
   one of their rarest shingles, which texts that only have a passage in common do
   not.  Rounds with more hubs follow, until every two that could be similar enough
   were compared or are in one component.
5. Candidate pairs are confirmed on the full sets and grouped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecard.llm.components import connected_components
from ratecard.llm.words import MULTIPLIER, WordHashes, mix, shingles, utf8
from ratecard.session import materialize


def superminhash(elements: np.ndarray, size: int) -> np.ndarray:
    """The SuperMinHash signature of a non-empty set of 64-bit hashes.

    A value holds the rank in its upper and the random draw in its lower half.
    """
    signature = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    steps = np.arange(1, size + 1, dtype=np.uint64) * MULTIPLIER
    places = None
    everyone = np.arange(len(elements))
    for rank in range(size):
        draw = mix(elements + steps[rank])
        at = rank + ((draw >> np.uint64(40)) * np.uint64(size - rank) >> np.uint64(24)).astype(np.int64)
        if rank == 0:
            first, taken = at, at
        else:
            if places is None:
                places = np.tile(np.arange(size, dtype=np.int32), (len(elements), 1))
                places[everyone, first] = 0
                places[:, 0] = first
            taken = places[everyone, at]
            places[everyone, at] = places[:, rank]
            places[:, rank] = taken
        value = (np.uint64(rank) << np.uint64(32)) | (draw & np.uint64(0xFFFFFFFF))
        np.minimum.at(signature, taken, value)
        if int(signature.max() >> np.uint64(32)) <= rank:
            break
    return signature


def _band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each band."""
    rows = signature.reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        keys = mix(keys * MULTIPLIER + column)
    return keys.astype(np.int64)


def _describe(width: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sizes, digests, keys = [], [], []
            for text in utf8(batch.column(1)):
                found = shingles(hashes.of(text), width)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                keys.append(_band_keys(superminhash(found, bands * rows), bands) if len(found) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "bands"],
            )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [shingles(hashes.of(text), width).astype(np.int64) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    return run


def _with_hubs(members: DataFrame, sample: int, percent: int) -> DataFrame:
    """The members of buckets with two components or more, and which of them are hubs: the best linked and about ``sample`` others.

    Of two similar sets, the smaller has most of its shingles after the first common
    one; only sets with that many left can be hubs, and a bucket without any is settled.
    """
    draw = F.xxhash64("id")
    able = (F.col("size") - F.col("before")) * (100 + percent) >= 2 * percent * F.col("size")
    buckets = members.groupBy("bucket").agg(
        F.max_by("id", F.when(able, F.struct("n_links", draw))).alias("best"), F.count("*").alias("n"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    is_hub = able & ((F.col("id") == F.col("best")) | (F.pmod(draw, F.lit(2**31)) / 2**31 * F.col("n") < sample))
    return members.join(buckets.where("low < high and best is not null").select("bucket", "best", "n"), "bucket").select(*members.columns, is_hub.alias("is_hub"))


def _by_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Deal the members of unsettled buckets out anew, to one bucket for each of their rarest shingles.

    Of a set of ``size`` shingles, a similar enough one lacks at most a few.  So if
    both are sorted by how rare a shingle is, they share one of the first ``size`` less
    the fewest common ones, plus one.  Shingles that no other member has find
    nobody; a set with enough of those is similar to none and drops out here.
    ``before`` counts the shingles of a set that are rarer than the bucket's.
    """
    open_buckets = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = members.join(open_buckets, "bucket", "left_semi").select("id", "size", "component", "n_links").distinct()
    left = materialize(left, "unsettled")
    shingles = sets.join(left, "id", "left_semi").select("id", F.explode("shingles").alias("bucket"))
    shared = shingles.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    ranked = shingles.join(shared, "bucket").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("n", "bucket"))).alias("rarest")).join(left, "id")
    alone = F.col("size") - F.size("rarest")
    first = F.greatest(F.col("size") - F.ceil(F.col("size") * percent / 100) + 1 - alone, F.lit(0)).cast("int")
    dealt = ranked.select("id", "size", "component", "n_links", alone.alias("alone"), F.posexplode(F.slice("rarest.bucket", F.lit(1), first)).alias("i", "bucket"))
    return dealt.select("bucket", "id", "size", (F.col("alone") + F.col("i")).alias("before"), "component", "n_links")


def _candidates(members: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs (id, hub) from two components that share a bucket and have enough shingles left to be similar."""
    hubs = members.where("is_hub").select("bucket", *[F.col(c).alias(f"hub{c}") for c in ("id", "component", "size", "before")]).withColumnRenamed("hubid", "hub")
    pairs = members.join(hubs, "bucket").where("component <> hubcomponent")
    most_common = F.least(F.col("size") - F.col("before"), F.col("hubsize") - F.col("hubbefore"))
    pairs = pairs.where(most_common * (100 + percent) >= percent * (F.col("size") + F.col("hubsize")))
    return pairs.select(F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("hub")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    common = F.size(F.array_intersect("shingles", "hub_shingles"))
    union = F.size("shingles") + F.size("hub_shingles") - common
    return (
        pairs.join(sets, "id")
        .join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
        .where(common * 100 >= union * percent)
        .select("id", "hub")
    )


def _components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of all linked members; ``members`` has one row (bucket, id, size) for each place in a bucket."""
    components = members.sparkSession.createDataFrame([], "node long, component long")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    company = members.join(sizes, "bucket").groupBy("id").agg(F.sum("n").alias("n_links"))
    members = members.join(company, "id").select("bucket", "id", "size", F.lit(0).cast("long").alias("before"), F.col("id").alias("component"), "n_links")
    compared = links = None
    sample, by_bands = 0, True
    while True:
        members = materialize(_with_hubs(members, sample, percent), "bucket-members")
        if members.isEmpty():
            return components
        pairs = _candidates(members, percent)
        if compared is not None:
            pairs = pairs.join(compared, ["id", "hub"], "left_anti")
        pairs = materialize(pairs, "candidate-pairs")
        found = materialize(_similar(pairs, sets, percent), "similar-pairs")
        compared = compared.union(pairs) if compared is not None else pairs
        links = links.union(found) if links is not None else found
        members = members.where("not is_hub").drop("is_hub")
        if not found.isEmpty():
            components = connected_components(components.union(found))
            n_links = links.select(F.explode(F.array("id", "hub")).alias("node")).groupBy("node").agg(F.count("*").alias("n"))
            members = members.join(components.join(n_links, "node").withColumnsRenamed({"node": "id", "component": "now"}), "id", "left")
            members = members.select("bucket", "id", "size", "before", F.coalesce("now", "component").alias("component"), F.coalesce("n", "n_links").alias("n_links"))
        if by_bands:
            members, by_bands = materialize(_by_rare_shingles(members, sets, percent), "rare-shingles"), False
        else:
            sample = max(16, 16 * sample)


def near_duplicate_groups(
    docs: DataFrame, percent: int = 80, width: int = 5, bands: int = 24, rows: int = 6
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Documents
    are linked when 100 * intersection >= ``percent`` * union of their sets of
    ``width``-word shingles.  ``component_id`` is the smallest id of the group and
    ``kept`` marks that document.  A null text, or one without words, has an
    empty set and is a group of its own.  Rows that share an id count as one
    document.  A row without an id is kept and has no component.
    """
    texts = docs.select("doc_id", "text")
    described = materialize(
        texts.mapInArrow(_describe(width, bands, rows), "doc_id long, n_shingles long, digest binary, bands array<long>"),
        "shingle-signatures",
    )
    classes = (
        described.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    classes = materialize(classes, "shingle-classes")
    members = classes.select(F.explode("bands").alias("bucket"), "id", "size")
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = materialize(members.join(shared, "bucket"), "shared-buckets")
    # Texts meet the ids in a merge join at every size, so that costs grow evenly.
    compared = members.select("id").distinct()
    sets = materialize(
        texts.join(compared.hint("merge"), texts.doc_id == compared.id, "left_semi").mapInArrow(_sets(width), "id long, shingles array<long>"),
        "candidate-sets",
    )
    components = _components(members, sets, percent)
    of_class = classes.select("digest", "id").join(components, F.col("id") == F.col("node"), "left")
    of_class = of_class.select("digest", F.coalesce("component", "id").alias("class_component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("class_component", "doc_id"))
    return (
        described.join(of_class, "digest", "left")
        .withColumn("component_id", component)
        .select("doc_id", "n_shingles", "component_id", F.coalesce(F.expr("doc_id = component_id"), F.lit(True)).alias("kept"))
    )
