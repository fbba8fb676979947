"""A manifest that proves that a dataset's rows are complete and unchanged.

A Merkle tree: every row is a leaf, every ``fanout`` neighbours hash to their
parent, and each tree (one for each source, say) ends in one hash; these form a
last tree with the root of the whole dataset.  A row's proof holds the hashes that
lead from its leaf to the root, so a single row can be checked without the others.

1. Rows are sorted over many tasks and cut into aligned blocks of a power of
   ``fanout``.  A block hashes up to its own root.
2. Blocks exchange roots like a butterfly: in each round, those that differ in one
   digit of their number (in base ``fanout``) meet, and every one of them works out
   their common parent.  After the last round each block has its whole upper proof,
   and nothing has to travel back down the tree.
3. Rows get the proof within their block, followed by the block's.

Only hashes travel, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256 as new_sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecard.session import materialize

PROOF = "array<string>"
#: Stands for a node's own hash in its proof.
OWN = "|"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def sha256_hex(text: str) -> str:
    return new_sha256(text.encode()).hexdigest()


def row_hash(*values: Column) -> Column:
    """The leaf of a row: each value as its length in bytes, a colon and the value; a null is a dash."""
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in (v.cast("string") for v in values)]
    return sha256(F.concat(*parts))


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: sha256(F.replace(step, F.lit(OWN), node)))


def proof_hash(proof: Column) -> Column:
    """One hash of all siblings in a proof, from the leaf's to the root's."""
    return sha256(F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit("")))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add ``place``, the number from 0 of each row in its tree by (``key``, ``leaf``), and ``n``, the tree's rows.

    Sorted ranges of rows are written once.  Their counts tell where each range
    starts, so a tree with most of the rows is still numbered by many tasks.
    """
    order = ["tree", "key", "leaf"]
    ranges = leaves.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = materialize(ranges.withColumn("id", F.monotonically_increasing_id()).withColumn("range", F.shiftright("id", 33)), "sorted-leaves")
    counts = ranges.groupBy("tree", "range").agg(F.min("id").alias("first"), F.count("*").alias("n_range"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n_range").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "range", (F.col("first") - before).alias("zero"), F.sum("n_range").over(tree).alias("n"))
    return ranges.join(starts, ["tree", "range"]).withColumn("place", F.col("id") - F.col("zero")).drop("id", "range", "zero")


def _climb(fanout: int, levels: int):
    """Work out the proofs within each block; its rows come one after another."""

    def proofs(nodes: list[str], height: int) -> tuple[str, list[list[str]]]:
        steps = []
        for _ in range(height):
            runs = [nodes[i : i + fanout] for i in range(0, len(nodes), fanout)]
            steps.append(["".join((*run[:i], OWN, *run[i + 1 :])) for run in runs for i in range(len(run))])
            nodes = [sha256_hex("".join(run)) for run in runs]
        return nodes[0], [[step[i // fanout**up] for up, step in enumerate(steps)] for i in range(len(steps[0]))] if steps else [[]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            rows = pa.Table.from_batches([b for b in (rest, batch) if b]).combine_chunks() if rest or batch else None
            if not rows:
                continue
            leaves, trees = rows["leaf"].to_pylist(), rows["n"].to_pylist()
            starts = np.flatnonzero(rows["place"].to_numpy() % fanout**levels == 0).tolist()
            ends = starts[1:] + [len(leaves)] if batch is None else starts[1:]
            roots, found = [], []
            for start, end in zip(starts, ends):
                # A tree of one block ends where one node is left; blocks of a larger tree all have the same height.
                height = next((h for h in range(levels) if trees[start] <= fanout**h), levels)
                root, proof = proofs(leaves[start:end], height)
                roots += [root] + [None] * (end - start - 1)
                found += proof
            whole = rows.slice(0, len(found)).drop_columns(["n", "place"])
            whole = whole.append_column("block_root", pa.array(roots, pa.string())).append_column("proof", pa.array(found, pa.list_(pa.string())))
            yield from whole.to_batches()
            rest = next(iter(rows.slice(len(found)).to_batches()), None)

    return run


def _blocks(leaves: DataFrame, fanout: int, levels: int) -> DataFrame:
    """(tree, block, n_blocks, row, leaf, block_root, proof): every row with its proof up to its block's root.

    Only the first row of a block names that root.
    """
    size = fanout**levels
    rows = _numbered(leaves).select("tree", F.floor(F.col("place") / size).alias("block"), F.ceil(F.col("n") / size).alias("n_blocks"), "row", "leaf", "n", "place")
    schema = rows.drop("n", "place").withColumns({"block_root": F.lit(""), "proof": F.array().cast(PROOF)}).schema
    for field in schema:
        field.nullable = True
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "place").mapInArrow(_climb(fanout, levels), schema)


def _exchange(blocks: DataFrame, fanout: int) -> DataFrame:
    """(tree, block, root, proof): the root of each block's tree, and the proof from the block's own root to it."""
    nodes = blocks.where("block_root is not null").select("tree", "block", "n_blocks", F.col("block_root").alias("root"), F.array().cast(PROOF).alias("proof"))
    most = nodes.agg(F.max("n_blocks")).first()[0] or 0
    width = 1
    while width < most:
        climbing = nodes.where(F.col("n_blocks") > width)
        group = F.floor(F.col("block") / width)
        # The last group of a tree may have fewer blocks; they also speak for the missing ones.
        present = F.least(F.lit(width), F.col("n_blocks") - group * width)
        seats = F.sequence(F.col("block") % width, F.lit(width - 1).cast("long"), present)
        told = climbing.select("*", group.alias("group"), F.posexplode(seats).alias("extra", "seat"))
        member = F.struct("group", "root", F.when(F.col("extra") == 0, F.struct("block", "n_blocks", "proof")).alias("block"))
        met = told.groupBy("tree", F.floor(F.col("group") / fanout).alias("parent"), "seat").agg(F.collect_list(member).alias("members"))
        met = met.withColumn("members", F.array_sort("members", lambda a, b: (a.group - b.group).cast("int")))
        met = met.select("tree", "members.root", F.posexplode("members").alias("i", "member")).where("member.block is not null")
        step = F.concat(F.array_join(F.slice("root", F.lit(1), F.col("i")), ""), F.lit(OWN), F.array_join(F.slice("root", F.col("i") + 2, fanout), ""))
        met = met.select("tree", "member.block.*", sha256(F.array_join("root", "")).alias("root"), step.alias("step"))
        met = met.select("tree", "block", "n_blocks", "root", F.concat("proof", F.array("step")).alias("proof"))
        nodes = materialize(met.union(nodes.where(F.col("n_blocks") <= width)), "upper-proofs")
        width *= fanout
    return nodes.drop("n_blocks")


def merkle_proofs(leaves: DataFrame, fanout: int = 3, levels: int = 7) -> DataFrame:
    """Return (row, leaf, subroot, root, proof) for every row of ``leaves``.

    ``leaves`` has the columns ``tree`` (a string), ``key`` (orders a tree's rows),
    ``leaf`` (a hash, see ``row_hash``) and ``row`` (anything to carry along).
    ``subroot`` is the root of the row's tree and ``root`` that of the dataset.
    Trees are ordered by name, byte by byte, a null one first.  Equal keys are
    ordered by leaf, null keys come first.  A tree of one row is that row's leaf.
    ``proof`` has one text for each level: the hashes of a run of neighbours, with
    ``|`` in the place of the row's own; ``fold_proof`` follows it.  A block holds
    ``fanout ** levels`` rows.
    """
    # A key that keeps the order and, unlike a null, can be joined.
    tree = F.coalesce(F.concat(F.lit("="), F.col("tree")), F.lit(""))
    blocks = materialize(_blocks(leaves.withColumn("tree", tree), fanout, levels), "merkle-blocks")
    upper = _exchange(blocks, fanout)
    subroots = upper.where("block = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"), F.col("tree").alias("row"))
    of_trees = materialize(_blocks(subroots, fanout, levels), "merkle-tree-blocks")
    top = of_trees.withColumnRenamed("proof", "own").join(_exchange(of_trees, fanout), ["tree", "block"])
    top = top.select(F.col("row").alias("tree"), F.col("root").alias("top"), F.concat("own", "proof").alias("top_proof"))
    upper = upper.join(top, "tree").select("tree", "block", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "top_proof").alias("upper"))
    return blocks.join(upper, ["tree", "block"]).select("row", "leaf", "subroot", "root", F.concat("proof", "upper").alias("proof"))
