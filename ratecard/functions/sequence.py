"""Order-preserving numbering without a single-task window.

A global ``row_number() OVER (ORDER BY ...)`` sends every row to one task.  Here
rows are first counted per bucket, where a bucket is a leading part of the sort
order (a day, or the first digits of a prefix).  Running sums of the bucket counts
give each bucket's offset; rows are then numbered inside their own bucket.  Buckets
may be nested (month, day, deck): each level is summed within the bucket around it,
so that no window sees the buckets of all rows.  The result equals the global row
number.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_rank(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    bucket_cols: Sequence[Column],
    partition_cols: Sequence[str] = (),
    output: str = "rank",
    sums: dict[str, Column] | None = None,
) -> DataFrame:
    """Add ``output`` = 1-based rank by ``order_cols`` within ``partition_cols``.

    ``bucket_cols`` must be non-decreasing along the sort order (for example the
    date of a leading timestamp, or ``substring(prefix, 1, 4)`` when sorting by
    prefix), the coarsest first; one window sums up the buckets of each level that
    lie in the same bucket of the level above.  ``sums`` maps new column names to numeric expressions whose
    running totals (inclusive) are also returned.
    """
    sums = sums or {}
    bucket_names = [f"__bucket{i}" for i in range(len(bucket_cols))]
    staged = df.select(
        "*",
        *[b.alias(n) for b, n in zip(bucket_cols, bucket_names)],
        *[expr.alias(f"__val_{name}") for name, expr in sums.items()],
    )
    keys = list(partition_cols) + bucket_names
    totals = ["__n", *[f"__tot_{name}" for name in sums]]
    offsets = staged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.sum(f"__val_{name}").alias(f"__tot_{name}") for name in sums],
    )
    befores = ["__offset", *[f"__off_{name}" for name in sums]]
    offsets = _totals_before(offsets, list(partition_cols), bucket_names, dict(zip(totals, befores))).drop(*totals)
    within = Window.partitionBy(*keys).orderBy(*order_cols)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = staged.join(offsets, on=keys, how="inner")
    ranked = ranked.withColumn(output, F.col("__offset") + F.row_number().over(within))
    for name in sums:
        ranked = ranked.withColumn(name, F.col(f"__off_{name}") + F.sum(f"__val_{name}").over(running))
    drop = bucket_names + ["__offset"] + [f"__off_{n}" for n in sums] + [f"__val_{n}" for n in sums]
    return ranked.drop(*drop)


def _totals_before(counts: DataFrame, partition_cols: list[str], buckets: list[str], outputs: dict[str, str]) -> DataFrame:
    """Add the sum of each column of ``outputs`` over the buckets before a row's own.

    ``counts`` has one row for each partition and innermost bucket.
    """
    *outer, last = buckets
    earlier = Window.partitionBy(*partition_cols, *outer).orderBy(last).rowsBetween(Window.unboundedPreceding, -1)
    within = counts.select("*", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(out) for c, out in outputs.items()])
    if not outer:
        return within
    around = counts.groupBy(*partition_cols, *outer).agg(*[F.sum(c).alias(c) for c in outputs])
    around = _totals_before(around, partition_cols, outer, {c: f"{out}_around" for c, out in outputs.items()}).drop(*outputs)
    joined = within.join(around, [*partition_cols, *outer])
    return joined.withColumns({out: F.col(out) + F.col(f"{out}_around") for out in outputs.values()}).drop(*[f"{out}_around" for out in outputs.values()])


def prefix_bucket(prefix: str | Column, digits: int = 4) -> Column:
    """Leading characters of a prefix, a bucket that preserves text order."""
    c = F.col(prefix) if isinstance(prefix, str) else prefix
    return F.substring(c, 1, digits)


def running_max_before(
    df: DataFrame,
    value: str,
    order_cols: Sequence[str | Column],
    bucket_cols: Sequence[Column],
    partition_cols: Sequence[str] = (),
    output: str = "max_before",
) -> DataFrame:
    """Add ``output`` = the largest ``value`` of the rows before each row.

    Rows before a row are those earlier by ``order_cols`` within
    ``partition_cols``; nulls are ignored and a row with nothing before it gets
    null.  As in ``ordered_rank``, ``bucket_cols`` must be non-decreasing along
    the sort order: the maxima of earlier buckets come from a small per-bucket
    table, so one partition key holding most rows is still spread over its
    buckets instead of sitting in one task.
    """
    bucket_names = [f"__bucket{i}" for i in range(len(bucket_cols))]
    staged = df.select("*", *[b.alias(n) for b, n in zip(bucket_cols, bucket_names)])
    keys = list(partition_cols) + bucket_names
    per_bucket = staged.groupBy(*keys).agg(F.max(value).alias("__bucket_max"))
    over_buckets = (
        Window.partitionBy(*partition_cols)
        .orderBy(*bucket_names)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A null in the partition columns is a key like any other.
    earlier_buckets = per_bucket.select(
        *[F.col(k).alias(f"__key_{k}") for k in keys], F.max("__bucket_max").over(over_buckets).alias("__prior_max")
    )
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys])
    within = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = staged.join(earlier_buckets, same).withColumn(
        output, F.greatest(F.col("__prior_max"), F.max(value).over(within))
    )
    return out.drop(*bucket_names, *[f"__key_{k}" for k in keys], "__prior_max")


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    id_col: str,
    eligible: Column | None = None,
    output: str = "first_id",
) -> DataFrame:
    """Add ``output`` = the ``id_col`` of the earliest eligible row with the same ``keys``.

    Earliest is by ``order_cols`` (the id last breaks ties).  Keys compare null
    to null as equal; a key without an eligible row gets null.  The earliest
    row per key is found by an aggregation that combines partially before the
    shuffle, so a key held by many rows is never gathered into one task.
    """
    cond = eligible if eligible is not None else F.lit(True)
    order = F.struct(*[F.col(c) for c in order_cols], F.col(id_col))
    firsts = (
        df.where(cond)
        .groupBy(*[F.col(k).alias(f"__fk_{k}") for k in keys])
        .agg(F.min_by(F.col(id_col), order).alias(output))
    )
    match = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"__fk_{k}"))
        match = c if match is None else match & c
    return df.join(firsts, match, "left").drop(*[f"__fk_{k}" for k in keys])
