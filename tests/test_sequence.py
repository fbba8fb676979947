"""Bucketed ordering helpers against a brute-force Python model."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ratecard.functions.sequence import earliest_per_key, ordered_rank, running_max_before


def _rows(seed=7, n=600):
    """Invented uploads: one hot sender, ties in time, null values, many days."""
    rnd = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        sender = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c"])
        at = start + dt.timedelta(hours=rnd.randrange(0, 24 * 30))
        value = None if rnd.random() < 0.15 else rnd.randrange(0, 1000)
        rows.append((i, sender, at, value))
    # Equal arrival times for one sender, ordered by id.
    rows.append((n, "hot", start, 5))
    rows.append((n + 1, "hot", start, 3))
    return rows


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id bigint, sender string, at timestamp_ntz, v bigint")


def test_running_max_before_matches_brute_force(spark):
    rows = _rows()
    got = running_max_before(
        _frame(spark, rows),
        "v",
        order_cols=["at", "id"],
        bucket_cols=[F.to_date("at")],
        partition_cols=["sender"],
        output="m",
    ).select("id", "m")
    got = {r["id"]: r["m"] for r in got.collect()}
    expected = {}
    for r in rows:
        before = [o[3] for o in rows if o[1] == r[1] and (o[2], o[0]) < (r[2], r[0]) and o[3] is not None]
        expected[r[0]] = max(before) if before else None
    assert got == expected


def test_ordered_rank_matches_brute_force(spark):
    rows = _rows(seed=11)
    got = ordered_rank(
        _frame(spark, rows),
        order_cols=["at", "id"],
        bucket_cols=[F.to_date("at")],
        partition_cols=["sender"],
        output="r",
        sums={"total": F.coalesce(F.col("v"), F.lit(0))},
    ).select("id", "r", "total")
    got = {r["id"]: (r["r"], r["total"]) for r in got.collect()}
    expected = {}
    for r in rows:
        upto = [o for o in rows if o[1] == r[1] and (o[2], o[0]) <= (r[2], r[0])]
        expected[r[0]] = (len(upto), sum(o[3] or 0 for o in upto))
    assert got == expected


def test_earliest_per_key_matches_brute_force(spark):
    rows = _rows(seed=5)
    # Null senders form their own key; rows with a null value are not eligible.
    rows = [(i, None if i % 13 == 0 else s, at, v) for i, s, at, v in rows]
    got = earliest_per_key(
        _frame(spark, rows), ["sender"], ["at"], "id", F.col("v").isNotNull(), "first"
    ).select("id", "first")
    got = {r["id"]: r["first"] for r in got.collect()}
    expected = {}
    for r in rows:
        same = [o for o in rows if o[1] == r[1] and o[3] is not None]
        expected[r[0]] = min(same, key=lambda o: (o[2], o[0]))[0] if same else None
    assert got == expected
