"""The routing table: which carriers a call to a destination can take, the cheapest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecard.functions.keys import prefix_key


def least_cost_routes(destinations: DataFrame, vendor_rates: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` cheapest carriers of every destination: ``i_destination, prefix, rank, i_vendor, quoted_prefix, cost``.

    A carrier that has no open rate for a prefix still serves it at its open rate for
    the longest shorter prefix.  Each prefix is cut to the lengths in use (30 at most)
    and joined by equality with one row for each quoted prefix, which lists its carriers;
    a short prefix that many destinations start with can so be split between tasks.
    On equal costs the smallest carrier id comes first.
    """
    stored = destinations.select("i_destination", "prefix", prefix_key("prefix").alias("key"))
    quotes = vendor_rates.where("status = 'O'").join(stored.select("i_destination", F.col("key").alias("quoted_prefix")), "i_destination")
    quotes = quotes.groupBy("quoted_prefix", "i_vendor").agg(F.min("price").alias("cost"))
    offers = quotes.groupBy("quoted_prefix").agg(F.collect_list(F.struct("i_vendor", "cost")).alias("offers"))

    lengths = sorted(r.n for r in stored.select(F.length("key").alias("n")).distinct().collect())
    cuts = stored.withColumn("n", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))).where("n <= length(key)")
    cuts = cuts.select("i_destination", "prefix", F.expr("substring(key, 1, n)").alias("quoted_prefix"))
    # One shuffle by destination serves both the choice of the longest prefix and the ranking.
    served = cuts.join(offers, "quoted_prefix").select("*", F.inline("offers")).drop("offers").repartition("i_destination")
    served = served.groupBy("i_destination", "prefix", "i_vendor").agg(
        F.max_by(F.struct("quoted_prefix", "cost"), F.length("quoted_prefix")).alias("quote")
    )
    cheapest = Window.partitionBy("i_destination").orderBy("quote.cost", "i_vendor")
    routes = served.withColumn("rank", F.row_number().over(cheapest)).where(F.col("rank") <= k)
    return routes.select("i_destination", "prefix", "rank", "i_vendor", "quote.quoted_prefix", "quote.cost")
