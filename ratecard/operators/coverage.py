"""Which carriers could serve a pricing rule, and which is the cheapest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COST = "decimal(24,10)"


def cheaper_rule_carriers(product_defs: DataFrame, destinations: DataFrame, vendor_rates: DataFrame) -> DataFrame:
    """For each rule, the carrier that has all its prefixes open at the lowest total.

    A carrier covers a rule when it is open wherever the rule's own carrier is, so
    covering is a matter of counting.  Prefixes of a group with the same set of open
    carriers are added up first; two carriers then meet once for each such set and
    not once for each prefix.  On equal totals the rule's own carrier wins, then the
    smallest id.  Rules without an open prefix are left out.
    """
    price = F.struct("i_vendor", "price")
    offers = vendor_rates.where("status = 'O'").groupBy("i_destination").agg(F.array_sort(F.collect_list(price)).alias("offers"))
    carriers = F.md5(F.array_join("offers.i_vendor", ",").cast("binary"))
    offers = offers.join(destinations.select("i_destination", "i_group"), "i_destination").select("i_group", carriers.alias("carriers"), F.inline("offers"))
    totals = offers.groupBy("i_group", "carriers", "i_vendor").agg(F.count("*").alias("n"), F.sum("price").cast(COST).alias("cost"))
    together = totals.groupBy("i_group", "carriers").agg(F.collect_list(F.struct("i_vendor", "n", "cost")).alias("all"))

    used = product_defs.select("i_group", "i_vendor").distinct()
    pairs = together.select("i_group", "all", F.explode("all.i_vendor").alias("i_vendor")).join(used, ["i_group", "i_vendor"])
    pairs = pairs.select("i_group", "i_vendor", F.explode("all").alias("other"))
    pairs = pairs.groupBy("i_group", "i_vendor", F.col("other.i_vendor").alias("best_vendor")).agg(
        F.sum("other.n").alias("n"), F.sum("other.cost").cast(COST).alias("best_cost")
    )
    own = F.col("best_vendor") == F.col("i_vendor")
    # Nobody is open at more of the prefixes than the rule's carrier, which is open at all of them.
    rank = F.struct(-F.col("n"), "best_cost", ~own, "best_vendor")
    best = pairs.groupBy("i_group", "i_vendor").agg(
        F.max("n").alias("prefixes"), F.max(F.when(own, F.col("best_cost"))).alias("cost"), F.min_by(F.struct("best_vendor", "best_cost"), rank).alias("best")
    )
    return product_defs.select("i_product", "i_group", "i_vendor").join(best, ["i_group", "i_vendor"]).select(
        "i_product", "i_group", "i_vendor", "prefixes", "cost", "best.best_vendor", "best.best_cost"
    )
