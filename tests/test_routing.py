"""Routes of a few destinations, made up for the test."""

from decimal import Decimal

from ratecard.operators.routing import least_cost_routes


def test_longest_open_prefix_gives_the_cost(spark):
    destinations = spark.createDataFrame([(1, "44"), (2, "447"), (3, "4479 "), (4, "04"), (5, "4479")], "i_destination long, prefix string")
    rates = [(1, 7, "0.5", "O"), (2, 7, "0.9", "O"), (1, 8, "0.6", "O"), (2, 8, "0.1", "C"), (3, 9, "0.6", "O"), (5, 9, "0.2", "O"), (3, 6, "-1", "C"), (99, 6, "0", "O")]
    rates = spark.createDataFrame([(d, v, Decimal(p), s) for d, v, p, s in rates], "i_destination long, i_vendor long, price decimal(14,10), status string")
    found = sorted((r.i_destination, r.rank, r.i_vendor, r.quoted_prefix, float(r.cost)) for r in least_cost_routes(destinations, rates, k=2).collect())
    longest = [(1, 9, "4479", 0.2), (2, 8, "44", 0.6)]  # the carrier with 447 at 0.9 comes third
    assert found == [(1, 1, 7, "44", 0.5), (1, 2, 8, "44", 0.6), (2, 1, 8, "44", 0.6), (2, 2, 7, "447", 0.9), *((d, *row) for d in (3, 5) for row in longest)]
    assert least_cost_routes(destinations.limit(0), rates).count() == 0
