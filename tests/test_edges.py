"""Cases that the test data does not hold, on rows made up for the tests."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from ratecard.functions.prices import rule_value, selling_rate
from ratecard.functions.sequence import running_max_before
from ratecard.functions.times import moment


def test_large_rule_values_are_priced_exactly(spark):
    rules = spark.createDataFrame([(1, "12000"), (2, "12000"), (3, "12000"), (1, "1e10"), (1, "x")], "code int, value string")
    priced = rules.select(selling_rate("code", rule_value("value"), F.lit("0.5").cast("decimal(14,10)")).alias("rate"))
    assert [r.rate for r in priced.collect()] == [Decimal(12000), Decimal("12000.5"), Decimal("6000.5"), None, None]


def test_running_maximum_keeps_rows_without_a_key(spark):
    rows = spark.createDataFrame([(None, 1, 5), (None, 2, 3), ("a", 1, 7), (None, 3, 4)], "who string, at int, value int")
    found = running_max_before(rows, "value", ["at"], [F.col("at")], ["who"]).orderBy("who", "at").collect()
    assert [(r.who, r.at, r.max_before) for r in found] == [(None, 1, None), (None, 2, 5), (None, 3, 5), ("a", 1, None)]


def test_moments_do_not_depend_on_time_zones(spark, monkeypatch):
    import time

    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert spark.range(1).select(moment(datetime(2024, 6, 1, 12)).cast("string").alias("t")).first().t == "2024-06-01 12:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()
