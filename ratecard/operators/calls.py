"""Finding the selling rate of dialled numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rate_calls(calls: DataFrame, sheet: DataFrame) -> DataFrame:
    """Add to each call the sheet row with the longest prefix that its ``number`` starts with.

    Numbers are cut to each prefix length that the sheet uses (30 at most) and
    joined by equality.  Only the leading digits that some prefix can tell apart
    count, and each such lead is looked up once, however many calls share it.
    Adds ``prefix, group_name, cost, rate``, null where no prefix matches.
    """
    lengths = sorted(r["n"] for r in sheet.select(F.length("prefix").alias("n")).distinct().collect())
    lead = F.substring("number", 1, max(lengths, default=0))
    tried = F.explode(F.array(*map(F.lit, lengths)).cast("array<int>"))
    leads = calls.where("number is not null").select(lead.alias("lead")).distinct().select("lead", tried.alias("n"))
    found = leads.where("n <= length(lead)").select("lead", F.expr("substring(lead, 1, n)").alias("prefix"))
    found = found.join(sheet.select("prefix", "group_name", "cost", "rate"), "prefix")
    best = found.groupBy("lead").agg(F.max_by(F.struct("prefix", "group_name", "cost", "rate"), F.length("prefix")).alias("row"))
    return calls.withColumn("lead", lead).join(best, "lead", "left").select(*[calls[c] for c in calls.columns], "row.*")
