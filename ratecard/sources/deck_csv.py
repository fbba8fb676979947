"""Uploaded deck files: positional CSV with a fixed all-text schema.

Files are read in parallel splits.  The position of a line inside its file is
recovered without reading the file in one task: within a split, rows keep file
order (a per-partition increasing id), and splits of one file are ordered by
their byte offset, so a line's position is the number of lines in earlier
splits of its file plus its rank in its own split.

A deck's id is taken from the ``deck_id=<id>`` folder that holds its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RATE_DECK_SCHEMA = "action string, prefix string, price string, extra string"
DESTINATION_DECK_SCHEMA = "action string, prefix string, group_name string, extra string"
READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_with_file_order(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files, adding ``file`` and ``position`` (1-based line rank per file).

    Blank lines are skipped by the reader and do not take a position.
    """
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    staged = raw.select(
        "*",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__row"),
    )
    in_split = Window.partitionBy("file", "__split").orderBy("__row")
    ranked = staged.withColumn("__rank", F.row_number().over(in_split))
    sizes = staged.groupBy("file", "__split").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("file").orderBy("__split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file", "__split", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    return ranked.join(offsets, ["file", "__split"]).withColumn(
        "position", (F.col("__offset") + F.col("__rank")).cast("bigint")
    ).drop("__split", "__row", "__rank", "__offset")


def _deck_id_from_path() -> F.Column:
    return F.regexp_extract(F.col("file"), r"deck_id=([0-9]+)", 1).cast("bigint")


def read_rate_deck_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rate deck lines: ``deck_id, position, action, prefix, price``; a fourth field is dropped."""
    lines = read_with_file_order(spark, path, RATE_DECK_SCHEMA)
    return lines.select(_deck_id_from_path().alias("deck_id"), "position", "action", "prefix", "price")


def read_destination_deck_csv(spark: SparkSession, path: str) -> DataFrame:
    """Numbering-plan deck lines: ``deck_id, position, action, prefix, group_name``."""
    lines = read_with_file_order(spark, path, DESTINATION_DECK_SCHEMA)
    return lines.select(_deck_id_from_path().alias("deck_id"), "position", "action", "prefix", "group_name")
