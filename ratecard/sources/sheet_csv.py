"""Rate sheets as headerless five-field CSV files, the form customers receive.

Fields: prefix, group_name, cost, rate, last_updated.  Only fields that need it
are double-quoted and inner quotes are doubled; decimals are written as plain
digits and timestamps as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecard.schema import PRICE, RATE

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
OPEN_SHEETS = 100
SHEET_TEXT_SCHEMA = "prefix string, group_name string, cost string, rate string, last_updated string"


def plain_digits(name: str) -> Column:
    """A decimal column as text, never in exponent form, whatever the session's ANSI setting.

    Spark may write a fraction near 0 with an exponent, so 1 is added to it first.
    """
    size = F.abs(F.col(name))
    fraction = (size % F.lit(1).cast("decimal(1,0)") + F.lit(1).cast("decimal(1,0)")).cast("string")
    return F.concat(F.when(F.col(name) < 0, "-").otherwise(""), F.floor(size).cast("string"), F.substr(fraction, F.lit(2)))


def sheet_as_text(sheet: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Sheet columns rendered as the text written to the file."""
    return sheet.select(
        *extra,
        "prefix",
        "group_name",
        plain_digits("cost").alias("cost"),
        plain_digits("rate").alias("rate"),
        F.date_format("last_updated", TIMESTAMP_FORMAT).alias("last_updated"),
    )


def write_rate_sheet_csv(sheet: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the sheet as headerless CSV part files."""
    sheet_as_text(sheet).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_rate_sheets_by_product(catalogue: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one ``i_product=<id>`` sub-folder per product, in one job.

    Each task adds a file to the sheets it has rows of, and keeps the files of up to
    ``OPEN_SHEETS`` products open at a time, so rows are neither shuffled nor sorted
    by product.  It sorts the rest when it has rows of more.
    """
    conf, name = catalogue.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(name)
    conf.set(name, str(OPEN_SHEETS))
    try:
        sheet_as_text(catalogue, extra=("i_product",)).write.mode("overwrite").partitionBy("i_product").options(
            **CSV_OPTIONS
        ).csv(path)
    finally:
        conf.set(name, before)


def read_rate_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse written sheet files back into typed columns."""
    text = spark.read.schema(SHEET_TEXT_SCHEMA).options(**CSV_OPTIONS).csv(path)
    return typed_sheet(text)


def typed_sheet(text: DataFrame) -> DataFrame:
    return text.select(
        *[c for c in text.columns if c not in ("prefix", "group_name", "cost", "rate", "last_updated")],
        "prefix",
        "group_name",
        F.col("cost").cast(PRICE).alias("cost"),
        F.col("rate").cast(RATE).alias("rate"),
        F.to_timestamp_ntz("last_updated", F.lit(TIMESTAMP_FORMAT)).alias("last_updated"),
    )
