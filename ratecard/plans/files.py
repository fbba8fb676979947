"""File jobs: deck CSV intake and the carrier-partitioned cost table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecard.plans import common
from ratecard.session import new_folder
from ratecard.sources import deck_csv
from ratecard.sources.store import read_vendor_rates, write_vendor_rates
from ratecard.sources.tables import table_path


def read_rate_deck_csv(spark: SparkSession, path: str) -> DataFrame:
    """Rate deck lines from a folder of ``deck_id=<id>`` CSV files, in file order."""
    return deck_csv.read_rate_deck_csv(spark, path)


def read_destination_deck_csv(spark: SparkSession, path: str) -> DataFrame:
    """Numbering-plan deck lines from a folder of ``deck_id=<id>`` CSV files, in file order."""
    return deck_csv.read_destination_deck_csv(spark, path)


def write_tariff_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Save carrier costs to a new folder partitioned by carrier and read them back."""
    t = common.load(spark, folder)
    target = target or new_folder(spark, "vendor-rates")
    if target.rstrip("/") == table_path(folder, "vendor_rates").rstrip("/"):
        raise ValueError("the target must differ from the table being read")
    write_vendor_rates(t.vendor_rates, target)
    return read_vendor_rates(spark, target)
