"""Writing tariff tables to new folders.

Tables are never rewritten in place: a load writes the new version to a fresh
folder, so a plan never overwrites a path it is still reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecard.schema import ALL_TABLES, CHARGE_TYPE_SEED, VENDOR_RATES
from ratecard.sources.tables import table_path


def write_new_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), mode: str = "errorifexists", compression: str | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, which must not exist yet.

    ``mode="overwrite"`` is for a streaming batch that is run again after a
    stop and replaces its own earlier output.  ``compression`` is for tables much
    larger than those they are made from; default: the session's codec.
    """
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_vendor_rates(vendor_rates: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write carrier costs partitioned by carrier, one folder per ``i_vendor``.

    Rows are range-partitioned on (carrier, destination) first, so each task
    writes a contiguous key range: the largest carrier is spread over many
    tasks and files, small carriers share a task, and the number of files
    stays near carriers + tasks instead of carriers x tasks.
    """
    ranged = vendor_rates.repartitionByRange("i_vendor", "i_destination")
    write_new_table(ranged, path, ("i_vendor",), mode)


def read_vendor_rates(spark: SparkSession, path: str) -> DataFrame:
    """Read a carrier-partitioned cost table back with its declared schema."""
    return spark.read.schema(VENDOR_RATES).parquet(path).select(*VENDOR_RATES.fieldNames())


def read_written(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(ALL_TABLES[name]).parquet(path).select(*ALL_TABLES[name].fieldNames())


def create_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write all tables, empty but for the charge types, to a new folder; returns the charge types.

    Groups, carriers, products and files are then appended to it.
    """
    for name, schema in ALL_TABLES.items():
        rows = CHARGE_TYPE_SEED if name == "charge_types" else []
        write_new_table(spark.createDataFrame(rows, schema).coalesce(1), table_path(folder, name))
    return read_written(spark, table_path(folder, "charge_types"), "charge_types")
