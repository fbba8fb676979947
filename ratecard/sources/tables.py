"""Reading the stored tariff tables and the raw landing tables.

Each table is a Parquet dataset ``<folder>/<name>.parquet`` read with its
declared schema, so scans prune columns and push filters down.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecard.schema import ALL_TABLES, STORED_TABLES


PREVIOUS_VERSION = "previous_version"


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, verify: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    A load's output holds only the tables it changed; the others are read from
    the version before it (see ``name_previous_version``).  With ``verify`` the
    files are checked first: a missing column or a column of another type in any
    of them raises ``SchemaMismatch`` naming table and column.
    """
    path = table_path(folder, name)
    try:
        table = spark.read.schema(ALL_TABLES[name]).parquet(path)
    except AnalysisException as error:
        previous = _previous_version(spark, folder) if error.getCondition() == "PATH_NOT_FOUND" else None
        if previous is None:
            raise
        return read_table(spark, previous, name, verify)
    if verify:
        _verify_files(spark, path, name, table)
    return table


def name_previous_version(spark: SparkSession, folder: str, previous: str) -> None:
    """Record that ``folder`` continues the tables of ``previous``, so that jobs can run on it."""
    spark.createDataFrame([(previous,)], "folder string").coalesce(1).write.parquet(table_path(folder, PREVIOUS_VERSION))


def _previous_version(spark: SparkSession, folder: str) -> str | None:
    try:
        return spark.read.schema("folder string").parquet(table_path(folder, PREVIOUS_VERSION)).first()["folder"]
    except AnalysisException:
        return None


def _verify_files(spark: SparkSession, path: str, name: str, table: DataFrame) -> None:
    """Compare every file's columns with the declared ones.

    Spark merges the schemas of all files in parallel, which finds other types.
    A column that only some files lack reads as null there, so just the files
    with a column full of nulls are opened one by one.
    """
    try:
        _compare(name, spark.read.option("mergeSchema", "true").parquet(path))
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error.java_exception):
            raise
        raise SchemaMismatch(f"{name}: files hold a column with different types") from error
    filled = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(*[F.count(c).alias(c) for c in table.columns])
    for row in filled.where(F.least(*table.columns) == 0).select("file").toLocalIterator():
        _compare(name, spark.read.parquet(row["file"]))


def _compare(name: str, found: DataFrame) -> None:
    types = {f.name: f.dataType for f in found.schema.fields}
    for column in ALL_TABLES[name].fields:
        if column.name not in types:
            raise SchemaMismatch(f"{name}: missing column {column.name}")
        if types[column.name] != column.dataType:
            raise SchemaMismatch(
                f"{name}: column {column.name} is {types[column.name].simpleString()}, "
                f"expected {column.dataType.simpleString()}"
            )


@dataclass(frozen=True)
class Tables:
    """All tariff tables of one store, as lazily read DataFrames."""

    dest_groups: DataFrame
    charge_types: DataFrame
    carriers: DataFrame
    products: DataFrame
    product_defs: DataFrame
    destinations: DataFrame
    vendor_rates: DataFrame
    deck_files: DataFrame
    rate_deck_lines: DataFrame
    destination_deck_lines: DataFrame
    registrations: DataFrame
    rule_specs: DataFrame
    # Derived tables computed once per job (see ``derived``).
    memo: dict = field(default_factory=dict, compare=False, hash=False, repr=False)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(**{f.name: read_table(spark, folder, f.name) for f in fields(cls) if f.name != "memo"})

    def replace(self, **changes) -> "Tables":
        values = {f.name: getattr(self, f.name) for f in fields(self) if f.name != "memo"}
        values.update(changes)
        return Tables(**values)

    def derived(self, name: str, build):
        """The derived table ``name``, built by ``build()`` on first use."""
        if name not in self.memo:
            self.memo[name] = build()
        return self.memo[name]


def read_tariff_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the seven stored tables, after checking their schemas.

    Fails with ``SchemaMismatch`` on a missing column or a wrong type.  Returns
    one row per table: ``table``, ``rows`` (repeated rows included).
    """
    counts = []
    for name in STORED_TABLES:
        df = read_table(spark, folder, name, verify=True)
        counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
