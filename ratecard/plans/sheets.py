"""Rate sheet jobs: pricing products from their rules and carrier costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecard.operators import coverage, lookups, pricing
from ratecard.operators.calls import rate_calls as price_calls
from ratecard.operators.replay import replay_rates
from ratecard.plans import common
from ratecard.plans.loads import rate_replay
from ratecard.session import materialize, new_folder
from ratecard.sources import sheet_csv
from ratecard.sources.tables import Tables


def _sheet(t: Tables, i_product: int, vendor_rates: DataFrame | None = None) -> DataFrame:
    return pricing.rate_sheet(
        i_product, t.products, t.product_defs, t.destinations, t.dest_groups,
        t.vendor_rates if vendor_rates is None else vendor_rates,
    )


def find_product(spark: SparkSession, folder: str, product: str | None = None) -> DataFrame:
    """The product id of a name; unknown names raise.  Default: the first product."""
    t = common.load(spark, folder)
    return lookups.find_product(t.products, product or common.default_product_name(t))


def product_rules(spark: SparkSession, folder: str, product: str | None = None) -> DataFrame:
    """One product's stored rules, one per group."""
    t = common.load(spark, folder)
    pid = lookups.product_id(t.products, product or common.default_product_name(t))
    return t.product_defs.where(F.col("i_product") == F.lit(pid))


def rate_sheet(spark: SparkSession, folder: str, product: str | None = None) -> DataFrame:
    """One product's sheet: every priced prefix with cost, rate and the cost's stamp."""
    t = common.load(spark, folder)
    pid = lookups.product_id(t.products, product or common.default_product_name(t))
    return _sheet(t, pid)


def rate_sheets_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets of every product in one plan."""
    t = common.load(spark, folder)
    return pricing.rate_sheets_catalogue(t.products, t.product_defs, t.destinations, t.dest_groups, t.vendor_rates)


def group_costs(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    return pricing.group_costs(t.vendor_rates, t.destinations, t.dest_groups)


def below_cost_rates(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.below_cost_rates(rate_sheets_catalogue(spark, folder))


def sheet_margins(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    pricing.check_rule_values(t.product_defs)
    rules = pricing.priced_rules(t.product_defs, t.products, t.dest_groups)
    return pricing.sheet_margins(rules, t.destinations, t.vendor_rates)


def product_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    return pricing.product_coverage(t.products, t.product_defs, t.destinations, t.dest_groups, t.vendor_rates)


def rule_slots(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    return pricing.rule_slots(t.products, t.dest_groups, t.product_defs)


def write_rate_sheet_csv(spark: SparkSession, folder: str, product: str | None = None, target: str | None = None) -> DataFrame:
    """Write one product's sheet as customer CSV and return the rows read back.

    An unknown product fails before the target is touched.  Default target: a
    fresh folder under the shared work root.
    """
    t = common.load(spark, folder)
    pid = lookups.product_id(t.products, product or common.default_product_name(t))
    sheet = _sheet(t, pid)
    target = target or new_folder(spark, "rate-sheet")
    sheet_csv.write_rate_sheet_csv(sheet, target)
    return sheet_csv.read_rate_sheet_csv(spark, target)


def export_rate_sheets(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write every product's sheet to its own ``i_product=<id>`` sub-folder, in one job.

    Rule values are checked before anything is written.  Products without rows
    get an empty sub-folder.  Returns ``i_product, product, rows`` counted from
    the written files.
    """
    t = common.load(spark, folder)
    catalogue = pricing.rate_sheets_catalogue(t.products, t.product_defs, t.destinations, t.dest_groups, t.vendor_rates)
    target = (target or new_folder(spark, "rate-sheets")).rstrip("/")
    sheet_csv.write_rate_sheets_by_product(catalogue, target)
    written = spark.read.schema(sheet_csv.SHEET_TEXT_SCHEMA + ", i_product bigint").options(**sheet_csv.CSV_OPTIONS).csv(target)
    counts = written.groupBy("i_product").agg(F.count(F.lit(1)).alias("rows"))
    out = t.products.select("i_product", F.col("name").alias("product")).join(counts, "i_product", "left").select(
        "i_product", "product", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )
    # All empty folders in one job: each gets a file with a blank line, which reads as no rows.
    empty = materialize(out.where("rows = 0").select("i_product", F.lit("").alias("nothing")), "empty-sheets")
    empty.write.mode("append").partitionBy("i_product").text(target)
    return out


def sheet_rate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and prefix, how the replayed rate decks changed the selling rate."""
    t = common.load(spark, folder)
    pricing.check_rule_values(t.product_defs)
    rules = pricing.priced_rules(t.product_defs, t.products, t.dest_groups)
    return pricing.sheet_rate_history(rate_replay(t, carriers=rules.select("i_vendor").distinct()), rules, t.destinations)


def rate_calls(spark: SparkSession, folder: str, calls: DataFrame, product: str | None = None) -> DataFrame:
    """The selling rate of each call: the sheet row with the longest prefix of its ``number``."""
    sheet = rate_sheet(spark, folder, product)
    return price_calls(calls, materialize(sheet, "rate-sheet"))


def rate_call_file(spark: SparkSession, folder: str, path: str, product: str | None = None) -> DataFrame:
    """The selling rate of each dialled number in a text file with one number per line."""
    return rate_calls(spark, folder, spark.read.text(path).select(F.col("value").alias("number")), product)


def cheaper_rule_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """For each pricing rule, the cheapest carrier that supplies all the prefixes it prices."""
    t = common.load(spark, folder)
    return coverage.cheaper_rule_carriers(t.product_defs, t.destinations, t.vendor_rates)


def _carriers_of(t: Tables, pid: int) -> DataFrame:
    return t.product_defs.where(F.col("i_product") == F.lit(pid)).select("i_vendor").distinct()


def rate_sheet_as_of(spark: SparkSession, folder: str, product: str | None = None, moment=None) -> DataFrame:
    """A product's sheet on the carrier costs as they stood at ``moment``.

    Only the carriers the product's rules use are replayed.
    """
    t = common.load(spark, folder)
    pid = lookups.product_id(t.products, product or common.default_product_name(t))
    moment = moment or common.DEFAULT_MOMENT
    pricing.check_rule_values(t.product_defs.where(F.col("i_product") == F.lit(pid)))
    used = _carriers_of(t, pid)
    rates = t.vendor_rates.join(used, "i_vendor", "left_semi")
    decks = common.valid_rate_decks(t, until=moment).join(used, "i_vendor", "left_semi")
    replayed = replay_rates(rates, t.destinations, decks, common.rate_quotes(t)).final
    return _sheet(t, pid, replayed)


def sheet_changes_after_rate_load(spark: SparkSession, folder: str, product: str | None = None, deck_id: int | None = None) -> DataFrame:
    """How a product's sheet would change if one rate deck were loaded now."""
    t = common.load(spark, folder)
    pid = lookups.product_id(t.products, product or common.default_product_name(t))
    deck_id = deck_id if deck_id is not None else common.default_rate_deck(t, None)
    t = common.only_decks(t, deck_id)
    row = common.require_valid_rate_deck(t, deck_id)
    deck = spark.createDataFrame(
        [(deck_id, row["i_vendor"], bool(row["full_load"]), row["received_at"])],
        "deck_id bigint, i_vendor bigint, full_load boolean, as_of timestamp_ntz",
    )
    after_rates = replay_rates(t.vendor_rates, t.destinations, deck, common.rate_quotes(t)).final
    before = _sheet(t, pid).select("prefix", *[F.col(c).alias(f"old_{c}") for c in ("cost", "rate", "last_updated")])
    after = _sheet(t, pid, after_rates).select("prefix", *[F.col(c).alias(f"new_{c}") for c in ("cost", "rate", "last_updated")])
    both = before.join(after, "prefix", "full_outer")
    change = (
        F.when(F.col("old_cost").isNull(), "added")
        .when(F.col("new_cost").isNull(), "removed")
        .when(
            ~(F.col("old_cost").eqNullSafe(F.col("new_cost")) & F.col("old_rate").eqNullSafe(F.col("new_rate"))
              & F.col("old_last_updated").eqNullSafe(F.col("new_last_updated"))),
            "changed",
        )
    )
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "prefix", "change", "old_cost", "new_cost", "old_rate", "new_rate"
    )
