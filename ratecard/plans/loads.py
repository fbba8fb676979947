"""Loading and replaying decks into the stored tables.

A single load validates the whole deck first, then writes the new table to a
fresh folder next to its reports (unknown prefixes or groups, the summary).
A replay applies every valid deck in arrival order in one set-based plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecard.functions.keys import name_key
from ratecard.functions.sequence import ordered_rank
from ratecard.operators import lookups, rates
from ratecard.operators import destinations as dest_ops
from ratecard.operators import replay as rp
from ratecard.operators.decks import DESTINATIONS, RATES, match_carrier
from ratecard.plans import common
from ratecard.session import materialize, new_folder
from ratecard.sources import deck_csv
from ratecard.sources.store import write_new_table
from ratecard.sources.tables import Tables


def _one_deck(spark: SparkSession, row) -> DataFrame:
    return spark.createDataFrame(
        [(row["deck_id"], row["i_vendor"], bool(row["full_load"]), row["received_at"])],
        "deck_id bigint, i_vendor bigint, full_load boolean, as_of timestamp_ntz",
    )


def find_vendor(spark: SparkSession, folder: str, vendor: str | None = None) -> DataFrame:
    """The carrier id of a name as typed; unknown names raise.  Default: the largest carrier."""
    t = common.load(spark, folder)
    return lookups.find_vendor(t.carriers, vendor or common.default_vendor_name(t))


def open_rates(spark: SparkSession, folder: str, vendor: str | None = None) -> DataFrame:
    """One carrier's open costs, unchanged; unknown carriers raise."""
    t = common.load(spark, folder)
    vid = lookups.vendor_id(t.carriers, vendor or common.default_vendor_name(t))
    return t.vendor_rates.where((F.col("i_vendor") == F.lit(vid)) & (F.col("status") == "O"))


def current_vendor_rates(spark: SparkSession, folder: str, vendor: str | None = None) -> DataFrame:
    """A named carrier's open prices by prefix; an unknown name gives no rows."""
    t = common.load(spark, folder)
    name = vendor or common.default_vendor_name(t)
    ids = t.carriers.where(name_key("name") == name_key(F.lit(name))).select("i_vendor")
    return rates.open_rows_with_prefix(t.vendor_rates.join(ids, "i_vendor", "left_semi"), t.destinations).select(
        "prefix", "price"
    )


def rate_change_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    return rates.rate_change_labels(common.rate_checks(t), t.rate_deck_lines, t.destinations, t.vendor_rates)


def rate_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    return rates.rate_load_summary(common.rate_checks(t), t.rate_deck_lines, t.destinations, t.vendor_rates)


def deck_price_moves(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    return rates.deck_price_moves(common.rate_checks(t), t.rate_deck_lines, t.destinations, t.vendor_rates)


def missing_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    m = rates.missing_prefixes(match_carrier(t.deck_files, t.carriers), t.rate_deck_lines, t.destinations, t.vendor_rates)
    return m.select("deck_id", "prefix", "price")


def rates_for_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    m = rates.missing_prefixes(match_carrier(t.deck_files, t.carriers), t.rate_deck_lines, t.destinations, t.vendor_rates)
    return m.select("deck_id", "i_destination", "i_vendor")


def close_vendor_rates(spark: SparkSession, folder: str, deck_id: int | None = None, target: str | None = None) -> DataFrame:
    """Close the open rates a full deck omits, without applying its prices.

    Default deck: the smallest full rate deck of a known carrier.  Writes the
    new version of the tables to a fresh folder and returns the rates read back.
    """
    t = common.load(spark, folder)
    decks = match_carrier(t.deck_files, t.carriers)
    if deck_id is None:
        row = decks.where(F.col("full_load") & F.col("i_vendor").isNotNull()).orderBy("deck_id").first()
        if row is None:
            raise common.InvalidDeck("no full rate deck of a known carrier")
    else:
        row = decks.where(F.col("deck_id") == F.lit(deck_id)).first()
        if row is None:
            raise common.InvalidDeck(f"no rate deck {deck_id}")
        if row["i_vendor"] is None:
            raise common.InvalidDeck(f"rate deck {deck_id} names no known carrier")
    new = rates.close_vendor_rates(row["deck_id"], row["i_vendor"], row["received_at"], t.rate_deck_lines, t.destinations, t.vendor_rates)
    return _new_version(spark, folder, target or new_folder(spark, "vendor-rates"), "vendor_rates", new)


def _new_version(spark: SparkSession, folder: str, target: str, name: str, table: DataFrame) -> DataFrame:
    """Write one changed table as a new version and read it back."""
    return getattr(common.new_version(spark, folder, target, {name: table}), name)


def _load_rates(spark: SparkSession, folder: str, t: Tables, deck_id: int, full: bool, target: str | None) -> DataFrame:
    t = common.only_decks(t, deck_id)
    row = common.require_valid_rate_deck(t, deck_id)
    deck = _one_deck(spark, row).withColumn("full_load", F.lit(full))
    result = rp.replay_rates(t.vendor_rates, t.destinations, deck, common.rate_quotes(t))
    target = (target or new_folder(spark, "rate-load")).rstrip("/")
    loaded = _new_version(spark, folder, target, "vendor_rates", result.final)
    write_new_table(rates.unknown_rate_prefixes(t.rate_deck_lines, t.destinations), f"{target}/unknown_prefixes")
    checks = common.rate_checks(t).withColumn("full_load", F.lit(full))
    # The summary of one deck reads only its carrier's stored rows.
    own_rates = t.vendor_rates.where(F.col("i_vendor") == F.lit(row["i_vendor"]))
    write_new_table(rates.rate_load_summary(checks, t.rate_deck_lines, t.destinations, own_rates), f"{target}/summary")
    return loaded


def _uploaded(t: Tables, spark: SparkSession, path: str, kind: str, vendor: str | None, full: bool | None, received_at) -> tuple[Tables, int]:
    """The tables with one CSV file, read in file order, as their only deck, and its new id."""
    deck_id = (t.deck_files.agg(F.max("deck_id")).first()[0] or 0) + 1
    at = received_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    file = spark.createDataFrame([(deck_id, kind, vendor, full, path, at, at)], t.deck_files.schema)
    name, read = {
        RATES: ("rate_deck_lines", deck_csv.read_rate_deck_csv),
        DESTINATIONS: ("destination_deck_lines", deck_csv.read_destination_deck_csv),
    }[kind]
    lines = read(spark, path).withColumn("deck_id", F.lit(deck_id).cast("long")).withColumnRenamed("position", "line_no")
    return t.replace(deck_files=file, **{name: materialize(lines, "uploaded-deck")}), deck_id


def load_rate_file(
    spark: SparkSession, folder: str, path: str, vendor: str, full: bool = False, received_at=None, target: str | None = None
) -> DataFrame:
    """Apply an uploaded CSV file of a named carrier; unknown names and invalid files raise.

    ``full`` also closes the carrier's open rates that the file omits.
    ``received_at`` (default: now, in UTC) stamps the changed rates.
    """
    t = common.load(spark, folder)
    lookups.vendor_id(t.carriers, vendor)
    t, deck_id = _uploaded(t, spark, path, RATES, vendor, full, received_at)
    return _load_rates(spark, folder, t, deck_id, full, target)


def load_destination_file(spark: SparkSession, folder: str, path: str, received_at=None, target: str | None = None) -> DataFrame:
    """Apply an uploaded CSV file to the numbering plan; an invalid file raises."""
    t, deck_id = _uploaded(common.load(spark, folder), spark, path, DESTINATIONS, None, None, received_at)
    return _load_destinations(spark, folder, t, deck_id, target)


def load_rates_delta(spark: SparkSession, folder: str, deck_id: int | None = None, target: str | None = None) -> DataFrame:
    """Apply one rate deck as a partial update.  Default: the smallest valid delta deck."""
    t = common.load(spark, folder)
    return _load_rates(spark, folder, t, common.default_rate_deck(t, False) if deck_id is None else deck_id, False, target)


def load_rates_full(spark: SparkSession, folder: str, deck_id: int | None = None, target: str | None = None) -> DataFrame:
    """Apply one rate deck as a full replacement.  Default: the smallest valid full deck."""
    t = common.load(spark, folder)
    return _load_rates(spark, folder, t, common.default_rate_deck(t, True) if deck_id is None else deck_id, True, target)


def rate_replay(t: Tables, until=None, carriers: DataFrame | None = None) -> rp.RateReplay:
    decks = common.valid_rate_decks(t, until)
    stored = t.vendor_rates
    if carriers is not None:
        decks = decks.join(carriers, "i_vendor", "left_semi")
        stored = stored.join(carriers, "i_vendor", "left_semi")
    return rp.replay_rates(stored, t.destinations, decks, common.rate_quotes(t))


def replay_rate_decks(spark: SparkSession, folder: str, target: str | None = None, log: str | None = None) -> DataFrame:
    """Stored costs with every valid rate deck applied in arrival order.

    Writes a new version of the tables and the list of skipped (invalid) decks to
    a fresh folder; returns the final rates read back.  To go on after an earlier
    replay, give the folder of its ``deck_load_log``: the decks in it are left out.
    """
    t = common.load(spark, folder)
    if log:
        t = t.replace(deck_files=t.deck_files.join(spark.read.parquet(log).select("deck_id"), "deck_id", "left_anti"))
    target = (target or new_folder(spark, "rate-replay")).rstrip("/")
    write_new_table(common.rate_checks(t).where(~F.col("valid")).select("deck_id", "i_vendor", "short_lines", "bad_prices"), f"{target}/skipped")
    return _new_version(spark, folder, target, "vendor_rates", rate_replay(t).final)


def rates_as_of(spark: SparkSession, folder: str, moment=None) -> DataFrame:
    """Carrier costs as they stood at ``moment`` (default: the middle of the history)."""
    t = common.load(spark, folder)
    return rate_replay(t, until=moment or common.DEFAULT_MOMENT).final


def price_change_history(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    return rp.price_change_history(rate_replay(t))


def carrier_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per carrier and month of arrival, how the replayed rate decks moved its known prices."""
    t = common.load(spark, folder)
    return rp.carrier_price_index(rate_replay(t))


def full_deck_omissions(spark: SparkSession, folder: str) -> DataFrame:
    """For every open rate, how many of its carrier's full decks leave it out."""
    t = common.load(spark, folder)
    return rates.full_deck_omissions(match_carrier(t.deck_files, t.carriers), t.rate_deck_lines, t.destinations, t.vendor_rates)


def destination_change_labels(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    return dest_ops.destination_change_labels(common.destination_checks(t), t.destination_deck_lines, t.dest_groups, t.destinations)


def destination_load_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    return dest_ops.destination_load_summary(common.destination_checks(t), t.destination_deck_lines, t.dest_groups, t.destinations)


def assign_destination_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    return dest_ops.assign_destination_ids(common.destination_checks(t), t.destination_deck_lines, t.dest_groups, t.destinations)


def load_destinations(spark: SparkSession, folder: str, deck_id: int | None = None, target: str | None = None) -> DataFrame:
    """Apply one numbering-plan deck.  Default: the smallest valid one.

    Fails before writing when a command lacks a prefix or group.  Writes the
    new table, the lines dropped for unknown groups, and the summary.
    """
    t = common.load(spark, folder)
    return _load_destinations(spark, folder, t, common.default_destination_deck(t) if deck_id is None else deck_id, target)


def _load_destinations(spark: SparkSession, folder: str, t: Tables, deck_id: int, target: str | None) -> DataFrame:
    t = common.only_decks(t, deck_id)
    checks = common.destination_checks(t)
    row = checks.first()
    if row is None:
        raise common.InvalidDeck(f"no numbering-plan deck {deck_id}")
    if not row["valid"]:
        raise common.InvalidDeck(f"numbering-plan deck {deck_id} has {row['short_lines']} incomplete commands")
    deck = spark.createDataFrame([(deck_id, row["received_at"])], "deck_id bigint, as_of timestamp_ntz")
    result = rp.replay_destinations(t.destinations, deck, common.destination_commands(t))
    target = (target or new_folder(spark, "destination-load")).rstrip("/")
    loaded = _new_version(spark, folder, target, "destinations", result.final)
    write_new_table(dest_ops.unknown_groups(t.destination_deck_lines, t.dest_groups), f"{target}/unknown_groups")
    write_new_table(dest_ops.destination_load_summary(checks, t.destination_deck_lines, t.dest_groups, t.destinations), f"{target}/summary")
    return loaded


def destination_replay(t: Tables) -> rp.DestinationReplay:
    return rp.replay_destinations(t.destinations, common.valid_destination_decks(t), common.destination_commands(t))


def replay_destination_decks(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The numbering plan with every valid numbering-plan deck applied in arrival order."""
    t = common.load(spark, folder)
    target = (target or new_folder(spark, "destination-replay")).rstrip("/")
    write_new_table(common.destination_checks(t).where(~F.col("valid")).select("deck_id", "short_lines"), f"{target}/skipped")
    return _new_version(spark, folder, target, "destinations", destination_replay(t).final)


def regroup_history(spark: SparkSession, folder: str) -> DataFrame:
    t = common.load(spark, folder)
    return rp.regroup_history(destination_replay(t))


def deck_load_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Every deck in replay order, whether it was applied and how many stored rows it changed.

    The log is written to a fresh folder; given to ``replay_rate_decks``, it is
    the record that a later replay goes on from.
    """
    t = common.load(spark, folder)
    rate_changed = rp.rate_changes_per_deck(rate_replay(t))
    dest_changed = rp.destination_changes_per_deck(destination_replay(t))
    validity = common.rate_checks(t).select("deck_id", "valid").unionByName(
        common.destination_checks(t).select("deck_id", "valid")
    )
    ranked = ordered_rank(
        t.deck_files.select("deck_id", "kind", "received_at"),
        order_cols=["received_at", "deck_id"],
        bucket_cols=[F.to_date("received_at")],
        partition_cols=["kind"],
        output="seq",
    )
    changed = rate_changed.unionByName(dest_changed)
    log = ranked.join(validity, "deck_id", "left").join(changed, "deck_id", "left").select(
        "deck_id",
        "kind",
        F.col("seq").cast("bigint").alias("seq"),
        F.coalesce(F.col("valid"), F.lit(False)).alias("applied"),
        F.when(F.coalesce(F.col("valid"), F.lit(False)), F.coalesce(F.col("changed"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("changed"),
    )
    target = (target or new_folder(spark, "deck-load-log")).rstrip("/")
    write_new_table(log, target)
    return spark.read.parquet(target)
