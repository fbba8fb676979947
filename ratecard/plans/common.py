"""Shared pieces of the jobs: table loading, deck checks and parameter defaults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecard.functions.prices import parse_price
from ratecard.functions.times import moment
from ratecard.operators.decks import (
    DESTINATIONS,
    decks_of_kind,
    destination_deck_checks,
    match_carrier,
    rate_deck_checks,
    resolve_groups,
    winning_commands,
)
from ratecard.schema import ALL_TABLES
from ratecard.session import materialize
from ratecard.sources.store import write_new_table
from ratecard.sources.tables import Tables, name_previous_version, table_path

# Default moment for as-of reports and the staleness cutoff: the middle of the
# tariff history.
DEFAULT_MOMENT = dt.datetime(2024, 1, 1, 0, 0, 0)


class InvalidDeck(ValueError):
    """A deck that a load must refuse before writing anything."""


def load(spark: SparkSession, folder: str) -> Tables:
    return Tables.load(spark, folder)


def new_version(spark: SparkSession, folder: str, target: str, changed: dict[str, DataFrame], used_up: tuple[str, ...] = ()) -> Tables:
    """Write changed tables to ``target``, which jobs can then use in place of ``folder``, and load it.

    The tables of ``used_up`` start empty there: what waited in them has been
    applied, and new files or requests are appended.  The note that names ``folder``
    is written last, so a version that was cut short cannot be used.
    """
    for name, table in changed.items():
        write_new_table(table, table_path(target, name))
    for name in used_up:
        write_new_table(spark.createDataFrame([], ALL_TABLES[name]).coalesce(1), table_path(target, name))
    name_previous_version(spark, target, folder)
    return load(spark, target)


def only_decks(t: Tables, *deck_ids: int) -> Tables:
    """The same tables with the files and lines of some decks alone, so that no other deck is checked."""
    mine = F.col("deck_id").isin(*deck_ids)
    return t.replace(
        deck_files=t.deck_files.where(mine),
        rate_deck_lines=t.rate_deck_lines.where(mine),
        destination_deck_lines=t.destination_deck_lines.where(mine),
    )


def rate_checks(t: Tables) -> DataFrame:
    """Per rate deck checks, materialized once: one small row per deck."""
    return t.derived(
        "rate_checks", lambda: materialize(rate_deck_checks(t.deck_files, t.rate_deck_lines, t.carriers, t.destinations))
    )


def destination_checks(t: Tables) -> DataFrame:
    """Per numbering-plan deck checks, materialized once."""
    return t.derived(
        "destination_checks", lambda: materialize(destination_deck_checks(t.deck_files, t.destination_deck_lines))
    )


def valid_rate_decks(t: Tables, until=None) -> DataFrame:
    """Valid rate decks to apply: ``deck_id, i_vendor, full_load, as_of``."""
    d = rate_checks(t).where("valid")
    if until is not None:
        d = d.where(F.col("received_at") <= moment(until))
    return d.select("deck_id", "i_vendor", "full_load", F.col("received_at").alias("as_of"))


def rate_quotes(t: Tables) -> DataFrame:
    """Winning rate commands with a usable price: ``deck_id, prefix, price``.

    Prices are converted before the lines meet, as numbers take less room there than their text.
    """
    lines = t.rate_deck_lines.withColumn("price", parse_price("price"))
    return winning_commands(lines).where(F.col("price").isNotNull()).select("deck_id", "prefix", "price")


def valid_destination_decks(t: Tables) -> DataFrame:
    return destination_checks(t).where("valid").select("deck_id", F.col("received_at").alias("as_of"))


def destination_commands(t: Tables) -> DataFrame:
    return resolve_groups(t.destination_deck_lines, t.dest_groups).where(F.col("i_group").isNotNull()).select(
        "deck_id", "prefix", "i_group"
    )


def default_product_name(t: Tables) -> str:
    """The product with the smallest id."""
    row = t.products.orderBy("i_product").select("name").first()
    if row is None:
        raise ValueError("the product table is empty")
    return row["name"]


def default_vendor_name(t: Tables) -> str:
    """The carrier with the most stored rates (smallest id on ties)."""
    top = t.vendor_rates.groupBy("i_vendor").agg(F.count(F.lit(1)).alias("n"))
    row = top.join(t.carriers, "i_vendor").orderBy(F.desc("n"), "i_vendor").select("name").first()
    if row is None:
        raise ValueError("no carrier has stored rates")
    return row["name"]


def _first_valid(t: Tables, decks: DataFrame, checks) -> int | None:
    """The first valid deck of ``decks`` (``turn, deck_id``).

    Decks are checked in growing groups, so the usual case costs a few decks
    however many have arrived.
    """
    size, after = 8, None
    while True:
        left = decks if after is None else decks.where(
            (F.col("turn") > after["turn"]) | ((F.col("turn") == after["turn"]) & (F.col("deck_id") > after["deck_id"]))
        )
        group = left.distinct().orderBy("turn", "deck_id").limit(size).collect()
        if not group:
            return None
        some = only_decks(t, *(r["deck_id"] for r in group))
        valid = {r["deck_id"] for r in checks(some).where("valid").select("deck_id").collect()}
        for row in group:
            if row["deck_id"] in valid:
                return row["deck_id"]
        size, after = min(2 * size, 1024), group[-1]


def default_rate_deck(t: Tables, full: bool | None) -> int:
    """The smallest valid rate deck, preferring decks of the requested mode.

    A deck of the other mode can still be applied in the requested mode, so
    it is the fallback when no deck of that mode is valid.
    """
    turn = F.lit(0) if full is None else F.when(F.coalesce("full_load", F.lit(False)) == F.lit(full), 0).otherwise(1)
    known = match_carrier(t.deck_files, t.carriers).where("i_vendor is not null and deck_id is not null")
    deck_id = _first_valid(t, known.select(turn.alias("turn"), "deck_id"), rate_checks)
    if deck_id is None:
        raise ValueError("no valid rate deck")
    return deck_id


def default_destination_deck(t: Tables) -> int:
    """The smallest valid numbering-plan deck."""
    decks = decks_of_kind(t.deck_files, DESTINATIONS).where("deck_id is not null")
    deck_id = _first_valid(t, decks.select(F.lit(0).alias("turn"), "deck_id"), destination_checks)
    if deck_id is None:
        raise ValueError("no valid numbering-plan deck")
    return deck_id


def rate_deck_row(t: Tables, deck_id: int):
    """The deck's check row (vendor, validity, mode, arrival); unknown ids raise."""
    row = rate_checks(t).where(F.col("deck_id") == F.lit(deck_id)).first()
    if row is None:
        raise InvalidDeck(f"no rate deck {deck_id}")
    return row


def require_valid_rate_deck(t: Tables, deck_id: int):
    row = rate_deck_row(t, deck_id)
    if row["i_vendor"] is None:
        raise InvalidDeck(f"rate deck {deck_id} names no known carrier")
    if row["short_lines"]:
        raise InvalidDeck(f"rate deck {deck_id} has {row['short_lines']} commands without prefix or price")
    if row["bad_prices"]:
        raise InvalidDeck(f"rate deck {deck_id} has {row['bad_prices']} unparsable prices for known prefixes")
    return row
