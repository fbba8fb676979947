"""Deck lines: commands, winners, counts, checks and quarantine.

A deck is an uploaded CSV file of commands.  Only a line whose action is
exactly ``A`` is a command; within one deck the command with the highest
``line_no`` wins for each prefix (trailing spaces ignored), before any lookup.
Lines delivered twice share ``(deck_id, line_no)`` and are identical, so every
count is taken over distinct ``(deck_id, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecard.functions.keys import is_blank, is_command, name_key, prefix_key
from ratecard.functions.prices import parse_price
from ratecard.functions.times import dated, existed

RATES, DESTINATIONS = "rates", "destinations"
THIRD_FIELD = {RATES: "price", DESTINATIONS: "group_name"}


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(deck_id, line_no)``; repeated deliveries are copies."""
    return lines.dropDuplicates(["deck_id", "line_no"])


def accepted_commands(lines: DataFrame, third: str = "price") -> DataFrame:
    """Distinct command lines (action exactly ``A``), fields passed through raw."""
    return (
        lines.where(is_command("action"))
        .select("deck_id", "line_no", "prefix", third)
        .dropDuplicates(["deck_id", "line_no"])
    )


def winning_commands(lines: DataFrame, third: str = "price") -> DataFrame:
    """Last command per deck and prefix: ``deck_id, prefix, line_no, <third>``.

    ``prefix`` has trailing spaces removed; commands without a prefix are left
    out.  Copies of a line are identical, so the maximum needs no deduplication.
    Lines are brought together by prefix alone, so that a join with the numbering
    plan does not shuffle them again.
    """
    return (
        lines.where(is_command("action") & F.col("prefix").isNotNull())
        .select("deck_id", prefix_key("prefix").alias("prefix"), "line_no", third)
        .repartition("prefix")
        .groupBy("deck_id", "prefix")
        .agg(F.max(F.struct("line_no", third)).alias("w"))
        .select("deck_id", "prefix", "w.line_no", f"w.{third}")
    )


def line_counts(lines: DataFrame, third: str) -> DataFrame:
    """Per deck: accepted, ignored and blank lines.

    The lines of a deck are marked by number in blocks of 64, one bit for each, so a
    line that comes twice counts once and no table of single lines is held in memory.
    """
    cmd = is_command("action")
    blank = is_blank("action", "prefix", third)
    number = F.coalesce("line_no", F.lit(0))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), number.bitwiseAND(F.lit(63)).cast("int"))
    marks = lines.select("deck_id", F.shiftright("line_no", 6).alias("block"), bit.alias("seen"), cmd.alias("c"), blank.alias("b"))
    none = F.lit(0).cast("bigint")
    blocks = marks.groupBy("deck_id", "block").agg(
        F.bit_or("seen").alias("seen"),
        F.bit_or(F.when(F.col("c"), F.col("seen")).otherwise(none)).alias("c"),
        F.bit_or(F.when(F.col("b"), F.col("seen")).otherwise(none)).alias("b"),
    )
    used = F.col("c").bitwiseOR(F.col("b"))
    return blocks.groupBy("deck_id").agg(
        F.sum(F.bit_count("c")).cast("bigint").alias("accepted"),
        F.sum(F.bit_count("seen") - F.bit_count(used)).cast("bigint").alias("ignored"),
        F.sum(F.bit_count("b")).cast("bigint").alias("blank"),
    )


def short_commands(lines: DataFrame, third: str) -> DataFrame:
    """Per deck that has any: ``short_lines``, its commands without a prefix or third field.

    Only those few lines are shuffled.
    """
    short = is_command("action") & (F.col("prefix").isNull() | F.col(third).isNull())
    return lines.where(short).groupBy("deck_id").agg(F.count_distinct("line_no").alias("short_lines"))


def decks_of_kind(deck_files: DataFrame, kind: str) -> DataFrame:
    return deck_files.where(F.col("kind") == kind)


def deck_command_counts(deck_files: DataFrame, rate_lines: DataFrame, dest_lines: DataFrame) -> DataFrame:
    """Accepted, ignored and blank lines of every deck; decks without lines give zeros."""
    counts = line_counts(rate_lines, "price").select("deck_id", "accepted", "ignored", "blank").withColumn(
        "kind", F.lit(RATES)
    ).unionByName(
        line_counts(dest_lines, "group_name")
        .select("deck_id", "accepted", "ignored", "blank")
        .withColumn("kind", F.lit(DESTINATIONS))
    )
    out = deck_files.select("deck_id", "kind").join(counts, on=["deck_id", "kind"], how="left")
    return out.select(
        "deck_id",
        "kind",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("accepted", "ignored", "blank")],
    )


def parsed_rate_winners(rate_lines: DataFrame) -> DataFrame:
    """Winning rate commands with their price checked and converted.

    Columns: ``deck_id, prefix, price_text, valid, price``.
    """
    w = winning_commands(rate_lines, "price")
    parsed = parse_price("price")
    return w.select(
        "deck_id",
        "prefix",
        F.col("price").alias("price_text"),
        parsed.isNotNull().alias("valid"),
        parsed.alias("price"),
    )


def match_carrier(deck_files: DataFrame, carriers: DataFrame) -> DataFrame:
    """Rate decks with ``i_vendor`` of the carrier their vendor text names, or null."""
    c = carriers.select(name_key("name").alias("__vkey"), "i_vendor")
    return (
        decks_of_kind(deck_files, RATES)
        .withColumn("__vkey", name_key("vendor"))
        .join(c, on="__vkey", how="left")
        .drop("__vkey")
    )


def rate_deck_checks(
    deck_files: DataFrame, rate_lines: DataFrame, carriers: DataFrame, destinations: DataFrame
) -> DataFrame:
    """Whether each rate deck may be loaded, and why not.

    Columns: ``deck_id, i_vendor, short_lines, bad_prices, valid`` plus the deck's
    ``full_load`` and ``received_at``.  A deck is invalid when its vendor names
    no carrier, when a command lacks a prefix or price, or when a winning
    command for a known prefix carries a price that is not a price.  In a plan
    with dates (see ``times.dated``), a prefix is known to the decks after its own.
    """
    counts = short_commands(rate_lines, "price")
    known = dated(destinations).select(prefix_key("prefix").alias("known"), "born")
    # Only decks with some bad price are looked at by prefix; their ids are few bytes per file.
    doubtful = rate_lines.where(is_command("action") & parse_price("price").isNull()).select("deck_id").distinct()
    bad = (
        parsed_rate_winners(rate_lines.join(F.broadcast(doubtful), "deck_id", "left_semi"))
        .where(~F.col("valid"))
        .join(deck_files.select("deck_id", "received_at"), "deck_id")
        .join(known, (F.col("prefix") == F.col("known")) & existed("received_at"), "left_semi")
        .groupBy("deck_id")
        .agg(F.count(F.lit(1)).alias("bad_prices"))
    )
    decks = match_carrier(deck_files, carriers)
    out = decks.join(counts, "deck_id", "left").join(bad, "deck_id", "left")
    short = F.coalesce(F.col("short_lines"), F.lit(0)).cast("bigint")
    badp = F.coalesce(F.col("bad_prices"), F.lit(0)).cast("bigint")
    return out.select(
        "deck_id",
        "i_vendor",
        short.alias("short_lines"),
        badp.alias("bad_prices"),
        (F.col("i_vendor").isNotNull() & (short == 0) & (badp == 0)).alias("valid"),
        "full_load",
        "received_at",
    )


def destination_deck_checks(deck_files: DataFrame, dest_lines: DataFrame) -> DataFrame:
    """Whether each numbering-plan deck may be loaded: no command may be short.

    Columns: ``deck_id, short_lines, valid, received_at``.
    """
    counts = short_commands(dest_lines, "group_name")
    short = F.coalesce(F.col("short_lines"), F.lit(0)).cast("bigint")
    return (
        decks_of_kind(deck_files, DESTINATIONS)
        .join(counts, "deck_id", "left")
        .select("deck_id", short.alias("short_lines"), (short == 0).alias("valid"), "received_at")
    )


def resolve_groups(dest_lines: DataFrame, dest_groups: DataFrame) -> DataFrame:
    """Winning numbering-plan commands with the id of the group they name.

    Columns: ``deck_id, prefix, line_no, group_name, i_group`` (null when the
    name matches no group or is null).
    """
    groups = dest_groups.select(name_key("name").alias("__gkey"), "i_group")
    return (
        winning_commands(dest_lines, "group_name")
        .withColumn("__gkey", name_key("group_name"))
        .join(groups, on="__gkey", how="left")
        .drop("__gkey")
    )


def deck_line_quarantine(rate_lines: DataFrame, dest_lines: DataFrame) -> DataFrame:
    """Every distinct deck line that no load uses as a command, with the reason.

    Winning commands (complete, and the last for their prefix) are kept out.
    Columns: ``kind, deck_id, line_no, action, prefix, reason``.
    """

    def one(lines: DataFrame, kind: str) -> DataFrame:
        third = THIRD_FIELD[kind]
        d = distinct_lines(lines).select("deck_id", "line_no", "action", "prefix", F.col(third).alias("third"))
        winners = winning_commands(lines, third).select("deck_id", "line_no").withColumn("__win", F.lit(True))
        joined = d.join(winners, on=["deck_id", "line_no"], how="left")
        cmd = is_command("action")
        complete = F.col("prefix").isNotNull() & F.col("third").isNotNull()
        reason = (
            F.when(is_blank("action", "prefix", "third"), "blank")
            .when(F.col("action") == "action", "header")
            .when(~cmd, "not_command")
            .when(~complete, "short")
            .otherwise("superseded")
        )
        kept = joined.where(~(cmd & complete & F.coalesce(F.col("__win"), F.lit(False))))
        return kept.select(F.lit(kind).alias("kind"), "deck_id", "line_no", "action", "prefix", reason.alias("reason"))

    return one(rate_lines, RATES).unionByName(one(dest_lines, DESTINATIONS))
