"""Applying many decks in arrival order, as set operations.

Applying decks one after another would take one Spark job per deck.  Instead,
each stored row and each quote of a prefix becomes an *anchor*, and the state
of every key after every deck follows from its own anchors in deck order:

Rate decks (key ``(i_vendor, i_destination)``; decks of one carrier touch only
that carrier's rows):

* A quote sets the price and opens the row.  It is a change when the row was
  absent, had another price, or was closed just before.
* A full deck closes every open row of its carrier that it does not quote.
  Between two anchors of a key, the key is closed by the first full deck of
  its carrier after the earlier anchor, if that deck comes before the later
  anchor.  Running counts of full decks per carrier (``full_upto``) tell this
  without listing the rows each full deck omits.
* ``last_updated`` is the time of the last change, or the stored stamp.

Numbering-plan decks (key ``prefix``, trailing spaces ignored): a resolved winning
command moves the prefix to its group, or inserts it.  New ids continue above the
stored maximum in (deck order, prefix) order.

Decks of both kinds together: the numbering plan does not depend on rate decks, so
it is replayed first and tells when each prefix was added.  A quote counts if its
prefix was there when its deck arrived.

The anchor windows are partitioned by key, so no task sees more than one key's
history, and carriers without decks pass through without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecard.functions.keys import prefix_key
from ratecard.functions.sequence import ordered_rank, prefix_bucket
from ratecard.functions.times import dated, existed
from ratecard.schema import PRICE
from ratecard.session import materialize



@dataclass(frozen=True)
class RateReplay:
    """Results of a rate replay.

    ``final``: the whole ``vendor_rates`` table afterwards.
    ``quotes``: one row per applied quote, with ``change`` and ``price_change``.
    ``closures``: one row per row closed, with the closing deck.
    ``price_changes``: one row per key whose price a quote changed, see ``price_change_history``.
    ``changed``: one row per stored row that a deck inserted or changed in price or status.
    ``cost_changes``: one row per change of an open cost, ``old`` to ``new``; null is no open cost.
    ``decks``: the applied decks with their per-carrier order.
    """

    final: DataFrame
    quotes: DataFrame
    closures: DataFrame
    changed: DataFrame
    cost_changes: DataFrame
    price_changes: DataFrame
    decks: DataFrame
    stored: DataFrame


def rank_rate_decks(decks: DataFrame) -> DataFrame:
    """Per-carrier deck order and running count of full decks.

    ``decks``: ``deck_id, i_vendor, full_load, as_of``.  Adds ``r`` (1-based order
    by ``(as_of, deck_id)`` within the carrier), ``full_upto`` (full decks up to
    and including this one), ``full_before`` and the next full deck after this
    one (``next_full_deck``, ``next_full_as_of``).
    """
    d = decks.select(
        "deck_id", "i_vendor", F.coalesce(F.col("full_load"), F.lit(False)).alias("full"), "as_of"
    )
    ranked = ordered_rank(
        d,
        order_cols=["as_of", "deck_id"],
        bucket_cols=[F.to_date("as_of")],
        partition_cols=["i_vendor"],
        output="r",
        sums={"full_upto": F.col("full").cast("bigint")},
    )
    ranked = ranked.withColumn("full_before", F.col("full_upto") - F.col("full").cast("bigint"))
    fulls = ranked.where("full").select(
        "i_vendor",
        (F.col("full_upto") - 1).alias("full_upto"),
        F.col("deck_id").alias("next_full_deck"),
        F.col("as_of").alias("next_full_as_of"),
    )
    # The next full deck after a deck is the full deck numbered one above its count.
    return ranked.join(fulls, ["i_vendor", "full_upto"], "left")


def replay_rates(vendor_rates: DataFrame, destinations: DataFrame, decks: DataFrame, quotes: DataFrame) -> RateReplay:
    """Apply ``decks`` in order to ``vendor_rates``.

    ``decks``: the decks to apply (``deck_id, i_vendor, full_load, as_of``), all
    valid.  ``quotes``: winning commands ``deck_id, prefix, price`` (decimal)
    of at least those decks; prefixes not in ``destinations`` are skipped, and in a
    plan with dates also those added after the deck.  A stored cost whose destination
    was missing at the start is only changed by quotes.
    """
    ranked = materialize(rank_rate_decks(decks))
    carriers = ranked.groupBy("i_vendor").agg(
        F.max("full_upto").alias("full_total"),
        F.min_by("deck_id", F.when(F.col("full"), F.struct("as_of", "deck_id"))).alias("first_full_deck"),
        F.min(F.when(F.col("full"), F.col("as_of"))).alias("first_full_as_of"),
    )
    # What a row's deck tells: where it stands among its carrier's decks and which full deck
    # comes next.  Stored rows come before the first deck, as if deck 0 had brought them.
    no_deck = carriers.select(
        "i_vendor",
        F.lit(0).alias("r"),
        F.lit(0).alias("full_upto"),
        F.lit(0).alias("full_before"),
        F.lit(None).alias("as_of"),
        F.lit(None).alias("deck_id"),
        F.col("first_full_deck").alias("next_full_deck"),
        F.col("first_full_as_of").alias("next_full_as_of"),
    )
    turns = (
        ranked.select("i_vendor", "r", "full_upto", "full_before", "as_of", "deck_id", "next_full_deck", "next_full_as_of")
        .unionByName(no_deck)
        .join(carriers.select("i_vendor", "full_total"), "i_vendor")
    )
    dest = dated(destinations).select(prefix_key("prefix").alias("prefix"), "i_destination", "born")

    decks_of_quotes = ranked.select("deck_id", "i_vendor", "r", "as_of")
    q = quotes.select("deck_id", "prefix", "price").join(decks_of_quotes, "deck_id").join(dest, "prefix").where(existed("as_of"))
    quote_anchors = q.select(
        "i_vendor",
        "i_destination",
        "r",
        F.col("price").cast(PRICE).alias("price"),
        F.lit("O").alias("status_after"),
        F.lit(None).cast("timestamp_ntz").alias("stored_lu"),
        F.lit(True).alias("closable"),
    )

    affected = carriers.select("i_vendor")
    stored_aff = vendor_rates.join(affected, "i_vendor", "left_semi")
    untouched = vendor_rates.join(affected, "i_vendor", "left_anti")
    existing = dest.where("born is null").select("i_destination", F.lit(True).alias("__exists")).dropDuplicates(["i_destination"])
    stored_anchors = stored_aff.join(existing, "i_destination", "left").select(
        "i_vendor",
        "i_destination",
        F.lit(0).alias("r"),
        "price",
        F.col("status").alias("status_after"),
        F.col("last_updated").alias("stored_lu"),
        F.coalesce(F.col("__exists"), F.lit(False)).alias("closable"),
    )

    # Rows meet by key before they get what their deck tells, so that it is not shuffled with
    # each of them.  One row per deck, of some 100 bytes, is small enough to broadcast.
    anchors = stored_anchors.unionByName(quote_anchors).repartition("i_vendor", "i_destination")
    anchors = anchors.join(F.broadcast(turns), ["i_vendor", "r"]).withColumn("stored", F.col("r") == 0)
    key = Window.partitionBy("i_vendor", "i_destination").orderBy("r")
    upto_here = key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    a = anchors.select(
        "*",
        F.lag("r").over(key).alias("prev_r"),
        F.lag("price").over(key).alias("prev_price"),
        F.lag("status_after").over(key).alias("prev_status_after"),
        F.lag("closable").over(key).alias("prev_closable"),
        F.lag("full_upto").over(key).alias("prev_full_upto"),
        F.lead("full_before").over(key).alias("next_full_before"),
        F.lead("r").over(key).alias("next_r"),
    )
    has_prev = F.col("prev_r").isNotNull()
    closed_between = (
        has_prev
        & (F.col("prev_status_after") == "O")
        & F.col("prev_closable")
        & (F.col("full_before") - F.col("prev_full_upto") > 0)
    )
    status_before = F.when(~has_prev, F.lit(None)).when(
        (F.col("prev_status_after") == "C") | closed_between, F.lit("C")
    ).otherwise(F.lit("O"))
    a = a.withColumn("status_before", status_before)
    a = a.withColumn(
        "change",
        ~F.col("stored")
        & (~has_prev | (F.col("prev_price") != F.col("price")) | (F.col("status_before") == "C")),
    )
    a = a.withColumn("price_change", ~F.col("stored") & (~has_prev | (F.col("prev_price") != F.col("price"))))
    a = a.withColumn(
        "lu_after",
        F.last(F.when(F.col("stored"), F.col("stored_lu")).when(F.col("change"), F.col("as_of")), ignorenulls=True).over(
            upto_here
        ),
    )
    fulls_after = F.when(
        F.col("next_r").isNotNull(), F.col("next_full_before") - F.col("full_upto")
    ).otherwise(F.col("full_total") - F.col("full_upto"))
    a = a.withColumn("closes", (F.col("status_after") == "O") & F.col("closable") & (fulls_after > 0))

    final_aff = a.where(F.col("next_r").isNull()).select(
        "i_destination",
        "i_vendor",
        "price",
        F.when(F.col("closes"), F.lit("C")).otherwise(F.col("status_after")).alias("status"),
        F.when(F.col("closes"), F.col("next_full_as_of")).otherwise(F.col("lu_after")).alias("last_updated"),
    )
    final = final_aff.unionByName(untouched.select("i_destination", "i_vendor", "price", "status", "last_updated"))
    quotes_out = a.where(~F.col("stored")).select(
        "deck_id", "i_vendor", "i_destination", "as_of", "price", "prev_price", "status_before", "change", "price_change"
    )
    closures = a.where("closes").select(
        F.col("next_full_deck").alias("deck_id"),
        "i_vendor",
        "i_destination",
        F.col("next_full_as_of").alias("as_of"),
        "price",
    )
    # What a quote and the closing after it do is told from one row, so the history is sorted once.
    decks_of_row = F.array(F.when(F.col("change"), F.col("deck_id")), F.when(F.col("closes"), F.col("next_full_deck")))
    changed = a.where("change or closes").select(F.explode(decks_of_row).alias("deck_id")).where("deck_id is not null")
    no_cost = F.lit(None).cast(PRICE)
    opened = F.when(F.col("status_before") == "O", F.col("prev_price"))
    cost_change = lambda deck, as_of, old, new: F.struct(deck.alias("deck_id"), as_of.alias("as_of"), old.alias("old"), new.alias("new"))
    quote = F.when(~F.col("stored"), cost_change(F.col("deck_id"), F.col("as_of"), opened, F.col("price")))
    closing = F.when(F.col("closes"), cost_change(F.col("next_full_deck"), F.col("next_full_as_of"), F.col("price"), no_cost))
    cost_changes = a.select("i_vendor", "i_destination", F.inline(F.array(quote, closing))).where("deck_id is not null and not old <=> new")
    price_changes = a.groupBy("i_vendor", "i_destination").agg(
        F.count_if("price_change").alias("changes"),
        F.max(F.when(F.col("stored"), F.col("price"))).alias("first_price"),
        F.max(F.when(F.col("next_r").isNull(), F.col("price"))).alias("last_price"),
        F.max(F.when(F.col("price_change"), F.col("as_of"))).alias("last_change"),
    ).where("changes > 0")
    return RateReplay(
        final=final, quotes=quotes_out, closures=closures, changed=changed, cost_changes=cost_changes,
        price_changes=price_changes, decks=ranked, stored=vendor_rates,
    )


def rate_changes_per_deck(replay: RateReplay) -> DataFrame:
    """Stored rows each applied deck inserted or changed in price or status."""
    return replay.changed.groupBy("deck_id").agg(F.count(F.lit(1)).alias("changed"))


def price_change_history(replay: RateReplay) -> DataFrame:
    """Per carrier and destination whose price the replay changed: how often, from and to what."""
    return replay.price_changes.select("i_vendor", "i_destination", "changes", "first_price", "last_price", "last_change")


def carrier_price_index(replay: RateReplay) -> DataFrame:
    """Per carrier and arrival month: how its quotes moved known prices.

    Each applied quote of a row that already had a price just before the deck
    (open or closed) counts once, so a month's mean weighs every deck by its
    number of such quotes.  Inserts have no earlier price and are left out.
    ``mean_relative_change`` skips earlier prices of zero.
    """
    q = replay.quotes.where(F.col("prev_price").isNotNull())
    diff = F.col("price") - F.col("prev_price")
    relative = F.when(F.col("prev_price") != 0, (diff / F.col("prev_price")).cast("double"))
    return q.groupBy("i_vendor", F.trunc(F.col("as_of").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("quotes"),
        F.count_if(diff > 0).cast("bigint").alias("raised"),
        F.count_if(diff < 0).cast("bigint").alias("lowered"),
        F.avg(diff).cast("decimal(20,10)").alias("mean_change"),
        F.avg(relative).alias("mean_relative_change"),
    )


@dataclass(frozen=True)
class DestinationReplay:
    """Results of a numbering-plan replay.

    ``final``: the whole ``destinations`` table afterwards.  ``moves``: one row
    per applied winning command, with ``change`` (insert or regroup).  ``dated``:
    the final table with the deck that added each prefix.
    """

    final: DataFrame
    dated: DataFrame
    moves: DataFrame
    stored: DataFrame


def replay_destinations(destinations: DataFrame, decks: DataFrame, commands: DataFrame) -> DestinationReplay:
    """Apply numbering-plan ``decks`` (``deck_id, as_of``) in (as_of, deck_id) order.

    ``commands``: winning commands ``deck_id, prefix, i_group`` whose group
    resolved, of at least those decks.  A stored prefix keeps its text.
    """
    d = decks.select("deck_id", "as_of")
    q = commands.select("deck_id", "prefix", "i_group").join(d, "deck_id")
    quote_anchors = q.select(
        "prefix",
        "i_group",
        F.lit(None).cast("bigint").alias("i_destination"),
        F.lit(None).cast("timestamp_ntz").alias("stored_lu"),
        F.lit(False).alias("stored"),
        "as_of",
        "deck_id",
    )
    stored_anchors = destinations.select(
        "prefix",
        "i_group",
        "i_destination",
        F.col("last_updated").alias("stored_lu"),
        F.lit(True).alias("stored"),
        F.lit(None).cast("timestamp_ntz").alias("as_of"),
        F.lit(None).cast("bigint").alias("deck_id"),
    )
    anchors = stored_anchors.unionByName(quote_anchors)
    anchors = anchors.withColumn("key", prefix_key("prefix"))
    key = Window.partitionBy("key").orderBy(F.col("as_of").asc_nulls_first(), F.col("deck_id").asc_nulls_first())
    upto_here = key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    a = anchors.select(
        "*",
        F.lag("i_group").over(key).alias("prev_group"),
        F.lag("stored").over(key).isNotNull().alias("has_prev"),
        F.lead("stored").over(key).isNull().alias("is_last"),
        F.first("i_destination", ignorenulls=True).over(whole).alias("stored_id"),
        F.first("prefix").over(whole).alias("first_prefix"),
        F.first(F.struct("as_of", "deck_id")).over(whole).alias("first_deck"),
    ).withColumn("prefix", F.col("first_prefix"))
    a = a.withColumn(
        "change", ~F.col("stored") & (~F.col("has_prev") | (F.col("prev_group") != F.col("i_group")))
    )
    a = a.withColumn("insert", ~F.col("stored") & ~F.col("has_prev"))
    a = a.withColumn(
        "lu_after",
        F.last(F.when(F.col("stored"), F.col("stored_lu")).when(F.col("change"), F.col("as_of")), ignorenulls=True).over(
            upto_here
        ),
    )
    inserts = a.where("insert").select("prefix", "as_of", "deck_id")
    max_id = destinations.agg(F.coalesce(F.max("i_destination"), F.lit(0)).alias("__max"))
    ids = ordered_rank(
        inserts,
        order_cols=["as_of", "deck_id", "prefix"],
        bucket_cols=[F.trunc("as_of", "month"), F.to_date("as_of"), F.col("as_of"), F.col("deck_id"), prefix_bucket("prefix")],
        output="__k",
    ).crossJoin(F.broadcast(max_id))
    ids = ids.select("prefix", (F.col("__max") + F.col("__k")).alias("new_id"))
    last = a.where("is_last").join(ids, "prefix", "left")
    final = last.select(
        F.coalesce(F.col("stored_id"), F.col("new_id")).alias("i_destination"),
        "prefix",
        "i_group",
        F.col("lu_after").alias("last_updated"),
        F.when(F.col("stored_id").isNull(), F.col("first_deck")).alias("born"),
    )
    moves = a.where(~F.col("stored")).select(
        "deck_id", "prefix", "as_of", "i_group", "prev_group", "change", "insert"
    )
    return DestinationReplay(final=final.drop("born"), dated=final, moves=moves, stored=destinations)


def destination_changes_per_deck(replay: DestinationReplay) -> DataFrame:
    return replay.moves.where("change").groupBy("deck_id").agg(F.count(F.lit(1)).alias("changed"))


def regroup_history(replay: DestinationReplay) -> DataFrame:
    """Per prefix the replay inserted or regrouped: moves, first and last group."""
    m = replay.moves.where("change").groupBy("prefix").agg(
        F.count(F.lit(1)).alias("moves"), F.max("as_of").alias("last_move")
    )
    first = replay.stored.select("prefix", F.col("i_group").alias("first_group"))
    last = replay.final.select("prefix", "i_destination", F.col("i_group").alias("last_group"))
    return (
        m.join(first, "prefix", "left")
        .join(last, "prefix", "left")
        .select("prefix", "i_destination", F.col("moves").cast("bigint"), "first_group", "last_group", "last_move")
    )
