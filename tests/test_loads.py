"""Single-deck loads, sheet changes, approximate reports and name suggestions."""

import pytest
from pyspark.sql import functions as F

from brute import destination_replay, rate_replay
from compare import data_dir, normal
from ratecard.operators.lookups import NotFound
from ratecard.plans import common, loads, sheets


def _state(df):
    return {(r["i_vendor"], r["i_destination"]): [normal(r["price"]), r["status"], r["last_updated"]] for r in df.collect()}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("full", [False, True])
def test_single_rate_load(spark, scale, full):
    folder = data_dir(scale)
    deck = common.default_rate_deck(common.load(spark, folder), full)
    job = loads.load_rates_full if full else loads.load_rates_delta
    expected, _, _, _ = rate_replay(folder, only=deck, full=full)
    assert _state(job(spark, folder)) == {k: [normal(v[0]), v[1], v[2]] for k, v in expected.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_single_load_writes_the_deck_summary(spark, scale):
    import tempfile

    folder = data_dir(scale)
    t = common.load(spark, folder)
    valid = common.rate_checks(t).where("valid")
    for full in (False, True):
        # A deck of the requested mode, so the load's summary is the deck's own row.
        row = valid.where(F.coalesce(F.col("full_load"), F.lit(False)) == F.lit(full)).orderBy("deck_id").first()
        if row is None:
            continue
        target = tempfile.mkdtemp(prefix="load-", dir="/tmp") + "/out"
        job = loads.load_rates_full if full else loads.load_rates_delta
        job(spark, folder, deck_id=row["deck_id"], target=target)
        written = [r.asDict() for r in spark.read.parquet(f"{target}/summary").collect()]
        whole = loads.rate_load_summary(spark, folder).where(F.col("deck_id") == F.lit(row["deck_id"]))
        assert written == [r.asDict() for r in whole.collect()]


def test_loading_a_deck_twice_changes_nothing(spark):
    folder = data_dir("sf0.001")
    t = common.load(spark, folder)
    deck = common.default_rate_deck(t, True)
    once = loads.load_rates_full(spark, folder, deck_id=deck)
    from ratecard.operators.replay import replay_rates

    row = common.rate_deck_row(t, deck)
    one = spark.createDataFrame([(deck, row["i_vendor"], True, row["received_at"])], "deck_id bigint, i_vendor bigint, full_load boolean, as_of timestamp_ntz")
    twice = replay_rates(once, t.destinations, one, common.rate_quotes(t).where(F.col("deck_id") == deck)).final
    assert _state(twice) == _state(once)


def test_loads_refuse_when_no_deck_is_valid(spark):
    folder = data_dir("odd")
    for job in (loads.load_rates_delta, loads.load_rates_full, loads.load_destinations):
        with pytest.raises(ValueError):
            job(spark, folder)
    with pytest.raises(common.InvalidDeck):
        loads.load_rates_full(spark, folder, deck_id=1)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_single_destination_load(spark, scale):
    folder = data_dir(scale)
    deck = common.default_destination_deck(common.load(spark, folder))
    expected, _, _, _ = destination_replay(folder, only=deck)
    got = {r["prefix"]: [r["i_destination"], r["i_group"], r["last_updated"]] for r in loads.load_destinations(spark, folder).collect()}
    assert got == expected


def test_unknown_names_fail(spark):
    folder = data_dir("sf0.001")
    with pytest.raises(NotFound):
        sheets.rate_sheet(spark, folder, product="no such product")
    with pytest.raises(NotFound):
        loads.open_rates(spark, folder, vendor="no such carrier")
    assert loads.current_vendor_rates(spark, folder, vendor="no such carrier").count() == 0


def _levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, start=1):
        cur = [i]
        for j, cb in enumerate(b, start=1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
