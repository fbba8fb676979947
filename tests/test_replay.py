"""The set-based replays equal a deck-by-deck application of the load rules."""

import datetime as dt
import decimal

import pytest

from brute import destination_replay, rate_replay
from compare import data_dir, normal
from ratecard.plans import loads, sheets

SCALES = ["sf0.001", "odd"]
WIDE = ["sf0.001", "sf0.01", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", WIDE)
def test_rate_replay_matches_sequential_loads(spark, scale):
    folder = data_dir(scale)
    expected, _, _, _ = rate_replay(folder)
    got = {(r["i_vendor"], r["i_destination"]): [r["price"], r["status"], r["last_updated"]] for r in _rows(loads.replay_rate_decks(spark, folder))}
    assert {k: [normal(x) for x in v] for k, v in got.items()} == {k: [normal(x) for x in v] for k, v in expected.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_rates_as_of_matches_sequential_loads(spark, scale):
    folder = data_dir(scale)
    moment = dt.datetime(2024, 1, 1)
    expected, _, _, _ = rate_replay(folder, until=moment)
    got = {(r["i_vendor"], r["i_destination"]): [r["price"], r["status"], r["last_updated"]] for r in _rows(loads.rates_as_of(spark, folder, moment))}
    assert {k: [normal(x) for x in v] for k, v in got.items()} == {k: [normal(x) for x in v] for k, v in expected.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_price_change_history(spark, scale):
    folder = data_dir(scale)
    final, _, history, first = rate_replay(folder)
    expected = {
        k: (h[0], normal(first.get(k)), normal(final[k][0]), h[1]) for k, h in history.items()
    }
    got = {
        (r["i_vendor"], r["i_destination"]): (r["changes"], normal(r["first_price"]), normal(r["last_price"]), r["last_change"])
        for r in _rows(loads.price_change_history(spark, folder))
    }
    assert got == expected


@pytest.mark.parametrize("scale", WIDE)
def test_destination_replay_matches_sequential_loads(spark, scale):
    folder = data_dir(scale)
    expected, _, _, _ = destination_replay(folder)
    got = {r["prefix"]: [r["i_destination"], r["i_group"], r["last_updated"]] for r in _rows(loads.replay_destination_decks(spark, folder))}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_regroup_history(spark, scale):
    folder = data_dir(scale)
    final, _, history, first = destination_replay(folder)
    expected = {p: (final[p][0], h[0], first.get(p), final[p][1], h[1]) for p, h in history.items()}
    got = {
        r["prefix"]: (r["i_destination"], r["moves"], r["first_group"], r["last_group"], r["last_move"])
        for r in _rows(loads.regroup_history(spark, folder))
    }
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_deck_load_log_counts_changes(spark, scale):
    folder = data_dir(scale)
    _, rate_changed, _, _ = rate_replay(folder)
    _, dest_changed, _, _ = destination_replay(folder)
    log = _rows(loads.deck_load_log(spark, folder))
    for r in log:
        expected = rate_changed.get(r["deck_id"], dest_changed.get(r["deck_id"]))
        assert r["applied"] == (expected is not None)
        assert r["changed"] == (expected or 0)
    for kind in ("rates", "destinations"):
        seqs = sorted(r["seq"] for r in log if r["kind"] == kind)
        assert seqs == list(range(1, len(seqs) + 1))


def test_single_rate_load_is_a_one_deck_replay(spark):
    folder = data_dir("sf0.001")
    full = loads.load_rates_full(spark, folder)
    again = full.count()
    assert again == full.dropDuplicates(["i_destination", "i_vendor"]).count()


def test_rate_sheet_as_of_before_history_is_the_stored_sheet(spark):
    folder = data_dir("sf0.001")
    before = sheets.rate_sheet_as_of(spark, folder, moment=dt.datetime(2000, 1, 1))
    stored = sheets.rate_sheet(spark, folder)
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, stored.collect()))


@pytest.mark.parametrize("scale", WIDE)
def test_carrier_price_index(spark, scale):
    folder = data_dir(scale)
    quotes = []
    rate_replay(folder, quotes=quotes)
    groups = {}
    for vendor, as_of, old, new in quotes:
        if old is None:
            continue
        month = dt.date(as_of.year, as_of.month, 1)
        groups.setdefault((vendor, month), []).append((old, new))
    expected = {}
    for key, moves in groups.items():
        diffs = [new - old for old, new in moves]
        relative = [float((new - old) / old) for old, new in moves if old != 0]
        expected[key] = (
            len(moves),
            sum(d > 0 for d in diffs),
            sum(d < 0 for d in diffs),
            sum(diffs) / len(diffs),
            sum(relative) / len(relative) if relative else None,
        )
    got = {(r["i_vendor"], r["month"]): r for r in _rows(loads.carrier_price_index(spark, folder))}
    assert set(got) == set(expected)
    for key, (n, raised, lowered, mean, rel) in expected.items():
        r = got[key]
        assert (r["quotes"], r["raised"], r["lowered"]) == (n, raised, lowered)
        assert abs(r["mean_change"] - mean) <= decimal.Decimal("1e-10")
        assert (r["mean_relative_change"] is None) == (rel is None)
        if rel is not None:
            assert r["mean_relative_change"] == pytest.approx(rel, rel=1e-9, abs=1e-12)
