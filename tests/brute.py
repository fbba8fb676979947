"""A direct, deck-by-deck model of the load rules, used to check the replays.

It applies each valid deck in arrival order to Python dictionaries, exactly as
the loads are defined: quotes insert, reprice or reopen; full decks close the
carrier's open rows they omit; numbering-plan commands regroup or insert with
ids in text order.  Valid decks and winning commands come from the reference
SQL, which the other tests check against the jobs.
"""

from __future__ import annotations

from collections import defaultdict

from compare import duckdb_rows
from ratecard.plans.reference_sql import _DEST_LINES, _RATE_LINES


def _query(folder, sql):
    cols, rows = duckdb_rows(folder, sql)
    return [dict(zip(cols, r)) for r in rows]


def rate_replay(folder, until=None, only=None, full=None, quotes=None):
    """Returns (final rows by key, changed count by deck, price history by key, stored prices).

    ``only`` keeps one deck id; ``full`` then overrides its mode.  A list passed
    as ``quotes`` receives ``(i_vendor, received_at, price before, price after)``
    for every applied quote of a known prefix.
    """
    decks = _query(folder, "WITH" + _RATE_LINES + "SELECT deck_id, i_vendor, full_load, received_at FROM rate_checks WHERE valid")
    if only is not None:
        decks = [dict(d, full_load=d["full_load"] if full is None else full) for d in decks if d["deck_id"] == only]
    if until is not None:
        decks = [d for d in decks if d["received_at"] <= until]
    decks.sort(key=lambda d: (d["received_at"], d["deck_id"]))
    winners = defaultdict(dict)
    for w in _query(folder, "WITH" + _RATE_LINES + "SELECT deck_id, prefix, price FROM parsed"):
        winners[w["deck_id"]][w["prefix"]] = w["price"]
    dest = {r["prefix"].rstrip(" "): r["i_destination"] for r in _query(folder, "SELECT prefix, i_destination FROM destinations")}
    prefix_of = {v: k for k, v in dest.items()}
    state = {}
    stored_price = {}
    for r in _query(folder, "SELECT * FROM vendor_rates"):
        key = (r["i_vendor"], r["i_destination"])
        state[key] = [r["price"], r["status"], r["last_updated"]]
        stored_price[key] = r["price"]
    changed = {}
    history = {}
    for d in decks:
        v, as_of, n = d["i_vendor"], d["received_at"], 0
        quoted = set(winners[d["deck_id"]])
        for prefix, price in winners[d["deck_id"]].items():
            if prefix not in dest:
                continue
            key = (v, dest[prefix])
            old = state.get(key)
            if quotes is not None:
                quotes.append((v, as_of, None if old is None else old[0], price))
            if old is None or old[0] != price or old[1] != "O":
                if old is None or old[0] != price:
                    h = history.setdefault(key, [0, None])
                    h[0] += 1
                    h[1] = as_of
                state[key] = [price, "O", as_of]
                n += 1
        if d["full_load"]:
            for key, row in state.items():
                if key[0] == v and row[1] == "O" and key[1] in prefix_of and prefix_of[key[1]] not in quoted:
                    row[1], row[2] = "C", as_of
                    n += 1
        changed[d["deck_id"]] = n
    return state, changed, history, stored_price


def destination_replay(folder, only=None):
    """Returns (final rows by prefix, changed count by deck, move history by prefix, stored groups)."""
    decks = _query(folder, "WITH" + _DEST_LINES + "SELECT deck_id, received_at FROM dest_checks WHERE valid")
    if only is not None:
        decks = [d for d in decks if d["deck_id"] == only]
    decks.sort(key=lambda d: (d["received_at"], d["deck_id"]))
    cmds = defaultdict(dict)
    for w in _query(folder, "WITH" + _DEST_LINES + "SELECT deck_id, prefix, i_group FROM resolved WHERE i_group IS NOT NULL"):
        cmds[w["deck_id"]][w["prefix"]] = w["i_group"]
    state = {}
    for r in _query(folder, "SELECT * FROM destinations"):
        state[r["prefix"]] = [r["i_destination"], r["i_group"], r["last_updated"]]
    first_group = {p: s[1] for p, s in state.items()}
    max_id = max((s[0] for s in state.values()), default=0)
    changed, history = {}, {}
    for d in decks:
        as_of, n, new = d["received_at"], 0, []
        for prefix, group in cmds[d["deck_id"]].items():
            if prefix in state:
                if state[prefix][1] != group:
                    state[prefix][1], state[prefix][2] = group, as_of
                    n += 1
                    h = history.setdefault(prefix, [0, None])
                    h[0] += 1
                    h[1] = as_of
            else:
                new.append((prefix, group))
        for prefix, group in sorted(new, key=lambda x: x[0].encode("utf-8")):
            max_id += 1
            state[prefix] = [max_id, group, as_of]
            n += 1
            history[prefix] = [1, as_of]
        changed[d["deck_id"]] = n
    return state, changed, history, first_group
