"""A small tariff store with random decks of both kinds, made up for the tests, and a model that loads them one by one."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from ratecard.schema import ALL_TABLES

START = dt.datetime(2024, 1, 1)
PLACES = Decimal("1e-10")


def random_store(seed: int, n_decks: int = 30) -> dict[str, list[tuple]]:
    """The rows of every table, by its name.

    Decks quote prefixes before and after the numbering plan has them; some have
    incomplete commands, unknown carriers or groups, or prices that only matter
    once the prefix exists.
    """
    rand = random.Random(seed)
    at = lambda day: START + dt.timedelta(days=day)
    prefixes = [str(rand.choice([1, 12, 123, 44, 7])) + str(i) for i in range(24)]
    t = {name: [] for name in ALL_TABLES}
    t["dest_groups"] = [(1, "Fixed"), (2, "Mobile "), (3, 'Café "Sea", all')]
    t["charge_types"] = [(1, "FLAT"), (2, "COST_PLUS_VALUE"), (3, "COST_PLUS_PERC"), (4, "FORMULA")]
    t["carriers"] = [(1, "Ann", ""), (2, "BOB", ""), (5, "Cem ", "")]
    t["products"] = [(1, "Gold", ""), (4, "Blue", "")]
    rules = [(1, 1, ".1", 1, 1), (1, 2, "0.1", 2, 2), (4, 1, "0.2", 3, 1), (4, 2, "x", 4, 1), (4, 3, "1", 9, 5), (1, 3, "1", 1, 1)]
    t["product_defs"] = rules
    t["destinations"] = [(3 * i + 1, p + (" " if i == 2 else ""), rand.randint(1, 3), at(-9)) for i, p in enumerate(prefixes[:10])]
    price = lambda: Decimal(rand.choice([5, 10, 10, 25])).scaleb(-2).quantize(PLACES)
    t["vendor_rates"] = [(d[0], v, price(), rand.choice("OOC"), at(-5)) for d in t["destinations"] for v in (1, 2, 5) if rand.random() < 0.7]
    for deck in range(1, n_decks + 1):
        kind = rand.choice(["rates", "rates", "destinations"])
        vendor = rand.choice(["ann", "Bob ", "CEM", "Dee"] + ["ann"] * 6)
        rates = kind == "rates"
        t["deck_files"].append((deck, kind, vendor if rates else None, rand.random() < 0.4 if rates else None, f"{deck}.csv", None, at(rand.randint(0, 20))))
        lines = []
        for n in range(rand.randint(1, 12)):
            third = rand.choice(["0.05", ".1", "0.1", "0.25", "0.30"]) if rates else rand.choice(["fixed", "MOBILE", 'café "sea", all', "Moon"])
            if rand.random() < 0.02:
                third = None
            elif rates and rand.random() < 0.03:
                third = "n/a"
            lines.append((deck, 5 * n, rand.choice("AAAAAAD"), rand.choice(prefixes) + rand.choice(["", "", " "]), third, None))
        t["rate_deck_lines" if rates else "destination_deck_lines"] += lines + lines[:2]
    t["registrations"] = [(1, "vendor", "Dee", "new", at(0)), (2, "vendor", "ANN", "again", at(0)), (3, "product", "Red", "new", at(1)), (4, "product", "No text", None, at(1))]
    t["rule_specs"] = [(1, "red", "fixed", "flat", "0.7", "dee", at(2)), (2, "Red", "mobile", "cost_plus_value", "1", "ann", at(2)), (3, "Red", "Moon", "flat", "1", "bob", at(2))]
    return t


def write(spark, rows: dict[str, list[tuple]], folder: str) -> str:
    for name, table in rows.items():
        spark.createDataFrame(table, ALL_TABLES[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def number(text: str | None) -> Decimal | None:
    try:
        return Decimal(text.strip()).quantize(PLACES, ROUND_HALF_UP)
    except (InvalidOperation, AttributeError):
        return None


def key(name: str | None) -> str | None:
    return None if name is None else name.rstrip(" ").lower()


class Store:
    """The tables as dictionaries, changed by one deck after the other."""

    def __init__(self, rows: dict[str, list[tuple]]):
        self.rows = rows
        self.groups = {key(r[1]): r[0] for r in rows["dest_groups"]}
        self.group_names = dict(rows["dest_groups"])
        self.carriers = {key(r[1]): r[0] for r in rows["carriers"]}
        self.products = {r[0]: r[1] for r in rows["products"]}
        self.rules = {(r[0], r[1]): r[2:] for r in rows["product_defs"]}
        self.plan = {r[1].rstrip(" "): list(r) for r in rows["destinations"]}
        self.rates = {r[:2]: list(r[2:]) for r in rows["vendor_rates"]}
        self.refused = set()

    def decks(self):
        return sorted(self.rows["deck_files"], key=lambda f: (f[6], f[0]))

    def apply(self, file: tuple) -> None:
        deck_id, kind, vendor, full, _, _, as_of = file
        table = "rate_deck_lines" if kind == "rates" else "destination_deck_lines"
        commands = [r for r in sorted(self.rows[table], key=lambda r: r[1]) if r[0] == deck_id and r[2] == "A"]
        last = {r[3].rstrip(" "): r[4] for r in commands if r[3] is not None}
        short = any(r[3] is None or r[4] is None for r in commands)
        if kind == "destinations":
            if short:
                self.refused.add(deck_id)
                return
            added = []
            for prefix, name in last.items():
                group = self.groups.get(key(name))
                if group is not None and prefix not in self.plan:
                    added.append((prefix, group))
                elif group is not None and self.plan[prefix][2] != group:
                    self.plan[prefix][2:] = [group, as_of]
            for prefix, group in sorted(added):
                self.plan[prefix] = [max((d[0] for d in self.plan.values()), default=0) + 1, prefix, group, as_of]
            return
        i_vendor = self.carriers.get(key(vendor))
        if i_vendor is None or short or any(p in self.plan and number(price) is None for p, price in last.items()):
            self.refused.add(deck_id)
            return
        for prefix, price in last.items():
            if prefix in self.plan:
                at = (self.plan[prefix][0], i_vendor)
                if self.rates.get(at, [None, None])[:2] != [number(price), "O"]:
                    self.rates[at] = [number(price), "O", as_of]
        if full:
            for prefix, (i_destination, *_) in self.plan.items():
                rate = self.rates.get((i_destination, i_vendor))
                if rate and rate[1] == "O" and prefix not in last:
                    rate[1:] = ["C", as_of]

    def sheets(self) -> dict[tuple, tuple]:
        """(group name, cost, rate, last_updated) by product and prefix."""
        found = {}
        for i_destination, prefix, group, _ in self.plan.values():
            for product in self.products:
                value, charge, i_vendor = self.rules.get((product, group), (None, None, None))
                price, status, at = self.rates.get((i_destination, i_vendor), (None, None, None))
                if status == "O":
                    v = number(value) if charge in (1, 2, 3) else None
                    rate = {1: lambda: v, 2: lambda: price + v, 3: lambda: price * (1 + v), 4: lambda: 100}.get(charge, lambda: 0)()
                    found[product, prefix] = (self.group_names[group], price, Decimal(rate), at)
        return found
