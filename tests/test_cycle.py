"""Runs over decks of both kinds and their histories equal loads one after another."""

import tempfile
from collections import Counter
from itertools import product as pairs

import pytest
from ratecard.plans import  loads, sheets
from small_store import Store, random_store, write

SEEDS = [1, 2]


def new_folder():
    return tempfile.mkdtemp(prefix="tariff-cycle-", dir="/tmp")


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module", params=SEEDS)
def store(spark, request):
    tables = random_store(request.param)
    return tables, write(spark, tables, new_folder())


def test_a_quote_before_its_prefix_has_no_effect(spark, store):
    tables, folder = store
    model, all_known = Store(tables), Store(tables)
    for file in model.decks():
        if file[1] == "destinations":
            all_known.apply(file)
    for file in model.decks():
        model.apply(file)
        if file[1] == "rates":
            all_known.apply(file)
    assert model.rates != all_known.rates  # so the order of the two kinds matters in this store


def test_rate_history_equals_a_sheet_after_every_deck(spark, store):
    tables, folder = store
    tables = tables | {"deck_files": [f for f in tables["deck_files"] if f[1] == "rates"]}
    model, history = Store(tables), {}
    before = {k: row[2] for k, row in model.sheets().items()}
    for file in model.decks():
        model.apply(file)
        after = {k: row[2] for k, row in model.sheets().items()}
        for k in before.keys() | after.keys():
            old, new = before.get(k), after.get(k)
            if old != new:
                n, first, *_ = history.get(k, (0, old))
                history[k] = (n + 1, first, old, new, file[6])
        before = after
    found = {(r[0], r[1]): tuple(r)[2:] for r in sheets.sheet_rate_history(spark, folder).collect()}
    assert found == history and max(h[0] for h in history.values()) > 1


def test_cheaper_carriers_equal_a_full_search(spark, store):
    tables, folder = store
    open_at = {(d, v): price for d, v, price, status, _ in tables["vendor_rates"] if status == "O"}
    expected = {}
    for product, group, _, _, vendor in tables["product_defs"]:
        covered = [d[0] for d in tables["destinations"] if d[2] == group and (d[0], vendor) in open_at]
        if covered:
            total = {v: sum(open_at[d, v] for d in covered) for v in (1, 2, 5) if all((d, v) in open_at for d in covered)}
            best = min(total, key=lambda v: (total[v], v != vendor, v))
            expected[product, group] = (vendor, len(covered), total[vendor], best, total[best])
    found = {(r[0], r[1]): tuple(r)[2:] for r in sheets.cheaper_rule_carriers(spark, folder).collect()}
    assert found == expected
    assert all(r[4] <= r[2] for r in found.values())
    same = [(a, b) for a, b in pairs(found, found) if a[1] == b[1] and found[a][0] == found[b][0]]
    assert all(found[a] == found[b] for a, b in same)


def test_calls_take_the_longest_priced_prefix(spark, store):
    tables, folder = store
    sheet = {prefix: row for (p, prefix), row in Store(tables).sheets().items() if p == 1}
    numbers = [d[1].strip() + str(n) for d in tables["destinations"] for n in (0, 77)] + ["", "999", "0", None, "12"] * 2
    calls = spark.createDataFrame(list(enumerate(numbers)), "id long, number string")
    for r in sheets.rate_calls(spark, folder, calls, product="gold").collect():
        best = max((p for p in sheet if (r.number or "").startswith(p)), key=len, default=None)
        assert (r.prefix, r.group_name, r.cost, r.rate) == ((best, *sheet[best][:3]) if best else (None,) * 4)
        assert r.number == numbers[r.id]
    assert sheets.rate_calls(spark, folder, calls).count() == len(numbers)
