"""Constraint checks find each kind of violation, and exports and new stores are complete."""

import os
import tempfile

from ratecard.plans import  sheets
from ratecard.sources.sheet_csv import read_rate_sheet_csv
from small_store import random_store, write


def new_folder():
    return tempfile.mkdtemp(prefix="tariff-quality-", dir="/tmp")


def test_every_product_gets_a_sheet_folder(spark):
    tables = random_store(2, n_decks=1)
    tables["products"] += [(8, "No rules", ""), (9, "None either", "")]
    target = new_folder()
    folder = write(spark, tables, f"{target}/stored")
    found = {r.i_product: r.rows for r in sheets.export_rate_sheets(spark, folder, target=f"{target}/sheets").collect()}
    assert found[8] == found[9] == 0 < found[1]
    for product, n in found.items():
        assert os.path.isdir(f"{target}/sheets/i_product={product}")
        assert read_rate_sheet_csv(spark, f"{target}/sheets/i_product={product}").count() == n
