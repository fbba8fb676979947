"""File round trips: deck CSV intake in file order, sheet CSV output, partitioned costs."""

import datetime as dt
import decimal
import os
import tempfile

from pyspark.sql import functions as F

from compare import data_dir
from ratecard.plans import files
from ratecard.schema import RATE
from ratecard.sources import deck_csv, sheet_csv


def _deck_lines(n):
    """Invented deck lines with quotes, commas, leading zeros, blanks and extra fields."""
    lines = []
    for i in range(n):
        if i % 97 == 5:
            lines.append("")
        elif i % 89 == 3:
            lines.append(f'A,"0{i}","1,5",extra')
        elif i % 83 == 7:
            lines.append(f'a,00{i},"say ""hi"""')
        elif i % 79 == 1:
            lines.append(f" A,{i} ,")
        else:
            lines.append(f"A,0{i:06d},0.{i:04d}")
    return lines


def test_deck_positions_survive_split_files(spark):
    root = tempfile.mkdtemp(prefix="decks-", dir="/tmp")
    expected = {}
    for deck_id, n in ((7, 4000), (8, 50)):
        os.makedirs(f"{root}/deck_id={deck_id}")
        lines = _deck_lines(n)
        with open(f"{root}/deck_id={deck_id}/deck.csv", "w") as f:
            f.write("\n".join(lines) + "\n")
        kept = [line for line in lines if line != ""]
        expected[deck_id] = kept
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        splits = spark.read.text(root).select("_metadata.file_block_start").distinct().count()
        assert splits > 5
        got = deck_csv.read_rate_deck_csv(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    by_pos = {(r["deck_id"], r["position"]): r for r in got}
    assert len(by_pos) == sum(len(v) for v in expected.values())
    for deck_id, kept in expected.items():
        for pos, line in enumerate(kept, start=1):
            row = by_pos[(deck_id, pos)]
            if line.startswith("A,\"0"):
                assert row["prefix"].startswith("0") and row["price"] == "1,5"
            elif line.startswith("a,"):
                assert row["action"] == "a" and row["price"] == 'say "hi"'
            elif line.startswith(" A"):
                assert row["action"] == " A" and row["prefix"].endswith(" ") and row["price"] is None
            else:
                assert row["action"] == "A" and row["prefix"] == line.split(",")[1]


def test_rate_sheet_csv_round_trip(spark):
    rows = [
        ("011", "Fixed", decimal.Decimal("0.2000000000"), decimal.Decimal("0.35"), dt.datetime(2024, 1, 1)),
        ("44", "Intl, Zone 1", decimal.Decimal("0.0123456789"), decimal.Decimal("0.0138888887625"), dt.datetime(2024, 1, 1, 5, 6, 7)),
        ("0099", 'The "Best" Group', decimal.Decimal("0.0000000001"), decimal.Decimal("-1.00000000000000000001"), dt.datetime(2023, 2, 3)),
        ("7", " padded ", decimal.Decimal("-2.5"), decimal.Decimal("0"), dt.datetime(2024, 12, 31, 23, 59, 59)),
    ]
    sheet = spark.createDataFrame(rows, "prefix string, group_name string, cost decimal(14,10), rate decimal(30,20), last_updated timestamp_ntz")
    target = tempfile.mkdtemp(prefix="sheet-", dir="/tmp") + "/out"
    sheet_csv.write_rate_sheet_csv(sheet, target)
    text = "".join(open(os.path.join(target, f)).read() for f in os.listdir(target) if f.endswith(".csv"))
    assert "E-" not in text and "e-" not in text
    assert '"Intl, Zone 1"' in text and '"The ""Best"" Group"' in text
    back = sheet_csv.read_rate_sheet_csv(spark, target)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, sheet.withColumn("rate", F.col("rate").cast(RATE)).collect()))


def test_partitioned_costs_round_trip(spark):
    folder = data_dir("odd")
    target = tempfile.mkdtemp(prefix="rates-", dir="/tmp") + "/vendor_rates"
    back = files.write_tariff_tables(spark, folder, target=target)
    stored = spark.read.parquet(f"{folder}/vendor_rates.parquet")
    assert back.schema == stored.schema
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stored.collect()))
    vendor = stored.first()["i_vendor"]
    one = spark.read.parquet(f"{target}/i_vendor={vendor}")
    assert one.count() == stored.where(F.col("i_vendor") == vendor).count()
