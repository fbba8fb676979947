"""Loading files from end to end, going on from a load's result, and refusing bad tables."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ratecard import jobs
from ratecard.operators.lookups import NotFound
from ratecard.plans import common, loads, sheets
from ratecard.schema import CARRIERS
from ratecard.sources.sheet_csv import plain_digits
from ratecard.sources.tables import SchemaMismatch, name_previous_version, read_table

AT = dt.datetime(2025, 3, 1, 12)


def _fresh(name):
    return tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp") + "/out"


def _rates(df):
    return sorted(map(tuple, df.collect()))


def test_uploaded_files_are_loaded_and_the_result_is_the_next_input(spark):
    folder = data_dir("sf0.001")
    t = common.load(spark, folder)
    vendor = common.default_vendor_name(t)
    first, second = [r["prefix"] for r in t.destinations.orderBy("prefix").limit(2).collect()]
    group = t.dest_groups.orderBy("i_group").first()
    plan, rates = _fresh("plan"), _fresh("rates")
    decks = tempfile.mkdtemp(prefix="uploads-", dir="/tmp")
    with open(f"{decks}/plan.csv", "w") as f:  # both files are made up for the test
        f.write(f"action,prefix,group\nA,999123,{group['name']}\n")
    with open(f"{decks}/rates.csv", "w") as f:
        f.write(f"action,prefix,price\nA,{first},1\nA,999123,0.25\nA,{first},0.5\n")
    loads.load_destination_file(spark, folder, f"{decks}/plan.csv", received_at=AT, target=plan)
    loads.load_rate_file(spark, plan, f"{decks}/rates.csv", vendor, full=True, received_at=AT, target=rates)
    found = {r["prefix"]: float(r["price"]) for r in loads.current_vendor_rates(spark, rates, vendor=vendor).collect()}
    assert found == {first: 0.5, "999123": 0.25}
    assert sheets.rate_sheets_catalogue(spark, rates).where("prefix = '999123'").where(F.col("last_updated") != F.lit(AT.isoformat(" "))).count() == 0
    with pytest.raises(NotFound):
        loads.load_rate_file(spark, folder, f"{decks}/rates.csv", "no such carrier")
    with open(f"{decks}/short.csv", "w") as f:
        f.write(f"A,{first}\n")
    with pytest.raises(common.InvalidDeck):
        loads.load_rate_file(spark, folder, f"{decks}/short.csv", vendor)


def test_a_replay_goes_on_from_the_log(spark):
    folder = data_dir("sf0.001")
    files = read_table(spark, folder, "deck_files")
    half = files.orderBy("received_at", "deck_id").limit(files.count() // 2)
    early, later, log, done = _fresh("early"), _fresh("later"), _fresh("log"), _fresh("done")
    half.write.parquet(f"{early}/deck_files.parquet")
    name_previous_version(spark, early, folder)
    loads.deck_load_log(spark, early, target=log)
    loads.replay_rate_decks(spark, early, target=done).write.parquet(f"{later}/vendor_rates.parquet")
    name_previous_version(spark, later, folder)
    whole = _rates(loads.replay_rate_decks(spark, folder))
    assert _rates(loads.replay_rate_decks(spark, later, log=log)) == whole != _rates(read_table(spark, done, "vendor_rates"))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_omissions_agree_with_the_listed_prefixes(spark, scale):
    folder = data_dir(scale)
    listed = Counter((r["i_vendor"], r["i_destination"]) for r in loads.rates_for_prefixes(spark, folder).collect())
    counted = loads.full_deck_omissions(spark, folder).distinct().collect()
    assert {(r["i_vendor"], r["i_destination"]): r["omitted"] for r in counted if r["omitted"]} == dict(listed)


@pytest.mark.parametrize("fault", ["description string", "i_vendor string"])
def test_a_bad_file_among_good_ones_is_refused(spark, fault):
    folder = _fresh("store")
    good = spark.createDataFrame([(1, "a", "b")], CARRIERS)
    bad = good.drop("description") if fault.startswith("d") else good.withColumn("i_vendor", F.lit("x"))
    good.write.parquet(f"{folder}/carriers.parquet")
    assert read_table(spark, folder, "carriers", verify=True).count() == 1
    bad.write.mode("append").parquet(f"{folder}/carriers.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, folder, "carriers", verify=True)


def test_digits_are_plain_without_ansi_mode(spark):
    texts = ["0.0000000001", "-0.0000000001", "0", "-12.5", "9999.9999999999", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.col("t").cast("decimal(14,10)").alias("x"))
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = {r["t"]: r["p"] for r in rows.select("t", plain_digits("x").alias("p")).collect()}
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == {
        "0.0000000001": "0.0000000001", "-0.0000000001": "-0.0000000001", "0": "0.0000000000",
        "-12.5": "-12.5000000000", "9999.9999999999": "9999.9999999999", None: None,
    }


def test_the_command_line_refuses_options_a_job_does_not_take():
    for arguments in (["rate_sheet", "tables", "--vendor", "x"], ["load_rate_file", "tables", "--vendor", "x"]):
        with pytest.raises(SystemExit):
            jobs.main(arguments)
