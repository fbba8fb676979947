"""Results much larger than the tables are built after the last shuffle, so shuffles grow with the tables alone."""

import glob
import tempfile

from ratecard.operators import decks as deck_lines
from ratecard.operators import  replay
from ratecard.plans import common, loads, sheets
from ratecard.session import work_root
from small_store import random_store, write


def steps(df, *names: str) -> list[str]:
    """Those of the named steps that the plan takes, the last one first."""
    plan = df._jdf.queryExecution().simpleString().splitlines()
    return [name for line in plan for name in names if name in line.split("(")[0].split("[")[0]]


def store(spark, seed: int = 3) -> str:
    return write(spark, random_store(seed), tempfile.mkdtemp(prefix="growth-", dir="/tmp") + "/stored")


def test_omitted_prefixes_are_listed_after_the_last_shuffle(spark):
    assert steps(loads.missing_prefixes(spark, store(spark)), "Generate", "Join", "Exchange")[0] == "Generate"


def test_product_rates_are_compared_after_the_last_shuffle(spark):
    assert steps(sheets.sheet_rate_history(spark, store(spark)), "Exchange", "Join")[0] == "Join"


def test_changed_rows_are_counted_from_one_history(spark):
    changed = replay.rate_changes_per_deck(loads.rate_replay(common.load(spark, store(spark))))
    assert steps(changed, "Union", "Window")[0] == "Window"


def test_price_history_is_not_joined_to_the_tables_again(spark):
    assert steps(loads.price_change_history(spark, store(spark)), "Join", "Window")[0] == "Window"


def test_what_a_deck_tells_is_not_shuffled_with_each_quote(spark):
    before_windows = [x for x in steps(loads.price_change_history(spark, store(spark)), "Join", "Exchange", "Window") if x != "Window"]
    assert before_windows[0] == "Join"


def test_prices_are_converted_before_lines_are_shuffled(spark):
    plan = common.rate_quotes(common.load(spark, store(spark)))._jdf.queryExecution().simpleString()
    after, before = plan.split("Exchange", 1)
    assert "RLIKE" in before and "RLIKE" not in after


def test_sheets_are_exported_without_a_copy_of_all_sheets(spark):
    copies = lambda: len(glob.glob(work_root(spark).removeprefix("file:") + "/all-sheets-*"))
    before = copies()
    assert sheets.export_rate_sheets(spark, store(spark)).where("rows > 0").count() > 0
    assert copies() == before


def test_lines_are_counted_in_blocks(spark):
    lines = [(1, n, "A" if n % 3 else None, "44" if n % 2 else None, None) for n in [*range(-70, 200), *range(50)]]
    found = deck_lines.line_counts(spark.createDataFrame(lines, "deck_id long, line_no long, action string, prefix string, price string"), "price")
    numbers = range(-70, 200)
    blank = sum(n % 6 == 0 for n in numbers)
    ignored = sum(n % 3 == 0 and n % 2 == 1 for n in numbers)
    assert tuple(found.first()) == (1, sum(n % 3 > 0 for n in numbers), ignored, blank)
    assert "line_no" not in "".join(x for x in found._jdf.queryExecution().simpleString().splitlines() if "Exchange" in x)
