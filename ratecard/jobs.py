"""Every runnable job by name, and a command line to run one.

    python -m ratecard.jobs JOB TABLES_DIR [--product NAME] [--vendor NAME] [--deck ID]
        [--file CSV] [--full] [--target FOLDER] [--out FOLDER] [--show N]

runs the job on the tables in ``TABLES_DIR`` and either prints the first rows
or writes the result as Parquet to ``FOLDER``.  An option that the job has no
use for is an error.  The ``--target`` of a load can be the next job's ``TABLES_DIR``.
"""

from __future__ import annotations

import argparse
import inspect

from ratecard.plans import catalog, cycle, decks, files, loads, reports, sheets
from ratecard.sources.store import create_store
from ratecard.streaming import decks as streams

JOBS = {
    "accepted_rate_commands": decks.accepted_rate_commands,
    "approx_cost_quantiles": reports.approx_cost_quantiles,
    "approx_distinct_quoted_prefixes": reports.approx_distinct_quoted_prefixes,
    "assign_destination_ids": loads.assign_destination_ids,
    "below_cost_rates": sheets.below_cost_rates,
    "carrier_deck_activity": reports.carrier_deck_activity,
    "cheaper_rule_carriers": sheets.cheaper_rule_carriers,
    "charge_type_usage": catalog.charge_type_usage,
    "close_vendor_rates": loads.close_vendor_rates,
    "constraint_violations": catalog.constraint_violations,
    "create_store": create_store,
    "current_vendor_rates": loads.current_vendor_rates,
    "deck_arrival_lateness": reports.deck_arrival_lateness,
    "deck_command_counts": decks.deck_command_counts,
    "deck_line_quarantine": decks.deck_line_quarantine,
    "deck_load_log": loads.deck_load_log,
    "deck_price_moves": loads.deck_price_moves,
    "deck_price_outliers": reports.deck_price_outliers,
    "define_products": catalog.define_products,
    "destination_change_labels": loads.destination_change_labels,
    "destination_load_summary": loads.destination_load_summary,
    "duplicate_deck_files": reports.duplicate_deck_files,
    "export_rate_sheets": sheets.export_rate_sheets,
    "find_product": sheets.find_product,
    "find_vendor": loads.find_vendor,
    "frequent_quoted_prefixes": reports.frequent_quoted_prefixes,
    "group_costs": sheets.group_costs,
    "group_sizes": reports.group_sizes,
    "last_destination_command_per_prefix": decks.last_destination_command_per_prefix,
    "last_rate_command_per_prefix": decks.last_rate_command_per_prefix,
    "full_deck_omissions": loads.full_deck_omissions,
    "load_destination_file": loads.load_destination_file,
    "load_destinations": loads.load_destinations,
    "load_rate_file": loads.load_rate_file,
    "load_rates_delta": loads.load_rates_delta,
    "load_rates_full": loads.load_rates_full,
    "missing_prefixes": loads.missing_prefixes,
    "open_rates": loads.open_rates,
    "parse_rate_prices": decks.parse_rate_prices,
    "price_change_history": loads.price_change_history,
    "carrier_price_index": loads.carrier_price_index,
    "product_coverage": sheets.product_coverage,
    "product_rules": sheets.product_rules,
    "rate_call_file": sheets.rate_call_file,
    "rate_change_labels": loads.rate_change_labels,
    "rate_load_summary": loads.rate_load_summary,
    "rate_sheet": sheets.rate_sheet,
    "rate_sheet_as_of": sheets.rate_sheet_as_of,
    "rate_sheets_catalogue": sheets.rate_sheets_catalogue,
    "rates_as_of": loads.rates_as_of,
    "rates_for_prefixes": loads.rates_for_prefixes,
    "read_tariff_tables": catalog.read_tariff_tables,
    "regroup_history": loads.regroup_history,
    "register_products": catalog.register_products,
    "register_vendors": catalog.register_vendors,
    "registration_rejects": catalog.registration_rejects,
    "replay_destination_decks": loads.replay_destination_decks,
    "replay_rate_decks": loads.replay_rate_decks,
    "replay_tariff_store": cycle.replay_tariff_store,
    "resolve_groups": decks.resolve_groups,
    "resolve_prefixes": decks.resolve_prefixes,
    "resolve_rules": catalog.resolve_rules,
    "run_tariff_cycle": cycle.run_tariff_cycle,
    "rule_rejects": catalog.rule_rejects,
    "rule_slots": sheets.rule_slots,
    "rule_value_check": catalog.rule_value_check,
    "sheet_changes_after_rate_load": sheets.sheet_changes_after_rate_load,
    "sheet_rate_history": sheets.sheet_rate_history,
    "sheet_margins": sheets.sheet_margins,
    "stale_open_rates": reports.stale_open_rates,
    "suggest_group_names": decks.suggest_group_names,
    "unknown_groups": decks.unknown_groups,
    "unknown_rate_prefixes": decks.unknown_rate_prefixes,
    "validate_destination_decks": decks.validate_destination_decks,
    "validate_rate_decks": decks.validate_rate_decks,
    "least_cost_routes": reports.least_cost_routes,
    "vendor_cost_comparison": reports.vendor_cost_comparison,
    "vendor_coverage": reports.vendor_coverage,
    "write_rate_sheet_csv": sheets.write_rate_sheet_csv,
    "write_tariff_tables": files.write_tariff_tables,
    "stream_rate_sheets": streams.stream_rate_sheets,
    "stream_rate_decks": streams.stream_rate_decks,
    "stream_destination_decks": streams.stream_destination_decks,
    "daily_deck_intake": streams.daily_deck_intake,
}


def main(argv=None) -> None:
    from ratecard.session import local_session

    parser = argparse.ArgumentParser(description="Run one ratecard job on a folder of tariff tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("--product", help="product name")
    parser.add_argument("--vendor", help="carrier name")
    parser.add_argument("--deck", dest="deck_id", type=int, help="deck id")
    parser.add_argument("--file", dest="path", help="CSV deck to load")
    parser.add_argument("--full", action="store_true", default=None, help="the CSV deck replaces all rates of the carrier")
    parser.add_argument("--target", help="new folder for what the job itself writes")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    given = {k: v for k in ("product", "vendor", "deck_id", "path", "full", "target") if (v := getattr(args, k)) is not None}
    known = inspect.signature(JOBS[args.job]).parameters
    if unused := given.keys() - known.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unused))}")
    if missing := [k for k, p in known.items() if p.default is p.empty and k not in ("spark", "folder", *given)]:
        parser.error(f"{args.job} needs {', '.join(missing)}")
    df = JOBS[args.job](local_session(args.cores), args.tables, **given)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
