"""Declared schemas of the stored tariff tables and the raw landing tables.

The stored tables mirror a relational store whose columns are all NOT NULL.
Text limits are the store's column lengths; the data-quality job checks them.
"""

from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE = DecimalType(14, 10)
RATE = DecimalType(30, 20)
MARGIN = DecimalType(31, 20)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DEST_GROUPS = _schema(("i_group", LongType()), ("name", StringType()))
CHARGE_TYPES = _schema(("i_charge_type", IntegerType()), ("name", StringType()))
CARRIERS = _schema(("i_vendor", LongType()), ("name", StringType()), ("description", StringType()))
PRODUCTS = _schema(("i_product", LongType()), ("name", StringType()), ("description", StringType()))
PRODUCT_DEFS = _schema(
    ("i_product", LongType()),
    ("i_group", LongType()),
    ("value", StringType()),
    ("charge_type", IntegerType()),
    ("i_vendor", LongType()),
)
DESTINATIONS = _schema(
    ("i_destination", LongType()),
    ("prefix", StringType()),
    ("i_group", LongType()),
    ("last_updated", TimestampNTZType()),
)
VENDOR_RATES = _schema(
    ("i_destination", LongType()),
    ("i_vendor", LongType()),
    ("price", PRICE),
    ("status", StringType()),
    ("last_updated", TimestampNTZType()),
)
DECK_FILES = _schema(
    ("deck_id", LongType()),
    ("kind", StringType()),
    ("vendor", StringType()),
    ("full_load", BooleanType()),
    ("file_name", StringType()),
    ("issued_at", TimestampNTZType()),
    ("received_at", TimestampNTZType()),
)
RATE_DECK_LINES = _schema(
    ("deck_id", LongType()),
    ("line_no", LongType()),
    ("action", StringType()),
    ("prefix", StringType()),
    ("price", StringType()),
    ("extra", StringType()),
)
DESTINATION_DECK_LINES = _schema(
    ("deck_id", LongType()),
    ("line_no", LongType()),
    ("action", StringType()),
    ("prefix", StringType()),
    ("group_name", StringType()),
    ("extra", StringType()),
)
REGISTRATIONS = _schema(
    ("reg_id", LongType()),
    ("kind", StringType()),
    ("name", StringType()),
    ("description", StringType()),
    ("submitted_at", TimestampNTZType()),
)
RULE_SPECS = _schema(
    ("spec_id", LongType()),
    ("product", StringType()),
    ("group_name", StringType()),
    ("charge_type_name", StringType()),
    ("value", StringType()),
    ("vendor", StringType()),
    ("submitted_at", TimestampNTZType()),
)

# The priced prefixes of all products.
RATE_SHEETS = _schema(
    ("i_product", LongType()),
    ("product", StringType()),
    ("prefix", StringType()),
    ("group_name", StringType()),
    ("cost", PRICE),
    ("rate", RATE),
    ("last_updated", TimestampNTZType()),
)

# The seven stored tariff tables, in the order the store declares them.
STORED_TABLES = {
    "dest_groups": DEST_GROUPS,
    "charge_types": CHARGE_TYPES,
    "carriers": CARRIERS,
    "products": PRODUCTS,
    "product_defs": PRODUCT_DEFS,
    "destinations": DESTINATIONS,
    "vendor_rates": VENDOR_RATES,
}

# Raw landing data: uploaded decks and catalogue requests.
LANDING_TABLES = {
    "deck_files": DECK_FILES,
    "rate_deck_lines": RATE_DECK_LINES,
    "destination_deck_lines": DESTINATION_DECK_LINES,
    "registrations": REGISTRATIONS,
    "rule_specs": RULE_SPECS,
}

ALL_TABLES = {**STORED_TABLES, **LANDING_TABLES}

# Text length limits of the store (characters).
LENGTH_LIMITS = {
    ("destinations", "prefix"): 30,
    ("dest_groups", "name"): 50,
    ("carriers", "name"): 30,
    ("carriers", "description"): 128,
    ("products", "name"): 30,
    ("products", "description"): 128,
    ("product_defs", "value"): 64,
    ("charge_types", "name"): 64,
    ("vendor_rates", "status"): 1,
}

# Charge codes of the pricing rules, as the store seeds them.
CHARGE_TYPE_SEED = [
    (1, "FLAT"),
    (2, "COST_PLUS_VALUE"),
    (3, "COST_PLUS_PERC"),
    (4, "FORMULA"),
]
