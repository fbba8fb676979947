"""Resolving products and carriers by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecard.functions.keys import name_key


class NotFound(ValueError):
    """A product or carrier name matches no stored row."""


def _find(table: DataFrame, id_col: str, name: str, what: str) -> DataFrame:
    found = table.where(name_key("name") == name_key(F.lit(name))).select(id_col, "name")
    rows = found.take(2)
    if not rows:
        raise NotFound(f"unknown {what}: {name!r}")
    if len(rows) > 1:
        raise ValueError(f"{what} name {name!r} is not unique")
    return found


def find_product(products: DataFrame, name: str) -> DataFrame:
    """The single product whose name matches ``name``; unknown names raise ``NotFound``."""
    return _find(products, "i_product", name, "product")


def find_vendor(carriers: DataFrame, name: str) -> DataFrame:
    """The single carrier whose name matches ``name``; unknown names raise ``NotFound``."""
    return _find(carriers, "i_vendor", name, "carrier")


def product_id(products: DataFrame, name: str) -> int:
    return find_product(products, name).first()["i_product"]


def vendor_id(carriers: DataFrame, name: str) -> int:
    return find_vendor(carriers, name).first()["i_vendor"]
