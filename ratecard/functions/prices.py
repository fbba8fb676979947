"""Price parsing and the selling-rate formula.

Prices are stored as ``decimal(14,10)``: rounded half away from zero to ten
places, magnitude below 10000.  A deck price or a rule value is a number when,
with leading and trailing spaces removed, it is an optionally signed decimal
numeral with an optional exponent.  All arithmetic is exact decimal arithmetic
inside the JVM, so it stays in whole-stage code generation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecard.schema import PRICE, RATE

# Optionally signed decimal numeral, at least one digit, optional point and
# optional exponent.
NUMERAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Charge codes and what each prices at.
FLAT, COST_PLUS_VALUE, COST_PLUS_PERC, FORMULA = 1, 2, 3, 4
FORMULA_RATE = 100
NUMERIC_CODES = (FLAT, COST_PLUS_VALUE, COST_PLUS_PERC)

# What each charge code does, as reported by the rule checks.
CHARGE_EFFECTS = {
    FLAT: "value",
    COST_PLUS_VALUE: "cost_plus_value",
    COST_PLUS_PERC: "cost_plus_fraction",
    FORMULA: "constant_100",
}
OTHER_EFFECT = "zero"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def is_numeral(text) -> Column:
    """True when the trimmed text is a decimal numeral; null text is not."""
    return F.coalesce(F.trim(_col(text)).rlike(NUMERAL_PATTERN), F.lit(False))


def parse_price(text) -> Column:
    """The stored decimal for a price text, or null when it is not a price.

    The cast rounds half away from zero to ten places and yields null when the
    rounded magnitude reaches 10000.
    """
    return F.when(is_numeral(text), F.trim(_col(text)).try_cast(PRICE))


def price_is_valid(text) -> Column:
    return parse_price(text).isNotNull()


def rule_value(value) -> Column:
    """The rule value with ten places, null when it is no number or has over ten digits before the point.

    That is what a selling rate has room for; a deck price is bounded more tightly.
    """
    return F.when(is_numeral(value), F.trim(_col(value)).try_cast("decimal(20,10)"))


def selling_rate(charge_type, value, cost) -> Column:
    """Rate of one priced prefix, exact and unrounded, as ``decimal(30,20)``.

    ``value`` must already be the decimal rule value (see ``rule_value``).
    """
    ct, v, c = _col(charge_type), _col(value), _col(cost)
    return (
        F.when(ct == FLAT, v.cast(RATE))
        .when(ct == COST_PLUS_VALUE, (c + v).cast(RATE))
        .when(ct == COST_PLUS_PERC, (c * (F.lit(1) + v)).cast(RATE))
        .when(ct == FORMULA, F.lit(FORMULA_RATE).cast(RATE))
        .otherwise(F.lit(0).cast(RATE))
    )


def charge_effect(charge_type) -> Column:
    ct = _col(charge_type)
    expr = None
    for code, effect in CHARGE_EFFECTS.items():
        expr = F.when(ct == code, effect) if expr is None else expr.when(ct == code, effect)
    return expr.otherwise(OTHER_EFFECT)
