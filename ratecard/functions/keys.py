"""Matching keys for names, prefixes and deck commands.

Names in the store are unique ignoring letter case and trailing spaces; leading
spaces and accents still count.  Deck prefixes are compared with trailing
spaces removed.  Only an exact ``A`` is a deck command.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def name_key(c) -> Column:
    """Lower-cased name without trailing spaces, the store's name comparison."""
    return F.lower(F.rtrim(_col(c)))


def prefix_key(c) -> Column:
    """A dialling prefix with trailing spaces removed; leading zeros stay."""
    return F.rtrim(_col(c))


def is_command(action="action") -> Column:
    """True only for an exact ``A``; null actions are not commands."""
    return F.coalesce(_col(action) == F.lit("A"), F.lit(False))


def is_blank(action, prefix, third) -> Column:
    """A blank line: action, prefix and the third field are all null."""
    return _col(action).isNull() & _col(prefix).isNull() & _col(third).isNull()
