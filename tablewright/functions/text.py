"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, non-breaking spaces...)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def fold_key(c: Column) -> Column:
    """Trim white space and fold case, so spellings differing only in case and padding match.

    Upper-casing applies the full case mapping (for example 'ß' -> 'SS'), as Unicode case folding
    does; the capital 'ẞ' has no such mapping and is replaced first.
    """
    return F.upper(F.replace(trim_space(c), F.lit("ẞ"), F.lit("ß")))
