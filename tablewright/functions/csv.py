"""CSV field splitting as column expressions.

A line splits at commas, or another delimiter; a field enclosed in double quotes may hold
delimiters and line breaks, and a doubled quote inside it stands for one quote. Splitting runs in the JVM with Java regular
expressions (possessive quantifiers, so long fields never backtrack), one line per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _patterns(delimiter: str) -> tuple[str, str]:
    """Patterns of a whole line and of one field with the delimiter before it.

    The second is applied to the line with a delimiter put in front, so that a match is never
    empty (an empty match would make the scan skip the next character).
    """
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ValueError(f"not a delimiter: {delimiter!r}")
    d = delimiter if delimiter.isalnum() or delimiter.isspace() else "\\" + delimiter
    field = rf'"(?:[^"]++|"")*+"|[^{d}"]*+'
    return rf"^(?:{field})(?:{d}(?:{field}))*+$", rf"{d}({field})"


BOM = "\ufeff"
INT_TEXT = r"^ *[+-]?[0-9]+ *$"
DECIMAL_TEXT = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *$"
NUMBER_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
WHOLE_TEXT = r"^[+-]?[0-9]+$"


def strip_line(line: Column, first: Column) -> Column:
    """Drop a trailing carriage return, and a byte-order mark at the start of a file."""
    no_cr = F.regexp_replace(line, "\r$", "")
    return F.when(first, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def is_blank(stripped: Column) -> Column:
    """A line holding nothing once its carriage return is removed."""
    return stripped == ""


def splits(stripped: Column, delimiter: str = ",") -> Column:
    """True when the line is a well-formed sequence of fields."""
    return stripped.rlike(_patterns(delimiter)[0])


def tokens(stripped: Column, delimiter: str = ",") -> Column:
    """The raw fields of a line, quotes still on; NULL when the line does not split."""
    return F.when(splits(stripped, delimiter), loose_tokens(stripped, delimiter))


def loose_tokens(stripped: Column, delimiter: str = ",") -> Column:
    """The raw fields found in a line, without requiring the whole line to be well formed."""
    return F.regexp_extract_all(F.concat(F.lit(delimiter), stripped),
                                F.lit(_patterns(delimiter)[1]), 1)


def is_quoted(token: Column) -> Column:
    """A raw field that was enclosed in double quotes."""
    return token.startswith('"')


def field_text(token: Column) -> Column:
    """A field's text: quotes removed and doubled quotes undone; an unquoted empty field is
    NULL while a quoted empty field is the empty string."""
    body = F.substring(token, 2, F.greatest(F.length(token) - 2, F.lit(0)))
    inner = F.replace(body, F.lit('""'), F.lit('"'))
    return F.when(is_quoted(token), inner).when(token == "", F.lit(None).cast("string")) \
        .otherwise(token)


def header_names(stripped_header: Column) -> Column:
    """Header names: the header line split at every comma."""
    return F.split(stripped_header, ",", -1)


def field_text_sql(token: str) -> str:
    """SQL text of :func:`field_text` for the token expression ``token``.

    Wide parsers build their per-column expressions as SQL text, so a projection of many
    columns is one call to the JVM rather than one per function.
    """
    return (f"CASE WHEN startswith({token}, '\"') "
            f"THEN replace(substring({token}, 2, greatest(length({token}) - 2, 0)), "
            f"'\"\"', '\"') WHEN {token} = '' THEN NULL ELSE {token} END")
