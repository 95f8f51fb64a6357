"""Typed members of JSON payloads, parsed JVM-side through the VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def parse_object(text: Column) -> Column:
    """The payload as a VARIANT when it is one valid JSON object, else NULL.

    Variant parsing stops after the first value. The text is therefore parsed as a member of an
    outer object that ends with the text's own hash: anything after the first value breaks the
    outer object or hides that last member.
    """
    outer = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":"'), F.md5(text),
                                      F.lit('"}')))
    v = F.try_variant_get(outer, "$.v", "variant")
    whole = F.try_variant_get(outer, "$.end", "string") == F.md5(text)
    return F.when(whole & F.schema_of_variant(v).startswith("OBJECT<"), v)


def _member_type(obj: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def string_member(obj: Column, name: str) -> Column:
    """A member that is a JSON string; NULL when missing or of another type."""
    return F.when(_member_type(obj, name) == "STRING",
                  F.try_variant_get(obj, f"$.{name}", "string"))


def number_member(obj: Column, name: str) -> Column:
    """A member that is a JSON number, as a double; NULL when missing or of another type."""
    t = _member_type(obj, name)
    numeric = t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(obj, f"$.{name}", "double"))
