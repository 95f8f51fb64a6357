"""Filling and deduplication.

Deduplication is written as a grouped ``min``/``max`` over a struct of the remaining columns
instead of a window: the aggregate runs partially on the map side, so a key that holds a third
of all rows still ships at most one row per map task through the shuffle. The struct order also
makes the kept row reproducible from run to run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col


def fill_nulls(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace NULL in the given columns by a constant; every other value stays.

    The constant is cast to the column's type (never the column to the constant's), so NaN,
    empty strings and out-of-range values are kept as they are, and column order is unchanged.
    """
    missing = [c for c in fills if c not in df.columns]
    if missing:
        raise ValueError(f"cannot fill unknown columns {missing}")
    return df.withColumns({
        c: F.coalesce(col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in fills.items()
    })


def _unpack(picked: DataFrame, keys: Sequence[str], others: Sequence[str],
            columns: Sequence[str]) -> DataFrame:
    """Expand the picked ``_row`` struct back into the original columns and order."""
    expanded = picked.select(*[col(k) for k in keys],
                             *[F.col(f"_row.`{c}`").alias(c) for c in others])
    return expanded.select(*[col(c) for c in columns])


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep exactly one input row per key; NULL keys form one group.

    The kept row is the one whose other columns are smallest in column order, which is one of
    the key's input rows, unchanged.
    """
    if not keys:
        raise ValueError("dedup needs at least one key column")
    if len(keys) == len(df.columns):
        return df.distinct()
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[col(c).alias(c) for c in others])
    picked = df.groupBy(*[col(k) for k in keys]).agg(F.min(packed).alias("_row"))
    return _unpack(picked, keys, others, df.columns)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order_cols`` (compared in order).

    Ties on the order columns keep the largest remaining columns, so exact copies count once
    and the choice is reproducible.
    """
    others = [c for c in df.columns if c not in keys]
    lead = [c for c in order_cols if c in others]
    rest = [c for c in others if c not in lead]
    packed = F.struct(*[col(c).alias(c) for c in lead], *[col(c).alias(c) for c in rest])
    picked = df.groupBy(*[col(k) for k in keys]).agg(F.max(packed).alias("_row"))
    return _unpack(picked, keys, others, df.columns)
