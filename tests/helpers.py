"""Comparison helpers for tests: rows compare as multisets, floats with a relative tolerance
(sums computed in a different order differ in the last bits)."""

from __future__ import annotations

import math


def norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((2, "NaN" if math.isnan(x) else f"{x:.4e}"))
        else:
            out.append((x is None, str(x)))
    return tuple(out)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


class Rows:
    """A multiset of result rows."""

    def __init__(self, rows):
        self.rows = sorted((norm(tuple(r)) for r in rows), key=_sort_key)

    def __eq__(self, other) -> bool:
        return len(self.rows) == len(other.rows) and all(
            _same(a, b) for a, b in zip(self.rows, other.rows))

    def __repr__(self) -> str:
        return f"Rows({self.rows[:5]}... {len(self.rows)} rows)"


def rows_of(df) -> Rows:
    return Rows(df.collect())


def duck_rows(con, sql: str) -> Rows:
    return Rows(con.execute(sql).fetchall())
