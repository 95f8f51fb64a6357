"""Mapping raw department spellings to the canonical department reference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.functions.text import fold_key

# A reference table is broadcast only when a count shows it is at most this many rows;
# beyond that the join is left to the planner (sort-merge, or broadcast by adaptive execution).
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint ``df`` for broadcast only after checking that it holds at most ``max_rows`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def department_lookup(departments: DataFrame) -> DataFrame:
    """One row per folded spelling: ``match_key``, the canonical ``dept_name`` and ``dept_id``.

    Each department is reachable through its name and all its aliases, trimmed and
    case-folded. A spelling shared by two departments maps to the smaller ``dept_id``.
    """
    spellings = departments.select(
        "dept_id", "dept_name",
        F.explode(F.array_union(F.array(F.col("dept_name")),
                                F.coalesce(F.col("aliases"), F.array().cast("array<string>"))))
        .alias("spelling"))
    keyed = spellings.select(fold_key(F.col("spelling")).alias("match_key"),
                             F.struct("dept_id", "dept_name").alias("d"))
    return (keyed.groupBy("match_key").agg(F.min("d").alias("d"))
            .select("match_key", F.col("d.dept_name").alias("canonical"),
                    F.col("d.dept_id").alias("canonical_dept_id")))


def join_canonical(df: DataFrame, departments: DataFrame, column: str = "department") -> DataFrame:
    """Add ``canonical`` (NULL when the value is NULL or matches no department) and
    ``canonical_dept_id`` to every row of ``df``; row count is unchanged."""
    lookup = bounded_broadcast(department_lookup(departments))
    keyed = df.withColumn("_dept_key", fold_key(col(column)))
    return (keyed.join(lookup, keyed["_dept_key"] == lookup["match_key"], "left")
            .drop("_dept_key", "match_key"))


def canonical_or(default: str) -> Column:
    """The canonical department, or ``default`` when the row matched none."""
    return F.coalesce(F.col("canonical"), F.lit(default))
