"""Column helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col(name: str) -> Column:
    """Reference a top-level column by its exact name, even when it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def type_of(df: DataFrame, name: str) -> str:
    """The Spark SQL type name of a column."""
    return df.schema[name].dataType.simpleString()


def month_text(date_col: Column) -> Column:
    """'YYYY-MM' of a date or timestamp."""
    return F.date_format(date_col, "yyyy-MM")


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours as a double, exact to the microsecond and time-zone free."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in minutes as a double, exact to the microsecond and time-zone free."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(60_000_000.0)


def start_of_day(date_col: Column) -> Column:
    """Midnight at the start of a date, as a timestamp without time zone."""
    return F.to_timestamp_ntz(date_col.cast("string"))


def computed_once(df: DataFrame) -> DataFrame:
    """Keep ``df``'s column expressions evaluated once per row.

    Filters on derived columns are otherwise pushed below the projection with the column
    expressions substituted in, repeating costly per-row work (such as splitting a CSV line)
    for every reference. Passing the row through a one-element generator stops that
    substitution; it adds no shuffle and no copy of the data.
    """
    return df.selectExpr("inline(array(struct(*)))")


def sql_text(value: str) -> str:
    """``value`` as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


# Decimal places kept for means and sums of doubles in reports.
REPORT_DECIMALS = 10


def stable_mean(c: Column) -> Column:
    """Mean of a double column, rounded to ``REPORT_DECIMALS`` places.

    Floating-point sums depend on the order rows are added, which changes with partitioning;
    rounding far below any meaningful precision makes a report reproducible from run to run.
    """
    return F.round(F.avg(c), REPORT_DECIMALS)


def stable_sum(c: Column) -> Column:
    """Sum of a double column, rounded like :func:`stable_mean`."""
    return F.round(F.sum(c), REPORT_DECIMALS)
