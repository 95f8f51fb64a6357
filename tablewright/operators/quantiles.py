"""Exact nearest-rank percentiles per group without gathering a group in one task.

The nearest-rank ``p`` percentile of ``n`` values is the smallest value ``x`` with at least
``p * n`` values at most ``x``. A mergeable approximate summary (``percentile_approx``, rank
error at most ``n / accuracy``) gives, per group, a value ``lo`` at quantile ``p - 3/accuracy``
and a value ``hi`` at ``p + 3/accuracy``. Then ``lo <= x <= hi``: fewer than ``p * n`` values
lie below ``lo``, and at least ``p * n`` lie at or below ``hi``. The exact answer is found by
counting the values below ``lo`` and ranking only the distinct values inside ``[lo, hi]`` -- a
slice of about ``6 * n / accuracy`` values, whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import col
from tablewright.operators.reference import bounded_broadcast


def exact_percentiles(values: DataFrame, group: str, value: str,
                      fractions: dict[str, tuple[int, int]],
                      accuracy: int = 100_000) -> DataFrame:
    """Per ``group``: ``n_values`` and, for each ``name -> (num, den)``, the exact nearest-rank
    ``num/den`` percentile of ``value`` (a value present in the data)."""
    margin = 3.0 / accuracy
    qs = []
    for num, den in fractions.values():
        p = num / den
        qs += [max(0.0, p - margin), min(1.0, p + margin)]
    summary = values.groupBy(col(group)).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(col(value), qs, accuracy).alias("_q"))
    brackets = summary.select(col(group), "_n", F.explode(F.array(*[
        F.struct(F.lit(name).alias("_name"), F.lit(num).alias("_num"), F.lit(den).alias("_den"),
                 F.col("_q")[2 * i].alias("_lo"), F.col("_q")[2 * i + 1].alias("_hi"))
        for i, (name, (num, den)) in enumerate(fractions.items())])).alias("_b")) \
        .select(col(group), "_n", "_b.*")
    tagged = values.select(col(group), col(value).alias("_v")).join(
        bounded_broadcast(brackets), group)
    below = (tagged.where(F.col("_v") < F.col("_lo"))
             .groupBy(col(group), "_name").agg(F.count(F.lit(1)).alias("_below")))
    inside = (tagged.where(F.col("_v").between(F.col("_lo"), F.col("_hi")))
              .groupBy(col(group), "_name", "_n", "_num", "_den", "_v")
              .agg(F.count(F.lit(1)).alias("_c")))
    run = Window.partitionBy(col(group), "_name").orderBy("_v") \
        .rowsBetween(Window.unboundedPreceding, 0)
    ranked = (inside.join(below, [group, "_name"], "left")
              .withColumn("_at_or_below",
                          F.coalesce("_below", F.lit(0)) + F.sum("_c").over(run)))
    reached = F.col("_at_or_below") * F.col("_den") >= F.col("_n") * F.col("_num")
    picked = (ranked.where(reached).groupBy(col(group), "_name", "_n")
              .agg(F.min("_v").alias("_x")))
    return (picked.groupBy(col(group)).agg(
        F.first("_n").alias("n_values"),
        *[F.max(F.when(F.col("_name") == name, F.col("_x"))).alias(name) for name in fractions]))
