"""Ordered scans per key that stay balanced when one key holds a large share of the rows.

A window partitioned by the key puts every row of a key into one task. Here the rows are
range-partitioned on (key, order) instead, so a hot key is cut into consecutive chunks that
different tasks scan. Within a chunk, neighbouring values and running sums come from ordinary
windows over (chunk, key); across chunk boundaries they come from one summary row per
(chunk, key) -- the chunk's first and last values and totals -- carried to its neighbours.
The chunked rows are written once to the checkpoint folder, which also cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import checkpoint_root


def ordered_scan(df: DataFrame, key: str, order: Sequence[Column],
                 previous: Sequence[str] = (), running: Mapping[str, Column] | None = None,
                 chunks: int | None = None, following: Sequence[str] = ()) -> DataFrame:
    """Add, per row, neighbouring rows' values and running sums within the row's key.

    * ``previous``: for each column ``c``, ``prev_<c>`` is ``c`` on the row before this one
      among the rows of the same key in ``order`` (NULL on the key's first row);
    * ``following``: likewise, ``next_<c>`` is ``c`` on the row after this one;
    * ``running``: for each ``name -> expr``, ``name`` is the sum of ``expr`` over the key's
      rows up to and including this one.

    ``order`` must give the rows of a key a total order (ties are scanned in an unspecified
    order). The rows are cut into ``chunks`` ranges (default: the shuffle partition count).
    """
    running = dict(running or {})
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(spark)
    # The chunk of a row is the range partition it lands in. The rows, their chunk and the
    # summaries below must agree, so the chunked rows are checkpointed once (to the shared
    # checkpoint folder) and every later step reads that same copy.
    ranged = (df.repartitionByRange(n, F.col(key), *order)
              .withColumn("_chunk", F.spark_partition_id())
              .withColumns({f"_inc_{name}": expr for name, expr in running.items()})
              .checkpoint())
    w = Window.partitionBy("_chunk", key).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(
        "*", F.row_number().over(w).alias("_pos"),
        *[F.lag(c).over(w).alias(f"_lag_{c}") for c in previous],
        *[F.lead(c).over(w).alias(f"_lead_{c}") for c in following],
        *([F.lead(F.lit(True)).over(w).isNull().alias("_ends")] if following else []),
        *[F.sum(f"_inc_{name}").over(upto).alias(f"_run_{name}") for name in running])
    summary_aggs = [F.sum(f"_inc_{name}").alias(f"_tot_{name}") for name in running]
    if previous:
        summary_aggs.append(F.max_by(F.struct(*[F.col(c).alias(c) for c in previous]),
                                     F.col("_pos")).alias("_last"))
    if following:
        summary_aggs.append(F.min_by(F.struct(*[F.col(c).alias(c) for c in following]),
                                     F.col("_pos")).alias("_first"))
    summary = local.groupBy("_chunk", key).agg(*summary_aggs)
    chunk_order = Window.partitionBy(key).orderBy("_chunk")
    before = chunk_order.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_chunk", key,
        *([F.lag("_last").over(chunk_order).alias("_carry")] if previous else []),
        *([F.lead("_first").over(chunk_order).alias("_after")] if following else []),
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_before_{name}")
          for name in running])
    joined = local.join(carry, ["_chunk", key], "left")
    return joined.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[F.when(F.col("_pos") == 1, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}"))
          .alias(f"prev_{c}") for c in previous],
        *[F.when(F.col("_ends"), F.col(f"_after.{c}")).otherwise(F.col(f"_lead_{c}"))
          .alias(f"next_{c}") for c in following],
        *[(F.col(f"_run_{name}") + F.col(f"_before_{name}")).alias(name) for name in running])
