"""Applying the HR change feed as a stream to a stored employee table.

The table keeps, per employee, the change with the highest commit_seq applied so far, deletes
included. A late or repeated change can therefore never replace a newer one, whatever order or
batching the feed arrives in, and a batch that runs again after a restart changes nothing. The
stream itself holds no state: a micro-batch rewrites the buckets of the table that its employees
fall into.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.plans.changes import ATTRS, deciding_changes
from tablewright.sources.parquet import read_keyed, upsert_keyed
from tablewright.streaming.common import run


def create_table(employees: DataFrame, table_dir: str, buckets: int = 64) -> None:
    """Store ``employees``, one row per employee_id, as the table that changes are applied to."""
    unchanged = employees.select("employee_id", F.lit(None).cast("long").alias("commit_seq"),
                                 F.lit(None).cast("string").alias("op"), *ATTRS)
    upsert_keyed(unchanged, table_dir, "employee_id", deciding_changes, buckets)


def run_change_upsert(spark: SparkSession, source_dir: str, schema: T.StructType,
                      table_dir: str, checkpoint_dir: str,
                      files_per_batch: int | None = None) -> None:
    """Apply all change files present in ``source_dir`` to the table, then stop."""
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    changes = reader.load(source_dir).select(
        "employee_id", "commit_seq", F.upper("op").alias("op"), *ATTRS)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_keyed(batch, table_dir, "employee_id", deciding_changes)

    run(lambda: changes.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The employees that are not deleted; ``last_commit_seq`` is NULL where no change applied."""
    kept = read_keyed(spark, table_dir).where(F.coalesce("op", F.lit("")) != "D")
    return kept.select("employee_id", *ATTRS, F.col("commit_seq").alias("last_commit_seq"))
