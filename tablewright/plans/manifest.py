"""Landing-file delivery manifest: what is still pending, and what needed retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import minutes_between
from tablewright.operators.cleaning import latest_per_key
from tablewright.sources.tables import read_table


def latest_attempts(manifest: DataFrame) -> DataFrame:
    """Each file's row with the highest delivery attempt."""
    return latest_per_key(manifest, ["file_path"], ["attempt"])


def pending_files(manifest: DataFrame) -> DataFrame:
    """Files whose latest delivery attempt is not yet processed (landed or failed)."""
    return (latest_attempts(manifest).where(F.col("status") != "processed")
            .select("file_path", "kind", "batch_date", "attempt", "status"))


def pending_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restart plan: landing files whose latest delivery attempt is not processed yet."""
    return pending_files(read_table(spark, tables_dir, "load_manifest"))


PENDING_LANDING_FILES_SQL = """
SELECT file_path, kind, batch_date, attempt, status FROM load_manifest
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY attempt DESC) = 1
  AND status <> 'processed'
"""


def manifest_retry_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once: attempts, failures, final status, time to settle."""
    m = read_table(spark, tables_dir, "load_manifest")
    last = F.max(F.struct("attempt", "status", "landed_at", "kind"))
    first_landed = F.min(F.when(F.col("attempt") == 1, F.col("landed_at")))
    per_file = m.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        last.alias("_last"), first_landed.alias("_first"))
    return (per_file.where(F.col("n_attempts") >= 2)
            .select("file_path", F.col("_last.kind").alias("kind"), "n_attempts", "n_failed",
                    F.col("_last.status").alias("final_status"),
                    minutes_between(F.col("_first"), F.col("_last.landed_at"))
                    .alias("settle_minutes")))


MANIFEST_RETRY_SQL = """
SELECT file_path, arg_max(kind, attempt) AS kind, count(*) AS n_attempts,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       arg_max(status, attempt) AS final_status,
       (epoch_us(arg_max(landed_at, attempt)) - epoch_us(min(landed_at) FILTER (WHERE attempt = 1)))
         / 60000000.0 AS settle_minutes
FROM load_manifest GROUP BY file_path HAVING count(*) >= 2
"""
