"""Each step of the clean pipeline on its own, over the raw employee records.

These are the building blocks the clean job composes, exposed as jobs so a step can be run,
inspected or reused by itself: read the stage, fill one column, recheck NULLs, deduplicate,
count, preview, and replace a Parquet stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright import schemas
from tablewright.operators.cleaning import dedup_by_key, fill_nulls
from tablewright.operators.profiling import null_check, preview, row_count
from tablewright.session import new_work_dir
from tablewright.sources.parquet import read_stage, replace_stage
from tablewright.sources.tables import read_table

RECORD_COLUMNS = [c for c, _ in schemas.EXTRACT_COLUMNS + schemas.RECORD_LINEAGE_COLUMNS]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employee_records")


def scan_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw records stage as stored."""
    return _records(spark, tables_dir)


def fill_null_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a missing education replaced by 'unknown'."""
    return fill_nulls(_records(spark, tables_dir), {"education": "unknown"})


def fill_null_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a missing previous-year rating replaced by 0."""
    return fill_nulls(_records(spark, tables_dir), {"previous_year_rating": 0})


def null_recheck(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs left after filling: the two filled columns, and department as an unfilled control."""
    filled = fill_nulls(_records(spark, tables_dir), schemas.EMPLOYEE_FILLS)
    return null_check(filled, ["education", "previous_year_rating", "department"])


def dedup_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (employee_id, department) of the raw records, without filling."""
    return dedup_by_key(_records(spark, tables_dir), schemas.DEDUP_KEYS)


def count_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact row count of the raw records."""
    return row_count(_records(spark, tables_dir))


def preview_records(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` records in order of all columns (NULLs last): a per-task top-n, merged."""
    return preview(_records(spark, tables_dir), n, order_by=RECORD_COLUMNS)


def rebuild_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the raw records as a stage, replace it with the cleaned records, read it back."""
    stage = new_work_dir(spark, "stage")
    raw = _records(spark, tables_dir)
    replace_stage(raw, stage)
    clean = dedup_by_key(fill_nulls(raw, schemas.EMPLOYEE_FILLS), schemas.DEDUP_KEYS)
    replace_stage(clean, stage)
    return read_stage(spark, stage)


SCAN_PARQUET_SQL = "SELECT * FROM employee_records"
FILL_NULL_STRING_SQL = ("SELECT * REPLACE (coalesce(education, 'unknown') AS education) "
                        "FROM employee_records")
FILL_NULL_NUMERIC_SQL = ("SELECT * REPLACE (coalesce(previous_year_rating, 0) AS "
                         "previous_year_rating) FROM employee_records")
NULL_RECHECK_SQL = """
SELECT count(*) FILTER (WHERE coalesce(education, 'unknown') IS NULL) AS education_null,
       count(*) FILTER (WHERE coalesce(previous_year_rating, 0) IS NULL)
         AS previous_year_rating_null,
       count(*) - count(department) AS department_null
FROM employee_records
"""
COUNT_RECORDS_SQL = "SELECT count(*) AS n_rows FROM employee_records"
PREVIEW_RECORDS_SQL = ("SELECT * FROM employee_records ORDER BY " +
                       ", ".join(f"{c} ASC NULLS LAST" for c in RECORD_COLUMNS) + " LIMIT 5")
