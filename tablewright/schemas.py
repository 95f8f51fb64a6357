"""Column layouts and fixed values of the HR employee-records domain."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 columns an HR extract CSV carries, in their expected header order, with the type each
# column has in the raw employee_records table.
EXTRACT_COLUMNS: list[tuple[str, str]] = [
    ("employee_id", "bigint"),
    ("department", "string"),
    ("region", "string"),
    ("education", "string"),
    ("gender", "string"),
    ("recruitment_channel", "string"),
    ("no_of_trainings", "int"),
    ("age", "int"),
    ("previous_year_rating", "int"),
    ("length_of_service", "int"),
    ("kpis_met_80", "int"),
    ("awards_won", "int"),
    ("avg_training_score", "double"),
    ("employee_name", "string"),
]
EXTRACT_COLUMN_NAMES = [name for name, _ in EXTRACT_COLUMNS]
EXTRACT_COLUMN_TYPES = dict(EXTRACT_COLUMNS)

# Lineage columns the raw records table adds to the extract columns.
RECORD_LINEAGE_COLUMNS: list[tuple[str, str]] = [
    ("remarks", "string"),
    ("extract_date", "date"),
    ("source_file", "string"),
    ("loaded_at", "timestamp_ntz"),
]

# Fill values of the cleaning step: a missing education becomes 'unknown', a missing
# previous-year rating becomes 0.
EMPLOYEE_FILLS = {"education": "unknown", "previous_year_rating": 0}

# Key of the duplicate-id report, and the key that deduplication keeps one row per.
DUPLICATE_REPORT_KEYS = ["employee_id"]
DEDUP_KEYS = ["employee_id", "department"]

# Shared placeholder id of unnumbered contractors in the records (many different people).
PLACEHOLDER_EMPLOYEE_ID = 9999999
# Integration service account that emits events on behalf of many employees.
SERVICE_ACCOUNT_ID = 1000001

# Department used when a record's department is missing or matches no reference department.
UNASSIGNED_DEPARTMENT = "unassigned"

# Columns compared between an employee's latest record and the change feed.
CHANGE_ATTRIBUTES = ["department", "education", "previous_year_rating",
                     "avg_training_score", "employee_name"]

# Typed roster table employees_ex.
ROSTER_SCHEMA = T.StructType([
    T.StructField("employee_id", T.StringType()),
    T.StructField("employee_name", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

# Landing file layout: one row per text line of a file.
LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("line", T.StringType(), False),
])
