"""Applying the HR change feed: upsert merge, type-2 history, orphans and reconciliation.

For every employee the change with the highest ``commit_seq`` decides the current state. That
is a grouped ``max`` over a struct led by ``commit_seq``: order-insensitive (arrival order
never matters), computed partially before the shuffle, and the same rule a streaming upsert
keeps in its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import schemas
from tablewright.operators.sequences import ordered_scan
from tablewright.plans.workforce import CURRENT_EMPLOYEES_SQL, latest_records
from tablewright.sources.tables import read_table

ATTRS = schemas.CHANGE_ATTRIBUTES
TARGET_COLUMNS = ["employee_id"] + ATTRS


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change once (redeliveries repeat the row exactly), with ``op`` upper-cased."""
    return (changes.select("change_id", "employee_id", F.upper("op").alias("op"), "changed_at",
                           "commit_seq", *ATTRS)
            .distinct())


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Per employee, the change with the highest commit_seq: op, commit_seq and attributes."""
    packed = F.struct("commit_seq", "op", *ATTRS)
    return (changes.groupBy("employee_id").agg(F.max(packed).alias("_c"))
            .select("employee_id", F.col("_c.commit_seq").alias("commit_seq"),
                    F.col("_c.op").alias("op"), *[F.col(f"_c.{a}").alias(a) for a in ATTRS]))


def merge_changes(target: DataFrame, decided: DataFrame) -> DataFrame:
    """Upsert the deciding changes into ``target`` (one row per employee_id).

    'D' removes the employee (nothing when absent); 'I' and 'U' set exactly the change's
    attributes, inserting absent ids. Untouched employees keep their row with a NULL
    ``last_commit_seq``. Both sides hold one row per id, so the full outer join has no hot key.
    """
    t = target.select(*TARGET_COLUMNS).alias("t")
    c = decided.alias("c")
    joined = t.join(c, F.col("t.employee_id") == F.col("c.employee_id"), "full_outer")
    from_change = F.col("c.op").isNotNull()
    out = joined.where(F.coalesce(F.col("c.op"), F.lit("")) != "D").select(
        F.coalesce(F.col("c.employee_id"), F.col("t.employee_id")).alias("employee_id"),
        *[F.when(from_change, F.col(f"c.{a}")).otherwise(F.col(f"t.{a}")).alias(a)
          for a in ATTRS],
        F.col("c.commit_seq").alias("last_commit_seq"))
    return out


def employee_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the change feed into the current employee table (latest extract row per employee)."""
    target = latest_records(read_table(spark, tables_dir, "employee_records"))
    decided = deciding_changes(distinct_changes(read_table(spark, tables_dir,
                                                           "employee_changes")))
    return merge_changes(target, decided)


def scd2_history(changes: DataFrame) -> DataFrame:
    """Type-2 versions per employee from inserts and updates, closed by the next change.

    One scan in commit order numbers the versions by a running count of inserts and updates and
    finds each change's successor. It is skew-safe: an employee with a very long history is split
    across tasks. A delete closes the version before it and starts none.
    """
    is_version = F.col("op").isin("I", "U")
    scanned = ordered_scan(changes, "employee_id", [F.col("commit_seq")],
                           running={"version": is_version.cast("long")}, following=["changed_at"])
    return (scanned.where(is_version)
            .select("employee_id", F.col("version").cast("int").alias("version"), *ATTRS,
                    F.col("changed_at").alias("valid_from"),
                    F.col("next_changed_at").alias("valid_to"),
                    F.col("next_changed_at").isNull().alias("is_current")))


def employee_scd2_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 history of each employee's attributes from the change feed."""
    return scd2_history(distinct_changes(read_table(spark, tables_dir, "employee_changes")))


def orphan_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates and deletes of employees unknown to the records and not inserted earlier."""
    changes = distinct_changes(read_table(spark, tables_dir, "employee_changes"))
    known = (read_table(spark, tables_dir, "employee_records").select("employee_id")
             .where(F.col("employee_id").isNotNull()).distinct())
    first_insert = (changes.where(F.col("op") == "I").groupBy("employee_id")
                    .agg(F.min("commit_seq").alias("_first_insert")))
    candidates = (changes.where(F.col("op").isin("U", "D"))
                  .select("change_id", "employee_id", "op", "commit_seq")
                  .join(known, "employee_id", "left_anti")
                  .join(first_insert, "employee_id", "left"))
    return (candidates.where(F.col("_first_insert").isNull()
                             | (F.col("_first_insert") >= F.col("commit_seq")))
            .select("change_id", "employee_id", "op", "commit_seq"))


def record_change_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees whose latest extract row and change-feed state disagree, and where."""
    left = latest_records(read_table(spark, tables_dir, "employee_records")) \
        .select(*TARGET_COLUMNS).alias("l")
    decided = deciding_changes(distinct_changes(read_table(spark, tables_dir,
                                                           "employee_changes")))
    right = decided.where(F.col("op") != "D").select(*TARGET_COLUMNS).alias("r")
    joined = left.join(right, F.col("l.employee_id") == F.col("r.employee_id"), "full_outer")
    in_l = F.col("l.employee_id").isNotNull()
    in_r = F.col("r.employee_id").isNotNull()
    diffs = F.filter(F.array(*[
        F.when(~F.col(f"l.{a}").eqNullSafe(F.col(f"r.{a}")), F.lit(a)) for a in ATTRS]),
        lambda x: x.isNotNull())
    status = (F.when(in_l & ~in_r, "only_records").when(~in_l & in_r, "only_changes")
              .otherwise("differs"))
    out = joined.select(F.coalesce(F.col("l.employee_id"), F.col("r.employee_id"))
                        .alias("employee_id"), status.alias("status"),
                        F.when(in_l & in_r, diffs)
                        .otherwise(F.array().cast("array<string>")).alias("differing_columns"))
    return out.where((F.col("status") != "differs") | (F.size("differing_columns") > 0))


CHANGES_CTE_SQL = """
c AS (SELECT DISTINCT change_id, employee_id, upper(op) AS op, changed_at, commit_seq,
             department, education, previous_year_rating, avg_training_score, employee_name
      FROM employee_changes)
"""

EMPLOYEE_SCD2_HISTORY_SQL = "WITH " + CHANGES_CTE_SQL + """,
o AS (SELECT *, lead(changed_at) OVER (PARTITION BY employee_id ORDER BY commit_seq) AS valid_to,
             sum(CASE WHEN op IN ('I', 'U') THEN 1 ELSE 0 END) OVER (PARTITION BY employee_id
               ORDER BY commit_seq ROWS UNBOUNDED PRECEDING) AS version
      FROM c)
SELECT employee_id, CAST(version AS INTEGER) AS version, department, education,
       previous_year_rating, avg_training_score, employee_name, changed_at AS valid_from,
       valid_to, valid_to IS NULL AS is_current
FROM o WHERE op IN ('I', 'U')
"""

ORPHAN_CHANGES_SQL = "WITH " + CHANGES_CTE_SQL + """
SELECT change_id, employee_id, op, commit_seq FROM c
WHERE op IN ('U', 'D')
  AND employee_id NOT IN (SELECT employee_id FROM employee_records
                          WHERE employee_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM c i WHERE i.op = 'I' AND i.employee_id = c.employee_id
                  AND i.commit_seq < c.commit_seq)
"""


EMPLOYEE_UPSERT_MERGE_SQL = CURRENT_EMPLOYEES_SQL + "," + CHANGES_CTE_SQL + """,
d AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY employee_id
                                                 ORDER BY commit_seq DESC) = 1)
SELECT coalesce(d.employee_id, latest.employee_id) AS employee_id,
       CASE WHEN d.op IS NOT NULL THEN d.department ELSE latest.department END AS department,
       CASE WHEN d.op IS NOT NULL THEN d.education ELSE latest.education END AS education,
       CASE WHEN d.op IS NOT NULL THEN d.previous_year_rating
            ELSE latest.previous_year_rating END AS previous_year_rating,
       CASE WHEN d.op IS NOT NULL THEN d.avg_training_score
            ELSE latest.avg_training_score END AS avg_training_score,
       CASE WHEN d.op IS NOT NULL THEN d.employee_name ELSE latest.employee_name END
         AS employee_name,
       d.commit_seq AS last_commit_seq
FROM latest FULL OUTER JOIN d ON latest.employee_id = d.employee_id
WHERE coalesce(d.op, '') <> 'D'
"""

RECORD_CHANGE_RECONCILE_SQL = CURRENT_EMPLOYEES_SQL + "," + CHANGES_CTE_SQL + """,
d AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY employee_id
                                                 ORDER BY commit_seq DESC) = 1),
r AS (SELECT * FROM d WHERE op <> 'D'),
j AS (
  SELECT coalesce(l.employee_id, r.employee_id) AS employee_id,
         CASE WHEN r.employee_id IS NULL THEN 'only_records'
              WHEN l.employee_id IS NULL THEN 'only_changes' ELSE 'differs' END AS status,
         CASE WHEN l.employee_id IS NOT NULL AND r.employee_id IS NOT NULL THEN
           list_filter([
             CASE WHEN l.department IS DISTINCT FROM r.department THEN 'department' END,
             CASE WHEN l.education IS DISTINCT FROM r.education THEN 'education' END,
             CASE WHEN l.previous_year_rating IS DISTINCT FROM r.previous_year_rating
                  THEN 'previous_year_rating' END,
             CASE WHEN l.avg_training_score IS DISTINCT FROM r.avg_training_score
                  THEN 'avg_training_score' END,
             CASE WHEN l.employee_name IS DISTINCT FROM r.employee_name
                  THEN 'employee_name' END], lambda x: x IS NOT NULL)
           ELSE [] END AS differing_columns
  FROM latest l FULL OUTER JOIN r ON l.employee_id = r.employee_id)
SELECT * FROM j WHERE status <> 'differs' OR len(differing_columns) > 0
"""
