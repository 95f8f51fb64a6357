"""Department analytics over current employees and over all record rows.

The current-employee population is each numbered employee's most recent extract row. It is
computed with a grouped ``max`` over a struct (partial aggregation, no window), and the
department is then mapped to its canonical name through a broadcast of the size-checked
department reference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright import schemas
from tablewright.functions.columns import month_text, stable_mean
from tablewright.operators.cleaning import dedup_by_key, fill_nulls, latest_per_key
from tablewright.operators.quantiles import exact_percentiles
from tablewright.operators.sequences import ordered_scan
from tablewright.operators.reference import bounded_broadcast, canonical_or, join_canonical
from tablewright.session import new_work_dir
from tablewright.sources.parquet import read_stage, replace_stage
from tablewright.sources.tables import read_table

UNASSIGNED = schemas.UNASSIGNED_DEPARTMENT


def _records(spark, tables_dir):
    return read_table(spark, tables_dir, "employee_records")


def _departments(spark, tables_dir):
    return read_table(spark, tables_dir, "departments")


def numbered(records: DataFrame) -> DataFrame:
    """Rows of real, numbered employees: no NULL id and not the shared placeholder id."""
    return records.where(F.col("employee_id").isNotNull()
                         & (F.col("employee_id") != schemas.PLACEHOLDER_EMPLOYEE_ID))


def latest_records(records: DataFrame) -> DataFrame:
    """Each numbered employee's most recent row (latest extract_date, then loaded_at)."""
    return latest_per_key(numbered(records), ["employee_id"], ["extract_date", "loaded_at"])


def latest_record_per_employee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each numbered employee: their most recent extract row."""
    return latest_records(_records(spark, tables_dir))


def with_department(df: DataFrame, departments: DataFrame, unmatched: str | None = UNASSIGNED) \
        -> DataFrame:
    """Replace ``department`` by its canonical name; NULL or unmatched becomes ``unmatched``."""
    mapped = join_canonical(df, departments)
    out = canonical_or(unmatched) if unmatched is not None else F.col("canonical")
    return mapped.withColumn("department", out).drop("canonical", "canonical_dept_id")


def current_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees with canonical departments ('unassigned' when unknown)."""
    return with_department(latest_records(_records(spark, tables_dir)),
                           _departments(spark, tables_dir))


def _clean_score():
    s = F.col("avg_training_score")
    return F.when(~F.isnan(s), s)


# ---------------------------------------------------------------------------------------------
# Department reference check and canonical clean

def department_reference_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw department spelling with its row count and canonical department."""
    counts = (_records(spark, tables_dir).groupBy("department")
              .agg(F.count(F.lit(1)).alias("n_rows")))
    mapped = join_canonical(counts, _departments(spark, tables_dir))
    return mapped.select(F.col("department").alias("raw_department"), "n_rows", "canonical")


def clean_with_canonical_departments(spark: SparkSession, tables_dir: str,
                                     clean_path: str | None = None,
                                     quarantine_path: str | None = None) -> DataFrame:
    """The clean job with departments mapped to canonical names first.

    Rows whose department is missing or unknown are written to a quarantine stage; the rest
    are filled and deduplicated on (employee_id, canonical department) and published.
    """
    records = _records(spark, tables_dir)
    mapped = join_canonical(records, _departments(spark, tables_dir))
    quarantine_path = quarantine_path or new_work_dir(spark, "department-quarantine")
    clean_path = clean_path or new_work_dir(spark, "canonical-clean-stage")
    replace_stage(mapped.where(F.col("canonical").isNull()).drop("canonical", "canonical_dept_id"),
                  quarantine_path)
    matched = (mapped.where(F.col("canonical").isNotNull())
               .withColumn("department", F.col("canonical"))
               .select(*records.columns))
    clean = dedup_by_key(fill_nulls(matched, schemas.EMPLOYEE_FILLS), schemas.DEDUP_KEYS)
    replace_stage(clean, clean_path)
    return read_stage(spark, clean_path)


# ---------------------------------------------------------------------------------------------
# Summaries of current employees

def department_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per canonical department: headcount, mean score, KPI rate, mean rating and awards of
    current employees."""
    pop = current_employees(spark, tables_dir)
    rating = F.col("previous_year_rating")
    kpi = F.col("kpis_met_80")
    return pop.groupBy("department").agg(
        F.count(F.lit(1)).alias("headcount"),
        stable_mean(_clean_score()).alias("avg_training_score"),
        F.avg(F.when(kpi.isin(0, 1), kpi)).alias("kpi_rate"),
        F.avg(F.when(rating.between(1, 5), rating)).alias("avg_rating"),
        F.count_if(F.col("awards_won") == 1).alias("n_awards"))


RATING_BUCKETS = ["r1", "r2", "r3", "r4", "r5", "rating_null", "rating_other"]


def rating_distribution_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees per department and previous-year rating, one column per rating."""
    pop = current_employees(spark, tables_dir)
    rating = F.col("previous_year_rating")
    bucket = (F.when(rating.isNull(), "rating_null")
              .when(rating.between(1, 5), F.concat(F.lit("r"), rating.cast("string")))
              .otherwise("rating_other"))
    pivoted = (pop.select("department", bucket.alias("bucket"))
               .groupBy("department").pivot("bucket", RATING_BUCKETS).count())
    return pivoted.select("department", *[F.coalesce(F.col(b), F.lit(0)).cast("long").alias(b)
                                          for b in RATING_BUCKETS])


def region_department_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount and mean score by (region, department), region subtotals and a grand total."""
    pop = current_employees(spark, tables_dir)
    rolled = pop.rollup("region", "department").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("headcount"),
        stable_mean(_clean_score()).alias("avg_training_score"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "region", "department", "headcount",
                         "avg_training_score")


def training_score_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile of current employees' scores per canonical department."""
    pop = current_employees(spark, tables_dir)
    scores = pop.select("department", _clean_score().alias("score")).where("score IS NOT NULL")
    exact = exact_percentiles(scores, "department", "score", {"p50": (1, 2), "p90": (9, 10)})
    return exact.select("department", F.col("n_values").alias("n_scores"), "p50", "p90")


def top_scorers_per_department(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` current employees by training score in each department.

    The ``row_number`` limit is applied before and after the shuffle, so each department's
    candidates are cut to ``top`` per task before they meet.
    """
    pop = current_employees(spark, tables_dir)
    scored = pop.select("department", "employee_id", _clean_score().alias("avg_training_score")) \
        .where("avg_training_score IS NOT NULL")
    w = Window.partitionBy("department").orderBy(F.col("avg_training_score").desc(),
                                                 F.col("employee_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("department", "rank", "employee_id", "avg_training_score"))


def division_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headcount, departments and mean score of current employees per division."""
    pop = current_employees(spark, tables_dir)
    # Departments that share a name count as the one of smallest dept_id, as in the mapping.
    divisions = bounded_broadcast(
        _departments(spark, tables_dir).groupBy(F.col("dept_name").alias("department"))
        .agg(F.min_by("division", "dept_id").alias("division")))
    joined = pop.join(divisions, "department", "left")
    division = F.when(F.col("department") == UNASSIGNED, F.lit(UNASSIGNED)) \
        .otherwise(F.col("division"))
    return (joined.select(division.alias("division"), "department",
                          _clean_score().alias("score"))
            .groupBy("division").agg(F.count(F.lit(1)).alias("headcount"),
                                     F.count_distinct("department").alias("n_departments"),
                                     stable_mean(F.col("score")).alias("avg_training_score")))


# ---------------------------------------------------------------------------------------------
# Trends and sequences over all record rows

def department_headcount_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct numbered employees per month and canonical department."""
    rows = numbered(_records(spark, tables_dir)).select("employee_id", "department",
                                                        "extract_date")
    mapped = with_department(rows, _departments(spark, tables_dir))
    return (mapped.select(month_text(F.col("extract_date")).alias("month"), "department",
                          "employee_id")
            .groupBy("month", "department")
            .agg(F.count_distinct("employee_id").alias("employees")))


def rating_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee: number of valid ratings, first and last rating, rises and falls.

    Exact copies count once. Each row's previous rating comes from a skew-safe ordered scan
    (an employee with a huge history is split across tasks), and the per-employee summary is
    a partial aggregation.
    """
    rows = (numbered(_records(spark, tables_dir)).distinct()
            .where(F.col("previous_year_rating").between(1, 5))
            .select("employee_id", "extract_date", "loaded_at",
                    F.col("previous_year_rating").alias("rating")))
    order = [F.col("extract_date"), F.col("loaded_at"), F.col("rating")]
    scanned = ordered_scan(rows, "employee_id", order, previous=["rating"])
    stepped = scanned.select("*", F.signum(F.col("rating") - F.col("prev_rating")).alias("_step"))
    position = F.struct("extract_date", "loaded_at", "rating")
    return stepped.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.min_by("rating", position).alias("first_rating"),
        F.max_by("rating", position).alias("last_rating"),
        F.count_if(F.col("_step") > 0).alias("n_up"),
        F.count_if(F.col("_step") < 0).alias("n_down"))


def _canonical_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct rows of numbered employees whose department maps to a canonical name."""
    rows = numbered(_records(spark, tables_dir)).distinct()
    return (with_department(rows, _departments(spark, tables_dir), unmatched=None)
            .where(F.col("department").isNotNull())
            .select("employee_id", "department", "extract_date", "loaded_at"))


def _extract_order() -> list:
    """Order of an employee's rows: extract date, load time, canonical department."""
    return [F.col("extract_date"), F.col("loaded_at"), F.col("department")]


def transfer_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between canonical departments across an employee's successive extracts.

    Each row's previous department comes from a skew-safe ordered scan per employee.
    """
    scanned = ordered_scan(_canonical_rows(spark, tables_dir), "employee_id", _extract_order(),
                           previous=["department"])
    moves = scanned.where(F.col("prev_department").isNotNull()
                          & (F.col("prev_department") != F.col("department")))
    return (moves.groupBy(F.col("prev_department").alias("from_department"),
                          F.col("department").alias("to_department"))
            .agg(F.count(F.lit(1)).alias("n_moves")))


def department_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee's department spells from the extracts alone.

    Rows are ordered as for the transfer matrix (extract date, load time, canonical
    department; exact copies once); consecutive rows in the same canonical department form one
    spell. ``valid_to`` is the extract date that starts the next spell (NULL for the current
    one). An employee has one spell more than the moves the transfer matrix counts for them.

    A first ordered scan marks the rows that start a spell and numbers every row; a second one,
    over the spell starts only, numbers the spells and finds each one's successor. Both scans
    split a long history across tasks.
    """
    scanned = ordered_scan(_canonical_rows(spark, tables_dir), "employee_id", _extract_order(),
                           previous=["department"], running={"_row": F.lit(1)})
    starts = scanned.where(F.col("prev_department").isNull()
                           | (F.col("prev_department") != F.col("department")))
    totals = scanned.groupBy("employee_id").agg(F.count(F.lit(1)).alias("_rows"))
    spells = ordered_scan(starts.select("employee_id", "department", "extract_date",
                                        "loaded_at", "_row"),
                          "employee_id", _extract_order(), following=["extract_date", "_row"],
                          running={"spell": F.lit(1)})
    return spells.join(totals, "employee_id").select(
        "employee_id", F.col("spell").cast("int").alias("spell"),
        "department", F.col("extract_date").alias("valid_from"),
        F.col("next_extract_date").alias("valid_to"),
        (F.coalesce(F.col("next__row"), F.col("_rows") + 1) - F.col("_row")).alias("n_extracts"),
        F.col("next_extract_date").isNull().alias("is_current"))


def inactive_department_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record rows naming a department the reference marks inactive, per month."""
    departments = _departments(spark, tables_dir)
    rows = _records(spark, tables_dir).select("employee_id", "department", "extract_date")
    mapped = join_canonical(rows, departments)
    inactive = bounded_broadcast(departments.where(~F.col("active"))
                                 .select(F.col("dept_id").alias("canonical_dept_id")))
    hit = mapped.join(inactive, "canonical_dept_id", "left_semi")
    return (hit.select(F.col("canonical").alias("department"),
                       month_text(F.col("extract_date")).alias("month"), "employee_id")
            .groupBy("department", "month")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("employee_id").alias("n_employees")))


def employee_extract_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per employee: first and last extract seen, rows, extracts and departments."""
    rows = numbered(_records(spark, tables_dir))
    return rows.groupBy("employee_id").agg(
        F.min("extract_date").alias("first_seen"),
        F.max("extract_date").alias("last_seen"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("extract_date").alias("n_extracts"),
        F.count_distinct("department").alias("n_departments"))


EMPLOYEE_EXTRACT_COVERAGE_SQL = """
SELECT employee_id, min(extract_date) AS first_seen, max(extract_date) AS last_seen,
       count(*) AS n_rows, count(DISTINCT extract_date) AS n_extracts,
       count(DISTINCT department) AS n_departments
FROM employee_records WHERE employee_id IS NOT NULL AND employee_id <> 9999999
GROUP BY employee_id
"""


# ---------------------------------------------------------------------------------------------
# Approximate aggregates over all record rows

def training_score_quantiles_approx(spark: SparkSession, tables_dir: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of scores per canonical department.

    ``percentile_approx`` keeps a mergeable summary per department with rank error at most
    ``n / accuracy``, and always returns a value present in the data.
    """
    rows = _records(spark, tables_dir).select("department", "avg_training_score")
    mapped = with_department(rows, _departments(spark, tables_dir))
    scores = mapped.select("department", _clean_score().alias("score")) \
        .where("score IS NOT NULL")
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return (scores.groupBy("department")
            .agg(F.count(F.lit(1)).alias("n_scores"), q.alias("_q"))
            .select("department", "n_scores", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90")))


def distinct_employees_approx(spark: SparkSession, tables_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct employee ids per canonical department.

    An HLL sketch per department (``lg_k`` 14: about 0.8% standard error) is merged across
    tasks; while a sketch holds few ids it stores them as a list, so small counts are exact.
    """
    rows = _records(spark, tables_dir).select("employee_id", "department") \
        .where(F.col("employee_id").isNotNull())
    mapped = with_department(rows, _departments(spark, tables_dir))
    return (mapped.groupBy("department")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", lg_k))
                 .alias("approx_employees")))


# ---------------------------------------------------------------------------------------------
# DuckDB reference SQL. CURRENT_EMPLOYEES_SQL is the population shared by the department
# summaries: the latest row per numbered employee (remaining ties broken by the largest other
# columns), with the department mapped through trimmed, case-folded names and aliases.

CANONICAL_LOOKUP_SQL = """
spellings AS (
  SELECT dept_id, dept_name, unnest(list_prepend(dept_name, aliases)) AS spelling
  FROM departments),
lookup AS (
  SELECT lower(upper(regexp_replace(spelling, '^\\s+|\\s+$', '', 'g'))) AS match_key,
         arg_min(dept_name, dept_id) AS canonical
  FROM spellings GROUP BY 1)
"""

CURRENT_EMPLOYEES_SQL = "WITH " + CANONICAL_LOOKUP_SQL + """,
latest AS (
  SELECT * FROM employee_records
  WHERE employee_id IS NOT NULL AND employee_id <> 9999999
  QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extract_date DESC,
    loaded_at DESC, department DESC NULLS LAST, region DESC NULLS LAST,
    education DESC NULLS LAST, gender DESC NULLS LAST, recruitment_channel DESC NULLS LAST,
    no_of_trainings DESC NULLS LAST, age DESC NULLS LAST, previous_year_rating DESC NULLS LAST,
    length_of_service DESC NULLS LAST, kpis_met_80 DESC NULLS LAST, awards_won DESC NULLS LAST,
    avg_training_score DESC NULLS LAST, employee_name DESC NULLS LAST,
    remarks DESC NULLS LAST, source_file DESC NULLS LAST) = 1),
pop AS (
  SELECT latest.* REPLACE (coalesce(lookup.canonical, 'unassigned') AS department),
         CASE WHEN NOT isnan(avg_training_score) THEN avg_training_score END AS score
  FROM latest LEFT JOIN lookup
    ON lower(upper(regexp_replace(latest.department, '^\\s+|\\s+$', '', 'g')))
       = lookup.match_key)
"""

DEPARTMENT_REFERENCE_CHECK_SQL = "WITH " + CANONICAL_LOOKUP_SQL + """
SELECT department AS raw_department, count(*) AS n_rows, any_value(canonical) AS canonical
FROM employee_records LEFT JOIN lookup
  ON lower(upper(regexp_replace(department, '^\\s+|\\s+$', '', 'g'))) = lookup.match_key
GROUP BY department
"""

DEPARTMENT_SUMMARY_SQL = CURRENT_EMPLOYEES_SQL + """
SELECT department, count(*) AS headcount, round(avg(score), 10) AS avg_training_score,
       avg(CASE WHEN kpis_met_80 IN (0, 1) THEN kpis_met_80 END) AS kpi_rate,
       avg(CASE WHEN previous_year_rating BETWEEN 1 AND 5 THEN previous_year_rating END)
         AS avg_rating,
       count(*) FILTER (WHERE awards_won = 1) AS n_awards
FROM pop GROUP BY department
"""

RATING_DISTRIBUTION_PIVOT_SQL = CURRENT_EMPLOYEES_SQL + """
SELECT department,
       count(*) FILTER (WHERE previous_year_rating = 1) AS r1,
       count(*) FILTER (WHERE previous_year_rating = 2) AS r2,
       count(*) FILTER (WHERE previous_year_rating = 3) AS r3,
       count(*) FILTER (WHERE previous_year_rating = 4) AS r4,
       count(*) FILTER (WHERE previous_year_rating = 5) AS r5,
       count(*) FILTER (WHERE previous_year_rating IS NULL) AS rating_null,
       count(*) FILTER (WHERE previous_year_rating NOT BETWEEN 1 AND 5) AS rating_other
FROM pop GROUP BY department
"""

REGION_DEPARTMENT_ROLLUP_SQL = CURRENT_EMPLOYEES_SQL + """
SELECT CAST(CASE grouping(region, department) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER)
         AS level,
       region, department, count(*) AS headcount,
       round(avg(score), 10) AS avg_training_score
FROM pop GROUP BY ROLLUP (region, department)
"""

TRAINING_SCORE_PERCENTILES_SQL = CURRENT_EMPLOYEES_SQL + """
SELECT department, count(score) AS n_scores,
       quantile_disc(score, 0.5) AS p50, quantile_disc(score, 0.9) AS p90
FROM pop WHERE score IS NOT NULL GROUP BY department
"""

TOP_SCORERS_SQL = CURRENT_EMPLOYEES_SQL + """
SELECT * FROM (
  SELECT department,
         CAST(row_number() OVER (PARTITION BY department ORDER BY score DESC, employee_id)
              AS INTEGER) AS rank,
         employee_id, score AS avg_training_score
  FROM pop WHERE score IS NOT NULL) WHERE rank <= 10
"""

DIVISION_SUMMARY_SQL = CURRENT_EMPLOYEES_SQL + """
SELECT CASE WHEN pop.department = 'unassigned' THEN 'unassigned' ELSE d.division END
         AS division,
       count(*) AS headcount, count(DISTINCT pop.department) AS n_departments,
       round(avg(score), 10) AS avg_training_score
FROM pop LEFT JOIN departments d ON d.dept_name = pop.department
GROUP BY 1
"""

DEPARTMENT_HEADCOUNT_TREND_SQL = "WITH " + CANONICAL_LOOKUP_SQL + """
SELECT strftime(extract_date, '%Y-%m') AS month,
       coalesce(lookup.canonical, 'unassigned') AS department,
       count(DISTINCT employee_id) AS employees
FROM employee_records LEFT JOIN lookup
  ON lower(upper(regexp_replace(department, '^\\s+|\\s+$', '', 'g'))) = lookup.match_key
WHERE employee_id IS NOT NULL AND employee_id <> 9999999
GROUP BY 1, 2
"""

INACTIVE_DEPARTMENT_USAGE_SQL = "WITH " + CANONICAL_LOOKUP_SQL + """
SELECT lookup.canonical AS department, strftime(extract_date, '%Y-%m') AS month,
       count(*) AS n_rows, count(DISTINCT employee_id) AS n_employees
FROM employee_records JOIN lookup
  ON lower(upper(regexp_replace(department, '^\\s+|\\s+$', '', 'g'))) = lookup.match_key
JOIN departments d ON d.dept_name = lookup.canonical AND NOT d.active
GROUP BY 1, 2
"""

RATING_MOVEMENTS_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM employee_records
  WHERE employee_id IS NOT NULL AND employee_id <> 9999999
    AND previous_year_rating BETWEEN 1 AND 5),
s AS (
  SELECT employee_id, previous_year_rating AS rating,
         row_number() OVER w AS pos,
         sign(previous_year_rating - lag(previous_year_rating) OVER w) AS step
  FROM r WINDOW w AS (PARTITION BY employee_id
                      ORDER BY extract_date, loaded_at, previous_year_rating))
SELECT employee_id, count(*) AS n_ratings, arg_min(rating, pos) AS first_rating,
       arg_max(rating, pos) AS last_rating,
       count(*) FILTER (WHERE step > 0) AS n_up, count(*) FILTER (WHERE step < 0) AS n_down
FROM s GROUP BY employee_id
"""

TRANSFER_MATRIX_SQL = "WITH " + CANONICAL_LOOKUP_SQL + """,
r AS (
  SELECT DISTINCT e.*, lookup.canonical FROM employee_records e JOIN lookup
    ON lower(upper(regexp_replace(e.department, '^\\s+|\\s+$', '', 'g'))) = lookup.match_key
  WHERE employee_id IS NOT NULL AND employee_id <> 9999999),
m AS (
  SELECT lag(canonical) OVER (PARTITION BY employee_id
           ORDER BY extract_date, loaded_at, canonical) AS from_department,
         canonical AS to_department
  FROM r)
SELECT from_department, to_department, count(*) AS n_moves FROM m
WHERE from_department IS NOT NULL AND from_department <> to_department GROUP BY 1, 2
"""

DEPARTMENT_HISTORY_SQL = "WITH " + CANONICAL_LOOKUP_SQL + """,
r AS (
  SELECT DISTINCT e.*, lookup.canonical FROM employee_records e JOIN lookup
    ON lower(upper(regexp_replace(e.department, '^\\s+|\\s+$', '', 'g'))) = lookup.match_key
  WHERE employee_id IS NOT NULL AND employee_id <> 9999999),
o AS (
  SELECT employee_id, canonical, extract_date,
         lag(canonical) OVER w AS prev, row_number() OVER w AS pos
  FROM r WINDOW w AS (PARTITION BY employee_id ORDER BY extract_date, loaded_at, canonical)),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev <> canonical THEN 1 ELSE 0 END)
              OVER (PARTITION BY employee_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS spell
  FROM o),
g AS (
  SELECT employee_id, spell, canonical AS department, min(extract_date) AS valid_from,
         count(*) AS n_extracts
  FROM s GROUP BY employee_id, spell, canonical)
SELECT employee_id, CAST(spell AS INTEGER) AS spell, department, valid_from,
       lead(valid_from) OVER (PARTITION BY employee_id ORDER BY spell) AS valid_to, n_extracts,
       lead(valid_from) OVER (PARTITION BY employee_id ORDER BY spell) IS NULL AS is_current
FROM g
"""
