"""Quality reports over the raw employee records.

Every report is one or two aggregations. Keys that may be hot (the shared placeholder id holds
a large share of rows) are only ever aggregated with decomposable functions (count, sum, min,
max), which Spark computes partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import schemas
from tablewright.functions.columns import col, hours_between, start_of_day
from tablewright.functions.text import trim_space
from tablewright.operators.profiling import column_profile, value_frequencies
from tablewright.operators.quantiles import exact_percentiles
from tablewright.sources.tables import read_table

RECORD_COLUMNS = [c for c, _ in schemas.EXTRACT_COLUMNS] + \
    [c for c, _ in schemas.RECORD_LINEAGE_COLUMNS]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employee_records")


# ---------------------------------------------------------------------------------------------
# Duplicates

def exact_duplicate_rows(records: DataFrame) -> DataFrame:
    """Every row occurring more than once with identical values in all columns, with
    ``n_copies``. NULL equals NULL and NaN equals NaN, as in Spark grouping."""
    return (records.groupBy(*[col(c) for c in records.columns])
            .agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


def exact_duplicate_rows_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw record rows occurring more than once with identical values, with their copy counts."""
    return exact_duplicate_rows(_records(spark, tables_dir))


EXACT_DUPLICATE_ROWS_SQL = """
SELECT *, count(*) AS n_copies FROM employee_records GROUP BY ALL HAVING count(*) > 1
"""


def conflicting_duplicates(records: DataFrame, keys=("employee_id", "department")) -> DataFrame:
    """Keys whose rows disagree outside the key, naming the columns that disagree.

    Versions are distinct full rows. The first step groups by every column, so the rows of one
    hot key spread over all tasks; the second step groups by the key using only count, sum, min
    and max. A column holds two distinct values (NULL counting as one) exactly when its min and
    max differ, or when it holds both NULL and non-NULL values.
    """
    keys = list(keys)
    others = [c for c in records.columns if c not in keys]
    versions = records.groupBy(*[col(c) for c in records.columns]) \
        .agg(F.count(F.lit(1)).alias("_copies"))
    aggs = [F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")]
    for i, c in enumerate(others):
        aggs += [F.min(col(c)).alias(f"_min{i}"), F.max(col(c)).alias(f"_max{i}"),
                 F.count(col(c)).alias(f"_nn{i}")]
    per_key = versions.groupBy(*[col(k) for k in keys]).agg(*aggs).where("n_versions >= 2")
    differs = [
        F.when((F.col(f"_min{i}") != F.col(f"_max{i}"))
               | ((F.col(f"_nn{i}") > 0) & (F.col(f"_nn{i}") < F.col("n_versions"))),
               F.lit(c))
        for i, c in enumerate(others)]
    return per_key.select(*[col(k) for k in keys], "n_rows", "n_versions",
                          F.filter(F.array(*differs), lambda x: x.isNotNull())
                          .alias("differing_columns"))


def conflicting_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(employee_id, department) keys whose rows disagree, naming the columns that differ."""
    return conflicting_duplicates(_records(spark, tables_dir))


def cross_department_ids(records: DataFrame) -> DataFrame:
    """Employee ids recorded under two or more distinct (exact) department texts."""
    pairs = (records.where(F.col("employee_id").isNotNull() & F.col("department").isNotNull())
             .select("employee_id", "department").distinct())
    return (pairs.groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("n_departments"),
                 F.sort_array(F.collect_list("department")).alias("departments"))
            .where(F.col("n_departments") >= 2))


def cross_department_ids_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids recorded under more than one exact department text."""
    return cross_department_ids(_records(spark, tables_dir))


CROSS_DEPARTMENT_IDS_SQL = """
SELECT employee_id, count(DISTINCT department) AS n_departments,
       list_sort(list(DISTINCT department)) AS departments
FROM employee_records
WHERE employee_id IS NOT NULL AND department IS NOT NULL
GROUP BY employee_id HAVING count(DISTINCT department) >= 2
"""


def hot_keys(records: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` employee ids by row count with their share of all rows.

    Counting is partial before the shuffle and the ranking is a per-task top-k merged once;
    only the ``top`` rows are then numbered. The table total (NULL ids included) is a scalar
    subquery.
    """
    counts = records.groupBy("employee_id").agg(F.count(F.lit(1)).alias("n_rows"))
    total = records.agg(F.count(F.lit(1))).scalar()
    leaders = (counts.where(F.col("employee_id").isNotNull())
               .orderBy(F.col("n_rows").desc(), F.col("employee_id").asc()).limit(top))
    ordered = leaders.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("n_rows")).alias("_desc"), "employee_id", "n_rows"))).alias("_top"))
    return (ordered.select(F.posexplode("_top").alias("_pos", "_row"))
            .select((F.col("_pos") + 1).cast("int").alias("rank"), "_row.employee_id",
                    "_row.n_rows", (F.col("_row.n_rows") / total).alias("share")))


def hot_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten employee ids with the most raw rows and their share of all rows."""
    return hot_keys(_records(spark, tables_dir).select("employee_id"))


HOT_KEY_SQL = """
WITH c AS (SELECT employee_id, count(*) AS n_rows FROM employee_records
           WHERE employee_id IS NOT NULL GROUP BY employee_id),
     t AS (SELECT count(*) AS total FROM employee_records)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, employee_id) AS INTEGER) AS rank,
       employee_id, n_rows, n_rows / total AS share
FROM c, t ORDER BY n_rows DESC, employee_id LIMIT 10
"""


# ---------------------------------------------------------------------------------------------
# Profiles

NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) - count({c}) AS {c}_null" for c in RECORD_COLUMNS) + " FROM employee_records"


def column_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every raw record column: NULLs, distinct values, empty strings and NaN."""
    return column_profile(_records(spark, tables_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null, "
    f"count(DISTINCT {c}) AS n_distinct, "
    + (f"count(*) FILTER (WHERE {c} = '')" if t == "string" else "0") + " AS n_empty, "
    + (f"count(*) FILTER (WHERE isnan({c}))" if t == "double" else "0") + " AS n_nan "
    "FROM employee_records"
    for c, t in schemas.EXTRACT_COLUMNS + schemas.RECORD_LINEAGE_COLUMNS)

CATEGORICAL_COLUMNS = ["department", "region", "education", "gender", "recruitment_channel"]


def column_value_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most frequent values of each categorical record column."""
    records = _records(spark, tables_dir).select(*CATEGORICAL_COLUMNS)
    return value_frequencies(records, CATEGORICAL_COLUMNS, top=5)


COLUMN_VALUE_FREQUENCIES_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name,
        CAST(row_number() OVER (ORDER BY count(*) DESC, {c} ASC NULLS FIRST) AS INTEGER) AS rank,
        {c} AS value, count(*) AS n_rows FROM employee_records GROUP BY {c}) WHERE rank <= 5"""
    for c in CATEGORICAL_COLUMNS)

NULL_BY_FILE_COLUMNS = ["employee_id", "department", "education", "previous_year_rating", "age"]


def null_profile_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of the key columns per extract file, to find broken extracts."""
    records = _records(spark, tables_dir)
    return records.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"{c}_null") for c in NULL_BY_FILE_COLUMNS])


NULL_PROFILE_BY_SOURCE_FILE_SQL = "SELECT source_file, count(*) AS n_rows, " + ", ".join(
    f"count(*) - count({c}) AS {c}_null" for c in NULL_BY_FILE_COLUMNS) + \
    " FROM employee_records GROUP BY source_file"


# ---------------------------------------------------------------------------------------------
# Rules and lateness

LATE_LOAD_HOURS = 48.0


def _late_load():
    return hours_between(start_of_day(F.col("extract_date")), F.col("loaded_at")) > LATE_LOAD_HOURS


def quality_rule_violations(records: DataFrame) -> DataFrame:
    """One row per data-quality rule (always present) with the rows breaking it."""
    def in_range(c, lo, hi):
        return F.col(c).isNotNull() & ~F.col(c).between(lo, hi)

    def not_flag(c):
        return F.col(c).isNotNull() & ~F.col(c).isin(0, 1)

    score = F.col("avg_training_score")
    rules = [
        ("id_missing", F.col("employee_id").isNull()),
        ("department_missing", F.col("department").isNull()
         | (trim_space(F.col("department")) == "")),
        ("rating_out_of_range", in_range("previous_year_rating", 1, 5)),
        ("age_out_of_range", in_range("age", 18, 70)),
        ("score_invalid", F.isnan(score) | (score < 0) | (score > 100)),
        ("flag_not_binary", not_flag("kpis_met_80") | not_flag("awards_won")),
        ("education_blank", F.col("education").isNotNull()
         & (trim_space(F.col("education")) == "")),
        ("name_untrimmed", F.col("employee_name") != trim_space(F.col("employee_name"))),
        ("late_load", _late_load()),
    ]
    wide = records.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"r{i}")
                         for i, (_, cond) in enumerate(rules)])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"r{i}").alias("n_rows"))
        for i, (name, _) in enumerate(rules)])))


def records_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw record rows breaking each data-quality rule."""
    return quality_rule_violations(_records(spark, tables_dir))


RECORDS_QUALITY_RULES_SQL = """
SELECT * FROM (
  SELECT 'id_missing' AS rule, count(*) FILTER (WHERE employee_id IS NULL) AS n_rows
  FROM employee_records
  UNION ALL SELECT 'department_missing', count(*) FILTER (
    WHERE department IS NULL OR regexp_replace(department, '^\\s+|\\s+$', '', 'g') = '')
  FROM employee_records
  UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (
    WHERE previous_year_rating NOT BETWEEN 1 AND 5) FROM employee_records
  UNION ALL SELECT 'age_out_of_range', count(*) FILTER (WHERE age NOT BETWEEN 18 AND 70)
  FROM employee_records
  UNION ALL SELECT 'score_invalid', count(*) FILTER (
    WHERE isnan(avg_training_score) OR avg_training_score < 0 OR avg_training_score > 100)
  FROM employee_records
  UNION ALL SELECT 'flag_not_binary', count(*) FILTER (
    WHERE kpis_met_80 NOT IN (0, 1) OR awards_won NOT IN (0, 1)) FROM employee_records
  UNION ALL SELECT 'education_blank', count(*) FILTER (
    WHERE regexp_replace(education, '^\\s+|\\s+$', '', 'g') = '') FROM employee_records
  UNION ALL SELECT 'name_untrimmed', count(*) FILTER (
    WHERE employee_name <> regexp_replace(employee_name, '^\\s+|\\s+$', '', 'g'))
  FROM employee_records
  UNION ALL SELECT 'late_load', count(*) FILTER (
    WHERE loaded_at > CAST(extract_date AS TIMESTAMP) + INTERVAL 2 DAY) FROM employee_records
)
"""


def late_arrivals(records: DataFrame) -> DataFrame:
    """Per extract file: rows, rows loaded more than two days after their extract date, and
    the largest delay in hours."""
    delay = hours_between(start_of_day(F.col("extract_date")), F.col("loaded_at"))
    return (records.select("source_file", delay.alias("_delay"))
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(F.col("_delay") > LATE_LOAD_HOURS).alias("n_late"),
                 F.max("_delay").alias("max_delay_hours")))


def late_arrivals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract file: rows, rows loaded late, and the worst delay."""
    return late_arrivals(_records(spark, tables_dir))


LATE_ARRIVALS_SQL = """
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at > CAST(extract_date AS TIMESTAMP) + INTERVAL 2 DAY)
         AS n_late,
       max(epoch_us(loaded_at) - epoch_us(CAST(extract_date AS TIMESTAMP))) / 3600000000.0
         AS max_delay_hours
FROM employee_records GROUP BY source_file
"""

EXTRACT_SPAN = ("2025-01-01", "2026-06-30")


def missing_dates(records: DataFrame, first: str = EXTRACT_SPAN[0],
                  last: str = EXTRACT_SPAN[1]) -> DataFrame:
    """Calendar dates in ``[first, last]`` on which no record has that ``extract_date``.

    The calendar is generated by Spark and is as long as the span; the records side is reduced
    to its distinct dates before the anti-join.
    """
    spark = records.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(first)), F.to_date(F.lit(last)), F.expr("INTERVAL 1 DAY")))
        .alias("extract_date"))
    seen = (records.select("extract_date")
            .where(F.col("extract_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))
            .distinct())
    return calendar.join(seen, "extract_date", "left_anti")


def missing_extract_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days of the extract span on which no record arrived."""
    return missing_dates(_records(spark, tables_dir))


MISSING_EXTRACT_DATES_SQL = """
SELECT CAST(d AS DATE) AS extract_date
FROM range(DATE '2025-01-01', DATE '2026-07-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT extract_date FROM employee_records
                              WHERE extract_date IS NOT NULL)
"""


CONFLICTING_DUPLICATES_SQL = "SELECT employee_id, department, count(*) AS n_rows, " \
    "count(DISTINCT (" + ", ".join(RECORD_COLUMNS) + ")) AS n_versions, list_filter([" + \
    ", ".join(f"CASE WHEN count(DISTINCT {c}) + CAST(count(*) > count({c}) AS INTEGER) > 1 "
              f"THEN '{c}' END" for c in RECORD_COLUMNS
              if c not in ("employee_id", "department")) + \
    "], lambda x: x IS NOT NULL) AS differing_columns FROM employee_records " \
    "GROUP BY employee_id, department HAVING count(DISTINCT (" + ", ".join(RECORD_COLUMNS) + \
    ")) >= 2"


def extract_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract date: rows, and the exact median and 95th percentile of load delay in hours
    (nearest rank), to watch the landing schedule. Late-loaded rows show in the tail."""
    records = _records(spark, tables_dir).select(
        "extract_date",
        hours_between(start_of_day(F.col("extract_date")), F.col("loaded_at")).alias("delay"))
    exact = exact_percentiles(records, "extract_date", "delay",
                              {"p50_delay_hours": (1, 2), "p95_delay_hours": (19, 20)})
    return exact.select("extract_date", F.col("n_values").alias("n_rows"), "p50_delay_hours",
                        "p95_delay_hours")


EXTRACT_FRESHNESS_SQL = """
WITH d AS (SELECT extract_date,
                  (epoch_us(loaded_at) - epoch_us(CAST(extract_date AS TIMESTAMP)))
                    / 3600000000.0 AS delay
           FROM employee_records),
r AS (SELECT extract_date, delay, count(*) OVER (PARTITION BY extract_date) AS n,
             row_number() OVER (PARTITION BY extract_date ORDER BY delay) AS k
      FROM d)
SELECT extract_date, max(n) AS n_rows,
       min(delay) FILTER (WHERE k * 2 >= n) AS p50_delay_hours,
       min(delay) FILTER (WHERE k * 20 >= n * 19) AS p95_delay_hours
FROM r GROUP BY extract_date
"""
