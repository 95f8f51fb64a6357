"""Reports over the HR event stream (training, reviews, transfers, leave, hires and exits).

Events are delivered at least once; a redelivered event repeats its row exactly, so projecting
the needed columns (always including ``event_id``) and taking distinct rows removes the copies
with a hash aggregation before any other work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright import schemas
from tablewright.functions.columns import hours_between, month_text, stable_mean
from tablewright.functions.json import number_member, parse_object, string_member
from tablewright.operators.sequences import ordered_scan
from tablewright.plans.workforce import (CANONICAL_LOOKUP_SQL, CURRENT_EMPLOYEES_SQL,
                                         current_employees, department_headcount_trend,
                                         with_department)
from tablewright.sources.tables import read_table
from tablewright.streaming.events import consumer_view


def _events(spark, tables_dir):
    return read_table(spark, tables_dir, "employee_events")


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """One row per event_id with the chosen columns; event_type is lower-cased."""
    cols = ["event_id"] + [c for c in columns if c != "event_id"]
    out = events.select(*cols)
    if "event_type" in cols:
        out = out.withColumn("event_type", F.lower("event_type"))
    return out.distinct()


def by_employees(events: DataFrame) -> DataFrame:
    """Events of identified employees: no NULL id and not the integration service account."""
    return events.where(F.col("employee_id").isNotNull()
                        & (F.col("employee_id") != schemas.SERVICE_ACCOUNT_ID))


# ---------------------------------------------------------------------------------------------
# Delivery quality

def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer: rows, distinct events, events delivered more than once, extra copies."""
    per_event = (_events(spark, tables_dir).groupBy("producer", "event_id")
                 .agg(F.count(F.lit(1)).alias("_copies")))
    return (per_event.groupBy("producer")
            .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("_copies") > 1).alias("n_redelivered"))
            .withColumn("extra_copies", F.col("n_rows") - F.col("n_events")))


DUPLICATE_EVENT_SQL = """
SELECT producer, count(*) AS n_rows, count(DISTINCT event_id) AS n_events,
       (SELECT count(*) FROM (SELECT event_id FROM employee_events e2
          WHERE e2.producer = e.producer GROUP BY event_id HAVING count(*) > 1)) AS n_redelivered,
       count(*) - count(DISTINCT event_id) AS extra_copies
FROM employee_events e GROUP BY producer
"""

LATE_EVENT_HOURS = 1.0


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer and event day: events, events over an hour late, worst lateness."""
    ev = distinct_events(_events(spark, tables_dir), "producer", "event_time", "received_at")
    late = hours_between(F.col("event_time"), F.col("received_at"))
    return (ev.select("producer", F.to_date("event_time").alias("event_day"), late.alias("_late"))
            .groupBy("producer", "event_day")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.count_if(F.col("_late") > LATE_EVENT_HOURS).alias("n_late"),
                 F.max("_late").alias("max_lateness_hours")))


LATE_EVENT_SQL = """
WITH e AS (SELECT DISTINCT event_id, producer, event_time, received_at FROM employee_events)
SELECT producer, CAST(event_time AS DATE) AS event_day, count(*) AS n_events,
       count(*) FILTER (WHERE received_at - event_time > INTERVAL 1 HOUR) AS n_late,
       max(epoch_us(received_at) - epoch_us(event_time)) / 3600000000.0 AS max_lateness_hours
FROM e GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------------
# Payloads

def parse_payloads(events: DataFrame) -> DataFrame:
    """Typed payload fields per event; ``parse_ok`` flags a valid JSON object."""
    ev = distinct_events(events, "payload").where(F.col("payload").isNotNull())
    obj = parse_object(F.col("payload"))
    return ev.select("event_id", obj.alias("_obj")).select(
        "event_id", F.col("_obj").isNotNull().alias("parse_ok"),
        string_member(F.col("_obj"), "course").alias("course"),
        number_member(F.col("_obj"), "hours").alias("hours"),
        string_member(F.col("_obj"), "channel").alias("channel"),
        string_member(F.col("_obj"), "note").alias("note"))


def event_payload_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payload members of each distinct event, flagging payloads that are not JSON
    objects."""
    return parse_payloads(_events(spark, tables_dir))


def training_completion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per course: employees who started it, who completed it, and the completion rate."""
    ev = by_employees(distinct_events(_events(spark, tables_dir), "employee_id", "event_type",
                                      "payload"))
    ev = ev.where(F.col("event_type").isin("training_started", "training_completed"))
    course = string_member(parse_object(F.col("payload")), "course")
    per_employee = (ev.select(course.alias("course"), "event_type", "employee_id")
                    .where(F.col("course").isNotNull()).distinct())
    return (per_employee.groupBy("course")
            .agg(F.count_if(F.col("event_type") == "training_started").alias("n_started"),
                 F.count_if(F.col("event_type") == "training_completed").alias("n_completed"))
            .withColumn("completion_rate",
                        F.when(F.col("n_started") > 0,
                               F.col("n_completed") / F.col("n_started"))))


# ---------------------------------------------------------------------------------------------
# Workforce movements

def monthly_hires_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct employees hired and leaving per month and department, and the net change."""
    ev = by_employees(distinct_events(_events(spark, tables_dir), "employee_id", "event_type",
                                      "event_time", "department"))
    moves = (ev.where(F.col("event_type").isin("hire", "exit"))
             .select(month_text(F.col("event_time")).alias("month"), "department", "event_type",
                     "employee_id").distinct())
    return (moves.groupBy("month", "department")
            .agg(F.count_if(F.col("event_type") == "hire").alias("hires"),
                 F.count_if(F.col("event_type") == "exit").alias("exits"))
            .withColumn("net", F.col("hires") - F.col("exits")))


MONTHLY_HIRES_EXITS_SQL = """
WITH e AS (SELECT DISTINCT event_id, employee_id, lower(event_type) AS t, event_time, department
           FROM employee_events WHERE employee_id IS NOT NULL AND employee_id <> 1000001)
SELECT strftime(event_time, '%Y-%m') AS month, department,
       count(DISTINCT employee_id) FILTER (WHERE t = 'hire') AS hires,
       count(DISTINCT employee_id) FILTER (WHERE t = 'exit') AS exits,
       count(DISTINCT employee_id) FILTER (WHERE t = 'hire')
         - count(DISTINCT employee_id) FILTER (WHERE t = 'exit') AS net
FROM e WHERE t IN ('hire', 'exit') GROUP BY 1, 2
"""


def leave_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair leave starts and ends into periods per employee, open periods included.

    After any start the employee is on leave and after any end they are not, so a start opens
    a period exactly when the previous leave event is not a start, and an end closes one
    exactly when the previous event is a start. Opening starts and closing ends then
    alternate, so each period's end is simply the next of those events. Both steps are
    skew-safe ordered scans per employee.
    """
    ev = by_employees(distinct_events(_events(spark, tables_dir), "employee_id", "event_type",
                                      "event_time"))
    ev = ev.where(F.col("event_type").isin("leave_started", "leave_ended"))
    scanned = ordered_scan(ev, "employee_id", [F.col("event_time"), F.col("event_id")],
                           previous=["event_type"])
    is_start = F.col("event_type") == "leave_started"
    prev = F.col("prev_event_type")
    edges = scanned.select(
        "employee_id", "event_time", "event_id",
        (is_start & (prev.isNull() | (prev != "leave_started"))).alias("opens"),
        (~is_start & (prev == "leave_started")).alias("_closes"))
    edges = edges.where(F.col("opens") | F.coalesce(F.col("_closes"), F.lit(False)))
    following = ordered_scan(edges.drop("_closes"), "employee_id",
                             [F.col("event_time").desc(), F.col("event_id").desc()],
                             previous=["event_time", "opens"])
    periods = following.where("opens").select(
        "employee_id", F.col("event_time").alias("leave_start"),
        F.when(~F.col("prev_opens"), F.col("prev_event_time")).alias("leave_end"))
    return periods.select("employee_id", "leave_start", "leave_end",
                          hours_between(F.col("leave_start"), F.col("leave_end"))
                          .alias("duration_hours"))


def events_unknown_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee ids seen in events but in neither the records nor the change feed."""
    ev = by_employees(distinct_events(_events(spark, tables_dir), "employee_id", "event_time"))
    known = (read_table(spark, tables_dir, "employee_records").select("employee_id")
             .unionByName(read_table(spark, tables_dir, "employee_changes").select("employee_id"))
             .where(F.col("employee_id").isNotNull()).distinct())
    return (ev.join(known, "employee_id", "left_anti")
            .groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("n_events"),
                 F.min("event_time").alias("first_event_time"),
                 F.max("event_time").alias("last_event_time")))


EVENTS_UNKNOWN_EMPLOYEES_SQL = """
WITH e AS (SELECT DISTINCT event_id, employee_id, event_time FROM employee_events
           WHERE employee_id IS NOT NULL AND employee_id <> 1000001)
SELECT employee_id, count(*) AS n_events, min(event_time) AS first_event_time,
       max(event_time) AS last_event_time
FROM e
WHERE employee_id NOT IN (SELECT employee_id FROM employee_records
                          WHERE employee_id IS NOT NULL)
  AND employee_id NOT IN (SELECT employee_id FROM employee_changes)
GROUP BY employee_id
"""


def frequent_event_employees(spark: SparkSession, tables_dir: str,
                             min_share: float = 0.01) -> DataFrame:
    """Employee ids carrying at least ``min_share`` of all distinct events.

    Counts are exact (a partial aggregation per employee after removing redeliveries), which
    meets any approximate-count guarantee; the total is a scalar subquery.
    """
    ev = distinct_events(_events(spark, tables_dir), "employee_id")
    total = ev.agg(F.count(F.lit(1))).scalar()
    counts = (ev.where(F.col("employee_id").isNotNull()).groupBy("employee_id")
              .agg(F.count(F.lit(1)).alias("approx_events")))
    return counts.where(F.col("approx_events") >= F.lit(min_share) * total)


FREQUENT_EVENT_EMPLOYEES_SQL = """
WITH e AS (SELECT DISTINCT event_id, employee_id FROM employee_events)
SELECT employee_id, count(*) AS approx_events FROM e WHERE employee_id IS NOT NULL
GROUP BY employee_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM e)
"""


def employee_training_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current employees with their completed trainings: count, mean score, last completion."""
    pop = current_employees(spark, tables_dir).select("employee_id", "department")
    done = (distinct_events(_events(spark, tables_dir), "employee_id", "event_type",
                            "event_time", "score")
            .where(F.col("event_type") == "training_completed")
            .groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("n_completed"),
                 stable_mean(F.col("score")).alias("avg_event_score"),
                 F.max("event_time").alias("last_completed_at")))
    return (pop.join(done, "employee_id", "left")
            .select("employee_id", "department",
                    F.coalesce(F.col("n_completed"), F.lit(0)).cast("long").alias("n_completed"),
                    "avg_event_score", "last_completed_at"))


def hr_event_consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event consumer's view of the whole event table, computed as one batch: each event
    once, with lower-case type, lateness in hours and typed payload members. The streaming
    consumer (``streaming.events.run_event_consumer``) produces the same rows incrementally."""
    return consumer_view(distinct_events(
        _events(spark, tables_dir), "employee_id", "event_type", "event_time", "received_at",
        "department", "score", "payload", "producer"))

EVENT_PAYLOAD_PARSE_SQL = """
WITH e AS (SELECT DISTINCT event_id, payload FROM employee_events WHERE payload IS NOT NULL),
ok AS (SELECT event_id, payload FROM e
       WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
typed AS (
  SELECT event_id,
         CASE WHEN json_type(payload, '$.course') = 'VARCHAR'
              THEN payload ->> '$.course' END AS course,
         CASE WHEN json_type(payload, '$.hours') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(payload ->> '$.hours' AS DOUBLE) END AS hours,
         CASE WHEN json_type(payload, '$.channel') = 'VARCHAR'
              THEN payload ->> '$.channel' END AS channel,
         CASE WHEN json_type(payload, '$.note') = 'VARCHAR'
              THEN payload ->> '$.note' END AS note
  FROM ok)
SELECT e.event_id, typed.event_id IS NOT NULL AS parse_ok, course, hours, channel, note
FROM e LEFT JOIN typed USING (event_id)
"""

TRAINING_COMPLETION_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT event_id, employee_id, lower(event_type) AS t, payload
           FROM employee_events
           WHERE employee_id IS NOT NULL AND employee_id <> 1000001
             AND lower(event_type) IN ('training_started', 'training_completed')),
ok AS (SELECT event_id, payload ->> '$.course' AS course FROM e
       WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
         AND json_type(payload, '$.course') = 'VARCHAR')
SELECT course,
       count(DISTINCT employee_id) FILTER (WHERE t = 'training_started') AS n_started,
       count(DISTINCT employee_id) FILTER (WHERE t = 'training_completed') AS n_completed,
       CASE WHEN count(DISTINCT employee_id) FILTER (WHERE t = 'training_started') > 0
            THEN count(DISTINCT employee_id) FILTER (WHERE t = 'training_completed')
                 / count(DISTINCT employee_id) FILTER (WHERE t = 'training_started') END
         AS completion_rate
FROM e JOIN ok USING (event_id) GROUP BY course
"""

LEAVE_PERIODS_SQL = """
WITH e AS (SELECT DISTINCT event_id, employee_id, lower(event_type) AS t, event_time
           FROM employee_events
           WHERE employee_id IS NOT NULL AND employee_id <> 1000001
             AND lower(event_type) IN ('leave_started', 'leave_ended')),
m AS (SELECT *, lag(t) OVER (PARTITION BY employee_id ORDER BY event_time, event_id) AS prev
      FROM e),
k AS (SELECT *, t = 'leave_started' AND (prev IS NULL OR prev <> 'leave_started') AS opens,
             t = 'leave_ended' AND prev = 'leave_started' AS closes FROM m),
n AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY employee_id
             ORDER BY event_time, event_id ROWS UNBOUNDED PRECEDING) AS period FROM k),
p AS (SELECT employee_id, period, min(event_time) FILTER (WHERE opens) AS leave_start,
             min(event_time) FILTER (WHERE closes) AS leave_end
      FROM n WHERE opens OR closes GROUP BY 1, 2)
SELECT employee_id, leave_start, leave_end,
       (epoch_us(leave_end) - epoch_us(leave_start)) / 3600000000.0 AS duration_hours
FROM p
"""

DISTINCT_EVENTS_SQL = "SELECT DISTINCT * FROM employee_events"

TRAINING_DAILY_WINDOWS_SQL = """
WITH e AS (SELECT DISTINCT event_id, lower(event_type) AS t, event_time, received_at,
                  department, payload
           FROM employee_events
           WHERE lower(event_type) IN ('training_started', 'training_completed')
             AND received_at <= event_time + INTERVAL 48 HOUR),
h AS (SELECT event_id, CAST(payload ->> '$.hours' AS DOUBLE) AS hours FROM e
      WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
        AND json_type(payload, '$.hours') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))
SELECT date_trunc('day', event_time) AS window_start, department,
       count(*) FILTER (WHERE t = 'training_started') AS n_started,
       count(*) FILTER (WHERE t = 'training_completed') AS n_completed,
       coalesce(round(sum(hours) FILTER (WHERE t = 'training_completed'), 10), 0)
         AS hours_completed
FROM e LEFT JOIN h USING (event_id) GROUP BY 1, 2
"""


EMPLOYEE_TRAINING_ENRICHMENT_SQL = CURRENT_EMPLOYEES_SQL + """,
done AS (SELECT DISTINCT event_id, employee_id, event_time, score FROM employee_events
         WHERE lower(event_type) = 'training_completed')
SELECT pop.employee_id, pop.department, count(done.event_id) AS n_completed,
       round(avg(done.score), 10) AS avg_event_score, max(done.event_time) AS last_completed_at
FROM pop LEFT JOIN done ON done.employee_id = pop.employee_id
GROUP BY pop.employee_id, pop.department
"""


def attrition_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly exits against headcount per canonical department.

    Exits are distinct employees with an 'exit' event that month (redeliveries once, the
    service account left out), their event department mapped like the records'; headcount is
    the distinct numbered employees the extracts show that month. Both sides are aggregated
    first, so the join is between two small tables. ``attrition_rate`` is exits over headcount,
    NULL when the month shows no headcount for the department.
    """
    ev = by_employees(distinct_events(_events(spark, tables_dir), "employee_id", "event_type",
                                      "event_time", "department"))
    exits = with_department(ev.where(F.col("event_type") == "exit")
                            .select("employee_id", "department",
                                    month_text(F.col("event_time")).alias("month")),
                            read_table(spark, tables_dir, "departments"))
    exits = exits.groupBy("month", "department").agg(
        F.count_distinct("employee_id").alias("exits"))
    heads = department_headcount_trend(spark, tables_dir) \
        .withColumnRenamed("employees", "headcount")
    joined = heads.join(exits, ["month", "department"], "full_outer")
    return joined.select(
        "month", "department", "headcount",
        F.coalesce(F.col("exits"), F.lit(0)).alias("exits"),
        F.when(F.col("headcount") > 0,
               F.coalesce(F.col("exits"), F.lit(0)) / F.col("headcount"))
        .alias("attrition_rate"))


ATTRITION_SQL = "WITH " + CANONICAL_LOOKUP_SQL + """,
e AS (SELECT DISTINCT event_id, employee_id, lower(event_type) AS t, event_time, department
      FROM employee_events WHERE employee_id IS NOT NULL AND employee_id <> 1000001),
x AS (SELECT strftime(event_time, '%Y-%m') AS month,
             coalesce(lookup.canonical, 'unassigned') AS department,
             count(DISTINCT employee_id) AS exits
      FROM e LEFT JOIN lookup
        ON lower(upper(regexp_replace(e.department, '^\\s+|\\s+$', '', 'g')))
           = lookup.match_key
      WHERE t = 'exit' GROUP BY 1, 2),
h AS (SELECT strftime(extract_date, '%Y-%m') AS month,
             coalesce(lookup.canonical, 'unassigned') AS department,
             count(DISTINCT employee_id) AS headcount
      FROM employee_records r LEFT JOIN lookup
        ON lower(upper(regexp_replace(r.department, '^\\s+|\\s+$', '', 'g')))
           = lookup.match_key
      WHERE employee_id IS NOT NULL AND employee_id <> 9999999 GROUP BY 1, 2)
SELECT coalesce(h.month, x.month) AS month, coalesce(h.department, x.department) AS department,
       h.headcount, coalesce(x.exits, 0) AS exits,
       CASE WHEN h.headcount > 0 THEN coalesce(x.exits, 0) / h.headcount END AS attrition_rate
FROM h FULL OUTER JOIN x ON h.month = x.month AND h.department = x.department
"""
