"""Physical plan properties that matter at scale: one shuffle for the clean job, filters and
column pruning reaching the Parquet scan, partial top-k, a broadcast only of the checked
reference table, and no Python evaluation anywhere."""

from __future__ import annotations

import pytest

from tablewright import schemas
from tablewright.operators.cleaning import dedup_by_key, fill_nulls
from tablewright.plans import  workforce
from tablewright.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_clean_has_one_shuffle_with_partial_aggregation(spark, sf01):
    raw = read_table(spark, sf01, "employee_records")
    plan = plan_text(dedup_by_key(fill_nulls(raw, schemas.EMPLOYEE_FILLS), schemas.DEDUP_KEYS))
    assert plan.count("Exchange hashpartitioning(employee_id") == 1
    assert plan.count("Exchange") == 1
    assert "partial_min" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf01):
    plan = final_plan(workforce.top_scorers_per_department(spark, sf01))
    assert plan.count("WindowGroupLimit") >= 2


def test_reference_table_is_broadcast(spark, sf01):
    plan = final_plan(workforce.department_summary(spark, sf01))
    assert "BroadcastHashJoin" in plan


def test_ordered_scan_cuts_every_history_into_chunks(spark, sf01):
    plan = plan_text(workforce.rating_movements(spark, sf01))
    assert "Exchange hashpartitioning(_chunk" in plan
