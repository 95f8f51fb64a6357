"""Jobs whose result leaves a choice open, is approximate, or is learned: checked by the laws
their results must obey, against exact answers computed here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tablewright.plans import models, workforce
from tablewright.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_with_canonical_departments_laws(spark, data_root, folder):
    sf01 = os.path.join(data_root, folder)
    clean = workforce.clean_with_canonical_departments(spark, sf01)
    names = {r["dept_name"] for r in read_table(spark, sf01, "departments").collect()}
    rows = clean.select("employee_id", "department", "education",
                        "previous_year_rating").collect()
    assert {r["department"] for r in rows} <= names
    keys = [(r["employee_id"], r["department"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r["education"] is not None and r["previous_year_rating"] is not None
               for r in rows)
    mapped = workforce.with_department(read_table(spark, sf01, "employee_records"),
                                       read_table(spark, sf01, "departments"), unmatched=None)
    pairs = mapped.where(F.col("department").isNotNull()) \
        .select("employee_id", "department").distinct().count()
    assert len(rows) == pairs


def test_latest_record_per_employee_laws(spark, sf01):
    latest = workforce.latest_record_per_employee(spark, sf01).collect()
    ids = [r["employee_id"] for r in latest]
    assert len(ids) == len(set(ids)) and None not in ids and 9999999 not in ids
    rec = read_table(spark, sf01, "employee_records").where(
        "employee_id IS NOT NULL AND employee_id <> 9999999")
    best = {r["employee_id"]: (r["d"], r["t"]) for r in rec.groupBy("employee_id").agg(
        F.max(F.struct("extract_date", "loaded_at")).alias("m"))
        .select("employee_id", F.col("m.extract_date").alias("d"),
                F.col("m.loaded_at").alias("t")).collect()}
    assert {r["employee_id"]: (r["extract_date"], r["loaded_at"]) for r in latest} == best


def test_approximate_quantiles_within_one_percent_rank(spark, sf01):
    approx = {r["department"]: r for r in
              workforce.training_score_quantiles_approx(spark, sf01).collect()}
    rows = workforce.with_department(
        read_table(spark, sf01, "employee_records").select("department", "avg_training_score"),
        read_table(spark, sf01, "departments")) \
        .where("avg_training_score IS NOT NULL AND NOT isnan(avg_training_score)").collect()
    by_dept = {}
    for r in rows:
        by_dept.setdefault(r["department"], []).append(r["avg_training_score"])
    assert set(approx) == set(by_dept)
    for dept, scores in by_dept.items():
        n = len(scores)
        assert approx[dept]["n_scores"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = approx[dept][col]
            assert v in scores
            rank = sum(1 for s in scores if s <= v)
            assert abs(rank - q * n) <= 0.01 * n + 1


def test_approximate_distinct_within_five_percent(spark, sf01):
    approx = {r["department"]: r["approx_employees"] for r in
              workforce.distinct_employees_approx(spark, sf01).collect()}
    exact = {r["department"]: r["n"] for r in workforce.with_department(
        read_table(spark, sf01, "employee_records").where("employee_id IS NOT NULL")
        .select("employee_id", "department"), read_table(spark, sf01, "departments"))
        .groupBy("department").agg(F.count_distinct("employee_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    for dept, n in exact.items():
        if n < 100:
            assert approx[dept] == n
        else:
            assert abs(approx[dept] - n) <= 0.05 * n


def test_rating_model_beats_majority_and_covers_missing_rows(spark, sf01, scratch):
    records = read_table(spark, sf01, "employee_records")
    fitted = models.fit_rating_model(records, scratch, seed=3)
    assert fitted.held_out_accuracy >= fitted.majority_share - 0.01
    preds = models.predict_missing_ratings(fitted.model, records)
    assert preds.count() == records.where("previous_year_rating IS NULL").count()
    assert preds.where("predicted_rating NOT BETWEEN 1 AND 5").count() == 0
    again = models.fit_rating_model(records, scratch + "-again", seed=3)
    assert again.held_out_accuracy == fitted.held_out_accuracy


def test_rating_model_does_not_depend_on_how_the_rows_are_split(spark, scratch, monkeypatch):
    monkeypatch.setattr("tablewright.plans.models.PARTITION_ROWS", 300)
    rows = spark.range(1500).selectExpr(
        "id AS employee_id", "concat('d', id % 7) AS department", "concat('r', id % 3) AS region",
        "'master' AS education", "'F' AS gender", "'agency' AS recruitment_channel",
        *[f"CAST(hash(id, '{c}') % 9 AS int) AS {c}" for c in models.NUMERIC],
        "CAST(pmod(hash(id), 5) + 1 AS int) AS previous_year_rating")
    sizes = [n for n, in models._dealt(rows.coalesce(1)).groupBy(F.spark_partition_id())
             .agg(F.count("*")).select("count(1)").collect()]
    assert len(sizes) == 5 and max(sizes) < 400
    trees = {models.fit_rating_model(part, f"{scratch}-{i}").model.stages[-1].toDebugString.split("\n", 1)[1]
             for i, part in enumerate([rows.coalesce(1), rows.repartition(4)])}
    assert len(trees) == 1


def test_department_history_agrees_with_transfer_matrix(spark, sf01):
    spells = workforce.department_history(spark, sf01)
    moves = workforce.transfer_matrix(spark, sf01).agg(F.sum("n_moves")).first()[0]
    per_emp = spells.groupBy("employee_id").count().agg(F.sum(F.col("count") - 1)).first()[0]
    assert per_emp == moves
    assert spells.where("is_current").groupBy("employee_id").count() \
        .where("count <> 1").count() == 0
