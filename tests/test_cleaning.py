"""Filling, deduplication and profiles on small hand-built tables (all rows made up)."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tablewright.operators.cleaning import fill_nulls, latest_per_key

SCHEMA = "employee_id int, department string, education string, previous_year_rating int"
EDGE_ROWS = [
    (1, "Sales", "bachelor", 4),
    (2, "Sales", None, 3),
    (3, "HR", "master", None),
    (4, "HR", None, None),
    (5, "Legal", "bachelor", 5),
    (5, "Legal", "bachelor", 5),
    (6, "Sales", "master", 2),
    (6, "Legal", "master", 2),
    (7, "HR", None, 1),
    (7, "HR", "vocational", 5),
    (8, None, "bachelor", 3),
    (8, None, "master", 1),
    (None, "Sales", "bachelor", 2),
    (None, "Sales", "master", 4),
    (9, "HR", "", 0),
]


def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SCHEMA)


def test_fill_changes_only_nulls(spark):
    filled = fill_nulls(edge(spark), {"education": "unknown", "previous_year_rating": 0})
    got = [tuple(r) for r in filled.collect()]
    want = [(a, b, "unknown" if c is None else c, 0 if d is None else d)
            for a, b, c, d in EDGE_ROWS]
    assert got == want
    assert filled.columns == edge(spark).columns
    types = [(f.name, f.dataType) for f in filled.schema.fields]
    assert types == [(f.name, f.dataType) for f in edge(spark).schema.fields]


def test_fill_keeps_nan_and_text_na(spark):
    df = spark.createDataFrame([(float("nan"),), (None,)], "score double")
    got = [r[0] for r in fill_nulls(df, {"score": 0}).collect()]
    assert math.isnan(got[0]) and got[1] == 0.0
    df = spark.createDataFrame([("NA",), (None,)], "rating string")
    assert [r[0] for r in fill_nulls(df, {"rating": 0}).collect()] == ["NA", "0"]


def test_latest_per_key_prefers_latest_and_counts_copies_once(spark):
    df = spark.createDataFrame(
        [(1, "2025-01-01", "a"), (1, "2025-02-01", "b"), (1, "2025-02-01", "b"),
         (2, "2025-01-05", "c")], "k int, d string, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], ["d"]).collect())
    assert got == [(1, "2025-02-01", "b"), (2, "2025-01-05", "c")]


def test_exact_percentiles_match_sorting(spark):
    import random
    from tablewright.operators.quantiles import exact_percentiles
    rng = random.Random(5)
    rows = [(g, float(rng.choice([rng.randint(0, 50), rng.random() * 100])))
            for g in ("a", "b", "c") for _ in range(rng.randint(1, 3000))]
    rows += [("d", 7.0)] * 40 + [("d", 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n_values"], r["p50"], r["p90"]) for r in
           exact_percentiles(df, "g", "v", {"p50": (1, 2), "p90": (9, 10)}, accuracy=100)
           .collect()}
    for g in {r[0] for r in rows}:
        vs = sorted(v for k, v in rows if k == g)
        n = len(vs)

        def nearest(num, den):
            return next(v for i, v in enumerate(vs, 1) if i * den >= n * num)

        assert got[g] == (n, nearest(1, 2), nearest(9, 10))


def test_only_one_whole_json_object_is_valid(spark):
    """The payloads are made up."""
    from tablewright.functions.json import parse_object
    cases = {'{"a":1}': True, ' {} ': True, '{"a":1}{"b":2}': False, '{"c":"x"} junk }': False,
             '{"a":1},"end":"x"': False, '[1]': False, '"x"': False, '': False, '{"a":': False}
    df = spark.createDataFrame([(t,) for t in cases], "t string")
    found = df.select("t", parse_object(F.col("t")).isNotNull()).collect()
    assert {r[0]: r[1] for r in found} == cases


def test_sharp_s_matches_its_capitals(spark):
    from tablewright.functions.text import fold_key
    df = spark.createDataFrame([(" Maß",), ("MASS ",), ("maẞ",)], "t string")
    assert df.select(fold_key(F.col("t"))).distinct().count() == 1
