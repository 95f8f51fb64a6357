"""Change-feed merge and history, leave pairing and payload parsing on made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from tablewright.functions.json import number_member, parse_object, string_member
from tablewright.plans.changes import deciding_changes, merge_changes, scd2_history

T0 = dt.datetime(2025, 1, 1)
ATTR_SCHEMA = ("department string, education string, previous_year_rating int, "
               "avg_training_score double, employee_name string")


def changes_df(spark, rows):
    return spark.createDataFrame(
        rows, "change_id bigint, employee_id bigint, op string, changed_at timestamp_ntz, "
              "commit_seq bigint, " + ATTR_SCHEMA)


def test_merge_applies_highest_commit_per_employee(spark):
    target = spark.createDataFrame(
        [(1, "Sales", "a", 3, 50.0, "Ann"), (2, "HR", "b", 4, 60.0, "Bo"),
         (3, "Legal", "c", 5, 70.0, "Cy")], "employee_id bigint, " + ATTR_SCHEMA)
    rows = [
        (10, 1, "U", T0, 5, "Ops", None, 2, 55.0, "Ann"),
        (11, 1, "U", T0, 3, "Old", "x", 1, 1.0, "Ann"),      # older, arrives later
        (12, 2, "D", T0, 7, None, None, None, None, None),
        (13, 4, "U", T0, 8, "Sales", "d", 3, 40.0, "Di"),    # update of an absent id inserts
        (14, 5, "D", T0, 9, None, None, None, None, None),   # delete of an absent id
        (15, 6, "I", T0, 1, "HR", "e", 2, 30.0, "Ed"),
        (16, 6, "D", T0, 2, None, None, None, None, None),
        (17, 6, "I", T0, 4, "HR", "f", 3, 31.0, "Ed"),
    ]
    decided = deciding_changes(changes_df(spark, rows).select(
        "employee_id", "commit_seq", F.upper("op").alias("op"), "department", "education",
        "previous_year_rating", "avg_training_score", "employee_name"))
    got = {r["employee_id"]: tuple(r)[1:] for r in merge_changes(target, decided).collect()}
    assert got == {1: ("Ops", None, 2, 55.0, "Ann", 5),
                   3: ("Legal", "c", 5, 70.0, "Cy", None),
                   4: ("Sales", "d", 3, 40.0, "Di", 8),
                   6: ("HR", "f", 3, 31.0, "Ed", 4)}


def test_scd2_versions_and_deletes(spark):
    h = dt.timedelta(hours=1)
    rows = [(1, 7, "I", T0, 1, "A", "x", 1, 1.0, "N"),
            (2, 7, "U", T0 + h, 2, "A", "x", 1, 1.0, "N"),
            (3, 7, "D", T0 + 2 * h, 3, None, None, None, None, None),
            (4, 7, "I", T0 + 3 * h, 4, "B", "y", 2, 2.0, "N")]
    got = [(r["version"], r["department"], r["valid_from"], r["valid_to"], r["is_current"])
           for r in scd2_history(changes_df(spark, rows)).orderBy("version").collect()]
    assert got == [(1, "A", T0, T0 + h, False), (2, "A", T0 + h, T0 + 2 * h, False),
                   (3, "B", T0 + 3 * h, None, True)]


def brute_force_leave(events):
    """Pair starts and ends per employee by walking each sequence in order."""
    out = []
    for emp in sorted({e[1] for e in events}):
        seq = sorted((e for e in events if e[1] == emp), key=lambda e: (e[3], e[0]))
        open_at = None
        for _, _, kind, t in seq:
            if kind == "leave_started" and open_at is None:
                open_at = t
            elif kind == "leave_ended" and open_at is not None:
                out.append((emp, open_at, t))
                open_at = None
        if open_at is not None:
            out.append((emp, open_at, None))
    return sorted(out, key=str)


def test_leave_pairing_matches_a_walk_of_each_sequence(spark, scratch):
    rng = random.Random(3)
    events = []
    for i in range(400):
        kind = rng.choice(["leave_started", "leave_ended"])
        events.append((i, rng.randint(1, 12), kind, T0 + dt.timedelta(hours=rng.randint(0, 60))))
    df = spark.createDataFrame(
        [(i, e, k, t, t, None, None, None, "hris") for i, e, k, t in events],
        "event_id bigint, employee_id bigint, event_type string, event_time timestamp_ntz, "
        "received_at timestamp_ntz, department string, score double, payload string, "
        "producer string")
    df.write.parquet(f"{scratch}/employee_events.parquet")
    from tablewright.plans.events import leave_periods
    got = sorted(((r["employee_id"], r["leave_start"], r["leave_end"])
                  for r in leave_periods(spark, scratch).collect()), key=str)
    assert got == brute_force_leave(events)


def test_payload_members_are_typed(spark):
    payloads = ['{"course":"C1","hours":2.5,"channel":"web","note":"ok"}',
                '{"course":7,"hours":"3","channel":null}', '{"course":"C2","hours',
                '[1,2]', '{"hours":3} trailing', '{"hours":4}']
    df = spark.createDataFrame([(p,) for p in payloads], "payload string")
    obj = parse_object(F.col("payload"))
    got = [tuple(r) for r in df.select(
        obj.isNotNull(), string_member(obj, "course"), number_member(obj, "hours"),
        string_member(obj, "channel"), string_member(obj, "note")).collect()]
    assert got == [(True, "C1", 2.5, "web", "ok"), (True, None, None, None, None),
                   (False, None, None, None, None), (False, None, None, None, None),
                   (False, None, None, None, None), (True, None, 4.0, None, None)]
    for p, row in zip(payloads, got):
        try:
            valid = isinstance(json.loads(p), dict)
        except ValueError:
            valid = False
        assert row[0] == valid


def test_ordered_scan_splits_a_hot_key_and_matches_windows(spark):
    from pyspark.sql import Window
    from tablewright.operators.sequences import ordered_scan
    rng = random.Random(9)
    # One key holds most rows, so the scan must cut it into several chunks.
    rows = [(1 if rng.random() < 0.6 else rng.randint(2, 40), i, rng.randint(0, 3))
            for i in range(4000)]
    df = spark.createDataFrame(rows, "k int, t int, v int").distinct()
    first = ordered_scan(df, "k", [F.col("t")], previous=["v"],
                         running={"c": (F.col("v") > 1).cast("long")}, chunks=7)
    second = ordered_scan(first, "k", [F.col("t").desc()], previous=["t"], chunks=5)
    plain = ordered_scan(ordered_scan(df, "k", [F.col("t")], previous=["v"],
                                      running={"c": (F.col("v") > 1).cast("long")}),
                         "k", [F.col("t").desc()], previous=["t"])
    w = Window.partitionBy("k").orderBy("t")
    ref = df.select("k", "t", "v", F.lag("v").over(w).alias("prev_v"),
                    F.sum((F.col("v") > 1).cast("long"))
                    .over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"),
                    F.lead("t").over(w).alias("prev_t"))
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, ref.collect()))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, ref.collect()))
    # Values may be missing, also on the rows next to a cut.
    gaps = df.withColumn("v", F.expr("nullif(v, 0)"))
    both = ordered_scan(gaps, "k", [F.col("t")], previous=["v"], following=["v", "t"], chunks=7)
    ref = gaps.select("k", "t", "v", F.lag("v").over(w), F.lead("v").over(w), F.lead("t").over(w))
    assert set(map(tuple, both.collect())) == set(map(tuple, ref.collect()))
