"""Streaming jobs over small made-up feeds: results do not depend on batching or restarts."""

from __future__ import annotations

import datetime as dt
import os
from tablewright.streaming import changes as stream_changes
from tablewright.streaming import events as stream_events

T0 = dt.datetime(2025, 3, 1, 9)
EVENT_SCHEMA = ("event_id bigint, employee_id bigint, event_type string, "
                "event_time timestamp_ntz, received_at timestamp_ntz, department string, "
                "score double, payload string, producer string")


def _event(i, kind, hours_late=0.0, dept="Sales", payload='{"hours":2.0}'):
    t = T0 + dt.timedelta(hours=i)
    return (i, 100 + i % 3, kind, t, t + dt.timedelta(hours=hours_late), dept, None, payload,
            "lms")


def _drop_files(spark, rows, schema, folder, start):
    """Write each group of rows as its own Parquet file into the watched folder."""
    for k, group in enumerate(rows):
        part = f"{folder}-staging/{start + k}"
        spark.createDataFrame(group, schema).coalesce(1).write.parquet(part)
        src = [f for f in os.listdir(part.removeprefix("file:")) if f.endswith(".parquet")][0]
        os.makedirs(folder.removeprefix("file:"), exist_ok=True)
        os.replace(os.path.join(part.removeprefix("file:"), src),
                   os.path.join(folder.removeprefix("file:"), f"f{start + k:04d}.parquet"))


def test_event_dedup_survives_restart(spark, scratch):
    first = [[_event(1, "hire"), _event(2, "exit")], [_event(1, "hire"), _event(3, "hire")]]
    second = [[_event(2, "exit"), _event(4, "hire")], [_event(4, "hire")]]
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    _drop_files(spark, first, EVENT_SCHEMA, src, 0)
    stream_events.run_event_dedup(spark, src, spark.createDataFrame([], EVENT_SCHEMA).schema,
                                  sink, ckpt, files_per_batch=1)
    _drop_files(spark, second, EVENT_SCHEMA, src, 2)
    stream_events.run_event_dedup(spark, src, spark.createDataFrame([], EVENT_SCHEMA).schema,
                                  sink, ckpt, files_per_batch=1)
    ids = sorted(r["event_id"] for r in spark.read.parquet(sink).collect())
    assert ids == [1, 2, 3, 4]


def test_training_windows_apply_the_lateness_rule_per_event(spark, scratch):
    rows = [[_event(1, "training_started"), _event(2, "Training_Completed"),
             _event(3, "training_completed", hours_late=49.0)],
            [_event(2, "Training_Completed"), _event(30, "training_completed",
                                                     payload='{"hours":"x"}')]]
    src, windows, ckpt = f"{scratch}/src", f"{scratch}/windows", f"{scratch}/ckpt"
    _drop_files(spark, rows, EVENT_SCHEMA, src, 0)
    schema = spark.createDataFrame([], EVENT_SCHEMA).schema
    stream_events.run_training_windows(spark, src, schema, windows, ckpt, files_per_batch=1)
    got = sorted(tuple(r) for r in stream_events.training_windows_table(spark, windows).collect())
    assert got == [(dt.datetime(2025, 3, 1), "Sales", 1, 1, 2.0),
                   (dt.datetime(2025, 3, 2), "Sales", 0, 1, 0.0)]


def test_change_stream_never_lets_an_older_change_win(spark, scratch):
    schema = ("change_id bigint, employee_id bigint, op string, changed_at timestamp_ntz, "
              "commit_seq bigint, received_at timestamp_ntz, department string, "
              "education string, previous_year_rating int, avg_training_score double, "
              "employee_name string")
    newer = (2, 1, "U", T0, 20, T0, "Ops", "m", 4, 70.0, "Ann")
    older = (1, 1, "u", T0, 10, T0, "Old", "m", 1, 10.0, "Ann")
    insert = (3, 2, "I", T0, 15, T0, "HR", "b", 3, 50.0, "Bo")
    gone = (4, 3, "d", T0, 30, T0, None, None, None, None, None)
    late = (5, 3, "U", T0, 25, T0, "Late", "m", 2, 20.0, "Cy")
    src, table, ckpt = f"{scratch}/src", f"{scratch}/table", f"{scratch}/ckpt"
    stream_changes.create_table(spark.createDataFrame(
        [(i, "Sales", "a", 3, 50.0, "Ann") for i in (1, 3, 4)],
        "employee_id bigint, department string, education string, previous_year_rating int, "
        "avg_training_score double, employee_name string"), table, buckets=3)

    def run():
        stream_changes.run_change_upsert(spark, src, spark.createDataFrame([], schema).schema,
                                         table, ckpt, files_per_batch=1)
        return {r["employee_id"]: (r["department"], r["last_commit_seq"])
                for r in stream_changes.current_table(spark, table).collect()}

    _drop_files(spark, [[newer, gone], [older, insert]], schema, src, 0)
    assert run() == {1: ("Ops", 20), 2: ("HR", 15), 4: ("Sales", None)}
    _drop_files(spark, [[late, newer]], schema, src, 2)
    assert run() == {1: ("Ops", 20), 2: ("HR", 15), 4: ("Sales", None)}


def test_event_dedup_with_a_redelivery_horizon_keeps_state_bounded(spark, scratch):
    rows = [[_event(1, "hire"), _event(2, "exit")], [_event(1, "hire"), _event(40, "hire")],
            [_event(2, "exit"), _event(41, "exit")]]
    src, sink, ckpt = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ckpt"
    _drop_files(spark, rows, EVENT_SCHEMA, src, 0)
    stream_events.run_event_dedup(spark, src, spark.createDataFrame([], EVENT_SCHEMA).schema,
                                  sink, ckpt, files_per_batch=1, redelivery_horizon="3 days")
    ids = sorted(r["event_id"] for r in spark.read.parquet(sink).collect())
    assert ids == [1, 2, 40, 41]
