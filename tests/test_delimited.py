"""Delimited files with quoted line breaks, read in splits of any size and loaded all-or-nothing."""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from tablewright.functions.csv import tokens
from tablewright.sources.delimited import read_records
from tablewright.sources.warehouse import append_path, create_table, reload_from_path

SCHEMA = "id string, name string, age int"


def _write(folder: str, name: str, text: str) -> None:
    os.makedirs(folder.removeprefix("file:"), exist_ok=True)
    with open(os.path.join(folder.removeprefix("file:"), name), "w", encoding="utf-8",
              newline="") as fh:
        fh.write(text)


def _rows(seed: int, n: int) -> list[tuple]:
    """Made-up people whose names hold line breaks, quotes and delimiters."""
    rng = random.Random(seed)
    parts = ["Ana", "\n", '"', "|", "é", " ", "\n\n", "Lee", "x" * 300, "\r\n"]
    return [(f"{i:05}", "".join(rng.choices(parts, k=rng.randrange(6))), rng.choice([None, 7, -30]))
            for i in range(n)]


def _text(rows: list[tuple], delimiter: str = "|", end: str = "\n") -> str:
    def quoted(name):
        return '"' + name.replace('"', '""') + '"'
    return "".join(delimiter.join(r) + end for r in [("id", "name", "age")] + [
        (i, quoted(name), "" if age is None else str(age)) for i, name, age in rows])


@pytest.fixture(params=["128m", "900"])
def split_size(spark, request):
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes",
                                          "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    yield request.param
    for k, v in old.items():
        spark.conf.set(k, v)


def test_records_are_whole_whatever_the_splits(spark, scratch, split_size):
    files = {f"f{i}.txt": _text(_rows(i, n), end="\r\n" if i % 2 else "\n")
             for i, n in enumerate([0, 1, 40, 3])}
    files["open.txt"] = 'id|name|age\n1|a|2\n2|"never\nclosed|3\n4|b|5\n'
    for name, text in files.items():
        _write(scratch, name, text)
    arrow = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = read_records(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", arrow)
    for name, text in files.items():
        own = sorted((r for r in found if r.file_path.endswith(name)), key=lambda r: (r.block, r.n))
        assert [r.header for r in own] == [True] + [False] * (len(own) - 1)
        assert "\n".join(r.text for r in own) + "\n" == text
        if name != "open.txt":
            assert len(own) == len(list(csv.reader(text.splitlines(True), delimiter="|")))
            assert all(r.complete for r in own)
        else:
            assert [r.complete for r in own] == [True, True, False]


def test_one_large_file_is_read_by_many_tasks(spark, scratch, split_size):
    _write(scratch, "a.txt", _text(_rows(5, 60)))
    blocks = read_records(spark, f"{scratch}/a.txt").select("block").distinct().count()
    assert blocks > (3 if split_size == "900" else 0)


def test_append_from_a_path(spark, scratch, split_size):
    good, more = _rows(1, 30), _rows(2, 20)
    _write(scratch, "good [1].txt", _text(good))
    _write(scratch, "more {a}+b%20.txt", _text(more, end="\r\n"))
    _write(scratch, "bad_age.txt", _text(good) + "1|x|38.5\n")
    _write(scratch, "bad_count.txt", _text(good) + "1|x\n2|y|1|0\n")
    _write(scratch, "bad_quote.txt", _text(good) + '1|"x|5\n')
    _write(scratch, "empty.txt", "")
    table = create_table(spark, "typed_test", f"people_{split_size}", spark.createDataFrame(
        [], SCHEMA).schema)
    spark.sql(f"INSERT INTO {table} VALUES ('old', 'row', 1)")
    rejected = append_path(spark, scratch, table, "|")
    assert sorted((os.path.basename(r.file_path), r.bad_lines, r.first_reason)
                  for r in rejected.collect()) == [
        ("bad_age.txt", 1, "bad_value:age"), ("bad_count.txt", 2, "field_count"),
        ("bad_quote.txt", 1, "open_quote")]
    got = [tuple(r) for r in spark.table(table).collect()]
    assert sorted(got, key=str) == sorted([("old", "row", 1)] + good + more, key=str)
    append_path(spark, f"{scratch}/good [1].txt", table, "|")
    assert spark.table(table).count() == 1 + 2 * len(good) + len(more)


def test_a_failed_reload_keeps_the_old_table(spark, scratch):
    schema = spark.createDataFrame([], SCHEMA).schema
    _write(f"{scratch}/in", "a.csv", "id,name,age\n007,\"x, y\",\n008,,3\n")
    name, rejected = reload_from_path(spark, f"{scratch}/in", "typed_test", "reloaded", schema)
    assert rejected.count() == 0
    expected = [("007", "x, y", None), ("008", None, 3)]
    assert sorted(tuple(r) for r in spark.table(name).collect()) == expected
    with pytest.raises(Exception):
        reload_from_path(spark, f"{scratch}/missing", "typed_test", "reloaded", schema)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == expected
    _write(f"{scratch}/in", "b.csv", "id,name,age\n009,z,4\n")
    reload_from_path(spark, f"{scratch}/in", "typed_test", "reloaded", schema)
    assert spark.table(name).count() == 3


@pytest.mark.parametrize("delimiter", ["|", "\t", ";", "^", "]", "-", "a"])
def test_any_delimiter(spark, delimiter):
    line = delimiter.join(["1", f'"{delimiter}"', "", "z"])
    row = spark.createDataFrame([(line,)], "t string").select(tokens(F.col("t"), delimiter)).first()
    assert row[0] == ["1", f'"{delimiter}"', "", "z"]


def test_no_delimiter(spark):
    with pytest.raises(ValueError):
        tokens(F.col("t"), '"')
