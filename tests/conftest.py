"""Shared fixtures: one local Spark session, the test tables folder, and DuckDB views."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from tablewright.session import build_session

TABLES = ["employee_records", "employee_events", "employee_changes", "hr_csv_lines",
          "roster_lines", "load_manifest", "departments"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tablewright-tests", shuffle_partitions=4,
                            extra_conf={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None) \
            and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablewright-test-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def duck(sf01):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return con


@pytest.fixture()
def scratch(spark):
    from tablewright.session import new_work_dir
    return new_work_dir(spark, "test")
