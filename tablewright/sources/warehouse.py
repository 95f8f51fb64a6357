"""Typed warehouse tables in the Spark catalog, loaded from text files all-or-nothing per file."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import new_work_dir
from tablewright.sources.delimited import read_records, typed_records

log = logging.getLogger(__name__)

Parser = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database unless present, in a new folder under the shared checkpoint root, so
    its files live where every executor can write them and never meet those of earlier sessions."""
    location = f"{new_work_dir(spark, 'catalog')}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def create_table(spark: SparkSession, database: str, table: str, schema: T.StructType) -> str:
    """Create the database and the typed table unless present; returns the table's full name."""
    _ensure_database(spark, database)
    name = f"`{database}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet "
              f"LOCATION '{new_work_dir(spark, table)}'")
    return name


def _append(good: DataFrame, bad: DataFrame, table_name: str, columns: list[str],
            order: Column) -> DataFrame:
    """Append the rows of files without bad records; returns the other files.

    Acceptance is decided per file by one aggregation over the bad records, and all accepted
    rows go in with a single insert, so a failed file never leaves a partial append.
    """
    rejected = (bad.groupBy("file_path")
                .agg(F.count(F.lit(1)).alias("bad_lines"),
                     F.min_by("reason", order).alias("first_reason")))
    accepted = good.join(rejected.select("file_path"), "file_path", "left_anti")
    accepted.select(*[f"`{c}`" for c in columns]).write.insertInto(table_name)
    return rejected


def append_files(spark: SparkSession, lines: DataFrame, table_name: str, parse: Parser,
                 columns: list[str]) -> DataFrame:
    """Append the parsed rows of every file whose lines all parse; a file with any bad line
    adds nothing. Returns the rejected files with their bad-line counts."""
    good, bad = parse(lines)
    return _append(good, bad, table_name, columns, F.col("line_no"))


def append_path(spark: SparkSession, path: str, table_name: str, delimiter: str = ",") -> DataFrame:
    """Append the delimited text files at ``path`` (a file or folder) to a typed table.

    The first record of a file is its header. Fields bind to the table's columns by position and
    may hold line breaks and delimiters within double quotes. A file with any record that does not
    fit the table adds nothing; rows that the table holds stay. Returns the rejected files: path,
    number of bad records (``bad_lines``) and the reason of the first one.
    """
    schema = spark.table(table_name).schema
    good, bad = typed_records(read_records(spark, path), schema, delimiter)
    rejected = _append(good, bad, table_name, schema.names, F.struct("block", "n"))
    for r in rejected.limit(20).collect():
        log.warning("%s adds nothing to %s: %d bad records, the first for %s", r["file_path"],
                    table_name, r["bad_lines"], r["first_reason"])
    return rejected


def replace_table(spark: SparkSession, database: str, table: str, schema: T.StructType,
                  load: Callable[[str], DataFrame]) -> tuple[str, DataFrame]:
    """Rebuild a typed table beside the old one, then switch to it.

    ``load`` fills the new table, whose name it is given, and returns the rejected files. Until it
    has finished, readers see the old table; if it fails, they keep it. Tables of the same layout
    are switched in one step by pointing the table at its new folder. The old folder stays for
    queries that still read it.
    """
    _ensure_database(spark, database)
    name, beside = f"`{database}`.`{table}`", f"`{database}`.`{table}__next`"
    folder = new_work_dir(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {beside}")  # only the name: its folder stays
    spark.sql(f"CREATE TABLE {beside} ({_ddl(schema)}) USING parquet LOCATION '{folder}'")
    try:
        rejected = load(beside)
    finally:
        spark.sql(f"DROP TABLE {beside}")
    if spark.catalog.tableExists(name) and _ddl(spark.table(name).schema) == _ddl(schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return name, rejected


def reload_table(spark: SparkSession, lines: DataFrame, database: str, table: str,
                 schema: T.StructType, parse: Parser) -> tuple[str, DataFrame]:
    """Rebuild a typed table from CSV lines, with the rows of every accepted file."""
    return replace_table(spark, database, table, schema, lambda name: append_files(
        spark, lines, name, parse, schema.fieldNames()))


def reload_from_path(spark: SparkSession, path: str, database: str, table: str,
                     schema: T.StructType, delimiter: str = ",") -> tuple[str, DataFrame]:
    """Rebuild a typed table from the delimited text files at ``path``; see ``append_path``."""
    return replace_table(spark, database, table, schema, lambda name: append_path(
        spark, path, name, delimiter))
