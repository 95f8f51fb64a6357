"""Staging CSV exports of other tools, whose layout is known but whose column types are not."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import csv
from tablewright.functions.columns import computed_once
from tablewright.functions.inference import TextTypes, infer_columns
from tablewright.sources.delimited import read_records
from tablewright.sources.parquet import replace_stage


def _value(token: Column, null_marker: str) -> Column:
    text = csv.field_text(token)
    if not null_marker:
        return text
    return F.nullif(F.coalesce(text, F.when(token == "", "")), F.lit(null_marker))


def export_columns(records: DataFrame, delimiter: str, null_marker: str) -> DataFrame:
    """The fields of all records as text columns, named by the files' common header.

    Fails if the files' headers differ, or if a record does not have one field for each column.
    """
    text = F.regexp_replace(F.regexp_replace("text", "\r$", ""), "^" + csv.BOM, "")
    headers = [r[0] for r in records.where("header").select(
        csv.tokens(text, delimiter)).distinct().limit(2).collect()]
    if len(headers) != 1 or headers[0] is None:
        raise ValueError("the files have no header, or not the same one")
    names = [h[1:-1].replace('""', '"') if h.startswith('"') else h for h in headers[0]]
    fields = computed_once(records.where("not header").select(
        "file_path", text.alias("text")).where("text <> ''").select(
        "file_path", csv.tokens(F.col("text"), delimiter).alias("fields")))
    whole = fields.where(F.coalesce(F.size("fields") == len(names), F.lit(False)) | F.raise_error(
        F.concat(F.lit(f"a record without {len(names)} fields in "), "file_path")).isNotNull())
    return computed_once(whole.select(*[_value(F.col("fields")[i], null_marker).alias(name)
                                        for i, name in enumerate(names)]))


def stage_export(spark: SparkSession, path: str, stage: str, delimiter: str = ",",
                 null_marker: str = "", types: TextTypes = TextTypes()) -> int:
    """Stage the CSV files at ``path`` (a file or folder) as Parquet with types found in the values.

    Fields may be quoted and then hold delimiters and line breaks. Fields equal to ``null_marker``
    are NULL; with an empty marker, these are the unquoted empty ones. A column's type is the most
    specific one that fits all its values in all files; ``types`` says how values are written. The
    earlier stage stays until the new one is whole. Returns the number of rows.
    """
    return replace_stage(infer_columns(export_columns(read_records(spark, path), delimiter,
                                                      null_marker), types), stage)
