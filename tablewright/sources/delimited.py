"""Delimited text files whose quoted fields may span lines, read by many tasks at once.

Whether a line break ends a record depends on all quotes before it, so a split of a file cannot be
read on its own. One cheap pass counts the quotes of every split. Carried forward per file, the
counts tell which splits start inside a quoted field; every task then knows where records begin.
Records that cross splits are joined from their pieces, of which each split has two at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions import csv
from tablewright.functions.columns import col, computed_once
from tablewright.session import new_work_dir
from tablewright.sources.landing import split_lines

QUOTE = '"'
# Splits that start inside a quoted field are sent to every task, up to this many.
MOST_OPEN_SPLITS = 1_000_000
PIECE = pa.schema([("file_path", pa.string()), ("block", pa.int64()), ("n", pa.int64()),
                   ("first", pa.bool_()), ("begins", pa.bool_()), ("ends", pa.bool_()),
                   ("text", pa.string())])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines of each split to records.

    A piece is a record, or the part of one that lies in this split: ``begins`` and ``ends`` tell
    whether its first and last line are here. ``n`` numbers the pieces in order, and ``first``
    marks the first piece of a split.
    """
    split, inside, n = None, 0, 0
    held: dict | None = None  # a piece that may go on in the next batch

    def released(ends: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(
            [held | {"ends": ends, "text": "\n".join(held["text"])}], PIECE)

    for batch in batches:
        if not batch.num_rows:
            continue
        line, splits = batch.column("line"), batch.column("split").to_numpy()
        quotes = pc.count_substring(line, QUOTE).to_numpy(zero_copy_only=False) & 1
        new = np.append(splits[0] != split, splits[1:] != splits[:-1])
        start = np.where(new, batch.column("open").to_numpy(zero_copy_only=False), 0)
        if not new[0]:
            start[0] = inside
        top = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        sums = np.cumsum(quotes) - quotes
        before = (sums - sums[top] + start[top]) & 1  # 1: the line starts inside a quoted field
        after = before ^ quotes
        heads = new | (before == 0)
        heads[0] = True
        at = np.flatnonzero(heads)
        cuts = np.append(at, len(heads))
        rows = pa.array(at)
        found = pa.RecordBatch.from_arrays(
            [batch.column("file_path").take(rows), batch.column("block").take(rows),
             pa.array(np.arange(n, n + len(at))), pa.array(new[at]), pa.array(before[at] == 0),
             pa.array(after[cuts[1:] - 1] == 0),
             pc.binary_join(pa.ListArray.from_arrays(cuts.astype(np.int32), line), "\n")],
            schema=PIECE)
        split, inside, n = splits[-1], int(after[-1]), n + len(at)
        if held and not new[0]:
            held["text"].append(found["text"][0].as_py())
            ends, found = found["ends"][0].as_py(), found.slice(1)
            if ends or found.num_rows:
                yield released(ends)
                held = None
        elif held:
            yield released(False)
            held = None
        if found.num_rows and inside:
            held = found.slice(found.num_rows - 1).to_pylist()[0]
            held["text"] = [held["text"]]
            found = found.slice(0, found.num_rows - 1)
        yield found
    if held:
        yield released(False)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the text files at ``path`` (a file or folder): file_path, block, n, header,
    text, complete.

    Every double quote opens or closes a quoted field, and only line breaks outside of quotes end a
    record. ``block`` and ``n`` give the order of a file's records, ``header`` marks its first one.
    A record whose last quoted field is never closed is not ``complete``. Files of any size are
    read in parallel; the records are written once to the shared checkpoint folder.
    """
    lines = split_lines(spark, path).withColumn("split", F.xxhash64("file_path", "block"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit(QUOTE), F.lit("")))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    counted = (lines.groupBy("file_path", "block", "split").agg(F.sum(quotes).alias("quotes"))
               .withColumn("before", F.sum("quotes").over(earlier)))
    opened = counted.where("before % 2 = 1").select("split", F.lit(1).alias("open")).persist()
    if opened.count() > MOST_OPEN_SPLITS:
        raise ValueError(f"more than {MOST_OPEN_SPLITS} splits start inside quoted fields: load "
                         "fewer files at once or raise spark.sql.files.maxPartitionBytes")
    placed = lines.join(F.broadcast(opened), "split", "left").select(
        "file_path", "block", "split", F.coalesce("open", F.lit(0)).alias("open"), "line")
    folder = new_work_dir(spark, "records")
    placed.mapInArrow(_pieces, "file_path string, block long, n long, first boolean, "
                               "begins boolean, ends boolean, text string").write.parquet(folder)
    opened.unpersist()
    pieces = spark.read.parquet(folder)
    header = (F.col("block") == 0) & F.col("first")
    whole = pieces.where("begins and ends").select(
        "file_path", "block", "n", header.alias("header"), "text", F.lit(True).alias("complete"))
    upto = Window.partitionBy("file_path").orderBy("block", "n")
    parts = (pieces.where("not (begins and ends)").withColumn("header", header)
             .withColumn("record", F.count_if("begins").over(upto)))
    order = F.struct("block", "n")
    crossing = (parts.groupBy("file_path", "record").agg(
        F.min(order).alias("p"), F.bool_or("header").alias("header"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "n", "text"))),
                                 lambda x: x["text"]), "\n").alias("text"),
        F.max_by("ends", order).alias("complete"))
        .select("file_path", "p.*", "header", "text", "complete"))
    return whole.union(crossing)


def typed_records(records: DataFrame, schema: T.StructType, delimiter: str = ",") \
        -> tuple[DataFrame, DataFrame]:
    """Bind the fields of ``records`` to the columns of ``schema`` by position: ``(good, bad)``.

    Headers and blank records are left out. An unquoted empty field is NULL, a quoted one is an
    empty string, or NULL where the column is no string. Values of other types may have spaces
    around them and must fit the type; whole numbers have no fraction. Bad records carry the
    reason: 'open_quote', 'field_count', or 'bad_value:' and the first column that does not fit.
    """
    last = F.regexp_replace("text", "\r$", "")
    data = records.where(~F.col("header")).withColumn("_text", last).where("_text <> ''")
    fields = csv.tokens(F.col("_text"), delimiter)
    split = computed_once(data.select("file_path", "block", "n", "text", "complete",
                                      fields.alias("_fields")))
    fits = F.col("complete") & F.coalesce(F.size("_fields") == len(schema), F.lit(False))
    named = computed_once(split.select(
        "file_path", "block", "n", "text", "complete", fits.alias("_fits"),
        *[F.when(fits, csv.field_text(F.col("_fields")[i])).alias(f"_v{i}")
          for i in range(len(schema))]))
    values, broken = [], F.when(~F.col("complete"), "open_quote").when(~F.col("_fits"), "field_count")
    for i, f in enumerate(schema.fields):
        value, text = col(f"_v{i}"), F.trim(col(f"_v{i}"))
        if not isinstance(f.dataType, T.StringType):
            value = F.when(text != "", text.try_cast(f.dataType))
            wrong = (text != "") & value.isNull()
            if isinstance(f.dataType, T.IntegralType):
                wrong = wrong | (text != "") & ~text.rlike(csv.WHOLE_TEXT)
            broken = broken.when(wrong, f"bad_value:{f.name}")
        values.append(value.alias(f.name))
    checked = computed_once(named.select("file_path", "block", "n", "text", broken.alias("_reason"),
                                         F.struct(*values).alias("_row")))
    return (checked.where("_reason is null").select("file_path", "_row.*"),
            checked.where("_reason is not null").select(
                "file_path", "block", "n", F.col("_reason").alias("reason"), "text"))
