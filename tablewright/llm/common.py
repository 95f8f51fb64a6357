"""Helpers the corpus operators share: hashing words, storing a step, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.session import new_work_dir

# Stands for a missing doc_id where rows are ordered by it.
NO_ID = -(1 << 63)
HASHES = 1 << 48
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
K1 = np.uint64(0x9E3779B97F4A7C15)
K2 = np.uint64(0xD6E8FEB86659FD93)
SHIFT = np.uint64(32)


def stored(df: DataFrame, purpose: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The written table is computed once, however often it is read, and survives the loss of
    executors. With ``batch_rows``, Python gets so many rows at a time meanwhile, which keeps the
    buffers of tasks small where rows hold long texts.
    """
    spark = df.sparkSession
    path, usual = new_work_dir(spark, purpose), spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(batch_rows or usual))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, usual)
    out = spark.read.schema(df.schema).parquet(path)
    out.stored_in = path
    return out


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` wrote in this run and that nothing reads any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(table.stored_in)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class Blocks:
    """Consecutive blocks of rows by a bigint ``key``, of about ``size`` rows each.

    Block numbers rise with the key and equal keys share a block. What the driver keeps is one
    entry per block: its number, smallest and largest key, and the rows in the blocks before it.
    """

    def __init__(self, rows: DataFrame, key: str, size: float):
        count = max(1, round(rows.count() / size))
        shares = [i / count for i in range(1, count)] or [0.5]
        cuts = rows.agg(F.percentile_approx(key, shares, 100 * count)).first()[0] or []
        self.cuts = np.array(sorted(set(cuts[:count - 1])), np.int64)
        found = rows.groupBy(self.of(key).alias("block")).agg(
            F.min(key), F.max(key), F.count("*")).collect()
        self.blocks, before = [], 0
        for block, low, high, n in sorted(map(tuple, found)):
            self.blocks.append((block, low, high, before))
            before += n

    def of(self, key: str) -> Column:
        """The block of ``key``."""
        cuts = self.cuts

        @F.pandas_udf("long")
        def block(keys: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(cuts, keys.to_numpy(), side="left"))

        return block(key)


def labelled_sample(rows: DataFrame, label: str, most: int, by: list[str]) -> DataFrame:
    """At most about ``most`` of the labelled rows, chosen by a hash of the columns ``by``.

    Reruns choose the same rows. Each label is sampled by itself: the rarer ones keep all their
    rows as long as these fit into an equal share of ``most``. ``label`` has few distinct values.
    """
    sizes = sorted((n, value) for value, n in rows.groupBy(label).count().collect())
    if sum(n for n, _ in sizes) <= most:
        return rows
    left, limits = most, []
    for i, (n, value) in enumerate(sizes):
        taken = min(n, left // (len(sizes) - i))
        left -= taken
        limits += [F.lit(value), F.lit(HASHES * taken // n)]
    return rows.where(F.pmod(F.xxhash64(*by, F.lit(7)), F.lit(HASHES))
                      < F.create_map(*limits)[F.col(label)])


def utf8(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The texts of a batch as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller parts, so that what a task derives from one stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ordered pair of hashes."""
    x = a * K1 + b
    x ^= x >> SHIFT
    x *= K2
    x ^= x >> SHIFT
    return x


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every run of ``width`` consecutive words (none if there are fewer).

    Runs of 1, 2, 4, ... words are doubled up, so a width of 20 takes five steps.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    out, done, run, size = None, 0, hashes, 1
    while True:
        if width & size:
            piece = run[done:done + n]
            out = piece if out is None else mix(out, piece)
            done += size
        if size * 2 > width:
            return out
        run = mix(run[:len(run) - size], run[size:])
        size *= 2


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of an edge list: columns ``node``, ``root`` (its smallest node).

    ``edges`` has two bigint columns. Every round points each node's neighbours at its smallest
    neighbour, first the larger ones, then the smaller ones, until nothing changes. Nodes
    without edges, and the roots themselves, are not listed. The minima are computed before
    the shuffle, and a node with very many edges only enters joins that can be split.
    """
    a, b = edges.columns
    current = stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                     .where("u <> v").distinct(), "edges")
    state = _state(current)
    while True:
        both = current.union(current.select("v", "u"))
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"),
                                                          F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"),
                                                            F.col("m").alias("v"))
        current = stored(small.union(low).distinct(), "edges")
        before, state = state, _state(current)
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first())
