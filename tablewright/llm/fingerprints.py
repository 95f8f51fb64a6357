"""SimHash fingerprints, their likeness, and the search for near ones.

Each distinct pair of neighbouring words votes on every bit with the bits of its hash, weighted by
how often it occurs. Similar texts get fingerprints that differ in few bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import NO_ID, Blocks, mix, stored, window_hashes, word_hashes
from tablewright.sources.tables import read_table

BITS = 256
BLOCK_ROWS = 5_000
# Near fingerprints differ in fewer bits than they have 32-bit words, so one word is equal.
WORDS = BITS // 32
RADIUS = WORDS - 1
# Fingerprints with an equal word are compared in parts of this size, many parts in a task.
PART_PRINTS = 2_000
TASK_PRINTS = 20_000
# One number per 64 bits of a fingerprint, mixed into the hash of a term.
SALTS = np.array([[0x243F6A8885A308D3], [0x13198A2E03707344], [0xA4093822299F31D0],
                  [0x082EFA98EC4E6C89]], np.uint64)


def simhash(text: str) -> np.ndarray:
    """The fingerprint as ``BITS`` / 8 bytes; all zero for a text without words."""
    words = word_hashes(text.lower().encode().split())
    terms, counts = np.unique(window_hashes(words, 2) if len(words) > 1 else words,
                              return_counts=True)
    votes = np.zeros(BITS, np.float32)
    weights = (1 + np.log(counts)).astype(np.float32)
    for i in range(0, len(terms), 8192):
        part, weight = terms[i:i + 8192], weights[i:i + 8192]
        wide = np.ascontiguousarray(mix(part[None, :], SALTS).T)
        bits = np.unpackbits(wide.view(np.uint8), axis=1).astype(np.float32)
        votes += 2 * (weight @ bits) - weight.sum()
    return np.packbits(votes > 0)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The cosine similarity that two fingerprints stand for, from 0 (unrelated) to 1 (equal)."""
    differing = int(np.bitwise_count(a ^ b).sum())
    return float(max(0.0, np.cos(np.pi * differing / BITS)))


def with_next(docs: DataFrame) -> DataFrame:
    """Bring each document and its successor by descending doc_id into one task, in order.

    Documents are cut by doc_id into blocks of about ``BLOCK_ROWS``. The first rows of a block
    are also sent to the end of the block before it (``extra``), and those of the first block to
    the last, so the successor is always the next row. A missing doc_id comes last; rows that
    share a doc_id are ordered by text.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), "doc_id",
                       F.coalesce("text", F.lit("")).alias("text"))
    blocks = Blocks(rows.select("key"), "key", BLOCK_ROWS)
    tops = [(high, block) for block, _, high, _ in blocks.blocks]
    # The largest key of a block follows the smallest one of the block above.
    above = {high: tops[(i + 1) % len(tops)][1] for i, (high, _) in enumerate(tops)}

    @F.pandas_udf("long")
    def block_above(keys: pd.Series) -> pd.Series:
        return keys.map(above).astype("Int64")

    places = F.array(F.struct(blocks.of("key").alias("block"), F.lit(False).alias("extra")),
                     F.struct(block_above("key").alias("block"), F.lit(True).alias("extra")))
    return (rows.withColumn("place", F.explode(places)).where("place.block is not null")
            .select("place.*", "key", "doc_id", "text")
            .repartition(len(tops) or 1, "block")
            .sortWithinPartitions("block", "extra", F.desc("key"), "text"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it that ends like the next document.

    In the edited text the last third of the code points (rounded down) is replaced by as many
    from the start of the next document. A missing text counts as empty.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
             "near_edited", "near_next"]
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            out = []
            for block, extra, doc_id, text in zip(*(batch.column(c).to_pylist() for c in
                                                    ("block", "extra", "doc_id", "text"))):
                if held is None and extra:
                    continue
                own = simhash(text)
                if held is not None:
                    last_id, last_text, last = held
                    third = len(last_text) // 3
                    edited = last_text[:len(last_text) - third] + text[:third]
                    changed = simhash(edited)
                    out.append((last_id, len(last_text),
                                hashlib.sha256(edited.encode()).hexdigest(), last.tobytes().hex(),
                                changed.tobytes().hex(), likeness(last, changed),
                                likeness(last, own)))
                held = None if extra else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out],
                                             schema=pa.schema(list(zip(names, (
                                                 pa.int64(), pa.int64(), pa.string(), pa.string(),
                                                 pa.string(), pa.float64(), pa.float64())))))

    return with_next(docs).select("block", "extra", "doc_id", "text").mapInArrow(run, schema)


def differing_bits(a: Column, b: Column) -> Column:
    """The Hamming distance of two fingerprints in hexadecimal."""
    def part(c: Column, i: int) -> Column:
        return F.conv(F.substring(c, i, 16), 16, -10).cast("long")

    total = F.lit(0)
    for i in range(1, BITS // 4, 16):
        total = total + F.bit_count(part(a, i).bitwiseXOR(part(b, i)))
    return total


def near_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart: a, b (a < b), distance.

    A fingerprint is cut into ``radius`` + 1 blocks. Two that differ in at most ``radius`` bits
    agree in a whole block, so one table per block, led by that block, finds every pair. Equal
    fingerprints are one entry: ``prints`` has a column ``fingerprint``, and repeats and missing
    values are left out.
    """
    digits = BITS // 4
    edges = [i * digits // (radius + 1) for i in range(radius + 2)]
    tables = F.array(*(F.substring("fingerprint", lo + 1, hi - lo)
                       for lo, hi in zip(edges, edges[1:])))
    rows = (prints.where("fingerprint is not null").select("fingerprint").distinct()
            .select("fingerprint", F.posexplode(tables).alias("table", "lead")))
    a, b = rows.withColumnRenamed("fingerprint", "a"), rows.withColumnRenamed("fingerprint", "b")
    return (a.join(b, ["table", "lead"]).where("a < b")
            .withColumn("distance", differing_bits(F.col("a"), F.col("b")))
            .where(F.col("distance") <= radius).select("a", "b", "distance").distinct())


def near_pairs_in(tile: np.ndarray, side: np.ndarray, table: np.ndarray, words: np.ndarray,
                  radius: int) -> np.ndarray:
    """For every row, how many rows of its tile are near; rows are ordered by tile.

    Rows of one side are not compared, but for side 0. A pair counts in the table of its first
    equal word only.
    """
    near, at, step = np.zeros(len(tile), np.int64), np.arange(len(tile)), 0
    while len(at):
        step += 1
        at = at[at + step < len(tile)]
        at = at[tile[at] == tile[at + step]]
        a = at[(side[at] == 0) | (side[at] != side[at + step])]
        differing = words[a] ^ words[a + step]
        found = a[(np.bitwise_count(differing).sum(axis=1) <= radius)
                  & ((differing == 0).argmax(axis=1) == table[a])]
        near[found] += 1
        near[found + step] += 1
    return near


def near_counts(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """How many other fingerprints are at most ``radius`` bits away: fingerprint, n_near.

    ``radius`` is at most ``RADIUS``. Equal fingerprints are one entry; those without a near one
    are not listed. One table per word leads to the candidates, as in ``near_fingerprints``, but
    pairs are counted where they meet and never become rows.
    """
    words = F.array(*(F.substring("fingerprint", 8 * i + 1, 8) for i in range(WORDS)))
    rows = stored(prints.where("fingerprint is not null").select("fingerprint").distinct(),
                  "fingerprints").select("fingerprint", F.posexplode(words).alias("table", "lead"))
    groups = stored(rows.groupBy("table", "lead").agg(F.count("*").alias("n")).where("n > 1")
                    .withColumn("parts", F.ceil(F.col("n") / PART_PRINTS)), "groups")
    tasks = (groups.agg(F.sum(F.expr("n * parts"))).first()[0] or 0) // TASK_PRINTS + 1
    tiles = (rows.join(groups, ["table", "lead"])
             .withColumn("part", F.expr("pmod(xxhash64(fingerprint), parts)"))
             .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
             .select(F.unhex("fingerprint").alias("print"), "table",
                     F.xxhash64("table", "lead", F.least("part", "other"),
                                F.greatest("part", "other")).alias("tile"),
                     F.expr("cast(signum(part - other) as int)").alias("side"))
             .withColumn("task", F.pmod("tile", F.lit(tasks))))

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("tile")
        tile, side, table = (rows.column(c).to_numpy() for c in ("tile", "side", "table"))
        bits = np.frombuffer(b"".join(rows.column("print").to_pylist()), np.uint32)
        near = near_pairs_in(tile, side, table, bits.reshape(-1, WORDS), radius)
        return pa.table({"print": rows.column("print"), "n": near}).filter(pa.array(near > 0))

    return (tiles.groupBy("task").applyInArrow(run, "print binary, n long").groupBy("print")
            .agg(F.sum("n").alias("n_near"))
            .select(F.lower(F.hex("print")).alias("fingerprint"), "n_near"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions.

    ``n_near`` is the number of other fingerprints of documents within ``RADIUS`` bits.
    """
    found = stored(compare_edited(read_table(spark, tables_dir, "documents")), "edited")
    return found.join(near_counts(found), "fingerprint", "left").select(
        *found.columns, F.coalesce("n_near", F.lit(0)).alias("n_near"))
