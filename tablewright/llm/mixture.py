"""Mix sources to target weights by pivotal dependent rounding.

Every document gets a fractional number of copies: its source's target over its source's size.
Rounding works on pairs. Words move at random from one document's fraction to the other's until
one of them is whole, so the words taken from the pair stay the same, and each document is copied
as often as its fraction says on average. Each task rounds a bounded chunk of one source and is
left with at most one fraction; the left-over documents meet in further rounds, a thousand chunks
at a time, until one per source remains and is rounded by a draw of its own. A source therefore
misses its target by less than one document.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.common import stored
from tablewright.operators.reference import bounded_broadcast
from tablewright.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
CHUNK_ROWS = 2_000
FAN_IN = 1000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources take ``weights`` in the order of their names by code point, NULL last, over and over.
    Together they get ``share`` times all sizes, by weight; a target stops at ``most`` times its
    source's size and the excess is shared again by weight among the others.

    Sources reach their limit in the order of limit over weight. The level at which the others
    share is the highest one found when the sources before each are at their limits.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source"))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = (F.sum("source_size").over(everything) * share
            - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    return (sizes.withColumn("weight", weight)
            .withColumn("limit", F.col("source_size") * float(most))
            .withColumn("level", left / F.sum("weight").over(after))
            .withColumn("target", F.when(F.lit(share >= most), F.col("limit")).otherwise(
                F.least("limit", F.col("weight") * F.max("level").over(everything))))
            .drop("weight", "limit", "level"))


def round_pairs(sizes: Sequence[int], fractions: Sequence[float],
                rng: random.Random) -> tuple[list[float], int | None]:
    """Round fractions to 0 or 1 pair by pair; the second value is the row left fractional."""
    out, held = list(fractions), None
    for i, q in enumerate(out):
        if not 0 < q < 1:
            continue
        if held is None:
            held = i
            continue
        p, a, b = out[held], sizes[held], sizes[i]
        up, down = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if rng.random() * (up + down) < down:
            full = (1 - p) * a <= q * b
            p, q = (1.0, q - up / b) if full else (p + up / a, 0.0)
        else:
            empty = p * a <= (1 - q) * b
            p, q = (0.0, q + down / b) if empty else (p - down / a, 1.0)
        out[held], out[i] = (min(max(x, 0.0), 1.0) if 1e-9 < x < 1 - 1e-9 else float(round(x))
                             for x in (p, q))
        held = held if 0 < out[held] < 1 else i if 0 < out[i] < 1 else None
    return out, held


def copies_by_source(rows: DataFrame, seed: int = 11) -> DataFrame:
    """Replace ``ratio`` (copies wanted per document) by the whole number ``copies``.

    ``rows``: doc_id, source, size, source_rows, ratio and any other columns. Reruns agree:
    chunks, their order and the random draws depend on the rows' values alone. Documents without
    words do not count towards a target and are rounded by a draw of their own.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    whole = F.floor("ratio").cast("double")
    rows = (rows.withColumn("whole", whole).withColumn("fraction", F.col("ratio") - whole)
            .withColumn("fraction", F.when((F.col("size") > 0) | (F.col("fraction") == 0),
                                           F.col("fraction"))
                        .otherwise((draw < F.col("fraction")).cast("double")))
            .withColumn("chunk", F.pmod(F.xxhash64("doc_id", "size"),
                                        F.ceil(F.col("source_rows") / CHUNK_ROWS)))
            .withColumn("open", F.lit(True)))
    schema = rows.schema

    def settle(level: int, last: bool):
        def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(["size", "doc_id"], kind="stable", ignore_index=True)
            rng = random.Random(f"{seed} {level} {key[0]} {key[1]}")
            values, held = round_pairs(pdf["size"].tolist(), pdf["fraction"].tolist(), rng)
            if last and held is not None:
                values[held], held = float(rng.random() < values[held]), None
            pdf["fraction"] = values
            pdf["open"] = [i == held for i in range(len(pdf))]
            return pdf
        return run

    most = rows.agg(F.max(F.ceil(F.col("source_rows") / CHUNK_ROWS))).first()[0] or 1
    done, todo, level = [], rows, 0
    while True:
        out = todo.groupBy("source", "chunk").applyInPandas(settle(level, most <= 1), schema)
        if most <= 1:
            done.append(out)
            break
        out = stored(out, "rounded")
        done.append(out.where("not open"))
        todo = out.where("open").withColumn("chunk", F.floor(F.col("chunk") / FAN_IN))
        most, level = -(-most // FAN_IN), level + 1
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return (result.withColumn("copies", (F.col("whole") + F.col("fraction")).cast("long"))
            .drop("whole", "fraction", "chunk", "open", "ratio"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: doc_id, text_key, size, source, source_size,
    source_rows, target, copies.

    Size is the number of words (none for a missing text); ``text_key`` is a hash of the text.
    Sources with a NULL name form one source. A source without words has a target of 0.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(docs.select("doc_id", "source", words.alias("size"),
                              F.xxhash64("text").alias("text_key")), "sizes")
    totals = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                       F.count("*").alias("source_rows")),
                            weights, share, most)
    totals = bounded_broadcast(totals.withColumnRenamed("source", "_name"))
    rows = rows.join(totals, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
    return copies_by_source(rows.withColumn("ratio", F.coalesce(ratio, F.lit(0.0))))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix over all documents: words taken per document, repeats counted."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it takes it; columns as in ``docs``.

    Equal rows share their copies out among themselves.
    """
    mix = mix_sources(docs).groupBy("doc_id", "text_key").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("rows"))
    keys = [F.col("doc_id").eqNullSafe(F.col("row.doc_id")), F.col("text_key") == F.col("key")]
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key"))
    place = F.row_number().over(Window.partitionBy("row.doc_id", "key").orderBy(F.lit(0)))
    own = F.expr("copies div rows + if(place <= copies % rows, 1, 0)")
    return (rows.join(mix, keys[0] & keys[1]).withColumn("place", place).withColumn("own", own)
            .where("own > 0").select("row", F.explode(F.expr("sequence(1, own)")))
            .select("row.*"))
