"""Exact top-k search by inner product: columnar branch and bound.

A block of vectors is stored by dimension. Scores build up a few dimensions at a time; the
vectors' and the query's remaining mass bounds what the other dimensions can still add, and only
vectors that can reach the query's best k so far are carried on to the next dimensions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.common import stored
from tablewright.sources.tables import read_table

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
DIMENSIONS = 8
# Squares of larger components are not finite; single-precision vectors never reach it.
LARGEST = 1e150
# Whole numbers below this size are exact as doubles.
EXACT = 1 << 53
LONGS = (-(1 << 63), (1 << 63) - 1)
NO_ID = (1 << 63) - 1


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component x as floor(scale * x), in doubles; NULL for vectors that take no part.

    These are missing vectors and those with a missing or non-finite component.
    """
    def whole(v: Column) -> Column:
        x = v.cast("double") * scale
        return F.when(F.abs(x) < EXACT, F.floor(x).cast("double")).otherwise(x)

    fine = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v)
                    & (F.abs(v.cast("double")) * scale < LARGEST))
    return F.when(fine, F.transform(vector, whole))


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as columns, one row per dimension; missing trailing dimensions are 0."""
    out = np.zeros((width, len(vectors)))
    for i, v in enumerate(vectors):
        out[:len(v), i] = v
    return out


def best_in_block(query: np.ndarray, block: np.ndarray, rest: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` best vectors of a block, ties to the smaller id.

    ``rest[j]`` is the length of each vector over the dimensions from ``j * DIMENSIONS`` on.
    Scores are exact 64-bit numbers, or the nearest one if they do not fit; the scores as doubles
    follow, which put those in order.
    """
    alive, score = np.arange(block.shape[1]), np.zeros(block.shape[1])
    # No sum in doubles is further off than this.
    error = 1e-15 * (len(query) + DIMENSIONS) * np.linalg.norm(query) * rest[0]
    for j, start in enumerate(range(0, len(query), DIMENSIONS)):
        part = slice(start, start + DIMENSIONS)
        score = score + query[part] @ (block[part] if len(alive) == block.shape[1]
                                       else block[part, alive])
        reach = np.linalg.norm(query[start + DIMENSIONS:]) * rest[j + 1][alive] + error[alive]
        if len(alive) > k:
            floor = np.partition(score - reach, len(alive) - k)[len(alive) - k]
            kept = score + reach >= floor
            if not kept.all():
                alive, score = alive[kept], score[kept]
    if len(alive) and np.linalg.norm(query) * rest[0][alive].max() >= EXACT / 2:
        asked = [int(x) for x in query]
        exact = [sum(x * int(y) for x, y in zip(asked, block[:, i])) for i in alive]
        score = np.array([float(x) for x in exact])
        whole = np.array([min(max(x, LONGS[0]), LONGS[1]) for x in exact], np.int64)
    else:
        whole = score.astype(np.int64)
    order = np.lexsort((ids[alive], -score, ~whole))[:k]
    return alive[order], whole[order], score[order]


def top_k(vectors: DataFrame, queries: Column, k: int, scale: int = 256) -> DataFrame:
    """The ``k`` highest inner products of every query row with all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` says which rows are queries. Result:
    query_id, rank, vec_id, score. Ties go to the smaller vec_id, a missing one last. A score beyond
    64 bits is given as the nearest 64-bit number and ranked by its size as a double. Rows that
    repeat a vec_id are rows of their own: a query meets its copies, and repeated queries get
    repeated results.

    Queries and vectors are dealt into blocks and every pair of blocks meets in one task, so the
    memory of a task does not grow with either. Each block is asked for one vector more than
    ``k``, because the query itself is among the rows and is taken out at the end.
    """
    rows = stored(vectors.select(
        F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"),
        F.coalesce(queries, F.lit(False)).alias("is_query"),
        whole_numbers(F.col("embedding"), scale).alias("v")).where("v is not null"), "vectors")
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    blocks, query_blocks = -(-n // BLOCK_VECTORS) or 1, -(-n_queries // BLOCK_QUERIES) or 1

    def block(count: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", "v", F.lit(seed)), F.lit(count))

    def all_of(count: int) -> Column:
        return F.explode(F.expr(f"sequence(0L, {count - 1}L)"))

    asked = (rows.where("is_query").groupBy("vec_id", "v").agg(F.count("*").alias("copies"))
             .withColumn("q", block(query_blocks, 1)).withColumn("b", all_of(blocks)))
    stock = rows.withColumn("b", block(blocks, 2)).withColumn("q", all_of(query_blocks))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            width = max(left["v"].map(len).max(), right["v"].map(len).max())
            columns, asking = matrix(right["v"], width), matrix(left["v"], width)
            # Dimensions where the queries have the most mass come first.
            order = np.argsort(-np.square(asking).sum(axis=1), kind="stable")
            columns, asking = columns[order], asking[order]
            square = np.square(columns)
            rest = [np.sqrt(square[s:].sum(axis=0))
                    for s in range(0, width + DIMENSIONS, DIMENSIONS)]
            ids = right["vec_id"].to_numpy()
            for i, (query_id, copies) in enumerate(zip(left["vec_id"], left["copies"])):
                at, score, size = best_in_block(asking[:, i], columns, rest, ids, k + 1)
                own = (ids[at] == query_id) & (columns[:, at] == asking[:, i:i + 1]).all(axis=0)
                found.append(pd.DataFrame({
                    "query_id": query_id, "query": left["key"].iloc[i], "copies": copies,
                    "vec_id": ids[at], "score": score, "size": size, "own": own}))
        return pd.concat(found) if found else pd.DataFrame(
            {c: [] for c in ("query_id", "query", "copies", "vec_id", "score", "size", "own")})

    near = (asked.withColumn("key", F.xxhash64("v")).groupBy("q", "b")
            .cogroup(stock.groupBy("q", "b")).applyInPandas(
                run, "query_id long, query long, copies long, vec_id long, score long, size double, "
                     "own boolean"))
    by = Window.partitionBy("query_id", "query")
    order = [F.desc("score"), F.desc("size"), F.asc("vec_id")]
    # One of the rows equal to the query is the query itself.
    self_at = F.min(F.when(F.col("own"), F.col("place"))).over(by)
    return (near.withColumn("place", F.row_number().over(by.orderBy(*order, F.desc("own"))))
            .where(F.col("place") <= k + 1).withColumn("self", self_at)
            .where("self is null or place <> self").withColumn(
                "rank", (F.col("place") - F.when(F.col("self") < F.col("place"), 1).otherwise(0))
                .cast("int"))
            .where(F.col("rank") <= k)
            .withColumn("copy", F.explode(F.expr("sequence(1, copies)")))
            .select("query_id", "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every vector whose vec_id is divisible by 50."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
