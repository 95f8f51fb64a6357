"""Ranked lexical search: the documents that best match the terms of each query text.

Term at a time with limited accumulators: every task holds the postings of some documents and goes
through a query's terms from the rarest on. A document gets an accumulator when a term first finds
it. Once the terms that are left could not lift a new document to the k-th best partial score, no
accumulators are added, and the ones there are updated to their exact scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.common import slices, stored, utf8
from tablewright.sources.tables import read_table

# Queries are asked in blocks of about this many, so the driver and the tasks hold one block.
BLOCK_QUERIES = 2_000
# Documents whose postings are searched together.
BATCH_DOCUMENTS = 10_000
NO_ID = (1 << 63) - 1
# Everything but 0-9, A-Z, a-z and characters beyond ASCII parts terms; A-Z become a-z.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in order, with repeats."""
    return (text or b"").translate(TERM_BYTES).split()


def postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """One row per document with terms: doc_id, n_terms, and the number and count of each of its
    terms that the vocabulary holds."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [terms(text) for text in utf8(batch, "text")]
            sizes = np.array([len(t) for t in found], np.int64)
            numbers = np.fromiter((vocabulary.get(w, -1) for t in found for w in t), np.int64,
                                  sizes.sum())
            place = np.repeat(np.arange(len(found)), sizes) << 32 | numbers
            place, times = np.unique(place[numbers >= 0], return_counts=True)
            cuts = np.searchsorted(place, np.arange(len(found) + 1) << 32).astype(np.int32)
            out = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes)] + [pa.ListArray.from_arrays(
                    cuts, pa.array(x.astype(np.int32))) for x in (place & 0xFFFFFFFF, times)],
                names=["doc_id", "n_terms", "terms", "times"])
            yield out.filter(pa.array(sizes > 0))

    return docs.select("doc_id", "text").mapInArrow(
        index, "doc_id long, n_terms long, terms array<int>, times array<int>")


class Postings:
    """The postings of a batch of documents by term, with each one's share of a score."""

    def __init__(self, batch: pa.RecordBatch, n_docs: int, n_terms: int):
        self.ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
        terms, times = (batch.column(c) for c in ("terms", "times"))
        sizes = batch.column("n_terms").to_numpy()
        doc = np.repeat(np.arange(len(sizes)), terms.value_lengths().to_numpy())
        times = times.flatten().to_numpy().astype(np.int64)
        length = 75 + 25 * sizes * n_docs // n_terms
        share = 1_000_000_000 * times // (1000 * times + 12 * length[doc])
        number = terms.flatten().to_numpy()
        order = np.argsort(number, kind="stable")
        self.docs, self.share, number = doc[order], share[order], number[order]
        at = np.flatnonzero(np.diff(number, prepend=-1))
        most = np.maximum.reduceat(self.share, at) if len(at) else at
        self.parts = {int(number[i]): (i, end, int(top)) for i, end, top in
                      zip(at, np.append(at[1:], len(number)), most)}

    def best(self, query: list[tuple[int, int]], k: int, floor: int) -> tuple[np.ndarray, ...]:
        """doc_ids and exact scores of all documents that may be among the k best.

        ``query`` lists terms and weights, rarest first. Scores below ``floor`` do not matter.
        """
        query = [(*self.parts[t], w) for t, w in query if t in self.parts and w > 0]
        left = np.cumsum([top * w for *_, top, w in query][::-1])[::-1]
        score, live = np.zeros(len(self.ids), np.int64), None
        for (start, end, _, weight), rest in zip(query, left):
            if live is None:
                if floor <= rest <= score.max() and len(score) > k:
                    floor = max(floor, int(np.partition(score, len(score) - k)[-k]))
                if rest < floor:
                    live = np.flatnonzero(score)
            docs, gain = self.docs[start:end], self.share[start:end] * weight
            if live is None:
                score[docs] += gain
            else:
                at = np.minimum(np.searchsorted(docs, live), len(docs) - 1)
                hit = docs[at] == live
                score[live[hit]] += gain[at[hit]]
        found = np.flatnonzero(score >= max(floor, 1))
        return self.ids[found], score[found]


def ranked(index: DataFrame, queries: list[list[tuple[int, int]]], k: int, n_docs: int,
           n_terms: int) -> DataFrame:
    """Each task's k best documents for every query: query, doc_id, score."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not queries:
            return
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in slices(batches, BATCH_DOCUMENTS):
            held = Postings(batch, n_docs, n_terms)
            for q, query in enumerate(queries):
                ids, scores = best[q]
                floor = int(scores[-1]) if len(scores) == k else 0
                more = held.best(query, k, floor)
                ids, scores = (np.concatenate(x) for x in zip((ids, scores), more))
                order = np.lexsort((ids, -scores))[:k]
                best[q] = ids[order], scores[order]
        numbers = np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers), *(pa.array(np.concatenate(x)) for x in zip(*best))],
            names=["query", "doc_id", "score"])

    return index.mapInArrow(search, "query long, doc_id long, score long")


def search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The k best documents for each item_id and text of one block."""
    rows = items.collect()
    asked = [Counter(terms((r.text or "").encode())) for r in rows]
    vocabulary = {w: i for i, w in enumerate(sorted(set().union(*asked)))}
    index = stored(postings(docs, vocabulary), "postings")
    n_docs, n_terms = index.agg(F.count("*"), F.sum("n_terms")).first()
    holders = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
              for t, n in holders.items()}
    queries = [[(t, weight[t] * query[w]) for n, t, w in sorted(
        (holders[vocabulary[w]], vocabulary[w], w) for w in query if vocabulary[w] in holders)]
        for query in asked]
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    numbered = docs.sparkSession.createDataFrame(
        [(q, r.item_id) for q, r in enumerate(rows)],
        T.StructType([T.StructField("query", T.LongType()), items.schema["item_id"]]))
    return (ranked(index, queries, k, n_docs, n_terms or 1)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(F.broadcast(numbered), "query")  # at most a block of queries
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents that score highest for the text of each item: item_id, rank, doc_id, score.

    A document scores for each term of the item, repeats included: the rarer the term and the more
    often it occurs in the document, the higher, less so in long documents. Scores are whole
    numbers; equal ones rank by doc_id, a missing one last, and documents without any term of the
    item are not listed. Missing and empty texts have no terms. Every row is ranked by itself: rows
    that repeat a document take a rank each, items that share an item_id have a list each.
    """
    blocks = -(-items.count() // BLOCK_QUERIES) or 1
    rows = items.select("item_id", "text").withColumn(
        "block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = [search_block(docs, rows.where(F.col("block") == b), k) for b in range(blocks)]
    return reduce(DataFrame.union, found)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that best match each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"),
                            read_table(spark, tables_dir, "benchmark"))
