"""Packing, mixing, sharding and vector search against brute force and their own laws."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm import mixture, packing, shards
from tablewright.llm.search import top_k

from .corpus import as_rows, documents


def test_pieces_hold_the_tokenizers_ids(spark):
    docs = documents(spark)
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    expected = []
    for r in docs.collect():
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2], "<u4")
        ends = sorted(range(len(ids), 0, -1024))
        for k, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append((r.doc_id, k, start, end - start, zlib.crc32(ids[start:end])))
    packed = packing.pack_documents(docs, folder)
    assert as_rows(packed.select("doc_id", "piece", "start", "length", "ids_crc32")) == sorted(
        expected, key=str)
    for _, rows in packed.toPandas().groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
        assert rows["length"].sum() <= 1024


def test_best_fit_meets_its_bound_where_that_is_known():
    lengths = np.array(sorted([700, 324, 600, 424, 512, 512, 1024, 1000, 24] * 20, reverse=True))
    assert len(packing.best_fit(lengths.tolist(), 1024)[2]) == 100
    assert packing.fewest_sequences(lengths, 1024) == 100
    assert packing.fewest_sequences(np.full(10, 513), 1024) == 10  # no two fit together
    assert packing.fewest_sequences(np.full(9, 342), 1024) == 5  # only two fit together


def test_cells_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "CELL_PIECES", 60)
    pieces = spark.range(600).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"),
                                     (F.pmod(F.xxhash64("id"), F.lit(700)) + 100).alias("length"))
    packed = packing.pack(pieces)
    assert packed.count() == 600
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert filled.where("n > 1024").count() == 0
    lengths = np.array([r.length for r in pieces.collect()])
    assert filled.count() <= 1.1 * packing.fewest_sequences(lengths, 1024)


def test_mix_meets_its_targets(spark):
    docs = documents(spark)
    mix = mixture.mix_sources(docs)
    rows = mix.collect()
    total = sum(len((r.text or "").encode().split()) for r in docs.collect())
    assert sum(r["size"] for r in rows) == total
    by_source: dict = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
        assert 0 <= r.copies <= 2
    names = sorted((s for s in by_source if s is not None)) + [None]
    sizes = [sum(r["size"] for r in by_source[s]) for s in names]
    weights, targets = [5, 2, 1, 5], [0.0] * 4
    left, open_ = 1.5 * total, set(range(4))
    while open_:  # share by weight, stop at the limits, share the excess again
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] > 2 * sizes[i]}
        for i in full or open_:
            targets[i] = 2.0 * sizes[i] if full else level * weights[i]
            left -= targets[i]
        open_ -= full or open_
    for name, target in zip(names, targets):
        group = by_source[name]
        assert abs(group[0].target - target) < 1e-6 * total
        taken = sum(r.copies * r["size"] for r in group)
        assert abs(taken - target) <= max(r["size"] for r in group)
    assert as_rows(mixture.mix_sources(docs.repartition(5))) == as_rows(mix)


def test_left_over_fractions_meet_again(spark, monkeypatch):
    monkeypatch.setattr(mixture, "CHUNK_ROWS", 10)
    monkeypatch.setattr(mixture, "FAN_IN", 3)
    rows = mixture.mix_sources(documents(spark)).collect()
    for source in {r.source for r in rows}:
        group = [r for r in rows if r.source == source]
        taken = sum(r.copies * r["size"] for r in group)
        assert abs(taken - group[0].target) <= max(r["size"] for r in group)


def test_documents_are_repeated_as_the_mix_says(spark):
    docs = documents(spark)
    copies = {}
    for r in mixture.mix_sources(docs).collect():
        copies[r.doc_id, r.text_key] = copies.get((r.doc_id, r.text_key), 0) + r.copies
    out = mixture.repeat_documents(docs)
    assert out.columns == docs.columns
    found = {(r.doc_id, r.k): r.n for r in out.groupBy(
        "doc_id", F.xxhash64("text").alias("k")).agg(F.count("*").alias("n")).collect()}
    assert found == {k: n for k, n in copies.items() if n}


def test_shards_grow_into_the_new_one_only(spark):
    ids = spark.range(20000).select(
        *(shards.shard_of(F.col("id"), shards.shard_tree(n)).alias(f"s{n}") for n in (8, 9, 10)))
    assert ids.where("s8 <> s9 and s9 <> 8 or s9 <> s10 and s10 <> 9").count() == 0
    sizes = [r[1] for r in ids.groupBy("s9").count().collect()]
    assert len(sizes) == 9 and max(sizes) < 1.15 * 20000 / 9 and min(sizes) > 0.85 * 20000 / 9


def test_weights_move_documents_in_their_subtree_only(spark):
    before = {"a": {"x": {0: 1.0, 1: 1.0}, "y": {2: 2.0}}, "b": {"z": {3: 4.0}}}
    after = {"a": {"x": {0: 2.0, 1: 0.0}, "y": {2: 2.0}}, "b": {"z": {3: 4.0}}}
    moved = spark.range(5000).select(shards.shard_of(F.col("id"), before).alias("old"),
                                     shards.shard_of(F.col("id"), after).alias("new"))
    assert {tuple(r) for r in moved.where("old <> new").distinct().collect()} == {(1, 0)}


def test_slots_have_no_gaps(spark, data_root):
    placed = shards.place_documents(spark, f"{data_root}/sf0.001").toPandas()
    for _, rows in placed.groupby("shard"):
        assert sorted(rows["slot"]) == list(range(len(rows)))


def brute_top_k(rows: list[tuple], k: int) -> list[tuple]:
    def whole(v):
        if v is None or any(x is None or not np.isfinite(x) for x in v):
            return None
        return [int(np.floor(256 * float(x))) for x in v]

    fine = [(i, w) for i, w in ((i, whole(v)) for i, v in rows) if w is not None]
    out = []
    for q, (doc, a) in enumerate(fine):
        if doc is not None and doc % 5 == 0:
            scores = sorted(((-sum(x * y for x, y in zip(a, b)), i is None, i or 0)
                             for j, (i, b) in enumerate(fine) if j != q))[:k]
            out += [(doc, r + 1, None if missing else i, -s)
                    for r, (s, missing, i) in enumerate(scores)]
    return sorted(out, key=str)


def test_top_k_of_large_vectors(spark, monkeypatch):
    monkeypatch.setattr("tablewright.llm.search.BLOCK_VECTORS", 20)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=20) * (1e6 if i % 2 else 1))])
            for i in range(100)]
    rows += [(200 + i, [2e6] * 19 + [2e6 + i / 4]) for i in range(8)]  # equal as doubles
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    assert as_rows(top_k(df, F.col("vec_id") % 5 == 0, 5)) == brute_top_k(rows, 5)
    huge = [(i, [float(x), 1.0]) for i, x in enumerate((3e38, 1e30, -1e30, 2e30, 0.0))]
    df = spark.createDataFrame(huge, df.schema)
    found = top_k(df, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [
        (3, 2**63 - 1), (1, 2**63 - 1), (4, 1 << 16), (2, -2**63)]


def test_top_k_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("tablewright.llm.search.BLOCK_VECTORS", 50)
    monkeypatch.setattr("tablewright.llm.search.BLOCK_QUERIES", 15)
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=20) / 4)]) for i in range(200)]
    rows += [(5, rows[5][1]), (5, rows[6][1]), (7, rows[5][1]), (300, rows[5][1]),  # copies
             (None, rows[10][1]), (10, None), (15, [None] * 20), (20, [float("nan")] * 20),
             (25, [float("inf")] * 20), (30, []), (35, [0.5, -0.5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    assert as_rows(top_k(df, F.col("vec_id") % 5 == 0, 5)) == brute_top_k(rows, 5)
    assert top_k(df.limit(0), F.lit(True), 5).count() == 0
    few = spark.createDataFrame(rows[:3], df.schema)
    assert as_rows(top_k(few, F.col("vec_id") % 5 == 0, 5)) == brute_top_k(rows[:3], 5)
