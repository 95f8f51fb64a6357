"""Near copies and repeated passages against plain brute-force versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from tablewright.llm.common import window_hashes
from tablewright.llm.near_copies import block_keys, near_copies, one_of_each
from tablewright.llm.repeats import PHRASE, WINDOW, remove_repeats, repeated_passages, windows_at

from .corpus import as_rows, documents


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + width])
                     for i in range(max(1, len(words) - width + 1))) if words else frozenset()


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_groups_match_all_pairs(spark, width, percent):
    docs = documents(spark)
    rows = [(r.doc_id, shingles(r.text, width)) for r in docs.collect()]
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = [(doc, len(s), min((d for (d, _), g in zip(rows, group) if g == group[i]
                                   and d is not None), default=None))
                for i, (doc, s) in enumerate(rows)]
    found = near_copies(docs, width, percent).select("doc_id", "n_shingles", "component_id")
    assert as_rows(found) == sorted(expected, key=str)


def test_linked_sets_share_a_key():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        for size in (10, 17, 40, 90, 200, 700, 3000):
            base = rng.integers(0, 1 << 62, size * 2).astype(np.uint64)
            gone = int(size * (100 - percent) / 100)  # the most words a linked subset can lack
            a, b = np.unique(base[:size]), np.unique(base[gone:size])
            assert np.intersect1d(block_keys(a, percent), block_keys(b, percent)).size


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark)
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    found = near_copies(docs)
    groups = found.where("n_shingles > 0").select("link").distinct().count()
    assert kept.count() == groups + found.where("n_shingles = 0").count()


def removed(rows: list[tuple], width: int = 20) -> list[tuple]:
    """Each row's words, removed words and checksum, from a table of every window's first place."""
    words = [(-1 if d is None else d, (t or "").encode().split()) for d, t in rows]
    first: dict = {}
    for d, w in words:
        for i in range(len(w) - width + 1):
            window = tuple(w[i:i + width])
            first[window] = min(first.get(window, (d, i)), (d, i))
    out = []
    for (doc, _), (d, w) in zip(rows, words):
        gone = [False] * len(w)
        for i in range(len(w) - width + 1):
            if first[tuple(w[i:i + width])] < (d, i):
                gone[i:i + width] = [True] * width
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        out.append((doc, len(w), sum(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def test_repeats_match_every_window(spark):
    docs = documents(spark)
    found = remove_repeats(docs)
    expected = removed([(r.doc_id, r.text) for r in docs.collect()])
    assert as_rows(found.select("row.doc_id", "n_words", "n_removed", "kept_sha256")) == expected
    for r in found.collect():
        kept = b" ".join((r.text or "").encode().split())
        assert hashlib.sha256(kept).hexdigest() == r.kept_sha256
    assert sum(r[2] for r in expected) > 500


def test_only_windows_with_a_recurring_smallest_phrase_are_compared():
    hashes = np.random.default_rng(3).integers(0, 1 << 62, 300).astype(np.uint64)
    keys, hits = window_hashes(hashes, PHRASE), [40, 41, 90, 200, 299]
    expected = [s for s in range(len(hashes) - WINDOW + 1)
                if s + int(np.argmin(keys[s:s + WINDOW - PHRASE + 1])) + PHRASE - 1 in hits]
    assert windows_at(hits, hashes).tolist() == expected


def test_repeats_across_blocks_of_texts_that_share_a_doc_id(spark, monkeypatch):
    monkeypatch.setattr("tablewright.llm.repeats.BLOCK_BYTES", 2000)
    passages = [" ".join(f"{name}{i}" for i in range(30)) for name in "abc"]
    filler = [" ".join(f"f{n}x{i}" for i in range(100)) for n in range(40)]
    rows = [*enumerate(filler), (0, passages[0]), (1, passages[1]), (2, passages[2]),
            (39, f"{filler[0][:300]} own {passages[0]}"), (39, passages[1] + " own words at the end"),
            (39, " ".join(f"g{i}" for i in range(60)) + " " + passages[2]), (39, passages[2])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = remove_repeats(df).select("row.doc_id", "n_words", "n_removed", "kept_sha256")
    assert as_rows(found) == removed(rows)
    docs = documents(spark)
    found = remove_repeats(docs).select("row.doc_id", "n_words", "n_removed", "kept_sha256")
    assert as_rows(found) == removed([(r.doc_id, r.text) for r in docs.collect()])


def test_sample_table_repeats(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert as_rows(repeated_passages(spark, folder)) == removed([tuple(r) for r in rows])


def test_tiles_find_the_same_groups(spark, monkeypatch):
    docs = documents(spark)
    whole = as_rows(near_copies(docs))
    monkeypatch.setattr("tablewright.llm.near_copies.TILE_DOCUMENTS", 2)
    assert [r[:4] for r in as_rows(near_copies(docs))] == [r[:4] for r in whole]


def test_empty_tables(spark):
    docs = documents(spark).limit(0)
    assert near_copies(docs).count() == 0
    assert one_of_each(docs).count() == 0
    assert remove_repeats(docs).count() == 0
