"""Periodic runs and ranked search against plain brute-force versions."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tablewright.llm.lexical import search_documents
from tablewright.llm.periodic import collapse_runs

from .corpus import SCHEMA, as_rows, documents


def runs_of(words: list) -> list[tuple]:
    """Every run, by trying all periods and skipping multiples of smaller ones."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j - i + q
            part = words[i:i + size]
            if size >= max(6, 4 * q) and not any(
                    part[:-d] == part[d:] for d in range(1, q)):
                found.append((i, size, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def loops(seed: int) -> list[str | None]:
    """Made-up texts of few different words, with loops of many periods in them."""
    rng = random.Random(seed)
    out: list[str | None] = [None, "", " \n", "a", "a a a a a a", "a a a a a", "a b " * 4, "a b " * 3]
    for _ in range(200):
        words: list[str] = []
        size = rng.choice([5, 40, 300])
        while len(words) < size:
            part = rng.choices("abcd", k=rng.choice([1, 2, 3, 5, 8, 17, 40]))
            words += part * rng.choice([1, 1, 2, 3, 4, 5, 9]) + part[:rng.randrange(len(part))]
        out.append("  ".join(words))
    out.append(" ".join(["one"] * 5000 + ["two"] + ["one", "two", "three"] * 3000))
    return out


def test_runs_match_all_periods(spark):
    rows = [(i, t, "en", "a", 1, 2, 3, 4) for i, t in enumerate(loops(1))]
    docs = spark.createDataFrame(rows + [rows[20], (None, *rows[30][1:])], SCHEMA).repartition(3)
    found = collapse_runs(docs.unionByName(documents(spark)))
    assert found.columns == ["row", "text", "runs"]
    texts = {}
    for r in docs.unionByName(documents(spark)).collect():
        texts.setdefault(r.doc_id, set()).add(r.text)
    total = 0
    for r in found.collect():
        runs = [tuple(x) for x in r.runs]
        total += len(runs)
        expected = []
        for text in texts[r.row.doc_id]:
            words = (text or "").split(" ") if not runs else text.split()
            words = [w for w in re.split(r"[ \t-\r]+", text or "") if w]
            if len(words) > 4000:
                expected.append((runs, r.text))
                continue
            gone = {i for s, n, q in runs_of(words) for i in range(s + q, s + n)}
            kept = " ".join(w for i, w in enumerate(words) if i not in gone)
            expected.append((runs_of(words), kept if gone else text))
        assert (runs, r.text) in expected
    assert total > 300
    long = [r for r in found.collect() if r.text == "one two one two three"]
    assert [tuple(x) for x in long[0].runs] == [(0, 5000, 1), (5001, 9000, 3)]
    assert collapse_runs(docs.limit(0)).count() == 0


def best(docs: list[tuple], text: str | None, k: int) -> list[tuple]:
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(t):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in term.findall(t or "")]

    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, all_terms = len(held), sum(sum(c.values()) for _, c in held)
    out = []
    for i, c in held:
        m, score = 75 + 25 * sum(c.values()) * n_docs // all_terms, 0
        for t in terms(text):
            if c[t]:
                df = sum(t in other for _, other in held)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
        if score:
            out.append((-score, i is None, i))
    return [(rank, i, -s) for rank, (s, _, i) in enumerate(sorted(out, key=lambda x: x[:2] + (
        x[2] or 0,))[:k], 1)]


@pytest.mark.parametrize("k", [1, 20, 500])
def test_search_matches_scoring_every_document(spark, monkeypatch, k):
    monkeypatch.setattr("tablewright.llm.lexical.BATCH_DOCUMENTS", 15)
    monkeypatch.setattr("tablewright.llm.lexical.BLOCK_QUERIES", 4)
    docs = documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    items = [(1, rows[3][1]), (2, "bal BEN dum-dum, ONE two! zzz"), (3, None), (4, ""), (5, "zzz"),
             (6, "\U0001f600 Ä word"), (6, "same same bal"), (None, "x"), (8, rows[-1][1])]
    table = spark.createDataFrame(items, "item_id int, text string")
    expected = [(item, *r) for item, text in items for r in best(rows, text, k)]
    assert as_rows(search_documents(docs, table, k)) == sorted(expected, key=str)


def test_search_in_empty_tables(spark):
    docs, items = documents(spark), spark.createDataFrame([(1, "bal")], "item_id int, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
