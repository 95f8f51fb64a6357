"""Repeated strings of bytes against plain brute-force versions."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.suffixes import remove_shared_strings, repeated_prefixes, shared_strings

from .corpus import as_rows, documents


def expected(rows: list[tuple], width: int = 200) -> list[tuple]:
    raw = [(d, (t or "").encode()) for d, t in rows]
    seen = Counter(t[i:i + width] for _, t in raw for i in range(len(t) - width + 1))
    out = []
    for d, t in raw:
        gone = np.zeros(len(t) + 1, np.int64)
        for i in range(len(t) - width + 1):
            if seen[t[i:i + width]] > 1:
                gone[i] += 1
                gone[min(i + width, len(t))] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = bytes(np.frombuffer(t, np.uint8)[~gone])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        out.append((d, len(t), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def found(docs) -> list[tuple]:
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return as_rows(remove_shared_strings(docs).select(
        "row.doc_id", F.octet_length("kept") + gone, gone, F.size("removed"), F.sha2("kept", 256)))


@pytest.mark.parametrize("letters,length", [(2, 1), (2, 7), (3, 12), (200, 3)])
def test_prefixes_match_counting(letters, length):
    rng = np.random.default_rng(letters)
    text = rng.integers(1, letters + 1, 700).astype(np.int16)
    text[300:340] = text[20:60]
    text[-1] = 0
    strings = [tuple(text[i:i + length]) for i in range(len(text) - length + 1)]
    times = Counter(strings)
    assert repeated_prefixes(text, length)[:len(strings)].tolist() == [times[s] > 1 for s in strings]


def passages(seed: int) -> list[tuple]:
    """Made-up texts that share strings of about 200 bytes, with different text around them."""
    rng = random.Random(seed)

    def noise(n: int) -> str:
        return "".join(rng.choice("abcdefgh ijklé") for _ in range(n))

    shared = [noise(n) for n in (150, 198, 199, 200, 201, 230, 900)]
    out = []
    for i in range(120):
        parts = [noise(rng.choice([0, 1, 5, 80, 300]))]
        for _ in range(rng.randrange(3)):
            text = rng.choice(shared)
            if rng.random() < 0.4:  # an edit
                at = rng.randrange(len(text))
                text = text[:at] + noise(1) + text[at + 1:]
            parts += [text, noise(rng.choice([0, 1, 60]))]
        out.append((i, "".join(parts)))
    return out + [(500, "ab" * 400), (501, "x" * 200), (502, "y" * 201), (503, noise(20_000))]


@pytest.mark.parametrize("share", [4_000, 3])
def test_removed_bytes_match_counting_all_strings(spark, monkeypatch, share):
    monkeypatch.setattr("tablewright.llm.suffixes.TASK_PASSAGES", share)
    monkeypatch.setattr("tablewright.llm.suffixes.TASK_BYTES", 20_000)
    rows = passages(share)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(docs) == expected(rows)


def test_removed_bytes_of_odd_rows(spark):
    docs = documents(spark)
    assert found(docs) == expected([(r.doc_id, r.text) for r in docs.collect()])
    assert remove_shared_strings(docs.limit(0)).count() == 0
    row = remove_shared_strings(docs).schema["row"].dataType
    assert row.names == [c for c in docs.columns if c != "text"]


def test_sample_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    assert as_rows(shared_strings(spark, folder)) == expected([tuple(r) for r in rows])
