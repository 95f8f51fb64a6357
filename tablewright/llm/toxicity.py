"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

Severity has ordered grades. One weight per feature serves all of them: the chance of a grade of
at most k is the logistic function of a threshold for k less the text's score. Features are words
and word beginnings, by presence. Most weights are exactly 0 (an L1 penalty), so that ordinary
words leave a text's score alone however long it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import labelled_sample, slices, utf8
from tablewright.operators.reference import bounded_broadcast
from tablewright.sources.tables import read_table

# Documents the model is fitted on at most, chosen by a hash of doc_id.
MOST_LABELLED = 12_000
FEATURES = 1 << 18
# Features the fit starts from, and takes in at a time until it has all that get a weight.
FIRST_FEATURES, MORE_FEATURES = 300, 500
# Words whose features a task remembers.
MOST_WORDS = 100_000
BEGINNINGS = (3, 4, 5, 6)
PUNCTUATION = b".,;:!?\"'()[]{}<>*_-/\\"


def word_features(word: bytes) -> list[int]:
    """Hashed features of a lower-cased word: the word, and its beginnings by character."""
    import xxhash

    text = word.decode("utf-8", "replace")
    names = {f"{text}$", *(text[:n] for n in BEGINNINGS if len(text) >= n)}
    return [xxhash.xxh3_64_intdigest(name) % FEATURES for name in names]


def distinct_words(text: bytes | None) -> set[bytes]:
    """A text's words without case and outer punctuation."""
    return {w.strip(PUNCTUATION) for w in set((text or b"").decode().lower().encode().split())}


@dataclass
class GradeModel:
    """Feature weights (only those that differ from 0) and one threshold between grades."""

    weights: dict[int, float]
    thresholds: list[float]

    def score(self, texts: Iterable[bytes | None]) -> np.ndarray:
        known: dict[bytes, tuple[int, ...]] = {}
        out = []
        for text in texts:
            if len(known) > MOST_WORDS:
                known.clear()
            found: set[int] = set()
            for word in distinct_words(text):
                hits = known.get(word)
                if hits is None:
                    hits = known[word] = tuple(f for f in word_features(word)
                                               if f in self.weights)
                if hits:
                    found.update(hits)
            out.append(sum(self.weights[f] for f in sorted(found)))
        return np.array(out, float)

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Chance of grade 1 or more, 2 or more, and so on: one column each."""
        return logistic(score[:, None] - np.array(self.thresholds)[None, :])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def count_texts(features: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """How many of the chosen texts have each feature."""
    counts = np.zeros(FEATURES, np.int64)
    for found, use in zip(features, chosen):
        if use:
            counts[found] += 1
    return counts


def grade_flags(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Severity grades from yes/no labels: 0, and for toxic texts 1 or 2.

    Grade 2 goes to the toxic texts with more than the median number of harsh features: those
    that at least three toxic texts and almost only toxic texts have.
    """
    toxic = toxic > 0
    if not toxic.any():
        return np.zeros(len(toxic), np.int64)
    with_bad, with_all = count_texts(features, toxic), count_texts(features, toxic >= 0)
    harsh = (with_bad >= 3) & (with_bad > 0.95 * with_all)
    number = np.array([harsh[f].sum() for f in features])
    return toxic * (1 + (number > np.median(number[toxic]))).astype(np.int64)


def fit_grades(features: list[np.ndarray], grades: np.ndarray, penalty: float = 2e-4,
               steps: int = 300) -> GradeModel:
    """Fit weights and thresholds on all features that at least three texts have.

    Most weights end at 0, so the fit works on few features at a time: first on those whose
    presence differs most between grade 0 and the others, then also on every feature that the
    penalty would not hold at 0, until there is none left. Without a grade above 0 every text
    gets grade 0.
    """
    top = int(grades.max(initial=0))
    if not top or not len(grades):
        return GradeModel({}, [40.0])
    n = len(grades)
    bad = grades > 0
    with_bad, with_all = count_texts(features, bad), count_texts(features, grades >= 0)
    share = with_all / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1 / n))
    signal = np.abs(with_bad / bad.sum() - share) / spread * (with_all >= 3)
    chosen = np.argsort(-signal, kind="stable")[:FIRST_FEATURES]
    chosen = chosen[signal[chosen] > 0]
    shares = np.array([(grades <= k).mean() for k in range(top)])
    edges = np.log(np.clip(shares, 1e-4, 1 - 1e-4) / np.clip(1 - shares, 1e-4, 1))
    weights = np.zeros(FEATURES)
    while True:
        weights[chosen], edges, error = fit_chosen(features, grades, chosen, weights[chosen],
                                                   edges, penalty, steps)
        slope = np.zeros(FEATURES)
        for found, e in zip(features, error):
            slope[found] += e
        missing = (np.abs(slope) > 1.1 * penalty * n) & (with_all >= 3)
        missing[chosen], steps = False, 75  # the next fit starts from this one
        if not missing.any():
            break
        steepest = np.argsort(-np.abs(slope) / np.sqrt(with_all + 1) * missing, kind="stable")
        chosen = np.append(chosen, steepest[:min(MORE_FEATURES, missing.sum())])
    return GradeModel({int(f): float(weights[f]) for f in np.flatnonzero(weights)}, edges.tolist())


def fit_chosen(features: list[np.ndarray], grades: np.ndarray, chosen: np.ndarray, w: np.ndarray,
               edges: np.ndarray, penalty: float, steps: int) -> tuple[np.ndarray, ...]:
    """Accelerated proximal gradient steps on the chosen features, from ``w`` and ``edges`` on.

    Returns the weights, the thresholds, and the loss's slope by each text's score.
    """
    n, top, edges = len(grades), len(edges), edges.copy()
    number = np.full(FEATURES, -1)
    number[chosen] = np.arange(len(chosen))
    own = [x[x >= 0] for x in (number[f] for f in features)]
    rows, cols = np.repeat(np.arange(n), [len(x) for x in own]), np.concatenate(own)

    def times(w):
        return np.bincount(rows, weights=w[cols], minlength=n)

    def back(r):
        return np.bincount(cols, weights=r[rows], minlength=len(chosen))

    def sides(score):
        return (logistic(np.append(edges, 40.0)[grades] - score),
                logistic(np.append(-40.0, edges)[grades] - score))

    def moved(high, low, rate):
        """Better thresholds; the next is never below the one before."""
        chance = np.maximum(high - low, 1e-9)
        slopes = [(np.where(grades == k + 1, low * (1 - low) / chance, 0)
                   - np.where(grades == k, high * (1 - high) / chance, 0)).mean()
                  for k in range(top)]
        return np.maximum.accumulate(edges - rate * np.array(slopes) + np.arange(top) * 1e-6)

    v, size = np.ones(len(chosen)), 1.0
    for _ in range(15):  # the largest curvature, by power iteration
        v = back(times(v))
        size = np.linalg.norm(v) or 1.0
        v /= size
    rate = 1 / (0.3 * size / n + 1e-9)
    ahead, t = w, 1.0
    for _ in range(steps):
        high, low = sides(times(ahead))
        step = ahead - rate * back(1 - high - low) / n
        new = np.sign(step) * np.maximum(np.abs(step) - rate * penalty, 0)
        edges = moved(high, low, 2.0)
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = new + (t - 1) / t_next * (new - w), new, t_next
    score = times(w)
    for _ in range(100):
        edges = moved(*sides(score), 8.0)
    high, low = sides(score)
    return w, edges, 1 - high - low


def train_grades(docs: DataFrame, labels: DataFrame, label: str = "grade",
                 most: int = MOST_LABELLED) -> GradeModel:
    """Fit a model on ``labels`` (doc_id and grades from 0 up) and the texts of ``docs``.

    Labels that only say yes or no (0 or 1) are graded by ``grade_flags``. At most
    about ``most`` graded documents are used, chosen by a hash of doc_id, the rarer grades first;
    the thresholds are then moved to where all labels would have put them. The features are
    computed where the texts are; only feature numbers reach the driver. Rows without a doc_id or
    a grade are left out, repeated ones count each time, and without any every text is harmless.
    """
    grades = labels.select("doc_id", F.col(label).cast("int").alias("grade")).where(
        "doc_id is not null and grade is not null")
    used = labelled_sample(grades, "grade", most, ["doc_id"])
    rows = docs.select("doc_id", "text").join(bounded_broadcast(used), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.unique(np.fromiter((f for w in distinct_words(t) for f in
                                            word_features(w)), np.int32)).tobytes()
                     for t in utf8(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("grade"),
                                              pa.array(found, pa.binary())],
                                             names=["doc_id", "grade", "features"])

    table = rows.select("doc_id", "grade", "text").mapInArrow(
        run, "doc_id long, grade int, features binary").toPandas()
    table = table.sort_values(["doc_id", "grade"], kind="stable")
    features = [np.frombuffer(f, np.int32) for f in table["features"]]
    values = table["grade"].to_numpy(np.int64)
    model = fit_grades(features, values if values.max(initial=0) > 1
                       else grade_flags(features, values))
    shift = harmless_odds(grades) - harmless_odds(used)
    return GradeModel(model.weights, [edge + shift for edge in model.thresholds])


def harmless_odds(grades: DataFrame) -> float:
    """The logarithm of how many rows of grade 0 there are for each other row."""
    zero, more = grades.agg(F.count_if(F.col("grade") == 0), F.count_if(F.col("grade") > 0)).first()
    return math.log((zero + 0.5) / (more + 0.5))


def toxic_column(model: GradeModel, text: str = "text"):
    """A column with the severity of ``text``: severity (the expected grade), grade, toxic."""
    @F.pandas_udf("severity double, grade int, toxic boolean")
    def judge(texts: pd.Series) -> pd.DataFrame:
        chance = model.at_least(model.score(None if t is None else t.encode() for t in texts))
        return pd.DataFrame({"severity": chance.sum(axis=1),
                             "grade": (chance >= 0.5).sum(axis=1).astype("int32"),
                             "toxic": chance[:, 0] >= 0.5})

    return judge(F.col(text))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of every document: doc_id, severity, grade, toxic. A missing text is harmless."""
    docs = read_table(spark, tables_dir, "documents")
    model = train_grades(docs, read_table(spark, tables_dir, "labels"), "toxic")
    return docs.select("doc_id", toxic_column(model).alias("t")).select("doc_id", "t.*")
