"""Find stretches of words that repeat with a period, and collapse them to their first period.

Seeds on diagonals: words ``q`` apart lie on the diagonal of lag ``q``. A run of period q is long
enough to hold a k-gram that occurs again exactly q words later and nowhere in between. For lags
from 2^j up to 2^(j+1), k is the overlap such a run has at least. The k-grams of a text are
therefore indexed once per j, and only neighbouring occurrences are seeds. Each seed is extended to
both sides word by word; a table of the furthest word covered on each diagonal skips the seeds that
an earlier extension has covered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.common import K2, mix, utf8, window_hashes

# A run holds at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
# Texts are searched together up to about this many bytes.
BATCH_BYTES = 4 << 20


def same_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two arrays are equal."""
    done, size, end = 0, 64, min(len(a), len(b))
    while done < end:
        stop = min(done + size, end)
        equal = a[done:stop] == b[done:stop]
        if not equal.all():
            return done + int(equal.argmin())
        done, size = stop, size * 2
    return end


def seeds(words: np.ndarray, left: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and lags of neighbouring equal k-grams, level by level.

    ``left`` is the number of words from each position to the end of its text.
    """
    hashes = mix(words.astype(np.uint64), np.full(len(words), K2))
    grams, low = window_hashes(hashes, 3), 1
    while len(grams):
        if low == 1:
            width = LEAST_WORDS - 1
            keys = window_hashes(hashes, width)
        else:
            half, width = 3 * low // 2, 3 * low
            keys = grams = mix(grams[:-half], grams[half:]) if len(grams) > half else grams[:0]
        at = np.flatnonzero(left[:len(keys)] >= width)
        if not len(at):
            return
        order = np.argsort(keys[at], kind="stable")
        at, keys = at[order], keys[at][order]
        lag = np.diff(at)
        near = (keys[1:] == keys[:-1]) & (lag >= low) & (lag < 2 * low)
        yield at[:-1][near], lag[near]
        low *= 2


def find_runs(words: np.ndarray, left: np.ndarray) -> np.ndarray:
    """All runs as rows of start, length and period, by start, then period.

    Texts are parted by numbers that occur once, so no run crosses them.
    """
    found = [np.zeros((0, 3), np.int64)]
    for at, lags in seeds(words, left):
        order = np.lexsort((at, lags))
        at, lags = at[order], lags[order]
        cuts = np.flatnonzero(np.diff(lags, prepend=0))
        for first, end in zip(cuts, np.append(cuts[1:], len(lags))):
            lag, i = int(lags[first]), first
            while i < end:
                seed = int(at[i])
                back = same_length(words[:seed][::-1], words[:seed + lag][::-1])
                covered = seed + same_length(words[seed:], words[seed + lag:])
                length = covered + lag - seed + back
                if length >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                    found.append(np.array([[seed - back, length, lag]]))
                i = first + int(np.searchsorted(at[first:end], covered))
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def texts_of_a_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``BATCH_BYTES`` of text, a longer text by itself."""
    for batch in batches:
        size = np.cumsum([len(t or b"") for t in utf8(batch, "text")])
        part = size // BATCH_BYTES
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(cuts, np.append(cuts[1:], len(part))):
            yield batch.slice(start, end - start)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find every periodic run of words, and keep only its first period.

    A run is a stretch of words with smallest period q (words q apart are equal) that neither
    neighbouring word extends, of at least four periods and six words. A word stays unless some run
    contains it after that run's first q words.

    Result, one row per document: ``row`` (the input columns but ``text``), ``text`` (documents with
    runs: the kept words joined by single spaces; others as they were), ``runs`` (start, length and
    period in words, by start, then period). A missing text stays missing and has no runs, nor has
    an empty one; repeated rows and rows without doc_id are rows like any other.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
                       .alias("row"), "text")
    run = T.StructType.fromDDL("start long, length long, period long")
    schema = T.StructType([*rows.schema.fields, T.StructField("runs", T.ArrayType(run))])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts_of_a_batch(batches):
            texts = [(t or b"").split() for t in utf8(batch, "text")]
            counts = np.array([len(t) for t in texts], np.int64)
            starts = np.cumsum(counts + 1) - counts  # a number that occurs once leads each text
            codes = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
            words = -np.arange(1, len(starts) + counts.sum() + 1)
            left = np.zeros(len(words), np.int64)
            own = np.ones(len(words), bool)
            own[starts - 1] = False
            words[own] = codes.indices.to_numpy()
            left[own] = np.repeat(starts + counts, counts) - np.flatnonzero(own)
            runs = find_runs(words, left)
            of = np.searchsorted(starts, runs[:, 0], side="right") - 1
            text = batch.column("text").to_pylist()
            for i in np.unique(of):
                gone = np.zeros(counts[i], bool)
                for start, length, period in runs[of == i]:
                    gone[start - starts[i] + period:start - starts[i] + length] = True
                text[i] = b" ".join(w for w, g in zip(texts[i], gone) if not g).decode()
            fields = [runs[:, 0] - starts[of], runs[:, 1], runs[:, 2]]
            cuts = np.searchsorted(of, np.arange(len(starts) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(text, pa.string()), pa.ListArray.from_arrays(
                    cuts, pa.StructArray.from_arrays(map(pa.array, fields), run.names))],
                names=["row", "text", "runs"])

    return rows.mapInArrow(collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest one, and digests of its runs and kept words.

    The longest run is the one with most words; ties go to the smaller start, then period. Without
    runs its columns are NULL. ``exponent_milli`` is a thousand times length / period, rounded down.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return collapse_runs(docs).withColumn("best", longest).select(
        "row.doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        "best.length", (-F.col("best.period")).alias("period"),
        F.expr("(1000 * best.length) div -best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.trim(words), 256).alias("collapsed_sha256"))
