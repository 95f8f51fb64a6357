"""Find every string of 200 bytes that occurs more than once, and cut all its occurrences.

Sorting the suffixes of a whole corpus in one place cannot scale, so strings that may be equal are
brought together first:

1. The starts of a text's windows are cut into ranges. Each range belongs to an anchor, the place of
   smallest hash near the middle of its windows, so equal windows lie at the same distance from equal
   anchors. The bytes that all windows of an anchor share are its core; a range whose core occurs
   once in the corpus holds no repeated window and is done.
2. Ranges with recurring cores are read as passages. Equal passages are folded into one with its
   number of copies. Passages of equal core meet in one task, many cores at a time.
3. There the passages' suffixes are sorted, and breadth-first backward extension on their
   Burrows-Wheeler transform derives the common prefixes of neighbouring suffixes by increasing
   length. It stops at 200: the suffixes still undecided then start with a repeated window.

Where very many different passages share a core, they are dealt over several tasks. Each task then
also names its different windows once, and those named by two tasks are repeated as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.common import K1, K2, SHIFT, slices, stored, utf8
from tablewright.llm.repeats import sliding_smallest
from tablewright.sources.tables import read_table

WINDOW = 200
# An anchor is the smallest of so many neighbouring grams of 8 bytes in the middle of a window.
REACH = 150
BEFORE = (WINDOW - REACH) // 2
CORE = WINDOW - REACH + 1
# Places take the lower bits where the smallest hash is sought, so equal hashes go to the first.
PLACE_BITS = np.uint64(31)
# Bytes of passages that one task sorts, and passages of one core that share a task.
TASK_BYTES = 3 << 19
TASK_PASSAGES = 4_000


def anchored_ranges(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of window starts that share an anchor: first start, number of starts, anchor."""
    n = len(text) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    grams = np.ndarray(n + REACH - 1, np.dtype("<u8"), text, BEFORE, (1,)) * K1
    grams ^= grams >> SHIFT
    grams *= K2
    grams = grams >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    anchor = sliding_smallest(grams, REACH) & np.uint64((1 << 31) - 1)
    at = np.flatnonzero(np.diff(anchor.astype(np.int64), prepend=-1))
    return at, np.diff(np.append(at, n)), anchor[at].astype(np.int64)


def ranges(texts: DataFrame) -> DataFrame:
    """The ranges of every text: doc, and lists of core, passage, at, n.

    ``core`` and ``passage`` are hashes of the bytes shared by all windows that the anchor can have,
    and of all bytes of the range's windows.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in slices(batches):
            core, passage, places, counts, sizes = [], [], [], [], []
            for text in utf8(batch, "text"):
                text = text or b""
                at, n, anchor = anchored_ranges(text)
                core += [digest(text[a:a + CORE]) for a in anchor.tolist()]
                passage += [digest(text[s:e]) for s, e in
                            zip(at.tolist(), (at + n + WINDOW - 1).tolist())]
                places.append(at)
                counts.append(n)
                sizes.append(len(at))
            cuts = np.cumsum([0, *sizes]).astype(np.int32)
            hashes = [np.array(x, np.uint64).view(np.int64) for x in (core, passage)]
            lists = hashes + [np.concatenate(x).astype(np.int32) for x in (places, counts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc")] + [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in lists],
                names=["doc", "core", "passage", "at", "n"])

    return texts.mapInArrow(
        find, "doc long, core array<long>, passage array<long>, at array<int>, n array<int>")


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The suffixes of ``text`` in order of their first ``depth`` symbols at least.

    As many symbols as fit into one number are compared at once, then the ranks that gives, and so
    on. Also returned are the last ranks before ``depth`` was reached and how many symbols they cover.
    """
    n, bits = len(text), int(text.max()).bit_length()
    key, size = np.zeros(n, np.int64), 63 // bits
    padded = np.append(text, np.zeros(size, text.dtype)).astype(np.int64)
    for i in range(size):
        key = key << bits | padded[i:n + i]
    rank, known, bits = np.zeros(n, np.int64), 0, n.bit_length()
    while True:
        order = np.argsort(key)
        if size >= depth:
            return order, rank, known
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        key, known = rank.copy(), size
        for at in range(size, size * (63 // bits), size):
            key <<= bits
            key[:max(n - at, 0)] |= rank[at:]
        size *= 63 // bits


def repeated_prefixes(text: np.ndarray, length: int) -> np.ndarray:
    """For each suffix of ``text``, whether another one shares its first ``length`` symbols.

    An interval holds the suffixes that start with one string. Extending the string by a symbol in
    front leads to another interval. When strings of length l + 1 are reached, the suffix after each
    new interval shares exactly l symbols with its predecessor, unless that is known already;
    only intervals that settle such a length are extended further. The search starts from the
    strings that the sort has told apart.
    """
    n = len(text)
    order, rank, known = suffix_order(text, length + 1)
    last = text[order - 1]  # the Burrows-Wheeler transform
    by_symbol = np.argsort(last, kind="stable")
    last = last.astype(np.int64)
    keys = last[by_symbol] * (n + 1) + by_symbol
    target = np.empty(n, np.int64)
    target[by_symbol] = np.arange(n)
    before = np.full(n, -1)  # the previous place of the same symbol
    same = np.diff(last[by_symbol]) == 0
    before[by_symbol[1:][same]] = by_symbol[:-1][same]
    settled = np.ones(n + 1, bool)
    settled[1:n] = np.diff(rank[order]) != 0
    bounds = np.flatnonzero(settled)
    low, high = bounds[:-1], bounds[1:]
    for _ in range(known, length):
        sizes = high - low
        inside = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        first = before[inside] < np.repeat(low, sizes)
        inside, end = inside[first], np.repeat(high, sizes)[first]
        low = target[inside]
        high = np.searchsorted(keys, last[inside] * (n + 1) + end)
        new = ~settled[high]
        low, high = low[new], high[new]
        settled[high] = True
        if not len(low):
            break
    out = np.empty(n, bool)
    out[order] = ~settled[:-1] | ~settled[1:]
    return out


def judge(table: pa.Table) -> pa.Table:
    """Which windows of the given passages are repeated among them.

    Result: core, passage, runs (first and last start of repeated windows in a row). Passages dealt
    over several tasks also get ``named``: the start and hash of each window that the task has not
    named before.
    """
    texts = table.column("text").to_pylist()
    sizes = np.array([len(t) for t in texts])
    text = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
    begins = np.cumsum(sizes + 1) - sizes - 1
    text[begins + sizes] = 0
    present = np.bincount(text) > 0
    again = repeated_prefixes((np.cumsum(present) - 1).astype(np.int16)[text], WINDOW)
    # Windows start where a whole one fits; all windows of a passage with copies are repeated.
    change = np.zeros((2, len(text)), np.int64)
    copies = table.column("copies").to_numpy() > 1
    for row, chosen in zip(change, (np.ones(len(texts), bool), copies)):
        row[begins[chosen]] = 1
        row[(begins + sizes - WINDOW + 1)[chosen]] -= 1
    fits, copied = np.cumsum(change, axis=1) > 0
    edges = np.diff((fits & (again | copied)).astype(np.int8), prepend=0)
    low, high = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1
    owner = np.searchsorted(begins, low, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(x - begins[owner]) for x in (low, high)],
                                      ["low", "high"])
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    named, seen = [], set()
    for t, dealt in zip(texts, table.column("dealt").to_pylist()):
        fresh = []
        for i in range(len(t) - WINDOW + 1) if dealt else ():
            window = xxhash.xxh3_64_intdigest(t[i:i + WINDOW])
            if window not in seen:
                seen.add(window)
                fresh.append({"low": i, "window": window - (1 << 63)})
        named.append(fresh)
    return pa.table({
        "core": table.column("core"), "passage": table.column("passage"),
        "runs": pa.ListArray.from_arrays(cuts, runs),
        "named": pa.array(named, pa.list_(pa.struct([("low", pa.int64()), ("window", pa.int64())])))})


def repeated_windows(passages: DataFrame) -> DataFrame:
    """The starts of repeated windows in each passage: core, passage, low, high.

    ``passages`` has one row per different passage: core, passage, copies, text.
    """
    shares = passages.groupBy("core").agg(
        F.ceil(F.count("*") / TASK_PASSAGES).alias("shares"))
    size = passages.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = -(-size // TASK_BYTES) or 1
    task = F.when(F.col("shares") == 1, F.pmod(F.xxhash64("core"), F.lit(tasks))).otherwise(
        F.xxhash64("core", F.pmod("passage", "shares")))
    found = stored(
        passages.join(shares, "core").select("core", "passage", "copies", "text", task.alias("task"),
                                             (F.col("shares") > 1).alias("dealt"))
        .groupBy("task").applyInArrow(
            judge, "core long, passage long, runs array<struct<low: long, high: long>>, "
                   "named array<struct<low: long, window: long>>"), "windows")
    named = found.select("core", "passage", F.explode("named").alias("w")).select(
        "core", "passage", "w.*")
    twice = named.groupBy("window").count().where("count > 1").select("window")
    return found.select("core", "passage", F.explode("runs").alias("r")).select(
        "core", "passage", "r.*").union(
        named.join(twice, "window").select("core", "passage", "low", F.col("low").alias("high")))


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """All starts of repeated windows: doc, and lists of first and last start (``spans``)."""
    texts = docs.select(row_key().alias("doc"), "text")
    found = stored(ranges(texts), "ranges")
    cores = found.select(F.explode(F.arrays_zip("core", "passage")).alias("r")).groupBy("r.core").agg(
        F.count("*").alias("times"), F.min("r.passage").alias("a"), F.max("r.passage").alias("b"))
    cores = stored(cores.where("times > 1").select("core", F.expr("a = b").alias("whole")), "cores")
    recurring = stored(
        found.select("doc", F.explode(F.arrays_zip("core", "passage", "at", "n")).alias("r"))
        .select("doc", "r.*").join(cores, "core"), "recurring")
    # Each different passage is read from one of the texts that hold it.
    mixed = recurring.where("not whole")
    held = (mixed.groupBy("core", "passage").agg(F.count("*").alias("copies"),
                                                 F.min(F.struct("doc", "at", "n")).alias("p"))
            .groupBy("p.doc").agg(F.collect_list(F.struct("core", "passage", "copies", "p.at", "p.n"))
                                  .alias("wanted")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            wanted = batch.column("wanted")
            fields = wanted.flatten()
            owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
            raw = utf8(batch, "text")
            at, n = (fields.field(f).to_pylist() for f in ("at", "n"))
            yield pa.RecordBatch.from_arrays(
                [fields.field(f) for f in ("core", "passage", "copies")]
                + [pa.array([raw[o][s:s + k + WINDOW - 1] for o, s, k in zip(owner, at, n)],
                            pa.binary())], names=["core", "passage", "copies", "text"])

    passages = stored(texts.join(held, "doc").select("text", "wanted").mapInArrow(
        read, "core long, passage long, copies long, text binary").dropDuplicates(["core", "passage"]),
        "passages")
    windows = repeated_windows(passages)
    parts = mixed.join(windows, ["core", "passage"]).select(
        "doc", (F.col("at") + F.col("low")).alias("low"), (F.col("at") + F.col("high")).alias("high"))
    whole = recurring.where("whole").select(
        "doc", F.col("at").cast("long").alias("low"),
        (F.col("at") + F.col("n") - 1).cast("long").alias("high"))
    return whole.union(parts).groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("spans"))


def remove_shared_strings(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of 200 bytes that also starts anywhere else.

    Texts are read as UTF-8. The other start may lie in the same document, overlap included, or in
    another one; no occurrence stays. Strings are judged on the input, not on what is left, and
    never cross documents.

    Result, one row per document: ``row`` (the input columns but ``text``), ``kept`` (the remaining
    bytes; a cut may part a character), ``removed`` (start and end of each removed run of bytes). A
    missing text is read as an empty one. Rows that repeat a document remove each other's text.
    """
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
                       .alias("row"), "text", row_key().alias("doc"))
    joined = rows.join(repeated_spans(docs), "doc", "left").select("row", "text", "spans")
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(
        "kept binary, removed array<struct<start: long, end: long>>").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            kept, removed = [], []
            for text, spans in zip(utf8(batch, "text"), batch.column("spans").to_pylist()):
                text, runs, pieces, last = text or b"", [], [], 0
                for low, high in sorted((s["low"], s["high"] + WINDOW) for s in spans or ()):
                    if runs and low <= runs[-1]["end"]:
                        runs[-1]["end"] = max(high, runs[-1]["end"])
                    else:
                        runs.append({"start": low, "end": high})
                for run in runs:
                    pieces.append(text[last:run["start"]])
                    last = run["end"]
                kept.append(b"".join([*pieces, text[last:]]) if runs else text)
                removed.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.list_(
                    pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["row", "kept", "removed"])

    return joined.mapInArrow(cut, schema)


def shared_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document, and how many lie in strings that also occur elsewhere."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return remove_shared_strings(docs).withColumn("n_removed", gone).select(
        "row.doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed",
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
