"""Remove passages that occur earlier in the corpus, found with repeated-phrase automata.

A passage counts as repeated when a window of ``WINDOW`` consecutive words occurs again. Two equal
windows contain the same short phrase of smallest hash, so it is enough to look for such phrases:

1. One scan lists each text's smallest phrases; those listed twice are confirmed as recurring.
2. Documents are cut into blocks. Each block compiles an Aho-Corasick automaton from the recurring
   phrases its own documents hold, and streams its documents through it. The automata are thus
   shards of one, and no document meets more than its own.
3. Only windows whose smallest phrase is among the hits are compared. Within a block the earliest of
   equal windows stays; the blocks' earliest ones are then compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.llm.common import NO_ID, Blocks, slices, stored, utf8, window_hashes, word_hashes
from tablewright.sources.tables import read_table

WINDOW = 20
PHRASE = 6
# A phrase is written as PHRASE words of 21 bits in two numbers.
WORD_BITS = 21
# The automaton reads a word as so many letters of 7 bits.
LETTERS = 3
BLOCK_BYTES = 4 << 20
# A word's place: the document's number, then 28 bits for the word's number in the document.
PLACE_BITS = 28
# First and last starts of runs of repeated windows are broadcast up to this many numbers.
BROADCAST_NUMBERS = 1_000_000
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def sliding_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    size, out = 1, values
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out


def phrase_words(hashes: np.ndarray) -> np.ndarray:
    """The words as they appear in phrases."""
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)


def smallest_phrases(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of smallest hash in any window, as pairs of numbers, and whether each occurs
    more than once in the text."""
    keys = window_hashes(hashes, PHRASE)
    value, first, count = np.unique(keys, return_index=True, return_counts=True)
    chosen = np.searchsorted(value, np.unique(sliding_smallest(keys, WINDOW - PHRASE + 1)))
    words = phrase_words(hashes)
    packed = np.zeros((len(chosen), 2), np.int64)
    for i in range(PHRASE):
        packed[:, i // 3] = packed[:, i // 3] << WORD_BITS | words[first[chosen] + i]
    return packed, count[chosen] > 1


def recurring_phrases(rows: DataFrame) -> DataFrame:
    """Phrases listed at least twice, once for each block that lists them: block, a, b.

    ``rows`` has block and text. A phrase is sent once per thousand texts and block at most,
    however often it occurs there.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [np.zeros((0, 4), np.int64)]
            for block, text in zip(batch.column("block").to_pylist(), utf8(batch, "text")):
                words = (text or b"").split()
                if len(words) >= WINDOW:
                    phrases, again = smallest_phrases(word_hashes(words))
                    found.append(np.column_stack([phrases, np.full(len(phrases), block), again]))
            rows = np.concatenate(found)
            rows = rows[np.lexsort(rows.T[2::-1])]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
            at = np.flatnonzero(new)
            times = np.diff(np.append(at, len(rows)))
            times += np.add.reduceat(rows[:, 3], at) if len(at) else 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[at, i]) for i in range(3)]
                + [pa.array(np.minimum(times, 2).astype(np.int8))], names=["a", "b", "block", "n"])

    listed = rows.select("block", "text").mapInArrow(run, "a long, b long, block long, n byte")
    return (listed.withColumn("all", F.expr("sum(n) over (partition by a, b)"))
            .where(F.col("all") > 1).select("block", "a", "b"))


def letters(words: np.ndarray) -> str:
    """Words of phrases as text for the automaton, each as ``LETTERS`` characters.

    The automaton searches a node's children one by one, so a small alphabet keeps it fast. Each
    place in a word has letters of its own; phrases therefore match at the start of words only.
    """
    codes = words[:, None] >> np.array([14, 7, 0]) & 127 | np.array([128, 256, 384])
    return codes.astype("<u4").tobytes().decode("utf-32-le")


def automaton(a: np.ndarray, b: np.ndarray):
    """An Aho-Corasick automaton that finds the given phrases in ``letters``; None without any."""
    import ahocorasick

    if not len(a):
        return None
    words = np.stack([half >> shift & (1 << WORD_BITS) - 1 for half in (a, b)
                      for shift in (2 * WORD_BITS, WORD_BITS, 0)], axis=1)
    text, size = letters(words.ravel()), PHRASE * LETTERS
    machine = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for start in range(0, len(text), size):
        machine.add_word(text[start:start + size])
    machine.make_automaton()
    return machine


def windows_at(hits: list[int], hashes: np.ndarray) -> np.ndarray:
    """Starts of the windows whose phrase of smallest hash ends at one of ``hits``.

    Equal windows have the same such phrase, so a window with another one has no equal.
    """
    keys = window_hashes(hashes, PHRASE)
    found = np.full(len(keys), np.iinfo(np.uint64).max)
    at = np.array(hits) - PHRASE + 1
    found[at] = keys[at]
    width = WINDOW - PHRASE + 1
    return np.flatnonzero(sliding_smallest(found, width) == sliding_smallest(keys, width))


def without_windows(text: bytes, starts: list[int]) -> tuple[bytes, int]:
    """The text without the words in the windows at ``starts``, and how many those are.

    White space before a removed word goes with it; all else stays as it was.
    """
    space = SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(np.diff(space, prepend=True, append=True))[1::2]
    change = np.zeros(len(ends) + 1, np.int32)
    at = np.unique(np.array(starts, np.int64))
    change[at] += 1
    change[at + WINDOW] -= 1
    gone = np.cumsum(change[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    pieces, last = [], 0
    for lo, hi in zip(edges[::2], edges[1::2]):
        pieces.append(text[last:ends[lo - 1] if lo else 0])
        last = ends[hi - 1]
    return b"".join([*pieces, text[last:]]), int(gone.sum())


def digest(text: bytes) -> str:
    """SHA-256 of the words joined by single spaces."""
    return hashlib.sha256(b" ".join(text.split())).hexdigest()


def remove_repeats(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Remove every word covered by a window whose words also start earlier in the corpus.

    Earlier means at a smaller doc_id, or at an earlier word of the same document. A missing
    doc_id comes before all others; rows that repeat a doc_id do not count as earlier than each
    other at the same word. Windows are judged on the input, not on what is left.

    Result: ``row`` (the input columns but ``text``), ``text`` (NULL if it was missing, or
    without ``keep_text`` wherever nothing was removed), n_words, n_removed, kept_sha256 (of the
    kept words joined by single spaces).
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), "text",
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text"))
                       .alias("row"))
    n, size = rows.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    blocks = Blocks(rows.select("key"), "key", max(1.0, n * BLOCK_BYTES / max(size or 0, 1)))
    before = {block: count for block, _, _, count in blocks.blocks}
    rows = rows.withColumn("block", blocks.of("key"))
    phrases = recurring_phrases(rows)
    schema = T.StructType(rows.select("row", "text").schema.fields + T.StructType.fromDDL(
        "place long, copy int, n_words long, kept_sha256 string, starts array<int>, asked array<int>, "
        "hashes array<long>").fields)

    def find(key: tuple, texts: pa.Table, phrases: pa.Table) -> pa.Table:
        texts = texts.sort_by("key")
        machine = automaton(*(phrases.column(c).to_numpy() for c in "ab"))
        found, counts, windows = [], [], [np.zeros(0, np.uint64)]
        for i, text in enumerate(texts.column("text").cast(pa.binary())):
            words = (text.as_py() or b"").split()
            counts.append(len(words))
            starts = np.zeros(0, np.int64)
            if machine and len(words) >= WINDOW:
                own = word_hashes(words)
                hits = [end // LETTERS for end, _ in machine.iter(letters(phrase_words(own)))]
                if hits:
                    starts = windows_at(hits, own)
                    windows.append(window_hashes(own, WINDOW)[starts])
            found.append(starts)
        # The earliest of equal windows: rows of one doc_id share a rank.
        ids = texts.column("key").to_numpy()
        rank = np.cumsum(np.append(0, ids[1:] != ids[:-1])) if len(ids) else ids
        copy = np.arange(len(ids)) - np.searchsorted(ids, ids)  # tells such rows apart
        number = np.repeat(np.arange(len(ids)), [len(s) for s in found])
        start = np.concatenate(found) if found else np.zeros(0, np.int64)
        window = np.concatenate(windows)
        place = rank[number] << PLACE_BITS | start
        order = np.lexsort((place, window))
        new = np.ones(len(order), bool)
        new[1:] = window[order][1:] != window[order][:-1]
        first = np.zeros(len(order), np.int64)
        first[order] = place[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else 0
        late = place > first
        cuts = np.cumsum([len(s) for s in found])[:-1]
        out = {"starts": [], "asked": [], "hashes": []}
        for s, w, gone in zip(*(np.split(x, cuts) for x in (start, window.view(np.int64), late))):
            out["starts"].append(s[gone].astype(np.int32))
            out["asked"].append(s[~gone].astype(np.int32))
            out["hashes"].append(w[~gone])
        raw = texts.column("text").cast(pa.binary()).to_pylist()
        busy = [len(s) > 0 for s in found]
        text = texts.column("text")
        return pa.table({
            "row": texts.column("row"),
            "text": text if keep_text else pc.if_else(pa.array(busy, pa.bool_()), text, None),
            "place": pa.array((before[key[0].as_py()] + rank) << PLACE_BITS, pa.int64()),
            "copy": pa.array(copy, pa.int32()),
            "n_words": pa.array(counts, pa.int64()),
            "kept_sha256": pa.array([None if b else digest(t or b"") for t, b in zip(raw, busy)],
                                    pa.string()),
            "starts": pa.array(out["starts"], pa.list_(pa.int32())),
            "asked": pa.array(out["asked"], pa.list_(pa.int32())),
            "hashes": pa.array(out["hashes"], pa.list_(pa.int64()))})

    found = stored(rows.groupBy("block").cogroup(phrases.groupBy("block"))
                   .applyInArrow(find, schema), "passages")
    asked = found.where(F.size("asked") > 0).select(
        "place", "copy", F.explode(F.arrays_zip("asked", "hashes")).alias("w")).select(
        F.col("w.hashes").alias("hash"), (F.col("place") + F.col("w.asked")).alias("at"), "copy")
    late = (asked.withColumn("first", F.expr("min(at) over (partition by hash)"))
            .where("at > first")
            .groupBy(F.expr(f"shiftleft(shiftright(at, {PLACE_BITS}), {PLACE_BITS})").alias("doc"),
                     F.col("copy").alias("doc_copy"))
            .agg(F.collect_list((F.col("at") % (1 << PLACE_BITS)).cast("int")).alias("late")))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for starts in batch.column("late"):
                at = np.sort(np.array(starts.as_py()))
                new = np.flatnonzero(np.diff(at, prepend=at[0] - 2) > 1)
                out.append(np.column_stack([at[new], np.append(at[new[1:] - 1], at[-1])]).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("doc_copy"), pa.array(out, pa.list_(pa.int32()))],
                names=["doc", "doc_copy", "late"])

    late = stored(late.mapInArrow(runs, "doc long, doc_copy int, late array<int>"), "late")
    if (late.agg(F.sum(F.size("late"))).first()[0] or 0) <= BROADCAST_NUMBERS:
        late = F.broadcast(late)  # the texts then stay where they are
    done = found.where("kept_sha256 is not null").select(
        "row", "text", "n_words", F.lit(0).cast("long").alias("n_removed"), "kept_sha256")
    open_ = found.where("kept_sha256 is null").join(
        late, (F.col("place") == F.col("doc")) & (F.col("copy") == F.col("doc_copy")), "left")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, counts, sums = [], [], []
            for text, starts, more in zip(utf8(batch, "text"), batch.column("starts"),
                                          batch.column("late")):
                ends = more.as_py() or []
                later = [i for lo, hi in zip(ends[::2], ends[1::2]) for i in range(lo, hi + 1)]
                text, gone = without_windows(text, starts.as_py() + later)
                texts.append(text.decode())
                counts.append(gone)
                sums.append(digest(text))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), batch.column("n_words"),
                 pa.array(counts, pa.int64()), pa.array(sums, pa.string())],
                names=["row", "text", "n_words", "n_removed", "kept_sha256"])

    return done.union(open_.select("row", "text", "n_words", "starts", "late")
                      .mapInArrow(remove, done.schema))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, and how many of them repeat earlier passages."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, keep_text=False).select(
        "row.doc_id", "n_words", "n_removed", "kept_sha256")
