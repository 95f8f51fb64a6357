"""Groups of near copies: documents whose word shingles overlap by a given Jaccard similarity.

Parity sketches find the candidates without comparing all pairs. A document's shingles are dealt
into the blocks of a sketch by hash, and every shingle flips its own bits there. Two sets whose
symmetric difference is at most d differ in at most d blocks, so with more than d blocks at least
one is equal. Sizes of linked sets are close, which bounds d for every band of sizes.

Documents that share a block are candidates. Among the documents of each block, sketches of one bit
per shingle are compared: their Hamming distance bounds the difference of the sets from below, so
it only rules out pairs that are not linked. Groups are formed from the pairs that remain. Their
texts are read again, and the sets decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import (NO_ID, connected, discard, mix, slices, stored,
                                    utf8, window_hashes, word_hashes)
from tablewright.operators.reference import bounded_broadcast
from tablewright.sources.tables import read_table

# A size band is about this much wider than its smallest size. Wider bands need fewer keys for the
# band below, but more blocks.
BAND_WIDTH = 1.37
# Up to this many differences, keys are pairs of equal blocks instead of single ones.
PAIRED = 6
# Shared keys are sent to the tasks that list keys, up to this many.
MOST_KEYS = 1_000_000
# Texts that a task reads at once.
BATCH_TEXTS = 1_000
# What one task checks at once.
TILE_DOCUMENTS = 2_000
TILE_SHINGLES = 1_000_000
PART_SEED, CODE_SEED, SUM_SEED, BIT_SEED = np.array(
    [0x452821E638D01377, 0xBE5466CF34E90C6C, 0xC0AC29B7C97C50DD, 0x3F84D5B5B5470917], np.uint64)


@dataclass(frozen=True)
class Band:
    """One band of set sizes and how its sketches are cut."""

    low: int
    high: int
    differences: int
    blocks: int
    weak: int
    allowed: int


@cache
def size_bands(percent: int) -> tuple[Band, ...]:
    """Bands up to sets of 2^31 shingles.

    A block is weak if it holds at most ``weak`` shingles; unrelated sets may agree there. A band
    has ``allowed`` blocks more than needed. Sets with no more weak blocks than that leave them
    out: such a set agrees with any linked one in a further block. The others keep them all.
    """
    bands, low = [], 1
    power = max(1, round(np.log(BAND_WIDTH) / np.log(100 / percent))) if percent < 100 else 1
    while low < 1 << 31:
        high = max(low, low * 100 ** power // percent ** power)
        d = (100 - percent) * (high + high * 100 // percent) // (100 + percent)
        blocks, weak, allowed = d + 2, -1, 0
        if d > PAIRED:
            blocks = d + 1
            for limit in (2, 1, 0):
                extra = 0
                while extra <= d // 3:
                    extra += 1 + extra // 16
                    mean = low / (d + 1 + extra)
                    chance = np.exp(-mean) * (1 + mean * (limit > 0) + mean ** 2 / 2 * (limit > 1))
                    expected = chance * (d + 1 + extra)
                    if expected + 4 * np.sqrt(expected) <= extra:
                        blocks, weak, allowed = d + 1 + extra, limit, extra
                        break
                if weak >= 0:
                    break
        bands.append(Band(low, high, d, blocks, weak, allowed))
        low = high + 1
    return tuple(bands)


def shingle_set(hashes: np.ndarray, width: int) -> np.ndarray:
    """The distinct shingles of ``width`` words; a shorter text is one shingle as a whole."""
    return np.unique(window_hashes(hashes, min(width, len(hashes)) or 1))


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which sets that may be linked to this one meet it."""
    bands, size, out = size_bands(percent), len(shingles), []
    own = np.searchsorted([b.high for b in bands], size)
    codes, spread = mix(shingles, CODE_SEED), mix(shingles, PART_SEED) >> np.uint64(32)
    for k in (own, own - 1):
        # In the band below, only sets that a linked smaller one can reach.
        if k < 0 or k < own and size * percent > bands[k].high * 100:
            continue
        band = bands[k]
        if not band.differences:
            continue  # only equal sets are linked
        block = (spread * np.uint64(band.blocks) >> np.uint64(32)).astype(np.int64)
        sketch = np.zeros(band.blocks, np.uint64)
        np.bitwise_xor.at(sketch, block, codes)
        sketch = mix(sketch, np.arange(band.blocks, dtype=np.uint64) + np.uint64(k << 32))
        if band.differences <= PAIRED:
            i, j = np.triu_indices(band.blocks, 1)
            sketch = mix(sketch[i], sketch[j])
        else:
            strong = np.bincount(block, minlength=band.blocks) > band.weak
            if band.blocks - strong.sum() <= band.allowed:
                sketch = sketch[strong]
        out.append(sketch)
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def parity_bits(shingles: np.ndarray, percent: int) -> np.ndarray:
    """One bit for every hash value, flipped by each shingle that has it.

    The width is a power of two, about four times the differences a linked set may have. Adding
    the halves of a sketch gives the one of half the width.
    """
    most = 2 * len(shingles) * (100 - percent) // percent
    bits = 1 << max(8, int(2 * most).bit_length())
    at = (mix(shingles, BIT_SEED) & np.uint64(bits - 1)).astype(np.int64)
    return (np.bincount(at, minlength=bits) & 1).astype(np.uint8)


def maybe_linked(nodes: np.ndarray, sizes: np.ndarray, sketches: list[np.ndarray],
                 percent: int) -> np.ndarray:
    """For each set the smallest node reached by pairs whose sketches allow a link."""
    order = np.argsort(sizes, kind="stable")
    sizes, group = sizes[order], nodes[order].copy()
    widths = np.array([len(sketches[i]) for i in order])
    for width in np.unique(widths):
        first = np.searchsorted(widths, width)
        end = np.searchsorted(widths, width, side="right")
        stop = np.searchsorted(sizes, sizes[end - 1] * 100 // percent, side="right")
        signs = np.stack([1 - 2.0 * (sketches[i].reshape(-1, width).sum(axis=0) & 1)
                          for i in order[first:stop]]).astype(np.float32)
        for start in range(first, end, 256):
            rows = np.arange(start, min(start + 256, end))
            last = np.searchsorted(sizes, sizes[rows[-1]] * 100 // percent, side="right")
            both = sizes[rows][:, None] + sizes[start:last][None, :]
            differing = (width - signs[rows - first] @ signs[start - first:last - first].T) / 2
            near = differing * (100 + percent) <= (100 - percent) * both + 0.5
            near &= sizes[rows][:, None] * 100 >= sizes[start:last][None, :] * percent
            for i, found in zip(rows, near):
                met = np.unique(group[start:last][found])
                if len(met) > 1 or len(met) and met[0] != group[i]:
                    met = np.union1d(met, group[i])
                    group[np.isin(group, met)] = met[0]
    out = np.empty(len(nodes), np.int64)
    out[order] = group
    return out


def text_key() -> Column:
    return F.xxhash64("text")


def shingle_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, node, sketch, keys.

    ``node`` is a 64-bit fingerprint of the set. In a thousand texts, only the first of equal
    sets lists ``keys``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sizes, nodes, sketches, lists, seen = [], [], [], [], set()
            for text in utf8(batch, "text"):
                words = (text or b"").lower().split()
                shingles = shingle_set(word_hashes(words), width)
                node = int(mix(shingles, SUM_SEED).sum().astype(np.int64))
                lists.append(np.zeros(0, np.int64) if node in seen or not len(shingles)
                             else np.unique(block_keys(shingles, percent)).view(np.int64))
                seen.add(node)
                sizes.append(len(shingles))
                nodes.append(node)
                sketches.append(np.packbits(parity_bits(shingles, percent)).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                 pa.array(nodes, pa.int64()), pa.array(sketches, pa.binary()),
                 pa.array(lists, pa.list_(pa.int64()))],
                names=["doc_id", "text_key", "n_shingles", "node", "sketch", "keys"])

    return docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, node long, sketch binary, "
             "keys array<long>")


def shared_keys(sets: DataFrame) -> DataFrame:
    """The keys that several sets have: node, root (the key). Of keys with the same sets, one."""
    listed = sets.select("node", F.explode("keys").alias("root"))
    several = stored(listed.groupBy("root").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                     .where("low <> high").select("root"), "keys")
    members = stored(listed.join(bounded_broadcast(several, MOST_KEYS), "root")
                     .select("node", "root").distinct(), "keys")
    number = F.xxhash64("node")
    chosen = (members.groupBy("root").agg(
        F.count("*").alias("n"), F.sum(F.shiftright(number, 32)).alias("a"),
        F.sum(number.bitwiseAND((1 << 32) - 1)).alias("b"))
        .groupBy("n", "a", "b").agg(F.min("root").alias("root")).select("root"))
    return members.join(bounded_broadcast(stored(chosen, "keys"), MOST_KEYS), "root")


def linked_sets(nodes: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest node that links within the given sets lead to."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(s) for s in sets])[order]
    root = np.arange(len(sets))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    most = (100 - percent) * 2 * int(sizes[-1]) // (100 + percent)
    bits = 1 << max(9, int(4 * most).bit_length())
    step = max(1, min(256, (1 << 24) // len(sets)))
    small = len(sets) < 6 or bits > 1 << 15
    if not small:
        signs = np.empty((len(sets), bits), np.float32)
        for i, at in enumerate(order):
            flips = np.bincount((mix(sets[at], BIT_SEED) & np.uint64(bits - 1)).astype(np.int64),
                                minlength=bits)
            signs[i] = 1 - 2 * (flips & 1)
    for start in range(0, len(sets), step):
        rows = np.arange(start, min(start + step, len(sets)))
        last = np.searchsorted(sizes, sizes[rows[-1]] * 100 // percent, side="right")
        others = np.arange(start, last)
        near = (others[None, :] > rows[:, None]) & (
            sizes[rows][:, None] * 100 >= sizes[others][None, :] * percent)
        if not small:
            differing = (bits - signs[rows] @ signs[others].T) / 2
            near &= differing * (100 + percent) <= (100 - percent) * (
                sizes[rows][:, None] + sizes[others][None, :]) + 0.5
        for i, j in zip(*np.nonzero(near)):
            i, j = rows[i], others[j]
            a, b = find(i), find(j)
            if a != b:
                x, y = sets[order[i]], sets[order[j]]
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int((y[at] == x).sum())
                if 100 * common >= percent * (len(x) + len(y) - common):
                    root[max(a, b)] = min(a, b)
    group = np.array([find(i) for i in range(len(sets))])
    lowest = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(lowest, group, nodes[order])
    out = np.empty(len(sets), np.int64)
    out[order] = lowest[group]
    return out


def within_groups(members: DataFrame, payload: DataFrame, judge: Callable, tile_documents: int,
                  tile_shingles: int) -> DataFrame:
    """Links found inside groups of candidates: node, root.

    ``members`` has node, root, size; ``payload`` maps node to ``data``, what ``judge`` compares.
    Small groups share a task. A group too large for one is dealt into tiles, and every two tiles
    meet in a task. ``judge(nodes, sizes, data)`` gives each node the smallest it is linked to.
    """
    members = stored(members, "members")
    large = stored(members.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / tile_documents), F.ceil(F.sum("size") / tile_shingles)).alias("tiles"))
        .where("tiles > 1"), "large")
    members = members.join(bounded_broadcast(large), "root", "left").withColumn(
        "tiles", F.coalesce("tiles", F.lit(1)))
    total, n = members.agg(F.sum("size"), F.count("*")).first()
    shared = max(-(-(total or 0) // tile_shingles), -(-n // tile_documents), 1)
    cell = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("root"), F.lit(shared))).otherwise(
        F.xxhash64("root", F.least("tile", "other"), F.greatest("tile", "other")))
    cells = (payload.join(bounded_broadcast(members), "node")
             .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
             .withColumn("other", F.explode(F.expr("sequence(0L, tiles - 1)")))
             .select(cell.alias("cell"), "root", "node", "size", "data"))

    def check(table: pa.Table) -> pa.Table:
        roots, nodes, sizes = (table.column(c).to_numpy() for c in ("root", "node", "size"))
        data, order = table.column("data"), np.lexsort((nodes, roots))
        new = np.ones(len(order), bool)
        new[1:] = np.diff(nodes[order]) != 0  # rows that repeat a document are one
        order = order[new]
        found = [np.zeros((2, 0), np.int64)]
        for at in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1):
            if len(at) > 1:
                found.append(np.stack([nodes[at], judge(
                    nodes[at], sizes[at], [data[int(i)].as_py() for i in at])]))
        node, link = np.concatenate(found, axis=1)
        return pa.table({"node": node[node != link], "root": link[node != link]})

    links = cells.groupBy("cell").applyInArrow(check, "node long, root long")
    return stored(connected(links), "links")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents with a Jaccard similarity of at least ``percent`` / 100.

    Texts are compared by their distinct shingles of ``width`` words, A-Z in lower case. Result,
    one row per document: doc_id, text_key, n_shingles, component_id (the smallest doc_id of the
    group). A text without words has no shingles and forms a group of its own row. Rows with a
    missing doc_id take part; a group of nothing else has a missing component_id.

    Sets are told apart by 64-bit fingerprints.
    """
    sets = stored(shingle_sets(docs, width, percent), "shingles", BATCH_TEXTS)
    def members(links: DataFrame) -> DataFrame:
        everyone = links.union(links.select("root", "root").distinct())
        return everyone.join(holders, "node").select("node", "root", "size")

    holders = sets.groupBy("node").agg(
        F.min(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_key")).alias("doc"),
        F.max("n_shingles").alias("size"), F.any_value("sketch").alias("data"))
    groups = shared_keys(sets).join(holders.select("node", "size"), "node")

    def by_sketch(nodes: np.ndarray, sizes: np.ndarray, data: list[bytes]) -> np.ndarray:
        return maybe_linked(nodes, sizes, [np.unpackbits(np.frombuffer(x, np.uint8))
                                           for x in data], percent)

    def by_text(nodes: np.ndarray, sizes: np.ndarray, data: list[str]) -> np.ndarray:
        return linked_sets(nodes, [shingle_set(word_hashes(x.encode().lower().split()), width)
                                   for x in data], percent)

    groups = members(within_groups(groups, holders.select("node", "data"), by_sketch,
                                   2 * TILE_DOCUMENTS, 4 * TILE_SHINGLES))
    wanted = bounded_broadcast(stored(groups.select("node").join(holders, "node").select(
        "node", "doc.id", F.col("doc.text_key").alias("key")), "wanted"))
    texts = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), text_key().alias("key"),
                        F.col("text").alias("data")).join(wanted, ["id", "key"])
    links = within_groups(groups, texts.select("node", "data"), by_text, TILE_DOCUMENTS,
                          TILE_SHINGLES).withColumnRenamed("root", "link")
    # The keys take far more room than the rest and are not needed again.
    documents = stored(sets.select("doc_id", "text_key", "n_shingles", "node"), "documents")
    discard(sets)
    grouped = documents.join(links, "node", "left")
    grouped = grouped.withColumn("link", F.coalesce("link", "node"))
    lowest = (grouped.where("n_shingles > 0").groupBy("link")
              .agg(F.min("doc_id").alias("component_id")))
    full = grouped.where("n_shingles > 0").join(lowest, "link").select(
        "doc_id", "text_key", "n_shingles", "component_id", "link")
    return full.union(grouped.where("n_shingles = 0").select(
        "doc_id", "text_key", "n_shingles", F.col("doc_id").alias("component_id"), "link"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_copies(read_table(spark, tables_dir, "documents"), 3, 90).select(
        "doc_id", "n_shingles", "component_id")


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of every group of near copies: the one of smallest doc_id.

    Documents without words stay.
    """
    key = [F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text_key"]
    found = near_copies(docs, width, percent)
    kept = found.where("n_shingles > 0").groupBy("link").agg(
        F.min(F.struct(*key)).alias("doc")).select("doc.*")
    rows = docs.select(F.struct("*").alias("row"),
                       F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), text_key().alias("text_key"))
    empty = F.coalesce(F.col("row.text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    single = rows.where(empty).join(kept, ["id", "text_key"], "left_semi").dropDuplicates(
        ["id", "text_key"])
    return single.select("row.*").union(rows.where(~empty).select("row.*"))
