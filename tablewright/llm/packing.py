"""Pack documents into token sequences: best-fit decreasing with certified repacking.

Pieces are dealt into cells that one task packs by best-fit decreasing. Dual-feasible functions
give a lower bound on the sequences a cell needs; a cell that meets its bound is finished. The
others exchange what lies in their unfilled sequences: those pieces are dealt anew among them and
packed again, as long as that saves sequences.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.common import stored
from tablewright.sources.tables import read_table

CAPACITY = 1024
END_OF_DOCUMENT = 2
CELL_PIECES = 100_000
PIECES = "piece int, start long, length long, ids_crc32 long"
# How the byte-level vocabulary splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_tokenizer(folder: str):
    """The tokenizer ``byte_bpe_50k`` from its rank file; its end-of-text mark has id 50256."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": 50256})


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of ``n`` ids; only the first may be shorter than full."""
    first = n % capacity or min(n, capacity)
    return [(0, first)] + [(s, capacity) for s in range(first, n, capacity)]


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize every document and cut the long ones: doc_id, piece, start, length, ids_crc32.

    A missing text counts as empty; every document ends with ``END_OF_DOCUMENT``. ``with_ids``
    adds the ids themselves. The tokenizer's folder must exist on every executor.
    """
    rows = docs.select("doc_id", "text")
    schema = f"doc_id long, {PIECES}" + (", ids array<int>" if with_ids else "")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_tokenizer(tokenizer_dir).encode_to_numpy
        for batch in batches:
            columns: list[list] = [[] for _ in range(6)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or "", allowed_special="all"),
                                END_OF_DOCUMENT).astype("<u4")
                for k, (start, length) in enumerate(cut(len(ids), capacity)):
                    piece = ids[start:start + length]
                    row = (doc_id, k, start, length, zlib.crc32(piece), piece.astype(np.int32))
                    for column, value in zip(columns, row[:5 + with_ids]):
                        column.append(value)
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(),
                     pa.list_(pa.int32())][:5 + with_ids]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:5 + with_ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return rows.mapInArrow(run, schema)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int], list[int]]:
    """Put each length, longest first, into the fullest sequence that still has room.

    ``lengths`` must be in decreasing order. Returns each length's sequence and offset, and the
    tokens in every sequence. ``rooms`` has bit r set while some sequence has r tokens of room.
    """
    rooms, with_room = 0, [[] for _ in range(capacity + 1)]
    sequence, offset, filled = [], [], []
    for length in lengths:
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, len(filled)
            filled.append(0)
        sequence.append(chosen)
        offset.append(filled[chosen])
        filled[chosen] += length
        if left := room - length:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return sequence, offset, filled


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences needed, from two families of dual-feasible functions.

    Lengths that fit together keep a sum of at most the capacity under such a function, so the
    sum over all lengths, in capacities, cannot exceed the number of sequences. The first family
    drops lengths under a limit and counts those over capacity less the limit in full; the
    second rounds lengths to multiples of capacity / k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    x = np.arange(capacity + 1)
    total = np.concatenate([[0], np.cumsum(counts * x)])
    number = np.concatenate([[0], np.cumsum(counts)])
    limit = np.arange(capacity // 2 + 1)
    over = number[-1] - number[capacity - limit + 1]
    best = int((over * capacity + total[capacity - limit + 1] - total[limit]).max())
    bound = -(-best // capacity)
    for k in range(1, 33):
        scaled = x * (k + 1)
        value = np.where(scaled % capacity == 0, x * k, scaled // capacity * capacity)
        bound = max(bound, -(-int((counts * value).sum()) // (k * capacity)))
    return bound


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``capacity``.

    ``pieces`` also has doc_id and piece, which decide the cell; other columns pass through.
    """
    def deal(df: DataFrame, deal_no: int) -> DataFrame:
        cells = max(1, -(-df.count() // CELL_PIECES))
        cell = F.pmod(F.xxhash64("doc_id", "piece", "length", F.lit(deal_no)), F.lit(cells))
        schema = df.schema.add("sequence_id", "long").add("offset", "long").add(
            "cell", "long").add("open", "boolean")

        def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
            pdf = pdf.sort_values(["length", "doc_id", "piece"], ascending=False,
                                  ignore_index=True)
            sequence, offset, filled = best_fit(pdf["length"].tolist(), capacity)
            gap = len(filled) > fewest_sequences(pdf["length"].to_numpy(), capacity)
            chosen = np.array(sequence)
            pdf["sequence_id"] = chosen + ((deal_no << 54) + (key[0] << 24))
            pdf["offset"] = offset
            pdf["cell"] = key[0]
            pdf["open"] = gap & (np.array(filled)[chosen] < capacity)
            return pdf

        return stored(df.withColumn("cell", cell).groupBy("cell")
                      .applyInPandas(run, schema), "packed")

    current, done, deal_no = deal(pieces, 0), [], 0
    while True:
        unfilled = current.where("open")
        cells, before = unfilled.agg(F.countDistinct("cell"),
                                     F.countDistinct("sequence_id")).first()
        if cells < 2:
            break
        again = deal(unfilled.drop("sequence_id", "offset", "cell", "open"), deal_no + 1)
        if again.agg(F.countDistinct("sequence_id")).first()[0] >= before:
            break
        done.append(current.where("not open"))
        current, deal_no = again, deal_no + 1
    for part in done:
        current = current.union(part)
    return current.drop("cell", "open")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``; ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    pieces = token_pieces(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return pack(stored(pieces, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
