"""Packing of tokenised documents into training sequences of a fixed length.

Method: sum-of-squares packing. Open windows are known by their fill level, and an array counts
those at each level. A document goes where it leaves the smallest sum of squared counts, which
keeps the levels varied, so that later documents find a window that they fill. A document longer
than a window first fills whole windows and only its rest is placed.

When many windows are open, and at the end of a task, the emptiest are cut up to fill the
fullest. What is left then is less than one window; it is cut into sequences whose lengths are
powers of two, which need no padding. So nothing is padded.

Each task packs its own part of the input and needs no shuffle. Sequence ids have the number of
the partition in their upper bits, so that they are unique.

A null text is an empty document: it has its end token only. Repeated rows are packed each. A very
long text is tokenised in parts, so it takes little more memory than its ids. Strings of special
tokens in a text become those tokens, as is the tokenizer's own default.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tokens import PART_BYTES, byte_level, encode, pieces
from topicflow.llm.words import slices, spread

#: Open windows that a task holds at most.
OPEN_WINDOWS = 2048
#: Pieces that are returned together, or a few more.
ROWS_AT_ONCE = 1000


class Packer:
    """Places pieces (document, start, ids) and yields full windows as lists of pieces."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.count = np.zeros(size + 1, np.int64)
        self.windows: list[list] = [[] for _ in range(size)]
        self.open = 0

    def add(self, doc: tuple, start: int, ids: bytes) -> Iterator[list]:
        whole = len(ids) // (4 * self.size)
        for k in range(whole):
            yield [(doc, start + k * self.size, ids[4 * self.size * k : 4 * self.size * (k + 1)])]
        start, ids = start + whole * self.size, ids[4 * self.size * whole :]
        if not ids:
            return
        length, n = len(ids) // 4, self.count
        levels = np.arange(self.size - length + 1)
        # Change of the sum of squares, halved: one window leaves its level and one joins another.
        change = n[levels + length] - n[levels] + 1
        change[-1] = -n[self.size - length]  # a full window leaves the count
        change[levels[1:][n[levels[1:]] == 0]] = np.iinfo(np.int64).max
        change[0] = n[length]
        level = int(np.flatnonzero(change == change.min())[-1])
        window = self.windows[level].pop() if level else []
        n[level] -= level > 0
        self.open -= level > 0
        window.append((doc, start, ids))
        if level + length == self.size:
            yield window
            return
        self.windows[level + length].append(window)
        n[level + length] += 1
        self.open += 1
        if self.open >= OPEN_WINDOWS:
            yield from self.close()

    def close(self) -> Iterator[list]:
        """Fill the fullest windows with the pieces of the emptiest; cut what is left."""
        rest = [(level, w) for level, ws in enumerate(self.windows) for w in ws]
        self.count[:], self.open = 0, 0
        self.windows = [[] for _ in range(self.size)]
        pieces: list = []
        low = 0
        while low < len(rest) or pieces:
            fill, window = rest.pop() if low < len(rest) else (0, [])
            while fill < self.size and (pieces or low < len(rest)):
                if not pieces:
                    pieces = rest[low][1][::-1]
                    low += 1
                doc, start, ids = pieces.pop()
                room = 4 * (self.size - fill)
                window.append((doc, start, ids[:room]))
                if len(ids) > room:
                    pieces.append((doc, start + room // 4, ids[room:]))
                fill += min(len(ids), room) // 4
            if fill == self.size:
                yield window
            else:
                yield from _powers_of_two(window, fill)


def _powers_of_two(window: list, fill: int) -> Iterator[list]:
    """Cut a window into sequences whose lengths are powers of two."""
    pieces = window[::-1]
    while fill:
        size = left = 1 << (fill.bit_length() - 1)
        fill -= size
        sequence = []
        while left:
            doc, start, ids = pieces.pop()
            sequence.append((doc, start, ids[: 4 * left]))
            if len(ids) > 4 * left:
                pieces.append((doc, start + left, ids[4 * left :]))
            left -= len(sequence[-1][2]) // 4
        yield sequence


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    Returns (doc_id, start, doc_tokens, ids, sequence_id, offset). ``ids`` are little-endian
    unsigned 32-bit numbers. ``tokenizer`` is the path of a tokenizer file on every executor.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, packer = byte_level(tokenizer, special_as_text=False), Packer(size)
        last = np.array([end], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40

        def rows(windows: Iterator[list]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            found: list[tuple] = []
            for window in windows:
                offset = 0
                for (doc, total), start, ids in window:
                    found.append((doc, start, total, ids, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
                if len(found) >= ROWS_AT_ONCE:
                    yield batch_of(found)
                    found = []
            if found:
                yield batch_of(found)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)], names)

        def windows(part: pa.RecordBatch) -> Iterator[list]:
            own: list[list[bytes]] = [[] for _ in range(part.num_rows)]
            for found in pieces(part.column(1), space_before=False):
                ids, first, _ = encode(vocabulary, found.data, found.start)
                n = np.diff(first)[found.code]
                joined = ids.astype("<u4")[spread(first[found.code], n)].tobytes()
                begin = np.flatnonzero(np.append(True, found.row[1:] != found.row[:-1]))
                bounds = 4 * np.append(0, np.cumsum(np.add.reduceat(n, begin)))
                for row, a, b in zip(found.row[begin].tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own[row].append(joined[a:b])
            for doc, parts in zip(part.column(0).to_pylist(), own, strict=True):
                ids = b"".join([*parts, last])
                yield from packer.add((doc, len(ids) // 4), 0, ids)

        for batch in batches:
            for part in slices(batch, 1, PART_BYTES):
                yield from rows(windows(part))
        yield from rows(packer.close())

    names = ["doc_id", "start", "doc_tokens", "ids", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(pack, "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long")


def with_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with the CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return with_digests(pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
