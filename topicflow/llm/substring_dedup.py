"""Removal of passages that an earlier document has already.

A window is a fixed number of consecutive words. Every word covered by a window that also
starts in a document with a smaller id goes; windows are those of the input, not of what is
left after removal.

Method: super-k-mer partitioning. Each window is sent to the bucket of its minimiser, the
smallest hash among its three-word runs. Neighbouring windows mostly share it, so they travel
together as one packed string, and each word is sent about three times instead of thirteen.
What a task sends to one bucket is compressed as one block. In its bucket, sorting brings
equal windows together.

Three things keep hot buckets in check. A packed string that an earlier document of the same
slice of text has too is settled at once and its words are never sent. Runs that are common in
the corpus come last in the order that picks minimisers, so a window at the edge of a shared
passage is sent by its own words and not by those of the passage. And a bucket that is still
too large is sorted in parts, by the hash of its windows.

Windows are compared by 128 bits of hash. Null ids take part in no comparison and null texts
have no words. Rows that share an id count as one document: they don't repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.common import common_runs, is_common
from topicflow.llm.words import mix, runs, slices, split_words, spread, within

#: Words in the runs whose hashes pick a bucket.
MINIMISER_WORDS = 3

#: Words that a bucket should hold, and windows sorted at once in it.
BUCKET_WORDS = 4_000_000
SORTED_WINDOWS = 2_000_000
#: Bytes of packed strings that a task gathers before it sends blocks.
BLOCK_BYTES = 16 << 20


def _sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """Smallest of each ``length`` values in a row."""
    have = 1
    while have * 2 <= length:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = length - have
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _split(part: pa.RecordBatch, window: int, common: np.ndarray) -> tuple[np.ndarray, ...] | None:
    """Runs of windows with one minimiser: minimiser, document, first word, bytes, text.

    A run that an earlier document here has too gets no text and minus its number of words.
    """
    part = part.sort_by("doc_id")
    words = split_words(part.column("text"))
    hashes = runs(words.hashes(), MINIMISER_WORDS)
    whole = within(words, window)
    if not whole.any():
        return None
    hashes = (hashes >> np.uint64(1)) | (is_common(hashes, common).astype(np.uint64) << np.uint64(63))
    smallest = _sliding_min(hashes, window - MINIMISER_WORDS + 1)
    row = words.row[: len(smallest)]
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (smallest[1:] != smallest[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(begins)
    # A run ends before the next one begins or where its text has no further window.
    count = np.add.reduceat(whole, first, dtype=np.int64)
    begin, size = words.start[first], words.start[first + count + window - 1] - words.start[first]
    text = words.data[spread(begin, size)]
    offsets = np.append(0, np.cumsum(size))
    packed = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    code = packed.dictionary_encode().indices.to_numpy()
    doc = part.column("doc_id").to_numpy()[row[first]]
    earliest = np.full(code.max() + 1, len(code))
    np.minimum.at(earliest, code, np.arange(len(code)))
    settled = doc[earliest[code]] < doc
    text = text[np.repeat(~settled, size)]
    return smallest[first], doc, first - words.first[row[first]], np.where(settled, 1 - window - count, size), text


def _send(window: int, common: np.ndarray, buckets: int):
    """Blocks of packed strings for each bucket."""

    def blocks(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        minimiser, doc, start, size, text = (np.concatenate(x) for x in zip(*parts, strict=True))
        bucket = (mix(minimiser) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        length = np.maximum(size, 0)
        begin = np.cumsum(length) - length
        own, at = np.unique(bucket[order], return_index=True)
        ends = np.append(at, len(order))
        packed = []
        for a, b in zip(ends[:-1], ends[1:], strict=True):
            rows = order[a:b]
            head = np.array([b - a], np.int64), doc[rows], start[rows].astype(np.int32), size[rows].astype(np.int32)
            packed.append(zstandard.compress(b"".join(x.tobytes() for x in head) + text[spread(begin[rows], length[rows])].tobytes()))
        return pa.record_batch({"bucket": own, "block": pa.array(packed, pa.binary())})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for part in slices(batch):
                if found := _split(part, window, common):
                    parts.append(found)
                    size += len(found[-1])
                if size > BLOCK_BYTES:
                    yield blocks(parts)
                    parts, size = [], 0
        if parts:
            yield blocks(parts)

    return send


def _unpack(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a block's runs: document, first word, bytes; and the text of all."""
    data = zstandard.decompress(block)
    n = int(np.frombuffer(data, np.int64, 1)[0])
    return np.frombuffer(data, np.int64, n, 8), np.frombuffer(data, np.int32, n, 8 + 8 * n), np.frombuffer(data, np.int32, n, 8 + 12 * n), np.frombuffer(data, np.uint8, offset=8 + 16 * n)


def _repeats(blocks: list[bytes], window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Spans of repeated windows in one bucket."""
    held = 0
    for block in blocks:
        doc, start, size, text = _unpack(block)
        held += np.count_nonzero(text == 32) // 3
        settled = size < 0
        yield doc[settled], start[settled].astype(np.int64), -size[settled].astype(np.int64)
    parts = 1 + held // SORTED_WINDOWS
    for k in range(parts):
        found = []
        for block in blocks:
            doc, start, size, text = _unpack(block)
            sent = size > 0
            doc, start, size = doc[sent], start[sent], size[sent]
            offsets = np.append(0, np.cumsum(size, dtype=np.int64))
            words = split_words(pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(offsets), pa.py_buffer(text)]))
            hashes, row = words.hashes(), words.row
            one = runs(hashes, window, 1)
            own = np.flatnonzero(within(words, window) & (one % np.uint64(parts) == k))
            row = row[own]
            found.append((one[own], runs(hashes, window, 2)[own], doc[row], start[row] + own - words.first[row]))
        one, two, doc, at = (np.concatenate(x) for x in zip(*found, strict=True))
        if not len(one):
            continue
        order = np.argsort(one)
        one, two, doc, at = one[order], two[order], doc[order], at[order]
        same = np.flatnonzero(one[1:] == one[:-1])
        if len(same):  # windows alike in the first hash only are told apart by the second
            order = np.lexsort((two, one)) if (two[same] != two[same + 1]).any() else slice(None)
            one, two, doc, at = one[order], two[order], doc[order], at[order]
        new = np.ones(len(one), bool)
        new[1:] = (one[1:] != one[:-1]) | (two[1:] != two[:-1])
        covered = np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1] < doc
        doc, at = doc[covered], at[covered]
        order = np.lexsort((at, doc))
        doc, at = doc[order], at[order]
        first = np.ones(len(at), bool)
        first[1:] = (doc[1:] != doc[:-1]) | (at[1:] - at[:-1] > 1)
        ends = np.append(np.flatnonzero(first)[1:] - 1, len(at) - 1) if len(at) else np.flatnonzero(first)
        yield doc[first], at[first], at[ends] - at[first] + window


def _find(window: int):
    """Find repeated windows in rows that come bucket by bucket."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch.column("bucket").to_pylist(), batch.column("block").to_pylist(), strict=True))
        for _, group in groupby(rows, key=lambda row: row[0]):
            for doc, start, length in _repeats([block for _, block in group], window):
                yield pa.record_batch({"doc_id": doc, "start": start, "length": length})

    return find


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Words covered by windows of earlier documents: (doc_id, start, length), in words.

    Spans of a document may touch or overlap. ``doc_id`` must be a whole number.
    """
    if window < MINIMISER_WORDS:
        raise ValueError(f"a window has {MINIMISER_WORDS} words at least")
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null")
    common, total = common_runs(rows, "text", MINIMISER_WORDS, lower=False)
    buckets = 1 + 3 * total // BUCKET_WORDS
    sent = rows.mapInArrow(_send(window, common, buckets), "bucket long, block binary")
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_find(window), "doc_id long, start long, length long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"))
            counts = np.diff(words.first)
            spans = part.column("spans").combine_chunks() if isinstance(part.column("spans"), pa.ChunkedArray) else part.column("spans")
            row = pa.compute.list_parent_indices(spans).to_numpy()
            flat = spans.flatten()
            start = flat.field("start").to_numpy(zero_copy_only=False) + words.first[row]
            kept = np.ones(len(words.start) - 1, bool)
            kept[spread(start, flat.field("length").to_numpy(zero_copy_only=False))] = False
            size = np.diff(words.start)
            data = words.data[np.repeat(kept, size)]
            ends = np.append(0, np.cumsum(np.where(kept, size, 0)))[words.first]
            left = [data[a : max(a, b - 1)].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
            n_kept = np.append(0, np.cumsum(kept))[words.first]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": counts, "n_removed": counts - np.diff(n_kept), "kept": pa.array(left, pa.binary()).cast(pa.string())})


def remove_repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13) -> DataFrame:
    """Each document without the passages of earlier ones.

    Returns one row per input row: (doc_id, n_words, n_removed, kept), where ``kept`` has the
    words that are left, joined by single spaces.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spans = repeated_spans(docs, doc_id, text, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    return rows.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept string")


def document_digests(spark, sf_dir: str) -> DataFrame:
    """What is left of each document: word counts and the SHA-256 of the kept words."""
    left = remove_repeated_spans(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
