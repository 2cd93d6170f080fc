"""How the tokens of two tokenizers correspond, in each text and over the whole corpus.

Both tokenizers read a text with a space before it. Where tokens of both end at the same byte, the
text is cut into groups, and the two tokens that end there are linked. Special tokens in a text
count as plain characters. Null and empty texts, and those that a tokenizer doesn't give back
byte for byte, have no tokens.

Method: inverted pair bitmaps. Documents are numbered within blocks, and each linked pair of ids
has a compressed bitmap of the block's documents that contain it. Further bitmaps, the
multiplicity planes, hold the binary digits of how often it occurs there beyond the first time.
What a task finds part by part is merged before a block is written. Counting the bits gives the
documents and the links of a pair in the corpus. The scores of the pairs then go back along the
bitmaps to the documents.

A pair that is everywhere is one row per block and plane, so it makes no task slow. Rows that
share an id, or have none, are documents of their own. Texts of any length are read in parts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import saved
from topicflow.llm.tokens import PART_BYTES, Pieces, Vocabulary, byte_level, encode, pieces, sentence_pieces
from topicflow.llm.words import SLICE_ROWS, slices, spread, text_bytes

#: Distinct pairs of documents that a task gathers before it writes a block.
BLOCK_PAIRS = 3 << 20
#: Bits for a document's number in its block, and for an id of the second tokenizer.
DOC_BITS, ID_BITS = 16, 24


class Alignment(NamedTuple):
    """Tokens and links of distinct pieces of text; ``n_`` columns count them in each piece."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    #: The ids of each link, one piece after another.
    link_a: np.ndarray
    link_b: np.ndarray
    #: The groups of each piece as text.
    groups: np.ndarray
    right: np.ndarray


def _written(side: np.ndarray, ids: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids as decimal numbers with a sign after each: ``last`` ends the ids of its side in a group."""
    length = np.searchsorted(10 ** np.arange(1, 10), ids, "right") + 1
    ends = np.cumsum(length + 1)
    text = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    text[ends - 1] = np.where(last, np.where(side == 0, ord("|"), ord(";")), ord(","))
    for k in range(int(length.max(initial=0))):
        longer = length > k
        text[ends[longer] - 2 - k] = ord("0") + ids[longer] // 10**k % 10
    return text, ends


def align(a: Vocabulary, b: Vocabulary, part: Pieces) -> Alignment:
    """Align the distinct pieces of a part of the texts."""
    n = len(part.start) - 1
    found = [encode(v, part.data, part.start) for v in (a, b)]
    right = found[0][2] & found[1][2]
    owners, ends, ids = [], [], []
    for vocabulary, (own, first, _) in zip((a, b), found, strict=True):
        owner = np.repeat(np.arange(n), np.diff(first))
        kept = right[owner]
        own, owner = own[kept], owner[kept]
        size = vocabulary.start[own + 1] - vocabulary.start[own]
        # Pieces that are left out are passed over.
        before = np.append(0, np.cumsum(np.where(right, 0, np.diff(part.start))))[owner]
        owners.append(owner)
        ends.append(np.cumsum(size) + before)
        ids.append(own)
    shared, at_a, at_b = np.intersect1d(*ends, assume_unique=True, return_indices=True)
    side = np.repeat([0, 1], [len(x) for x in ids])
    group = np.concatenate([np.searchsorted(shared, x) for x in ends])
    order = np.argsort(group * 2 + side, kind="stable")
    side, group, token = side[order], group[order], np.concatenate(ids)[order]
    last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)[: len(group)]
    text, text_ends = _written(side, token, last)
    n_a, n_b = (np.bincount(x, minlength=n) for x in owners)
    bounds = np.append(0, text_ends)[np.append(0, np.cumsum(n_a + n_b))]
    joined = text.tobytes()
    groups = np.array([joined[x:y] for x, y in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)] + [None], object)[:-1]
    return Alignment(n_a, n_b, np.bincount(owners[0][at_a], minlength=n), ids[0][at_a], ids[1][at_b], groups, right)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal keys."""
    keys, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _bitmaps(keys: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Pair, number of documents and bitmap of each pair in sorted ``keys``.

    A bitmap with few bits is written as a list of their places, if that is shorter. ``width`` is
    odd, so the two differ in their lengths.
    """
    pair, doc = keys >> np.uint64(DOC_BITS), (keys & np.uint64((1 << DOC_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])[: len(pair)])
    n = np.diff(np.append(first, len(pair)))
    for dense in (False, True):
        own = np.flatnonzero((2 * n > width) == dense)
        if not len(own):
            continue
        places = doc[spread(first[own], n[own])]
        if dense:
            size = np.full(len(own), width)
            bits = np.zeros(len(own) * width, np.uint8)
            np.add.at(bits, np.repeat(np.arange(len(own)) * width, n[own]) + (places >> 3), (1 << (places & 7)).astype(np.uint8))
        else:
            size, bits = 2 * n[own], places.astype("<u2")
        ends = np.append(0, np.cumsum(size)).astype(np.int32)
        yield pair[first[own]], n[own], pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends), pa.py_buffer(bits)])


_ROWS = pa.schema(
    [("block", pa.int64()), ("doc", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]
    + [("a", pa.int32()), ("b", pa.int32()), ("plane", pa.int32()), ("n", pa.int64()), ("bitmap", pa.binary())]
)
_ROWS_SQL = "block long, doc int, doc_id long, n_a long, n_b long, n_links long, groups_sha256 string, a int, b int, plane int, n long, bitmap binary"


def _rows(size: int, **columns) -> pa.RecordBatch:
    """Rows of the index; columns that aren't given are null."""
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in _ROWS], schema=_ROWS)


def _index(tokenizer_a: str, tokenizer_b: str):
    """Rows of documents, and those of the pairs in each block."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level(tokenizer_a, special_as_text=True), sentence_pieces(tokenizer_b)
        block, n_docs = TaskContext.get().partitionId() << 32, 0
        gathered: list[tuple[np.ndarray, np.ndarray]] = []

        def written() -> Iterator[pa.RecordBatch]:
            keys, counts = _merged(gathered)
            planes, beyond = [keys], counts - 1
            while beyond.any():
                planes.append(keys[beyond & 1 > 0])
                beyond = beyond >> 1
            for plane, own in enumerate(planes):
                for pair, n, bitmap in _bitmaps(own, n_docs // 16 * 2 + 3):
                    ids = {"a": (pair >> np.uint64(ID_BITS)).astype(np.int32), "b": (pair & np.uint64((1 << ID_BITS) - 1)).astype(np.int32)}
                    yield _rows(len(n), block=np.full(len(n), block), plane=np.full(len(n), plane, np.int32), n=n, bitmap=bitmap, **ids)

        for batch in batches:
            for part in slices(batch, 1, PART_BYTES):
                size = part.num_rows
                counts, digests = np.zeros((3, size), np.int64), [hashlib.sha256() for _ in range(size)]
                right, own = np.ones(size, bool), []
                open_group = [b""] * size
                for found in pieces(part.column(1), space_before=True):
                    aligned = align(a, b, found)
                    right[found.row[~aligned.right[found.code]]] = False
                    for total, n in zip(counts, (aligned.n_a, aligned.n_b, aligned.n_links), strict=True):
                        total += np.bincount(found.row, n[found.code], size).astype(np.int64)
                    first = np.flatnonzero(np.append(True, found.row[1:] != found.row[:-1]))
                    for x, y in zip(first, np.append(first[1:], len(found.row)), strict=True):
                        text = open_group[row := found.row[x]] + b"".join(aligned.groups[found.code[x:y]].tolist())
                        digests[row].update(text[:-1])
                        open_group[row] = text[-1:]
                    n = aligned.n_links[found.code]
                    at = spread(np.append(0, np.cumsum(aligned.n_links))[found.code], n)
                    pair = (aligned.link_a[at].astype(np.uint64) << np.uint64(ID_BITS)) | aligned.link_b[at].astype(np.uint64)
                    own.append(np.unique((pair << np.uint64(DOC_BITS)) | np.repeat(found.row + n_docs, n).astype(np.uint64), return_counts=True))
                if own:
                    keys, n = _merged(own)
                    kept = right[(keys & np.uint64((1 << DOC_BITS) - 1)).astype(np.int64) - n_docs]
                    gathered.append((keys[kept], n[kept]))
                counts[:, ~right] = 0
                sums = [d.hexdigest() if n else "" for d, n in zip(digests, counts[0], strict=True)]
                yield _rows(size, block=np.full(size, block), doc=np.arange(n_docs, n_docs + size, dtype=np.int32), doc_id=part.column(0), n_a=counts[0], n_b=counts[1], n_links=counts[2], groups_sha256=sums)
                n_docs += size
                if sum(len(k) for k, _ in gathered) > BLOCK_PAIRS or n_docs + SLICE_ROWS > 1 << DOC_BITS:
                    yield from written()
                    block, n_docs, gathered = block + 1, 0, []
        if gathered:
            yield from written()

    return index


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the scores of pairs for each document, from rows (block, plane, bitmap, links, best) in order of blocks."""
    block, totals = None, np.zeros((2, 1 << DOC_BITS), np.int64)

    def found() -> pa.RecordBatch:
        docs = np.flatnonzero(totals[0])
        return pa.record_batch({"block": np.full(len(docs), block, np.int64), "doc": docs.astype(np.int32), "count_sum": totals[0, docs], "n_best": totals[1, docs]})

    for batch in batches:
        blocks = batch.column("block").to_numpy()
        first = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])[: len(blocks)])
        for x, y in zip(first, np.append(first[1:], len(blocks)), strict=True):
            if blocks[x] != block:
                if block is not None:
                    yield found()
                block, totals[:] = blocks[x], 0
            part = batch.slice(x, y - x)
            bits, ends = text_bytes(part.column("bitmap"))
            times = 1 << np.maximum(part.column("plane").to_numpy() - 1, 0).astype(np.int64)
            value = np.stack([times * part.column("links").to_numpy(), times * part.column("best").to_numpy(zero_copy_only=False)])
            size = np.diff(ends)
            lists = size % 2 == 0
            docs = bits[np.repeat(lists, size)].view("<u2")
            for total, own in zip(totals, value, strict=True):
                np.add.at(total, docs, np.repeat(own[lists], size[lists] // 2))
            for row in np.flatnonzero(~lists):
                places = np.flatnonzero(np.unpackbits(bits[ends[row] : ends[row + 1]], bitorder="little"))
                totals[:, places] += value[:, row, None]
    if block is not None:
        yield found()


def index_pairs(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index as a written table: one row per document, and one per block, pair and plane.

    ``tokenizer_a`` is the path of a byte-level tokenizer file on every executor, ``tokenizer_b``
    that of a sentencepiece model.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return saved(rows.mapInArrow(_index(tokenizer_a, tokenizer_b), _ROWS_SQL), "token-pairs")


def pair_counts(index: DataFrame) -> DataFrame:
    """Linked pairs of ids: (a, b, links, documents, best).

    ``best`` says that no other partner of ``b`` has more links.
    """
    times = F.expr("n * shiftleft(1L, greatest(plane - 1, 0))")
    counts = index.where("bitmap is not null").groupBy("a", "b").agg(F.sum(times).alias("links"), F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("documents"))
    most = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(most, "b").select("a", "b", "links", "documents", (F.col("links") == F.col("most")).alias("best"))


def align_documents(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each document align: one row per input row.

    Returns (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256): tokens of
    both tokenizers, groups, links, those whose pair is the most frequent one of its second id,
    and the sum of the links' counts in the corpus. The digest is that of the groups as text, with
    ``|`` between the ids of both sides and ``;`` between groups; without tokens it is empty.
    """
    index = index_pairs(docs, tokenizer_a, tokenizer_b, doc_id, text)
    counts = saved(pair_counts(index), "pair-counts")
    postings = index.where("bitmap is not null").select("block", "a", "b", "plane", "bitmap")
    scored = postings.join(counts, ["a", "b"]).select("block", "plane", "bitmap", "links", "best").repartition("block").sortWithinPartitions("block")
    scores = scored.mapInArrow(_scores, "block long, doc int, count_sum long, n_best long")
    found = index.where("doc is not null").join(scores, ["block", "doc"], "left")
    zero = F.lit(0).cast("long")
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


def aligned_documents(spark, sf_dir: str) -> DataFrame:
    """All documents, with a byte-level and a sentencepiece vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
