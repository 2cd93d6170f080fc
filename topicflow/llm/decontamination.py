"""Documents that hold items of a benchmark, even with their sentences in another order.

Method: greedy string tiling. Runs of ``SHORTEST_MATCH`` words that a document shares with an
item are its seeds, found by rolling hashes. They grow into matches, and the longest match whose
words are not taken yet is marked again and again, each word of either text at most once. The
share of an item's words that is marked is its coverage. Order plays no part in it, so reordered
passages count in full.

Words are lower-cased and ASCII punctuation separates them. Texts without ``SHORTEST_MATCH``
words, nulls among them, match nothing. Repeated rows, of items too, give repeated results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.words import runs, slices, split_words, within

SHORTEST_MATCH = 5
#: An item counts as leaked if so much of it is in a document.
LEAKED_SHARE = 0.5
#: Items are sent to the tasks in blocks of about so many bytes of text; each block scans the documents.
BLOCK_BYTES = 16 << 20


def tile(doc: np.ndarray, item: np.ndarray, at_doc: np.ndarray, at_item: np.ndarray) -> list[tuple[int, int, int]]:
    """Tiles (first word in the document, in the item, words) from the places of shared seeds."""
    order = np.lexsort((at_doc, at_doc - at_item))
    at_doc, at_item = at_doc[order], at_item[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(at_doc) != 1) | (np.diff(at_item) != 1)
    first = np.flatnonzero(new)
    size = np.diff(np.append(first, len(order))) + SHORTEST_MATCH - 1
    heap = [(-n, i, j) for n, i, j in zip(size.tolist(), at_doc[first].tolist(), at_item[first].tolist(), strict=True)]
    heapq.heapify(heap)
    in_doc, in_item = np.zeros(len(doc), bool), np.zeros(len(item), bool)
    tiles = []
    while heap:
        n, i, j = heapq.heappop(heap)
        taken = np.flatnonzero(in_doc[i : i - n] | in_item[j : j - n])
        if not len(taken):
            in_doc[i : i - n] = in_item[j : j - n] = True
            tiles.append((i, j, -n))
            continue
        begin = 0
        for end in [*taken.tolist(), -n]:
            if end - begin >= SHORTEST_MATCH:
                heapq.heappush(heap, (begin - end, i + begin, j + begin))
            begin = end + 1
    return tiles


def _search(items: pa.RecordBatch, share: float):
    words = split_words(items.column("text"), plain=True)
    item_words, item_first = words.hashes(), words.first
    place = np.flatnonzero(within(words, SHORTEST_MATCH))
    seeds = runs(item_words, SHORTEST_MATCH)[place]
    order = np.argsort(seeds, kind="stable")
    seeds, place = seeds[order], place[order]
    item_ids = items.column("item_id").to_pylist()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), plain=True)
                hashes, row = words.hashes(), words.row
                own = np.flatnonzero(within(words, SHORTEST_MATCH))
                found = runs(hashes, SHORTEST_MATCH)[own]
                low = np.searchsorted(seeds, found)
                own, low, found = (x[np.append(seeds, 0)[low] == found] for x in (own, low, found))
                if not len(own) or not len(seeds):
                    continue
                count = np.searchsorted(seeds, found, "right") - low
                at = np.repeat(own, count)
                to = place[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)]
                doc, item = row[at], np.searchsorted(item_first, to, "right") - 1
                order = np.lexsort((item, doc))
                doc, item, at, to = doc[order], item[order], at[order], to[order]
                cuts = np.flatnonzero((np.diff(doc) != 0) | (np.diff(item) != 0)) + 1
                ids = part.column("doc_id")
                rows = []
                for a, b in zip([0, *cuts], [*cuts, len(doc)], strict=True):
                    d, i = doc[a], item[a]
                    d0, d1, i0, i1 = words.first[d], words.first[d + 1], item_first[i], item_first[i + 1]
                    tiles = tile(hashes[d0:d1], item_words[i0:i1], at[a:b] - d0, to[a:b] - i0)
                    coverage = sum(n for *_, n in tiles) / (i1 - i0)
                    if coverage >= share:
                        rows.append((ids[d].as_py(), item_ids[i], float(coverage), [dict(zip(("doc_word", "item_word", "words"), map(int, t), strict=True)) for t in tiles]))
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "item_id", "coverage", "tiles"])

    tiles = pa.list_(pa.struct([("doc_word", pa.int32()), ("item_word", pa.int32()), ("words", pa.int32())]))
    kinds = [pa.int64(), pa.int64(), pa.float64(), tiles]
    return search


def leaked_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", share: float = LEAKED_SHARE) -> DataFrame:
    """Items found in documents: (doc_id, item_id, coverage, tiles), one row per such pair."""
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    found = []
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow().combine_chunks().to_batches()
        block = block[0] if block else pa.record_batch({"item_id": pa.array([], pa.int64()), "text": pa.array([], pa.string())})
        found.append(rows.mapInArrow(_search(block, share), "doc_id long, item_id long, coverage double, tiles array<struct<doc_word int, item_word int, words int>>"))
    return reduce(DataFrame.unionByName, found)


def contaminated_documents(spark, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its coverage."""
    return leaked_items(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
