"""Runs of words so frequent that they must not decide where other data is sent."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import saved
from topicflow.llm.words import runs, slices, split_words, within

#: A run is common if it starts at one word in this many. So there are never more of them.
COMMON_SHARE = 1 << 18
#: A task reports the runs that it sees this often in one slice of text.
SEEN_OFTEN = 4


def common_runs(docs: DataFrame, text: str, length: int, lower: bool) -> tuple[np.ndarray, int]:
    """Sorted hashes of the common runs of ``length`` words, at most ``COMMON_SHARE``, and the number of all runs.

    The hashes only steer routing: results are the same whichever runs are in the list.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                words = split_words(part.column(0), lower)
                found = np.sort(runs(words.hashes(), length)[within(words, length)])
                often = found[: len(found) - SEEN_OFTEN + 1][found[: len(found) - SEEN_OFTEN + 1] == found[SEEN_OFTEN - 1 :]] if len(found) >= SEEN_OFTEN else found[:0]
                often = np.unique(often)
                n = np.searchsorted(found, often, "right") - np.searchsorted(found, often)
                yield pa.record_batch({"run": pa.array(np.append(often, 0).view(np.int64), mask=np.arange(len(often) + 1) == len(often)), "n": np.append(n, len(found))})

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    counts = saved(counts, "runs")
    # The row without a run counts all of them.
    total = counts.where("run is null").agg(F.sum("n")).first()[0] or 0
    # Chosen where they are: sorting them here would send the best of every task.
    common = counts.where(F.col("run").isNotNull() & (F.col("n") * COMMON_SHARE >= total)).select("run").toArrow()
    return np.sort(common.column("run").to_numpy().view(np.uint64)), total


def is_common(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Whether each hash is in the sorted list ``common``."""
    if not len(common):
        return np.zeros(len(hashes), bool)
    return common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
