"""How likely documents are under models learned from the corpus itself.

Method: prediction by partial matching. A byte is predicted by the bytes that followed its context,
the six bytes before it, in the training documents. A share for bytes new to that context goes to
the next shorter one, and so on down to the empty one. Every context counts, however rare.

The chances are worked out for each distinct sequence of a context and its byte, in groups whose
contexts end alike. Only contexts of up to two bytes are held in one trie. Scoring looks up the most
frequent sequences within the tasks and joins the others.

Where a word begins, the longest context is the word's beginning itself, of any length. The chances
of its bytes in these contexts multiply to the word's share of all words, so its count stands for
them all. A share of the probability (``ESCAPE``) goes to the bytes, which also spell words never seen.

Beside it stands a plain model of word counts, with add-0.1 smoothing, as the score to beat.
Its words are lower-cased; an end token follows each text. Counts cover all training documents.
The most frequent words are looked up within the tasks, and only the rare ones are joined.

A null text is empty: its only token is the end. Ids must be whole numbers; figures of rows that
share an id add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import saved
from topicflow.llm.words import SEPARATOR, mix, slices, split_words, text_bytes

ORDER = 6
#: Longest contexts held in one trie; there are at most 65,536 of two bytes.
SHORT = 2
#: Sequences of a context and its byte whose chances are sent to the tasks.
FREQUENT_GRAMS = 1 << 22
#: Steps in one unit of a byte's log10 probability. Rounded values take a third of the space.
PRECISION = 1 << 14
#: Sequences that are worked out together, about.
GROUP_GRAMS = 1 << 20
#: Words whose counts are sent to the tasks.
FREQUENT_WORDS = 1 << 17
SMOOTHING = 0.1
#: Share of the probability of each word that comes from its bytes.
ESCAPE = 0.5
#: Shares of words in small letters, with a capital first, and in capitals. Others are spelled by their bytes.
CASES = (0.88, 0.1, 0.02)
#: Distinct values that a task gathers before it passes them on.
GATHERED = 4 << 20
#: Tells words from byte sequences, which have 56 bits.
_WORD = np.uint64(1 << 63)
_END = np.uint64(0x27D4EB2F165667C5) | _WORD
#: What a row adds to a score: a document, a word, or a byte (one that starts a word, or the white space that ends it).
_TEXT, _TOKEN, _BYTE, _FIRST, _LAST = range(5)
#: Turns natural into decimal logarithms.
_LOG = np.log10(np.e)


def _padded(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each after ``ORDER`` zero bytes, and where each text begins."""
    data, offsets = text_bytes(column)
    n = len(column)
    begin = offsets + ORDER * (np.arange(n + 1) + 1)
    padded = np.zeros(len(data) + ORDER * n, np.uint8)
    own = np.ones(len(padded), bool)
    for k in range(1, ORDER + 1):
        own[begin[:-1] - k] = False
    padded[own] = data
    return padded, begin


def _counted(values_of, kind: str):
    """A task's own counts of the values that ``values_of`` finds in training texts; those of other texts count 0."""

    def add(parts: list) -> tuple[np.ndarray, np.ndarray]:
        values, n = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(values)
        values, n = values[order], n[order]
        first = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
        return values[first], np.add.reduceat(n, first) if len(first) else n

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in batches:
            for learned in (True, False):
                mask = batch.column(1).fill_null(False)
                for part in slices(batch.filter(mask if learned else pc.invert(mask)), 0):
                    values, n = np.unique(values_of(part.column(0)), return_counts=True)
                    parts.append((values, n * learned))
                    if sum(len(v) for v, _ in parts) > GATHERED:
                        parts = [add(parts)]
                        if len(parts[0][0]) > GATHERED // 2:
                            yield pa.record_batch({kind: parts[0][0].view(np.int64), "n": parts[0][1]})
                            parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        values, n = add(parts)
        yield pa.record_batch({kind: values.view(np.int64), "n": n})

    return count


def _grams(column: pa.Array) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, as one number."""
    data, begin = _padded(column)
    value = np.zeros(max(len(data) - ORDER, 0), np.uint64)
    for k in range(ORDER + 1):
        value = (value << np.uint64(8)) | data[k : len(data) - ORDER + k]
    own = np.ones(len(value), bool)
    for k in range(1, ORDER + 1):  # the zero bytes themselves are not predicted
        at = begin[1:-1] - ORDER - k
        own[at[at >= 0]] = False
    return value[own]


def _tokens(column: pa.Array) -> np.ndarray:
    return np.append(split_words(column, lower=True).hashes() | _WORD, np.full(len(column), _END))


class PartialMatching:
    """A trie as tables: the next context and log10 probability for each context and byte."""

    def __init__(self, contexts: list[dict[int, dict[int, int]]]) -> None:
        seen = {symbol for followers in contexts[0].values() for symbol in followers}
        seen = sorted(seen | {context & 255 for level in contexts[1:] for context in level})
        # Bytes never seen share one symbol.
        self.symbol = np.full(256, len(seen), np.int64)
        self.symbol[seen] = np.arange(len(seen))
        place = {(0, 0): 0}
        for k, level in enumerate(contexts[1:], 1):
            place |= {(k, c): len(place) + i for i, c in enumerate(level)}
        chance = np.full((len(place), len(seen) + 1), 1 / 256)
        self.next = np.zeros(chance.shape, np.int32)
        for k, level in enumerate(contexts):
            for c in level if k else ():
                before = place.get((k - 1, c >> 8))
                if before is not None:
                    self.next[before, self.symbol[c & 255]] = place[k, c]
            for c, followers in level.items():
                i = place[k, c]
                if k:
                    shorter = place[k - 1, c % 256 ** (k - 1)]
                    chance[i], self.next[i] = chance[shorter], self.next[shorter]
                total = sum(followers.values())
                # Each distinct byte gives half a count to the shorter context.
                chance[i] *= len(followers) / (2 * total)
                chance[i, self.symbol[list(followers)]] += (np.array(list(followers.values())) - 0.5) / total
        self.log = np.log10(chance)
        #: The chance that white space follows.
        self.space = chance[:, self.symbol[SEPARATOR]].sum(1)


def _chances(gram: np.ndarray, n: np.ndarray, short: PartialMatching) -> tuple[np.ndarray, np.ndarray]:
    """The chances of each sequence's last byte, and of white space in its place.

    The sequences must have all that end in the same ``SHORT + 1`` bytes before the last.
    """
    state = np.zeros(len(gram), np.int64)
    for k in range(SHORT, 0, -1):
        state = short.next[state, short.symbol[gram >> 8 * k & 255]]
    chance, space = 10.0 ** short.log[state, short.symbol[gram & 255]], short.space[state]
    for k in range(SHORT + 1, ORDER + 1):
        ends, first, place = np.unique(gram & (256 ** (k + 1) - 1), return_index=True, return_inverse=True)
        counts = np.bincount(place, n)
        context = np.append(True, ends[1:] >> 8 != ends[:-1] >> 8)
        starts, context = np.flatnonzero(context), np.cumsum(context) - 1
        own = np.maximum(counts - 0.5, 0)
        total, distinct = np.add.reduceat(counts, starts), np.add.reduceat((counts > 0).astype(float), starts)
        white = np.add.reduceat(own * SEPARATOR[ends & 255], starts)
        escape = np.where(total > 0, distinct / np.maximum(2 * total, 1), 1.0)
        total = np.maximum(total, 1)
        chance = (own / total[context] + escape[context] * chance[first])[place]
        space = ((white / total)[context] + escape[context] * space[first])[place]
    return chance, space


class _Frequent:
    """Chances of the most frequent sequences: packed while they travel, and a hash table in the tasks."""

    def __init__(self, chances: pa.Table) -> None:
        packed = pa.BufferOutputStream()
        pq.write_table(
            chances.sort_by("gram"), packed, compression="zstd", use_dictionary=["log", "space"], column_encoding={"gram": "DELTA_BINARY_PACKED"}, dictionary_pagesize_limit=8 << 20
        )
        self.packed = packed.getvalue().to_pybytes()

    def __getstate__(self) -> bytes:
        return self.packed

    def __setstate__(self, packed: bytes) -> None:
        chances = pq.ParquetFile(pa.BufferReader(packed))
        self.bits = (3 * chances.metadata.num_rows // 2 + 1).bit_length()
        self.gram = np.full(1 << self.bits, _WORD)
        self.value = np.zeros((1 << self.bits, 2), np.float32)
        for batch in chances.iter_batches():
            gram = batch.column("gram").to_numpy().view(np.uint64)
            value = np.stack([batch.column(c).to_numpy() for c in ("log", "space")], 1)
            slot = self._slot(gram)
            while len(gram):  # a sequence whose slot is taken goes to the next free one
                free = self.gram[slot] == _WORD
                self.gram[slot[free]] = gram[free]
                placed = self.gram[slot] == gram
                self.value[slot[placed]] = value[placed]
                gram, value, slot = gram[~placed], value[~placed], self._after(slot[~placed])

    def _slot(self, gram: np.ndarray) -> np.ndarray:
        return (gram * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).view(np.int64)

    def _after(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & ((1 << self.bits) - 1)

    def find(self, gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each sequence, and whether it is there."""
        slot = self._slot(gram)
        there = self.gram[slot]
        left = np.flatnonzero((there != gram) & (there != _WORD))
        while len(left):
            slot[left] = self._after(slot[left])
            there = self.gram[slot[left]]
            left = left[(there != gram[left]) & (there != _WORD)]
        return slot, self.gram[slot] == gram


def _spell(column: pa.Array, frequent: _Frequent) -> tuple[np.ndarray, ...]:
    """log10 probabilities of each text without its words, of each word, and of all else about it.

    A word includes the white space that ends it. All else is that the word starts, its case and
    which white space follows; this is minus infinity for words in mixed case. Sequences that are
    not among the frequent ones add nothing yet. They follow, each with its owner (a text, or the
    number of texts plus a word) and role.
    """
    data, offsets = text_bytes(column)
    gram, n = _grams(column), len(column)
    slot, known = frequent.find(gram)
    logs = np.where(known, frequent.value[slot, 0], 0)
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    space = SEPARATOR[data]
    edge = np.append(True, space) | first
    start = np.flatnonzero(~space & edge[:-1])
    end = np.flatnonzero(~space & (np.append(space, True)[1:] | first[1:])) + 1
    ended = np.append(space & ~first[:-1], False)[end]  # at the end of a text no white space is due
    upto = np.append(0.0, np.cumsum(logs, dtype=np.float64))
    capital = (data >= 65) & (data <= 90)
    capitals = np.append(0, np.cumsum(capital))
    large = capitals[end] - capitals[start]
    begun = np.select([large == 0, (large == 1) & capital[start], large == end - start], np.log10(CASES), -np.inf)

    def white(at: np.ndarray) -> np.ndarray:
        return np.clip(frequent.value[slot[at], 1].astype(np.float64), 1e-9, 1 - 1e-9)

    begun += np.where(known[start], np.log10(1 - white(start)), 0)
    last = end[ended]
    begun[ended] += np.where(known[last], logs[last] - np.log10(white(last)), 0)
    words = upto[end + ended] - upto[start]
    row = np.searchsorted(offsets, start, "right") - 1
    rest = upto[offsets[1:]] - upto[offsets[:-1]] - np.bincount(row, words, n)
    at = np.flatnonzero(~known)
    word = np.searchsorted(start, at, "right") - 1
    inside = (word >= 0) & (at < np.append(end + ended, 0)[word])
    owner = np.where(inside, n + word, np.searchsorted(offsets, at, "right") - 1)
    role = np.select([inside & (at == np.append(start, 0)[word]), inside & space[at]], [_FIRST, _LAST], _BYTE)
    return rest, words, begun, gram[at], owner, role


def _count_grams(texts: DataFrame) -> DataFrame:
    """How often each context and byte occur in the training texts of a table (text, training)."""
    return saved(texts.mapInArrow(_counted(_grams, "gram"), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "grams")


def _trie(grams: DataFrame, order: int) -> PartialMatching:
    ends = F.col("gram").bitwiseAND(F.lit(256 ** (order + 1) - 1))
    levels: list[dict[int, dict[int, int]]] = [{} for _ in range(order + 1)]
    for gram, n in grams.where("n > 0").groupBy(ends.alias("gram")).agg(F.sum("n")).collect():
        for k, level in enumerate(levels):
            followers = level.setdefault((gram >> 8) % 256**k, {})
            followers[gram & 255] = followers.get(gram & 255, 0) + n
    return PartialMatching(levels)


def learn_contexts(texts: DataFrame) -> PartialMatching:
    """All contexts of a one-column table of texts in one trie, for a corpus small enough to hold them in memory."""
    return _trie(_count_grams(texts.withColumn("training", F.lit(True))), ORDER)


def learn_chances(texts: DataFrame) -> DataFrame:
    """The log10 probability of each byte after its context, for all that occur in a table (text, training).

    Returns (gram, n, log, space): the context and the byte as one number, how often they were
    learned, and the chance that white space follows that context.
    """
    grams = _count_grams(texts)
    short = _trie(grams, SHORT)

    def work_out(group: pa.Table) -> pa.Table:
        gram, n = group.column("gram").to_numpy(), group.column("n").to_numpy()
        chance, space = _chances(gram, n, short)
        log = np.round(np.log10(chance) * PRECISION) / PRECISION
        return pa.table({"gram": gram, "n": n, "log": log.astype(np.float32), "space": space.astype(np.float32)})

    ending = F.shiftright("gram", 8).bitwiseAND(F.lit(256 ** (SHORT + 1) - 1))
    groups = grams.count() // GROUP_GRAMS + 8
    grouped = grams.groupBy(F.pmod(F.xxhash64(ending), F.lit(groups)).alias("part"))
    return saved(grouped.applyInArrow(work_out, "gram long, n long, log float, space float"), "chances")


def _frequent(chances: DataFrame) -> _Frequent:
    n = chances.count()
    if n > FREQUENT_GRAMS:
        share = FREQUENT_GRAMS / n
        least = chances.approxQuantile("n", [1 - share], min(share / 8, 0.001))[0]
        chances = chances.where(F.col("n") > least)
    return _Frequent(chances.select("gram", "log", "space").toArrow())


def score_texts(docs: DataFrame, training: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all documents under models of those where ``training`` holds.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score); scores are log10
    probabilities of whole texts.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), training.alias("training"))
    texts = rows.select("text", "training")
    chances = learn_chances(texts)
    grams = docs.sparkSession.sparkContext.broadcast(_frequent(chances))
    counts = texts.where("training").mapInArrow(_counted(_tokens, "word"), "word long, n long")
    counts = saved(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")
    n_all, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    words = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    words, n_words = words[order], frequent.column("n").to_numpy()[order]
    logs, shares = np.log10(n_words + SMOOTHING), np.log10((1 - ESCAPE) * n_words / max(n_all, 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                ids, n = part.column("doc_id").to_numpy(zero_copy_only=False), part.num_rows
                found = split_words(part.column("text"), lower=True)
                token, row = np.append(found.hashes() | _WORD, np.full(n, _END)), np.append(found.row, np.arange(n))
                rest, spelled, begun, missing, owner, role = _spell(part.column("text"), grams.value)
                # End tokens have no bytes.
                spelled, begun = np.append(spelled, np.zeros(n)), np.append(begun, np.full(n, np.nan))
                at = np.minimum(np.searchsorted(words, token), max(len(words) - 1, 0))
                known = words[at] == token if len(words) else np.zeros(len(token), bool)
                known[owner[owner >= n] - n] = False  # words that wait for some of their bytes
                base = np.bincount(row[known], logs[at[known]] if len(words) else None, n)
                common = known & ~np.isnan(begun)
                whole = begun[common] + shares[at[common]]
                rest += np.bincount(row[common], np.logaddexp(whole / _LOG, (spelled[common] + np.log10(ESCAPE)) / _LOG) * _LOG, n)
                # Texts, then the words and the bytes that are joined. Each word has a place of its own, to which its bytes are added.
                left = np.flatnonzero(~known)
                text_of = np.concatenate([np.arange(n), row[left], np.append(np.arange(n), row)[owner]])
                more = np.zeros(len(left) + len(owner))
                yield pa.record_batch(
                    {
                        "doc_id": ids[text_of],
                        "place": places + np.concatenate([np.arange(n), n + left, owner]),
                        # Rows of documents get a key too, so that they are spread out; no byte sequence is as large.
                        "key": np.concatenate([mix(np.arange(n, dtype=np.uint64)) >> np.uint64(2) | np.uint64(1 << 62), token[left], missing]).view(np.int64),
                        "role": np.concatenate([np.full(n, _TEXT), np.full(len(left), _TOKEN), role]).astype(np.int8),
                        "n_tokens": np.append(np.bincount(row, minlength=n), more.astype(np.int64)),
                        "n_known": np.append(np.bincount(row[known], minlength=n), more.astype(np.int64)),
                        "base": np.append(base, more),
                        "score": np.concatenate([rest, spelled[left], np.zeros(len(owner))]),
                        "begun": pa.array(np.concatenate([np.full(n, np.nan), begun[left], np.full(len(owner), np.nan)]), from_pandas=True),
                    }
                )
                places += n + len(token)

    scored = rows.select("doc_id", "text").mapInArrow(
        score, "doc_id long, place long, key long, role byte, n_tokens long, n_known long, base double, score double, begun double"
    )
    learned = counts.select(F.col("word").alias("key"), F.col("n").cast("double").alias("value"), F.lit(None).cast("float").alias("space"))
    learned = learned.union(chances.select("gram", F.col("log").cast("double"), "space"))
    joined = scored.join(learned, "key", "left")
    space = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), F.col("space").cast("double")))
    role, value = F.col("role"), F.col("value")
    start = F.when(role == _TOKEN, F.col("begun")).when(role == _FIRST, F.log10(1 - space)).when(role == _LAST, value - F.log10(space))
    parts = joined.repartition("doc_id").groupBy("doc_id", "place").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count_if((role == _TOKEN) & value.isNotNull())).alias("n_known"),
        F.sum(F.col("base") + F.when(role == _TOKEN, F.log10(F.coalesce(value, F.lit(0.0)) + SMOOTHING)).otherwise(0.0)).alias("base"),
        F.sum(F.col("score") + F.when(role >= _BYTE, value).otherwise(0.0)).alias("score"),
        F.sum(start).alias("begun"),
        F.max(F.when(role == _TOKEN, value)).alias("n"),
    )
    # Both ways to a word add up; the greater is taken out, so that neither becomes zero.
    whole = F.coalesce(F.col("begun") + F.log10(F.col("n") * ((1 - ESCAPE) / max(n_all, 1))), F.lit(float("-inf")))
    spelled = F.col("score") + float(np.log10(ESCAPE))
    high, low = F.greatest(whole, spelled), F.least(whole, spelled)
    score = F.when(F.col("begun").isNull(), F.col("score")).otherwise(high + F.log10(1 + F.pow(F.lit(10.0), low - high)))
    sums = parts.groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base").alias("base"), F.sum(score).alias("score"))
    share = float(np.log10(n_all + SMOOTHING * (n_distinct + 1)))
    return sums.select("doc_id", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * share).alias("base_score"), "score")


def scored_documents(spark, sf_dir: str) -> DataFrame:
    """All documents, scored by models of nine tenths of them; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
