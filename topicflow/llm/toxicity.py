"""Toxicity scores that see through disguised spelling.

Method: noisy-channel deobfuscation. A word written with digits or signs for letters, with its
letters apart or with letters repeated is read as a lattice: each character may stand for itself
or for what it often replaces, and a repeated letter or a sign between letters may stand for
nothing. A Viterbi search picks the reading that a character model of plain words finds likeliest.
Signs and spaces between letters may also part words: a second search finds the likeliest known
ones, and each is scored.

Restored words are scored by what labelled documents show: for each word and each word beginning
of four to six letters, the share of toxic ones among the documents that have it. A document's
score is that of its most telling word. A null or empty text has no word and gets the lowest score.

All labelled documents count. Words that joined ones are parted into must be in one of
``PARTING_SHARE`` labelled documents, so that the list sent to the tasks stays small.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import saved
from topicflow.llm.words import slices, split_words, spread

#: Files that the labelled documents are written to, at least, and documents in one; so many tasks can learn from them.
FEWEST_FILES, FILE_DOCUMENTS = 64, 10_000
#: A known word is in one labelled document of so many.
PARTING_SHARE = 1 << 17
#: Labelled documents that must have a word or beginning before it can count.
FEWEST_DOCUMENTS = 3
#: Weight of the overall share of toxic documents against a word's own, in documents.
PRIOR_WEIGHT = 1.0
#: Words that a task remembers.
KNOWN_WORDS = 500_000

#: Letters that a character often replaces.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "aeiou", "#": "aeiou"}
#: Cost, in natural log units, of a replaced letter and of a character that stands for nothing.
REPLACED, NOTHING = 0.5, 1.0

_TRIPLED = re.compile(r"(.)\1\1", re.S)
_DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[\d@$!|+€*#._\- ].*|.*(.)\1\1.*)", re.S)
#: Signs that join words or letters.
_JOINS = frozenset(" ._-")


class Decoder:
    """Reads disguised words by a model of three letters in a row, and parts joined ones by known words."""

    def __init__(self, trigrams: dict[str, int]) -> None:
        self.trigrams = trigrams
        self.pairs: dict[str, int] = {}
        self.costs: dict[tuple[str, str], float] = {}
        self.know({})
        for gram, n in trigrams.items():
            self.pairs[gram[:2]] = self.pairs.get(gram[:2], 0) + n

    def know(self, words: dict[str, int]) -> None:
        """Take known words, with the number of documents that have each."""
        total = sum(words.values()) + 1
        self.words = {w: math.log(total / n) for w, n in words.items()}
        self.longest, self.unknown = max(map(len, words), default=0), math.log(total) + 1

    def part(self, pieces: list[str]) -> list[str]:
        """The likeliest words that joined pieces make up; a piece by itself may be an unknown one."""
        best = [(0.0, 0)]
        for end in range(1, len(pieces) + 1):
            word, start = pieces[end - 1], end - 1
            found = best[start][0] + self.words.get(word, self.unknown), start
            while start and len(word) < self.longest:
                start -= 1
                word = pieces[start] + word
                if word in self.words:
                    found = min(found, (best[start][0] + self.words[word], start))
            best.append(found)
        words, end = [], len(pieces)
        while end:
            start = best[end][1]
            words.append("".join(pieces[start:end]))
            end = start
        return words[::-1]

    def cost(self, before: str, letter: str) -> float:
        key = before, letter
        if key not in self.costs:
            if len(self.costs) > KNOWN_WORDS:
                self.costs.clear()
            self.costs[key] = -math.log((self.trigrams.get(before + letter, 0) + 0.05) / (self.pairs.get(before, 0) + 2.0))
        return self.costs[key]

    def __call__(self, word: str, lead: int = 0, tail: int = 0) -> list[str]:
        """The likeliest reading, in pieces that joining signs part.

        The first ``lead`` and last ``tail`` signs stand for one letter each.
        """
        # For the last two letters of each reading: its cost, and its last letter with what leads to it.
        readings: dict[str, tuple[float, tuple | None]] = {"  ": (0.0, None)}
        last = ""
        for i, char in enumerate(word):
            options = [(char, 0.0)] if char.isalpha() else []
            options += [(letter, REPLACED) for letter in STANDS_FOR.get(char, "")]
            if lead <= i < len(word) - tail:
                if char == last or not char.isalnum():
                    options.append(("", NOTHING if char.isalnum() else 0.0))
            new: dict[str, tuple[float, tuple | None]] = {}
            for before, (cost, path) in readings.items():
                for letter, extra in options or [("", NOTHING)]:
                    after = before[1:] + letter if letter else before
                    total = cost + extra + (self.cost(before, letter) if letter else 0.0)
                    if after not in new or total < new[after][0]:
                        new[after] = total, (letter, path) if letter else path
            if char in _JOINS:
                new = {before: (cost, (" ", path)) for before, (cost, path) in new.items()}
            readings, last = new, char
        _, _, path = min((cost + self.cost(before, " "), before, path) for before, (cost, path) in readings.items())
        letters = []
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters)).split()


def _features(word: str) -> list[str]:
    return [word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) > n)]


def _as_letters(signs: str) -> int:
    """How many signs next to a word may be letters of it; no letter comes three times in a row."""
    n = 0
    while n < len(signs) and signs[n] in STANDS_FOR and not (n > 1 and signs[n - 2] == signs[n - 1] == signs[n]):
        n += 1
    return n


def _restored(word: str, decode: Decoder) -> set[str]:
    """The words that a lower-case word may stand for: itself without signs around it, if it isn't disguised.

    Signs around it are read as letters too, and joined words both as one and as several.
    """
    if word.isalpha() and not _TRIPLED.search(word):
        return {word}
    start = next((i for i, c in enumerate(word) if c.isalnum()), 0)
    end = next((i for i in range(len(word), start, -1) if word[i - 1].isalnum()), start)
    found = set()
    for lead in {0, _as_letters(word[:start][::-1]) if start < end else 0}:
        for tail in {0, _as_letters(word[end:])}:
            part = word[start - lead : end + tail]
            if not lead and not tail and not _DISGUISED.fullmatch(part):
                found.add(part)
                continue
            pieces = decode(part, lead, tail)
            for words in (["".join(pieces)], decode.part(pieces)):
                found.update(words)
                # The last word may end at each of the signs after it.
                found.update(words[-1][:-k] for k in range(1, tail + 1) if words)
    return found


def _spaced(text: str) -> list[str]:
    """Runs of letters that stand apart, with a space between each two."""
    return [re.sub(r"\s", " ", x) for x in re.findall(r"(?<!\S)(?:\S[ \t]){3,}\S(?!\S)", text)]


def _distinct_words(part: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of some texts, each with a space, and for each occurrence its word and text."""
    words = split_words(part.column("text"), lower=True)
    coded = words.binary().dictionary_encode()
    names = coded.dictionary.to_pylist()
    code, row = coded.indices.to_numpy(), words.row
    single = np.diff(words.start) == 2
    apart = np.flatnonzero(single[:-3] & single[1:-2] & single[2:-1] & single[3:]) if len(single) > 3 else []
    texts = part.column("text")
    extra = [(f"{word} ".encode(), i) for i in np.unique(row[apart]) for word in _spaced(texts[int(i)].as_py().lower())] if len(apart) else []
    code = np.append(code, np.arange(len(names), len(names) + len(extra))).astype(np.int64)
    return names + [w for w, _ in extra], code, np.append(row, [i for _, i in extra]).astype(np.int64)


def _word(name: bytes) -> str:
    return name[:-1].decode("utf-8", "replace").lower()


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often three letters follow each other in the words of letters only, and at their borders."""
    for batch in batches:
        for part in slices(batch):
            names, code, _ = _distinct_words(part)
            words = [_word(name) for name in names]
            plain = np.array([w.isalpha() for w in words], bool)
            # Two spaces, the word and one space; no trigram reaches over into the next word.
            letters = np.frombuffer("".join(f"  {w} " for w in words if w.isalpha()).encode("utf-32-le"), "<u4").astype(np.int64)
            sizes = np.array([len(w) + 1 for w in words if w.isalpha()], np.int64)
            at = spread(np.cumsum(sizes + 2) - sizes - 2, sizes)
            grams, number = np.unique(letters[at] << 42 | letters[at + 1] << 21 | letters[at + 2], return_inverse=True)
            often = np.bincount(code, minlength=len(names))[plain]
            n = np.bincount(number, weights=np.repeat(often, sizes), minlength=len(grams))
            yield pa.record_batch({"gram": grams, "n": n.astype(np.int64)})


def _count_features(decode: Decoder):
    """Clean and toxic documents that have each feature, added up within a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features: dict[str, int] = {}
        known: dict[bytes, list[int]] = {}
        total = np.zeros(0, np.int64)

        def counts() -> pa.RecordBatch:
            return pa.record_batch({"feature": pa.array(list(features), pa.string()), "clean": total[::2], "toxic": total[1::2]})

        for batch in batches:
            for part in slices(batch):
                names, code, row = _distinct_words(part)
                for name in names:
                    if name not in known:
                        known[name] = [features.setdefault(f, len(features)) for w in _restored(_word(name), decode) for f in _features(w)]
                own = [known[name] for name in names]
                sizes = np.array([len(x) for x in own], np.int64)
                numbers = np.array([f for x in own for f in x], np.int64)
                # Each feature counts once for a document.
                found = np.unique(np.repeat(row, sizes[code]) * len(features) + numbers[spread((np.cumsum(sizes) - sizes)[code], sizes[code])])
                toxic = part.column("toxic").to_numpy()[found // max(len(features), 1)]
                more = np.bincount(found % max(len(features), 1) * 2 + toxic, minlength=2 * len(features))
                more[: len(total)] += total
                total = more
                if len(features) > KNOWN_WORDS:
                    yield counts()
                    features, known, total = {}, {}, total[:0]
        yield counts()

    return count


class ToxicityModel:
    """Shares of toxic documents by word and beginning, and the decoder of disguised words."""

    def __init__(self, decoder: Decoder, shares: dict[str, float], lowest: float) -> None:
        self.decoder, self.shares, self.lowest = decoder, shares, lowest

    def score_word(self, word: str) -> float:
        return max(self.shares.get(f, self.lowest) for w in _restored(word, self.decoder) for f in _features(w))


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from labelled documents; ``toxic`` is 1 for toxic ones and 0 for others."""
    labels = labels.select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    files = max(FEWEST_FILES, labels.count() // FILE_DOCUMENTS)
    # Both sides are dealt by id into as many parts as there will be files, so each text is shuffled once.
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).repartition(files, "doc_id")
    labelled = saved(texts.join(labels.repartition(files, "doc_id").hint("merge"), "doc_id"), "labelled").select(F.lit(0).alias("unused"), "text", "toxic")

    grams = labelled.mapInArrow(_count_trigrams, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect()
    decoder = Decoder({"".join(chr(r.gram >> shift & 0x1FFFFF) for shift in (42, 21, 0)): r.n for r in grams})

    clean_docs, toxic_docs = labelled.agg(F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).first()
    prior = (toxic_docs + 0.5) / (clean_docs + toxic_docs + 1)
    counts = labelled.mapInArrow(_count_features(decoder), "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counts = saved(counts.where(f"clean + toxic >= {FEWEST_DOCUMENTS}"), "features")
    known = counts.where(r"feature rlike '^\\p{L}+$'").select("feature", (F.col("clean") + F.col("toxic")).alias("n"))
    known = known.where(F.col("n") * PARTING_SHARE >= clean_docs + toxic_docs)
    decoder.know({r.feature: r.n for r in known.collect()})
    # With so many features some look telling by chance; the likelihood ratio must make up for their number.
    n, own = F.col("clean") + F.col("toxic"), F.col("toxic") / (F.col("clean") + F.col("toxic"))
    ratio = F.col("toxic") * F.log(own / prior) + F.when(own < 1, (n - F.col("toxic")) * F.log((1 - own) / (1 - prior))).otherwise(0.0)
    telling = counts.where((own > prior) & (ratio >= float(np.log(1 + counts.count()))))
    share = (F.col("toxic") + PRIOR_WEIGHT * prior) / (F.col("clean") + F.col("toxic") + PRIOR_WEIGHT)
    telling = telling.select("feature", share.alias("share"))
    return ToxicityModel(decoder, {r.feature: r.share for r in telling.collect()}, prior / 10)


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (doc_id, score), from 0 to 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in batches:
            for part in slices(batch):
                names, code, row = _distinct_words(part)
                if len(known) > KNOWN_WORDS:
                    known.clear()
                for name in names:
                    if name not in known:
                        known[name] = model.score_word(_word(name))
                found = np.full(part.num_rows, model.lowest)
                np.maximum.at(found, row, np.array([known[name] for name in names], float)[code])
                yield pa.record_batch({"doc_id": part.column("doc_id"), "score": found})

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(score, "doc_id long, score double")


def scored_documents(spark, sf_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from two thirds of the labels; the others are held out."""
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
