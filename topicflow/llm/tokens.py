"""Token ids of many texts at once, worked out once for each distinct piece of them.

Texts are cut before single spaces that a word follows. No token of the supported vocabularies
reaches over such a border, so each piece has the same tokens by itself as in its text. Very long
texts come in several parts, which bounds the memory that any text takes.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicflow.llm.words import spread, text_bytes

#: Text bytes handled at once.
PART_BYTES = 4 << 20
#: Bytes that a tokenizer gets in one string.
STRING_BYTES = 1 << 15

# Bytes that begin a character which is no white space in any script.
_SOLID = np.zeros(256, bool)
_SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


class Vocabulary(NamedTuple):
    """A tokenizer and the bytes that each of its ids stands for."""

    encode: Callable[[list[str]], list[list[int]]]
    data: np.ndarray
    start: np.ndarray

    def bytes_of(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of a row of ids, joined."""
        return self.data[spread(self.start[ids], self.start[ids + 1] - self.start[ids])]


def _vocabulary(encode: Callable[[list[str]], list[list[int]]], tokens: list[bytes]) -> Vocabulary:
    return Vocabulary(encode, np.frombuffer(b"".join(tokens), np.uint8), np.append(0, np.cumsum([len(t) for t in tokens])))


#: How byte-level vocabularies part a text before they merge bytes.
BYTE_LEVEL_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level(path: str, special_as_text: bool) -> Vocabulary:
    """A byte-level vocabulary from a file of ``tokenizers``. Strings of special tokens may count as plain text.

    Where ids follow the order of merges, ``tiktoken`` reads the same vocabulary and gives the
    same ids in about a fifth of the time.
    """
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    # Bytes that aren't printable stand for themselves as characters from 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    ids, special = parts["model"]["vocab"], {t["content"]: t["id"] for t in parts["added_tokens"]}
    tokens = [b""] * (max([*ids.values(), *special.values()]) + 1)
    for name, i in ids.items():
        tokens[i] = bytes(byte[c] for c in name) if name not in special else b""
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in parts["model"]["merges"]]
    if [ids.get(m) for m in merges] == list(range(256, 256 + len(merges))) and parts["normalizer"] is None and parts["pre_tokenizer"] == _BYTE_LEVEL:
        import tiktoken

        ranks = {token: i for i, token in enumerate(tokens) if token}
        known = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens=special)
        encode_one = known.encode_ordinary if special_as_text else lambda text: known.encode(text, allowed_special="all")
        encode_all = lambda texts: [encode_one(t) for t in texts]
    else:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = special_as_text
        encode_all = lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    for name, i in special.items():
        tokens[i] = name.encode()
    return _vocabulary(encode_all, tokens)


def sentence_pieces(path: str) -> Vocabulary:
    """A ``sentencepiece`` vocabulary. It puts a space before each text itself, so one is taken away."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(n[1:-1], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return _vocabulary(lambda texts: model.encode([t[1:] for t in texts], num_threads=1), tokens)


class Pieces(NamedTuple):
    """The pieces of some texts or parts of texts: row of each, and which of the distinct ones it is."""

    row: np.ndarray
    code: np.ndarray
    #: Bytes of the distinct pieces, and where each starts.
    data: np.ndarray
    start: np.ndarray


def _cuts(data: np.ndarray) -> np.ndarray:
    """Positions where a text may be cut."""
    space = data == 32
    return np.flatnonzero(space[1:-1] & ~space[:-2] & _SOLID[data[2:]]) + 1


def _spans(data: np.ndarray, offsets: np.ndarray) -> Iterator[list[tuple[int, int, int]]]:
    """Groups of (row, begin, end) that hold ``PART_BYTES`` or little more together."""
    found, size = [], 0
    for row, (at, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        while end - at > PART_BYTES:
            near, reach = np.zeros(0, np.int64), STRING_BYTES
            while not len(near) and at + PART_BYTES + reach // 2 < end:
                near = _cuts(data[at + PART_BYTES : min(at + PART_BYTES + reach, end)])
                reach *= 2
            if not len(near):
                break
            cut = at + PART_BYTES + int(near[0])
            yield [*found, (row, at, cut)]
            found, size, at = [], 0, cut
        if size and size + end - at > PART_BYTES:
            yield found
            found, size = [], 0
        found.append((row, at, end))
        size += end - at + 1
    if found:
        yield found


def pieces(column: pa.Array, space_before: bool) -> Iterator[Pieces]:
    """The pieces of a text column, in order; a null or empty text has none.

    ``space_before`` puts a space before each text that has any characters.
    """
    raw, offsets = text_bytes(column)
    for spans in _spans(raw, offsets):
        row, begin, end = (np.array(x, np.int64) for x in zip(*spans, strict=True))
        row, begin, end = (x[end > begin] for x in (row, begin, end))
        if not len(row):
            continue
        added = (begin == offsets[row]).astype(np.int64) * space_before
        first = np.append(0, np.cumsum(end - begin + added))
        data = np.full(first[-1], 32, np.uint8)
        # The spans follow each other, but for the empty ones.
        own = np.ones(len(data), bool)
        own[first[:-1][added > 0]] = False
        data[own] = raw[begin[0] : end[-1]]
        begins = np.zeros(len(data), bool)
        begins[_cuts(data)] = begins[first[:-1]] = True
        start = np.flatnonzero(begins)
        bounds = np.append(start, len(data))
        column_of = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        distinct, at = text_bytes(column_of.dictionary)
        yield Pieces(row[np.searchsorted(first, start, "right") - 1], column_of.indices.to_numpy(), distinct, at)


def encode(vocabulary: Vocabulary, data: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of pieces, where each piece's begin, and whether they stand for exactly its bytes."""
    n = len(start) - 1
    size = np.diff(start)
    # Pieces of a space and a word can be joined again if no space ends them; others go one by one.
    joins = (size > 1) & (data[start[:-1]] == 32) & (data[start[1:] - 1] != 32) & _SOLID[data[np.minimum(start[:-1] + 1, len(data) - 1)]]
    order = np.argsort(~joins, kind="stable")
    text = data[spread(start[order], size[order])]
    bounds = np.append(0, np.cumsum(size[order]))
    joined = int(joins.sum())
    groups = np.unique(np.searchsorted(bounds[: joined + 1], np.arange(0, bounds[joined] + STRING_BYTES, STRING_BYTES)).clip(max=joined))
    groups = np.append(groups, np.arange(joined + 1, n + 1))

    def ids_of(groups: np.ndarray) -> list[list[int]]:
        return vocabulary.encode([text[a:b].tobytes().decode() for a, b in zip(bounds[groups[:-1]], bounds[groups[1:]], strict=True)])

    found = ids_of(groups)
    counts = np.array([len(x) for x in found], np.int64)
    ids = np.concatenate([np.array(x, np.int64) for x in found]) if found else np.zeros(0, np.int64)
    right = np.ones(n, bool)
    if np.array_equal(vocabulary.bytes_of(ids), text):
        ends = np.cumsum(vocabulary.start[ids + 1] - vocabulary.start[ids])
        first = np.append(0, np.searchsorted(ends, bounds[1:], "right"))
    else:
        found = ids_of(np.arange(n + 1))
        counts = np.array([len(x) for x in found], np.int64)
        ids = np.concatenate([np.array(x, np.int64) for x in found])
        first = np.append(0, np.cumsum(counts))
        right = np.array([vocabulary.bytes_of(np.array(x, np.int64)).tobytes() == text[a:b].tobytes() for x, a, b in zip(found, bounds[:-1], bounds[1:], strict=True)])
    # Back to the order of the pieces.
    place = np.argsort(order)
    sizes = np.diff(first)[place]
    return ids[spread(first[:-1][place], sizes)], np.append(0, np.cumsum(sizes)), right[place]
