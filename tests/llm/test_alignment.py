"""Token alignment against a version that compares all token ends of each text."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from topicflow.llm import alignment, tokens

SCHEMA = "doc_id BIGINT, text STRING, a STRING, n STRING, block STRING"


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def texts() -> list[str | None]:
    """Made-up texts, among them control strings and characters that a tokenizer changes."""
    rng = random.Random(3)
    some = ["the", "then", "Überzug", "naïve", "x=1;", "don't", "1234567", "中文字", "😀😀", "é", "<|endoftext|>", "</s>", "<s>x", " ", "　", "-----", "A\tb", "\n\n", "\x00", "\x1c", ""]
    found = [None, "", " ", "  ", "\n", " a", "a ", "a▁b", "word " * 40, "same same", "same same", "x" * 3000]
    found += [" ".join(rng.choices(some, k=rng.randint(1, 60))) for _ in range(150)]
    return found + [" ".join(rng.choices(some, k=20_000))]


def plain(texts: dict[int, str | None], paths: tuple[str, str]) -> dict[int, tuple]:
    a, b = tokens.byte_level(paths[0], special_as_text=True), tokens.sentence_pieces(paths[1])
    linked, found = {}, {}
    for doc, text in texts.items():
        groups, links, n = [], [], (0, 0)
        if text:
            sides = []
            for v in (a, b):
                at, own = 0, []
                for i in v.encode([" " + text])[0]:
                    at += v.start[i + 1] - v.start[i]
                    own.append((at, i))
                right = b"".join(v.data[v.start[i] : v.start[i + 1]].tobytes() for _, i in own) == (" " + text).encode()
                sides.append(own if right else None)
            if None not in sides:
                n = tuple(map(len, sides))
                ends = [dict(s) for s in sides]
                last = 0
                for end in sorted(ends[0].keys() & ends[1].keys()):
                    groups.append("|".join(",".join(str(i) for at, i in s if last < at <= end) for s in sides) if len(text) < 5000 else None)
                    links.append((ends[0][end], ends[1][end]))
                    last = end
        linked[doc] = links
        found[doc] = (*n, len(links), None if None in groups else hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
    counts = Counter(pair for links in linked.values() for pair in links)
    most: dict[int, int] = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    return {d: (*found[d], sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links)) for d, links in linked.items()}, counts, linked


@pytest.mark.parametrize("part_bytes, block_pairs", [(tokens.PART_BYTES, alignment.BLOCK_PAIRS), (2000, 500)])
def test_alignment(spark, vocabularies, monkeypatch, part_bytes, block_pairs):
    given = dict(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x", "y", "z") for i, t in given.items()], SCHEMA).repartition(2)
    # The functions travel to the workers with the values they have here.
    index = alignment._index(*vocabularies)
    for name, value in (("PART_BYTES", part_bytes), ("BLOCK_PAIRS", block_pairs)):
        monkeypatch.setitem(index.__globals__, name, value)
    wanted, counts, linked = plain(given, vocabularies)
    rows = alignment.align_documents(docs, *vocabularies).collect()
    assert len(rows) == len(given)
    for r in rows:
        n_a, n_b, n_links, digest, n_best, count_sum = wanted[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == (n_a, n_b, n_links, n_links, n_best, count_sum), given[r.doc_id]
        assert digest is None or r.groups_sha256 == digest
    pairs = {(r.a, r.b): (r.links, r.documents) for r in alignment.pair_counts(alignment.index_pairs(docs, *vocabularies)).collect()}
    assert pairs == {p: (n, sum(p in links for links in map(set, linked.values()))) for p, n in counts.items()}


def test_ids_equal_those_of_the_plain_tokenizer(vocabularies):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(vocabularies[0])
    for as_text in (True, False):
        tokenizer.encode_special_tokens = as_text
        given = [t or "" for t in texts()]
        assert tokens.byte_level(vocabularies[0], as_text).encode(given) == [tokenizer.encode(t, add_special_tokens=False).ids for t in given]


def test_long_texts_are_cut_at_words(vocabularies, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(tokens, "PART_BYTES", 1000)
    given = [t or "" for t in texts()]
    found = [b""] * len(given)
    for part in tokens.pieces(pa.array(given), space_before=False):
        for row, code in zip(part.row, part.code, strict=True):
            found[row] += part.data[part.start[code] : part.start[code + 1]].tobytes()
    assert [f.decode() for f in found] == given


def test_empty_table_and_copies(spark, vocabularies):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, None)], "doc_id BIGINT, text STRING")
    rows = alignment.align_documents(docs, *vocabularies).collect()
    assert sorted(r.count_sum for r in rows) == [0, 6, 6, 6]
    assert alignment.align_documents(docs.where("doc_id > 5"), *vocabularies).count() == 0
