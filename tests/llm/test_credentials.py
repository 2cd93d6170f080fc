"""Secrets against a comparison of all parts. All credentials here are made up for the test."""

from __future__ import annotations

import hashlib
import random

from topicflow.llm.credentials import KINDS, SCOPE, documents_with_credentials, find_credentials, plain_findings, weak_parts

SCHEMA = "doc_id BIGINT, text STRING, row STRING, plain STRING"


def kinds_of(text: str) -> list[tuple[str, str]]:
    return [(KINDS[kind], text[start:end]) for start, kind, end in plain_findings(text)]


def test_plain_findings():
    assert kinds_of("Api_Key: 'abcdef-123456' x") == [("assign", "Api_Key: 'abcdef-123456")]
    assert kinds_of("token=secret=abcdefghijkl") == [("assign", "token=secret=abcdefghijkl")]
    # The first match takes the second word with it, though it is too short to be reported.
    assert kinds_of("password: token: abcdefghijkl") == []
    assert kinds_of("AKIA" + "X" * 14) == [("access", "AKIA" + "X" * 14)] and kinds_of("AKIA" + "X" * 13) == []
    assert kinds_of("0123456789abcdeF" + "é" + "a" * 16) == [("hex", "a" * 16)]
    assert kinds_of("ſecret=abcdefghijkl") == []


def test_weak_parts_need_neighbours(spark):
    rng = random.Random(2)
    parts = ["user=alice", "login: bob77", "pwd=hunter2", "AKIA" + "QZ7" * 6, "password=longenough123", "https://db.example.org/x", "host=db.example.org", "aB3" * 12, "0af3" * 8, "word", "", "é中 "]
    texts: list[str | None] = [None, "", "user=alice " + "x" * SCOPE + " pwd=hunter2", "user=alice pwd=hunter2", "pwd=hunter2 alone", "https://db.example.org user=alice", "x" * 5000 + " user=al1 " + "aB3" * 12]
    texts += [" ".join(rng.choice(parts) + " " * rng.choice([1, 20, 150, 290]) for _ in range(rng.randint(1, 25))) for _ in range(200)]
    texts.append(" ".join(rng.choices(parts, k=20_000)))
    docs = spark.createDataFrame([(i % 190, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3)

    def linked(text: str) -> list[tuple]:
        plain = plain_findings(text)
        every = plain + weak_parts(text, plain)
        places = {role: [s for s, k, _ in every if k in own] for role, own in (("identifier", (1, 3)), ("secret", (0, 4)))}
        near = lambda role, at: any(abs(s - at) <= SCOPE for s in places[role])
        wanted = {3: ["secret"], 4: ["identifier"], 5: ["identifier", "secret"]}
        return sorted((s, k, e) for s, k, e in every if k in wanted and all(near(role, s) for role in wanted[k]))

    got = find_credentials(docs).collect()
    as_rows = lambda spans: tuple((x.start, x.kind, x.end) for x in spans)
    short = [t for t in texts if len(t or "") < 100_000]
    assert sorted((as_rows(r.plain), as_rows(r.linked)) for r in got if len(r.plain) < 1000) == sorted((tuple(plain_findings(t or "")), tuple(linked(t or ""))) for t in short)
    assert len(got) == len(texts)
    assert find_credentials(docs.where("doc_id < 0")).count() == 0


def test_examples(spark):
    texts = ["user=alice " + "x" * SCOPE + " pwd=hunter2", "user=alice pwd=hunter2", "pwd=hunter2 alone", "https://db.example.org user=alice", "https://db.example.org user=alice pwd=hunter2"]
    got = {r.doc_id: [KINDS[x.kind] for x in r.linked] for r in find_credentials(spark.createDataFrame(list(enumerate(texts)), "doc_id INT, text STRING")).collect()}
    assert got == {0: [], 1: ["identifier", "secret"], 2: [], 3: [], 4: ["endpoint", "identifier", "secret"]}


def test_findings_are_counted_by_kind_in_any_order(spark, tmp_path):
    spans = ["0af3" * 8, "AKIA" + "QZ7" * 6, "password=longenough123", "0af3" * 4]
    texts = [None, " ".join(spans), " ".join(reversed(spans)), " ".join(spans[:1] * 3)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in documents_with_credentials(spark, str(tmp_path)).collect()}
    listed = [",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in plain_findings(t or "")) for t in texts]
    counts = [(0, 0, 0), (1, 1, 2), (1, 1, 2), (0, 0, 3)]
    assert got == {i: (*n, hashlib.sha256(x.encode()).hexdigest()) for i, (n, x) in enumerate(zip(counts, listed, strict=True))}
