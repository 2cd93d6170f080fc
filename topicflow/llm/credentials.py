"""Secrets in texts, also those that only their neighbours give away.

Some strings are reported wherever they stand: values assigned to a password, secret, token or
API key, cloud access keys, and long hexadecimal numbers. Others are too common for that: login
names, short passwords, bare random strings and addresses of services.

Method: multipart credential linking. Whoever uses a credential needs an identifier and a secret,
and often an endpoint. A weak identifier is reported if a secret is near, a weak secret if an
identifier is near, and an endpoint if both are. Near means that the two start within ``SCOPE``
characters. This interval join runs on bins as wide as the scope: each bin keeps only the first
and the last part of each role, which decide for all others, so no text makes pairs of its parts.

Null texts count as empty. Rows that share an id, or have none, are texts of their own. A very
long text is searched as a whole, which takes a few times its size in memory.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import saved
from topicflow.llm.words import slices

#: Kinds of findings. The first three need no neighbour.
KINDS = ["assign", "access", "hex", "identifier", "secret", "endpoint"]
#: Characters between parts of one credential.
SCOPE = 300

_SIGN = r"""["']?\x20*[:=]\x20*["']?"""
_ASSIGN = re.compile(rf"(password|passwd|secret|token|api_?key){_SIGN}([A-Za-z0-9+/_.=-]+)", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

_IDENTIFIER = re.compile(rf"\b(?:user(?:_?name)?|login|client_?id|account_?id|access_?key_?id){_SIGN}[A-Za-z0-9._@+-]{{3,}}|\bASIA[A-Z0-9]{{16}}\b", re.A | re.I)
_SHORT = re.compile(rf"\b(?:pass|pwd|password|passwd|secret|token){_SIGN}[A-Za-z0-9+/_.=!$%-]{{4,}}", re.A | re.I)
_RANDOM = re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{32,64}(?![A-Za-z0-9+/=])")
_ENDPOINT = re.compile(rf"\b(?:https?|s3|ftp|sftp|redis|mongodb|amqp|mysql|postgres(?:ql)?)://[^\s\"'<>]+|\b(?:host|endpoint|server){_SIGN}[A-Za-z0-9.-]+\.[A-Za-z0-9.:-]+", re.A | re.I)


def plain_findings(text: str) -> list[tuple[int, int, int]]:
    """What is reported wherever it stands: (start, kind, end), in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _looks_random(value: str) -> bool:
    return any(c.isdigit() for c in value) and any(c.islower() for c in value) and any(c.isupper() for c in value)


def weak_parts(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Parts that need a neighbour and don't overlap ``known`` findings, without those that can't have one."""
    starts, reach = [], []
    for start, _, end in known:
        starts.append(start)
        reach.append(max(end, reach[-1] if reach else 0))

    def is_new(m: re.Match) -> bool:
        at = bisect_right(starts, m.end() - 1)
        return not at or reach[at - 1] <= m.start()

    found = [(m.start(), 3, m.end()) for m in _IDENTIFIER.finditer(text) if is_new(m)]
    if not found and all(kind != 1 for _, kind, _ in known):
        return []
    found += [(m.start(), 4, m.end()) for m in _SHORT.finditer(text) if is_new(m)]
    taken = {start for start, _, _ in found}
    found += [(m.start(), 4, m.end()) for m in _RANDOM.finditer(text) if is_new(m) and m.start() not in taken and _looks_random(m[0])]
    if all(kind != 4 for _, kind, _ in found) and all(kind for _, kind, _ in known):
        return []
    return found + [(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text) if is_new(m)]


_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
_SPAN_SQL = "array<struct<start: long, kind: int, end: long>>"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for part in slices(batch):
            plain = [plain_findings(t or "") for t in part.column(1).to_pylist()]
            weak = [weak_parts(t or "", found) for t, found in zip(part.column(1).to_pylist(), plain, strict=True)]
            columns = [[[dict(zip(("start", "kind", "end"), x, strict=True)) for x in own] for own in spans] for spans in (plain, weak)]
            yield pa.record_batch([pa.array(range(row, row + part.num_rows), pa.int64()), part.column(0), *(pa.array(c, _SPAN) for c in columns)], ["row", "doc_id", "plain", "weak"])
            row += part.num_rows


def _linked(parts: DataFrame) -> DataFrame:
    """Weak parts with the neighbours they need, from rows (row, start, kind, end)."""
    bin_of = F.floor(F.col("start") / SCOPE)
    role = F.when(F.col("kind").isin(1, 3), "identifier").when(F.col("kind").isin(0, 4), "secret")
    edges = parts.select("row", role.alias("role"), bin_of.alias("bin"), "start").where("role is not null")
    edges = edges.groupBy("row", "role", "bin").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    # What a bin tells its neighbours: its last part to the next one, its first to the one before.
    near = edges.select("row", "role", "first", "last", F.explode(F.array(*(F.struct((F.col("bin") + k).alias("bin"), F.lit(k).alias("step")) for k in (-1, 0, 1)))).alias("to")).select("row", "role", "first", "last", "to.*")

    def nearest(name: str) -> list[Column]:
        own = F.col("role") == name
        return [
            F.max(F.when(own & (F.col("step") == 1), F.col("last"))).alias(f"{name}_before"),
            F.count_if(own & (F.col("step") == 0)).alias(f"{name}_here"),
            F.min(F.when(own & (F.col("step") == -1), F.col("first"))).alias(f"{name}_after"),
        ]

    def is_near(name: str) -> Column:
        return F.coalesce((F.col(f"{name}_here") > 0) | (F.col("start") - F.col(f"{name}_before") <= SCOPE) | (F.col(f"{name}_after") - F.col("start") <= SCOPE), F.lit(False))

    near = near.groupBy("row", "bin").agg(*nearest("identifier"), *nearest("secret"))
    joined = parts.where("kind > 2").withColumn("bin", bin_of).join(near, ["row", "bin"])
    wanted = (is_near("identifier") | (F.col("kind") == 3)) & (is_near("secret") | (F.col("kind") == 4))
    return joined.where(wanted).select("row", "start", "kind", "end")


def find_credentials(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per text: (doc_id, plain, linked), two sorted arrays of (start, kind, end).

    ``kind`` is a place in ``KINDS``; positions count characters. ``plain`` findings stand for
    themselves, ``linked`` ones are weak parts that have the neighbours they need.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = saved(rows.mapInArrow(_search, f"row long, doc_id {dict(rows.dtypes)['doc_id']}, plain {_SPAN_SQL}, weak {_SPAN_SQL}"), "credentials")
    parts = found.where("size(weak) > 0").select("row", F.explode(F.concat("plain", "weak")).alias("part")).select("row", "part.*")
    linked = _linked(parts).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end"))).alias("linked"))
    return found.join(linked, "row", "left").select("doc_id", "plain", F.coalesce("linked", F.array().cast(_SPAN_SQL)).alias("linked"))


def _listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["kind"]), x["start"], x["end"])), ",")


def documents_with_credentials(spark, sf_dir: str) -> DataFrame:
    """Counts and places of the secrets in each document."""
    found = find_credentials(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    counts = [F.expr(f"size(filter(plain, x -> x.kind = {k}))").cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("plain")), 256).alias("base_sha256"), _listed(F.sort_array(F.concat("plain", "linked"))).alias("spans"))
