"""Conversations with missing, repeated, blank or wrongly labelled turns, mended at the lowest cost.

A mended conversation has at most one system turn, at its start, and then pairs of a user and an
assistant turn; it may also be empty. A turn is kept for free, deleted for 3, or given the other
role for 2, and an empty turn is inserted for 2. Blank turns and repeats of an earlier turn must be
deleted; a turn that stops before the end of a sentence costs 1 more unless it is deleted. Of
repairs that cost the same, the one whose initials (Delete, Insert, Keep, Rerole) come first in
the alphabet is taken.

Method: Viterbi search with survivor coalescence. The best repair for each state of the grammar
lives on as a path in a tree of back pointers. Nodes count what hangs on them, so paths that died
out go at once, and an edit is returned as soon as all surviving paths contain it. Ties are settled
by comparing whole paths: two of them differ for good after the first difference, so their order is
carried along as a rank. States that can no longer win are dropped. Only turns that stay unresolved
are held, without their texts; these are joined to the edits afterwards.

Turns follow their numbers, null first; those with the same number go by role and text. Null roles
and texts count as empty. Repeated rows are repeated turns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SENTENCE_ENDS = [".", "!", "?"]
#: Rows that are returned together.
ROWS_AT_ONCE = 2000

#: States of the grammar: at the start, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What may be inserted before a turn in each state, and the state after it.
INSERTS = [[("", START), ("u", USER), ("ua", ASSISTANT)], [("", SYSTEM), ("u", USER), ("ua", ASSISTANT)], [("", USER), ("a", ASSISTANT)], [("", ASSISTANT), ("u", USER)]]
#: What makes a conversation complete in each state.
CLOSING = ["", "ua", "a", ""]
#: DETOUR[x][y]: what it costs at most to go on from state x as if it were y.
DETOUR = [[0, 0, 2, 0], [4, 0, 2, 4], [5, 2, 0, 2], [3, 0, 2, 0]]
ROLES = {"u": "user", "a": "assistant"}


class Node:
    """An edit on some path, with its children and the number of survivors that end here."""

    __slots__ = ("children", "edit", "ends", "parent")

    def __init__(self, parent: Node | None, edit: tuple) -> None:
        self.parent, self.edit, self.children, self.ends = parent, edit, set(), 0
        if parent:
            parent.children.add(self)

    def release(self) -> None:
        """Take away one survivor and what no other path needs."""
        self.ends -= 1
        node = self
        while node.parent and not node.ends and not node.children:
            node.parent.children.discard(node)
            node = node.parent


def repair(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Edits of the turns that stay: (turn, role after it, inserted before it, inserted at the end).

    ``turns`` are tuples that begin with the initial of the role, whether the turn must go, and
    whether it stops early.
    """
    root = Node(None, ())
    root.ends = 1
    paths = {START: (0, 0, root)}
    for turn in turns:
        initial, must_go, early = turn[:3]
        best: dict[int, tuple] = {}

        def offer(state: int, *path, best: dict[int, tuple] = best) -> None:
            if state not in best or path[:3] < best[state][:3]:
                best[state] = path

        for state, (cost, rank, node) in paths.items():
            offer(state, cost + 3, rank, "D", node, None)
            for inserted, at in INSERTS[state] if not must_go else ():
                price, letters = cost + 2 * len(inserted) + early, "I" * len(inserted)
                wanted = "a" if at == USER else "u"
                to = ASSISTANT if at == USER else USER
                if initial == wanted:
                    offer(to, price, rank, letters + "K", node, (turn, None, inserted))
                elif initial == "s" and at == START:
                    offer(SYSTEM, price, rank, letters + "K", node, (turn, None, inserted))
                if initial != wanted:
                    offer(to, price + 2, rank, letters + "R", node, (turn, ROLES[wanted], inserted))
        best = {s: p for s, p in best.items() if all(q[0] + DETOUR[t][s] >= p[0] for t, q in best.items())}
        order = sorted(p[1:3] for p in best.values())
        old, paths = paths, {}
        for state, (cost, rank, letters, node, edit) in best.items():
            end = Node(node, edit) if edit else node
            end.ends += 1
            paths[state] = (cost, order.index((rank, letters)), end)
        for _, _, node in old.values():
            node.release()
        while not root.ends and len(root.children) == 1:
            (root,) = root.children
            # The last turn that stays may get a closing insert, so an edit waits for the next one.
            if root.parent.edit:
                yield *root.parent.edit, ""
            root.parent = None
    state, (_, _, node) = min(paths.items(), key=lambda x: (x[1][0] + 2 * len(CLOSING[x[0]]), x[1][1]))
    rest = []
    while node and node.edit:
        rest.append(node.edit)
        node = node.parent
    for k in range(len(rest) - 1, -1, -1):
        yield *rest[k], "" if k else CLOSING[state]


def _keyed(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """Turns with a digest of the text in ``key``, and their faults."""
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    core = F.rtrim("text", F.lit(WHITE))
    return rows.withColumns({"key": F.md5("text"), "blank": core == "", "early": ~F.right(core, F.lit(1)).isin(SENTENCE_ENDS), "part": F.lit(1)})


def _in_order(rows: DataFrame) -> DataFrame:
    """All turns of a conversation one after another; ``copy`` numbers those with equal role and text."""
    same = Window.partitionBy("conv_id", "part", "role", "key").orderBy("turn")
    return rows.repartition("conv_id").withColumn("copy", F.row_number().over(same)).sortWithinPartitions("conv_id", "turn", "role", "key", "part", "copy")


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    found: list[tuple] = []
    for row in rows:
        found.append(row)
        if len(found) == ROWS_AT_ONCE:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)
            found = []
    if found:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema=schema)


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn and per inserted turn, in order in each partition.

    Returns (conv_id, turn, edit, fault, source_role, role, text). ``edit`` is keep, rerole,
    delete or insert; ``fault`` is blank, duplicate, truncated or null; ``role`` is the new one,
    null for deleted turns. Inserted turns have no number and an empty text.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    given = _keyed(turns, conv_id, turn, role, text)
    kind, arrow = dict(given.dtypes)["conv_id"], to_arrow_schema(given.select("conv_id").schema).field(0).type
    edited = pa.schema([("conv_id", arrow), ("turn", pa.int64()), ("role", pa.string()), ("key", pa.string()), ("new_role", pa.string()), ("before", pa.string()), ("after", pa.string())])
    mended = pa.schema([("conv_id", arrow), ("turn", pa.int64()), *((c, pa.string()) for c in ("edit", "fault", "source_role", "role", "text"))])

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv, own in groupby(_tuples(batches), key=lambda row: row[0]):
                for found, new_role, before, after in repair((role[:1], must_go, early, turn, role, key) for _, turn, role, key, must_go, early in own):
                    yield conv, *found[3:], new_role, before, after

        yield from _batches(rows(), edited)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv, own in groupby(_tuples(batches), key=lambda row: row[0]):
                edit, after = None, ""
                for _, turn, role, text, part, copy, blank, early, *change in own:
                    if not part:  # the edit of the turn that comes next
                        edit = change
                        after += change[2]
                        continue
                    fault = "blank" if blank else "duplicate" if copy > 1 else "truncated" if early else None
                    if edit:
                        yield from ((conv, None, "insert", None, None, ROLES[x], "") for x in edit[1])
                    yield conv, turn, "delete" if not edit else "rerole" if edit[0] else "keep", fault, role, edit and (edit[0] or role), text
                    edit = None
                yield from ((conv, None, "insert", None, None, ROLES[x], "") for x in after)

        yield from _batches(rows(), mended)

    light = _in_order(given.drop("text")).select("conv_id", "turn", "role", "key", (F.col("blank") | (F.col("copy") > 1)).alias("must_go"), "early")
    found = light.mapInArrow(edits, f"conv_id {kind}, turn long, role string, key string, new_role string, before string, after string")
    both = _in_order(given.unionByName(found.withColumn("part", F.lit(0)), allowMissingColumns=True))
    ordered = both.select("conv_id", "turn", "role", "text", "part", "copy", "blank", "early", "new_role", "before", "after")
    return ordered.mapInArrow(apply, f"conv_id {kind}, turn long, edit string, fault string, source_role string, role string, text string")


def repair_report(repaired: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was mended, from ``repair_conversations``.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256):
    missing turn numbers, faulty turns, neighbours whose roles may not follow each other, the cost
    and initials of the edits, and the digest of the mended turns, one ``role:text`` a line.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    kind, arrow = dict(repaired.dtypes)["conv_id"], to_arrow_schema(repaired.select("conv_id").schema).field(0).type
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", arrow), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv, own in groupby(_tuples(batches), key=lambda row: row[0]):
                faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
                gaps = illegal = cost = 0
                last_turn = last = None
                audit, digest, between = [], hashlib.sha256(), ""
                for _, turn, edit, fault, source_role, role, text in own:
                    audit.append(edit[0].upper())
                    cost += {"keep": 0, "rerole": 2, "delete": 3, "insert": 2}[edit] + (fault == "truncated" and edit != "delete")
                    if edit != "insert":
                        if fault:
                            faults[fault] += 1
                        illegal += last is not None and last + source_role[:1] not in ("su", "ua", "au")
                        last = source_role[:1]
                        if turn is not None:
                            gaps += max(turn - last_turn - 1, 0) if last_turn is not None else 0
                            last_turn = turn
                    if edit != "delete":
                        digest.update(f"{between}{role}:{text}".encode())
                        between = "\n"
                yield conv, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

        yield from _batches(rows(), schema)

    return repaired.mapInArrow(report, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
