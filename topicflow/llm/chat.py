"""Conversations written in a chat template from which they can be read back unchanged.

Method: grammar round trip. A turn is ``<|im_start|>``, the role, a newline, the text,
``<|im_end|>`` and a newline. A deterministic parser reads the written turn back. Where it finds
something else than the source, because role or text hold control strings, these get one more
backslash after their first character, which the parser takes away again; the turn is then read
back once more. Control strings of other common templates are escaped in the same way, so no
tokenizer takes them for its own.

Turns are written one by one and make up the conversation when joined in order, so a
conversation of any length needs the memory of one turn. Null roles and texts count as empty.
Turns with the same number follow each other by role and text, and repeated rows are kept.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: Strings that chat templates and tokenizers treat as marks.
CONTROL = [START, END, "<|endoftext|>", "<|user|>", "<|assistant|>", "<|system|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

_HELD = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROL))
_TURN = re.compile(rf"{re.escape(START)}(?P<role>(?:(?!{re.escape(END)}|{re.escape(START)})[^\n])*)\n(?P<text>(?:(?!{re.escape(END)}|{re.escape(START)}).)*+){re.escape(END)}\n", re.S)
#: Conversations whose digests are returned together.
ROWS_AT_ONCE = 1000


def escape(text: str) -> str:
    """Add a backslash to each control string, escaped ones too."""
    return _HELD.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Take one backslash from each escaped control string."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def parse_turn(written: str) -> tuple[str, str] | None:
    """Role and text of one written turn, or None if it isn't one."""
    found = _TURN.fullmatch(written)
    return (unescape(found["role"]).replace("\\n", "\n").replace("\\\\", "\\"), unescape(found["text"])) if found else None


def write_turn(role: str, text: str) -> str:
    """Write a turn so that it is read back unchanged."""
    name = role.replace("\\", "\\\\").replace("\n", "\\n")
    written = f"{START}{name}\n{text}{END}\n"
    if _HELD.search(name) or _HELD.search(text) or parse_turn(written) != (role, text):
        written = f"{START}{escape(name)}\n{escape(text)}{END}\n"
        if parse_turn(written) != (role, text):
            raise ValueError(f"a turn can't be read back: {written[:200]!r}")
    return written


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learn_from: str = "assistant") -> DataFrame:
    """One row per turn: (conv_id, turn, formatted, loss_start, loss_length), in order in each partition.

    ``loss_start`` and ``loss_length`` mark, in characters of ``formatted``, what a model should
    learn to write: the text of the role ``learn_from``. All turns of a conversation are in one
    partition, one after another.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).cast("long").alias("turn"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = batch.column("role").to_pylist()
            written = [write_turn(r, t) for r, t in zip(roles, batch.column("text").to_pylist(), strict=True)]
            start = [w.index("\n") + 1 if r == learn_from else 0 for r, w in zip(roles, written, strict=True)]
            size = [len(w) - len(END) - 1 - a if a else 0 for a, w in zip(start, written, strict=True)]
            yield pa.record_batch([batch.column("conv_id"), batch.column("turn"), pa.array(written, pa.string()), pa.array(start, pa.int64()), pa.array(size, pa.int64())], ["conv_id", "turn", "formatted", "loss_start", "loss_length"])

    kind = dict(rows.dtypes)["conv_id"]
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(write, f"conv_id {kind}, turn long, formatted string, loss_start long, loss_length long")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the output of ``format_conversations`` says, as digests for each conversation.

    Returns (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in names), strict=True))
        found: list[tuple] = []
        for conv, group in groupby(rows, key=lambda row: row[0]):
            turns, loss, n, learnt, size = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, written, start, length in group:
                role, text = parse_turn(written)
                turns.update(f"{role}\n{text}\n".encode())
                own = unescape(written[start : start + length])
                loss.update(own.encode())
                n, learnt, size = n + 1, learnt + len(own), size + len(written)
            found.append((conv, n, turns.hexdigest(), learnt, loss.hexdigest(), size))
            if len(found) == ROWS_AT_ONCE:
                yield digests(found)
                found = []
        if found:
            yield digests(found)

    def digests(found: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, None if k else kind) for k, c in enumerate(zip(*found, strict=True))]
        return pa.record_batch(columns, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    names = ["conv_id", "formatted", "loss_start", "loss_length"]
    kind = formatted.select("conv_id").schema
    from pyspark.sql.pandas.types import to_arrow_schema

    name, kind = dict(formatted.dtypes)["conv_id"], to_arrow_schema(kind).field(0).type
    return formatted.select(*names).mapInArrow(read, f"conv_id {name}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
