"""Repairs against a search through all edits; conversations and their damage are made up."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from topicflow.llm.turn_repair import repair_conversations, repair_report

WHITE = " \t\n\x0b\f\r"


def best_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cheapest edits of (initial, must go, stops early), by trying all of them from the end."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def best(i: int, last: str, inserts: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        if inserts < 3:
            found += [(c + 2, "I" + x) for to in follow[last] if to != "s" for c, x in [best(i, to, inserts + 1)]]
        if i < len(turns):
            initial, must_go, early = turns[i]
            found += [(c + 3, "D" + x) for c, x in [best(i + 1, last, 0)]]
            for to in follow[last] if not must_go else "":
                c, x = best(i + 1, to, 0)
                if initial == to:
                    found.append((c + early, "K" + x))
                elif to != "s":
                    found.append((c + early + 2, "R" + x))
        return min(found, default=(10**9, ""))

    return best(0, "", 0)


def expected(turns: list[tuple]) -> tuple:
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.md5(t[2].encode()).hexdigest()))
    seen, facts, faults = set(), [], []
    for _, role, text in turns:
        early = text.rstrip(WHITE)[-1:] not in list(".!?")
        fault = "blank" if not text.strip(WHITE) else "duplicate" if (role, text) in seen else "truncated" if early else ""
        seen.add((role, text))
        faults.append(fault)
        facts.append((role[:1], fault in ("blank", "duplicate"), early))
    cost, audit = best_edits(facts)
    rows, out, last = iter(turns), [], ""
    for letter in audit:
        if letter != "I":
            _, role, text = next(rows)
        if letter == "D":
            continue
        last = role[:1] if letter == "K" else "a" if last == "u" else "u"
        out.append(f"{role}:{text}" if letter == "K" else f"{'user' if last == 'u' else 'assistant'}:{text if letter == 'R' else ''}")
    numbers = {t for t, _, _ in turns if t is not None}
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(facts, facts[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(11)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Yes.", "No!", "Why? ", "and then", " \n", "", None, "Fine.\n\n", "a.", "b.", "c.", "d."]
    convs = {i: [(rng.choice([None, *range(8)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 9))] for i in range(600)}
    convs[600] = [(i, "user", f"{i}.") for i in range(121)]
    convs[601] = [(i, "assistant", f"{i}") for i in range(120)]
    convs[602] = [(0, "user", "same.")] * 500
    convs[603] = [(i, ("user", "assistant")[i % 2], f"{i}.") for i in range(3000)]
    rows = [(c, t, r, x, "clash", 1) for c, own in convs.items() for t, r, x in own]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn INT, role STRING, text STRING, key STRING, part INT").repartition(3)
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(repair_conversations(turns)).collect()}
    assert got.keys() == convs.keys()
    for c, own in convs.items():
        if len(own) < 200:  # the search through all edits is recursive
            assert got[c] == expected(own), own
    assert got[602][5:7] == (2 + 3 * 499, "K" + "D" * 499 + "I")
    assert got[603][5:7] == (0, "K" * 3000)


def test_texts_stay_with_their_edits(spark):
    rows = [("x", 1, "user", "Hi."), ("x", 1, "user", "Hi."), ("x", 2, "user", "Still there?"), ("x", 4, "user", "Bye."), ("x", 5, "assistant", "Bye.")]
    turns = spark.createDataFrame(rows, "conv_id STRING, turn INT, role STRING, text STRING")
    got = [tuple(r)[1:] for r in repair_conversations(turns).collect()]
    assert [(g[1], g[2], g[4], g[5]) for g in got] == [
        ("keep", None, "user", "Hi."),
        ("delete", "duplicate", None, "Hi."),
        ("rerole", None, "assistant", "Still there?"),
        ("keep", None, "user", "Bye."),
        ("keep", None, "assistant", "Bye."),
    ]
    assert repair_report(repair_conversations(turns.limit(0))).count() == 0
