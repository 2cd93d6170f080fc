"""Each operator against a plain version of itself, over small made-up documents with odd rows."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from topicflow.llm import boilerplate, chat, decontamination, language_model, licences, packing, quality, substring_dedup, toxicity

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, score STRING, n STRING"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, shared passages, and odd ones."""
    rng = random.Random(5)
    some = [f"w{i}" for i in range(300)]
    say = lambda n: " ".join(rng.choices(some, k=n))
    passage = say(60)
    found: list[str | None] = [None, "", " \n\t ", "ends <|endoftext|> here<|endoftext|>", "one", "One", "a b c", "A  b\nc", "é 中   x", say(30_000)]
    for n in (5, 6, 8, 12, 20, 60, 200, 400):
        base = say(n).split()
        for _ in range(6):
            near = base.copy()
            for _ in range(rng.randint(0, max(1, n // 25))):
                near[rng.randrange(n)] = rng.choice(some)
            found.append(" ".join(near))
        found += [" ".join(base)] * 2
    found += [f"{say(rng.randint(5, 80))} {passage} {say(rng.randint(5, 80))}" for _ in range(60)]
    return found


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1009, t, "en", "site", "clash", "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def plain(docs):
    return {r.doc_id: r.text for r in docs.collect()}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(docs, plain, empty):
    first: dict[tuple, int] = {}
    for i, text in plain.items():
        own = words(text)
        for k in range(len(own) - 12):
            first[tuple(own[k : k + 13])] = min(i, first.get(tuple(own[k : k + 13]), i))
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_spans(docs).collect()}
    assert len(got) == len(plain)
    for i, text in plain.items():
        own = words(text)
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert got[i].kept == " ".join(w for k, w in enumerate(own) if k not in gone)
    assert substring_dedup.remove_repeated_spans(empty).count() == 0


def test_large_buckets_are_sorted_in_parts(docs, monkeypatch):
    rng = np.random.default_rng(1)
    text = " ".join(map(str, rng.integers(0, 50, 400))).encode() + b" "
    import zstandard

    blocks = []
    for doc in (3, 1, 2):
        head = np.array([1], np.int64), np.array([doc]), np.zeros(1, np.int32), np.array([len(text)], np.int32)
        blocks.append(zstandard.compress(b"".join(x.tobytes() for x in head) + text))
    monkeypatch.setattr(substring_dedup, "SORTED_WINDOWS", 50)
    covered = {(d, k) for found in substring_dedup._repeats(blocks, 13) for d, s, n in zip(*map(np.ndarray.tolist, found), strict=True) for k in range(s, s + n)}
    assert covered == {(d, k) for d in (2, 3) for k in range(400)}


def components(plain: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    """Set size and smallest linked id of each document, from all pairs."""
    sets = {}
    for i, text in plain.items():
        own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(own[k : k + 5]) for k in range(len(own) - 4)} or ({tuple(own)} if own else set())
    top = {i: i for i in sets}

    def find(i: int) -> int:
        while top[i] != i:
            i = top[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                top[max(a, b)] = min(a, b)
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_boilerplate(spark, empty):
    rows = [(i, f"menu\nown line {i}\n\n{'rare' if i < 5 else 'x'}{i % 40}", "en", "big" if i < 400 else None, "", "") for i in range(420)]
    rows += [(900, None, "en", "big", "", ""), (901, "menu", "en", "small", "", "")]
    pages = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(pages).collect()}
    assert len(got) == len(rows) and got[900] is None and got[901] == "menu"
    assert got[7] == "own line 7\n\nx7" and got[410] == "own line 410\n\nx10"
    assert boilerplate.drop_boilerplate(empty).columns == empty.columns


def test_boilerplate_of_small_sites(spark):
    # made-up pages: a menu on all pages of two small sites, and a line on 3 of 50 pages by chance
    rows = [(i, f"menu\nown line {i}", "en", "nine" if i < 9 else "three", "", "") for i in range(12)]
    rows += [(i, f"own line {i}" + ("\nchance" if i < 103 else ""), "en", "fifty", "", "") for i in range(100, 150)]
    got = {r.doc_id: r.text for r in boilerplate.drop_boilerplate(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {r[0]: r[1].removeprefix("menu\n") for r in rows}


def test_packing_is_a_round_trip_without_padding(docs, plain, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain_tokens = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, size=256).collect()
    parts, sequences = {}, {}
    for r in pieces:
        parts.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
    for i, text in plain.items():
        ids = [x for _, part in sorted(parts[i]) for x in part]
        assert ids == plain_tokens.encode(text or "", add_special_tokens=False).ids + [1]
    for own in sequences.values():
        assert [a for a, _ in sorted(own)] == np.cumsum([0, *(n for _, n in sorted(own))])[:-1].tolist()
        total = sum(n for _, n in own)
        assert total <= 256 and total & (total - 1) == 0
    assert packing.pack_documents(empty, path).count() == 0


def test_leaks_are_found_in_any_order(spark, docs, empty):
    # made-up benchmark items
    first, second = "Alpha beta gamma delta epsilon zeta eta.", "Theta iota kappa lambda mu nu xi."
    items = spark.createDataFrame([(1, f"{first} {second}"), (2, None), (3, "short one")], "item_id BIGINT, text STRING")
    rows = [(1, f"x y {second} z {first.upper()} w"), (2, f"only {' '.join(first.split()[:6])} here"), (3, None), (4, f"{first} {first}")]
    leaks = decontamination.leaked_items(spark.createDataFrame(rows, "doc_id BIGINT, text STRING"), items).collect()
    assert [(r.doc_id, r.item_id, r.coverage) for r in leaks] == [(1, 1, 1.0), (4, 1, 0.5)]
    assert decontamination.leaked_items(docs, items).count() == 0
    assert decontamination.leaked_items(empty, items).count() == 0 and decontamination.leaked_items(docs, items.limit(0)).count() == 0


def test_quality_counts_and_risk_bound(spark, docs, plain, empty):
    got = {r.doc_id: r for r in quality.text_counts(docs).collect()}
    for i, text in plain.items():
        own = words(text)
        runs = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        often = Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(own), sum(map(len, own)), len(repeated))
    # made-up documents: good ones are plain, poor ones are full of signs
    good = [(i, " ".join(f"word{i + k}" for k in range(30)), "en", "", "", "") for i in range(3000)]
    poor = [(i, " ".join(f"w{i + k}$$$" for k in range(30)), "en", "", "", "") for i in range(3000, 3100)]
    both = spark.createDataFrame(good + poor, SCHEMA)
    labels = both.select("doc_id", (F.col("doc_id") < 3000).cast("int").alias("quality"))
    verdict = quality.judge(both, labels)
    assert verdict.where("kept").count() == 3000 and verdict.where("kept and doc_id >= 3000").count() == 0
    # Too few labels prove nothing, so nothing is rejected by a rule.
    assert quality.judge(both, labels.limit(20)).where("not kept").count() == 0
    assert quality.judge(empty, labels).count() == 0
    exact = sum(np.exp(quality.math.lgamma(101) - quality.math.lgamma(k + 1) - quality.math.lgamma(101 - k)) * 0.1**k * 0.9 ** (100 - k) for k in range(4))
    assert quality._ruled_out(3, 100, 0.1, exact * 1.001) and not quality._ruled_out(3, 100, 0.1, exact * 0.999)


def test_language_model(docs, plain, empty):
    scored = language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    tokens = {i: [w.lower() for w in words(t)] + [None] for i, t in plain.items()}
    counts = Counter(w for i, own in tokens.items() if i % 3 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    assert len(scored) == len(plain)
    for r in scored:
        own = tokens[r.doc_id]
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("frequent", [3, 1 << 17])
def test_words_come_from_their_counts_or_the_trie(docs, plain, monkeypatch, frequent):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent)
    training = F.col("doc_id") % 3 != 0
    model = language_model.learn_contexts(docs.where(training).select("text"))
    counts = Counter(w.lower() for i, t in plain.items() if i % 3 for w in [*words(t), ""])
    chance = 10.0 ** model.log[:, model.symbol].astype(float)
    white = [9, 10, 11, 12, 13, 32]
    for r in language_model.score_texts(docs, training).collect():
        data = (plain[r.doc_id] or "").encode()
        state, states = 0, []
        for byte in bytes(language_model.ORDER) + data:
            states.append(state)
            state = model.next[state, model.symbol[byte]]
        states, total, at = states[language_model.ORDER :], 0.0, 0
        p = [chance[s, byte] for s, byte in zip(states, data, strict=True)]
        while at < len(data):
            end = at
            while end < len(data) and data[end] not in white:
                end += 1
            word, spelled = data[at:end].decode(), sum(map(np.log10, p[at : end + 1]))
            if not word:
                total += np.log10(p[at])
            else:
                letters = [c for c in word if "A" <= c <= "Z"]
                case = 0 if not letters else 1 if len(letters) == 1 and letters[0] == word[0] else 2 if len(letters) == len(word.encode()) else None
                lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
                whole = 0 if case is None else language_model.CASES[case] * counts[lower] / sum(counts.values()) * (1 - chance[states[at], white].sum())
                if end < len(data):
                    whole *= p[end] / chance[states[end], white].sum()
                half = np.log10(language_model.ESCAPE) + spelled
                total += np.logaddexp(np.log(whole * (1 - language_model.ESCAPE)), half * np.log(10)) / np.log(10) if whole else half
            at = end + 1
        assert r.score == pytest.approx(total, rel=1e-4, abs=1e-3)


def test_rare_contexts_count_as_frequent_ones_do(docs, plain, monkeypatch):
    """The least frequent contexts, against counts of all contexts in plain Python; no word is known."""
    monkeypatch.setattr(language_model, "ESCAPE", 1 - 1e-15)
    order, followers = language_model.ORDER, defaultdict(Counter)
    padded = {i: bytes(order) + (t or "").encode() for i, t in plain.items()}
    for i, data in padded.items():
        for at in range(order, len(data) if i % 3 else 0):
            for k in range(order + 1):
                followers[data[at - k : at]][data[at]] += 1

    def chance(context: bytes, byte: int) -> float:
        shorter = chance(context[1:], byte) if context else 1 / 256
        own = followers.get(context)
        return (max(own[byte] - 0.5, 0) + len(own) / 2 * shorter) / own.total() if own else shorter

    expected = {i: sum(np.log10(chance(data[at - order : at], data[at])) for at in range(order, len(data))) for i, data in padded.items()}
    for frequent in (40, 1 << 22):
        monkeypatch.setattr(language_model, "FREQUENT_GRAMS", frequent)
        scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") % 3 != 0).collect()}
        assert scores == pytest.approx(expected, rel=1e-4, abs=1e-3)


def test_bytes_after_a_context_have_probability_one():
    model = language_model.PartialMatching([{0: {97: 5, 98: 2}}, {97: {98: 2}}])
    per_byte = 10.0 ** model.log[:, model.symbol]
    assert per_byte.sum(1) == pytest.approx(1.0, abs=1e-4)


def test_disguised_words_are_restored(spark, empty):
    # made-up documents with a made-up insult
    rng = random.Random(2)
    some = ["house", "garden", "river", "winter", "letter", "simple", "yellow", "market"]
    rows = [(i, " ".join(rng.choices(some, k=12)) + (" grobnit" if i % 5 == 0 else ""), "en", "", "", "") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")))
    new = ["you gr0bn1t", "a GROBNIIIT!", "g r o b n i t", "g.r.o.b.n.i.t", "you are a g r o b n i t", "garden market", None, "", "h0use"]
    scores = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(new)), "doc_id BIGINT, text STRING"), model)
    assert [r.score >= 0.7 for r in scores.orderBy("doc_id").collect()] == [True] * 5 + [False] * 4
    assert toxicity.score_toxicity(empty, model).count() == 0


def test_labelled_texts_are_shuffled_once_and_never_broadcast(spark, monkeypatch):
    plans = []

    def noted(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return saved(df, label)

    saved = toxicity.saved
    monkeypatch.setattr(toxicity, "saved", noted)
    docs = spark.createDataFrame([(i, "some words") for i in range(20)], "doc_id BIGINT, text STRING")
    toxicity.learn_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    assert "Broadcast" not in plans[0] and plans[0].count("Exchange hashpartitioning") == 2


def test_each_word_of_a_joined_or_stretched_run_is_scored():
    # made-up counts and made-up insults
    plain = ["you", "are", "a", "grobnit", "house", "plass"]
    grams = Counter(f"  {w} "[k : k + 3] for w in plain for k in range(len(w) + 1))
    decoder = toxicity.Decoder(grams)
    decoder.know(dict.fromkeys(plain, 5))
    model = toxicity.ToxicityModel(decoder, {"grobnit": 0.9, "plass": 0.9}, 0.01)
    joined = ["a g r o b n i t", "you.are.a.grobnit", "you_are-a-gr0bnit"]
    cut = ["gr" + "o" * 90 + "bnit", "grobni+", "pla$$", "pla$$!", "+grobnit+"]
    assert {w: model.score_word(w) for w in joined + cut} == dict.fromkeys(joined + cut, 0.9)
    assert {model.score_word(w) for w in ["h o u s e", "you.are.a.house", "house!", "", "!", "+-+", "5$"]} == {0.01}


def test_conversations_are_read_back(spark):
    # made-up turns that hold the marks of templates
    marks = ["[INST]", "</s>", "\\", "\n", "<|im_end|>", "<|im_start|>", "[\\INST]", "<\\|im_end|>", " a ", "<", "|"]
    rng = random.Random(3)
    for _ in range(3000):
        role, text = ("".join(rng.choices(marks, k=rng.randint(0, 5))) for _ in range(2))
        assert chat.parse_turn(chat.write_turn(role, text)) == (role, text)
    rows = [(1, 1, "assistant", "yes</s>"), (1, 0, "user", None), (None, 0, None, "x"), (1, 1, "assistant", "yes</s>")]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.read_back(chat.format_conversations(turns)).collect()}
    assert got == {1: (3, 14), None: (1, 0)}


def test_licences(spark, empty):
    mit = (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal.\n'
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.\n"
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
    )
    rows = [(1, f"Text.\n{mit}\nMore."), (2, "Licensed under the Apache License, Version 2.0."), (3, "I have a driving licence."), (4, None), (5, "Licensed under CC BY-NC 4.0. Released under the MIT License.")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).orderBy("doc_id", "start").collect()
    assert [(r.doc_id, r.licence) for r in found] == [(1, "MIT"), (2, "Apache-2.0"), (5, "CC-BY-NC"), (5, "MIT")]
    assert licences.find_licences(empty).count() == 0


def test_standard_notices_and_tags():
    gpl = (
        "This program is free software; you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
        "the Free Software Foundation; either version 2 of the License, or\n(at your option) any later version.\n\n"
        "This program is distributed in the hope that it will be useful,\nbut WITHOUT ANY WARRANTY; without even the implied warranty of\n"
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\nGNU General Public License for more details."
    )
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one."
    expected = {
        gpl: ["GPL-2.0"],
        gpl.replace("software;", "software:").replace("Foundation; either version 2", "Foundation, either version 3"): ["GPL-3.0"],
        mpl: ["MPL-2.0"],
        "// SPDX-License-Identifier: MIT\n#include <stdio.h>": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR CC-BY-SA-4.0 */": ["GPL-2.0", "CC-BY-SA"],
        "This project is under the MIT license": ["MIT"],
        "Licensed under the MIT License, see LICENSE": ["MIT"],
        "Licensed under the Apache License,\nVersion 2.0 (the \"License\");": ["Apache-2.0"],
        "Photos are licensed under CC BY 4.0 unless noted.": ["CC-BY"],
        "Please send it in cc by mail.": [],
        "Released under the Foo License.": ["unknown"],
        "This is not licensed under the MIT License.": [],
        "License: MIT": ["MIT"],
        '{"license": "Apache-2.0"}': ["Apache-2.0"],
        "License: see below": [],
        "Released under the GPL.\n" + "Some other text. " * 50 + "\nVersion 2.0\n": ["GPL"],
    }
    assert {text: [x[0] for x in licences.stated_licences(text)] for text in expected} == expected


def test_toxic_words_are_learnt_from_all_labels(spark):
    # Ten made-up words, each in three of very many documents.
    docs = spark.range(400_000).selectExpr("id AS doc_id", "if(id < 30, concat(char(97 + id % 10), 'zorpuk'), 'fine day') AS text", "int(id < 30) AS toxic")
    model = toxicity.learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert all(f"{letter}zorpuk" in model.shares for letter in "abcdefghij")
