"""Bursts, lasting changes, recurring phrases, example posts and profiles at the time."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from tests.conftest import assert_same_rows
from topicflow.functions.text import STOP_WORDS
from topicflow.plans import context, feeds, history, phrases

UTC = dt.timezone.utc
STOP = set(STOP_WORDS)


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def cheapest(counts: list[int], totals: list[int]) -> list[tuple[int, int, int, float]]:
    """Bursts of the cheapest sequence of states, by trying all of them."""
    n, p = len(counts), sum(counts) / sum(totals)
    cost = lambda i, q: -(counts[i] * math.log(q) + (totals[i] - counts[i]) * math.log(1 - q))
    price = lambda states: sum(cost(i, 2 * p if s else p) + math.log(n) * (s and not (i and states[i - 1])) for i, s in enumerate(states))
    best = min(product((0, 1), repeat=n), key=price)
    found, i = [], 0
    while i < n:
        j = i
        while j < n and best[j]:
            j += 1
        if j > i:
            found.append((i, j - 1, sum(counts[i:j]), sum(cost(k, p) - cost(k, 2 * p) for k in range(i, j))))
        i = max(j, i + 1)
    return found


def test_bursts_are_the_cheapest_sequence():
    rng, several = random.Random(4), 0
    for _ in range(300):
        n = rng.randint(2, 11)
        counts = [rng.choice([0, 0, 0, 1, 2, 9, 14]) for _ in range(n)]
        totals = [c + rng.randint(8, 40) for c in counts]
        share = sum(counts) / sum(totals)
        if not 0 < share < 0.5:
            continue
        given = [(i, c, t, sum(totals[:i])) for i, (c, t) in enumerate(zip(counts, totals, strict=True)) if c]
        got, want = sorted(history.bursts(given, share, n)), cheapest(counts, totals)
        assert [g[:3] for g in got] == [w[:3] for w in want], (counts, totals)
        assert [g[3] for g in got] == pytest.approx([w[3] for w in want])
        several += len(want) > 1
    assert several > 10


def test_burst_periods_of_an_archive(spark, tmp_path):
    start, rows = dt.datetime(2026, 3, 2, tzinfo=UTC), []
    for hour in range(72):
        words = "zebra " * 20 + "lion " * (30 if hour in (30, 31, 33) else 1)
        rows += [(start + dt.timedelta(hours=hour, minutes=5), words)] * 2
    rows.append((start - dt.timedelta(days=9), "lion"))  # a day too quiet to count
    spark.createDataFrame(rows, "created_at TIMESTAMP, text STRING").write.parquet(str(tmp_path / "post_log.parquet"))
    got = history.topic_burst_periods(spark, str(tmp_path)).collect()
    assert [(r.topic, r["count"]) for r in got] == [("lion", 182)]
    assert (got[0].burst_end - got[0].burst_start) == dt.timedelta(hours=4) and got[0].weight > math.log(72)


def test_burst_periods_run_on_all_tables(spark, root):
    rows = history.topic_burst_periods(spark, root).collect()
    assert all(r.burst_start < r.burst_end and r.weight > 0 for r in rows)


def test_topic_level_shifts(spark, root):
    assert_same_rows(history.topic_level_shifts(spark, root), root, history.TOPIC_LEVEL_SHIFTS_SQL)


def test_frequent_phrases(spark, root):
    assert_same_rows(phrases.frequent_phrases(spark, root), root, phrases.FREQUENT_PHRASES_SQL)


def test_phrases_grow_to_any_length(spark, tmp_path):
    long = " ".join(f"word{i}x" for i in range(12))
    rows = [(f"the {long} the ha ha ha",)] * 20 + [("word3x word4x",)]
    spark.createDataFrame(rows, "text STRING").write.parquet(str(tmp_path / "post_log.parquet"))
    got = {r.phrase: (r.tokens, r["count"]) for r in phrases.frequent_phrases(spark, str(tmp_path)).collect()}
    assert got == {long: (12, 20), "word3x word4x": (2, 21), "ha ha": (2, 40), "ha ha ha": (3, 20)}


def rising_by_hand(posts: list[tuple[dt.date | None, str]]) -> list[tuple]:
    """The top five words or phrases a day by rise, from plain loops."""
    texts = [(day, re.sub(r"[^ \t\n\x0b\f\ra-z0-9]", "", text.lower()).split()) for day, text in posts]
    spans = lambda t: ((i, j) for i in range(len(t)) for j in range(i + 1, len(t) + 1) if not STOP.intersection(t[i:j]))
    seen = Counter(tuple(t[i:j]) for _, t in texts for i, j in spans(t))
    fixed = {p for p, n in seen.items() if len(p) > 1 and n >= 20 and 2 * n >= min(seen[w,] for w in p)}
    counts = Counter()
    for day, t in texts:
        i = 0
        while i < len(t):
            j = max((j for j in range(i + 2, len(t) + 1) if tuple(t[i:j]) in fixed), default=i + 1)
            if day and t[i] not in STOP:
                counts[day, " ".join(t[i:j])] += 1
            i = j
    rises = [(day, -(n - counts[day - dt.timedelta(days=1), topic]), topic, n) for (day, topic), n in list(counts.items())]
    ranked = {day: sorted(r for r in rises if r[0] == day)[:5] for day, *_ in rises}
    return sorted((day, rank, topic, n, -fall) for own in ranked.values() for rank, (day, fall, topic, n) in enumerate(own, 1))


def test_trending_words_and_phrases(spark, root):
    posts = [(r.created_at and r.created_at.date(), r.text) for r in feeds.union_feeds(spark, root).collect()]
    assert sorted(map(tuple, phrases.trending_words_and_phrases(spark, root).collect())) == rising_by_hand(posts)


def test_no_word_counts_in_two_topics(spark):
    rng, day = random.Random(6), dt.datetime(2026, 3, 2, 12)
    some = ["aa", "bb", "cc", "dd", "the"]
    rows = [(rng.choice([day, day + dt.timedelta(days=1), None]), " ".join(rng.choices(some, [5, 5, 2, 1, 3], k=rng.randint(0, 9)))) for _ in range(150)]
    rows += [(day, "aa bb cc dd aa bb cc"), (day, "kilo lima mike"), (None, None)] * 30
    got = phrases.rising_words_and_phrases(spark.createDataFrame(rows, "created_at TIMESTAMP, text STRING")).collect()
    assert sorted(map(tuple, got)) == rising_by_hand([(t and t.date(), x) for t, x in rows if x is not None])
    assert any(r.topic == "kilo lima mike" for r in got)


def test_passages_move_once_to_find_their_topics(spark, monkeypatch):
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 3)
    rows = [(first, "kilo lima mike", 3), (second, "kilo lima", 2), (None, "lima", 1), (second, "mike oscar", 1), (first, "oscar", 4)]
    written, saved = [], phrases.saved
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(phrases, "saved", lambda df, label: (written.append((label, plan(df))), saved(df, label))[1])
    topics = phrases.phrase_topics(spark.createDataFrame(rows, "day DATE, passage STRING, n BIGINT"), 3)
    pairs = next(p for label, p in written if label == "longer-phrases")
    assert "Window" not in pairs and "Exchange" not in pairs
    assert "hashpartitioning(passage" not in plan(topics)
    got = Counter((r.day, r.n, r.topic) for r in topics.collect())
    assert got == Counter([(first, 3, "kilo lima mike"), (second, 2, "kilo lima"), (None, 1, "lima"), (second, 1, "mike"), (second, 1, "oscar"), (first, 4, "oscar")])


def test_trending_topic_examples(spark, root):
    assert_same_rows(context.trending_topic_examples(spark, root), root, context.TOP_TOPIC_EXAMPLES_SQL)


def test_posts_with_profile_at_time(spark, root):
    assert_same_rows(context.posts_with_profile_at_time(spark, root), root, context.POSTS_WITH_PROFILE_SQL)
