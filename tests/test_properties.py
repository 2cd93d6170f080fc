"""Properties of topic extraction and ranking against a plain-Python model, and plan shape."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from topicflow.functions.text import STOP_WORDS
from topicflow.operators.topics import extract_topics
from topicflow.operators.windows import count_window_topics
from topicflow.plans.windows import ranked_window_topics

# Made-up vocabulary for generated posts: content words, stop words, punctuation, odd spaces.
WORDS = ["spark", "lake", "River", "café", "don't", "the", "and", "RT", "niet", "#Tag", "x1", "日本"]
SEPS = [" ", "  ", "\t", "\n", "\x0b", " ", ", ", "!"]
STOP = set(STOP_WORDS)


def py_topics(text: str) -> list[str]:
    norm = re.sub(r"[^ \t\n\x0b\f\ra-z0-9]", "", text.lower().strip(" "))
    return [t for t in re.split(r"[ \t\n\x0b\f\r]+", norm) if t and t not in STOP]


texts = st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(SEPS)), max_size=12).map(
    lambda ps: "".join(w + s for w, s in ps)
)
posts = st.lists(st.tuples(st.integers(0, 47), st.one_of(st.none(), texts)), min_size=1, max_size=25)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    base = dt.datetime(2024, 1, 1)
    data = [(i, base + dt.timedelta(hours=h), t) for i, (h, t) in enumerate(rows)]
    return spark.createDataFrame(data, "post_id BIGINT, created_at TIMESTAMP, text STRING")


@SLOW
@given(rows=posts)
def test_topics_and_counts_match_counter(spark, rows):
    df = _frame(spark, rows)
    got = Counter(r.topic for r in extract_topics(df).collect())
    want = Counter(t for _, text in rows if text is not None for t in py_topics(text))
    assert got == want
    assert not set(got) & STOP
    counts = count_window_topics(extract_topics(df), "1 day").collect()
    assert sum(r["count"] for r in counts) == sum(want.values())


@SLOW
@given(rows=posts, n=st.integers(1, 4))
def test_top_n_is_prefix_and_ordered(spark, rows, n):
    topics = extract_topics(_frame(spark, rows))
    small = ranked_window_topics(topics, n, "1 day").collect()
    big = ranked_window_topics(topics, n + 1, "1 day").collect()
    big_by_key = {(r.window_start, r.rank): (r.topic, r["count"]) for r in big}
    for r in small:
        assert big_by_key[(r.window_start, r.rank)] == (r.topic, r["count"])
    per_window: dict[int, Counter] = {}
    for h, text in rows:
        if text is not None:
            for t in py_topics(text):
                per_window.setdefault(h // 24, Counter())[t] += 1
    got: dict[int, list] = {}
    for r in sorted(small, key=lambda r: (r.window_start, r.rank)):
        got.setdefault((r.window_start - dt.datetime(2024, 1, 1)).days, []).append((r.topic, r["count"]))
    want = {d: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[:n] for d, c in per_window.items() if c}
    assert got == want


@SLOW
@given(rows=posts)
def test_repartitioning_changes_nothing(spark, rows):
    df = _frame(spark, rows)
    a = sorted(ranked_window_topics(extract_topics(df), 3, "6 hours").collect())
    b = sorted(ranked_window_topics(extract_topics(df.repartition(7)), 3, "6 hours").collect())
    assert a == b


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_counts_partially_and_limits_before_the_shuffle(spark, sf0001):
    from topicflow.plans.windows import trending_topics

    df = trending_topics(spark, sf0001)
    df.collect()
    plan = _plan(df)
    text = df._jdf.queryExecution().toString()
    assert "partial_count" in text
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "EvalPython" not in plan and "ArrowEvalPython" not in text


def test_feeds_are_parsed_once_each(spark, sf0001):
    from topicflow.plans.feeds import classified_lines

    text = classified_lines(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("from_json") == 2


PAIR_WORDS = ["apple", "kiwi", "mango", "pear", "plum", "fig", "lime"]


@SLOW
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 47), st.lists(st.sampled_from(PAIR_WORDS), max_size=6)), min_size=1, max_size=30
    )
)
def test_pruned_pair_counts_are_exact(spark, tmp_path_factory, rows):
    import itertools

    import topicflow.plans.daily as D

    folder = tmp_path_factory.mktemp("pairs")
    base = dt.datetime(2024, 1, 1)
    data = [(i, base + dt.timedelta(hours=h), base, " ".join(ws)) for i, (h, ws) in enumerate(rows)]
    spark.createDataFrame(data, "post_id BIGINT, created_at TIMESTAMP, ingested_at TIMESTAMP, text STRING").write.parquet(
        str(folder / "post_log.parquet")
    )
    counts: dict[int, Counter] = {}
    for h, ws in rows:
        for a, b in itertools.combinations(sorted(set(ws)), 2):
            counts.setdefault(h // 24, Counter())[(a, b)] += 1
    want = {
        d: [(a, b, c) for (a, b), c in sorted(cs.items(), key=lambda kv: (-kv[1], kv[0]))[:3]] for d, cs in counts.items()
    }
    saved = D.PAIR_CANDIDATE_TOPICS
    D.PAIR_CANDIDATE_TOPICS = 2  # force the pruning bar to matter
    try:
        out = D.topic_cooccurrence_pairs(spark, str(folder), n=3).collect()
    finally:
        D.PAIR_CANDIDATE_TOPICS = saved
    got: dict[int, list] = {}
    for r in sorted(out, key=lambda r: (r.day, r.rank)):
        got.setdefault((r.day - dt.date(2024, 1, 1)).days, []).append((r.topic_a, r.topic_b, r.rows))
    assert got == want
