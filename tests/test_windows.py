"""Windowed topic jobs against DuckDB SQL stating their results, on regular and odd tables."""

import datetime as dt
import re
from collections import Counter

import pytest

from tests.conftest import assert_same_rows
from topicflow.plans import windows as W


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_count_window_topics(spark, root):
    assert_same_rows(W.count_window_topics(spark, root), root, W.HOURLY_TOPIC_COUNTS_SQL)


def test_top_topics_per_window(spark, root):
    assert_same_rows(W.top_topics_per_window(spark, root), root, W.HOURLY_TOP3_TOPICS_SQL)


def test_trending_topics_ordered(spark, root):
    assert_same_rows(W.trending_topics(spark, root), root, W.DAILY_TOP5_TRENDING_SQL, ordered=True)


def test_weekly_trending_topics(spark, root):
    assert_same_rows(W.weekly_trending_topics(spark, root), root, W.WEEKLY_TOP10_TRENDING_SQL, ordered=True)


def test_trending_topics_by_duration(spark, root):
    assert_same_rows(W.trending_topics_by_duration(spark, root), root, W.TOP_TOPIC_PER_DURATION_SQL)


def test_durations_are_counted_in_tasks_that_grow_with_the_posts(spark, tmp_path, monkeypatch):
    # made-up posts, some before 1970, some repeated, without a time or without a text
    start = dt.datetime(1969, 12, 31, 23, 58, tzinfo=dt.timezone.utc)
    posts = [(i, start + dt.timedelta(seconds=i * i % 301), ("harbour lantern", "lantern", "kettle kettle")[i % 3]) for i in range(60)] * 2
    posts += [(90, None, "harbour"), (91, start, None)]
    spark.createDataFrame(posts, "post_id BIGINT, created_at TIMESTAMP, text STRING").write.parquet(f"{tmp_path}/post_log.parquet")
    monkeypatch.setattr(W, "TASK_POSTS", 11, raising=False)
    durations = (("7 seconds", 7), ("1 minute", 60))
    top = W.trending_topics_by_duration(spark, str(tmp_path), durations)
    plan = top._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the last step to the first: occurrences move before they are fanned out, and aren't counted twice.
    assert plan.index("Generate posexplode(") < re.search(r"hashpartitioning\(period#\d+L, slice#\d+L, 72\)", plan).start()
    assert not re.search(r"hashpartitioning\([^)]*topic#", plan)
    counts = Counter()
    for label, width in durations:
        for _, at, text in posts:
            if at and text:
                second = int(at.timestamp()) // width * width
                counts.update((label, second, second + width, topic) for topic in text.split())
    best = {}
    for (label, begin, end, topic), n in counts.items():
        best[label, begin, end] = min(best.get((label, begin, end), (0, "")), (-n, topic))
    seconds = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp())
    found = {(r.duration, seconds(r.window_start), seconds(r.window_end)): (-r["count"], r.topic) for r in top.collect()}
    assert found == best


def test_sliding_window_trends(spark, root):
    assert_same_rows(W.sliding_window_trends(spark, root), root, W.SLIDING_DAY_TOP5_SQL)


def test_topic_window_changes(spark, root):
    assert_same_rows(W.topic_window_changes(spark, root), root, W.HOURLY_TOP10_CHANGES_SQL)


def test_window_vocabulary_size(spark, root):
    assert_same_rows(W.window_vocabulary_size(spark, root), root, W.HOURLY_VOCABULARY_SQL)


def test_window_post_volume(spark, root):
    assert_same_rows(W.window_post_volume(spark, root), root, W.HOURLY_POST_VOLUME_SQL)


def test_top_n_is_prefix_of_top_n_plus_one(spark, sf0001):
    three = {(r.window_start, r.rank): r for r in W.top_topics_per_window(spark, sf0001, 3).collect()}
    four = {(r.window_start, r.rank): r for r in W.top_topics_per_window(spark, sf0001, 4).collect()}
    assert all(four[k] == v for k, v in three.items())


@pytest.mark.parametrize("bad", [0, -1, 2.5, True])
def test_n_must_be_positive(spark, sf0001, bad):
    with pytest.raises(ValueError):
        W.trending_topics(spark, sf0001, n=bad)


@pytest.mark.parametrize("bad", ["", "2 fortnights", "0 days", "1 month"])
def test_invalid_duration_is_an_error(spark, sf0001, bad):
    with pytest.raises(Exception):
        W.trending_topics(spark, sf0001, duration=bad).collect()


@pytest.mark.parametrize("duration", ["30 seconds", "15 minutes", "6 hours", "2 days", "1 week"])
def test_tumbling_windows_every_unit(spark, sf0001, duration):
    width = "7 days" if duration == "1 week" else duration
    assert_same_rows(W.tumbling_topic_windows(spark, sf0001, duration), sf0001, W.topic_windows_sql(width))
