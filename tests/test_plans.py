"""Plan shapes that the jobs rely on to scale: map-side combining, bounded broadcasts,
narrow scans with pushed filters, and no Python evaluation."""

import pytest

from topicflow.plans import activity, archive, daily, windows


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_dedupe_combines_map_side_without_sorting_a_key(spark, sf0001):
    from topicflow.sources.tables import read_table

    plan = _physical(archive.dedupe_posts(read_table(spark, sf0001, "post_log")))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_sessions_order_bucket_summaries_not_rows(spark, sf0001):
    plan = _physical(activity.user_posting_sessions(spark, sf0001))
    assert "MergingSessions" not in plan
    assert "partial_min" in plan and "partial_max" in plan and "partial_count" in plan


def test_heavy_poster_list_is_broadcast(spark, sf0001):
    plan = _physical(daily.trending_without_heavy_posters(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan


def test_window_counts_read_two_columns_with_pushed_filter(spark, sf0001):
    plan = _physical(windows.count_window_topics(spark, sf0001))
    assert "ReadSchema: struct<created_at:timestamp,text:string>" in plan
    assert "IsNotNull(created_at)" in plan


@pytest.mark.parametrize(
    "job",
    [windows.trending_topics, daily.phrase_trends, daily.topic_author_reach, activity.top_posters_per_day],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, sf0001, job):
    plan = _physical(job(spark, sf0001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_stop_words_become_a_hash_set(spark, sf0001):
    assert "INSET" in _optimized(windows.count_window_topics(spark, sf0001)).upper()
