"""Archive maintenance jobs: expected-result SQL, idempotence and partial rebuilds."""

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of_spark
from topicflow.functions.time import utc_date
from topicflow.plans import archive as AR
from topicflow.plans.daily import daily_counts
from topicflow.sources.tables import read_table
from topicflow.workspace import fresh_folder


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_dedupe_post_log(spark, root):
    assert_same_rows(AR.dedupe_post_log(spark, root), root, AR.DEDUPED_POST_LOG_SQL)


def test_dedupe_is_idempotent(spark, root):
    once = AR.dedupe_posts(read_table(spark, root, "post_log"))
    assert sorted(rows_of_spark(AR.dedupe_posts(once)), key=repr) == sorted(rows_of_spark(once), key=repr)


def test_latest_account_profiles(spark, root):
    assert_same_rows(AR.latest_account_profiles(spark, root), root, AR.CURRENT_PROFILES_SQL)


def test_profile_merge_in_two_steps_equals_one(spark, root):
    acc = read_table(spark, root, "accounts")
    early, late = acc.where("updated_at < '2026-03-15'"), acc.where("updated_at >= '2026-03-15'")
    first = AR.merge_latest(spark, None, early, "user_id", "updated_at", fresh_folder(spark, "p1"))
    second = AR.merge_latest(spark, first, late, "user_id", "updated_at", fresh_folder(spark, "p2"))
    again = AR.merge_latest(spark, second, late, "user_id", "updated_at", fresh_folder(spark, "p3"))
    full = AR.current_profiles(acc)
    want = sorted(rows_of_spark(full), key=repr)
    assert sorted(rows_of_spark(spark.read.parquet(second)), key=repr) == want
    assert sorted(rows_of_spark(spark.read.parquet(again)), key=repr) == want


def test_account_profile_history(spark, root):
    assert_same_rows(AR.account_profile_history(spark, root), root, AR.PROFILE_HISTORY_SQL)


def test_materialize_daily_topic_counts(spark, root):
    assert_same_rows(AR.materialize_daily_topic_counts(spark, root), root, AR.DAILY_TOPIC_COUNTS_SQL)


def test_rebuilding_some_days_equals_full_build(spark, sf0001):
    posts = read_table(spark, sf0001, "post_log")
    path = AR.build_daily_topic_counts(posts, fresh_folder(spark, "dtc"))
    before = sorted(rows_of_spark(spark.read.parquet(path).select("day", "topic", "count")), key=repr)
    days = [r.day for r in spark.read.parquet(path).select("day").distinct().orderBy("day").limit(2).collect()]
    AR.build_daily_topic_counts(posts, path, days)
    after = sorted(rows_of_spark(spark.read.parquet(path).select("day", "topic", "count")), key=repr)
    assert before == after


def test_a_rebuilt_day_without_topics_disappears(spark, sf0001):
    posts = read_table(spark, sf0001, "post_log")
    path = AR.build_daily_topic_counts(posts, fresh_folder(spark, "dtc-empty"))
    stored = lambda: spark.read.parquet(path).select("day", "topic", "count").collect()
    before = stored()
    day = min(r.day for r in before)
    AR.build_daily_topic_counts(posts.where(utc_date("created_at") != F.lit(day)), path, [day])
    assert sorted(stored()) == sorted(daily_counts(spark, sf0001, path).collect())
    after = stored()
    assert sorted(after) == sorted(r for r in before if r.day != day)


def test_merging_into_an_earlier_result_again_changes_nothing(spark, root):
    def rows(df):
        return sorted(rows_of_spark(df), key=repr)

    for job in (AR.latest_account_profiles, AR.account_profile_history):
        once = job(spark, root)
        path = AR.write_table(once, fresh_folder(spark, "earlier"))
        assert rows(job(spark, root, path)) == rows(once), job.__name__
    merged = AR.merge_feed_posts(spark, root)
    again = AR.merge_feed_posts(spark, root, merged)
    assert rows(spark.read.parquet(again)) == rows(spark.read.parquet(merged))


def test_upsert_feed_posts_into_archive(spark, root):
    assert_same_rows(AR.upsert_feed_posts_into_archive(spark, root), root, AR.ARCHIVE_UPSERT_SQL)


def test_trend_jobs_read_the_materialized_counts(spark, sf0001):
    from topicflow.plans import daily as D

    path = AR.build_daily_topic_counts(read_table(spark, sf0001, "post_log"), fresh_folder(spark, "dtc-trends"))
    for job in (D.slope_trending_topics, D.burst_topics, D.tfidf_daily_topics, D.topic_rank_changes, D.emerging_topics):
        from_table = sorted(rows_of_spark(job(spark, sf0001, counts_table=path)), key=repr)
        from_posts = sorted(rows_of_spark(job(spark, sf0001)), key=repr)
        assert from_table == from_posts, job.__name__
