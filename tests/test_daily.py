"""Daily trend jobs against DuckDB SQL stating their results, on regular and odd tables."""

import datetime as dt
import re

import pytest

from tests.conftest import assert_same_rows
from topicflow.plans import daily as D

CASES = [
    (D.slope_trending_topics, D.DAILY_SLOPE_TOP5_SQL),
    (D.regression_slope_trends, D.DAILY_REGRESSION_SLOPE_TOP5_SQL),
    (D.decayed_topic_scores, D.DAILY_DECAYED_TOP5_SQL),
    (D.burst_topics, D.DAILY_BURST_TOP5_SQL),
    (D.tfidf_daily_topics, D.DAILY_TFIDF_TOP5_SQL),
    (D.topic_rank_changes, D.DAILY_RANK_CHANGES_SQL),
    (D.emerging_topics, D.EMERGING_TOPICS_SQL),
    (D.topic_lifetime, D.TOPIC_LIFETIME_SQL),
    (D.late_rows_restatement, D.LATE_ROWS_RESTATEMENT_SQL),
    (D.trending_without_heavy_posters, D.DAILY_TOP5_WITHOUT_HEAVY_POSTERS_SQL),
    (D.topic_author_reach, D.DAILY_AUTHOR_REACH_TOP5_SQL),
    (D.topic_author_concentration, D.DAILY_AUTHOR_CONCENTRATION_SQL),
    (D.follower_weighted_trends, D.DAILY_FOLLOWER_WEIGHTED_TOP5_SQL),
    (D.trends_by_time_zone, D.DAILY_TIME_ZONE_TOP3_SQL),
    (D.trends_by_user_group, D.DAILY_USER_GROUP_TOP5_SQL),
    (D.trends_by_language, D.DAILY_LANGUAGE_TOP3_SQL),
    (D.trends_by_country, D.DAILY_COUNTRY_TOP3_SQL),
    (D.hashtag_trends, D.DAILY_HASHTAG_TOP5_SQL),
    (D.mention_trends, D.DAILY_MENTION_TOP5_SQL),
    (D.link_domain_trends, D.DAILY_DOMAIN_TOP5_SQL),
    (D.phrase_trends, D.DAILY_PHRASE_TOP5_SQL),
    (D.topic_cooccurrence_pairs, D.DAILY_TOPIC_PAIRS_TOP10_SQL),
    (D.user_topic_affinity, D.USER_TOP3_TOPICS_SQL),
    (D.global_top_topics, D.GLOBAL_TOP20_TOPICS_SQL),
]


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_daily_job_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), root, sql)


def test_group_trends_join_texts_not_topics_in_tasks_that_grow(spark, tmp_path, monkeypatch):
    # made-up posts: one author in two groups writes most of them
    day = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    posts = [(1 if i % 10 else 2, day + dt.timedelta(minutes=i), "harbour lantern") for i in range(40)] + [(3, day, "harbour"), (1, None, "harbour")]
    spark.createDataFrame(posts, "user_id BIGINT, created_at TIMESTAMP, text STRING").write.parquet(f"{tmp_path}/post_log.parquet")
    spark.createDataFrame([(7, 1), (7, 1), (8, 1), (8, 2)], "group_id BIGINT, user_id BIGINT").write.parquet(f"{tmp_path}/group_members.parquet")
    monkeypatch.setattr(D, "TASK_POSTS", 2, raising=False)
    trends = D.trends_by_user_group(spark, str(tmp_path))
    plan = trends._jdf.queryExecution().executedPlan().toString()
    # Plans are printed from the last step to the first.
    assert plan.index("Generate explode(filter") < plan.index("SortMergeJoin")
    assert re.search(r"hashpartitioning\(user_id#\d+L, share#\d+, 21\)", plan)
    # Topics are sent once for all groups of their author, and then not again to be counted.
    assert plan.index("Generate explode(groups") < re.search(r"hashpartitioning\(day#\d+, slice#\d+L, 126\)", plan).start()
    assert not re.search(r"hashpartitioning\([^)]*topic#", plan)
    found = sorted((r.group_id, r.rank, r.topic, r["count"]) for r in trends.collect())
    assert found == [(7, 1, "harbour", 36), (7, 2, "lantern", 36), (8, 1, "harbour", 40), (8, 2, "lantern", 40)]
