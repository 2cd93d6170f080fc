"""Text and activity jobs against DuckDB SQL stating their results."""

import pytest

from tests.conftest import assert_same_rows, duck
from topicflow.plans import activity as A
from topicflow.plans import text as T

CASES = [
    (T.normalize_text, T.NORMALIZED_TEXTS_SQL),
    (T.tokenize_posts, T.POST_TOKENS_SQL),
    (T.extract_topics, T.TOPIC_OCCURRENCES_SQL),
    (T.posts_without_topics, T.POSTS_WITHOUT_TOPICS_SQL),
    (T.stop_word_share_by_lang, T.STOP_WORD_SHARE_SQL),
    (A.hourly_activity_profile, A.HOURLY_ACTIVITY_SQL),
    (A.language_volume_per_day, A.LANGUAGE_VOLUME_SQL),
    (A.late_arrival_report, A.LATE_ARRIVAL_SQL),
    (A.source_client_share, A.SOURCE_SHARE_SQL),
    (A.top_posters_per_day, A.TOP_POSTERS_SQL),
    (A.user_posting_sessions, A.POSTING_SESSIONS_SQL),
]


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_same_rows(job(spark, root), root, sql)


def test_post_length_quantiles_within_rank_tolerance(spark, root):
    got = {(r.day, r.lang): r for r in A.post_length_quantiles(spark, root).collect()}
    lengths = duck(root).execute(
        "SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(lang, ' ')) AS lang, "
        "list(length(text) ORDER BY length(text)) FROM post_log WHERE created_at IS NOT NULL AND text IS NOT NULL GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(lengths)
    import math

    for day, lang, ls in lengths:
        row = got[(day, lang)]
        n = len(ls)
        assert row.rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ls) if x == v]
            assert ranks, f"{v} is not a length of the group"
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9
