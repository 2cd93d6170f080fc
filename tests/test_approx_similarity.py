"""Sketch jobs within their error bounds; copy-finding jobs against exact results."""

import datetime as dt

import pytest

from tests.conftest import duck
from topicflow.plans import approx as AP
from topicflow.plans.sqltext import topic_rows_sql, utc, utc_day


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _exact_window_vocab(root):
    sql = (
        "SELECT time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01') AS w, count(DISTINCT topic), count(*) FROM ("
        + topic_rows_sql(f"{utc('p.created_at')} AS ts", where="p.created_at IS NOT NULL")
        + ") GROUP BY w"
    )
    return {r[0]: (r[1], r[2]) for r in duck(root).execute(sql).fetchall()}


def test_approx_window_vocabulary_size_within_bounds(spark, root):
    want = _exact_window_vocab(root)
    got = {r.window_start: (r.topics_est, r.occurrences) for r in AP.approx_window_vocabulary_size(spark, root).collect()}
    assert set(got) == set(want)
    close = 0
    for k, (est, occ) in got.items():
        exact, occ_exact = want[k]
        assert occ == occ_exact
        assert abs(est - exact) <= 0.1 * exact + 1
        close += abs(est - exact) <= 0.06 * exact
    assert close >= 0.99 * len(got)


def test_approx_topic_author_reach_within_bounds(spark, root):
    sql = (
        "SELECT day, topic, count(*), count(DISTINCT user_id) FROM ("
        + topic_rows_sql(f"{utc_day('p.created_at')} AS day, p.user_id", where="p.created_at IS NOT NULL")
        + ") GROUP BY ALL"
    )
    want = {(r[0], r[1]): (r[2], r[3]) for r in duck(root).execute(sql).fetchall()}
    got = {(r.day, r.topic): (r["count"], r.authors_est) for r in AP.approx_topic_author_reach(spark, root).collect()}
    assert set(got) == set(want)
    good = 0
    for k, (c, est) in got.items():
        cw, a = want[k]
        assert c == cw
        assert abs(est - a) <= 0.15 * a + 2
        good += abs(est - a) <= 0.06 * a + 1
    assert good >= 0.99 * len(got)


def test_approx_daily_top_topics_within_bounds(spark, root):
    sql = "SELECT day, topic, count(*) FROM (" + topic_rows_sql(
        f"{utc_day('p.created_at')} AS day", where="p.created_at IS NOT NULL"
    ) + ") GROUP BY ALL"
    exact = {}
    for day, topic, c in duck(root).execute(sql).fetchall():
        exact.setdefault(day, {})[topic] = c
    got = {}
    for r in AP.approx_daily_top_topics(spark, root).collect():
        got.setdefault(r.day, []).append((r.rank, r.topic, r.count_est))
    assert set(got) == set(exact)
    for day, rows in got.items():
        counts = exact[day]
        total = sum(counts.values())
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, min(10, len(counts)) + 1))
        assert [(t, e) for _, t, e in rows] == sorted(((t, e) for _, t, e in rows), key=lambda x: (-x[1], x[0]))
        for _, topic, est in rows:
            assert counts[topic] <= est <= counts[topic] + 0.001 * total
        tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
        listed = {t for _, t, _ in rows}
        for topic, c in counts.items():
            if c > tenth + 0.001 * total:
                assert topic in listed


def test_hourly_sketches_roll_up_to_days(spark, sf0001):
    from topicflow.plans.windows import archive_topics

    hourly = AP.vocabulary_sketches(archive_topics(spark, sf0001), "1 hour")
    daily = {r.window_start: (r.topics_est, r.occurrences) for r in AP.rollup_vocabulary(hourly, "1 day").collect()}
    sql = (
        "SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS w, count(DISTINCT topic), count(*) FROM ("
        + topic_rows_sql(f"{utc('p.created_at')} AS ts", where="p.created_at IS NOT NULL")
        + ") GROUP BY w"
    )
    want = {r[0]: (r[1], r[2]) for r in duck(sf0001).execute(sql).fetchall()}
    assert set(daily) == set(want)
    for k, (est, occ) in daily.items():
        exact, occ_exact = want[k]
        assert occ == occ_exact
        assert abs(est - exact) <= 0.1 * exact + 1
