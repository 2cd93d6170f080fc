"""Feed parsing and feed reports against DuckDB SQL stating their results, plus the feed laws."""

import pytest

from tests.conftest import assert_same_rows
from topicflow.plans import feeds as P


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_parse_flat_feed(spark, root):
    assert_same_rows(P.parse_flat_feed(spark, root), root, P.FLAT_FEED_FIELDS_SQL)


def test_parse_envelope_feed(spark, root):
    assert_same_rows(P.parse_envelope_feed(spark, root), root, P.ENVELOPE_FEED_FIELDS_SQL)


def test_clean_feed_posts(spark, root):
    assert_same_rows(P.clean_feed_posts(spark, root), root, P.FEED_POSTS_SQL)


def test_quarantine(spark, root):
    assert_same_rows(P.quarantine_rejected_lines(spark, root), root, P.REJECTED_FEED_LINES_SQL)


def test_feed_quality_report(spark, root):
    assert_same_rows(P.feed_quality_report(spark, root), root, P.FEED_FILE_QUALITY_SQL)


def test_repeated_feed_lines(spark, root):
    assert_same_rows(P.repeated_feed_lines(spark, root), root, P.REPEATED_FEED_LINES_SQL)


def test_late_feed_posts(spark, root):
    assert_same_rows(P.late_feed_posts(spark, root), root, P.LATE_FEED_POSTS_SQL)


def test_unparsed_feed_times(spark, root):
    assert_same_rows(P.unparsed_feed_times(spark, root), root, P.UNPARSED_FEED_TIMES_SQL)


def test_feed_user_profiles(spark, root):
    assert_same_rows(P.feed_user_profiles(spark, root), root, P.FEED_AUTHORS_SQL)


def test_feed_archive_overlap(spark, root):
    assert_same_rows(P.feed_archive_overlap(spark, root), root, P.FEED_ARCHIVE_OVERLAP_SQL)


def test_posts_and_quarantine_cover_every_line_once(spark, sf0001):
    posts = P.clean_feed_posts(spark, sf0001).select("file_name", "line_no")
    rejected = P.quarantine_rejected_lines(spark, sf0001).select("file_name", "line_no")
    flat, env = P.feed_lines(spark, sf0001)
    every = flat.select("file_name", "line_no").unionByName(env.select("file_name", "line_no"))
    assert sorted(posts.unionByName(rejected).collect()) == sorted(every.collect())
