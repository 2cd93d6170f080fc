"""The archive built from the feeds, and the report that follows newly landed files."""

import json

import pytest

from tests.conftest import assert_same_rows, rows_of_spark
from topicflow.plans import daily, nightly, report
from topicflow.plans.feeds import feed_lines
from topicflow.sources.tables import read_table


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_archive_from_feeds(spark, root):
    archive = nightly.archive_from_feeds(spark, root)
    assert_same_rows(archive, root, nightly.ARCHIVE_FROM_FEEDS_SQL)
    log = read_table(spark, root, "post_log")
    assert [(f.name, f.dataType) for f in archive.drop("file_name", "line_no").schema] == [(f.name, f.dataType) for f in log.schema]


def test_archive_jobs_run_on_the_new_archive(spark, tmp_path):
    # made-up posts
    post = {"coordinates": None, "created_at": "Wed Mar 18 21:40:50 +0000 2026", "text": "zebra zebra", "id": "12"}
    full = post | {"user": {"id": 7, "lang": "nl"}, "entities": {"hashtags": [], "user_mentions": [{"id": "5"}, {"id": 5}]}, "place": {"name": "Delft"}}
    odd = post | {"user": {"id": 7}, "entities": "none", "place": []}
    flat = [json.dumps(x, separators=(",", ":")) for x in (full, post, odd, post | {"user": {"id": "x"}})]
    flat = spark.createDataFrame([("f", i, x) for i, x in enumerate(flat)], "file_name STRING, line_no BIGINT, value STRING")
    manifest = spark.sql("select 'f' as file_name, timestamp'2026-03-19 00:00:00' as landed_at")
    archive, without_ids = nightly.build_archive(flat, flat.limit(0), manifest, str(tmp_path / "new"))
    rows = {r.line_no: r for r in spark.read.parquet(archive).collect()}
    assert set(rows) == {0, 2} and {r.line_no for r in spark.read.parquet(without_ids).collect()} == {1, 3}
    assert (rows[0].lang, rows[0].hashtags, rows[0].mention_ids, rows[0].urls, rows[0].place.asDict()) == ("nl", [], [5, 5], None, {"country_code": None, "name": "Delft"})
    assert (rows[2].hashtags, rows[2].user_id, rows[2].post_id) == (None, 7, 12)
    assert [(r.topic, r["count"]) for r in daily.slope_trending_topics(spark, str(tmp_path / "new")).collect()] == [("zebra", 4)]


def test_refresh_trending_report(spark, root):
    assert_same_rows(nightly.refresh_trending_report(spark, root), root, nightly.NIGHTLY_REPORT_CHANGES_SQL)


def test_stopped_and_repeated_runs_change_nothing(spark, sf0001, tmp_path, monkeypatch):
    flat, envelope = feed_lines(spark, sf0001)
    manifest = read_table(spark, sf0001, "feed_files")
    whole = rows_of_spark(nightly.refresh_report(flat, envelope, manifest, str(tmp_path / "whole")))
    folder, take_in, calls = str(tmp_path / "stopped"), nightly.take_in_files, []

    def stops(*args):
        calls.append(args)
        take_in(*args)
        if len(calls) % 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(nightly, "take_in_files", stops)
    for _ in range(100):
        try:
            stopped = nightly.refresh_report(flat, envelope, manifest, folder)
            break
        except KeyboardInterrupt:
            continue
    n = len(calls)
    again = nightly.refresh_report(flat, envelope, manifest, folder)
    assert len(calls) == n > 2
    assert sorted(whole) == sorted(rows_of_spark(stopped)) == sorted(rows_of_spark(again))
    files = manifest.select("file_name")
    posts = report.fd.clean_posts(flat.join(files, "file_name", "left_semi"), envelope.join(files, "file_name", "left_semi"))
    assert rows_of_spark(nightly.current_report(spark, folder)) == rows_of_spark(report.build_report(posts))
