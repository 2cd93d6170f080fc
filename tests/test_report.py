"""The trending report end to end, the JSON sink and missing feeds."""

import json
import os

import pytest

from tests.conftest import assert_same_rows, rows_of_spark
from topicflow.plans import feeds as P
from topicflow.plans import report as R
from topicflow.workspace import fresh_folder


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_trending_report_matches_sql(spark, root):
    assert_same_rows(R.trending_report(spark, root), root, R.FEED_DAILY_REPORT_SQL, ordered=True)


def test_export_trending_json_matches_sql(spark, root):
    assert_same_rows(R.export_trending_json(spark, root), root, R.ARCHIVE_DAILY_REPORT_SQL, ordered=True)


def test_json_lines_hold_topic_objects_and_overwrite(spark, sf0001):
    out = fresh_folder(spark, "json-check")
    R.export_trending_json(spark, sf0001, out)
    R.export_trending_json(spark, sf0001, out)
    lines = []
    for name in sorted(os.listdir(out)):
        if name.endswith(".json"):
            with open(os.path.join(out, name)) as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    assert len(lines) == spark.read.json(out).count()
    assert all(set(o) == {"start", "end", "topics"} for o in lines)
    assert all(set(p) == {"topic", "count"} for o in lines for p in o["topics"])


@pytest.mark.parametrize("bad", [0, -3])
def test_report_rejects_bad_n(spark, sf0001, bad):
    with pytest.raises(ValueError):
        R.trending_report(spark, sf0001, n=bad)


@pytest.mark.parametrize("bad", ["2 fortnights", "0 days", "soon"])
def test_report_rejects_bad_duration(spark, sf0001, bad):
    with pytest.raises(Exception):
        R.trending_report(spark, sf0001, duration=bad)


def test_missing_flat_feed_uses_envelope_only(spark, sf0001):
    missing = os.path.join(fresh_folder(spark, "absent"), "flat_lines.parquet")
    got = P.scan_optional_feed(spark, sf0001, flat_path=missing)
    assert {r.feed for r in got.collect()} == {"envelope"}
    full = P.scan_optional_feed(spark, sf0001)
    assert sorted(rows_of_spark(got), key=repr) == sorted(rows_of_spark(full.where("feed = 'envelope'")), key=repr)


def test_both_feeds_missing_give_typed_empty_result(spark, sf0001):
    base = fresh_folder(spark, "absent")
    got = P.scan_optional_feed(spark, sf0001, flat_path=base + "/a", envelope_path=base + "/b")
    assert got.count() == 0
    assert [f.name for f in got.schema.fields] == ["feed", "file_name", "line_no", "post_id", "created_at", "text"]
    report = R.trending_report_from_feeds(spark, base + "/a", base + "/b", fresh_folder(spark, "empty-report"))
    assert report.count() == 0


def test_other_read_errors_still_fail(spark, sf0001, tmp_path):
    bad = tmp_path / "not_parquet"
    bad.mkdir()
    (bad / "part-0.parquet").write_text("this is not parquet")
    with pytest.raises(Exception):
        P.scan_optional_feed(spark, sf0001, flat_path=str(bad)).collect()


def test_missing_feed_logs_a_warning(spark, sf0001, caplog):
    with caplog.at_level("WARNING"):
        P.scan_optional_feed(spark, sf0001, flat_path=fresh_folder(spark, "absent") + "/x")
    assert any("does not exist" in m for m in caplog.messages)


def test_golden_feeds_end_to_end(spark, tmp_path):
    # Made-up feed lines for this test: every rule of the report in a handful of rows.
    flat = [
        '{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0000 2024","text":"RT Spark, spark and the #Lake!"}',
        '{"coordinates":null,"created_at":"Tue Jan 02 01:30:00 +0200 2024","text":"lake caf\\u00e9"}',
        '{"coordinates":null,"created_at":"Tue Jan 02 00:00:00 +0000 2024","text":"don\'t can\'t river"}',
        '{"coordinates":null,"created_at":"not a date","text":"ghost"}',
        '{"coordinates":null,"created_at":"Wed Jan 03 08:00:00 +0000 2024","text":"the niet \\u65e5\\u672c"}',
        '{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0000 2024","text":""}',
        '{"text":"reordered","created_at":"Mon Jan 01 09:00:00 +0000 2024","coordinates":null}',
        '{"delete":{"status":{"id":1}}}',
        '{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0000 2024","text":"cut off',
    ]
    env = [
        '{"interaction":{"type":"twitter"},"twitter":{"created_at":"Mon, 01 Jan 2024 12:00:00 +0000","text":"ik spark fiets"}}',
        '{"interaction":{"type":"twitter"},"twitter":{"created_at":"Thu, 04 Jan 2024 00:00:00 +0000","text":"river"}}',
        '{"interaction":{"type":"twitter"},"twitter":{"created_at":"Thu, 04 Jan 2024 00:00:00 +0000","text":"river"}}',
        '{"interaction":{"type":"twitter"},"twitter":{"created_at":"Mon, 01 Jan 2024 12:00:00 +0000","text":"echo","retweet":{"count":2}}}',
        '{"interaction":{"type":"facebook"},"facebook":{"message":"other"}}',
        '{"interaction":{"type":"twitter","content":"lost"},"twitter":{"created_at":null,"text":"lost"}}',
        "plain junk",
    ]
    for name, lines in (("flat", flat), ("env", env)):
        rows = [(f"{name}.jsonl", i + 1, v) for i, v in enumerate(lines)]
        spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, value STRING").write.parquet(str(tmp_path / name))
    from topicflow.sources import feeds as fd

    posts = fd.clean_posts(fd.read_feed_lines(spark, str(tmp_path / "flat")), fd.read_feed_lines(spark, str(tmp_path / "env")))
    assert posts.count() == 8
    stop = ["rt", "and", "the", "cant", "niet", "ik"]
    from topicflow.operators.topics import extract_topics
    from topicflow.plans.windows import trending_windows

    topics = extract_topics(posts, stop_words=stop)
    assert topics.count() == 12
    assert topics.where("created_at IS NULL").count() == 1
    day = [(str(r.window_start), [(t["topic"], t["count"]) for t in r.topics]) for r in trending_windows(topics, 3, "1 day").collect()]
    assert day == [
        ("2024-01-04 00:00:00", [("river", 2)]),
        ("2024-01-02 00:00:00", [("dont", 1), ("river", 1)]),
        ("2024-01-01 00:00:00", [("spark", 3), ("lake", 2), ("caf", 1)]),
    ]
    week = [(str(r.window_start), [(t["topic"], t["count"]) for t in r.topics]) for r in trending_windows(topics, 3, "1 week").collect()]
    assert week == [
        ("2024-01-04 00:00:00", [("river", 2)]),
        ("2023-12-28 00:00:00", [("spark", 3), ("lake", 2), ("caf", 1)]),
    ]
