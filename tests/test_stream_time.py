"""Posts with wrong clocks must not close windows that others still count in."""

from __future__ import annotations

import datetime as dt

from topicflow.streaming import topics as st
from topicflow.workspace import fresh_folder

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 10, 8, tzinfo=UTC)


def land(spark, folder: str, rows: list[tuple[dt.datetime, dt.datetime, str]]) -> None:
    posts = [(i, created, arrived, text) for i, (created, arrived, text) in enumerate(rows)]
    spark.createDataFrame(posts, st.ARCHIVE_STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_post_from_the_future_loses_nothing(spark):
    landing, counts, trends = (fresh_folder(spark, name) for name in ("future-posts", "future-counts", "future-trends"))
    hour, week = dt.timedelta(hours=1), dt.timedelta(days=7)
    first = [(START, START, "zebra"), (START + week, START, "giraffe"), (START, START + hour, "zebra zebra")]
    land(spark, landing, first)
    st.streaming_topic_counts(spark, landing, counts)
    st.streaming_trending_topics(spark, landing, trends)
    land(spark, landing, [(START, START + 2 * hour, "zebra"), (START + hour, START + 2 * hour, "lion"), (START, START + 5 * week, "late")])
    daily = {(r.window_start.day, r.topic): r["count"] for r in st.streaming_topic_counts(spark, landing, counts).collect()}
    assert daily == {(10, "zebra"): 4, (10, "lion"): 1, (17, "giraffe"): 1}
    hourly = st.streaming_trending_topics(spark, landing, trends).collect()
    found = sorted((r.window_start, [tuple(t) for t in r.topics]) for r in hourly)
    assert [topics for _, topics in found] == [[("zebra", 4)], [("lion", 1)], [("giraffe", 1)]]
    # The last row arrived weeks later, so all three windows are closed.
    assert st.read_trends(spark, f"{trends}/trends").count() == 3


def test_quality_counts_survive_a_stop(spark, sf0001):
    from topicflow.plans import feeds
    from topicflow.sources.tables import read_table
    from topicflow.streaming import feeds as sf

    flat, env = feeds.feed_lines(spark, sf0001)
    lines = flat.selectExpr("'flat' AS feed", "*").unionByName(env.selectExpr("'envelope' AS feed", "*"))
    landing, out, manifest = fresh_folder(spark, "lines"), fresh_folder(spark, "quality"), read_table(spark, sf0001, "feed_files")
    want = sorted(feeds.feed_quality_report(spark, sf0001).collect())
    lines.where("line_no % 2 = 0").coalesce(3).write.parquet(landing)
    half = sf.streaming_feed_quality(spark, landing, manifest, out, files_per_batch=1)
    assert 0 < half.agg({"lines": "sum"}).first()[0] < sum(r.lines for r in want)
    # A batch that is repeated after a stop writes the same table again.
    seen = spark.read.parquet(landing)
    first = sf._counts_before(spark, out, 1)
    assert first.agg({"lines": "sum"}).first()[0] <= seen.count()
    lines.where("line_no % 2 = 1").coalesce(1).write.mode("append").parquet(landing)
    assert sorted(sf.streaming_feed_quality(spark, landing, manifest, out).collect()) == want
