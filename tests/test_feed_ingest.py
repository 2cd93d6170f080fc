"""Feed ingestion over several runs, strict parsing and missing feeds."""

from __future__ import annotations

from pyspark.sql import functions as F

from topicflow.plans import daily, feeds, report
from topicflow.sources import feeds as fd
from topicflow.sources.tables import read_table
from topicflow.streaming import feeds as sf


def test_files_of_one_time_span_in_two_runs(spark, sf0001, tmp_path):
    flat, env = feeds.feed_lines(spark, sf0001)
    manifest = read_table(spark, sf0001, "feed_files", ["file_name", "landed_at"])
    half = manifest.where(F.pmod(F.xxhash64("file_name"), F.lit(2)) == 0)
    once = sf.incremental_ingest(spark, manifest, flat, env, str(tmp_path / "once"))
    twice = str(tmp_path / "twice")
    first = sf.incremental_ingest(spark, half, flat, env, twice).count()
    both = sf.incremental_ingest(spark, manifest, flat, env, twice)
    assert 0 < first < both.count()
    assert both.exceptAll(once).isEmpty() and once.exceptAll(both).isEmpty()
    assert sf.incremental_ingest(spark, manifest, flat, env, twice).count() == both.count()
    assert sf.committed_files(spark, twice).count() == manifest.count()


def test_text_after_a_record_makes_it_malformed(spark):
    # made-up feed lines
    good = '{"coordinates":null,"created_at":"Mon Mar 02 10:00:00 +0000 2026","id":"1","text":"a post"}'
    lines = spark.createDataFrame([("f", 1, good), ("f", 2, good + ' {"del'), ("f", 3, good + "}"), ("f", 4, good + "," + good)], fd.LINE_SCHEMA)
    got = {r.line_no: r.reason for r in fd.classify_feed_lines(lines, fd.FLAT).collect()}
    assert got == {1: None, 2: "missing_field", 3: "missing_field", 4: "missing_field"}


def test_no_feed_at_all_is_an_empty_table(spark, tmp_path):
    assert feeds.clean_feed_posts(spark, str(tmp_path)).count() == 0
    assert feeds.quarantine_rejected_lines(spark, str(tmp_path)).count() == 0


def test_burst_of_very_frequent_topics(spark, tmp_path):
    # made-up counts near 2 billion: seven days and then the burst
    days = [(f"2026-03-{2 + i:02}", "topic", 2_000_000_000 + 10 * i) for i in range(7)] + [("2026-03-09", "topic", 2_000_000_500)]
    counts = spark.createDataFrame(days, "day STRING, topic STRING, count BIGINT").withColumn("day", F.col("day").cast("date"))
    counts.write.parquet(str(tmp_path / "counts"))
    rows = {str(r.day): r.z for r in daily.burst_topics(spark, "", counts_table=str(tmp_path / "counts")).collect()}
    assert abs(rows["2026-03-09"] - 470 / (20 + 1)) < 1e-6


def test_report_from_text_files(spark, tmp_path):
    # made-up posts, one JSON record per line
    flat = '{"coordinates":null,"created_at":"Mon Mar 02 10:00:00 +0000 2026","id":"1","text":"tulips bloom"}'
    other_order = '{"created_at":"Mon Mar 02 11:00:00 +0000 2026","coordinates":null,"id":"2","text":"tulips"}'
    envelope = '{"interaction":{"type":"twitter"},"twitter":{"created_at":"Tue, 03 Mar 2026 10:00:00 +0000","id":"3","text":"canals"}}'
    (tmp_path / "flat.jsonl").write_text(f"{flat}\n{other_order}\nnot a record\n")
    (tmp_path / "envelope.jsonl").write_text(envelope + "\n")

    def topics(**options):
        got = report.trending_report_from_feeds(
            spark, str(tmp_path / "flat.jsonl"), str(tmp_path / "envelope.jsonl"), str(tmp_path / "report"), fmt="text", **options
        )
        return [(r.start, [(t.topic, t["count"]) for t in r.topics]) for r in got.collect()]

    newest = ("2026-03-03 00:00:00", [("canals", 1)])
    assert topics() == [newest, ("2026-03-02 00:00:00", [("bloom", 1), ("tulips", 1)])]
    assert topics(flat_prefix=None) == [newest, ("2026-03-02 00:00:00", [("tulips", 2), ("bloom", 1)])]


def test_text_after_a_record_makes_it_malformed(spark):
    # made-up lines that try to end the record early
    record = '{"coordinates":null,"created_at":"Wed Mar 04 10:00:00 +0000 2026","id":7,"text":"hi"}'
    lines = [record, f"{record} ", f"{record}] [1", f"{record},{record}", f'{record}, {{"_line":1}}', f"{record}}} x", f"{record}] []", record[:-1], f"{record} x"]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], fd.LINE_SCHEMA)
    found = {r.line_no: r.reason for r in fd.classify_feed_lines(table, fd.FLAT).collect()}
    assert found == {i: None if i < 2 else fd.MISSING_FIELD for i in range(len(lines))}


def test_text_files_are_read_from_subfolders(spark, tmp_path):
    import gzip

    (tmp_path / "a" / "b").mkdir(parents=True)
    (tmp_path / "a" / "one.jsonl").write_text("x\ny\n")
    with gzip.open(tmp_path / "a" / "b" / "two.jsonl.gz", "wt") as file:
        file.write("z\n")
    assert sorted(r.value for r in fd.read_feed_lines(spark, str(tmp_path), "text").collect()) == ["x", "y", "z"]
