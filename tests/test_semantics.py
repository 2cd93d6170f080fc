"""Edge cases of parsing, normalization, stop words and windows, on small made-up rows."""

import datetime as dt

import pytest

from topicflow.functions.text import STOP_WORDS, normalize_text, token_array
from topicflow.operators.topics import extract_topics
from topicflow.plans.windows import trending_windows
from topicflow.sources import feeds as fd

TOKEN_CASES = [
    (" Foo Bar ", ["foo", "bar"]),
    (",.a?b!c*-+", ["abc"]),
    ("foo,bar", ["foobar"]),
    ("Don't can't I'm we'll", ["dont", "cant", "im", "well"]),
    ("#Big_Data @Ann http://t.co/Ab1", ["bigdata", "ann", "httptcoab1"]),
    ("2024 3.14", ["2024", "314"]),
    ("café straße", ["caf", "strae"]),
    ("日本語", []),
    ("a\xa0b", ["ab"]),
    ("x\x0by", ["x", "y"]),
    ("x\ty\nz", ["x", "y", "z"]),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i INT, text STRING")
    got = {r.i: r.toks for r in df.select("i", token_array("text").alias("toks")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i]


def test_normalization_deletes_and_trims_first(spark):
    df = spark.createDataFrame([("  ,hi, ",), ("\tA",)], "text STRING")
    assert [r.n for r in df.select(normalize_text("text").alias("n")).collect()] == ["hi", "\ta"]


def test_stop_list_facts():
    assert len(STOP_WORDS) == 579
    assert "rt" in STOP_WORDS and "cant" in STOP_WORDS and "dont" not in STOP_WORDS
    assert "niet" in STOP_WORDS and "the" in STOP_WORDS


def _lines(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)], fd.LINE_SCHEMA)


def test_envelope_markers_are_raw_substrings(spark):
    # Made-up envelope lines: spacing, case and nesting decide admission.
    values = [
        '{"interaction":{"type":"twitter"},"twitter":{"created_at":"Mon, 01 Jan 2024 12:00:00 +0000","text":"ok"}}',
        '{"interaction":{"type": "twitter"},"twitter":{"created_at":"Mon, 01 Jan 2024 12:00:00 +0000","text":"spaced"}}',
        '{"interaction":{"type":"Twitter"},"twitter":{"created_at":"Mon, 01 Jan 2024 12:00:00 +0000","text":"caps"}}',
        '{"interaction":{"type":"twitter"},"twitter":{"created_at":"Mon, 01 Jan 2024 12:00:00 +0000","text":"x","a":{"retweet":{"n":1}}}}',
    ]
    got = {r.line_no: r.reason for r in fd.classify_feed_lines(_lines(spark, values), fd.ENVELOPE).collect()}
    assert got == {1: None, 2: "not_twitter", 3: "not_twitter", 4: "repost"}


def test_required_fields_and_times(spark):
    # Made-up flat lines: blank text stays, empty text goes, bad times stay as null.
    values = [
        '{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0000 2024","text":"   "}',
        '{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0000 2024","text":""}',
        '{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 GMT 2024","text":"gmt"}',
        '{"coordinates":null,"created_at":"Jan 01 09:00:00 +0000 2024","text":"no weekday"}',
        '{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0530 2024","text":"offset"}',
        '{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0000 2024","text":"cut',
        '{ "coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0000 2024","text":"space"}',
        '{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0000 2024","text":"id","id":"12x"}',
    ]
    rows = {r.line_no: r for r in fd.classify_feed_lines(_lines(spark, values), fd.FLAT).collect()}
    assert rows[1].reason is None and rows[1].created_at == dt.datetime(2024, 1, 1, 9)
    assert rows[2].reason == "missing_field"
    assert rows[3].reason is None and rows[3].created_at is None
    assert rows[4].reason is None and rows[4].created_at is None
    assert rows[5].created_at == dt.datetime(2024, 1, 1, 3, 30)
    assert rows[6].reason == "missing_field"
    assert rows[7].reason == "prefix"
    assert rows[8].reason is None and rows[8].post_id is None


def test_globs_resolve_and_missing_paths_are_empty(spark, tmp_path):
    for name in ("a", "b"):
        _lines(spark, ['{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0000 2024","text":"x"}']).write.parquet(
            str(tmp_path / f"flat-{name}")
        )
    assert fd.read_feed_lines(spark, str(tmp_path / "flat-*")).count() == 2
    assert fd.read_feed_lines(spark, str(tmp_path / "nothing-here")).count() == 0


def _topics(spark, rows):
    df = spark.createDataFrame(rows, "post_id BIGINT, created_at TIMESTAMP, text STRING")
    return extract_topics(df)


def test_counts_are_occurrences_and_ties_break_by_topic(spark):
    t0 = dt.datetime(2024, 1, 1, 10)
    rows = [(1, t0, "beta beta alpha"), (2, t0, "alpha gamma"), (2, t0, "alpha gamma")]
    got = trending_windows(_topics(spark, rows), 2, "1 day").collect()
    assert [(x["topic"], x["count"]) for x in got[0].topics] == [("alpha", 3), ("beta", 2)]
    got = trending_windows(_topics(spark, [(1, t0, "mango apple kiwi")]), 2, "1 day").collect()
    assert [(x["topic"], x["count"]) for x in got[0].topics] == [("apple", 1), ("kiwi", 1)]


def test_windows_half_open_thursday_weeks_newest_first(spark):
    rows = [
        (1, dt.datetime(2024, 1, 3, 23, 59, 59), "late"),
        (2, dt.datetime(2024, 1, 4, 0, 0, 0), "edge"),
        (3, None, "ghost"),
    ]
    weeks = trending_windows(_topics(spark, rows), 3, "1 week").collect()
    assert [(str(w.window_start), [x["topic"] for x in w.topics]) for w in weeks] == [
        ("2024-01-04 00:00:00", ["edge"]),
        ("2023-12-28 00:00:00", ["late"]),
    ]
    assert dt.date(2024, 1, 4).weekday() == 3


@pytest.mark.parametrize("duration", ["2 days", "90 minutes", "1 second"])
def test_plural_and_mixed_durations_are_accepted(spark, duration):
    rows = [(1, dt.datetime(2024, 1, 1, 10), "alpha")]
    assert trending_windows(_topics(spark, rows), 1, duration).count() == 1
