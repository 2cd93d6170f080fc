"""Checkpoint workspace helpers and the raw text-file feed reader."""

from tests.conftest import rows_of_spark
from topicflow.sources import feeds as fd
from topicflow.workspace import checkpoint_root, fresh_folder, materialize


def test_checkpoint_root_uses_the_session_setting(spark):
    assert checkpoint_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def test_fresh_folders_are_new_and_under_the_root(spark):
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b and a.startswith(checkpoint_root(spark)) and b.startswith(checkpoint_root(spark))


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    m = materialize(df)
    assert sorted(rows_of_spark(m)) == sorted(rows_of_spark(df))
    assert "Aggregate" not in m._jdf.queryExecution().optimizedPlan().toString()


def test_text_feed_files_read_line_by_line(spark, tmp_path):
    # Made-up raw feed files, one JSON object or junk text per line.
    (tmp_path / "a.jsonl").write_text('{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0000 2024","text":"hi"}\nplain junk\n')
    (tmp_path / "b.jsonl").write_text('{"delete":{}}\n')
    lines = fd.read_feed_lines(spark, str(tmp_path / "*.jsonl"), fmt="text")
    got = sorted((r.file_name.rsplit("/", 1)[-1], r.value) for r in lines.collect())
    assert got == sorted(
        [
            ("a.jsonl", '{"coordinates":null,"created_at":"Mon Jan 01 09:00:00 +0000 2024","text":"hi"}'),
            ("a.jsonl", "plain junk"),
            ("b.jsonl", '{"delete":{}}'),
        ]
    )
    posts = fd.clean_posts(lines, fd.empty_lines(spark)).collect()
    assert [p.text for p in posts] == ["hi"]


def test_missing_text_feed_is_empty(spark, tmp_path):
    assert fd.read_feed_lines(spark, str(tmp_path / "none"), fmt="text").count() == 0
