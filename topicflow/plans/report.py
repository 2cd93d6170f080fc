"""The trending report: top topics per window with printed bounds, written as JSON lines.

A report row is one window: ``start`` and ``end`` printed as ``yyyy-MM-dd HH:mm:ss`` in
UTC and ``topics``, a list of ``{"topic", "count"}`` objects in rank order. The report is
newest window first. Writing replaces the folder's previous content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.time import format_utc
from topicflow.operators.ranking import check_n
from topicflow.operators.topics import extract_topics
from topicflow.plans.feeds import FEED_POSTS_SQL
from topicflow.plans.sqltext import SPLIT_CLASS, DELETE_CLASS, stop_list_sql
from topicflow.plans.windows import DAILY_TOP5_TRENDING_SQL, archive_topics, trending_windows
from topicflow.sources import feeds as fd
from topicflow.sources.tables import table_path
from topicflow.workspace import fresh_folder

REPORT_SCHEMA = "start STRING, `end` STRING, topics ARRAY<STRUCT<topic: STRING, count: BIGINT>>"


def format_report(ranked_windows: DataFrame) -> DataFrame:
    """Print window bounds in UTC; keep the ranked topic list and newest-first order."""
    return ranked_windows.select(
        format_utc("window_start").alias("start"), format_utc("window_end").alias("end"), "topics"
    ).orderBy(F.desc("start"))


def build_report(posts: DataFrame, n: int = 5, duration: str = "1 day") -> DataFrame:
    """Posts (created_at, text) to the formatted report of the top-N topics per window."""
    check_n(n)
    return format_report(trending_windows(extract_topics(posts.select("created_at", "text")), n, duration))


def write_report(report: DataFrame, path: str) -> str:
    """Write one JSON object per window, replacing whatever the folder held."""
    report.write.mode("overwrite").json(path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(path).orderBy(F.desc("start"))


def format_window_bounds(spark: SparkSession, root: str) -> DataFrame:
    """The archive's daily top-five windows with bounds printed in UTC, newest first."""
    return format_report(trending_windows(archive_topics(spark, root), 5, "1 day"))


def flatten_report(report: DataFrame) -> DataFrame:
    """One row per (window, rank) of a report: start, end, rank, topic, count."""
    return report.select("start", "end", F.posexplode("topics").alias("pos", "t")).select(
        "start", "end", (F.col("pos") + 1).alias("rank"), F.col("t.topic").alias("topic"), F.col("t.count").alias("count")
    )


def trending_report_from_feeds(
    spark: SparkSession,
    flat_path: str | None,
    envelope_path: str | None,
    out_path: str,
    n: int = 5,
    duration: str = "1 day",
    fmt: str = "parquet",
    flat_prefix: str | None = fd.FLAT_PREFIX,
) -> DataFrame:
    """Raw feeds (either may be missing) to a JSON-lines report at ``out_path``, read back.

    ``fmt`` is ``text`` for files with one JSON record per line. Flat records must start with
    ``flat_prefix``; None admits records whose keys come in another order.
    """
    check_n(n)
    posts = fd.clean_posts(fd.read_feed_lines(spark, flat_path, fmt), fd.read_feed_lines(spark, envelope_path, fmt), flat_prefix)
    write_report(build_report(posts, n, duration), out_path)
    return read_report(spark, out_path)


def trending_report(spark: SparkSession, root: str, n: int = 5, duration: str = "1 day") -> DataFrame:
    """End to end: both raw feeds to the daily top-five report, written and read back."""
    return trending_report_from_feeds(
        spark, table_path(root, "flat_lines"), table_path(root, "envelope_lines"), fresh_folder(spark, "report"), n, duration
    )


def export_trending_json(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The archive's daily top-five topics written as a JSON-lines folder and read back."""
    out = path or fresh_folder(spark, "trending-json")
    write_report(format_report(trending_windows(archive_topics(spark, root), 5, "1 day")), out)
    return read_report(spark, out)


def export_report_json(spark: SparkSession, root: str) -> DataFrame:
    """The feed report written as JSON lines, read back and flattened to one row per pair."""
    return flatten_report(trending_report(spark, root))


# ---------------------------------------------------------------- expected results as DuckDB SQL


def _printed(nested_sql: str) -> str:
    return (
        "SELECT strftime(window_start, '%Y-%m-%d %H:%M:%S') AS start, strftime(window_end, '%Y-%m-%d %H:%M:%S') AS \"end\", "
        f"topics FROM ({nested_sql}) ORDER BY start DESC"
    )


ARCHIVE_DAILY_REPORT_SQL = _printed(DAILY_TOP5_TRENDING_SQL)
_FEED_TOPICS = (
    f"SELECT created_at, t.topic FROM ({FEED_POSTS_SQL}) p, unnest(list_filter(regexp_split_to_array(regexp_replace("
    f"trim(lower(p.text), ' '), '{DELETE_CLASS}', '', 'g'), '{SPLIT_CLASS}'), lambda x: x <> '')) AS t(topic) "
    f"WHERE t.topic NOT IN ({stop_list_sql()}) AND created_at IS NOT NULL"
)
FEED_DAILY_REPORT_SQL = _printed(
    "SELECT window_start, window_end, list(struct_pack(topic := topic, count := count) ORDER BY rank) AS topics FROM ("
    "SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, topic) AS rank FROM ("
    "SELECT time_bucket(INTERVAL '1 day', created_at, TIMESTAMP '1970-01-01') AS window_start, "
    "time_bucket(INTERVAL '1 day', created_at, TIMESTAMP '1970-01-01') + INTERVAL '1 day' AS window_end, topic, count(*) AS count "
    f"FROM ({_FEED_TOPICS}) GROUP BY ALL)) WHERE rank <= 5 GROUP BY window_start, window_end"
)
FEED_REPORT_PAIRS_SQL = (
    "SELECT start, \"end\", CAST(pos AS INTEGER) AS rank, topics[pos].topic AS topic, topics[pos].count AS count FROM ("
    f"SELECT *, unnest(range(1, len(topics) + 1)) AS pos FROM ({FEED_DAILY_REPORT_SQL}))"
)
