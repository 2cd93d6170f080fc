"""Windowed topic jobs over the post archive (``post_log``).

Topic occurrences come from every archive row (repeated deliveries count again). Counting
is a two-phase aggregation keyed by (window, topic), so a topic that dominates the data is
combined map-side before the shuffle; ranking then ships at most N rows per window.
"""

from __future__ import annotations

from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.ranking import check_n, nest_ranked, top_n
from topicflow.operators.topics import deal_topics, extract_topics
from topicflow.operators.windows import count_window_topics as count_topics
from topicflow.operators.windows import tumbling_windows
from topicflow.plans.sqltext import topic_rows_sql, utc
from topicflow.sources.tables import read_table

_WINDOW = ["window_start", "window_end"]


def _by_count() -> list:
    return [F.desc("count"), F.asc("topic")]


def archive_topics(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Topic occurrences of every archive row: post_id, created_at, extra columns, topic."""
    posts = read_table(spark, root, "post_log", ["post_id", "created_at", *extra, "text"])
    return extract_topics(posts)


def ranked_window_topics(topics: DataFrame, n: int, duration: str, slide: str | None = None) -> DataFrame:
    """Flat top-N rows per window: window_start, window_end, rank, topic, count."""
    check_n(n)
    counts = count_topics(topics, duration, slide=slide)
    return top_n(counts, _WINDOW, _by_count(), n).select(*_WINDOW, "rank", "topic", "count")


def trending_windows(topics: DataFrame, n: int = 5, duration: str = "1 day") -> DataFrame:
    """One row per window with its ordered (topic, count) list, newest window first."""
    ranked = ranked_window_topics(topics, n, duration)
    return nest_ranked(ranked, _WINDOW, ["topic", "count"]).orderBy(F.desc("window_start"))


# ---------------------------------------------------------------- jobs


def count_window_topics(spark: SparkSession, root: str, duration: str = "1 hour") -> DataFrame:
    """Exact occurrences of each topic per one-hour window."""
    return count_topics(archive_topics(spark, root), duration).select(*_WINDOW, "topic", "count")


def top_topics_per_window(spark: SparkSession, root: str, n: int = 3, duration: str = "1 hour") -> DataFrame:
    """The N most frequent topics of each window as flat ranked rows."""
    return ranked_window_topics(archive_topics(spark, root), n, duration)


def trending_topics(spark: SparkSession, root: str, n: int = 5, duration: str = "1 day") -> DataFrame:
    """Flagship: per window, the ordered list of the N most frequent topics, newest first."""
    return trending_windows(archive_topics(spark, root), n, duration)


def weekly_trending_topics(spark: SparkSession, root: str) -> DataFrame:
    """Top ten topics per epoch-aligned week (weeks start on Thursday)."""
    return trending_windows(archive_topics(spark, root), 10, "1 week")


def tumbling_topic_windows(spark: SparkSession, root: str, duration: str = "1 hour") -> DataFrame:
    """Each topic occurrence with the bounds of the tumbling window holding it."""
    return tumbling_windows(archive_topics(spark, root), duration).select("post_id", *_WINDOW, "topic")


def sort_windows_latest_first(spark: SparkSession, root: str) -> DataFrame:
    """Daily ranked windows flattened to (window, rank, topic, count), latest window first."""
    ranked = ranked_window_topics(archive_topics(spark, root), 5, "1 day")
    return ranked.orderBy(F.desc("window_start"), F.asc("rank"))


# The durations listed cover every unit the report accepts (seconds to days; weeks are
# covered by weekly_trending_topics), with their lengths in seconds.
DURATIONS = (("30 seconds", 30), ("15 minutes", 15 * 60), ("6 hours", 6 * 3600), ("2 days", 2 * 86400))
#: Posts for each of which a share of tasks is added that count topics for several durations.
TASK_POSTS = 100_000


def trending_topics_by_duration(spark: SparkSession, root: str, durations: tuple = DURATIONS) -> DataFrame:
    """The single top topic per window for several window lengths at once.

    A topic's occurrences are brought together first, by a period that holds whole windows of every
    length, and only then fanned out to their windows, with epoch-aligned bounds computed
    arithmetically. So texts are read and tokenized once for all durations, each occurrence moves
    once, and each task holds the counts of a bounded number of posts.
    """
    times = read_table(spark, root, "post_log", ["created_at"]).where(F.col("created_at").isNotNull())
    us = F.unix_micros("created_at")
    widths = [seconds * 1_000_000 for _, seconds in durations]
    period = us - F.pmod(us, F.lit(lcm(*widths)))
    size = times.agg(F.count("*").alias("posts"), F.count_distinct(period).alias("periods")).first()
    topics = archive_topics(spark, root).select("created_at", "topic").where(F.col("created_at").isNotNull())
    topics = deal_topics(topics.withColumn("period", period), "period", size.periods, size.posts // TASK_POSTS + 1)
    starts = F.array(*(us - F.pmod(us, F.lit(width)) for width in widths))
    fanned = topics.select("period", "slice", "topic", F.posexplode(starts).alias("length", "start"))
    counts = fanned.groupBy("period", "slice", "length", "start", "topic").agg(F.count(F.lit(1)).alias("count"))
    best = top_n(counts, ["length", "start"], _by_count(), 1)
    label, width = (F.array(*map(F.lit, values))[F.col("length")] for values in ([label for label, _ in durations], widths))
    bounds = F.timestamp_micros("start").alias("window_start"), F.timestamp_micros(F.col("start") + width).alias("window_end")
    return best.select(label.alias("duration"), *bounds, "topic", "count")


def sliding_window_trends(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top five topics in 24-hour windows that slide every six hours."""
    return ranked_window_topics(archive_topics(spark, root), n, "24 hours", slide="6 hours")


def topic_window_changes(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Topics that enter or leave the top ten of an hour, compared with the hour before.

    Each ranked row counts for its own hour and as the previous rank of the next one, so one
    small aggregate finds the changes, also around hours without topics.
    """
    top = ranked_window_topics(archive_topics(spark, root), n, "1 hour")
    hour, none = F.expr("interval 1 hour"), F.lit(None).cast("int")
    here = top.select(*_WINDOW, "topic", "rank", none.alias("previous_rank"))
    later = top.select(*((F.col(c) + hour).alias(c) for c in _WINDOW), "topic", none.alias("rank"), F.col("rank").alias("previous_rank"))
    both = here.unionByName(later).groupBy(*_WINDOW, "topic").agg(F.max("rank").alias("rank"), F.max("previous_rank").alias("previous_rank"))
    change = F.when(F.col("previous_rank").isNull(), "entered").when(F.col("rank").isNull(), "left")
    return both.select(*_WINDOW, "topic", change.alias("change"), "rank", "previous_rank").where("change is not null")


def window_vocabulary_size(spark: SparkSession, root: str, duration: str = "1 hour") -> DataFrame:
    """Exact distinct topics and all occurrences per one-hour window."""
    counts = count_topics(archive_topics(spark, root), duration)
    return counts.groupBy(*_WINDOW).agg(
        F.count(F.lit(1)).alias("topics"), F.sum("count").alias("occurrences")
    )


def window_post_volume(spark: SparkSession, root: str, duration: str = "1 hour") -> DataFrame:
    """Rows and distinct posts per one-hour window and feed."""
    posts = read_table(spark, root, "post_log", ["created_at", "feed", "post_id"])
    return (
        tumbling_windows(posts, duration)
        .groupBy(*_WINDOW, "feed")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("post_id").alias("distinct_posts"))
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL

_TOPICS = topic_rows_sql(f"{utc('p.created_at')} AS created_at")
_TOPICS_WITH_ID = topic_rows_sql(f"p.post_id, {utc('p.created_at')} AS created_at")


def _bucket(width: str) -> str:
    return f"time_bucket(INTERVAL '{width}', created_at, TIMESTAMP '1970-01-01')"


def _window_counts_sql(width: str) -> str:
    return (
        f"SELECT {_bucket(width)} AS window_start, {_bucket(width)} + INTERVAL '{width}' AS window_end, "
        f"topic, count(*) AS count FROM ({_TOPICS}) WHERE created_at IS NOT NULL GROUP BY ALL"
    )


def _ranked_sql(width: str, n: int) -> str:
    return (
        f"SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, topic, count FROM ("
        f"SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, topic) AS rank "
        f"FROM ({_window_counts_sql(width)})) WHERE rank <= {n}"
    )


def _nested_sql(width: str, n: int) -> str:
    return (
        f"SELECT window_start, window_end, list(struct_pack(topic := topic, count := count) ORDER BY rank) AS topics "
        f"FROM ({_ranked_sql(width, n)}) GROUP BY window_start, window_end ORDER BY window_start DESC"
    )


HOURLY_TOPIC_COUNTS_SQL = _window_counts_sql("1 hour")
HOURLY_TOP3_TOPICS_SQL = _ranked_sql("1 hour", 3)
DAILY_TOP5_TRENDING_SQL = _nested_sql("1 day", 5)
WEEKLY_TOP10_TRENDING_SQL = _nested_sql("7 days", 10)
TOP_TOPIC_PER_DURATION_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS duration, window_start, window_end, topic, count FROM ({_ranked_sql(w, 1)})"
    for d, w in (("30 seconds", "30 seconds"), ("15 minutes", "15 minutes"), ("6 hours", "6 hours"), ("2 days", "2 days"))
)
SLIDING_DAY_TOP5_SQL = (
    "SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, topic, count FROM ("
    "SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, topic) AS rank FROM ("
    "SELECT window_start, window_start + INTERVAL '24 hours' AS window_end, topic, count(*) AS count FROM ("
    f"SELECT {_bucket('6 hours')} - INTERVAL (6 * k) HOUR AS window_start, topic FROM ({_TOPICS}), range(4) r(k) "
    "WHERE created_at IS NOT NULL) GROUP BY ALL)) WHERE rank <= 5"
)
HOURLY_TOP10_CHANGES_SQL = (
    f"WITH t AS ({_ranked_sql('1 hour', 10)}) "
    "SELECT COALESCE(a.window_start, b.window_end) AS window_start, COALESCE(a.window_end, b.window_end + INTERVAL '1 hour') AS window_end, "
    "COALESCE(a.topic, b.topic) AS topic, CASE WHEN b.topic IS NULL THEN 'entered' ELSE 'left' END AS change, a.rank, b.rank AS previous_rank "
    "FROM t a FULL JOIN t b ON a.window_start = b.window_end AND a.topic = b.topic WHERE a.topic IS NULL OR b.topic IS NULL"
)
HOURLY_VOCABULARY_SQL = (
    "SELECT window_start, window_end, count(*) AS topics, sum(count)::BIGINT AS occurrences "
    f"FROM ({_window_counts_sql('1 hour')}) GROUP BY ALL"
)
HOURLY_POST_VOLUME_SQL = (
    "SELECT time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01') AS window_start, "
    "time_bucket(INTERVAL '1 hour', ts, TIMESTAMP '1970-01-01') + INTERVAL '1 hour' AS window_end, feed, "
    "count(*) AS rows, count(DISTINCT post_id) AS distinct_posts "
    f"FROM (SELECT {utc('created_at')} AS ts, feed, post_id FROM post_log WHERE created_at IS NOT NULL) GROUP BY ALL"
)


def topic_windows_sql(width: str) -> str:
    return (
        f"SELECT post_id, {_bucket(width)} AS window_start, {_bucket(width)} + INTERVAL '{width}' AS window_end, topic "
        f"FROM ({_TOPICS_WITH_ID}) "
        "WHERE created_at IS NOT NULL"
    )


HOURLY_TOPIC_WINDOWS_SQL = topic_windows_sql("1 hour")
DAILY_TOP5_FLAT_LATEST_FIRST_SQL = (
    _ranked_sql("1 day", 5) + " ORDER BY window_start DESC, rank"
)
