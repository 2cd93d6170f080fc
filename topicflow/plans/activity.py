"""Activity and volume jobs over the post archive: who posts, when, how late and how long.

Rows with a null ``created_at`` are left out; every delivery counts. Days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.time import utc_date, utc_hour
from topicflow.operators.ranking import top_n
from topicflow.plans.sqltext import utc, utc_day
from topicflow.sources.tables import read_table


def _timed(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    return read_table(spark, root, "post_log", ["created_at", *columns]).where(F.col("created_at").isNotNull())


def _lang():
    return F.lower(F.trim("lang")).alias("lang")


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of each language's rows falling in each UTC hour of the day."""
    per = _timed(spark, root, ["lang"]).groupBy(_lang(), utc_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # At most 24 rows per language reach this window.
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("lang")))


def language_volume_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct posts and distinct authors per UTC day and language."""
    return _timed(spark, root, ["lang", "post_id", "user_id"]).groupBy(
        utc_date("created_at").alias("day"), _lang()
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("post_id").alias("distinct_posts"),
        F.count_distinct("user_id").alias("authors"),
    )


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows per post day by how late they reached the archive."""
    lag = F.unix_micros("ingested_at") - F.unix_micros("created_at")
    second = 1_000_000
    bucket = (
        F.when(lag < 0, "early")
        .when(lag < 60 * second, "seconds")
        .when(lag < 3600 * second, "minutes")
        .when(lag < 86400 * second, "hours")
        .otherwise("days")
    )
    return _timed(spark, root, ["ingested_at"]).groupBy(utc_date("created_at").alias("day"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def source_client_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each day's rows sent from each posting client (null is its own client)."""
    per = _timed(spark, root, ["source"]).groupBy(utc_date("created_at").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per.withColumn("share", F.col("rows") / F.sum("rows").over(Window.partitionBy("day")))


def top_posters_per_day(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The most active authors per day with their current handle."""
    per = _timed(spark, root, ["user_id"]).groupBy(utc_date("created_at").alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("rows")
    )
    top = top_n(per, ["day"], [F.desc("rows"), F.asc("user_id")], n)
    # Only the ranked users' profile versions are needed: at most n per day, so that list is
    # broadcast to cut the profile table down before its versions are reduced.
    wanted = top.select("user_id").distinct()
    versions = read_table(spark, root, "accounts", ["user_id", "updated_at", "screen_name"]).join(wanted, "user_id", "left_semi")
    names = versions.groupBy("user_id").agg(F.max_by("screen_name", "updated_at").alias("screen_name"))
    return top.join(names, "user_id", "left").select("day", "rank", "user_id", "rows", "screen_name")


SESSION_GAP_S = 30 * 60


def user_posting_sessions(spark: SparkSession, root: str, gap_s: int = SESSION_GAP_S) -> DataFrame:
    """Each author's activity split into sessions at silences longer than ``gap_s`` seconds.

    Rows are first reduced per (user, bucket of ``gap_s`` seconds) to first time, last time
    and count. No silence longer than the gap fits inside one bucket, so each bucket lies
    within a single session, and this step is a plain map-side-combined aggregate however
    many rows one account writes. Only the bucket summaries, at most one per bucket of the
    time span per user, are then ordered per user to join buckets separated by at most
    the gap. A session ends ``gap_s`` after its last row; a silence of exactly the gap
    stays inside the session.
    """
    rows = _timed(spark, root, ["user_id"])
    micros = F.unix_micros("created_at")
    buckets = rows.groupBy("user_id", F.floor(micros / (gap_s * 1_000_000)).alias("b")).agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("user_id").orderBy("b")
    prev_last = F.lag("last").over(w)
    starts = (prev_last.isNull() | (F.unix_micros("first") - F.unix_micros(prev_last) > gap_s * 1_000_000)).cast("int")
    marked = buckets.withColumn("new", starts).withColumn(
        "sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    sess = marked.groupBy("user_id", "sid").agg(
        F.min("first").alias("session_start"), F.max("last").alias("last"), F.sum("n").alias("rows")
    )
    return sess.select(
        "user_id",
        "session_start",
        (F.col("last") + F.make_dt_interval(secs=F.lit(gap_s))).alias("session_end"),
        "rows",
    )


def post_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of text length per day and language.

    ``percentile_approx`` keeps a bounded summary per group (rank error about 1/accuracy)
    and returns lengths that occur in the group.
    """
    rows = _timed(spark, root, ["lang", "text"]).where(F.col("text").isNotNull())
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy(utc_date("created_at").alias("day"), _lang()).agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select("day", "lang", "rows", *[F.col("q")[i].cast("int").alias(k) for i, k in enumerate(("p50", "p90", "p99"))])


# ---------------------------------------------------------------- expected results as DuckDB SQL

_T = f"SELECT *, {utc_day('created_at')} AS day, lower(trim(lang, ' ')) AS lang_n FROM post_log WHERE created_at IS NOT NULL"
HOURLY_ACTIVITY_SQL = (
    "SELECT lang, hour, rows, rows / sum(rows) OVER (PARTITION BY lang) AS share FROM ("
    f"SELECT lang_n AS lang, CAST(hour({utc('created_at')}) AS INTEGER) AS hour, count(*) AS rows FROM ({_T}) GROUP BY ALL)"
)
LANGUAGE_VOLUME_SQL = (
    "SELECT day, lang_n AS lang, count(*) AS rows, count(DISTINCT post_id) AS distinct_posts, "
    f"count(DISTINCT user_id) AS authors FROM ({_T}) GROUP BY ALL"
)
LATE_ARRIVAL_SQL = (
    "SELECT day, bucket, count(*) AS rows FROM (SELECT day, CASE WHEN lag < 0 THEN 'early' WHEN lag < 60000000 THEN 'seconds' "
    "WHEN lag < 3600000000 THEN 'minutes' WHEN lag < 86400000000 THEN 'hours' ELSE 'days' END AS bucket FROM "
    f"(SELECT day, epoch_us(ingested_at) - epoch_us(created_at) AS lag FROM ({_T}))) GROUP BY ALL"
)
SOURCE_SHARE_SQL = (
    "SELECT day, source, rows, rows / sum(rows) OVER (PARTITION BY day) AS share FROM ("
    f"SELECT day, source, count(*) AS rows FROM ({_T}) GROUP BY ALL)"
)
TOP_POSTERS_SQL = (
    "SELECT t.day, CAST(t.rank AS INTEGER) AS rank, t.user_id, t.rows, a.screen_name FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY day ORDER BY rows DESC, user_id) AS rank FROM (SELECT day, user_id, count(*) AS rows FROM ({_T}) GROUP BY ALL)) t "
    "LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM accounts) "
    "WHERE rn = 1) a USING (user_id) WHERE t.rank <= 10"
)
POSTING_SESSIONS_SQL = (
    "SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS rows FROM ("
    "SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END) OVER "
    "(PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM ("
    f"SELECT user_id, {utc('created_at')} AS ts, lag({utc('created_at')}) OVER (PARTITION BY user_id ORDER BY created_at) AS prev "
    "FROM post_log WHERE created_at IS NOT NULL)) GROUP BY user_id, sid"
)
