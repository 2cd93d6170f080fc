"""Jobs over the raw feeds: parsing, the posts table, quarantine and feed health reports.

The feed line tables are ``flat_lines`` and ``envelope_lines`` (file_name, line_no, value),
and ``feed_files`` is the manifest of landed files. A missing feed location reads as an
empty feed, so every job also runs on one feed alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.sources import feeds as fd
from topicflow.sources.tables import read_table, table_path
from topicflow.workspace import fresh_folder


def feed_lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return (
        fd.read_feed_lines(spark, table_path(root, "flat_lines")),
        fd.read_feed_lines(spark, table_path(root, "envelope_lines")),
    )


def classified_lines(spark: SparkSession, root: str) -> DataFrame:
    flat, env = feed_lines(spark, root)
    return fd.classify_feeds(flat, env)


def _screened(lines: DataFrame, admitted: F.Column) -> DataFrame:
    return lines.where(admitted).select("file_name", "line_no", "value")


def filter_flat_lines(spark: SparkSession, root: str) -> DataFrame:
    """Flat-feed lines that start exactly with the coordinates key."""
    return _screened(feed_lines(spark, root)[0], F.col("value").startswith(fd.FLAT_PREFIX))


def filter_envelope_type(spark: SparkSession, root: str) -> DataFrame:
    """Envelope-feed lines that carry the twitter interaction type marker."""
    return _screened(feed_lines(spark, root)[1], F.col("value").contains(fd.TWITTER_TYPE))


def filter_reposts(spark: SparkSession, root: str) -> DataFrame:
    """Envelope-feed lines without a repost object."""
    return _screened(feed_lines(spark, root)[1], ~F.col("value").contains(fd.REPOST_MARK))


def filter_required_fields(spark: SparkSession, root: str) -> DataFrame:
    """Screened and parsed records of both feeds that have a non-empty time and text."""
    c = classified_lines(spark, root)
    return c.where(F.col("reason").isNull()).select("feed", "file_name", "line_no", "raw_created_at", "text")


def _event_time(spark: SparkSession, root: str, feed: str) -> DataFrame:
    c = classified_lines(spark, root)
    return c.where(F.col("reason").isNull() & (F.col("feed") == feed)).select(
        "file_name", "line_no", "raw_created_at", "created_at"
    )


def flat_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Flat-feed post times parsed from 'EEE MMM dd HH:mm:ss Z yyyy' (null when they do not match)."""
    return _event_time(spark, root, "flat")


def envelope_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Envelope-feed post times parsed from 'EEE, dd MMM yyyy HH:mm:ss Z' (null when they do not match)."""
    return _event_time(spark, root, "envelope")


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Both cleaned feeds concatenated, duplicates kept: the posts table, without writing it."""
    flat, env = feed_lines(spark, root)
    return fd.clean_posts(flat, env)


def parse_flat_feed(spark: SparkSession, root: str) -> DataFrame:
    """Admitted flat-feed lines with their raw time string and text."""
    return fd.parse_feed(feed_lines(spark, root)[0], fd.FLAT)


def parse_envelope_feed(spark: SparkSession, root: str) -> DataFrame:
    """Admitted envelope-feed lines with the nested time string and text lifted out."""
    return fd.parse_feed(feed_lines(spark, root)[1], fd.ENVELOPE)


def ingest_feeds(
    spark: SparkSession,
    flat_path: str | None,
    envelope_path: str | None,
    out_dir: str,
    fmt: str = "parquet",
    flat_prefix: str | None = fd.FLAT_PREFIX,
) -> tuple[str, str]:
    """Read both feeds (either may be missing), write posts and quarantine tables under ``out_dir``."""
    flat = fd.read_feed_lines(spark, flat_path, fmt)
    env = fd.read_feed_lines(spark, envelope_path, fmt)
    return fd.write_feed_tables(fd.classify_feeds(flat, env, flat_prefix), out_dir)


def clean_feed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Both raw feeds as one posts table, written once and read back."""
    return _written_lines(spark, root).where("outcome = 'post'").select(*fd.POST_COLUMNS)


def _written_lines(spark: SparkSession, root: str) -> DataFrame:
    """All feed lines in a new table with posts and rejected lines; empty if both feeds are missing."""
    out = fresh_folder(spark, "feed-lines")
    ingest_feeds(spark, table_path(root, "flat_lines"), table_path(root, "envelope_lines"), out)
    return spark.read.schema(f"{fd.CLASSIFIED_SCHEMA}, outcome STRING").parquet(out)


def incremental_feed_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the listed feed files in landing order with a commit log; returns committed posts."""
    from topicflow.streaming.feeds import incremental_ingest

    flat, env = feed_lines(spark, root)
    manifest = read_table(spark, root, "feed_files", ["file_name", "landed_at"])
    return incremental_ingest(spark, manifest, flat, env, out_dir or fresh_folder(spark, "incremental-ingest"))


def quarantine_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line that yields no post, with the first failing test as its reason.

    The lines are written to a quarantine table, from which they are read back.
    """
    return fd.rejected_of(_written_lines(spark, root).where("outcome = 'rejected'"))


def scan_optional_feed(
    spark: SparkSession, root: str, flat_path: str | None = None, envelope_path: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Posts from whichever feed locations exist; missing ones read as empty feeds."""
    flat = fd.read_feed_lines(spark, flat_path or table_path(root, "flat_lines"), fmt)
    env = fd.read_feed_lines(spark, envelope_path or table_path(root, "envelope_lines"), fmt)
    return fd.clean_posts(flat, env)


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines, posts, rejections by reason and posts whose time did not parse."""
    return fd.quality_of_files(read_table(spark, root, "feed_files"), fd.quality_counts(classified_lines(spark, root)))


def repeated_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines delivered more than once within a feed, keyed by the SHA-256 of the value.

    Grouping on the fixed-width digest instead of the raw value keeps the shuffle key small.
    """
    flat, env = feed_lines(spark, root)
    lines = flat.select(F.lit("flat").alias("feed"), "*").unionByName(env.select(F.lit("envelope").alias("feed"), "*"))
    return (
        lines.select("feed", F.sha2("value", 256).alias("value_sha256"), "file_name", "line_no")
        .groupBy("feed", "value_sha256")
        .agg(F.min(F.struct("file_name", "line_no")).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("feed", "value_sha256", "first.file_name", "first.line_no", "copies")
        .withColumnsRenamed({"file_name": "first_file_name", "line_no": "first_line_no"})
    )


def late_feed_posts(spark: SparkSession, root: str, threshold_s: int = 7200) -> DataFrame:
    """Feed posts whose file landed more than ``threshold_s`` seconds after the post time."""
    posts = fd.posts_of(classified_lines(spark, root)).where(F.col("created_at").isNotNull())
    files = read_table(spark, root, "feed_files", ["file_name", "landed_at"])
    lateness = F.floor((F.unix_micros("landed_at") - F.unix_micros("created_at")) / 1_000_000).cast("bigint")
    return (
        posts.join(files, "file_name")
        .select("file_name", "line_no", "created_at", "landed_at", lateness.alias("lateness_s"))
        .where(F.col("lateness_s") > threshold_s)
    )


def unparsed_feed_times(spark: SparkSession, root: str) -> DataFrame:
    """Kept posts whose time text did not parse, with the raw text, to spot new formats."""
    c = classified_lines(spark, root)
    return c.where(F.col("reason").isNull() & F.col("created_at").isNull()).select(
        "feed", "file_name", "line_no", "raw_created_at"
    )


def feed_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Each author seen in the feeds: post lines, latest post time and the handle used then."""
    c = classified_lines(spark, root)
    posts = c.where(F.col("reason").isNull() & F.col("created_at").isNotNull() & F.col("user_id").isNotNull())
    return posts.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.max("created_at").alias("last_seen"),
        F.max_by("screen_name", F.struct("created_at", "file_name", "line_no")).alias("screen_name"),
    )


def feed_archive_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, how many post ids are already in the archive and how many are new."""
    posts = fd.posts_of(classified_lines(spark, root)).where(F.col("post_id").isNotNull())
    archived_ids = read_table(spark, root, "post_log", ["post_id"]).distinct().withColumn("archived", F.lit(True))
    per_id = posts.groupBy("feed", "post_id").agg(F.count(F.lit(1)).alias("rows"))
    flagged = per_id.join(archived_ids, "post_id", "left")
    per_feed = flagged.groupBy("feed").agg(
        F.sum("rows").alias("posts"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.count_if(F.col("archived").isNotNull()).alias("archived"),
    )
    names = spark.createDataFrame([("flat",), ("envelope",)], "feed STRING")
    out = names.join(per_feed, "feed", "left").select(
        "feed", *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k) for k in ("posts", "distinct_ids", "archived")]
    )
    return out.withColumn("new_ids", F.col("distinct_ids") - F.col("archived"))


# ---------------------------------------------------------------- expected results as DuckDB SQL
# Parsing is restated with DuckDB's JSON and strptime functions, independently of Spark.

def _classified_sql() -> str:
    flat_ok = "starts_with(value, '{\"coordinates\":')"
    env_twitter = "contains(value, '\"type\":\"twitter\"')"
    env_repost = "contains(value, '\"retweet\":{')"

    def parsed(feed: str, pre: str, base: str, layout_sql: str) -> str:
        j = "CASE WHEN json_valid(value) THEN value END"
        ca = f"json_extract_string({j}, '{base}.created_at')"
        tx = f"json_extract_string({j}, '{base}.text')"
        pid = f"TRY_CAST(json_extract_string({j}, '{base}.id') AS BIGINT)"
        uid = f"TRY_CAST(json_extract_string({j}, '{base}.user.id') AS BIGINT)"
        sn = f"json_extract_string({j}, '{base}.user.screen_name')"
        return (
            f"SELECT '{feed}' AS feed, file_name, line_no, value, pre, "
            f"CASE WHEN pre IS NULL THEN {ca} END AS raw_created_at, CASE WHEN pre IS NULL THEN {tx} END AS text, "
            f"CASE WHEN pre IS NULL THEN {pid} END AS post_id, CASE WHEN pre IS NULL THEN {uid} END AS user_id, "
            f"CASE WHEN pre IS NULL THEN {sn} END AS screen_name FROM (SELECT *, {pre} AS pre FROM {feed}_lines)"
        )

    flat = parsed("flat", f"CASE WHEN NOT {flat_ok} THEN 'prefix' END", "$", "")
    env = parsed(
        "envelope",
        f"CASE WHEN NOT {env_twitter} THEN 'not_twitter' WHEN {env_repost} THEN 'repost' END",
        "$.twitter",
        "",
    )
    flat_time = (
        "CASE WHEN regexp_matches(raw_created_at, '^[A-Za-z]{3} ') THEN "
        "try_strptime(substr(raw_created_at, 5), '%b %d %H:%M:%S %z %Y') END"
    )
    env_time = (
        "CASE WHEN regexp_matches(raw_created_at, '^[A-Za-z]{3}, ') THEN "
        "try_strptime(substr(raw_created_at, 6), '%d %b %Y %H:%M:%S %z') END"
    )
    body = []
    for q, t in ((flat, flat_time), (env, env_time)):
        body.append(
            f"SELECT feed, file_name, line_no, value, raw_created_at, text, post_id, user_id, screen_name, "
            f"COALESCE(pre, CASE WHEN raw_created_at IS NULL OR raw_created_at = '' OR text IS NULL OR text = '' "
            f"THEN 'missing_field' END) AS reason, ({t} AT TIME ZONE 'UTC') AS created_at FROM ({q})"
        )
    return " UNION ALL ".join(body)


CLASSIFIED_FEED_LINES_SQL = _classified_sql()
FEED_POSTS_SQL = (
    f"SELECT feed, file_name, line_no, post_id, created_at, text FROM ({CLASSIFIED_FEED_LINES_SQL}) WHERE reason IS NULL"
)
FLAT_FEED_FIELDS_SQL = (
    f"SELECT file_name, line_no, raw_created_at AS created_at, text FROM ({CLASSIFIED_FEED_LINES_SQL}) "
    "WHERE reason IS NULL AND feed = 'flat'"
)
ENVELOPE_FEED_FIELDS_SQL = FLAT_FEED_FIELDS_SQL.replace("feed = 'flat'", "feed = 'envelope'")
REJECTED_FEED_LINES_SQL = (
    f"SELECT feed, file_name, line_no, reason, value FROM ({CLASSIFIED_FEED_LINES_SQL}) WHERE reason IS NOT NULL"
)
FEED_FILE_QUALITY_SQL = (
    "SELECT f.file_name, f.feed, f.landed_at AT TIME ZONE 'UTC' AS landed_at, "
    "count(c.line_no) AS lines, count_if(c.reason IS NULL AND c.line_no IS NOT NULL) AS posts, "
    "count_if(c.reason IS NOT NULL) AS rejected, count_if(c.reason IS NULL AND c.line_no IS NOT NULL AND c.created_at IS NULL) AS null_times, "
    "count_if(c.reason = 'prefix') AS prefix, count_if(c.reason = 'not_twitter') AS not_twitter, "
    "count_if(c.reason = 'repost') AS repost, count_if(c.reason = 'missing_field') AS missing_field "
    f"FROM feed_files f LEFT JOIN ({CLASSIFIED_FEED_LINES_SQL}) c ON c.file_name = f.file_name GROUP BY ALL"
)
REPEATED_FEED_LINES_SQL = (
    "SELECT feed, sha256(value) AS value_sha256, arg_min(file_name, (file_name, line_no)) AS first_file_name, "
    "arg_min(line_no, (file_name, line_no)) AS first_line_no, count(*) AS copies FROM ("
    "SELECT 'flat' AS feed, * FROM flat_lines UNION ALL SELECT 'envelope' AS feed, * FROM envelope_lines) "
    "GROUP BY feed, value HAVING count(*) >= 2"
)
LATE_FEED_POSTS_SQL = (
    "SELECT c.file_name, c.line_no, c.created_at, f.landed_at AT TIME ZONE 'UTC' AS landed_at, "
    "CAST(floor(epoch_us(f.landed_at AT TIME ZONE 'UTC') / 1e6 - epoch_us(c.created_at) / 1e6) AS BIGINT) AS lateness_s "
    f"FROM ({FEED_POSTS_SQL}) c JOIN feed_files f USING (file_name) WHERE c.created_at IS NOT NULL "
    "AND floor(epoch_us(f.landed_at AT TIME ZONE 'UTC') / 1e6 - epoch_us(c.created_at) / 1e6) > 7200"
)
UNPARSED_FEED_TIMES_SQL = (
    f"SELECT feed, file_name, line_no, raw_created_at FROM ({CLASSIFIED_FEED_LINES_SQL}) "
    "WHERE reason IS NULL AND created_at IS NULL"
)
FEED_AUTHORS_SQL = (
    "SELECT user_id, count(*) AS posts, max(created_at) AS last_seen, "
    "arg_max(screen_name, (created_at, file_name, line_no)) AS screen_name "
    f"FROM ({CLASSIFIED_FEED_LINES_SQL}) WHERE reason IS NULL AND created_at IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id"
)
FEED_ARCHIVE_OVERLAP_SQL = (
    "WITH p AS (SELECT feed, post_id FROM (" + FEED_POSTS_SQL + ") WHERE post_id IS NOT NULL), "
    "a AS (SELECT DISTINCT post_id FROM post_log), "
    "s AS (SELECT feed, count(*) AS posts, count(DISTINCT post_id) AS distinct_ids, "
    "count(DISTINCT CASE WHEN post_id IN (SELECT post_id FROM a) THEN post_id END) AS archived FROM p GROUP BY feed) "
    "SELECT n.feed, COALESCE(posts, 0) AS posts, COALESCE(distinct_ids, 0) AS distinct_ids, COALESCE(archived, 0) AS archived, "
    "COALESCE(distinct_ids, 0) - COALESCE(archived, 0) AS new_ids FROM (VALUES ('flat'), ('envelope')) n(feed) LEFT JOIN s USING (feed)"
)
FLAT_PREFIX_LINES_SQL = "SELECT file_name, line_no, value FROM flat_lines WHERE starts_with(value, '{\"coordinates\":')"
TWITTER_TYPE_LINES_SQL = "SELECT file_name, line_no, value FROM envelope_lines WHERE contains(value, '\"type\":\"twitter\"')"
NON_REPOST_LINES_SQL = "SELECT file_name, line_no, value FROM envelope_lines WHERE NOT contains(value, '\"retweet\":{')"
REQUIRED_FIELDS_SQL = (
    f"SELECT feed, file_name, line_no, raw_created_at, text FROM ({CLASSIFIED_FEED_LINES_SQL}) WHERE reason IS NULL"
)
FLAT_EVENT_TIMES_SQL = (
    f"SELECT file_name, line_no, raw_created_at, created_at FROM ({CLASSIFIED_FEED_LINES_SQL}) WHERE reason IS NULL AND feed = 'flat'"
)
ENVELOPE_EVENT_TIMES_SQL = FLAT_EVENT_TIMES_SQL.replace("feed = 'flat'", "feed = 'envelope'")
