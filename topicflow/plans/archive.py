"""Keeping tables current: deduplicated archive, current profiles, profile history,
day-partitioned topic counts and merging feed posts into the archive.

Reductions to "one row per key" use ``max_by`` in a grouped aggregate rather than a
window: it is combined map-side, so a key that holds a large share of the rows is reduced
before the shuffle instead of being sorted whole in one task. Table writes are idempotent:
writing the same input again yields the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.operators.daily import daily_topic_counts
from topicflow.operators.topics import extract_topics
from topicflow.plans.feeds import CLASSIFIED_FEED_LINES_SQL
from topicflow.plans.sqltext import topic_rows_sql, utc, utc_day
from topicflow.sources import feeds as fd
from topicflow.sources.tables import read_table, table_path
from topicflow.workspace import fresh_folder, materialize


def latest_per_key(df: DataFrame, key: str, order: str | F.Column) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``, all columns unchanged."""
    cols = df.columns
    best = F.max_by(F.struct(*cols), order)
    return df.groupBy(key).agg(best.alias("_r")).select(*[F.col("_r")[c].alias(c) for c in cols])


def dedupe_posts(posts: DataFrame) -> DataFrame:
    """The archive reduced to its latest delivery per post_id (idempotent)."""
    return latest_per_key(posts, "post_id", "ingested_at")


def current_profiles(versions: DataFrame) -> DataFrame:
    """Account versions reduced to the newest per user_id (idempotent, order-free merge)."""
    return latest_per_key(versions, "user_id", "updated_at")


def profile_history(versions: DataFrame) -> DataFrame:
    """Validity intervals per account version: valid_from, valid_to (null when current).

    Identical versions collapse first; the window then sees one row per version of an
    account, which is bounded by how often a profile changes, not by post volume.
    """
    v = versions.select("user_id", "updated_at", "screen_name", "location", "followers_count").dropDuplicates(
        ["user_id", "updated_at"]
    )
    nxt = F.lead("updated_at").over(Window.partitionBy("user_id").orderBy("updated_at"))
    return v.select(
        "user_id",
        F.col("updated_at").alias("valid_from"),
        nxt.alias("valid_to"),
        "screen_name",
        "location",
        "followers_count",
    ).select(
        "user_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "screen_name", "location", "followers_count",
    )


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def merge_latest(spark: SparkSession, table: str | None, changes: DataFrame, key: str, order: str, out: str) -> str:
    """Apply change rows to a keyed table by the latest-wins rule, writing the result to ``out``.

    Because latest-wins is associative, merging changes into the previous result equals
    recomputing from all rows, and re-applying the same changes changes nothing.
    """
    rows = changes if table is None else spark.read.parquet(table).unionByName(changes)
    return write_table(latest_per_key(rows, key, order), out)


# ---------------------------------------------------------------- jobs


def dedupe_post_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per post: its latest delivery, written as a table and read back."""
    out = write_table(dedupe_posts(read_table(spark, root, "post_log")), fresh_folder(spark, "post-log-dedup"))
    return spark.read.parquet(out)


def latest_account_profiles(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Current profile per account, merged into a keyed table and read back.

    ``table`` is the path of an earlier result. It stays as it is; the merged one is new.
    """
    out = merge_latest(spark, table, read_table(spark, root, "accounts"), "user_id", "updated_at", fresh_folder(spark, "profiles"))
    return spark.read.parquet(out)


def account_profile_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Profile versions as validity intervals, written as a history table and read back.

    ``table`` is the path of an earlier result, whose versions are kept in the new one.
    """
    columns = ["user_id", "updated_at", "screen_name", "location", "followers_count"]
    versions = read_table(spark, root, "accounts", columns)
    if table:
        versions = versions.unionByName(spark.read.parquet(table).withColumnRenamed("valid_from", "updated_at").select(*columns))
    out = write_table(profile_history(versions), fresh_folder(spark, "profile-history"))
    return spark.read.parquet(out)


def build_daily_topic_counts(posts: DataFrame, path: str, days: Sequence | None = None) -> str:
    """Write (day, topic, count) partitioned by day; with ``days`` only those partitions are replaced.

    Dynamic partition overwrite replaces exactly the day partitions present in the rebuilt
    rows, so every other day's files stay untouched. The partition of a chosen day that has no
    topics any more is overwritten with an empty one.
    """
    # Rebalancing on day lets adaptive execution write few, evenly sized files per day
    # (splitting a heavy day, merging light ones) instead of one file per task and day.
    if days is None:
        counts = daily_topic_counts(extract_topics(posts.select("created_at", "text")))
        return write_table(counts.hint("rebalance", "day"), path, ["day"])
    if not days:
        return path
    first, last = (F.lit(f"{day} 00:00:00+00:00").cast("timestamp") for day in (min(map(str, days)), max(map(str, days))))
    # The range reaches the scan, so that other days' texts are not read.
    posts = posts.where((F.col("created_at") >= first) & (F.col("created_at") < last + F.expr("interval 24 hours")))
    wanted = sorted(set(map(str, days)))
    counts = materialize(daily_topic_counts(extract_topics(posts.select("created_at", "text"))).where(F.col("day").cast("string").isin(wanted)))
    counts.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    found = {str(r.day) for r in counts.select("day").distinct().collect()}
    for day in wanted:
        if day not in found:
            counts.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={day}")
    return path


def materialize_daily_topic_counts(spark: SparkSession, root: str) -> DataFrame:
    """Day-partitioned topic counts built in full and read back."""
    path = build_daily_topic_counts(read_table(spark, root, "post_log"), fresh_folder(spark, "daily-topic-counts"))
    return spark.read.parquet(path).select("day", "topic", "count")


def archive_versions(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows as versions of posts, with their tie-break keys."""
    return read_table(spark, root, "post_log", ["post_id", "created_at", "text", "user_id", "ingested_at"]).select(
        "post_id", "created_at", "text", "user_id", F.col("ingested_at").alias("version_at"),
        F.lit("archive").alias("origin"), F.lit(1).alias("is_archive"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
    )


def feed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Feed posts as versions of posts, with their tie-break keys."""
    flat = fd.read_feed_lines(spark, table_path(root, "flat_lines"))
    env = fd.read_feed_lines(spark, table_path(root, "envelope_lines"))
    posts = fd.classify_feeds(flat, env).where(F.col("reason").isNull() & F.col("post_id").isNotNull())
    files = read_table(spark, root, "feed_files", ["file_name", "landed_at"])
    return posts.join(files, "file_name").select(
        "post_id", "created_at", "text", "user_id", F.col("landed_at").alias("version_at"),
        F.col("feed").alias("origin"), F.lit(0).alias("is_archive"), "file_name", "line_no",
    )


def upsert_posts(candidates: DataFrame) -> DataFrame:
    """Latest version per post_id; ties go to the archive, then later file, then later line."""
    order = F.struct("version_at", "is_archive", "file_name", "line_no")
    best = F.max_by(F.struct("created_at", "text", "user_id", "version_at", "origin", "is_archive", "file_name", "line_no"), order)
    return candidates.groupBy("post_id").agg(best.alias("b")).select("post_id", "b.*")


def merge_feed_posts(spark: SparkSession, root: str, table: str | None = None) -> str:
    """Merge feed posts by post_id into the merged table at ``table``, or into the archive.

    Returns the path of the new table. It keeps the tie-break keys, so that merging in steps
    gives the same as merging at once, and merging the same feeds again changes nothing.
    """
    base = spark.read.parquet(table) if table else archive_versions(spark, root)
    return write_table(upsert_posts(base.unionByName(feed_versions(spark, root))), fresh_folder(spark, "archive-merged"))


def upsert_feed_posts_into_archive(spark: SparkSession, root: str) -> DataFrame:
    """Merge feed posts into the archive by post_id, written as a table and read back."""
    return spark.read.parquet(merge_feed_posts(spark, root)).select("post_id", "created_at", "text", "user_id", "version_at", "origin")


# ---------------------------------------------------------------- expected results as DuckDB SQL

_PL_COLS = (
    f"post_id, {utc('created_at')} AS created_at, {utc('ingested_at')} AS ingested_at, user_id, lang, text, hashtags, "
    "mention_ids, urls, repost_of, reply_to, source, place, feed"
)
DEDUPED_POST_LOG_SQL = (
    f"SELECT {_PL_COLS} FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY ingested_at DESC) AS rn FROM post_log) WHERE rn = 1"
)
CURRENT_PROFILES_SQL = (
    "SELECT user_id, screen_name, display_name, lang, location, time_zone, followers_count, "
    f"{utc('created_at')} AS created_at, {utc('updated_at')} AS updated_at, is_bot FROM "
    "(SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM accounts) WHERE rn = 1"
)
PROFILE_HISTORY_SQL = (
    f"SELECT user_id, {utc('updated_at')} AS valid_from, {utc('lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at)')} AS valid_to, "
    "lead(updated_at) OVER (PARTITION BY user_id ORDER BY updated_at) IS NULL AS is_current, screen_name, location, followers_count "
    "FROM (SELECT DISTINCT ON (user_id, updated_at) * FROM accounts)"
)
DAILY_TOPIC_COUNTS_SQL = (
    f"SELECT day, topic, count(*) AS count FROM ({topic_rows_sql(utc_day('p.created_at') + ' AS day', where='p.created_at IS NOT NULL')}) GROUP BY ALL"
)

_CANDIDATES = (
    f"SELECT post_id, {utc('created_at')} AS created_at, text, user_id, {utc('ingested_at')} AS version_at, 'archive' AS origin, "
    "1 AS is_archive, NULL::VARCHAR AS file_name, NULL::BIGINT AS line_no FROM post_log UNION ALL "
    f"SELECT p.post_id, p.created_at, p.text, p.user_id, {utc('f.landed_at')}, p.feed, 0, p.file_name, p.line_no "
    f"FROM ({CLASSIFIED_FEED_LINES_SQL}) p JOIN feed_files f USING (file_name) WHERE p.reason IS NULL AND p.post_id IS NOT NULL"
)
ARCHIVE_UPSERT_SQL = (
    "SELECT post_id, created_at, text, user_id, version_at, origin FROM (SELECT *, row_number() OVER (PARTITION BY post_id "
    "ORDER BY version_at DESC, is_archive DESC, file_name DESC NULLS LAST, line_no DESC NULLS LAST) AS rn "
    f"FROM ({_CANDIDATES})) WHERE rn = 1"
)
