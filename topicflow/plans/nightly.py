"""Upkeep from newly landed feed files: the full archive, and a report that follows the feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.time import utc_date
from topicflow.operators.daily import by_desc, daily_topic_counts
from topicflow.operators.ranking import nest_ranked, top_n
from topicflow.operators.topics import extract_topics
from topicflow.plans.feeds import CLASSIFIED_FEED_LINES_SQL, feed_lines
from topicflow.plans.report import REPORT_SCHEMA
from topicflow.plans.sqltext import topic_rows_sql, utc
from topicflow.sources import feeds as fd
from topicflow.sources.tables import read_table, table_path
from topicflow.workspace import fresh_folder

# ---------------------------------------------------------------- archive

ARCHIVE_COLUMNS = ["post_id", "created_at", "ingested_at", "user_id", "lang", "text", "hashtags", "mention_ids", "urls", "repost_of", "reply_to", "source", "place", "feed"]

_FLAT_RECORD = (
    "created_at STRING, text STRING, id STRING, user STRUCT<id: STRING, screen_name: STRING, lang: STRING>, source STRING, "
    "in_reply_to_status_id STRING, retweeted_status STRUCT<id: STRING>, place STRUCT<country_code: STRING, name: STRING>, "
    "entities STRUCT<hashtags: ARRAY<STRUCT<text: STRING>>, user_mentions: ARRAY<STRUCT<id: STRING>>, urls: ARRAY<STRUCT<url: STRING>>>"
)
_ENVELOPE_RECORD = (
    "language STRUCT<tag: STRING>, twitter STRUCT<created_at: STRING, text: STRING, id: STRING, "
    "user: STRUCT<id: STRING, screen_name: STRING>, links: ARRAY<STRING>, source: STRING>"
)
_FLAT_DETAILS = {
    "lang": "user.lang",
    "hashtags": "entities.hashtags.text",
    "mention_ids": "transform(entities.user_mentions.id, x -> try_cast(x as bigint))",
    "urls": "entities.urls.url",
    "repost_of": "try_cast(retweeted_status.id as bigint)",
    "reply_to": "try_cast(in_reply_to_status_id as bigint)",
    "source": "source",
    "place": "place",
}
_ENVELOPE_DETAILS = {
    "lang": "language.tag",
    "hashtags": "cast(null as array<string>)",
    "mention_ids": "cast(null as array<bigint>)",
    "urls": "twitter.links",
    "repost_of": "cast(null as bigint)",
    "reply_to": "cast(null as bigint)",
    "source": "twitter.source",
    "place": "cast(null as struct<country_code: string, name: string>)",
}


def build_archive(flat: DataFrame, envelope: DataFrame, manifest: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write the posts of all listed files as an archive under ``out_dir``.

    The archive is the table ``post_log`` of that folder, so every archive job runs on it; it also
    says which line each row is from. Posts without an id or author are of no use to these jobs and
    go to the table ``posts_without_ids``. Returns both locations.
    """
    flat = fd.classify_feed_lines(flat, replace(fd.FLAT, parse_schema=_FLAT_RECORD), _FLAT_DETAILS)
    envelope = fd.classify_feed_lines(envelope, replace(fd.ENVELOPE, parse_schema=_ENVELOPE_RECORD), _ENVELOPE_DETAILS)
    files = manifest.select("file_name", F.col("landed_at").alias("ingested_at"))
    posts = flat.unionByName(envelope).where("reason is null").join(files, "file_name").select(*ARCHIVE_COLUMNS, "file_name", "line_no")
    archive, without_ids = table_path(out_dir, "post_log"), table_path(out_dir, "posts_without_ids")
    posts.where("post_id is not null and user_id is not null").write.parquet(archive)
    posts.where("post_id is null or user_id is null").write.parquet(without_ids)
    return archive, without_ids


def archive_from_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The post archive built from both raw feeds, read back."""
    archive, _ = build_archive(*feed_lines(spark, root), read_table(spark, root, "feed_files"), fresh_folder(spark, "archive-from-feeds"))
    return spark.read.parquet(archive)


# ---------------------------------------------------------------- report

# A folder holds ``counts`` (what each run added to each day's topics), ``report`` (the days that
# each run published) and ``runs`` (the runs that are complete). A run that was stopped is not among
# these; it is done again and replaces what it had written.


def _read(spark: SparkSession, path: str, schema: str, fmt: str) -> DataFrame:
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def published_days(spark: SparkSession, folder: str) -> DataFrame:
    """What each run published: run_day, and the report's start, end and topics."""
    return _read(spark, f"{folder}/report", f"{REPORT_SCHEMA}, run_day DATE", "json")


def current_report(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of each day of the report, newest first."""
    latest = F.max_by(F.struct("end", "topics"), "run_day").alias("latest")
    return published_days(spark, folder).groupBy("start").agg(latest).select("start", "latest.*").orderBy(F.desc("start"))


def take_in_files(flat: DataFrame, envelope: DataFrame, files: Sequence[str], folder: str, run_day: date, n: int = 5) -> None:
    """Add the posts of ``files`` to the report in ``folder``, as the run of ``run_day``.

    Only these files' lines are read. Days whose top ``n`` topics or counts change are published
    again. Runs go in order of their days; repeating the latest one changes nothing.
    """
    spark = flat.sparkSession
    listed = F.col("file_name").isin(list(files))
    posts = fd.clean_posts(flat.where(listed), envelope.where(listed))
    added = f"{folder}/counts/run_day={run_day}"
    daily_topic_counts(extract_topics(posts.select("created_at", "text"))).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(added)

    counts = _read(spark, f"{folder}/counts", "topic STRING, count BIGINT, run_day DATE, day DATE", "parquet").where(F.col("run_day") <= F.lit(run_day))
    touched = counts.where(F.col("run_day") == F.lit(run_day)).select("day").distinct()
    totals = counts.join(touched, "day", "left_semi").groupBy("day", "topic").agg(F.sum("count").alias("count"))
    ranked = nest_ranked(top_n(totals, ["day"], by_desc("count", "topic"), n), ["day"], ["topic", "count"])
    midnight = lambda day: F.concat(day.cast("string"), F.lit(" 00:00:00"))
    new = ranked.select(midnight(F.col("day")).alias("start"), midnight(F.date_add("day", 1)).alias("end"), "topics")
    before = published_days(spark, folder).where(F.col("run_day") < F.lit(run_day)).groupBy("start").agg(F.max_by("topics", "run_day").alias("before"))
    changed = new.join(before, "start", "left").where(~F.col("topics").eqNullSafe(F.col("before"))).drop("before")
    changed.write.mode("overwrite").json(f"{folder}/report/run_day={run_day}")


def refresh_report(flat: DataFrame, envelope: DataFrame, manifest: DataFrame, folder: str, n: int = 5) -> DataFrame:
    """Bring the report in ``folder`` up to date, with one run for each UTC date on which files landed.

    A date is taken in once, so run this when the date is over. Returns what each run published.
    """
    spark = flat.sparkSession
    done = _read(spark, f"{folder}/runs", "run_day DATE", "json").distinct()
    files = manifest.select(utc_date("landed_at").alias("run_day"), "file_name").join(done, "run_day", "left_anti")
    # File names of a date are listed here, as Spark itself lists the files of a folder.
    for (run_day,) in files.select("run_day").distinct().orderBy("run_day").collect():
        names = [r.file_name for r in files.where(F.col("run_day") == F.lit(run_day)).select("file_name").collect()]
        take_in_files(flat, envelope, names, folder, run_day, n)
        spark.createDataFrame([(run_day,)], "run_day DATE").write.mode("append").json(f"{folder}/runs")
    return published_days(spark, folder)


def refresh_trending_report(spark: SparkSession, root: str) -> DataFrame:
    """The nightly runs over all landed files: the days that each run published."""
    published = refresh_report(*feed_lines(spark, root), read_table(spark, root, "feed_files"), fresh_folder(spark, "nightly-report"))
    return published.select("run_day", F.to_date("start").alias("day"), "topics")


# ---------------------------------------------------------------- expected results as DuckDB SQL


def _archive_sql() -> str:
    each = lambda path: f"CASE WHEN json_type(value, '{path}') = 'ARRAY' THEN json_extract_string(value, '{path}[*]%s') END"
    number = lambda path: f"CAST(json_extract_string(value, '{path}') AS BIGINT)"
    text = lambda path: f"json_extract_string(value, '{path}')"
    place = f"CASE WHEN json_type(value, '$.place') = 'OBJECT' THEN struct_pack(country_code := {text('$.place.country_code')}, name := {text('$.place.name')}) END"
    head = f"SELECT post_id, c.created_at, {utc('landed_at')} AS ingested_at, user_id"
    tail = f"FROM ({CLASSIFIED_FEED_LINES_SQL}) c JOIN feed_files f USING (file_name) WHERE reason IS NULL AND post_id IS NOT NULL AND user_id IS NOT NULL AND c.feed"
    flat = (
        f"{head}, {text('$.user.lang')} AS lang, text, {each('$.entities.hashtags') % '.text'} AS hashtags, "
        f"CAST({each('$.entities.user_mentions') % '.id'} AS BIGINT[]) AS mention_ids, {each('$.entities.urls') % '.url'} AS urls, "
        f"{number('$.retweeted_status.id')} AS repost_of, {number('$.in_reply_to_status_id')} AS reply_to, {text('$.source')} AS source, "
        f"{place} AS place, c.feed, file_name, line_no {tail} = 'flat'"
    )
    envelope = f"{head}, {text('$.language.tag')}, text, NULL, NULL, {each('$.twitter.links') % ''}, NULL, NULL, {text('$.twitter.source')}, NULL, c.feed, file_name, line_no {tail} = 'envelope'"
    return f"{flat} UNION ALL {envelope}"


ARCHIVE_FROM_FEEDS_SQL = _archive_sql()
_LANDED_POSTS = (
    f"(SELECT text, created_at::DATE AS day, {utc('landed_at')}::DATE AS landed FROM ({CLASSIFIED_FEED_LINES_SQL}) "
    "JOIN feed_files USING (file_name) WHERE reason IS NULL AND created_at IS NOT NULL)"
)
NIGHTLY_REPORT_CHANGES_SQL = (
    f"WITH t AS ({topic_rows_sql('landed, day', table=_LANDED_POSTS)}), runs AS (SELECT DISTINCT {utc('landed_at')}::DATE AS run_day FROM feed_files), "
    "c AS (SELECT run_day, day, topic, count(*) AS count FROM runs JOIN t ON landed <= run_day GROUP BY ALL), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY run_day, day ORDER BY count DESC, topic) AS rank FROM c), "
    "l AS (SELECT run_day, day, list(struct_pack(topic := topic, count := count) ORDER BY rank) AS topics FROM r WHERE rank <= 5 GROUP BY ALL) "
    "SELECT run_day, day, topics FROM (SELECT *, lag(topics) OVER (PARTITION BY day ORDER BY run_day) AS before FROM l) WHERE topics IS DISTINCT FROM before"
)
