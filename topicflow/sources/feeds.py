"""Raw JSON-lines feeds: screening, parsing, rejection reasons and the posts table.

Two feed shapes are supported. The *flat* feed carries a post's fields at the top level and
is admitted only when a line starts with ``{"coordinates":``, unless that test is turned off. The *envelope* feed nests the
post under ``twitter`` and is admitted when the line contains ``"type":"twitter"`` and no
``"retweet":{`` marker. Both tests are raw byte-substring tests, applied before any JSON
parsing so rejected lines are never parsed.

Admitted lines are parsed once with a declared schema (no inference pass), then dropped if
the time or the text is null or empty. Unparseable times become null but the post stays.
:func:`classify_feed_lines` gives every line either post fields or a rejection reason, so
posts and quarantine come from the same single parse.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.time import ENVELOPE_TIME_FORMAT, FLAT_TIME_FORMAT, parse_feed_time

log = logging.getLogger(__name__)

LINE_SCHEMA = "file_name STRING, line_no BIGINT, value STRING"

# Raw markers tested on each line, exactly as written (case and spacing matter).
FLAT_PREFIX = '{"coordinates":'
TWITTER_TYPE = '"type":"twitter"'
REPOST_MARK = '"retweet":{'

# Rejection reasons, in the order the tests are applied.
PREFIX, NOT_TWITTER, REPOST, MISSING_FIELD = "prefix", "not_twitter", "repost", "missing_field"
REASONS = (PREFIX, NOT_TWITTER, REPOST, MISSING_FIELD)

_POST_FIELDS = "created_at STRING, text STRING, id STRING, user STRUCT<id: STRING, screen_name: STRING>"


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is screened and where its post fields live."""

    name: str
    parse_schema: str
    record_field: str | None
    time_layout: str
    prefix: str | None = None

    def screen(self, value: Column) -> Column:
        """Rejection reason decided on the raw line, or null when the line is admitted."""
        if self.name == "flat":
            return F.when(~value.startswith(self.prefix or ""), F.lit(PREFIX))
        return F.when(~value.contains(TWITTER_TYPE), F.lit(NOT_TWITTER)).when(
            value.contains(REPOST_MARK), F.lit(REPOST)
        )


FLAT = FeedSpec("flat", _POST_FIELDS, None, FLAT_TIME_FORMAT, FLAT_PREFIX)
ENVELOPE = FeedSpec(
    "envelope",
    "twitter STRUCT<created_at: STRING, text: STRING, id: STRING, user: STRUCT<id: STRING, screen_name: STRING>>",
    "twitter",
    ENVELOPE_TIME_FORMAT,
)
FEEDS = {"flat": FLAT, "envelope": ENVELOPE}

POST_COLUMNS = ["feed", "file_name", "line_no", "post_id", "created_at", "text"]
CLASSIFIED_SCHEMA = (
    "feed STRING, file_name STRING, line_no BIGINT, value STRING, reason STRING, raw_created_at STRING, "
    "post_id BIGINT, created_at TIMESTAMP, text STRING, user_id BIGINT, screen_name STRING"
)


def empty_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LINE_SCHEMA)


def read_feed_lines(spark: SparkSession, path: str | None, fmt: str = "parquet") -> DataFrame:
    """Read a feed's lines, or an empty feed when the location does not exist.

    ``parquet`` reads a table of (file_name, line_no, value); ``text`` reads all raw files below
    the location, plain or gzip, with one line per row, taking file_name from the file's path (line numbers are not recorded).
    Only a missing location is forgiven; every other read error propagates.
    """
    if path is None:
        log.warning("feed location not given; reading it as an empty feed")
        return empty_lines(spark)
    try:
        if fmt == "text":
            raw = spark.read.option("recursiveFileLookup", True).text(path)
            return raw.select(
                F.col("_metadata.file_path").alias("file_name"),
                F.lit(None).cast("bigint").alias("line_no"),
                F.col("value"),
            )
        return spark.read.parquet(path).select("file_name", "line_no", "value")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            log.warning("feed location %s does not exist; reading it as an empty feed", path)
            return empty_lines(spark)
        raise


def flat_feed(prefix: str | None) -> FeedSpec:
    """The flat feed whose lines must start with ``prefix``; with None, every line is parsed."""
    return replace(FLAT, prefix=prefix)


def whole_record(lines: DataFrame, schema: str, admitted: Column | None = None) -> DataFrame:
    """The columns of ``lines`` and the fields of the JSON record in ``value``.

    All fields are null where the line is not exactly one record, or isn't ``admitted``. A line is
    parsed as the first of two array elements; the second holds the line's hash. The parser stops
    where the array ends, so the hash is only found in its place if the record ends with the line.
    The parse runs once per line; its result is expanded in a separate projection.
    """
    record = f"struct<{schema}, _line: BIGINT>"
    pair = F.concat(F.lit("["), "value", F.lit(', {"_line":'), F.xxhash64("value"), F.lit("}]"))
    records = F.from_json(pair if admitted is None else F.when(admitted, pair), f"array<{record}>")
    whole = (F.size("_records") == 2) & (F.get("_records", F.lit(1))["_line"] == F.xxhash64("value"))
    one = F.when(whole, F.slice("_records", 1, 1)).otherwise(F.array(F.lit(None).cast(record)))
    return lines.withColumn("_records", records).select(*lines.columns, F.inline(one)).drop("_line")


def classify_feed_lines(lines: DataFrame, spec: FeedSpec, more: Mapping[str, str] | None = None) -> DataFrame:
    """Every line with either its post fields (reason null) or the first failing test.

    Only admitted lines are parsed, once each. ``more`` adds columns: SQL expressions, by name,
    over the fields that the feed's ``parse_schema`` declares.
    """
    screened = lines.select(
        F.lit(spec.name).alias("feed"), "file_name", "line_no", "value", spec.screen(F.col("value")).alias("_pre")
    )
    parsed = whole_record(screened, spec.parse_schema, F.col("_pre").isNull())
    rec = F.col(spec.record_field) if spec.record_field else None

    def field(name: str) -> Column:
        return rec[name] if rec is not None else F.col(name)

    raw_time, text = field("created_at"), field("text")
    missing = raw_time.isNull() | (raw_time == "") | text.isNull() | (text == "")
    reason = F.coalesce(F.col("_pre"), F.when(missing, F.lit(MISSING_FIELD)))
    return parsed.select(
        "feed",
        "file_name",
        "line_no",
        "value",
        reason.alias("reason"),
        raw_time.alias("raw_created_at"),
        field("id").try_cast("bigint").alias("post_id"),
        parse_feed_time(raw_time, spec.time_layout).alias("created_at"),
        text.alias("text"),
        field("user")["id"].try_cast("bigint").alias("user_id"),
        field("user")["screen_name"].alias("screen_name"),
        *[F.expr(sql).alias(name) for name, sql in (more or {}).items()],
    )


def classify_feeds(flat_lines: DataFrame, envelope_lines: DataFrame, flat_prefix: str | None = FLAT_PREFIX) -> DataFrame:
    """Both feeds classified and concatenated (duplicates kept).

    Flat lines must start with ``flat_prefix``; with None, every line is parsed.
    """
    flat = classify_feed_lines(flat_lines, flat_feed(flat_prefix))
    return flat.unionByName(classify_feed_lines(envelope_lines, ENVELOPE))


def posts_of(classified: DataFrame) -> DataFrame:
    """The admitted posts of classified lines, in the posts-table shape."""
    return classified.where(F.col("reason").isNull()).select(*POST_COLUMNS)


def rejected_of(classified: DataFrame) -> DataFrame:
    """The quarantined lines: feed, file_name, line_no, reason and the raw value unchanged."""
    return classified.where(F.col("reason").isNotNull()).select("feed", "file_name", "line_no", "reason", "value")


#: Counts that make up the health of a landed file.
QUALITY_COUNTS = ("lines", "posts", "rejected", "null_times", *REASONS)


def quality_counts(classified: DataFrame) -> DataFrame:
    """Per file: lines, posts, rejected lines in all and by reason, and posts whose time did not parse."""
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("posts"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason").isNull() & F.col("created_at").isNull()).alias("null_times"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS],
    )


def quality_of_files(manifest: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per listed file with its counts, zero where it has no lines."""
    files = manifest.select("file_name", "feed", "landed_at").join(counts, "file_name", "left")
    return files.select("file_name", "feed", "landed_at", *[F.coalesce(F.col(k), F.lit(0)).alias(k) for k in QUALITY_COUNTS])


def parse_feed(lines: DataFrame, spec: FeedSpec) -> DataFrame:
    """Surviving lines of one feed with the raw time string and the text."""
    c = classify_feed_lines(lines, spec)
    return c.where(F.col("reason").isNull()).select(
        "file_name", "line_no", F.col("raw_created_at").alias("created_at"), "text"
    )


def clean_posts(flat_lines: DataFrame, envelope_lines: DataFrame, flat_prefix: str | None = FLAT_PREFIX) -> DataFrame:
    """One posts table from both raw feeds: feed, file_name, line_no, post_id, created_at, text."""
    return posts_of(classify_feeds(flat_lines, envelope_lines, flat_prefix))


def write_feed_tables(classified: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write posts and quarantined lines from one pass over the classified lines.

    The lines are written once as a table partitioned by outcome, so the JSON parse is not
    repeated for the second output. Returns the posts and quarantine locations.
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("post")).otherwise(F.lit("rejected"))
    slim = classified.select(
        "*", outcome.alias("outcome")
    ).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    slim.write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return f"{out_dir}/outcome=post", f"{out_dir}/outcome=rejected"
