"""Running topic counts and near-real-time trends from the archive read as a stream.

The stream is a folder where archive rows land as files in arrival (``ingested_at``)
order. A row counts toward its window only if it arrived before the window's end plus an
allowed lateness; that rule is a plain filter, so the counted rows do not depend on how
rows are cut into micro-batches. The watermark only bounds how long window state is kept. It
follows the newest *arrival*, less the lateness and a margin for files that land out of order:
every row that passes the filter still finds its window open, and a post dated in the future
closes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from topicflow.operators.ranking import check_n, nest_ranked, top_n
from topicflow.operators.topics import extract_topics
from topicflow.streaming.sinks import batch_folder_writer, read_batches, read_upserted

ARCHIVE_STREAM_SCHEMA = "post_id BIGINT, created_at TIMESTAMP, ingested_at TIMESTAMP, text STRING"
COUNT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, topic STRING, count BIGINT"
#: How far apart files of the stream may land out of order.
ORDER_MARGIN = "1 hour"
#: The mark by which Spark knows the column that a watermark closes windows of.
_WATERMARK_KEY = "spark.watermarkDelayMs"


def archive_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Archive rows as a stream; each micro-batch takes all new files, or at most so many."""
    stream = spark.readStream.schema(ARCHIVE_STREAM_SCHEMA)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(landing_dir)


def counted_occurrences(stream: DataFrame, duration: str, lateness: str) -> DataFrame:
    """Topic occurrences with their window, keeping only rows that arrived in time.

    The watermark is taken from the arrival of all rows, before they are split into topics. The
    windows of post times are what it closes, so ``created_at`` carries its mark.
    """
    delay = _seconds(lateness) + _seconds(ORDER_MARGIN)
    timed = stream.withColumn("arrived", F.col("ingested_at")).withWatermark("arrived", f"{delay} seconds")
    timed = timed.where(F.col("created_at").isNotNull()).select(
        F.col("created_at").alias("created_at", metadata={_WATERMARK_KEY: delay * 1000}), "arrived", "text"
    )
    rows = timed.select("created_at", "arrived", "text", F.window("created_at", duration).alias("w"))
    # The test names the watermark's own column, so that Spark applies it after taking the watermark.
    on_time = rows.where(F.col("arrived") < F.col("w.end") + F.expr(f"INTERVAL {lateness}"))
    return extract_topics(on_time)


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}


def _seconds(duration: str) -> int:
    """Length of a simple duration such as '6 hours' or '1 day'."""
    amount, unit = duration.split()
    return int(amount) * _UNIT_SECONDS[unit.rstrip("s")]


def windowed_counts(stream: DataFrame, duration: str, lateness: str) -> DataFrame:
    occ = counted_occurrences(stream, duration, lateness)
    return occ.groupBy("w", "topic").agg(F.count(F.lit(1)).alias("count")).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "topic", "count"
    )


def start_counts(
    stream: DataFrame, table: str, checkpoint: str, duration: str = "1 day", lateness: str = "1 day"
) -> StreamingQuery:
    """Start the running count; each micro-batch upserts its changed (window, topic) counts."""
    return (
        windowed_counts(stream, duration, lateness)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(batch_folder_writer(table))
        .trigger(availableNow=True)
        .start()
    )


def read_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current count table: the last update of every (window, topic)."""
    return read_upserted(spark, table, COUNT_SCHEMA, ["window_start", "window_end", "topic"])


def streaming_topic_counts(spark: SparkSession, landing_dir: str, out_dir: str) -> DataFrame:
    """Per-day topic counts from the archive stream (rows up to one day late), drained."""
    q = start_counts(archive_stream(spark, landing_dir), f"{out_dir}/counts", f"{out_dir}/checkpoint")
    q.awaitTermination()
    return read_counts(spark, f"{out_dir}/counts")


RESULT_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, topics ARRAY<STRUCT<topic: STRING, count: BIGINT>>"


def start_trends(
    stream: DataFrame, results: str, checkpoint: str, n: int = 5, duration: str = "1 hour", lateness: str = "6 hours"
) -> StreamingQuery:
    """Start the trend stream: each window is ranked once, when the watermark closes it.

    In append mode a window's counts leave the aggregation together, in the micro-batch
    where the watermark passes the window's end; that batch ranks them and appends one row
    per closed window to ``results``. A replayed batch rewrites its own folder.
    """
    check_n(n)

    def write(batch: DataFrame, batch_id: int) -> None:
        ranked = top_n(batch, ["window_start", "window_end"], [F.desc("count"), F.asc("topic")], n)
        nested = nest_ranked(ranked, ["window_start", "window_end"], ["topic", "count"])
        nested.write.mode("overwrite").parquet(f"{results}/batch_id={batch_id}")

    return (
        windowed_counts(stream, duration, lateness)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_trends(spark: SparkSession, results: str) -> DataFrame:
    """Every closed window's ranked topics appended so far."""
    return read_batches(spark, results, RESULT_SCHEMA).drop("batch_id")


def open_trends(
    spark: SparkSession, landing_dir: str, results: str, n: int = 5, duration: str = "1 hour", lateness: str = "6 hours"
) -> DataFrame:
    """Ranked topics, as they stand, of the windows that the stream has not closed yet.

    Windows close in order of time, so these are the ones after the last closed window, and only
    rows from then on are read. They are not appended to ``results``: the stream does that when
    it closes them.
    """
    check_n(n)
    last = read_trends(spark, results).agg(F.max(F.unix_micros("window_end"))).first()[0]
    rows = spark.read.schema(ARCHIVE_STREAM_SCHEMA).parquet(landing_dir)
    if last is not None:
        rows = rows.where(F.col("created_at") >= F.timestamp_micros(F.lit(last)))
    bounds = ["window_start", "window_end"]
    return nest_ranked(top_n(windowed_counts(rows, duration, lateness), bounds, [F.desc("count"), F.asc("topic")], n), bounds, ["topic", "count"])


def streaming_trending_topics(
    spark: SparkSession, landing_dir: str, out_dir: str, n: int = 5, duration: str = "1 hour", lateness: str = "6 hours"
) -> DataFrame:
    """Top topics per hour from the archive stream, counting rows up to six hours late.

    Runs until the landed files are drained and returns one row per window: those closed so far
    and, as they stand, those still open. A window closes once rows have arrived that are later than its end by the lateness
    and a small margin.
    """
    start_trends(archive_stream(spark, landing_dir), f"{out_dir}/trends", f"{out_dir}/checkpoint", n, duration, lateness).awaitTermination()
    closed = read_trends(spark, f"{out_dir}/trends")
    still_open = open_trends(spark, landing_dir, f"{out_dir}/trends", n, duration, lateness)
    return closed.unionByName(still_open.select(*closed.columns))
