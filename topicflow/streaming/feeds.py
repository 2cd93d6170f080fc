"""Feed ingestion that survives stops: a Structured Streaming job over landed files and a
batch job that commits the files of each run to a durable log.

Both produce the posts table of the feeds (plus each file's ``landed_at``) and a
quarantine of rejected lines, and both process every line of every listed file exactly
once across any number of restarts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.sources import feeds as fd
from topicflow.streaming.sinks import read_batches
from topicflow.workspace import materialize

LANDED_LINE_SCHEMA = "feed STRING, file_name STRING, line_no BIGINT, value STRING"
POST_SCHEMA = "feed STRING, file_name STRING, line_no BIGINT, post_id BIGINT, created_at TIMESTAMP, text STRING, landed_at TIMESTAMP"
REJECT_SCHEMA = "feed STRING, file_name STRING, line_no BIGINT, reason STRING, value STRING"


def classify_landed(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of listed files classified by their own feed's rules, with the file's landed_at."""
    files = manifest.select("file_name", "landed_at")
    listed = lines.join(files.select("file_name"), "file_name", "left_semi")
    flat = fd.classify_feed_lines(listed.where(F.col("feed") == "flat"), fd.FLAT)
    env = fd.classify_feed_lines(listed.where(F.col("feed") == "envelope"), fd.ENVELOPE)
    return flat.unionByName(env).join(files, "file_name")


def _write_outputs(classified: DataFrame, out_dir: str, part: str) -> None:
    c = classified.persist()
    c.where(F.col("reason").isNull()).select(*fd.POST_COLUMNS, "landed_at").write.mode("overwrite").parquet(f"{out_dir}/posts/{part}")
    fd.rejected_of(c).write.mode("overwrite").parquet(f"{out_dir}/quarantine/{part}")
    c.unpersist()


# ---------------------------------------------------------------- Structured Streaming


def start_feed_stream(spark: SparkSession, landing_dir: str, manifest: DataFrame, out_dir: str, files_per_batch: int | None = None):
    """Stream landed feed files into posts and quarantine folders, one folder per batch.

    The checkpoint records which files each batch took; a restarted query resumes after
    the last committed batch and a replayed batch overwrites its own folder.
    """
    stream = spark.readStream.schema(LANDED_LINE_SCHEMA)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    lines = stream.parquet(landing_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_outputs(classify_landed(batch, manifest), out_dir, f"batch_id={batch_id}")

    return (
        lines.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/posts", POST_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/quarantine", REJECT_SCHEMA).drop("batch_id")


def streaming_feed_ingest(spark: SparkSession, landing_dir: str, manifest: DataFrame, out_dir: str) -> DataFrame:
    """Run the feed stream until the landed files are drained; return the posts table."""
    start_feed_stream(spark, landing_dir, manifest, out_dir).awaitTermination()
    return read_posts(spark, out_dir)


QUALITY_SCHEMA = f"file_name STRING, {', '.join(f'{k} BIGINT' for k in fd.QUALITY_COUNTS)}"


def _counts_before(spark: SparkSession, out_dir: str, batch_id: int | None = None) -> DataFrame:
    """The newest count table, or the newest that an earlier batch than ``batch_id`` wrote."""
    tables = read_batches(spark, f"{out_dir}/quality", QUALITY_SCHEMA)
    if batch_id is not None:
        tables = tables.where(F.col("batch_id") < batch_id)
    newest = tables.agg(F.max("batch_id")).first()[0]
    return tables.where(F.col("batch_id") == newest).drop("batch_id")


def start_quality_stream(spark: SparkSession, landing_dir: str, manifest: DataFrame, out_dir: str, files_per_batch: int | None = None):
    """Stream landed lines into a count table with one row per file.

    Each batch adds its counts to the table of the batch before and writes the sum as a table of
    its own. A batch that runs again after a stop starts from the same table, so no line counts
    twice, and readers always find the last complete table.
    """
    stream = spark.readStream.schema(LANDED_LINE_SCHEMA)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = fd.quality_counts(classify_landed(batch, manifest))
        both = _counts_before(spark, out_dir, batch_id).unionByName(new)
        both.groupBy("file_name").agg(*[F.sum(k).alias(k) for k in fd.QUALITY_COUNTS]).write.mode("overwrite").parquet(f"{out_dir}/quality/batch_id={batch_id}")

    return stream.parquet(landing_dir).writeStream.option("checkpointLocation", f"{out_dir}/quality-checkpoint").foreachBatch(write).trigger(availableNow=True).start()


def streaming_feed_quality(spark: SparkSession, landing_dir: str, manifest: DataFrame, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Run the quality stream until the landed files are drained; one row per listed file."""
    start_quality_stream(spark, landing_dir, manifest, out_dir, files_per_batch).awaitTermination()
    return fd.quality_of_files(manifest, _counts_before(spark, out_dir))


# ---------------------------------------------------------------- committed batches



def committed_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """The durable record of committed files: run, file_name, landed_at."""
    schema = "run BIGINT, file_name STRING, landed_at TIMESTAMP"
    try:
        return spark.read.schema(schema).json(f"{out_dir}/commits")
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def incremental_ingest(
    spark: SparkSession,
    manifest: DataFrame,
    flat_lines: DataFrame,
    envelope_lines: DataFrame,
    out_dir: str,
    landed_before: dt.datetime | None = None,
) -> DataFrame:
    """Ingest all listed feed files that no earlier run has committed, in one scan.

    A run writes posts and quarantine to folders of its own and only then records its files in
    the commit log. A stop at any point leaves the files uncommitted, and the next run takes them
    again under the same run number; readers see committed runs only. A file counts as new by its
    name, whenever it lands. ``landed_before`` leaves later files to the next run.
    """
    lines = flat_lines.select(F.lit("flat").alias("feed"), "file_name", "line_no", "value").unionByName(
        envelope_lines.select(F.lit("envelope").alias("feed"), "file_name", "line_no", "value")
    )
    committed = committed_files(spark, out_dir)
    run = committed.agg(F.coalesce(F.max("run") + 1, F.lit(0))).first()[0]
    files = manifest.select("file_name", "landed_at").join(committed, "file_name", "left_anti")
    if landed_before is not None:
        files = files.where(F.col("landed_at") < F.lit(landed_before))
    files = materialize(files)
    if not files.isEmpty():
        _write_outputs(classify_landed(lines, files), out_dir, f"run={run}")
        files.select("file_name", "landed_at").write.mode("overwrite").json(f"{out_dir}/commits/run={run}")
    return read_committed_posts(spark, out_dir)


def read_committed_posts(spark: SparkSession, out_dir: str) -> DataFrame:
    runs = [r.run for r in committed_files(spark, out_dir).select("run").distinct().collect()]
    if not runs:
        return spark.createDataFrame([], POST_SCHEMA)
    return spark.read.schema(POST_SCHEMA).parquet(*(f"{out_dir}/posts/run={run}" for run in sorted(runs)))
