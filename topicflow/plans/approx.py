"""Sketch-based jobs: answers with bounded memory per group for very large archives.

Each group keeps a fixed-size sketch instead of its distinct values or full counts; the
sketches are built map-side and merged after the shuffle, so a hot group costs the same
memory as a small one. Exact counts are kept where they are cheap (plain occurrences).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.ranking import top_n
from topicflow.plans.daily import dated_topics
from topicflow.plans.windows import archive_topics
from topicflow.operators.windows import tumbling_windows

# HLL sketch size: 2^12 registers, relative standard error about 1.6%.
HLL_LG_K = 12
# Frequent-items sketch: tracks up to this many items per group; the count error is at most
# about 3.5 / 2^ceil(log2(items)) of the group's total (about 0.0002 here).
TOP_K_ITEMS = 10000


def approx_window_vocabulary_size(spark: SparkSession, root: str, duration: str = "1 hour") -> DataFrame:
    """Approximate distinct topics (HLL sketch) and exact occurrences per window."""
    sketches = vocabulary_sketches(archive_topics(spark, root), duration)
    return sketches.select(
        "window_start", "window_end", F.hll_sketch_estimate("sketch").alias("topics_est"), "occurrences"
    )


def vocabulary_sketches(topics: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Per window: an HLL sketch of its topics (binary, mergeable) and exact occurrences.

    Stored once, the sketches answer distinct-topic questions for any coarser window by
    merging (:func:`rollup_vocabulary`) without rereading the occurrences.
    """
    t = tumbling_windows(topics.select("created_at", "topic"), duration)
    return t.groupBy("window_start", "window_end").agg(
        F.hll_sketch_agg("topic", HLL_LG_K).alias("sketch"), F.count(F.lit(1)).alias("occurrences")
    )


def rollup_vocabulary(sketches: DataFrame, duration: str) -> DataFrame:
    """Merge window sketches into coarser windows: approximate distinct topics and occurrences."""
    coarse = tumbling_windows(sketches.withColumnRenamed("window_start", "ts").drop("window_end"), duration, "ts")
    return coarse.groupBy("window_start", "window_end").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("topics_est"), F.sum("occurrences").alias("occurrences")
    )


def approx_topic_author_reach(spark: SparkSession, root: str) -> DataFrame:
    """Per (day, topic): exact occurrences and approximate distinct authors (HLL sketch)."""
    t = dated_topics(spark, root, ("user_id",))
    return t.groupBy("day", "topic").agg(
        F.count(F.lit(1)).alias("count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).alias("authors_est"),
    )


def approx_daily_top_topics(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Daily top topics from a bounded frequent-items sketch instead of exact counts.

    Estimates never undercount and overcount by at most the sketch's error bound. The
    sketch is asked for twice as many candidates as needed, which are then re-ranked by
    estimate and topic so ties are broken by name.
    """
    t = dated_topics(spark, root)
    sk = t.groupBy("day").agg(F.expr(f"approx_top_k(topic, {2 * n}, {TOP_K_ITEMS})").alias("tk"))
    items = sk.select("day", F.inline("tk")).select("day", F.col("item").alias("topic"), F.col("count").cast("bigint").alias("count_est"))
    return top_n(items, ["day"], [F.desc("count_est"), F.asc("topic")], n).select("day", "rank", "topic", "count_est")
