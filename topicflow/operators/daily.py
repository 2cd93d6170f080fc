"""Per-day topic statistics built on daily counts.

Every analysis here starts from one aggregate: occurrences per (UTC day, topic), combined
map-side before the shuffle. Anything that looks back over previous days (slopes, bursts,
decay) fans that small aggregate out to the following days instead of re-reading the
occurrences, so the look-back costs a few rows per (topic, day), not a pass per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.functions.time import utc_date


def daily_topic_counts(topics: DataFrame, time_col: str = "created_at", topic_col: str = "topic") -> DataFrame:
    """Occurrences per (day, topic) over rows with a time: day DATE, topic, count."""
    return (
        topics.where(F.col(time_col).isNotNull())
        .select(utc_date(time_col).alias("day"), F.col(topic_col).alias("topic"))
        .groupBy("day", "topic")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def shift_days(df: DataFrame, days: int, day_col: str = "day") -> DataFrame:
    return df.withColumn(day_col, F.date_add(F.col(day_col), days))


def previous_day_counts(daily: DataFrame) -> DataFrame:
    """Each topic's count on the day before: day, topic, count, previous (0 when absent)."""
    prev = shift_days(daily, 1).withColumnRenamed("count", "previous")
    return daily.join(prev, ["day", "topic"], "left").withColumn("previous", F.coalesce("previous", F.lit(0)).cast("bigint"))


def fan_out_days(df: DataFrame, offsets: range, offset_col: str = "offset") -> DataFrame:
    """Repeat each row once per day offset, moving ``day`` forward by that offset."""
    arr = F.array(*[F.lit(k) for k in offsets])
    return df.select("*", F.explode(arr).alias(offset_col)).withColumn("day", F.date_add("day", F.col(offset_col)))


def by_desc(*cols: str) -> list[Column]:
    """Sort keys: the first columns descending, the last one ascending as tie-break."""
    *d, last = cols
    return [F.desc(c) for c in d] + [F.asc(last)]
