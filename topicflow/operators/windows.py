"""Tumbling time windows over topic occurrences.

Windows are half-open ``[start, end)``, aligned to the Unix epoch in UTC, so weekly windows
start on Thursdays. Rows with a null time join no window. Durations are Spark interval
strings (``'30 seconds'``, ``'1 hour'``, ``'2 days'``, ``'1 week'``); Spark rejects zero,
negative, month-based and malformed durations when the plan is analyzed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tumbling_windows(
    df: DataFrame, duration: str, time_col: str = "created_at", slide: str | None = None
) -> DataFrame:
    """Add ``window_start`` and ``window_end``; rows with a null time are dropped.

    With ``slide`` the windows overlap and each row appears once per window holding it.
    """
    if not isinstance(duration, str) or not duration.strip():
        raise ValueError(f"invalid window duration {duration!r}")
    w = F.window(time_col, duration, slide) if slide else F.window(time_col, duration)
    others = [c for c in df.columns]
    return df.select(*others, w.alias("_w")).select(
        *others, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    )


def count_window_topics(
    topics: DataFrame,
    duration: str,
    time_col: str = "created_at",
    topic_col: str = "topic",
    slide: str | None = None,
) -> DataFrame:
    """Occurrences of each topic per window (partial counts are combined before the shuffle)."""
    return (
        tumbling_windows(topics.select(time_col, topic_col), duration, time_col, slide)
        .groupBy("window_start", "window_end", topic_col)
        .agg(F.count(F.lit(1)).alias("count"))
    )
