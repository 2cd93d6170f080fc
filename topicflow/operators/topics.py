"""From post texts to tokens and topics.

All operators keep every other input column, so callers can carry ids and times through.
Only ``deal_topics`` shuffles: the others are projections and generators over each row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.text import STOP_WORDS, is_stop_word, normalize_text, token_array


def _others(df: DataFrame, drop: str) -> list[str]:
    return [c for c in df.columns if c != drop]


def normalize_posts(df: DataFrame, text_col: str = "text", out_col: str = "norm_text") -> DataFrame:
    """Replace ``text_col`` by its normalized form ``out_col``; rows with null text are dropped."""
    return df.where(F.col(text_col).isNotNull()).select(
        *_others(df, text_col), normalize_text(text_col).alias(out_col)
    )


def tokenize_posts(
    df: DataFrame, text_col: str = "text", token_col: str = "token", pos_col: str = "pos"
) -> DataFrame:
    """One row per non-empty token with its 0-based position; stop words are kept."""
    return df.select(
        *_others(df, text_col),
        F.posexplode(token_array(text_col)).alias(pos_col, token_col),
    )


def deal_topics(topics: DataFrame, period: str, periods: int, tasks: int) -> DataFrame:
    """Bring each topic's occurrences of one period (of about ``periods``) together, to count them in one go.

    Each period's topics are dealt in slices: enough to spread a large period over many tasks, but
    few, as each slice later sends its own best topics. Group by ``period`` and ``slice`` first of
    all. ``tasks`` is to grow with the posts, so that no task counts many topics.
    """
    slices = 2 * tasks * (1 + 8 // max(periods, 1))
    return topics.withColumn("slice", F.pmod(F.xxhash64("topic"), F.lit(slices))).repartition(6 * tasks, period, "slice")


def extract_topics(
    df: DataFrame,
    text_col: str = "text",
    topic_col: str = "topic",
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """One row per token occurrence that is not a stop word. Null text gives no rows."""
    words = tuple(STOP_WORDS if stop_words is None else stop_words)
    out = df.select(*_others(df, text_col), F.explode(token_array(text_col)).alias(topic_col))
    return out.where(~is_stop_word(topic_col, words)) if words else out
