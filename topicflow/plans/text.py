"""Text jobs over the post archive: normalized texts, tokens, topics and what gets lost.

These are row-wise projections and generators; none of them shuffles except the small
per-language summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import content_tokens, is_stop_word, token_array
from topicflow.functions.time import utc_date
from topicflow.operators import topics as ops
from topicflow.plans.sqltext import norm_sql, stop_list_sql, tokens_sql, topic_rows_sql, utc, utc_day
from topicflow.sources.tables import read_table


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Every archive text as topic extraction sees it, keyed by post_id and ingested_at."""
    posts = read_table(spark, root, "post_log", ["post_id", "ingested_at", "text"])
    return ops.normalize_posts(posts)


def tokenize_posts(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence (stop words kept) with its 0-based position."""
    posts = read_table(spark, root, "post_log", ["post_id", "ingested_at", "text"])
    return ops.tokenize_posts(posts).select("post_id", "ingested_at", "pos", "token")


def extract_topics(spark: SparkSession, root: str) -> DataFrame:
    """One row per topic occurrence of every archive row."""
    posts = read_table(spark, root, "post_log", ["post_id", "created_at", "text"])
    return ops.extract_topics(posts)


def filter_stop_words(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences with the stop words removed, positions kept from tokenization."""
    toks = tokenize_posts(spark, root)
    return toks.where(~is_stop_word("token"))


def _lang():
    return F.lower(F.trim("lang")).alias("lang")


def posts_without_topics(spark: SparkSession, root: str) -> DataFrame:
    """Per language, non-empty posts and how many of them yield no topic at all."""
    posts = read_table(spark, root, "post_log", ["lang", "text"]).where(F.col("text").isNotNull() & (F.col("text") != ""))
    toks = posts.select(_lang(), token_array("text").alias("tok"))
    n_topics = F.size(content_tokens("tok"))
    return toks.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(n_topics == 0).alias("without_topics")
    )


def stop_word_share_by_lang(spark: SparkSession, root: str) -> DataFrame:
    """Per day and language, tokens and the share of them that are stop words."""
    posts = read_table(spark, root, "post_log", ["created_at", "lang", "text"]).where(F.col("created_at").isNotNull())
    toks = posts.select(utc_date("created_at").alias("day"), _lang(), F.explode(token_array("text")).alias("token"))
    agg = toks.groupBy("day", "lang").agg(
        F.count(F.lit(1)).alias("tokens"), F.count_if(is_stop_word("token")).alias("stop_tokens")
    )
    return agg.withColumn("share", F.col("stop_tokens") / F.col("tokens"))


# ---------------------------------------------------------------- expected results as DuckDB SQL

NORMALIZED_TEXTS_SQL = (
    f"SELECT post_id, {utc('ingested_at')} AS ingested_at, {norm_sql('text')} AS norm_text FROM post_log WHERE text IS NOT NULL"
)
POST_TOKENS_SQL = (
    f"SELECT post_id, {utc('ingested_at')} AS ingested_at, CAST(i - 1 AS INTEGER) AS pos, tok[i] AS token FROM "
    f"(SELECT post_id, ingested_at, tok, unnest(range(1, len(tok) + 1)) AS i FROM "
    f"(SELECT post_id, ingested_at, {tokens_sql('text')} AS tok FROM post_log WHERE text IS NOT NULL))"
)
TOPIC_OCCURRENCES_SQL = topic_rows_sql(f"p.post_id, {utc('p.created_at')} AS created_at")
POSTS_WITHOUT_TOPICS_SQL = (
    f"SELECT lower(trim(lang, ' ')) AS lang, count(*) AS posts, count_if(len(list_filter({tokens_sql('text')}, "
    f"lambda x: x NOT IN ({stop_list_sql()}))) = 0) AS without_topics FROM post_log WHERE text IS NOT NULL AND text <> '' GROUP BY ALL"
)
STOP_WORD_SHARE_SQL = (
    f"SELECT day, lang, count(*) AS tokens, count_if(token IN ({stop_list_sql()})) AS stop_tokens, "
    "count_if(token IN (" + stop_list_sql() + ")) / count(*) AS share FROM ("
    f"SELECT {utc_day('created_at')} AS day, lower(trim(lang, ' ')) AS lang, unnest({tokens_sql('text')}) AS token "
    "FROM post_log WHERE created_at IS NOT NULL AND text IS NOT NULL) GROUP BY ALL"
)
CONTENT_TOKENS_SQL = f"SELECT * FROM ({POST_TOKENS_SQL}) WHERE token NOT IN ({stop_list_sql()})"
