"""Trends in which misspellings count toward the word they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.time import utc_date
from topicflow.operators.ranking import top_n
from topicflow.operators.topics import extract_topics
from topicflow.plans.sqltext import topic_rows_sql, utc_day
from topicflow.sources.tables import read_table
from topicflow.workspace import materialize

#: Shortest word that is compared, and how many times commoner the right spelling must be.
SHORTEST, COMMONER = 5, 10


def _deletions(words: DataFrame, name: str) -> DataFrame:
    """Each word with every string that the loss of one character leaves: (name, total, i, rest)."""
    at = F.explode(F.sequence(F.lit(1), F.length(name))).alias("i")
    return words.select("*", at).withColumn("rest", F.concat(F.expr(f"substring({name}, 1, i - 1)"), F.expr(f"substring({name}, i + 1)")))


def misspellings(totals: DataFrame) -> DataFrame:
    """Rare words one edit away from a much commoner one: (topic, word), from (topic, total).

    Each points to its commonest neighbour, which may itself be a misspelling. Every step leads to
    a word ten times as common, so following pointers to pointers ends after a few rounds.
    """
    words = totals.where(F.length("topic") >= SHORTEST)
    rare = words.select("topic", "total")
    common = words.where(F.col("total") >= COMMONER).select(F.col("topic").alias("word"), F.col("total").alias("word_total"))
    # Words of equal length that differ in one place leave the same rest when they lose that place.
    changed = _deletions(rare, "topic").join(_deletions(common, "word"), ["i", "rest"]).where("topic != word")
    longer = _deletions(rare, "topic").join(common, F.col("rest") == F.col("word"))
    shorter = rare.join(_deletions(common, "word"), F.col("topic") == F.col("rest"))
    columns = ["topic", "total", "word", "word_total"]
    near = changed.select(*columns).unionByName(longer.select(*columns)).unionByName(shorter.select(*columns))
    near = near.where(F.col("word_total") >= COMMONER * F.col("total"))
    links = materialize(near.groupBy("topic").agg(F.min(F.struct(-F.col("word_total"), "word"))["word"].alias("word")))
    while True:
        further = links.select(F.col("topic").alias("word"), F.col("word").alias("further"))
        stepped = materialize(links.join(further, "word", "left").select("topic", F.coalesce("further", "word").alias("word"), F.col("further").isNotNull().alias("moved")))
        links = stepped.select("topic", "word")
        if stepped.where("moved").isEmpty():
            return links


def trends_with_merged_spellings(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top topics per UTC day, with the part of each count that misspellings brought in."""
    posts = read_table(spark, root, "post_log", ["created_at", "text"])
    counts = materialize(extract_topics(posts).groupBy(utc_date("created_at").alias("day"), "topic").agg(F.count("*").alias("count")))
    right = misspellings(counts.groupBy("topic").agg(F.sum("count").alias("total")))
    dated = counts.where("day is not null").join(right, "topic", "left")
    merged = F.sum(F.when(F.col("word").isNotNull(), F.col("count")).otherwise(0))
    daily = dated.groupBy("day", F.coalesce("word", "topic").alias("topic")).agg(F.sum("count").alias("count"), merged.alias("merged"))
    return top_n(daily, ["day"], [F.desc("count"), F.asc("topic")], n).select("day", "rank", "topic", "count", "merged")


# ---------------------------------------------------------------- expected results as DuckDB SQL

DAILY_TOP5_MERGED_SPELLINGS_SQL = (
    f"WITH RECURSIVE o AS ({topic_rows_sql(utc_day('p.created_at') + ' AS day')}), v AS (SELECT topic, count(*) AS c FROM o GROUP BY topic), "
    "parent AS (SELECT topic, word FROM (SELECT x.topic, y.topic AS word, row_number() OVER (PARTITION BY x.topic ORDER BY y.c DESC, y.topic) AS k "
    "FROM v x JOIN v y ON y.c >= 10 * x.c AND length(x.topic) >= 5 AND length(y.topic) >= 5 AND abs(length(x.topic) - length(y.topic)) <= 1 "
    "AND levenshtein(x.topic, y.topic) = 1) WHERE k = 1), "
    "walk AS (SELECT topic, word FROM parent UNION ALL SELECT w.topic, p.word FROM walk w JOIN parent p ON p.topic = w.word), "
    "root AS (SELECT topic, word FROM walk WHERE word NOT IN (SELECT topic FROM parent)), "
    "d AS (SELECT day, coalesce(r.word, o.topic) AS topic, count(*) AS count, count(r.word) AS merged FROM o LEFT JOIN root r USING (topic) "
    "WHERE day IS NOT NULL GROUP BY ALL) "
    "SELECT day, rank, topic, count, merged FROM (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, topic) AS INTEGER) AS rank FROM d) WHERE rank <= 5"
)
