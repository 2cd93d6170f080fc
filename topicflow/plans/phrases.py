"""Phrases of any length that recur, and trends in which they count as one topic."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.text import stop_list_sql as spark_stop_list
from topicflow.functions.text import token_array
from topicflow.functions.time import utc_date
from topicflow.operators.daily import by_desc, previous_day_counts
from topicflow.operators.ranking import top_n
from topicflow.plans.feeds import union_feeds
from topicflow.plans.sqltext import stop_list_sql, tokens_sql
from topicflow.sources.tables import read_table
from topicflow.workspace import materialize, saved


def passage_of(tokens: str = "tokens") -> Column:
    """The runs of words between stop words, one row each, from the array column ``tokens``."""
    # The words have no commas.
    marked = F.expr(f"transform(`{tokens}`, t -> if(t IN ({spark_stop_list()}), ',', t))")
    return F.explode(F.split(F.array_join(marked, " "), ","))


def growing_phrases(passages: DataFrame, min_count: int) -> Iterator[tuple[int, DataFrame, DataFrame]]:
    """All phrases of two or more words that occur ``min_count`` times in (passage, n), by length.

    Yields the number of words, the phrases (phrase, count) and their places (a, b, at, n, phrase),
    where a and b are hashes of the passage. The last length has no phrases. Phrases grow by one word
    a round: only where both parts of a longer phrase are frequent can it be frequent itself, so
    each round looks at fewer places.
    """
    # A passage has all its pairs of words in one row; only longer phrases need places put together.
    words = passages.select(*passage_key(), "n", F.split("passage", " ").alias("words"))
    pairs = F.expr("transform(slice(words, 1, size(words) - 1), (word, i) -> concat_ws(' ', word, words[i + 1]))")
    longer, size = words.select("a", "b", "n", F.posexplode(pairs).alias("at", "phrase")), 2
    following = Window.partitionBy("a", "b").orderBy("at")
    while True:
        longer = saved(longer, "longer-phrases")
        counts = saved(longer.groupBy("phrase").agg(F.sum("n").alias("count")).where(F.col("count") >= min_count), "phrase-counts")
        if counts.isEmpty():
            yield size, counts, longer.limit(0)
            return
        places = saved(longer.join(counts.select("phrase"), "phrase"), "phrase-places")
        yield size, counts, places
        size += 1
        word = F.lead(F.substring_index("phrase", " ", -1)).over(following)
        after = places.select("*", F.lead("at").over(following).alias("next"), word.alias("word")).where("next = at + 1")
        longer = after.select("a", "b", "at", "n", F.concat_ws(" ", "phrase", "word").alias("phrase"))


def passage_key() -> list[Column]:
    return [F.xxhash64("passage").alias("a"), F.xxhash64("passage", F.lit(1)).alias("b")]


def frequent_phrases(spark: SparkSession, root: str, min_count: int = 20) -> DataFrame:
    """Runs of two or more words without stop words that occur at least ``min_count`` times.

    A phrase is left out if a longer one that contains it occurs just as often. Equal passages
    count together from the start.
    """
    posts = read_table(spark, root, "post_log", ["text"]).where("text is not null").select(token_array("text").alias("tokens"))
    passage = posts.select(passage_of().alias("passage")).select(F.trim("passage").alias("passage"))
    passages = passage.where(F.col("passage").contains(" ")).groupBy("passage").agg(F.count("*").alias("n"))
    shorter, listed = None, []
    for size, counts, _ in growing_phrases(passages, min_count):
        if shorter is not None:
            # The two phrases that each longer one extends, with the greatest count of those that do.
            parts = F.explode(F.array(F.expr("left(phrase, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)"), F.expr("substring(phrase, instr(phrase, ' ') + 1)")))
            extended = counts.select(parts.alias("phrase"), F.col("count").alias("most")).groupBy("phrase").agg(F.max("most").alias("most"))
            listed.append(shorter.join(extended, "phrase", "left").where("most is null or most < count").select("phrase", F.lit(size - 1).alias("tokens"), "count"))
        shorter = counts
    return reduce(DataFrame.unionByName, listed) if listed else shorter.select("phrase", F.lit(2).alias("tokens"), "count")


# Of the phrases that start in a passage (at, size), those that reading from left to right takes.
_TAKEN = """aggregate(array_sort(starts), named_struct('free', 0, 'taken', cast(array() as array<struct<at: int, size: int>>)),
    (s, x) -> if(x.at < s.free, s, named_struct('free', x.at + x.size, 'taken', array_append(s.taken, x))), s -> s.taken)"""
_PHRASES = "transform(taken, x -> array_join(slice(words, x.at + 1, x.size), ' '))"
# The words before each phrase taken, back to the phrase before it, and those after the last.
_OTHERS = """flatten(transform(array_append(taken, named_struct('at', size(words), 'size', 0)),
    (x, i) -> slice(words, if(i = 0, 0, taken[greatest(i - 1, 0)].at + taken[greatest(i - 1, 0)].size) + 1,
        x.at - if(i = 0, 0, taken[greatest(i - 1, 0)].at + taken[greatest(i - 1, 0)].size))))"""


def phrase_topics(rows: DataFrame, min_count: int = 20) -> DataFrame:
    """The topics of the passages in (passage, n, other columns): a row per occurrence with n and the others.

    Words that mostly occur together are one topic: a phrase counts as fixed if it occurs at least
    ``min_count`` times and at least half as often as the rarest of its words. Where several start
    at one word, the longest is taken, and no word belongs to two topics.
    """
    passages = saved(rows.groupBy("passage").agg(F.sum("n").alias("n")), "passages")
    totals = saved(passages.select("n", F.explode(F.split("passage", " ")).alias("word")).groupBy("word").agg(F.sum("n").alias("total")), "word-totals")
    fixed = []
    for size, counts, places in growing_phrases(passages.where(F.col("passage").contains(" ")), min_count):
        words = counts.select("phrase", "count", F.explode(F.split("phrase", " ")).alias("word")).join(totals, "word")
        often = words.groupBy("phrase", "count").agg(F.min("total").alias("rarest")).where(F.col("count") * 2 >= F.col("rarest"))
        fixed.append(places.join(often.select("phrase"), "phrase").select("a", "b", "at", F.lit(size).alias("size")))
    # All steps from here on need a passage's rows together, so they move once.
    longest = reduce(DataFrame.unionByName, fixed).repartition("a", "b").groupBy("a", "b", "at").agg(F.max("size").alias("size"))
    starts = longest.groupBy("a", "b").agg(F.collect_list(F.struct("at", "size")).alias("starts"))
    read = rows.select("*", *passage_key()).join(starts, ["a", "b"], "left").withColumn("words", F.split("passage", " "))
    taken = read.withColumn("starts", F.coalesce("starts", F.expr("cast(array() as array<struct<at: int, size: int>>)"))).withColumn("taken", F.expr(_TAKEN))
    return taken.select(*(c for c in rows.columns if c != "passage"), F.explode(F.concat(F.expr(_PHRASES), F.expr(_OTHERS))).alias("topic"))


def rising_words_and_phrases(posts: DataFrame, n: int = 5, min_count: int = 20) -> DataFrame:
    """The ``n`` words or phrases of each day whose count rises most over the day before.

    Takes (created_at, text). Posts without a time help to find phrases but count on no day.
    """
    rows = posts.select(utc_date("created_at").alias("day"), token_array("text").alias("tokens")).select("day", passage_of().alias("passage"))
    rows = rows.select("day", F.trim("passage").alias("passage")).where("passage != ''")
    dated = materialize(rows.groupBy("day", "passage").agg(F.count("*").alias("n")))
    daily = phrase_topics(dated, min_count).where("day is not null").groupBy("day", "topic").agg(F.sum("n").alias("count"))
    rising = previous_day_counts(materialize(daily)).withColumn("slope", F.col("count") - F.col("previous"))
    return top_n(rising, ["day"], by_desc("slope", "topic"), n).select("day", "rank", "topic", "count", "slope")


def trending_words_and_phrases(spark: SparkSession, root: str) -> DataFrame:
    """From both raw feeds to the five words or phrases a day whose use rises most."""
    return rising_words_and_phrases(union_feeds(spark, root))


# ---------------------------------------------------------------- expected results as DuckDB SQL

FREQUENT_PHRASES_SQL = (
    f"WITH r AS (SELECT row_number() OVER () AS id, {tokens_sql('text')} AS t FROM post_log WHERE text IS NOT NULL), "
    "w AS (SELECT id, i, t[i] AS x FROM (SELECT id, t, unnest(range(1, len(t) + 1)) AS i FROM r)), "
    f"g AS (SELECT id, i, i - row_number() OVER (PARTITION BY id ORDER BY i) AS run FROM w WHERE x NOT IN ({stop_list_sql()})), "
    "s AS (SELECT id, i, max(i) OVER (PARTITION BY id, run) AS last FROM g), "
    "p AS (SELECT array_to_string(r.t[s.i:e], ' ') AS phrase, e - s.i + 1 AS tokens FROM (SELECT id, i, unnest(range(i + 1, last + 1)) AS e FROM s) s JOIN r USING (id)), "
    "c AS (SELECT phrase, CAST(any_value(tokens) AS INTEGER) AS tokens, count(*) AS count FROM p GROUP BY phrase HAVING count(*) >= 20), "
    "h AS (SELECT array_to_string(string_split(phrase, ' ')[:-2], ' ') AS part, count FROM c UNION ALL SELECT array_to_string(string_split(phrase, ' ')[2:], ' '), count FROM c) "
    "SELECT * FROM c WHERE NOT EXISTS (FROM h WHERE h.part = c.phrase AND h.count = c.count)"
)
