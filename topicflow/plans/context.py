"""What lies behind a trend: example posts, and authors as they were at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import content_tokens, token_array
from topicflow.functions.time import utc_date
from topicflow.operators.ranking import top_n
from topicflow.plans.archive import DEDUPED_POST_LOG_SQL, dedupe_posts
from topicflow.plans.sqltext import stop_list_sql, tokens_sql, topic_rows_sql, utc, utc_day
from topicflow.plans.windows import archive_topics
from topicflow.sources.tables import read_table
from topicflow.workspace import materialize


def trending_topic_examples(spark: SparkSession, root: str, n: int = 5, examples: int = 3) -> DataFrame:
    """The most reposted original posts that use each day's top topics.

    Posts are matched and ranked by their ids; only the few chosen ones are joined to their texts.
    """
    daily = archive_topics(spark, root).groupBy(utc_date("created_at").alias("day"), "topic").agg(F.count("*").alias("count"))
    top = materialize(top_n(daily, ["day"], [F.desc("count"), F.asc("topic")], n).select("day", "rank", "topic"))
    posts = dedupe_posts(read_table(spark, root, "post_log", ["post_id", "ingested_at", "created_at", "repost_of", "text"]))
    posts = posts.where("created_at is not null and repost_of is null")
    used = posts.select("post_id", utc_date("created_at").alias("day"), token_array("text").alias("tokens"))
    used = used.select("post_id", "day", F.explode(F.array_distinct(content_tokens("tokens"))).alias("topic"))
    log = read_table(spark, root, "post_log", ["post_id", "repost_of"]).where("repost_of is not null")
    reposts = log.groupBy("repost_of").agg(F.count_distinct("post_id").alias("reposts")).withColumnRenamed("repost_of", "post_id")
    candidates = used.join(top, ["day", "topic"]).join(reposts, "post_id", "left").withColumn("reposts", F.coalesce("reposts", F.lit(0)).cast("long"))
    chosen = materialize(top_n(candidates, ["day", "rank"], [F.desc("reposts"), F.asc("post_id")], examples, "example"))
    return chosen.join(posts.select("post_id", "text"), "post_id").select("day", "rank", "topic", "example", "post_id", "reposts", "text")


def posts_with_profile_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Every post with the version of its author's profile that held when it was written.

    Versions become intervals that don't overlap, so each post meets one at most, and a join that
    is skewed by busy authors can be split.
    """
    posts = dedupe_posts(read_table(spark, root, "post_log", ["post_id", "ingested_at", "user_id", "created_at"])).drop("ingested_at")
    columns = ["screen_name", "location", "time_zone", "followers_count"]
    versions = read_table(spark, root, "accounts", ["user_id", "updated_at", *columns]).dropDuplicates(["user_id", "updated_at"])
    # All versions of an account in one row: an account changes its profile a few times a year.
    history = versions.groupBy(F.col("user_id").alias("author")).agg(F.sort_array(F.collect_list(F.struct("updated_at", *columns))).alias("h"))
    until = F.transform("h", lambda x, i: F.struct(x.alias("version"), F.get("h", i + 1)["updated_at"].alias("until")))
    history = history.select("author", F.inline(until)).select("author", "until", F.col("version.updated_at").alias("profile_at"), *(f"version.{c}" for c in columns))
    held = (F.col("user_id") == F.col("author")) & (F.col("created_at") >= F.col("profile_at")) & (F.col("until").isNull() | (F.col("created_at") < F.col("until")))
    return posts.join(history, held, "left").select("post_id", "user_id", "created_at", "profile_at", *columns)


# ---------------------------------------------------------------- expected results as DuckDB SQL

_TOP = (
    "SELECT day, topic, CAST(rank AS INTEGER) AS rank FROM (SELECT day, topic, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, topic) AS rank FROM ("
    f"{topic_rows_sql(utc_day('p.created_at') + ' AS day', where='p.created_at IS NOT NULL')}) GROUP BY day, topic) WHERE rank <= 5"
)
TOP_TOPIC_EXAMPLES_SQL = (
    f"WITH top AS ({_TOP}), p AS (SELECT post_id, CAST(created_at AS DATE) AS day, text FROM ({DEDUPED_POST_LOG_SQL}) WHERE created_at IS NOT NULL AND repost_of IS NULL), "
    f"u AS (SELECT DISTINCT post_id, day, t.topic FROM p, unnest({tokens_sql('text')}) AS t(topic) WHERE text IS NOT NULL AND t.topic NOT IN ({stop_list_sql()})), "
    "r AS (SELECT repost_of, count(DISTINCT post_id) AS reposts FROM post_log GROUP BY repost_of), "
    "c AS (SELECT top.day, top.rank, top.topic, u.post_id, coalesce(r.reposts, 0) AS reposts FROM top JOIN u USING (day, topic) LEFT JOIN r ON r.repost_of = u.post_id) "
    "SELECT c.day, c.rank, c.topic, c.example, c.post_id, c.reposts, p.text FROM (SELECT *, CAST(row_number() OVER (PARTITION BY day, rank ORDER BY reposts DESC, post_id) AS INTEGER) AS example FROM c) c "
    "JOIN p USING (post_id) WHERE example <= 3"
)
POSTS_WITH_PROFILE_SQL = (
    f"SELECT p.post_id, p.user_id, p.created_at, a.at AS profile_at, a.screen_name, a.location, a.time_zone, a.followers_count FROM ({DEDUPED_POST_LOG_SQL}) p "
    f"ASOF LEFT JOIN (SELECT DISTINCT ON (user_id, updated_at) *, {utc('updated_at')} AS at FROM accounts) a ON p.user_id = a.user_id AND p.created_at >= a.at"
)
