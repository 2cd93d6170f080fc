"""Graph jobs over the archive: mention communities, mention influence, reply threads and
repost cascades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.graph import connected_components, follow_to_root, pagerank
from topicflow.sources.tables import read_table


def _mentions(spark: SparkSession, root: str) -> DataFrame:
    """(src, dst, w): times dst appears in the mention lists of src's rows, self-mentions dropped."""
    rows = read_table(spark, root, "post_log", ["user_id", "mention_ids"])
    m = rows.select(F.col("user_id").alias("src"), F.explode("mention_ids").alias("dst"))
    m = m.where(F.col("dst").isNotNull() & (F.col("dst") != F.col("src")))
    return m.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("w"))


def _mention_nodes(spark: SparkSession, root: str) -> DataFrame:
    rows = read_table(spark, root, "post_log", ["user_id", "mention_ids"])
    authors = rows.select(F.col("user_id").alias("id"))
    mentioned = rows.select(F.explode("mention_ids").alias("id")).where(F.col("id").isNotNull())
    return authors.unionByName(mentioned).distinct()


def mention_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected communities of the undirected who-mentions-whom graph, with their sizes."""
    comp = connected_components(spark, _mention_nodes(spark, root), _mentions(spark, root))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("id").alias("user_id"), "component", "size")


def mention_influence_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank (damping 0.85) of the directed, mention-count weighted graph."""
    ranks = pagerank(spark, _mention_nodes(spark, root), _mentions(spark, root))
    return ranks.select(F.col("id").alias("user_id"), "score")


def reply_thread_roots(spark: SparkSession, root: str) -> DataFrame:
    """For every reply, the thread's root inside the archive and the number of links to it."""
    rows = read_table(spark, root, "post_log", ["post_id", "reply_to"])
    posts = rows.groupBy("post_id").agg(F.max("reply_to").alias("reply_to"))
    present = posts.select(F.col("post_id").alias("reply_to"), F.lit(True).alias("parent_present"))
    linked = posts.join(present, "reply_to", "left")
    nxt = F.when(F.col("parent_present"), F.col("reply_to"))
    walks = follow_to_root(spark, linked.select(F.col("post_id").alias("id"), nxt.alias("next")))
    ends = linked.select(
        F.col("post_id").alias("root"), (F.col("reply_to").isNotNull() & F.col("parent_present").isNull()).alias("missing")
    )
    replies = linked.where(F.col("reply_to").isNotNull()).select(F.col("post_id").alias("id"))
    out = replies.join(walks, "id").join(ends, "root", "left")
    return out.select(
        F.col("id").alias("post_id"), F.col("root").alias("root_id"), "depth", F.coalesce("missing", F.lit(False)).alias("missing_parent")
    )


def repost_cascades(spark: SparkSession, root: str) -> DataFrame:
    """Per reposted original: distinct reposts and reposters, first repost time, original present."""
    rows = read_table(spark, root, "post_log", ["post_id", "user_id", "created_at", "repost_of"])
    reposts = rows.where(F.col("repost_of").isNotNull())
    agg = reposts.groupBy(F.col("repost_of").alias("original_id")).agg(
        F.count_distinct("post_id").alias("reposts"),
        F.count_distinct("user_id").alias("reposters"),
        F.min("created_at").alias("first_repost_at"),
    )
    present = rows.select(F.col("post_id").alias("original_id")).distinct().withColumn("original_present", F.lit(True))
    return agg.join(present, "original_id", "left").select(
        "original_id", "reposts", "reposters", "first_repost_at", F.coalesce("original_present", F.lit(False)).alias("original_present")
    )


# ---------------------------------------------------------------- expected results as DuckDB SQL

REPOST_CASCADES_SQL = (
    "SELECT repost_of AS original_id, count(DISTINCT post_id) AS reposts, count(DISTINCT user_id) AS reposters, "
    "min(created_at) AT TIME ZONE 'UTC' AS first_repost_at, repost_of IN (SELECT post_id FROM post_log) AS original_present "
    "FROM post_log WHERE repost_of IS NOT NULL GROUP BY repost_of"
)
MENTION_COMPONENTS_SQL = (
    "WITH RECURSIVE e AS (SELECT user_id AS a, m AS b FROM (SELECT user_id, unnest(mention_ids) AS m FROM post_log) "
    "WHERE m IS NOT NULL AND m <> user_id), u AS (SELECT a, b FROM e UNION SELECT b, a FROM e), "
    "n AS (SELECT user_id AS id FROM post_log UNION SELECT m FROM (SELECT unnest(mention_ids) AS m FROM post_log) WHERE m IS NOT NULL), "
    "r(id, c) AS (SELECT id, id FROM n UNION SELECT u.b, r.c FROM r JOIN u ON u.a = r.id), "
    "comp AS (SELECT id, min(c) AS component FROM r GROUP BY id) "
    "SELECT id AS user_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"
)
REPLY_ROOTS_SQL = (
    "WITH RECURSIVE par AS (SELECT post_id, max(reply_to) AS parent FROM post_log GROUP BY post_id), "
    "walk(start, cur, depth, path) AS (SELECT post_id, post_id, 0, [post_id] FROM par WHERE parent IS NOT NULL "
    "UNION ALL SELECT w.start, p2.post_id, w.depth + 1, list_append(w.path, p2.post_id) FROM walk w "
    "JOIN par p1 ON p1.post_id = w.cur JOIN par p2 ON p2.post_id = p1.parent WHERE NOT list_contains(w.path, p2.post_id)), "
    "last AS (SELECT start, arg_max(cur, depth) AS cur, max(depth) AS depth, arg_max(path, depth) AS path FROM walk GROUP BY start) "
    "SELECT l.start AS post_id, "
    "CASE WHEN list_contains(l.path, p.parent) THEN NULL ELSE l.cur END AS root_id, "
    "CASE WHEN list_contains(l.path, p.parent) THEN NULL ELSE CAST(l.depth AS INTEGER) END AS depth, "
    "CASE WHEN list_contains(l.path, p.parent) THEN NULL ELSE p.parent IS NOT NULL AND p.parent NOT IN (SELECT post_id FROM par) END "
    "AS missing_parent FROM last l JOIN par p ON p.post_id = l.cur"
)
