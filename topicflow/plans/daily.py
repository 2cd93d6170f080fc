"""Daily trend jobs over the post archive.

Each job ranks topics (or hashtags, mentions, domains, phrases) within a UTC day. Ranking
always breaks ties by the item ascending and cuts at N even inside a tie. Occurrences are
those of rows with a known ``created_at``; repeated deliveries count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.text import content_tokens, token_array
from topicflow.functions.text import stop_list_sql as spark_stop_list
from topicflow.functions.time import day_start, utc_date, utc_hour
from topicflow.operators.daily import by_desc, daily_topic_counts, fan_out_days, previous_day_counts, shift_days
from topicflow.operators.ranking import top_n
from topicflow.operators.topics import deal_topics, extract_topics
from topicflow.plans.sqltext import stop_list_sql, tokens_sql, topic_rows_sql, utc, utc_day
from topicflow.sources.tables import read_table
from topicflow.workspace import materialize


def dated_topics(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Topic occurrences of archive rows with a time: day, created_at, extra columns, topic."""
    posts = read_table(spark, root, "post_log", ["created_at", *extra, "text"]).where(F.col("created_at").isNotNull())
    return extract_topics(posts).withColumn("day", utc_date("created_at"))


def daily_counts(spark: SparkSession, root: str, counts_table: str | None = None, reused: bool = False) -> DataFrame:
    """Occurrences per (day, topic): from the day-partitioned counts table when one is given
    (see ``archive.build_daily_topic_counts``), else computed from the archive's texts.

    ``reused`` marks a job that reads the counts several times; computed counts are then
    materialized once so the texts are tokenized once.
    """
    if counts_table:
        return spark.read.parquet(counts_table).select("day", "topic", "count").where(F.col("topic").isNotNull())
    counts = daily_topic_counts(dated_topics(spark, root))
    return materialize(counts) if reused else counts


def _rank_daily(df: DataFrame, n: int, *order: str, item: str = "topic", group: tuple[str, ...] = ("day",)) -> DataFrame:
    return top_n(df, list(group), by_desc(*order, item), n)


def _rank_scores(df: DataFrame, n: int, score: str) -> DataFrame:
    """Rank by a floating-point score rounded to 11 significant digits, so scores that are equal in
    exact arithmetic but summed in a different order still tie and fall back to the topic."""
    keyed = df.withColumn("_key", F.format_string("%.10e", F.col(score)).cast("double"))
    return top_n(keyed, ["day"], [F.desc("_key"), F.asc("topic")], n)


def latest_profiles(spark: SparkSession, root: str, columns: tuple[str, ...]) -> DataFrame:
    """Newest account version per user_id, reduced within each task before the shuffle."""
    acc = read_table(spark, root, "accounts", ["user_id", "updated_at", *columns])
    latest = F.max_by(F.struct(*columns), "updated_at")
    return acc.groupBy("user_id").agg(latest.alias("p")).select("user_id", "p.*")


# ---------------------------------------------------------------- trend scores


def slope_trending_topics(spark: SparkSession, root: str, n: int = 5, counts_table: str | None = None) -> DataFrame:
    """Top topics per day by rise over the previous day's count (absent counts are 0)."""
    d = previous_day_counts(daily_counts(spark, root, counts_table, reused=True)).withColumn("slope", F.col("count") - F.col("previous"))
    return _rank_daily(d, n, "slope").select("day", "rank", "topic", "count", "previous", "slope")


# Least-squares slope of 24 hourly counts on hours 0..23: sum((h - 11.5) * c_h) / 1150.
_HOUR_MEAN, _HOUR_SXX = 11.5, 1150.0


def regression_slope_trends(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top topics per day by the OLS slope of their hourly counts within the day.

    With absent hours counted as zero the slope reduces to a sum over occurrences, so it is
    a single partial aggregate per (day, topic).
    """
    t = dated_topics(spark, root).withColumn("h", utc_hour("created_at"))
    agg = t.groupBy("day", "topic").agg(
        (F.sum(F.col("h") - _HOUR_MEAN) / _HOUR_SXX).alias("slope"), F.count(F.lit(1)).alias("count")
    )
    return _rank_daily(agg, n, "slope").select("day", "rank", "topic", "slope", "count")


HALF_LIFE_S = 6 * 3600
LOOKBACK_DAYS = 7


def decayed_topic_scores(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top topics at each day's end by frequency decayed with a six-hour half-life over 7 days.

    Each (day, topic) first sums its occurrences decayed to that day's end; carrying that sum
    k days forward only multiplies it by 0.5^(24k/6), so the 7-day look-back is a fan-out of
    the daily aggregate rather than of the occurrences.
    """
    t = dated_topics(spark, root)
    day_end = F.unix_seconds(day_start(F.date_add("day", 1)))
    weight = F.pow(F.lit(0.5), (day_end - F.unix_seconds("created_at")) / HALF_LIFE_S)
    own = materialize(t.groupBy("day", "topic").agg(F.sum(weight).alias("own")))
    carried = fan_out_days(own, range(LOOKBACK_DAYS)).select(
        "day", "topic", (F.col("own") * F.pow(F.lit(0.5), F.col("offset") * (86400 / HALF_LIFE_S))).alias("part")
    )
    days = own.select("day").distinct()
    scores = carried.join(days, "day", "left_semi").groupBy("day", "topic").agg(F.sum("part").alias("score"))
    return _rank_scores(scores, n, "score").select("day", "rank", "topic", "score")


def burst_topics(spark: SparkSession, root: str, n: int = 5, min_count: int = 20, counts_table: str | None = None) -> DataFrame:
    """Topics whose count jumps above their own previous week: z = (c - mean) / (std + 1)."""
    daily = daily_counts(spark, root, counts_table, reused=True)
    hist = (
        fan_out_days(daily, range(1, 8))
        .groupBy("day", "topic")
        .agg(F.collect_list(F.col("count").cast("double")).alias("past"))
    )
    cand = daily.where(F.col("count") >= min_count).join(hist, ["day", "topic"], "left")
    # Days without the topic count as zero. Sorted, so that equal histories give equal sums and ties stay ties.
    week = F.coalesce("past", F.array().cast("array<double>"))
    cand = cand.withColumn("week", F.array_sort(F.concat(week, F.array_repeat(F.lit(0.0), 7 - F.size(week)))))
    cand = cand.withColumn("mean", F.aggregate("week", F.lit(0.0), lambda a, x: a + x) / 7.0)
    square = F.aggregate(F.transform("week", lambda x: F.pow(x - F.col("mean"), 2)), F.lit(0.0), lambda a, x: a + x)
    z = cand.withColumn("z", (F.col("count") - F.col("mean")) / (F.sqrt(square / 7.0) + 1.0))
    return _rank_daily(z, n, "z").select("day", "rank", "topic", "count", "z")


def tfidf_daily_topics(spark: SparkSession, root: str, n: int = 5, counts_table: str | None = None) -> DataFrame:
    """Top topics per day by count * ln(D / df): frequent that day, rare on other days."""
    daily = daily_counts(spark, root, counts_table, reused=True)
    df_x = daily.groupBy("topic").agg(F.count(F.lit(1)).alias("df"))
    n_days = daily.select(F.count_distinct("day")).scalar()
    scored = daily.join(df_x, "topic").withColumn("score", F.col("count") * F.ln(n_days / F.col("df")))
    return _rank_daily(scored, n, "score").select("day", "rank", "topic", "count", "score")


def topic_rank_changes(spark: SparkSession, root: str, n: int = 10, counts_table: str | None = None) -> DataFrame:
    """Each day's top topics with their rank that day and on the previous day.

    The previous-day rank of a listed topic is one plus the number of topics that beat it on
    that day. Only the top-N list (at most N rows per day) is broadcast against the previous
    day's counts, so no day's full vocabulary is ever sorted in one task.
    """
    daily = daily_counts(spark, root, counts_table, reused=True)
    top = _rank_daily(daily, n, "count").select("day", "topic", "rank")
    probe = (
        top.join(shift_days(daily, 1).withColumnRenamed("count", "pc"), ["day", "topic"], "left")
        .select(F.date_sub("day", 1).alias("pday"), F.col("day").alias("tday"), F.col("topic").alias("t"), "pc")
        .where(F.col("pc").isNotNull())
    )
    # The probe side is bounded by N rows per day.
    beaters = daily.join(
        probe,
        (daily["day"] == probe["pday"])
        & ((daily["count"] > probe["pc"]) | ((daily["count"] == probe["pc"]) & (daily["topic"] < probe["t"]))),
    )
    better = beaters.groupBy("tday", "t").agg(F.count(F.lit(1)).alias("ahead"))
    prev_rank = probe.join(better, ["tday", "t"], "left").select(
        F.col("tday").alias("day"), F.col("t").alias("topic"), (F.coalesce("ahead", F.lit(0)) + 1).cast("int").alias("prev_rank")
    )
    return top.join(prev_rank, ["day", "topic"], "left").select("day", "topic", "rank", "prev_rank")


def emerging_topics(spark: SparkSession, root: str, min_count: int = 10, counts_table: str | None = None) -> DataFrame:
    """Topics already frequent on the first day they ever appear."""
    first = daily_counts(spark, root, counts_table).groupBy("topic").agg(
        F.min("day").alias("first_day"), F.min_by("count", "day").alias("count")
    )
    return first.where(F.col("count") >= min_count).select("topic", "first_day", "count")


def topic_lifetime(spark: SparkSession, root: str, min_count: int = 100) -> DataFrame:
    """First and last sighting, active days and occurrences of frequent topics."""
    per_day = dated_topics(spark, root).groupBy("topic", "day").agg(
        F.min("created_at").alias("a"), F.max("created_at").alias("b"), F.count(F.lit(1)).alias("c")
    )
    life = per_day.groupBy("topic").agg(
        F.min("a").alias("first_seen"),
        F.max("b").alias("last_seen"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("c").alias("count"),
    )
    return life.where(F.col("count") >= min_count)


def late_rows_restatement(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Each day's first top-N edition (rows ingested by day end + 1 hour) against the final one."""
    t = dated_topics(spark, root, ("ingested_at",))
    cutoff = F.unix_micros(day_start(F.date_add("day", 1))) + 3600 * 1_000_000
    counts = materialize(
        t.groupBy("day", "topic").agg(
            F.count_if(F.unix_micros("ingested_at") < cutoff).alias("c_first"), F.count(F.lit(1)).alias("c_final")
        )
    )
    first = _rank_daily(counts.where(F.col("c_first") > 0), n, "c_first").select(
        "day", "rank", F.col("topic").alias("topic_first"), F.col("c_first").alias("count_first")
    )
    final = _rank_daily(counts, n, "c_final").select(
        "day", "rank", F.col("topic").alias("topic_final"), F.col("c_final").alias("count_final")
    )
    both = first.join(final, ["day", "rank"], "full")
    same = F.col("topic_first").eqNullSafe(F.col("topic_final")) & F.col("count_first").eqNullSafe(F.col("count_final"))
    return both.withColumn("changed", ~same).select(
        "day", "rank", "topic_first", "count_first", "topic_final", "count_final", "changed"
    )


# ---------------------------------------------------------------- who posts


HEAVY_SHARE = 0.02
#: Posts whose topics one task counts for user groups, and tasks that one author's posts are dealt to.
TASK_POSTS, AUTHOR_SHARES = 100_000, 8


def trending_without_heavy_posters(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Daily top topics after dropping, per day, users with more than 2% of that day's rows.

    At most 1/0.02 users can exceed the share on a day, so the per-day heavy list is
    bounded and is broadcast to the anti-join.
    """
    rows = read_table(spark, root, "post_log", ["created_at", "user_id", "text"]).where(F.col("created_at").isNotNull())
    rows = rows.withColumn("day", utc_date("created_at"))
    per_user = materialize(rows.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("r")))
    per_day = per_user.groupBy("day").agg(F.sum("r").alias("total"))
    heavy = per_user.join(per_day, "day").where(F.col("r") > HEAVY_SHARE * F.col("total")).select("day", "user_id")
    kept = rows.join(heavy, ["day", "user_id"], "left_anti")
    counts = extract_topics(kept).groupBy("day", "topic").agg(F.count(F.lit(1)).alias("count"))
    n_heavy = heavy.groupBy("day").agg(F.count(F.lit(1)).alias("heavy_posters"))
    ranked = _rank_daily(counts, n, "count")
    return ranked.join(n_heavy, "day", "left").select(
        "day", "rank", "topic", "count", F.coalesce("heavy_posters", F.lit(0)).cast("bigint").alias("heavy_posters")
    )


def _user_topic_day(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences per (day, topic, user): the pre-aggregate that joins with profiles.

    Aggregating before the join collapses a prolific account's rows to one per topic and
    day, so a hot user_id no longer skews the join.
    """
    return dated_topics(spark, root, ("user_id",)).groupBy("day", "topic", "user_id").agg(F.count(F.lit(1)).alias("c"))


def topic_author_reach(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top topics per day by distinct authors, then occurrences."""
    reach = _user_topic_day(spark, root).groupBy("day", "topic").agg(
        F.count(F.lit(1)).alias("authors"), F.sum("c").alias("count")
    )
    return _rank_daily(reach, n, "authors", "count").select("day", "rank", "topic", "authors", "count")


def topic_author_concentration(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """For each day's top topics, the author contributing most and their share of the count."""
    utd = materialize(_user_topic_day(spark, root))
    daily = utd.groupBy("day", "topic").agg(F.sum("c").alias("count"))
    top = _rank_daily(daily, n, "count")
    # The top list holds at most n rows per day.
    mine = utd.join(top.select("day", "topic"), ["day", "topic"], "left_semi")
    best = mine.groupBy("day", "topic").agg(
        F.max_by("user_id", F.struct(F.col("c"), -F.col("user_id"))).alias("top_user"),
        F.max("c").alias("top_c"),
    )
    return top.join(best, ["day", "topic"]).select(
        "day", "rank", "topic", "count", "top_user", (F.col("top_c") / F.col("count")).alias("share")
    )


def follower_weighted_trends(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top topics per day with each occurrence weighted by 1 + ln(1 + followers)."""
    prof = latest_profiles(spark, root, ("followers_count",))
    weighted = _user_topic_day(spark, root).join(prof, "user_id", "left").withColumn(
        "w", F.coalesce(1 + F.log1p("followers_count"), F.lit(1.0))
    )
    scores = weighted.groupBy("day", "topic").agg(F.sum(F.col("c") * F.col("w")).alias("score"))
    return _rank_scores(scores, n, "score").select("day", "rank", "topic", "score")


def trends_by_time_zone(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Top topics per day for each author time zone (null for unknown)."""
    prof = latest_profiles(spark, root, ("time_zone",))
    g = _user_topic_day(spark, root).join(prof, "user_id", "left")
    counts = g.groupBy("day", "time_zone", "topic").agg(F.sum("c").alias("count"))
    return _rank_daily(counts, n, "count", group=("day", "time_zone")).select("day", "time_zone", "rank", "topic", "count")


def trends_by_user_group(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top topics per day within each user group; a user counts in full in each of their groups.

    Posts meet their authors' groups before they are cut into topics, as a text is much smaller than
    its topics. A topic is sent once with the list of its author's groups and only counted for each
    of them where all its uses of the day meet. The number of tasks grows with the posts, so that
    each task's counts stay small, and a prolific account's posts are dealt to several tasks.
    """
    members = read_table(spark, root, "group_members", ["group_id", "user_id"]).groupBy("user_id").agg(F.collect_set("group_id").alias("groups"))
    members = members.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(AUTHOR_SHARES - 1))))
    posts = read_table(spark, root, "post_log", ["created_at", "user_id", "text"]).where(F.col("created_at").isNotNull())
    size = posts.agg(F.count("*").alias("posts"), F.count_distinct(utc_date("created_at")).alias("days")).first()
    tasks = size.posts // TASK_POSTS + 1
    posts = posts.withColumn("share", F.pmod(F.xxhash64("created_at", "text"), F.lit(AUTHOR_SHARES)).cast("int")).repartition(tasks, "user_id", "share")
    grouped = posts.join(members.repartition(tasks, "user_id", "share").hint("merge"), ["user_id", "share"])
    topics = extract_topics(grouped.select(utc_date("created_at").alias("day"), "groups", "text"))
    topics = deal_topics(topics, "day", size.days, tasks).select("day", "slice", F.explode("groups").alias("group_id"), "topic")
    counts = topics.groupBy("day", "slice", "group_id", "topic").agg(F.count(F.lit(1)).alias("count"))
    return _rank_daily(counts, n, "count", group=("day", "group_id")).select("day", "group_id", "rank", "topic", "count")


def _norm_lang():
    return F.lower(F.trim("lang"))


def trends_by_language(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Top topics per day within each post language (trimmed, lowercased; null its own group)."""
    t = dated_topics(spark, root, ("lang",)).withColumn("lang", _norm_lang())
    counts = t.groupBy("day", "lang", "topic").agg(F.count(F.lit(1)).alias("count"))
    return _rank_daily(counts, n, "count", group=("day", "lang")).select("day", "lang", "rank", "topic", "count")


def trends_by_country(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """Top topics per day for each tagged country code (trimmed, uppercased)."""
    posts = read_table(spark, root, "post_log", ["created_at", "place", "text"])
    cc = F.upper(F.trim(F.col("place.country_code")))
    posts = posts.where(F.col("created_at").isNotNull()).select(
        "created_at", cc.alias("country_code"), "text"
    ).where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))
    t = extract_topics(posts).withColumn("day", utc_date("created_at"))
    counts = t.groupBy("day", "country_code", "topic").agg(F.count(F.lit(1)).alias("count"))
    return _rank_daily(counts, n, "count", group=("day", "country_code")).select(
        "day", "country_code", "rank", "topic", "count"
    )


# ---------------------------------------------------------------- entities and phrases


def _dated_rows(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    rows = read_table(spark, root, "post_log", ["created_at", *columns]).where(F.col("created_at").isNotNull())
    return rows.withColumn("day", utc_date("created_at"))


def hashtag_trends(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top hashtags per day from the hashtag lists, case-insensitive."""
    tags = _dated_rows(spark, root, ["hashtags"]).select("day", F.explode("hashtags").alias("tag"))
    tags = tags.select("day", F.lower(F.trim("tag")).alias("tag")).where(F.col("tag").isNotNull() & (F.col("tag") != ""))
    counts = tags.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("count"))
    return _rank_daily(counts, n, "count", item="tag").select("day", "rank", "tag", "count")


def mention_trends(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Most-mentioned user ids per day."""
    m = _dated_rows(spark, root, ["mention_ids"]).select("day", F.explode("mention_ids").alias("user_id"))
    counts = m.where(F.col("user_id").isNotNull()).groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("count"))
    return _rank_daily(counts, n, "count", item="user_id").select("day", "rank", "user_id", "count")


def link_domain_trends(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Most-linked web domains per day: the host between '://' and the next '/', '?' or '#'."""
    u = _dated_rows(spark, root, ["urls"]).select("day", F.explode("urls").alias("url"))
    dom = F.lower(F.regexp_extract("url", r"://([^/?#]*)", 1))
    d = u.where(F.col("url").contains("://")).select("day", dom.alias("domain"))
    counts = d.groupBy("day", "domain").agg(F.count(F.lit(1)).alias("count"))
    return _rank_daily(counts, n, "count", item="domain").select("day", "rank", "domain", "count")


def phrase_trends(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Top two-word phrases per day: adjacent tokens of a text, neither a stop word."""
    rows = _dated_rows(spark, root, ["text"]).select("day", token_array("text").alias("tok"))
    stop = spark_stop_list()
    pairs = F.expr(
        "filter(transform(tok, (t, i) -> CASE WHEN i + 1 < size(tok) "
        f"AND NOT t IN ({stop}) AND NOT get(tok, i + 1) IN ({stop}) "
        "THEN concat(t, ' ', get(tok, i + 1)) END), p -> p IS NOT NULL)"
    )
    ph = rows.select("day", F.explode(pairs).alias("phrase"))
    counts = ph.groupBy("day", "phrase").agg(F.count(F.lit(1)).alias("count"))
    return _rank_daily(counts, n, "count", item="phrase").select("day", "rank", "phrase", "count")


# Topics per day whose pairs give the first lower bound for the pruned pair count.
PAIR_CANDIDATE_TOPICS = 50


def _pairs(ts_col: str) -> F.Column:
    """Every unordered pair (a < b) of a sorted array of distinct strings."""
    n_ts = F.size(ts_col)
    idx = F.sequence(F.lit(0), F.greatest(n_ts - 1, F.lit(0)))
    ij = F.filter(F.flatten(F.transform(idx, lambda i: F.transform(idx, lambda j: F.array(i, j)))), lambda p: p[0] < p[1])
    return F.transform(ij, lambda p: F.struct(F.get(F.col(ts_col), p[0]).alias("a"), F.get(F.col(ts_col), p[1]).alias("b")))


def _pair_counts(rows: DataFrame, ts_col: str) -> DataFrame:
    pairs = rows.where(F.size(ts_col) >= 2).select("day", F.explode(_pairs(ts_col)).alias("pr"))
    return pairs.groupBy("day", F.col("pr.a").alias("topic_a"), F.col("pr.b").alias("topic_b")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def topic_cooccurrence_pairs(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per day, the topic pairs found together in most rows (each pair once per row), exactly.

    A pair cannot occur in more rows than either of its topics, so pairs are only formed
    among topics frequent enough to reach the day's top N. The bar L comes from the pairs of
    each day's most widespread topics: their N-th best count is a lower bound on the true
    N-th best, so any pair in the true top N (ties included) has both topics in at least L
    rows. Rows then pair only their topics that clear L, instead of all their topics.
    """
    rows = _dated_rows(spark, root, ["text"]).select("day", token_array("text").alias("tok"))
    rows = rows.select("day", F.array_sort(F.array_distinct(content_tokens("tok"))).alias("ts"))
    rows = rows.where(F.size("ts") >= 2).withColumn("rid", F.monotonically_increasing_id())
    occ = rows.select("rid", "day", F.explode("ts").alias("topic"))
    spread = materialize(occ.groupBy("day", "topic").agg(F.count(F.lit(1)).alias("df")))

    # At most PAIR_CANDIDATE_TOPICS topics per day: bounded, broadcast to every row.
    cand = top_n(spread, ["day"], [F.desc("df"), F.asc("topic")], PAIR_CANDIDATE_TOPICS)
    cand = cand.groupBy("day").agg(F.collect_list("topic").alias("cand"))
    with_cand = rows.join(cand, "day").select("day", F.array_sort(F.array_intersect("ts", "cand")).alias("cs"))
    first = top_n(_pair_counts(with_cand, "cs"), ["day"], [F.desc("rows"), F.asc("topic_a"), F.asc("topic_b")], n)
    best = first.groupBy("day").agg(F.count(F.lit(1)).alias("k"), F.min("rows").alias("nth"))
    # Every day gets a bar; a day with fewer than n candidate pairs gets no pruning (bar 1).
    bar = cand.select("day").join(best, "day", "left").select(
        "day", F.when(F.col("k") >= n, F.col("nth")).otherwise(F.lit(1)).alias("bar")
    )

    # One bar per day: bounded, broadcast.
    frequent = spread.join(bar, "day").where(F.col("df") >= F.col("bar")).select("day", "topic")
    kept = occ.join(frequent, ["day", "topic"]).groupBy("rid", "day").agg(F.array_sort(F.collect_list("topic")).alias("fs"))
    ranked = top_n(_pair_counts(kept, "fs"), ["day"], [F.desc("rows"), F.asc("topic_a"), F.asc("topic_b")], n)
    return ranked.select("day", "rank", "topic_a", "topic_b", "rows")


def user_topic_affinity(spark: SparkSession, root: str, n: int = 3, min_rows: int = 50) -> DataFrame:
    """For authors with at least ``min_rows`` archive rows, their most used topics."""
    posts = read_table(spark, root, "post_log", ["user_id", "text"])
    active = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("r")).where(F.col("r") >= min_rows).select("user_id")
    counts = extract_topics(posts).groupBy("user_id", "topic").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.join(active, "user_id", "left_semi")
    return top_n(counts, ["user_id"], by_desc("count", "topic"), n).select("user_id", "rank", "topic", "count")


def global_top_topics(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The most frequent topics over the whole archive, whatever their time."""
    posts = read_table(spark, root, "post_log", ["text"])
    counts = extract_topics(posts).groupBy("topic").agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc("topic")).limit(n)
    # The limit leaves n rows, so ranking them in one partition is fine.
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc("topic")))
    return top.select(rank.alias("rank"), "topic", "count")


# ---------------------------------------------------------------- expected results as DuckDB SQL

_OCC = topic_rows_sql(
    f"{utc_day('p.created_at')} AS day, {utc('p.created_at')} AS created_at, {utc('p.ingested_at')} AS ingested_at, "
    "p.user_id, p.lang",
    where="p.created_at IS NOT NULL",
)
_DAILY = f"SELECT day, topic, count(*) AS count FROM ({_OCC}) GROUP BY ALL"


def _ranked(inner: str, order: str, n: int, cols: str, part: str = "day") -> str:
    return (
        f"SELECT {cols} FROM (SELECT *, CAST(row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS INTEGER) AS rank "
        f"FROM ({inner})) WHERE rank <= {n}"
    )


DAILY_SLOPE_TOP5_SQL = _ranked(
    f"WITH d AS ({_DAILY}) SELECT d.day, d.topic, d.count, COALESCE(p.count, 0) AS previous, "
    "d.count - COALESCE(p.count, 0) AS slope FROM d LEFT JOIN d p ON p.topic = d.topic AND p.day + 1 = d.day",
    "slope DESC, topic", 5, "day, rank, topic, count, previous, slope",
)
DAILY_REGRESSION_SLOPE_TOP5_SQL = _ranked(
    f"WITH o AS ({_OCC}), hc AS (SELECT day, topic, hour(created_at) AS h, count(*) AS c FROM o GROUP BY ALL), "
    "k AS (SELECT DISTINCT day, topic FROM hc), g AS (SELECT k.day, k.topic, r.h, COALESCE(hc.c, 0) AS c "
    "FROM k CROSS JOIN range(24) r(h) LEFT JOIN hc ON hc.day = k.day AND hc.topic = k.topic AND hc.h = r.h) "
    "SELECT day, topic, regr_slope(c, r_h) AS slope, sum(c)::BIGINT AS count FROM (SELECT *, CAST(h AS DOUBLE) AS r_h FROM g) GROUP BY ALL",
    "round(slope, 9) DESC, topic", 5, "day, rank, topic, slope, count",
)
DAILY_DECAYED_TOP5_SQL = _ranked(
    f"WITH o AS ({_OCC}), ds AS (SELECT DISTINCT day FROM o) "
    "SELECT ds.day, o.topic, sum(pow(0.5, (epoch(CAST(ds.day + 1 AS TIMESTAMP)) - epoch(o.created_at)) / 21600.0)) AS score "
    "FROM ds JOIN o ON o.created_at >= CAST(ds.day + 1 AS TIMESTAMP) - INTERVAL 7 DAY AND o.created_at < CAST(ds.day + 1 AS TIMESTAMP) "
    "GROUP BY ALL",
    "CAST(printf('%.10e', score) AS DOUBLE) DESC, topic", 5, "day, rank, topic, score",
)
DAILY_BURST_TOP5_SQL = _ranked(
    f"WITH d AS ({_DAILY}), c AS (SELECT * FROM d WHERE count >= 20), "
    "h AS (SELECT c.day, c.topic, c.count, r.k, COALESCE(p.count, 0) AS pc FROM c CROSS JOIN range(1, 8) r(k) "
    "LEFT JOIN d p ON p.topic = c.topic AND p.day + CAST(r.k AS INTEGER) = c.day) "
    "SELECT day, topic, count, (count - avg(pc)) / (stddev_pop(pc) + 1) AS z FROM h GROUP BY day, topic, count",
    "round(z, 9) DESC, topic", 5, "day, rank, topic, count, z",
)
DAILY_TFIDF_TOP5_SQL = _ranked(
    f"WITH d AS ({_DAILY}), n AS (SELECT count(DISTINCT day) AS nd FROM d), f AS (SELECT topic, count(*) AS df FROM d GROUP BY topic) "
    "SELECT d.day, d.topic, d.count, d.count * ln(n.nd / f.df) AS score FROM d JOIN f USING (topic) CROSS JOIN n",
    "score DESC, topic", 5, "day, rank, topic, count, score",
)
DAILY_RANK_CHANGES_SQL = (
    f"WITH d AS ({_DAILY}), r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, topic) AS rk FROM d) "
    "SELECT r.day, r.topic, CAST(r.rk AS INTEGER) AS rank, CAST(p.rk AS INTEGER) AS prev_rank FROM r "
    "LEFT JOIN r p ON p.topic = r.topic AND p.day + 1 = r.day WHERE r.rk <= 10"
)
EMERGING_TOPICS_SQL = (
    f"WITH d AS ({_DAILY}), f AS (SELECT topic, min(day) AS first_day FROM d GROUP BY topic) "
    "SELECT f.topic, f.first_day, d.count FROM f JOIN d ON d.topic = f.topic AND d.day = f.first_day WHERE d.count >= 10"
)
TOPIC_LIFETIME_SQL = (
    "SELECT topic, min(created_at) AS first_seen, max(created_at) AS last_seen, count(DISTINCT day) AS active_days, "
    f"count(*) AS count FROM ({_OCC}) GROUP BY topic HAVING count(*) >= 100"
)
LATE_ROWS_RESTATEMENT_SQL = (
    f"WITH o AS ({_OCC}), c AS (SELECT day, topic, "
    "count_if(ingested_at < CAST(day + 1 AS TIMESTAMP) + INTERVAL 1 HOUR) AS cf, count(*) AS cl FROM o GROUP BY ALL), "
    "f AS (SELECT day, topic, cf, row_number() OVER (PARTITION BY day ORDER BY cf DESC, topic) AS rk FROM c WHERE cf > 0), "
    "l AS (SELECT day, topic, cl, row_number() OVER (PARTITION BY day ORDER BY cl DESC, topic) AS rk FROM c) "
    "SELECT COALESCE(f.day, l.day) AS day, CAST(COALESCE(f.rk, l.rk) AS INTEGER) AS rank, f.topic AS topic_first, "
    "f.cf AS count_first, l.topic AS topic_final, l.cl AS count_final, "
    "(f.topic IS DISTINCT FROM l.topic OR f.cf IS DISTINCT FROM l.cl) AS changed "
    "FROM (SELECT * FROM f WHERE rk <= 5) f FULL JOIN (SELECT * FROM l WHERE rk <= 5) l ON f.day = l.day AND f.rk = l.rk"
)
DAILY_TOP5_WITHOUT_HEAVY_POSTERS_SQL = (
    f"WITH r AS (SELECT {utc_day('created_at')} AS day, user_id FROM post_log WHERE created_at IS NOT NULL), "
    "u AS (SELECT day, user_id, count(*) AS r FROM r GROUP BY ALL), t AS (SELECT day, sum(r) AS total FROM u GROUP BY day), "
    "h AS (SELECT u.day, u.user_id FROM u JOIN t USING (day) WHERE u.r > 0.02 * t.total), "
    "hn AS (SELECT day, count(*) AS heavy_posters FROM h GROUP BY day), "
    f"o AS ({_OCC}), c AS (SELECT day, topic, count(*) AS count FROM o "
    "WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.day = o.day AND h.user_id = o.user_id) GROUP BY ALL) "
    "SELECT x.day, x.rank, x.topic, x.count, COALESCE(hn.heavy_posters, 0) AS heavy_posters FROM ("
    + _ranked("SELECT * FROM c", "count DESC, topic", 5, "day, rank, topic, count")
    + ") x LEFT JOIN hn USING (day)"
)
DAILY_AUTHOR_REACH_TOP5_SQL = _ranked(
    f"SELECT day, topic, count(DISTINCT user_id) AS authors, count(*) AS count FROM ({_OCC}) GROUP BY ALL",
    "authors DESC, count DESC, topic", 5, "day, rank, topic, authors, count",
)
DAILY_AUTHOR_CONCENTRATION_SQL = (
    f"WITH o AS ({_OCC}), d AS (SELECT day, topic, count(*) AS count FROM o GROUP BY ALL), "
    "u AS (SELECT day, topic, user_id, count(*) AS c FROM o GROUP BY ALL), "
    "b AS (SELECT day, topic, user_id AS top_user, c AS top_c FROM (SELECT *, row_number() OVER "
    "(PARTITION BY day, topic ORDER BY c DESC, user_id) AS rn FROM u) WHERE rn = 1) "
    "SELECT t.day, t.rank, t.topic, t.count, b.top_user, b.top_c / t.count AS share FROM ("
    + _ranked("SELECT * FROM d", "count DESC, topic", 5, "day, rank, topic, count")
    + ") t JOIN b USING (day, topic)"
)
_LATEST_ACCOUNT = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC) AS rn FROM accounts) WHERE rn = 1"
)
DAILY_FOLLOWER_WEIGHTED_TOP5_SQL = _ranked(
    f"SELECT o.day, o.topic, sum(COALESCE(1 + ln(1 + a.followers_count), 1)) AS score FROM ({_OCC}) o "
    f"LEFT JOIN ({_LATEST_ACCOUNT}) a USING (user_id) GROUP BY ALL",
    "CAST(printf('%.10e', score) AS DOUBLE) DESC, topic", 5, "day, rank, topic, score",
)
DAILY_TIME_ZONE_TOP3_SQL = _ranked(
    f"SELECT o.day, a.time_zone, o.topic, count(*) AS count FROM ({_OCC}) o LEFT JOIN ({_LATEST_ACCOUNT}) a USING (user_id) GROUP BY ALL",
    "count DESC, topic", 3, "day, time_zone, rank, topic, count", part="day, time_zone",
)
DAILY_USER_GROUP_TOP5_SQL = _ranked(
    f"SELECT o.day, g.group_id, o.topic, count(*) AS count FROM ({_OCC}) o JOIN (SELECT DISTINCT group_id, user_id FROM group_members) g USING (user_id) GROUP BY ALL",
    "count DESC, topic", 5, "day, group_id, rank, topic, count", part="day, group_id",
)
DAILY_LANGUAGE_TOP3_SQL = _ranked(
    f"SELECT day, lower(trim(lang, ' ')) AS lang, topic, count(*) AS count FROM ({_OCC}) GROUP BY ALL",
    "count DESC, topic", 3, "day, lang, rank, topic, count", part="day, lang",
)
DAILY_COUNTRY_TOP3_SQL = _ranked(
    topic_rows_sql(
        f"{utc_day('p.created_at')} AS day, upper(trim(p.place.country_code, ' ')) AS country_code",
        where="p.created_at IS NOT NULL AND p.place.country_code IS NOT NULL AND trim(p.place.country_code, ' ') <> ''",
    ).replace("SELECT ", "SELECT day, country_code, topic, count(*) AS count FROM (SELECT ", 1)
    + ") GROUP BY ALL",
    "count DESC, topic", 3, "day, country_code, rank, topic, count", part="day, country_code",
)
_ROWS = f"SELECT {utc_day('created_at')} AS day, * EXCLUDE (created_at) FROM post_log WHERE created_at IS NOT NULL"
DAILY_HASHTAG_TOP5_SQL = _ranked(
    f"SELECT day, tag, count(*) AS count FROM (SELECT day, lower(trim(unnest(hashtags), ' ')) AS tag FROM ({_ROWS})) "
    "WHERE tag IS NOT NULL AND tag <> '' GROUP BY ALL",
    "count DESC, tag", 5, "day, rank, tag, count",
)
DAILY_MENTION_TOP5_SQL = _ranked(
    f"SELECT day, user_id, count(*) AS count FROM (SELECT day, unnest(mention_ids) AS user_id FROM ({_ROWS})) "
    "WHERE user_id IS NOT NULL GROUP BY ALL",
    "count DESC, user_id", 5, "day, rank, user_id, count",
)
DAILY_DOMAIN_TOP5_SQL = _ranked(
    f"SELECT day, lower(regexp_extract(url, '://([^/?#]*)', 1)) AS domain, count(*) AS count FROM "
    f"(SELECT day, unnest(urls) AS url FROM ({_ROWS})) WHERE contains(url, '://') GROUP BY ALL",
    "count DESC, domain", 5, "day, rank, domain, count",
)
DAILY_PHRASE_TOP5_SQL = _ranked(
    f"SELECT day, tok[i] || ' ' || tok[i + 1] AS phrase, count(*) AS count FROM (SELECT day, tok, unnest(range(1, len(tok))) AS i "
    f"FROM (SELECT day, {tokens_sql('text')} AS tok FROM ({_ROWS}) WHERE text IS NOT NULL)) "
    f"WHERE tok[i] NOT IN ({stop_list_sql()}) AND tok[i + 1] NOT IN ({stop_list_sql()}) GROUP BY ALL",
    "count DESC, phrase", 5, "day, rank, phrase, count",
)
DAILY_TOPIC_PAIRS_TOP10_SQL = _ranked(
    f"WITH r AS (SELECT row_number() OVER () AS rid, day, {tokens_sql('text')} AS tok FROM ({_ROWS}) WHERE text IS NOT NULL), "
    f"u AS (SELECT DISTINCT rid, day, t FROM (SELECT rid, day, unnest(tok) AS t FROM r) WHERE t NOT IN ({stop_list_sql()})) "
    "SELECT a.day, a.t AS topic_a, b.t AS topic_b, count(*) AS rows FROM u a JOIN u b ON a.rid = b.rid AND a.t < b.t GROUP BY ALL",
    "rows DESC, topic_a, topic_b", 10, "day, rank, topic_a, topic_b, rows",
)
USER_TOP3_TOPICS_SQL = _ranked(
    f"SELECT user_id, topic, count(*) AS count FROM ({topic_rows_sql('p.user_id')}) "
    "WHERE user_id IN (SELECT user_id FROM post_log GROUP BY user_id HAVING count(*) >= 50) GROUP BY ALL",
    "count DESC, topic", 3, "user_id, rank, topic, count", part="user_id",
)
GLOBAL_TOP20_TOPICS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, topic) AS INTEGER) AS rank, topic, count FROM "
    f"(SELECT topic, count(*) AS count FROM ({topic_rows_sql('p.post_id')}) GROUP BY topic) ORDER BY count DESC, topic LIMIT 20"
)
