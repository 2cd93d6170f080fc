"""When topics were used more than usual: bursts for a while, and lasting changes of level."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topicflow.functions.time import utc_date
from topicflow.operators.topics import extract_topics
from topicflow.plans.sqltext import topic_rows_sql, utc, utc_day
from topicflow.sources.tables import read_table
from topicflow.workspace import materialize

#: Days with a smaller share of the busiest day's occurrences are left out.
FULL_DAY = 0.1


def _hourly_counts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Occurrences per (topic, hour), hours counted from 1970, and the days that count: (day, total)."""
    posts = read_table(spark, root, "post_log", ["created_at", "text"]).where("created_at is not null")
    hour = F.floor(F.unix_seconds("created_at") / 3600)
    counts = materialize(extract_topics(posts).groupBy("topic", hour.alias("hour")).agg(F.count("*").alias("count")))
    days = materialize(counts.groupBy(F.floor(F.col("hour") / 24).alias("day")).agg(F.sum("count").alias("total")))
    busiest = days.agg(F.max("total")).first()[0] or 0
    return counts.withColumn("day", F.floor(F.col("hour") / 24)), days.where(F.col("total") >= FULL_DAY * busiest)


def bursts(counts: list[tuple[int, int, int, int]], share: float, steps: int) -> Iterator[tuple[int, int, int, float]]:
    """Bursts of one topic: (first step, last step, occurrences, weight), by a two-state Viterbi search.

    ``counts`` are the steps that hold the topic, in order: number of the step, occurrences, those of
    all topics in it, and those of all topics before it. Steps without the topic speak against a
    burst, so they only add up between the others.
    """
    toll, gain, loss = math.log(steps), math.log(2), math.log(1 - share) - math.log(1 - 2 * share)
    # What bursting costs more than calm so far, and the last burst of either path: (previous, first, last, n, weight).
    more, calm, burst, at, seen = math.inf, None, None, -1, 0
    for step, n, everyone, before in counts:
        closed = burst if more < 0 else calm
        more = min(max(more, 0.0), toll)
        if step > at + 1:  # steps between without the topic
            gap = (before - seen) * loss
            if more + gap < toll:
                burst = (*burst[:4], burst[4] - gap)
            more = min(more + gap, toll)
        worth = n * (gain + loss) - everyone * loss
        if more >= toll:
            burst = (closed, step, step, n, worth)
        else:
            burst = (burst[0], burst[1], step, burst[3] + n, burst[4] + worth)
        calm, more, at, seen = closed, more - worth, step, before + everyone
    path = burst if more < 0 else calm
    while path:
        yield path[1:]
        path = path[0]


def topic_burst_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a topic was used about twice as much as usual or more.

    Hours are calm or bursting, and turning to a burst has a price that grows with the number of
    hours; the cheapest sequence for each topic holds. A topic's hours are read as a stream.
    """
    counts, days = _hourly_counts(spark, root)
    counts = counts.join(days.select("day"), "day")
    # One row per hour of the archive.
    hours = materialize(counts.groupBy("hour").agg(F.sum("count").alias("everyone")))
    order = Window.orderBy("hour")
    hours = materialize(hours.select("hour", "everyone", (F.row_number().over(order) - 1).cast("long").alias("step"), (F.sum("everyone").over(order) - F.col("everyone")).alias("before")))
    steps, total = hours.agg(F.count("*"), F.coalesce(F.sum("everyone"), F.lit(0))).first()
    # No occurrence gains more than ln 2, so rarer topics can't pay for a burst.
    enough = counts.groupBy("topic").agg(F.sum("count").alias("n")).where(F.col("n") * math.log(2) >= math.log(max(steps, 1))).where(F.col("n") * 2 < total)
    rows = counts.join(enough, "topic").join(hours, "hour").repartition("topic").sortWithinPartitions("topic", "hour")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for topic, own in groupby(rows, key=lambda row: row[0]):
            given = list(own)
            hour = {row[3]: row[2] for row in given}
            found = [(topic, hour[a], hour[b] + 1, n, w) for a, b, n, w in bursts([row[3:] for row in given], given[0][1] / total, steps)]
            if found:
                yield pa.record_batch([pa.array(c) for c in zip(*found, strict=True)], ["topic", "first", "last", "count", "weight"])

    found = rows.select("topic", "n", "hour", "step", "count", "everyone", "before").mapInArrow(find, "topic string, first long, last long, count long, weight double")
    return found.select("topic", F.timestamp_seconds(F.col("first") * 3600).alias("burst_start"), F.timestamp_seconds(F.col("last") * 3600).alias("burst_end"), "count", "weight")


#: Topics with fewer occurrences are not judged; 1 in 100 steady topics reaches the score.
FEWEST, LEAST_SCORE = 100, 1.63


def topic_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Topics whose share of a day's occurrences changed for good, and the day it did.

    A running sum of the differences from each weekday's mean drifts away and back if the level
    changed in between. Its greatest distance, in standard deviations, is the score.
    """
    hourly, days = _hourly_counts(spark, root)
    daily = hourly.groupBy("topic", "day").agg(F.sum("count").alias("count"))
    # One row per day of the archive. 1970-01-01 was a Thursday; any numbering of weekdays will do.
    days = materialize(days.select("day", "total", (F.row_number().over(Window.orderBy("day")) - 1).alias("i"), F.pmod("day", F.lit(7)).alias("weekday")))
    n, weekdays = days.agg(F.count("*"), F.count_distinct("weekday")).first()
    if n <= weekdays:
        n = weekdays = 0  # no variance can be told
    daily = daily.join(days.select("day"), "day")
    known = daily.groupBy("topic").agg(F.sum("count").alias("n")).where(F.col("n") >= FEWEST).select("topic")
    every = known.select("topic", F.explode(F.sequence(F.lit(0), F.lit(max(n - 1, 0)))).alias("i")).join(days, "i").join(daily, ["topic", "day"], "left")
    shares = every.select("topic", "day", "i", "weekday", (F.coalesce("count", F.lit(0)) / F.col("total")).alias("y"))
    own, so_far = Window.partitionBy("topic"), Window.partitionBy("topic").orderBy("i")
    shares = shares.withColumn("e", F.col("y") - F.avg("y").over(Window.partitionBy("topic", "weekday"))).withColumn("s", F.abs(F.sum("e").over(so_far)))
    scored = shares.withColumn("deviation", F.sqrt(F.sum(F.col("e") * F.col("e")).over(own) / F.lit(float(n - weekdays or math.nan))))
    # The earliest day of the greatest distance; sums that differ by rounding only are equal.
    scored = scored.withColumn("peak", F.max(F.struct(F.round(F.col("s"), 12), -F.col("i"), "s")).over(own))
    turn = -F.col("peak.col2")
    found = scored.groupBy("topic").agg(
        F.min(F.when(F.col("i") > turn, F.col("day"))).alias("shift"),
        F.first(F.col("peak.s") / (F.col("deviation") * math.sqrt(n or 1))).alias("score"),
        F.avg(F.when(F.col("i") <= turn, F.col("y"))).alias("share_before"),
        F.avg(F.when(F.col("i") > turn, F.col("y"))).alias("share_after"),
    )
    found = found.where((F.col("score") >= LEAST_SCORE) & ~F.isnan("score") & F.col("shift").isNotNull())
    return found.select("topic", F.date_from_unix_date(F.col("shift").cast("int")).alias("shift_day"), "score", "share_before", "share_after")


# ---------------------------------------------------------------- expected results as DuckDB SQL

_OCC = topic_rows_sql(f"{utc_day('p.created_at')} AS day", where="p.created_at IS NOT NULL")
TOPIC_LEVEL_SHIFTS_SQL = (
    f"WITH o AS ({_OCC}), t AS (SELECT day, count(*) AS total FROM o GROUP BY day), d AS (SELECT day, total, dayofweek(day) AS w FROM t WHERE total >= 0.1 * (SELECT max(total) FROM t)), "
    "c AS (SELECT topic, day, count(*) AS c FROM o JOIN d USING (day) GROUP BY ALL), k AS (SELECT topic FROM c GROUP BY topic HAVING sum(c) >= 100), "
    "y AS (SELECT k.topic, d.day, d.w, coalesce(c.c, 0) / d.total AS y FROM k CROSS JOIN d LEFT JOIN c ON c.topic = k.topic AND c.day = d.day), "
    "e AS (SELECT *, y - avg(y) OVER (PARTITION BY topic, w) AS e FROM y), "
    "s AS (SELECT *, abs(sum(e) OVER (PARTITION BY topic ORDER BY day)) AS s FROM e), "
    "m AS (SELECT topic, max(s) / sqrt(sum(e * e) / ((SELECT count(*) - count(DISTINCT w) FROM d))) / sqrt(count(*)) AS score, "
    "arg_max(day, (round(s, 12), -epoch(day))) AS turn FROM s GROUP BY topic) "
    "SELECT topic, min(day) FILTER (day > turn) AS shift_day, any_value(score) AS score, avg(y) FILTER (day <= turn) AS share_before, avg(y) FILTER (day > turn) AS share_after "
    "FROM y JOIN m USING (topic) WHERE score >= 1.63 AND isfinite(score) GROUP BY topic"
)
