"""Learned jobs: scoring accounts as automated, and forecasting next-day topic counts.

Features are built with grouped aggregates over the archive; models are Spark ML
estimators trained and applied as distributed jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.time import utc_date, utc_hour
from topicflow.operators.daily import fan_out_days
from topicflow.plans.daily import daily_counts
from topicflow.plans.similarity import text_key
from topicflow.sources.tables import read_table
from topicflow.workspace import materialize

ACCOUNT_FEATURES = [
    "log_followers",
    "account_age_days",
    "log_rows",
    "repost_share",
    "reply_share",
    "hashtags_per_row",
    "urls_per_row",
    "mentions_per_row",
    "sources",
    "text_repeat_share",
    "night_share",
    "mean_length",
    "active_days",
]


def account_features(spark: SparkSession, root: str) -> DataFrame:
    """One row per account: profile facts, posting behaviour and the hand label (may be null)."""
    acc = read_table(spark, root, "accounts", ["user_id", "updated_at", "created_at", "followers_count", "screen_name", "is_bot"])
    prof = acc.groupBy("user_id").agg(
        F.max_by(F.struct("screen_name", "followers_count", "created_at", "updated_at"), "updated_at").alias("p"),
        F.max_by("is_bot", F.when(F.col("is_bot").isNotNull(), F.col("updated_at"))).alias("is_bot"),
    ).select("user_id", "p.*", "is_bot")
    rows = read_table(
        spark, root, "post_log", ["user_id", "created_at", "text", "hashtags", "urls", "mention_ids", "repost_of", "reply_to", "source"]
    )
    keyed = rows.withColumn("k", F.sha2(text_key(F.coalesce("text", F.lit(""))), 256))
    per_text = keyed.groupBy("user_id", "k").agg(F.count(F.lit(1)).alias("c"))
    repeats = per_text.groupBy("user_id").agg((F.sum(F.col("c") - 1) / F.sum("c")).alias("text_repeat_share"))
    hour = utc_hour("created_at")
    beh = rows.groupBy("user_id").agg(
        F.log1p(F.count(F.lit(1))).alias("log_rows"),
        F.avg(F.col("repost_of").isNotNull().cast("double")).alias("repost_share"),
        F.avg(F.col("reply_to").isNotNull().cast("double")).alias("reply_share"),
        F.avg(F.coalesce(F.size("hashtags"), F.lit(0))).alias("hashtags_per_row"),
        F.avg(F.coalesce(F.size("urls"), F.lit(0))).alias("urls_per_row"),
        F.avg(F.coalesce(F.size("mention_ids"), F.lit(0))).alias("mentions_per_row"),
        F.count_distinct("source").alias("sources"),
        F.avg(((hour >= 0) & (hour < 6)).cast("double")).alias("night_share"),
        F.avg(F.coalesce(F.length("text"), F.lit(0))).alias("mean_length"),
        F.count_distinct(utc_date("created_at")).alias("active_days"),
    )
    feats = prof.join(beh, "user_id", "left").join(repeats, "user_id", "left").select(
        "user_id",
        "screen_name",
        F.log1p("followers_count").alias("log_followers"),
        ((F.unix_seconds("updated_at") - F.unix_seconds("created_at")) / 86400.0).alias("account_age_days"),
        *[c for c in ACCOUNT_FEATURES if c not in ("log_followers", "account_age_days")],
        "is_bot",
    )
    return feats.fillna(0.0, [c for c in ACCOUNT_FEATURES])


def bot_model(train: DataFrame) -> Pipeline:
    """Standardized features into a class-weighted logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=ACCOUNT_FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=200),
        ]
    )


def fit_bot_model(feats: DataFrame):
    """Train on labelled accounts, weighting each class by the inverse of its frequency."""
    lab = feats.where(F.col("is_bot").isNotNull()).withColumn("label", F.col("is_bot").cast("double"))
    share = lab.agg(F.avg("label")).first()[0] or 0.0
    w_pos = 0.5 / share if share > 0 else 1.0
    w_neg = 0.5 / (1 - share) if share < 1 else 1.0
    lab = lab.withColumn("weight", F.when(F.col("label") == 1.0, w_pos).otherwise(w_neg))
    return bot_model(lab).fit(lab)


def score_accounts(model, feats: DataFrame) -> DataFrame:
    return model.transform(feats).select(
        "user_id", "screen_name", vector_to_array("probability")[1].alias("bot_probability")
    )


def bot_account_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each unlabelled account is automated, from a model of the labelled ones."""
    feats = account_features(spark, root)
    model = fit_bot_model(feats)
    unl = feats.where(F.col("is_bot").isNull())
    return score_accounts(model, unl).withColumn("predicted_bot", F.col("bot_probability") >= 0.5)


# ---------------------------------------------------------------- next-day forecast

LAGS = 7
FREQUENT = 100


def topic_lag_features(daily: DataFrame, lags: int = LAGS) -> DataFrame:
    """Per (topic, day): counts on that day and the ``lags - 1`` days before (0 when absent).

    Built by moving each daily count forward to the days that use it and pivoting, so
    only (topic, day) pairs with recent activity get a row (no topic x day grid).
    """
    moved = fan_out_days(daily.select("day", "topic", "count"), range(lags))
    wide = moved.groupBy("topic", "day").pivot("offset", list(range(lags))).agg(F.sum("count"))
    return wide.fillna(0).select("topic", "day", *[F.col(str(k)).cast("double").alias(f"lag{k}") for k in range(lags)])


def forecast_training_rows(daily: DataFrame, last_day) -> DataFrame:
    feats = topic_lag_features(daily).where(F.col("day") < F.lit(last_day))
    nxt = daily.select(F.date_sub("day", 1).alias("day"), "topic", F.col("count").cast("double").alias("label"))
    return feats.join(nxt, ["topic", "day"], "left").fillna(0.0, ["label"])


def history_start(daily: DataFrame):
    """First of ``LAGS`` days in a row that all have posts: where the archive really begins
    (stray rows from broken clocks come earlier). Without such a row of days, the first day."""
    days = daily.select("day").distinct()
    starts = days.select(F.explode(F.sequence(F.date_sub("day", LAGS - 1), "day")).alias("start"))
    whole = starts.groupBy("start").count().where(F.col("count") == LAGS)
    return whole.agg(F.min("start")).first()[0] or days.agg(F.min("day")).first()[0]


def full_history(rows: DataFrame, start) -> DataFrame:
    """Rows whose whole look-back lies inside the archive, so missing history is a real zero."""
    return rows.where(F.col("day") >= F.date_add(F.lit(start), LAGS - 1))


def fit_forecaster(train: DataFrame):
    cols = [f"lag{k}" for k in range(LAGS)]
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.1, elasticNetParam=0.0),
        ]
    ).fit(train)


def trend_forecast_next_day(spark: SparkSession, root: str, min_total: int = FREQUENT) -> DataFrame:
    """For each frequent topic, the forecast count for the day after the archive's last day.

    A linear model on the previous seven daily counts is trained on every (topic, day)
    whose next day is known, then applied to each frequent topic's latest seven days.
    """
    daily = daily_counts(spark, root)
    totals = daily.groupBy("topic").agg(F.sum("count").alias("total")).where(F.col("total") >= min_total)
    daily = materialize(daily.join(totals.select("topic"), "topic", "left_semi"))
    last_day = daily.agg(F.max("day")).first()[0]
    model = fit_forecaster(full_history(forecast_training_rows(daily, last_day), history_start(daily)))
    latest = topic_lag_features(daily).where(F.col("day") == F.lit(last_day))
    pred = model.transform(latest)
    return pred.select(
        "topic",
        F.date_add("day", 1).alias("day"),
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast"),
        F.col("lag0").cast("bigint").alias("last_count"),
    )
