"""Learned jobs checked on held-out data."""

import os

import pytest
from pyspark.sql import functions as F

from topicflow.plans import learn as L


@pytest.fixture(scope="module")
def sf01():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.1")


def _auc(scores):
    pos = [s for s, y in scores if y]
    neg = [s for s, y in scores if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_bot_classifier_learns_a_known_signal_on_held_out_accounts(spark):
    import random

    rng = random.Random(7)
    rows = []
    # made-up accounts: automated ones repeat their texts and post at night far more often
    for uid in range(600):
        bot = uid % 5 == 0
        f = {c: rng.random() for c in L.ACCOUNT_FEATURES}
        f["text_repeat_share"] = (0.6 + 0.4 * rng.random()) if bot else 0.5 * rng.random()
        f["night_share"] = (0.5 + 0.5 * rng.random()) if bot else 0.5 * rng.random()
        rows.append((uid, f"user{uid}", *[f[c] for c in L.ACCOUNT_FEATURES], bot))
    schema = "user_id BIGINT, screen_name STRING, " + ", ".join(f"{c} DOUBLE" for c in L.ACCOUNT_FEATURES) + ", is_bot BOOLEAN"
    feats = spark.createDataFrame(rows, schema)
    train, test = feats.where("user_id % 3 <> 0"), feats.where("user_id % 3 = 0")
    model = L.fit_bot_model(train)
    scored = L.score_accounts(model, test).join(test.select("user_id", "is_bot"), "user_id").collect()
    assert _auc([(r.bot_probability, r.is_bot) for r in scored]) >= 0.95


def test_bot_classifier_scores_every_unlabelled_account(spark, sf0001):
    out = L.bot_account_classifier(spark, sf0001)
    feats = L.account_features(spark, sf0001)
    assert out.count() == feats.where(F.col("is_bot").isNull()).count()
    assert out.where((F.col("bot_probability") < 0) | (F.col("bot_probability") > 1)).count() == 0


def test_forecast_on_four_held_out_days(spark, sf01):
    import statistics

    daily = L.daily_counts(spark, sf01)
    totals = daily.groupBy("topic").agg(F.sum("count").alias("t")).where("t >= 100")
    daily = daily.join(totals.select("topic"), "topic", "left_semi").cache()
    days = sorted(r.day for r in daily.select("day").distinct().collect())
    model_err, mean_err, persist_err = [], [], []
    for i in (-1, -2, -3, -4):
        held, prev = days[i], days[i - 1]
        train_daily = daily.where(F.col("day") < F.lit(held))
        rows = L.full_history(L.forecast_training_rows(train_daily, prev), L.history_start(train_daily))
        model = L.fit_forecaster(rows)
        feats = L.topic_lag_features(train_daily).where(F.col("day") == F.lit(prev))
        actual = daily.where(F.col("day") == F.lit(held)).select("topic", F.col("count").alias("actual"))
        pred = model.transform(feats).join(actual, "topic", "left").fillna(0, ["actual"]).collect()
        model_err.append(statistics.fmean(abs(max(r.prediction, 0) - r.actual) for r in pred))
        mean_err.append(statistics.fmean(abs(statistics.fmean(r[f"lag{k}"] for k in range(7)) - r.actual) for r in pred))
        persist_err.append(statistics.fmean(abs(r.lag0 - r.actual) for r in pred))
    m, b, p = statistics.fmean(model_err), statistics.fmean(mean_err), statistics.fmean(persist_err)
    assert m < p, (m, b, p)
    assert m <= 1.05 * b, (m, b, p)


def test_forecast_job_runs(spark, sf0001):
    out = L.trend_forecast_next_day(spark, sf0001)
    assert out.where(F.col("forecast") < 0).count() == 0


def test_growth_does_not_shorten_the_history(spark):
    # made-up counts: a stray day, then an archive whose traffic grows a hundredfold
    days = [("2019-05-01", 3)] + [(f"2026-03-{i:02}", 10 if i < 20 else 1000) for i in range(1, 31)]
    daily = spark.createDataFrame(days, "day STRING, count BIGINT").select(F.col("day").cast("date"), F.lit("topic").alias("topic"), "count")
    assert str(L.history_start(daily)) == "2026-03-01"
    assert str(L.history_start(daily.limit(3))) == "2019-05-01"
