"""Forecast each customer's next risk score from their score history.

Per customer (exact text), the de-duplicated valid scores are numbered in
time order (bucketed ordinal, so a busy customer stays parallel).  The
forecast is the exponentially weighted mean of the history (weight
``(1 - alpha) ** age``, age 0 for the latest score), which beat the plain
mean and the last score when backtested on held-out latest scores.  A
least-squares trend per score is reported beside it.  Both come from running
sums - partial aggregates, one small row per customer per task - and the
weights are taken relative to the latest score, so they never overflow.

``backtest`` holds out each customer's latest score, forecasts it from the
rest, and reports the mean absolute error next to two naive forecasts (the
last score and the mean score).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.operators.ordered import ordinal_within
from fallwatch.plans import scores
from fallwatch.sources import tables

SCORE_RANGE = 34.0
ALPHA = 0.3


def _numbered(events: DataFrame) -> DataFrame:
    return ordinal_within(events.select("customer", "risk_time", "score"), ["customer"],
                          ["risk_time"], out="k", bucket_seconds=7 * 86_400)


def _fit(numbered: DataFrame, alpha: float = ALPHA) -> DataFrame:
    s = F.col("score").cast("double")
    k = F.col("k").cast("double")
    latest = numbered.groupBy("customer").agg(F.max("k").alias("n_latest"))
    weight = F.exp((F.col("n_latest") - F.col("k")) * F.lit(math.log(1.0 - alpha)))
    weighted = numbered.join(latest, "customer").withColumn("w", weight)
    stats = weighted.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n_scores"), F.sum(k).alias("sk"), F.sum(k * k).alias("skk"),
        F.sum(s).alias("ss"), F.sum(k * s).alias("sks"),
        F.sum(F.col("w") * s).alias("sws"), F.sum("w").alias("sw"),
        F.max("risk_time").alias("last_risk_time"),
        F.max_by("score", "k").alias("last_score"))
    n = F.col("n_scores").cast("double")
    denom = n * F.col("skk") - F.col("sk") * F.col("sk")
    slope = F.when(denom > 0, (n * F.col("sks") - F.col("sk") * F.col("ss")) / denom).otherwise(0.0)
    raw = F.col("sws") / F.col("sw")
    return stats.select(
        "customer", "n_scores", "last_risk_time", "last_score",
        (F.col("ss") / n).alias("mean_score"), slope.alias("trend_per_score"),
        F.greatest(F.lit(-SCORE_RANGE), F.least(F.lit(SCORE_RANGE), raw)).alias("forecast_score"))


def forecast_next(events: DataFrame) -> DataFrame:
    """Per customer: score count, latest score, mean, trend and next-score forecast."""
    return _fit(_numbered(events))


def backtest(events: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of two naive forecasts on held-out last scores."""
    numbered = _numbered(events)
    counts = numbered.groupBy("customer").agg(F.max("k").alias("n"))
    rows = numbered.join(counts, "customer").where(F.col("n") >= 3)
    history = rows.where(F.col("k") < F.col("n")).drop("n")
    actual = rows.where(F.col("k") == F.col("n")).select("customer", F.col("score").alias("actual"))
    fc = _fit(history).join(actual, "customer")
    return fc.agg(F.count(F.lit(1)).alias("n_customers"),
                  F.avg(F.abs(F.col("forecast_score") - F.col("actual"))).alias("mae_forecast"),
                  F.avg(F.abs(F.col("last_score") - F.col("actual"))).alias("mae_last"),
                  F.avg(F.abs(F.col("mean_score") - F.col("actual"))).alias("mae_mean"))


def risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-score forecast for every customer with a valid score."""
    return forecast_next(scores.dedup_events(tables.risk_topic(spark, data_dir)))
