"""Jobs built by purpose: held-out accuracy, brute-force example sets, consistency."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from fallwatch.plans import forecast, quality, risk, scores
from fallwatch.plans.sql_fragments import RISK_ROWS, TOKEN_TESTS
from fallwatch.sources import tables
from tests.helpers import T0

EXAMPLE_KEYS_SQL = f"""WITH {TOKEN_TESTS}, {RISK_ROWS},
tests AS (SELECT * FROM token_tests WHERE completed AND customer IS NOT NULL),
ev AS (SELECT DISTINCT customer, risk_time FROM risk_valid_all)
SELECT e.customer, e.risk_time FROM ev e JOIN tests t
  ON t.customer = e.customer AND t.finished <= e.risk_time + INTERVAL 60 SECOND
GROUP BY e.customer, e.risk_time HAVING count(*) >= 4"""


def made_up_taps(spark):
    """Taps made up for the tests: three tests with equal times, repeated steps and ids in no order of time."""
    rows = []
    for token, n, gap in (("a", 31, 0.7), ("b", 30, 95.0), ("c", 29, 1.0)):
        for i in range(n):
            at = T0 + dt.timedelta(seconds=gap * (i - i % 4 // 3) + i * i % 5 / 10 * (i % 4 < 2))
            step = i * 700 % 9001 + 10_000 * ord(token)
            rows.append((step, f"{token}@example.com", token, at, at))
            if i % 6 == 0:
                rows.append((step, f"{token}@example.com", token, at + dt.timedelta(hours=1), at))
    return spark.createDataFrame(rows, "step_id long, customer string, test_token string, "
                                       "tapped_at timestamp, received_at timestamp")


def test_forecast_beats_last_score_and_stays_in_range(spark, small_dir):
    events = scores.dedup_events(tables.risk_topic(spark, small_dir))
    bt = forecast.backtest(events).first()
    assert bt.n_customers > 0 and bt.mae_forecast < bt.mae_last
    fc = forecast.forecast_next(events)
    assert fc.count() == events.select("customer").distinct().count()
    assert fc.where(F.abs("forecast_score") > 34).count() == 0
    counts = {r.customer: r.n for r in events.groupBy("customer").agg(F.count("*").alias("n")).collect()}
    assert all(counts[r.customer] == r.n_scores for r in fc.collect())


def test_quality_report_agrees_with_landing(spark, odd_dir):
    report = {r.check: r for r in quality.risk_quality_check(spark, odd_dir).collect()}
    landed = risk.risk_topic_landing(spark, odd_dir)
    n = landed.count()
    assert all(r.n_messages == n for r in report.values())
    assert report["bad_risk_date"].n_failed == landed.where(F.col("risk_time").isNull()).count()
    assert report["score_not_number"].n_failed == landed.where(F.col("score").isNull()).count()
    assert report["missing_customer"].n_failed == landed.where(F.col("customer").isNull()).count()
    assert list(report) == list(quality.CHECKS)
