"""Alerts on worsening scores against plain Python, whatever the order of arrival.

Customers and scores are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from fallwatch import schemas
from fallwatch.streaming import alerts
from fallwatch.streaming.runner import await_all
from tests.helpers import messages

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _message(customer, hours, score):
    when = (START + dt.timedelta(hours=hours)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return f'{{"customer":"{customer}","score":{score},"riskDate":"{when}"}}'


def _expected(scored, drop, days):
    out, was_low, last = set(), False, None
    for customer, hours, score in sorted(scored):
        best = max((s for c, h, s in scored if c == customer and hours - 24 * days <= h < hours), default=None)
        low = best is not None and best - score >= drop
        if low and not (was_low and last == customer):
            out.add((customer, hours, score, best))
        was_low, last = low, customer
    return out


def _alerts(spark, batches, days):
    """The alerts after all batches, each in a file that one more run of the job finds."""
    root = tempfile.mkdtemp(prefix="alerts-")
    for batch in batches:
        messages(spark, [_message(*scored) for scored in batch]).write.mode("append").parquet(f"{root}/risk")
        stream = spark.readStream.schema(schemas.TOPIC_MESSAGE).parquet(f"{root}/risk")
        await_all(alerts.start_decline_alerts(stream, f"{root}/events", f"{root}/declines", f"{root}/checkpoint", days=days))
    found = alerts.read_alerts(spark, f"{root}/declines").selectExpr("customer", "unix_seconds(risk_time) as t", "score", "best_score").collect()
    assert len(found) == len(set(found))
    return {(r.customer, round((r.t - START.timestamp()) / 3600), r.score, r.best_score) for r in found}


def test_alerts_do_not_depend_on_arrival(spark):
    rng = random.Random(5)
    times = {(c, rng.randrange(0, 24 * 40)) for c in "aab" for _ in range(40)} | {("a", 24 * 400), ("a", 24 * 27000)}
    scored = [(c, h, float(rng.randrange(-20, 20))) for c, h in sorted(times)]
    want = _expected(scored, alerts.DROP, 5)
    assert len(want) > 10
    for parts in (1, 3):
        rng.shuffle(scored)
        batches = [scored[i::parts] for i in range(parts)]
        assert _alerts(spark, [*batches, batches[0]], days=5) == want


def test_edges_of_the_period_and_of_the_drop(spark):
    scored = [("a", 0, 10.0), ("a", 48, 2.0), ("b", 0, 10.0), ("b", 49, 2.0), ("c", 0, 10.0), ("c", 1, 2.5)]
    assert _alerts(spark, [scored], days=2) == {("a", 48, 2.0, 10.0)}


def test_slices_far_apart(spark):
    scored = [("a", 0, 20.0), ("a", 24, 0.0), ("a", 24 * 99, 30.0), ("a", 24 * 100, 0.0)]
    assert _alerts(spark, [scored[:2], scored[3:], scored[2:3]], days=2) == {("a", 24, 0.0, 20.0), ("a", 2400, 0.0, 30.0)}
    assert _alerts(spark, [[("a", 0, 1.0)]], days=2) == set()


def test_work_of_a_slice_grows_with_its_scores(spark):
    events = spark.createDataFrame([("a", 0, START, 1.0)], "customer string, slice long, risk_time timestamp, score float")
    plan = alerts.slice_declines(events)._jdf.queryExecution().executedPlan().toString()
    assert "RangeFrame, unboundedpreceding" in plan
    assert "RangeFrame, -" not in plan  # such a frame is read anew for each row
