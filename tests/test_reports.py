"""Overview, peers, reconciliation, repair and study data against plain Python.

All customers, messages and taps are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
import random
import tempfile

from pyspark.sql import functions as F

from fallwatch import schemas
from fallwatch.plans import changes, clocks, peers, reconcile, resend, study
from fallwatch.sources.topics import read_topic, read_topic_stream
from fallwatch.streaming import overview
from fallwatch.streaming.runner import await_all
from tests.helpers import T0, change_value, messages, profile


def _score(email, score, when=T0, **extra):
    return json.dumps({"customer": email, "score": score, "riskDate": when.isoformat().replace("+00:00", "Z"), **extra})


def _test(token, customer, start, n=30, first_id=0):
    return [(first_id + i, customer, token, start + dt.timedelta(seconds=i), start + dt.timedelta(minutes=5)) for i in range(n)]


def test_overview_does_not_depend_on_arrival(spark):
    day = dt.timedelta(days=1)
    profiles = [change_value([profile(email="Ann@x.test", phone="1")]), change_value([profile(email=" ann@x.test", phone="2")])]
    scores = [_score("ANN@x.test", 1.0, T0), _score("ann@x.test ", 2.0, T0 + day), _score("bob@x.test", 3.0, T0)]
    # the second test belongs to cyd until a tap names ann
    taps = (_test("one", "ann@x.test", T0) + _test("two", "cyd@x.test", T0 + day, first_id=100)
            + [(100, "ann@x.test", "two", T0 + day, T0 + day)] + _test("three", "dan@x.test", T0, n=29, first_id=200))
    want = {("ann@x.test", "2", 2, 2, 2.0), ("bob@x.test", None, 0, 1, 3.0)}
    for order in (1, -1):
        root = tempfile.mkdtemp(prefix="overview-")
        for part in (0, 1)[::order]:
            messages(spark, [profiles[part]], first_offset=part, start=T0 + part * day).write.mode("append").parquet(f"{root}/changes")
            messages(spark, scores[part::2], first_offset=10 * part).write.mode("append").parquet(f"{root}/risk")
            spark.createDataFrame(taps[part::2] + taps[:9], schemas.STEP_TAP).write.mode("append").parquet(f"{root}/taps")
            # a new checkpoint repeats everything that came before
            sources = [read_topic_stream(spark, f"{root}/{name}", schema=schema) for name, schema in (
                ("changes", schemas.TOPIC_MESSAGE), ("risk", schemas.TOPIC_MESSAGE), ("taps", schemas.STEP_TAP))]
            await_all(overview.start_customer_overview(*sources, f"{root}/tables", f"{root}/checkpoint-{part}"))
        rows = overview.read_overview(spark, f"{root}/tables").collect()
        assert {(r.person, r.phone, r.n_tests, r.n_scores, r.score) for r in rows} == want


def test_percentile_among_peers(spark):
    rnd = random.Random(5)
    people = [(f"c{i}", rnd.choice([1930, 1931, 1932, 1935, 1950]), rnd.choice([-1.5, 0.0, 2.0, 7.5])) for i in range(80)] + [("alone", 1900, 1.0)]
    found = peers.among_peers(spark.createDataFrame(people, "customer string, birth_year int, score float"), span=2)
    for r in found.collect():
        others = [s for c, y, s in people if c != r.customer and abs(y - r.birth_year) <= 2]
        assert r.n_peers == len(others)
        below = sum(s < r.score for s in others) + sum(s == r.score for s in others) / 2
        assert r.percentile == (None if not others else below / len(others)) or abs(r.percentile - below / len(others)) < 1e-12
    assert found.count() == len(people)


def test_exports_against_the_feed_at_their_time(spark):
    day = dt.timedelta(days=1)
    sent = [change_value([profile(email="a@x.test", phone=str(n))]) for n in range(3)] + [change_value([profile(email="late@x.test")])]
    feed = messages(spark, sent, start=T0)
    feed = feed.withColumn("timestamp", F.col("timestamp") + F.make_dt_interval(F.col("offset").cast("int")))
    members = changes.customer_members(feed)
    rows = [("a@x.test", "0", T0 + day / 2), ("a@x.test", "0", T0 + 5 * day), ("a@x.test", "2", T0 + 5 * day),
            ("a@x.test", "0", T0 + 1.5 * day), ("gone@x.test", "9", T0 + day / 2), (None, "9", T0 + day / 2)]
    export = spark.createDataFrame([("Ada Vale", e, p, "1948-06-02", 0.0, t) for e, p, t in rows],
                                   "customerName string, email string, phone string, birthDay string, score double, exported_at timestamp")
    found = {(r.exported_at.replace(tzinfo=dt.timezone.utc), r.email, r.problem) for r in reconcile.reconcile(export, members).collect()}
    assert found == {(T0 + day / 2, "gone@x.test", "missing_in_feed"), (T0 + 1.5 * day, "a@x.test", "changed"),
                     (T0 + 5 * day, "late@x.test", "missing_in_export")}


def test_repaired_messages_are_appended_once(spark):
    known = [profile(email=e) for e in ("a@x.test", "Two@x.test", "two@x.test", "Mia@x.test")]
    feed = messages(spark, [change_value([m]) for m in known])
    sent = [_score("a@x.test", 1.5), _score("a@x.test", "7.5", source="x", more={"b": [1, None]}), _score(" mia@X.test", 2), _score("TWO@x.test", 3),
            _score("two@x.test", "-1e1"), _score("a@x.test", "07"), _score("a@x.test", None), _score("no@x.test", "1"), None, "{bad",
            _score("a@x.test", "7.5") + ",0] junk [", _score("A@x.test", "4")]
    topic = messages(spark, sent)
    repaired = resend.repaired_messages(topic.union(topic), feed)
    want = {1: ("a@x.test", 7.5), 2: ("Mia@x.test", 2.0), 4: ("two@x.test", -10.0), 11: ("a@x.test", 4.0)}
    rows = {r.offset: r for r in repaired.collect()}
    assert {o: (r.key, r.score) for o, r in rows.items()} == want
    for offset, r in rows.items():
        assert json.loads(r.value) == {**json.loads(sent[offset]), "customer": r.key, "score": r.score}
    folder = tempfile.mkdtemp(prefix="resend-") + "/topic"
    for _ in range(2):
        resend.append_once(repaired, topic, folder)
        again = read_topic(spark, folder)
        assert sorted(r.offset for r in again.collect()) == [12, 13, 14, 15]
    assert resend.repaired_messages(again, feed).count() == 0


def test_study_rows_hide_who_took_part(spark):
    day = dt.timedelta(days=1)
    taps = _test("one", "a@x.test", T0) + _test("two", "a@x.test", T0 + 2 * day, n=32, first_id=100) + _test("off", "b@x.test", T0, n=9, first_id=200)
    end = T0 + dt.timedelta(seconds=29)
    risk = messages(spark, [_score("a@x.test", s, end + dt.timedelta(seconds=d)) for s, d in ((1.0, -10), (2.0, 10), (3.0, 61))])
    feed = messages(spark, [change_value([profile(email="a@x.test", birthday="1948-06-02")])])
    args = spark.createDataFrame(taps + taps[:5], schemas.STEP_TAP), risk, feed
    rows = sorted(study.study_rows(*args, b"secret").collect(), key=lambda r: r.test_no)
    who = hmac.new(b"secret", b"a@x.test", hashlib.sha256).hexdigest()
    assert [(r.participant, r.test_no, r.study_day, r.birth_year, r.score) for r in rows] == [(who, 1, 0, 1948, 1.0), (who, 2, 2, 1948, None)]
    assert all(r.gaps_s == [1.0] * 29 for r in rows)
    assert study.study_rows(*args, b"other").first().participant != who


def test_wrong_clocks_are_found_and_stay_repaired(spark):
    late = dt.timedelta(days=3)
    taps = [(i, "a", "late", T0 + dt.timedelta(seconds=i), T0 + late + dt.timedelta(seconds=i)) for i in range(10)]
    taps[4] = (4, "a", "late", T0 - dt.timedelta(hours=7), taps[4][4])
    taps += [(4, "a", "late", taps[4][3], taps[4][4] + late), (50, "a", None, T0, T0 + late)]
    table = spark.createDataFrame(taps, schemas.STEP_TAP)
    wrong = clocks.wrong_times(table)
    assert [(r.step_id, r.corrected_at.replace(tzinfo=dt.timezone.utc)) for r in wrong.collect()] == [(4, T0 + dt.timedelta(seconds=4))]
    repaired = clocks.with_true_times(table, wrong)
    assert repaired.count() == 12 and clocks.wrong_times(repaired).count() == 0
