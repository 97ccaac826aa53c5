"""Jobs whose result SQL does not state exactly: bounds, brute force, round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from fallwatch.functions.time import utc_day
from fallwatch.plans import assessments, changes, profiles, scores
from fallwatch.plans.risk import valid_risk
from fallwatch.sources import tables


def test_distinct_customers_within_error_bounds(spark, small_dir):
    taps = tables.step_taps(spark, small_dir)
    exact = {r.day: r.n for r in taps.where(F.col("customer").isNotNull())
             .groupBy(utc_day("tapped_at").alias("day"))
             .agg(F.countDistinct("customer").alias("n")).collect()}
    approx = {r.day: r.approx_customers
              for r in assessments.distinct_per_day_approx(taps).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (1 if n < 13 else 0.08 * n)


def test_quantiles_rank_error(spark, small_dir):
    valid = valid_risk(tables.risk_topic(spark, small_dir))
    values = sorted(r.score for r in valid.select("score").collect())
    n = len(values)
    got = scores.quantiles_approx(valid).orderBy("quantile").collect()
    assert [r.quantile for r in got] == scores.QUANTILES
    prev = None
    for r in got:
        ranks = [i + 1 for i, v in enumerate(values) if v == r.score]
        assert ranks and min(abs(k - r.quantile * n) for k in ranks) <= 0.01 * n
        assert prev is None or r.score >= prev
        prev = r.score


def test_frequent_customers_thresholds(spark, small_dir):
    taps = tables.step_taps(spark, small_dir).where(F.col("customer").isNotNull())
    total = taps.count()
    share = {r.customer: r.n / total
             for r in taps.groupBy("customer").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.customer: r.approx_share for r in assessments.frequent(taps).collect()}
    assert {c for c, s in share.items() if s >= 0.01} <= got.keys()
    assert all(share[c] >= 0.009 and abs(got[c] - share[c]) <= 0.001 for c in got)


def test_encoded_profiles_decode_back(spark, odd_dir):
    export = tables.profile_export(spark, odd_dir)
    encoded = changes.encode_profiles(export)
    assert encoded.count() == export.count()
    as_topic = encoded.select(F.lit(None).cast("binary").alias("key"),
                              F.col("value").cast("binary").alias("value"))
    decoded = sorted(tuple(r) for r in profiles.birth_years(as_topic).collect())
    want = sorted((r.email, r.birthDay.split("-")[0]) for r in export.collect()
                  if r.email is not None and r.birthDay is not None)
    assert decoded == want


def test_parse_change_envelopes_equals_python_json(spark, odd_dir):
    import json

    def expected(value):
        if value is None:
            return (None,) * 5
        try:
            doc = json.loads(value.decode("utf-8"), parse_float=str, parse_int=str)
        except ValueError:
            return (None,) * 5
        if not isinstance(doc, dict):
            return (None,) * 5

        def text(v):
            return v if v is None or isinstance(v, str) else json.dumps(v)

        def flag(v):
            return v if isinstance(v, bool) else None
        entries = doc.get("zSetEntries")
        if isinstance(entries, list):
            entries = tuple((text(e.get("element")), text(e.get("score"))) for e in entries)
        else:
            entries = None
        return (text(doc.get("key")), text(doc.get("existType")), flag(doc.get("ch")),
                flag(doc.get("incr")), entries)

    raw = tables.change_feed(spark, odd_dir).select("value").collect()
    want = sorted((expected(r.value) for r in raw), key=repr)
    got = [(r.key, r.existType, r.ch, r.incr,
            None if r.zSetEntries is None else tuple((e.element, e.score) for e in r.zSetEntries))
           for r in profiles.parse_change_envelopes(spark, odd_dir).collect()]
    assert sorted(got, key=repr) == want
