"""Decoding edge cases of both wire formats.

All customers, emails and messages below are made up for the tests.
"""

from __future__ import annotations

import json

import pytest

from fallwatch.functions import codec
from fallwatch.plans import enrichment, profiles, risk
from tests.helpers import b64, change_value, messages, profile


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_smallest_end_to_end(spark):
    changes = messages(spark, [change_value([profile()])])
    scores = messages(spark, ['{"customer":"ada@example.com","score":-2.5,'
                              '"riskDate":"2024-01-05T10:15:00.250Z"}'])
    assert rows(risk.score_rows(scores)) == [("ada@example.com", -2.5)]
    assert rows(profiles.birth_years(changes)) == [("ada@example.com", "1948")]
    out = enrichment.to_messages(enrichment.enrich(risk.score_rows(scores),
                                                   profiles.birth_years(changes)))
    assert rows(out) == [("ada@example.com",
                          '{"customer":"ada@example.com","score":-2.5,'
                          '"email":"ada@example.com","birthYear":"1948"}')]


def test_only_first_entry_is_read(spark):
    second = profile(email="extra@example.com")
    df = messages(spark, [change_value([profile(), second])])
    assert rows(profiles.birth_years(df)) == [("ada@example.com", "1948")]


@pytest.mark.parametrize("value", [
    None, "{bad", '{"key":"Q3VzdG9tZXI="', "[1,2]",
    json.dumps({"key": b64("Customer"), "zSetEntries": []}),
    json.dumps({"key": b64("Customer"), "zsetEntries": [{"element": b64(profile()),
                                                          "score": 0.0}]}),
    change_value(None, raw_elements=["a"]),
    change_value(None, raw_elements=["not base64!"]),
    change_value(None, raw_elements=[b64("not json")]),
    change_value([profile(email=...)]),
    change_value([profile(birthday=...)]),
    change_value([profile(email=None)]),
])
def test_unusable_changes_give_no_profile_and_no_error(spark, value):
    df = messages(spark, [value])
    assert rows(profiles.birth_years(df)) == []


def test_any_set_counts_and_birthday_is_not_validated(spark):
    df = messages(spark, [change_value([profile(birthday="03/04/1950")], set_name="Other"),
                          change_value([profile(email="b@example.com", birthday="")]),
                          change_value([profile(email="c@example.com", birthday="19500304")])])
    assert sorted(rows(profiles.birth_years(df))) == [
        ("ada@example.com", "03/04/1950"), ("b@example.com", ""), ("c@example.com", "19500304")]


def test_strict_base64(spark):
    good = b64(profile())
    df = messages(spark, [change_value(None, raw_elements=[good]),
                          change_value(None, raw_elements=[good.rstrip("=")]),
                          change_value(None, raw_elements=[good[:8] + " " + good[8:]])])
    got = [r.member for r in profiles.decoded_members(df).collect()]
    assert got[0] == profile() and got[1] is None and got[2] is None


@pytest.mark.parametrize("value,expected", [
    ('{"customer":"a@x.test","score":7,"riskDate":"2026-01-04T18:13:34.784Z"}', ("a@x.test", 7.0)),
    ('{"customer":"a@x.test","score":"7.5","riskDate":"2026-01-04T18:13:34.784Z"}', ("a@x.test", None)),
    ('{"customer":"a@x.test","score":null}', ("a@x.test", None)),
    ('{"customer":"a@x.test","source":"app","score":1.5}', ("a@x.test", 1.5)),
    ('{"Customer":"a@x.test","score":1.5}', (None, 1.5)),
    ("{bad", (None, None)),
    ('{"customer":"a@x.test","score":7.5', (None, None)),
    (None, (None, None)),
])
def test_risk_feed_rows(spark, value, expected):
    assert rows(risk.score_rows(messages(spark, [value]))) == [expected]


@pytest.mark.parametrize("text,date,has_time", [
    ("2026-01-04T18:13:34.784Z", "2026-01-04", True),
    ("2026-01-04T23:13:34.784-05:00", "2026-01-04", True),
    ("2026-01-04", "2026-01-04", False),
    ("04/01/2026", None, False),
    ("2026-01-04T18:13:34", None, False),
])
def test_risk_date_and_instant(spark, text, date, has_time):
    value = json.dumps({"customer": "a@x.test", "score": 1.0, "riskDate": text})
    r = risk.parsed_events(messages(spark, [value])).first()
    assert (str(r.riskDate) if r.riskDate else None) == date
    assert (r.riskTime is not None) == has_time


def test_case_spaces_and_nulls_never_match(spark):
    changes = messages(spark, [change_value([profile(email="Ada@Example.com")]),
                               change_value([profile(email=" ada@example.com")])])
    scores = messages(spark, ['{"customer":"ada@example.com","score":1.0}', '{"score":2.0}'])
    assert enrichment.enrich(risk.score_rows(scores), profiles.birth_years(changes)).count() == 0


def test_all_duplicate_pairs_are_kept_and_null_score_is_omitted(spark):
    changes = messages(spark, [change_value([profile()])] * 2)
    scores = messages(spark, ['{"customer":"ada@example.com","score":1.0}'] * 2
                      + ['{"customer":"ada@example.com"}'])
    out = enrichment.to_messages(enrichment.enrich(risk.score_rows(scores),
                                                   profiles.birth_years(changes)))
    values = [r.value for r in out.collect()]
    assert len(values) == 6
    assert values.count('{"customer":"ada@example.com","email":"ada@example.com",'
                        '"birthYear":"1948"}') == 2


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_empty_entry_array_under_both_ansi_modes(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = messages(spark, [json.dumps({"key": b64("Customer"), "zSetEntries": []}),
                              change_value(None, raw_elements=["a"])])
        assert rows(profiles.decoded_members(df)) == [(b64("Customer"), None)] * 2
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


def test_only_whole_json_with_plain_numbers_is_parsed(spark):
    texts = {'{"customer":"a","score":7.5}': ("a", 7.5), '{"customer":"a","score":"7.5"}': ("a", None),
             '{"customer":"a","score":"NaN"}': ("a", None), '{"customer":"a","score":"Infinity"}': ("a", None),
             '{"customer":"a","score":1} junk': None, '{"customer":"a","score":1}]': None,
             '{"customer":"a"},{"customer":"b"}': None, ' {"customer":"a","score":1} ': ("a", 1.0)}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", codec.parse_risk("t").alias("r"), codec.parse_envelope("t").alias("e"), codec.parse_profile("t").alias("p")).collect()
    for r in rows:
        assert (r.r and (r.r.customer, r.r.score)) == texts[r.t]
        assert (r.e is None) == (r.p is None) == (texts[r.t] is None)
