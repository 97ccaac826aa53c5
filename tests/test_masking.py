"""Masked copies of both topics: what stays, what is replaced, and what still matches.

All profiles, scores and secrets are made up for the tests; some messages are broken on purpose.
"""

from __future__ import annotations

import base64
import json

from fallwatch.plans import masking, profiles
from tests.helpers import b64, change_value, messages, profile

SPELLINGS = ["Ada@x.test", "ada@x.test", " ada@x.test ", "ADA@x.test\t", "bob@x.test", "", " "]


def _copy(spark, changes, scores, secret=b"secret"):
    rows = masking.masked_copy(messages(spark, changes, topic="c", key="Customer"), messages(spark, scores, topic="r", key="Ada@x.test"),
                               secret).orderBy("topic", "offset").collect()
    return [r for r in rows if r.topic == "c"], [r for r in rows if r.topic == "r"]


def _members(row):
    return [base64.b64decode(e["element"]).decode() for e in json.loads(row.value)["zSetEntries"]]


def test_spellings_match_as_before(spark):
    rows = spark.createDataFrame([(s,) for s in SPELLINGS], "raw string")
    m = masking.Masking(b"secret")
    new = {r.raw: r.new for r in rows.select("raw", m.email(rows["raw"]).alias("new")).collect()}
    assert len(set(new.values())) == len(SPELLINGS)
    for a in SPELLINGS:
        assert new[a].startswith(" ") == a.startswith(" ") and new[a].endswith("\t") == a.endswith("\t")
        for b in SPELLINGS:
            assert (a.strip().lower() == b.strip().lower()) == (new[a].strip().lower() == new[b].strip().lower())


def test_phones_and_birthdays(spark):
    phones = ["5550102233", "(555) 010-2233", "5550102234", "12", "call Ada", ""]
    days = {"1948-06-02": "1948-01-01", "06/02/1948": "01/01/1948", "1948/06/02": "1948/01/01", "19480602": "19480101",
            "": "", "2 June 1948": "01 x 1948"}
    m = masking.Masking(b"secret")
    rows = spark.createDataFrame([(p,) for p in phones], "t string")
    new = {r.t: r.new for r in rows.select("t", m.phone(rows["t"]).alias("new")).collect()}
    digits = {p: "".join(c for c in n if c.isdigit()) for p, n in new.items()}
    assert len(set(new.values())) == len(phones)
    assert digits[phones[0]] == digits[phones[1]] != digits[phones[2]] and not digits["12"] + digits["call Ada"] + digits[""]
    rows = spark.createDataFrame([(d,) for d in days], "t string")
    assert {r.t: r.new for r in rows.select("t", m.birthday(rows["t"]).alias("new")).collect()} == days


def test_only_personal_fields_change(spark):
    member = profile(email="Ada@x.test", extra=[1, {"a": None}])
    changes = [change_value([member, '{"user":"Ada@x.test","token":"t"}'], scores=[1.5, 1771490698765.0]), change_value(None)]
    scores = ['{"customer":"Ada@x.test","score":"7.5","riskDate":null,"source":"app"}', '{"customer":null}']
    changed, scored = _copy(spark, changes, scores)
    first, session = map(json.loads, _members(changed[0]))
    event = json.loads(scored[0].value)
    assert first["email"] == session["user"] == event["customer"] == scored[0].key.decode() != "Ada@x.test"
    assert changed[0].key == b"Customer"
    assert {**first, **{k: json.loads(member)[k] for k in ("customerName", "email", "phone", "birthDay")}} == json.loads(member)
    assert {**event, "customer": "Ada@x.test"} == json.loads(scores[0]) and session["token"] == "t"
    envelope, before = json.loads(changed[0].value), json.loads(changes[0])
    assert envelope["zSetEntries"] == envelope["zsetEntries"] and [e["score"] for e in envelope["zSetEntries"]] == [1.5, 1771490698765.0]
    assert {k: v for k, v in envelope.items() if "Entries" not in k} == {k: v for k, v in before.items() if "Entries" not in k}
    assert json.loads(changed[1].value) == json.loads(changes[1]) and json.loads(scored[1].value) == {"customer": None}


def test_unreadable_messages_stay_so_without_their_text(spark):
    broken = ['{"customer":"Ada@x.test","sco', "Ada@x.test", '{"customer":"Ada@x.test"} Ada', '["Ada@x.test"]', None]
    elements = ["@@Ada@@", b64("customer:Ada@x.test"), b64('"Ada@x.test"'), ""]
    changed, scored = _copy(spark, [change_value(None, raw_elements=elements)], broken)
    for row, readable in zip(scored, [False, False, False, True]):
        assert b"Ada" not in row.value
        try:
            assert isinstance(json.loads(row.value), str) and readable
        except ValueError:
            assert not readable
    assert scored[4].value is None
    new = [e["element"] for e in json.loads(changed[0].value)["zSetEntries"]]
    assert new[0].startswith("!") and "Ada" not in new[0]
    texts = [base64.b64decode(e, validate=True).decode() for e in new[1:]]
    assert not any("Ada" in t for t in texts) and texts[0][0] == "{" and isinstance(json.loads(texts[1]), str)


def test_secret_decides_the_replacements(spark):
    def run(secret):
        return [r.value for side in _copy(spark, [change_value([profile()])], ['{"customer":"a"}'], secret) for r in side]
    assert run(b"one") == run(b"one")
    assert not set(run(b"one")) & set(run(b"two"))
