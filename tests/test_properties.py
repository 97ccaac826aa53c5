"""Properties of the encoding and the enrichment join on generated inputs.

Names, emails and scores are generated for the tests and stand for no real
customer.
"""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fallwatch.plans import changes, enrichment, profiles, risk
from tests.helpers import change_value, messages, profile

EMAILS = st.sampled_from(["a@x.test", "A@x.test", " a@x.test", "b@x.test", "c@x.test"])
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=st.lists(st.tuples(
    st.one_of(st.none(), st.text(min_size=0, max_size=12)), EMAILS,
    st.one_of(st.none(), st.text(alphabet="0123456789() -", max_size=14)),
    st.one_of(st.none(), st.sampled_from(["1950-01-02", "03/04/1950", "", "19500304"])),
    st.one_of(st.none(), st.floats(-34, 34).map(lambda x: round(x * 2) / 2))), min_size=1, max_size=6))
def test_encoded_rows_route_back_to_themselves(spark, rows):
    df = spark.createDataFrame(rows, "customerName string, email string, phone string, "
                                     "birthDay string, score double")
    encoded = changes.encode_profiles(df)
    as_topic = encoded.select(F.lit(0).cast("int").alias("partition"),
                              F.monotonically_increasing_id().alias("offset"),
                              F.current_timestamp().alias("timestamp"),
                              F.col("value").cast("binary").alias("value"))
    routed = changes.route_entries(as_topic, "Customer").collect()
    assert len(routed) == len(rows)
    got = Counter((json.dumps(json.loads(r.member), sort_keys=True), r.score) for r in routed)
    want = Counter((json.dumps({k: v for k, v in zip(["customerName", "email", "phone", "birthDay"],
                                                     row[:4]) if v is not None}, sort_keys=True),
                    0.0 if row[4] is None else row[4]) for row in rows)
    assert got == want


@SETTINGS
@given(profile_emails=st.lists(EMAILS, max_size=6), score_emails=st.lists(EMAILS, max_size=8))
def test_join_size_is_sum_of_m_times_n(spark, profile_emails, score_emails):
    changes_df = messages(spark, [change_value([profile(email=e)]) for e in profile_emails]
                          or [None])
    scores_df = messages(spark, [json.dumps({"customer": e, "score": 1.0}) for e in score_emails]
                         or [None])
    joined = enrichment.enrich(risk.score_rows(scores_df), profiles.birth_years(changes_df))
    m, n = Counter(score_emails), Counter(profile_emails)
    assert joined.count() == sum(m[e] * n[e] for e in m)
