"""The analysis table of the balance study: finished tests without personal data."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.functions.time import seconds_between, utc_day
from fallwatch.operators.bandjoin import band_join
from fallwatch.plans import assessments, changes, scores
from fallwatch.plans.peers import valid_birth_year
from fallwatch.sources import tables

SECRET_SETTING = "spark.fallwatch.study.secret"


def pseudonym(text: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text in hex: equal for equal texts, and of no use without the secret."""
    key = secret.ljust(64, b"\0")
    if len(key) > 64 or not secret:
        raise ValueError("the secret must have 1 to 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def study_rows(taps: DataFrame, risk_messages: DataFrame, change_messages: DataFrame, secret: bytes,
               tolerance_seconds: int = 60) -> DataFrame:
    """One row per finished test: who, in which order, on which day, at what pace.

    ``study_day`` counts days since the participant's first test, and the score is the one published
    nearest to the finish, the earlier of two that are as near.
    """
    tests = assessments.numbered_completed_tests(assessments.token_tests(taps))
    order = Window.partitionBy("test_token").orderBy("tapped_at", "step_id")
    steps = (assessments.distinct_token_steps(taps).withColumn("n", F.row_number().over(order))
             .where(F.col("n") <= assessments.STEPS_PER_TEST))
    times = steps.groupBy("test_token").agg(F.array_sort(F.collect_list(F.unix_micros("tapped_at"))).alias("t"))
    gaps = F.transform(F.slice("t", 2, assessments.STEPS_PER_TEST - 1), lambda t, i: (t - F.get("t", i)) / 1e6)
    first = tests.where("test_no = 1").select("customer", F.col("finished").alias("first"))
    born = changes.profile_current(changes.customer_members(change_messages)).select(
        F.col("email").alias("customer"), valid_birth_year(F.col("birthDay")).alias("birth_year"))
    published = scores.dedup_events(risk_messages).select("customer", "risk_time", "score")
    apart = F.abs(seconds_between("risk_time", "finished"))
    near = (band_join(tests, published, ["customer"], "finished", "risk_time", tolerance_seconds)
            .groupBy("test_token").agg(F.min_by("score", F.struct(apart, "risk_time")).alias("score")))
    return (tests.join(times, "test_token").join(first, "customer").join(born, "customer", "left")
            .join(near, "test_token", "left")
            .select(pseudonym(F.col("customer"), secret).alias("participant"), F.col("test_no").cast("int"),
                    F.datediff(utc_day("finished"), utc_day("first")).alias("study_day"), "birth_year",
                    gaps.alias("gaps_s"), "score"))


def balance_study_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study's table, under the secret of the session's ``spark.fallwatch.study.secret``.

    Without that setting each run draws a secret of its own, and participants can't be
    followed from one run to the next.
    """
    secret = spark.conf.get(SECRET_SETTING, None)
    return study_rows(tables.step_taps(spark, data_dir), tables.risk_topic(spark, data_dir),
                      tables.change_feed(spark, data_dir), secret.encode() if secret else os.urandom(32))
