"""Quality report of the published risk scores.

One pass over the risk topic flags every distinct message (topic position)
on each check, and one aggregate counts the flags; the checks that need the
profiles use semi-joins against the distinct profile emails, never pairs.
The report has one row per check: how many messages were checked, how many
failed, and the failing share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions.time import seconds_between
from fallwatch.plans import profiles, risk
from fallwatch.plans.identity import fold_email
from fallwatch.sources import tables

SCORE_RANGE = 34.0
LATE_SECONDS = 3600

# Checks, in report order, and what each one flags.
CHECKS = {
    "not_json_object": "value is null or not a JSON object",
    "missing_customer": "no customer in the value",
    "score_not_number": "score absent, null or not a JSON number",
    "score_out_of_range": "score outside -34..34 or not a multiple of 0.5",
    "bad_risk_date": "riskDate absent or not an ISO-8601 instant with offset",
    "replayed_position": "the same topic position delivered more than once",
    "producer_retry": "another position carries the same customer and instant",
    "customer_surrounding_spaces": "customer has white space before or after it",
    "no_matching_profile": "customer equals no complete profile email exactly",
    "profile_only_after_folding": "no exact profile, but one after trimming and lower-casing",
    "published_late": f"message time more than {LATE_SECONDS} s after riskDate",
    "published_before_event": "message time earlier than riskDate",
}


def quality_report(risk_messages: DataFrame, change_messages: DataFrame) -> DataFrame:
    """``check, description, n_messages, n_failed, share_failed`` for every check."""
    rows = risk.decoded_positions(risk_messages)
    copies = rows.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("copies"))
    one = risk.one_per_position(rows).join(copies, ["topic", "partition", "offset"])
    keyed = (one.where(F.col("customer").isNotNull() & F.col("risk_time").isNotNull())
             .groupBy("customer", "risk_time").agg(F.count(F.lit(1)).alias("positions")))
    emails = profiles.birth_years(change_messages).select("email").distinct()
    exact = emails.select(F.col("email").alias("customer"), F.lit(True).alias("exact"))
    folded = (emails.select(fold_email(F.col("email")).alias("folded")).distinct()
              .withColumn("folded_match", F.lit(True)))
    flagged = (one.join(keyed, ["customer", "risk_time"], "left")
               .join(exact, "customer", "left")
               .withColumn("folded", fold_email(F.col("customer")))
               .join(folded, "folded", "left"))
    score = F.col("score")
    has_customer = F.col("customer").isNotNull()
    flags = {
        "not_json_object": F.col("raw_value").isNull() | F.json_object_keys("raw_value").isNull(),
        "missing_customer": ~has_customer,
        "score_not_number": score.isNull(),
        "score_out_of_range": score.isNotNull() & ((F.abs(score) > SCORE_RANGE)
                                                   | (score * 2 != F.floor(score * 2))),
        "bad_risk_date": F.col("risk_time").isNull(),
        "replayed_position": F.col("copies") > 1,
        "producer_retry": F.coalesce(F.col("positions"), F.lit(1)) > 1,
        "customer_surrounding_spaces": has_customer
        & (F.lower(F.col("customer")) != F.col("folded")),
        "no_matching_profile": has_customer & F.col("exact").isNull(),
        "profile_only_after_folding": has_customer & F.col("exact").isNull()
        & F.col("folded_match").isNotNull(),
        "published_late": F.col("risk_time").isNotNull()
        & (seconds_between("message_time", "risk_time") > LATE_SECONDS),
        "published_before_event": F.col("risk_time").isNotNull()
        & (F.col("message_time") < F.col("risk_time")),
    }
    counts = flagged.agg(F.count(F.lit(1)).alias("n_messages"),
                         *[F.count(F.when(f, 1)).alias(name) for name, f in flags.items()])
    stacked = counts.unpivot(["n_messages"], list(CHECKS), "check", "n_failed")
    described = F.create_map(*[x for name, text in CHECKS.items() for x in (F.lit(name), F.lit(text))])
    return stacked.select("check", described[F.col("check")].alias("description"),
                          "n_messages", "n_failed",
                          (F.col("n_failed") / F.col("n_messages")).alias("share_failed"))


def risk_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality report of the risk topic."""
    return quality_report(tables.risk_topic(spark, data_dir), tables.change_feed(spark, data_dir))
