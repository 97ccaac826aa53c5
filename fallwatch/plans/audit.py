"""Audits of the two topics: offsets per partition and unusable messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions import codec
from fallwatch.functions.time import iso_instant
from fallwatch.operators.once import evaluate_once
from fallwatch.operators.ordered import previous_within
from fallwatch.plans import changes
from fallwatch.plans.sql_fragments import CHANGE_ROWS, RISK_ROWS
from fallwatch.sources import tables

OFFSET_BUCKET = 100_000


def offset_audit(messages: DataFrame, offset_bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Per topic partition: rows, distinct offsets, replays, ranges, backward steps.

    ``n_backwards`` counts offsets whose timestamp is earlier than that of the
    next smaller offset of the same partition.  A partition is one enormous
    ordered group, so the previous offset is found with the bucketed ordered
    operator (buckets of ``offset_bucket`` offsets) instead of one window per
    partition.
    """
    raw = (messages.groupBy("topic", "partition")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                F.min("timestamp").alias("min_time"), F.max("timestamp").alias("max_time")))
    positions = (messages.groupBy("topic", "partition", "offset")
                 .agg(F.min("timestamp").alias("ts")))
    ordered = previous_within(
        positions, ["topic", "partition"], ["offset"], ["ts"], prefix="prev_",
        bucket_col=F.floor(F.col("offset") / F.lit(offset_bucket)))
    distinct = (ordered.groupBy("topic", "partition")
                .agg(F.count(F.lit(1)).alias("n_offsets"),
                     F.count(F.when(F.col("ts") < F.col("prev_ts"), 1)).alias("n_backwards")))
    return (raw.join(distinct, ["topic", "partition"])
            .select("topic", "partition", "n_rows", "n_offsets",
                    (F.col("n_rows") - F.col("n_offsets")).alias("n_replayed"),
                    "min_offset", "max_offset", "min_time", "max_time", "n_backwards"))


def risk_reason(messages: DataFrame) -> DataFrame:
    """One row per distinct risk position with the first reason it is unusable."""
    return risk_reason_rows(messages.dropDuplicates(["partition", "offset"]))


def risk_reason_rows(messages: DataFrame) -> DataFrame:
    """Every risk message with its position and first failing check, or ``ok``."""
    text = evaluate_once(messages, raw_value=codec.message_text("value"))
    parsed = evaluate_once(text, ev=codec.parse_risk("raw_value"),
                           is_object=changes.is_json_object(F.col("raw_value")))
    timed = evaluate_once(parsed, risk_time=iso_instant(F.col("ev.riskDate")))
    reason = (F.when(F.col("raw_value").isNull(), "null_value")
              .when(~F.col("is_object"), "bad_json")
              .when(F.col("ev.customer").isNull(), "missing_customer")
              .when(F.col("ev.score").isNull(), "bad_score")
              .when(F.col("risk_time").isNull(), "bad_risk_date")
              .otherwise("ok"))
    return timed.select("topic", "partition", "offset",
                        F.col("timestamp").alias("message_time"),
                        reason.alias("reason"), "raw_value")


def quarantine(change_messages: DataFrame, risk_messages: DataFrame) -> DataFrame:
    """Every unusable message of both topics with its position and reason."""
    bad_changes = changes.validated(change_messages).where(F.col("reason") != "ok")
    bad_risk = risk_reason(risk_messages).where(F.col("reason") != "ok")
    return bad_changes.unionByName(bad_risk)


# Jobs over the data folder -------------------------------------------------

def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offsets, replays and time range per partition of both topics."""
    both = tables.change_feed(spark, data_dir).unionByName(tables.risk_topic(spark, data_dir))
    return offset_audit(both)


def bad_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable messages of both topics with the reason, in batch."""
    return quarantine(tables.change_feed(spark, data_dir), tables.risk_topic(spark, data_dir))



# Reference SQL (DuckDB) ------------------------------------------------------

TOPIC_OFFSET_AUDIT_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp" FROM change_feed
  UNION ALL SELECT topic, "partition", "offset", "timestamp" FROM risk_topic
),
raw AS (
  SELECT topic, "partition", count(*) AS n_rows, min("offset") AS min_offset,
         max("offset") AS max_offset, min("timestamp") AS min_time, max("timestamp") AS max_time
  FROM m GROUP BY topic, "partition"
),
pos AS (SELECT topic, "partition", "offset", min("timestamp") AS ts FROM m GROUP BY ALL),
o AS (
  SELECT *, lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev_ts FROM pos
),
d AS (
  SELECT topic, "partition", count(*) AS n_offsets,
         count(*) FILTER (WHERE ts < prev_ts) AS n_backwards
  FROM o GROUP BY topic, "partition"
)
SELECT topic, "partition", n_rows, n_offsets, n_rows - n_offsets AS n_replayed,
       min_offset, max_offset, min_time, max_time, n_backwards
FROM raw JOIN d USING (topic, "partition")"""

BAD_MESSAGE_QUARANTINE_SQL = f"""WITH {CHANGE_ROWS}, {RISK_ROWS},
c AS (
  SELECT topic, "partition", "offset", message_time, {changes.PROFILE_REASON} AS reason,
         v AS raw_value,
         row_number() OVER (PARTITION BY "partition", "offset" ORDER BY message_time) AS rn
  FROM change_profiles
),
r AS (
  SELECT topic, "partition", "offset", message_time,
         CASE WHEN v IS NULL THEN 'null_value' WHEN NOT is_object THEN 'bad_json'
              WHEN customer IS NULL THEN 'missing_customer' WHEN score IS NULL THEN 'bad_score'
              WHEN risk_time IS NULL THEN 'bad_risk_date' ELSE 'ok' END AS reason,
         v AS raw_value,
         row_number() OVER (PARTITION BY "partition", "offset" ORDER BY message_time) AS rn
  FROM risk_parsed
)
SELECT topic, "partition", "offset", message_time, reason, raw_value FROM c
WHERE rn = 1 AND reason <> 'ok'
UNION ALL
SELECT topic, "partition", "offset", message_time, reason, raw_value FROM r
WHERE rn = 1 AND reason <> 'ok'"""
