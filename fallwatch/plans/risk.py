"""Risk-score messages: decoding, landing and validity.

A risk message's value is a JSON object ``{customer, score, riskDate}``.  The
console view (``score_rows``) keeps one row per message, malformed ones
included as rows of nulls.  Jobs that need trustworthy scores use
``valid_risk``: one row per topic position whose value has a customer, a
numeric score and a readable instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions import codec
from fallwatch.functions.time import iso_date, iso_instant
from fallwatch.operators.once import evaluate_once
from fallwatch.plans.sql_fragments import RISK_ROWS
from fallwatch.sources import tables


def risk_text(messages: DataFrame) -> DataFrame:
    """Key and payload of every risk message as UTF-8 text."""
    return messages.select(codec.message_text("key").alias("key"),
                           codec.message_text("value").alias("value"))


def parsed_events(messages: DataFrame) -> DataFrame:
    """Every risk message parsed: customer, score, riskDate (date), riskTime."""
    ev = codec.parse_risk(codec.message_text("value"))
    return (messages.select(ev.alias("ev"))
            .select(F.col("ev.customer").alias("customer"),
                    F.col("ev.score").alias("score"),
                    iso_date("ev.riskDate").alias("riskDate"),
                    iso_instant("ev.riskDate").alias("riskTime")))


def score_rows(messages: DataFrame) -> DataFrame:
    """``customer, score`` for every message; the console job's view.

    The value is parsed once per message, also when a join later adds a
    filter on the customer.
    """
    ev = codec.parse_risk(codec.message_text("value"), fields=("customer", "score"))
    return (evaluate_once(messages, keep=[], ev=ev)
            .select(F.col("ev.customer").alias("customer"), F.col("ev.score").alias("score")))


def decoded_positions(messages: DataFrame) -> DataFrame:
    """Every message with its topic position and parsed, validated fields.

    The value is parsed once per message even when callers filter on
    several of its fields.
    """
    parsed = evaluate_once(
        messages.select("topic", "partition", "offset",
                        F.col("timestamp").alias("message_time"),
                        codec.message_text("value").alias("raw_value")),
        ev=codec.parse_risk("raw_value"))
    timed = evaluate_once(parsed, risk_time=iso_instant(F.col("ev.riskDate")))
    return timed.select(
        "topic", "partition", "offset", "message_time", "raw_value",
        F.col("ev.customer").alias("customer"), F.col("ev.score").alias("score"),
        iso_date(F.col("ev.riskDate")).alias("risk_date"), "risk_time",
        (F.col("ev.customer").isNotNull() & F.col("ev.score").isNotNull()
         & F.col("risk_time").isNotNull()).alias("is_valid"))


def one_per_position(rows: DataFrame) -> DataFrame:
    """One row per topic position; replays of a position are byte-identical copies."""
    return rows.dropDuplicates(["topic", "partition", "offset"])


def landed(messages: DataFrame) -> DataFrame:
    """One row per distinct position with parsed fields and a validity flag."""
    return one_per_position(decoded_positions(messages)).select(
        "partition", "offset", "message_time", "customer", "score",
        "risk_date", "risk_time", "is_valid")


def valid_risk(messages: DataFrame) -> DataFrame:
    """Valid risk messages, one per distinct position.

    Columns: partition, offset, message_time, customer, score, risk_time.
    Filtering before the de-duplication keeps invalid rows out of the shuffle.
    """
    rows = decoded_positions(messages).where("is_valid")
    return one_per_position(rows).select(
        "partition", "offset", "message_time", "customer", "score", "risk_time")


# Jobs over the data folder -------------------------------------------------

def risk_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and value text of every risk message."""
    return risk_text(tables.risk_topic(spark, data_dir))


def parse_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every risk message parsed into customer, score, date and instant."""
    return parsed_events(tables.risk_topic(spark, data_dir))


def risk_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """``customer, score`` of every risk message, in batch."""
    return score_rows(tables.risk_topic(spark, data_dir))


def risk_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk topic landed once per position, in batch."""
    return landed(tables.risk_topic(spark, data_dir))


# Reference SQL (DuckDB) ------------------------------------------------------

RISK_MESSAGE_TEXT_SQL = "SELECT decode(key) AS key, decode(value) AS value FROM risk_topic"

PARSE_RISK_EVENTS_SQL = (
    f"WITH {RISK_ROWS} SELECT customer, score, risk_date AS riskDate, risk_time AS riskTime "
    f"FROM risk_parsed")

RISK_SCORE_FEED_SQL = f"WITH {RISK_ROWS} SELECT customer, score FROM risk_rows"

RISK_TOPIC_LANDING_SQL = f"""WITH {RISK_ROWS},
one AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY message_time) AS rn
  FROM risk_parsed) WHERE rn = 1)
SELECT "partition", "offset", message_time, customer, score, risk_date, risk_time,
       (customer IS NOT NULL AND score IS NOT NULL AND risk_time IS NOT NULL) AS is_valid
FROM one"""
