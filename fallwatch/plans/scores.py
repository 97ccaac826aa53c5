"""Analytics over valid risk scores: latest score, changes, windows, distribution.

Unless noted, jobs start from ``risk.valid_risk``: one row per topic position
whose value has a customer, a numeric score and an ISO-8601 instant
(``risk_time``).  Event time is ``risk_time``; windows are UTC calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.functions.time import seconds_between, utc_day
from fallwatch.operators.ordered import previous_within
from fallwatch.plans import risk
from fallwatch.plans.sql_fragments import RISK_ROWS
from fallwatch.sources import tables

QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def latest_per_customer(valid: DataFrame) -> DataFrame:
    """Per exact customer text: latest instant, its score and the score count.

    The latest score is the one with the greatest (risk_time, message time,
    partition, offset); a partial aggregate, so a busy customer costs no
    more than a quiet one.
    """
    return (valid.groupBy("customer")
            .agg(F.max("risk_time").alias("latest_risk_time"),
                 F.max_by("score", F.struct("risk_time", "message_time", "partition", "offset"))
                 .alias("score"),
                 F.count(F.lit(1)).alias("n_scores")))


def lowest_latest(latest: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the lowest latest score, ties by customer.

    ``orderBy().limit()`` plans as a top-k per task followed by a merge of k
    rows per task, never a full sort.
    """
    top = latest.orderBy(F.col("score").asc(), F.col("customer").asc()).limit(k)
    w = Window.orderBy(F.col("score").asc(), F.col("customer").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"),
                      "customer", "score", "latest_risk_time")


def score_changes(valid: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Each score with the previous score of the same customer and the change."""
    order = ["risk_time", "message_time", "partition", "offset"]
    with_prev = previous_within(valid.select("customer", "score", *order), ["customer"],
                                order, ["score"], prefix="prev_",
                                bucket_seconds=bucket_seconds)
    return with_prev.select("customer", "risk_time", "partition", "offset", "score",
                            "prev_score",
                            (F.col("score") - F.col("prev_score")).cast("float").alias("delta"))


def histogram(valid: DataFrame) -> DataFrame:
    """Count and share of valid messages per distinct score value."""
    counts = valid.groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return counts.select("score", "n", (F.col("n") / total).alias("share"))


def quantiles_approx(valid: DataFrame, quantiles: list[float] | None = None,
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate score quantiles (Greenwald-Khanna sketches merged across tasks).

    The rank error is at most ``1 / accuracy`` of the row count, and every
    returned value is a score present in the input.
    """
    qs = quantiles or QUANTILES
    est = valid.select(F.percentile_approx("score", qs, accuracy).alias("v"))
    return (est.select(F.posexplode("v").alias("i", "score"))
            .select(F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1)
                    .alias("quantile"), F.col("score").cast("float").alias("score")))


def daily_summary(valid: DataFrame) -> DataFrame:
    """Scores, distinct customers and mean score per UTC day of ``risk_time``."""
    return (valid.groupBy(F.window("risk_time", "1 day").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_scores"),
                 F.countDistinct("customer").alias("n_customers"),
                 F.avg(F.col("score").cast("double")).alias("avg_score"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "n_scores", "n_customers", "avg_score"))


def rolling_average(valid: DataFrame, length: str = "7 days", slide: str = "1 day") -> DataFrame:
    """Per customer, count and mean score in windows of ``length`` sliding by ``slide``."""
    return (valid.groupBy("customer", F.window("risk_time", length, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("n_scores"),
                 F.avg(F.col("score").cast("double")).alias("avg_score"))
            .select("customer", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "n_scores", "avg_score"))


def arrival_delay(valid: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Per UTC day of ``risk_time``: messages, late messages and delay range."""
    delay = seconds_between("message_time", "risk_time")
    return (valid.groupBy(utc_day("risk_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(delay > limit_seconds, 1)).alias("n_late"),
                 F.min(delay).alias("min_delay_s"), F.max(delay).alias("max_delay_s")))


def dedup_events(risk_messages: DataFrame) -> DataFrame:
    """One row per (customer, risk_time) over all valid rows, replays included.

    The first copy (smallest message time, partition, offset) gives the score
    and position; ``n_copies`` counts every row.
    """
    return dedup_valid_rows(risk.decoded_positions(risk_messages).where("is_valid"))


def dedup_valid_rows(rows: DataFrame, *closing: str) -> DataFrame:
    """``dedup_events`` over already decoded valid rows (batch or stream).

    A stream also groups by the ``closing`` column of its watermark, which may split the
    copies of a row; ``join_copies`` puts them together.
    """
    first = F.struct("message_time", "partition", "offset")
    return (rows.groupBy("customer", "risk_time", *closing)
            .agg(F.min_by(F.struct("score", "partition", "offset", "message_time"), first)
                 .alias("f"), F.count(F.lit(1)).alias("n_copies"))
            .select("customer", "risk_time", F.col("f.score").alias("score"),
                    F.col("f.partition").alias("first_partition"),
                    F.col("f.offset").alias("first_offset"),
                    F.col("f.message_time").alias("first_message_time"), "n_copies", *closing))


def join_copies(events: DataFrame) -> DataFrame:
    """One row per (customer, risk_time) from rows that each stand for some of its copies."""
    found = ["score", "first_partition", "first_offset", "first_message_time"]
    first = F.struct("first_message_time", "first_partition", "first_offset")
    return (events.groupBy("customer", "risk_time")
            .agg(F.min_by(F.struct(*found), first).alias("f"), F.sum("n_copies").alias("n_copies"))
            .select("customer", "risk_time", "f.*", "n_copies"))


def outliers(events: DataFrame, min_scores: int = 5, k: float = 3.0) -> DataFrame:
    """Scores more than ``k`` sample deviations from their customer's mean.

    Per-customer statistics are partial aggregates; joining them back to the
    scores is split by AQE when one customer holds a large share.
    """
    stats = (events.groupBy("customer")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.avg(F.col("score").cast("double")).alias("mean"),
                  F.stddev_samp(F.col("score").cast("double")).alias("stddev"))
             .where((F.col("n") >= min_scores) & (F.col("stddev") > 0)))
    return (events.join(stats, "customer")
            .where(F.abs(F.col("score") - F.col("mean")) > F.lit(k) * F.col("stddev"))
            .select("customer", "risk_time", "score", "mean", "stddev"))


# Jobs over the data folder -------------------------------------------------

def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.valid_risk(tables.risk_topic(spark, data_dir))


def customer_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's most recent valid score, in batch."""
    return latest_per_customer(_valid(spark, data_dir))


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers whose latest score is lowest."""
    return lowest_latest(latest_per_customer(_valid(spark, data_dir)))


def risk_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score changes from one assessment to the next, per customer."""
    return score_changes(_valid(spark, data_dir))


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share per distinct valid score."""
    return histogram(_valid(spark, data_dir))


def risk_score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of valid scores."""
    return quantiles_approx(_valid(spark, data_dir))


def daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-day score count, customers and mean, in batch."""
    return daily_summary(_valid(spark, data_dir))


def rolling_risk_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day mean score per customer, sliding by a day."""
    return rolling_average(_valid(spark, data_dir))


def risk_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how long scores took to reach the topic."""
    return arrival_delay(_valid(spark, data_dir))


def risk_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per scored assessment, in batch."""
    return dedup_events(tables.risk_topic(spark, data_dir))


def risk_score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores far from the customer's own usual score."""
    return outliers(dedup_events(tables.risk_topic(spark, data_dir)))


# Reference SQL (DuckDB) ------------------------------------------------------

_LATEST = f"""WITH {RISK_ROWS},
latest AS (
  SELECT customer, latest_risk_time, score, n_scores FROM (
    SELECT customer, score, max(risk_time) OVER (PARTITION BY customer) AS latest_risk_time,
           count(*) OVER (PARTITION BY customer) AS n_scores,
           row_number() OVER (PARTITION BY customer
               ORDER BY risk_time DESC, message_time DESC, "partition" DESC, "offset" DESC) AS rn
    FROM risk_valid) WHERE rn = 1
)"""

CUSTOMER_LATEST_RISK_SQL = f"{_LATEST} SELECT customer, latest_risk_time, score, n_scores FROM latest"

TOP_RISK_CUSTOMERS_SQL = f"""{_LATEST}
SELECT CAST(row_number() OVER (ORDER BY score, customer) AS INTEGER) AS position,
       customer, score, latest_risk_time
FROM latest ORDER BY score, customer LIMIT 10"""

RISK_SCORE_CHANGES_SQL = f"""WITH {RISK_ROWS},
o AS (
  SELECT *, lag(score) OVER (PARTITION BY customer
              ORDER BY risk_time, message_time, "partition", "offset") AS prev_score
  FROM risk_valid
)
SELECT customer, risk_time, "partition", "offset", score, prev_score,
       CAST(score - prev_score AS FLOAT) AS delta
FROM o"""

RISK_SCORE_HISTOGRAM_SQL = f"""WITH {RISK_ROWS}
SELECT score, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM risk_valid GROUP BY score"""

DAILY_RISK_SUMMARY_SQL = f"""WITH {RISK_ROWS}
SELECT date_trunc('day', risk_time) AS window_start,
       date_trunc('day', risk_time) + INTERVAL 1 DAY AS window_end,
       count(*) AS n_scores, count(DISTINCT customer) AS n_customers,
       avg(CAST(score AS DOUBLE)) AS avg_score
FROM risk_valid GROUP BY 1, 2"""

ROLLING_RISK_AVERAGE_SQL = f"""WITH {RISK_ROWS},
w AS (
  SELECT customer, score,
         date_trunc('day', risk_time) - to_days(CAST(unnest(range(7)) AS INTEGER)) AS window_start
  FROM risk_valid
)
SELECT customer, window_start, window_start + INTERVAL 7 DAY AS window_end,
       count(*) AS n_scores, avg(CAST(score AS DOUBLE)) AS avg_score
FROM w GROUP BY customer, window_start"""

RISK_ARRIVAL_DELAY_SQL = f"""WITH {RISK_ROWS},
d AS (
  SELECT CAST(risk_time AS DATE) AS day,
         (epoch_us(message_time) - epoch_us(risk_time)) / 1e6 AS delay
  FROM risk_valid
)
SELECT day, count(*) AS n, count(*) FILTER (WHERE delay > 3600) AS n_late,
       min(delay) AS min_delay_s, max(delay) AS max_delay_s
FROM d GROUP BY day"""

_DEDUP = f"""WITH {RISK_ROWS},
dedup AS (
  SELECT customer, risk_time, score, "partition" AS first_partition, "offset" AS first_offset,
         message_time AS first_message_time, n_copies FROM (
    SELECT *, row_number() OVER (PARTITION BY customer, risk_time
                ORDER BY message_time, "partition", "offset") AS rn,
           count(*) OVER (PARTITION BY customer, risk_time) AS n_copies
    FROM risk_valid_all) WHERE rn = 1
)"""

RISK_EVENT_DEDUP_SQL = f"""{_DEDUP}
SELECT customer, risk_time, score, first_partition, first_offset, first_message_time, n_copies
FROM dedup"""

RISK_SCORE_OUTLIERS_SQL = f"""{_DEDUP},
stats AS (
  SELECT customer, count(*) AS n, avg(CAST(score AS DOUBLE)) AS mean,
         stddev_samp(CAST(score AS DOUBLE)) AS stddev
  FROM dedup GROUP BY customer
)
SELECT d.customer, d.risk_time, d.score, s.mean, s.stddev
FROM dedup d JOIN stats s USING (customer)
WHERE s.n >= 5 AND s.stddev > 0 AND abs(d.score - s.mean) > 3 * s.stddev"""
