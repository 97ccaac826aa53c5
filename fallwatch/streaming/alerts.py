"""One alert for each time that a customer's risk score clearly worsens.

A score is compared with the customer's best one of the days before it.  Scores are kept
in slices of time that are as long as these days, so a score needs its own slice and the one
before.  A batch computes only the slices it touches and those right after them, also
for an account with very many scores, and a message counts however late it comes.

Whether the first score of a slice starts a decline depends on the last one before it,
which may lie many slices back.  So each slice keeps its first score and whether its last one
was low, and readers compare neighbouring slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fallwatch.plans import risk, scores
from fallwatch.session import table_path
from fallwatch.sources.tables import RISK_TOPIC
from fallwatch.sources.topics import read_topic_stream
from fallwatch.streaming.keyed import merge_keyed, read_keyed, read_keys, replace_keys
from fallwatch.streaming.runner import AVAILABLE_NOW, await_all, new_job_paths

DROP = 8.0
DAYS = 30
SLICE = ["customer", "slice"]
DECLINE = ("customer STRING, slice BIGINT, risk_time TIMESTAMP, score FLOAT, best_score FLOAT, "
           "low BOOLEAN, is_first BOOLEAN, ends_low BOOLEAN")


def _micros(days: int) -> int:
    return days * 86_400_000_000


def _slice(days: int) -> Column:
    return F.expr(f"unix_micros(risk_time) div {_micros(days)}")


def slice_declines(events: DataFrame, drop: float = DROP, days: int = DAYS) -> DataFrame:
    """The first score of every slice and those that start a decline within it.

    ``events`` has one row per customer and ``risk_time``, with its ``slice``.  The days before
    a score are the start of its own slice and the end of the one before.  A score of the latter counts
    until ``at``, so both maxima only ever grow along an order: a slice costs its size, not its square.
    """
    columns = ["customer", "slice", "risk_time", "score"]
    time = F.unix_micros("risk_time")
    own = events.select(*columns, F.lit(True).alias("own"), time.alias("at"))
    before = (events.select(*columns, F.lit(False).alias("own"), (time + _micros(days)).alias("at"))
              .withColumn("slice", F.col("slice") + 1))
    by_time, from_end = (Window.partitionBy(*SLICE).orderBy(at) for at in ("at", F.col("at").desc()))
    best = F.greatest(F.max(F.when(F.col("own"), F.col("score"))).over(by_time.rangeBetween(Window.unboundedPreceding, -1)),
                      F.max(F.when(~F.col("own"), F.col("score"))).over(from_end.rangeBetween(Window.unboundedPreceding, 0)))
    worse = F.col("best_score").cast("double") - F.col("score").cast("double") >= drop
    rows = (own.unionByName(before).withColumn("best_score", best).where("own")
            .withColumn("low", F.coalesce(worse, F.lit(False)))
            .withColumn("previous", F.lag("low").over(by_time))
            .withColumn("is_first", F.col("previous").isNull())
            .withColumn("ends_low", F.last("low").over(
                by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))))
    return (rows.where("is_first or (low and not previous)")
            .select(*columns, "best_score", "low", "is_first", "ends_low"))


def alerts(declines: DataFrame) -> DataFrame:
    """``customer, risk_time, score, best_score`` of the scores that start a decline."""
    columns = ["customer", "risk_time", "score", "best_score"]
    earlier = F.lag("ends_low", 1, False).over(Window.partitionBy("customer").orderBy("slice"))
    first = declines.where("is_first").withColumn("earlier", earlier).where("low and not earlier")
    return first.select(*columns).unionByName(declines.where("not is_first").select(*columns))


def start_decline_alerts(risk_stream: DataFrame, events: str, declines: str, checkpoint: str, drop: float = DROP,
                         days: int = DAYS, trigger: dict | None = None) -> StreamingQuery:
    """Keep the declines of all customers current as scores arrive; ``read_alerts`` returns the alerts.

    ``events`` keeps one score per customer and instant, from the copy sent first.  Both tables
    belong to one value of ``days``.
    """
    def write(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        valid = (risk.decoded_positions(batch).where("is_valid").withColumn("slice", _slice(days))
                 .select(*SLICE, "risk_time", "score", "message_time", "partition", "offset"))
        touched = valid.select(*SLICE).distinct().persist()
        try:
            if touched.isEmpty():
                return
            merge_keyed(valid, events, [*SLICE, "risk_time"], order=["message_time", "partition", "offset"],
                        keep="least", bucket_on=SLICE)

            def near(*steps: int) -> DataFrame:
                shifted = F.explode(F.array(*[F.col("slice") + F.lit(step) for step in steps]))
                return touched.select("customer", shifted.alias("slice")).distinct()

            found = slice_declines(read_keys(spark, events, near(-1, 0, 1)), drop, days)
            replace_keys(found.join(near(0, 1), SLICE, "left_semi"), declines, SLICE)
        finally:
            touched.unpersist()

    return (risk_stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start())


def read_alerts(spark: SparkSession, declines: str) -> DataFrame:
    """All alerts as of the last batch."""
    return alerts(read_keyed(spark, declines, DECLINE))


def risk_decline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the risk topic of a data folder into alerts on scores 8 points below the best of 30 days."""
    paths = new_job_paths(spark, "risk-decline-alerts")
    stream = read_topic_stream(spark, table_path(data_dir, RISK_TOPIC))
    await_all(start_decline_alerts(stream, paths.table("events"), paths.table("declines"), paths.checkpoint))
    return read_alerts(spark, paths.table("declines"))


RISK_DECLINE_ALERTS_SQL = f"""WITH events AS ({scores.RISK_EVENT_DEDUP_SQL}),
compared AS (
  SELECT customer, risk_time, score, max(score) OVER (
           PARTITION BY customer ORDER BY epoch_us(risk_time)
           RANGE BETWEEN {_micros(DAYS)} PRECEDING AND 1 PRECEDING) AS best_score
  FROM events
),
judged AS (
  SELECT *, coalesce(best_score - score >= {DROP}, false) AS low FROM compared
)
SELECT customer, risk_time, score, best_score FROM judged
QUALIFY low AND NOT coalesce(lag(low) OVER (PARTITION BY customer ORDER BY risk_time), false)"""
