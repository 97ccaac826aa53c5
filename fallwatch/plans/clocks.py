"""Taps stamped by a wrong device clock, and their true time.

The server's clock is right, but a test may be uploaded long after it was taken.  All
taps of a test travel together, though, so a tap whose delay differs from the
usual delay of its test was stamped by a wrong clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.session import scratch_path
from fallwatch.sources import tables

LIMIT_SECONDS = 60


def wrong_times(taps: DataFrame, limit_seconds: int = LIMIT_SECONDS) -> DataFrame:
    """``test_token, step_id, tapped_at, corrected_at`` of the taps off by more than the limit.

    Of several copies of a tap the one received first counts.  A test's usual delay is its median
    one, the lower of two middle ones, so corrected taps leave it as it is.
    """
    sent = (taps.where(F.col("test_token").isNotNull()).groupBy("test_token", "step_id")
            .agg(F.min(F.struct("received_at", "tapped_at")).alias("t")).select("test_token", "step_id", "t.*")
            .withColumn("delay", F.unix_micros("received_at") - F.unix_micros("tapped_at")))
    usual = sent.groupBy("test_token").agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("long").alias("usual"))
    off = F.abs(F.col("delay") - F.col("usual")) > limit_seconds * 1_000_000
    return sent.join(usual, "test_token").where(off).select(
        "test_token", "step_id", "tapped_at", F.timestamp_micros(F.unix_micros("received_at") - F.col("usual")).alias("corrected_at"))


def with_true_times(taps: DataFrame, wrong: DataFrame) -> DataFrame:
    """All taps, copies included, with the corrected times in place of the wrong ones."""
    found = wrong.select("test_token", "step_id", "corrected_at")
    return (taps.join(found, ["test_token", "step_id"], "left")
            .withColumn("tapped_at", F.coalesce("corrected_at", "tapped_at")).select(*taps.columns))


def tap_clock_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the taps of a data folder with true times, and returns those that were wrong."""
    taps, folder = tables.step_taps(spark, data_dir), scratch_path(spark, "tap-clock-repair")
    wrong_times(taps).write.parquet(f"{folder}/wrong")
    wrong = spark.read.parquet(f"{folder}/wrong")
    with_true_times(taps, wrong).write.parquet(f"{folder}/step_taps.parquet")
    return wrong


TAP_CLOCK_REPAIR_SQL = """WITH c AS (
  SELECT *, epoch_us(received_at) - epoch_us(tapped_at) AS delay FROM (
    SELECT *, row_number() OVER (PARTITION BY test_token, step_id ORDER BY received_at, tapped_at) AS rn
    FROM step_taps WHERE test_token IS NOT NULL)
  WHERE rn = 1
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY test_token ORDER BY delay) AS place, count(*) OVER (PARTITION BY test_token) AS n FROM c
),
u AS (SELECT test_token, delay AS usual FROM r WHERE place = (n + 1) // 2)
SELECT test_token, step_id, tapped_at, make_timestamptz(epoch_us(received_at) - usual) AS corrected_at
FROM c JOIN u USING (test_token) WHERE abs(delay - usual) > 60000000"""
