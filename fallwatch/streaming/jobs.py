"""Streaming jobs over the two topics and the tap upload stream.

Each ``start_*`` function takes streaming DataFrames (from Kafka or from
file-backed topics), output locations and a checkpoint folder, and returns the
started ``StreamingQuery``.  The transforms are the same functions the batch
jobs use; only the stateful parts differ:

* the enrichment join keeps both sides' state forever (a profile is written
  once and scored for years);
* jobs with event-time windows or de-duplication bound their state with a
  watermark (the lateness allowance);
* keyed tables are maintained with ``merge_keyed`` in ``foreachBatch``,
  which is idempotent, so a batch replayed after a failure changes nothing.

The ``run_*`` functions at the end replay the topic dumps of a data folder
with ``availableNow`` into fresh folders under the session's checkpoint
root and return the result table read back in batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import FloatType, StringType, StructField, StructType

from fallwatch import schemas
from fallwatch.functions import codec
from fallwatch.functions.time import plausible_time, utc_midnight
from fallwatch.operators.once import evaluate_once
from fallwatch.plans import assessments, audit, changes, enrichment, profiles, risk, scores
from fallwatch.session import table_path
from fallwatch.sources.files import path_exists
from fallwatch.sources.tables import CHANGE_FEED, RISK_TOPIC, STEP_TAPS
from fallwatch.sources.topics import kafka_options, read_topic_stream
from fallwatch.streaming.keyed import merge_keyed, range_bucket, read_keyed, read_keys, replace_keys
from fallwatch.streaming.runner import AVAILABLE_NOW, await_all, new_job_paths
from fallwatch.streaming.sinks import append_to_table, overwrite_batch, read_appended

# Lateness allowance of event-time state.  Late uploads of scores and taps
# arrive up to a few days after the event and device clocks can run a day
# ahead, so a week keeps every real message while still bounding state.
LATENESS = "7 days"

# Width of the offset and step-id ranges that bucket the landing tables: a
# micro-batch of new messages rewrites only the newest ranges.
OFFSET_RANGE = 1_000_000
STEP_RANGE = 5_000_000

# Parts that a customer's scores are dealt to in streaming joins; each keeps a
# copy of the profiles in its state.
CUSTOMER_SHARES = 8
_SHARE = "_share"

# Schemas of the result tables, so a replay over empty input still returns a
# typed, empty result.
ENRICHED_ROW = "customer STRING, score FLOAT, email STRING, birthYear STRING"
TIME_BOUNDED_ROW = (ENRICHED_ROW + ", risk_message_time TIMESTAMP, profile_message_time TIMESTAMP")
BIRTH_YEAR_SUMMARY = ("birthYear STRING, n BIGINT, n_scored BIGINT, min_score FLOAT, "
                      "avg_score DOUBLE, max_score FLOAT")
QUARANTINE_ROW = ("topic STRING, partition INT, offset BIGINT, message_time TIMESTAMP, "
                  "reason STRING, raw_value STRING")
LATEST_RISK_ROW = "customer STRING, latest_risk_time TIMESTAMP, score FLOAT, n_scores BIGINT"
PROFILE_ROW = ("email STRING, customerName STRING, phone STRING, birthDay STRING, "
               "updated_at TIMESTAMP, n_writes BIGINT")
HISTORY_ROW = ("email STRING, customerName STRING, phone STRING, birthDay STRING, "
               "valid_from TIMESTAMP, valid_to TIMESTAMP, is_current BOOLEAN")
DAILY_SUMMARY_ROW = ("window_start TIMESTAMP, window_end TIMESTAMP, n_scores BIGINT, "
                     "n_customers BIGINT, avg_score DOUBLE")
EVENT_DEDUP_ROW = ("customer STRING, risk_time TIMESTAMP, score FLOAT, first_partition INT, "
                   "first_offset BIGINT, first_message_time TIMESTAMP, n_copies BIGINT")

# The published message value, read back by downstream jobs.
ENRICHED_MESSAGE = StructType([
    StructField("customer", StringType()),
    StructField("score", FloatType()),
    StructField("email", StringType()),
    StructField("birthYear", StringType()),
])


def _foreach(stream: DataFrame, fn, checkpoint: str, trigger: dict | None,
             mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(mode).foreachBatch(fn)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


# Console-job equivalents -----------------------------------------------------

def start_risk_feed(risk_stream: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append ``customer, score`` of every risk message to a table."""
    return append_to_table(risk.score_rows(risk_stream), output, checkpoint, trigger)


def start_birth_year_feed(change_stream: DataFrame, output: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Append ``email, birthYear`` of every complete first member to a table."""
    return append_to_table(profiles.birth_years(change_stream), output, checkpoint, trigger)


# Enrichment and publishing ----------------------------------------------------

def enriched_messages(risk_stream: DataFrame, change_stream: DataFrame) -> DataFrame:
    """Keyed JSON messages of the stream-to-stream enrichment join.

    No watermark and no time condition: join state is never evicted, so a
    score that arrives before its customer's profile is still published
    when the profile arrives.  State grows with both topics; run it on the
    RocksDB state store provider.
    """
    s, y = _spread(enrichment.risk_positions(risk_stream), profiles.birth_years(change_stream))
    return enrichment.to_messages(s.join(y, (s["customer"] == y["email"]) & (s[_SHARE] == y[_SHARE])))


def _spread(score_rows: DataFrame, birth_years: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a streaming join with a share number to join on as well.

    A customer's scores are dealt to ``CUSTOMER_SHARES`` shares by offset, and
    each share gets a copy of the profiles.  Every pair still meets once, but
    the state of a customer with very many scores lies in several partitions,
    which Spark does not split by itself.
    """
    share = F.pmod(F.coalesce("r_offset", F.lit(0)), F.lit(CUSTOMER_SHARES)).cast("int")
    shares = F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_SHARES - 1)))
    return score_rows.withColumn(_SHARE, share), birth_years.withColumn(_SHARE, shares)


def start_publish(risk_stream: DataFrame, change_stream: DataFrame, checkpoint: str,
                  output: str | None = None, kafka_servers: str | None = None,
                  topic: str = "risk-scores-enriched",
                  trigger: dict | None = None) -> StreamingQuery:
    """Publish enriched messages to a Kafka topic, or to a file-backed topic folder.

    The Kafka sink delivers at least once; the file sink exactly once.
    """
    messages = enriched_messages(risk_stream, change_stream)
    writer = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if kafka_servers:
        writer = writer.format("kafka").options(**kafka_options(kafka_servers, topic))
    else:
        writer = writer.format("parquet").option("path", output)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def start_birth_year_summary(published: DataFrame, table: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-birth-year summary current from the published messages.

    A second query over the first one's output: the aggregation runs in
    update mode and each batch's changed birth years replace their rows.
    State holds one row per birth year.
    """
    rows = (published.select(F.from_json("value", ENRICHED_MESSAGE).alias("m"))
            .select("m.customer", "m.score", "m.email", "m.birthYear"))
    summary = enrichment.summary_by_birth_year(rows)
    return _foreach(summary, lambda b, _: merge_keyed(b, table, ["birthYear"]),
                    checkpoint, trigger, mode="update")


def start_latest_profiles(change_stream: DataFrame, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Maintain the birth year of each email's latest complete Customer member."""
    entries = changes.customer_members(change_stream).where(
        F.col("email").isNotNull() & F.col("birthDay").isNotNull())
    latest = (entries.groupBy("email")
              .agg(F.max_by("birthDay", F.struct("message_time", "offset", "pos", "partition"))
                   .alias("birthDay"))
              .select("email", codec.birth_year("birthDay").alias("birthYear")))
    return _foreach(latest, lambda b, _: merge_keyed(b, table, ["email"]),
                    checkpoint, trigger, mode="update")


def start_enrich_with_latest(risk_stream: DataFrame, latest_table: str, output: str,
                             checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Join each batch of scores to the current latest-profile table.

    A stream-to-table join: the table is read afresh for every batch, so
    profile updates are seen by later scores without any join state.  Scores
    without a profile wait beside the checkpoint and are tried again with
    every batch, so each is returned once its customer has a profile.
    """
    waiting = f"{checkpoint.rstrip('/')}-waiting"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = risk.score_rows(batch)
        if batch_id and path_exists(spark, f"{waiting}/{batch_id - 1}"):
            rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{waiting}/{batch_id - 1}"))
        latest = read_keyed(spark, latest_table, "email STRING, birthYear STRING")
        overwrite_batch(enrichment.enrich_latest(rows, latest), output, batch_id)
        (rows.where(F.col("customer").isNotNull())  # the others never match
         .join(latest, rows["customer"] == latest["email"], "left_anti")
         .write.mode("overwrite").parquet(f"{waiting}/{batch_id}"))
    return _foreach(risk_stream, write, checkpoint, trigger)


def start_time_bounded(risk_stream: DataFrame, change_stream: DataFrame, output: str,
                       checkpoint: str, before: str = "365 days", after: str = "1 day",
                       lateness: str = LATENESS,
                       trigger: dict | None = None) -> StreamingQuery:
    """Join scores to profiles whose message time is within [-before, +after].

    With watermarks on both message times, Spark drops a profile from state
    once no future score can be within ``before`` of it, and a score once no
    future profile can be within ``after``.
    """
    r, p = _spread(enrichment.risk_positions(risk_stream), enrichment.profile_positions(change_stream))
    r = (r.select("customer", "score", _SHARE, F.col("r_ts").alias("risk_message_time"))
         .withWatermark("risk_message_time", lateness))
    p = (p.select("email", "birthYear", _SHARE, F.col("p_ts").alias("profile_message_time"))
         .withWatermark("profile_message_time", lateness))
    cond = ((r["customer"] == p["email"]) & (r[_SHARE] == p[_SHARE])
            & (p["profile_message_time"] >= r["risk_message_time"] - F.expr(f"INTERVAL {before}"))
            & (p["profile_message_time"] <= r["risk_message_time"] + F.expr(f"INTERVAL {after}")))
    joined = r.join(p, cond, "inner").select(*enrichment.ENRICHED_COLUMNS,
                                             "risk_message_time", "profile_message_time")
    return append_to_table(joined, output, checkpoint, trigger)


# Landing ---------------------------------------------------------------------

def start_change_landing(change_stream: DataFrame, table: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Land change messages once per (partition, offset), idempotently.

    Bucketed by offset range within each topic partition, so a batch of new
    messages rewrites only the newest ranges, never the whole table.
    """
    return _foreach(change_stream,
                    lambda b, _: merge_keyed(changes.landed(b), table, ["partition", "offset"],
                                             bucket_expr=range_bucket("offset", OFFSET_RANGE,
                                                                      "partition")),
                    checkpoint, trigger)


def start_risk_landing(risk_stream: DataFrame, table: str, rejects: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Land risk messages once per position; invalid ones also go to a reject table."""
    def write(batch: DataFrame, _: int) -> None:
        rows = risk.landed(batch).persist()
        try:
            by_range = range_bucket("offset", OFFSET_RANGE, "partition")
            merge_keyed(rows, table, ["partition", "offset"], bucket_expr=by_range)
            merge_keyed(rows.where(~F.col("is_valid")), rejects, ["partition", "offset"],
                        bucket_expr=by_range)
        finally:
            rows.unpersist()
    return _foreach(risk_stream, write, checkpoint, trigger)


def start_tap_landing(tap_stream: DataFrame, table: str, quarantine: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Merge taps into a table keyed by step_id; unattributable taps are quarantined.

    The quarantine holds each such tap once, with the number of copies in one batch.

    The copy received first wins, so re-reading the same uploads changes
    nothing.  The table is bucketed by step-id range: the app hands out step
    ids as taps happen, so a batch of uploads rewrites only recent ranges.
    """
    def write(batch: DataFrame, _: int) -> None:
        quarantined = batch.where(~assessments.is_attributable())
        columns = quarantined.columns
        # the merge itself keeps one copy of each step
        merge_keyed(batch.where(assessments.is_attributable()), table, ["step_id"],
                    order=["received_at", "tapped_at", "customer", "test_token"], keep="least",
                    bucket_expr=range_bucket("step_id", STEP_RANGE))
        merge_keyed(quarantined.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_copies")),
                    quarantine, columns, order=["n_copies"])
    return _foreach(tap_stream, write, checkpoint, trigger)


def start_quarantine(change_stream: DataFrame, risk_stream: DataFrame, table: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Set aside unusable messages of both topics, keyed by topic position.

    Bad messages never stop the query: every check is a null-safe column
    expression.
    """
    bad = (changes.validated_rows(change_stream)
           .unionByName(audit.risk_reason_rows(risk_stream))
           .where(F.col("reason") != "ok"))

    def write(batch: DataFrame, _: int) -> None:
        merge_keyed(batch.dropDuplicates(["topic", "partition", "offset"]), table,
                    ["topic", "partition", "offset"],
                    bucket_expr=F.pmod(F.xxhash64("topic"), F.lit(16)) * F.lit(10**12)
                    + range_bucket("offset", OFFSET_RANGE, "partition"))
    return _foreach(bad, write, checkpoint, trigger)


# Keyed state -----------------------------------------------------------------

def _valid_rows(risk_stream: DataFrame, lateness: str) -> DataFrame:
    """Valid risk rows with a watermark that no impossible ``riskDate`` can move."""
    return (risk.decoded_positions(risk_stream).where("is_valid")
            .withColumn("event_time", plausible_time("risk_time", "message_time"))
            .withWatermark("event_time", lateness))


def start_latest_risk(risk_stream: DataFrame, positions: str, table: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Upsert each customer's latest score; an older score never wins.

    Valid messages are kept in ``positions``, one per topic position and bucketed
    by customer, and each batch recomputes the customers it touches from there.
    So a message counts however late it arrives, and a replayed one counts once.
    """
    def write(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        valid = (risk.decoded_positions(batch).where("is_valid")
                 .select("customer", "risk_time", "score", "message_time", "partition", "offset")
                 .dropDuplicates(["partition", "offset"]))
        if not valid.isEmpty():
            merge_keyed(valid, positions, ["partition", "offset", "customer"], bucket_on=["customer"])
            stored = read_keys(spark, positions, valid.select("customer"))
            merge_keyed(scores.latest_per_customer(stored), table, ["customer"])
    return _foreach(risk_stream, write, checkpoint, trigger)


def start_profile_current(change_stream: DataFrame, table: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Merge each batch into a profile table keyed by email; the latest write wins."""
    current = changes.profile_current(changes.customer_members(change_stream))
    return _foreach(current, lambda b, _: merge_keyed(b, table, ["email"]),
                    checkpoint, trigger, mode="update")


def start_profile_history(change_stream: DataFrame, members: str, history: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every email's version history, closing the previous current row.

    Members are stored bucketed by email.  Each batch recomputes the history
    of the emails it touches from all their stored members - so writes that
    arrive out of order still land in the right place - and replaces those
    emails' rows in the history table.
    """
    def write(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        m = (changes.customer_members(batch).where(F.col("email").isNotNull())
             .dropDuplicates(["partition", "offset", "pos"]))
        if not m.isEmpty():
            merge_keyed(m, members, ["partition", "offset", "pos", "email"], bucket_on=["email"])
            stored = read_keys(spark, members, m.select("email"))
            replace_keys(changes.profile_history(stored), history, ["email"])
    return _foreach(change_stream, write, checkpoint, trigger)


def start_daily_summary(risk_stream: DataFrame, per_customer: str, summary: str,
                        checkpoint: str, lateness: str = LATENESS,
                        trigger: dict | None = None) -> StreamingQuery:
    """Per-day score counts, distinct customers and means, closed by event time.

    Streaming aggregation per (day, customer) in update mode, with state
    dropped once the watermark passes a day's end plus the lateness.  Each
    batch upserts its changed (day, customer) rows and recomputes the touched
    days' summary rows.
    """
    valid = _valid_rows(risk_stream, lateness).dropDuplicatesWithinWatermark(["partition", "offset"])
    per = (valid.groupBy(F.window("event_time", "1 day").alias("closing"),
                         utc_midnight("risk_time").alias("window_start"), "customer")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("score").cast("double")).alias("total"))
           .select("window_start", "customer", F.col("closing.start").alias("closing"), "n", "total"))

    def write(batch: DataFrame, _: int) -> None:
        if batch.isEmpty():
            return
        merge_keyed(batch, per_customer, ["window_start", "customer", "closing"], bucket_on=["window_start"])
        rows = read_keys(batch.sparkSession, per_customer, batch.select("window_start"))
        merge_keyed(rows.groupBy("window_start")
                    .agg((F.col("window_start") + F.expr("INTERVAL 1 DAY")).alias("window_end"),
                         F.sum("n").alias("n_scores"), F.countDistinct("customer").alias("n_customers"),
                         (F.sum("total") / F.sum("n")).alias("avg_score")),
                    summary, ["window_start"])
    return _foreach(per, write, checkpoint, trigger, mode="update")


def start_event_dedup(risk_stream: DataFrame, table: str, checkpoint: str,
                      lateness: str = LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Rows per (customer, risk_time); state is bounded by the lateness allowance.

    Copies of a score with an impossible date may stand in several rows;
    ``scores.join_copies`` reads the table as one row each.
    """
    return _foreach(scores.dedup_valid_rows(_valid_rows(risk_stream, lateness), "event_time"),
                    lambda b, _: merge_keyed(b, table, ["customer", "risk_time", "event_time"],
                                             bucket_on=["customer", "risk_time"]),
                    checkpoint, trigger, mode="update")


# Runners over a data folder ---------------------------------------------------

def _streams(spark: SparkSession, data_dir: str, names: Sequence[str]) -> list[DataFrame]:
    return [read_topic_stream(spark, table_path(data_dir, n)) for n in names]


def run_risk_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the risk topic into a ``customer, score`` table."""
    paths = new_job_paths(spark, "risk-score-feed")
    (r,) = _streams(spark, data_dir, [RISK_TOPIC])
    await_all(start_risk_feed(r, paths.table("out"), paths.checkpoint))
    return read_appended(spark, paths.table("out"), risk.score_rows(r).schema)


def run_customer_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed into an ``email, birthYear`` table."""
    paths = new_job_paths(spark, "customer-birth-years")
    (c,) = _streams(spark, data_dir, [CHANGE_FEED])
    await_all(start_birth_year_feed(c, paths.table("out"), paths.checkpoint))
    return read_appended(spark, paths.table("out"), profiles.birth_years(c).schema)


def run_enriched_risk_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics through the publishing join; return the output topic."""
    paths = new_job_paths(spark, "enriched-risk-publish")
    r, c = _streams(spark, data_dir, [RISK_TOPIC, CHANGE_FEED])
    await_all(start_publish(r, c, paths.checkpoint, output=paths.table("topic")))
    return read_appended(spark, paths.table("topic"), enriched_messages(r, c).schema)


def run_risk_by_birth_year_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, then summarise the published topic with a second streaming query."""
    paths = new_job_paths(spark, "risk-by-birth-year-stream")
    r, c = _streams(spark, data_dir, [RISK_TOPIC, CHANGE_FEED])
    await_all(start_publish(r, c, paths.checkpoint_for("publish"), output=paths.table("topic")))
    published = spark.readStream.schema("key STRING, value STRING").parquet(paths.table("topic"))
    await_all(start_birth_year_summary(published, paths.table("summary"),
                                       paths.checkpoint_for("summary")))
    return read_keyed(spark, paths.table("summary"), BIRTH_YEAR_SUMMARY)


def run_enriched_risk_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest-profile table from the change stream, then enrich scores."""
    paths = new_job_paths(spark, "enriched-risk-latest-profile")
    r, c = _streams(spark, data_dir, [RISK_TOPIC, CHANGE_FEED])
    await_all(start_latest_profiles(c, paths.table("latest"), paths.checkpoint_for("profiles")))
    await_all(start_enrich_with_latest(r, paths.table("latest"), paths.table("out"),
                                       paths.checkpoint_for("scores")))
    return read_appended(spark, paths.table("out"), ENRICHED_ROW).drop("batch_id")


def run_enriched_risk_time_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both topics through the time-bounded join."""
    paths = new_job_paths(spark, "enriched-risk-time-bounded")
    r, c = _streams(spark, data_dir, [RISK_TOPIC, CHANGE_FEED])
    await_all(start_time_bounded(r, c, paths.table("out"), paths.checkpoint))
    return read_appended(spark, paths.table("out"), TIME_BOUNDED_ROW)


def run_change_feed_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the change topic into a keyed table."""
    paths = new_job_paths(spark, "change-feed-landing")
    (c,) = _streams(spark, data_dir, [CHANGE_FEED])
    await_all(start_change_landing(c, paths.table("landed"), paths.checkpoint))
    return read_keyed(spark, paths.table("landed"), changes.landed(c).schema)


def run_risk_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the risk topic into a keyed table with a reject table beside it."""
    paths = new_job_paths(spark, "risk-topic-landing")
    (r,) = _streams(spark, data_dir, [RISK_TOPIC])
    await_all(start_risk_landing(r, paths.table("landed"), paths.table("rejects"),
                                 paths.checkpoint))
    return read_keyed(spark, paths.table("landed"), risk.landed(r).schema)


def run_step_tap_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land step taps into a table keyed by step_id."""
    paths = new_job_paths(spark, "step-tap-landing")
    taps = read_topic_stream(spark, table_path(data_dir, STEP_TAPS), schema=schemas.STEP_TAP)
    await_all(start_tap_landing(taps, paths.table("taps"), paths.table("quarantine"),
                                paths.checkpoint))
    return read_keyed(spark, paths.table("taps"), schemas.STEP_TAP)


def run_bad_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside unusable messages of both topics."""
    paths = new_job_paths(spark, "bad-message-quarantine")
    r, c = _streams(spark, data_dir, [RISK_TOPIC, CHANGE_FEED])
    await_all(start_quarantine(c, r, paths.table("quarantine"), paths.checkpoint))
    return read_keyed(spark, paths.table("quarantine"), QUARANTINE_ROW)


def run_customer_latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest score per customer from the risk stream."""
    paths = new_job_paths(spark, "customer-latest-risk")
    (r,) = _streams(spark, data_dir, [RISK_TOPIC])
    await_all(start_latest_risk(r, paths.table("positions"), paths.table("latest"), paths.checkpoint))
    return read_keyed(spark, paths.table("latest"), LATEST_RISK_ROW)


def run_customer_profile_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current profile per email from the change stream."""
    paths = new_job_paths(spark, "customer-profile-current")
    (c,) = _streams(spark, data_dir, [CHANGE_FEED])
    await_all(start_profile_current(c, paths.table("profiles"), paths.checkpoint))
    return read_keyed(spark, paths.table("profiles"), PROFILE_ROW)


def run_customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each email's profile history from the change stream."""
    paths = new_job_paths(spark, "customer-profile-history")
    (c,) = _streams(spark, data_dir, [CHANGE_FEED])
    await_all(start_profile_history(c, paths.table("members"), paths.table("history"),
                                    paths.checkpoint))
    return read_keyed(spark, paths.table("history"), HISTORY_ROW)


def run_daily_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-day score summaries from the risk stream."""
    paths = new_job_paths(spark, "daily-risk-summary")
    (r,) = _streams(spark, data_dir, [RISK_TOPIC])
    await_all(start_daily_summary(r, paths.table("per_customer"), paths.table("summary"),
                                  paths.checkpoint))
    return read_keyed(spark, paths.table("summary"), DAILY_SUMMARY_ROW).select(
        "window_start", "window_end", "n_scores", "n_customers", "avg_score")


def run_risk_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop replayed and retried risk messages on the stream."""
    paths = new_job_paths(spark, "risk-event-dedup")
    (r,) = _streams(spark, data_dir, [RISK_TOPIC])
    await_all(start_event_dedup(r, paths.table("events"), paths.checkpoint))
    return scores.join_copies(read_keyed(spark, paths.table("events"), EVENT_DEDUP_ROW))


# Test completion on the tap stream -------------------------------------------

def closed_tests(tap_stream: DataFrame, lateness: str = "5 days", gap: str = "2 days",
                 steps_per_test: int = assessments.STEPS_PER_TEST) -> DataFrame:
    """Each test token summarised once its taps can no longer change.

    Taps are grouped per token in an event-time session window: a token's
    taps (seconds apart, a skewed device clock at most a day off) form one
    session, and append mode emits it once the watermark - the newest tap
    time minus ``lateness`` - passes the session's end.  Late uploads within
    ``lateness`` still count.  A tap dated after its arrival takes part by its time of
    arrival.  The state has one row for each open test, with its about
    30 taps: an upload that only repeats a tap adds nothing to it.  Each step counts once at its
    earliest tap time, and the customer is the smallest text over all copies.
    """
    taps = (tap_stream.where(F.col("test_token").isNotNull())
            .withColumn("event_time", plausible_time("tapped_at", "received_at"))
            .withWatermark("event_time", lateness))
    g = (taps.groupBy("test_token", F.session_window("event_time", gap).alias("s"))
         .agg(F.min("customer").alias("customer"),
              F.collect_set(F.struct("step_id", "tapped_at")).alias("copies")))
    # sorted once per test, not again for each of its taps
    g = evaluate_once(g, keep=["test_token", "customer"], by_step=F.array_sort("copies"))
    first_copy = F.filter("by_step", lambda x, i: (i == 0)
                          | (F.element_at("by_step", i).getField("step_id") != x.getField("step_id")))
    steps = F.array_sort(F.transform(first_copy, lambda x: F.struct(
        x.getField("tapped_at").alias("tapped_at"), x.getField("step_id").alias("step_id"))))
    n_taps = F.size("steps").cast("long")
    completed = n_taps >= steps_per_test
    return (evaluate_once(g, keep=["test_token", "customer"], steps=steps)
            .select("test_token", "customer", n_taps.alias("n_taps"),
                    F.element_at("steps", 1).getField("tapped_at").alias("started"),
                    F.element_at("steps", -1).getField("tapped_at").alias("last_tap"),
                    completed.alias("completed"),
                    F.when(completed, F.element_at("steps", steps_per_test).getField("tapped_at"))
                    .alias("finished")))


def start_test_completion(tap_stream: DataFrame, output: str, checkpoint: str,
                          lateness: str = "5 days", trigger: dict | None = None) -> StreamingQuery:
    """Append each closed test to a table, once."""
    return append_to_table(closed_tests(tap_stream, lateness), output, checkpoint, trigger)
