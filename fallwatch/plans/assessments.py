"""Balance tests from raw step taps.

A staff member starts a timer and taps once per step; a test is finished
after 30 taps.  Taps arrive through a flaky mobile link, so the raw table
holds repeated uploads, abandoned tests, late uploads and skewed device
clocks.  Two views of a test exist:

* by **token** - the app's id for one timer run (``token_tests``);
* by **count** - a customer's taps cut into consecutive groups of 30
  (``fixed_size_tests``), which ignores tokens entirely.

A shared demo account holds a large share of all taps, so per-customer
ordering uses the bucketed operators of ``fallwatch.operators.ordered``
rather than one window per customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fallwatch.functions.time import seconds_between, utc_day
from fallwatch.operators.bandjoin import band_join
from fallwatch.operators.ordered import (DEFAULT_BUCKET_SECONDS, ordinal_within,
                                         previous_within, sessionize, time_bucket)
from fallwatch.plans import risk
from fallwatch.plans.sql_fragments import RISK_ROWS, TOKEN_TESTS, one_copy
from fallwatch.sources import tables

STEPS_PER_TEST = 30
MIN_TESTS = 4
STEP_BLOCK = 1024
_BLOCK = "_block"


def _in_step_blocks(taps: DataFrame, *keys: str) -> DataFrame:
    """Taps dealt to tasks by ``keys`` and ranges of step ids, without sorting or grouping them before.

    A tap is hardly ever repeated, so grouping before the shuffle would sort all taps, and
    spill them, to remove almost none.  Step ids are given out as taps happen: most neighbours in a
    block share their texts, which the shuffle then compresses.  With ids in any other order the rows are
    the same, and more bytes move.
    """
    return taps.withColumn(_BLOCK, F.floor(F.col("step_id") / STEP_BLOCK)).repartition(*keys, _BLOCK)


def is_attributable() -> Column:
    """Whether a tap names its customer and its test."""
    return F.col("customer").isNotNull() & F.col("test_token").isNotNull()


def one_copy_per_step(taps: DataFrame) -> DataFrame:
    """One row per step_id: the copy received first.

    Ties on received_at go to the smallest (tapped_at, customer, test_token).
    Planned as a top-1 per step id after one shuffle, so the copies of a step
    meet in one task, which reads them in order and keeps none but the first.
    """
    w = Window.partitionBy("step_id", _BLOCK).orderBy(
        F.col("received_at").asc_nulls_last(), F.col("tapped_at").asc_nulls_last(),
        F.col("customer").asc_nulls_first(), F.col("test_token").asc_nulls_first())
    return (_in_step_blocks(taps.select("step_id", "customer", "test_token", "tapped_at", "received_at"))
            .withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy", _BLOCK))


def _token_steps_in_blocks(taps: DataFrame) -> DataFrame:
    """``distinct_token_steps`` with the range of step ids by which they were dealt to tasks."""
    steps = taps.where(F.col("test_token").isNotNull()).select("test_token", "step_id", "tapped_at")
    return (_in_step_blocks(steps, "test_token").groupBy("test_token", _BLOCK, "step_id")
            .agg(F.min("tapped_at").alias("tapped_at")))


def distinct_token_steps(taps: DataFrame) -> DataFrame:
    """One row per (test_token, step_id) with the earliest tap time.

    Shuffled by token and range of step ids, so even a token holding a large
    share of the taps is spread over many tasks.
    """
    return _token_steps_in_blocks(taps).drop(_BLOCK)


def token_tap_times(taps: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The times of each token's distinct taps in lists: ``test_token, bucket, times``.

    ``bucket`` is the slice of time that holds the whole list, and rows are dealt to tasks by token and
    bucket.  A bucket may have several lists, one per range of step ids, so none is longer than
    ``STEP_BLOCK``.  A list names its token once, where a row per tap would send it with every tap.
    Empty lists are left out here: a join or ``explode`` would else do so for one reader only, and readers
    with different filters can't share a shuffle.
    """
    return (_token_steps_in_blocks(taps)
            .groupBy("test_token", _BLOCK, time_bucket("tapped_at", bucket_seconds).alias("bucket"))
            .agg(F.collect_list("tapped_at").alias("times")).drop(_BLOCK)
            .where(F.col("bucket").isNotNull() & (F.size("times") > 0))
            .repartition("test_token", "bucket"))


def token_customers(taps: DataFrame) -> DataFrame:
    """The smallest non-null customer text per token.

    Distinct (token, customer) pairs are formed first with a hash aggregate
    (a token has one or two spellings), so the string minimum only runs on
    that small table.
    """
    pairs = (taps.where(F.col("test_token").isNotNull() & F.col("customer").isNotNull())
             .select("test_token", "customer").distinct())
    return pairs.groupBy("test_token").agg(F.min("customer").alias("customer"))


def token_tests(taps: DataFrame, steps_per_test: int = STEPS_PER_TEST) -> DataFrame:
    """One row per test token: customer, tap count, start, last tap, completion.

    ``customer`` is the smallest non-null customer text of the token's taps;
    ``finished`` is the tapped_at of the ``steps_per_test``-th distinct tap
    (by tapped_at, then step_id) when the test has that many.  Counts and
    times are partial hash aggregates.  The ``steps_per_test``-th tap is a
    top-k per token: Spark keeps at most ``steps_per_test`` taps per token in
    each task before the shuffle (a partial window group limit), so a token
    with any number of taps moves and sorts at most that many rows per task.
    """
    steps = distinct_token_steps(taps)
    summary = steps.groupBy("test_token").agg(
        F.count(F.lit(1)).alias("n_taps"),
        F.min("tapped_at").alias("started"), F.max("tapped_at").alias("last_tap"))
    w = Window.partitionBy("test_token").orderBy("tapped_at", "step_id")
    nth = (steps.withColumn("n", F.row_number().over(w))
           .where(F.col("n") <= steps_per_test)
           .where(F.col("n") == steps_per_test)
           .select("test_token", F.col("tapped_at").alias("finished")))
    return (summary.join(token_customers(taps), "test_token", "left")
            .join(nth, "test_token", "left")
            .select("test_token", "customer", "n_taps", "started", "last_tap",
                    (F.col("n_taps") >= steps_per_test).alias("completed"), "finished"))


def fixed_size_tests(taps: DataFrame, steps_per_test: int = STEPS_PER_TEST,
                     bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each customer's distinct taps cut into consecutive tests of fixed size.

    Taps are numbered per exact customer text by (tapped_at, step_id); a final
    group shorter than ``steps_per_test`` is dropped.  A step sent several times counts
    once, for the customer of the copy received first.
    """
    t = one_copy_per_step(taps.where(F.col("customer").isNotNull())).select("customer", "step_id", "tapped_at")
    numbered = ordinal_within(t, ["customer"], ["tapped_at", "step_id"], out="n",
                              bucket_seconds=bucket_seconds)
    test_no = (F.floor((F.col("n") - 1) / steps_per_test) + 1).cast("int")
    return (numbered.groupBy("customer", test_no.alias("test_no"))
            .agg(F.count(F.lit(1)).alias("taps"),
                 F.min("tapped_at").alias("started"), F.max("tapped_at").alias("finished"))
            .where(F.col("taps") == steps_per_test)
            .select("customer", "test_no", "started", "finished"))


def scorable(tests: DataFrame, min_tests: int = MIN_TESTS) -> DataFrame:
    """The tests that earn a score: a customer's ``min_tests``-th and later."""
    return tests.where(F.col("test_no") >= min_tests)


def numbered_completed_tests(tests: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Completed token tests with a customer, numbered per customer by finish time."""
    done = (tests.where(F.col("completed") & F.col("customer").isNotNull())
            .select("test_token", "customer", "finished"))
    return ordinal_within(done, ["customer"], ["finished", "test_token"], out="test_no",
                          bucket_seconds=bucket_seconds)


def ready_for_score(tests: DataFrame, min_tests: int = MIN_TESTS) -> DataFrame:
    """Customers with at least ``min_tests`` completed tests and when they got there."""
    numbered = numbered_completed_tests(tests)
    counts = numbered.groupBy("customer").agg(F.count(F.lit(1)).alias("n_completed"))
    ready = (numbered.where(F.col("test_no") == min_tests)
             .select("customer", F.col("finished").alias("ready_at")))
    return counts.join(ready, "customer").select("customer", "n_completed", "ready_at")


def missing_scores(tests: DataFrame, risk_messages: DataFrame, min_tests: int = MIN_TESTS,
                   tolerance_seconds: int = 60) -> DataFrame:
    """Scorable completed tests with no score of the same customer near their finish.

    A score matches when its customer text is equal and its instant lies
    within ``tolerance_seconds`` (inclusive) of the test's finish.  The match
    is a band join, so a busy customer's scores are only compared with tests
    close in time.
    """
    numbered = numbered_completed_tests(tests).where(F.col("test_no") >= min_tests)
    ev = risk.decoded_positions(risk_messages)
    scores = (ev.where(F.col("customer").isNotNull() & F.col("risk_time").isNotNull())
              .select("customer", "risk_time").distinct())
    return (band_join(numbered, scores, ["customer"], "finished", "risk_time",
                      tolerance_seconds, how="left_anti")
            .select("test_token", "customer", F.col("test_no").cast("int"), "finished"))


def interval_stats(taps: DataFrame,
                   bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Gaps between consecutive taps of each token, summarised per token.

    A step id uploaded more than once counts as one tap.  The previous tap comes from the bucketed ``previous_within`` and the
    statistics are partial aggregates, so a token with a huge number of taps
    is still split over many tasks.
    """
    taps = one_copy_per_step(taps.where(F.col("test_token").isNotNull()))
    with_prev = previous_within(taps, ["test_token"], ["tapped_at", "step_id"], ["tapped_at"],
                                prefix="prev_", bucket_seconds=bucket_seconds)
    gaps = with_prev.withColumn("gap", seconds_between("tapped_at", "prev_tapped_at"))
    stats = (gaps.groupBy("test_token")
             .agg(F.min("customer").alias("customer"), F.count("gap").alias("n_intervals"),
                  F.avg("gap").alias("mean_s"), F.stddev_samp("gap").alias("stddev_s"),
                  F.min("gap").alias("min_s"), F.max("gap").alias("max_s"))
             .where(F.col("n_intervals") >= 1))
    return stats.select("test_token", "customer", "n_intervals", "mean_s", "stddev_s", "min_s", "max_s")


def sessions(taps: DataFrame, gap_seconds: int = 60,
             bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Each customer's taps grouped into sessions split by idle gaps.

    A tap starts a session when it follows the customer's previous tap by
    more than ``gap_seconds``; equal times stay together.  Sessions are built
    per time bucket and merged across bucket edges
    (``operators.ordered.sessionize``),
    so a customer tapping around the clock is still split over many tasks.
    """
    t = (one_copy_per_step(taps.where(F.col("customer").isNotNull()))
         .select("customer", "step_id", "tapped_at"))
    return (sessionize(t, ["customer"], "tapped_at", ["step_id"], gap_seconds=gap_seconds,
                       bucket_seconds=bucket_seconds)
            .select("customer", "session_start", "session_end",
                    F.col("n_rows").alias("n_taps")))


def repeated(taps: DataFrame) -> DataFrame:
    """Step ids uploaded more than once, with copy count and receive range."""
    return (taps.groupBy("step_id")
            .agg(F.count(F.lit(1)).alias("n_copies"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where(F.col("n_copies") >= 2))


def late_per_day(taps: DataFrame, limit_seconds: int = 3600) -> DataFrame:
    """Per UTC day of tapping: taps, taps received later than the limit, largest delay."""
    t = one_copy_per_step(taps)
    delay = seconds_between("received_at", "tapped_at")
    return (t.groupBy(utc_day("tapped_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_taps"),
                 F.count(F.when(delay > limit_seconds, 1)).alias("n_late"),
                 F.max(delay).alias("max_delay_s")))


def tests_per_day(tests: DataFrame) -> DataFrame:
    """Per UTC day of test start: tests, completed tests and distinct customers."""
    return (tests.groupBy(utc_day("started").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_tests"),
                 F.count(F.when(F.col("completed"), 1)).alias("n_completed"),
                 F.countDistinct("customer").alias("n_customers")))


def active_per_day(taps: DataFrame, risk_messages: DataFrame) -> DataFrame:
    """Per UTC day: distinct customers tapping and distinct customers scored."""
    tapping = (taps.where(F.col("customer").isNotNull())
               .select(utc_day("tapped_at").alias("day"), "customer").distinct()
               .groupBy("day").agg(F.count(F.lit(1)).alias("n_tapping")))
    ev = risk.decoded_positions(risk_messages).where("is_valid")
    scored = (ev.select(utc_day("risk_time").alias("day"), "customer").distinct()
              .groupBy("day").agg(F.count(F.lit(1)).alias("n_scored")))
    return (tapping.join(scored, "day", "full")
            .select("day", F.coalesce("n_tapping", F.lit(0)).alias("n_tapping"),
                    F.coalesce("n_scored", F.lit(0)).alias("n_scored")))


def distinct_per_day_approx(taps: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, an estimate of the distinct customers tapping (HyperLogLog++).

    Each task keeps a fixed-size sketch per day, so memory does not grow with
    the number of customers; repeated rows never change a sketch.
    """
    return (taps.where(F.col("customer").isNotNull())
            .groupBy(utc_day("tapped_at").alias("day"))
            .agg(F.approx_count_distinct("customer", rsd).alias("approx_customers")))


def frequent(taps: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Customers holding at least ``threshold`` of all taps, with their share.

    Counts are exact partial aggregates (one row per customer leaves each
    task), and the total is a scalar subquery over the same counts.
    """
    t = taps.where(F.col("customer").isNotNull())
    counts = t.groupBy("customer").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.select("customer", (F.col("n") / total).alias("approx_share"))
            .where(F.col("approx_share") >= threshold))


def landed_taps(taps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantined): one accepted row per step_id, and unattributable taps.

    A tap without customer or token cannot be attributed and is quarantined.
    """
    return one_copy_per_step(taps.where(is_attributable())), taps.where(~is_attributable())


def first_score_delays(tests: DataFrame, risk_messages: DataFrame,
                       min_tests: int = MIN_TESTS) -> DataFrame:
    """Per ready customer: when they became scorable, their first score, and the delay.

    A customer is ready at the finish of their ``min_tests``-th completed
    token test.  Their first score is the earliest valid risk instant with
    exactly the same customer text; ``n_early_scores`` counts valid scores
    published before the customer was ready, which the app should never do.
    Both sides are reduced to one row per customer before they meet.
    """
    ready = ready_for_score(tests, min_tests).select("customer", "ready_at")
    valid = risk.valid_risk(risk_messages).select("customer", "risk_time")
    joined = valid.join(ready, "customer")
    per_customer = joined.groupBy("customer").agg(
        F.min("risk_time").alias("first_risk_time"),
        F.count(F.when(F.col("risk_time") < F.col("ready_at"), 1)).alias("n_early_scores"))
    return (ready.join(per_customer, "customer", "left")
            .select("customer", "ready_at", "first_risk_time",
                    seconds_between("first_risk_time", "ready_at").alias("delay_s"),
                    F.coalesce("n_early_scores", F.lit(0)).cast("long").alias("n_early_scores")))


# Jobs over the data folder -------------------------------------------------

def token_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test run summarised by its token."""
    return token_tests(tables.step_taps(spark, data_dir))


def completed_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's taps cut into finished 30-tap tests."""
    return fixed_size_tests(tables.step_taps(spark, data_dir))


def scorable_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished tests from each customer's fourth on."""
    return scorable(fixed_size_tests(tables.step_taps(spark, data_dir)))


def customers_ready_for_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with at least four completed token tests."""
    return ready_for_score(token_tests(tables.step_taps(spark, data_dir)))


def missing_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorable completed tests for which no risk score was published."""
    return missing_scores(token_tests(tables.step_taps(spark, data_dir)),
                          tables.risk_topic(spark, data_dir))


def step_interval_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tap-to-tap interval statistics per test token."""
    return interval_stats(tables.step_taps(spark, data_dir))


def tap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per customer split by 60-second idle gaps."""
    return sessions(tables.step_taps(spark, data_dir))


def repeated_step_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taps the app sent more than once."""
    return repeated(tables.step_taps(spark, data_dir))


def late_step_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, taps that reached the server more than an hour late."""
    return late_per_day(tables.step_taps(spark, data_dir))


def assessments_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tests started, finished and customers tested per day."""
    return tests_per_day(token_tests(tables.step_taps(spark, data_dir)))


def daily_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers tapping and scored per day."""
    return active_per_day(tables.step_taps(spark, data_dir), tables.risk_topic(spark, data_dir))


def distinct_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers tapping per day."""
    return distinct_per_day_approx(tables.step_taps(spark, data_dir))


def frequent_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers holding at least 1% of all taps."""
    return frequent(tables.step_taps(spark, data_dir))


def first_score_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from becoming scorable to the first published score, per customer."""
    return first_score_delays(token_tests(tables.step_taps(spark, data_dir)),
                              tables.risk_topic(spark, data_dir))


def step_tap_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One attributable row per step id, in batch."""
    return landed_taps(tables.step_taps(spark, data_dir))[0]


# Reference SQL (DuckDB) ------------------------------------------------------

TOKEN_ASSESSMENTS_SQL = f"""WITH {TOKEN_TESTS}
SELECT test_token, customer, n_taps, started, last_tap, completed, finished FROM token_tests"""

_FIXED = f"""{one_copy("customer IS NOT NULL")},
n AS (SELECT *, row_number() OVER (PARTITION BY customer ORDER BY tapped_at, step_id) AS n FROM one_copy),
g AS (
  SELECT customer, CAST((n - 1) // 30 + 1 AS INTEGER) AS test_no, count(*) AS c,
         min(tapped_at) AS started, max(tapped_at) AS finished
  FROM n GROUP BY ALL
)"""

COMPLETED_ASSESSMENTS_SQL = f"WITH {_FIXED} SELECT customer, test_no, started, finished FROM g WHERE c = 30"

SCORABLE_ASSESSMENTS_SQL = (
    f"WITH {_FIXED} SELECT customer, test_no, started, finished FROM g WHERE c = 30 AND test_no >= 4")

_NUMBERED = f"""{TOKEN_TESTS},
numbered AS (
  SELECT test_token, customer, finished,
         row_number() OVER (PARTITION BY customer ORDER BY finished, test_token) AS k,
         count(*) OVER (PARTITION BY customer) AS n
  FROM token_tests WHERE completed AND customer IS NOT NULL
)"""

CUSTOMERS_READY_FOR_SCORE_SQL = f"""WITH {_NUMBERED}
SELECT customer, n AS n_completed, finished AS ready_at FROM numbered WHERE k = 4"""

MISSING_RISK_SCORES_SQL = f"""WITH {_NUMBERED}, {RISK_ROWS},
s AS (
  SELECT DISTINCT customer, risk_time FROM risk_parsed
  WHERE customer IS NOT NULL AND risk_time IS NOT NULL
)
SELECT test_token, customer, CAST(k AS INTEGER) AS test_no, finished FROM numbered c
WHERE k >= 4 AND NOT EXISTS (
  SELECT 1 FROM s WHERE s.customer = c.customer
    AND abs(epoch_us(s.risk_time) - epoch_us(c.finished)) <= 60000000)"""

STEP_INTERVAL_STATS_SQL = f"""WITH {one_copy("test_token IS NOT NULL")},
g AS (
  SELECT *, (epoch_us(tapped_at) - epoch_us(lag(tapped_at) OVER (PARTITION BY test_token
             ORDER BY tapped_at, step_id))) / 1e6 AS gap
  FROM one_copy
)
SELECT test_token, min(customer) AS customer, count(gap) AS n_intervals, avg(gap) AS mean_s,
       stddev_samp(gap) AS stddev_s, min(gap) AS min_s, max(gap) AS max_s
FROM g GROUP BY test_token HAVING count(gap) >= 1"""

TAP_SESSIONS_SQL = f"""WITH {one_copy("customer IS NOT NULL")},
o AS (
  SELECT *, lag(tapped_at) OVER (PARTITION BY customer ORDER BY tapped_at, step_id) AS prev
  FROM one_copy
),
s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(tapped_at) - epoch_us(prev) > 60000000
                     THEN 1 ELSE 0 END)
            OVER (PARTITION BY customer ORDER BY tapped_at, step_id
                  ROWS UNBOUNDED PRECEDING) AS sid
  FROM o
)
SELECT customer, min(tapped_at) AS session_start, max(tapped_at) AS session_end,
       count(*) AS n_taps
FROM s GROUP BY customer, sid"""

REPEATED_STEP_TAPS_SQL = """
SELECT step_id, count(*) AS n_copies, min(received_at) AS first_received,
       max(received_at) AS last_received
FROM step_taps GROUP BY step_id HAVING count(*) >= 2"""

LATE_STEP_TAPS_SQL = f"""WITH {one_copy()},
d AS (
  SELECT CAST(tapped_at AS DATE) AS day,
         (epoch_us(received_at) - epoch_us(tapped_at)) / 1e6 AS delay
  FROM one_copy
)
SELECT day, count(*) AS n_taps, count(*) FILTER (WHERE delay > 3600) AS n_late,
       max(delay) AS max_delay_s
FROM d GROUP BY day"""

ASSESSMENTS_PER_DAY_SQL = f"""WITH {TOKEN_TESTS}
SELECT CAST(started AS DATE) AS day, count(*) AS n_tests,
       count(*) FILTER (WHERE completed) AS n_completed,
       count(DISTINCT customer) AS n_customers
FROM token_tests GROUP BY 1"""

DAILY_ACTIVE_CUSTOMERS_SQL = f"""WITH {RISK_ROWS},
t AS (
  SELECT CAST(tapped_at AS DATE) AS day, count(DISTINCT customer) AS n_tapping
  FROM step_taps WHERE customer IS NOT NULL GROUP BY 1
),
s AS (
  SELECT CAST(risk_time AS DATE) AS day, count(DISTINCT customer) AS n_scored
  FROM risk_valid_all GROUP BY 1
)
SELECT coalesce(t.day, s.day) AS day, coalesce(n_tapping, 0) AS n_tapping,
       coalesce(n_scored, 0) AS n_scored
FROM t FULL OUTER JOIN s ON t.day = s.day"""

STEP_TAP_LANDING_SQL = f"""WITH {one_copy("customer IS NOT NULL AND test_token IS NOT NULL")}
SELECT step_id, customer, test_token, tapped_at, received_at FROM one_copy"""

FREQUENT_CUSTOMERS_APPROX_SQL = """
WITH c AS (SELECT customer, count(*) AS n FROM step_taps WHERE customer IS NOT NULL GROUP BY 1)
SELECT customer, n / (SELECT sum(n) FROM c) AS approx_share FROM c
WHERE n / (SELECT sum(n) FROM c) >= 0.01"""

FIRST_SCORE_DELAY_SQL = f"""WITH {_NUMBERED}, {RISK_ROWS},
ready AS (SELECT customer, finished AS ready_at FROM numbered WHERE k = 4),
s AS (
  SELECT r.customer, min(v.risk_time) AS first_risk_time,
         count(*) FILTER (WHERE v.risk_time < r.ready_at) AS n_early_scores
  FROM ready r JOIN risk_valid v ON v.customer = r.customer GROUP BY r.customer
)
SELECT r.customer, r.ready_at, s.first_risk_time,
       (epoch_us(s.first_risk_time) - epoch_us(r.ready_at)) / 1e6 AS delay_s,
       coalesce(s.n_early_scores, 0) AS n_early_scores
FROM ready r LEFT JOIN s USING (customer)"""
