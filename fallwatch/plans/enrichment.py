"""Risk scores enriched with the customer's birth year.

The core is an inner equi-join of score rows and profile rows on
``customer = email``, compared exactly (case, spaces and Unicode form all
matter; null never matches), keeping every duplicate pair.  On streams it is a
stream-to-stream join whose state is never evicted, so a score that arrives
before its profile is still joined; in batch Spark picks the strategy from
measured sizes (AQE), and its skew handling splits the partition of a hot
customer such as a shared demo account instead of sending it to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fallwatch.functions import codec
from fallwatch.operators.once import evaluate_once
from fallwatch.plans import changes, profiles, risk
from fallwatch.plans.sql_fragments import (CHANGE_ENTRIES, CHANGE_ROWS, RISK_ROWS,
                                           enriched_value)
from fallwatch.sources import tables

ENRICHED_COLUMNS = ["customer", "score", "email", "birthYear"]


def enrich(score_rows: DataFrame, birth_years: DataFrame) -> DataFrame:
    """``customer, score, email, birthYear`` for every exact customer = email pair."""
    s = score_rows.select("customer", "score")
    y = birth_years.select("email", "birthYear")
    return s.join(y, s["customer"] == y["email"], "inner").select(*ENRICHED_COLUMNS)


def enrich_sql(spark: SparkSession, score_rows: DataFrame, birth_years: DataFrame,
               scores_view: str = "customer_risk",
               years_view: str = "email_birth_year") -> DataFrame:
    """The same join through two named session views and one SQL statement.

    The views stay registered, so other statements in the session can use them.
    """
    score_rows.select("customer", "score").createOrReplaceTempView(scores_view)
    birth_years.select("email", "birthYear").createOrReplaceTempView(years_view)
    return spark.sql(
        f"SELECT s.customer, s.score, y.email, y.birthYear "
        f"FROM {scores_view} s JOIN {years_view} y ON s.customer = y.email")


def to_messages(enriched: DataFrame) -> DataFrame:
    """Keyed output messages: key is the customer, value the row as compact JSON.

    Keying by customer keeps one customer's messages in one output partition.
    """
    return enriched.select(F.col("customer").cast("string").alias("key"),
                           codec.to_message_value(*ENRICHED_COLUMNS).alias("value"))


def with_optional_birth_year(score_rows: DataFrame, birth_years: DataFrame) -> DataFrame:
    """Every score row, with the birth year of each matching profile or nulls."""
    s = score_rows.select("customer", "score")
    y = birth_years.select("email", "birthYear")
    return s.join(y, s["customer"] == y["email"], "left").select(*ENRICHED_COLUMNS)


def unmatched(score_rows: DataFrame, birth_years: DataFrame) -> DataFrame:
    """Score rows with a customer that equals no profile email."""
    s = score_rows.select("customer", "score").where(F.col("customer").isNotNull())
    y = birth_years.select(F.col("email").alias("customer")).distinct()
    return s.join(y, "customer", "left_anti")


def profiles_without_scores_of(birth_years: DataFrame, score_rows: DataFrame) -> DataFrame:
    """Distinct profile emails no score customer equals, with their message count."""
    counts = birth_years.groupBy("email").agg(F.count(F.lit(1)).alias("n_profile_messages"))
    customers = (score_rows.where(F.col("customer").isNotNull())
                 .select(F.col("customer").alias("email")).distinct())
    return counts.join(customers, "email", "left_anti")


def summary_by_birth_year(enriched: DataFrame) -> DataFrame:
    """Count, scored count and min/avg/max score per birth-year text.

    A plain aggregation: Spark combines partial aggregates before the shuffle,
    so a hot birth year costs no more than a cold one.
    """
    return enriched.groupBy("birthYear").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("score").alias("n_scored"),
        F.min("score").alias("min_score"),
        F.avg(F.col("score").cast("double")).alias("avg_score"),
        F.max("score").alias("max_score"))


def pair_summary_by_birth_year(score_rows: DataFrame, birth_years: DataFrame) -> DataFrame:
    """``summary_by_birth_year`` of all pairs, without building them.

    Scores are summed up per customer and profiles counted per (email, birth
    year) before they meet, so a customer with m scores and n profiles is a
    few rows in the join instead of m * n.
    """
    s = score_rows.groupBy("customer").agg(
        F.count(F.lit(1)).alias("rows"), F.count("score").alias("scored"),
        F.min("score").alias("low"), F.max("score").alias("high"),
        F.sum(F.col("score").cast("double")).alias("total"))
    y = birth_years.groupBy("email", "birthYear").agg(F.count(F.lit(1)).alias("copies"))
    n_scored = F.sum(F.col("scored") * F.col("copies"))
    return s.join(y, s["customer"] == y["email"]).groupBy("birthYear").agg(
        F.sum(F.col("rows") * F.col("copies")).alias("n"),
        n_scored.alias("n_scored"),
        F.min("low").alias("min_score"),
        F.try_divide(F.sum(F.col("total") * F.col("copies")), n_scored).alias("avg_score"),
        F.max("high").alias("max_score"))


def risk_positions(messages: DataFrame) -> DataFrame:
    """Score rows with their message's timestamp, partition and offset."""
    parsed = evaluate_once(messages, keep=["timestamp", "partition", "offset"],
                           ev=codec.parse_risk(codec.message_text("value"),
                                               fields=("customer", "score")))
    return parsed.select(
        F.col("ev.customer").alias("customer"), F.col("ev.score").alias("score"),
        F.col("timestamp").alias("r_ts"), F.col("partition").alias("r_partition"),
        F.col("offset").alias("r_offset"))


def profile_positions(messages: DataFrame) -> DataFrame:
    """Complete first-member profiles with their message's position."""
    pos = ["timestamp", "offset", "partition"]
    env = evaluate_once(messages, keep=pos,
                        env=codec.parse_envelope(codec.message_text("value"),
                                                 fields=("zSetEntries",)))
    member = evaluate_once(env, keep=pos, member=codec.decode_base64_text(
        codec.first_entry_element(F.col("env"))))
    p = evaluate_once(member, keep=pos, p=codec.parse_profile("member"))
    return (p.select(F.col("p.email").alias("email"),
                     codec.birth_year(F.col("p.birthDay")).alias("birthYear"),
                     F.col("timestamp").alias("p_ts"), F.col("offset").alias("p_offset"),
                     F.lit(0).alias("p_pos"), F.col("partition").alias("p_partition"))
            .where(F.col("email").isNotNull() & F.col("birthYear").isNotNull()))


def compacted(risk_messages: DataFrame, change_messages: DataFrame) -> DataFrame:
    """The last enriched message per customer key, as log compaction keeps it.

    The winner per key is the pair whose risk message is greatest by
    (timestamp, partition, offset), then whose profile is greatest by
    (timestamp, offset, position, partition).  The latest risk message and the
    latest profile per key are found with partial aggregates before they meet,
    so neither side is ever joined as all pairs.
    """
    r = risk_positions(risk_messages).where(F.col("customer").isNotNull())
    last_risk = r.groupBy("customer").agg(F.max_by(
        F.struct("score"), F.struct("r_ts", "r_partition", "r_offset")).alias("r"))
    p = profile_positions(change_messages)
    last_profile = p.groupBy("email").agg(F.max_by(
        F.struct("birthYear"), F.struct("p_ts", "p_offset", "p_pos", "p_partition")).alias("p"))
    joined = last_risk.join(last_profile, last_risk["customer"] == last_profile["email"])
    enriched = joined.select("customer", F.col("r.score").alias("score"), "email",
                             F.col("p.birthYear").alias("birthYear"))
    return to_messages(enriched)


def latest_profile_table(change_messages: DataFrame) -> DataFrame:
    """Per exact email, the birth year of the latest complete ``Customer`` member.

    Every entry of every ``Customer`` message counts; the latest is the one
    with the greatest (message time, offset, position, partition).
    """
    entries = changes.customer_members(change_messages).where(
        F.col("email").isNotNull() & F.col("birthDay").isNotNull())
    return (entries.groupBy("email")
            .agg(F.max_by(F.col("birthDay"),
                          F.struct("message_time", "offset", "pos", "partition")).alias("birthDay"))
            .select("email", codec.birth_year("birthDay").alias("birthYear")))


def enrich_latest(score_rows: DataFrame, latest_profiles: DataFrame) -> DataFrame:
    """Each score joined to the single latest profile of its customer."""
    s = score_rows.select("customer", "score")
    return (s.join(latest_profiles, s["customer"] == latest_profiles["email"], "inner")
            .select(*ENRICHED_COLUMNS))


def enrich_time_bounded(risk_messages: DataFrame, change_messages: DataFrame,
                        before: str = "365 days", after: str = "1 day") -> DataFrame:
    """Pairs whose profile message time lies in [risk time - before, risk time + after].

    The time condition is what lets a streaming join drop state; in batch it
    is a filter on the equi-join.
    """
    r = risk_positions(risk_messages).select(
        "customer", "score", F.col("r_ts").alias("risk_message_time"))
    p = profile_positions(change_messages).select(
        "email", "birthYear", F.col("p_ts").alias("profile_message_time"))
    cond = ((r["customer"] == p["email"])
            & (p["profile_message_time"] >= r["risk_message_time"] - F.expr(f"INTERVAL {before}"))
            & (p["profile_message_time"] <= r["risk_message_time"] + F.expr(f"INTERVAL {after}")))
    return r.join(p, cond, "inner").select(*ENRICHED_COLUMNS, "risk_message_time",
                                           "profile_message_time")


# Jobs over the data folder -------------------------------------------------

def _inputs(spark: SparkSession, data_dir: str):
    return (risk.score_rows(tables.risk_topic(spark, data_dir)),
            profiles.birth_years(tables.change_feed(spark, data_dir)))


def enriched_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score joined to every profile of its customer, in batch."""
    return enrich(*_inputs(spark, data_dir))


def enriched_risk_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment answered by one SQL statement over named views."""
    return enrich_sql(spark, *_inputs(spark, data_dir))


def risk_with_optional_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score, with birth years where a profile matches."""
    return with_optional_birth_year(*_inputs(spark, data_dir))


def unmatched_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores whose customer matches no decoded profile."""
    return unmatched(*_inputs(spark, data_dir))


def profiles_without_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete profile emails that no score ever matched."""
    scores, years = _inputs(spark, data_dir)
    return profiles_without_scores_of(years, scores)


def risk_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-birth-year summary behind the live graph, in batch."""
    return pair_summary_by_birth_year(*_inputs(spark, data_dir))


def enriched_risk_compacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last enriched message per customer key."""
    return compacted(tables.risk_topic(spark, data_dir), tables.change_feed(spark, data_dir))


def enriched_risk_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score enriched with its customer's latest profile only, in batch."""
    scores = risk.score_rows(tables.risk_topic(spark, data_dir))
    return enrich_latest(scores, latest_profile_table(tables.change_feed(spark, data_dir)))


def enriched_risk_time_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrichment limited to profile messages close in time to the score, in batch."""
    return enrich_time_bounded(tables.risk_topic(spark, data_dir),
                               tables.change_feed(spark, data_dir))



# Reference SQL (DuckDB) ------------------------------------------------------

_PAIRS = f"""WITH {RISK_ROWS}, {CHANGE_ROWS},
pairs AS (
  SELECT r.customer, r.score, y.email, y.birthYear
  FROM risk_rows r JOIN birth_years y ON r.customer = y.email
)"""

ENRICHED_RISK_SQL = f"{_PAIRS} SELECT customer, score, email, birthYear FROM pairs"

ENRICHED_RISK_PUBLISH_SQL = (
    f"{_PAIRS} SELECT customer AS key, "
    f"{enriched_value('customer', 'score', 'email', 'birthYear')} AS value FROM pairs")

RISK_WITH_OPTIONAL_BIRTH_YEAR_SQL = f"""WITH {RISK_ROWS}, {CHANGE_ROWS}
SELECT r.customer, r.score, y.email, y.birthYear
FROM risk_rows r LEFT JOIN birth_years y ON r.customer = y.email"""

UNMATCHED_RISK_EVENTS_SQL = f"""WITH {RISK_ROWS}, {CHANGE_ROWS}
SELECT r.customer, r.score FROM risk_rows r
WHERE r.customer IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM birth_years y WHERE y.email = r.customer)"""

PROFILES_WITHOUT_SCORES_SQL = f"""WITH {RISK_ROWS}, {CHANGE_ROWS}
SELECT email, count(*) AS n_profile_messages FROM birth_years y
WHERE NOT EXISTS (SELECT 1 FROM risk_rows r WHERE r.customer = y.email)
GROUP BY email"""

RISK_BY_BIRTH_YEAR_SQL = f"""{_PAIRS}
SELECT birthYear, count(*) AS n, count(score) AS n_scored, min(score) AS min_score,
       avg(CAST(score AS DOUBLE)) AS avg_score, max(score) AS max_score
FROM pairs GROUP BY birthYear"""

ENRICHED_RISK_COMPACTED_SQL = f"""WITH {RISK_ROWS}, {CHANGE_ROWS},
last_risk AS (
  SELECT customer, score FROM (
    SELECT customer, score, row_number() OVER (PARTITION BY customer
           ORDER BY message_time DESC, "partition" DESC, "offset" DESC) AS rn
    FROM risk_rows WHERE customer IS NOT NULL) WHERE rn = 1
),
last_profile AS (
  SELECT email, birthYear FROM (
    SELECT email, birthYear, row_number() OVER (PARTITION BY email
           ORDER BY message_time DESC, "offset" DESC, "partition" DESC) AS rn
    FROM birth_years) WHERE rn = 1
)
SELECT r.customer AS key,
       {enriched_value('r.customer', 'r.score', 'p.email', 'p.birthYear')} AS value
FROM last_risk r JOIN last_profile p ON r.customer = p.email"""

ENRICHED_RISK_LATEST_PROFILE_SQL = f"""WITH {RISK_ROWS}, {CHANGE_ENTRIES},
latest AS (
  SELECT email, split_part(arg_max(birthDay, (message_time, "offset", pos, "partition")), '-', 1)
         AS birthYear
  FROM members WHERE email IS NOT NULL AND birthDay IS NOT NULL GROUP BY email
)
SELECT r.customer, r.score, l.email, l.birthYear
FROM risk_rows r JOIN latest l ON r.customer = l.email"""

ENRICHED_RISK_TIME_BOUNDED_SQL = f"""WITH {RISK_ROWS}, {CHANGE_ROWS}
SELECT r.customer, r.score, y.email, y.birthYear,
       r.message_time AS risk_message_time, y.message_time AS profile_message_time
FROM risk_rows r JOIN birth_years y ON r.customer = y.email
WHERE y.message_time >= r.message_time - INTERVAL 365 DAYS
  AND y.message_time <= r.message_time + INTERVAL 1 DAY"""
